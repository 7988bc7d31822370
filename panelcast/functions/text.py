"""String expressions: whitespace stripping, label normalisation, title case.

All of them are JVM-side ``Column`` expressions so they stay inside
whole-stage code generation.  Stripping uses ``trim`` with an explicit
character set rather than a regular expression: it is cheaper and matches
Python's ``str.strip`` exactly.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that a text key carries when its value was really missing: the empty
# string and the spellings that missing values take after a cast to text.
MISSING_TEXT_TOKENS = ("", "nan", "None")

# Characters Python's str.strip removes: ASCII white space, the information
# separators, NEL, no-break space and the Unicode space separators.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_LEADING_CODE = r"^[0-9]+\s*-\s*"
# Suffix removed from authority and area labels wherever it appears.
AUTHORITY_SUFFIX = "Health Authority"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Strip white space at both ends, with the character set of Python's ``str.strip``."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def clean_text_key(c: Column | str, tokens=MISSING_TEXT_TOKENS) -> Column:
    """Strip a text key and turn missing-value tokens (exact case) into null."""
    s = strip_ws(c)
    return F.when(s.isin(*tokens), F.lit(None).cast("string")).otherwise(s)


def normalize_label(c: Column | str) -> Column:
    """Normalise a region or authority label.

    Strip white space, drop one leading ``<digits> -`` code, delete every
    ``Health Authority`` and strip again.  Case is kept and null stays null.
    """
    s = strip_ws(c)
    coded = F.substring(s, 1, 1).between("0", "9")
    s = F.when(coded, F.regexp_replace(s, _LEADING_CODE, "")).otherwise(s)
    s = F.replace(s, F.lit(AUTHORITY_SUFFIX), F.lit(""))
    return strip_ws(s)


def title_case(c: Column | str) -> Column:
    """Capitalise the first letter of every maximal run of letters.

    The rest of each run is lower-cased and other characters are kept, so
    ``x-ray tech`` becomes ``X-Ray Tech`` and ``hunter's`` becomes ``Hunter'S``.
    Plain words between spaces, the usual case, need no splitting into runs.
    """
    c = _col(c)
    runs = F.regexp_extract_all(c, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.when(c.rlike(r"^[A-Za-z ]*$"), F.initcap(c)).otherwise(F.array_join(cased, ""))


def snake_case(c: Column | str) -> Column:
    """Spark form of :func:`snake_case_name` for columns holding header text."""
    s = F.lower(strip_ws(c))
    s = F.regexp_replace(s, r"[^\p{L}\p{Nd}]+", "_")
    return F.regexp_replace(s, r"^_+|_+$", "")


def snake_case_name(name: str) -> str:
    """Header to snake_case: lower-case, non-alphanumerics to ``_``, collapsed and trimmed.

    Used on schema names (driver-side metadata), never on data rows.
    """
    return "_".join(re.findall(r"[^\W_]+", name.lower()))
