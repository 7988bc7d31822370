"""Date parsing for report dates held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.functions.text import strip_ws

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"
_DAY_FIRST_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def iso_report_year(c: Column | str) -> Column:
    """Year of an ISO ``YYYY-MM-DD`` date, optionally followed by `` HH:MM:SS``.

    The text is stripped first.  Invalid calendar dates, other layouts such as
    ``DD/MM/YYYY``, blanks, words and null give null.
    """
    s = strip_ws(F.col(c) if isinstance(c, str) else c)
    return F.year(F.when(s.rlike(_ISO_DATE), s.try_cast("timestamp_ntz")))


def report_date(c: Column | str) -> Column:
    """Date of a report: ISO with or without a time, or ``DD/MM/YYYY``; anything else gives null."""
    s = strip_ws(F.col(c) if isinstance(c, str) else c)
    year_first = F.concat_ws("-", F.substring(s, 7, 4), F.substring(s, 4, 2), F.substring(s, 1, 2))
    return (
        F.when(s.rlike(_ISO_DATE), s.try_cast("timestamp_ntz"))
        .when(s.rlike(_DAY_FIRST_DATE), year_first.try_cast("timestamp_ntz"))
    ).cast("date")


def event_year(c: Column | str, formats=("yyyy-MM-dd",)) -> Column:
    """Year of a date held as text, trying each Spark datetime pattern in turn.

    The text is stripped first; text no pattern parses gives null.
    """
    s = strip_ws(F.col(c) if isinstance(c, str) else c)
    return F.year(F.coalesce(*[F.try_to_timestamp(s, F.lit(f)) for f in formats]))
