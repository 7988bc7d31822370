"""Licence scan by canonical digest.

Texts are brought into one form (lower case, no copyright lines, no
punctuation, one spelling for words that have several) and looked up by
digest among known licences.  Both a document as a whole and each of its
lines are looked up, so the scan finds licence texts filed as documents as
well as one-line notices inside others.  Only digests are joined; texts stay
in their scan task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.license_texts import NAMES, PHRASES, SPELLINGS, TEXTS, TITLES, long_texts
from panelcast.llm.store import written

#: A line that names a holder: it starts with the word or sign and has a year, a sign or a placeholder.
_COPYRIGHT_LINE = r"(?m)(?<=^ )[^\p{L}\n©(]*(?:copyright\b|©|\(c\))(?=[^\n]*(?:\d{4}|©|\(c\)|<|\[))[^\n]*$"
#: A number that starts a line of a list.
_LIST_NUMBER = r"(?m)^ [^\p{L}\p{N}\n]*\d{1,2}(?:\.\d{1,2})*[.)](?= )"
#: The holder in the last condition of some licences, in canonical form.
_NAMED_HOLDER = r"\bneither the name of .{1,200}? nor the names of its contributors\b"


def canonical(text: Column) -> Column:
    """Canonical form of a text; line feeds stay, and every other run of non-letters is one space."""
    words = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.lower(text), _COPYRIGHT_LINE, ""), _LIST_NUMBER, " "), r"[^\p{L}\p{N}\n]+", " ")
    for spelling, word in SPELLINGS.items():
        words = F.replace(words, F.lit(f" {spelling} "), F.lit(f" {word} "))
    return words


def _digest(words: Column) -> Column:
    """Digest of a canonical text, in which every line starts with a space."""
    text = F.trim(F.replace(words, F.lit("\n "), F.lit("")))
    return F.unhex(F.sha2(F.regexp_replace(
        text, _NAMED_HOLDER, "neither the name of the copyright holder nor the names of its contributors"), 256))


def _spaced(text: Column) -> Column:
    """The text with a space around each line, so that spellings match at its ends too."""
    return F.concat(F.lit(" "), F.replace(text, F.lit("\n"), F.lit(" \n ")), F.lit(" "))


def known_licenses(spark: SparkSession) -> DataFrame:
    """``license_id`` and ``text`` of the licences and notices that the library knows."""
    texts = [(name, text) for name, text in TEXTS.items()]
    texts += [(name, f"{title}\n{TEXTS[name]}") for name, title in TITLES.items()]
    texts += long_texts()
    # In a text without line breaks, list numbers do not start lines.
    texts += [(name, " ".join(text.split())) for name, text in texts]
    texts += [(name, phrase.format(way)) for name, ways in NAMES.items() for way in ways for phrase in PHRASES]
    return spark.createDataFrame(texts, "license_id string, text string")


def license_scan(docs: DataFrame, known: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id column, ``license_id`` and ``notices``.

    ``license_id`` is the licence that the whole text is, else null.
    ``notices`` has the licence and the number (from 1) of every line that is
    one by itself, in order; it is empty if there is none.  ``known`` holds
    ``license_id`` and ``text``; where several have one canonical form, the
    first id in code-point order stands.  Null and empty texts match nothing.
    Rows that repeat an id each show what any of them contains.
    """
    known = known_licenses(docs.sparkSession) if known is None else known
    # Written, so that Spark knows how small the table is and sends it to the texts.
    digests = written(
        known.select("license_id", _digest(canonical(_spaced(F.col("text")))).alias("digest"))
        .groupBy("digest").agg(F.min("license_id").alias("license_id")), "license-digests")
    # Line 0 is the whole text.  The outer form spares a filter that would work out the canonical texts again.
    whole_and_lines = F.transform(F.array(canonical(_spaced(F.col(text_col)))), lambda words: F.concat(F.array(words), F.split(words, "\n")))[0]
    parts = docs.select(F.col(id_col).alias("id"), F.posexplode_outer(whole_and_lines).alias("line", "part"))
    found = (
        parts.select("id", "line", _digest(F.col("part")).alias("digest")).join(digests, "digest")
        .groupBy("id").agg(
            F.min(F.when(F.col("line") == 0, F.col("license_id"))).alias("license_id"),
            F.array_sort(F.collect_set(F.when(F.col("line") > 0, F.struct("line", "license_id")))).alias("notices"))
    )
    ids = docs.select(F.col(id_col).alias("doc"))
    none = F.array().cast("array<struct<line:int,license_id:string>>")
    return ids.join(found, F.col("doc").eqNullSafe(F.col("id")), "left").select(
        F.col("doc").alias(id_col), "license_id", F.coalesce("notices", none).alias("notices"))
