"""Quality rules for documents: plain counts and a perplexity band for each language.

The language model is a modified Kneser-Ney model of the characters of each
language, fitted on all documents.  Tasks count the runs of four characters
in their texts, and Spark adds up the counts and turns them into smoothed
probabilities.  The commonest runs, ``COMMON_RUNS`` at most, go to the workers
as sorted arrays; the rarer runs of each text are joined to the rest of the
model, which may be of any size.  A document far above its language's usual
perplexity is not ordinary text of that language; one far below it repeats
itself.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.store import written
from panelcast.llm.token_files import text_batches
from panelcast.llm.words import WHITE_SPACE

ORDER = 4
#: Runs that every worker holds, at 16 bytes each.
COMMON_RUNS = 1 << 21
#: Half the width of a band, in interquartile ranges of a language's log-perplexity.
BAND = 4.0
#: Words of a text whose band is wider by the square root of two; short texts vary more.
STEADY_WORDS = 200
#: Least interquartile range, as a part of the median.
LEAST_SPREAD = 0.01
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
_BATCH_BYTES = 2_000_000
#: A word from its first letter on.
_LETTERED = re.compile(r"[^\W\d_][^\x20\x09-\x0D]*")
_START = "\0" * (ORDER - 1)


def _grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All runs of ``ORDER`` characters, packed 16 bits each, and how many each text has.

    A text is led in by null characters, so it has as many runs as characters.
    """
    codes = np.frombuffer("".join([_START + (t or "") for t in texts]).encode("utf-32-le", "surrogatepass"), "<u4")
    codes = codes.astype(np.uint64) & np.uint64(0xFFFF)
    lengths = np.array([len(t or "") for t in texts], np.int64)
    packed = codes[ORDER - 1:].copy()
    for i in range(1, ORDER):
        packed |= codes[ORDER - 1 - i:len(codes) - i] << np.uint64(16 * i)
    # Runs that end in a text's lead belong to no text.
    inside = np.ones(len(packed), bool)
    starts = np.cumsum(lengths[:-1] + ORDER - 1)
    for i in range(1, ORDER):
        inside[starts - i] = False
    return packed[inside], lengths


def _lang_hash(lang: str | None) -> int:
    return 0 if lang is None else zlib.crc32(lang.encode()) + 1


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of characters with their counts, summed over a stretch of the task's texts."""
    for batch, texts in text_batches(batches, "text", _BATCH_BYTES):
        langs = np.array([_lang_hash(x) for x in batch.column("lang").to_pylist()])
        for lang in np.unique(langs):
            packed, _ = _grams([t for t, x in zip(texts, langs) if x == lang])
            runs, counts = np.unique(packed, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(runs), lang)), pa.array(runs.view(np.int64)), pa.array(counts)], names=["lang", "gram", "n"])


def character_model(docs: DataFrame) -> DataFrame:
    """Modified Kneser-Ney log-probabilities of all runs in ``docs`` (``text``, ``lang``): ``lang``, ``gram``, ``n``, ``logp``.

    ``lang`` is the number of a language, and ``n`` how often the run occurs.
    Lower orders count the different characters that precede a run rather
    than its occurrences.
    """
    grams = docs.select("text", "lang").mapInArrow(_count, "lang long, gram long, n long")
    counts = [written(grams.groupBy("lang", "gram").agg(F.sum("n").alias("n")), "gram-counts")]
    for order in range(ORDER - 1, 0, -1):
        suffix = F.col("gram").bitwiseAND((1 << 16 * order) - 1)
        counts.append(counts[-1].groupBy("lang", suffix.alias("gram")).agg(F.count("*").alias("n")))

    lower = None
    for order, grams in enumerate(reversed(counts), 1):
        n1, n2, n3, n4 = (F.count_if(F.col("n") == i) for i in range(1, 5))
        y = F.try_divide(n1, n1 + 2 * n2)
        # The usual estimates; where they divide by zero, half the count is held back.  Written,
        # so that Spark knows how small the table is and does not deal the runs by language.
        cuts = written(grams.groupBy("lang").agg(*[
            F.greatest(F.lit(0.0), F.coalesce(F.try_divide(i * few - (i + 1) * y * more, few), F.lit(i / 2))).alias(f"d{i}")
            for i, few, more in ((1, n1, n2), (2, n2, n3), (3, n3, n4))], F.count("*").alias("types")), "held-back")
        around = Window.partitionBy("lang", "context")
        cut = F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
        cut = F.least(cut, F.col("n"))
        level = (
            grams.join(cuts, "lang").withColumn("context", F.shiftrightunsigned("gram", 16))
            .withColumn("held", F.sum(cut).over(around)).withColumn("all", F.sum("n").over(around))
            .withColumn("own", (F.col("n") - cut) / F.col("all")).withColumn("rest", F.col("held") / F.col("all"))
        )
        if lower is None:
            level = level.withColumn("p", F.col("own") + F.col("rest") / F.col("types"))
        else:
            suffix = F.col("gram").bitwiseAND((1 << 16 * (order - 1)) - 1)
            level = level.withColumn("suffix", suffix).join(lower, ["lang", "suffix"]).withColumn(
                "p", F.col("own") + F.col("rest") * F.col("lower"))
        lower = level.select("lang", F.col("gram").alias("suffix"), F.col("p").alias("lower"), "n")
        if order < ORDER:
            lower = lower.drop("n")

    return lower.select("lang", F.col("suffix").alias("gram"), "n", F.log("lower").alias("logp"))


def _common_runs(model: DataFrame) -> tuple[dict[int, tuple[np.ndarray, np.ndarray]], float]:
    """Sorted runs and log-probabilities of each language, for the commonest runs, and the model's lowest value."""
    bits = F.length(F.bin("n"))
    sizes = model.groupBy(bits.alias("bits")).agg(F.count("*").alias("runs"), F.min("logp").alias("lowest")).collect()  # at most 64 rows
    held, least = 0, 65
    for size in sorted(sizes, reverse=True):
        held += size.runs
        if held > COMMON_RUNS:
            break
        least = size.bits
    table = model.where(bits >= least).select("lang", "gram", "logp").toArrow()
    lang, gram, logp = (table[c].to_numpy() for c in ("lang", "gram", "logp"))
    common = {}
    for one in np.unique(lang):
        at = np.flatnonzero(lang == one)
        at = at[np.argsort(gram[at])]
        common[int(one)] = gram[at], logp[at]
    return common, min((size.lowest for size in sizes), default=0.0)


def _rare_runs(packed: np.ndarray, text: np.ndarray, n_texts: int) -> list[pa.Array]:
    """The different runs of each text and how often they occur, as two list columns."""
    order = np.lexsort((packed, text))
    packed, text = packed[order], text[order]
    first = np.flatnonzero(np.concatenate([[True], (packed[1:] != packed[:-1]) | (text[1:] != text[:-1])])[:len(packed)])
    ends = pa.array(np.searchsorted(text[first], np.arange(n_texts + 1)), pa.int32())
    return [pa.ListArray.from_arrays(ends, pa.array(x, pa.int64())) for x in (packed[first], np.diff(first, append=len(packed)))]


def _repeated_words(words: list[bytes]) -> int:
    """Words inside windows of ``REPEAT_WINDOW`` words that the text has twice or more."""
    n = len(words) - REPEAT_WINDOW + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for i in range(REPEAT_WINDOW):
        windows = windows * np.uint64(0xD6E8FEB86659FD93) + hashes[i:i + n]
    order = np.argsort(windows, kind="stable")
    same = np.flatnonzero(windows[order[1:]] == windows[order[:-1]])
    if not len(same):
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.unique(np.concatenate([order[same], order[same + 1]]))
    edges[starts] += 1
    edges[starts + REPEAT_WINDOW] -= 1
    return int((np.cumsum(edges) > 0).sum())


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and words in repeated windows of a text."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), _repeated_words(words))


def score_documents(docs: DataFrame, model: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts and ``log_perplexity`` of every document.

    The perplexity is for each word that holds a letter, so that the bars and
    bullets of menus and tables do not make a text look ordinary; it is null
    without such words.
    Runs that the model has never seen get its lowest probability.
    """
    model = written(model, "character-model")
    common, lowest = _common_runs(model)
    arrays = docs.sparkSession.sparkContext.broadcast(common)
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches, "text", _BATCH_BYTES):
            packed, lengths = _grams(texts)
            packed = packed.view(np.int64)
            langs = np.array([_lang_hash(x) for x in batch.column("lang").to_pylist()])
            logp, rare = np.zeros(len(packed)), np.ones(len(packed), bool)
            for lang in set(langs.tolist()) & arrays.value.keys():
                known, values = arrays.value[lang]
                mine = np.flatnonzero(np.repeat(langs == lang, lengths))
                at = np.minimum(np.searchsorted(known, packed[mine]), len(known) - 1)
                rare[mine] = known[at] != packed[mine]
                logp[mine] = np.where(rare[mine], 0.0, values[at])
            sums = np.concatenate([[0.0], np.cumsum(logp)])
            ends = np.cumsum(lengths)
            rare = np.flatnonzero(rare)
            counts = np.array([text_counts(text) for text in texts])
            lettered = np.array([len(_LETTERED.findall(text or "")) for text in texts])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("lang"), *(pa.array(c) for c in counts.T.copy()), pa.array(langs), pa.array(lettered),
                 pa.array(sums[ends] - sums[ends - lengths]),
                 *_rare_runs(packed[rare], np.searchsorted(ends, rare, "right"), len(texts))],
                names=["id", "lang", *names, "model", "lettered", "logp", "grams", "times"])

    id_type = docs.schema[id_col].dataType.simpleString()
    columns = ", ".join(f"{c} long" for c in names)
    # Written, so that the row numbers stay.
    sums = written(docs.select(F.col(id_col).alias("id"), "text", "lang").mapInArrow(
        score, f"id {id_type}, lang string, {columns}, model long, lettered long, logp double, grams array<long>, times array<long>"
    ).withColumn("row", F.monotonically_increasing_id()), "document-sums")
    runs = sums.select("row", F.col("model").alias("lang"), F.explode(F.arrays_zip("grams", "times")).alias("run")).select(
        "row", "lang", F.col("run.grams").alias("gram"), F.col("run.times").alias("times"))
    rest = runs.join(model.select("lang", "gram", F.col("logp").alias("found")), ["lang", "gram"], "left").groupBy("row").agg(
        F.sum(F.coalesce("found", F.lit(lowest)) * F.col("times")).alias("rest"))
    surprise = -(F.col("logp") + F.coalesce("rest", F.lit(0.0)))
    return sums.join(rest, "row", "left").select("id", "lang", *names, F.try_divide(surprise, "lettered").alias("log_perplexity"))


def quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Quality of every row of ``docs``: the id column, counts, verdicts and the band of its language.

    ``base_failed`` is true for under ``MIN_WORDS`` words, or when over
    ``MAX_REPEAT_PERCENT`` of the words are in repeated windows.  ``kept`` is
    false for these and for documents whose ``log_perplexity`` lies outside
    ``lowest`` to ``highest``.  The band is the language's median plus and
    minus ``BAND`` interquartile ranges, taken over the documents that pass
    the base rules, and wider for short texts.  A text without letters has no
    perplexity and fails.  A null language is one of its own; a null text is empty and fails.  Rows that repeat an id are judged each.
    """
    texts = docs.select(F.col(id_col).alias(id_col), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    scored = written(score_documents(texts, character_model(texts), id_col), "document-scores")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    steady = F.sqrt(1 + F.try_divide(F.lit(STEADY_WORDS), "n_words"))
    middles = scored.where(~failed).groupBy(F.col("lang").alias("band_lang")).agg(
        F.percentile_approx("log_perplexity", 0.5, 10_000).alias("middle"))
    placed = scored.join(middles, F.col("lang").eqNullSafe(F.col("band_lang")), "left").drop("band_lang")
    quarters = F.percentile_approx((F.col("log_perplexity") - F.col("middle")) / steady, [0.25, 0.75], 10_000)
    spreads = placed.where(~failed).groupBy(F.col("lang").alias("band_lang"), "middle").agg(quarters.alias("q")).select(
        "band_lang", F.greatest(F.col("q")[1] - F.col("q")[0], LEAST_SPREAD * F.col("middle")).alias("spread"))
    fits = F.col("log_perplexity").between(F.col("lowest"), F.col("highest"))
    return (
        placed.join(spreads, F.col("lang").eqNullSafe(F.col("band_lang")), "left")
        .withColumn("half", F.when(F.col("n_words") > 0, BAND * F.col("spread") * steady))
        .withColumns({"lowest": F.col("middle") - F.col("half"), "highest": F.col("middle") + F.col("half")})
        .withColumn("base_failed", failed).withColumn("kept", ~failed & F.coalesce(fits, F.lit(False)))
        .withColumnRenamed("id", id_col).drop("band_lang", "middle", "spread", "half")
    )


def keep_good_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` that :func:`quality` keeps; of rows that repeat an id all stay if one is kept."""
    kept = quality(docs, id_col, text_col, lang_col).where("kept").select(F.col(id_col).alias("__id")).distinct()
    return docs.join(kept, F.col(id_col).eqNullSafe(F.col("__id")), "left_semi")
