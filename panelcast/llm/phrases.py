"""Collocations: phrases whose words stand together more often than apart.

Phrases are counted with the suffixes of the texts.  A phrase is the start of
some suffix, so once the suffixes are sorted word by word, equal stretches are
the phrases and their sizes the counts.  A first pass over the texts counts the
words.  Only frequent words can be part of a frequent phrase; they get numbers,
the most common ones the smallest.  The second pass cuts every suffix off after
a few words, or before a rare one, and routes it by its leading pair, so that
every task sorts its own.  A word starts one suffix at most: what is sent grows
with the words of the texts, however many phrases become frequent.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.store import written
from panelcast.llm.token_files import text_batches
from panelcast.llm.words import byte_table, lowered, runs

#: Suffixes that a task sorts at once.
SORTED_AT_ONCE = 1_000_000
#: Pairs of words that both occur this often may be too common for one task.
COMMON = 8_000_000
_BATCH_CHARS = 8_000_000
_BREAKS = byte_table(".,;:!?\n\x0b\x0c\r")
_BLANKS = byte_table(" \t")


class _Texts:
    """The words of a batch of texts: ``code`` numbers the different (language, word) pairs."""

    def __init__(self, batch: pa.RecordBatch, texts: list[str | None]):
        encoded = [(text or "").encode() for text in texts]
        data = lowered(b"\n".join(encoded))
        breaks = _BREAKS[data]
        words, starts = runs(data, ~(breaks | _BLANKS[data]))
        words = words.dictionary_encode()
        langs = batch.column("lang").dictionary_encode()
        text = np.searchsorted(np.cumsum([len(t) + 1 for t in encoded]), starts, side="right")
        pair = langs.indices.to_numpy()[text].astype(np.int64) * len(words.dictionary) + words.indices.to_numpy()
        different, self.code, self.counts = np.unique(pair, return_inverse=True, return_counts=True)
        lang, word = np.divmod(different, max(1, len(words.dictionary)))
        self.langs, self.words = langs.dictionary.take(pa.array(lang)), words.dictionary.take(pa.array(word)).cast(pa.string())
        self.piece = np.searchsorted(np.flatnonzero(breaks), starts)

    def numbers(self, frequent: pa.Array) -> np.ndarray:
        """The place in ``frequent`` of the word at each position; -1 for rare words."""
        terms = pc.binary_join_element_wise(self.langs, self.words, " ")
        return pc.fill_null(pc.index_in(terms, value_set=frequent), -1).to_numpy().astype(np.int64)[self.code]


def _places(max_words: int, bits: int) -> list[tuple[int, int]]:
    """The integer that holds each word of a suffix, and the bits to its right, for words of ``bits`` bits.

    The leading pair shares the first integer, the other words fill the next ones from the left.
    """
    each = 63 // bits
    return [(0, bits), (0, 0), *((1 + i // each, 63 - bits * (i % each + 1)) for i in range(max_words - 2))]


def _suffixes(number: np.ndarray, piece: np.ndarray, places: list[tuple[int, int]]) -> tuple[list[np.ndarray], np.ndarray]:
    """Different suffixes of two frequent words or more, with a word for each of ``places``, and how often each occurs.

    Words are written as their numbers plus one; zero stands after the end.
    """
    goes_on = np.zeros(len(number), bool)
    goes_on[:-1] = (number[:-1] >= 0) & (number[1:] >= 0) & (piece[:-1] == piece[1:])
    start = np.flatnonzero(goes_on)
    packed, alive = [np.zeros(len(start), np.int64) for _ in range(places[-1][0] + 1)], np.ones(len(start), bool)
    for i, (column, shift) in enumerate(places):
        if i:
            alive = alive & goes_on[np.minimum(start + i - 1, len(number) - 1)]
        packed[column] |= np.where(alive, number[np.minimum(start + i, len(number) - 1)] + 1, 0) << shift
    order = np.lexsort(packed[::-1])
    packed = [column[order] for column in packed]
    new = np.ones(len(start), bool)
    new[1:] = np.any([column[1:] != column[:-1] for column in packed], axis=0)
    first = np.flatnonzero(new)
    return [column[first] for column in packed], np.diff(first, append=len(start))


def equal_starts(columns: np.ndarray, weights: np.ndarray, least: int) -> np.ndarray:
    """Sorts the rows of ``columns`` and finds all different starts that weigh ``least`` or more.

    Returns a row with the start, its number of columns and the weight of all
    rows that have it.  Columns of -1 end a row.
    """
    order = np.lexsort(columns.T[::-1])
    columns, weights = columns[order], weights[order]
    new, found = np.arange(len(columns)) == 0, [np.zeros((0, 3), np.int64)]
    for k in range(columns.shape[1] if len(columns) else 0):
        new[1:] |= columns[1:, k] != columns[:-1, k]
        first = np.flatnonzero(new)
        weight = np.add.reduceat(weights, first)
        heavy = (weight >= least) & (columns[first, k] >= 0)
        found.append(np.column_stack([order[first[heavy]], np.full(heavy.sum(), k + 1), weight[heavy]]))
    return np.concatenate(found)


def frequent_phrases(
    docs: DataFrame, min_count: int = 100, max_words: int = 5, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``n`` for phrases of up to ``max_words`` words found ``min_count`` times or more.

    Texts are split into pieces at ``. , ; : ! ?`` and line ends, and pieces
    into words at blanks; A-Z count as lower case, and no phrase leaves its
    piece.  Single words are listed whatever their count.  A null language is
    ``und``, a null text is empty.
    """
    docs = docs.select(F.col(text_col).alias("text"), F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"))

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches, "text", _BATCH_CHARS):
            seen = _Texts(batch, texts)
            yield pa.RecordBatch.from_arrays([seen.langs, seen.words, pa.array(seen.counts)], names=["lang", "phrase", "n"])

    words = written(docs.mapInArrow(count_words, "lang string, phrase string, n long").groupBy(
        "lang", "phrase").agg(F.sum("n").alias("n")), "word-counts")
    # Words hold no blanks, so the last one parts them from their language.
    numbered = words.where(F.col("n") >= min_count).select(
        F.concat_ws(" ", "lang", "phrase").alias("term"), "n").toArrow().sort_by([("n", "descending")])
    occurrences = numbered["n"].to_numpy()
    common = int((occurrences >= COMMON).sum())
    frequent = docs.sparkSession.sparkContext.broadcast(pa.concat_arrays([pa.array([], pa.string()), *numbered["term"].chunks]))
    bits = len(frequent.value).bit_length() or 1
    mask = (1 << bits) - 1
    places = _places(max(3, max_words), bits)
    names = [f"words{i}" for i in range(places[-1][0] + 1)]

    def suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches, "text", _BATCH_CHARS):
            seen = _Texts(batch, texts)
            packed, n = _suffixes(seen.numbers(frequent.value), seen.piece, places)
            yield pa.RecordBatch.from_arrays([*map(pa.array, packed[::-1]), pa.array(n)], names=[*names[::-1], "n"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        packed, n = [table[name].to_numpy() for name in names], table["n"].to_numpy()
        shared = np.maximum(packed[0] >> bits, packed[0] & mask) <= common
        which = np.unique(packed[0], return_inverse=True)[1]
        going_on = np.flatnonzero(shared | (np.bincount(which, n)[which] >= min_count))
        columns = np.column_stack([(packed[column][going_on] >> shift & mask) - 1 for column, shift in places[:max_words]])
        n, shared = n[going_on], np.flatnonzero(shared[going_on])
        found = equal_starts(columns, n, min_count)
        found = found[(found[:, 1] > 2) | (found[:, 1] == 2) & ~np.isin(found[:, 0], shared)]
        # Other tasks hold more of a common pair, so its part counts whatever its size.
        parts = equal_starts(columns[shared, :2], n[shared], 1)
        parts = parts[parts[:, 1] == 2]
        parts[:, 0] = shared[parts[:, 0]]
        row, depth, n = np.concatenate([found, parts]).T
        inside = np.arange(max_words) < depth[:, None]
        terms = [term.rsplit(" ", 1) for term in frequent.value.take(pa.array(columns[row][inside])).to_pylist()]
        ends = np.cumsum(depth).tolist()
        yield pa.RecordBatch.from_arrays(
            [pa.array([terms[end - 1][0] for end in ends], pa.string()),
             pa.array([" ".join(word for _, word in terms[end - k:end]) for end, k in zip(ends, depth.tolist())], pa.string()),
             pa.array(depth, pa.int32()), pa.array(n)], names=["lang", "phrase", "words", "n"])

    first, second, third = (F.shiftright(names[column], shift).bitwiseAND(mask) for column, shift in places[:3])
    phrases = (
        # Sorted pairs beside the counts, which are mostly one, make rows that compress well.
        docs.mapInArrow(suffixes, ", ".join(f"{name} long" for name in [*names[::-1], "n"]))
        # Common pairs are dealt out by their third word as well.
        .repartition(max(1, math.ceil(int(occurrences.sum()) / SORTED_AT_ONCE)), names[0], F.when(F.greatest(first, second) <= common, third))
        .mapInArrow(count, "lang string, phrase string, words int, n long")
        .groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    )
    return words.select("lang", "phrase", F.lit(1).alias("words"), "n").union(phrases)


def collocations(
    docs: DataFrame, min_count: int = 100, max_words: int = 5, most: int = 2000, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """The ``most`` strongest collocations of each language.

    A phrase of count ``a`` is cut in two after each of its words; with ``l``
    and ``r`` the counts of the parts and ``n`` all words of the language, a
    cut scores ``floor(1000 * a * n / (l * r))``.  The weakest cut counts, the
    first one of equals.  Phrases that never occur outside one longer frequent
    phrase are left out.  Ranked by score, count and phrase.
    """
    phrases = written(frequent_phrases(docs, min_count, max_words, text_col, lang_col), "phrases")
    totals = phrases.where("words = 1").groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = phrases.where(F.col("n") >= min_count)
    longer = frequent.where("words > 1")
    words = F.split("phrase", " ")

    def part(start, length):
        return F.array_join(F.slice(words, start, length), " ")

    inner = longer.where("words > 2").select("lang", "n", F.explode(F.array(
        part(F.lit(1), F.col("words") - 1), part(F.lit(2), F.col("words") - 1))).alias("phrase")).groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    cuts = longer.select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    scored = (
        cuts.join(frequent.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(frequent.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
        .join(totals, "lang")
        # Decimals of 38 digits hold the products exactly.
        .withColumn("score", F.expr("1000BD * (CAST(a AS DECIMAL(17)) * CAST(total AS DECIMAL(17))) DIV (CAST(l AS DECIMAL(18)) * CAST(r AS DECIMAL(18)))"))
        .groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    kept = scored.join(inner, ["lang", "phrase"], "left").where("around IS NULL OR around < a")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    return kept.withColumn("rank", rank).where(F.col("rank") <= most).select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
