"""Spelling variants: words one edit apart, and the common form that each rare one stands for.

Words are compared by the numbers of their letters.  An inserted, deleted or
replaced letter changes the squared distance between two such count vectors
by two at most, and a matrix product gives the distances of a whole block of
words to another.  Blocks hold words of one length with equal counts over a
few groups of letters; a single edit leads only to a handful of other blocks,
so each word visits those and no other.  Pairs close enough are then compared
letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.store import written
from panelcast.llm.token_files import text_batches
from panelcast.llm.words import byte_table, lowered, runs

#: Letters of about equal weight in European languages; all others are the last group.
LETTER_GROUPS = ("edgk", "tifw", "aslb", "oncp")
#: Columns of a count vector: one for each of a to z, which other letters share.
COLUMNS = 32
#: Most words of a block.
BLOCK_WORDS = 4096
#: Distances computed at once.
_AT_ONCE = 1 << 23
#: Codes that no letter has.
_FILLERS = 0xFFFFFFFE, 0xFFFFFFFF
_LETTERS = byte_table("abcdefghijklmnopqrstuvwxyz")
_ACCENTED = 0xC3  # leads every letter from U+00C0 to U+00FF in UTF-8


def word_counts(docs: DataFrame, text_col: str = "text", min_chars: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and ``n`` for the words of all texts: runs of Latin letters up to U+00FF, with A-Z in lower case.

    Words shorter than ``min_chars`` or rarer than ``min_count`` are left out.  Null texts have no words.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_batches(batches, "text", 16_000_000):
            data = lowered("\n".join(text or "" for text in texts).encode())
            inside = _LETTERS[data]
            accented = np.flatnonzero(data == _ACCENTED)
            inside[accented] = inside[accented + 1] = True
            words, n = runs(data, inside)[0].value_counts().flatten()
            words = words.cast(pa.string())
            long = pc.greater_equal(pc.utf8_length(words), min_chars)
            yield pa.RecordBatch.from_arrays([words.filter(long), n.filter(long)], names=["word", "n"])

    counted = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _edits() -> list[list[int]]:
    """What one edit can change in the counts of the letter groups, one of each pair of opposite changes."""
    groups = range(len(LETTER_GROUPS) + 1)
    unit = np.eye(len(groups), dtype=int)
    changes = [0 * unit[0], *unit, *(unit[i] - unit[j] for i in groups for j in groups if i < j)]
    return [change.tolist() for change in changes]


class _Words:
    """Words as letter counts and as rows of letters from either end, filled up to ``width``."""

    def __init__(self, words: pa.Array, width: int, filler: int):
        self.words = words
        lengths = pc.utf8_length(words).to_numpy()[:, None]
        at = np.arange(width)
        self.forward = np.full((len(words), width), filler, np.uint32)
        self.forward[at < lengths] = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), "<u4")
        self.backward = np.where(at < lengths, np.take_along_axis(self.forward, np.maximum(lengths - 1 - at, 0), axis=1), np.uint32(filler))
        row, at = np.nonzero(at < lengths)
        column = row * COLUMNS + self.forward[row, at] % COLUMNS
        self.counts = np.bincount(column.astype(np.int64), minlength=len(words) * COLUMNS).reshape(-1, COLUMNS).astype(float)
        self.squares = (self.counts ** 2).sum(axis=1)
        if width < 1000:  # exact in single precision
            self.counts, self.squares = self.counts.astype(np.float32), self.squares.astype(np.float32)


def _one_edit(home: _Words, visitors: _Words) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a block's words and visitors, of equal length or one letter shorter, that differ by one edit."""
    width = home.forward.shape[1]
    few, pairs = max(1, _AT_ONCE // len(home.squares)), max(1, _AT_ONCE // width)
    found = [(np.zeros(0, int), np.zeros(0, int))]
    for i in range(0, len(visitors.squares), few):
        products = home.counts @ visitors.counts[i:i + few].T
        a, b = np.nonzero(2 * products >= home.squares[:, None] + (visitors.squares[i:i + few] - 2))
        for j in range(0, len(a), pairs):
            x, y = a[j:j + pairs], b[j:j + pairs] + i
            # The fillers differ, so every two rows have a first difference.
            same = np.argmin(home.forward[x] == visitors.forward[y], axis=1) + np.argmin(home.backward[x] == visitors.backward[y], axis=1)
            near = (same >= width - 2) & (same < 2 * (width - 1))
            found.append((x[near], y[near]))
    return tuple(map(np.concatenate, zip(*found)))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of ``words`` (``word``, ``n``) that differ by one inserted, deleted or replaced letter.

    Returns ``word``, ``near`` and ``near_n`` for both directions of each pair.
    """
    length = F.char_length("word")
    counts = [length - F.char_length(F.translate("word", letters, "")) for letters in LETTER_GROUPS]
    keyed = written(words.select("word", "n", F.array(*counts, length - sum(counts)).alias("counts")), "word-blocks")
    sizes = keyed.groupBy("counts").agg(F.ceil(F.count("*") / BLOCK_WORDS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("word"), "parts").cast("int")
    home = keyed.join(sizes, "counts").select("counts", part.alias("part"), F.lit(-1).alias("edit"), "word", "n")
    edits = F.array(*(F.array(*map(F.lit, change)) for change in _edits()))
    visits = keyed.select("word", "n", "counts", F.posexplode(edits).alias("edit", "change")).withColumn(
        "counts", F.zip_with("counts", "change", lambda a, b: a + b))
    visits = visits.join(sizes, "counts").select(
        "counts", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "edit", "word", "n")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, home, home_n = [], None, None
        for batch in batches:
            table = pa.Table.from_batches([batch]).select(["edit", "word", "n"])
            own.append(table.filter(pc.equal(table["edit"], -1)))
            table = table.filter(pc.not_equal(table["edit"], -1))
            if not len(table):
                continue
            if home is None:
                block = pa.concat_tables(own)
                if not len(block):
                    return
                width = pc.max(pc.utf8_length(block["word"])).as_py() + 1
                home, home_n = _Words(block["word"].combine_chunks(), width, _FILLERS[0]), block["n"].combine_chunks()
            own = []
            visitors, n = _Words(table["word"].combine_chunks(), width, _FILLERS[1]), table["n"].combine_chunks()
            a, b = _one_edit(home, visitors)
            # Words of one block meet twice.
            twice = table["edit"].to_numpy()[b] == 0
            a, b, once = pa.array(a), pa.array(b), np.flatnonzero(~twice)
            here, there = home.words.take(a), visitors.words.take(b)
            yield pa.RecordBatch.from_arrays([here, there, n.take(b)], names=["word", "near", "near_n"])
            yield pa.RecordBatch.from_arrays(
                [there.take(pa.array(once)), here.take(pa.array(once)), home_n.take(a).take(pa.array(once))], names=["word", "near", "near_n"])

    return (
        home.union(visits).repartition("counts", "part").sortWithinPartitions("counts", "part", "edit")
        .groupBy("counts", "part").applyInArrow(compare, "word string, near string, near_n long")
    )


def spelling_variants(words: DataFrame) -> DataFrame:
    """The usual form of every word in ``words`` (``word``, ``n``; counts of a repeated word add up, null words go).

    A word's ``form`` is the commonest word one edit away (ties: the first in
    code-point order), if it occurs at least twice as often; ``root`` is the
    last word reached from form to form, or the word itself.  Also returns
    ``n``, ``n_near`` (words one edit away) and ``form_n``.
    """
    words = written(words.where("word IS NOT NULL").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best"))
    usual = -F.col("best.n") >= 2 * F.col("n")
    forms = written(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(usual, F.col("best.word")).alias("form"), F.when(usual, -F.col("best.n")).alias("form_n")), "word-forms")

    # Each round doubles the steps taken; counts double with every step, so there are few.
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = written(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "word-roots")
        if roots.where("next IS NOT NULL").isEmpty():
            break
        roots = roots.drop("next")
    return forms.join(roots.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
