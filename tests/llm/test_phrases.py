"""Collocations against counts of all phrases; the texts are made up."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from panelcast.llm import phrases

SCHEMA = "doc_id long, text string, lang string, phrase string, n long"


def _collocations(docs, least, most_words, most):
    total, counts = Counter(), defaultdict(Counter)
    for text, lang in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, most_words + 1) for i in range(len(words) - k + 1))
    rows = set()
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and f[p[i:j]] <= a}
        ranked = []
        for p, a in frequent.items():
            if p not in inner:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        rows |= {(lang, i, p.decode(), -a, left, right, total[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:most], 1)}
    return rows


def test_collocations_of_all_phrases(spark, monkeypatch):
    rng = random.Random(6)
    words = ["the", "The", "of", "new", "york", "city", "über", "in", "a", "é", "\x0bx", "state", "<b>", "😀"]
    docs = []
    for _ in range(300):
        text = " ".join(rng.choices(words, [9, 3, 8, 4, 4, 3, 2, 5, 6, 1, 1, 2, 1, 1], k=rng.randint(0, 60)))
        text += rng.choice((". New York City", ", in the  state\tof", "\nas a matter of fact", ""))
        docs.append((text, rng.choice(("en", "en", "de", None))))
    docs += [(None, "en"), ("", None), ("a " * 5000, "en"), (" ,. ", "fr"), ("alone", "it")]
    table = spark.createDataFrame([(i, t, lang, "x", 0) for i, (t, lang) in enumerate(docs)], SCHEMA).repartition(5)
    expected = _collocations(docs, 8, 5, 60)
    assert {lang for lang, *_ in expected} == {"en", "de", "und"} and any(p.count(" ") > 2 for _, _, p, *_ in expected)
    monkeypatch.setattr(phrases, "SORTED_AT_ONCE", 500)
    assert {tuple(r) for r in phrases.collocations(table, min_count=8, most=60).collect()} == expected
    assert phrases.collocations(table.limit(0)).count() == 0
    # Common pairs that several tasks count in parts.
    monkeypatch.setattr(phrases, "COMMON", 500)
    assert {tuple(r) for r in phrases.collocations(table, min_count=8, most=60).collect()} == expected


def test_suffixes_sent_grow_with_the_words():
    rng = np.random.default_rng(2)

    def sent(size):
        number = np.minimum(rng.zipf(1.3, size), 20_000) - 1
        packed, n = phrases._suffixes(number, np.arange(size) // 12, phrases._places(5, 15))
        assert n.sum() == size - -(-size // 12)  # every word but the last of its piece
        return len(packed[0])

    assert sent(500_000) <= 5 * sent(100_000)


def test_quicksort_finds_all_heavy_starts():
    rng = np.random.default_rng(1)
    columns = rng.integers(0, 4, (500, 4))
    columns[rng.random(500) < 0.3, 2:] = -1
    weights = rng.integers(1, 5, 500)
    expected = Counter()
    for row, weight in zip(columns.tolist(), weights.tolist()):
        for k in range(1, 5):
            if row[k - 1] >= 0:
                expected[tuple(row[:k])] += weight
    found = {tuple(columns[row, :k].tolist()): n for row, k, n in phrases.equal_starts(columns, weights, 20)}
    assert found == {start: n for start, n in expected.items() if n >= 20}
