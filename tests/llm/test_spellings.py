"""Spelling variants against a comparison of all words; the texts are made up and misspelt on purpose."""

import random
import re
from collections import Counter

from panelcast.llm import spellings

SCHEMA = "doc_id long, text string, word string, n long"


def _edits(word, letters):
    for i in range(len(word) + 1):
        yield from (word[:i] + c + word[i:] for c in letters)
        if i < len(word):
            yield word[:i] + word[i + 1:]
            yield from (word[:i] + c + word[i + 1:] for c in letters)


def _variants(counts):
    letters = sorted({c for word in counts for c in word})
    near = {word: {e for e in _edits(word, letters) if e in counts and e != word} for word in counts}
    best = {word: min(others, key=lambda o: (-counts[o], o)) for word, others in near.items() if others}
    form = {word: other for word, other in best.items() if counts[other] >= 2 * counts[word]}
    rows = set()
    for word in counts:
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, counts[word], len(near[word]), counts.get(form.get(word))))
    return rows


def _texts():
    rng = random.Random(2)
    words = ["planet", "planets", "planed", "Größe", "grösse", "reading", "treading", "aaaaa", "aaaaaa", "éclairs", "mississippi", "x" * 3000]
    words += ["".join(rng.choice("abe") for _ in range(rng.randint(4, 7))) for _ in range(300)]
    texts = []
    for i in range(60):
        picked = [w for w in rng.choices(words, [1 / (k + 1) for k in range(len(words))], k=200)]
        j = rng.randrange(200)
        picked[j] = picked[j][:2] + picked[j][3:]
        texts.append(rng.choice((" ", ", ", "\n", "7")).join(picked))
    return [*texts, None, "", "§ 12 — 3", "ÉTÉ été"]


def test_variants_of_all_words(spark, monkeypatch):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    counts = Counter(w.encode().lower().decode() for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    assert len(counts) > 100
    found = spellings.word_counts(docs)
    assert {tuple(r) for r in found.collect()} == set(counts.items())
    assert {tuple(r) for r in spellings.spelling_variants(found).collect()} == _variants(counts)
    # Blocks of few words split up and give the same pairs.
    monkeypatch.setattr(spellings, "BLOCK_WORDS", 3)
    assert {tuple(r) for r in spellings.spelling_variants(found).collect()} == _variants(counts)


def test_any_letters_chains_repeats_and_nulls(spark):
    rows = [("слово", 1), ("слова", 2), ("словам", 2), ("словам", 3), ("словами", 10), (None, 5), ("", 3), ("я", 9)]
    words = spark.createDataFrame(rows, "word string, n long")
    found = {r["word"]: tuple(r)[1:] for r in spellings.spelling_variants(words).collect()}
    assert found == {
        "слово": ("слова", "словами", 1, 1, 2), "слова": ("словам", "словами", 2, 2, 5), "словам": ("словами", "словами", 5, 2, 10),
        "словами": (None, "словами", 10, 1, None), "": ("я", "я", 3, 1, 9), "я": (None, "я", 9, 1, None)}
    assert spellings.spelling_variants(words.limit(0)).count() == 0
    assert spellings.word_counts(spark.createDataFrame([], SCHEMA)).count() == 0
