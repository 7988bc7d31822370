"""Corpus operators against brute-force versions on small documents made up for these tests."""

import hashlib
import os
import random
import re
import zlib
from array import array
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm import exact, html_text, licenses, mixture, packing, quality, repeats, shards, simhash, token_files
from panelcast.llm.license_texts import TEXTS
from panelcast.llm.store import new_folder
from panelcast.llm.tokens import TextEncoder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Has columns whose names the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, key long, size long, block string"


def _sentence(rng, n):
    return " ".join(rng.choice(("the", "stone", "river", "über", "a", "walks", "slowly", "under", "cloud", "seven")) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Ordinary texts, exact and near copies, shared passages, and odd rows."""
    rng = random.Random(3)
    passage, base = _sentence(rng, 120), _sentence(rng, 400)
    texts = [_sentence(rng, rng.randint(1, 300)) for _ in range(40)]
    texts += [f"{_sentence(rng, 30)} {passage} {_sentence(rng, 9)}" for _ in range(3)]
    texts += [base, base, base.replace(" ", "\n"), base + " end", "x" * 300_000, "ab" * 500]
    texts += [None, None, "", " \n\t", "a   b \n \n c  ", "\n lead", "naïve 😀 text\x1c", "it's"]
    sources = ["b", "a", None, "ü", ""]
    docs = [(i - 2, t, rng.choice(["en", None]), sources[0] if i % 3 else rng.choice(sources), 1, None, "x") for i, t in enumerate(texts)]
    return docs


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache
def _loaded(name):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(_tokenizer(name))


def _whole_ids(name, text):
    return _loaded(name).encode(text or "", add_special_tokens=False).ids


def test_exact_duplicates(docs, rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    expected = {
        (doc_id, min(g)[1], len(g), doc_id == min(g)[1], hashlib.sha256(body.encode()).hexdigest())
        for body, g in groups.items() for _, doc_id in g}
    # A capacity of two splits the directory many times.
    for capacity in (2, exact.BUCKET_CAPACITY):
        assert {tuple(r) for r in exact.exact_duplicates(docs, capacity=capacity).collect()} == expected
    kept = exact.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(min(g)[1] for g in groups.values())


def test_repeated_rows_leave_one(spark):
    twice = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c"), (None, "c")], "doc_id long, text string")
    assert [r.group_size for r in exact.exact_duplicates(twice).collect()] == [2] * 4
    assert sorted(r.text for r in exact.drop_exact_duplicates(twice).collect()) == ["a b", "c"]


def test_key_filter_misses_no_key(spark):
    keys = spark.range(-3000, 3000).select(F.xxhash64("id").alias("key"), (F.col("id") % 3 == 0).alias("held"))
    found = exact.with_presence(keys, F.col("key"), exact.key_filter(keys.where("held"))).groupBy("held", "maybe_held").count()
    counts = {(r.held, r.maybe_held): r["count"] for r in found.collect()}
    assert counts[True, True] == 2000 and (True, False) not in counts and counts.get((False, True), 0) < 10


def test_texts_without_copies_are_not_shuffled(spark):
    broadcasts = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        # Every tenth text is the same.
        docs = spark.range(0, 400, 1, 4).select(
            F.col("id").alias("doc_id"), F.when(F.col("id") % 10 == 0, "copy").otherwise(F.col("id").cast("string")).alias("text"))
        kept = exact.drop_exact_duplicates(docs).withColumn("part", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcasts)
    assert sorted(r.doc_id for r in kept) == [i for i in range(400) if i % 10 or i == 0]
    assert all(r.part == r.doc_id // 100 for r in kept if r.text != "copy")


def test_near_duplicates(docs, rows):
    prints = {r[0]: simhash.fingerprint(r[1]) for r in rows}
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if bin((prints[a] ^ prints[b]) & (1 << 64) - 1).count("1") <= 2:
                    root[a] = min(root[a], root[b])
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (prints[i], root[i]) for i in prints}
    assert {r.doc_id for r in simhash.drop_near_duplicates(docs).collect()} == set(root.values())


@pytest.mark.parametrize("bits", [2, 3])
def test_close_fingerprints_connect(spark, bits):
    start = 0x0F0F_0000_FFFF_1234
    values = [start, start ^ 0b111, start ^ 0b1, start ^ (0b111 << 40), start ^ (0b11111 << 20)]
    pairs = simhash.close_pairs(spark.createDataFrame([(v,) for v in values], "fingerprint long"), bits).collect()
    linked = {frozenset((p.a, p.b)) for p in pairs}
    assert all(bin(a ^ b).count("1") <= bits for a, b in linked)
    assert (frozenset((start, start ^ (0b111 << 40))) in linked) == (bits == 3)
    assert frozenset((start, start ^ 1)) in linked


def test_repeats(docs, rows):
    length = 400
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    seen = Counter(t[i:i + length] for t in texts.values() for i in range(len(t) - length + 1) if len(t) < 100_000)
    found = {r.doc_id: r for r in repeats.remove_repeats(docs, length).collect()}
    assert len(found) == len(rows)
    for doc_id, text in texts.items():
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if len(text) >= 100_000 or seen[text[i:i + length]] > 1:  # the long text is one letter
                gone[i:i + length] = True
        assert found[doc_id].kept == bytes(np.frombuffer(text, np.uint8)[~gone])
        assert sum(s.end - s.start for s in found[doc_id].spans) == gone.sum()


def test_difference_cover_has_every_distance():
    for most in (1, 13, 100, 200, 400):
        period, cover = repeats.difference_cover(most)
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_token_files(spark, docs, rows):
    path = new_folder(spark, "test-tokens")
    token_files.write_token_files(docs, path, _tokenizer("byte_bpe_50k.json"))
    files = token_files.read_token_files(spark, path)
    start, expected = 0, []
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        ids = array("I", [*_whole_ids("byte_bpe_50k.json", text), 0])
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(tuple(r) for r in token_files.token_index(files).collect()) == expected
    assert token_files.read_token_files(spark, path, F.col("doc_id") == 3).count() == 1


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_agrees_with_whole_texts(name):
    rng, encode = random.Random(5), TextEncoder(_tokenizer(name))
    assert encode.cut
    parts = ["a", "B", "'s", "é", "7", ".", " ", " ", "\n", "\t", "\xa0", "\u2003", "\u3000", "語", "<|endoftext|>", "word", "Word,", " x"]
    texts = ["".join(rng.choice(parts) for _ in range(12)) for _ in range(600)] + [None, ""]
    for _ in range(2):  # the second time all pieces are known
        for text, ids in zip(texts, encode(texts), strict=True):
            assert ids.tolist() == _whole_ids(name, text), repr(text)
    assert encode([]) == []


def test_packing(docs, rows):
    pieces, sequences = defaultdict(dict), defaultdict(dict)
    for r in packing.packed_pieces(docs, _tokenizer("word_bpe_49k.json"), 256).collect():
        pieces[r.doc_id][r.start] = r
        sequences[r.sequence_id][r.offset] = len(r.tokens) // 4
    for doc_id, text, *_ in rows:
        ids = b"".join(p.tokens for _, p in sorted(pieces[doc_id].items()))
        assert list(array("I", ids)) == [*_whole_ids("word_bpe_49k.json", text), 1]
    for held in sequences.values():
        end = 0
        for offset, length in sorted(held.items()):
            assert offset == end and length > 0
            end += length
        assert end <= 256


def test_mixture(docs, rows):
    found = {r.doc_id: r for r in mixture.mixture(docs).collect()}
    sizes, taken = Counter(), Counter()
    for doc_id, text, _, source, *_ in rows:
        r = found[doc_id]
        assert r.size == len(WORD.findall(text or "")) and r.taken <= 3 * r.size
        sizes[source] += r.size
        taken[source] += r.taken
    order = sorted(sizes, key=lambda s: (s is None, s))
    weights = {s: i % 3 + 1 for i, s in enumerate(order)}
    targets, free, rest = {}, set(order), sum(sizes.values())
    while True:
        level = rest / sum(weights[s] for s in free)
        full = {s for s in free if 3 * sizes[s] < level * weights[s]}
        if not full:
            break
        targets |= {s: 3 * sizes[s] for s in full}
        free, rest = free - full, rest - sum(3 * sizes[s] for s in full)
    targets |= {s: level * weights[s] for s in free}
    for doc_id, _, _, source, *_ in rows:
        assert found[doc_id].target == pytest.approx(targets[source])
    assert all(abs(taken[s] - targets[s]) <= 200 for s in order)
    assert {r.doc_id: r.taken for r in mixture.mixture(docs).collect()} == {i: r.taken for i, r in found.items()}
    copies = Counter(r.doc_id for r in mixture.mixed_documents(docs).collect())
    assert copies == {i: r.copies for i, r in found.items() if r.copies}


def test_mixture_over_many_groups(docs, monkeypatch):
    monkeypatch.setattr(mixture, "GROUP_ROWS", 5)
    monkeypatch.setattr(mixture, "FAN_IN", 3)
    found = mixture.mixture(docs).collect()
    assert len(found) == docs.count()
    assert sum(r.taken for r in found) == pytest.approx(sum(r.size for r in found), rel=0.1)


def test_shards(docs, rows):
    files = shards.sharded(docs, 5, bucket_bytes=5_000).collect()
    assert sorted((r.doc_id, r.text or "") for r in files) == sorted((r[0], r[1] or "") for r in rows)
    slots = defaultdict(list)
    for r in files:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    more = {r.doc_id: r.shard for r in shards.sharded(docs, 6).collect()}
    assert all(more[r.doc_id] in (r.shard, 5) for r in files)


def test_quality(spark, docs, rows):
    found = {r.doc_id: r for r in quality.quality(docs).collect()}
    for doc_id, text, *_ in rows:
        words, r, inside = WORD.findall(text or ""), found[doc_id], set()
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        for i in range(len(words) - 7):
            if windows[tuple(words[i:i + 8])] > 1:
                inside.update(range(i, i + 8))
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))
        assert r.base_failed == (len(words) < 20 or 100 * len(inside) > 30 * len(words))


def test_quality_rejects_another_language(spark):
    rng = random.Random(1)
    texts = [_sentence(rng, 80) for _ in range(60)] + [" ".join("".join(rng.choice("qxzjkvw#") for _ in range(7)) for _ in range(80))]
    found = quality.quality(spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id int, text string, lang string"))
    assert [r.doc_id for r in found.where("NOT kept").collect()] == [60]


def test_quality_rejects_menus_and_tables(spark):
    # Made-up words; the last texts stand for menus and a table of numbers.
    rng = random.Random(4)
    words = ["".join(rng.choice("aeinrst") for _ in range(5)) for _ in range(300)]
    texts = [" ".join(rng.choice(words) for _ in range(100)) for _ in range(60)]
    texts += [" | ".join("".join(rng.choice("aeinrst") for _ in range(5)) for _ in range(50)) for _ in range(10)]
    texts.append(" ".join(str(rng.randint(10, 99)) for _ in range(60)))
    found = quality.quality(spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id int, text string, lang string"))
    failed = {r.doc_id: r for r in found.where("NOT kept AND NOT base_failed").collect()}
    assert set(failed) == set(range(60, 71))
    assert failed[60].n_words == 99 and failed[70].log_perplexity is None


def _kneser_ney(texts, order=4):
    """``p(context, character)`` of a modified Kneser-Ney model, from its definition, and the characters it knows."""
    counts = {order: Counter(("\0" * (order - 1) + t)[i:i + order] for t in texts for i in range(len(t)))}
    for k in range(order - 1, 0, -1):
        counts[k] = Counter(run[1:] for run in counts[k + 1])
    held = {}
    for k, runs in counts.items():
        n = Counter(runs.values())
        y = n[1] / (n[1] + 2 * n[2]) if n[1] + n[2] else None
        held[k] = [max(0.0, i - (i + 1) * y * n[i + 1] / n[i]) if y is not None and n[i] else i / 2 for i in (1, 2, 3)]

    def p(context, character):
        k = len(context) + 1
        lower = p(context[1:], character) if context else 1 / len(counts[1])
        around = {run: n for run, n in counts[k].items() if run[:-1] == context}
        if not around:
            return lower
        cuts = {run: min(n, held[k][min(n, 3) - 1]) for run, n in around.items()}
        run = context + character
        return (around.get(run, 0) - cuts.get(run, 0) + sum(cuts.values()) * lower) / sum(around.values())

    return p, list(counts[1]), counts[order]


def test_character_probabilities(spark):
    for texts in (["abracadabra, abracadabra", "abba", "a cab", "bad"], ["abcdefgh"] * 3, ["ab"] * 5 + ["abab", "ba"]):
        p, characters, runs = _kneser_ney(texts)
        for context in {run[:-1] for run in runs}:
            assert sum(p(context, c) for c in characters) == pytest.approx(1)
        docs = spark.createDataFrame([(t, "en") for t in texts], "text string, lang string")
        found = {r.gram & (1 << 64) - 1: (r.n, r.logp) for r in quality.character_model(docs).collect()}
        assert found == {sum(ord(c) << 16 * i for i, c in enumerate(reversed(run))): (n, pytest.approx(np.log(p(run[:-1], run[-1]))))
                         for run, n in runs.items()}


def test_quality_of_repeated_texts(spark):
    text = _sentence(random.Random(9), 40)
    docs = spark.createDataFrame([(i, text, "en") for i in range(3)], "doc_id long, text string, lang string")
    assert [r.kept for r in quality.quality(docs).collect()] == [True] * 3


def test_every_run_has_its_own_probability(spark, monkeypatch):
    rng = random.Random(6)
    texts = ["".join(chr(rng.randint(0x4E00, 0x9FFF)) for _ in range(1000)) for _ in range(30)] + ["a b c " * 9, None]
    docs = spark.createDataFrame([(i, t, "zh" if i % 2 else None) for i, t in enumerate(texts)], "doc_id int, text string, lang string")
    model = quality.character_model(docs)
    runs = {(i % 2, ("\0\0\0" + t)[k:k + 4]) for i, t in enumerate(texts) if t for k in range(len(t))}
    assert model.count() == len(runs)
    # The result is the same whether workers hold all runs, some or none.
    found = []
    for most in (quality.COMMON_RUNS, 20, 0):
        monkeypatch.setattr(quality, "COMMON_RUNS", most)
        found.append({r.doc_id: r.log_perplexity for r in quality.score_documents(docs, model).withColumnRenamed("id", "doc_id").collect()})
    assert found[1] == pytest.approx(found[0]) and found[2] == pytest.approx(found[0])


def test_licenses(spark, docs, rows):
    # Made-up documents around public licence texts.
    mit = "MIT Licence\n\nCopyright (c) 2020 Somebody\n\n" + TEXTS["MIT"].replace("sublicense", "sub-license").upper()
    texts = spark.createDataFrame(
        [(1, mit), (2, "intro\nReleased under the MIT Licence!\nend"), (3, None), (4, "MIT"), (5, TEXTS["ISC"] + " more")],
        "doc_id long, text string")
    found = {r.doc_id: (r.license_id, [tuple(n) for n in r.notices]) for r in licenses.license_scan(texts).collect()}
    assert found == {1: ("MIT", []), 2: (None, [(2, "MIT")]), 3: (None, []), 4: (None, []), 5: (None, [])}
    assert licenses.license_scan(docs).count() == len(rows)


def test_long_licenses_and_lists(spark):
    # Public licence texts with made-up holders.
    from panelcast.llm.license_texts import long_texts

    texts = [(name, text.replace("http:", "https:").replace("[yyyy] [name of copyright owner]", "2020 Somebody")) for name, text in long_texts()]
    assert {name for name, _ in texts} == {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0", "CC0-1.0"}
    bsd = TEXTS["BSD-3-Clause"]
    texts += [("BSD-3-Clause", re.sub(r"(?m)^\d\.", "*", bsd).replace("the copyright holder nor", "Some Company, Inc. nor")),
              ("BSD-3-Clause", " ".join(bsd.split())), (None, texts[0][1] + " and more")]
    found = licenses.license_scan(spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id int, text string"))
    assert {r.doc_id: r.license_id for r in found.collect()} == {i: name for i, (name, _) in enumerate(texts)}


# Made-up pages.
def test_main_text():
    page = """<body class="nav-open"><header>Site</header><nav><a>Home</a></nav><article><header><h1>T &amp; x</h1></header>
        <p>one <i>two</i>\n three<p>four<br>five &lt;b&gt; <span class="ad">buy</span><ul><li>a<li>b</ul><script>"</p>"</script>
        <div class="comments"><p>nice!</div></article><p>outside<footer>f"""
    assert html_text.main_text(page) == "T & x\none two three\nfour five <b>\na\nb"
    assert html_text.main_text(None) == html_text.main_text("<p> </p><") .replace("<", "") == ""


def test_names_leave_the_article_whole():
    wrapped = "<article><div class='content search'><p>body</p><div class='share'>tell</div></div></article>"
    assert html_text.main_text(wrapped) == "body"
    assert html_text.main_text("<article><p>her <b class='related'>kin</b> <span class='related'>ran</span> <span class='ad'>buy</span></p></article>") == "her kin ran"
    comments = f"<article><p>short</p><section class='comments'><p>{'long ' * 50}</p></section></article>"
    assert html_text.main_text(comments) == "short"


def test_slots_of_pages_without_articles(spark):
    """The template alone tells the text, as nothing marks it."""
    rng = random.Random(12)
    bodies = [[_sentence(rng, 12), _sentence(rng, 20)] for _ in range(12)]
    frame = "<html><body><div>Daily Stone</div><div>Home</div><div>Rivers</div>{}<div>All rights kept</div><div>Write to us</div></body></html>"
    rows = [(i, f"http://stone.example/{i}", frame.format("".join(f"<p>{p}</p>" for p in body))) for i, body in enumerate(bodies)]
    found = html_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {i: "\n".join(body) for i, body in enumerate(bodies)}


@pytest.mark.parametrize("page, text", [
    ("<div class='site has-sidebar'><p>story</div><div class='no-sidebar'>end</div>", "story\nend"),
    ("<form class='sidebar'>menu<article><p>story</article></form>", "story"),
    ("<p>a long story</p><aside><article>another</article></aside>", "a long story"),
    ("<article><p>story</article><div class='comments'><article>a much longer answer</article></div>", "story"),
    ("<article><section id='related-work'>a</section><h2 id='social-history'>b</h2><h2 id='navy'>c</h2><section id='search'>d", "a\nb\nc\nd"),
    ("<article>story<div class='x related-posts'>e</div><div id=main-nav>f</div><div class='promo'>g</div><p class='promontory'>h", "story\nh"),
])
def test_only_whole_names_set_aside(page, text):
    assert html_text.main_text(page) == text


def test_template_texts_go(spark):
    pages = [(i, f"http://Site.example/{i}", f"<div>Welcome to us</div><div><p>Story {i} of many</div><div>Call now</div>") for i in range(6)]
    pages += [(7, None, None), (8, "http://other.example/", "<p>Welcome to us")]
    found = html_text.page_texts(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {i: f"Story {i} of many" for i in range(6)} | {7: "", 8: "Welcome to us"}


def test_template_texts_go_from_articles(spark):
    page = "<article><h1>Story {0}</h1><div>Read aloud</div><p>Text {0}</p><div>Send us a tip</div></article><p>Outside"
    pages = [(i, "http://site.example/", page.format(i)) for i in range(6)]
    # A site that repeats one page has nothing but template texts; its article stays whole.
    pages += [(i, "http://same.example/", page.format("x")) for i in range(6, 12)]
    found = html_text.page_texts(spark.createDataFrame(pages, "page_id long, url string, html string"))
    whole = "Story x\nRead aloud\nText x\nSend us a tip"
    assert {r.page_id: r.text for r in found.collect()} == {i: f"Story {i}\nText {i}" for i in range(6)} | dict.fromkeys(range(6, 12), whole)


def test_copies_of_a_page_stay_whole(spark):
    story = "".join(f"<p>Paragraph {k} of the story that all of them tell" for k in range(5))
    page = "<div>Welcome to us</div><div>Call now</div><div>Since 1990</div>{}"
    pages = [(i, "http://same.example/", page.format(story)) for i in range(6)]
    pages += [(i, "http://near.example/", page.format(f"{story}<p>Version {i}")) for i in range(6, 12)]
    # Other pages of the site tell its template from the copies.
    pages += [(i, "http://mixed.example/", page.format(f"{story}<p>Version {i}")) for i in range(12, 32)]
    pages += [(i, "http://mixed.example/", page.format(f"<p>A text of its own, which has the number {i}")) for i in range(32, 36)]
    found = html_text.page_texts(spark.createDataFrame(pages, "page_id long, url string, html string"))
    texts = {r.page_id: r.text for r in found.collect()}
    body = "\n".join(f"Paragraph {k} of the story that all of them tell" for k in range(5))
    assert all(body in texts[i] for i in range(32))
    assert texts[11].endswith("Version 11") and texts[12] == f"{body}\nVersion 12"
    assert texts[32] == "A text of its own, which has the number 32"


def test_empty_tables(spark, empty):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    results = [
        exact.exact_duplicates(empty), exact.drop_exact_duplicates(empty), simhash.near_duplicates(empty), repeats.remove_repeats(empty),
        packing.packed_pieces(empty, _tokenizer("word_bpe_49k.json")), mixture.mixture(empty), mixture.mixed_documents(empty),
        shards.sharded(empty, 3), quality.quality(empty), quality.keep_good_documents(empty), licenses.license_scan(empty),
        html_text.page_texts(pages)]
    path = new_folder(spark, "test-tokens")
    token_files.write_token_files(empty, path, _tokenizer("byte_bpe_50k.json"))
    results.append(token_files.token_index(spark.read.schema("doc_id long, part int, first long, tokens array<int>").orc(path)))
    assert [r.count() for r in results] == [0] * len(results)


def test_pipeline_keeps_good_documents(spark, scratch):
    import corpus_pipeline

    rng = random.Random(2)
    words = ["".join(rng.choice("aeinrst") for _ in range(5)) for _ in range(300)]
    texts = [" ".join(rng.choice(words) for _ in range(100)) for _ in range(30)]
    rows = [(i, t, "en", "only", len(t)) for i, t in enumerate([*texts, texts[0], "too short"])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(range(30))
