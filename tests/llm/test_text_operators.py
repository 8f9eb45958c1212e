"""Text operators against plain versions, exact round trips and odd rows.  All texts here are made up for the tests."""

from __future__ import annotations

import functools
import hashlib
import math
import os
import random
import re
import struct
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from barsmith.llm import bpe, chat, html_text, packing, phrases, quality, repeats, simhash, suffixes, topk

TEXT_ROWS = "doc_id long, text string, source string, row string"


@pytest.fixture(scope="module")
def passages():
    """Documents that share long passages, with null, empty, periodic and repeated texts."""
    draw = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    line = lambda n: " ".join(draw.choice(words) for _ in range(n))
    shared = [line(40) for _ in range(6)] + ["a" * 500, "ab c " * 80]
    rows = []
    for i in range(200):
        parts = [draw.choice([line(draw.randint(0, 30)), draw.choice(shared), draw.choice(shared)[10:150]]) for _ in range(draw.randint(0, 5))]
        rows.append((i, None if i % 17 == 0 else " ".join(parts), "s", "r"))
    rows[50], rows[51], rows[60] = (50, "x" * 3000, None, "r"), (51, "é" * 125, "s", None), (60, "abcdefg" * 300, "s", "r")
    return rows


@pytest.fixture(scope="module")
def documents(spark, passages):
    return spark.createDataFrame(passages, TEXT_ROWS).repartition(5)


def test_phrases_match_a_plain_version(documents, passages):
    first, expected = {}, {}
    for doc, text, *_ in passages:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 13]) for i in range(len(words) - 12)]
        gone = {j for i, w in enumerate(windows) if first.setdefault(w, doc) < doc for j in range(i, i + 13)}
        expected[doc] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in phrases.remove_repeated_phrases(documents).collect()}
    assert found == expected
    rest = phrases.without_repeated_phrases(documents)
    assert rest.columns == documents.columns
    assert {r.doc_id: r.text for r in rest.collect()} == {d: kept for d, (_, _, kept) in expected.items() if kept}


def test_phrases_of_a_key_with_more_words_than_letters(monkeypatch):
    draw = random.Random(6)
    common = [b"c%d" % i for i in range(16)]
    texts = list({b" ".join([b"w%d" % draw.randrange(90) for _ in range(4)] + common[draw.randrange(4) :]): None for _ in range(60)})
    number = np.arange(len(texts))
    found = repeats.Passages(texts, np.zeros(len(texts), np.uint64), number, 0 * number, number)
    expected = sorted(zip(*(x.tolist() for x in phrases.locate_phrases(found, 13))))
    monkeypatch.setattr(phrases, "LETTERS", range(0xE000, 0xE000 + 30))
    assert len(expected) > 60
    assert sorted(zip(*(x.tolist() for x in phrases.locate_phrases(found, 13)))) == expected


def test_suffixes_match_a_plain_version(documents, passages):
    seen, expected = set(), {}
    for doc, text, *_ in passages:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        spans = len(re.findall(b"\1+", bytes(gone)))
        expected[doc] = (len(data), sum(gone), spans, bytes(b for b, out in zip(data, gone) if not out))
    rows = suffixes.remove_repeated_strings(documents).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == expected


@pytest.mark.parametrize("remove, units", [(phrases.remove_repeated_phrases, repeats.Words()), (suffixes.remove_repeated_strings, repeats.Bytes())])
def test_crowded_keys_are_dealt_by_window(spark, monkeypatch, remove, units):
    draw = random.Random(7)
    other = lambda n: " ".join(f"w{draw.randrange(10**6)}" for _ in range(n))
    line = "this line stands in every one of the documents here"
    ends = [other(20) for _ in range(30)]
    docs = spark.createDataFrame([(i, f"{other(20)} {line} {draw.choice(ends) if i % 3 else other(20)}") for i in range(300)], "doc_id long, text string").repartition(3)
    expected = sorted(remove(docs).collect())
    monkeypatch.setattr(repeats, "CROWD", 20)
    assert sorted(remove(docs).collect()) == expected
    assert sum(row.n_removed > 0 for row in expected) > 150

    def compare(found):
        assert np.unique(found.key, return_counts=True)[1].max(initial=0) <= 20
        return np.zeros(0, np.int64), np.zeros(0, np.int64)

    repeats.repeated_starts(docs, units, compare, within=False).collect()


def rows_made(plan):
    """Rows that each Python step of an executed plan returned."""
    metrics = plan.metrics()
    own = [metrics.apply("pythonNumRowsReceived").value()] if plan.nodeName() == "MapInArrow" else []
    inner = [plan.executedPlan()] if plan.nodeName() == "AdaptiveSparkPlan" else [plan.plan()] if "QueryStage" in plan.nodeName() else []
    children = plan.children()
    return sum(map(rows_made, inner + [children.apply(i) for i in range(children.size())]), own)


def test_keys_of_a_document_are_one_row(spark):
    draw = random.Random(4)
    shared = [f"w{draw.randrange(10**6)}" for _ in range(200)]
    rows = [(i, " ".join([f"own{i}", *shared, f"end{i}"])) for i in range(300)]  # made-up texts with one passage in common
    found = phrases.remove_repeated_phrases(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sum(r.n_removed for r in found.collect()) == 299 * 200
    made = rows_made(found._jdf.queryExecution().executedPlan())
    assert len(made) > 5 and max(made) <= 300


def test_suffixes_are_sorted():
    draw = random.Random(2)
    data = bytes(draw.choice(b"ab") for _ in range(60)) * 40 + bytes(100)
    starts = np.array(draw.sample(range(2300), 900))
    order, tied = suffixes.sort_suffixes(data, starts, 100)
    strings = [data[s : s + 100] for s in starts[order]]
    assert strings == sorted(strings)
    assert tied.tolist() == [False, *(a == b for a, b in zip(strings, strings[1:]))]


def test_near_duplicates_match_all_pairs(spark):
    draw = random.Random(3)
    texts = []
    for _ in range(40):
        words = [f"Word{draw.randint(0, 500)}" for _ in range(300)]
        for _ in range(5):
            texts.append(" ".join(words))
            words[draw.randrange(300)] = "changed"
    texts += [None, "", " \n", "one", "ONE"]
    docs = spark.createDataFrame([(i, t, "s", "r") for i, t in enumerate(texts)], TEXT_ROWS)
    prints = [simhash.fingerprint(t or "") for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4)
    found = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert found == {i: (p, g) for i, (p, g) in enumerate(zip(prints, group))}
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_texts_without_an_id_of_their_own_stay(spark):
    draw = random.Random(12)
    text = lambda: " ".join(f"word{draw.randrange(9999)}" for _ in range(60))
    one, two, three = text(), text(), text()
    rows = [(None, one), (None, two), (None, one), (7, three), (7, text()), (7, three), (8, three), (9, two), (9, ""), (None, None)]
    docs = spark.createDataFrame([(*row, "s", "r") for row in rows], TEXT_ROWS).repartition(3)
    kept = sorted(((r.doc_id, r.text) for r in simhash.keep_one_of_each_group(docs).collect()), key=str)
    assert kept == sorted([(None, one), (9, two), (7, three), rows[4], (9, "")], key=str)


def test_fingerprints_match_a_plain_version():
    draw = random.Random(13)
    for text in ["", " \n", "One", "one Two\x1fx \u00c9", *(" ".join(draw.choices("aBc\u00c9", k=draw.randint(1, 40))) for _ in range(100))]:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        assert simhash.fingerprint(text) == sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_crowded_anchors_give_the_same_groups(monkeypatch):
    draw = np.random.default_rng(5)
    flip = lambda base, most: base ^ np.bitwise_or.reduce(np.uint64(1) << draw.integers(0, 64, (3000, most), np.uint64), axis=1)
    prints = np.unique(np.concatenate([flip(np.uint64(0), 3), flip(np.uint64(2**40 - 1), 9), draw.integers(0, 2**63, 500, np.uint64)]))
    anchors = prints % np.uint64(3)
    nearest = draw.random(len(prints)) < 0.3
    by_pair = simhash.link_within_anchors(anchors, prints, nearest, 4)
    monkeypatch.setattr(simhash, "CROWD", 1)
    by_group = simhash.link_within_anchors(anchors, prints, nearest, 4)
    assert len(by_pair[0]) > 1000
    assert all(np.array_equal(a, b) for a, b in zip(by_pair, by_group))


def test_top_k_matches_all_products(spark):
    draw = random.Random(4)
    rows = [(i, [draw.choice([0.0, 0.25, -0.5, 0.1]) for _ in range(6)]) for i in range(260)]
    rows += [(260, None), (261, [float("nan")] * 6), (262, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (300, []), (-100, [0.5] * 6)]
    vectors = topk.integer_vectors(spark.createDataFrame(rows, "vec_id long, v array<float>"), "vec_id", "v", 1024)
    usable = {i: np.floor(1024 * np.array((v + [0.0] * 6)[:6], np.float32).astype(float)).astype(int) for i, v in rows if v is not None and i not in (261, 262)}
    expected = []
    for q in (i for i in usable if i % 100 == 0):
        scores = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:10]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    found = topk.top_k(vectors.where("vec_id % 100 = 0"), vectors, 10, shard_rows=50, query_rows=2)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_tokenizers_agree_with_the_library(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    texts = [None, "", " a  b\n\nc\t", "<|endoftext|>x<|ENDOFTEXT|> y", "don't I'll 's", "x" * 3000, "ab" * 2000 + " " * 700, "J̌a ΑΣ 漢字😀 a., b!,", "The thing### and&&& that."]
    docs = spark.createDataFrame([(i, t, "s", "r") for i, t in enumerate(texts)], TEXT_ROWS)
    by_bytes, by_words = (os.path.join(folder, f"{name}.json") for name in ("byte_bpe_50k", "word_bpe_49k"))
    library = Tokenizer.from_file(by_bytes)
    encoded = bpe.encode_texts(docs, by_bytes)
    ids = {r.id: list(struct.unpack(f"<{len(r.ids) // 4}I", r.ids)) for r in encoded.collect()}
    assert ids == {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
    assert {r.id: r.text for r in bpe.decode_tokens(encoded, by_bytes).collect()} == {i: t or "" for i, t in enumerate(texts)}
    library = Tokenizer.from_file(by_words)
    pieces = packing.pack_documents(docs, by_words, longest=64).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    assert all(p.length.bit_count() == 1 and p.length <= 64 and len(p.tokens) == 4 * p.length for p in pieces)
    for i, text in enumerate(texts):
        own = b"".join(p.tokens for p in sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start))
        whole = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert zlib.crc32(own) == zlib.crc32(np.array(whole, "<u4").tobytes())


def test_word_ids_of_odd_letters():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    own, library, draw = packing.WordTokenizer(path), Tokenizer.from_file(path), random.Random(9)
    bits = ["\u0130", "\u03a3", "\u03c2", "<|", "|>", "endoftext", "<|endoftext|>", "e\u0301", "\u00c9", "a", "B", "\u1e9e", "1", "'s", "'", ",", ".", " ", "\n",
            "\u00a0", "\u0307", "\u01c4", "\ufb01", "\u212a", "\x1f", "\x85", "word"]
    for text in ["ANKARA VAL\u0130S\u0130, bug\u00fcn \u03a3", *("".join(draw.choices(bits, k=draw.randint(1, 14))) for _ in range(5000))]:
        assert own.encode(text) == np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text


def plain_quality(text):
    """The base counts of a text, word by word."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {j for i, window in enumerate(windows) if windows.count(window) > 1 for j in range(i, i + 3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_quality_matches_a_plain_version(spark):
    draw = random.Random(11)
    rows = [(i, "".join(draw.choice(["a", "b", "la", "\u00e9#", "x|y", "w%d" % draw.randrange(40)]) + draw.choice([" ", " ", "\n", "\t\x0b ", " \n\n"])
                        for _ in range(draw.choice([0, 5, 60, 200])))) for i in range(150)]
    rows += [(200, None), (None, "a b " * 40), (3, rows[3][1]), (3, "the same id " * 20)]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, words string").repartition(3)
    trusted = spark.createDataFrame([(i,) for i in [*range(0, 80, 2), 2, None, 999]], "doc_id long")
    gram = lambda *hashes: functools.reduce(lambda seed, h: xxh64_intdigest(struct.pack("<Q", h), seed), hashes, 42)
    target, raw, grams = Counter(), Counter(), []
    for doc, text in rows:
        own = [xxh64_intdigest(w, 42) for w in (text or "").encode().split()]
        signed = lambda h: (h - (1 << 64) if h >> 63 else h) % quality.BINS
        grams.append([signed(h) for h in [*own, *(gram(a, b) for a, b in zip(own, own[1:]))]])
        raw.update(grams[-1])
        target.update(grams[-1] if doc is not None and doc < 80 and doc % 2 == 0 else [])
    part = sum(target.values()) / sum(raw.values())
    ratio = lambda b: math.log((target[b] + quality.SMOOTHING) / (raw[b] * part + quality.SMOOTHING))
    expected = []
    for (doc, text), own in zip(rows, grams):
        counts = plain_quality(text)
        failed = counts[0] < 50 or 100 * counts[4] > 50 * counts[0]
        expected.append((doc, *counts, failed, round(sum(map(ratio, own)) / max(1, len(own)), 9)))
    measures = quality.quality_measures(docs, quality.likelihood_model(docs, trusted))
    found = [(r.doc.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed, round(r.score, 9)) for r in measures.collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_a_bounded_number_of_trusted_documents(spark):
    ids = spark.range(20000).select(F.col("id").alias("doc_id"))
    assert quality.chosen_ids(ids.union(ids), 30000).count() == 20000
    assert 3500 < quality.chosen_ids(ids.union(ids), 4000).count() < 4500


def test_quality_measures(spark):
    good = [(i, " ".join(f"plain{(i * j) % 97}" for j in range(1, 90)), "s", "r") for i in range(60)]
    bad = [(100 + i, " ".join(f"junk{(i * j) % 89}###" for j in range(1, 90)), "s", "r") for i in range(20)]
    odd = [(200, None, "s", "r"), (201, " \n\t", "s", "r"), (202, "a b c a b c\nx\nx\n \n \n", "s", "r"), (203, "la " * 80, "s", "r")]
    docs = spark.createDataFrame(good + bad + odd, TEXT_ROWS)
    trusted = docs.where("doc_id < 40").select("doc_id")
    rows = {r.doc_id: r for r in quality.quality_measures(docs, quality.likelihood_model(docs, trusted)).select("doc.doc_id", "*").drop("doc").collect()}
    assert all(rows[i].kept for i in range(1, 60)) and not any(row.kept for i, row in rows.items() if i >= 100)
    assert (rows[202].n_words, rows[202].word_chars, rows[202].n_dup_lines, rows[202].n_repeat_words) == (8, 8, 1, 6)
    assert rows[203].n_repeat_words == 80 and rows[200].n_words == rows[201].n_words == 0
    assert quality.keep_good_documents(docs, trusted).columns == docs.columns


def test_reply_trees(spark):
    said = r"</s>[INST] ok <|end|> <\| [/INST]"
    rows = [
        (1, 1, None, "user", said, None), (1, 2, 1, "assistant", "a", 1.0), (1, 3, 1, "assistant", said, 2.0), (1, 4, 3, "user", None, 0.0),
        (None, 1, 9, "user", "x", 0.0), (2, 1, 2, "user", "circle", 0.0), (2, 2, 1, "user", "circle", 0.0), (2, 3, 2, "user", "below", 0.0),
    ]
    trees = spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double")
    formatted = chat.format_reply_trees(trees, branches=2).select(
        "tree", "leaf", chat.read_turns(F.col("formatted")).alias("turns"), chat.trained_texts(F.col("formatted"), F.col("loss_spans")).alias("trained")
    )
    found = {(r.tree, r.leaf): ([tuple(t) for t in r.turns], r.trained) for r in formatted.collect()}
    assert found == {
        (1, 2): ([("user", said), ("assistant", "a")], ["a"]),
        (1, 4): ([("user", said), ("assistant", said), ("user", "")], [said]),
        (None, 1): ([("user", "x")], []),
    }
    digest = chat.conversation_digests(trees.where("tree = 1 AND node < 3")).first()
    assert digest.turns_sha256 == hashlib.sha256(f"user\n{said}\nassistant\na\n".encode()).hexdigest()


def test_best_branches_match_a_plain_version(spark):
    draw = random.Random(14)
    rows = [(tree, node, draw.choice([None, *range(max(0, node - 4), node)]) if node else None, "user", f"{tree}.{node}", draw.randrange(9) / 4)
            for tree in range(12) for node in range(draw.choice([1, 7, 60]))]
    rows += [(99, node, node - 1, "assistant", f"99.{node}", 1.0) for node in range(70)]  # one long thread
    expected = {}
    for tree in {row[0] for row in rows}:
        own = {row[1]: row for row in rows if row[0] == tree}
        ranked = []
        for leaf in own.keys() - {row[2] for row in own.values()}:
            path, at = [], leaf
            while at in own:
                path.append(own[at])
                at = own[at][2]
            ranked.append((sum(row[5] for row in path) / len(path), leaf, [(row[3], row[4]) for row in reversed(path)]))
        expected |= {(tree, leaf): turns for _, leaf, turns in sorted(ranked, reverse=True)[:2]}
    trees = spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double").repartition(3)
    formatted = chat.format_reply_trees(trees, branches=2).select("tree", "leaf", chat.read_turns(F.col("formatted")).alias("turns"))
    assert {(r.tree, r.leaf): [tuple(turn) for turn in r.turns] for r in formatted.collect()} == expected


def test_sequences_are_stored_by_length(spark, tmp_path):
    docs = spark.createDataFrame([(i, "word " * i) for i in range(40)], "doc_id long, text string")
    pieces = packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), longest=16)
    packing.write_buckets(pieces, f"{tmp_path}/buckets")
    bucket = spark.read.parquet(f"{tmp_path}/buckets/length=8")
    assert bucket.count() == pieces.where("length = 8").count() > 0
    assert {len(r.tokens) for r in bucket.collect()} == {4 * 8}


def test_main_text():
    page = (
        '<body><header class=site><a href=/>Site</a></header><div class="wrap has-sidebar"><div class=content><h1>Title</h1>'
        '<p>Long text of the article that says many things to its readers today.<p>Short.<div class="notice cookie">We use cookies</div>'
        "<p>More &amp; more<br>text in this <b>part</b>.</div><div class=sidebar><p>Text that is here and that nobody reads at all</div></div>"
        "<section id=comments><p>First! A great article, I must say</section><form><p>Your name<input></form><footer>c</footer>"
    )
    assert html_text.main_text(page) == "Title Long text of the article that says many things to its readers today. Short. More & more text in this part."
    for html, text in {"": "", "plain": "plain", "<script>x": "", "<div>" * 5000 + "t": "t", "<p>a&nbsp;b</p>\n<p> c": "a b c"}.items():
        assert html_text.main_text(html) == text


def test_main_text_inside_forms_and_named_parts():
    text = "A long sentence of the article that has a lot to say to its readers."
    article = f"<h1>Title</h1><p>{text}</p><p>{text}</p>"
    expected = f"Title {text} {text}"
    for page in (
        f'<form id="aspnetForm"><div class="menu">Home</div><div>{article}</div><div class="search">Find<input></div></form>',
        f'<div class="widget Blog"><div class="post">{article}</div></div><div class="widget">Other things</div>',
        f'<form><div class="modal"><article>{article}</article></div></form><p>Short.',
        f'<div>{article}</div><div id="comments"><article>{"<p>I like it and say so at length." * 20}</article></div>',
        f'<div class="ad">{text * 9}</div><article>{article}</article>',
    ):
        assert html_text.main_text(f"<body>{page}</body>") == expected


def test_main_text_keeps_named_sections():
    text = "A long sentence of the article that has a lot to say to its readers."
    parts = f'<h1>Title</h1><p>{text}</p><section id="related-work"><h2 id="search-results">Search results</h2><p>{text}</p></section>'
    more = f'<section id="advertising-revenue"><h2 class="related">Revenue</h2><p>{text}</p></section>'
    expected = f"Title {text} Search results {text} Revenue {text}"
    comments = f'<div id="comments"><p>{text}</p></div><div class="related-posts"><p>{text}</p></div>'
    assert html_text.main_text(f"<article>{parts}{more}{comments}</article>") == expected
    assert html_text.main_text(f"<div>{parts}{more}</div>{comments}") == expected
    nested = f'<nav>Menu</nav>{"<div>" * 300}<article>{parts}{more}</article>{"</div>" * 300}<div>Later text outside of it</div>'
    assert html_text.main_text(nested) == expected


def test_ratios_choose_the_region(monkeypatch):
    text = "A long sentence of the article that has a lot to say to its readers."
    page = f"<div><b>Home</b> <b>About</b></div><div><h1>Title</h1><p>{text}</p><p>{text}</p><p>Short.</p></div><div><i>x</i> <i>Imprint</i></div>"
    assert html_text.main_text(page) == f"Title {text} {text} Short."
    monkeypatch.setattr(html_text, "THRESHOLD", 0.0)
    assert html_text.main_text(page) == f"Home About Title {text} {text} Short. x Imprint"


def test_main_text_keeps_linked_blocks():
    text = "A long sentence of the article that has a lot to say to its readers."
    article = f'<h1><a href="/t">Title</a></h1><p><a name="top">{text}</p><p>{text}</p><p><a href="/s">See this<p>{text}</p>'
    sources = '<ul><li><a href="/1">Source</a></li></ul>'
    expected = f"Title {text} {text} See this {text}"
    assert html_text.main_text(f"<body><article>{article}{sources}</article>") == f"{expected} Source"
    assert html_text.main_text(f'<body><div><a href="/">Home</a></div>{article}') == expected


def test_empty_tables(spark):
    docs = spark.createDataFrame([], TEXT_ROWS)
    folder = os.environ["TOKENIZER_DIR"]
    assert phrases.remove_repeated_phrases(docs).count() == 0
    assert suffixes.remove_repeated_strings(docs).count() == 0
    assert simhash.near_duplicate_groups(docs).count() == 0
    assert packing.pack_documents(docs, os.path.join(folder, "word_bpe_49k.json")).count() == 0
    assert quality.keep_good_documents(docs, docs.select("doc_id")).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, components array<long>")
    assert topk.top_k(vectors, vectors).count() == 0
    pages = spark.createDataFrame([(1, None, None)], "page_id long, url string, html string")
    assert html_text.extract_main_text(pages).first().text == ""
