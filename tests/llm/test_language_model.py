"""The trigram model against plain counts.  All texts here are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from barsmith.llm import language_model
from barsmith.llm.elias_fano import EliasFano


def test_elias_fano_reads_back_and_finds():
    draw = random.Random(3)
    for size, top in ((0, 1), (1, 5), (1, 1 << 60), (50, 60), (3000, 1 << 20), (3000, 1 << 40), (2000, 2500)):
        values = np.array(sorted(draw.sample(range(top), size)), np.int64)
        for stored in (EliasFano.encode(values), EliasFano.from_bytes(EliasFano.encode(values).to_bytes())):
            assert stored.decode().tolist() == values.tolist()
            assert stored[np.arange(size)].tolist() == values.tolist()
            asked = np.array([*values.tolist(), *(draw.randrange(2 * top) for _ in range(500))], np.int64)
            place = {v: i for i, v in enumerate(values.tolist())}
            assert stored.find(asked).tolist() == [place.get(v, -1) for v in asked.tolist()]
    repeated = np.array([0, 0, 3, 3, 3, 900])
    assert EliasFano.encode(repeated).decode().tolist() == repeated.tolist()


def plain_scores(rows):
    """Contract columns and model score of each row, from dictionaries of counts."""
    texts = [[*(w for w in re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()), b""] for _, text, _ in rows]
    one, two, three = Counter(), Counter(), Counter()
    for tokens, (_, _, held) in zip(texts, rows):
        if not held:
            one.update(tokens)
            two.update(zip([b"", *tokens], tokens))
            three.update(zip([b"", *tokens], tokens, tokens[1:]))
    total, distinct = sum(one.values()), len(one)
    weight = lambda c, scale: 1 / (1 + (c / scale) ** 0.3)
    for tokens, (doc, _, held) in zip(texts, rows):
        base = [(one[t] + 0.5) / (total + 0.5 * (distinct + 1)) for t in tokens]
        score = 0.0
        for i, token in enumerate(tokens):
            before = tokens[i - 1] if i else b""
            w = weight(one[before], 1000)
            p = w * base[i] + ((1 - w) * two[before, token] / one[before] if one[before] else 0)
            if i and (seen := two[tokens[i - 2] if i > 1 else b"", before]):
                w = weight(seen, 10)
                p = w * p + (1 - w) * three[tokens[i - 2] if i > 1 else b"", before, token] / seen
            score += math.log10(p)
        yield doc, bool(held), len(tokens), sum(one[t] > 0 for t in tokens), total, sum(map(math.log10, base)), score


@pytest.mark.parametrize("block", [1 << 21, 60])
def test_scores_match_plain_counts(spark, monkeypatch, block):
    draw = random.Random(4)
    words = ["the", "The", "of", "Émile", "émile", *(f"w{i}" for i in range(40))]
    rows = [(i, " ".join(draw.choices(words, k=draw.randint(0, 40))), i % 4 == 1) for i in range(120)]
    rows += [(200, None, False), (201, "", True), (202, "\x0b of\x1fthe  of", None), (3, rows[3][1], False), (None, "new words of the", True),
             (203, "of the " * 700, False)]
    monkeypatch.setattr(language_model, "BLOCK", block)
    docs = spark.createDataFrame([(*row, "kept out") for row in rows], "doc_id long, text string, held boolean, held_out string").repartition(3)
    found = sorted(map(tuple, language_model.score_texts(docs, F.col("held")).collect()), key=str)
    for a, b in zip(found, sorted(plain_scores(rows), key=str), strict=True):
        assert a[:5] == b[:5]
        assert a[5] == pytest.approx(b[5], rel=1e-9)
        assert a[6] == pytest.approx(b[6], abs=1e-3 * a[2])


def test_no_texts(spark):
    assert language_model.score_texts(spark.createDataFrame([], "doc_id long, text string"), F.lit(False)).count() == 0
