"""Runs of repeated words against a plain search.  All texts here are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from barsmith.llm import periodic


def plain_runs(words, least=12):
    """Longest stretches of every period, without those that have a smaller one."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(least, 2 * period):
                    found.setdefault((start, i - start), period)
                start = i - period + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def drawn_words(draw):
    words = []
    for _ in range(draw.randint(0, 5)):
        piece = [f"w{draw.randrange(draw.choice([1, 2, 3, 50]))}" for _ in range(draw.randint(1, 14))]
        words += piece * draw.choice([1, 1, 2, 3, 7]) + piece[: draw.randint(0, len(piece))]
    return words


@pytest.mark.parametrize("least", [1, 2, 12])
def test_runs_match_a_plain_search(least):
    draw = random.Random(7)
    for _ in range(300):
        letters = [int(word[1:]) for word in drawn_words(draw)]
        if letters:
            assert list(map(tuple, periodic.find_runs(letters, least).tolist())) == plain_runs(letters, least)


@pytest.mark.parametrize("documents", [512, 7])
def test_collapsed_texts(spark, monkeypatch, documents):
    monkeypatch.setattr(periodic, "DOCUMENTS", documents)
    draw = random.Random(8)
    rows = [(i, draw.choice([" ", "\n", " \x0b"]).join(drawn_words(draw))) for i in range(400)]
    rows += [(500, None), (501, ""), (502, " \n"), (503, "no no " * 3000), (None, "é\x1f é\x1f " * 9), (3, rows[3][1]), (504, "a " * 11), (505, "a " * 12)]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, runs string").repartition(3)
    expected = []
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected.append((doc, runs, " ".join(w for i, w in enumerate(words) if i not in gone)))
    found = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic.collapse_runs(docs).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
