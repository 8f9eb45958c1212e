"""Spelling variants against all edits of every word.  All texts here are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from barsmith.llm import spelling


def plain_groups(texts, ratio=10):
    words = Counter()
    for text in texts:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words.update(w for w in re.findall("[A-Za-zÀ-ÿ]+", lowered) if len(w) >= 7)
    words = {w: n for w, n in words.items() if n >= 2}
    letters = sorted({c for w in words for c in w})
    forms, near = {}, {}
    for word in words:
        ends = range(len(word) + 1)
        edits = {word[:i] + c + word[i:] for i in ends for c in letters} | {word[:i] + c + word[i + 1 :] for i in ends[:-1] for c in ["", *letters]}
        near[word] = sorted((edits - {word}) & words.keys(), key=lambda w: (-words[w], w))
        forms[word] = next((w for w in near[word][:1] if words[w] >= ratio * words[word]), None)
    for word, n in words.items():
        root = word
        while forms[root]:
            root = forms[root]
        yield word, forms[word], root, n, len(near[word]), words.get(forms[word])


@pytest.mark.parametrize("crowd, cells", [(512, 1 << 20), (4, 7)])
def test_groups_match_all_edits(spark, monkeypatch, crowd, cells):
    monkeypatch.setattr(spelling, "CROWD", crowd)
    monkeypatch.setattr(spelling, "CELLS", cells)
    draw = random.Random(5)
    stems = ["aaaaaaa", "abababab", "Straßenbahn", "étéétéété", "Überraschung", "banananana", *("".join(draw.choices("abé", k=draw.randint(7, 12))) for _ in range(60))]

    def changed(word):
        for _ in range(draw.choice([0, 0, 1, 1, 2])):
            i = draw.randrange(len(word))
            word = word[:i] + draw.choice(["", "a", "b", "ab", word[i] * 2]) + word[i + draw.randint(0, 1) :]
        return word

    texts = [" ".join(changed(draw.choice(stems[: draw.choice([4, 66])])) for _ in range(60)) for _ in range(120)]
    texts += [None, "", "1 ×÷×÷×÷× short Words-only", "aaaaaaa " * 4000, "aaaaaab " * 300, "aaaaabb " * 20, "aaaabbb", "aaaabbb"]
    docs = spark.createDataFrame([(text, "w", 1) for text in texts], "text string, word string, n int").repartition(3)
    found = [tuple(r) for r in spelling.group_spellings(docs).collect()]
    assert sorted(found) == sorted(plain_groups(texts))
    assert any(root not in (word, form) for word, form, root, *_ in found)


def test_no_words(spark):
    assert spelling.group_spellings(spark.createDataFrame([(None,)], "text string")).count() == 0
