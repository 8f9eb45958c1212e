"""Licence scans against a plain version.  All files here are made up for the tests."""

from __future__ import annotations

import math
import random
import re
import textwrap
from collections import Counter

import pytest
from pyspark.sql import functions as F

from barsmith.llm import licenses

FILES = "path string, text string, license string, file string"


def _words(text):
    return [w for w in re.split(r"[\x00-/:-@\[-`{-\x7f]+", text.lower()) if w]


def _notices(texts, templates, threshold):
    """Every passage of every text against every template, word by word."""
    seen = Counter(w for text in texts for w in set(_words(text or "")))
    rarity = lambda w: 1 + math.log((1 + len(texts)) / (1 + seen[w]))
    vector = lambda words: {w: n * rarity(w) for w, n in Counter(words).items()}
    length = lambda v: math.sqrt(sum(x * x for x in v.values()))
    known = [(name, vector(_words(text))) for name, text in templates]
    for text in texts:
        found = set()
        blocks = re.split(r"\n[\x00-/:-@\[-`{-\x7f]*\n|(?<=[.!?])[ \t\r\n]+", text or "")
        for passage in re.split(r"\n|(?<=[.!?;])[ \t\r]+", text or "") + blocks:
            own = vector(_words(passage))
            if own:
                cosines = [(-sum(x * v.get(w, 0) for w, x in own.items()) / length(own) / length(v), name) for name, v in known]
                if min(cosines)[0] <= -threshold:
                    found.add(min(cosines)[1])
        yield sorted(found)


def test_notices_match_a_plain_version(spark):
    draw = random.Random(5)
    templates = [*licenses.NOTICES.items(), *licenses.STANDARD_TEXTS]
    words = sorted({w for _, text in templates for w in _words(text)}) + [f"w{i}" for i in range(200)]
    texts = [None, "", " \n.", "All rights reserved. " * 300]
    for _ in range(300):
        notice = draw.choice(templates)[1].split(" ")
        for _ in range(draw.randint(0, 4)):
            notice[draw.randrange(len(notice))] = draw.choice(words)
        lines = [" ".join(draw.choice(words) for _ in range(draw.randint(0, 12))) for _ in range(3)]
        texts.append(draw.choice(["\n", ". "]).join([*lines, " ".join(notice)]))
    files = spark.createDataFrame([(f"f{i}", text, None, None) for i, text in enumerate(texts)], FILES)
    model = licenses.license_model(files, licenses.notice_templates(spark))
    found = {r.path: r.notices for r in licenses.find_notices(files, model).collect()}
    expected = list(_notices(texts, templates, licenses.THRESHOLD))
    assert found == {f"f{i}": names for i, names in enumerate(expected)}
    assert 50 < sum(map(bool, expected)) < 290


def test_standard_texts_over_several_lines(spark):
    wrap = lambda text, mark: "".join(f"{mark}{line}\n" for line in textwrap.wrap(text, 60))
    rows = [
        (f"{name}/{i}.c", f"/*\n * Copyright 2020 the authors\n *\n{wrap(text, ' * ')} *\n */\nint main;", None, None)
        for i, (name, text) in enumerate(licenses.STANDARD_TEXTS)
    ]
    rows += [("MIT/LICENSE", "MIT License\n\nCopyright (c) 2020 the authors\n", None, None), ("MIT/x", "plain", None, None)]
    files = spark.createDataFrame(rows, FILES)
    result = licenses.scan_licenses(files, licenses.notice_templates(spark)).select("file.path", "licenses").collect()
    assert {r.path: r.licenses for r in result} == {path: [path.split("/")[0]] for path, *_ in rows}


def test_files_take_the_nearest_licence(spark):
    mit, gpl = licenses.NOTICES["MIT"], licenses.NOTICES["GPL-3.0"]
    rows = [
        ("LICENSE", mit), ("top.txt", None), ("a/x/y.txt", "plain text"), ("a/LICENSE.md", gpl), ("a/own.txt", f"text\n{mit}"),
        ("a/x/y.txt", "plain text"), ("b/COPYING-1", gpl), ("b/COPYING-2", mit), ("b/c/d/e", ""), ("ab/f", "x"), ("q/licence", "ask me"), ("q/r/s", "x"),
        (None, "x"),
    ]
    files = spark.createDataFrame([(p, t, "own column", "f") for p, t in rows], FILES)
    result = licenses.scan_licenses(files, licenses.notice_templates(spark))
    found = sorted((r.file.path or "", r.licenses, r.covered_by) for r in result.collect())
    assert found == sorted([
        ("LICENSE", ["MIT"], "LICENSE"), ("top.txt", ["MIT"], ""), ("a/x/y.txt", ["GPL-3.0"], "a"), ("a/x/y.txt", ["GPL-3.0"], "a"),
        ("a/LICENSE.md", ["GPL-3.0"], "a/LICENSE.md"), ("a/own.txt", ["MIT"], "a/own.txt"), ("b/COPYING-1", ["GPL-3.0"], "b/COPYING-1"),
        ("b/COPYING-2", ["MIT"], "b/COPYING-2"), ("b/c/d/e", ["GPL-3.0", "MIT"], "b"), ("ab/f", ["MIT"], ""),
        ("q/licence", ["unknown"], "q"), ("q/r/s", ["unknown"], "q"), ("", ["MIT"], ""),
    ])
    assert result.select("file.license").distinct().first().license == "own column"


@pytest.mark.parametrize("with_templates", [True, False])
def test_empty_tables(spark, with_templates):
    none = spark.createDataFrame([], FILES)
    templates = licenses.notice_templates(spark)
    if with_templates:
        assert licenses.scan_licenses(none, templates).count() == 0
    else:
        files = spark.createDataFrame([("a", "All rights reserved.", None, None)], FILES)
        row = licenses.scan_licenses(files, templates.where(F.lit(False))).first()
        assert (row.licenses, row.covered_by) == ([], None)
