"""The whole corpus pipeline on odd rows.  All texts here are made up for the tests."""

from __future__ import annotations

import os
import random
import tempfile
from collections import Counter

import corpus_pipeline
from barsmith.llm.packing import load_word_tokenizer


def test_pipeline_keeps_every_text_that_is_no_copy(spark):
    draw = random.Random(21)
    text = lambda: " ".join("w%d" % draw.randrange(400) for _ in range(120))
    own = [text() for _ in range(40)]
    passage = " ".join(f"shared{i}" for i in range(30))
    rows = [(i, t) for i, t in enumerate(own[:20])] + [(None, t) for t in own[20:30]] + [(7, t) for t in own[30:38]]
    rows += [(100, own[3]), (None, own[4]), (5, own[5]), (101, None), (102, ""), (103, "la " * 200)]  # copies and texts that fail the rules
    rows += [(104, f"{own[38]} {passage}"), (105, f"{passage} {own[39]}")]
    folder = tempfile.mkdtemp(prefix="pipeline-")
    spark.createDataFrame([(*row, "en") for row in rows], "doc_id long, text string, lang string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(20)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    pieces = corpus_pipeline.run(spark, folder).collect()
    tokenizer = load_word_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    length = lambda t: len(tokenizer.encode(t)) // 4 + 1
    expected = Counter([(i, length(t)) for i, t in rows[:38]] + [(104, length(f"{own[38]} {passage}")), (105, length(own[39]))])
    assert Counter((p.doc_id, p.doc_tokens) for p in pieces if p.start == 0) == expected
    assert all(len(p.tokens) == 4 * p.length and p.length.bit_count() == 1 for p in pieces)
