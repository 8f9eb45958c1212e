"""From raw documents to packed training sequences.

Documents pass the quality rules, one of each group of near copies stays,
passages repeated from other documents are removed, and the remaining texts are
packed.  Every stage is written as Parquet before the next one reads it, so a
stage can be inspected, and lost executors never cost more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.llm.packing import pack_documents
from barsmith.llm.phrases import without_repeated_phrases
from barsmith.llm.quality import keep_good_documents
from barsmith.llm.queries import read_table, tokenizer_file, trusted_documents
from barsmith.llm.simhash import keep_one_of_each_group
from barsmith.session import run_folder


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that read like those reviewers trust."""
    return keep_good_documents(docs, trusted_documents(spark, tables_dir))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each_group(docs, shingle=4, distance=4)


def repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document holds too."""
    return without_repeated_phrases(docs, window=13)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences of token ids."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder of tables; returns the packed sequences."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
