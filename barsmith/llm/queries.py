"""Ready-made runs of the text operators over a folder of tables.

Every function takes ``(spark, tables_dir)``, applies one operator with its
production parameters to a whole table and returns a small row per document,
piece or query: counts and digests by which the large outputs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm import bpe, html_text, language_model, packing, periodic, phrases, quality, simhash, suffixes, topk


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder of public tokenizers that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def trusted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that reviewers labelled as good."""
    return read_table(spark, tables_dir, "labels").where("quality = 1")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document, to choose what goes into training."""
    docs = read_table(spark, tables_dir, "documents")
    model = quality.likelihood_model(docs, trusted_documents(spark, tables_dir))
    return quality.quality_measures(docs, model).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as power-of-two training sequences: where each piece lies, with a checksum of its ids."""
    pieces = packing.checksum_pieces(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded with byte-level BPE and decoded again, as counts and digests."""
    return bpe.round_trip_digests(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors by integer inner product, for every vector whose id is divisible by 100."""
    vectors = topk.integer_vectors(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding", scale=1024)
    return topk.top_k(vectors.where("vec_id % 100 = 0"), vectors, k=10)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored web page."""
    return html_text.extract_main_text(read_table(spark, tables_dir, "pages"))


def deduplicated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that start earlier in the corpus."""
    kept = suffixes.remove_repeated_strings(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies that it belongs to."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle=4, distance=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def deduplicated_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 13-word passages of earlier documents."""
    kept = phrases.remove_repeated_phrases(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is by a language model of the corpus; a fifth of the documents is held out from it."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return language_model.score_texts(docs, held_out)


def repetition_report(docs: DataFrame) -> DataFrame:
    """How often each document repeats words at once, its longest such run, and a digest of the text without them."""
    found = periodic.collapse_runs(docs)
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("length"), r["start"].alias("start"), r["period"].alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", (-F.col("longest.length")).alias("length"), "longest.period",
        F.floor(-1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
