"""Quality rules: a hashed n-gram likelihood ratio between trusted text and the raw corpus.

Words and word pairs of every document are hashed into a fixed number of
bins.  Two multinomials are estimated over the bins, one from trusted
documents and one from the whole corpus.  A document's score is the mean
log-likelihood ratio of its n-grams, and every document at or above the
threshold is kept.  Simple counts (too few words, too much repetition) reject a
document before that.  Everything is SQL functions: no Python runs on the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bins of the hashed n-grams; the model is one row of as many numbers whatever the corpus holds.
BINS = 1 << 16
#: Added to both counts of a bin, so that n-grams seen a few times say little.
SMOOTHING = 10.0
#: Lowest mean log-likelihood ratio of a document that is kept.
THRESHOLD = -0.1
#: Trusted documents that the model learns from; their ids are sent to every task.
MOST_TRUSTED = 200_000

WHITE_SPACE = r"[\x20\x09-\x0D]+"
_NOT_WHITE = r"[^\x20\x09-\x0D]"


def words_of(text: Column) -> Column:
    """Words of a text (runs of anything but ASCII white space); none for a null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WHITE_SPACE))


def _once(value: Column, name: str) -> Column:
    """The value as a generated column, which later steps can't fold into their expressions and so compute again."""
    return F.explode(F.array(value)).alias(name)


def _neighbours(hashes: Column) -> Column:
    """A hash for every two neighbouring elements."""
    count = F.greatest(F.size(hashes) - 1, F.lit(0))
    return F.zip_with(F.slice(hashes, 1, count), F.slice(hashes, 2, count), lambda a, b: F.xxhash64(a, b))


def _word_hashes(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _bin(gram: Column, bins: int) -> Column:
    return F.pmod(gram, F.lit(bins)).cast("int")


def chosen_ids(trusted: DataFrame, most: int) -> DataFrame:
    """Distinct ``doc_id`` of trusted documents: all of them, or about ``most``, picked by a hash of the id."""
    ids = trusted.select("doc_id").where("doc_id IS NOT NULL")
    count = ids.agg(F.approx_count_distinct("doc_id")).first()[0]
    if count > most:
        ids = ids.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int((1 << 30) * most / count))
    return ids.distinct()


def likelihood_model(docs: DataFrame, trusted: DataFrame, bins: int = BINS, most_trusted: int = MOST_TRUSTED) -> DataFrame:
    """One row, ``ratios``: per bin, the log of its share in trusted documents over its share in all.

    ``trusted`` holds the ``doc_id`` of trusted documents; repeated and null ids
    there count once and never.  About ``most_trusted`` of them are learned from,
    so their ids fit every task and no text is shuffled to find them.  The raw
    counts cover every word of every document.  They are scaled to the size of the
    trusted part, and both are smoothed, so that n-grams that are as frequent in
    either count as 0.
    """
    chosen = chosen_ids(trusted, most_trusted).withColumn("is_trusted", F.lit(1))
    marked = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left")
    hashed = marked.select(
        F.coalesce("is_trusted", F.lit(0)).alias("is_trusted"), _once(_word_hashes(words_of(F.col("text"))), "words")
    )
    counts = (
        hashed.select("is_trusted", F.explode(F.concat("words", _neighbours(F.col("words")))).alias("gram"))
        .groupBy(_bin(F.col("gram"), bins).alias("bin"))
        .agg(F.count("*").alias("raw"), F.sum("is_trusted").alias("target"))
    )
    every = docs.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    full = every.join(counts, "bin", "left").select(
        "bin", F.coalesce("raw", F.lit(0)).alias("raw"), F.coalesce("target", F.lit(0)).alias("target")
    )
    table = full.agg(
        (F.sum("target") / F.greatest(F.sum("raw"), F.lit(1))).alias("part"),
        F.array_sort(F.collect_list(F.struct("bin", "raw", "target"))).alias("bins"),
    )
    ratio = lambda x: F.log((x["target"] + SMOOTHING) / (x["raw"] * F.col("part") + SMOOTHING))
    return table.select(F.transform("bins", ratio).alias("ratios"))


def quality_measures(docs: DataFrame, model: DataFrame, threshold: float = THRESHOLD, bins: int = BINS) -> DataFrame:
    """Measure every document: ``doc, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, score, kept``.

    ``doc`` is the document's whole row, so that its columns can't clash with the
    measures.  A null text has no words; a document without words scores 0
    and fails the base rules (fewer than 50 words, or over half of its words
    in repeated 3-word windows).  Repeated rows are measured alike.
    """
    words, hashes, pairs = F.col("words"), F.col("hashes"), F.col("pairs")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(_NOT_WHITE))
    split = docs.select(F.struct("*").alias("doc"), F.coalesce("text", F.lit("")).alias("text"), _once(words_of(F.col("text")), "words"))
    hashed = split.select(
        "doc",
        F.size(words).cast("long").alias("n_words"),
        F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _once(F.struct(lines.alias("lines"), _word_hashes(words).alias("hashes")), "parts"),
    )
    paired = hashed.select("*", "parts.*", _once(_neighbours(F.col("parts.hashes")), "pairs"))
    ratio_of = lambda total, gram: total + F.get("ratios", _bin(gram, bins))
    total = F.aggregate(pairs, F.aggregate(hashes, F.lit(0.0), ratio_of), ratio_of)
    measured = paired.withColumn("ratios", model.select("ratios").scalar()).select(
        "doc", "n_words", "word_chars", "n_symbols", "lines",
        F.when(F.col("n_words") == 0, F.lit(0.0)).otherwise(total / (2 * F.col("n_words") - 1)).alias("score"),
        _once(_neighbours(pairs), "windows"),
    )
    repeated = F.when(
        F.size(F.array_distinct("windows")) == F.size("windows"), F.lit(0)
    ).otherwise(_repeated_words(F.col("windows")))
    counted = measured.select(
        "doc", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated.cast("long").alias("n_repeat_words"),
        "score",
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= threshold))


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows that occur twice or more: sort the windows and compare neighbours."""
    placed = F.sort_array(F.transform(windows, lambda window, i: F.struct(window.alias("w"), i.alias("i"))))
    twice = F.transform(
        F.array(placed),
        lambda rows: F.filter(
            rows, lambda row, at: (F.get(rows, at - 1)["w"] == row["w"]) | (F.get(rows, at + 1)["w"] == row["w"])
        ),
    )[0]
    covered = F.flatten(F.transform(twice, lambda row: F.array(row["i"], row["i"] + 1, row["i"] + 2)))
    return F.size(F.array_distinct(covered))


def keep_good_documents(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that pass the base rules and the likelihood threshold, with their columns unchanged."""
    measures = quality_measures(docs, likelihood_model(docs, trusted), threshold)
    return measures.where("kept").select("doc.*")
