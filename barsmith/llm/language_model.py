"""Scoring texts with a trigram model of the corpus.

A model of a whole corpus fits no worker, and a text needs only a small part of
it.  Texts are therefore cut into blocks of documents.  Each block asks for the
corpus counts of the n-grams that it holds; these questions are dealt by hash, so
a frequent n-gram is one row per block.  With the answers, the block builds its
part of the model as a compact trie, against which its texts are scored.

Probabilities mix the three orders: a context seen c times gives the shorter one
the weight 1 / (1 + (c / scale) ** 0.3).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from barsmith.llm.elias_fano import EliasFano, memory_mapped
from barsmith.llm.repeats import mix

#: Tokens of a block; a longer document is a block of its own.
BLOCK = 1 << 20
#: Bytes of text for each shard of counts, which bounds a task's memory.
SHARD = 1 << 24
#: Bits of an n-gram's hash within its shard: one in 200,000 counts of a full shard is shared by chance.
KEY_BITS = 40
#: Context counts at which both orders weigh the same, for one word of context and for two.
SCALES = (1000.0, 10.0)
#: Steps of a stored log10 probability for each unit.
STEPS = 2000.0

SCORES = "held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def shorter_weight(counts: np.ndarray, scale: float) -> np.ndarray:
    """Weight of the next shorter context after contexts seen ``counts`` times."""
    return 1 / (1 + (counts / scale) ** 0.3)


def quantised(probabilities: np.ndarray) -> np.ndarray:
    """log10 probabilities as steps below zero."""
    return np.minimum(np.round(-STEPS * np.log10(probabilities)), 65535).astype(np.uint16)


def packed_counts(counts: np.ndarray) -> bytes:
    """Counts as a byte each; those from 255 on follow behind."""
    return np.minimum(counts, 255).astype(np.uint8).tobytes() + counts[counts >= 255].astype("<i8").tobytes()


def unpacked_counts(data: bytes, size: int) -> np.ndarray:
    counts = np.frombuffer(data, np.uint8, size).astype(np.int64)
    counts[counts == 255] = np.frombuffer(data[size:], "<i8")
    return counts


class Trie:
    """Words, pairs and triples of words with quantised log10 probabilities, in memory-mapped levels.

    ``words`` are numbered from 0; ``pairs`` holds sorted ``first * words + second``
    with their counts, and ``triples`` their parent pair, the pair of their last two
    words, and counts.  A pair's last word is stored by its number; that of a
    triple by its rank among the words that follow the middle one, which is far
    smaller.  ``children`` points from a word to its first pair, and ``ranks``
    from a pair to the ranks below it.  Both only rise.
    """

    def __init__(self, words: np.ndarray, chances: np.ndarray, pairs: np.ndarray, pair_counts: np.ndarray,
                 parents: np.ndarray, tails: np.ndarray, triple_counts: np.ndarray):
        self.size = len(words)
        first, second = pairs // self.size, pairs % self.size
        children = np.searchsorted(first, np.arange(self.size + 1))
        ranks = np.concatenate([[0], np.cumsum(np.diff(children)[second])])
        weight = shorter_weight(words, SCALES[0])
        pair_chances = (1 - weight[first]) * pair_counts / np.maximum(words[first], 1) + weight[first] * chances[second]
        further = shorter_weight(pair_counts, SCALES[1])
        triple_chances = (1 - further[parents]) * triple_counts / pair_counts[parents] + further[parents] * pair_chances[tails]
        triples = ranks[parents] + tails - children[first[tails]]
        levels = [EliasFano.encode(x) for x in (children, pairs, ranks, triples)]
        values = [quantised(x) for x in (chances, weight, pair_chances, further, triple_chances)]
        stored = memory_mapped([*(part for level in levels for part in level.parts()), *values])
        self.children, self.pairs, self.ranks, self.triples = (EliasFano.from_parts(*stored[i : i + 3]) for i in range(0, 12, 3))
        self.chance, self.weight, self.pair_chance, self.further, self.triple_chance = stored[12:]

    def log10(self, before: np.ndarray, words: np.ndarray, opens: np.ndarray) -> np.ndarray:
        """log10 probability of each word after the one before it and, unless it ``opens`` a text, the pair before it."""
        pair = self.pairs.find(before * self.size + words)
        steps = np.where(pair >= 0, self.pair_chance[pair], self.weight[before].astype(np.int64) + self.chance[words]) \
            if self.pairs.size else self.weight[before].astype(np.int64) + self.chance[words]
        context = np.concatenate([[-1], pair[:-1]])
        context[opens] = -1
        inner = np.flatnonzero(context >= 0)
        context, pair = context[inner], pair[inner]
        triple = np.full(len(inner), -1)
        both = np.flatnonzero(pair >= 0)
        if len(both) and self.triples.size:
            rank = pair[both] - self.children[before[inner[both]]]
            triple[both] = self.triples.find(self.ranks[context[both]] + rank)
        found = triple >= 0
        steps[inner[~found]] += self.further[context[~found]]
        steps[inner[found]] = self.triple_chance[triple[found]]
        return steps / -STEPS


class Block:
    """The tokens of some documents, and their distinct n-grams in the order in which shards are asked."""

    def __init__(self, row: dict, shards: int):
        self.hashes = np.frombuffer(row["hashes"], np.uint64)
        low, high = np.frombuffer(row["low"], np.uint16), np.frombuffer(row["high"], np.uint8)
        self.tokens = high.astype(np.int64) << 16 | low
        self.lengths = np.frombuffer(row["lengths"], "<i8")
        self.held_out = np.frombuffer(row["held_out"], bool)
        self.trained = np.repeat(~self.held_out, self.lengths)
        self.starts = np.cumsum(self.lengths) - self.lengths
        size = len(self.hashes)
        # Each document ends with the end token, which also stands before the next one's first word.
        self.before = np.concatenate([self.tokens[-1:], self.tokens[:-1]])
        self.pairs, pair = np.unique(self.before * size + self.tokens, return_inverse=True)
        inner = np.ones(len(self.tokens), bool)
        inner[self.starts] = False
        self.inner = np.flatnonzero(inner)
        triples, at, triple = np.unique(
            pair[self.inner - 1] * size + self.tokens[self.inner], return_index=True, return_inverse=True)
        self.parents, self.tails = triples // size, pair[self.inner[at]]
        self.pair_of_event, self.triple_of_event = pair, triple
        step = np.uint64(0x9E3779B97F4A7C15)
        pair_hash = mix(self.hashes[self.pairs // size] * step + self.hashes[self.pairs % size])
        triple_hash = mix(pair_hash[self.parents] * step + self.hashes[triples % size] + np.uint64(1))
        grams = np.concatenate([pair_hash, triple_hash])
        deal = lambda hashes: (hashes & np.uint64(0xFFFFFF)) % np.uint64(shards)
        asked = deal(grams) << np.uint64(KEY_BITS) | grams >> np.uint64(64 - KEY_BITS)
        self.gram_order = np.argsort(asked, kind="stable")
        self.asked = asked[self.gram_order]
        word_shard = deal(self.hashes)
        self.word_order = np.argsort(word_shard, kind="stable")
        edges = np.arange(shards + 1, dtype=np.uint64)
        self.word_edges = np.searchsorted(word_shard[self.word_order], edges)
        self.gram_edges = np.searchsorted(self.asked, edges << np.uint64(KEY_BITS))

    def trained_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences of the words and n-grams asked for, in texts that the model learns from."""
        words = np.bincount(self.tokens[self.trained], minlength=len(self.hashes))
        pairs = np.bincount(self.pair_of_event[self.trained], minlength=len(self.pairs))
        triples = np.bincount(self.triple_of_event[self.trained[self.inner]], minlength=len(self.parents))
        return words[self.word_order], np.concatenate([pairs, triples])[self.gram_order]

    def scores(self, word_counts: np.ndarray, gram_counts: np.ndarray, tokens: int, distinct: int) -> list[np.ndarray]:
        """Columns ``SCORES`` of the documents, given the corpus counts of what was asked."""
        words, grams = np.empty_like(word_counts), np.empty_like(gram_counts)
        words[self.word_order], grams[self.gram_order] = word_counts, gram_counts
        chances = (words + 0.5) / (tokens + 0.5 * (distinct + 1))
        pair_counts, triple_counts = grams[: len(self.pairs)], grams[len(self.pairs) :]
        seen = pair_counts > 0
        node = np.cumsum(seen) - 1
        kept = (triple_counts > 0) & seen[self.parents] & seen[self.tails]
        trie = Trie(words, chances, self.pairs[seen], pair_counts[seen], node[self.parents[kept]], node[self.tails[kept]], triple_counts[kept])
        total = lambda values: np.add.reduceat(values, self.starts)
        return [
            self.held_out, self.lengths, total((words > 0)[self.tokens].astype(np.int64)), np.full(len(self.lengths), tokens),
            total(np.log10(chances)[self.tokens]), total(trie.log10(self.before, self.tokens, self.starts)),
        ]


def _blocks(docs: DataFrame) -> DataFrame:
    """Documents as blocks of numbered tokens, frequent words first, with the hashes of the words."""

    def packed(number: int, ids: list, held_out: list, texts: list[np.ndarray], words: dict[bytes, int]) -> pa.RecordBatch:
        lengths, tokens = np.fromiter(map(len, texts), "<i8", len(texts)), np.concatenate(texts)
        hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
        order = np.argsort(-np.bincount(tokens, minlength=len(words)), kind="stable")
        rank = np.empty(len(words), np.uint32)
        rank[order] = np.arange(len(words))
        tokens = rank[tokens]
        columns = {
            "block": pa.array([(TaskContext.get().partitionId() << 32) + number]),
            "ids": pa.array([pa.chunked_array(ids).combine_chunks().to_pylist()], pa.list_(ids[0].type)),
            "lengths": [lengths.tobytes()], "held_out": [np.array(held_out, bool).tobytes()], "hashes": [hashes[order].tobytes()],
            "low": [tokens.astype(np.uint16).tobytes()], "high": [(tokens >> 16).astype(np.uint8).tobytes()],
        }
        return pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) if isinstance(c, list) else c for c in columns.values()], names=list(columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, size = 0, 0
        ids, held_out, texts, words = [], [], [], defaultdict(count().__next__)
        for batch in batches:
            first = 0
            for i in range(batch.num_rows):
                tokens = (batch.column(2)[i].as_py() or "").encode("utf-8").lower().split()
                tokens.append(b"")
                texts.append(np.fromiter(map(words.__getitem__, tokens), np.uint32, len(tokens)))
                held_out.append(bool(batch.column(1)[i].as_py()))
                size += len(tokens)
                if size >= BLOCK:
                    yield packed(number, [*ids, batch.column(0)[first : i + 1]], held_out, texts, words)
                    number, size, first = number + 1, 0, i + 1
                    ids, held_out, texts, words = [], [], [], defaultdict(count().__next__)
            if first < batch.num_rows:
                ids.append(batch.column(0)[first:])
        if texts:
            yield packed(number, ids, held_out, texts, words)

    return docs.mapInArrow(run, (
        f"block long, ids array<{docs.schema['doc_id'].dataType.simpleString()}>, lengths binary, "
        "held_out binary, hashes binary, low binary, high binary"))


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every text with a trigram model of those for which ``held_out`` isn't true.

    Tokens are the words between ASCII white space, with A-Z lowered, and an end
    token.  Returns ``doc_id, held_out, n_tokens, n_known`` (tokens that the model
    learned from), ``train_tokens`` (of all texts it learned from), ``base_score``
    (log10 probability by smoothed word counts alone) and ``score`` (by the model).
    A null text is empty and scores its end token.  Repeated rows each have a row
    and each count; null ids stay; other columns are left out.  ``docs`` must come in
    the same order when a lost part is read again, as stored tables do.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // SHARD)
    # Both the questions and the scores read this one shuffle.
    blocks = _blocks(docs.select("doc_id", held_out.alias("held_out"), "text")).repartition(shards, "block")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).drop_columns(["ids"]).to_pylist()[0]
                block = Block(row, shards)
                words, grams = block.trained_counts()
                hashes = block.hashes[block.word_order]
                keys = (block.asked & np.uint64((1 << KEY_BITS) - 1)).astype(np.int64)
                spans = [(slice(a, b), slice(c, d)) for a, b, c, d in
                         zip(block.word_edges, block.word_edges[1:], block.gram_edges, block.gram_edges[1:])]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(shards, dtype=np.int32)), pa.array(np.full(shards, row["block"])),
                    pa.array([hashes[w].tobytes() for w, _ in spans]), pa.array([packed_counts(words[w]) for w, _ in spans]),
                    pa.array([EliasFano.encode(keys[g]).to_bytes() for _, g in spans]), pa.array([packed_counts(grams[g]) for _, g in spans]),
                ], names=["shard", "block", "words", "word_counts", "grams", "gram_counts"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = [row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns[1:]))]
        if not table:
            return
        blocks, words, word_counts, grams, gram_counts = zip(*table)
        words, grams = [np.frombuffer(x, np.uint64) for x in words], [EliasFano.from_bytes(x).decode() for x in grams]
        word_totals = _summed(words, word_counts)
        learned = np.unique(np.concatenate(words)[np.concatenate(word_totals) > 0])
        tokens = sum(int(unpacked_counts(c, len(w)).sum()) for c, w in zip(word_counts, words))
        size = len(blocks)
        yield pa.RecordBatch.from_arrays([
            pa.array(blocks), pa.array(np.full(size, TaskContext.get().partitionId(), np.int32)), pa.array(np.full(size, tokens)),
            pa.array(np.full(size, len(learned))), pa.array(map(packed_counts, word_totals), pa.binary()),
            pa.array(map(packed_counts, _summed(grams, gram_counts)), pa.binary()),
        ], names=["block", "shard", "tokens", "distinct", "word_counts", "gram_counts"])

    def score(own: pa.Table, answers: pa.Table) -> pa.Table:
        row, = own.to_pylist()
        block = Block(row, shards)
        parts = answers.sort_by("shard").to_pydict()
        counts = [
            np.concatenate([unpacked_counts(part, int(b - a)) for part, a, b in zip(parts[name], edges, edges[1:])])
            for name, edges in (("word_counts", block.word_edges), ("gram_counts", block.gram_edges))
        ]
        scores = block.scores(*counts, sum(parts["tokens"]), sum(parts["distinct"]))
        return pa.table([pa.array(row["ids"], own.schema.field("ids").type.value_type), *map(pa.array, scores)], names=["doc_id", *SCORES.replace(",", "").split()[::2]])

    asked = blocks.mapInArrow(ask, "shard int, block long, words binary, word_counts binary, grams binary, gram_counts binary")
    answered = asked.repartitionById(shards, "shard").mapInArrow(
        answer, "block long, shard int, tokens long, distinct long, word_counts binary, gram_counts binary")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return blocks.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(score, f"doc_id {kind}, {SCORES}")


def _summed(keys: list[np.ndarray], counts: tuple[bytes, ...]) -> list[np.ndarray]:
    """For every list of keys, the sums of their counts over all lists."""
    everything = np.concatenate(keys)
    distinct, place = np.unique(everything, return_inverse=True)
    own = np.concatenate([unpacked_counts(data, len(part)) for data, part in zip(counts, keys)])
    totals = np.bincount(place, own, len(distinct)).astype(np.int64)[place]
    return np.split(totals, np.cumsum([len(part) for part in keys])[:-1])
