"""Near-duplicate documents by SimHash fingerprints and covering codes.

The 64 bits of a fingerprint are cut into bands, of which one differs in at most
one bit if the fingerprints are close enough.  The values of a band are covered
by the words of a linear code (the anchors): no value is further than one bit
from an anchor.  A fingerprint goes to every anchor within two bits, the covering
radius plus the band's threshold, and so meets each close one at the anchor next
to either of them.  There they are compared in all bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from barsmith.llm.components import connected_components
from barsmith.llm.lineage import checkpointed
from barsmith.llm.repeats import mix, pack, unpack

SEED = 42
#: Check bits of the covering code; a band needs 2**CHECKS - 1 bits at least.
CHECKS = 4
#: Pairs compared at once, which bounds a task's memory.
PAIRS = 1 << 21
#: From this many fingerprints on, an anchor's are searched group by group instead of pair by pair; the groups are the same.
CROWD = 1 << 14


def fingerprint(text: str, shingle: int = 4) -> int:
    """SimHash of the text's word shingles, ASCII letters lowered; 0 without words."""
    words = text.encode("utf-8").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - size + 1]
    joined = b" ".join(words)
    spans = zip(starts.tolist(), ends[size - 1 :].tolist())
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in spans), np.uint64, len(starts))
    ones = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 1 << 16):
        part = hashes[first : first + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a long) of every document's whole text; null counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = np.fromiter((fingerprint(text.as_py() or "", shingle) for text in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made.view(np.int64))], names=["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint long")


class Band:
    """A range of a fingerprint's bits, covered by a code of radius one."""

    def __init__(self, first: int, width: int):
        self.first, self.width = first, width
        # Bit i has the check value 1 + i % 15, so each of the 15 values belongs to some bit.
        self.check = [1 + i % ((1 << CHECKS) - 1) for i in range(width)]
        flips: list[list[int]] = [[] for _ in range(1 << CHECKS)]
        for count in range(3):
            for bits in combinations(range(width), count):
                check = 0
                for i in bits:
                    check ^= self.check[i]
                flips[check].append(sum(1 << i for i in bits))
        self.flips = [np.array(x, np.uint64) for x in flips]  # nearest anchor first

    def anchors(self, prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Rows of ``prints``, their anchors within two bits, and whether it is the row's nearest one."""
        values = (prints >> np.uint64(self.first)) & np.uint64((1 << self.width) - 1)
        checks = np.zeros(len(values), np.uint64)
        for i, check in enumerate(self.check):
            checks ^= ((values >> np.uint64(i)) & np.uint64(1)) * np.uint64(check)
        for check, flips in enumerate(self.flips):
            rows = np.flatnonzero(checks == check)
            if len(rows):
                nearest = np.tile(np.arange(len(flips)) == 0, len(rows))
                yield np.repeat(rows, len(flips)), (values[rows, None] ^ flips).ravel(), nearest


def bands(distance: int) -> list[Band]:
    """Bands such that fingerprints within ``distance`` bits differ in at most one bit of some band."""
    count = distance // 2 + 1
    edges = [64 * i // count for i in range(count + 1)]
    if 64 // count < (1 << CHECKS) - 1:
        raise ValueError(f"a distance of {distance} bits is too large for this code")
    return [Band(a, b - a) for a, b in zip(edges, edges[1:])]


def close_fingerprints(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``distance`` bits of each other.

    ``prints`` has distinct values in ``fingerprint``.  Fingerprints that are
    linked at the same place come out as a star around the smallest, so a
    large group of near copies gives one row for each, not one for each pair.
    """
    shards = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cover = bands(distance)
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            found = [
                (rows, anchors * np.uint64(len(cover)) + np.uint64(number), nearest)
                for number, band in enumerate(cover)
                for rows, anchors, nearest in band.anchors(own)
            ]
            if not found:
                continue
            rows, anchors, nearest = (np.concatenate(x) for x in zip(*found))
            shard = (mix(anchors) % np.uint64(shards)).astype(np.int32)
            yield pack({"anchors": anchors, "prints": own[rows], "nearest": nearest}, shard)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = unpack(list(batches), {"anchors": "<u8", "prints": "<u8", "nearest": "?"})
        a, b = link_within_anchors(met["anchors"], met["prints"], met["nearest"], distance)
        yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    dealt = prints.select("fingerprint").mapInArrow(scatter, "shard int, anchors binary, prints binary, nearest binary")
    return dealt.repartitionById(shards, "shard").mapInArrow(compare, "a long, b long")


def link_within_anchors(
    anchors: np.ndarray, prints: np.ndarray, nearest: np.ndarray, distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare the fingerprints next to an anchor with all that came to it; return each linked one and its group's first."""
    order = np.argsort(anchors, kind="stable")
    anchors, prints, nearest = anchors[order], prints[order], nearest[order]
    values, place = np.unique(prints, return_inverse=True)
    group = np.arange(len(values))
    home = np.flatnonzero(nearest)
    first = np.searchsorted(anchors, anchors[home], "left")
    sizes = np.searchsorted(anchors, anchors[home], "right") - first
    crowded = sizes >= CROWD
    for a, size in sorted(set(zip(first[crowded].tolist(), sizes[crowded].tolist()))):
        i, j = _reach(prints[a : a + size], nearest[a : a + size], distance)
        _join(group, place[a + i], place[a + j])
    home, first, sizes = home[~crowded], first[~crowded], sizes[~crowded]
    # Comparisons of all homes in a row; a slice of them may begin and end within one home's.
    ends = np.cumsum(sizes)
    for start in range(0, int(ends[-1]) if len(ends) else 0, PAIRS):
        number = np.arange(start, min(start + PAIRS, int(ends[-1])))
        i = np.searchsorted(ends, number, "right")
        other = first[i] + number - (ends[i] - sizes[i])
        near = np.flatnonzero(np.bitwise_count(prints[home[i]] ^ prints[other]) <= distance)
        _join(group, place[home[i[near]]], place[other[near]])
    linked = np.flatnonzero(group != np.arange(len(group)))
    return values[linked], values[group[linked]]


def _reach(prints: np.ndarray, nearest: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect one anchor's fingerprints as all pairs with a nearest one would.

    A group grows from one member: each new member is compared only with the
    fingerprints that no group has yet.  In a crowd of near copies these are
    soon few, so the work grows with the crowd and not with its pairs.
    """
    left = np.arange(len(prints))
    free = np.ones(len(prints), bool)
    links = [(left[:0], left[:0])]
    for start in np.flatnonzero(nearest).tolist():
        waiting = np.array([start] if free[start] else [], np.int64)
        while len(waiting) and len(left):
            count = max(1, PAIRS // len(left))
            members, waiting = waiting[:count], waiting[count:]
            close = np.bitwise_count(prints[members, None] ^ prints[left]) <= distance
            close &= nearest[members, None] | nearest[left]
            found = np.flatnonzero(close.any(axis=0))
            new = left[found]
            links.append((members[close[:, found].argmax(axis=0)], new))
            free[new] = False
            waiting = np.concatenate([waiting, new[new != start]])
            left = np.delete(left, found)
    a, b = (np.concatenate(x) for x in zip(*links))
    return a, b


def _join(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of each a and b; ``group`` holds every element's smallest fellow."""
    while True:
        left, right = group[a], group[b]
        apart = left != right
        if not apart.any():
            return
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        np.minimum.at(group, np.maximum(left, right), np.minimum(left, right))
        while (group[group] != group).any():
            group[:] = group[group]


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id``: each document and the smallest doc_id that links lead to from it.

    Documents are linked when their fingerprints differ in at most ``distance``
    bits.  Null and blank texts have the fingerprint 0 and link like any other.
    Repeated rows stay, each with its group; a null doc_id is never the smallest
    unless its group has no other.
    """
    made = checkpointed(fingerprints(docs, shingle))
    firsts = made.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = connected_components(close_fingerprints(firsts, distance)).withColumnRenamed("node", "fingerprint")
    rooted = checkpointed(firsts.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")))
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return made.join(rooted.join(groups, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def keep_one_of_each_group(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One document of each near-duplicate group, with its columns unchanged.

    It is the one with the smallest doc_id; null ids come last, and a hash of the
    text decides between those that share an id.  Rows that repeat both are one
    document.  Different texts with the same id, or without one, each stay if they
    aren't near copies.
    """
    own = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("text_id"))
    groups = near_duplicate_groups(docs.select(own.alias("doc_id"), "text"), shingle, distance)
    kept = groups.where("doc_id = component_id").select("doc_id.*").distinct()
    # Repeated rows become one in each task before any is sent on.
    rows = docs.select(own.alias("own"), F.struct("*").alias("doc")).select("own.*", "doc")
    keys = ["unnamed", "id", "text_id"]
    return rows.groupBy(*keys).agg(F.first("doc").alias("doc")).join(kept, keys, "left_semi").select("doc.*")
