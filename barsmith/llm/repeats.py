"""Finding windows of text that also start earlier in a corpus.

Two documents that share a window of W units (bytes or words) share the smallest
hash of a short run of units in it.  Successive windows mostly have the same
smallest hash, so a document becomes a short list of stretches, each with its
hash as a key.  Keys that occur once can't belong to a repeated window and are
dropped after one shuffle of packed numbers.  The text of the remaining stretches
is dealt by key, where a sorter or an automaton, given by the caller, compares it.

A line that a large part of the corpus holds, each time in other text, gives one key
to very many different stretches.  Windows of such crowded keys get a hash of the
whole window as their key instead: equal ones still meet, and all others part.

All steps pass packed columns of numbers: rows of ``shard`` and binaries.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

#: Units of one document handled at a time, which bounds a task's memory for very long texts.
PIECE = 1 << 20

#: Different stretches with one key that a task compares; beyond that, the key is crowded.
CROWD = 1 << 14

#: Stretches of text that a task packs at a time.
ROWS = 1 << 18

#: Stands for a null doc_id.
NO_ID = -(1 << 63)

Columns = dict[str, np.ndarray]


class Units(ABC):
    """How a text is cut into units, and what a repeated window is."""

    window: int
    gram: int

    @abstractmethod
    def split(self, text: str) -> bytes | list[bytes]:
        """The units of a text."""

    @abstractmethod
    def hashes(self, units: bytes | list[bytes]) -> np.ndarray:
        """A hash of every ``gram`` neighbouring units."""

    @abstractmethod
    def join(self, units: bytes | list[bytes]) -> bytes:
        """Units as bytes that tell them apart."""


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Bytes(Units):
    """A text as UTF-8 bytes."""

    def __init__(self, window: int = 100):
        self.window, self.gram = window, 24

    def split(self, text: str) -> bytes:
        return text.encode("utf-8")

    def hashes(self, units: bytes) -> np.ndarray:
        count = len(units) - self.gram + 1
        at = lambda offset: np.ndarray((count,), "<u8", units, offset, (1,))  # eight bytes from every position
        return mix(mix(mix(at(0)) + at(8)) + at(16))

    def join(self, units: bytes) -> bytes:
        return units


class Words(Units):
    """A text as words between ASCII white space."""

    def __init__(self, window: int = 13):
        self.window, self.gram = window, 5

    def split(self, text: str) -> list[bytes]:
        return text.encode("utf-8").split()

    def hashes(self, units: list[bytes]) -> np.ndarray:
        from xxhash import xxh64_intdigest

        words = np.fromiter(map(xxh64_intdigest, units), np.uint64, len(units))
        count = len(words) - self.gram + 1
        total = words[:count].copy()
        for i in range(1, self.gram):
            total = total * np.uint64(0x9E3779B97F4A7C15) + words[i : i + count]
        return mix(total)

    def join(self, units: list[bytes]) -> bytes:
        return b" ".join(units)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if span < width else values


def window_hashes(units: Units, parts: bytes | list[bytes], at: np.ndarray) -> np.ndarray:
    """A hash of the whole window at each of the given places of a document."""
    result = np.empty(len(at), np.uint64)
    width = units.window - units.gram + 1
    both = lambda a, b: mix(a * np.uint64(0x9E3779B97F4A7C15) + b)
    for first in range(0, int(at.max(initial=-1)) + 1, PIECE):
        here = np.flatnonzero((at >= first) & (at < first + PIECE))
        if not len(here):
            continue
        values, span = units.hashes(parts[first : first + PIECE + units.window - 1]), 1
        while 2 * span <= width:
            values = both(values[:-span], values[span:])
            span *= 2
        place = at[here] - first
        result[here] = both(values[place], values[place + width - span])
    return result


def stretches(
    units: Units, parts: bytes | list[bytes], within: bool
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Key, first window start, number of window starts and a sum of the content of every stretch of a document.

    The last array tells, if ``within`` is set, which stretches may repeat one of their own windows.
    """
    starts = len(parts) - units.window + 1
    width = units.window - units.gram + 1
    for first in range(0, max(0, starts), PIECE):
        piece = parts[first : first + PIECE + units.window - 1]
        hashes = units.hashes(piece)
        least = sliding_least(hashes, width)
        edges = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        key = least[edges]
        again = np.zeros(len(key), bool)
        if within:
            again = np.isin(key, _close_twins(hashes, least, width))
        ends = np.append(edges[1:], len(least))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])
        yield key, edges + first, ends - edges, sums[ends + width - 1] - sums[edges], again


def _close_twins(hashes: np.ndarray, least: np.ndarray, width: int) -> np.ndarray:
    """Smallest hashes that come again before a window is over, as in text with a short period."""
    ends = np.zeros(width - 1, np.uint64)
    most = ~sliding_least(~np.concatenate([ends, least, ends]), width)
    places = np.flatnonzero(hashes == most)  # where the smallest hash of some window lies
    found = hashes[places]
    return found[1:][found[1:] == found[:-1]]


def pack(columns: Columns, shard: np.ndarray) -> pa.RecordBatch:
    """One row per shard with the packed values of each column."""
    order = np.argsort(shard, kind="stable")
    used, limits = np.unique(shard[order], return_index=True)
    limits = np.append(limits, len(order)).tolist()
    arrays = [pa.array(used.astype(np.int32))]
    for values in columns.values():
        data, size = values[order].tobytes(), values.itemsize
        arrays.append(pa.array([data[a * size : b * size] for a, b in zip(limits, limits[1:])], pa.binary()))
    return pa.RecordBatch.from_arrays(arrays, names=["shard", *columns])


def unpack(batches: list[pa.RecordBatch], kinds: dict[str, str]) -> Columns:
    """All values of the packed columns."""
    read = lambda name: b"".join(x.as_py() for b in batches for x in b.column(b.schema.get_field_index(name)))
    return {name: np.frombuffer(read(name), kind) for name, kind in kinds.items()}


def schema(kinds: dict[str, str], *first: str) -> str:
    return ", ".join([*first, *(f"{name} binary" for name in kinds)])


#: A stretch: its key, document (id and hash of the text), first window start and number of window starts.
STRETCH = {"key": "<u8", "doc": "<i8", "text": "<i8", "start": "<u4", "count": "<u4"}
FOUND = {"start": "<u4", "count": "<u4"}
PLACE = {"doc": "<i8", "text": "<i8", **FOUND}


def by_document(columns: Columns, kinds: dict[str, str]) -> pa.RecordBatch:
    """One row per document, ``doc, text_id`` and the packed values of the columns named in ``kinds``."""
    order = np.lexsort((columns["start"], columns["text"], columns["doc"]))
    doc, text = columns["doc"][order], columns["text"][order]
    edges = np.flatnonzero(np.concatenate([[len(doc) > 0], (doc[1:] != doc[:-1]) | (text[1:] != text[:-1])])[: len(doc)])
    limits = np.append(edges, len(doc)).tolist()
    arrays = [pa.array(doc[edges], pa.int64()), pa.array(text[edges], pa.int64())]
    for name in kinds:
        data, size = columns[name][order].tobytes(), columns[name].itemsize
        arrays.append(pa.array([data[a * size : b * size] for a, b in zip(limits, limits[1:])], pa.binary()))
    return pa.RecordBatch.from_arrays(arrays, names=["doc", "text_id", *kinds])


@dataclass
class Passages:
    """Distinct stretches of text in one shard, with the first place where each was found.

    ``texts[i]`` belongs to ``key[i]`` and was first seen at ``doc[i], start[i]``.
    """

    texts: list[bytes]
    key: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    count: np.ndarray


#: Given the passages of a shard: passage and offset (in units) of each window that also starts earlier.
Compare = Callable[[Passages], tuple[np.ndarray, np.ndarray]]


def keyed_documents(docs: DataFrame) -> DataFrame:
    """``doc, text_id, body``, which identify a document's text here, and its other columns in ``rest``.

    A null doc_id comes before all others, and a null text is an empty one.
    Rows that repeat both id and text are one document.  ``rest`` is left out if
    there are no other columns.
    """
    body = F.coalesce("text", F.lit(""))
    rest = [docs[name] for name in docs.columns if name not in ("doc_id", "text")]
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"),
        F.xxhash64(body).alias("text_id"),
        body.alias("body"),
        *([F.struct(*rest).alias("rest")] if rest else []),
    )


def rewritten_documents(
    docs: DataFrame, repeats: DataFrame, rewrite: Callable[[str, bytes | None, bytes | None], tuple], made: str
) -> DataFrame:
    """Join documents with their repeated windows and rewrite each text.

    ``rewrite`` gets the text and the packed starts and counts of
    :func:`repeated_starts`, and returns the values of the columns in ``made``.
    Returns ``doc_id``, those columns and, if there is one, ``rest``.
    """
    keyed = keyed_documents(docs)
    joined = keyed.join(repeats, ["doc", "text_id"], "left").select("body", "start", "count", "doc", *keyed.columns[3:])
    fields = StructType.fromDDL(made)
    kinds = [to_arrow_type(field.dataType) for field in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = max(1, int(batch.num_rows * (16 << 20) / max(batch.nbytes, 1)))
            for first in range(0, batch.num_rows, rows):
                part = batch.slice(first, rows)
                values = zip(*(rewrite(*(x.as_py() for x in row)) for row in zip(*part.columns[:3])))
                arrays = [pa.array(x, kind) for x, kind in zip(values, kinds)]
                yield pa.RecordBatch.from_arrays([*arrays, *part.columns[3:]], names=[*fields.names, *part.schema.names[3:]])

    result = joined.mapInArrow(run, StructType([*fields, *joined.schema.fields[3:]]))
    doc_id = F.when(F.col("doc") != NO_ID, F.col("doc")).cast(docs.schema["doc_id"].dataType)
    return result.select(doc_id.alias("doc_id"), *fields.names, *keyed.columns[3:])


def repeated_starts(docs: DataFrame, units: Units, compare: Compare, within: bool) -> DataFrame:
    """``doc, text_id, start, count``: per document, runs of windows that also start earlier in the corpus.

    ``doc`` and ``text_id`` are those of :func:`keyed_documents`.  With ``within``, an earlier start
    in the same document counts too; otherwise only documents with a smaller
    id do.  ``start`` and ``count`` are lists of packed numbers.
    """
    crowd = CROWD
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard_of = lambda key: (mix(key.view("<u8")) % np.uint64(shards)).astype(np.int32)
    # Copies of one text are spread by their ids.
    document_shard = lambda columns: shard_of(mix(columns["doc"].view("<u8")) ^ columns["text"].view("<u8"))

    def deal_keys(columns: Columns, content: np.ndarray, repeats_itself: np.ndarray) -> pa.RecordBatch:
        # Of a key that repeats here, one goes to the key's shard; the others are known to repeat and go by document.
        _, first, inverse, times = np.unique(columns["key"], return_index=True, return_inverse=True, return_counts=True)
        again = times[inverse] > 1
        other = again.copy()
        other[first] = False
        # The one that goes to the key's shard tells how many different stretches the key has here.
        repeated = np.flatnonzero(again)
        different = repeated[np.unique(content[repeated], return_index=True)[1]]
        kinds = np.zeros(len(again), "<u4")
        kinds[first] = np.maximum(1, np.bincount(inverse[different], minlength=len(first)))
        return pack(columns | {"again": again | repeats_itself, "kinds": kinds}, np.where(other, document_shard(columns), shard_of(columns["key"])))

    def find_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[np.ndarray, ...]] = []
            sizes = []
            for text in batch.column(2):
                own = list(stretches(units, units.split(text.as_py()), within))
                found += own
                sizes.append(sum(len(x[0]) for x in own))
            if not found:
                continue
            key, start, count, content, repeats_itself = (np.concatenate(x) for x in zip(*found))
            column = lambda i: np.repeat(batch.column(i).to_numpy(), sizes)
            columns = {"key": key, "doc": column(0), "text": column(1), "start": start.astype("<u4"), "count": count.astype("<u4")}
            yield deal_keys(columns, content, repeats_itself)

    def find_crowds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = unpack(list(batches), {"key": "<u8", "kinds": "<u4"})
        slot = (columns["key"] & np.uint64(0xFFFF)).astype(np.int64)
        large = np.bincount(slot, columns["kinds"], 1 << 16)[slot] > crowd  # few keys are left to count one by one
        keys, inverse = np.unique(columns["key"][large], return_inverse=True)
        crowds = keys[np.bincount(inverse, columns["kinds"][large], len(keys)) > crowd]
        if len(crowds):
            yield pa.RecordBatch.from_arrays([pa.array([crowds.tobytes()], pa.binary())], names=["crowds"])

    def keep_repeated(batches: Iterator[pa.RecordBatch], crowded: bool = False) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        columns = unpack(parts, STRETCH | {"again": "?"})
        if not len(columns["key"]):
            return
        _, inverse, times = np.unique(columns["key"], return_inverse=True, return_counts=True)
        # "again" of one stretch holds for all others with its key.
        known = np.zeros(len(times), bool)
        known[inverse[columns["again"]]] = True
        kept = (times[inverse] > 1) | known[inverse]
        crowds = next(b"".join(b.column("crowds")[0].as_py()) for b in parts if b.num_rows)
        if crowds:
            kept &= np.isin(columns["key"], np.frombuffer(crowds, "<u8")) == crowded
        if kept.any():
            found = {name: columns[name][kept] for name in STRETCH}
            yield pack(found, document_shard(found))

    def keep_crowded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return keep_repeated(batches, crowded=True)

    def find_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[np.ndarray, ...]] = []
            size = 0
            for i in range(batch.num_rows):
                start, count = (np.frombuffer(batch.column(n)[i].as_py(), "<u4").astype(np.int64) for n in (4, 5))
                at = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
                key = window_hashes(units, units.split(batch.column(2)[i].as_py()), at)
                found.append((key, *(np.full(len(at), batch.column(n)[i].as_py(), np.int64) for n in (0, 1)), at.astype("<u4")))
                size += len(at)
                if i == batch.num_rows - 1 or size > PIECE:
                    key, doc, text, start = (np.concatenate(x) for x in zip(*found))
                    columns = {"key": key, "doc": doc, "text": text, "start": start, "count": np.ones(len(key), "<u4")}
                    yield deal_keys(columns, key, np.zeros(len(key), bool))
                    found, size = [], 0

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[bytes, tuple[int, int]] = {}
            rows: list[tuple[int, int, int, int, int, bytes]] = []
            order = np.lexsort((batch.column(1).to_numpy(), batch.column(0).to_numpy())).tolist()
            for i in order:
                doc, text_id = batch.column(0)[i].as_py(), batch.column(1)[i].as_py()
                parts = units.split(batch.column(2)[i].as_py())
                key, start, count = (np.frombuffer(batch.column(3 + n)[i].as_py(), kind) for n, kind in enumerate(("<u8", "<u4", "<u4")))
                by_start = np.argsort(start, kind="stable")
                for k, s, c in zip(key[by_start].tolist(), start[by_start].tolist(), count[by_start].tolist()):
                    text = units.join(parts[s : s + c + units.window - 1])
                    first = seen.setdefault(text, (doc, s))
                    # A copy of what was just seen in an earlier place needs no comparison.
                    earlier = first < (doc, s) if within else first[0] < doc
                    rows.append((k, doc, text_id, s, c, b"" if earlier else text))
                if len(rows) > ROWS:
                    yield _pack_texts(rows, shard_of, document_shard)
                    rows = []
            if rows:
                yield _pack_texts(rows, shard_of, document_shard)

    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        columns = unpack(parts, STRETCH | {"size": "<u4"})
        if not len(columns["key"]):
            return
        data = b"".join(x.as_py() for b in parts for x in b.column(b.num_columns - 1))
        found = _repeats(columns, data, units, compare, within)
        yield pack(found, document_shard(found))

    def combine_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = unpack(list(batches), STRETCH)
        if len(columns["doc"]):
            yield by_document(columns, {"key": "", **FOUND})

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = unpack(list(batches), PLACE)
        if len(columns["doc"]):
            yield by_document(columns, FOUND)

    keyed = keyed_documents(docs).select("doc", "text_id", "body")
    packed = schema(STRETCH, "shard int")
    dealt = packed + ", again binary, kinds binary"

    def with_text(known: DataFrame) -> DataFrame:
        # A document has keys in many shards; they meet in one place before they become a row.
        own = known.repartitionById(shards, "shard").mapInArrow(combine_keys, schema({"key": "", **FOUND}, "doc long", "text_id long"))
        return keyed.join(own, ["doc", "text_id"]).select("doc", "text_id", "body", "key", "start", "count")

    keys = keyed.mapInArrow(find_keys, dealt).repartitionById(shards, "shard")
    crowds = keys.mapInArrow(find_crowds, "crowds binary").agg(F.collect_list("crowds"))
    keys = keys.withColumn("crowds", crowds.scalar())
    # A condition on the partition stays behind the shuffle, so that the keys aren't computed again.
    any_crowds = F.when(F.spark_partition_id() >= 0, F.size("crowds")) > 0
    crowded = with_text(keys.where(any_crowds).mapInArrow(keep_crowded, packed))
    windows = crowded.mapInArrow(find_windows, dealt).repartitionById(shards, "shard").withColumn("crowds", F.array().cast("array<binary>"))
    texts = with_text(keys.mapInArrow(keep_repeated, packed).unionByName(windows.mapInArrow(keep_repeated, packed)))
    cuts = texts.mapInArrow(cut, packed + ", size binary, data binary").repartitionById(shards, "shard")
    # What all shards found in a document meets in one place before it becomes a row.
    repeats = cuts.mapInArrow(find_repeats, schema(PLACE, "shard int")).repartitionById(shards, "shard")
    return repeats.mapInArrow(combine, schema(FOUND, "doc long", "text_id long"))


def _pack_texts(
    rows: list[tuple[int, int, int, int, int, bytes]], shard_of: Callable[[np.ndarray], np.ndarray], document_shard: Callable[[Columns], np.ndarray]
) -> pa.RecordBatch:
    key, doc, text_id, start, count, texts = zip(*rows)
    columns = {name: np.array(x, kind) for (name, kind), x in zip(STRETCH.items(), (key, doc, text_id, start, count))}
    columns["size"] = np.fromiter(map(len, texts), "<u4", len(texts))
    shard = np.where(columns["size"] > 0, shard_of(columns["key"]), document_shard(columns))
    packed = pack(columns, shard)
    order = np.argsort(shard, kind="stable")
    limits = np.append(np.unique(shard[order], return_index=True)[1], len(order)).tolist()
    order = order.tolist()
    data = [b"".join(texts[i] for i in order[a:b]) for a, b in zip(limits, limits[1:])]
    return pa.RecordBatch.from_arrays([*packed.columns, pa.array(data, pa.binary())], names=[*packed.schema.names, "data"])


def _runs(doc: np.ndarray, text: np.ndarray, start: np.ndarray) -> Columns:
    """Windows as runs of neighbouring ones."""
    order = np.lexsort((start, text, doc))
    doc, text, start = doc[order], text[order], start[order]
    follows = (doc[1:] == doc[:-1]) & (text[1:] == text[:-1]) & (start[1:] - start[:-1] <= 1)
    first = np.flatnonzero(np.concatenate([np.ones(min(1, len(doc)), bool), ~follows]))
    last = np.append(first[1:], len(doc))[: len(first)] - 1
    return {"doc": doc[first], "text": text[first], "start": start[first], "count": start[last] - start[first] + 1}


def _repeats(columns: Columns, data: bytes, units: Units, compare: Compare, within: bool) -> Columns:
    """Runs of repeated window starts in all stretches of a shard, as ``PLACE``."""
    doc, start, count = columns["doc"], columns["start"].astype(np.int64), columns["count"].astype(np.int64)
    ends = np.cumsum(columns["size"], dtype=np.int64)
    copies = columns["size"] == 0  # found to repeat before they were sent
    own = np.flatnonzero(~copies)
    own = own[np.lexsort((start[own], doc[own]))]
    number: dict[bytes, int] = {}
    passage = np.empty(len(own), np.int64)
    for i, (a, b) in enumerate(zip((ends - columns["size"])[own].tolist(), ends[own].tolist())):
        passage[i] = number.setdefault(data[a:b], len(number))
    first = own[np.unique(passage, return_index=True)[1]]
    found, offset = compare(Passages(list(number), columns["key"][first], doc[first], start[first], count[first]))
    # A later copy of a passage repeats all of its windows; one in the same document may not count.
    later = (doc[own] > doc[first][passage]) | (within & (doc[own] == doc[first][passage]) & (start[own] > start[first][passage]))
    same = np.flatnonzero(~later)
    by_passage = same[np.argsort(passage[same], kind="stable")]
    left = np.searchsorted(passage[by_passage], found, "left")
    times = np.searchsorted(passage[by_passage], found, "right") - left
    place = by_passage[np.repeat(left, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)]
    single = own[place]
    whole = np.concatenate([np.flatnonzero(copies), own[later]])
    runs = _runs(doc[single], columns["text"][single], start[single] + np.repeat(offset, times))
    wholes = {"doc": doc[whole], "text": columns["text"][whole], "start": start[whole], "count": count[whole]}
    return {name: np.concatenate([wholes[name], runs[name]]).astype(kind) for name, kind in PLACE.items()}


def covered_units(starts: bytes, counts: bytes, size: int, window: int) -> np.ndarray:
    """Which of a document's units lie in a repeated window."""
    start, count = (np.frombuffer(data, "<u4").astype(np.int64) for data in (starts, counts))
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + count + window - 1, -1)
    return np.cumsum(change[:-1]) > 0
