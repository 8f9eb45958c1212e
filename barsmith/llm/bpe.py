"""Byte-level BPE encoding and decoding of whole texts.

A text is cut into words by the vocabulary's split pattern.  Each distinct
word is merged once per worker: its part boundaries and the ranks of the
adjacent pairs sit in two flat lists, the lowest rank is found by a scan, its
boundary is deleted and the two neighbouring ranks are refreshed.  Words too
long for repeated scans are merged in the same order through a heap.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from barsmith.llm.word_ids import WordIds

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Words up to this many bytes are merged by scanning; the result is the same either way.
SCAN_BYTES = 256


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(rest)) for b in range(256)]


class ByteBpe:
    """Encoder and decoder for one byte-level BPE vocabulary (a ``tokenizer.json`` file)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = _byte_letters()
        byte_of = {letter: byte for byte, letter in enumerate(letters)}
        vocabulary = spec["model"]["vocab"]
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._bytes = {i: bytes(map(byte_of.__getitem__, token)) for token, i in vocabulary.items() if token not in self._special}
        self._bytes |= {i: content.encode() for content, i in self._special.items()}
        self._letter_ids = [vocabulary[letter] for letter in letters]
        # A pair of parts is one number, so that looking up its rank builds no objects.
        self._ranks: dict[int, int] = {}
        self._merged: list[int] = []
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._ranks[vocabulary[left] << 32 | vocabulary[right]] = rank
            self._merged.append(vocabulary[left + right])
        self._split = regex.compile(SPLIT_PATTERN)
        by_length = sorted(self._special, key=len, reverse=True)
        self._special_pattern = regex.compile("|".join(map(regex.escape, by_length))) if by_length else None
        self._words = WordIds(lambda words: map(self._merge, words))

    def _merge(self, word: str) -> bytes:
        parts = [self._letter_ids[byte] for byte in word.encode("utf-8")]
        merged = self._scan(parts) if len(parts) <= SCAN_BYTES else self._heap(parts)
        return pack(f"<{len(merged)}I", *merged)

    def _scan(self, parts: list[int]) -> list[int]:
        """Merge a short word: one entry of ``parts`` per boundary, one of ``ranks`` per adjacent pair."""
        find, none = self._ranks.get, len(self._merged)
        ranks = [find(left << 32 | right, none) for left, right in zip(parts, parts[1:])]
        while ranks:
            lowest = min(ranks)
            if lowest == none:
                break
            i = ranks.index(lowest)
            parts[i] = part = self._merged[lowest]
            del parts[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = find(part << 32 | parts[i + 1], none)
            if i:
                ranks[i - 1] = find(parts[i - 1] << 32 | part, none)
        return parts

    def _heap(self, parts: list[int]) -> list[int]:
        """Merge a long word in the same order; a merged part keeps the place of its first byte."""
        size = len(parts)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap: list[tuple[int, int, int, int]] = []

        def push(left: int) -> None:
            right = after[left]
            if right < size and (rank := self._ranks.get(parts[left] << 32 | parts[right])) is not None:
                heapq.heappush(heap, (rank, left, parts[left], parts[right]))

        for left in range(size):
            push(left)
        while heap:
            rank, left, first, second = heapq.heappop(heap)
            right = after[left]
            if right >= size or parts[left] != first or parts[right] != second:
                continue
            parts[left], parts[right] = self._merged[rank], -1
            after[left] = after[right]
            if after[right] < size:
                before[after[right]] = left
            push(left)
            if before[left] >= 0:
                push(before[left])
        return [part for part in parts if part >= 0]

    def encode(self, text: str) -> bytes:
        """Ids of the whole text as little-endian unsigned 32-bit integers.

        Special tokens written in the text become their own ids.
        """
        if self._special_pattern is None:
            return self._words(self._split.findall(text))
        encoded, at = [], 0
        for found in self._special_pattern.finditer(text):
            encoded += [self._words(self._split.findall(text[at : found.start()])), pack("<I", self._special[found.group()])]
            at = found.end()
        return b"".join([*encoded, self._words(self._split.findall(text[at:] if at else text))])

    def decode(self, ids: bytes) -> str:
        """Text of the ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self._bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_byte_bpe(path: str) -> ByteBpe:
    """The vocabulary of a file, read once per worker."""
    return ByteBpe(path)


def encode_texts(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text: ``id, ids`` with ids as little-endian unsigned 32-bit integers in a binary.

    A null text is encoded as an empty one, which has no tokens.  Repeated
    rows and null ids stay as they are; other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_byte_bpe(vocabulary)
        for batch in batches:
            for part in _by_size(batch):
                encoded = [bpe.encode(text.as_py() or "") for text in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(encoded, pa.binary())], names=["id", "ids"])

    chosen = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    return chosen.mapInArrow(run, f"id {chosen.schema['id'].dataType.simpleString()}, ids binary")


def decode_tokens(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Decode the rows of :func:`encode_texts` back to ``id, text``; a null or empty binary gives an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_byte_bpe(vocabulary)
        for batch in batches:
            for part in _by_size(batch):
                texts = [bpe.decode(ids.as_py() or b"") for ids in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], names=["id", "text"])

    chosen = encoded.select("id", "ids")
    return chosen.mapInArrow(run, f"id {chosen.schema['id'].dataType.simpleString()}, text string")


def round_trip_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode and decode every document; report token counts and digests of ids and decoded text.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256``.  Ids and texts
    never leave the worker that made them, so a corpus can be checked
    without shuffling or storing it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_byte_bpe(vocabulary)
        for batch in batches:
            counts, ids_digests, text_digests = [], [], []
            for text in batch.column(1):
                ids = bpe.encode(text.as_py() or "")
                counts.append(len(ids) // 4)
                ids_digests.append(hashlib.sha256(ids).hexdigest())
                text_digests.append(hashlib.sha256(bpe.decode(ids).encode("utf-8")).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def _by_size(batch: pa.RecordBatch, target: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of a batch that hold about ``target`` bytes each, so that results stay small."""
    rows = max(1, int(batch.num_rows * target / max(batch.nbytes, 1)))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)
