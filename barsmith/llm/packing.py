"""Packing token streams into sequences by power-of-two decomposition.

A document of n tokens is split into pieces whose lengths are the powers of
two in n (whole maximal pieces first).  Each piece is a sequence of its own,
so no sequence crosses documents and none is padded; sequences of equal length
form a bucket from which a trainer draws its batches.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from string import punctuation
from struct import pack
from unicodedata import is_normalized
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.word_ids import WordIds


class WordTokenizer:
    """A tokenizer that drops white space and letter case and never joins words across white space."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a worker per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        names = self._tokenizer.get_vocab(with_added_tokens=False)
        self._ends_word = np.zeros(max(names.values()) + 1, bool)
        self._ends_word[[number for name, number in names.items() if name.endswith("</w>")]] = True
        self._stems = WordIds(self._encode_stems)
        self._words = WordIds(self._encode_words)

    def _encode_stems(self, stems: list[str]) -> list[bytes]:
        """Ids of stems.  All that are only letters are encoded as one text: each ends with the one token that ends a word."""
        letters = [stem for stem in stems if stem.lower().isalpha()]
        ids = np.array(self._tokenizer.encode(" ".join(letters), add_special_tokens=False).ids, "<u4")
        ends = ((np.flatnonzero(self._ends_word[ids]) + 1) * 4).tolist()
        if len(ends) != len(letters):  # letters to Python that the tokenizer doesn't know as such
            return self._encode_each(stems)
        data = ids.tobytes()
        found = dict(zip(letters, (data[a:b] for a, b in zip([0, *ends], ends))))
        others = [stem for stem in stems if stem not in found]
        found.update(zip(others, self._encode_each(others)))
        return [found[stem] for stem in stems]

    def _encode_each(self, words: list[str]) -> list[bytes]:
        encoded = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [pack(f"<{len(word.ids)}I", *word.ids) for word in encoded]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of words; marks after letters are tokens of their own, whatever the letters are."""
        stems = [word.rstrip(punctuation) for word in words]
        # A capital letter may turn into a small one and a mark, which joins the marks after it.
        stems = [stem if stem.lower().isalpha() else word for stem, word in zip(stems, words)]
        marks = self._stems.each([word[len(stem) :] for stem, word in zip(stems, words)])
        return [stem + mark for stem, mark in zip(self._stems.each(stems), marks)]

    def encode(self, text: str) -> bytes:
        """Ids of the whole text as little-endian unsigned 32-bit integers."""
        lowered = text.lower()
        # Lowering first makes fewer distinct words.  It must not make special tokens or compose other characters,
        # and a capital sigma lowers by its context here but not in the tokenizer.
        if "<|" not in text and "\u03a3" not in text and is_normalized("NFC", text) and is_normalized("NFC", lowered):
            text = lowered
        return self._words(text.replace("\n", " ").split(" "))


@lru_cache(maxsize=2)
def load_word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, read once per worker."""
    return WordTokenizer(path)


def binary_lengths(tokens: int, longest: int) -> list[int]:
    """Lengths of the pieces of a document: whole maximal ones, then the powers of two of the rest, falling."""
    whole, rest = divmod(tokens, longest)
    return [longest] * whole + [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]


def pack_documents(docs: DataFrame, tokenizer: str, end_token: int = 2, longest: int = 4096) -> DataFrame:
    """Tokenize every document, end it with ``end_token`` and split it into power-of-two sequences.

    Returns one row per piece: ``doc_id, start, length, tokens`` (little-endian
    unsigned 32-bit ids), ``doc_tokens, sequence_id, offset`` (always 0: the
    piece fills its sequence).  ``length`` names the bucket.  A null or empty
    text is the end token alone.  Rows that share a doc_id are packed each on
    its own, null ids included; other columns are left out.  There is no
    shuffle: a piece's sequence id follows from its place in the scan.
    """
    return _pieces(docs, tokenizer, end_token, longest, bytes, "tokens", "binary")


def checksum_pieces(docs: DataFrame, tokenizer: str, end_token: int = 2, longest: int = 4096) -> DataFrame:
    """The rows of :func:`pack_documents` with the CRC-32 of each piece's tokens, ``ids_crc32``, in place of the tokens."""
    return _pieces(docs, tokenizer, end_token, longest, crc32, "ids_crc32", "long")


def _pieces(docs: DataFrame, tokenizer: str, end_token: int, longest: int, made: Callable[[bytes], bytes | int], name: str, kind: str) -> DataFrame:
    """The pieces of all documents, with what is ``made`` of each one's ids in the column ``name``."""
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")

    end = pack("<I", end_token)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = load_word_tokenizer(tokenizer)
        for batch in batches:
            rows = max(1, int(batch.num_rows * (4 << 20) / max(batch.nbytes, 1)))
            for first in range(0, batch.num_rows, rows):
                part = batch.slice(first, rows)
                documents, starts, lengths, pieces, totals = [], [], [], [], []
                for i, text in enumerate(part.column(1).to_pylist()):
                    ids = words.encode(text or "") + end
                    at = 0
                    for length in binary_lengths(len(ids) // 4, longest):
                        documents.append(i)
                        starts.append(at)
                        lengths.append(length)
                        pieces.append(made(ids[4 * at : 4 * (at + length)]))
                        totals.append(len(ids) // 4)
                        at += length
                columns = (starts, pa.int64()), (lengths, pa.int64()), (pieces, pa.binary() if kind == "binary" else pa.int64()), (totals, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(documents, pa.int64())), *(pa.array(*column) for column in columns)],
                    names=["doc_id", "start", "length", name, "doc_tokens"],
                )

    of_id = docs.schema["doc_id"].dataType.simpleString()
    pieces = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {of_id}, start long, length long, {name} {kind}, doc_tokens long")
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Store packed sequences with one folder per length, so that a batch holds sequences of one length."""
    pieces.write.partitionBy("length").parquet(path)
