"""Spelling variants: words one letter apart, and the frequent form that each rare one stands for.

Two words that differ by one inserted, deleted or replaced letter agree in all but
one of three parts.  Words are therefore dealt three times, each time by two of
their parts.  Where they meet, the words are the bits of long numbers: one number
for each position and letter says which words have that letter there.  A word
reads these numbers letter by letter, at its own position and one to either side,
and so keeps the sets of words equal so far and of those with one difference.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.lineage import checkpointed

#: Parts of a word, one of which holds the difference.
PARTS = 3
#: Words compared at once, if no more share a key.
CROWD = 512
#: 64-bit numbers in one set of sets, which bounds a task's memory.
CELLS = 1 << 20
#: Different words that a task counts before it passes their counts on.
COUNTED = 400_000


def count_words(docs: DataFrame, min_length: int = 7) -> DataFrame:
    """``word, n``: maximal runs of Latin letters in whole texts, with A-Z lowered, of ``min_length`` code points or more."""
    pattern = re.compile(f"[a-zÀ-ÿ]{{{min_length},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(pattern.findall((text.as_py() or "").encode("utf-8").lower().decode("utf-8")))
                if len(counts) >= COUNTED:
                    yield from _counts(counts)
                    counts.clear()
        yield from _counts(counts)

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _counts(counts: Counter[str]) -> Iterator[pa.RecordBatch]:
    table = pa.table({"word": pa.array(counts, pa.string()), "n": pa.array(counts.values(), pa.int64())})
    return iter(table.to_batches(1 << 16))


class LetterIndex:
    """Which words have a letter at a position, as bits of 64-bit numbers."""

    def __init__(self, words: list[str]):
        """``words`` come longest first."""
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        width = int(self.lengths[0])
        points = np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width)
        alphabet, letters = np.unique(points, return_inverse=True)
        self.letters = letters.reshape(points.shape)
        has = np.zeros((width + 1, len(alphabet), -(-len(words) // 64) * 64), bool)
        has[np.arange(width), self.letters, np.arange(len(words))[:, None]] = True
        self.having = np.packbits(has, axis=2, bitorder="little").view(np.uint64)
        self.of_length = {
            n: np.packbits(np.pad(self.lengths == n, (0, has.shape[2] - len(words))), bitorder="little").view(np.uint64)
            for n in range(int(self.lengths[-1]) - 1, width + 2)
        }

    def one_apart(self, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a word from ``first`` to before ``last``, and any word that differs from it by one letter."""
        lengths, letters = self.lengths[first:last], self.letters[first:last]
        equal = np.full((last - first, self.having.shape[2]), ~np.uint64(0))
        replaced, longer, shorter = (np.zeros_like(equal) for _ in range(3))
        for i in range(int(lengths[0])):
            n = np.searchsorted(-lengths, -i)  # words that have a letter here
            letter, same = letters[:n, i], equal[:n].copy()
            here = self.having[i, letter]
            replaced[:n] = (replaced[:n] & here) | (same & ~here)
            longer[:n] = (longer[:n] | same) & self.having[i + 1, letter]
            shorter[:n] = (shorter[:n] & self.having[i - 1, letter] if i else 0) | same
            equal[:n] = same & here
        for length in range(int(lengths[-1]), int(lengths[0]) + 1):
            rows = slice(np.searchsorted(-lengths, -length), np.searchsorted(-lengths, -length, "right"))
            replaced[rows] &= self.of_length[length]
            replaced[rows] |= (longer[rows] | equal[rows]) & self.of_length[length + 1]
            replaced[rows] |= shorter[rows] & self.of_length[length - 1]
        row, number = np.nonzero(replaced)
        hit, bit = np.nonzero(np.unpackbits(replaced[row, number].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        return row[hit] + first, number[hit] * 64 + bit


def best_near_words(keys: np.ndarray, shorter: np.ndarray, edges: np.ndarray, words: list[str], counts: np.ndarray) -> pa.RecordBatch:
    """For words that have near ones with the same key: how many, and the most frequent of them.

    ``shorter`` is the length of the shorter word of the pairs that a key is for,
    and ``edges`` where the part begins that the key leaves out.
    """
    order = np.array(sorted(range(len(words)), key=lambda i: -len(words[i])), np.int64)
    keys, shorter, edges, counts, words = keys[order], shorter[order], edges[order], counts[order], [words[i] for i in order.tolist()]
    index = LetterIndex(words)
    step = max(1, CELLS // index.having.shape[2])
    found = [index.one_apart(first, min(first + step, len(words))) for first in range(0, len(words), step)]
    a, b = (np.concatenate(x) for x in zip(*found))
    met = (keys[a] == keys[b]) & (np.minimum(index.lengths[a], index.lengths[b]) == shorter[a])
    a, b = a[met], b[met]
    # A letter inserted on the edge of two parts is found for both of them; only the first one counts.
    swap = index.lengths[a] > index.lengths[b]
    short, long = np.where(swap, b, a), np.where(swap, a, b)
    twice = (index.lengths[a] != index.lengths[b]) & (edges[a] > 0)
    padded = np.pad(index.letters, ((0, 0), (0, 1)), constant_values=-1)
    for i in range(padded.shape[1] - 1):
        twice &= (i < edges[a]) | (i >= shorter[a]) | (padded[short, i] == padded[long, i + 1])
    a, b = a[~twice], b[~twice]
    rank = np.empty(len(words), np.int64)
    rank[sorted(range(len(words)), key=lambda i: (-counts[i], words[i]))] = np.arange(len(words))
    by_word = np.lexsort((rank[b], a))
    word, first, size = np.unique(a[by_word], return_index=True, return_counts=True)
    best = b[by_word][first]
    return pa.RecordBatch.from_arrays([
        pa.array([words[i] for i in word.tolist()], pa.string()), pa.array(size, pa.int64()),
        pa.array([words[i] for i in best.tolist()], pa.string()), pa.array(counts[best], pa.int64()),
    ], names=["word", "n_near", "best", "best_n"])


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, best, best_n`` for words (``word, n``, distinct) with others one letter apart; ``best`` is the most frequent."""
    keyed = []
    for less in (0, 1):  # the word as the shorter one of a pair, or as the longer one
        shorter = F.length("word") - less
        for part in range(PARTS):
            edge, end = (F.floor(shorter * i / PARTS).cast("int") for i in (part, part + 1))
            rest = F.substr("word", F.length("word") - shorter + end + 1)
            key = F.xxhash64(shorter, F.lit(part), F.substr("word", F.lit(1), edge), rest)
            keyed.append(F.struct(key.alias("key"), shorter.alias("shorter"), edge.alias("edge")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            waiting.append(batch)
            size += batch.num_rows
            if size >= 16 * CROWD and batch.column(0)[-1] != waiting[0].column(0)[0]:
                table = pa.Table.from_batches(waiting)
                keys = table.column(0).to_numpy()
                last = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
                yield from compare(table.slice(0, last))
                waiting = table.slice(last).combine_chunks().to_batches()
                size -= last
        if waiting:
            yield from compare(pa.Table.from_batches(waiting))

    def compare(table: pa.Table) -> Iterator[pa.RecordBatch]:
        keys, shorter, edges, _, counts = (column.to_numpy() for column in table.columns)
        words = table.column("word").to_pylist()
        ends = np.append(np.flatnonzero(np.diff(keys)) + 1, len(keys)).tolist()
        start = 0
        for end, following in zip(ends, [*ends[1:], None]):
            if following is None or following - start > CROWD:
                part = slice(start, end)
                if end - start > 1:
                    yield best_near_words(keys[part], shorter[part], edges[part], words[part], counts[part])
                start = end

    dealt = words.select(F.explode(F.array(*keyed)).alias("of"), "word", "n").select("of.*", "word", "n")
    found = dealt.repartition("key").sortWithinPartitions("key").mapInArrow(run, "word string, n_near long, best string, best_n long")
    first = F.struct(-F.col("best_n"), F.col("best"))
    return found.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min_by("best", first).alias("best"), F.max("best_n").alias("best_n"))


def group_spellings(docs: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of ``min_length`` letters that occurs ``min_count`` times.

    ``form`` is the most frequent word one letter apart (ties: the first in
    code-point order) if it is at least ``ratio`` times as frequent, else null.
    ``root`` is the last word that forms lead to, or the word itself.  Null and
    empty texts have no words; ids and other columns play no part, and repeated
    rows count each time.
    """
    words = checkpointed(count_words(docs, min_length).where(F.col("n") >= min_count))
    near = words.join(near_words(words), "word", "left")
    formed = F.col("best_n") >= ratio * F.col("n")
    forms = checkpointed(near.select(
        "word", F.when(formed, F.col("best")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(formed, F.col("best_n")).alias("form_n")))
    # Frequency rises tenfold from word to form, so few doublings reach every end.
    steps = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = steps.join(steps.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left")
        if further.where("next IS NOT NULL").isEmpty():
            break
        steps = checkpointed(further.select("word", F.coalesce("next", "root").alias("root")))
    return forms.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
