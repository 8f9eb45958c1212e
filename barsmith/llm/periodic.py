"""Stretches of a text that repeat themselves at once: the same words over and over.

A run is a longest stretch with a period, held at least twice.  Every run contains
a word that is the smallest of its rotations in some order of the alphabet, and
such words are known from the order of the text's suffixes.  Each is extended to
both sides as far as its period holds, by the common prefixes of suffixes of the
text and of the reversed text.  Both come from suffix trees.

Trees are built only where a run can lie: every word of a run lies in six words
that come again within half its length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barsmith.llm.repeats import mix

#: Documents searched for repetition at a time.
DOCUMENTS = 512

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class SuffixTree:
    """Order and common prefixes of all suffixes of a sequence of numbers from 0 on, by Ukkonen's construction."""

    def __init__(self, letters: list[int]):
        text = [*letters, max(letters, default=0) + 1]  # an end that occurs nowhere else
        size, spread = len(text), text[-1] + 1
        # Edges: where the label begins, and its length; leaves reach to the end of the text, however long it grows.
        begin, length, link, child = [0], [size + 1], [0], {}
        node, active = 0, 0
        for end, letter in enumerate(text):
            active += 1
            unlinked = 0
            while active:
                key = node * spread + text[end - active + 1]
                below = child.get(key)
                while below is not None and active > length[below]:
                    active -= length[below]
                    node = below
                    key = node * spread + text[end - active + 1]
                    below = child.get(key)
                if below is None:
                    child[key] = len(begin)
                    begin.append(end - active + 1)
                    length.append(size + 1)
                    link.append(0)
                    link[unlinked], unlinked = node, 0
                elif text[begin[below] + active - 1] == letter:
                    link[unlinked] = node
                    break
                else:
                    middle = child[key] = len(begin)
                    begin += begin[below], end
                    length += active - 1, size + 1
                    link += 0, 0
                    begin[below] += active - 1
                    length[below] -= active - 1
                    child[middle * spread + text[begin[below]]] = below
                    child[middle * spread + letter] = middle + 1
                    link[unlinked] = unlinked = middle
                if node:
                    node = link[node]
                else:
                    active -= 1
        self.rank, self._shared = self._tour(child, spread, begin, length)

    @staticmethod
    def _tour(child: dict[int, int], spread: int, begin: list[int], length: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Walk around the tree in order of letters: the rank of every suffix, and what each shares with the one ranked before.

        That is the depth of the lowest node that the walk passes between their leaves.
        """
        size = length[0] - 1
        edges, nodes = np.fromiter(child, np.int64, len(child)), np.fromiter(child.values(), np.int64, len(child))
        order = np.argsort(-edges)  # the stack below turns the order round
        below, above = nodes[order].tolist(), -(edges[order] // spread)
        inner = -np.arange(len(begin))
        first, last = (np.searchsorted(above, inner, side).tolist() for side in ("left", "right"))
        suffixes, shared, lowest = [], [], 0
        stack = [(node, 0) for node in below[first[0] : last[0]]]
        while stack:
            node, depth = stack.pop()
            if depth < lowest:
                lowest = depth
            if begin[node] + length[node] > size:
                suffixes.append(begin[node] - depth)
                shared.append(lowest)
                lowest = size
            else:
                depth += length[node]
                stack += [(lower, depth) for lower in below[first[node] : last[node]]]
        rank = np.empty(size, np.int64)
        rank[suffixes] = np.arange(size)
        return rank, np.array(shared)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common prefix of the suffixes at each a and b, which differ.

        The lowest node between two leaves is the lower one of two ranges that
        overlap.  All questions are answered range length by range length, so one
        table of lowest nodes is enough.
        """
        first, last = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.frexp(last - first)[1] - 1
        result, lowest = np.empty(len(first), np.int64), self._shared
        for number in range(int(level.max(initial=-1)) + 1):
            here, span = np.flatnonzero(level == number), 1 << number
            result[here] = np.minimum(lowest[first[here]], lowest[last[here] - span])
            lowest = np.minimum(lowest[:-span], lowest[span:])
        return result


def _next_lower(values: list[int]) -> list[int]:
    """For every value, the place of the next lower one, or the number of values."""
    following, waiting = [len(values)] * len(values), []
    for place, value in enumerate(values):
        while waiting and values[waiting[-1]] > value:
            following[waiting.pop()] = place
        waiting.append(place)
    return following


def find_runs(letters: list[int], least: int = 12) -> np.ndarray:
    """``start, length, period`` of every run of ``least`` letters or more, by start, then period.

    A suffix up to the next lower one is the longest word that starts there and is
    smaller than its rotations; with the order turned round, up to the next higher one.
    """
    size, tree = len(letters), SuffixTree(letters)
    rank = tree.rank.tolist()
    start = np.tile(np.arange(size), 2)
    end = np.array(_next_lower(rank)[:-1] + _next_lower([-r for r in rank])[:-1], np.int64)
    inside = (end < size) & (2 * (end - start) <= size)
    start, end = start[inside], end[inside]
    right, left = tree.common(start, end), SuffixTree(letters[::-1]).common(size - start, size - end)
    period = end - start
    runs = np.stack([start - left, period, left + period + right], axis=1)
    return np.unique(runs[runs[:, 2] >= np.maximum(least, 2 * period)], axis=0)[:, [0, 2, 1]]


def repetitive_stretches(words: np.ndarray, texts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and ends of the stretches that can hold runs; ``texts`` has the number of each word's text.

    A run of ``least`` words or more consists of windows of half as many that lie
    in it again, so at most half its length away.
    """
    window = (least + 1) // 2
    count = max(len(words) - window + 1, 0)
    hashes = texts[:count].astype(np.uint64)
    for i in range(window):
        hashes = mix(hashes * np.uint64(0x9E3779B97F4A7C15) + words[i : i + count].astype(np.uint64))
    order = np.argsort(hashes, kind="stable")
    order = order[texts[order] == texts[order + window - 1]]
    same = hashes[order[1:]] == hashes[order[:-1]]
    apart = np.where(same, order[1:] - order[:-1], len(words))
    nearest = np.full(count, len(words))
    nearest[order] = np.minimum(np.append(apart, len(words)), np.append(len(words), apart))[: len(order)]
    places = np.flatnonzero(nearest < len(words))
    for last in (False,) * 8 + (True,):  # a few rounds leave little that has no run
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, places, 1)
        np.add.at(edges, places + window, -1)
        covered = np.cumsum(edges)[:-1] > 0
        number = np.cumsum(np.diff(covered, prepend=False) | np.diff(texts, prepend=-1).astype(bool))
        first = np.flatnonzero(covered & (np.diff(number, prepend=-1) > 0))
        length = np.bincount(number, covered, int(number[-1]) + 1 if len(number) else 0).astype(np.int64)
        kept = places[(2 * nearest[places] <= length[number[places]]) & (length[number[places]] >= least)]
        if last or len(kept) == len(places):
            break
        places = kept
    return first, first + length[number[first]]


def collapse_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """``doc_id, runs, collapsed``: what each text repeats at once, and the text with every run cut to its first period.

    A run is a stretch of ``least`` words or more that holds its smallest period
    at least twice and can't be longer; ``runs`` lists start (word number), length
    and period, by start, then period.  Words lie between ASCII white space and are
    joined by one space.  A null, empty or short text has no runs.  Repeated rows
    and null ids stay; other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, DOCUMENTS):
                part = batch.slice(start, DOCUMENTS)
                found = collapse([(text.as_py() or "").encode("utf-8").split() for text in part.column(1)])
                runs, kept = zip(*found)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(runs, RUNS), pa.array(kept, pa.string())], names=["doc_id", "runs", "collapsed"])

    def collapse(texts: list[list[bytes]]) -> Iterator[tuple[list[dict], bytes]]:
        numbers = defaultdict(count().__next__)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        words = np.concatenate([np.fromiter(map(numbers.__getitem__, text), np.int64, len(text)) for text in texts])
        owner = np.repeat(np.arange(len(texts)), sizes)
        runs: dict[int, list[np.ndarray]] = defaultdict(list)
        for first, end in zip(*repetitive_stretches(words, owner, least)):
            letters = np.unique(words[first:end], return_inverse=True)[1].tolist()
            text = int(owner[first])
            runs[text].append(find_runs(letters, least) + [int(first - sizes[:text].sum()), 0, 0])
        for number, text in enumerate(texts):
            found = np.concatenate(runs[number]).tolist() if number in runs else []
            if found:
                kept = np.ones(len(text), bool)
                for start, length, period in found:
                    kept[start + period : start + length] = False
                text = [text[i] for i in np.flatnonzero(kept).tolist()]
            yield [{"start": a, "length": b, "period": c} for a, b, c in found], b" ".join(text).decode("utf-8")

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
