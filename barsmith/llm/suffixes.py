"""Removing repeated byte strings with sorted suffixes.

Suffixes of the passages that may repeat are sorted deep-shallow: a multikey
quicksort orders them by their first bytes, several at a time, and whatever
still ties there goes into blind tries, which store only the places where
suffixes part and read each new suffix once.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from barsmith.llm.repeats import Bytes, Passages, covered_units, repeated_starts, rewritten_documents

#: Bytes by which the first sort orders suffixes, in steps of eight.
SHALLOW = 24


class BlindTrie:
    """Strings of equal length in order, with equal ones together."""

    def __init__(self) -> None:
        self._root: list | None = None  # a leaf [string, members] or a branch [depth, children by byte, None]

    def insert(self, string: bytes, member: int) -> None:
        node = self._root
        if node is None:
            self._root = [string, [member]]
            return
        while len(node) == 3:
            children = node[1]
            node = children.get(string[node[0]]) or next(iter(children.values()))
        other = node[0]
        if other == string:
            node[1].append(member)
            return
        differs = int.from_bytes(other) ^ int.from_bytes(string)
        depth = len(string) - (differs.bit_length() + 7) // 8
        above, node = None, self._root
        while len(node) == 3 and node[0] < depth:
            above, node = node, node[1][string[node[0]]]
        leaf = [string, [member]]
        if len(node) == 3 and node[0] == depth:
            node[1][string[depth]] = leaf
            return
        branch = [depth, {other[depth]: node, string[depth]: leaf}, None]
        if above is None:
            self._root = branch
        else:
            above[1][string[above[0]]] = branch

    def groups(self) -> list[list[int]]:
        """Members of equal strings, in the order of the strings."""
        found, waiting = [], [self._root] if self._root else []
        while waiting:
            node = waiting.pop()
            if len(node) == 2:
                found.append(node[1])
            else:
                waiting += [child for _, child in sorted(node[1].items(), reverse=True)]
        return found


def sort_suffixes(data: bytes, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes at ``starts`` by their first ``depth`` bytes, and which equal the one before.

    ``data`` must reach ``depth`` bytes beyond every start.
    """
    order = np.arange(len(starts))
    tied = np.ones(len(starts), bool)  # with the one before
    tied[:1] = False
    if len(starts) < 2:
        return order, tied
    eight = np.ndarray((len(data) - 7,), ">u8", data, 0, (1,))
    shallow = min(SHALLOW, depth - depth % 8)
    for at in range(0, shallow, 8):
        # Only suffixes that tie with a neighbour are sorted further, each within its group.
        open_ = np.flatnonzero(tied | np.append(tied[1:], False))
        if not len(open_):
            return order, tied
        group = np.cumsum(~tied)[open_]
        word = eight[starts[order[open_]] + at].astype(np.uint64)
        by = np.lexsort((word, group))
        order[open_] = order[open_[by]]
        word = word[by]
        tied[open_[1:]] &= word[1:] == word[:-1]
    edges = np.flatnonzero(~np.append(tied, False))
    for a, b in zip(edges, edges[1:]):
        if b - a > 1:
            trie = BlindTrie()
            for i in order[a:b].tolist():
                at = int(starts[i])
                trie.insert(data[at + shallow : at + depth], i)
            groups = trie.groups()
            order[a:b] = [i for members in groups for i in members]
            tied[a + np.cumsum([0, *map(len, groups[:-1])])] = False
    return order, tied


def locate_strings(passages: Passages, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Passage and offset of every ``window``-byte string that also starts earlier."""
    _, group, times = np.unique(passages.key, return_inverse=True, return_counts=True)
    # Alone with its key, a passage can only repeat itself; then bytes that all its windows share come twice.
    alone = times[group] == 1 if len(group) else np.zeros(0, bool)
    for i in np.flatnonzero(alone):
        text, last = passages.texts[i], int(passages.count[i]) - 1
        alone[i] = last == 0 or (last + 24 <= window and text.find(text[last : last + 24]) == last)
    used = np.flatnonzero(~alone)
    data = b"".join(passages.texts[i] for i in used)
    sizes = np.fromiter((len(passages.texts[i]) for i in used), np.int64, len(used))
    count = passages.count[used]
    row = np.repeat(np.arange(len(used)), count)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    order, tied = sort_suffixes(data, (np.cumsum(sizes) - sizes)[row] + offset, window)
    string = np.empty(len(row), np.int64)
    string[order] = np.cumsum(~tied)
    doc, start = passages.doc[used][row], passages.start[used][row] + offset
    by = np.lexsort((start, doc, string))
    same = np.concatenate([[False], string[by][1:] == string[by][:-1]])[: len(by)]
    first = np.maximum.accumulate(np.where(same, 0, np.arange(len(by))))
    later = by[(doc[by] != doc[by][first]) | (start[by] != start[by][first])]
    return used[row[later]], offset[later]


def remove_repeated_strings(docs: DataFrame, window: int = 100) -> DataFrame:
    """Remove every byte in a ``window``-byte string that also starts earlier in the corpus.

    Earlier is in a document with a smaller doc_id, or before in the same one.
    Returns ``doc_id, n_bytes, n_removed, n_spans, kept`` (the remaining UTF-8
    bytes) and the other columns of ``docs`` in ``rest``.  Strings are judged on
    the input and never cross documents.  A null text is an empty one; rows
    that repeat both doc_id and text aren't earlier than each other.
    """
    units = Bytes(window)
    repeats = repeated_starts(docs, units, lambda passages: locate_strings(passages, window), within=True)

    def rewrite(text: str, start: bytes | None, count: bytes | None) -> tuple[int, int, int, bytes]:
        data = kept = units.split(text)
        spans = 0
        if start:
            gone = covered_units(start, count, len(data), window)
            spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[0])
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        return len(data), len(data) - len(kept), spans, kept

    return rewritten_documents(docs, repeats, rewrite, "n_bytes long, n_removed long, n_spans long, kept binary")
