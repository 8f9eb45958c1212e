"""Removing passages that repeat across documents, with Aho-Corasick automata.

Recurring passages are confirmed within shards of the corpus.  Each shard compiles
its recurring windows of words into one automaton, and the text of every document
that may hold them streams through it to locate every occurrence.
"""

from __future__ import annotations

from itertools import groupby
from operator import itemgetter

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.repeats import Passages, Words, covered_units, repeated_starts, rewritten_documents

#: Code points that stand for words in an automaton; the range leaves out surrogates.
LETTERS = range(0xE000, 0x110000)


def locate_phrases(passages: Passages, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Passage and offset of every window of words that also occurs in a document with a smaller id.

    Passages come in order of their first document.  Those that share a key
    form a group, and groups share an automaton until its letters run out.  A
    group with more words than letters is split between different windows.
    """
    found: list[int] = []
    offsets: list[int] = []
    order = np.argsort(passages.key, kind="stable")
    keys = passages.key[order]
    edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]])) if len(keys) else np.zeros(1, np.int64)
    letters: dict[bytes, str] = {}
    group: list[tuple[int, int, str]] = []
    for a, b in zip(edges.tolist(), edges[1:].tolist()):
        if b - a == 1:
            continue  # no other passage could hold one of its windows
        members = sorted(order[a:b].tolist())
        parts = [(i, 0, passages.texts[i].split(b" ")) for i in members]
        size = sum(len(words) for _, _, words in parts)
        if size > len(LETTERS) and len({word for _, _, words in parts for word in words}) > len(LETTERS):
            # Sorted, equal windows are neighbours and get the same automaton.
            alone = sorted((words[at : at + window], i, at) for i, _, words in parts for at in range(len(words) - window + 1))
            runs = [[(i, at, words) for words, i, at in same] for _, same in groupby(alone, key=itemgetter(0))]
        else:
            runs = [parts]
        for run in runs:
            if len(letters) + sum(len(words) for _, _, words in run) > len(LETTERS):
                _stream(group, passages.doc, window, found, offsets)
                letters, group = {}, []
            for i, at, words in run:
                group.append((i, at, "".join([letters.get(w) or letters.setdefault(w, chr(LETTERS[len(letters)])) for w in words])))
    _stream(group, passages.doc, window, found, offsets)
    return np.array(found, np.int64), np.array(offsets, np.int64)


def _stream(group: list[tuple[int, int, str]], doc: np.ndarray, window: int, found: list[int], offsets: list[int]) -> None:
    """Locate the recurring windows of texts, each given with its passage and its offset there."""
    first: dict[str, int] = {}
    recurring: dict[str, int] = {}
    documents = doc.tolist()
    for i, _, text in group:
        for at in range(len(text) - window + 1):
            phrase = text[at : at + window]
            seen = first.setdefault(phrase, i)
            if documents[seen] != documents[i]:
                recurring[phrase] = seen
    if not recurring:
        return
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for phrase, i in recurring.items():
        automaton.add_word(phrase, i)
    automaton.make_automaton()
    for i, at, text in group:
        for end, earliest in automaton.iter(text):
            if documents[earliest] < documents[i]:
                found.append(i)
                offsets.append(at + end - window + 1)


def remove_repeated_phrases(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every word in a ``window``-word passage that also occurs in a document with a smaller doc_id.

    Returns ``doc_id, n_words, n_removed, kept`` (the remaining words, joined by
    one space) and the other columns of ``docs`` in ``rest``.  Passages are judged
    on the input.  A null or blank text has no words; rows that repeat a doc_id
    don't count as each other's earlier documents.
    """
    units = Words(window)
    repeats = repeated_starts(docs, units, lambda passages: locate_phrases(passages, window), within=False)

    def rewrite(text: str, start: bytes | None, count: bytes | None) -> tuple[int, int, str]:
        words = kept = units.split(text)
        if start:
            gone = covered_units(start, count, len(words), window)
            kept = [word for word, out in zip(words, gone.tolist()) if not out]
        return len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8")

    return rewritten_documents(docs, repeats, rewrite, "n_words long, n_removed long, kept string")


def without_repeated_phrases(docs: DataFrame, window: int = 13) -> DataFrame:
    """The documents with repeated passages removed from ``text``; documents that keep no word go.

    Columns stay as they are; an ``n_chars`` column gets the new length.
    """
    changed = remove_repeated_phrases(docs, window).where("kept <> ''")
    value = {"doc_id": F.col("doc_id"), "text": F.col("kept"), "n_chars": F.char_length("kept").cast("long")}
    return changed.select(*(value.get(name, F.col("rest").getField(name)).alias(name) for name in docs.columns))
