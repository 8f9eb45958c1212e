"""Token ids of words, remembered within a Python worker."""

from __future__ import annotations

from collections.abc import Callable, Iterable

#: Words in each of the two generations that a worker remembers; about 30 MB each.
REMEMBERED_WORDS = 200_000


class WordIds:
    """Encodes lists of words, each distinct word once while it stays in use.

    ``encode`` turns new words into little-endian unsigned 32-bit ids.  When a
    generation is full it becomes the older one, from which words that occur
    again are taken over; memory stays bounded for any number of words.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]]):
        self._encode = encode
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def __call__(self, words: list[str]) -> bytes:
        """Ids of all words, one after another."""
        return b"".join(self.each(words))

    def each(self, words: list[str]) -> list[bytes]:
        """Ids of every word."""
        if new := set(words).difference(self._recent):
            self._add(new, words)
        return list(map(self._recent.__getitem__, words))

    def _add(self, new: set[str], words: list[str]) -> None:
        if len(self._recent) + len(new) > REMEMBERED_WORDS and self._recent:
            self._older, self._recent, new = self._recent, {}, set(words)
        unknown = []
        for word in new:
            ids = self._older.get(word)
            if ids is None:
                unknown.append(word)
            else:
                self._recent[word] = ids
        if unknown:
            self._recent.update(zip(unknown, self._encode(unknown), strict=True))
