"""A table of values computed once per distinct word, with a bound on its memory."""

from __future__ import annotations

from collections.abc import Callable

#: Longer words hardly repeat, so they are computed each time and never stored.
LONGEST_WORD = 100
#: About what an entry takes besides its word and value.
ENTRY_BYTES = 240


class WordTable(dict):
    """Values of words met so far in a Python worker, in about ``most_bytes`` of memory.

    When half of that is full, the words so far become the older half, which
    is dropped when the next half is full; words that still occur move over.
    """

    def __init__(self, value: Callable, most_bytes: int = 64 << 20):
        super().__init__()
        self.value, self.most_bytes, self.bytes, self.older = value, most_bytes, 0, {}

    def __missing__(self, word):
        found = self.older.get(word)
        if found is None:
            found = self.value(word)
        if len(word) <= LONGEST_WORD:
            self.bytes += ENTRY_BYTES + 2 * len(word)
            if self.bytes > self.most_bytes // 2:
                self.older = dict(self)
                self.clear()
                self.bytes = 0
            self[word] = found
        return found
