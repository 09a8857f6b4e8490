"""Counts over one text that quality rules and the quality model share, each made when first asked for."""

from __future__ import annotations

from collections import Counter
from functools import cached_property

import numpy as np

SPACES = " \t\n\r\x0b\f"
SYMBOLS = "#*$%&|<>"


class TextMeasures:
    """A text whose words are what white space (space, tab, line ends, form feed) separates.

    A null text is empty. All counts are whole numbers over the whole text.
    """

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def data(self) -> bytes:
        return self.text.encode()

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Characters in words."""
        return len(self.text) - sum(map(self.text.count, SPACES))

    @cached_property
    def n_symbols(self) -> int:
        """Characters that markup, tables and junk consist of."""
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        """The lines that hold a word."""
        return [line for line in self.data.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words that lie in a window of three words found more than once in the text."""
        w = self.words
        windows = list(zip(w, w[1:], w[2:]))
        counts = Counter(windows)
        if len(counts) == len(windows):
            return 0
        again = np.fromiter((n > 1 for n in map(counts.__getitem__, windows)), bool, len(windows))
        covered = np.zeros(len(w), bool)
        for i in range(3):
            covered[i:len(w) - 2 + i] |= again
        return int(covered.sum())

    @cached_property
    def n_same_neighbours(self) -> int:
        """Words that equal the word before them."""
        return sum(map(bytes.__eq__, self.words, self.words[1:]))

    @cached_property
    def n_upper(self) -> int:
        """Words of two letters or more in capitals."""
        return sum(map(str.isupper, filter(lambda w: len(w) > 1, self.text.split())))

    @cached_property
    def n_shouts(self) -> int:
        return self.text.count("!")
