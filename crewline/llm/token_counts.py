"""Token counts of whole texts by a ``sentencepiece`` model, without merging most words.

A byte-pair vocabulary holds many whole words. For each of its strings that starts a word it is
proved once, by encoding the string alone, whether it becomes one token. A text is then cut into
words; a proven word counts one, and only the rest go through the merges.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from crewline.llm.texts import measure_texts

SPACE = "▁"
COUNTS = pa.schema([("n_bytes", pa.int64()), ("n_tokens", pa.int64()), ("over_limit", pa.bool_())])


class PieceCounter:
    """Counts the tokens of texts without begin or end tokens."""

    def __init__(self, model: bytes, remember: int = 500_000):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        self.known: dict[str, int] = {}
        self.remember = remember
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        # Words can be merged apart from each other if no vocabulary string runs on into a next word
        # and the model takes texts as they are, with one space put in front.
        probe = " a  b\n"
        self.by_word = (not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces)
                        and self.library.normalize(probe) == SPACE + probe.replace(" ", SPACE))
        words = [p[1:] for p in pieces if p[0] == SPACE and len(p) > 1 and SPACE not in p[1:]]
        proven = (w for w, ids in zip(words, self.library.encode(words, num_threads=1), strict=True) if len(ids) == 1)
        self.whole = frozenset(["", *proven])  # a space that ends the text is a token, too

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if not self.by_word:
            return len(self.library.encode(text))
        if "  " in text or SPACE in text or text[0] == " " or text[-1] == " ":
            # A run of spaces belongs to the word after it; the library adds the first one itself.
            words = [w[1:] for w in re.findall(f"[ {SPACE}]+[^ {SPACE}]*", " " + text)]
        else:
            words = text.split(" ")
        rest = [w for w in words if w not in self.whole]
        return len(words) - len(rest) + sum(map(self._merged, rest))

    def _merged(self, word: str) -> int:
        n = self.known.get(word)
        if n is None:
            n = len(self.library.encode(word))
            if len(word) <= 40:
                if len(self.known) > self.remember:
                    self.known.clear()
                self.known[word] = n
        return n


@lru_cache(maxsize=2)
def piece_counter(model: bytes) -> PieceCounter:
    return PieceCounter(model)


def count_tokens(documents: DataFrame, model: bytes, carry: Sequence[str | Column] = ("doc_id",), text: str = "text",
                 limit: int = 4096) -> DataFrame:
    """The ``carry`` columns with each text's size in UTF-8, its tokens and whether they exceed ``limit``.

    Null and empty texts have no bytes and no tokens. Every row gives one row, repeated ones too.
    """
    def measure(texts: list[str | None]) -> Sequence[Sequence]:
        counter = piece_counter(model)
        counts = [counter.count(t) for t in texts]
        return [len((t or "").encode()) for t in texts], counts, [n > limit for n in counts]

    return measure_texts(documents, text, carry, COUNTS, measure)
