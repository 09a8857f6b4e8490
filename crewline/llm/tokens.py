"""Token ids of whole texts, as the ``tokenizers`` library gives them, for large corpora.

The library spends most of its time on merging the letters of words that it has merged before. Where
the tokenizer splits a text into words before merging, each distinct word needs one call only.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Sequence
from functools import lru_cache

import numpy as np

#: Characters on which the two splitters below and the library agree: they are their own composed
#: form, and they are clearly letters, digits or signs.
PLAIN = re.compile("[\n -~À-ÖØ-öø-ÿ¡¿«»]*")
#: The split pattern of the supported tokenizers, and the same for lower-cased plain texts.
LIBRARY_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
PLAIN_SPLIT = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|'(?:[stmd]|re|ve|ll)|[^\sa-zß-öø-ÿ0-9]+")
NORMALIZERS = ["NFC", "Replace", "Lowercase"]


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's content, read where the job starts and sent along with its tasks.

    ``folder`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class TokenEncoder:
    """Encodes texts with a ``tokenizers`` model, remembering the ids of words.

    Special strings inside a text become special tokens, as the library does by default; none are
    added. A null text has no ids. Tokenizers that don't split words as ``LIBRARY_SPLIT`` does are
    supported too, at the library's own speed.
    """

    def __init__(self, model: bytes, remember: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already fill the cores
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(model.decode())
        self.known: dict[str, bytes] = {}
        self.remember = remember
        spec = json.loads(model)
        self.special = [t["content"] for t in spec.get("added_tokens") or ()]
        steps = (spec.get("normalizer") or {}).get("normalizers") or []
        splits = (spec.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        self.by_word = ([s["type"] for s in steps] == NORMALIZERS and not spec.get("post_processor")
                        and (splits[0].get("pattern") or {}).get("Regex") == LIBRARY_SPLIT
                        and not any(re.search(r"\s", s) for s in self.special))
        suffix, vocabulary = spec["model"].get("end_of_word_suffix"), spec["model"].get("vocab") or {}
        if self.by_word:
            self.ends_word = np.zeros(self.library.get_vocab_size(), bool)
            self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers.

        New words of all texts are learned together, so pass many texts at a time.
        """
        if not self.by_word:
            return [self._library(t) if t else b"" for t in texts]
        # No token spans a space or a line end, so the library needs to see the odd chunks only.
        chunks = [[t or ""] if self._is_plain(t or "") else re.split("[ \n]", t) for t in texts]
        words = [[PLAIN_SPLIT.findall(c.lower()) if self._is_plain(c) else self._library(c) for c in part] for part in chunks]
        self._learn(set().union(*(w for part in words for w in part if isinstance(w, list))))
        ids = self.known.__getitem__
        return [b"".join(b"".join(map(ids, w)) if isinstance(w, list) else w for w in part) for part in words]

    def _is_plain(self, text: str) -> bool:
        return PLAIN.fullmatch(text) is not None and not any(s in text for s in self.special)

    def _library(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: set[str]) -> None:
        new = list(words.difference(self.known))
        if len(self.known) + len(new) > self.remember:
            self.known.clear()
            new = list(words)
        for i in range(0, len(new), 2000):
            some = new[i:i + 2000]
            # One call for many words is cheaper than one for each. Only the last token of a word ends it.
            ids = np.array(self.library.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, "<u4")
            cuts, data = [0, *(4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()], ids.tobytes()
            apart = [data[a:b] for a, b in zip(cuts, cuts[1:])] if len(cuts) == len(some) + 1 else map(self._library, some)
            self.known.update(zip(some, apart, strict=True))


@lru_cache(maxsize=2)
def token_encoder(model: bytes) -> TokenEncoder:
    """One encoder per model and Python process, so that tasks share what it remembers."""
    return TokenEncoder(model)
