"""Finding benchmark passages in training documents, and removing the documents that hold them.

The benchmark's word windows go to every task as a hash set, and each document is read once. Words
that no benchmark holds end a possible match at once; where enough known words follow each other, a
combined hash of the window is looked up, and then the words themselves are compared. A benchmark too
large for one set is taken in blocks of items, with one scan of the documents for each.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewline.llm.texts import keep_texts, slices
from crewline.session import written

#: Letters, digits and everything beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Text of benchmark items in one hash set; a set takes some fifty times as much memory.
BLOCK_BYTES = 4 << 20


def words_of(text: str | None) -> list[str]:
    """The words of a text, A-Z in lower case. A null text has none."""
    return WORD.findall(text.encode().lower().decode()) if text else []


def combined_hash(columns: Sequence[np.ndarray]) -> np.ndarray:
    """One hash for each row of word numbers, given by column."""
    total = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        total = (total ^ column.astype(np.uint64)) * FACTOR
        total ^= total >> np.uint64(29)
    return total


def merged(stretches: Sequence[tuple[int, int]]) -> list[int]:
    """Overlapping or touching stretches as one, in order, as a flat list of starts and ends."""
    out: list[int] = []
    for start, end in sorted(stretches):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [start, end]
    return out


class WindowSet:
    """All windows of ``size`` words of the items; an item of fewer words, but not none, is one window."""

    def __init__(self, items: Sequence[tuple[str, str | None]], size: int):
        self.number: dict[str, int] = {}
        self.windows: dict[int, dict[bytes, list[str]]] = defaultdict(lambda: defaultdict(list))
        for item, text in items:
            ids = np.array([self.number.setdefault(w, len(self.number) + 1) for w in words_of(text)], np.int64)
            length = min(size, len(ids))
            for key in {ids[i:i + length].tobytes() for i in range(len(ids) - length + 1)} if length else ():
                self.windows[length][key].append(item)
        self.hashes = {n: np.unique(combined_hash(np.frombuffer(b"".join(w), np.int64).reshape(-1, n).T))
                       for n, w in self.windows.items()}

    def find(self, texts: Sequence[str | None]) -> tuple[list[int], list[list[tuple[int, int]]], list[set[str]]]:
        """For each text: the number of its words, its hit windows' starts and ends, and the items found."""
        words = [words_of(t) for t in texts]
        counts = list(map(len, words))
        hits: list[list[tuple[int, int]]] = [[] for _ in words]
        items: list[set[str]] = [set() for _ in words]
        for w in words:
            w.append("")  # a word that no item holds ends each text
        first = np.cumsum([0, *(n + 1 for n in counts)])
        ids = np.fromiter(map(self.number.get, chain.from_iterable(words), repeat(0)), np.int64, int(first[-1]))
        unknown = np.concatenate([[0], np.cumsum(ids == 0)])
        for length, windows in self.windows.items():
            at = np.flatnonzero(unknown[length:] == unknown[:-length])
            if len(at):
                hashes, table = combined_hash([ids[at + i] for i in range(length)]), self.hashes[length]
                at = at[table[np.minimum(np.searchsorted(table, hashes), len(table) - 1)] == hashes]
            for start, text in zip(at.tolist(), (np.searchsorted(first, at, "right") - 1).tolist(), strict=True):
                if found := windows.get(ids[start:start + length].tobytes()):
                    hits[text].append((start - int(first[text]), start - int(first[text]) + length))
                    items[text].update(found)
        return counts, hits, items


@lru_cache(maxsize=1)
def window_set(items: tuple[tuple[str, str | None], ...], size: int) -> WindowSet:
    """The last set stays in the Python process for its next tasks."""
    return WindowSet(items, size)


def item_blocks(benchmark: DataFrame, item: str, text: str, block_bytes: int) -> Iterator[tuple]:
    """The benchmark's items in blocks of about ``block_bytes`` of text; one block if it is small."""
    rows = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"), F.col(text).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // block_bytes
    for block in range(blocks):
        yield tuple(map(tuple, rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()))


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10, carry: Sequence[str | Column] = ("doc_id",),
                       text: str = "text", item: str = "item_id", item_text: str = "text",
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``carry`` columns with ``n_words``, ``hit_stretches`` and ``hit_items`` of each text.

    ``hit_stretches`` holds the start and end of each run of words that lie in a window of the
    benchmark; ``hit_items`` the distinct ids of items with such windows, sorted as text. Null texts
    have no words, and items without words no windows. An item without an id is called "". Every row
    gives one row.
    """
    names = ["n_words", "hit_stretches", "hit_items"]
    kept = documents.select(*carry)
    at = len(kept.columns)
    rows = documents.select(*carry, F.col(text).alias("text to scan"), F.lit(0).cast("long").alias(names[0]),
                            F.array().cast("array<long>").alias(names[1]), F.array().cast("array<string>").alias(names[2]))

    def scan(items: tuple):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            benchmark_windows = window_set(items, window)
            for batch in batches:
                for part in slices(batch, at):
                    counts, hits, found = benchmark_windows.find(part.column(at).to_pylist())
                    old_hits, old_items = part.column(at + 2).to_pylist(), part.column(at + 3).to_pylist()
                    hits = [merged([*h, *zip(a[::2], a[1::2])]) if h else a for h, a in zip(hits, old_hits, strict=True)]
                    found = [sorted(i.union(a)) for i, a in zip(found, old_items, strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns[:at + 1], pa.array(counts, pa.int64()), pa.array(hits, pa.list_(pa.int64())),
                         pa.array(found, pa.list_(pa.string()))], part.schema.names)
        return run

    for n, items in enumerate(item_blocks(benchmark, item, item_text, block_bytes)):
        # Each scan ends before the next one's windows take their place in memory.
        rows = (written(rows, "scanned") if n else rows).mapInArrow(scan(items), rows.schema)
    return rows.drop("text to scan")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text", item: str = "item_id",
                      item_text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows of ``documents`` without any window of the benchmark, with all their columns."""
    def clean(items: tuple):
        return lambda texts: [not h for h in window_set(items, window).find(texts)[1]]

    for n, items in enumerate(item_blocks(benchmark, item, item_text, block_bytes)):
        documents = keep_texts(written(documents, "scanned") if n else documents, text, clean(items))
    return documents
