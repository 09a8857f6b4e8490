"""Removing passages that an earlier document already has, word by word.

A passage counts as repeated if some ``window`` consecutive words of it also stand in a document with a
smaller id. Hashing every window of a corpus would take several times its size, so only anchors are hashed
at first: stretches of seven words that start at three of every seven places. Those places are a difference
cover: whatever the distance between two equal windows, one anchor starts at the same word in both. Most
anchors occur in one document only and are done with. Around the others, matches are extended: all windows
that hold such an anchor are hashed and compared.

Hashes travel in packed lists, one row for each task and range of hashes. Before it sends them, each task
settles what it can among its own documents, so a passage that very many documents share is sent once by
each task. Texts are compressed while they are joined with what was found in them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from crewline.llm.texts import slices

#: The difference cover modulo ``PERIOD``: any two places have an offset below it that takes both into the cover.
PERIOD, COVER = 7, (1, 2, 4)
#: Hashes that a task compares and sends at a time.
AT_ONCE = 1 << 21
#: Into how many ranges hashes and ids are dealt. One task must be able to hold a range.
RANGES = 4096
#: The id of documents without one: larger than any.
NO_ID = (1 << 63) - 1
LISTS = pa.schema([("settled", pa.bool_()), ("range", pa.int32()), ("n", pa.int32()), ("first", pa.int64()), ("docs", pa.binary()),
                   ("places", pa.binary()), ("hashes", pa.binary())])


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash for each pair of hashes, in this order."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + b
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def window_hashes(words: np.ndarray, size: int, starts: np.ndarray) -> np.ndarray:
    """A hash of the ``size`` words from each of ``starts``, from the words' hashes: two overlapping halves make a window."""
    width = 1
    while 2 * width <= size:
        words = mixed(words[:-width], words[width:])
        width *= 2
    return mixed(words[starts], words[starts + size - width]) if width < size else words[starts]


class Words:
    """The words of some texts, one after another: their hashes, places in their text, and room to its end."""

    def __init__(self, texts: Sequence[bytes]):
        words = [t.split() for t in texts]
        self.sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.first = np.cumsum(self.sizes) - self.sizes
        self.hashes = np.fromiter((h for w in words for h in map(xxh64_intdigest, w)), np.uint64, int(self.sizes.sum()))
        self.text = np.repeat(np.arange(len(words)), self.sizes)
        self.place = np.arange(len(self.hashes)) - self.first[self.text]
        self.room = self.sizes[self.text] - self.place


def shortest(values: np.ndarray) -> np.ndarray:
    """Integers from 0 up, in as few bytes each as the largest needs."""
    return values.astype(np.min_scalar_type(int(values.max())) if len(values) else np.uint8)


def in_lists(settled: bool, of: np.ndarray, doc: np.ndarray, place: np.ndarray, hashes: np.ndarray | None = None) -> pa.RecordBatch:
    """Entries as one list for each range that ``of`` names. Ids are stored as steps from one to the next."""
    order = np.lexsort((doc, of))
    of, doc = of[order], doc[order]
    start = np.flatnonzero(np.diff(of, prepend=-1))
    steps = np.diff(doc, prepend=doc[:1])
    steps[start] = 0
    cuts = [*start.tolist(), len(of)]

    def pieces(values: np.ndarray) -> list[bytes]:
        data, width = values.tobytes(), values.nbytes // max(len(values), 1)
        return [data[a * width:b * width] for a, b in zip(cuts, cuts[1:])]

    columns = [[settled] * len(start), of[start], np.diff(cuts), doc[start], pieces(shortest(steps)), pieces(shortest(place[order])),
               pieces(hashes[order]) if hashes is not None else [None] * len(start)]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, LISTS, strict=True)], schema=LISTS)


def from_lists(lists: Sequence[dict]) -> list[np.ndarray]:
    """The hashes (0 if there are none), ids and places of all entries."""
    out = []
    for row in lists:
        n = row["n"]
        steps, places = (np.frombuffer(row[c], f"u{len(row[c]) // n}") for c in ("docs", "places"))
        hashes = np.zeros((n, 8), np.uint8)
        if row["hashes"]:
            known = np.frombuffer(row["hashes"], np.uint8).reshape(n, -1)
            hashes[:, :known.shape[1]] = known
        out.append((hashes.view(np.uint64)[:, 0], row["first"] + np.cumsum(steps, dtype=np.int64), places.astype(np.int64)))
    return [np.concatenate(c) for c in zip(*out, strict=True)]


def settle(hashes: np.ndarray, doc: np.ndarray, place: np.ndarray, both: bool) -> tuple:
    """The entries by hash, which of them a document with a smaller id has, too, and which are of the smallest.

    With ``both``, entries that a document with a larger id has are found as well.
    """
    order = np.lexsort((doc, hashes))
    hashes, doc, place = hashes[order], doc[order], place[order]
    start = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
    size = np.diff([*start, len(hashes)])
    least, most = np.repeat(doc[start], size), np.repeat(doc[start + size - 1], size)
    return hashes, doc, place, (most if both else doc) > least, doc == least


def range_of(doc: np.ndarray) -> np.ndarray:
    return (doc % RANGES).astype(np.int32)


def sent(entries: Iterator[tuple], both: bool, hash_bytes: int) -> Iterator[pa.RecordBatch]:
    """What a task knows of its hashes, ids and places: entries that are settled, and those that others must see."""
    def compared(waiting: list[tuple]) -> Iterator[pa.RecordBatch]:
        hashes, doc, place, found, least = settle(*(np.concatenate(c) for c in zip(*waiting, strict=True)), both)
        yield in_lists(True, range_of(doc[found]), doc[found], place[found])
        of = (hashes[least] // np.uint64((1 << 64) // RANGES)).astype(np.int32)
        yield in_lists(False, of, doc[least], place[least], hashes[least].view(np.uint8).reshape(-1, 8)[:, :hash_bytes])

    waiting: list[tuple] = []
    for entry in entries:
        waiting.append(entry)
        if sum(len(w[0]) for w in waiting) >= AT_ONCE:
            yield from compared(waiting)
            waiting = []
    if waiting:
        yield from compared(waiting)


def lists_by_range(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, list[dict]]]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for key, lists in groupby(rows, itemgetter("settled", "range")):
        yield key, list(lists)


def found_places(lists: DataFrame, both: bool) -> DataFrame:
    """The places that were found, one row for each text: its id and twin number, and the places as packed integers."""
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []
        for (settled, _), rows in lists_by_range(batches):
            if settled:
                yield pa.RecordBatch.from_pylist(rows, LISTS)
                continue
            _, doc, place, found, _ = settle(*from_lists(rows), both)
            waiting.append((doc[found], place[found]))
            if sum(len(w[0]) for w in waiting) >= AT_ONCE:
                doc, place = (np.concatenate(c) for c in zip(*waiting, strict=True))
                yield in_lists(True, range_of(doc), doc, place)
                waiting = []
        if waiting:
            doc, place = (np.concatenate(c) for c in zip(*waiting, strict=True))
            yield in_lists(True, range_of(doc), doc, place)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in lists_by_range(batches):
            _, doc, place = from_lists(rows)
            doc, place = np.unique(np.stack([doc, place]), axis=1)
            start = np.flatnonzero(np.diff(doc, prepend=~doc[:1]) | np.diff(place >> 32, prepend=-1))
            yield pa.RecordBatch.from_arrays([pa.array(doc[start]), pa.array((place >> 32)[start]),
                                              pa.array([p.astype("<u4").tobytes() for p in np.split(place, start[1:])])],
                                             ["of id", "of twin", "found places"])

    def dealt(rows: DataFrame) -> DataFrame:
        return rows.repartition("settled", "range").sortWithinPartitions("settled", "range")

    kind = from_arrow_schema(LISTS)
    return dealt(dealt(lists).mapInArrow(match, kind)).mapInArrow(gather, "`of id` long, `of twin` long, `found places` binary")


def texts_with_places(documents: DataFrame, carry: Sequence[str | Column], places: DataFrame, how: str) -> DataFrame:
    """The ``carry`` columns, the text's id and twin number, its size, the compressed text, and the places found in it."""
    rows = documents.select(*carry, "id to compare", "twin to compare", F.lit(0).cast("long").alias("text size"), "text to compare")
    at = len(rows.columns) - 1

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, at):
                texts = [t.as_buffer() for t in part.column(at)]
                yield pa.RecordBatch.from_arrays([*part.columns[:at - 1], pa.array([t.size for t in texts], pa.int64()),
                                                  pa.array([pa.compress(t, "zstd", asbytes=True) for t in texts], pa.binary())], part.schema.names)

    small = rows.mapInArrow(compress, rows.schema)
    same = (small["id to compare"] == places["of id"]) & (small["twin to compare"] == places["of twin"])
    return small.join(places, same, how).select(*small.columns, "found places")


def read_places(batch: pa.RecordBatch) -> tuple[list[bytes], list[np.ndarray]]:
    """The texts and places at the end of a batch of ``texts_with_places``."""
    sizes, texts, places = batch.columns[-3:]
    texts = [pa.decompress(t.as_buffer(), n, "zstd", asbytes=True) if n else b"" for t, n in zip(texts, sizes.to_pylist(), strict=True)]
    return texts, [np.frombuffer(p or b"", "<u4").astype(np.int64) for p in places.to_pylist()]


def covered(places: np.ndarray, length: int, size: int, before: int = 0) -> np.ndarray:
    """Whether each of ``size`` places lies from ``before`` ahead of one of ``places`` to ``length`` after its start."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, np.maximum(places - before, 0), 1)
    np.add.at(edges, np.minimum(places + length, size), -1)
    return np.cumsum(edges[:-1]) > 0


def remove_repeated_passages(documents: DataFrame, window: int = 13, carry: Sequence[str | Column] = ("doc_id",),
                             id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The ``carry`` columns with ``n_words``, ``n_removed`` and ``kept_text``, the words that are left, joined by spaces.

    Words are what white space separates. A word goes if ``window`` consecutive words around it also stand in
    a document with a smaller id. That is judged on the given texts, not on what is left of them. Null and
    empty texts have no words; texts of fewer than ``window`` words keep them all. A null id is larger than
    any other. Rows that share an id are never compared with each other. Every row gives one row.
    """
    if window < PERIOD:
        raise ValueError(f"a window needs at least {PERIOD} words")
    anchor = window - PERIOD + 1
    key = F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID))
    shared_ids = not documents.groupBy(key).count().where("count > 1").isEmpty()
    twin = F.xxhash64(text).bitwiseAND(F.lit((1 << 31) - 1)) if shared_ids else F.lit(0).cast("long")
    rows = documents.select("*", key.alias("id to compare"), twin.alias("twin to compare"),
                            F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text to compare"))

    def entries(words: Words, starts: np.ndarray, size: int, ids: np.ndarray, twins: np.ndarray) -> tuple:
        of = words.text[starts]
        return window_hashes(words.hashes, size, starts), ids[of], words.place[starts] + (twins[of] << 32)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for part in slices(batch, 2):
                words = Words(part.column(2).to_pylist())
                starts = np.flatnonzero(np.isin(words.place % PERIOD, COVER) & (words.room >= anchor) & (words.sizes[words.text] >= window))
                yield entries(words, starts, anchor, part.column(0).to_numpy(), part.column(1).to_numpy())

    def extended(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for part in slices(batch, 3, 1 << 20):
                texts, places = read_places(part)
                words = Words(texts)
                near = [covered(p, 1, n, PERIOD - 1) for p, n in zip(places, words.sizes.tolist(), strict=True)]
                starts = np.flatnonzero(np.concatenate(near) & (words.room >= window))
                yield entries(words, starts, window, part.column(0).to_numpy(), part.column(1).to_numpy())

    lists = from_arrow_schema(LISTS)
    shared = found_places(rows.select("id to compare", "twin to compare", "text to compare")
                          .mapInArrow(lambda batches: sent(anchors(batches), True, 5), lists), True)
    repeated = found_places(texts_with_places(rows, [], shared, "inner").mapInArrow(lambda batches: sent(extended(batches), False, 8), lists),
                            False)
    carried = documents.select(*carry).schema
    fields = pa.schema([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, len(carried) + 3, 1 << 20):
                found = []
                for content, places in zip(*read_places(part), strict=True):
                    words = content.split()
                    gone = covered(places, window, len(words))
                    kept = [words[i] for i in np.flatnonzero(~gone).tolist()] if len(places) else words
                    found.append((len(words), len(words) - len(kept), b" ".join(kept)))
                yield pa.RecordBatch.from_arrays([*part.columns[:len(carried)], *(pa.array(c, k) for c, k in zip(zip(*found), fields.types))],
                                                 [*part.schema.names[:len(carried)], *fields.names])

    kept = texts_with_places(rows, carry, repeated, "left").mapInArrow(cut, StructType([*carried.fields, *from_arrow_schema(fields).fields]))
    return kept.withColumn("kept_text", F.col("kept_text").cast("string"))
