"""Packing documents into training sequences of one size by multiway number differencing.

Documents are encoded, ended with an end token, and cut where they exceed the sequence size. The
pieces are collected in blocks of a few dozen sequences. Within a block, the differencing method of
Karmarkar and Karp spreads the pieces over windows: it keeps merging the two partial partitions with
the largest imbalances, the fullest window of one with the emptiest of the other, until one nearly
equal partition is left. If a window exceeds the sequence size, the block gets one window more.

Blocks never leave the task that read their documents, so packing needs no shuffle, and a task that
is run again after a lost executor makes the same sequences.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from crewline.llm.texts import slices
from crewline.llm.tokens import token_encoder

PIECES = pa.schema([("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()),
                    ("sequence_id", pa.int64()), ("offset", pa.int64())])


def differencing(sizes: Sequence[int], windows: int) -> np.ndarray:
    """The window, from 0, of each of ``sizes``, with sums that are nearly equal.

    Ties go to the earlier piece or partition, so equal input gives equal output.
    """
    n = len(sizes)
    heap, merges = [], []
    for i, size in enumerate(sizes):
        sums = np.zeros(windows, np.int64)
        sums[0] = size
        heap.append((-int(size), i, sums))  # sums fall and end with 0: the first is the imbalance
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, a, left), (_, b, right) = heapq.heappop(heap), heapq.heappop(heap)
        sums = left + right[::-1]
        order = np.argsort(-sums, kind="stable")
        sums = sums[order] - sums[order[-1]]
        merges.append((a, b, order))
        heapq.heappush(heap, (-int(sums[0]), n + len(merges) - 1, sums))
    place, open_ = np.zeros(n, np.int64), [(heap[0][1], np.arange(windows))] if n else []
    while open_:
        node, to = open_.pop()
        if node < n:
            place[node] = to[0]
        else:
            a, b, order = merges[node - n]
            before = np.empty(windows, np.int64)
            before[order] = to
            open_ += [(a, before), (b, before[::-1])]
    return place


def balanced_windows(sizes: Sequence[int], capacity: int) -> np.ndarray:
    """The window of each piece, with as few windows as differencing fits under ``capacity``."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        place = differencing(sizes, windows)
        if not len(sizes) or np.bincount(place, weights=sizes).max() <= capacity:
            return place
        windows += 1


def pack_documents(documents: DataFrame, model: bytes, end_id: int, capacity: int = 2048, block_windows: int = 64,
                   longest_piece: int = 512, id_column: str = "doc_id", text: str = "text",
                   with_ids: bool = False) -> DataFrame:
    """One row per piece of a document: where it starts there, and where it lies in which sequence.

    Pieces that don't fill a sequence are at most ``longest_piece`` tokens long; shorter ones leave
    less padding, longer ones cut fewer documents. ``with_ids`` adds the pieces' token ids. Null and
    empty texts are a single end token. Ids of documents are carried only, so null and repeated
    ones are fine. Sequence ids are unique, but not consecutive.
    """
    carried = documents.select(id_column).schema
    fields = pa.schema([*PIECES, ("ids", pa.list_(pa.int32()))]) if with_ids else PIECES
    room = block_windows * capacity - block_windows * capacity // 128

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = token_encoder(model), np.array([end_id], "<u4").tobytes()
        next_sequence = TaskContext.get().partitionId() << 33
        full: list[tuple] = []
        short: list[tuple] = []
        short_tokens = 0

        def rows(pieces: list[tuple], sequence: np.ndarray) -> pa.RecordBatch:
            """Pieces as a batch, those of a sequence one after another."""
            order = np.argsort(sequence, kind="stable")
            length = np.array([len(p[2]) // 4 for p in pieces], np.int64)[order]
            ahead, sequence = np.cumsum(length) - length, sequence[order]
            first = np.flatnonzero(np.diff(sequence, prepend=-1))
            offset = ahead - np.repeat(ahead[first], np.diff([*first, len(order)]))
            pieces = [pieces[i] for i in order]
            columns = [pa.array([p[0] for p in pieces], kind), pa.array([p[1] for p in pieces], pa.int64()), pa.array(length),
                       pa.array([zlib.crc32(p[2]) for p in pieces], pa.int64()),
                       pa.array([p[3] for p in pieces], pa.int64()), pa.array(sequence), pa.array(offset)]
            if with_ids:
                ids = np.frombuffer(b"".join(p[2] for p in pieces), "<i4")
                columns.append(pa.ListArray.from_arrays(pa.array([*ahead, len(ids)], pa.int32()), pa.array(ids)))
            return pa.RecordBatch.from_arrays(columns, [id_column, *fields.names])

        def packed(pieces: list[tuple]) -> pa.RecordBatch:
            nonlocal next_sequence
            place = balanced_windows([len(p[2]) // 4 for p in pieces], capacity)
            out = rows(pieces, place + next_sequence)
            next_sequence += int(place.max()) + 1
            return out

        for batch in batches:
            kind = batch.schema.types[0]
            for part in slices(batch, 1):
                for doc, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist()), strict=True):
                    ids += end
                    n = len(ids) // 4
                    whole = n - n % capacity
                    for start in range(0, whole, capacity):
                        full.append((doc, start, ids[4 * start:4 * (start + capacity)], n))
                    for start in range(whole, n, longest_piece):
                        piece = ids[4 * start:4 * (start + longest_piece)]
                        if short_tokens + len(piece) // 4 > room:
                            yield packed(short)
                            short, short_tokens = [], 0
                        short.append((doc, start, piece, n))
                        short_tokens += len(piece) // 4
                    if len(full) >= block_windows:
                        yield rows(full, np.arange(len(full)) + next_sequence)
                        next_sequence += len(full)
                        full = []
        if full:
            yield rows(full, np.arange(len(full)) + next_sequence)
            next_sequence += len(full)
        if short:
            yield packed(short)

    return (documents.select(id_column, F.col(text).alias("text to pack"))
            .mapInArrow(run, StructType([*carried.fields, *from_arrow_schema(fields).fields])))
