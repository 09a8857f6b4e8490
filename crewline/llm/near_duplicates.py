"""Near duplicates by SimHash fingerprints and a hierarchical index in Gray order.

Each text gets a 64-bit fingerprint of its word shingles; texts are linked if their fingerprints differ
in few bits, and linked texts form a group. Equal fingerprints are one entry from the start, so exact
copies never meet as pairs.

The index has masked bit patterns at its top. The 64 bits are cut into ``distance + 4`` stretches; two
fingerprints within the distance agree on at least four of them. Each choice of four stretches is a
mask, and fingerprints with equal bits under a mask hang below one top node. A node leaves so few bits
open that its size is bounded, whatever the data. Below it, fingerprints are sorted by Gray rank, in
which neighbours differ in few bits. Nodes over neighbours hold the bits that all of them share. A
search adds up the differing bits from the top down and drops a whole node once they exceed the distance.

A top node doesn't return its links, which can be many in a group of copies, but a tree that connects
the same fingerprints. The trees are joined across tasks by repeatedly hanging each fingerprint below
the smallest one it is connected to.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from crewline.llm.texts import measure_texts
from crewline.operators.columns import helper_name
from crewline.session import written

FANOUT = 8
SHARED_STRETCHES = 4


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Each bit is 1 if it is set in over half of the shingles' hashes (XXH64, seed 42), repeats included.

    Words are what white space separates, A-Z in lower case. A text of fewer words than a shingle has
    one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(spaces + 1).tolist()]
    ends = [*spaces.tolist(), len(joined)][shingle_words - 1:] or [len(joined)]
    hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, ends)], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return sum(1 << int(i) for i in np.flatnonzero(2 * ones > len(hashes)))


def fingerprints(documents: DataFrame, carry: Sequence[str | Column] = ("doc_id",), text: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """The ``carry`` columns with each whole text's ``code``, its fingerprint as a signed 64-bit integer."""
    def measure(texts: list[str | None]) -> Sequence[Sequence]:
        return [np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64)]

    return measure_texts(documents, text, carry, pa.schema([("code", pa.int64())]), measure)


def masks(distance: int) -> list[int]:
    """Masks of which two codes within ``distance`` bits share at least one: all but ``distance`` stretches."""
    cuts = np.linspace(0, 64, distance + SHARED_STRETCHES + 1).astype(int).tolist()
    stretches = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [sum(chosen) for chosen in combinations(stretches, SHARED_STRETCHES)]


def gray_rank(code: Column) -> Column:
    """The place of a code in the Gray sequence: each bit is the parity of the bits from it up."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def connect(codes: np.ndarray, node: np.ndarray, distance: int, block: int = 4096) -> np.ndarray:
    """For each code, the first code that it is connected to below the same top ``node``.

    ``codes`` are sorted by top node, and below it by Gray rank.
    """
    # Levels from the codes up: the first child of each node, and the bits its codes share.
    levels = []
    every, some, owner = codes, codes, node
    while True:
        first = np.flatnonzero(np.diff(owner, prepend=owner[0] - 1))  # of each top node
        levels.append((every, ~(every ^ some), first))
        if len(first) == len(owner):
            break
        place = np.arange(len(owner)) - np.repeat(first, np.diff([*first, len(owner)]))
        start = np.flatnonzero(place % FANOUT == 0)
        levels[-1] = (*levels[-1], np.append(start, len(owner)))
        every, some, owner = np.bitwise_and.reduceat(every, start), np.bitwise_or.reduceat(some, start), owner[start]
    top = np.repeat(np.arange(len(first)), np.diff([*np.flatnonzero(np.diff(node, prepend=node[0] - 1)), len(node)]))

    root = np.arange(len(codes))
    for begin in range(0, len(codes), block):
        query = np.arange(begin, min(begin + block, len(codes)))
        at = top[query]
        bits, shared = levels[-1][:2]
        differing = np.bitwise_count((codes[query] ^ bits[at]) & shared[at]).astype(np.int64)
        above = shared[at]
        for bits, shared, _, start in reversed(levels[:-1]):
            near = differing <= distance
            query, at, differing, above = query[near], at[near], differing[near], above[near]
            size = start[at + 1] - start[at]
            query, differing, above = (np.repeat(x, size) for x in (query, differing, above))
            at = np.repeat(start[at] - (np.cumsum(size) - size), size) + np.arange(len(query))
            own = shared[at] & ~above  # what the nodes above haven't compared yet
            differing = differing + np.bitwise_count((codes[query] ^ bits[at]) & own)
            above = shared[at]
        linked = (differing <= distance) & (at < query)
        join(root, query[linked], at[linked])
    return root


def join(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Unite the trees of ``root`` that hold ``left[i]`` and ``right[i]``, below their smallest member."""
    while len(left):
        a, b = root[left], root[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(above := root[root], root):
            root[:] = above


def links(codes: DataFrame, distance: int = 2) -> DataFrame:
    """Pairs ``a, b`` that connect all distinct codes of column ``code`` within ``distance`` bits of each other.

    Not every close pair is returned, but close codes are always connected through the pairs.
    """
    under = F.array(*[F.struct(F.lit(i).cast("long").alias("mask"), F.col("code").bitwiseAND(F.lit(signed(m))).alias("pattern"))
                      for i, m in enumerate(masks(distance))])
    entries = (codes.select("code", F.explode(under).alias("top")).select("top.mask", "top.pattern", "code")
               .repartition("mask", "pattern").sortWithinPartitions("mask", "pattern", gray_rank(F.col("code"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def found(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            """Links below the complete top nodes in ``rows``."""
            if not rows.shape[1]:
                return
            node = np.cumsum((np.diff(rows[:2], axis=1, prepend=rows[:2, :1]) != 0).any(0))
            many = np.bincount(node)[node] > 1
            code, node = rows[2][many].view(np.uint64), node[many]
            if len(code):
                root = connect(code, node, distance)
                moved = np.flatnonzero(root != np.arange(len(root)))
                yield pa.RecordBatch.from_arrays([pa.array(code[x].view(np.int64)) for x in (moved, root[moved])], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([c.to_numpy() for c in batch.columns])
            # The last top node may go on in the next batch.
            other = np.flatnonzero((rows[:2] != rows[:2, -1:]).any(0))
            if len(other):
                cut = int(other[-1]) + 1
                yield from found(np.concatenate([*waiting, rows[:, :cut]], axis=1))
                waiting, rows = [], rows[:, cut:]
            elif waiting and (waiting[-1][:2, -1] != rows[:2, 0]).any():
                yield from found(np.concatenate(waiting, axis=1))
                waiting = []
            waiting.append(rows)
        if waiting:
            yield from found(np.concatenate(waiting, axis=1))

    return entries.mapInArrow(run, "a long, b long")


def smallest_connected(pairs: DataFrame) -> DataFrame:
    """``a, b``: each value of the pairs with the smallest value it is connected to, itself left out.

    Each round hangs the larger and then the smaller neighbours of every value below its smallest
    neighbour, until nothing changes. Only sums and minima of neighbours are taken, never lists.
    """
    def smallest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.min("b").alias("least"))

    edges = written(pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        count, total = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if (count, total) == before or not count:
            return edges
        before = count, total
        both = edges.union(edges.select("b", "a"))
        least = F.least("a", "least").alias("b")
        edges = both.join(smallest(both), "a").where("b > a").select(F.col("b").alias("a"), least).distinct()
        down = edges.join(smallest(edges), "a")
        others = down.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = written(others.union(smallest(edges)).distinct(), "links")


def near_duplicate_groups(documents: DataFrame, distance: int = 2, shingle_words: int = 3, id_column: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """Each document's id, ``code`` and ``component_id``, the smallest id of its group.

    Texts without words have code 0 and are linked like any other. Null ids are never the smallest,
    unless a group has no other. Every row gives one row; other columns are ignored.
    """
    rows = written(fingerprints(documents, [F.col(id_column).alias("id")], text, shingle_words), "fingerprints")
    codes = written(rows.groupBy("code").agg(F.min("id").alias("first")), "codes")
    roots = smallest_connected(links(codes, distance))
    linked = codes.join(roots, F.col("code") == F.col("a"), "left").select("code", "first", F.coalesce("b", "code").alias("root"))
    groups = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    return (rows.join(linked.join(groups, "root").select("code", "component_id"), "code")
            .select(F.col("id").alias(id_column), "code", "component_id"))


def keep_one_per_group(documents: DataFrame, distance: int = 2, shingle_words: int = 3, id_column: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """One row of each group of near duplicates, the one with the smallest id, with all its columns.

    Of rows that share that id one stays. A row without an id stays only if no row of its group has one.
    """
    # Written, so that each row keeps its number in both uses.
    number = helper_name(documents, "number")
    numbered = written(documents.withColumn(number, F.monotonically_increasing_id()), "numbered-documents")
    place = F.struct(F.col(id_column).isNull().alias("unnamed"), F.col(id_column).alias("id"), F.col(number).alias("number"))
    groups = near_duplicate_groups(numbered.select(place.alias("place"), F.col(text).alias("text")), distance, shingle_words, "place", "text")
    copies = groups.where("place.number <> component_id.number").select(F.col("place.number").alias(number))
    return numbered.join(copies, number, "left_anti").select(*documents.columns)
