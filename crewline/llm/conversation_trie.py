"""The prefix trie of logged conversations: which openings they share, and how much text that repeats.

A node is a different sequence of first turns; its members are the conversations that begin with it. The
trie is never built from the top. Paths of turn hashes are sorted, so that conversations with a common
opening lie together, and each task peels its stretch of them from the deepest turn up: paths that end
there join the surviving nodes, equal ones merge, each sheds its last turn, and what is left is grouped
again. Every node is complete, with all totals of its subtree, at the moment it is found.

Only nodes on the border between two stretches can have members in both. They are few, one for each turn
of the border's path, and their totals are added up at the end. Equal conversations are one path from the
start, and very long ones are peeled in parts, the deepest first, so no task holds a whole hot group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from crewline.operators.columns import helper_name
from crewline.operators.sequence import global_row_numbers
from crewline.session import written

#: Turns of a conversation that are peeled together, and turns of all conversations that a task peels at a time.
PART_TURNS, STRETCH_TURNS = 1024, 1 << 21
NO_IDS = hashlib.sha256(b"").hexdigest()
KEY = ["k1", "k2"]
TOTALS = ["n_convs", "n_children", "n_leaves", "saved_chars"]
NODES = pa.schema([(k, pa.int64()) for k in (*KEY, "up1", "up2", "depth", "conv", "parent", *TOTALS, "chars")]
                  + [("ends", pa.string()), ("border", pa.bool_()), ("under_border", pa.bool_())])


def number_turns(turns: DataFrame, order: Sequence[Column], id_column: str = "conv_id", name: str = "place") -> DataFrame:
    """``turns`` with each row's place, from 1, among the rows of its conversation in ``order``.

    A conversation of any length is spread over tasks.
    """
    number, first, of = (helper_name(turns, x) for x in ("number", "first", "of"))
    numbered = global_row_numbers(turns, [F.col(id_column).asc_nulls_first(), *order], number)
    firsts = numbered.groupBy(F.col(id_column).alias(of)).agg(F.min(number).alias(first))
    return (numbered.join(firsts, F.col(id_column).eqNullSafe(F.col(of)))
            .select(*turns.columns, (F.col(number) - F.col(first) + 1).alias(name)))


def conversation_parts(conversations: DataFrame, ids: DataFrame | None, id_column: str, part_turns: int) -> DataFrame:
    """Each conversation in parts of up to ``part_turns`` turns: ``conv, part, turns``, the hash ``s1, s2`` of all
    turns before the part, and that up to its end, ``k1, k2``. The last part ends with a mark."""
    content = [F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    turns = conversations.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("bigint").alias("conv"), F.col("turn").cast("bigint").alias("turn"), F.xxhash64(*content).alias("h1"),
        F.xxhash64(F.lit("second"), *content).alias("h2"), F.char_length(content[1]).cast("bigint").alias("chars"))
    placed = number_turns(turns, [F.col("turn").asc_nulls_first(), F.col("h1"), F.col("h2")], "conv")
    # Which turn a hash stands for depends on its place, so the exclusive-or of hashes identifies a sequence.
    placed = placed.select("conv", "place", F.xxhash64("place", "h1").alias("h1"), F.xxhash64("place", "h2").alias("h2"), "chars",
                           F.lit(False).alias("end"))
    known = placed.select("conv", (F.col("place") + 1).alias("place"))
    if ids is not None:
        known = known.union(ids.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("bigint"), F.lit(1).cast("bigint")))
    zero = F.lit(0).cast("bigint")
    marks = known.groupBy("conv").agg(F.max("place").alias("place")).select("conv", "place", zero, zero, zero, F.lit(True))
    part = F.floor((F.col("place") - 1) / part_turns).cast("int")
    parts = (placed.union(marks).groupBy("conv", part.alias("part"))
             .agg(F.array_sort(F.collect_list(F.struct("place", "h1", "h2", "chars", "end"))).alias("turns"),
                  F.bit_xor("h1").alias("x1"), F.bit_xor("h2").alias("x2")))
    upto = Window.partitionBy("conv").orderBy("part")  # one row for each part
    parts = parts.select("conv", "part", "turns", "x1", "x2", F.bit_xor("x1").over(upto).alias("k1"), F.bit_xor("x2").over(upto).alias("k2"))
    return parts.select("conv", "part", "turns", F.col("k1").bitwiseXOR(F.col("x1")).alias("s1"),
                        F.col("k2").bitwiseXOR(F.col("x2")).alias("s2"), "k1", "k2")


def id_checksums(ended: DataFrame) -> DataFrame:
    """SHA-256 of the ids ``conv`` of each ``k1, k2``, ascending and joined by commas, as ``ends``.

    The ids of a key may be very many: they are sorted and joined by many tasks, and the last one
    only reads the joined texts in order.
    """
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [c.to_numpy() for c in batch.columns]
            start = np.flatnonzero(np.any([np.diff(k, prepend=k[:1] - 1) != 0 for k in rows[:2]], axis=0))
            ids = np.split(rows[2], start[1:])
            yield pa.RecordBatch.from_arrays([*(pa.array(r[start]) for r in rows), pa.array([",".join(map(str, i.tolist())) for i in ids])],
                                             [*KEY, "first", "ids"])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        found = []
        for key, texts in groupby(rows, lambda r: r[:2]):
            digest = hashlib.sha256(next(texts)[3].encode())
            for text in texts:
                digest.update(b"," + text[3].encode())
            found.append((*key, digest.hexdigest()))
            if len(found) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], [*KEY, "ends"])
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], [*KEY, "ends"])

    order = [*KEY, "conv"]
    texts = ended.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(joined, "k1 long, k2 long, first long, ids string")
    return texts.repartition(*KEY).sortWithinPartitions(*KEY, "first").mapInArrow(digests, "k1 long, k2 long, ends string")


def peel(batch: pa.Table) -> pa.RecordBatch:
    """The nodes of a sorted stretch of paths, as rows of ``NODES``.

    The totals of nodes on the first or last path leave out the node itself and its children of that
    kind, as the stretches beside this one may have them too.
    """
    own = {name: batch[name].to_numpy() for name in ("base", "s1", "s2", "conv", *TOTALS)}
    turns = batch["turns"].combine_chunks()
    flat, size = turns.flatten(), turns.value_lengths().to_numpy().astype(np.int64)
    first = np.cumsum(size) - size
    keys = []
    for start, h in (("s1", "h1"), ("s2", "h2")):
        hashes = flat.field(h).to_numpy()
        before = np.concatenate([[0], np.bitwise_xor.accumulate(hashes)]) if len(hashes) else np.zeros(1, np.int64)
        keys.append((before, before[first] ^ own[start]))
    chars = flat.field("chars").to_numpy()
    last = len(size) - 1
    by_size = np.argsort(size, kind="stable")
    bounds = np.searchsorted(size[by_size], np.arange(int(size.max()) + 2))

    found: list[dict[str, np.ndarray]] = []
    alive = {name: np.zeros(0, np.int64) for name in ("at", "to", "conv", *TOTALS)}
    above = None  # the nodes of the level before, for their parents
    for depth in range(int(size.max()), -1, -1):
        ended = by_size[bounds[depth]:bounds[depth + 1]]
        joined = {name: np.concatenate([alive[name], ended if name in ("at", "to") else own[name][ended]]) for name in alive}
        order = np.argsort(joined["at"], kind="stable")
        joined = {name: values[order] for name, values in joined.items()}
        at = joined["at"]
        key = [before[first[at] + depth] ^ base[at] for before, base in keys]
        start = np.flatnonzero(np.any([np.diff(k, prepend=k[:1] - 1) != 0 for k in key], axis=0))
        group = np.empty(len(at), np.int64)
        group[order] = np.repeat(np.arange(len(start)), np.diff([*start, len(at)]))
        node = {name: {"at": np.minimum, "to": np.maximum, "conv": np.minimum}.get(name, np.add).reduceat(values, start)
                for name, values in joined.items()}
        border = (node["at"] == 0) | (node["to"] == last)
        text = chars[first[node["at"]] + depth - 1] if depth else np.zeros(len(start), np.int64)
        node["n_leaves"] = np.where(border | (node["n_children"] > 0), node["n_leaves"], 1)
        node["saved_chars"] += np.where(border, 0, (node["n_convs"] - 1) * text)
        ends = np.full(len(start), -1)
        ends[group[len(alive["at"]):]] = ended
        if above is not None:
            parent = group[:len(alive["at"])]
            above |= {"up1": key[0][start][parent], "up2": key[1][start][parent], "parent": node["conv"][parent], "under_border": border[parent]}
            found.append(above)
        above = {"k1": key[0][start], "k2": key[1][start], "depth": own["base"][node["at"]] + depth, "chars": text, "ends": ends,
                 "border": border, **{name: node[name] for name in ("conv", *TOTALS)}}
        alive = {**node, "n_children": np.where(border, 0, 1)} | {name: np.where(border, 0, node[name]) for name in ("n_leaves", "saved_chars")}
    none = np.zeros(len(above["k1"]), np.int64)
    found.append(above | {"up1": none, "up2": none, "parent": none, "under_border": none > 0})
    columns = {name: np.concatenate([f[name] for f in found]) for name in NODES.names}
    ends = batch["ends"].combine_chunks().take(pa.array(np.maximum(columns["ends"], 0)))
    columns["ends"] = pc.if_else(pa.array(columns["ends"] >= 0), ends, None)
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in NODES], schema=NODES)


def peel_stretches(paths: DataFrame, stretch_turns: int) -> DataFrame:
    """The nodes of all ``paths``, sorted and peeled a stretch at a time."""
    order = ["s1", "s2", "turns"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        turns = 0
        for batch in batches:
            if batch.num_rows:
                waiting.append(batch)
                turns += batch.num_rows + len(batch["turns"].flatten())
            if turns >= stretch_turns:
                yield peel(pa.Table.from_batches(waiting))
                waiting, turns = [], 0
        if waiting:
            yield peel(pa.Table.from_batches(waiting))

    return paths.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, from_arrow_schema(NODES))


def finish_border(border: DataFrame) -> DataFrame:
    """Border nodes with what all stretches know of them, and with their children on the border added.

    The sums are taken by many tasks. What one task then links, from the deepest node up, is a row for each
    turn of the path between two stretches, however many conversations there are.
    """
    same = {"conv": F.min, **dict.fromkeys(TOTALS, F.sum)}
    merged = border.groupBy(*KEY).agg(*[same.get(c, F.max)(c).alias(c) for c in NODES.names if c not in KEY])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes = {(r["k1"], r["k2"]): r for batch in batches for r in batch.to_pylist()}
        for node in sorted(nodes.values(), key=lambda r: -r["depth"]):
            node["n_leaves"] = node["n_leaves"] if node["n_children"] else 1
            node["saved_chars"] += (node["n_convs"] - 1) * node["chars"]
            if above := nodes.get((node["up1"], node["up2"])) if node["under_border"] else None:
                node["parent"] = above["conv"]
                above["n_children"] += 1
                above["n_leaves"] += node["n_leaves"]
                above["saved_chars"] += node["saved_chars"]
        if nodes:
            yield pa.RecordBatch.from_pylist(list(nodes.values()), NODES)

    return merged.select(*NODES.names).repartition(1).mapInArrow(link, from_arrow_schema(NODES))


def prefix_trie(conversations: DataFrame, ids: DataFrame | None = None, id_column: str = "conv_id", part_turns: int = PART_TURNS,
                stretch_turns: int = STRETCH_TURNS) -> DataFrame:
    """One row for each node: a different sequence of the first ``depth`` turns, role and text, of any conversation.

    ``conversations`` has a row per turn: an id, ``turn``, ``role`` and ``text``. ``ids`` may name further conversations
    that have no turns. The columns are ``conv_id``, the smallest member; ``depth``; ``parent_conv_id``, that of the
    node above; ``n_convs``; ``n_children``; ``n_leaves``, the childless nodes in the subtree; ``saved_chars``, how many
    characters the subtree's turns would take less if each were stored once; and ``ends_sha256``, the checksum of the
    ids of conversations that end at the node, ascending and joined by commas.

    Turns are ordered by number, a null one first; turns with equal numbers keep a fixed order, and repeated rows
    are turns of their own. Null roles and texts are empty. Rows without an id are left out. An empty table has no
    nodes. Other columns are ignored.
    """
    parts = written(conversation_parts(conversations, ids, id_column, part_turns), "conversation-parts")
    ended = parts.where(F.element_at("turns", -1)["end"])
    different = (ended.groupBy(*KEY, "part").agg(F.count("*").alias("n_convs"), F.min_by(F.struct("s1", "s2", "turns"), "conv").alias("path"),
                                                 F.min("conv").alias("conv")).join(id_checksums(ended), KEY))
    zero = F.lit(0).cast("bigint")
    paths = different.select("part", "path.s1", "path.s2", F.filter("path.turns", lambda t: ~t["end"]).alias("turns"), "conv", "n_convs",
                             zero.alias("n_children"), zero.alias("n_leaves"), zero.alias("saved_chars"), "ends")
    trie, below = None, None
    for part in range(parts.agg(F.max("part")).first()[0] or 0, -1, -1):
        here = paths.where(F.col("part") == part).drop("part")
        if below is not None:
            here = here.unionByName(below.join(parts.where(F.col("part") == part).select("conv", "s1", "s2", "turns"), "conv")
                                    .select(*here.columns))
        base = part * part_turns
        nodes = written(peel_stretches(here.withColumn("base", F.lit(base).cast("bigint")), stretch_turns), "trie-nodes")
        border = written(finish_border(nodes.where("border")), "trie-border")
        inside = nodes.where("not border")
        parents = border.select(F.col("k1").alias("up1"), F.col("k2").alias("up2"), F.col("conv").alias("found"))
        known = (inside.where("under_border").join(parents, ["up1", "up2"]).withColumn("parent", F.col("found")).select(*NODES.names)
                 .union(inside.where("not under_border")).union(border))
        below = known.where(F.col("depth") == base)
        level = known.where(F.col("depth") > base) if part else known
        trie = level if trie is None else trie.union(level)
    return trie.select(F.col("conv").alias("conv_id"), "depth", F.when(F.col("depth") > 0, F.col("parent")).alias("parent_conv_id"),
                       *TOTALS, F.coalesce("ends", F.lit(NO_IDS)).alias("ends_sha256"))
