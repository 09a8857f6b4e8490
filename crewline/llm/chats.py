"""Chat formatting of logged conversations, without the snapshots that a longer log repeats.

A chat service often logs the whole conversation again after every turn. Such a snapshot is a prefix
of a longer log and would be trained on twice. Each turn gets a hash; the exclusive-or of the hashes
up to a turn identifies that prefix, as every hash covers the turn's number. A conversation whose own
hash is a proper prefix of another one is dropped by an anti-join, and of equal conversations the one
with the smallest id stays. Only the rest is rendered.

Hashing works on narrow rows without the texts. Prefixes are computed in blocks of turns and then
shifted by the blocks before them, so that no task has to sort one endless conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
BLOCK_TURNS = 1024


def turn_hashes(conversations: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Two 64-bit hashes of each distinct turn number of a conversation: ``conv, turn, h1, h2``.

    Null and empty roles or texts differ. Repeated rows count once; different rows with one turn
    number are one turn, whatever their order.
    """
    turn = [F.col("turn").isNull(), F.col("turn"), F.col("role").isNull(), F.col("role"), F.col("text").isNull(), F.col("text")]
    rows = conversations.select(F.col(id_column).alias("conv"), F.col("turn").cast("bigint").alias("turn"),
                                F.xxhash64(*turn).alias("h1"), F.xxhash64(F.lit("second"), *turn).alias("h2"))
    return rows.distinct().groupBy("conv", "turn").agg(F.bit_xor("h1").alias("h1"), F.bit_xor("h2").alias("h2"))


def proper_prefixes(turns: DataFrame) -> DataFrame:
    """The distinct hashes ``h1, h2`` of all proper prefixes of all conversations in ``turns``."""
    block = F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-(1 << 53)))  # a null turn comes first
    turns = turns.withColumn("block", block)
    ahead = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (turns.groupBy("conv", "block").agg(F.bit_xor("h1").alias("b1"), F.bit_xor("h2").alias("b2"))
              .select(F.col("conv").alias("of"), F.col("block").alias("at"),
                      *[F.bit_xor(b).over(ahead).alias(a) for b, a in (("b1", "a1"), ("b2", "a2"))]))
    inside = Window.partitionBy("conv", "block").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    before = turns.select("conv", "block", *[F.bit_xor(h).over(inside).alias(h) for h in ("h1", "h2")])
    joined = before.join(blocks, before.conv.eqNullSafe(blocks.of) & (before.block == blocks.at))
    whole = [F.coalesce(h, F.lit(0)).bitwiseXOR(F.coalesce(a, F.lit(0))).alias(h)
             for h, a in (("h1", "a1"), ("h2", "a2"))]
    first = F.col("h1").isNull() & F.col("a1").isNull()
    return joined.where(~first).select(*whole).distinct()


def maximal_conversations(conversations: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """The ids of conversations that no other one repeats or continues, as column ``conv``."""
    turns = turn_hashes(conversations, id_column)
    whole = (turns.groupBy("conv").agg(F.bit_xor("h1").alias("h1"), F.bit_xor("h2").alias("h2"))
             .groupBy("h1", "h2").agg(F.min("conv").alias("conv")))
    return whole.join(proper_prefixes(turns), ["h1", "h2"], "left_anti").select("conv")


def rendered_turn(role: Column, text: Column) -> Column:
    """One turn between control strings; such strings inside a text are broken up by a space."""
    plain = [F.replace(F.coalesce(c, F.lit(default)), F.lit("<|im_"), F.lit("< |im_"))
             for c, default in ((role, "user"), (text, ""))]
    return F.concat(F.lit(START), plain[0], F.lit("\n"), plain[1], F.lit(END + "\n"))


def format_chats(conversations: DataFrame, id_column: str = "conv_id", part_turns: int = 4096, piece_chars: int = 1 << 24) -> DataFrame:
    """The maximal conversations as training texts: the id, ``part``, ``piece``, ``n_turns`` and ``text``.

    Turns are in the order of their number, a null number first and equal ones by role and text; repeated rows
    count once. A null role is a user's, a null text is empty. Nothing tells which rows without a conversation id
    belong together, so each of them is a conversation of one turn. So that no row grows without bound, a
    conversation continues in a further part where its turn numbers pass a multiple of ``part_turns``, and a part in
    a further piece where its texts pass one of ``piece_chars`` characters. Other columns are ignored.
    """
    turns = conversations.select(F.col(id_column).alias("id"), F.col("turn").cast("bigint").alias("turn"), "role", "text").distinct()
    kept = maximal_conversations(conversations.where(F.col(id_column).isNotNull()), id_column)
    part = F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(0)).cast("bigint")
    rendered = rendered_turn(F.col("role"), F.col("text"))
    named = turns.join(kept, turns.id == kept.conv, "left_semi").withColumn("part", part)
    order = Window.partitionBy("id", "part").orderBy("turn", "role", "text")  # nulls come first
    placed = named.select("id", "part", rendered.alias("text"), F.row_number().over(order).alias("n"),
                          F.sum(F.char_length(rendered)).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("chars"))
    pieces = (placed.groupBy("id", "part", F.floor((F.col("chars") - 1) / piece_chars).alias("piece"))
              .agg(F.array_sort(F.collect_list(F.struct("n", "text"))).alias("turns"))
              .select("id", "part", "piece", F.size("turns").cast("bigint").alias("n_turns"), F.array_join("turns.text", "").alias("text")))
    zero = F.lit(0).cast("bigint")
    nameless = turns.where("id is null").select("id", zero, zero, F.lit(1).cast("bigint"), rendered)
    return pieces.union(nameless).withColumnRenamed("id", id_column)
