"""Row order across a whole table: global row numbers and the previous row of each group.

A window ordered over one group sorts that whole group in one task, and a global
``row_number`` sorts the whole table in one task. Both stall when one group holds a large share
of the rows. Here the table is range-partitioned on the full sort order instead, so a large group
spreads over many tasks. Rows are numbered inside each partition and shifted by the sizes of the
partitions before them; the previous row is then found with an equi-join on the number, a key
that is unique and evenly spread.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewline.operators.columns import helper_name, require_columns
from crewline.session import written


def global_row_numbers(df: DataFrame, order: Sequence[Column], name: str = "row_number",
                       checkpoint: bool = True) -> DataFrame:
    """``df`` with ``name`` numbering its rows 1, 2, ... in ``order`` (rows tied on ``order`` get
    consecutive numbers in an unspecified order).

    The rows are range-partitioned on ``order`` and sorted inside each partition; the position
    inside a partition comes from ``monotonically_increasing_id`` (partition id in the high bits,
    position in the low bits), so no further shuffle is needed. The range bounds come from a
    sample, so the numbered rows are written once below the session's checkpoint folder: the partition
    sizes and the numbers then describe the same data, and no row is sorted twice. Each row finds its partition's offset through
    a broadcast join with a table of one row per non-empty partition, a size bounded by the
    partition count rather than by the data.
    """
    pid, mid = helper_name(df, "part"), helper_name(df, "mono")
    order = list(order)
    numbered = (df.repartitionByRange(*order).sortWithinPartitions(*order)
                .withColumn(pid, F.spark_partition_id())
                .withColumn(mid, F.monotonically_increasing_id()))
    if checkpoint:
        numbered = written(numbered, "numbered-rows")
    sizes = sorted((r[pid], r["n"]) for r in numbered.groupBy(pid).agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, total = [], 0
    for part, n in sizes:
        offsets.append((part, total))
        total += n
    off = helper_name(df, "offset")
    table = df.sparkSession.createDataFrame(offsets, f"{pid} int, {off} bigint")
    local = F.col(mid) - F.shiftleft(F.col(pid).cast("bigint"), 33) + F.lit(1)
    number = (local + F.col(off)).cast("bigint")
    return (numbered.join(F.broadcast(table), pid, "inner")
            .select(*df.columns, number.alias(name)))


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[Column], columns: Sequence[str],
                  prefix: str = "prev_") -> DataFrame:
    """Each row with ``<prefix><column>`` taken from the row before it in its key group.

    Groups compare null keys as equal. ``order`` should end with a unique tie-breaker, otherwise
    tied rows follow each other in an unspecified order. ``<prefix>exists`` is false on the first
    row of a group, where every ``<prefix><column>`` is null.
    """
    require_columns(df, [*keys, *columns])
    seq = helper_name(df, "seq")
    full = [*(F.col(k).asc_nulls_last() for k in keys), *order]
    numbered = global_row_numbers(df, full, seq)
    held = list(dict.fromkeys([*keys, *columns]))
    alias = {c: helper_name(df, f"p_{c}") for c in held}
    before = numbered.select((F.col(seq) + F.lit(1)).alias(seq), *[F.col(c).alias(alias[c]) for c in held])
    joined = numbered.join(before, seq, "left")
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(alias[k]))
    same = F.coalesce(same, F.lit(False))
    return joined.select(*df.columns, *[F.when(same, F.col(alias[c])).alias(f"{prefix}{c}") for c in columns],
                         same.alias(f"{prefix}exists"))
