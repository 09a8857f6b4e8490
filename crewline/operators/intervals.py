"""Joins on time: which intervals hold a moment, what was last known at a moment, and which rows hold together.

Neither compares all rows of a key with each other, and neither needs all rows of a key in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewline.operators.columns import helper_name, require_columns
from crewline.operators.sequence import global_row_numbers


def join_holding_intervals(moments: DataFrame, intervals: DataFrame, keys: Sequence[str], at: str, start: str, end: str,
                           block: int = 86_400) -> DataFrame:
    """Each row of ``moments`` with every row of ``intervals`` of its keys where ``start <= at < end``.

    The times are whole numbers; null keys match null. Time is cut into blocks, of ``block`` and of every
    doubling of it. An interval is filed in the blocks that are just as long as itself, so in two at most, and a
    moment looks in one block of each length in use. However long an interval is, it is found once and exactly.
    The other columns of both sides must differ in name.
    """
    require_columns(moments, [*keys, at], "moments")
    require_columns(intervals, [*keys, start, end], "intervals")
    size, place = helper_name(intervals, "size"), helper_name(intervals, "place")
    length = F.greatest(F.col(end) - F.col(start), F.lit(block))
    filed = intervals.where(F.col(start) < F.col(end)).withColumn(
        size, F.ceil(F.log2(length / block)).cast("int"))
    blocks = F.lit(block).cast("bigint") * F.pow(F.lit(2.0), F.col(size)).cast("bigint")
    filed = filed.withColumn(place, F.explode(F.sequence(F.floor(F.col(start) / blocks), F.floor((F.col(end) - 1) / blocks))))
    in_use = sorted(r[0] for r in filed.select(size).distinct().collect())  # a few dozen lengths at most
    looked = moments.withColumn(size, F.explode(F.array(*map(F.lit, in_use)).cast("array<int>")))
    looked = looked.withColumn(place, F.floor(F.col(at) / blocks))
    left, right = looked.alias("m"), filed.alias("i")
    same = [F.col(f"m.{k}").eqNullSafe(F.col(f"i.{k}")) for k in (*keys, size, place)]
    inside = (F.col(f"i.{start}") <= F.col(f"m.{at}")) & (F.col(f"m.{at}") < F.col(f"i.{end}"))
    return left.join(right, [*same, inside]).select(*[F.col(f"m.{c}") for c in moments.columns],
                                                    *[F.col(f"i.{c}") for c in intervals.columns if c not in keys])


def last_known(questions: DataFrame, versions: DataFrame, keys: Sequence[str], order: Sequence[str], ties: Sequence[Column],
               name: str, run: int = 4096) -> DataFrame:
    """``questions`` with ``name``, a struct of the version that was newest at that point, or null if there was none.

    Both tables have the ``keys`` (null equals null) and the ``order`` columns, which say when a row belongs.
    A version counts from its own point on; of versions at one point the first by ``ties`` wins. The struct
    holds all columns of ``versions`` but the keys.

    Versions and questions are sorted together across tasks and cut into runs of ``run`` rows. The newest
    version is carried along each run, and from run to run by one row for each, so a key with very many
    versions is never sorted in one task. Only the key that a run ends with can go on in the next one.
    """
    asked, number, of, before, last = (helper_name(questions, n) for n in ("asked", "number", "run", "before", "last"))
    shared = [*keys, *order]
    known = F.struct(*[c for c in versions.columns if c not in keys])
    own = F.struct(F.lit(True).alias(asked), *[c for c in questions.columns if c not in shared])
    kind, own_kind = versions.select(known.alias("v")).schema["v"].dataType, questions.select(own.alias("q")).schema["q"].dataType
    events = (versions.select(*shared, known.alias(name), F.lit(None).cast(own_kind).alias(asked))
              .unionByName(questions.select(*shared, F.lit(None).cast(kind).alias(name), own.alias(asked))))
    # Of one point's versions the winner comes last, and questions follow them.
    by = [*(F.col(c).asc_nulls_first() for c in shared), F.col(asked).isNotNull(), *ties]
    rows = global_row_numbers(events, by, number).withColumn(of, F.floor(F.col(number) / run))
    # Dealt by run, the rows need no other shuffle for the window and the join.
    along = Window.partitionBy(of, *keys).orderBy(number).rowsBetween(Window.unboundedPreceding, 0)
    carried = rows.repartition(of).withColumn(name, F.last(name, ignorenulls=True).over(along))
    ends = carried.where((F.col(number) + 1) % run == 0).select((F.col(of) + 1).alias(of), F.struct(*keys).alias(last), F.col(name).alias(before))
    upto = Window.partitionBy(last).orderBy(of).rowsBetween(Window.unboundedPreceding, 0)
    ends = ends.withColumn(before, F.last(before, ignorenulls=True).over(upto)).alias("r")
    found = carried.where(F.col(asked).isNotNull()).alias("q")
    earlier = F.when(F.struct(*[F.col(f"q.{k}") for k in keys]) == F.col(f"r.{last}"), F.col(f"r.{before}"))
    return found.join(ends, F.col(f"q.{of}") == F.col(f"r.{of}"), "left").select(
        *[F.col(f"q.{c}") if c in shared else F.col(f"q.{asked}.{c}") for c in questions.columns],
        F.coalesce(F.col(f"q.{name}"), earlier).alias(name))


def cut_at_changes(df: DataFrame, keys: Sequence[str], start: str, end: str, compared: Column | None = None) -> DataFrame:
    """Each row once for every stretch of ``[start, end)`` in which no row of its keys begins or ends.

    ``start`` and ``end`` then tell the stretch. Rows with equal keys and stretches hold together from its first
    moment to its last, so a rule made for one moment can be applied to all moments at once, with the stretch
    as part of its key. Rows that fail ``compared`` stay whole and cut no others. Null keys match null.

    A key's distinct limits are gathered in one array, so they should be days rather than seconds. Rows that are
    already partitioned by ``keys`` are not shuffled again, unless ``compared`` is given.
    """
    require_columns(df, [*keys, start, end])
    limits, piece, spread = (helper_name(df, n) for n in ("limits", "piece", "spread"))
    of_key, rows = Window.partitionBy(*keys), df
    if compared is None:
        compared = F.lit(True)
    else:
        # Rows that cut no others need not be in one task.
        compared = F.coalesce(compared, F.lit(False))
        rows = df.withColumn(spread, F.when(~compared, F.xxhash64(*df.columns)))
        of_key = Window.partitionBy(*keys, spread)
    rows = rows.withColumn(limits, F.sort_array(F.array_union(F.collect_set(start).over(of_key), F.collect_set(end).over(of_key))))
    own = F.filter(limits, lambda at: (at >= F.col(start)) & (at <= F.col(end)))
    rows = rows.withColumn(limits, F.when(compared, own).otherwise(F.array(start, end)))
    pieces = F.transform(F.slice(limits, 2, F.greatest(F.size(limits) - 1, F.lit(0))),
                         lambda at, i: F.struct(F.get(limits, i).alias("start"), at.alias("end")))
    cut = rows.withColumn(piece, F.explode(pieces))
    return cut.select(*[F.col(f"{piece}.start").alias(c) if c == start else F.col(f"{piece}.end").alias(c) if c == end else F.col(c)
                        for c in df.columns])


def unbroken_spans(df: DataFrame, start: str, end: str) -> DataFrame:
    """Rows that are equal but for ``[start, end)`` as one row for each unbroken span that they cover together."""
    same, span = [c for c in df.columns if c not in (start, end)], helper_name(df, "span")
    before = Window.partitionBy(*same).orderBy(start, end).rowsBetween(Window.unboundedPreceding, -1)
    begins = F.coalesce(F.col(start) > F.max(end).over(before), F.lit(True)).cast("int")
    upto = Window.partitionBy(*same).orderBy(start, end).rowsBetween(Window.unboundedPreceding, 0)
    numbered = df.withColumn(span, begins).withColumn(span, F.sum(span).over(upto))
    merged = numbered.groupBy(*same, span).agg(F.min(start).alias(start), F.max(end).alias(end))
    return merged.select(*df.columns)
