"""Null-safe equi-joins with suffixes for shared names.

Every join here matches null with null (``<=>``), the way the source system's data frames join.
Spark still plans ``<=>`` keys as an equi-join (hash or sort-merge, or broadcast when the
optimizer's size estimate of one side is under ``spark.sql.autoBroadcastJoinThreshold``, and
adaptive execution re-checks that with the real size at run time), so no join here pins a
strategy by hand.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewline.operators.columns import require_columns
from crewline.operators.versions import first_per_key

Keys = Sequence[str | tuple[str, str]]


def _pairs(on: Keys) -> list[tuple[str, str]]:
    return [(k, k) if isinstance(k, str) else (k[0], k[1]) for k in on]


def join_null_safe(x: DataFrame, y: DataFrame, on: Keys, how: str = "inner",
                   suffixes: tuple[str, str] = ("_x", "_y"), hint: str | None = None) -> DataFrame:
    """Join on keys that match null with null; only non-key names both sides share get suffixes.

    ``on`` lists key names, or ``(left_name, right_name)`` pairs for keys named differently.
    The output has the keys once (left names, left values) first, then the left's other columns,
    then the right's other columns. ``how`` is ``inner`` or ``left``. ``hint`` (for example
    ``"merge"``) fixes the join strategy; give it only where the optimizer's size estimate is known
    to be wrong, such as after an ``explode`` that multiplies rows.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    pairs = _pairs(on)
    lkeys, rkeys = [a for a, _ in pairs], [b for _, b in pairs]
    require_columns(x, lkeys, "left side")
    require_columns(y, rkeys, "right side")
    lrest = [c for c in x.columns if c not in lkeys]
    rrest = [c for c in y.columns if c not in rkeys]
    shared = set(lrest) & set(rrest)
    lname = {c: c + suffixes[0] if c in shared else c for c in lrest}
    rname = {c: c + suffixes[1] if c in shared else c for c in rrest}
    clash = set(lname.values()) & set(rname.values()) | (set(lkeys) & set(rname.values()))
    if clash:
        raise ValueError(f"suffixed names collide: {sorted(clash)}")
    xa, ya = x.alias("__jx"), y.alias("__jy")
    if hint is not None:
        xa, ya = xa.hint(hint), ya.hint(hint)
    cond = [F.col(f"__jx.`{a}`").eqNullSafe(F.col(f"__jy.`{b}`")) for a, b in pairs]
    joined = xa.join(ya, cond, how)
    return joined.select(
        *[F.col(f"__jx.`{k}`").alias(k) for k in lkeys],
        *[F.col(f"__jx.`{c}`").alias(lname[c]) for c in lrest],
        *[F.col(f"__jy.`{c}`").alias(rname[c]) for c in rrest],
    )


def join_inner_many(x: DataFrame, y: DataFrame, on: Keys, suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Many-to-many inner join: every matching pair of rows gives one row."""
    return join_null_safe(x, y, on, "inner", suffixes)


def join_left_lookup(x: DataFrame, y: DataFrame, on: Keys, suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Left join: unmatched left rows appear once with nulls, a key matching k right rows fans
    out k times, and the right side's key columns are not output."""
    return join_null_safe(x, y, on, "left", suffixes)


def join_anti(x: DataFrame, y: DataFrame, on: Keys) -> DataFrame:
    """Left rows, repeats included, that have no right row equal on the keys (null equals null)."""
    pairs = _pairs(on)
    require_columns(x, [a for a, _ in pairs], "left side")
    require_columns(y, [b for _, b in pairs], "right side")
    right = y.select(*[F.col(b).alias(f"__anti{i}") for i, (_, b) in enumerate(pairs)])
    cond = [x[a].eqNullSafe(right[f"__anti{i}"]) for i, (a, _) in enumerate(pairs)]
    return x.join(right, cond, "left_anti")


def join_first_match(x: DataFrame, y: DataFrame, keys: Sequence[str], x_order: Sequence[Column],
                     y_order: Sequence[Column], suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """One row per key present on both sides: each side is first cut to its first row per key
    (in its own order), so the inner join cannot fan out."""
    return join_null_safe(first_per_key(x, keys, x_order), first_per_key(y, keys, y_order), keys,
                          "inner", suffixes)
