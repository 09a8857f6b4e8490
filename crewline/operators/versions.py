"""Version reduction: keep the newest version(s) of each business key.

A change log holds many versions per key. These operators rank versions inside each key with a
window function. Spark plans ``rank() == 1`` and ``row_number() == 1`` with a group limit that
runs before and after the shuffle, so a key with a huge number of versions is already cut down
to its newest rows on the map side. Keys always compare null to null as equal, because a window
partition puts all null keys in one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewline.functions.expressions import newest_first, stamp_key
from crewline.operators.columns import helper_name, require_columns
from crewline.operators.sequence import global_row_numbers


def _by(keys: Sequence[str]):
    return Window.partitionBy(*[F.col(k) for k in keys])


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column] | None = None,
                   salt_buckets: int = 0) -> DataFrame:
    """Every row carrying its key's newest stamp; rows tied on the stamp are all kept.

    With ``salt_buckets > 1`` (default order only) a key is first split into that many buckets:
    the newest rows of each bucket are found with the map-side group limit, each key's newest
    stamp is taken from those with a partial aggregate, and the candidates are joined back to it.
    No step then needs all rows of one key in one task, which matters when a single key (such as
    a missing crew ID) holds a large share of the rows and many of them tie on the newest stamp.
    """
    require_columns(df, keys)
    if salt_buckets and salt_buckets > 1:
        if order is not None:
            raise ValueError("salted reduction supports the default newest-first order only")
        return _salted_latest(df, list(keys), salt_buckets)
    order = list(order) if order is not None else newest_first()
    r = helper_name(df, "rank")
    return df.withColumn(r, F.rank().over(_by(keys).orderBy(*order))).where(F.col(r) == 1).drop(r)


def _salted_latest(df: DataFrame, keys: list[str], buckets: int) -> DataFrame:
    salt, r, sk, top = (helper_name(df, n) for n in ("salt", "rank", "stamp", "top"))
    salted = df.withColumn(salt, F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(buckets)))
    candidates = (salted.withColumn(r, F.rank().over(_by([*keys, salt]).orderBy(*newest_first())))
                  .where(F.col(r) == 1).drop(r, salt).withColumn(sk, stamp_key()))
    names = [f"{top}_{i}" for i in range(len(keys))]
    newest = (candidates.groupBy(*keys).agg(F.max(sk).alias(top))
              .select(*[F.col(k).alias(n) for k, n in zip(keys, names)], top))
    joined = candidates.join(newest, [candidates[k].eqNullSafe(newest[n]) for k, n in zip(keys, names)], "inner")
    return joined.where(F.col(sk) == F.col(top)).select(*[candidates[c] for c in df.columns])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Exactly one row per key: the first in ``order``, which must make the choice deterministic
    (end it with a unique column such as an arrival sequence)."""
    require_columns(df, keys)
    n = helper_name(df, "row")
    return df.withColumn(n, F.row_number().over(_by(keys).orderBy(*order))).where(F.col(n) == 1).drop(n)


def filter_then_latest(df: DataFrame, predicate: Column, keys: Sequence[str],
                       order: Sequence[Column] | None = None) -> DataFrame:
    """Newest rows among those that pass ``predicate``: a newer failing row hides nothing."""
    return latest_per_key(df.where(predicate), keys, order)


def latest_then_filter(df: DataFrame, keys: Sequence[str], predicate: Column,
                       order: Sequence[Column] | None = None, salt_buckets: int = 0) -> DataFrame:
    """Newest rows of each key, kept only when they pass ``predicate``: a newer failing row
    removes the key."""
    return latest_per_key(df, keys, order, salt_buckets).where(predicate)


def conditional_latest(df: DataFrame, keys: Sequence[str], newest_only: Column, keep_all: Column,
                       order: Sequence[Column] | None = None, told_apart_by: Sequence[str] | None = None) -> DataFrame:
    """Newest rows for rows of class ``newest_only``, every row of class ``keep_all``, nothing else.

    Recency is judged within the key among rows of the same class, so a newer row of another class
    hides nothing. One window partitioned by the keys and the class serves both classes, so the
    input is read once, and when the input is already partitioned on a subset of the keys the
    window adds no shuffle. Rows that need no ranking are spread by a hash of their values, so that
    a key with very many of them isn't sorted in one task. If a few columns tell rows apart, name them in
    ``told_apart_by``; all others then need to be read only if the result uses them.
    """
    require_columns(df, keys)
    order = list(order) if order is not None else newest_first()
    cls, r, spread = helper_name(df, "newest_class"), helper_name(df, "rank"), helper_name(df, "spread")
    newest = F.coalesce(newest_only, F.lit(False))
    every = F.coalesce(keep_all, F.lit(False)) & ~newest
    part = F.when(~newest, F.xxhash64(*[F.col(c) for c in told_apart_by or df.columns]))
    ranked = (df.withColumn(cls, newest).withColumn(spread, part)
              .withColumn(r, F.rank().over(_by([*keys, cls, spread]).orderBy(*order))))
    return ranked.where((F.col(cls) & (F.col(r) == 1)) | every).drop(cls, r, spread)


def group_id(df: DataFrame, keys: Sequence[str], checkpoint: bool = True) -> DataFrame:
    """The distinct keys numbered 1, 2, ... in key order (ascending, nulls last), without gaps.

    A global ``row_number`` would pull every key into one task. Instead the distinct keys are
    numbered with ``global_row_numbers``: range-partitioned, numbered inside each partition and
    shifted by the sizes of the partitions before them.
    """
    require_columns(df, keys)
    order = [F.col(k).asc_nulls_last() for k in keys]
    return global_row_numbers(df.select(*keys).distinct(), order, "group_id", checkpoint).select(*keys, "group_id")
