"""Column shaping: pick, drop, rename, move, derive, prune empty columns, profile nulls, align.

Name checks are strict: naming a column the table lacks is an error, never a silent no-op.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def _missing(df: DataFrame, names: Sequence[str]) -> list[str]:
    have = set(df.columns)
    return [n for n in names if n not in have]


def require_columns(df: DataFrame, names: Sequence[str], what: str = "table") -> None:
    """Raise ``ValueError`` naming every column of ``names`` that ``df`` lacks."""
    missing = _missing(df, names)
    if missing:
        raise ValueError(f"{what} has no column(s) {missing}; it has {df.columns}")


def helper_name(df: DataFrame, stem: str) -> str:
    """A column name that does not collide with any column of ``df``."""
    name, have = f"_{stem}", {c.lower() for c in df.columns}
    while name.lower() in have:
        name = "_" + name
    return name


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the named columns, in the given order."""
    require_columns(df, columns)
    return df.select(*[F.col(c) for c in columns])


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove the named columns; the rest keep their order."""
    require_columns(df, columns)
    gone = set(columns)
    return df.select(*[F.col(c) for c in df.columns if c not in gone])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in place (``{old: new}``); unknown old names or taken new names are errors."""
    require_columns(df, list(mapping))
    others = set(df.columns) - set(mapping)
    clash = [new for new in mapping.values() if new in others]
    if clash:
        raise ValueError(f"cannot rename to existing column(s) {clash}")
    return df.select(*[F.col(c).alias(mapping.get(c, c)) for c in df.columns])


def reorder(columns: Sequence[str], moved: Sequence[str], before: str | None = None,
            after: str | None = None) -> list[str]:
    """Column order with ``moved`` placed next to an anchor (default: to the front)."""
    if before is not None and after is not None:
        raise ValueError("give before or after, not both")
    anchor = before if before is not None else after
    moved = list(dict.fromkeys(moved))
    if anchor is not None and anchor in moved:
        raise ValueError(f"anchor {anchor!r} cannot itself be moved")
    rest = [c for c in columns if c not in set(moved)]
    if anchor is None:
        return moved + rest
    at = rest.index(anchor) + (1 if after is not None else 0)
    return rest[:at] + moved + rest[at:]


def relocate_columns(df: DataFrame, columns: Sequence[str], before: str | None = None,
                     after: str | None = None) -> DataFrame:
    """Move columns next to an anchor column; the other columns keep their relative order."""
    anchors = [a for a in (before, after) if a is not None]
    require_columns(df, list(columns) + anchors)
    return df.select(*[F.col(c) for c in reorder(df.columns, columns, before, after)])


def relocate_range(df: DataFrame, first: str, last: str, before: str | None = None,
                   after: str | None = None) -> DataFrame:
    """Move the span of columns ``first`` to ``last`` (inclusive, by position) next to an anchor."""
    require_columns(df, [first, last])
    i, j = df.columns.index(first), df.columns.index(last)
    return relocate_columns(df, df.columns[min(i, j):max(i, j) + 1], before=before, after=after)


def derive_columns(df: DataFrame, exprs: Mapping[str, Column], before: str | None = None,
                   after: str | None = None) -> DataFrame:
    """Add or replace columns; new ones go next to the anchor when one is given, else last."""
    out = df.withColumns(dict(exprs))
    new = [c for c in exprs if c not in df.columns]
    if new and (before is not None or after is not None):
        out = relocate_columns(out, new, before=before, after=after)
    return out


def _missing_test(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_profile(df: DataFrame) -> DataFrame:
    """One row: for every column, in order, how many rows miss a value there (NaN counts as missing)."""
    return df.agg(*[F.count_if(_missing_test(df, c)).cast("bigint").alias(c) for c in df.columns])


def all_null_columns(df: DataFrame) -> list[str]:
    """Names of columns that hold no value in any row; an empty table reports none.

    One aggregate job counts values in every column at once.
    """
    if not df.columns:
        return []
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(~_missing_test(df, c)).alias(f"__c{i}") for i, c in enumerate(df.columns)],
    ).first()
    if counts is None or counts["__rows"] == 0:
        return []
    return [c for i, c in enumerate(df.columns) if counts[f"__c{i}"] == 0]


def drop_all_null_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Remove the columns that hold no value; columns in ``keep`` always stay."""
    empty = [c for c in all_null_columns(df) if c not in set(keep)]
    return df.drop(*empty) if empty else df


def common_columns(new_columns: Sequence[str], target_columns: Sequence[str]) -> list[str]:
    """Names found in both lists (exact match), in the target's order."""
    have = set(new_columns)
    return [c for c in target_columns if c in have]


def align_common_columns(new: DataFrame, target: DataFrame) -> DataFrame:
    """Narrow ``new`` to the columns the target also has, in the target's order. Reads no rows."""
    return new.select(*[F.col(c) for c in common_columns(new.columns, target.columns)])


def pad_to_schema(df: DataFrame, schema) -> DataFrame:
    """Match a target schema by name: missing columns become typed nulls, others are cast."""
    have = set(df.columns)
    extra = [c for c in df.columns if c not in {f.name for f in schema.fields}]
    if extra:
        raise ValueError(f"columns {extra} are not in the target schema")
    return df.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])
