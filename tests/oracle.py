"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import collections
import os

import duckdb

TABLES = ("flight_history", "flight_leg", "master_pairing", "master_schedule", "master_history", "roster")


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(row):
    return tuple(tuple(v) if isinstance(v, list) else v for v in row)


def assert_same(df, data_dir: str, sql: str) -> None:
    """Same column names in the same order, and the same rows as a multiset."""
    cols, rows = duck(data_dir, sql)
    assert df.columns == cols
    got = collections.Counter(_norm(r) for r in df.collect())
    want = collections.Counter(_norm(r) for r in rows)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
