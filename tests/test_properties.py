"""Properties of the version and row-order operators on random rows: they match a brute-force
reading of their definition, do not depend on partitioning, and are idempotent."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crewline.operators import sequence as Q
from crewline.operators import versions as V

DATES = [None, dt.date(2026, 9, 1), dt.date(2026, 9, 2)]
TIMES = [None, "08:00:00", "09:30:00"]
ROW = st.tuples(st.sampled_from([None, "a", "b"]), st.sampled_from(DATES), st.sampled_from(TIMES))
SCHEMA = "src_seq long, key string, UPDATE_DATE date, UPDATE_TIME string"


def stamp(d, t):
    """Text stamp with NA for a missing part, which orders versions as the jobs do."""
    return f"{d.isoformat() if d else 'NA'} {t if t is not None else 'NA'}"


def brute_latest(rows):
    best = {}
    for seq, key, d, t in rows:
        best[key] = max(best.get(key, ""), stamp(d, t))
    return sorted(seq for seq, key, d, t in rows if stamp(d, t) == best[key])


def brute_first(rows):
    first = {}
    for seq, key, _, _ in rows:
        first[key] = min(first.get(key, seq), seq)
    return sorted(first.values())


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=25), st.integers(min_value=1, max_value=5))
def test_version_operators_match_brute_force(spark, rows, parts):
    data = [(i, *r) for i, r in enumerate(rows)]
    df = spark.createDataFrame(data, SCHEMA).repartition(parts)
    latest = V.latest_per_key(df, ["key"])
    assert sorted(r.src_seq for r in latest.collect()) == brute_latest(data)
    assert sorted(r.src_seq for r in V.latest_per_key(latest, ["key"]).collect()) == brute_latest(data)
    assert sorted(r.src_seq for r in V.latest_per_key(df, ["key"], salt_buckets=3).collect()) == brute_latest(data)
    first = V.first_per_key(df, ["key"], [F.col("src_seq").asc()])
    assert sorted(r.src_seq for r in first.collect()) == brute_first(data)


def brute_previous(rows):
    """src_seq -> src_seq of the row before it in its key group, ordered by (date, seq), nulls last."""
    out = {}
    for key in {r[1] for r in rows}:
        group = sorted((r for r in rows if r[1] == key), key=lambda r: (r[2] is None, r[2] or dt.date.min, r[0]))
        for n, r in enumerate(group):
            out[r[0]] = group[n - 1][0] if n else None
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=40), st.integers(min_value=1, max_value=5))
def test_previous_row_matches_brute_force(spark, rows, parts):
    data = [(i, *r) for i, r in enumerate(rows)]
    df = spark.createDataFrame(data, SCHEMA).repartition(parts)
    order = [F.col("UPDATE_DATE").asc_nulls_last(), F.col("src_seq").asc()]
    out = Q.with_previous(df, ["key"], order, ["src_seq"])
    got = {r.src_seq: (r.prev_src_seq if r.prev_exists else None) for r in out.collect()}
    assert got == brute_previous(data)
    numbers = Q.global_row_numbers(df, [F.col("src_seq").asc()], "n").collect()
    assert sorted((r.n, r.src_seq) for r in numbers) == [(i + 1, i) for i in range(len(data))]
