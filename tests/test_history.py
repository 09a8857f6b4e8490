"""The roster's history equals the roster built anew for every date of knowledge."""

from __future__ import annotations

import os
import random

import duckdb
import pytest

from crewline.jobs.planning import roster_history
from crewline.jobs.roster_sql import ROSTER_COLUMNS, roster_ctes
from crewline.operators.intervals import cut_at_changes, unbroken_spans

SOURCES = ("flight_history", "flight_leg", "master_pairing")


def runs_by_date(data_dir):
    """Every roster row's runs of dates, from one strict roster per date."""
    con = duckdb.connect()
    for t in SOURCES:
        con.execute(f"CREATE TABLE all_{t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet') WHERE UPDATE_DATE IS NOT NULL")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM all_{t} WHERE UPDATE_DATE <= getvariable('day')")
    days = [r[0] for r in con.execute("SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE FROM (" + " UNION ALL ".join(
        f"SELECT UPDATE_DATE AS d FROM all_{t}" for t in SOURCES) + ")").fetchall()]
    open_runs, runs, before = {}, [], None
    for day in days:
        con.execute(f"SET VARIABLE day = DATE '{day}'")
        now = set(con.execute(f"{roster_ctes(True)} SELECT {ROSTER_COLUMNS} FROM r").fetchall())
        runs += [(*row, open_runs.pop(row), before) for row in open_runs.keys() - now]
        open_runs |= {row: day for row in now - open_runs.keys()}
        before = day
    return runs + [(*row, since, None) for row, since in open_runs.items()]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_history_equals_the_roster_of_every_date(spark, request, folder):
    data = request.getfixturevalue(folder)
    found = roster_history(spark, data)
    assert found.columns == [*ROSTER_COLUMNS.split(", "), "valid_from", "valid_to"]
    rows = [tuple(r) for r in found.collect()]
    want = runs_by_date(data)
    assert len(rows) == len(want) and set(rows) == set(want)
    assert any(r[-1] for r in rows)


def test_stretches_and_spans(spark):
    rng = random.Random(8)
    rows = [(rng.choice(["a", "b", None]), i, s := rng.randint(0, 20), s + rng.randint(1, 9), rng.random() < 0.8) for i in range(60)]
    df = spark.createDataFrame(rows, "k string, i int, since int, until int, compared boolean")
    cut = cut_at_changes(df, ["k"], "since", "until", df.compared)
    limits = {k: sorted({d for k2, _, *days, c in rows if k2 == k and c for d in days}) for k in ("a", "b", None)}
    want = []
    for k, i, s, e, c in rows:
        own = [d for d in limits[k] if s <= d <= e] if c else [s, e]
        want += [(k, i, a, b, c) for a, b in zip(own, own[1:])]
    assert sorted(map(repr, map(tuple, cut.collect()))) == sorted(map(repr, want))
    # Put together again, the pieces are the rows.
    assert {tuple(r) for r in unbroken_spans(cut, "since", "until").collect()} == set(rows)
    merged = unbroken_spans(df.select("k", "since", "until"), "since", "until").collect()
    for k in ("a", "b", None):
        spans = sorted((r.since, r.until) for r in merged if r.k == k)
        assert {d for s, e in spans for d in range(s, e)} == {d for k2, _, s, e, _ in rows if k2 == k for d in range(s, e)}
        assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_rows_dealt_by_their_key_are_cut_and_joined_without_another_shuffle(spark):
    df = spark.createDataFrame([("a", 1, 0, 5), ("a", 2, 3, 9)], "k string, i int, since int, until int")
    whole = unbroken_spans(cut_at_changes(df.repartition("k"), ["k"], "since", "until"), "since", "until")
    assert whole._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert {tuple(r) for r in whole.collect()} == {("a", 1, 0, 5), ("a", 2, 3, 9)}
