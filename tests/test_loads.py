"""Loads against working copies of the stored roster: repeat runs, restarts, backfill, rebuild,
range replace and appends by name."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pytest

from pyspark.sql import functions as F

from crewline.jobs.common import load, sources
from crewline.jobs.loads import SOURCES, working_roster, working_table
from crewline.plans import loads as Ld
from crewline.plans.rules import LOOSE, STRICT
from crewline.sources.sinks import append_by_name

AS_OF = "2026-11-01"


def bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_repeat_run_appends_nothing(spark, small_dir):
    table = working_roster(spark, small_dir)
    before = spark.table(table).count()
    first = Ld.incremental_load(spark, *sources(spark, small_dir, *SOURCES), table, AS_OF)
    assert first.rows_appended == spark.read.parquet(first.staged).count() > 0
    assert spark.table(table).count() == before + first.rows_appended
    second = Ld.incremental_load(spark, *sources(spark, small_dir, *SOURCES), table, AS_OF)
    assert second.rows_appended == 0 and not second.resumed


def test_rerun_after_a_stop_completes_the_staged_rows_exactly(spark, small_dir):
    table = working_roster(spark, small_dir)
    original = bag(spark.table(table))
    fh, fl, mp = sources(spark, small_dir, *SOURCES)
    run_id = Ld.run_id_for("incremental", LOOSE, Ld._day(AS_OF), Ld.FLIGHT_BACK, Ld.PAIRING_BACK, Ld.AHEAD)
    log = Ld.LoadLog(spark, table)
    _, path, staged_rows = Ld.stage_rows(spark, log, run_id, Ld.incremental_new_rows(fh, fl, mp, spark.table(table),
                                                                                    AS_OF))
    staged = spark.read.parquet(path)
    append_by_name(spark, staged.where(F.col("PAIRING_DATE") <= F.lit(AS_OF).cast("date")), table)
    report = Ld.incremental_load(spark, fh, fl, mp, table, AS_OF)
    assert report.resumed
    final = bag(spark.table(table))
    padded = spark.table(table).limit(0).unionByName(staged, allowMissingColumns=True)
    assert final == original + bag(padded)
    assert sum(final.values()) == sum(original.values()) + staged_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_backfill_equals_one_incremental_run_per_day(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    lo, days = dt.date(2026, 10, 27), 7
    batched = working_roster(spark, data)
    Ld.backfill(spark, *sources(spark, data, *SOURCES), batched, lo, lo + dt.timedelta(days=days - 1), runs_per_job=3)
    daily = working_roster(spark, data)
    for i in range(days):
        Ld.incremental_load(spark, *sources(spark, data, *SOURCES), daily, lo + dt.timedelta(days=i))
    assert bag(spark.table(batched)) == bag(spark.table(daily))


def test_strict_run_appends_a_subset_of_the_loose_roster(spark, small_dir):
    table = working_roster(spark, small_dir)
    fh, fl, mp = sources(spark, small_dir, *SOURCES)
    strict = Ld.incremental_load(spark, fh, fl, mp, table, AS_OF, STRICT)
    loose_rows = Ld.incremental_new_rows(fh, fl, mp, load(spark, small_dir, "roster"), AS_OF, LOOSE)
    assert not bag(spark.read.parquet(strict.staged)) - bag(loose_rows)


def test_rebuild_replaces_everything_and_keeps_schema_when_empty(spark, small_dir):
    srcs = sources(spark, small_dir, *SOURCES, "master_schedule")
    table = working_roster(spark, small_dir)
    report = Ld.full_rebuild(spark, *srcs, table)
    assert spark.table(table).count() == report.rows_written
    assert spark.table(table).columns[-1] == "BID_DATE"
    empty = working_roster(spark, small_dir)
    Ld.full_rebuild(spark, *srcs, empty, flights=("2030-01-01", "2030-01-02"), pairings=("2030-01-01", "2030-01-02"))
    assert spark.table(empty).count() == 0
    assert "BASE" in spark.table(empty).columns and "EQUIPMENT_CODE" in spark.table(empty).columns


def test_range_replace_keeps_rows_outside_and_is_repeatable(spark, small_dir):
    srcs = sources(spark, small_dir, *SOURCES, "master_schedule")
    table = working_roster(spark, small_dir)
    stored = load(spark, small_dir, "roster")
    outside = stored.where(F.col("PAIRING_DATE").isNull() | ~F.col("PAIRING_DATE").between("2026-10-10", "2026-10-20"))
    first = Ld.range_replace(spark, *srcs, table, pairings=("2026-10-10", "2026-10-20"))
    after = spark.table(table)
    assert after.columns == stored.columns
    inside_now = after.where(F.col("PAIRING_DATE").between("2026-10-10", "2026-10-20"))
    assert inside_now.count() == first.rows_written
    assert bag(after) - bag(inside_now) == bag(outside)
    content = bag(after)
    Ld.range_replace(spark, *srcs, table, pairings=("2026-10-10", "2026-10-20"))
    assert bag(spark.table(table)) == content


def test_append_matches_columns_by_name(spark):
    target = working_table(spark, spark.createDataFrame([("a", 1, "x")], "k string, n int, extra string"), "t")
    new = spark.createDataFrame([(2, "b"), (3, "c")], "n int, k string")
    assert append_by_name(spark, new, target) == 2
    assert sorted(tuple(r) for r in spark.table(target).collect()) == [("a", 1, "x"), ("b", 2, None), ("c", 3, None)]


def test_missing_source_column_stops_the_load(spark, small_dir):
    from crewline.plans.audits import SourceSchemaError

    fh, fl, mp = sources(spark, small_dir, *SOURCES)
    table = working_roster(spark, small_dir)
    with pytest.raises(SourceSchemaError):
        Ld.incremental_load(spark, fh.drop("SEGMENT_STATUS"), fl, mp, table, AS_OF)
