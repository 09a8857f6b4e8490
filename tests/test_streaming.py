"""Streamed assignments and rest alerts equal the batch result, however rows arrive and after a
restart from the checkpoint."""

from __future__ import annotations

import collections
import os
import tempfile

from pyspark.sql import functions as F

from crewline.jobs.common import load
from crewline.jobs.planning import rest_alerts
from crewline.jobs.roster import matched
from crewline.plans.loads import incremental_new_rows
from crewline.plans.open_seats import seat_trips
from crewline.plans.roster import active_assignments
from crewline.plans.rules import STRICT
from crewline.streaming.rest_alerts import read_rest_alerts, stream_rest_alerts
from crewline.streaming import roster as streaming_roster
from crewline.streaming.roster import (
    land_batch,
    prepare_landing,
    read_active_assignments,
    refresh_appended,
    stream_active_assignments,
    stream_roster_append,
)


def bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_newer_rows_first_then_older_then_restart(spark, odd_dir):
    mp = load(spark, odd_dir, "master_pairing")
    work = tempfile.mkdtemp(prefix="assignments-stream-")
    # Newest versions arrive first, older ones later, so late older rows must not win.
    ordered = mp.orderBy(mp["UPDATE_DATE"].desc_nulls_first(), mp["src_seq"])
    ordered.repartitionByRange(3, mp["UPDATE_DATE"].desc_nulls_first()).write.parquet(f"{work}/input")
    table, checkpoint = "assignment_state_test", f"{work}/checkpoint"
    for _ in range(2):
        stream = spark.readStream.schema(mp.schema).option("maxFilesPerTrigger", 1).parquet(f"{work}/input")
        stream_active_assignments(spark, stream, table, work, checkpoint).awaitTermination()
    assert bag(read_active_assignments(spark, table, mp.columns)) == bag(active_assignments(mp))


def test_a_replayed_batch_changes_nothing(spark, odd_dir):
    from crewline.streaming.roster import merge_assignment_versions

    mp = load(spark, odd_dir, "master_pairing")
    once = merge_assignment_versions(mp.limit(0), mp)
    assert bag(merge_assignment_versions(once, mp)) == bag(once)


def test_rest_alerts_with_late_rows_and_a_repeated_batch(spark, odd_dir):
    mp = load(spark, odd_dir, "master_pairing")
    work = tempfile.mkdtemp(prefix="rest-alerts-")
    mp.repartitionByRange(3, mp["UPDATE_DATE"].desc_nulls_first()).write.parquet(f"{work}/input")
    trips = seat_trips(matched(spark, odd_dir, STRICT))
    want = bag(rest_alerts(spark, odd_dir))
    assert any(r[-1] for r in want) and any(r[-1] is None for r in want)
    for attempt in range(3):
        stream = spark.readStream.schema(mp.schema).option("maxFilesPerTrigger", 1).parquet(f"{work}/input")
        stream_rest_alerts(spark, stream, trips, work).awaitTermination()
        assert bag(read_rest_alerts(spark, work)) == want
        if attempt == 0:  # as if the application had died before it noted the last batch as done
            last = max((n for n in os.listdir(f"{work}/checkpoint/commits") if n.isdigit()), key=int)
            for note in (last, f".{last}.crc"):
                os.remove(f"{work}/checkpoint/commits/{note}")


def test_a_start_with_nothing_new_does_not_compute_the_trips(spark, tmp_path):
    columns = "CREW_ID string, PAIRING_NO string, PAIRING_DATE date, PAIRING_POSITION string, PAIRING_STATUS string, UPDATE_DATE date, UPDATE_TIME string"
    spark.createDataFrame([], columns).write.parquet(f"{tmp_path}/input")
    trips = spark.range(1).select(F.raise_error(F.lit("trips were computed")).cast("string").alias("PAIRING_NO"))
    stream = spark.readStream.schema(columns).option("pathGlobFilter", "none").parquet(f"{tmp_path}/input")
    stream_rest_alerts(spark, stream, trips, f"{tmp_path}/work").awaitTermination()
    assert read_rest_alerts(spark, f"{tmp_path}/work").count() == 0


def test_the_roster_is_not_computed_before_every_source_has_rows(spark, small_dir):
    work, names = tempfile.mkdtemp(prefix="roster-stream-"), ("flight_history", "flight_leg", "master_pairing")
    tables, target = {n: load(spark, small_dir, n) for n in names}, load(spark, small_dir, "roster")
    schemas = {n: t.schema for n, t in tables.items()}
    for n in names:
        prepare_landing(spark, f"{work}/landing/{n}", schemas[n])
    unreadable = target.withColumn("PAIRING_NO", F.raise_error(F.lit("the target was read")).cast("string"))
    for n in names:
        refresh_appended(spark, work, schemas, unreadable, "awaited_roster", "2026-11-01")
        assert spark.table("awaited_roster").count() == 0
        land_batch(tables[n], f"{work}/landing/{n}")
    refresh_appended(spark, work, schemas, target, "awaited_roster", "2026-11-01")
    want = bag(incremental_new_rows(*tables.values(), target, "2026-11-01"))
    assert bag(spark.table("awaited_roster")) == want and want


def test_batches_of_assignments_share_the_matched_legs_until_more_flights_arrive(spark, small_dir, monkeypatch):
    work, names = tempfile.mkdtemp(prefix="roster-stream-"), ("flight_history", "flight_leg", "master_pairing")
    tables, target = {n: load(spark, small_dir, n) for n in names}, load(spark, small_dir, "roster")
    stored, write = [], streaming_roster.written
    monkeypatch.setattr(streaming_roster, "written", lambda df, label: stored.append(label) or write(df, label))
    for start in range(2):
        for n, t in tables.items():
            for part in (start, start + 2):
                t.where(t["src_seq"] % 4 == part).coalesce(1).write.mode("append").parquet(f"{work}/input/{n}")
        streams = {n: spark.readStream.schema(t.schema).option("maxFilesPerTrigger", 1).parquet(f"{work}/input/{n}") for n, t in tables.items()}
        stream_roster_append(spark, streams, target, "shared_legs_roster", work, "2026-11-01")
        assert stored == ["matched-legs"] * (start + 1)
    assert bag(spark.table("shared_legs_roster")) == bag(incremental_new_rows(*tables.values(), target, "2026-11-01"))
