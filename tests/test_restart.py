"""Loads and streams go on where they stopped, in a new Spark application and after other loads."""

from __future__ import annotations

import collections
import os
import subprocess
import sys
import tempfile

import pytest

from crewline.jobs.common import load, sources
from crewline.jobs.loads import SOURCES, working_roster
from crewline.plans import loads as Ld
from crewline.plans.rules import LOOSE
from crewline.sources.sinks import append_by_name, copy_to_table, restore_table
from crewline.streaming import roster as St

AS_OF = "2026-11-01"
NAMES = ("flight_history", "flight_leg", "master_pairing")


def bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def stop_midway(spark, data_dir, table, share="PAIRING_DATE <= '2026-11-01'"):
    """Stage a load's rows and append only a share of them, as if it had died while it wrote."""
    run_id = Ld.run_id_for("incremental", LOOSE, Ld._day(AS_OF), Ld.FLIGHT_BACK, Ld.PAIRING_BACK, Ld.AHEAD)
    rows = Ld.incremental_new_rows(*sources(spark, data_dir, *SOURCES), spark.table(table), AS_OF)
    _, path, _ = Ld.stage_rows(spark, Ld.LoadLog(spark, table), run_id, rows)
    append_by_name(spark, spark.read.parquet(path).where(share), table)


IN_ANOTHER_APPLICATION = """
import sys
from crewline.session import build_session
sys.path.insert(0, "tests")
import test_restart
spark = build_session("local[2]", "another application", "2g")
getattr(test_restart, sys.argv[1])(spark, *sys.argv[2:])
spark.stop()
"""


def elsewhere(function, *arguments):
    """Run a function of this module in a Spark application of its own, with an empty catalog."""
    env = os.environ | {"PYTHONPATH": os.getcwd()}
    subprocess.run([sys.executable, "-c", IN_ANOTHER_APPLICATION, function.__name__, *arguments], check=True, env=env,
                   cwd=os.getcwd(), timeout=300, capture_output=True)


def start_and_stop(spark, data_dir, folder):
    stored = load(spark, data_dir, "roster")
    copy_to_table(spark, stored, "kept_roster", f"{folder}/kept_roster")
    # Of two new rows with one key, one may be written and the other not.
    stop_midway(spark, data_dir, "kept_roster", "xxhash64(FIN_NO, SCHED_DEPARTURE_TIME, CREW_ID) % 2 = 0")


def test_a_stopped_load_goes_on_in_another_application(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="restart-")
    elsewhere(start_and_stop, small_dir, folder)
    restore_table(spark, "kept_roster", folder)
    report = Ld.incremental_load(spark, *sources(spark, small_dir, *SOURCES), "kept_roster", AS_OF)
    assert report.resumed
    whole = working_roster(spark, small_dir)
    Ld.incremental_load(spark, *sources(spark, small_dir, *SOURCES), whole, AS_OF)
    assert bag(spark.table("kept_roster")) == bag(spark.table(whole))


@pytest.mark.parametrize("other", ["range", "rebuild"])
def test_a_load_between_stop_and_rerun_repeats_no_row(spark, small_dir, other):
    tables = sources(spark, small_dir, *SOURCES, "master_schedule")
    stopped, whole = working_roster(spark, small_dir), working_roster(spark, small_dir)
    stop_midway(spark, small_dir, stopped)
    Ld.incremental_load(spark, *tables[:3], whole, AS_OF)
    for table in (stopped, whole):
        (Ld.range_replace if other == "range" else Ld.full_rebuild)(spark, *tables, table)
        Ld.incremental_load(spark, *tables[:3], table, AS_OF)
    assert bag(spark.table(stopped)) == bag(spark.table(whole))


def stream_half(spark, data_dir, folder, state="assignment_state_kept"):
    source = load(spark, data_dir, "master_pairing")
    half = source.where(source["src_seq"] % 2 == (0 if not os.path.exists(f"{folder}/input") else 1))
    half.coalesce(1).write.mode("append").parquet(f"{folder}/input")
    stream = spark.readStream.schema(source.schema).parquet(f"{folder}/input")
    St.stream_active_assignments(spark, stream, state, folder, f"{folder}/checkpoint").awaitTermination()


def test_stream_state_survives_its_application(spark, small_dir):
    from crewline.plans.roster import active_assignments

    folder = tempfile.mkdtemp(prefix="stream-restart-")
    elsewhere(stream_half, small_dir, folder)
    stream_half(spark, small_dir, folder)
    source = load(spark, small_dir, "master_pairing")
    assert bag(St.read_active_assignments(spark, "assignment_state_kept", source.columns)) == bag(active_assignments(source))
    with pytest.raises(ValueError, match="has run before"):
        St.open_state(spark, source.schema, "assignment_state_lost", f"{folder}/elsewhere", f"{folder}/checkpoint")


def stream_into_target(spark, data_dir, work):
    """Stream all that lies in the input folder and hasn't been read."""
    target = St.create_streaming_target(spark, load(spark, data_dir, "roster"), "streamed_roster", work)
    streams = {n: spark.readStream.schema(load(spark, data_dir, n).schema).option("maxFilesPerTrigger", 1)
               .parquet(f"{work}/input/{n}") for n in NAMES}
    St.stream_roster_append(spark, streams, target, "streamed_roster", work, AS_OF, into_target=True)


def test_streamed_rows_stay_in_the_target_in_another_application(spark, small_dir):
    work, columns = tempfile.mkdtemp(prefix="roster-stream-"), load(spark, small_dir, "roster").columns
    for n in NAMES:
        load(spark, small_dir, n).repartitionByRange(2, "src_seq").write.parquet(f"{work}/input/{n}")
    elsewhere(stream_into_target, small_dir, work)
    stream_into_target(spark, small_dir, work)  # there is nothing new to read
    batch = working_roster(spark, small_dir)
    Ld.incremental_load(spark, *sources(spark, small_dir, *SOURCES), batch, AS_OF)
    streamed = bag(spark.table("streamed_roster").select(*columns))
    assert streamed == bag(spark.table(batch)) and sum(streamed.values()) > load(spark, small_dir, "roster").count()


def test_a_stream_whose_target_is_lost_stops(spark, small_dir):
    work = tempfile.mkdtemp(prefix="lost-target-")
    os.makedirs(f"{work}/checkpoints/flight_leg")
    with pytest.raises(ValueError, match="has run"):
        St.create_streaming_target(spark, load(spark, small_dir, "roster"), "lost_roster", work)


def test_landed_rows_are_cut_to_the_window_in_the_scan(spark, small_dir):
    table = f"{small_dir}/flight_leg.parquet"
    rows = St.landed(spark, table, spark.read.parquet(table).schema, "PAIRING_DATE", "2026-10-25", "2026-12-01")
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(PAIRING_DATE" in plan
