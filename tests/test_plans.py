"""Plan checks: ranges reach the Parquet scan, nothing runs in Python, no cartesian products,
version windows get map-side group limits and the crew windows share one exchange."""

from __future__ import annotations

from pyspark.sql import functions as F

from crewline.jobs import operators as op
from crewline.jobs import roster as ro
from crewline.plans.loads import windowed_sources
from crewline.plans.roster import CREW_LEG, JOIN_ORDER, fleet_seat_resolution, one_per_person_departure


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_range_is_pushed_to_the_scan(spark, small_dir):
    text = op.scan_date_range(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in text and "PAIRING_DATE" in text.split("PushedFilters")[1][:300]


def test_incremental_windows_are_pushed(spark, small_dir):
    fh, fl, mp, _ = windowed_sources(*[spark.read.parquet(f"{small_dir}/{t}.parquet")
                                       for t in ("flight_history", "flight_leg", "master_pairing")], "2026-11-01")
    for df, col in ((fh, "FLIGHT_DATE"), (fl, "PAIRING_DATE"), (mp, "PAIRING_DATE")):
        pushed = plan(df).split("PushedFilters")[1][:300]
        assert f"GreaterThanOrEqual({col}" in pushed and "LessThanOrEqual(" in pushed


def test_roster_plan_shape(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(ro.roster_rows(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    assert text.count("WindowGroupLimit") >= 4
    after_crew_join = text.split("SortMergeJoin")[0]
    assert after_crew_join.count("Exchange") == 1


def test_assignments_are_read_whole_only_once(spark, small_dir):
    """Besides one full scan there is a narrow one, for the newest stamps of open seats."""
    for df, others in ((ro.active_assignments(spark, small_dir), 0), (ro.roster_rows(spark, small_dir), 2)):
        scans = [line for line in plan(df).splitlines() if "FileScan" in line]
        assert len(scans) == others + 2 and sum("PAIRING_STATUS" in line for line in scans) == 1


def test_roster_reads_only_columns_it_needs(spark, small_dir):
    text = plan(ro.roster_rows(spark, small_dir))
    assert "FIN_NO" in text and "REMARKS" not in text and "UPDATED_BY" not in text


CREW_TEXT = [*CREW_LEG, "SCHED_DEPARTURE_TIME_x", "CREW_ID", "EQUIPMENT", "CREW_INDICATOR", "UPDATE_DATE", "UPDATE_TIME"]


def test_crew_rows_are_not_merged_into_few_tasks(spark):
    """Each task sorts its crew rows more than once, so adaptive execution must leave their partitions as they are."""
    rows = spark.range(400).select(*[F.col("id").cast("string").alias(c) for c in CREW_TEXT], *[F.col("id").alias(c) for c in JOIN_ORDER])
    tasks = one_per_person_departure(rows).select(F.spark_partition_id()).distinct().count()
    assert tasks == int(spark.conf.get("spark.sql.shuffle.partitions")) > 1


def test_fleet_rule_needs_no_further_sort(spark):
    text = CREW_TEXT
    schema = ", ".join([f"{c} string" for c in text] + [f"{c} long" for c in JOIN_ORDER])
    one = one_per_person_departure(spark.createDataFrame([("a",) * len(text) + (1, 2, 3)], schema))
    assert plan(fleet_seat_resolution(one)).count("Sort [") == plan(one).count("Sort [") > 0
