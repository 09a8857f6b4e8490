"""Jobs that write: roster loads and sinks over a working copy of the stored roster.

The stored roster of a data folder is read-only input, so each job first copies it into a new
catalog table in the shared work folder (``spark.checkpoint.dir``) and runs the load against that
copy. The result returned is what the load reports: the rows it appended, or the target as read
back after the write.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewline.jobs.common import load, sources
from crewline.plans import audits as A
from crewline.plans import loads as Ld
from crewline.plans.roster import crew_base_by_month
from crewline.plans.rules import LOOSE, STRICT
from crewline.session import fresh_dir
from crewline.sources.sinks import append_by_name, copy_to_table, overwrite_table

SOURCES = ("flight_history", "flight_leg", "master_pairing")


def working_table(spark: SparkSession, df: DataFrame, label: str) -> str:
    """A new catalog table in the shared work folder holding ``df``; returns its name."""
    name = f"crewline_{label}_{uuid.uuid4().hex[:12]}"
    copy_to_table(spark, df, name, f"{fresh_dir(spark, label)}/{name}")
    return name


def working_roster(spark: SparkSession, data_dir: str) -> str:
    return working_table(spark, load(spark, data_dir, "roster"), "roster")


def incremental_on_copy(spark: SparkSession, data_dir: str, as_of: str, rules) -> tuple[str, Ld.LoadReport]:
    table = working_roster(spark, data_dir)
    report = Ld.incremental_load(spark, *sources(spark, data_dir, *SOURCES), table, as_of, rules)
    return table, report


def roster_incremental_load(spark: SparkSession, data_dir: str, as_of: str = "2026-11-01") -> DataFrame:
    """Rows one rolling-window run appends to the roster (loose rules), read from the run's
    staged copy after the append."""
    _, report = incremental_on_copy(spark, data_dir, as_of, LOOSE)
    return spark.read.parquet(report.staged)


def roster_strict_incremental(spark: SparkSession, data_dir: str, as_of: str = "2026-11-01") -> DataFrame:
    """Rows one rolling-window run appends with the strict leg and seat rules."""
    _, report = incremental_on_copy(spark, data_dir, as_of, STRICT)
    return spark.read.parquet(report.staged)


def count_rows_written(spark: SparkSession, data_dir: str, as_of: str = "2026-11-01") -> DataFrame:
    """How many rows one incremental run appended, as observed on its write."""
    _, report = incremental_on_copy(spark, data_dir, as_of, LOOSE)
    return spark.createDataFrame([(report.rows_appended,)], "rows_appended bigint")


def roster_full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """The roster table after a fixed-window rebuild replaced it, read back."""
    table = working_roster(spark, data_dir)
    Ld.full_rebuild(spark, *sources(spark, data_dir, *SOURCES, "master_schedule"), table)
    return spark.table(table)


def roster_range_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """The roster table after its pairing-date range was replaced by the rebuild, read back."""
    table = working_roster(spark, data_dir)
    Ld.range_replace(spark, *sources(spark, data_dir, *SOURCES, "master_schedule"), table)
    return spark.table(table)


def roster_backfill_range(spark: SparkSession, data_dir: str, lo: str = "2026-10-01", hi: str = "2026-12-31",
                          runs_per_job: int = 92) -> DataFrame:
    """Every row a backfill of daily incremental runs over ``[lo, hi]`` appended to the roster."""
    table = working_roster(spark, data_dir)
    reports = Ld.backfill(spark, *sources(spark, data_dir, *SOURCES), table, lo, hi, LOOSE, runs_per_job)
    parts = [spark.read.parquet(r.staged) for r in reports]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sink_overwrite(spark: SparkSession, data_dir: str, lo: str = "2026-07", hi: str = "2027-01") -> DataFrame:
    """A roster table replaced, schema included, by the crew bases per month; read back."""
    table = working_roster(spark, data_dir)
    overwrite_table(spark, crew_base_by_month(load(spark, data_dir, "master_schedule"), lo, hi), table)
    return spark.table(table)


SINK_APPEND_COLUMNS = ("PAIRING_NO", "PAIRING_DATE", "PAIRING_POSITION", "FLIGHT_NO", "FLIGHT_DATE", "CREW_ID",
                       "CREW_INDICATOR", "BASE", "BID_DATE")


def sink_append(spark: SparkSession, data_dir: str, day: str = "2026-10-05") -> DataFrame:
    """The roster table after the stored rows of one pairing date, narrowed to four columns in
    another order, were appended by name; read back."""
    table = working_roster(spark, data_dir)
    new = (load(spark, data_dir, "roster").where(F.col("PAIRING_DATE") == F.lit(day).cast("date"))
           .select("PAIRING_NO", "CREW_ID", "FLIGHT_NO", "PAIRING_DATE"))
    append_by_name(spark, new, table)
    return spark.table(table).select(*SINK_APPEND_COLUMNS)


def malformed_time_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leg versions with a malformed departure time, written to a quarantine table and read back;
    the source is left as it is."""
    table = working_table(spark, A.malformed_times(load(spark, data_dir, "flight_leg")), "quarantine")
    return spark.table(table)
