"""Jobs for the roster stages over whole source tables: ``(spark, data_dir) -> DataFrame``.

Reference SQL for each lives in ``crewline.jobs.roster_sql``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crewline.jobs.common import load, sources
from crewline.operators.columns import drop_all_null_columns
from crewline.plans import roster as R
from crewline.plans.rules import LOOSE, ROSTER_MATCH_KEY, STRICT, RosterRules
from crewline.session import written

SOURCES = ("flight_history", "flight_leg", "master_pairing")


def current_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.current_flights(load(spark, data_dir, "flight_history"))


def operating_legs(spark: SparkSession, data_dir: str, mode: str = "loose") -> DataFrame:
    return R.operating_legs(load(spark, data_dir, "flight_leg"), LOOSE.with_(deadhead=mode))


def deadhead_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.deadhead_legs(load(spark, data_dir, "flight_leg"))


MATCHED_COLUMNS = ("FLIGHT_NO", "DEPARTING_CITY", "ARRIVAL_CITY", "SCHED_DEPARTURE_DATE", "SCHED_ARRIVAL_DATE",
                   "src_seq_x", "src_seq_y", "FLIGHT_DATE_x", "FLIGHT_DATE_y", "SCHED_DEPARTURE_TIME_x",
                   "SCHED_DEPARTURE_TIME_y", "SCHED_ARRIVAL_TIME_x", "EQUIPMENT", "FIN_NO", "PAIRING_NO",
                   "PAIRING_DATE", "PAIRING_POSITION", "CREW_INDICATOR_y", "shed_dept_hour")


def matched(spark: SparkSession, data_dir: str, rules: RosterRules = LOOSE) -> DataFrame:
    fh, fl = sources(spark, data_dir, "flight_history", "flight_leg")
    return R.flight_legs_matched(R.current_flights(fh, rules), R.operating_legs(fl, rules))


def flight_legs_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    return matched(spark, data_dir).select(*MATCHED_COLUMNS)


def active_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.active_assignments(load(spark, data_dir, "master_pairing"))


def seat_locked_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.seat_locked_assignments(R.active_assignments(load(spark, data_dir, "master_pairing")))


CREW_COLUMNS = ("src_seq_x", "src_seq_y", "src_seq", "PAIRING_NO", "PAIRING_DATE", "PAIRING_POSITION", "FLIGHT_NO",
                "DEPARTING_CITY", "ARRIVAL_CITY", "SCHED_DEPARTURE_DATE", "SCHED_DEPARTURE_TIME_x", "EQUIPMENT",
                "CREW_ID", "CREW_INDICATOR", "UPDATE_DATE", "UPDATE_TIME")


def crewed(spark: SparkSession, data_dir: str, rules: RosterRules = LOOSE) -> DataFrame:
    mp = load(spark, data_dir, "master_pairing")
    return R.crew_on_flights(matched(spark, data_dir, rules), R.eligible_assignments(mp, rules), rules)


def crew_on_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return crewed(spark, data_dir).select(*CREW_COLUMNS)


def fleet_seat_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.fleet_seat_resolution(crewed(spark, data_dir)).select(*CREW_COLUMNS)


def roster_rows(spark: SparkSession, data_dir: str, rules: RosterRules = LOOSE) -> DataFrame:
    """The roster over whole tables under ``rules`` (a plan; empty columns still present)."""
    return R.roster_from_sources(*sources(spark, data_dir, *SOURCES), rules)


def crew_roster(spark: SparkSession, data_dir: str, rules: RosterRules = LOOSE) -> DataFrame:
    """The shaped roster without columns that hold no value (key columns always stay).

    The rows are written to the shared folder first, so the emptiness check and the result
    read the same materialised rows instead of running the whole chain twice.
    """
    rows = written(roster_rows(spark, data_dir, rules), "roster")
    return drop_all_null_columns(rows, keep=ROSTER_MATCH_KEY)


def crew_base_by_month(spark: SparkSession, data_dir: str, lo: str = "2026-07", hi: str = "2027-01") -> DataFrame:
    return R.crew_base_by_month(load(spark, data_dir, "master_schedule"), lo, hi)


def roster_with_base(spark: SparkSession, data_dir: str, lo: str = "2026-07", hi: str = "2027-01") -> DataFrame:
    """The strict roster with each person's base for the bid period and the roster month."""
    strict = R.roster_from_sources(*sources(spark, data_dir, *SOURCES), STRICT, extra=("BID_PERIOD",),
                                   with_hour=False)
    rows = R.roster_with_base(strict, R.crew_base_by_month(load(spark, data_dir, "master_schedule"), lo, hi))
    return drop_all_null_columns(written(rows, "roster-with-base"), keep=ROSTER_MATCH_KEY)
