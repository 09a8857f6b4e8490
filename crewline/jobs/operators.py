"""Jobs that apply one general operator to a source table, each with reference SQL stating its result.

Every job takes ``(spark, data_dir)`` plus keyword parameters with the documented defaults, and
returns a lazy DataFrame over the whole table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewline.functions.expressions import (
    case_label,
    date_offset,
    fill_null,
    hour_of_day,
    in_list,
    month_label,
    not_in_list,
    version_stamp,
)
from crewline.jobs.common import STAMP_SQL, load
from crewline.operators import columns as C
from crewline.operators import joins as J
from crewline.operators import versions as V
from crewline.plans.audits import PILOT_FLIGHT_KEY, pilot_rows_per_flight
from crewline.plans.rules import EXCLUDED_CREW_IDS, SHARED_SEATS, SINGLE_SEATS
from crewline.sources import tables as T

FLIGHT_SEGMENT_RAW = ["FLIGHT_NO", "FLIGHT_DATE", "DEPARTING_CITY", "ARRIVAL_CITY", "SCHED_DEPARTURE_TIME_RAW"]
SEAT = ["PAIRING_NO", "PAIRING_DATE", "PAIRING_POSITION"]


def _sql_list(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


# ---------------------------------------------------------------- scans


def scan_table(spark: SparkSession, data_dir: str, name: str = "flight_history") -> DataFrame:
    """A whole source table as stored."""
    return T.scan_table(spark, data_dir, name)


SCAN_TABLE_SQL = "SELECT * FROM flight_history"


def scan_date_range(spark: SparkSession, data_dir: str, lo: str = "2026-10-26", hi: str = "2026-11-30") -> DataFrame:
    """Pairing legs whose pairing date lies in ``[lo, hi]``; the range reaches the Parquet scan."""
    return T.scan_date_range(load(spark, data_dir, "flight_leg"), "PAIRING_DATE", lo, hi)


SCAN_DATE_RANGE_SQL = "SELECT * FROM flight_leg WHERE PAIRING_DATE BETWEEN DATE '2026-10-26' AND DATE '2026-11-30'"


def scan_month_range(spark: SparkSession, data_dir: str, lo: str = "2026-09", hi: str = "2026-11") -> DataFrame:
    """Schedule rows whose ``yyyy-MM`` bid month lies between two labels, as text."""
    return T.scan_month_range(load(spark, data_dir, "master_schedule"), "BID_DATE", lo, hi)


SCAN_MONTH_RANGE_SQL = "SELECT * FROM master_schedule WHERE BID_DATE BETWEEN '2026-09' AND '2026-11'"


def scan_rolling_window(spark: SparkSession, data_dir: str, as_of: str = "2026-11-01", back: int = 3,
                        ahead: int = 30) -> DataFrame:
    """Flight versions whose flight date lies in ``[as_of - back, as_of + ahead]``."""
    return T.scan_rolling_window(load(spark, data_dir, "flight_history"), "FLIGHT_DATE", as_of, back, ahead)


SCAN_ROLLING_WINDOW_SQL = (
    "SELECT * FROM flight_history WHERE FLIGHT_DATE BETWEEN DATE '2026-11-01' - INTERVAL 3 DAY "
    "AND DATE '2026-11-01' + INTERVAL 30 DAY"
)


def scan_cached(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Assignment versions loaded once per session under a view name and served from cache after.

    The cache is keyed on the name; by default the name is derived from the data folder, so two
    folders never share a cached view.
    """
    if name is None:
        name = "crewline_master_pairing_" + hashlib.sha1(data_dir.encode()).hexdigest()[:12]
    return T.scan_cached(spark, name, lambda: load(spark, data_dir, "master_pairing"))


SCAN_CACHED_SQL = "SELECT * FROM master_pairing"


# ---------------------------------------------------------------- column shaping


def select_columns(spark: SparkSession, data_dir: str, columns=("CREW_ID", "BID_DATE", "BASE")) -> DataFrame:
    return C.select_columns(load(spark, data_dir, "master_schedule"), list(columns))


SELECT_COLUMNS_SQL = "SELECT CREW_ID, BID_DATE, BASE FROM master_schedule"

LEG_DROPPED = ("SCHED_ARRIVAL_TIME", "UPDATED_BY", "SCHED_DEPARTURE_GMT_VAR", "SCHED_ARRIVAL_GMT_VAR", "UNIQUE_ID",
               "DEADHEAD")


def drop_columns(spark: SparkSession, data_dir: str, columns=LEG_DROPPED) -> DataFrame:
    return C.drop_columns(load(spark, data_dir, "flight_leg"), list(columns))


DROP_COLUMNS_SQL = f"SELECT * EXCLUDE ({', '.join(LEG_DROPPED)}) FROM flight_leg"


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.rename_columns(load(spark, data_dir, "flight_history"),
                            {"SCHED_DEPARTURE_TIME_RAW": "SCHED_DEPARTURE_TIME"})


RENAME_COLUMNS_SQL = "SELECT * RENAME (SCHED_DEPARTURE_TIME_RAW AS SCHED_DEPARTURE_TIME) FROM flight_history"


def relocate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.relocate_columns(load(spark, data_dir, "master_pairing"), ["CREW_ID"], after="PAIRING_POSITION")


RELOCATE_COLUMNS_SQL = (
    "SELECT src_seq, PAIRING_DATE, PAIRING_NO, PAIRING_POSITION, CREW_ID, PAIRING_STATUS, CREW_INDICATOR, "
    "BID_PERIOD, UPDATED_BY, UPDATE_DATE, UPDATE_TIME FROM master_pairing"
)


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The departure hour added right after the departure time."""
    return C.derive_columns(load(spark, data_dir, "flight_leg"),
                            {"shed_dept_hour": hour_of_day("SCHED_DEPARTURE_TIME")}, after="SCHED_DEPARTURE_TIME")


HOUR_SQL = ("CASE WHEN regexp_full_match(SCHED_DEPARTURE_TIME, '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') "
            "THEN CAST(split_part(SCHED_DEPARTURE_TIME, ':', 1) AS INTEGER) END")

DERIVE_COLUMNS_SQL = (
    "SELECT src_seq, PAIRING_NO, PAIRING_DATE, PAIRING_POSITION, FLIGHT_NO, FLIGHT_DATE, DEPARTING_CITY, "
    f"ARRIVAL_CITY, SCHED_DEPARTURE_DATE, SCHED_DEPARTURE_TIME, {HOUR_SQL} AS shed_dept_hour, SCHED_ARRIVAL_DATE, "
    "SCHED_ARRIVAL_TIME, SCHED_DEPARTURE_GMT_VAR, SCHED_ARRIVAL_GMT_VAR, CREW_INDICATOR, DEADHEAD, UNIQUE_ID, "
    "UPDATED_BY, UPDATE_DATE, UPDATE_TIME FROM flight_leg"
)


def drop_all_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight versions without the columns that hold no value in any row (one profiling job)."""
    return C.drop_all_null_columns(load(spark, data_dir, "flight_history"))


DROP_ALL_NULL_COLUMNS_SQL = "SELECT * EXCLUDE (EQUIPMENT_CODE) FROM flight_history"


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.null_profile(load(spark, data_dir, "flight_leg"))


NULL_PROFILE_SQL = "SELECT COLUMNS(*) FROM (SELECT count(*) - count(COLUMNS(*)) FROM flight_leg)"


def align_common_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leg versions narrowed to the roster's columns in the roster's order; reads no roster rows."""
    return C.align_common_columns(load(spark, data_dir, "flight_leg"), load(spark, data_dir, "roster"))


ALIGN_COMMON_COLUMNS_SQL = (
    "SELECT PAIRING_NO, PAIRING_DATE, PAIRING_POSITION, FLIGHT_NO, FLIGHT_DATE, DEPARTING_CITY, ARRIVAL_CITY, "
    "SCHED_DEPARTURE_DATE, SCHED_DEPARTURE_TIME, SCHED_ARRIVAL_DATE, SCHED_ARRIVAL_TIME, CREW_INDICATOR FROM flight_leg"
)


# ---------------------------------------------------------------- filters


def filter_compare(spark: SparkSession, data_dir: str, status: str = "A") -> DataFrame:
    return load(spark, data_dir, "flight_history").where(F.col("SEGMENT_STATUS") == F.lit(status))


FILTER_COMPARE_SQL = "SELECT * FROM flight_history WHERE SEGMENT_STATUS = 'A'"


def filter_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active assignments that are a captain seat or a pilot, under three-valued logic."""
    c = F.col
    return load(spark, data_dir, "master_pairing").where(
        (c("PAIRING_STATUS") == "A") & ((c("PAIRING_POSITION") == "CA") | (c("CREW_INDICATOR") == "P")))


FILTER_BOOLEAN_SQL = (
    "SELECT * FROM master_pairing WHERE PAIRING_STATUS = 'A' AND (PAIRING_POSITION = 'CA' OR CREW_INDICATOR = 'P')"
)


def filter_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "flight_leg").where(F.col("DEADHEAD").isNull())


FILTER_NULL_SQL = "SELECT * FROM flight_leg WHERE DEADHEAD IS NULL"


def filter_in_list(spark: SparkSession, data_dir: str, values=SHARED_SEATS) -> DataFrame:
    return load(spark, data_dir, "master_pairing").where(in_list("PAIRING_POSITION", values))


FILTER_IN_LIST_SQL = f"SELECT * FROM master_pairing WHERE PAIRING_POSITION IN ({_sql_list(SHARED_SEATS)})"


def filter_not_in_list(spark: SparkSession, data_dir: str, values=EXCLUDED_CREW_IDS) -> DataFrame:
    """Assignments of real people: listed placeholder IDs out, missing IDs kept."""
    return load(spark, data_dir, "master_pairing").where(not_in_list("CREW_ID", values))


FILTER_NOT_IN_LIST_SQL = (
    f"SELECT * FROM master_pairing WHERE CREW_ID IS NULL OR CREW_ID NOT IN ({_sql_list(EXCLUDED_CREW_IDS)})"
)


# ---------------------------------------------------------------- aggregation and de-duplication


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "roster").distinct()


DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM roster"


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster rows per flight (partial counts are combined before the shuffle)."""
    keys = ["FLIGHT_DATE", "FLIGHT_NO", "DEPARTING_CITY", "ARRIVAL_CITY"]
    return load(spark, data_dir, "roster").groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


GROUP_COUNT_SQL = (
    "SELECT FLIGHT_DATE, FLIGHT_NO, DEPARTING_CITY, ARRIVAL_CITY, count(*) AS n FROM roster "
    "GROUP BY ALL"
)

def group_count_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    return pilot_rows_per_flight(load(spark, data_dir, "roster"))


GROUP_COUNT_EXPAND_SQL = (
    f"SELECT {', '.join(PILOT_FLIGHT_KEY)}, count(*) OVER (PARTITION BY {', '.join(PILOT_FLIGHT_KEY)}) AS n, "
    "PAIRING_NO FROM roster WHERE CREW_INDICATOR = 'P'"
)


# ---------------------------------------------------------------- versions


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.latest_per_key(load(spark, data_dir, "flight_history"), FLIGHT_SEGMENT_RAW)


LATEST_PER_KEY_SQL = (
    f"SELECT * EXCLUDE (stamp, newest) FROM (SELECT *, {STAMP_SQL} AS stamp, "
    f"max({STAMP_SQL}) OVER (PARTITION BY {', '.join(FLIGHT_SEGMENT_RAW)}) AS newest FROM flight_history) "
    "WHERE stamp = newest"
)


def first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.first_per_key(load(spark, data_dir, "master_pairing"), ["CREW_ID", "PAIRING_DATE"],
                           [F.col("src_seq").asc()])


FIRST_PER_KEY_SQL = (
    "SELECT * FROM master_pairing QUALIFY row_number() OVER (PARTITION BY CREW_ID, PAIRING_DATE ORDER BY src_seq) = 1"
)


def group_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.group_id(load(spark, data_dir, "master_pairing"), ["PAIRING_NO", "PAIRING_DATE"])


GROUP_ID_SQL = (
    "SELECT PAIRING_NO, PAIRING_DATE, CAST(dense_rank() OVER (ORDER BY PAIRING_NO ASC NULLS LAST, "
    "PAIRING_DATE ASC NULLS LAST) AS BIGINT) AS group_id FROM (SELECT DISTINCT PAIRING_NO, PAIRING_DATE "
    "FROM master_pairing)"
)

PILOT_LEG_KEY = ["PAIRING_NO", "PAIRING_DATE", "PAIRING_POSITION", "FLIGHT_NO", "SCHED_DEPARTURE_DATE"]


def filter_then_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest pilot leg versions, judged among pilot rows only."""
    return V.filter_then_latest(load(spark, data_dir, "flight_leg"), F.col("CREW_INDICATOR") == F.lit("P"),
                                PILOT_LEG_KEY)


FILTER_THEN_LATEST_SQL = (
    f"SELECT * EXCLUDE (stamp, newest) FROM (SELECT *, {STAMP_SQL} AS stamp, "
    f"max({STAMP_SQL}) OVER (PARTITION BY {', '.join(PILOT_LEG_KEY)}) AS newest FROM flight_leg "
    "WHERE CREW_INDICATOR = 'P') WHERE stamp = newest"
)

PERSON_SEAT = ["PAIRING_NO", "PAIRING_DATE", "PAIRING_POSITION", "CREW_ID"]


def latest_then_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest version of each person's seat, returned only when it is active."""
    return V.latest_then_filter(load(spark, data_dir, "master_pairing"), PERSON_SEAT,
                                F.col("PAIRING_STATUS") == F.lit("A"))


LATEST_THEN_FILTER_SQL = (
    f"SELECT * EXCLUDE (stamp, newest) FROM (SELECT *, {STAMP_SQL} AS stamp, "
    f"max({STAMP_SQL}) OVER (PARTITION BY {', '.join(PERSON_SEAT)}) AS newest FROM master_pairing) "
    "WHERE stamp = newest AND PAIRING_STATUS = 'A'"
)


def conditional_latest(spark: SparkSession, data_dir: str, single=SINGLE_SEATS, shared=SHARED_SEATS) -> DataFrame:
    """Newest rows of single seats, all rows of shared seats, nothing else."""
    pos = F.col("PAIRING_POSITION")
    return V.conditional_latest(load(spark, data_dir, "master_pairing"), SEAT, pos.isin(list(single)),
                                pos.isin(list(shared)))


CONDITIONAL_LATEST_SQL = (
    f"SELECT * EXCLUDE (stamp, newest) FROM (SELECT *, {STAMP_SQL} AS stamp, "
    f"max({STAMP_SQL}) OVER (PARTITION BY {', '.join(SEAT)}) AS newest FROM master_pairing) "
    f"WHERE (PAIRING_POSITION IN ({_sql_list(SINGLE_SEATS)}) AND stamp = newest) "
    f"OR PAIRING_POSITION IN ({_sql_list(SHARED_SEATS)})"
)


# ---------------------------------------------------------------- scalar functions


def version_stamp_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "flight_leg").select("src_seq", version_stamp().alias("update_stamp"))


VERSION_STAMP_SQL = f"SELECT src_seq, {STAMP_SQL} AS update_stamp FROM flight_leg"


def hour_of_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "flight_leg").select("src_seq", hour_of_day("SCHED_DEPARTURE_TIME").alias("dep_hour"))


HOUR_OF_DAY_SQL = f"SELECT src_seq, {HOUR_SQL} AS dep_hour FROM flight_leg"


def fill_null_job(spark: SparkSession, data_dir: str, value: str = "C") -> DataFrame:
    return load(spark, data_dir, "flight_leg").select("src_seq", fill_null("DEADHEAD", value).alias("DEADHEAD"))


FILL_NULL_SQL = "SELECT src_seq, coalesce(DEADHEAD, 'C') AS DEADHEAD FROM flight_leg"


def case_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each roster row labelled with its fleet seat class."""
    e, i = F.col("EQUIPMENT"), F.col("CREW_INDICATOR")
    label = case_label([((e == "717") & (i == "P"), "717_P"), ((e == "717") & (i == "FA"), "717_FA")], "other")
    return load(spark, data_dir, "roster").withColumn("fleet_class", label)


CASE_LABEL_SQL = (
    "SELECT *, CASE WHEN EQUIPMENT = '717' AND CREW_INDICATOR = 'P' THEN '717_P' "
    "WHEN EQUIPMENT = '717' AND CREW_INDICATOR = 'FA' THEN '717_FA' ELSE 'other' END AS fleet_class FROM roster"
)


def month_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "master_pairing").select("src_seq", "PAIRING_DATE",
                                                          month_label("PAIRING_DATE").alias("BID_DATE"))


MONTH_LABEL_SQL = "SELECT src_seq, PAIRING_DATE, strftime(PAIRING_DATE, '%Y-%m') AS BID_DATE FROM master_pairing"


def date_offset_job(spark: SparkSession, data_dir: str, back: int = 3, ahead: int = 30) -> DataFrame:
    """For each flight version, the first and last run date whose rolling window reads it.

    A run on date ``r`` reads flight dates in ``[r - back, r + ahead]``, so a version dated ``d`` is
    read by the runs from ``d - ahead`` through ``d + back``; a version updated after the last of
    them is never loaded.
    """
    return load(spark, data_dir, "flight_history").select(
        "src_seq", "FLIGHT_DATE",
        date_offset("FLIGHT_DATE", -ahead).alias("first_run_date"),
        date_offset("FLIGHT_DATE", back).alias("last_run_date"))


DATE_OFFSET_SQL = (
    "SELECT src_seq, FLIGHT_DATE, CAST(FLIGHT_DATE - INTERVAL 30 DAY AS DATE) AS first_run_date, "
    "CAST(FLIGHT_DATE + INTERVAL 3 DAY AS DATE) AS last_run_date FROM flight_history"
)


# ---------------------------------------------------------------- joins


def join_inner_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assignment transactions with assignment versions, every matching pair (null equals null)."""
    j = J.join_inner_many(load(spark, data_dir, "master_history"), load(spark, data_dir, "master_pairing"),
                          ["CREW_ID", "PAIRING_NO", "PAIRING_DATE", "PAIRING_POSITION"])
    return j.select("CREW_ID", "PAIRING_NO", "PAIRING_DATE", "PAIRING_POSITION", "src_seq_x", "src_seq_y",
                    "TRANSACTION_CODE", "PAIRING_STATUS")


JOIN_INNER_MANY_SQL = (
    "SELECT x.CREW_ID, x.PAIRING_NO, x.PAIRING_DATE, x.PAIRING_POSITION, x.src_seq AS src_seq_x, "
    "y.src_seq AS src_seq_y, x.TRANSACTION_CODE, y.PAIRING_STATUS FROM master_history x JOIN master_pairing y "
    "ON x.CREW_ID IS NOT DISTINCT FROM y.CREW_ID AND x.PAIRING_NO IS NOT DISTINCT FROM y.PAIRING_NO "
    "AND x.PAIRING_DATE IS NOT DISTINCT FROM y.PAIRING_DATE AND x.PAIRING_POSITION IS NOT DISTINCT FROM y.PAIRING_POSITION"
)

FLIGHT_MATCH = ["FLIGHT_NO", "DEPARTING_CITY", "ARRIVAL_CITY", "SCHED_DEPARTURE_DATE", "SCHED_ARRIVAL_DATE"]


def join_suffix_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight versions with leg versions; only shared non-key names get ``_x``/``_y``."""
    j = J.join_inner_many(load(spark, data_dir, "flight_history"), load(spark, data_dir, "flight_leg"), FLIGHT_MATCH)
    return j.select(*FLIGHT_MATCH, "src_seq_x", "src_seq_y", "FLIGHT_DATE_x", "FLIGHT_DATE_y", "CREW_INDICATOR_x",
                    "CREW_INDICATOR_y", "UPDATE_DATE_x", "UPDATE_DATE_y", "SCHED_DEPARTURE_TIME_RAW",
                    "SCHED_DEPARTURE_TIME", "EQUIPMENT", "PAIRING_NO", "DEADHEAD")


JOIN_SUFFIX_COLLISIONS_SQL = (
    "SELECT x.FLIGHT_NO, x.DEPARTING_CITY, x.ARRIVAL_CITY, x.SCHED_DEPARTURE_DATE, x.SCHED_ARRIVAL_DATE, "
    "x.src_seq AS src_seq_x, y.src_seq AS src_seq_y, x.FLIGHT_DATE AS FLIGHT_DATE_x, y.FLIGHT_DATE AS FLIGHT_DATE_y, "
    "x.CREW_INDICATOR AS CREW_INDICATOR_x, y.CREW_INDICATOR AS CREW_INDICATOR_y, x.UPDATE_DATE AS UPDATE_DATE_x, "
    "y.UPDATE_DATE AS UPDATE_DATE_y, x.SCHED_DEPARTURE_TIME_RAW, y.SCHED_DEPARTURE_TIME, x.EQUIPMENT, y.PAIRING_NO, "
    "y.DEADHEAD FROM flight_history x JOIN flight_leg y ON "
    + " AND ".join(f"x.{k} IS NOT DISTINCT FROM y.{k}" for k in FLIGHT_MATCH)
)


def join_left_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each assignment with the person's base(s) for its bid period; unmatched rows kept once."""
    bases = load(spark, data_dir, "master_schedule").select("CREW_ID", "BID_DATE", "BASE").distinct()
    return J.join_left_lookup(load(spark, data_dir, "master_pairing"), bases,
                              ["CREW_ID", ("BID_PERIOD", "BID_DATE")]).select(
        "src_seq", "CREW_ID", "PAIRING_DATE", "PAIRING_NO", "PAIRING_POSITION", "PAIRING_STATUS", "CREW_INDICATOR",
        "BID_PERIOD", "UPDATED_BY", "UPDATE_DATE", "UPDATE_TIME", "BASE")


JOIN_LEFT_LOOKUP_SQL = (
    "SELECT m.*, s.BASE FROM master_pairing m LEFT JOIN (SELECT DISTINCT CREW_ID, BID_DATE, BASE FROM "
    "master_schedule) s ON m.CREW_ID IS NOT DISTINCT FROM s.CREW_ID AND m.BID_PERIOD IS NOT DISTINCT FROM s.BID_DATE"
)


def join_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairing legs whose seat has no assignment row at all (null equals null)."""
    return J.join_anti(load(spark, data_dir, "flight_leg"), load(spark, data_dir, "master_pairing"), SEAT)


JOIN_ANTI_SQL = (
    "SELECT * FROM flight_leg l WHERE NOT EXISTS (SELECT 1 FROM master_pairing m WHERE "
    + " AND ".join(f"l.{k} IS NOT DISTINCT FROM m.{k}" for k in SEAT) + ")"
)


def join_first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per seat and person found in both transactions and assignment versions."""
    first = [F.col("src_seq").asc()]
    j = J.join_first_match(load(spark, data_dir, "master_history"), load(spark, data_dir, "master_pairing"),
                           PERSON_SEAT, first, first)
    return j.select(*PERSON_SEAT, "src_seq_x", "src_seq_y", "TRANSACTION_CODE", "PAIRING_STATUS")


JOIN_FIRST_MATCH_SQL = (
    "WITH x AS (SELECT * FROM master_history QUALIFY row_number() OVER (PARTITION BY PAIRING_NO, PAIRING_DATE, "
    "PAIRING_POSITION, CREW_ID ORDER BY src_seq) = 1), y AS (SELECT * FROM master_pairing QUALIFY row_number() "
    "OVER (PARTITION BY PAIRING_NO, PAIRING_DATE, PAIRING_POSITION, CREW_ID ORDER BY src_seq) = 1) "
    "SELECT x.PAIRING_NO, x.PAIRING_DATE, x.PAIRING_POSITION, x.CREW_ID, x.src_seq AS src_seq_x, "
    "y.src_seq AS src_seq_y, x.TRANSACTION_CODE, y.PAIRING_STATUS FROM x JOIN y ON "
    + " AND ".join(f"x.{k} IS NOT DISTINCT FROM y.{k}" for k in PERSON_SEAT)
)
