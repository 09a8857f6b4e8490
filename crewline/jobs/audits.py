"""Jobs for the audits and reports over whole source tables, with reference SQL for each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crewline.jobs.common import STAMP_SQL, load, sources
from crewline.jobs.roster import SOURCES as ROSTER_SOURCES
from crewline.jobs.roster import matched, roster_rows
from crewline.jobs.roster_sql import (
    HOUR_SQL,
    seconds_sql,
    MATCHED_CTE,
    MATCH_KEY,
    assignments_cte,
    current_flights_cte,
    operating_legs_cte,
    roster_ctes,
    roster_with_base_sql,
)
from crewline.plans import audits as A
from crewline.plans import roster as R
from crewline.plans.loads import rebuild_rows
from crewline.plans.rules import DROP_CODES, EXCLUDED_CREW_IDS, LOOSE, SINGLE_SEATS, STRICT
from crewline.session import written
from crewline.sources.tables import SOURCE_TABLES


def _in(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


def _nse(a: str, b: str, cols) -> str:
    return " AND ".join(f"{a}.{c} IS NOT DISTINCT FROM {b}.{c}" for c in cols)


def rebuilt_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rebuild's rows with default ranges (a plan; nothing written)."""
    return rebuild_rows(*sources(spark, data_dir, "flight_history", "flight_leg", "master_pairing", "master_schedule"))


REBUILD_SQL = roster_with_base_sql(
    "FLIGHT_DATE BETWEEN DATE '2026-10-04' AND DATE '2026-12-31'",
    "PAIRING_DATE BETWEEN DATE '2026-10-01' AND DATE '2026-12-31'")


def single_pilot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.single_pilot_audit(rebuilt_roster(spark, data_dir))


_PK = "FLIGHT_DATE, FLIGHT_NO, DEPARTING_CITY, ARRIVAL_CITY, SCHED_DEPARTURE_TIME, SCHED_ARRIVAL_TIME"
SINGLE_PILOT_AUDIT_SQL = (
    f"WITH rb AS ({REBUILD_SQL}) SELECT * FROM (SELECT {_PK}, count(*) OVER (PARTITION BY {_PK}) AS n, PAIRING_NO "
    "FROM rb WHERE CREW_INDICATOR = 'P') WHERE n <= 1"
)


def flight_crew_complement(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.flight_crew_complement(rebuilt_roster(spark, data_dir))


_CK = "FLIGHT_DATE, FLIGHT_NO, DEPARTING_CITY, ARRIVAL_CITY, SCHED_DEPARTURE_TIME"
FLIGHT_CREW_COMPLEMENT_SQL = (
    f"WITH rb AS ({REBUILD_SQL}) SELECT {_CK}, count(DISTINCT CASE WHEN CREW_INDICATOR = 'P' THEN CREW_ID END) AS pilots, "
    "count(DISTINCT CASE WHEN CREW_INDICATOR = 'FA' THEN CREW_ID END) AS cabin, count(*) AS rows "
    f"FROM rb GROUP BY {_CK}"
)


def dropped_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.dropped_assignments(load(spark, data_dir, "master_history"))


DROPPED_CTE = (
    f"dr AS (SELECT * EXCLUDE (stamp, newest) FROM (SELECT *, {STAMP_SQL} AS stamp, max({STAMP_SQL}) OVER "
    "(PARTITION BY CREW_ID, PAIRING_POSITION, PAIRING_DATE) AS newest FROM master_history) "
    f"WHERE stamp = newest AND TRANSACTION_CODE IN ({_in(DROP_CODES)}))"
)
DROPPED_ASSIGNMENTS_SQL = f"WITH {DROPPED_CTE} SELECT * FROM dr"


def false_active_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.false_active_audit(A.dropped_assignments(load(spark, data_dir, "master_history")),
                                load(spark, data_dir, "roster"))


_PS = ("PAIRING_NO", "PAIRING_DATE", "PAIRING_POSITION", "CREW_ID")
ROSTER_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c, _ in A.EXPECTED_SCHEMAS["roster"])
FALSE_ACTIVE_AUDIT_SQL = (
    f"WITH {DROPPED_CTE}, d1 AS (SELECT * FROM dr QUALIFY row_number() OVER (PARTITION BY {', '.join(_PS)} "
    "ORDER BY src_seq) = 1), r1 AS (SELECT * FROM roster QUALIFY row_number() OVER (PARTITION BY "
    f"{', '.join(_PS)} ORDER BY {ROSTER_ORDER}) = 1) SELECT d1.PAIRING_NO, d1.PAIRING_DATE, "
    "d1.PAIRING_POSITION, d1.CREW_ID, d1.TRANSACTION_CODE, d1.UPDATE_DATE, d1.UPDATE_TIME, r1.FLIGHT_NO, "
    f"r1.FLIGHT_DATE FROM d1 JOIN r1 ON {_nse('d1', 'r1', _PS)}"
)


def double_booked_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.double_booked_seats(R.active_assignments(load(spark, data_dir, "master_pairing")))


DOUBLE_BOOKED_SEATS_SQL = (
    f"WITH {assignments_cte(False)}, s AS (SELECT *, {STAMP_SQL} AS stamp, max({STAMP_SQL}) OVER (PARTITION BY "
    f"PAIRING_NO, PAIRING_DATE, PAIRING_POSITION) AS newest FROM aa WHERE PAIRING_POSITION IN ({_in(SINGLE_SEATS)})) "
    "SELECT PAIRING_NO, PAIRING_DATE, PAIRING_POSITION, count(DISTINCT coalesce(CREW_ID, chr(0) || 'none')) AS holders, "
    "list_sort(list_distinct(list(CREW_ID) FILTER (WHERE stamp = newest))) AS newest_crew FROM s "
    "GROUP BY PAIRING_NO, PAIRING_DATE, PAIRING_POSITION HAVING holders >= 2"
)


def unstaffed_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.unstaffed_seats(matched(spark, data_dir), R.active_assignments(load(spark, data_dir, "master_pairing")))


UNSTAFFED_SEATS_SQL = (
    f"WITH {current_flights_cte()}, {operating_legs_cte(False)}, {MATCHED_CTE}, {assignments_cte(False)} "
    "SELECT PAIRING_NO, PAIRING_DATE, PAIRING_POSITION, count(DISTINCT src_seq_y) AS legs, "
    "min(SCHED_DEPARTURE_DATE) AS first_departure FROM m WHERE NOT EXISTS (SELECT 1 FROM aa WHERE "
    f"{_nse('aa', 'm', ('PAIRING_NO', 'PAIRING_DATE', 'PAIRING_POSITION'))} AND aa.CREW_ID IS NOT NULL "
    f"AND aa.CREW_ID NOT IN ({_in(EXCLUDED_CREW_IDS)})) GROUP BY PAIRING_NO, PAIRING_DATE, PAIRING_POSITION"
)


def unmatched_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    fh, fl = sources(spark, data_dir, "flight_history", "flight_leg")
    return A.unmatched_legs(R.operating_legs(fl), R.current_flights(fh))


_FM = ("FLIGHT_NO", "DEPARTING_CITY", "ARRIVAL_CITY", "SCHED_DEPARTURE_DATE", "SCHED_ARRIVAL_DATE")
UNMATCHED_LEGS_SQL = (
    f"WITH {current_flights_cte()}, {operating_legs_cte(False)} SELECT src_seq, PAIRING_NO, PAIRING_DATE, "
    "PAIRING_POSITION, FLIGHT_NO, DEPARTING_CITY, ARRIVAL_CITY, SCHED_DEPARTURE_DATE, SCHED_ARRIVAL_DATE FROM lg "
    f"WHERE NOT EXISTS (SELECT 1 FROM cf WHERE {_nse('cf', 'lg', _FM)})"
)


def stale_roster_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored roster rows, within the legs' pairing-date span, that the current roster lacks."""
    lo, hi = A.pairing_date_bounds(load(spark, data_dir, "flight_leg"))
    return A.stale_roster_rows(load(spark, data_dir, "roster"), roster_rows(spark, data_dir), lo, hi)


STALE_ROSTER_ROWS_SQL = (
    f"{roster_ctes()} SELECT * FROM roster t WHERE t.PAIRING_DATE BETWEEN (SELECT min(PAIRING_DATE) FROM flight_leg) "
    f"AND (SELECT max(PAIRING_DATE) FROM flight_leg) AND NOT EXISTS (SELECT 1 FROM r WHERE {_nse('r', 't', MATCH_KEY)})"
)


def roster_rule_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster keys that only the loose or only the strict rules produce.

    Current flights and active assignments are the same for both, and are found once.
    """
    fh, fl, mp = sources(spark, data_dir, *ROSTER_SOURCES)
    flights = written(R.current_flights(fh), "current-flights")
    active = written(R.active_assignments(mp), "active-assignments")
    loose = R.roster_from_current(flights, R.operating_legs(fl, LOOSE), active, LOOSE)
    strict = R.roster_from_current(flights, R.operating_legs(fl, STRICT), R.seat_locked_assignments(active, STRICT), STRICT)
    return A.roster_rule_diff(loose, strict)


_DK = ("PAIRING_NO, PAIRING_DATE, PAIRING_POSITION, DEPARTING_CITY, ARRIVAL_CITY, FLIGHT_NO, FLIGHT_DATE, "
       "SCHED_DEPARTURE_DATE, SCHED_ARRIVAL_DATE, CREW_ID, CREW_INDICATOR")
ROSTER_RULE_DIFF_SQL = (
    f"WITH l AS ({roster_ctes(False)} SELECT DISTINCT {_DK} FROM r), "
    f"s AS ({roster_ctes(True)} SELECT DISTINCT {_DK} FROM r) "
    f"(SELECT {_DK}, 'loose_only' AS side FROM (SELECT * FROM l EXCEPT SELECT * FROM s)) UNION ALL "
    f"(SELECT {_DK}, 'strict_only' AS side FROM (SELECT * FROM s EXCEPT SELECT * FROM l))"
)


def crew_daily_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.crew_daily_legs(roster_rows(spark, data_dir))


CREW_DAILY_LEGS_SQL = (
    f"{roster_ctes()} SELECT CREW_ID, SCHED_DEPARTURE_DATE, count(*) AS legs, count(DISTINCT PAIRING_NO) AS pairings "
    "FROM r WHERE CREW_ID IS NOT NULL GROUP BY CREW_ID, SCHED_DEPARTURE_DATE"
)


def base_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.base_conflicts(load(spark, data_dir, "master_schedule"))


BASE_CONFLICTS_SQL = (
    "SELECT CREW_ID, BID_DATE, count(DISTINCT BASE) AS n_bases, list_sort(list_distinct(list(BASE))) AS bases "
    "FROM master_schedule WHERE BASE IS NOT NULL GROUP BY CREW_ID, BID_DATE HAVING count(DISTINCT BASE) >= 2"
)


def retimed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.retimed_flights(R.current_flights(load(spark, data_dir, "flight_history")))


RETIMED_FLIGHTS_SQL = (
    f"WITH {current_flights_cte()} SELECT FLIGHT_NO, FLIGHT_DATE, DEPARTING_CITY, ARRIVAL_CITY, "
    "count(DISTINCT SCHED_DEPARTURE_TIME) + max(CASE WHEN SCHED_DEPARTURE_TIME IS NULL THEN 1 ELSE 0 END) AS n_times, "
    "min(SCHED_DEPARTURE_TIME) AS first_time, max(SCHED_DEPARTURE_TIME) AS last_time FROM cf "
    "GROUP BY FLIGHT_NO, FLIGHT_DATE, DEPARTING_CITY, ARRIVAL_CITY HAVING n_times >= 2"
)


def late_correction_report(spark: SparkSession, data_dir: str, back: int = 3) -> DataFrame:
    return A.late_correction_report(load(spark, data_dir, "flight_history"), back)


LATE_CORRECTION_REPORT_SQL = (
    "SELECT src_seq, FLIGHT_NO, FLIGHT_DATE, DEPARTING_CITY, ARRIVAL_CITY, SCHED_DEPARTURE_TIME_RAW, SEGMENT_STATUS, "
    "UPDATE_DATE, UPDATE_TIME, CAST(UPDATE_DATE - FLIGHT_DATE AS INTEGER) AS days_late FROM flight_history "
    "WHERE UPDATE_DATE > FLIGHT_DATE + INTERVAL 3 DAY"
)


def duplicate_version_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.duplicate_version_report(load(spark, data_dir, "master_pairing"))


DUPLICATE_VERSION_REPORT_SQL = (
    "SELECT first_seq, copies, CREW_ID, PAIRING_NO, PAIRING_DATE, PAIRING_POSITION FROM (SELECT min(src_seq) AS "
    "first_seq, count(*) AS copies, CREW_ID, PAIRING_NO, PAIRING_DATE, PAIRING_POSITION, PAIRING_STATUS, "
    "CREW_INDICATOR, BID_PERIOD, UPDATED_BY, UPDATE_DATE, UPDATE_TIME FROM master_pairing GROUP BY CREW_ID, "
    "PAIRING_NO, PAIRING_DATE, PAIRING_POSITION, PAIRING_STATUS, CREW_INDICATOR, BID_PERIOD, UPDATED_BY, "
    "UPDATE_DATE, UPDATE_TIME) WHERE copies >= 2"
)


def deadhead_legs_sql() -> str:
    return (
        f"WITH lg0 AS (SELECT *, {HOUR_SQL} AS shed_dept_hour, {STAMP_SQL} AS stamp FROM flight_leg) "
        "SELECT * EXCLUDE (stamp, newest) FROM (SELECT *, max(stamp) OVER (PARTITION BY PAIRING_NO, PAIRING_DATE, "
        "PAIRING_POSITION, DEPARTING_CITY, ARRIVAL_CITY, SCHED_DEPARTURE_DATE, shed_dept_hour) AS newest FROM lg0) "
        "WHERE stamp = newest AND DEADHEAD IS NOT NULL AND DEADHEAD <> 'C' QUALIFY row_number() OVER (PARTITION BY "
        "PAIRING_NO, PAIRING_DATE, PAIRING_POSITION, DEPARTING_CITY, ARRIVAL_CITY, SCHED_DEPARTURE_DATE, "
        "shed_dept_hour ORDER BY src_seq) = 1"
    )


DEADHEAD_LEGS_SQL = deadhead_legs_sql()


def source_schema_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected columns of the six tables, present or not and with the expected type or not."""
    return A.source_schema_validation(spark, {t: load(spark, data_dir, t) for t in SOURCE_TABLES})


MALFORMED_TIME_QUARANTINE_SQL = (
    "SELECT src_seq, PAIRING_NO, PAIRING_DATE, PAIRING_POSITION, SCHED_DEPARTURE_TIME FROM flight_leg WHERE "
    "SCHED_DEPARTURE_TIME IS NOT NULL AND NOT regexp_full_match(SCHED_DEPARTURE_TIME, "
    "'([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')"
)


def roster_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored roster rows whose values the current roster (loose rules) now gives differently."""
    return A.roster_value_drift(load(spark, data_dir, "roster"), roster_rows(spark, data_dir))


_DRIFT = ("SCHED_DEPARTURE_TIME", "SCHED_ARRIVAL_TIME", "EQUIPMENT", "FIN_NO", "shed_dept_hour")
_KEYS = ", ".join(MATCH_KEY)
ROSTER_VALUE_DRIFT_SQL = (
    f"{roster_ctes()}, "
    f"s AS (SELECT {_KEYS}, {', '.join(_DRIFT)} FROM roster "
    f"QUALIFY row_number() OVER (PARTITION BY {_KEYS} ORDER BY "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in (*MATCH_KEY, *_DRIFT)) + ") = 1), "
    f"cur AS (SELECT {_KEYS}, {', '.join(_DRIFT)} FROM r QUALIFY row_number() OVER (PARTITION BY {_KEYS} ORDER BY "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in (*MATCH_KEY, *_DRIFT)) + ") = 1) "
    "SELECT " + ", ".join(f"s.{k}" for k in MATCH_KEY) + ", "
    + ", ".join(f"s.{c} AS {c}_stored, cur.{c} AS {c}_current" for c in _DRIFT)
    + f" FROM s JOIN cur ON {_nse('s', 'cur', MATCH_KEY)} WHERE "
    + " OR ".join(f"s.{c} IS DISTINCT FROM cur.{c}" for c in _DRIFT)
)


def pairing_base_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips of the strict roster whose first leg leaves from none of the person's bases."""
    strict = R.roster_from_sources(*sources(spark, data_dir, *ROSTER_SOURCES), STRICT, extra=("BID_PERIOD",),
                                   with_hour=False)
    bases = R.crew_base_by_month(load(spark, data_dir, "master_schedule"))
    return A.pairing_base_mismatch(R.roster_with_base(strict, bases))


PAIRING_BASE_MISMATCH_SQL = (
    f"WITH rb AS (SELECT * FROM ({roster_with_base_sql(all_months=True)}) WHERE CREW_ID IS NOT NULL), "
    "f AS (SELECT PAIRING_NO, PAIRING_DATE, CREW_ID, SCHED_DEPARTURE_DATE, SCHED_DEPARTURE_TIME, DEPARTING_CITY "
    "FROM rb QUALIFY row_number() OVER (PARTITION BY PAIRING_NO, PAIRING_DATE, CREW_ID ORDER BY "
    f"SCHED_DEPARTURE_DATE ASC NULLS LAST, {seconds_sql('SCHED_DEPARTURE_TIME')} ASC NULLS LAST, SCHED_DEPARTURE_TIME ASC NULLS LAST, FLIGHT_NO ASC NULLS LAST, "
    "DEPARTING_CITY ASC NULLS LAST) = 1), "
    "b AS (SELECT PAIRING_NO, PAIRING_DATE, CREW_ID, list_sort(list_distinct(list(BASE) FILTER (WHERE BASE IS NOT NULL))) "
    "AS bases FROM rb GROUP BY ALL) "
    "SELECT f.PAIRING_NO, f.PAIRING_DATE, f.CREW_ID, f.SCHED_DEPARTURE_DATE AS first_departure_date, "
    "f.SCHED_DEPARTURE_TIME AS first_departure_time, f.DEPARTING_CITY AS first_departing_city, b.bases "
    "FROM f JOIN b ON f.PAIRING_NO IS NOT DISTINCT FROM b.PAIRING_NO AND f.PAIRING_DATE IS NOT DISTINCT FROM "
    "b.PAIRING_DATE AND f.CREW_ID IS NOT DISTINCT FROM b.CREW_ID "
    "WHERE len(b.bases) > 0 AND NOT coalesce(list_contains(b.bases, f.DEPARTING_CITY), false)"
)


def pairing_continuity_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs of the strict roster that do not leave from where the person's previous leg of the same
    trip arrived."""
    return A.pairing_continuity_breaks(roster_rows(spark, data_dir, STRICT))


_LEG_TERMS = ("SCHED_DEPARTURE_DATE", seconds_sql("SCHED_DEPARTURE_TIME"), *A.LEG_ORDER[1:])
_LEG_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in _LEG_TERMS)
PAIRING_CONTINUITY_BREAKS_SQL = (
    f"{roster_ctes(True)}, "
    "l AS (SELECT DISTINCT PAIRING_NO, PAIRING_DATE, CREW_ID, " + ", ".join(A.LEG_ORDER) + " FROM r "
    "WHERE CREW_ID IS NOT NULL), "
    "s AS (SELECT *, lag(FLIGHT_NO) OVER w AS previous_flight_no, "
    "lag(SCHED_DEPARTURE_DATE) OVER w AS previous_departure_date, "
    "lag(ARRIVAL_CITY) OVER w AS previous_arrival_city, row_number() OVER w AS k FROM l "
    f"WINDOW w AS (PARTITION BY PAIRING_NO, PAIRING_DATE, CREW_ID ORDER BY {_LEG_ORDER})) "
    "SELECT PAIRING_NO, PAIRING_DATE, CREW_ID, previous_flight_no, previous_departure_date, previous_arrival_city, "
    "FLIGHT_NO, SCHED_DEPARTURE_DATE, SCHED_DEPARTURE_TIME, DEPARTING_CITY FROM s "
    "WHERE k > 1 AND previous_arrival_city IS DISTINCT FROM DEPARTING_CITY"
)


def short_connections(spark: SparkSession, data_dir: str, min_minutes: int = 30) -> DataFrame:
    """Same-airport connections of the strict roster shorter than ``min_minutes`` (default 30)."""
    return A.short_connections(roster_rows(spark, data_dir, STRICT), min_minutes)


_CONNECTION_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in (*_LEG_TERMS, "SCHED_ARRIVAL_DATE", "SCHED_ARRIVAL_TIME"))
SHORT_CONNECTIONS_SQL = (
    f"{roster_ctes(True)}, "
    "l AS (SELECT DISTINCT PAIRING_NO, PAIRING_DATE, CREW_ID, " + ", ".join(A.LEG_ORDER)
    + ", SCHED_ARRIVAL_DATE, SCHED_ARRIVAL_TIME FROM r WHERE CREW_ID IS NOT NULL), "
    "s AS (SELECT *, lag(FLIGHT_NO) OVER w AS previous_flight_no, lag(ARRIVAL_CITY) OVER w AS previous_city, "
    "lag(SCHED_ARRIVAL_DATE) OVER w AS previous_arrival_date, lag(SCHED_ARRIVAL_TIME) OVER w AS previous_arrival_time, "
    "row_number() OVER w AS k FROM l "
    f"WINDOW w AS (PARTITION BY PAIRING_NO, PAIRING_DATE, CREW_ID ORDER BY {_CONNECTION_ORDER})), "
    "g AS (SELECT *, ((SCHED_DEPARTURE_DATE - previous_arrival_date) * 86400 "
    f"+ {seconds_sql('SCHED_DEPARTURE_TIME')} - {seconds_sql('previous_arrival_time')}) / 60.0 "
    "AS connection_minutes FROM s WHERE k > 1 AND previous_city = DEPARTING_CITY) "
    "SELECT PAIRING_NO, PAIRING_DATE, CREW_ID, previous_flight_no, previous_arrival_date, previous_arrival_time, "
    "DEPARTING_CITY AS connection_city, FLIGHT_NO, SCHED_DEPARTURE_DATE, SCHED_DEPARTURE_TIME, connection_minutes "
    "FROM g WHERE connection_minutes < 30"
)


def duty_streaks(spark: SparkSession, data_dir: str, min_days: int = 1) -> DataFrame:
    """Runs of consecutive duty days per person on the strict roster (every run by default)."""
    return A.duty_streaks(roster_rows(spark, data_dir, STRICT), min_days)


DUTY_STREAKS_SQL = (
    f"{roster_ctes(True)}, "
    "d AS (SELECT DISTINCT CREW_ID, SCHED_DEPARTURE_DATE AS duty_day FROM r "
    "WHERE CREW_ID IS NOT NULL AND SCHED_DEPARTURE_DATE IS NOT NULL), "
    "n AS (SELECT *, (duty_day - DATE '1970-01-01') - row_number() OVER (PARTITION BY CREW_ID ORDER BY duty_day) "
    "AS run FROM d) "
    "SELECT CREW_ID, min(duty_day) AS first_day, max(duty_day) AS last_day, count(*) AS days FROM n "
    "GROUP BY CREW_ID, run"
)
