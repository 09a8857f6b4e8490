"""Reference SQL (DuckDB dialect) for the roster stages, over views named after the source tables.

It restates each stage the way the original job wrote it, a text stamp equal to its group maximum
followed by a first-arrival pick, so that it checks the rank-based Spark plans independently. The
constants at the end are the complete statements; ``roster_ctes`` builds the shared chain.
"""

from __future__ import annotations

from crewline.jobs.common import STAMP_SQL
from crewline.plans.rules import EXCLUDED_CREW_IDS, SHARED_SEATS, SINGLE_SEATS

HOUR_SQL = ("CASE WHEN regexp_full_match(SCHED_DEPARTURE_TIME, '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') "
            "THEN CAST(split_part(SCHED_DEPARTURE_TIME, ':', 1) AS INTEGER) END")


def seconds_sql(time: str) -> str:
    """Seconds since midnight of ``H:mm:ss`` or ``HH:mm:ss`` text."""
    part = [f"CAST(split_part({time}, ':', {i}) AS INTEGER)" for i in (1, 2, 3)]
    return (f"CASE WHEN regexp_full_match({time}, '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN "
            f"{part[0]} * 3600 + {part[1]} * 60 + {part[2]} END")


def _in(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


def _nse(a: str, b: str, cols) -> str:
    return " AND ".join(f"{a}.{c} IS NOT DISTINCT FROM {b}.{c}" for c in cols)


LEG_KEY = "PAIRING_NO, PAIRING_DATE, PAIRING_POSITION, DEPARTING_CITY, ARRIVAL_CITY, SCHED_DEPARTURE_DATE, shed_dept_hour"
SEAT = ("PAIRING_NO", "PAIRING_DATE", "PAIRING_POSITION")
MATCH = ("FLIGHT_NO", "DEPARTING_CITY", "ARRIVAL_CITY", "SCHED_DEPARTURE_DATE", "SCHED_ARRIVAL_DATE")
CREW_LEG = "PAIRING_NO, PAIRING_DATE, PAIRING_POSITION, DEPARTING_CITY, ARRIVAL_CITY, SCHED_DEPARTURE_DATE"


def current_flights_cte(where: str = "TRUE") -> str:
    return f"""cf AS (
  SELECT * EXCLUDE (stamp, newest) FROM (
    SELECT * RENAME (SCHED_DEPARTURE_TIME_RAW AS SCHED_DEPARTURE_TIME), {STAMP_SQL} AS stamp,
      max({STAMP_SQL}) OVER (PARTITION BY FLIGHT_NO, FLIGHT_DATE, DEPARTING_CITY, ARRIVAL_CITY, SCHED_DEPARTURE_TIME_RAW) AS newest
    FROM flight_history WHERE SEGMENT_STATUS = 'A' AND ({where}))
  WHERE stamp = newest
  QUALIFY row_number() OVER (PARTITION BY FLIGHT_NO, FLIGHT_DATE, DEPARTING_CITY, ARRIVAL_CITY, SCHED_DEPARTURE_TIME ORDER BY src_seq) = 1)"""


def operating_legs_cte(strict: bool, where: str = "TRUE") -> str:
    keep = "DEADHEAD IS NULL" if strict else "coalesce(DEADHEAD, 'C') = 'C'"
    fill = "" if strict else " REPLACE (coalesce(DEADHEAD, 'C') AS DEADHEAD)"
    return f"""lg0 AS (SELECT *, {HOUR_SQL} AS shed_dept_hour, {STAMP_SQL} AS stamp FROM flight_leg WHERE {where}),
lg AS (
  SELECT * EXCLUDE (stamp, newest){fill} FROM (
    SELECT *, max(stamp) OVER (PARTITION BY {LEG_KEY}) AS newest FROM lg0)
  WHERE stamp = newest AND {keep}
  QUALIFY row_number() OVER (PARTITION BY {LEG_KEY} ORDER BY src_seq) = 1)"""


def assignments_cte(strict: bool, where: str = "TRUE") -> str:
    out = f"""aa AS (
  SELECT * EXCLUDE (stamp, newest) FROM (
    SELECT *, {STAMP_SQL} AS stamp, max({STAMP_SQL}) OVER (PARTITION BY CREW_ID, PAIRING_DATE) AS newest
    FROM master_pairing WHERE {where})
  WHERE stamp = newest AND PAIRING_STATUS = 'A')"""
    if strict:
        out += f""",
sa AS (
  SELECT * EXCLUDE (stamp, newest) FROM (
    SELECT *, {STAMP_SQL} AS stamp,
      max({STAMP_SQL}) OVER (PARTITION BY PAIRING_NO, PAIRING_DATE, PAIRING_POSITION) AS newest FROM aa)
  WHERE (PAIRING_POSITION IN ({_in(SINGLE_SEATS)}) AND stamp = newest) OR PAIRING_POSITION IN ({_in(SHARED_SEATS)}))"""
    return out


MATCHED_CTE = f"""m AS (
  SELECT f.FLIGHT_NO, f.DEPARTING_CITY, f.ARRIVAL_CITY, f.SCHED_DEPARTURE_DATE, f.SCHED_ARRIVAL_DATE,
    f.src_seq AS src_seq_x, l.src_seq AS src_seq_y, f.FLIGHT_DATE AS FLIGHT_DATE_x, l.FLIGHT_DATE AS FLIGHT_DATE_y,
    f.SCHED_DEPARTURE_TIME AS SCHED_DEPARTURE_TIME_x, l.SCHED_DEPARTURE_TIME AS SCHED_DEPARTURE_TIME_y,
    f.SCHED_ARRIVAL_TIME AS SCHED_ARRIVAL_TIME_x, f.EQUIPMENT, f.EQUIPMENT_CODE, f.FIN_NO,
    f.SCHED_DEPARTURE_GMT_VAR AS SCHED_DEPARTURE_GMT_VAR_x, f.SCHED_ARRIVAL_GMT_VAR AS SCHED_ARRIVAL_GMT_VAR_x, l.PAIRING_NO,
    l.PAIRING_DATE, l.PAIRING_POSITION, l.CREW_INDICATOR AS CREW_INDICATOR_y, l.shed_dept_hour
  FROM cf f JOIN lg l ON {_nse('f', 'l', MATCH)})"""


def crew_ctes(assignments: str) -> str:
    return f"""c AS (
  SELECT m.*, a.src_seq, a.CREW_ID, a.CREW_INDICATOR, a.UPDATE_DATE, a.UPDATE_TIME, a.BID_PERIOD
  FROM m JOIN {assignments} a ON {_nse('m', 'a', SEAT)}
  WHERE a.CREW_ID IS NULL OR a.CREW_ID NOT IN ({_in(EXCLUDED_CREW_IDS)})
  QUALIFY row_number() OVER (PARTITION BY m.PAIRING_NO, m.PAIRING_DATE, m.PAIRING_POSITION, m.DEPARTING_CITY,
    m.ARRIVAL_CITY, m.SCHED_DEPARTURE_DATE, m.SCHED_DEPARTURE_TIME_x, a.CREW_ID
    ORDER BY m.src_seq_x, m.src_seq_y, a.src_seq) = 1),
c1 AS (
  SELECT *, CASE WHEN EQUIPMENT = '717' AND CREW_INDICATOR = 'P' THEN 1
                 WHEN EQUIPMENT = '717' AND CREW_INDICATOR = 'FA' THEN 2 ELSE 3 END AS cls,
    {STAMP_SQL} AS stamp FROM c),
fr AS (
  SELECT * EXCLUDE (cls, stamp, newest) FROM (
    SELECT *, max(stamp) OVER (PARTITION BY {CREW_LEG}, SCHED_DEPARTURE_TIME_x, cls) AS newest FROM c1)
  WHERE cls <> 1 OR stamp = newest),
r AS (
  SELECT PAIRING_NO, PAIRING_DATE, PAIRING_POSITION, FLIGHT_NO, FLIGHT_DATE_y AS FLIGHT_DATE, DEPARTING_CITY,
    ARRIVAL_CITY, SCHED_DEPARTURE_DATE, SCHED_DEPARTURE_TIME_x AS SCHED_DEPARTURE_TIME, SCHED_ARRIVAL_DATE,
    SCHED_ARRIVAL_TIME_x AS SCHED_ARRIVAL_TIME, EQUIPMENT, EQUIPMENT_CODE, FIN_NO, CREW_ID,
    CREW_INDICATOR_y AS CREW_INDICATOR, shed_dept_hour,
    SCHED_DEPARTURE_GMT_VAR_x AS SCHED_DEPARTURE_GMT_VAR, SCHED_ARRIVAL_GMT_VAR_x AS SCHED_ARRIVAL_GMT_VAR, BID_PERIOD
  FROM fr
  QUALIFY row_number() OVER (PARTITION BY {CREW_LEG}, CREW_ID, FLIGHT_NO, FLIGHT_DATE_x
    ORDER BY src_seq_x, src_seq_y, src_seq) = 1)"""


def roster_ctes(strict: bool = False, flight_where: str = "TRUE", pairing_where: str = "TRUE") -> str:
    """``WITH`` chain ending in ``r``: the roster (plus BID_PERIOD), loose or strict rules."""
    return "WITH " + ",\n".join([
        current_flights_cte(flight_where),
        operating_legs_cte(strict, pairing_where),
        MATCHED_CTE,
        assignments_cte(strict, pairing_where),
        crew_ctes("sa" if strict else "aa"),
    ])


ROSTER_COLUMNS = ("PAIRING_NO, PAIRING_DATE, PAIRING_POSITION, FLIGHT_NO, FLIGHT_DATE, DEPARTING_CITY, ARRIVAL_CITY, "
                  "SCHED_DEPARTURE_DATE, SCHED_DEPARTURE_TIME, SCHED_ARRIVAL_DATE, SCHED_ARRIVAL_TIME, EQUIPMENT, "
                  "FIN_NO, CREW_ID, CREW_INDICATOR, shed_dept_hour")
MATCH_KEY = ("PAIRING_NO", "PAIRING_DATE", "PAIRING_POSITION", "DEPARTING_CITY", "ARRIVAL_CITY", "FLIGHT_NO",
             "FLIGHT_DATE", "SCHED_DEPARTURE_DATE", "SCHED_ARRIVAL_DATE", "CREW_ID", "CREW_INDICATOR")

CURRENT_FLIGHTS_SQL = f"WITH {current_flights_cte()} SELECT * FROM cf"
OPERATING_LEGS_SQL = f"WITH {operating_legs_cte(False)} SELECT * FROM lg"
FLIGHT_LEGS_MATCHED_SQL = (
    f"WITH {current_flights_cte()}, {operating_legs_cte(False)}, {MATCHED_CTE} "
    "SELECT * EXCLUDE (EQUIPMENT_CODE, SCHED_DEPARTURE_GMT_VAR_x, SCHED_ARRIVAL_GMT_VAR_x) FROM m"
)
ACTIVE_ASSIGNMENTS_SQL = f"WITH {assignments_cte(False)} SELECT * FROM aa"
SEAT_LOCKED_ASSIGNMENTS_SQL = f"WITH {assignments_cte(True)} SELECT * FROM sa"
_CREW_COLS = ("src_seq_x, src_seq_y, src_seq, PAIRING_NO, PAIRING_DATE, PAIRING_POSITION, FLIGHT_NO, DEPARTING_CITY, "
              "ARRIVAL_CITY, SCHED_DEPARTURE_DATE, SCHED_DEPARTURE_TIME_x, EQUIPMENT, CREW_ID, CREW_INDICATOR, "
              "UPDATE_DATE, UPDATE_TIME")
CREW_ON_FLIGHTS_SQL = f"{roster_ctes()} SELECT {_CREW_COLS} FROM c"
FLEET_SEAT_RESOLUTION_SQL = f"{roster_ctes()} SELECT {_CREW_COLS} FROM fr"
CREW_ROSTER_SQL = f"{roster_ctes()} SELECT {ROSTER_COLUMNS}, SCHED_DEPARTURE_GMT_VAR, SCHED_ARRIVAL_GMT_VAR FROM r"
CREW_BASE_BY_MONTH_SQL = (
    "SELECT DISTINCT CREW_ID, BID_DATE, BASE FROM master_schedule WHERE BID_DATE BETWEEN '2026-07' AND '2027-01'"
)
_BASE_COLUMNS = ("r.PAIRING_NO, r.PAIRING_DATE, r.PAIRING_POSITION, r.FLIGHT_NO, r.FLIGHT_DATE, r.DEPARTING_CITY, "
                 "r.ARRIVAL_CITY, r.SCHED_DEPARTURE_DATE, r.SCHED_DEPARTURE_TIME, r.SCHED_ARRIVAL_DATE, "
                 "r.SCHED_ARRIVAL_TIME, r.EQUIPMENT, r.FIN_NO, b.BASE, r.CREW_ID, r.CREW_INDICATOR, "
                 "strftime(r.PAIRING_DATE, '%Y-%m') AS BID_DATE")


def roster_with_base_sql(flight_where: str = "TRUE", pairing_where: str = "TRUE",
                         month_lo: str = "2026-07", month_hi: str = "2027-01", all_months: bool = False) -> str:
    months = "TRUE" if all_months else f"BID_DATE BETWEEN '{month_lo}' AND '{month_hi}'"
    return (
        f"{roster_ctes(True, flight_where, pairing_where)}, "
        f"b AS (SELECT DISTINCT CREW_ID, BID_DATE, BASE FROM master_schedule "
        f"WHERE {months}) "
        f"SELECT {_BASE_COLUMNS} FROM r LEFT JOIN b ON r.CREW_ID IS NOT DISTINCT FROM b.CREW_ID "
        "AND r.BID_PERIOD IS NOT DISTINCT FROM b.BID_DATE"
    )


ROSTER_WITH_BASE_SQL = roster_with_base_sql()
ROSTER_FULL_REBUILD_SQL = roster_with_base_sql(
    "FLIGHT_DATE BETWEEN DATE '2026-10-04' AND DATE '2026-12-31'",
    "PAIRING_DATE BETWEEN DATE '2026-10-01' AND DATE '2026-12-31'")


def incremental_sql(as_of: str = "2026-11-01", strict: bool = False) -> str:
    """Rows an incremental load appends to the stored roster: the window's roster, minus target keys."""
    flights = f"FLIGHT_DATE BETWEEN DATE '{as_of}' - INTERVAL 3 DAY AND DATE '{as_of}' + INTERVAL 30 DAY"
    pairings = f"PAIRING_DATE BETWEEN DATE '{as_of}' - INTERVAL 7 DAY AND DATE '{as_of}' + INTERVAL 30 DAY"
    return (
        f"{roster_ctes(strict, flights, pairings)} SELECT {ROSTER_COLUMNS} FROM r WHERE NOT EXISTS "
        f"(SELECT 1 FROM roster t WHERE {_nse('r', 't', MATCH_KEY)})"
    )


ROSTER_INCREMENTAL_LOAD_SQL = incremental_sql()
ROSTER_STRICT_INCREMENTAL_SQL = incremental_sql(strict=True)
COUNT_ROWS_WRITTEN_SQL = f"SELECT CAST(count(*) AS BIGINT) AS rows_appended FROM ({ROSTER_INCREMENTAL_LOAD_SQL})"


STORED_ROSTER_COLUMNS = ("PAIRING_NO", "PAIRING_DATE", "PAIRING_POSITION", "FLIGHT_NO", "FLIGHT_DATE", "DEPARTING_CITY",
                         "ARRIVAL_CITY", "SCHED_DEPARTURE_DATE", "SCHED_DEPARTURE_TIME", "SCHED_ARRIVAL_DATE",
                         "SCHED_ARRIVAL_TIME", "EQUIPMENT", "FIN_NO", "BASE", "CREW_ID", "CREW_INDICATOR",
                         "shed_dept_hour", "BID_DATE")


def _padded(present) -> str:
    return ", ".join(c if c in present else f"NULL AS {c}" for c in STORED_ROSTER_COLUMNS)


_ROSTER_SET = set(ROSTER_COLUMNS.split(", "))
_BASE_SET = {"PAIRING_NO", "PAIRING_DATE", "PAIRING_POSITION", "FLIGHT_NO", "FLIGHT_DATE", "DEPARTING_CITY",
             "ARRIVAL_CITY", "SCHED_DEPARTURE_DATE", "SCHED_DEPARTURE_TIME", "SCHED_ARRIVAL_DATE", "SCHED_ARRIVAL_TIME",
             "EQUIPMENT", "FIN_NO", "BASE", "CREW_ID", "CREW_INDICATOR", "BID_DATE"}

# The stored roster plus the rows one incremental run appends (target columns they lack are null).
ROSTER_LOAD_RESTART_SQL = (
    f"SELECT * FROM roster UNION ALL SELECT {_padded(_ROSTER_SET)} FROM ({ROSTER_INCREMENTAL_LOAD_SQL})"
)
# Stored rows outside the rebuild's pairing range, plus the rebuilt rows matched by name.
ROSTER_RANGE_REPLACE_SQL = (
    "SELECT * FROM roster WHERE PAIRING_DATE IS NULL OR PAIRING_DATE NOT BETWEEN DATE '2026-10-01' AND DATE '2026-12-31' "
    f"UNION ALL SELECT {_padded(_BASE_SET)} FROM ({ROSTER_FULL_REBUILD_SQL})"
)
# The stored roster plus, by name, one pairing date's rows narrowed to four columns.
SINK_APPEND_SQL = (
    "SELECT PAIRING_NO, PAIRING_DATE, PAIRING_POSITION, FLIGHT_NO, FLIGHT_DATE, CREW_ID, CREW_INDICATOR, BASE, BID_DATE "
    "FROM roster UNION ALL SELECT PAIRING_NO, PAIRING_DATE, NULL, FLIGHT_NO, NULL, CREW_ID, NULL, NULL, NULL "
    "FROM roster WHERE PAIRING_DATE = DATE '2026-10-05'"
)
