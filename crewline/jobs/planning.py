"""Jobs for crew planning: who can take open seats, who held a seat when, what was known of a flight,
which delays spread, which legs lack their flight, how much people fly, and what the roster was on any past date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crewline.jobs.audits import DROPPED_CTE
from crewline.jobs.common import load, sources
from crewline.jobs.flight_times import UTC_CTE, roster_utc
from crewline.jobs.roster import crewed, matched, roster_with_base
from crewline.jobs.roster_sql import MATCHED_CTE, ROSTER_WITH_BASE_SQL, assignments_cte, current_flights_cte, operating_legs_cte, roster_ctes, seconds_sql
from crewline.plans import activity as A
from crewline.plans import delays as D
from crewline.plans import history as H
from crewline.plans import knowledge as K
from crewline.plans import leg_repair as L
from crewline.plans import open_seats as O
from crewline.plans import rest_alerts as R
from crewline.plans.audits import dropped_assignments
from crewline.plans.roster import crew_base_by_month, current_flights, eligible_assignments, fleet_seat_resolution, operating_legs
from crewline.plans.rules import EXCLUDED_CREW_IDS, STRICT
from crewline.plans.swap_chains import crew_swap_chains as swap_chains
from crewline.session import fresh_dir


def roster_gaps_by_base(spark: SparkSession, data_dir: str, min_rest: int = 600) -> DataFrame:
    """Seats left open or lost to dropped people, and which rested people of the base can take them."""
    return O.roster_gaps_by_base(matched(spark, data_dir, STRICT), eligible_assignments(load(spark, data_dir, "master_pairing"), STRICT),
                                 dropped_assignments(load(spark, data_dir, "master_history")),
                                 crew_base_by_month(load(spark, data_dir, "master_schedule")), min_rest)


def _same(a: str, b: str, *columns: str) -> str:
    return " AND ".join(f"{a}.{c} IS NOT DISTINCT FROM {b}.{c}" for c in columns)


_SEAT = ("PAIRING_NO", "PAIRING_DATE", "PAIRING_POSITION")


def _moment(side: str) -> str:
    return (f"CAST(SCHED_{side}_DATE AS TIMESTAMP) + to_seconds({seconds_sql(f'SCHED_{side}_TIME_x')} - 36 * SCHED_{side}_GMT_VAR_x)")


SEAT_TRIPS_CTE = (
    f"{current_flights_cte()}, {operating_legs_cte(True)}, {MATCHED_CTE}, "
    f"mt AS (SELECT *, {_moment('DEPARTURE')} AS dep, {_moment('ARRIVAL')} AS arr FROM m), "
    f"tr AS (SELECT {', '.join(_SEAT)}, min(dep) AS trip_start, max(arr) AS trip_end FROM mt GROUP BY ALL HAVING trip_start IS NOT NULL AND trip_end IS NOT NULL), "
    f"fl1 AS (SELECT DISTINCT ON ({', '.join(_SEAT)}) {', '.join(_SEAT)}, DEPARTING_CITY AS BASE, SCHED_DEPARTURE_DATE AS day FROM mt "
    f"WHERE dep IS NOT NULL ORDER BY dep, src_seq_y)"
)
# Everything but ``taken_by``, which may be any of several people.
ROSTER_GAPS_SQL = (
    f"WITH {SEAT_TRIPS_CTE}, {assignments_cte(True)}, {DROPPED_CTE}, "
    f"ho AS (SELECT DISTINCT {', '.join(_SEAT)}, CREW_ID FROM sa WHERE CREW_ID IS NOT NULL AND CREW_ID NOT IN "
    f"({', '.join(repr(i) for i in EXCLUDED_CREW_IDS)}) AND NOT EXISTS (SELECT 1 FROM dr WHERE {_same('dr', 'sa', *_SEAT, 'CREW_ID')})), "
    f"ht AS (SELECT ho.CREW_ID, tr.trip_start, tr.trip_end FROM ho JOIN tr ON {_same('ho', 'tr', *_SEAT)}), "
    f"os AS (SELECT f.BASE, f.day, tr.* FROM tr JOIN fl1 f ON {_same('f', 'tr', *_SEAT)} WHERE NOT EXISTS (SELECT 1 FROM ho WHERE {_same('ho', 'tr', *_SEAT)})), "
    "pe AS (SELECT DISTINCT ho.CREW_ID, ho.PAIRING_POSITION, s.BASE, s.BID_DATE FROM ho JOIN master_schedule s ON s.CREW_ID = ho.CREW_ID) "
    "SELECT os.*, (SELECT count(*) FROM pe WHERE pe.BASE = os.BASE AND pe.PAIRING_POSITION = os.PAIRING_POSITION "
    "AND pe.BID_DATE = strftime(os.PAIRING_DATE, '%Y-%m') AND NOT EXISTS (SELECT 1 FROM ht WHERE ht.CREW_ID = pe.CREW_ID "
    "AND ht.trip_start < os.trip_end + INTERVAL 600 MINUTE AND ht.trip_end > os.trip_start - INTERVAL 600 MINUTE)) AS rested FROM os"
)


def seat_holder_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who held which seat from when until when, and who else held it at the same time."""
    return K.seat_holder_intervals(load(spark, data_dir, "master_pairing"))


HOLDINGS_CTE = (
    "mo AS (SELECT *, UPDATE_DATE + CAST(UPDATE_TIME AS TIME) AS moment FROM master_pairing "
    "WHERE regexp_full_match(UPDATE_TIME, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') AND UPDATE_DATE IS NOT NULL "
    f"AND CREW_ID IS NOT NULL AND CREW_ID NOT IN ({', '.join(repr(i) for i in EXCLUDED_CREW_IDS)})), "
    "nx AS (SELECT CREW_ID, PAIRING_DATE, moment, row_number() OVER w AS n, lead(moment) OVER w AS until FROM "
    "(SELECT DISTINCT CREW_ID, PAIRING_DATE, moment FROM mo) WINDOW w AS (PARTITION BY CREW_ID, PAIRING_DATE ORDER BY moment)), "
    f"ac AS (SELECT DISTINCT mo.CREW_ID, {', '.join('mo.' + c for c in _SEAT)}, nx.n, nx.moment, nx.until FROM mo JOIN nx ON "
    f"{_same('mo', 'nx', 'CREW_ID', 'PAIRING_DATE', 'moment')} WHERE mo.PAIRING_STATUS = 'A'), "
    f"sp AS (SELECT *, n - row_number() OVER (PARTITION BY CREW_ID, {', '.join(_SEAT)} ORDER BY n) AS span FROM ac), "
    f"h AS (SELECT {', '.join(_SEAT)}, CREW_ID, min(moment) AS held_from, arg_max_null(until, n) AS held_to FROM sp GROUP BY {', '.join(_SEAT)}, CREW_ID, span)"
)
SEAT_HOLDER_INTERVALS_SQL = (
    f"WITH {HOLDINGS_CTE} SELECT h.*, coalesce((SELECT list_sort(list(DISTINCT o.CREW_ID)) FROM h o WHERE {_same('o', 'h', *_SEAT)} AND o.CREW_ID <> h.CREW_ID "
    "AND (h.held_to IS NULL OR o.held_from < h.held_to) AND (o.held_to IS NULL OR h.held_from < o.held_to)), []) AS shared_with FROM h"
)


def rest_alerts(spark: SparkSession, data_dir: str, min_rest: int = 600) -> DataFrame:
    """Who holds two trips with too little rest between them, since when, and when it was resolved."""
    return R.rest_alerts(K.seat_holdings(load(spark, data_dir, "master_pairing")), O.seat_trips(matched(spark, data_dir, STRICT)), min_rest)


_TRIP_ORDER = "({0}.trip_start, coalesce({0}.PAIRING_DATE, DATE '0001-01-01'), coalesce({0}.PAIRING_NO, ''))"
REST_ALERTS_SQL = (
    f"WITH {HOLDINGS_CTE}, {SEAT_TRIPS_CTE}, t AS (SELECT h.*, trip_start, trip_end FROM h JOIN tr ON {_same('h', 'tr', *_SEAT)}) "
    "SELECT a.CREW_ID, a.PAIRING_NO AS first_pairing_no, a.PAIRING_DATE AS first_pairing_date, a.PAIRING_POSITION AS first_position, "
    "b.PAIRING_NO AS next_pairing_no, b.PAIRING_DATE AS next_pairing_date, b.PAIRING_POSITION AS next_position, "
    "date_diff('second', a.trip_end, b.trip_start) / 60.0::DOUBLE AS rest_minutes, greatest(a.held_from, b.held_from) AS raised_at, "
    "least(a.held_to, b.held_to) AS cleared_at FROM t a JOIN t b ON a.CREW_ID = b.CREW_ID "
    f"AND {_TRIP_ORDER.format('a')} < {_TRIP_ORDER.format('b')} AND NOT ({_same('a', 'b', 'PAIRING_NO', 'PAIRING_DATE')}) "
    "AND date_diff('second', a.trip_end, b.trip_start) < 36000 "
    "AND greatest(a.held_from, b.held_from) < coalesce(least(a.held_to, b.held_to), TIMESTAMP 'infinity')"
)


def flight_state_at_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known of a flight when each person was assigned to it, beside what holds now."""
    return K.flight_state_at_assignment(fleet_seat_resolution(crewed(spark, data_dir, STRICT), STRICT), load(spark, data_dir, "flight_history"))


_FLIGHT = ("FLIGHT_NO", "FLIGHT_DATE", "DEPARTING_CITY", "ARRIVAL_CITY")
_VERSION = "struct_pack(s := SEGMENT_STATUS, d := SCHED_DEPARTURE_TIME_RAW, e := EQUIPMENT)"
FLIGHT_STATE_SQL = (
    f"{roster_ctes(True)}, pp AS (SELECT PAIRING_NO, PAIRING_DATE, PAIRING_POSITION, CREW_ID, FLIGHT_NO, FLIGHT_DATE_x AS FLIGHT_DATE, "
    "DEPARTING_CITY, ARRIVAL_CITY, max(strftime(UPDATE_DATE, '%Y-%m-%d') || ' ' || UPDATE_TIME) AS known FROM fr WHERE CREW_ID IS NOT NULL GROUP BY ALL), "
    "ve AS (SELECT *, strftime(UPDATE_DATE, '%Y-%m-%d') || ' ' || UPDATE_TIME AS vat FROM flight_history WHERE UPDATE_DATE IS NOT NULL AND UPDATE_TIME IS NOT NULL), "
    f"th AS (SELECT pp.*, (SELECT first({_VERSION} ORDER BY vat DESC, src_seq) FROM ve WHERE {_same('ve', 'pp', *_FLIGHT)} AND vat <= pp.known) AS t, "
    f"(SELECT first({_VERSION} ORDER BY vat DESC, src_seq) FROM ve WHERE {_same('ve', 'pp', *_FLIGHT)}) AS n FROM pp) "
    "SELECT * EXCLUDE (known, t, n), t IS NOT NULL AS known_then, t.s AS status_then, t.d AS departure_then, t.e AS equipment_then, "
    "n.s AS status_now, n.d AS departure_now, n.e AS equipment_now FROM th"
)


def delay_knock_on(spark: SparkSession, data_dir: str, turn: int = 30) -> DataFrame:
    """Which later flights of the same aircraft or crew a retimed flight makes late, and by how much."""
    return D.delay_knock_on(current_flights(load(spark, data_dir, "flight_history")), roster_utc(spark, data_dir), turn)


_PLAN_ORDER = "start, " + ", ".join(f"{c} NULLS FIRST" for c in _FLIGHT)


def _flight_moment(side: str) -> str:
    return f"CAST(SCHED_{side}_DATE AS TIMESTAMP) + to_seconds({seconds_sql(f'SCHED_{side}_TIME')} - 36 * SCHED_{side}_GMT_VAR)"


DELAY_KNOCK_ON_SQL = (
    f"{UTC_CTE.replace('WITH ', 'WITH RECURSIVE ', 1)}, ct AS (SELECT *, {_flight_moment('DEPARTURE')} AS start, {_flight_moment('ARRIVAL')} AS fin, "
    "coalesce(strftime(UPDATE_DATE, '%Y-%m-%d'), 'NA') || ' ' || coalesce(UPDATE_TIME, 'NA') AS st FROM cf), "
    f"pf AS (SELECT {', '.join(_FLIGHT)}, first(struct_pack(q := src_seq, s := start, e := fin) ORDER BY start NULLS LAST, src_seq) AS p, "
    "first(struct_pack(s := start, f := FIN_NO) ORDER BY st DESC, src_seq) AS w FROM ct GROUP BY ALL), "
    f"f AS (SELECT p.q AS src_seq, {', '.join(_FLIGHT)}, w.f AS FIN_NO, p.s AS start, p.e AS fin, "
    "coalesce(date_diff('second', p.s, w.s), 0) AS own FROM pf WHERE p.s IS NOT NULL AND p.e IS NOT NULL), "
    f"sq AS (SELECT 'a' || FIN_NO AS of, f.* FROM f WHERE FIN_NO IS NOT NULL UNION ALL SELECT DISTINCT 'c' || u.CREW_ID, f.* FROM u JOIN f ON "
    f"{_same('u', 'f', *_FLIGHT)} WHERE u.CREW_ID IS NOT NULL), "
    f"ne AS (SELECT src_seq AS a, lead(src_seq) OVER w AS b, greatest(date_diff('second', fin, lead(start) OVER w) - 1800, 0) AS spare FROM sq "
    f"WINDOW w AS (PARTITION BY of ORDER BY {_PLAN_ORDER})), "
    "ha AS (SELECT b, own - spare AS handed, a FROM f JOIN ne ON ne.a = f.src_seq WHERE b IS NOT NULL AND own > spare UNION "
    "SELECT ne.b, ha.handed - ne.spare, ne.a FROM ha JOIN ne ON ne.a = ha.b WHERE ne.b IS NOT NULL AND ha.handed > ne.spare) "
    f"SELECT src_seq, {', '.join('f.' + c for c in _FLIGHT)}, FIN_NO, start AS departure_utc, own / 60.0::DOUBLE AS own_delay, "
    "max(handed) / 60.0::DOUBLE AS handed_delay, first(a ORDER BY handed DESC, a) AS handed_by FROM f JOIN ha ON ha.b = f.src_seq GROUP BY ALL"
)


def leg_flight_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which flight an unmatched leg most likely belongs to, and what to correct."""
    return L.leg_flight_repair(operating_legs(load(spark, data_dir, "flight_leg")), current_flights(load(spark, data_dir, "flight_history")))


_NEAR = {c: f"upper(trim(l.{c}, ' \t\n\r')) = upper(trim(f.{c}, ' \t\n\r'))" for c in L.TEXTS} | {
    c: f"abs(date_diff('day', l.{c}, f.{c})) <= 1" for c in L.DATES}
_FAULTS = ", ".join(f"CASE WHEN l.{c} IS DISTINCT FROM f.{c} THEN '{c}' END" for c in L.COMPARED)
LEG_FLIGHT_REPAIR_SQL = (
    f"WITH {current_flights_cte()}, {operating_legs_cte(False)}, "
    f"l AS (SELECT *, {seconds_sql('SCHED_DEPARTURE_TIME')} AS t FROM lg WHERE NOT EXISTS (SELECT 1 FROM cf WHERE {_same('cf', 'lg', *L.COMPARED)})), "
    f"f AS (SELECT *, {seconds_sql('SCHED_DEPARTURE_TIME')} AS t FROM cf), "
    f"pr AS (SELECT l.src_seq, f.src_seq AS fs, abs(l.t - f.t) AS apart, list_filter([{_FAULTS}], lambda x: x IS NOT NULL) AS faults FROM l JOIN f ON "
    + " AND ".join(f"(l.{c} IS NULL OR f.{c} IS NULL OR {near})" for c, near in _NEAR.items())
    + " WHERE " + " + ".join(f"CAST((l.{c} IS NULL) <> (f.{c} IS NULL) AS INTEGER)" for c in L.COMPARED) + " <= 1) "
    "SELECT l.src_seq, first(fs ORDER BY len(faults), apart NULLS LAST, fs) AS flight_seq, count(fs) AS candidates, "
    "coalesce(first(faults ORDER BY len(faults), apart NULLS LAST, fs), []) AS repairs FROM l LEFT JOIN pr ON pr.src_seq = l.src_seq GROUP BY l.src_seq"
)


def duty_periods(spark: SparkSession, data_dir: str, min_rest: int = 600) -> DataFrame:
    """Each person's duty periods, the flights between two rests, with their length and flight hours."""
    return A.duty_periods(roster_utc(spark, data_dir), min_rest)


DUTY_PERIODS_SQL = (
    f"{UTC_CTE}, f AS (SELECT DISTINCT CREW_ID, FLIGHT_NO, DEPARTING_CITY, ARRIVAL_CITY, departure_utc AS d, arrival_utc AS a FROM u "
    "WHERE CREW_ID IS NOT NULL AND block_minutes > 0), "
    "b AS (SELECT *, max(a) OVER (PARTITION BY CREW_ID ORDER BY d RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS last FROM f), "
    "n AS (SELECT *, count(DISTINCT CASE WHEN last IS NULL OR d >= last + INTERVAL 600 MINUTE THEN d END) OVER (PARTITION BY CREW_ID ORDER BY d) AS duty FROM b) "
    "SELECT CREW_ID, min(d) AS duty_start, max(a) AS duty_end, count(*) AS flights, date_diff('second', min(d), max(a)) / 3600.0::DOUBLE AS duty_hours, "
    "sum(date_diff('second', d, a)) / 3600.0::DOUBLE AS flight_hours FROM n GROUP BY CREW_ID, duty"
)


def crew_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many different people flew how many flights, by base, aircraft type and month, with all subtotals."""
    summaries = fresh_dir(spark, "crew-activity")
    A.store_activity(roster_with_base(spark, data_dir), summaries)
    return A.activity_rollup(spark, summaries)


# Exact numbers; the job's may be off by up to five percent.
CREW_ACTIVITY_ROLLUP_SQL = (
    f"WITH x AS ({ROSTER_WITH_BASE_SQL}) SELECT concat_ws(',', CASE WHEN grouping(BASE) = 0 THEN 'BASE' END, "
    "CASE WHEN grouping(EQUIPMENT) = 0 THEN 'EQUIPMENT' END, CASE WHEN grouping(BID_DATE) = 0 THEN 'BID_DATE' END) AS level, BASE, EQUIPMENT, BID_DATE, "
    f"count(DISTINCT CREW_ID)::DOUBLE AS people, count(DISTINCT ({', '.join(_FLIGHT)}))::DOUBLE AS flights FROM x WHERE CREW_ID IS NOT NULL "
    "GROUP BY CUBE (BASE, EQUIPMENT, BID_DATE)"
)


def roster_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """From when until when each row of the strict roster held, so that any past roster can be read back."""
    return H.roster_history(*sources(spark, data_dir, "flight_history", "flight_leg", "master_pairing"), STRICT)


def crew_swap_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which seats one person's leaving emptied in turn, and who took the last one."""
    return swap_chains(K.seat_holdings(load(spark, data_dir, "master_pairing")))


CREW_SWAP_CHAINS_SQL = (
    f"WITH RECURSIVE {HOLDINGS_CTE}, s AS (SELECT *, row_number() OVER (ORDER BY {', '.join(c + ' NULLS FIRST' for c in _SEAT)}, CREW_ID, held_from) AS n "
    "FROM h WHERE PAIRING_POSITION IN ('CA', 'FO', 'RO')), "
    "ev AS (SELECT * FROM (SELECT *, held_to AS moment, 1 AS taken FROM s UNION ALL SELECT *, held_from, 2 FROM s) WHERE moment IS NOT NULL), "
    "le AS (SELECT n, taken, lead(taken) OVER w AS t2, lead(n) OVER w AS n2 FROM ev "
    f"WINDOW w AS (PARTITION BY {', '.join(_SEAT)} ORDER BY moment, taken, n)), "
    "nt AS (SELECT *, row_number() OVER (PARTITION BY CREW_ID, PAIRING_DATE, moment, taken ORDER BY n) AS nth FROM ev), "
    "li AS (SELECT le.n, CASE WHEN t2 = 2 THEN n2 END AS filler, (SELECT g.n FROM nt t JOIN nt g ON "
    f"{_same('t', 'g', 'CREW_ID', 'PAIRING_DATE', 'moment', 'nth')} AND t.taken = 2 AND g.taken = 1 WHERE t.n = le.n2 AND le.t2 = 2) AS following "
    "FROM le WHERE taken = 1), "
    "re AS (SELECT n AS origin, n AS node FROM li UNION SELECT re.origin, li.following FROM re JOIN li ON li.n = re.node WHERE li.following IS NOT NULL), "
    "ch AS (SELECT origin, count(*) AS reached, min(node) AS low, max(CASE WHEN li.following IS NULL THEN li.n END) AS tail FROM re JOIN li ON li.n = re.node GROUP BY origin) "
    f"SELECT {', '.join('s.' + c for c in _SEAT)}, s.CREW_ID, s.held_to AS left_at, CASE WHEN tail IS NULL THEN reached ELSE reached - 1 END AS moves, "
    "z.PAIRING_NO AS last_pairing_no, z.PAIRING_POSITION AS last_position, f.CREW_ID AS filled_by, tail IS NULL AS traded FROM ch "
    "JOIN s ON s.n = origin JOIN s z ON z.n = coalesce(tail, low) LEFT JOIN li ON li.n = tail LEFT JOIN s f ON f.n = li.filler "
    "WHERE CASE WHEN tail IS NULL THEN origin = low ELSE origin NOT IN (SELECT following FROM li WHERE following IS NOT NULL) END"
)
