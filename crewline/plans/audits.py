"""Audits and reports over the sources and the roster.

They only read and report; nothing here changes a table. Group sizes are computed with grouped
aggregates (partial counts combine before the shuffle) and joined back where rows must be kept,
so a very large flight or seat never has to be sorted inside one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from crewline.functions.expressions import not_in_list, seconds_of_day, stamp_key, valid_padded_time
from crewline.operators.joins import join_anti, join_first_match, join_null_safe
from crewline.operators.sequence import global_row_numbers, with_previous
from crewline.operators.versions import latest_then_filter
from crewline.plans.rules import DROP_CODES, EXCLUDED_CREW_IDS, ROSTER_MATCH_KEY, SEAT, SINGLE_SEATS

PILOT_FLIGHT_KEY = ("FLIGHT_DATE", "FLIGHT_NO", "DEPARTING_CITY", "ARRIVAL_CITY", "SCHED_DEPARTURE_TIME",
                    "SCHED_ARRIVAL_TIME")
COMPLEMENT_KEY = ("FLIGHT_DATE", "FLIGHT_NO", "DEPARTING_CITY", "ARRIVAL_CITY", "SCHED_DEPARTURE_TIME")
MATCH_KEY = ("FLIGHT_NO", "DEPARTING_CITY", "ARRIVAL_CITY", "SCHED_DEPARTURE_DATE", "SCHED_ARRIVAL_DATE")
PERSON_SEAT = (*SEAT, "CREW_ID")


def pilot_rows_per_flight(roster: DataFrame) -> DataFrame:
    """Every pilot (``P``) row with the number of pilot rows on its flight and its pairing."""
    pilots = roster.where(F.col("CREW_INDICATOR") == F.lit("P")).select(*PILOT_FLIGHT_KEY, "PAIRING_NO")
    counts = pilots.groupBy(*PILOT_FLIGHT_KEY).agg(F.count(F.lit(1)).alias("n"))
    return join_null_safe(pilots, counts, list(PILOT_FLIGHT_KEY)).select(*PILOT_FLIGHT_KEY, "n", "PAIRING_NO")


def single_pilot_audit(roster: DataFrame) -> DataFrame:
    """Flights that carry exactly one pilot row; a flight without pilots never appears."""
    return pilot_rows_per_flight(roster).where(F.col("n") <= 1)


def dropped_assignments(master_history: DataFrame, codes: Sequence[str] = DROP_CODES) -> DataFrame:
    """Assignments (person, position, pairing date) whose newest transaction is a drop code."""
    return latest_then_filter(master_history, ["CREW_ID", "PAIRING_POSITION", "PAIRING_DATE"],
                              F.col("TRANSACTION_CODE").isin(list(codes)))


def false_active_audit(drops: DataFrame, roster: DataFrame) -> DataFrame:
    """Dropped assignments still on the roster: one row per seat and person, nothing removed."""
    j = join_first_match(drops, roster, list(PERSON_SEAT), [F.col("src_seq").asc()],
                         [F.col(c).asc_nulls_first() for c in roster.columns], suffixes=("_drop", "_roster"))

    def pick(name: str, side: str) -> str:
        return f"{name}_{side}" if f"{name}_{side}" in j.columns else name

    return j.select(*PERSON_SEAT, F.col(pick("TRANSACTION_CODE", "drop")).alias("TRANSACTION_CODE"),
                    F.col(pick("UPDATE_DATE", "drop")).alias("UPDATE_DATE"),
                    F.col(pick("UPDATE_TIME", "drop")).alias("UPDATE_TIME"),
                    F.col(pick("FLIGHT_NO", "roster")).alias("FLIGHT_NO"),
                    F.col(pick("FLIGHT_DATE", "roster")).alias("FLIGHT_DATE"))


def double_booked_seats(assignments: DataFrame, single_seats: Sequence[str] = SINGLE_SEATS) -> DataFrame:
    """Single seats that two or more people (a missing ID counts as one) still hold actively, with
    the holders carrying the seat's newest stamp.

    People are first reduced to one row per seat with their newest stamp, so the per-seat step
    sees one row per holder.
    """
    singles = assignments.where(F.col("PAIRING_POSITION").isin(list(single_seats)))
    holders = singles.groupBy(*SEAT, "CREW_ID").agg(F.max(stamp_key()).alias("sk"))
    per_seat = holders.groupBy(*SEAT).agg(F.count(F.lit(1)).alias("holders"), F.max("sk").alias("top"))
    tagged = join_null_safe(holders, per_seat, list(SEAT))
    return (tagged.groupBy(*SEAT)
            .agg(F.first("holders").alias("holders"),
                 F.array_sort(F.collect_set(F.when(F.col("sk") == F.col("top"), F.col("CREW_ID")))).alias("newest_crew"))
            .where(F.col("holders") >= 2))


def unstaffed_seats(matched: DataFrame, assignments: DataFrame,
                    excluded: Sequence[str] = EXCLUDED_CREW_IDS) -> DataFrame:
    """Seats on flown legs that no eligible active assignment (a real, non-placeholder person) covers."""
    seats = matched.groupBy(*SEAT).agg(F.count_distinct("src_seq_y").alias("legs"),
                                       F.min("SCHED_DEPARTURE_DATE").alias("first_departure"))
    staffed = assignments.where(F.col("CREW_ID").isNotNull() & not_in_list("CREW_ID", excluded)).select(*SEAT)
    return join_anti(seats, staffed, list(SEAT))


def unmatched_legs(legs: DataFrame, flights: DataFrame) -> DataFrame:
    """Operating legs that no current flight matches exactly, so they never reach the roster."""
    cols = ["src_seq", "PAIRING_NO", "PAIRING_DATE", "PAIRING_POSITION", *MATCH_KEY]
    return join_anti(legs.select(*cols), flights.select(*MATCH_KEY), list(MATCH_KEY))


def pairing_date_bounds(flight_leg: DataFrame):
    """The smallest and largest pairing date of the legs (one aggregate row)."""
    row = flight_leg.agg(F.min("PAIRING_DATE").alias("lo"), F.max("PAIRING_DATE").alias("hi")).first()
    return row["lo"], row["hi"]


def stale_roster_rows(stored: DataFrame, current: DataFrame, lo, hi) -> DataFrame:
    """Stored roster rows in the pairing-date range ``[lo, hi]`` whose key the current roster no
    longer produces (for example replaced crew). Report only."""
    if lo is None or hi is None:
        return stored.limit(0)
    in_range = stored.where(F.col("PAIRING_DATE").between(F.lit(lo), F.lit(hi)))
    return join_anti(in_range, current.select(*ROSTER_MATCH_KEY), list(ROSTER_MATCH_KEY))


def roster_rule_diff(loose: DataFrame, strict: DataFrame) -> DataFrame:
    """Roster keys produced by only one of two rule sets, labelled ``loose_only`` or ``strict_only``.

    Both key sets go through one aggregate: a key seen on one side only has equal side bounds.
    """
    keys = ["PAIRING_NO", "PAIRING_DATE", "PAIRING_POSITION", "DEPARTING_CITY", "ARRIVAL_CITY", "FLIGHT_NO",
            "FLIGHT_DATE", "SCHED_DEPARTURE_DATE", "SCHED_ARRIVAL_DATE", "CREW_ID", "CREW_INDICATOR"]
    both = (loose.select(*keys, F.lit(1).alias("__side"))
            .unionByName(strict.select(*keys, F.lit(2).alias("__side"))))
    sides = both.groupBy(*keys).agg(F.min("__side").alias("lo"), F.max("__side").alias("hi"))
    return (sides.where(F.col("lo") == F.col("hi"))
            .select(*keys, F.when(F.col("lo") == 1, "loose_only").otherwise("strict_only").alias("side")))


def flight_crew_complement(roster: DataFrame) -> DataFrame:
    """Distinct pilots and cabin crew, and roster rows, per rostered flight.

    Rows are first combined per flight, indicator and person, so each person is one row in the
    final per-flight step.
    """
    per_person = roster.groupBy(*COMPLEMENT_KEY, "CREW_INDICATOR", "CREW_ID").agg(F.count(F.lit(1)).alias("r"))
    known = F.col("CREW_ID").isNotNull()
    return per_person.groupBy(*COMPLEMENT_KEY).agg(
        F.count(F.when(known & (F.col("CREW_INDICATOR") == "P"), 1)).alias("pilots"),
        F.count(F.when(known & (F.col("CREW_INDICATOR") == "FA"), 1)).alias("cabin"),
        F.sum("r").cast("bigint").alias("rows"))


def crew_daily_legs(roster: DataFrame) -> DataFrame:
    """Rostered legs and distinct pairings per person per departure day."""
    return (roster.where(F.col("CREW_ID").isNotNull())
            .groupBy("CREW_ID", "SCHED_DEPARTURE_DATE")
            .agg(F.count(F.lit(1)).alias("legs"), F.count_distinct("PAIRING_NO").alias("pairings")))


def base_conflicts(master_schedule: DataFrame) -> DataFrame:
    """People with two or more distinct bases in one bid month, with the bases sorted."""
    return (master_schedule.where(F.col("BASE").isNotNull())
            .groupBy("CREW_ID", "BID_DATE")
            .agg(F.count_distinct("BASE").alias("n_bases"), F.array_sort(F.collect_set("BASE")).alias("bases"))
            .where(F.col("n_bases") >= 2))


def retimed_flights(flights: DataFrame) -> DataFrame:
    """Segments whose current versions carry more than one departure time (a missing time counts)."""
    t = F.col("SCHED_DEPARTURE_TIME")
    return (flights.groupBy("FLIGHT_NO", "FLIGHT_DATE", "DEPARTING_CITY", "ARRIVAL_CITY")
            .agg((F.count_distinct(t) + F.max(t.isNull().cast("int"))).cast("bigint").alias("n_times"),
                 F.min(t).alias("first_time"), F.max(t).alias("last_time"))
            .where(F.col("n_times") >= 2))


def late_correction_report(flight_history: DataFrame, back: int = 3) -> DataFrame:
    """Flight versions updated more than ``back`` days after the flight date: a rolling window
    that looks back ``back`` days never reads them."""
    late = F.col("UPDATE_DATE") > F.date_add(F.col("FLIGHT_DATE"), back)
    return flight_history.where(late).select(
        "src_seq", "FLIGHT_NO", "FLIGHT_DATE", "DEPARTING_CITY", "ARRIVAL_CITY", "SCHED_DEPARTURE_TIME_RAW",
        "SEGMENT_STATUS", "UPDATE_DATE", "UPDATE_TIME",
        F.datediff("UPDATE_DATE", "FLIGHT_DATE").cast("int").alias("days_late"))


def malformed_times(flight_leg: DataFrame) -> DataFrame:
    """Leg versions whose departure time is present but not exactly ``HH:mm:ss``."""
    t = F.col("SCHED_DEPARTURE_TIME")
    return flight_leg.where(t.isNotNull() & ~valid_padded_time(t)).select(
        "src_seq", "PAIRING_NO", "PAIRING_DATE", "PAIRING_POSITION", "SCHED_DEPARTURE_TIME")


def duplicate_version_report(master_pairing: DataFrame) -> DataFrame:
    """Groups of assignment rows equal in every column but ``src_seq``, with their size."""
    content = [c for c in master_pairing.columns if c != "src_seq"]
    return (master_pairing.groupBy(*content)
            .agg(F.min("src_seq").alias("first_seq"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select("first_seq", "copies", "CREW_ID", "PAIRING_NO", "PAIRING_DATE", "PAIRING_POSITION"))


S, D, I, L = "string", "date", "int", "bigint"
# Columns and types the roster jobs expect in each source.
EXPECTED_SCHEMAS: Mapping[str, Sequence[tuple[str, str]]] = {
    "flight_history": [
        ("src_seq", L), ("FLIGHT_NO", S), ("FLIGHT_DATE", D), ("DEPARTING_CITY", S), ("ARRIVAL_CITY", S),
        ("SCHED_DEPARTURE_TIME_RAW", S), ("SCHED_DEPARTURE_DATE", D), ("SCHED_ARRIVAL_DATE", D),
        ("SCHED_ARRIVAL_TIME", S), ("SCHED_DEPARTURE_GMT_VAR", I), ("SCHED_ARRIVAL_GMT_VAR", I),
        ("SEGMENT_STATUS", S), ("EQUIPMENT", S), ("EQUIPMENT_CODE", S), ("FIN_NO", S), ("CREW_INDICATOR", S),
        ("UPDATED_BY", S), ("UPDATE_DATE", D), ("UPDATE_TIME", S), ("REMARKS", S)],
    "flight_leg": [
        ("src_seq", L), ("PAIRING_NO", S), ("PAIRING_DATE", D), ("PAIRING_POSITION", S), ("FLIGHT_NO", S),
        ("FLIGHT_DATE", D), ("DEPARTING_CITY", S), ("ARRIVAL_CITY", S), ("SCHED_DEPARTURE_DATE", D),
        ("SCHED_DEPARTURE_TIME", S), ("SCHED_ARRIVAL_DATE", D), ("SCHED_ARRIVAL_TIME", S),
        ("SCHED_DEPARTURE_GMT_VAR", I), ("SCHED_ARRIVAL_GMT_VAR", I), ("CREW_INDICATOR", S), ("DEADHEAD", S),
        ("UNIQUE_ID", S), ("UPDATED_BY", S), ("UPDATE_DATE", D), ("UPDATE_TIME", S)],
    "master_pairing": [
        ("src_seq", L), ("CREW_ID", S), ("PAIRING_DATE", D), ("PAIRING_NO", S), ("PAIRING_POSITION", S),
        ("PAIRING_STATUS", S), ("CREW_INDICATOR", S), ("BID_PERIOD", S), ("UPDATED_BY", S), ("UPDATE_DATE", D),
        ("UPDATE_TIME", S)],
    "master_schedule": [("src_seq", L), ("CREW_ID", S), ("BID_DATE", S), ("BASE", S)],
    "master_history": [
        ("src_seq", L), ("CREW_INDICATOR", S), ("CREW_ID", S), ("BID_PERIOD", S), ("TRANSACTION_CODE", S),
        ("PAIRING_NO", S), ("PAIRING_DATE", D), ("TO_DATE", D), ("PAIRING_POSITION", S), ("PRIOR_TXN_CODE", S),
        ("UPDATE_DATE", D), ("UPDATE_TIME", S)],
    "roster": [
        ("PAIRING_NO", S), ("PAIRING_DATE", D), ("PAIRING_POSITION", S), ("FLIGHT_NO", S), ("FLIGHT_DATE", D),
        ("DEPARTING_CITY", S), ("ARRIVAL_CITY", S), ("SCHED_DEPARTURE_DATE", D), ("SCHED_DEPARTURE_TIME", S),
        ("SCHED_ARRIVAL_DATE", D), ("SCHED_ARRIVAL_TIME", S), ("EQUIPMENT", S), ("FIN_NO", S), ("BASE", S),
        ("CREW_ID", S), ("CREW_INDICATOR", S), ("shed_dept_hour", I), ("BID_DATE", S)],
}

VALIDATION_SCHEMA = StructType([StructField("table_name", StringType()), StructField("column_name", StringType()),
                                StructField("present", BooleanType()), StructField("type_ok", BooleanType())])


def schema_findings(tables: Mapping[str, DataFrame],
                    expected: Mapping[str, Sequence[tuple[str, str]]] = EXPECTED_SCHEMAS) -> list[tuple]:
    """(table, column, present, type_ok) for every expected column; reads schemas, not rows."""
    out = []
    for table, cols in expected.items():
        have = {f.name: f.dataType.simpleString() for f in tables[table].schema.fields} if table in tables else {}
        for name, typ in cols:
            out.append((table, name, name in have, have.get(name) == typ))
    return out


def source_schema_validation(spark: SparkSession, tables: Mapping[str, DataFrame],
                             expected: Mapping[str, Sequence[tuple[str, str]]] = EXPECTED_SCHEMAS) -> DataFrame:
    return spark.createDataFrame(schema_findings(tables, expected), VALIDATION_SCHEMA)


class SourceSchemaError(ValueError):
    """A source lacks a column the roster jobs need, or has it with another type."""


def require_source_schemas(tables: Mapping[str, DataFrame],
                           expected: Mapping[str, Sequence[tuple[str, str]]] = EXPECTED_SCHEMAS) -> None:
    """Stop before any work when a given source lacks an expected column or has the wrong type."""
    subset = {t: cols for t, cols in expected.items() if t in tables}
    bad = [f"{t}.{c} ({'wrong type' if p else 'missing'})" for t, c, p, ok in schema_findings(tables, subset) if not ok]
    if bad:
        raise SourceSchemaError("sources do not match the roster jobs: " + ", ".join(bad))


DRIFT_COLUMNS = ("SCHED_DEPARTURE_TIME", "SCHED_ARRIVAL_TIME", "EQUIPMENT", "FIN_NO", "shed_dept_hour")


def roster_value_drift(stored: DataFrame, current: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS) -> DataFrame:
    """Stored roster keys the current roster still produces, with schedule or aircraft values that
    changed since the row was loaded (an insert-only load never updates them).

    Each side is cut to one row per key first (the first in its own column order), so the
    comparison cannot fan out. Output: the key, then ``<column>_stored`` and ``<column>_current``
    for every compared column; only keys where some pair differs (null equal to null) appear.
    """
    keys = list(ROSTER_MATCH_KEY)
    shared = [c for c in columns if c in stored.columns and c in current.columns]
    old = stored.select(*keys, *shared)
    new = current.select(*keys, *shared)
    j = join_first_match(old, new, keys, [F.col(c).asc_nulls_first() for c in old.columns],
                         [F.col(c).asc_nulls_first() for c in new.columns], suffixes=("_stored", "_current"))
    changed = None
    for c in shared:
        diff = ~F.col(f"{c}_stored").eqNullSafe(F.col(f"{c}_current"))
        changed = diff if changed is None else changed | diff
    pairs = [F.col(f"{c}_{side}") for c in shared for side in ("stored", "current")]
    return j.where(changed if changed is not None else F.lit(False)).select(*keys, *pairs)


def pairing_base_mismatch(roster: DataFrame) -> DataFrame:
    """Trips whose first rostered leg does not leave from any of the person's bases.

    ``roster`` carries ``BASE`` (as ``roster_with_base`` gives it; a person with two bases has two
    rows per leg). Per pairing, pairing date and person the first leg is the earliest scheduled
    departure (date, then time of day, then flight number and city, missing values last), found with
    one grouped minimum; the bases are the distinct non-missing ``BASE`` values. Rows without a crew
    ID belong to no one and are skipped. Only trips with at least one known base appear.
    """
    trip = ["PAIRING_NO", "PAIRING_DATE", "CREW_ID"]
    parts = {"SCHED_DEPARTURE_DATE": F.col("SCHED_DEPARTURE_DATE"), "seconds": seconds_of_day("SCHED_DEPARTURE_TIME"),
             **{c: F.col(c) for c in ("SCHED_DEPARTURE_TIME", "FLIGHT_NO", "DEPARTING_CITY")}}
    first = F.struct(*[x for name, c in parts.items() for x in (c.isNull().alias(f"{name}_missing"), c.alias(name))])
    per_trip = roster.where(F.col("CREW_ID").isNotNull()).groupBy(*trip).agg(F.min(first).alias("first"),
                                         F.array_sort(F.collect_set("BASE")).alias("bases"))
    city = F.col("first.DEPARTING_CITY")
    return (per_trip.where((F.size("bases") > 0) & ~F.coalesce(F.array_contains("bases", city), F.lit(False)))
            .select(*trip, F.col("first.SCHED_DEPARTURE_DATE").alias("first_departure_date"),
                    F.col("first.SCHED_DEPARTURE_TIME").alias("first_departure_time"),
                    city.alias("first_departing_city"), "bases"))


TRIP = ("PAIRING_NO", "PAIRING_DATE", "CREW_ID")
LEG_ORDER = ("SCHED_DEPARTURE_DATE", "SCHED_DEPARTURE_TIME", "FLIGHT_NO", "DEPARTING_CITY", "ARRIVAL_CITY")


def leg_order(*more: str) -> list[Column]:
    """Legs by scheduled departure date and time of day; the time's text, the other columns of
    ``LEG_ORDER`` and ``more`` break ties. Missing values and malformed times come last."""
    day, *rest = [F.col(c).asc_nulls_last() for c in (*LEG_ORDER, *more)]
    return [day, seconds_of_day("SCHED_DEPARTURE_TIME").asc_nulls_last(), *rest]


def pairing_continuity_breaks(roster: DataFrame) -> DataFrame:
    """Legs of a trip that do not leave from the city where the person's previous leg arrived.

    A trip is one person's legs on one pairing and pairing date; rows without a crew ID belong to
    no one and are skipped. Repeated roster rows of one leg count once. Legs follow each other by
    scheduled departure date, then time of day, flight number and cities (missing values
    last). The previous leg comes from ``with_previous``, which never sorts a whole trip in one
    task. A missing city differs from a known one. Output: the trip, the previous leg's flight,
    departure date and arrival city, then the leg's flight, departure date, time and city.
    """
    legs = roster.where(F.col("CREW_ID").isNotNull()).select(*TRIP, *LEG_ORDER).distinct()
    chained = with_previous(legs, list(TRIP), leg_order(), ["FLIGHT_NO", "SCHED_DEPARTURE_DATE", "ARRIVAL_CITY"])
    broken = F.col("prev_exists") & ~F.col("prev_ARRIVAL_CITY").eqNullSafe(F.col("DEPARTING_CITY"))
    return chained.where(broken).select(
        *TRIP, F.col("prev_FLIGHT_NO").alias("previous_flight_no"),
        F.col("prev_SCHED_DEPARTURE_DATE").alias("previous_departure_date"),
        F.col("prev_ARRIVAL_CITY").alias("previous_arrival_city"), "FLIGHT_NO", "SCHED_DEPARTURE_DATE",
        "SCHED_DEPARTURE_TIME", "DEPARTING_CITY")


def short_connections(roster: DataFrame, min_minutes: int = 30) -> DataFrame:
    """Consecutive legs of a trip that connect at one airport with less than ``min_minutes`` between
    the scheduled arrival and the next scheduled departure; overlaps show as negative minutes.

    Legs follow each other as in ``pairing_continuity_breaks`` (arrival date and time break the
    remaining ties); repeated roster rows of one leg count once. Both times are local times of the
    same airport, so their difference needs no time zone. Only legs that leave from the known city
    where the previous leg arrived, with both times valid, are judged.
    """
    arrival = ("SCHED_ARRIVAL_DATE", "SCHED_ARRIVAL_TIME")
    legs = roster.where(F.col("CREW_ID").isNotNull()).select(*TRIP, *LEG_ORDER, *arrival).distinct()
    chained = with_previous(legs, list(TRIP), leg_order(*arrival), ["FLIGHT_NO", "ARRIVAL_CITY", *arrival])
    seconds = (F.datediff("SCHED_DEPARTURE_DATE", "prev_SCHED_ARRIVAL_DATE") * 86400
               + seconds_of_day("SCHED_DEPARTURE_TIME") - seconds_of_day("prev_SCHED_ARRIVAL_TIME"))
    minutes = seconds / F.lit(60.0)
    connected = F.col("prev_exists") & (F.col("prev_ARRIVAL_CITY") == F.col("DEPARTING_CITY"))
    return (chained.where(connected).withColumn("connection_minutes", minutes)
            .where(F.col("connection_minutes") < F.lit(float(min_minutes)))
            .select(*TRIP, F.col("prev_FLIGHT_NO").alias("previous_flight_no"),
                    F.col("prev_SCHED_ARRIVAL_DATE").alias("previous_arrival_date"),
                    F.col("prev_SCHED_ARRIVAL_TIME").alias("previous_arrival_time"),
                    F.col("DEPARTING_CITY").alias("connection_city"), "FLIGHT_NO", "SCHED_DEPARTURE_DATE",
                    "SCHED_DEPARTURE_TIME", "connection_minutes"))


def duty_streaks(roster: DataFrame, min_days: int = 1) -> DataFrame:
    """Runs of consecutive calendar days on which a person has rostered legs, of at least
    ``min_days`` days: the person, the first and last day and the number of days.

    A duty day is a leg's scheduled departure date; rows without a crew ID or date are skipped.
    The distinct (person, day) rows are numbered in that order across the whole table; inside a
    run the day number minus the row number is constant, so one grouped aggregate on the person and
    that difference gives every run, with partial aggregation before the shuffle.
    """
    days = (roster.where(F.col("CREW_ID").isNotNull() & F.col("SCHED_DEPARTURE_DATE").isNotNull())
            .select("CREW_ID", F.col("SCHED_DEPARTURE_DATE").alias("duty_day")).distinct())
    numbered = global_row_numbers(days, [F.col("CREW_ID").asc(), F.col("duty_day").asc()], "n")
    run = (F.datediff("duty_day", F.lit("1970-01-01").cast("date")).cast("bigint") - F.col("n")).alias("run")
    return (numbered.groupBy("CREW_ID", run)
            .agg(F.min("duty_day").alias("first_day"), F.max("duty_day").alias("last_day"),
                 F.count(F.lit(1)).alias("days"))
            .where(F.col("days") >= F.lit(min_days))
            .select("CREW_ID", "first_day", "last_day", "days"))
