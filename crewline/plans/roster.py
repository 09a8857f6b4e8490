"""Roster stages: from the three versioned sources to "who operates which flight, in which seat".

Each stage is a function from DataFrames to a DataFrame and only declares the plan; Spark decides
how to run it. Every stage takes an optional ``scope``: extra key columns that are prepended to
every version key, join key and de-duplication key. With ``scope=()`` a stage works on one load;
with ``scope=("run_date",)`` the same plan computes many independent loads side by side in one
job (see ``crewline.plans.loads.backfill``).

Shuffle shape of the crew part (``crew_on_flights`` to ``crew_roster``): the null-safe join on the
seat is followed by one explicit repartition on seat, city pair and departure date. The three
later windows all group by supersets of those columns, so they reuse that one exchange instead of
adding three. The partitioning is finer than the seat, so a reserve pairing present on every date
still spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewline.functions.expressions import case_label, hour_of_day, month_label, newest_first, not_in_list, stamp_key
from crewline.operators.columns import helper_name, rename_columns, require_columns
from crewline.operators.joins import join_left_lookup, join_null_safe
from crewline.operators.versions import conditional_latest, first_per_key
from crewline.plans.rules import CITIES, LOOSE, SEAT, RosterRules

FLIGHT_KEY = ("FLIGHT_NO", "FLIGHT_DATE", *CITIES, "SCHED_DEPARTURE_TIME")
LEG_KEY = (*SEAT, *CITIES, "SCHED_DEPARTURE_DATE", "shed_dept_hour")
MATCH_KEY = ("FLIGHT_NO", *CITIES, "SCHED_DEPARTURE_DATE", "SCHED_ARRIVAL_DATE")
ASSIGNMENT_KEY = ("CREW_ID", "PAIRING_DATE")
CREW_LEG = (*SEAT, *CITIES, "SCHED_DEPARTURE_DATE")
CREW_DEDUP_KEY = (*CREW_LEG, "SCHED_DEPARTURE_TIME_x", "CREW_ID")
FLEET_GROUP_KEY = (*CREW_LEG, "SCHED_DEPARTURE_TIME_x")
ROSTER_DEDUP_KEY = (*CREW_LEG, "CREW_ID", "FLIGHT_NO", "FLIGHT_DATE_x")
JOIN_ORDER = ("src_seq_x", "src_seq_y", "src_seq")

# Output layout of the roster: (output name, column of the crew rows it comes from). The flight
# date and crew indicator come from the leg, the scheduled times and aircraft from the flight.
ROSTER_LAYOUT = (
    ("PAIRING_NO", "PAIRING_NO"),
    ("PAIRING_DATE", "PAIRING_DATE"),
    ("PAIRING_POSITION", "PAIRING_POSITION"),
    ("FLIGHT_NO", "FLIGHT_NO"),
    ("FLIGHT_DATE", "FLIGHT_DATE_y"),
    ("DEPARTING_CITY", "DEPARTING_CITY"),
    ("ARRIVAL_CITY", "ARRIVAL_CITY"),
    ("SCHED_DEPARTURE_DATE", "SCHED_DEPARTURE_DATE"),
    ("SCHED_DEPARTURE_TIME", "SCHED_DEPARTURE_TIME_x"),
    ("SCHED_ARRIVAL_DATE", "SCHED_ARRIVAL_DATE"),
    ("SCHED_ARRIVAL_TIME", "SCHED_ARRIVAL_TIME_x"),
    ("EQUIPMENT", "EQUIPMENT"),
    ("EQUIPMENT_CODE", "EQUIPMENT_CODE"),
    ("FIN_NO", "FIN_NO"),
    ("CREW_ID", "CREW_ID"),
    ("CREW_INDICATOR", "CREW_INDICATOR_y"),
    ("shed_dept_hour", "shed_dept_hour"),
    ("SCHED_DEPARTURE_GMT_VAR", "SCHED_DEPARTURE_GMT_VAR_x"),
    ("SCHED_ARRIVAL_GMT_VAR", "SCHED_ARRIVAL_GMT_VAR_x"),
)
# What the roster needs of the crew rows.
ROSTER_COLUMNS = {*CREW_DEDUP_KEY, *ROSTER_DEDUP_KEY, *JOIN_ORDER, *(source for _, source in ROSTER_LAYOUT)}
# Left out where the roster gets its bases instead.
HOUR_AND_OFFSETS = ("shed_dept_hour", "SCHED_DEPARTURE_GMT_VAR", "SCHED_ARRIVAL_GMT_VAR")


def _k(scope: Sequence[str], keys: Sequence[str]) -> list[str]:
    return [*scope, *keys]


def _order(*names: str):
    return [F.col(n).asc() for n in names]


def current_flights(flight_history: DataFrame, rules: RosterRules = LOOSE, scope: Sequence[str] = ()) -> DataFrame:
    """One newest active version per flight segment.

    The departure time column is renamed ``SCHED_DEPARTURE_TIME`` in place. The status test comes
    before recency, so a newer cancelled or deleted version does not remove the segment. Among the
    newest rows the earliest arrival (``src_seq``) wins.
    """
    df = rename_columns(flight_history, {"SCHED_DEPARTURE_TIME_RAW": "SCHED_DEPARTURE_TIME"})
    active = df.where(F.col("SEGMENT_STATUS") == F.lit(rules.flight_status))
    return first_per_key(active, _k(scope, FLIGHT_KEY), [*newest_first(), F.col("src_seq").asc()])


def with_departure_hour(flight_leg: DataFrame) -> DataFrame:
    """The legs with ``shed_dept_hour``, the hour of the scheduled departure time (null if malformed)."""
    return flight_leg.withColumn("shed_dept_hour", hour_of_day("SCHED_DEPARTURE_TIME"))


def _operating(rules: RosterRules):
    if rules.deadhead == "strict":
        return F.col("DEADHEAD").isNull()
    return F.coalesce(F.col("DEADHEAD"), F.lit("C")) == F.lit("C")


def newest_legs(flight_leg: DataFrame, operating: str, rules: RosterRules = LOOSE, scope: Sequence[str] = ()) -> DataFrame:
    """One newest version per seat leg and departure hour; column ``operating`` tells if the crew operates it.

    Among the newest versions an operating one wins over a tied deadhead, then the earliest arrival.
    """
    legs = with_departure_hour(flight_leg).withColumn(operating, _operating(rules))
    return first_per_key(legs, _k(scope, LEG_KEY), [*newest_first(), F.col(operating).desc(), F.col("src_seq").asc()])


def operating_legs(flight_leg: DataFrame, rules: RosterRules = LOOSE, scope: Sequence[str] = ()) -> DataFrame:
    """One newest operating version per seat leg and departure hour.

    Recency counts every version, deadhead or not, so a newer deadhead version removes the leg: the key
    survives only if its newest row is operating. In loose mode a missing marker is written ``C``.
    """
    ok = helper_name(flight_leg, "operating")
    out = newest_legs(flight_leg, ok, rules, scope).where(F.col(ok)).drop(ok)
    if rules.deadhead == "loose":
        out = out.withColumn("DEADHEAD", F.coalesce(F.col("DEADHEAD"), F.lit("C")))
    return out


def deadhead_legs(flight_leg: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Current leg versions in which the crew rides as passengers (marker present and not ``C``).

    Same key and recency as ``operating_legs``; of a key's newest rows the deadhead ones are kept
    and the earliest arrival among them wins (one window, as in ``operating_legs``).
    """
    legs = with_departure_hour(flight_leg)
    dh = helper_name(legs, "deadhead")
    marked = legs.withColumn(dh, F.col("DEADHEAD").isNotNull() & (F.col("DEADHEAD") != F.lit("C")))
    first = first_per_key(marked, _k(scope, LEG_KEY), [*newest_first(), F.col(dh).desc(), F.col("src_seq").asc()])
    return first.where(F.col(dh)).drop(dh)


def flight_legs_matched(flights: DataFrame, legs: DataFrame, scope: Sequence[str] = (),
                        join_hint: str | None = None) -> DataFrame:
    """Each current flight paired with the operating legs that fly it (many-to-many).

    The match is on flight number, city pair and scheduled departure and arrival dates, null equal
    to null; the departure time is not compared. Shared non-key names get ``_x`` (flight) and
    ``_y`` (leg).
    """
    return join_null_safe(flights, legs, _k(scope, MATCH_KEY), "inner", hint=join_hint)


def newest_assignments(master_pairing: DataFrame, rules: RosterRules = LOOSE, scope: Sequence[str] = ()) -> DataFrame:
    """Each person's newest assignment rows per pairing date, whatever their status. Ties are all kept.

    Open seats, which have no crew ID, are one person here, and they can be very many on one date. Their newest
    stamp is found by a narrow aggregate, one row for each date. The table itself is ranked in one pass, in which
    each bucket of a date's open seats stands for a person; of their newest rows those with the date's stamp stay.
    """
    date, top = [*scope, "PAIRING_DATE"], helper_name(master_pairing, "top")
    bucket, rank = helper_name(master_pairing, "bucket"), helper_name(master_pairing, "rank")
    is_open, stamp = F.col("CREW_ID").isNull(), stamp_key()
    spread = F.when(is_open, F.pmod(F.xxhash64("src_seq"), F.lit(rules.open_seat_buckets)))
    person = Window.partitionBy(*_k(scope, ASSIGNMENT_KEY), bucket).orderBy(*newest_first())
    ranked = master_pairing.withColumn(bucket, spread).withColumn(rank, F.rank().over(person)).where(F.col(rank) == 1)
    newest = master_pairing.where(is_open).groupBy(*date).agg(F.max(stamp).alias(top)).select(
        *[F.col(c).alias(f"{top}_{i}") for i, c in enumerate(date)], top)
    # At most a row for each calendar date (and run date), so it can go to every task.
    same = [ranked[c].eqNullSafe(newest[f"{top}_{i}"]) for i, c in enumerate(date)]
    joined = ranked.join(F.broadcast(newest), same, "left")
    return joined.where(~is_open | (stamp == F.col(top))).select(*[ranked[c] for c in master_pairing.columns])


def active_assignments(master_pairing: DataFrame, rules: RosterRules = LOOSE, scope: Sequence[str] = ()) -> DataFrame:
    """Each person's newest assignment rows per pairing date, kept only when active.

    A newer inactive row removes the person's older active rows for that date.
    """
    return newest_assignments(master_pairing, rules, scope).where(F.col("PAIRING_STATUS") == F.lit(rules.active_status))


def seat_locked_assignments(assignments: DataFrame, rules: RosterRules = LOOSE,
                            scope: Sequence[str] = ()) -> DataFrame:
    """Strict seat rule: the newest holders of each single seat, every holder of a shared seat,
    nothing for any other position (null included)."""
    pos = F.col("PAIRING_POSITION")
    return conditional_latest(assignments, _k(scope, SEAT), pos.isin(list(rules.single_seats)),
                              pos.isin(list(rules.shared_seats)), told_apart_by=["src_seq"])


def eligible_assignments(master_pairing: DataFrame, rules: RosterRules = LOOSE, scope: Sequence[str] = ()) -> DataFrame:
    """Assignments the rules let onto the roster: active ones, seat-locked when the rules say so."""
    active = active_assignments(master_pairing, rules, scope)
    return seat_locked_assignments(active, rules, scope) if rules.seat_lock else active


def crew_candidates(matched: DataFrame, assignments: DataFrame, rules: RosterRules = LOOSE,
                    scope: Sequence[str] = (), join_hint: str | None = None) -> DataFrame:
    """People attached to matched legs by seat, placeholder crew removed; before de-duplication.

    The assignment's columns keep bare names, because nothing else carries them bare.
    """
    joined = join_null_safe(matched, assignments, _k(scope, SEAT), "inner", hint=join_hint)
    return joined.where(not_in_list("CREW_ID", rules.excluded_crew))


def spread_by(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` shuffled on ``columns`` into as many partitions as ``spark.sql.shuffle.partitions`` says.

    If no number is named, adaptive execution merges partitions until each holds 64 MB of compressed rows. That is
    about a million crew rows, and every sort that follows in the same task would hold them in memory.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *[F.col(c) for c in columns])


def one_per_person_departure(candidates: DataFrame, scope: Sequence[str] = (), dealt: bool = False) -> DataFrame:
    """One row per person and seat leg departure: earliest flight, leg and assignment arrival.

    This is where the crew rows are repartitioned once, on seat, city pair and departure date, unless they are
    already ``dealt`` by these; the later windows of the chain reuse that partitioning.
    """
    spread = candidates if dealt else spread_by(candidates, _k(scope, CREW_LEG))
    return first_per_key(spread, _k(scope, CREW_DEDUP_KEY), _order(*JOIN_ORDER))


def crew_on_flights(matched: DataFrame, assignments: DataFrame, rules: RosterRules = LOOSE,
                    scope: Sequence[str] = (), join_hint: str | None = None) -> DataFrame:
    """People attached to matched legs by seat; placeholder crew removed; one row per person and
    seat leg departure (earliest flight, leg and assignment arrival first)."""
    return one_per_person_departure(crew_candidates(matched, assignments, rules, scope, join_hint), scope)


def fleet_class(rules: RosterRules = LOOSE):
    """1: pilot on the fleet type, 2: cabin crew on it, 3: anything else (nulls included)."""
    equip, ind = F.col("EQUIPMENT"), F.col("CREW_INDICATOR")
    return case_label([((equip == F.lit(rules.fleet)) & (ind == F.lit("P")), 1),
                       ((equip == F.lit(rules.fleet)) & (ind == F.lit("FA")), 2)], 3)


def fleet_seat_resolution(crewed: DataFrame, rules: RosterRules = LOOSE, scope: Sequence[str] = ()) -> DataFrame:
    """On the fleet type, only the newest-assigned pilots per seat leg stay; other rows pass.

    Recency is the assignment's update stamp, and the indicator is the assignment's. The newest stamp needs no order
    within a seat leg, so rows that come from ``one_per_person_departure`` are not sorted again.
    """
    top, pilot, stamp = helper_name(crewed, "top"), fleet_class(rules) == 1, stamp_key()
    seat_leg = Window.partitionBy(*_k(scope, FLEET_GROUP_KEY))
    return crewed.withColumn(top, F.max(F.when(pilot, stamp)).over(seat_leg)).where(~pilot | (stamp == F.col(top))).drop(top)


def crew_roster(resolved: DataFrame, scope: Sequence[str] = (), extra: Sequence[str] = (),
                with_hour: bool = True) -> DataFrame:
    """Collapse retimed duplicates (one row per seat leg, person, flight number and flight date)
    and lay the rows out as the roster. ``extra`` columns of the crew rows are carried after the
    layout, for later stages; the departure hour and the flight's GMT offsets can be left out."""
    one = first_per_key(resolved, _k(scope, ROSTER_DEDUP_KEY), _order(*JOIN_ORDER))
    layout = [(o, s) for o, s in ROSTER_LAYOUT if with_hour or o not in HOUR_AND_OFFSETS]
    return one.select(*[F.col(s) for s in scope], *[F.col(s).alias(o) for o, s in layout],
                      *[F.col(c) for c in extra])


def roster_from_sources(flight_history: DataFrame, flight_leg: DataFrame, master_pairing: DataFrame,
                        rules: RosterRules = LOOSE, scope: Sequence[str] = (), extra: Sequence[str] = (),
                        with_hour: bool = True, keep: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The whole chain: current flights, operating legs, match, eligible crew, fleet rule, layout.

    With a ``scope`` the inputs are usually rows repeated once per scope value (``explode``), which
    the optimizer does not count when it estimates sizes; the two joins are then pinned to
    sort-merge so that no repeated side is broadcast on an estimate that is too small.
    """
    return roster_from_current(current_flights(flight_history, rules, scope), operating_legs(flight_leg, rules, scope),
                               eligible_assignments(master_pairing, rules, scope), rules, scope, extra, with_hour, keep)


def roster_from_current(flights: DataFrame, legs: DataFrame, assignments: DataFrame, rules: RosterRules = LOOSE,
                        scope: Sequence[str] = (), extra: Sequence[str] = (), with_hour: bool = True,
                        keep: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The roster from sources that are already reduced to their current versions.

    ``keep`` gets the matched flights and legs, in the columns that the roster needs, and returns them as stored. A
    caller that computes the roster again while only assignments have changed can so match them once.
    """
    hint = "merge" if scope else None
    matched = flight_legs_matched(flights, legs, scope, hint)
    if keep is not None:
        matched = keep(matched.select(*[c for c in matched.columns if c in {*ROSTER_COLUMNS, *scope, *extra}]))
    crewed = crew_on_flights(matched, assignments, rules, scope, hint)
    return crew_roster(fleet_seat_resolution(crewed, rules, scope), scope, extra, with_hour)


def crew_base_by_month(master_schedule: DataFrame, lo: str | None = None, hi: str | None = None) -> DataFrame:
    """Distinct (CREW_ID, BID_DATE, BASE) over a ``yyyy-MM`` range compared as text, both ends
    inclusive. A person with two bases in a month gives two rows; a missing base is a value."""
    df = master_schedule
    if lo is not None or hi is not None:
        b = F.col("BID_DATE")
        cond = (b >= F.lit(lo) if lo is not None else F.lit(True)) & (b <= F.lit(hi) if hi is not None else F.lit(True))
        df = df.where(cond)
    return df.select("CREW_ID", "BID_DATE", "BASE").distinct()


def roster_with_base(roster: DataFrame, bases: DataFrame, period: str = "BID_PERIOD") -> DataFrame:
    """Add the person's base for the assignment's bid period and the roster month.

    ``roster`` must carry the assignment's bid period in ``period``. The lookup is a left join
    that keeps unmatched rows (base null) and fans out when a person has two bases. ``BASE`` goes
    right before ``CREW_ID`` and ``BID_DATE`` (the pairing date's month) last; the period column
    is not output.
    """
    require_columns(roster, ["CREW_ID", period])
    joined = join_left_lookup(roster, bases, ["CREW_ID", (period, "BID_DATE")])
    cols = [c for c in roster.columns if c != period]
    at = cols.index("CREW_ID")
    order = cols[:at] + ["BASE"] + cols[at:]
    return joined.select(*[F.col(c) for c in order], month_label("PAIRING_DATE").alias("BID_DATE"))
