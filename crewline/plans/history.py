"""The roster's full history: from when until when each of its rows held.

Instead of building the roster anew for every date, each source version gets the span of dates on which it was
the newest of its key. Joined rows hold while all of their parts do. Where rows compete for a seat, they are cut
into stretches without change, and the roster's own rules decide within each stretch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewline.operators.intervals import cut_at_changes, unbroken_spans
from crewline.operators.joins import join_null_safe
from crewline.plans.knowledge import FLIGHT
from crewline.plans.roster import (ASSIGNMENT_KEY, CREW_LEG, FLIGHT_KEY, LEG_KEY, crew_candidates, crew_roster, current_flights,
                                   fleet_seat_resolution, flight_legs_matched, newest_assignments, newest_legs, one_per_person_departure,
                                   seat_locked_assignments, spread_by)
from crewline.plans.rules import SEAT, STRICT, RosterRules

DAY = ("UPDATE_DATE",)
SPAN = ("since", "until")  # days since 1970; the last one no longer belongs to the span
OPEN = 2**31 - 1


def with_span(newest: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``newest``, which has one row per key and update date, with the days from that date to the key's next one."""
    following = Window.partitionBy(*keys).orderBy("since")
    return (newest.withColumn("since", F.unix_date("UPDATE_DATE"))
            .withColumn("until", F.coalesce(F.lead("since").over(following), F.lit(OPEN))))


def while_both_hold(joined: DataFrame) -> DataFrame:
    """Joined rows whose sides hold on a common day, with the days that they share."""
    since, until = F.greatest("since_x", "since_y"), F.least("until_x", "until_y")
    return (joined.where(since < until).withColumn("since", since).withColumn("until", until)
            .drop("since_x", "since_y", "until_x", "until_y"))


def eligible_over_time(master_pairing: DataFrame, rules: RosterRules = STRICT) -> DataFrame:
    """The assignments that the rules let onto the roster, with the days on which they do."""
    spans = with_span(master_pairing.select(*ASSIGNMENT_KEY, *DAY).distinct(), ASSIGNMENT_KEY)
    active = newest_assignments(master_pairing, rules, DAY).where(F.col("PAIRING_STATUS") == rules.active_status)
    active = join_null_safe(active, spans, [*ASSIGNMENT_KEY, *DAY])
    if not rules.seat_lock:
        return active
    single = F.col("PAIRING_POSITION").isin(list(rules.single_seats))
    pieces = cut_at_changes(active, SEAT, *SPAN, compared=single)
    return unbroken_spans(seat_locked_assignments(pieces, rules, SPAN), *SPAN)


def roster_history(flight_history: DataFrame, flight_leg: DataFrame, master_pairing: DataFrame, rules: RosterRules = STRICT) -> DataFrame:
    """Each distinct roster row with ``valid_from`` and ``valid_to``, the first and last date of an unbroken run.

    The roster known on a date is built from versions updated by then; versions without an update date never
    count. ``valid_to`` is null if the row still holds. A row that leaves and comes back has a row for each run.

    Versions are shuffled once to find both the newest of each day and the days they hold, and crew rows once for all
    steps from the cut to the finished spans, as all of these group by the same columns and more.
    """
    flights, legs, people = (t.where(F.col("UPDATE_DATE").isNotNull()).drop("REMARKS", "UPDATED_BY")
                             for t in (flight_history, flight_leg, master_pairing))
    flights = with_span(current_flights(flights.repartition(*FLIGHT), rules, DAY), FLIGHT_KEY)
    legs = with_span(newest_legs(legs.repartition(*CREW_LEG), "operating", rules, DAY), LEG_KEY).where("operating").drop("operating")
    matched = while_both_hold(flight_legs_matched(flights, legs))
    crewed = spread_by(while_both_hold(crew_candidates(matched, eligible_over_time(people, rules), rules)), CREW_LEG)
    people = one_per_person_departure(cut_at_changes(crewed, CREW_LEG, *SPAN), SPAN, dealt=True)
    roster = crew_roster(fleet_seat_resolution(people, rules, SPAN), SPAN)
    rows = unbroken_spans(roster.drop("EQUIPMENT_CODE", "SCHED_DEPARTURE_GMT_VAR", "SCHED_ARRIVAL_GMT_VAR"), *SPAN)
    return rows.select(*[c for c in rows.columns if c not in SPAN], F.date_from_unix_date("since").alias("valid_from"),
                       F.when(F.col("until") < OPEN, F.date_from_unix_date(F.col("until") - 1)).alias("valid_to"))
