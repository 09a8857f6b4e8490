"""Open seats on flown trips, and which rested people of the base can take them.

Who may take a seat is settled in rounds of offers. People are dealt out by base, month, position and, at
large bases, by share; each share offers one of its free people to every open seat. A seat accepts one
offer, a person those that leave enough rest between them, and what was turned down is offered again in the
next round. The rounds end when nobody who is left can take any open seat.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewline.functions.expressions import month_label, not_in_list
from crewline.operators.joins import join_anti, join_null_safe
from crewline.plans.audits import PERSON_SEAT
from crewline.plans.flight_times import utc_moment, utc_seconds
from crewline.plans.rules import EXCLUDED_CREW_IDS, SEAT
from crewline.session import written

CREW_POOL = ("BASE", "BID_DATE", "PAIRING_POSITION")


def seat_trips(matched: DataFrame) -> DataFrame:
    """The trip of each seat on flown legs: its first departure and last arrival in seconds UTC, and where and
    on which day it begins. Seats that lack either time are left out."""
    legs = matched.select(*SEAT, "src_seq_y", "DEPARTING_CITY", "SCHED_DEPARTURE_DATE", "SCHED_ARRIVAL_DATE",
                          *[F.col(f"SCHED_{side}_{part}_x").alias(f"SCHED_{side}_{part}")
                            for side in ("DEPARTURE", "ARRIVAL") for part in ("TIME", "GMT_VAR")])
    start = utc_seconds("DEPARTURE")
    first = F.when(start.isNotNull(), F.struct(start, "src_seq_y", "DEPARTING_CITY", "SCHED_DEPARTURE_DATE"))
    trips = legs.groupBy(*SEAT).agg(F.min(start).alias("start"), F.max(utc_seconds("ARRIVAL")).alias("end"), F.min(first).alias("first"))
    return (trips.where(F.col("start").isNotNull() & F.col("end").isNotNull())
            .select(*SEAT, "start", "end", F.col("first.DEPARTING_CITY").alias("BASE"), F.col("first.SCHED_DEPARTURE_DATE").alias("day")))


def seat_holders(assignments: DataFrame, dropped: DataFrame, excluded=EXCLUDED_CREW_IDS) -> DataFrame:
    """The people who hold a seat: placeholders don't, nor do those whose newest transaction took them off it."""
    people = assignments.where(F.col("CREW_ID").isNotNull() & not_in_list("CREW_ID", excluded)).select(*PERSON_SEAT).distinct()
    return join_anti(people, dropped, list(PERSON_SEAT))


def offers(people: pa.Table, seats: pa.Table, rest: int) -> pa.Table:
    """For each open seat, how many of ``people`` are rested for it, and one of them who is free, if any.

    Nobody is offered two seats that are too close to each other.
    """
    crew, trips = people["CREW_ID"].to_pylist(), people["trips"].combine_chunks()
    who = np.repeat(np.arange(len(crew)), trips.value_lengths().fill_null(0).to_numpy())
    start, end = (trips.flatten().field(c).to_numpy() for c in ("start", "end"))
    order = np.argsort(start)
    who, start, end = who[order], start[order], end[order]
    longest = int((end - start).max(initial=0))
    given: list[tuple[int, int, int]] = []
    rows = []
    for seat, begins, ends in sorted(zip(*(seats[c].to_pylist() for c in ("seat", "start", "end")), strict=True), key=lambda s: s[1:]):
        near = slice(*np.searchsorted(start, [begins - rest - longest, ends + rest]))
        free = np.ones(len(crew), bool)
        free[who[near][end[near] > begins - rest]] = False
        rested = int(free.sum())
        free[[w for w, b, e in given if b < ends + rest and e > begins - rest]] = False
        able = np.flatnonzero(free)
        # Starting at a different person for each seat, so that shares and bases seldom offer the same one.
        chosen = int(able[seat * 7919 % len(able)]) if len(able) else None
        if chosen is not None:
            given.append((chosen, begins, ends))
        rows.append((seat, begins, ends, rested, None if chosen is None else crew[chosen]))
    columns = zip(*rows, strict=True) if rows else [[]] * 5
    return pa.table([pa.array(c, kind) for c, kind in zip(columns, [pa.int64()] * 4 + [pa.string()])], ["seat", "start", "end", "rested", "CREW_ID"])


def fill_open_seats(open_seats: DataFrame, held: DataFrame, pools: DataFrame, min_rest: int = 600, share_people: int = 5000) -> DataFrame:
    """``seat``, the number of people ``rested`` for it, and ``taken_by``, one of them, or null if none is left.

    ``open_seats`` has ``seat`` (a unique number), ``start``, ``end`` and its crew pool (``BASE``, ``BID_DATE`` and
    ``PAIRING_POSITION``); ``held`` the trips that people (``CREW_ID``) already have; ``pools`` who is in which pool.
    Times are in seconds, ``min_rest`` in minutes. People in several pools are never given trips too close together.
    """
    rest = min_rest * 60
    sizes = pools.groupBy(*CREW_POOL).agg(F.ceil(F.count("*") / share_people).cast("int").alias("shares"))
    spans = open_seats.groupBy(*CREW_POOL).agg((F.min("start") - rest).alias("from"), (F.max("end") + rest).alias("to"))
    crew = written(pools.join(spans.join(sizes, list(CREW_POOL)), list(CREW_POOL))
                   .withColumn("share", F.pmod(F.xxhash64("CREW_ID"), F.col("shares"))), "crew-pools")
    seats = written(open_seats.join(sizes, list(CREW_POOL)).withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
                    .select("seat", "start", "end", *CREW_POOL, F.col("share").cast("long")), "open-seats")
    busy = held.select("CREW_ID", "start", "end")
    key = [*CREW_POOL, "share"]
    counts, taken = None, None
    while True:
        trips = busy.groupBy("CREW_ID").agg(F.collect_list(F.struct("start", "end")).alias("trips"))  # a person's own trips
        near = F.filter("trips", lambda t: (t["end"] > F.col("from")) & (t["start"] < F.col("to")))
        people = crew.join(trips, "CREW_ID", "left").select(*key, "CREW_ID", near.alias("trips"))
        still_open = seats if taken is None else seats.join(taken.select("seat"), "seat", "left_anti").select(*seats.columns)
        made = written(people.groupBy(*key).cogroup(still_open.groupBy(*key))
                       .applyInArrow(lambda p, s: offers(p, s, rest), "seat long, start long, end long, rested long, CREW_ID string"), "offers")
        if counts is None:
            counts = made.groupBy("seat").agg(F.sum("rested").alias("rested"))
        one = made.where("CREW_ID is not null").groupBy("seat", "start", "end").agg(F.min_by("CREW_ID", F.xxhash64("seat", "CREW_ID")).alias("CREW_ID"))
        before = Window.partitionBy("CREW_ID").orderBy("start", "end", "seat").rowsBetween(Window.unboundedPreceding, -1)
        accepted = written(one.withColumn("until", F.max("end").over(before)).where(f"until is null or start - until >= {rest}").drop("until"),
                           "accepted-offers")
        if accepted.isEmpty():
            break
        taken = accepted if taken is None else taken.union(accepted)
        busy = busy.union(accepted.select("CREW_ID", "start", "end"))
    if taken is None:
        return counts.withColumn("taken_by", F.lit(None).cast("string"))
    return counts.join(taken.select("seat", F.col("CREW_ID").alias("taken_by")), "seat", "left")


def roster_gaps_by_base(matched: DataFrame, assignments: DataFrame, dropped: DataFrame, bases: DataFrame, min_rest: int = 600) -> DataFrame:
    """Seats with a trip but without a holder, the number of people who could take each, and one who does.

    Those people have the base that the trip leaves from, in the month of the pairing, hold some seat of that
    position, and have at least ``min_rest`` minutes between this trip and each of their own. ``taken_by`` is null
    only if none of them could still take the seat after the others are filled.
    """
    trips = written(seat_trips(matched), "seat-trips")
    holders = written(seat_holders(assignments, dropped), "seat-holders")
    seats = written(join_anti(trips, holders, list(SEAT)).withColumn("seat", F.monotonically_increasing_id()), "seats-without-holder")
    held = join_null_safe(holders, trips, list(SEAT)).select("CREW_ID", "start", "end")
    pools = holders.select("CREW_ID", "PAIRING_POSITION").distinct().join(bases.where("BASE is not null"), "CREW_ID").select("CREW_ID", *CREW_POOL)
    filled = fill_open_seats(seats.withColumn("BID_DATE", month_label("PAIRING_DATE")), held, pools, min_rest)
    return (seats.join(filled, "seat", "left")
            .select("BASE", "day", *SEAT, utc_moment(F.col("start")).alias("trip_start"), utc_moment(F.col("end")).alias("trip_end"),
                    F.coalesce("rested", F.lit(0)).cast("bigint").alias("rested"), "taken_by"))
