"""Which seats one person's leaving emptied in turn, and who took the last one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewline.operators.chains import follow_links
from crewline.operators.sequence import global_row_numbers
from crewline.plans.flight_times import utc_moment
from crewline.plans.rules import SEAT, SINGLE_SEATS
from crewline.session import written


def crew_swap_chains(holdings: DataFrame, seats: Sequence[str] = SINGLE_SEATS) -> DataFrame:
    """One row per person who left a single seat that no earlier move had led to, with the moves that followed.

    ``holdings`` is ``seat_holdings``. The next person to take the seat fills it, unless somebody else left it in
    between. If that person gave up another single seat of the same pairing date at that moment, they moved, and the
    seat that they left is the next of the chain. ``moves`` counts such people. ``last_pairing_no`` and ``last_position``
    are the seat at the end of the chain, and ``filled_by`` is who took it without leaving one, null if it stayed empty.

    People who exchanged seats among themselves are a ring (``traded``). It has one row, for its first seat by
    pairing, date, position, person and time, and ``moves`` counts all its people.
    """
    single = holdings.where(F.col("PAIRING_POSITION").isin(list(seats)))
    held = global_row_numbers(single, [F.col(c).asc_nulls_first() for c in (*SEAT, "CREW_ID", "held_from")], "n")

    # At one moment people leave before others come.
    events = held.select(*SEAT, "n", F.explode(F.array(F.struct(F.col("held_to").alias("at"), F.lit(1).alias("taken")).alias("e"),
                                                       F.struct(F.col("held_from").alias("at"), F.lit(2).alias("taken")))).alias("e"))
    of_seat = Window.partitionBy(*SEAT).orderBy("e.at", "e.taken", "n")
    left = (events.where("e.at is not null").select("n", "e.taken", F.lead(F.struct("e.taken", "n")).over(of_seat).alias("then"))
            .where("taken = 1").select("n", F.when(F.col("then.taken") == 2, F.col("then.n")).alias("filler")))

    # Who leaves several seats and takes several at one moment moves from the first to the first, and so on.
    person = ["CREW_ID", "PAIRING_DATE", "at"]
    nth = F.row_number().over(Window.partitionBy(*person).orderBy("n")).alias("nth")
    gave_up = held.where("held_to is not null").select("CREW_ID", "PAIRING_DATE", F.col("held_to").alias("at"), "n").select("*", nth).alias("g")
    took = held.select("CREW_ID", "PAIRING_DATE", F.col("held_from").alias("at"), "n").select("*", nth).alias("t")
    moved = took.join(gave_up, [F.col(f"t.{c}").eqNullSafe(F.col(f"g.{c}")) for c in (*person, "nth")]).select(
        F.col("t.n").alias("mover"), F.col("g.n").alias("following"))

    links = written(left.join(moved, F.col("filler") == F.col("mover"), "left").select("n", "filler", "following"), "seat-links")
    chains = follow_links(links, "n", "following")
    later = links.where("following is not null").select(F.col("following").alias("n"))
    starts = chains.where("not ring").join(later, "n", "left_anti").union(chains.where("ring and n = last"))

    who = held.select(F.col("n").alias("filler"), F.col("CREW_ID").alias("filled_by"))
    ends = links.where("following is null").join(who, "filler", "left").select(F.col("n").alias("last"), "filled_by")
    seat = held.select(F.col("n").alias("last"), F.col("PAIRING_NO").alias("last_pairing_no"), F.col("PAIRING_POSITION").alias("last_position"))
    return (starts.join(held, "n").join(seat, "last").join(ends, "last", "left")
            .select(*SEAT, "CREW_ID", utc_moment(F.col("held_to")).alias("left_at"), F.col("steps").alias("moves"), "last_pairing_no",
                    "last_position", "filled_by", F.col("ring").alias("traded")))
