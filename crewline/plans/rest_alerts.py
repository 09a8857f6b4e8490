"""Who holds two trips at once that leave too little rest between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewline.operators.intervals import join_holding_intervals
from crewline.operators.joins import join_null_safe
from crewline.plans.flight_times import utc_moment
from crewline.plans.rules import SEAT
from crewline.session import written

PARTS = dict(zip(("pairing_no", "pairing_date", "position", "from", "to", "start", "end"),
                 (*SEAT, "held_from", "held_to", "start", "end"), strict=True))


def rest_alerts(holdings: DataFrame, trips: DataFrame, min_rest: int = 600) -> DataFrame:
    """Pairs of holdings of one person that share a moment and whose trips lie less than ``min_rest`` minutes apart.

    ``holdings`` is ``seat_holdings``, ``trips`` is ``seat_trips``; seats without a trip are left out, and seats of one
    pairing and date are one trip. ``raised_at`` is the first shared moment, ``cleared_at`` the moment either holding
    ends, null if neither does. Overlapping trips give negative minutes.
    """
    held = written(join_null_safe(holdings, trips.select(*SEAT, "start", "end"), SEAT), "held-trips")
    first, following = (held.select("CREW_ID", *[F.col(c).alias(f"{side}_{name}") for name, c in PARTS.items()]) for side in ("first", "next"))
    first = first.withColumn("rested", F.col("first_end") + 60 * min_rest)
    near = join_holding_intervals(following, first, ["CREW_ID"], "next_start", "first_start", "rested")
    # Structs compare field by field, nulls first.
    before, after = (F.struct(*[F.col(f"{side}_{c}") for c in ("start", "pairing_date", "pairing_no")]) for side in ("first", "next"))
    same_trip = F.col("first_pairing_no").eqNullSafe(F.col("next_pairing_no")) & F.col("first_pairing_date").eqNullSafe(F.col("next_pairing_date"))
    raised, cleared = F.greatest("first_from", "next_from"), F.least("first_to", "next_to")  # a missing end counts as later
    shared = near.where((before < after) & ~same_trip & (cleared.isNull() | (raised < cleared)))
    seats = [f"{side}_{c}" for side in ("first", "next") for c in ("pairing_no", "pairing_date", "position")]
    return shared.select("CREW_ID", *seats, ((F.col("next_start") - F.col("first_end")) / F.lit(60.0)).alias("rest_minutes"),
                         utc_moment(raised).alias("raised_at"), utc_moment(cleared).alias("cleared_at"))
