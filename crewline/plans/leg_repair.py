"""Legs that match no flight because of a small fault, and the flight that each most likely belongs to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewline.functions.expressions import seconds_of_day
from crewline.plans.audits import unmatched_legs
from crewline.session import written

TEXTS = ("FLIGHT_NO", "DEPARTING_CITY", "ARRIVAL_CITY")
DATES = ("SCHED_DEPARTURE_DATE", "SCHED_ARRIVAL_DATE")
COMPARED = (*TEXTS, *DATES)


def plain(text: str) -> Column:
    """A text without white space at its ends, in upper case."""
    return F.upper(F.regexp_replace(text, r"^\s+|\s+$", ""))


def search_keys(rows: DataFrame, side: str, other: str, days: tuple[int, ...]) -> DataFrame:
    """``rows`` once for each way in which they may be found: ``way`` and the keys that must then agree.

    The plain way compares all columns. A value may also be missing on one side: rows that lack it are found by
    the rest, and rows of the other side that have it look there. ``days`` are added to the departure date.
    """
    ways = [F.lit("all")] + [F.when(F.col(c).isNull(), F.lit(f"{side} lacks {c}")).otherwise(F.lit(f"{other} lacks {c}")) for c in COMPARED]
    found = rows.withColumn("way", F.explode(F.array(*ways)))
    hidden = {c: F.col("way").endswith(f"lacks {c}") for c in COMPARED}
    found = found.select("*", *[F.when(~hidden[c], plain(c)).alias(f"key_{c}") for c in TEXTS],
                         F.when(~hidden[DATES[0]], F.col(DATES[0])).alias("day"))
    near = F.when(F.col("day").isNull(), F.array("day")).otherwise(F.array(*[F.date_add("day", d) for d in days]))
    return found.withColumn("key_day", F.explode(near)).drop("day")


def leg_flight_repair(legs: DataFrame, flights: DataFrame) -> DataFrame:
    """For each operating leg without a flight: the likeliest flight, the number of candidates, and what to correct.

    A candidate agrees on flight number, cities and both dates, but texts may differ in case or outer white
    space, dates by a day, and one value may be missing on one side. The candidate with the fewest such
    faults wins, then the one closest in departure time, then the one with the smallest ``src_seq``.
    """
    time = seconds_of_day("SCHED_DEPARTURE_TIME").alias("time")
    lost = written(legs.join(unmatched_legs(legs, flights).select("src_seq"), "src_seq", "left_semi").select("src_seq", *COMPARED, time), "lost-legs")
    known = flights.select("src_seq", *COMPARED, time)
    left, right = search_keys(lost, "leg", "flight", (-1, 0, 1)).alias("l"), search_keys(known, "flight", "leg", (0,)).alias("f")
    keys = ["way", *[f"key_{c}" for c in TEXTS], "key_day"]
    same = {c: F.col(f"l.{c}").eqNullSafe(F.col(f"f.{c}")) for c in COMPARED}
    lacking = {c: F.col("l.way").endswith(f"lacks {c}") for c in COMPARED}
    # The keys settle all but the arrival date.
    arrival = F.abs(F.datediff(f"l.{DATES[1]}", f"f.{DATES[1]}")) <= 1
    pairs = left.join(right, [F.col(f"l.{k}").eqNullSafe(F.col(f"f.{k}")) for k in keys]
                      + [same[DATES[1]] | lacking[DATES[1]] | F.coalesce(arrival, F.lit(False))])
    faults = F.array_compact(F.array(*[F.when(~same[c], F.lit(c)) for c in COMPARED]))
    apart = F.abs(F.col("l.time") - F.col("f.time"))
    rank = F.struct(F.size(faults), apart.isNull(), apart, F.col("f.src_seq").alias("flight_seq"), faults.alias("repairs"))
    best = pairs.groupBy("l.src_seq").agg(F.count("*").alias("candidates"), F.min(rank).alias("best"))
    return lost.select("src_seq").join(best, "src_seq", "left").select(
        "src_seq", "best.flight_seq", F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.coalesce("best.repairs", F.array().cast("array<string>")).alias("repairs"))
