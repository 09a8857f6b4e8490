"""Rest alerts that follow the assignments as they arrive.

All that alerts need lies with one person: their own assignments, early or late. A batch therefore computes the
alerts of just the people it has rows for, from everything that has arrived for them. The work folder holds

* ``arrived``: the assignments so far, in the few columns that matter;
* ``alerts``: the alerts that each batch found;
* ``people``: whom each batch looked at. It is written last and makes the batch's alerts valid;
* ``checkpoint``: how far the stream has read.

Files are only added. A batch that stopped midway runs again after a restart: its rows then lie in ``arrived`` twice,
which changes nothing, and its newer alerts replace what the first attempt left.
"""

from __future__ import annotations

import time
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crewline.plans.knowledge import seat_holdings
from crewline.plans.rest_alerts import rest_alerts
from crewline.plans.rules import SEAT
from crewline.session import written

ASSIGNMENT = ("CREW_ID", *SEAT, "PAIRING_STATUS", "UPDATE_DATE", "UPDATE_TIME")
VERSION = "batch long, attempt long"
ALERT = ("CREW_ID string, first_pairing_no string, first_pairing_date date, first_position string, next_pairing_no string, "
         "next_pairing_date date, next_position string, rest_minutes double, raised_at timestamp_ntz, cleared_at timestamp_ntz")


def stream_rest_alerts(spark: SparkSession, assignments: DataFrame, trips: DataFrame, work: str, min_rest: int = 600,
                       available_now: bool = True) -> StreamingQuery:
    """Keep the alerts of ``rest_alerts`` in folder ``work`` while rows of ``master_pairing`` arrive as a stream.

    ``trips`` is ``seat_trips`` at rest, computed when the first batch arrives; a start with nothing new doesn't need it. If it differs after a restart, people get alerts by the new trips once a row of
    theirs arrives. Read the alerts with ``read_rest_alerts``.
    """
    at_rest = cache(lambda: written(trips, "seat-trips"))
    # So that both can be read before any batch.
    spark.createDataFrame([], f"{ALERT}, {VERSION}").write.mode("append").parquet(f"{work}/alerts")
    spark.createDataFrame([], f"CREW_ID string, {VERSION}").write.mode("append").parquet(f"{work}/people")

    def process(batch: DataFrame, batch_id: int) -> None:
        version = [F.lit(batch_id).cast("long").alias("batch"), F.lit(time.time_ns()).alias("attempt")]
        rows = batch.where(F.col("CREW_ID").isNotNull()).select(*ASSIGNMENT)
        rows.write.mode("append").parquet(f"{work}/arrived")
        people = written(rows.select("CREW_ID").distinct(), "people-of-batch")
        known = batch.sparkSession.read.schema(rows.schema).parquet(f"{work}/arrived").join(people, "CREW_ID", "left_semi")
        found = rest_alerts(seat_holdings(known), at_rest(), min_rest)
        found.select("*", *version).write.mode("append").parquet(f"{work}/alerts")
        people.select("*", *version).write.mode("append").parquet(f"{work}/people")

    writer = assignments.writeStream.foreachBatch(process).option("checkpointLocation", f"{work}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_rest_alerts(spark: SparkSession, work: str) -> DataFrame:
    """The alerts by all assignments that have arrived: of each person those of the newest batch that looked at them."""
    newest = (spark.read.schema(f"CREW_ID string, {VERSION}").parquet(f"{work}/people")
              .groupBy("CREW_ID").agg(F.max(F.struct("batch", "attempt")).alias("newest")).select("CREW_ID", "newest.*"))
    alerts = spark.read.schema(f"{ALERT}, {VERSION}").parquet(f"{work}/alerts")
    return alerts.join(newest, ["CREW_ID", "batch", "attempt"], "left_semi").drop("batch", "attempt")
