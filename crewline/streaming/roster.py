"""Structured Streaming versions of the roster jobs.

Both jobs use ``foreachBatch`` with a checkpoint, and neither deletes a file: new content always
goes to new folders, and catalog entries are repointed. The derived state never depends on how
the input was split into batches, and a version superseded by a later arrival leaves no trace.

* ``stream_active_assignments`` keeps, per person and pairing date, the newest versions of every
  status in a catalog table partitioned by pairing date. A batch reads and rewrites only the dates
  it touches.
* ``stream_roster_append`` appends each source's batches to a landing folder and republishes the
  rows an incremental load would append to a roster target, recomputed over the run's bounded
  window after each batch.
"""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crewline.operators.columns import pad_to_schema
from crewline.plans.loads import AHEAD, FLIGHT_BACK, PAIRING_BACK, incremental_new_rows
from crewline.plans.rules import LOOSE, RosterRules
from crewline.plans.roster import newest_assignments
from crewline.session import written
from crewline.sources.sinks import ddl, path_exists, publish_version
from crewline.sources.tables import rolling_window, scan_date_range

# Batches of different source streams run on separate driver threads; refreshes of one derived
# table must not interleave their publish steps.
_REFRESH_LOCK = threading.Lock()


def land_batch(batch: DataFrame, landing: str) -> None:
    """Append one micro-batch to a landing folder.

    A batch replayed after a restart may land twice; source rows are unique by ``src_seq`` and a
    replay carries the same rows, so ``landed`` drops such copies and nothing is ever deleted.
    """
    batch.write.mode("append").parquet(landing)


def prepare_landing(spark: SparkSession, landing: str, schema) -> None:
    """Create a landing folder with the source schema, so it can be read before any batch."""
    spark.createDataFrame([], schema).write.mode("append").parquet(landing)


def landed_copies(spark: SparkSession, landing: str, schema, date: str, lo, hi) -> DataFrame:
    """The rows landed so far whose ``date`` lies in ``[lo, hi]``, as often as they landed, in the source schema."""
    return scan_date_range(spark.read.schema(schema).parquet(landing), date, lo, hi)


def landed(spark: SparkSession, landing: str, schema, date: str, lo, hi) -> DataFrame:
    """The rows landed so far whose ``date`` lies in ``[lo, hi]``, once each, in the source schema.

    The range comes before the duplicate check, so it reaches the scan and only the window is shuffled;
    copies of a row are identical, so both orders give the same rows.
    """
    return landed_copies(spark, landing, schema, date, lo, hi).dropDuplicates(["src_seq"])


# ---------------------------------------------------------------- active assignments

STATE_DAY = "state_day"
STATE_LOG = "day string, folder string, at double"


def _state_day() -> Column:
    return F.coalesce(F.date_format(F.col("PAIRING_DATE"), "yyyy-MM-dd"), F.lit("none"))


def open_state(spark: SparkSession, schema, state_table: str, work: str, checkpoint: str) -> None:
    """Register the state table, with the partitions that earlier batches left.

    A catalog kept in memory forgets the table when its application ends; the log in ``work`` says
    where each date's newest rows lie. A stream that has a checkpoint but no state can't go on.
    """
    if spark.catalog.tableExists(state_table):
        return
    log = f"{work.rstrip('/')}/state-log"
    known = path_exists(spark, log)
    if not known and path_exists(spark, f"{checkpoint.rstrip('/')}/commits"):
        raise ValueError(f"the stream at {checkpoint} has run before, but its state isn't in {work}")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {state_table} ({fields}, `{STATE_DAY}` string) USING parquet "
              f"PARTITIONED BY ({STATE_DAY}) LOCATION '{work.rstrip('/')}/state-root'")
    if known:
        newest = spark.read.schema(STATE_LOG).parquet(log).groupBy("day").agg(F.max_by("folder", "at").alias("folder"))
        point_days(spark, state_table, {day: folder for day, folder in newest.collect()})  # one row per date


def point_days(spark: SparkSession, state_table: str, folders: dict[str, str]) -> None:
    """Let each date of the state read from its folder. All new dates are added in one catalog command."""
    known = {r[0].partition("=")[2] for r in spark.sql(f"SHOW PARTITIONS {state_table}").collect()}
    places = {day: f"PARTITION ({STATE_DAY} = '{day}')@LOCATION '{folder}/{STATE_DAY}={day}'" for day, folder in folders.items()}
    new = [place.replace("@", " ") for day, place in places.items() if day not in known]
    if new:
        spark.sql(f"ALTER TABLE {state_table} ADD IF NOT EXISTS {' '.join(new)}")
    for day in folders.keys() & known:
        spark.sql(f"ALTER TABLE {state_table} {places[day].replace('@', ' SET ')}")


def merge_assignment_versions(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Newest versions per person and pairing date over the state plus a batch.

    A row seen twice (a replayed batch) is kept once, as rows are identified by ``src_seq``. Open seats, which can
    be very many on one date, are spread over tasks.
    """
    return newest_assignments(state.unionByName(batch).dropDuplicates(["src_seq"]))


def stream_active_assignments(spark: SparkSession, stream: DataFrame, state_table: str, work: str,
                              checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the newest assignment versions of every status in catalog table ``state_table``.

    The table is partitioned by pairing date. Each batch reads the state of only the dates it
    touches, merges the batch in, writes the merged dates to a new folder under ``work`` and points
    those date partitions at it; other dates are neither read nor rewritten, and no file is ever
    deleted. A batch replayed after a restart merges to the same rows. Read the active rows with
    ``read_active_assignments``.
    """
    columns = stream.columns
    open_state(spark, stream.schema, state_table, work, checkpoint)

    def process(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        days = [r[0] for r in batch.select(_state_day()).distinct().collect()]
        if not days:
            return
        state = s.table(state_table).where(F.col(STATE_DAY).isin(days)).select(*columns)
        merged = merge_assignment_versions(state, batch.select(*columns)).withColumn(STATE_DAY, _state_day())
        folder = f"{work.rstrip('/')}/state/batch-{batch_id}-{uuid.uuid4().hex[:12]}"
        # A date is written by one task, or by a few if it is large.
        merged.hint("rebalance", STATE_DAY).write.mode("errorifexists").partitionBy(STATE_DAY).parquet(folder)
        (s.createDataFrame([(day, folder, time.time()) for day in days], STATE_LOG).coalesce(1)
         .write.mode("append").parquet(f"{work.rstrip('/')}/state-log"))
        point_days(s, state_table, dict.fromkeys(days, folder))
        s.catalog.refreshTable(state_table)

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_active_assignments(spark: SparkSession, state_table: str, columns, status: str = "A") -> DataFrame:
    """The active assignments the stream maintains, with the source's column order."""
    return spark.table(state_table).where(F.col("PAIRING_STATUS") == F.lit(status)).select(*columns)


# ---------------------------------------------------------------- roster append


def refresh_appended(spark: SparkSession, work: str, schemas: dict, target: DataFrame, table: str, as_of,
                     rules: RosterRules = LOOSE, flight_back: int = FLIGHT_BACK, pairing_back: int = PAIRING_BACK,
                     ahead: int = AHEAD, into_target: bool = False, keep: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Recompute the rows the landed sources add to ``target`` and publish them in table ``table``.

    A roster row needs a flight, a leg and a person. As long as one source has nothing in the window, no row is
    added, and the others aren't read. ``keep`` may store the matched flights and legs (see ``roster_from_current``).
    """
    windows = {"flight_history": ("FLIGHT_DATE", flight_back), "flight_leg": ("PAIRING_DATE", pairing_back),
               "master_pairing": ("PAIRING_DATE", pairing_back)}
    places = [(f"{work}/landing/{n}", schemas[n], date, *rolling_window(as_of, back, ahead)) for n, (date, back) in windows.items()]
    fh, fl, mp = [landed(spark, *place) for place in places]
    waiting = any(landed_copies(spark, *place).isEmpty() for place in reversed(places))
    rows = incremental_new_rows(fh, fl, mp, target, as_of, rules, flight_back, pairing_back, ahead, None if waiting else keep)
    if waiting:
        rows = rows.limit(0)
    location = f"{work}/appended/v-{uuid.uuid4().hex[:12]}"
    if into_target:
        pad_to_schema(rows, target.schema).write.mode("errorifexists").parquet(location)
        note_part(spark, work, "stream", location)
        point_part(spark, table, "stream", location)
    else:
        rows.write.mode("errorifexists").parquet(location)
        publish_version(spark, table, location, rows.schema)


LOADED_BY = "loaded_by"
PARTS_LOG = "part string, location string, at double"


def note_part(spark: SparkSession, work: str, part: str, location: str) -> None:
    """Note beside the data where one part of a streaming target now lies, for later applications."""
    (spark.createDataFrame([(part, location, time.time())], PARTS_LOG).coalesce(1).write.mode("append").parquet(f"{work}/parts-log"))


def point_part(spark: SparkSession, table: str, part: str, location: str) -> None:
    """Let one part of a streaming target read from ``location``, in one catalog update."""
    spec = f"PARTITION ({LOADED_BY} = '{part}')"
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {spec} LOCATION '{location}'")
    spark.sql(f"ALTER TABLE {table} {spec} SET LOCATION '{location}'")
    spark.catalog.refreshTable(table)


def create_streaming_target(spark: SparkSession, stored: DataFrame, table: str, work: str) -> DataFrame:
    """A roster table of two parts: the ``stored`` rows, and those that a stream adds.

    The stream replaces its own part as a whole when newer versions supersede rows, and never touches
    the stored part. Returns the stored rows as written, the target that the stream compares with.

    If ``work`` already holds a target, both of its parts are registered again as they were left, and ``stored``
    only tells the columns. A stream that has run but whose parts aren't there can't go on.
    """
    known = path_exists(spark, f"{work}/parts-log")
    if not known and path_exists(spark, f"{work}/checkpoints"):
        raise ValueError(f"a stream has run in {work}, but its target isn't there")
    if known:
        parts = dict(spark.read.schema(PARTS_LOG).parquet(f"{work}/parts-log").groupBy("part").agg(F.max_by("location", "at")).collect())
    else:
        parts = {"stored": f"{work}/stored-{uuid.uuid4().hex[:12]}"}
        stored.write.mode("errorifexists").parquet(parts["stored"])
        note_part(spark, work, "stored", parts["stored"])
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl(stored.schema)}, `{LOADED_BY}` string) USING parquet "
              f"PARTITIONED BY ({LOADED_BY}) LOCATION '{work}/parts'")
    for part, location in parts.items():
        point_part(spark, table, part, location)
    return spark.read.schema(stored.schema).parquet(parts["stored"])


def stream_roster_append(spark: SparkSession, streams: dict[str, DataFrame], target: DataFrame, table: str,
                         work: str, as_of, rules: RosterRules = LOOSE, available_now: bool = True,
                         into_target: bool = False) -> list[StreamingQuery]:
    """Run one streaming query per source; after each landed batch, the rows the sources add to the
    roster ``target`` (insert-only, anti-matched on the roster key) are recomputed over the run's
    window and published as table ``table``.

    ``streams`` maps ``flight_history``, ``flight_leg`` and ``master_pairing`` to streaming
    DataFrames. With ``available_now`` each query drains what is available before the next
    starts, and the function returns when all are done; otherwise the queries keep running.
    ``target`` is the roster as it was before streaming began; readers see the roster as
    ``target`` plus ``table``. With ``into_target``, ``table`` is a roster made by
    ``create_streaming_target`` and holds both.

    With ``available_now``, no flight or leg arrives while assignments do, so the batches of assignments share one
    stored table of matched flights and legs.
    """
    schemas = {n: s.schema for n, s in streams.items()}
    stored: list[DataFrame] = []

    def keep(matched: DataFrame) -> DataFrame:
        if not stored:
            stored.append(written(matched, "matched-legs"))
        return stored[0]

    for name, schema in schemas.items():
        prepare_landing(spark, f"{work}/landing/{name}", schema)
    queries = []
    for name, stream in streams.items():
        landing = f"{work}/landing/{name}"

        def process(batch: DataFrame, batch_id: int, landing=landing, shares=available_now and name == "master_pairing") -> None:
            land_batch(batch, landing)
            with _REFRESH_LOCK:
                if not shares:
                    stored.clear()
                refresh_appended(batch.sparkSession, work, schemas, target, table, as_of, rules, into_target=into_target,
                                 keep=keep if shares else None)

        writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{work}/checkpoints/{name}")
        if available_now:
            writer = writer.trigger(availableNow=True)
        query = writer.start()
        if available_now:
            query.awaitTermination()
        queries.append(query)
    return queries
