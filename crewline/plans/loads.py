"""Roster loads: the rolling incremental append, the fixed-window rebuild, a range replace and a
backfill of many run dates.

Every append goes through the same staged protocol, which makes a load safe to rerun after it
stopped at any point:

1. the new rows are computed against the target and written once to a run folder beside the
   target; a ``staged`` entry with their count goes to the load log there;
2. the staged rows are appended to the target by column name, and a ``committed`` entry follows.

A load that finds an attempt staged but not committed completes it first: it appends only the
staged rows the target does not already hold, compared as a multiset. That is exact, because no
staged row can equal a row the target had before the run (each one's key was absent from it).
Staging also gives the appended rows back after the write, when an anti-join against the target
would no longer find them. Jobs assume one writer per target at a time.
"""

from __future__ import annotations

import datetime as dt
import posixpath
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from crewline.operators.columns import all_null_columns, align_common_columns, pad_to_schema
from crewline.operators.joins import join_anti
from crewline.plans.audits import require_source_schemas
from crewline.plans.rules import LOOSE, ROSTER_MATCH_KEY, STRICT, RosterRules
from crewline.plans.roster import (
    CREW_LEG,
    crew_base_by_month,
    crew_candidates,
    crew_roster,
    current_flights,
    eligible_assignments,
    fleet_seat_resolution,
    flight_legs_matched,
    one_per_person_departure,
    operating_legs,
    roster_from_sources,
    roster_with_base,
)
from crewline.sources.sinks import (
    append_by_name,
    publish_version,
    sibling_folder,
    table_location,
    write_version,
)
from crewline.sources.tables import rolling_window, scan_date_range, scan_month_range

FLIGHT_BACK, PAIRING_BACK, AHEAD = 3, 7, 30

LOG_SCHEMA = StructType([
    StructField("run_id", StringType()), StructField("attempt", IntegerType()), StructField("phase", StringType()),
    StructField("rows", LongType()), StructField("at", TimestampType()),
    StructField("location", StringType()),
])


@dataclass
class LoadReport:
    """What one load did to its target."""

    table: str
    run_id: str
    attempt: int
    rows_appended: int = 0
    rows_removed: int = 0
    rows_written: int = 0
    resumed: bool = False
    staged: str | None = None


def _day(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


class LoadLog:
    """Append-only Parquet log of load phases for one target.

    It lies beside the target's data, so that a load rerun in another Spark application finds it.
    """

    def __init__(self, spark: SparkSession, table: str, root: str | None = None):
        self.spark, self.table = spark, table
        self.root = root or f"{posixpath.dirname(table_location(spark, table).rstrip('/'))}/{table.replace('.', '_')}-loads"
        self._seen: list | None = None

    @property
    def path(self) -> str:
        return f"{self.root}/log"

    def entries(self) -> list:
        if self._seen is None:
            # An empty append creates the log folder on first use, so the read always finds it.
            self.spark.createDataFrame([], LOG_SCHEMA).write.mode("append").parquet(self.path)
            self._seen = self.spark.read.schema(LOG_SCHEMA).parquet(self.path).collect()
        return self._seen

    def mark(self, run_id: str, attempt: int, phase: str, rows: int) -> None:
        at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        row = [(run_id, attempt, phase, int(rows), at, table_location(self.spark, self.table))]
        self.spark.createDataFrame(row, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)
        self._seen = None

    def rows_path(self, run_id: str, attempt: int, part: str = "rows") -> str:
        safe = "".join(ch if ch.isalnum() or ch in "-_" else "_" for ch in run_id)
        return f"{self.root}/runs/{safe}/attempt-{attempt}/{part}"

    def pending(self):
        """The log entry of the attempt that was staged and neither committed nor cancelled, if any."""
        ended = {(e["run_id"], e["attempt"]) for e in self.entries() if e["phase"] != "staged"}
        staged = [e for e in self.entries() if e["phase"] == "staged" and (e["run_id"], e["attempt"]) not in ended]
        return max(staged, key=lambda e: e["at"], default=None)

    def next_attempt(self, run_id: str) -> int:
        return max((e["attempt"] for e in self.entries() if e["run_id"] == run_id), default=0) + 1


def stage_rows(spark: SparkSession, log: LoadLog, run_id: str, new_rows: DataFrame) -> tuple[int, str, int]:
    """Write a run's new rows once and log them as staged; returns (attempt, folder, rows)."""
    attempt = log.next_attempt(run_id)
    path = log.rows_path(run_id, attempt)
    rows = int(write_version(new_rows, path).get["rows"])
    log.mark(run_id, attempt, "staged", rows)
    return attempt, path, rows


def commit_staged(spark: SparkSession, log: LoadLog, table: str, run_id: str, attempt: int,
                  resume: bool = False) -> int:
    """Append a staged attempt to the target and log it as committed; returns rows appended.

    On resume only the staged rows the target lacks are appended (multiset difference on the
    staged columns, with the target read only over the staged pairing-date range).
    """
    staged = spark.read.parquet(log.rows_path(run_id, attempt))
    todo = staged
    if resume:
        bounds = staged.agg(F.min("PAIRING_DATE").alias("lo"), F.max("PAIRING_DATE").alias("hi")).first()
        present = spark.table(table).select(*staged.columns)
        if bounds["lo"] is not None:
            present = present.where(F.col("PAIRING_DATE").between(F.lit(bounds["lo"]), F.lit(bounds["hi"])))
        rest = log.rows_path(run_id, attempt, "rest")
        write_version(staged.exceptAll(present), rest)
        todo = spark.read.parquet(rest)
    rows = append_by_name(spark, todo, table)
    log.mark(run_id, attempt, "committed", rows)
    return rows


def finish_pending(spark: SparkSession, table: str, log_root: str | None = None) -> LoadReport | None:
    """Complete the append that a stopped load left behind, whichever load that was.

    Every load does this first, so no half-written append survives a later change of the target. If
    the target has been replaced since, the old attempt is cancelled.
    """
    log = LoadLog(spark, table, log_root)
    found = log.pending()
    if found is None:
        return None
    run_id, attempt = found["run_id"], found["attempt"]
    if found["location"] != table_location(spark, table):
        log.mark(run_id, attempt, "cancelled", 0)
        return None
    rows = commit_staged(spark, log, table, run_id, attempt, resume=True)
    return LoadReport(table, run_id, attempt, rows_appended=rows, resumed=True, staged=log.rows_path(run_id, attempt))


def staged_append(spark: SparkSession, table: str, run_id: str, compute: Callable[[], DataFrame],
                  log_root: str | None = None) -> LoadReport:
    """Run one append under the staged protocol (completing a stopped attempt of the same run)."""
    finished = finish_pending(spark, table, log_root)
    if finished and finished.run_id == run_id:
        return finished
    log = LoadLog(spark, table, log_root)
    attempt, path, _ = stage_rows(spark, log, run_id, compute())
    rows = commit_staged(spark, log, table, run_id, attempt)
    return LoadReport(table, run_id, attempt, rows_appended=rows, staged=path)


def run_id_for(kind: str, rules: RosterRules, *parts) -> str:
    seats = "seat-lock" if rules.seat_lock else "open-seats"
    return ":".join([kind, *[str(p) for p in parts], rules.deadhead, seats])


# ---------------------------------------------------------------- incremental load


def windowed_sources(flight_history: DataFrame, flight_leg: DataFrame, master_pairing: DataFrame, as_of,
                     flight_back: int = FLIGHT_BACK, pairing_back: int = PAIRING_BACK, ahead: int = AHEAD):
    """The three sources cut to the run's windows on business dates (pushed into the scans)."""
    flo, fhi = rolling_window(as_of, flight_back, ahead)
    plo, phi = rolling_window(as_of, pairing_back, ahead)
    return (scan_date_range(flight_history, "FLIGHT_DATE", flo, fhi),
            scan_date_range(flight_leg, "PAIRING_DATE", plo, phi),
            scan_date_range(master_pairing, "PAIRING_DATE", plo, phi), (plo, phi))


def rows_missing_from(roster: DataFrame, target: DataFrame, lo=None, hi=None) -> DataFrame:
    """Roster rows, narrowed to the target's columns in its order, whose key the target lacks.

    The key is the eleven match columns, null equal to null; repeats among new rows stay. When
    the new rows' pairing dates are known to lie in ``[lo, hi]`` only that part of the target is
    read.
    """
    if lo is not None and hi is not None:
        target = target.where(F.col("PAIRING_DATE").between(F.lit(_day(lo)), F.lit(_day(hi))))
    return join_anti(align_common_columns(roster, target), target, list(ROSTER_MATCH_KEY))


def incremental_new_rows(flight_history: DataFrame, flight_leg: DataFrame, master_pairing: DataFrame,
                         target: DataFrame, as_of, rules: RosterRules = LOOSE, flight_back: int = FLIGHT_BACK,
                         pairing_back: int = PAIRING_BACK, ahead: int = AHEAD,
                         keep: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The rows an incremental run for ``as_of`` appends to ``target`` (a plan; nothing written, unless by ``keep``,
    which may store the matched flights and legs, see ``roster_from_current``)."""
    fh, fl, mp, (plo, phi) = windowed_sources(flight_history, flight_leg, master_pairing, as_of, flight_back,
                                              pairing_back, ahead)
    return rows_missing_from(roster_from_sources(fh, fl, mp, rules, keep=keep), target, plo, phi)


def incremental_load(spark: SparkSession, flight_history: DataFrame, flight_leg: DataFrame,
                     master_pairing: DataFrame, table: str, as_of, rules: RosterRules = LOOSE,
                     flight_back: int = FLIGHT_BACK, pairing_back: int = PAIRING_BACK, ahead: int = AHEAD,
                     log_root: str | None = None) -> LoadReport:
    """Append to roster table ``table`` the rows of the ``as_of`` window whose key it lacks.

    Insert-only: changed non-key values never reach the target and replaced crew stay. A repeat
    run with the same inputs appends nothing; a rerun after a stop completes the stopped attempt.
    """
    require_source_schemas({"flight_history": flight_history, "flight_leg": flight_leg,
                            "master_pairing": master_pairing})
    run_id = run_id_for("incremental", rules, _day(as_of), flight_back, pairing_back, ahead)
    return staged_append(spark, table, run_id, lambda: incremental_new_rows(
        flight_history, flight_leg, master_pairing, spark.table(table), as_of, rules, flight_back,
        pairing_back, ahead), log_root)


# ---------------------------------------------------------------- backfill


def backfill_new_rows(flight_history: DataFrame, flight_leg: DataFrame, master_pairing: DataFrame,
                      target: DataFrame, lo, hi, rules: RosterRules = LOOSE, flight_back: int = FLIGHT_BACK,
                      pairing_back: int = PAIRING_BACK, ahead: int = AHEAD) -> DataFrame:
    """What successive incremental runs for every date in ``[lo, hi]`` append, in one plan.

    Every version key contains the business date its window is cut on (the flight date for
    flights, the pairing date for legs and assignments), so a key's versions are all inside a
    run's window or all outside it. The version reductions and both joins therefore run once over
    the span of all windows. Each joined crew row then belongs to the runs whose flight and
    pairing windows both hold it (``run_date``), and only the last three steps, which compare rows
    of different flights, run per run date. What they see of a seat leg changes only where a window
    starts or ends, so its rows are repeated for those dates alone: once, unless the leg's rows
    are of flights on different dates. A key absent from the target is appended by the first
    run that produces it, with all of that run's rows for it; later runs skip it.
    """
    lo, hi = _day(lo), _day(hi)
    fh = scan_date_range(flight_history, "FLIGHT_DATE", lo - dt.timedelta(days=flight_back),
                         hi + dt.timedelta(days=ahead))
    fl = scan_date_range(flight_leg, "PAIRING_DATE", lo - dt.timedelta(days=pairing_back),
                         hi + dt.timedelta(days=ahead))
    mp = scan_date_range(master_pairing, "PAIRING_DATE", lo - dt.timedelta(days=pairing_back),
                         hi + dt.timedelta(days=ahead))
    matched = flight_legs_matched(current_flights(fh, rules), operating_legs(fl, rules))
    candidates = crew_candidates(matched, eligible_assignments(mp, rules), rules)
    fd, pd = F.col("FLIGHT_DATE_x"), F.col("PAIRING_DATE")
    first = F.greatest(F.date_sub(fd, ahead), F.date_sub(pd, ahead), F.lit(lo))
    last = F.least(F.date_add(fd, flight_back), F.date_add(pd, pairing_back), F.lit(hi))
    leg = Window.partitionBy(*CREW_LEG)
    edges = F.array_union(F.collect_set("__first").over(leg), F.collect_set(F.date_add("__last", 1)).over(leg))
    runs = (candidates.withColumn("__first", first).withColumn("__last", last)
            .where(fd.isNotNull() & pd.isNotNull() & (F.col("__first") <= F.col("__last")))
            .withColumn("__edges", edges)
            .withColumn("run_date", F.explode(F.filter("__edges", lambda d: d.between(F.col("__first"), F.col("__last")))))
            .drop("__first", "__last", "__edges"))
    scope = ("run_date",)
    roster = crew_roster(fleet_seat_resolution(one_per_person_departure(runs, scope), rules, scope), scope)
    plo, phi = lo - dt.timedelta(days=pairing_back), hi + dt.timedelta(days=ahead)
    stored = target.where(F.col("PAIRING_DATE").between(F.lit(plo), F.lit(phi)))
    fresh = join_anti(roster, stored, list(ROSTER_MATCH_KEY))
    first_run = F.rank().over(Window.partitionBy(*ROSTER_MATCH_KEY).orderBy(F.col("run_date").asc()))
    chosen = fresh.withColumn("__first", first_run).where(F.col("__first") == 1).drop("__first", "run_date")
    return align_common_columns(chosen, target)


def backfill(spark: SparkSession, flight_history: DataFrame, flight_leg: DataFrame, master_pairing: DataFrame,
             table: str, lo, hi, rules: RosterRules = LOOSE, runs_per_job: int = 92,
             flight_back: int = FLIGHT_BACK, pairing_back: int = PAIRING_BACK, ahead: int = AHEAD,
             log_root: str | None = None) -> list[LoadReport]:
    """Load a long past range as successive incremental runs, one per run date.

    Runs are grouped ``runs_per_job`` at a time into one job each; groups run in date order so
    later ones see the rows earlier ones appended. Every group reduces its own overlapping source
    span; the default, a quarter, takes one job for three months. Every group is a staged append,
    so a stopped backfill resumes, losing at most the group in progress.
    """
    if runs_per_job < 1:
        raise ValueError("runs_per_job must be at least 1")
    lo, hi = _day(lo), _day(hi)
    reports, start = [], lo
    while start <= hi:
        end = min(hi, start + dt.timedelta(days=runs_per_job - 1))
        run_id = run_id_for("backfill", rules, start, end, flight_back, pairing_back, ahead)
        reports.append(staged_append(spark, table, run_id, lambda s=start, e=end: backfill_new_rows(
            flight_history, flight_leg, master_pairing, spark.table(table), s, e, rules, flight_back,
            pairing_back, ahead), log_root))
        start = end + dt.timedelta(days=1)
    return reports


# ---------------------------------------------------------------- rebuild and range replace

REBUILD_FLIGHTS = ("2026-10-04", "2026-12-31")
REBUILD_PAIRINGS = ("2026-10-01", "2026-12-31")
REBUILD_MONTHS = ("2026-07", "2027-01")


def rebuild_rows(flight_history: DataFrame, flight_leg: DataFrame, master_pairing: DataFrame,
                 master_schedule: DataFrame, flights=REBUILD_FLIGHTS, pairings=REBUILD_PAIRINGS,
                 months=REBUILD_MONTHS, rules: RosterRules = STRICT) -> DataFrame:
    """The rebuild's roster over fixed ranges: strict legs and seats, the person's base for the
    bid period, and the roster month last (a plan; empty columns not yet removed)."""
    fh = scan_date_range(flight_history, "FLIGHT_DATE", *flights)
    fl = scan_date_range(flight_leg, "PAIRING_DATE", *pairings)
    mp = scan_date_range(master_pairing, "PAIRING_DATE", *pairings)
    ms = scan_month_range(master_schedule, "BID_DATE", *months)
    roster = roster_from_sources(fh, fl, mp, rules, extra=("BID_PERIOD",), with_hour=False)
    return roster_with_base(roster, crew_base_by_month(ms))


def without_empty_columns(df: DataFrame, keep=ROSTER_MATCH_KEY) -> DataFrame:
    """``df`` minus the columns that hold no value, except ``keep`` (one aggregate job)."""
    empty = [c for c in all_null_columns(df) if c not in set(keep)]
    return df.drop(*empty) if empty else df


def full_rebuild(spark: SparkSession, flight_history: DataFrame, flight_leg: DataFrame,
                 master_pairing: DataFrame, master_schedule: DataFrame, table: str, location: str | None = None,
                 flights=REBUILD_FLIGHTS, pairings=REBUILD_PAIRINGS, months=REBUILD_MONTHS,
                 rules: RosterRules = STRICT) -> LoadReport:
    """Replace the whole roster table, schema included, with the rebuild over fixed ranges.

    The rows are written once to a new folder; empty columns are found on the written files and
    left out of the table's schema, so nothing is computed or written twice. An empty result keeps
    its full schema. Former rows, including dates outside the ranges, are gone from the table.
    """
    require_source_schemas({"flight_history": flight_history, "flight_leg": flight_leg,
                            "master_pairing": master_pairing, "master_schedule": master_schedule})
    rows = rebuild_rows(flight_history, flight_leg, master_pairing, master_schedule, flights, pairings, months, rules)
    if location is None:
        if not spark.catalog.tableExists(table):
            raise ValueError(f"give a location for the new table {table}")
        location = sibling_folder(table_location(spark, table), table)
    written = int(write_version(rows, location).get["rows"])
    stored = spark.read.parquet(location)
    kept = without_empty_columns(stored)
    publish_version(spark, table, location, kept.schema)
    return LoadReport(table, run_id_for("rebuild", rules, *flights, *pairings, *months), 1, rows_written=written)


def range_replace(spark: SparkSession, flight_history: DataFrame, flight_leg: DataFrame,
                  master_pairing: DataFrame, master_schedule: DataFrame, table: str,
                  flights=REBUILD_FLIGHTS, pairings=REBUILD_PAIRINGS, months=REBUILD_MONTHS,
                  rules: RosterRules = STRICT) -> LoadReport:
    """Replace only the stored rows whose pairing date lies in the pairing range with the rebuild.

    Stored rows outside the range (or with no pairing date) are kept as they are, repeats
    included. Rebuilt rows are matched to the stored schema by name. The new content is written
    to a new folder and the table is pointed at it in one catalog update, so readers never see a
    mix; a rerun with the same inputs gives the same content.
    """
    require_source_schemas({"flight_history": flight_history, "flight_leg": flight_leg,
                            "master_pairing": master_pairing, "master_schedule": master_schedule})
    finish_pending(spark, table)
    stored = spark.table(table)
    p = F.col("PAIRING_DATE")
    in_range = p.between(F.lit(_day(pairings[0])), F.lit(_day(pairings[1])))
    removed, rebuilt_obs = Observation(), Observation()
    kept = stored.observe(removed, F.count_if(F.coalesce(in_range, F.lit(False))).alias("rows")).where(
        p.isNull() | ~in_range)
    rebuilt = rebuild_rows(flight_history, flight_leg, master_pairing, master_schedule, flights, pairings, months,
                           rules)
    shared = [c for c in rebuilt.columns if c in set(stored.columns)]
    rebuilt = pad_to_schema(rebuilt.select(*shared), stored.schema).observe(rebuilt_obs, F.count(F.lit(1)).alias("rows"))
    location = sibling_folder(table_location(spark, table), table)
    write_version(kept.unionByName(rebuilt), location)
    publish_version(spark, table, location, stored.schema)
    return LoadReport(table, run_id_for("range-replace", rules, *pairings), 1,
                      rows_removed=int(removed.get["rows"]), rows_written=int(rebuilt_obs.get["rows"]))
