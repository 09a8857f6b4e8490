"""Source scans. Range predicates are plain column comparisons, so Spark pushes them into the
Parquet (or JDBC) scan and prunes row groups and partitions; nothing is read whole and filtered
later."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SOURCE_TABLES = ("flight_history", "flight_leg", "master_pairing", "master_schedule", "master_history", "roster")


def table_path(base: str, name: str) -> str:
    """Where a table lives in a folder of Parquet tables: ``<base>/<name>.parquet``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A whole table with every column it has, under its own names, types and order."""
    return spark.read.parquet(table_path(base, name))


def _as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def scan_date_range(df: DataFrame, column: str, lo, hi) -> DataFrame:
    """Rows with ``lo <= column <= hi`` (both ends count); null dates are excluded."""
    return df.where(F.col(column).between(F.lit(_as_date(lo)), F.lit(_as_date(hi))))


def scan_month_range(df: DataFrame, column: str, lo: str, hi: str) -> DataFrame:
    """Rows whose ``yyyy-MM`` text lies between two labels, compared as text, both ends inclusive."""
    return df.where(F.col(column).between(F.lit(lo), F.lit(hi)))


def rolling_window(as_of, back: int, ahead: int) -> tuple[dt.date, dt.date]:
    """The dates ``as_of - back`` and ``as_of + ahead``."""
    day = _as_date(as_of)
    return day - dt.timedelta(days=back), day + dt.timedelta(days=ahead)


def scan_rolling_window(df: DataFrame, column: str, as_of, back: int, ahead: int) -> DataFrame:
    """Rows whose business date lies in the look-back and look-ahead window around the run date.

    The window is on the business date only: a version updated long after its date is not read.
    """
    lo, hi = rolling_window(as_of, back, ahead)
    return scan_date_range(df, column, lo, hi)


def scan_cached(spark: SparkSession, name: str, load) -> DataFrame:
    """Load a named dataset once per session and hand back the same rows afterwards.

    ``load`` is called only when no view called ``name`` exists yet; its result is registered as
    a temporary view and cached (lazily, memory then disk). Later calls return the cached view.
    The name is the key, as with a notebook variable: changing ``load`` does not refresh it.
    """
    if not spark.catalog.tableExists(name):
        load().createOrReplaceTempView(name)
        spark.catalog.cacheTable(name)
    return spark.table(name)


def scan_jdbc_query(spark: SparkSession, url: str, query: str | None = None, table: str | None = None,
                    partition_column: str | None = None, lower_bound=None, upper_bound=None,
                    num_partitions: int | None = None, fetch_size: int = 10000, **options) -> DataFrame:
    """Load a query's result (or a table) from a database over JDBC.

    For a large table give ``partition_column`` with bounds and ``num_partitions``: Spark then
    issues one range query per partition in parallel instead of a single cursor. A partitioned
    read needs ``table`` (or a parenthesised subquery as ``table``), as Spark does not split
    ``query`` reads.
    """
    if (query is None) == (table is None):
        raise ValueError("give exactly one of query or table")
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", fetch_size)
    reader = reader.option("query", query) if query is not None else reader.option("dbtable", table)
    if partition_column is not None:
        if table is None:
            raise ValueError("a partitioned read needs table, not query")
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()
