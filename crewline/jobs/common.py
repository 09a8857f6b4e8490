"""Shared pieces of the ready-made jobs: table loading and the text stamp used by reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crewline.sources.tables import scan_table


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a folder laid out as ``<data_dir>/<name>.parquet``."""
    return scan_table(spark, data_dir, name)


def sources(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [load(spark, data_dir, n) for n in names]


# Reference SQL (DuckDB dialect) writes recency the way the original job did: a text stamp
# "yyyy-MM-dd HH:mm:ss" in which a missing part reads NA, compared with its group maximum.
STAMP_SQL = "coalesce(strftime(UPDATE_DATE, '%Y-%m-%d'), 'NA') || ' ' || coalesce(UPDATE_TIME, 'NA')"
