"""Writing targets: catalog tables whose data lives in versioned Parquet folders.

A target is a table name in the session catalog. Replacing its content never rewrites the folder
it reads from: the new content is written to a fresh folder beside the current one and the table
is then pointed at it. Readers that resolve the name see the old or the new content, never a mix,
and a failed write leaves the table as it was. Earlier folders are kept; removing them is left to
the owner's retention policy, because a reader may still be scanning one.

Appends add files to the current folder through ``insertInto`` after the rows are matched to the
target schema by name (missing columns become typed nulls), so files stay uniform.
"""

from __future__ import annotations

import posixpath
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crewline.operators.columns import pad_to_schema


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def ddl(schema: StructType) -> str:
    """Column list for ``CREATE TABLE`` from a schema."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def table_location(spark: SparkSession, name: str) -> str:
    """The folder a catalog table reads from."""
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").collect():
        if row["col_name"] == "Location":
            return row["data_type"]
    raise ValueError(f"table {name} has no location")


def sibling_folder(location: str, name: str) -> str:
    """A new, unused folder next to ``location`` for another version of table ``name``."""
    parent = posixpath.dirname(location.rstrip("/"))
    return f"{parent}/{name.replace('.', '_')}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether Spark finds a file or folder at ``path``, in whatever store it lies."""
    try:
        spark.read.format("binaryFile").load(path).limit(0).collect()
    except AnalysisException:
        return False
    return True


def versions_folder(parent: str, name: str) -> str:
    return f"{parent.rstrip('/')}/{name.replace('.', '_')}-versions"


def record_version(spark: SparkSession, name: str, location: str, schema: StructType) -> None:
    """Note beside the data where table ``name`` now lies, for sessions whose catalog doesn't know it."""
    row = [(location, ddl(schema), time.time())]
    (spark.createDataFrame(row, "location string, columns string, at double").coalesce(1)
     .write.mode("append").parquet(versions_folder(posixpath.dirname(location.rstrip("/")), name)))


def restore_table(spark: SparkSession, name: str, parent: str) -> None:
    """Register table ``name`` again from the newest version noted in the folder ``parent``.

    A catalog that is kept in memory ends with its application; the data and these notes stay.
    """
    if not spark.catalog.tableExists(name):
        newest = spark.read.parquet(versions_folder(parent, name)).orderBy(F.col("at").desc()).first()
        spark.sql(f"CREATE TABLE {_quote(name)} ({newest['columns']}) USING parquet LOCATION '{newest['location']}'")


def create_table(spark: SparkSession, name: str, location: str, schema: StructType) -> None:
    """Register an external Parquet table over ``location`` with an explicit schema, so an empty
    folder still has one."""
    record_version(spark, name, location, schema)
    spark.sql(f"CREATE TABLE {_quote(name)} ({ddl(schema)}) USING parquet LOCATION '{location}'")


def write_version(df: DataFrame, location: str) -> Observation:
    """Write ``df`` as a new Parquet folder (which must not exist) and observe its row count."""
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(location)
    return obs


def publish_version(spark: SparkSession, name: str, location: str, schema: StructType) -> None:
    """Point table ``name`` at a written folder. With an unchanged schema this is one catalog
    update (``SET LOCATION``); a new schema re-registers the table, and ``restore_table`` completes
    that if the session ends in between."""
    if spark.catalog.tableExists(name):
        current = spark.table(name).schema
        if [(f.name, f.dataType) for f in current.fields] == [(f.name, f.dataType) for f in schema.fields]:
            record_version(spark, name, location, schema)
            spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{location}'")
            spark.catalog.refreshTable(name)
            return
        record_version(spark, name, location, schema)
        spark.sql(f"DROP TABLE {_quote(name)}")
    create_table(spark, name, location, schema)


def overwrite_table(spark: SparkSession, df: DataFrame, name: str, location: str | None = None) -> int:
    """Replace the whole content and schema of table ``name`` with ``df``; returns rows written.

    The rows go to a fresh folder (``location``, or one beside the table's current folder), so the
    plan may read the table it replaces.
    """
    if location is None:
        if not spark.catalog.tableExists(name):
            raise ValueError(f"give a location for the new table {name}")
        location = sibling_folder(table_location(spark, name), name)
    obs = write_version(df, location)
    publish_version(spark, name, location, df.schema)
    return int(obs.get["rows"])


def append_by_name(spark: SparkSession, df: DataFrame, name: str) -> int:
    """Insert rows into table ``name`` matching columns by name; target columns the rows lack are
    null and the target's schema and order stay. Returns the number of rows written, observed
    on the write itself."""
    target = spark.table(name).schema
    obs = Observation()
    pad_to_schema(df, target).observe(obs, F.count(F.lit(1)).alias("rows")).write.insertInto(name)
    spark.catalog.refreshTable(name)
    return int(obs.get["rows"])


def copy_to_table(spark: SparkSession, df: DataFrame, name: str, location: str) -> int:
    """A new table ``name`` at ``location`` holding ``df``'s rows (for example a working copy of a
    stored target)."""
    obs = write_version(df, location)
    create_table(spark, name, location, df.schema)
    return int(obs.get["rows"])
