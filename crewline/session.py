"""Session helpers: a tuned local session for command-line use, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "crewline", driver_memory: str = "8g") -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    On a cluster, pass no master and let ``spark-submit`` decide; shuffle partitions are then
    taken from the cluster's defaults and resized at run time by adaptive execution. With a
    local master the one JVM gets ``driver_memory`` (it holds every executor thread).
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if master:
        builder = (builder.master(master).config("spark.sql.shuffle.partitions", "8")
                   .config("spark.driver.memory", driver_memory))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    It is read from the session's ``spark.checkpoint.dir`` setting (or the context's checkpoint
    directory). A cluster must name one on shared storage. Only a local-mode session without one
    gets a fresh folder of its own, so that tests and single-machine runs work out of the box.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running crewline jobs")
        configured = tempfile.mkdtemp(prefix="crewline-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back, cutting its lineage.

    Later actions read the written rows instead of recomputing the plan, and a lost executor
    costs no recomputation from the sources.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared folder for one job's written tables."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet to a fresh folder under the shared one, and read back.

    Unlike a checkpoint, the rows are computed only once, and later steps read only the columns they
    need.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
