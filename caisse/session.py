"""Session settings and shared storage locations.

Jobs that materialise intermediate results (silver and gold tables,
streaming checkpoints, lineage cuts) write them under the shared folder the
cluster names in ``spark.checkpoint.dir``.  Only a local-mode session with no
such folder gets a fresh temporary one, because there the local disk *is*
the shared disk.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "caisse", checkpoint_dir: str | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE on, no UI.

    ``checkpoint_dir`` names the shared folder for stored intermediate
    results; it can only be chosen when the session is created.
    """
    builder = SparkSession.builder.master(master)
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    spark = (
        builder
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Calendar fields (dates, hours, weekdays) are defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session.  A local-mode session without one gets a fresh
    temporary folder (a single machine's disk is shared by all its tasks);
    any other session without one is a configuration error.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
    # The setting is fixed once the session exists; the context's own
    # checkpoint folder can still be chosen.
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="caisse-"))
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the shared checkpoint root for one run."""
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def materialized(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored as Parquet in the shared checkpoint
    folder: later branches read only the columns they need, joins see its true
    size, and a lost executor costs a re-read, not a rerun.  Clear the folder by
    age."""
    path = run_dir(df.sparkSession, "stored")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
