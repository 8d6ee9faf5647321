"""Session settings the jobs rely on, and the shared folder for materialised intermediates."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job needs: UTC wall clock for dates, microsecond Parquet timestamps so that
# written tables read back as instants in any engine, JSON objects that repeat a key, of which
# the last value counts, and small batches for Python workers, whose rows may hold long texts.
_JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8388608",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session."""
    for key, value in _JOB_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    checkpoint_root(spark)
    return spark


def build_session(master: str | None = None, app_name: str = "eventmart", **conf: str) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and the job settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.ui.enabled": "false",
        **_JOB_SETTINGS,
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return prepare(builder.getOrCreate())


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Reliable checkpoint folder of the session.

    The cluster names it in ``spark.checkpoint.dir``; that setting is used as given. Only a
    local session without one gets a fresh private folder, so tests can run anywhere.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder of the cluster"
            )
        configured = tempfile.mkdtemp(prefix="eventmart-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new folder name under the shared checkpoint root, unique to this call."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/eventmart/{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a local path can be used by Python file APIs."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Spread an input read in fewer partitions than the cluster has cores.

    A table stored as one large row group is scanned by a single task, which would leave every
    per-row step before the first shuffle on one core. Rows are hashed on ``keys`` (a row's
    unique lineage), which spreads them evenly and, unlike round-robin, needs no sort to stay
    deterministic when a task is retried. Inputs that already arrive in enough partitions (any
    large table) pass through without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, *keys) if keys else df.repartition(cores)
    return df


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint root and read it back.

    One job computes the rows once; later steps (including a range partitioner's sampling
    pass) read the compact columnar copy instead of recomputing them, and the lineage is cut
    so a lost executor never forces a rerun of the upstream steps.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def release(written: DataFrame, path: str) -> None:
    """Free the space of a copy that the caller wrote to its own :func:`scratch_path` and no longer reads."""
    written.limit(0).write.mode("overwrite").parquet(path)
