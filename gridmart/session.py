"""Spark session settings and lineage cuts.

The pipelines are written for large clusters: adaptive query execution is on
(runtime coalescing and skew-join splitting), the session clock is UTC so
instants and calendar days agree between jobs, and long iterative plans cut
their lineage with reliable checkpoints in the folder the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every gridmart job relies on.  Shuffle partitions are left to the
# cluster; AQE coalesces small ones at runtime.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "gridmart",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with :data:`SESSION_DEFAULTS` applied (``conf`` wins)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from the SparkContext, else from ``spark.checkpoint.dir``.  There is
    no fallback to a machine-local folder: on a cluster that would lose data
    with the executor that wrote it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's tables."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/gridmart-{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint and return the new plan.

    Used by iterative operators so that a lost executor re-reads the
    checkpoint instead of recomputing every earlier iteration.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
