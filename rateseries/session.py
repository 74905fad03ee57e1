"""Session settings and the shared scratch location jobs write their snapshots to."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for.  Adaptive execution re-plans joins and coalesces shuffle
# partitions from runtime sizes, and splits skewed join partitions; UTC keeps dates and load
# times stable across machines.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(
    master: str | None = None,
    app_name: str = "rateseries",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the recommended settings, overridden by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs cut lineage and stage snapshots under it, never in a machine-local folder.  It is
    read from the session (``spark.checkpoint.dir`` or the context's checkpoint directory);
    a deployment sets it once for the cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root; never reused."""
    return f"{checkpoint_root(spark)}/rateseries/{job}/{uuid.uuid4().hex}"


def store(rows: DataFrame, folder: str) -> DataFrame:
    """``rows``, written to the new ``folder`` and read from there.

    Spark otherwise keeps the shuffle files of a finished write until the driver's memory is
    next cleaned, so that those of all steps of a job add up on disk. Here they go at once.
    """
    conf = rows.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        rows.write.parquet(folder)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return rows.sparkSession.read.parquet(folder)
