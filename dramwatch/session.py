"""Session helpers: the settings every job relies on and where jobs write."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs assume.  Times are UTC throughout, so the session time
# zone must be UTC for dates and hours to be UTC dates and hours.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
}

# Settings that suit the jobs' plans; callers may override them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Broadcast joins only below this size; Spark checks the estimate and AQE
    # re-checks the real shuffle size before converting a join.
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
}


def build_session(app_name: str = "dramwatch", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs need."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**RECOMMENDED_CONF, **(conf or {}), **REQUIRED_CONF}
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs need to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job tables.

    It is read from ``spark.checkpoint.dir`` (or the SparkContext checkpoint
    directory).  Jobs never fall back to a machine-local folder: on a cluster
    that would lose data with the executor that wrote it.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) before running jobs that write tables")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the SparkContext checkpoints into the shared work folder."""
    path = work_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path + "/rdd-checkpoints")
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work folder."""
    return f"{work_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"
