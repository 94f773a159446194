"""Session settings the jobs rely on and the shared folder they write state to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "listkeeper", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session configured for the jobs: UTC clock, AQE with skew handling."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC.

    Wall-clock columns (``event_ts``, ``activated_on``) carry no zone; the jobs
    read them as UTC and convert zoned instants explicitly.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    State tables and reliable checkpoints go there. A local session without the
    setting gets a fresh temporary folder; a cluster session without it is an
    error, since a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder for this cluster")
    local = tempfile.mkdtemp(prefix="listkeeper-")
    sc.setCheckpointDir(local)
    return local


def fresh_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one job run's state."""
    return f"{shared_dir(spark)}/listkeeper/{label}-{uuid.uuid4().hex[:12]}"
