"""Session settings and shared working folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the library relies on: UTC session time, adaptive execution with skew
# handling, and no ANSI surprises for the explicit try_ parsing used throughout.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "cardstar",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC: run stamps, day and month buckets and the
    validity bounds of the warehouse are all stated in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def few_listing_tasks(spark: SparkSession) -> SparkSession:
    """Let Spark look at many files or partitions in two tasks a core; usually it starts a task for each of them."""
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    most = 2 * spark.sparkContext.defaultParallelism
    if int(spark.conf.get(name)) > most:
        spark.conf.set(name, str(most))
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Tables, stream checkpoints and lineage cuts of the library live below it, so
    every executor can reach them and they survive the loss of any one machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared root for one job run."""
    return f"{shared_root(spark)}/cardstar/{purpose}-{uuid.uuid4().hex[:12]}"
