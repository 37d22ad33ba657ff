"""Spark session settings the library relies on.

The operators assume the session time zone is UTC (calendar days are UTC days)
and work best with adaptive query execution on, so that Spark can coalesce
small shuffles, split skewed join partitions and turn joins into broadcasts
once it has measured the actual sizes.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "armada", extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings (for local runs and tests)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; required for stateful jobs."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        value = jdir.get() if jdir.isDefined() else None
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return value.rstrip("/")


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a fresh folder."""
    try:
        return checkpoint_dir(spark)
    except RuntimeError:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="armada-"))
        return checkpoint_dir(spark)
