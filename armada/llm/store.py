"""Intermediate tables in the shared folder, so that a lost executor never takes results with it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from armada.session import shared_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path that nothing uses yet, inside the folder named by ``spark.checkpoint.dir``."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written as Parquet at ``path`` and read back: computed once, with no lineage before the files."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def drop_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run made with ``new_folder`` and no longer reads."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
