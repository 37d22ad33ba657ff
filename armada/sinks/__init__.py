"""Writing results: replace one experiment's report, refresh single days, export CSV, reuse stored tables.

Report tables are Parquet folders partitioned by ``experiment_id`` (and by
``event_date`` for daily reports).  Replacing uses dynamic partition
overwrite, so a job rewrites only the partitions it owns and leaves other
experiments and days alone.  A partition whose new result is empty is
overwritten with an empty file of the table's schema, because dynamic
overwrite never touches partitions that receive no rows.
"""

from __future__ import annotations

import datetime as dt
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from armada.session import shared_dir


def _escape(spark: SparkSession, value) -> str:
    """A partition value as Spark writes it in a folder name; null has a name of its own."""
    text = value.isoformat() if isinstance(value, (dt.date, dt.datetime)) else str(value)
    utils = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    return utils.getPartitionValueString(None if value is None else text)


def folder_exists(spark: SparkSession, path: str) -> bool:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job made itself."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def partition_path(spark: SparkSession, target: str, spec: dict) -> str:
    parts = [f"{k}={_escape(spark, v)}" for k, v in spec.items()]
    return "/".join([target.rstrip("/"), *parts])


def _overwrite_partitions(df: DataFrame, target: str, partition_cols: list[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(target))


def _clear_partition(df: DataFrame, target: str, spec: dict) -> None:
    """Overwrite one partition folder with an empty file carrying the data columns' schema."""
    spark = df.sparkSession
    data_cols = [c for c in df.columns if c not in spec]
    empty = spark.createDataFrame([], df.select(*data_cols).schema)
    empty.coalesce(1).write.mode("overwrite").parquet(partition_path(spark, target, spec))


@contextmanager
def evaluated_once(df: DataFrame):
    """``df`` computed once into a staging folder in the shared checkpoint folder, and read back.

    A report is checked (for emptiness, or for the keys it holds) and then
    written; staging it first means its plan, and the scans of the logs
    beneath it, run once rather than once per action.  Reports are aggregated
    rows, so the staged copy is small.  The folder is made here and removed
    when the block ends.
    """
    spark = df.sparkSession
    folder = f"{shared_dir(spark)}/armada-staging/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    try:
        yield spark.read.schema(df.schema).parquet(folder)
    finally:
        delete_folder(spark, folder)


def replace_partitions(df: DataFrame, target: str, owned: DataFrame, keys: list[str]) -> None:
    """Make ``df`` the rows of the partitions that ``owned`` lists by ``keys``; other partitions stay as they are.

    Only partitions that held rows and have none now are overwritten with an empty file, so
    experiments and days without events cost nothing. A table written for the first time without
    any row gets one empty partition, which gives it its schema; its key is null if ``owned`` is empty too.
    """
    spark = df.sparkSession
    root = spark._jvm.org.apache.hadoop.fs.Path(target)
    with evaluated_once(df) as rows:
        some, emptied = not rows.isEmpty(), []
        if root.getFileSystem(spark._jsc.hadoopConfiguration()).exists(root):
            held = spark.read.schema(rows.schema).parquet(target).select(*keys).distinct().join(owned, keys, "left_semi")
            emptied = (held.join(rows.select(*keys).distinct(), keys, "left_anti") if some else held).collect()
        elif not some:
            emptied = owned.select(*keys).limit(1).collect() or [Row(**dict.fromkeys(keys))]
        if some:
            _overwrite_partitions(rows, target, keys)
        for partition in emptied:
            _clear_partition(rows, target, partition.asDict())


def write_report(df: DataFrame, target: str, experiment: str) -> None:
    """Store ``df`` as the rows of ``experiment`` in the report at ``target``, replacing its previous rows."""
    owned = df.sparkSession.createDataFrame([(experiment,)], "experiment_id string")
    replace_partitions(df.withColumn("experiment_id", F.lit(experiment)), target, owned, ["experiment_id"])


def append_report(df: DataFrame, target: str, experiment: str) -> None:
    """Add ``df`` to the rows of ``experiment`` in the report at ``target``, keeping all that is there."""
    df.withColumn("experiment_id", F.lit(experiment)).write.mode("append").partitionBy("experiment_id").parquet(target)


def append_new_days(df: DataFrame, target: str, experiment: str, day_col: str) -> None:
    """Add the rows of days that the report of ``experiment`` at ``target`` lacks; stored days stay as they are."""
    spark = df.sparkSession
    root = spark._jvm.org.apache.hadoop.fs.Path(target)
    if root.getFileSystem(spark._jsc.hadoopConfiguration()).exists(root):
        known = read_report(spark, target, experiment, df.withColumn("experiment_id", F.lit(experiment)).schema)
        df = df.join(known.select(day_col).distinct(), day_col, "left_anti").select(*df.columns)
    append_report(df, target, experiment)


def refresh_days(df: DataFrame, target: str, experiment: str, days, day_col: str = "event_date") -> None:
    """Replace the given days of ``experiment`` in a daily report; days with no new rows are cleared.

    ``df`` must hold exactly the recomputed rows of those days.  Other days and
    experiments keep their files, and rerunning with the same input rewrites
    the same partitions with the same rows.
    """
    owned = df.sparkSession.createDataFrame([(experiment, d) for d in sorted(set(days))],
                                            f"experiment_id string, {day_col} date")
    replace_partitions(df.withColumn("experiment_id", F.lit(experiment)), target, owned,
                       ["experiment_id", day_col])


def read_report(spark: SparkSession, target: str, experiment: str | None = None,
                schema=None) -> DataFrame:
    """A stored report (optionally one experiment's rows, pruned to its partition)."""
    reader = spark.read.option("basePath", target)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(target)
    if experiment is not None:
        df = df.filter(F.col("experiment_id") == F.lit(experiment))
    return df


def export_csv(df: DataFrame, path: str) -> None:
    """CSV with a header; values with newlines, quotes or commas are quoted, quotes doubled."""
    (df.write.mode("overwrite").option("header", True).option("quoteAll", False)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("escape", '"').option("quote", '"').csv(path))


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Reuse the table stored whole at ``path``, else store ``df`` there first; read it back.

    A folder without the marker that ends a write was left by a stopped one, and is written anew.

    Put every parameter that shapes ``df`` into ``path``, so different inputs
    never share a stored table.
    """
    spark = df.sparkSession
    marker = spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    if not marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker):
        df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def replace_table(df: DataFrame, path: str) -> None:
    """Replace a whole stored table (for small dimension tables such as the registry)."""
    df.write.mode("overwrite").parquet(path)
