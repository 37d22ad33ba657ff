"""Structured Streaming jobs over the event logs.

Both jobs read a folder of Parquet files as a stream and keep their progress
in a checkpoint folder, so a stopped job restarts where it left off and a
replayed micro-batch rewrites the same output instead of adding to it.

* ``run_chat_depth`` keeps the daily chat-depth report current: each
  micro-batch names the days its rows touch (late rows included), and those
  days are recomputed from the log and replaced in the report.
* ``run_first_assignment`` keeps each user's first arm per experiment as
  streaming aggregation state (a ``min`` per key in the state store) and
  writes every changed key per batch.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armada.functions.columns import arm_sort_key, valid_arm
from armada.sinks import folder_exists
from armada.sources.tables import SCHEMAS
from armada.study import Study


def read_stream(spark: SparkSession, path: str, table: str, max_files: int | None) -> DataFrame:
    """A file stream over a folder of Parquet files; a single file streams as its folder, filtered to it."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.isFile(hpath):
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)


def run_stream(writer, available_now: bool, finish=None):
    """Start a query; with ``available_now`` wait until it has read every file, then call ``finish`` with it."""
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if finish:
            finish(query)
    return query


def note_late_rows(spark: SparkSession, query, target: str) -> None:
    """Store how many rows each recent batch of ``query`` left out as too late, one folder per batch.

    A job that runs on calls this now and then; Spark keeps the progress of the last batches
    (``spark.sql.streaming.numRecentProgressUpdates``).
    """
    for progress in query.recentProgress:
        late = sum(operator.numRowsDroppedByWatermark for operator in progress.stateOperators)
        if late:
            (spark.createDataFrame([(late,)], "late_rows long").coalesce(1)
             .write.mode("overwrite").parquet(f"{target}/batch_id={progress.batchId}"))


def late_rows(spark: SparkSession, target: str) -> int:
    """All rows that ``note_late_rows`` has stored at ``target``."""
    if not folder_exists(spark, target):
        return 0
    return spark.read.schema("late_rows long").parquet(target).agg(F.coalesce(F.sum("late_rows"), F.lit(0))).first()[0]


@contextmanager
def keyed_state(spark: SparkSession):
    """Queries started here keep their state in RocksDB, which state with timers and several values needs."""
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def run_chat_depth(spark: SparkSession, source: str, asg: DataFrame, study: Study, target: str,
                   checkpoint: str, max_files: int | None = None, available_now: bool = True):
    """Maintain the chat-depth report of ``study`` in ``target`` from the chat log folder ``source``.

    Each micro-batch collects the distinct event dates of its rows (at most
    one row per calendar day) and recomputes just those days from the log.
    Days are replaced whole, so replays and late rows leave the report equal
    to a full recomputation over the rows read so far.
    """
    from armada.plans.engagement import refresh_chat_depth

    schema = SCHEMAS["chat_send_log"]

    def refresh(batch: DataFrame, batch_id: int) -> None:
        days = [r[0] for r in batch.select("event_date").distinct().collect()]
        log = batch.sparkSession.read.schema(schema).parquet(source)
        refresh_chat_depth(log, asg, study, days, target)

    writer = (read_stream(spark, source, "chat_send_log", max_files)
              .filter(study.inner_days("event_date")).select("event_date")
              .writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint))
    return run_stream(writer, available_now)


def first_assignment_state(assignments: DataFrame) -> DataFrame:
    """Per (experiment, user) with a valid arm: the earliest assignment, ties by lowest arm."""
    first = F.min(F.struct(F.col("timestamp_assigned").alias("ts"),
                           arm_sort_key("variation_id").alias("arm")))
    return (assignments.filter(valid_arm("variation_id") & F.col("user_id").isNotNull())
            .groupBy("experiment_id", "user_id").agg(first.alias("first")))


def run_first_assignment(spark: SparkSession, source: str, target: str, checkpoint: str,
                         max_files: int | None = None, available_now: bool = True):
    """Keep each user's first arm per experiment from the assignment log folder ``source``.

    Update mode emits only the keys whose minimum changed in a batch; they are
    written to ``target/batch_id=<n>`` with overwrite, so a replayed batch
    replaces its own output.
    """
    def save(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    writer = (first_assignment_state(read_stream(spark, source, "assignment_log", max_files))
              .writeStream.outputMode("update").foreachBatch(save)
              .option("checkpointLocation", checkpoint))
    return run_stream(writer, available_now)


def read_first_assignment(spark: SparkSession, target: str) -> DataFrame:
    """The current first arm per (experiment, user): the smallest value any batch wrote for the key."""
    updates = spark.read.parquet(target)
    best = (updates.groupBy("experiment_id", "user_id").agg(F.min("first").alias("first")))
    return best.select("experiment_id", "user_id", F.col("first.arm.text").alias("variation"),
                       F.col("first.ts").alias("timestamp_assigned"))
