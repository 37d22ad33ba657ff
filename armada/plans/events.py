"""The stored event table that metrics, funnels and models can share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armada import sinks
from armada.operators import events
from armada.plans import params
from armada.sources.tables import Tables


def unified_event_log(spark: SparkSession, root: str) -> DataFrame:
    """All events of the six activity logs, stored by day under ``unified_events``; each folder of tables has its own.

    Only days on which rows arrived since the last run, or whose server events moved, are written
    again. Events without a user are kept apart, beside the others. The counts that tell which days
    are new are stored last, so a run that was stopped does its days again.
    """
    t, target = Tables(spark, root), f"{params.output_root(spark)}/unified_events/{params.slug(root)}"
    with sinks.evaluated_once(events.arrived(t)) as counts:
        changed = counts
        if sinks.folder_exists(spark, f"{target}/counts/_SUCCESS"):
            known = spark.read.schema(counts.schema).parquet(f"{target}/counts")
            changed = counts.exceptAll(known).union(known.exceptAll(counts))
        days = [r[0] for r in changed.select("event_date").distinct().collect()]  # one row per day
        if days or not sinks.folder_exists(spark, f"{target}/events"):
            new = F.col("event_date").isin([d for d in days if d]) | (F.col("event_date").isNull() if None in days else F.lit(False))
            owned = spark.createDataFrame([(d,) for d in days], "event_date date")
            with sinks.evaluated_once(events.unified_events(t, new)) as rows:
                sinks.replace_partitions(rows.filter(events.with_user()), f"{target}/events", owned, ["event_date"])
                sinks.replace_partitions(rows.filter(~events.with_user()), f"{target}/without_user", owned, ["event_date"])
            sinks.replace_table(counts, f"{target}/counts")
        schema = events.unified_events(t).schema
    return spark.read.schema(schema).parquet(f"{target}/events").select(*events.COLUMNS)
