"""The experiment registry on past days, from documents kept in all their versions.

Versions are only ever added. A document's first version counts from the beginning, a later one from the
update that made it. Within a version, phases that had not started yet are left out, and phases that had
not ended yet are open, so a registry for a past day sees what could be known then.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armada.functions.columns import parse_iso_time
from armada.operators.catalog import build_registry
from armada.sinks import folder_exists
from armada.sources.tables import EXPERIMENT_DOC_SCHEMA
from armada.study import Study, instant_literal

FIELDS = EXPERIMENT_DOC_SCHEMA.fieldNames()
VERSION_SCHEMA = T.StructType([*EXPERIMENT_DOC_SCHEMA.fields, T.StructField("digest", T.StringType()), T.StructField("valid_from", T.TimestampType())])


def store_versions(docs: DataFrame, target: str, landed: dt.datetime) -> None:
    """Add a version to the table at ``target`` for every document that is new or differs from its latest version.

    A changed document is valid from its ``dateUpdated``, or from ``landed`` if that has not moved on.
    """
    spark = docs.sparkSession
    new = docs.select(*FIELDS, F.sha2(F.to_json(F.struct(*FIELDS)), 256).alias("digest"))
    first = F.lit(None).cast("timestamp")
    if not folder_exists(spark, target):
        new.withColumn("valid_from", first).coalesce(1).write.parquet(target)
        return
    order = F.struct(F.coalesce("valid_from", F.timestamp_seconds(F.lit(0))), "digest")
    latest = (spark.read.schema(VERSION_SCHEMA).parquet(target).groupBy("id")
              .agg(F.max_by(F.struct("digest", "valid_from", "dateUpdated"), order).alias("last")))
    updated = parse_iso_time("dateUpdated")
    before = F.greatest("last.valid_from", parse_iso_time("last.dateUpdated"))
    since = F.when(F.col("last").isNull(), first).when(updated > before, updated).otherwise(instant_literal(Study.of("", landed, landed).start))
    changed = (new.join(latest, "id", "left").filter(F.col("last").isNull() | (F.col("last.digest") != F.col("digest")))
               .withColumn("valid_from", since).select(*VERSION_SCHEMA.fieldNames()))
    if not changed.isEmpty():
        changed.coalesce(1).write.mode("append").parquet(target)


def documents_at(versions: DataFrame, moment: Column) -> DataFrame:
    """Documents as they stood at ``moment``, which may be a column of ``versions``."""
    known = F.coalesce(parse_iso_time("dateCreated") <= moment, F.lit(True))
    valid = F.coalesce(F.col("valid_from") <= moment, F.lit(True)) & F.coalesce(moment < F.col("valid_to"), F.lit(True))
    started = F.filter("phases", lambda p: F.coalesce(parse_iso_time(p["dateStarted"]) <= moment, F.lit(True)))
    phases = F.transform(started, lambda p: F.struct(
        p["name"].alias("name"), p["dateStarted"].alias("dateStarted"),
        F.when(F.coalesce(parse_iso_time(p["dateEnded"]) > moment, F.lit(False)), None).otherwise(p["dateEnded"]).alias("dateEnded")))
    return versions.filter(known & valid).withColumn("phases", phases)


def registry_history(versions: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per experiment and tag key, the spans of days between ``first`` and ``last`` with the same registry row.

    The registry of a day is that of its midnight (UTC). Only the end of an open phase, which moves daily, may differ within a span.
    """
    following = Window.partitionBy("id").orderBy(F.col("valid_from").asc_nulls_first(), "digest")
    days = F.sequence(F.lit(first), F.lit(last)) if first <= last else F.array().cast("array<date>")
    daily = versions.withColumn("valid_to", F.lead("valid_from").over(following)).withColumn("day", F.explode(days))
    moment = F.col("day").cast("timestamp")
    rows = build_registry(documents_at(daily, moment).withColumn("moment", moment), F.col("moment"), by=("day", "moment"))
    same = ["experiment_id", "tags", "phase_start_time", "number_of_variations", "control_group_key"]
    place = F.row_number().over(Window.partitionBy(*same).orderBy("day"))
    return (rows.withColumn("run", F.date_sub("day", place)).groupBy(*same, "run")
            .agg(F.min("day").alias("valid_from"), F.max("day").alias("valid_to"))
            .select("experiment_id", "tags", "valid_from", "valid_to", "phase_start_time", "number_of_variations", "control_group_key"))
