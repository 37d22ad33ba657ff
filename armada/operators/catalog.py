"""Experiment catalog: flatten documents, pick the live experiment per tag, build the registry.

Experiment documents are a small dimension (hundreds of rows), so the window
functions here run over tiny inputs; the registry they produce is the one
DataFrame the metric jobs may broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armada.functions.columns import parse_iso_time, whole_days
from armada.study import Study, instant_literal

REGISTRY_SCHEMA = T.StructType([
    T.StructField("experiment_id", T.StringType()),
    T.StructField("tags", T.StringType()),
    T.StructField("phase_start_time", T.TimestampType()),
    T.StructField("phase_end_time", T.TimestampType()),
    T.StructField("number_of_variations", T.IntegerType()),
    T.StructField("control_group_key", T.StringType()),
])

# Largest experiment duration, in whole days, that the registry accepts.
MAX_DURATION_DAYS = 90
# Smallest age of the last phase start, in whole days, that the registry accepts.
MIN_AGE_DAYS = 2
ID_PATTERN = r"^[a-zA-Z0-9_-]{1,64}$"


def _as_of(as_of) -> F.Column:
    if isinstance(as_of, F.Column):
        return as_of
    if isinstance(as_of, str):
        as_of = Study.of("", as_of, as_of).start
    return instant_literal(as_of)


def flatten_experiments(docs: DataFrame) -> DataFrame:
    """One flat catalog row per document: tags, phases as text, arm count, control and result."""
    phase_text = F.transform(
        "phases",
        lambda p: F.concat(F.coalesce(p["name"], F.lit("None")), F.lit(" ("),
                           F.coalesce(p["dateStarted"], F.lit("None")), F.lit(" - "),
                           F.coalesce(p["dateEnded"], F.lit("None")), F.lit(")")))
    return docs.select(
        F.col("id").alias("experiment_id"),
        F.col("name").alias("experiment_name"),
        "project", "hypothesis", "description",
        F.array_join(F.coalesce("tags", F.array().cast("array<string>")), ", ").alias("tags"),
        "owner",
        parse_iso_time("dateCreated", whole_seconds=False).alias("date_created"),
        parse_iso_time("dateUpdated", whole_seconds=False).alias("date_updated"),
        "archived", "status",
        F.col("autoRefresh").alias("auto_refresh"),
        F.col("hashAttribute").alias("hash_attribute"),
        F.col("hashVersion").alias("hash_version"),
        F.coalesce(F.size("variations"), F.lit(0)).cast("int").alias("variations"),
        F.try_element_at("variations", F.lit(1))["key"].alias("control_group_id"),
        F.array_join(F.coalesce(phase_text, F.array().cast("array<string>")), "; ")
        .alias("phases_info"),
        F.col("resultSummary.status").alias("result_status"),
        F.col("resultSummary.winner").alias("winner"),
    )


def newest_experiments(docs: DataFrame, n: int = 3) -> DataFrame:
    """The n documents created most recently (unparsable creation times last, ties by id)."""
    created = parse_iso_time("dateCreated", whole_seconds=False)
    top = (docs.select(F.col("id").alias("experiment_id"), F.col("name").alias("experiment_name"),
                       created.alias("date_created"))
           .orderBy(F.col("date_created").desc_nulls_last(), "experiment_id")
           .limit(n))
    rank = F.row_number().over(Window.orderBy(F.col("date_created").desc_nulls_last(),
                                              "experiment_id"))
    return top.select(rank.cast("int").alias("rank"), "experiment_id", "experiment_name",
                      "date_created")


def _last_phase(docs: DataFrame) -> DataFrame:
    last = F.try_element_at("phases", F.lit(-1))
    return docs.select(
        "*",
        parse_iso_time(last["dateStarted"]).alias("_start"),
        parse_iso_time(last["dateEnded"]).alias("_end"),
        (last.isNotNull() & last["dateEnded"].isNull()).alias("_open"),
    )


def latest_per_tag(docs: DataFrame, by=()) -> DataFrame:
    """Per distinct tag, the document whose last phase started latest (missing starts last, ties by id).

    Here and below, ``by`` names columns of ``docs`` that tell several sets of documents apart.
    """
    tagged = (_last_phase(docs)
              .select(*by, F.explode(F.array_distinct("tags")).alias("tag"), "id", "name",
                      "_start", "_end", "_open"))
    order = Window.partitionBy(*by, "tag").orderBy(F.col("_start").desc_nulls_last(), "id")
    return (tagged.withColumn("_rank", F.row_number().over(order))
            .filter("_rank = 1")
            .select(*by, "tag", F.col("id").alias("experiment_id"), F.col("name").alias("experiment_name"),
                    F.col("_start").alias("last_phase_start"), "_end", "_open"))


def eligible_experiments(docs: DataFrame, as_of, by=()) -> DataFrame:
    """latest_per_tag rows whose last phase started >= 2 whole days before as_of and lasts <= 90 days.

    An open phase ends at as_of.  A dropped tag gets no row; no older experiment replaces it.
    """
    now = _as_of(as_of)
    latest = latest_per_tag(docs, by)
    end = F.when(F.col("_open"), now).otherwise(F.col("_end"))
    days = whole_days("last_phase_start", "phase_end_time")
    return (latest.withColumn("phase_end_time", end)
            .withColumn("days", days)
            .filter(F.col("last_phase_start").isNotNull()
                    & (whole_days(F.col("last_phase_start"), now) >= MIN_AGE_DAYS)
                    & (F.col("days") <= MAX_DURATION_DAYS))
            .select(*by, "tag", "experiment_id", "experiment_name",
                    F.col("last_phase_start").alias("phase_start_time"), "phase_end_time", "days"))


def tag_key(tags) -> F.Column:
    """Registry tag key: all tags joined by '_' with every space removed."""
    return F.replace(F.array_join(tags, "_"), F.lit(" "), F.lit(""))


def build_registry(docs: DataFrame, as_of, manual: DataFrame | None = None, by=()) -> DataFrame:
    """Registry rows (experiment name, tag key, window, arm count, control) of eligible experiments.

    ``as_of`` may be a column of ``docs`` among ``by``, for the registries of many moments in one plan.

    Manual rows are appended; on a repeated (experiment_id, tags) the fetched row wins.
    """
    eligible = eligible_experiments(docs, as_of, by)
    fetched = (eligible.join(docs.select(*by, F.col("id").alias("experiment_id"), "tags", "variations"),
                             [*by, "experiment_id"])
               .select(*by, F.col("experiment_name").alias("experiment_id"),
                       tag_key(F.col("tags")).alias("tags"),
                       "phase_start_time", "phase_end_time",
                       F.coalesce(F.size("variations"), F.lit(0)).cast("int")
                       .alias("number_of_variations"),
                       F.try_element_at("variations", F.lit(1))["key"].alias("control_group_key"),
                       F.lit(0).alias("_priority"), F.col("experiment_id").alias("_doc")))
    rows = fetched
    if manual is not None:
        rows = rows.unionByName(
            manual.select(*[F.col(f.name).cast(f.dataType) for f in REGISTRY_SCHEMA.fields])
            .withColumn("_priority", F.lit(1)).withColumn("_doc", F.lit(None).cast("string")))
    order = Window.partitionBy(*by, "experiment_id", "tags").orderBy(
        "_priority", F.col("phase_start_time").desc_nulls_last(), "_doc")
    return (rows.withColumn("_rank", F.row_number().over(order)).filter("_rank = 1")
            .select(*by, *REGISTRY_SCHEMA.fieldNames()))


def list_tags(registry: DataFrame) -> DataFrame:
    """Distinct non-empty trimmed tag keys of the registry."""
    key = F.regexp_replace("tags", r"(?U)^\s+|\s+$", "")
    return registry.select(key.alias("tag_key")).filter(F.col("tag_key") != "").distinct()


def experiment_by_tag(registry: DataFrame, tag: str) -> DataFrame:
    """The registry row with tag key exactly ``tag`` and the latest start (ties by smaller name)."""
    return (registry.filter(F.col("tags") == F.lit(tag))
            .orderBy(F.col("phase_start_time").desc_nulls_last(), "experiment_id")
            .limit(1))


def phase_windows(docs: DataFrame) -> DataFrame:
    """Per document, its first closed phase as an analysis window; days = whole days + 1."""
    closed = F.filter("phases", lambda p: parse_iso_time(p["dateStarted"]).isNotNull()
                      & parse_iso_time(p["dateEnded"]).isNotNull())
    first = F.try_element_at(closed, F.lit(1))
    return (docs.select(F.col("id").alias("experiment_id"), F.col("name").alias("experiment_name"),
                        parse_iso_time(first["dateStarted"]).alias("start_time"),
                        parse_iso_time(first["dateEnded"]).alias("end_time"),
                        F.col("id").rlike(ID_PATTERN).alias("valid_id"))
            .filter(F.col("start_time").isNotNull())
            .withColumn("days", whole_days("start_time", "end_time") + 1)
            .filter(F.col("days") >= 1)
            .select("experiment_id", "experiment_name", "start_time", "end_time", "days",
                    F.coalesce("valid_id", F.lit(False)).alias("valid_id")))


def lifetime_windows(docs: DataFrame) -> DataFrame:
    """Per document, creation to last update as a window; days = whole days + 1."""
    return (docs.select(F.col("id").alias("experiment_id"),
                        parse_iso_time("dateCreated").alias("start_time"),
                        parse_iso_time("dateUpdated").alias("end_time"))
            .filter(F.col("start_time").isNotNull() & F.col("end_time").isNotNull()
                    & (F.col("end_time") >= F.col("start_time")))
            .withColumn("days", whole_days("start_time", "end_time") + 1))


def registry_study(registry_row) -> Study:
    """A ``Study`` from one collected registry row."""
    return Study.of(registry_row["experiment_id"], registry_row["phase_start_time"],
                    registry_row["phase_end_time"], registry_row["control_group_key"] or "0")


def resolve_study(registry: DataFrame, tag: str) -> Study | None:
    """Look up the experiment of a tag key; collects at most one registry row.

    None when no row has the key, or when the row found lacks a start or end.
    """
    rows = experiment_by_tag(registry, tag).take(1)
    if not rows or rows[0]["phase_start_time"] is None or rows[0]["phase_end_time"] is None:
        return None
    return registry_study(rows[0])


def as_of_datetime(value) -> dt.datetime:
    return Study.of("", value, value).start
