"""Catalog jobs: flatten and export documents, choose experiments per tag, refresh the registry."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from armada import sinks
from armada.operators import catalog as cat
from armada.operators import history
from armada.plans import params
from armada.sources.files import read_experiment_pages
from armada.sources.tables import Tables


def _docs(spark: SparkSession, root: str, pages: str | None = None) -> DataFrame:
    """Experiment documents from the landed table, or from landed JSON pages when ``pages`` is given."""
    if pages:
        return read_experiment_pages(spark, pages)
    return Tables(spark, root).experiment_docs


def flatten_experiments(spark: SparkSession, root: str, export_to: str | None = None) -> DataFrame:
    """The flat catalog, also exported as CSV (header, multi-line fields quoted)."""
    flat = cat.flatten_experiments(_docs(spark, root))
    sinks.export_csv(flat, export_to or f"{params.output_root(spark)}/exports/flat_catalog")
    return flat


def newest_experiments(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    return cat.newest_experiments(_docs(spark, root), n)


def latest_per_tag(spark: SparkSession, root: str) -> DataFrame:
    return cat.latest_per_tag(_docs(spark, root)).select(
        "tag", "experiment_id", "experiment_name", "last_phase_start")


def eligible_experiments(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return cat.eligible_experiments(_docs(spark, root), params.as_of(spark, as_of))


def registry_path(spark: SparkSession) -> str:
    return f"{params.output_root(spark)}/experiment_registry"


def experiment_registry_refresh(spark: SparkSession, root: str, as_of=None,
                                manual: DataFrame | None = None, pages: str | None = None,
                                target: str | None = None) -> DataFrame:
    """Rebuild the registry from the documents as of ``as_of`` (UTC) and replace the stored table."""
    registry = cat.build_registry(_docs(spark, root, pages), params.as_of(spark, as_of), manual)
    path = target or registry_path(spark)
    sinks.replace_table(registry, path)
    return spark.read.schema(cat.REGISTRY_SCHEMA).parquet(path)


def registry(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The registry as of ``as_of``, computed from the documents (no stored table needed)."""
    return cat.build_registry(_docs(spark, root), params.as_of(spark, as_of))


def list_tags(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return cat.list_tags(registry(spark, root, as_of))


def experiment_by_tag(spark: SparkSession, root: str, as_of=None, tag: str | None = None) -> DataFrame:
    return cat.experiment_by_tag(registry(spark, root, as_of), params.setting(spark, "armada.tag", tag))


def phase_windows(spark: SparkSession, root: str) -> DataFrame:
    return cat.phase_windows(_docs(spark, root))


def lifetime_windows(spark: SparkSession, root: str) -> DataFrame:
    return cat.lifetime_windows(_docs(spark, root))


def registry_history(spark: SparkSession, root: str, first=None, last=None, landed=None, pages: str | None = None) -> DataFrame:
    """Which experiment each tag stood for on every day from ``first`` to ``last``, as spans of days.

    The documents are first merged into the stored versions: one that has changed gets a further version, valid
    from its last update, and days before that keep the earlier one. ``landed`` is when they were fetched (default: now).
    """
    versions = f"{params.output_root(spark)}/document_versions/{params.slug(pages or root)}"
    history.store_versions(_docs(spark, root, pages), versions, landed or dt.datetime.now(dt.timezone.utc))
    days = [dt.date.fromisoformat(str(params.setting(spark, f"armada.history.{end}", day))) for end, day in (("first", first), ("last", last))]
    return history.registry_history(spark.read.schema(history.VERSION_SCHEMA).parquet(versions), *days)
