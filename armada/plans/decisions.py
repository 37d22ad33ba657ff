"""Jobs behind decisions on experiments; those that dashboards read are stored as named tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from armada import sinks
from armada.operators import decisions, retention
from armada.plans import catalog, comparisons, params
from armada.sources.tables import Tables


def _published(spark: SparkSession, report: DataFrame, name: str) -> DataFrame:
    target = f"{params.output_root(spark)}/{name}"
    sinks.replace_table(report, target)
    return spark.read.schema(report.schema).parquet(target)


def stopping_report(spark: SparkSession, root: str, as_of=None, alpha: float = 0.05, tau: float = 0.01, least_users: int = 100) -> DataFrame:
    """The day on which each experiment's purchase result could be called, stored under ``stopping_report``."""
    t = Tables(spark, root)
    report = decisions.stopping_report(t.experiment_docs, t.assignment_log, t.purchase_log, params.as_of(spark, as_of), alpha, tau, least_users)
    return _published(spark, report, "stopping_report")


def decision_review(spark: SparkSession, root: str, as_of=None, alpha: float = 0.05) -> DataFrame:
    """Whether the data of each stopped experiment confirms its declared winner, stored under ``decision_review``."""
    t = Tables(spark, root)
    return _published(spark, decisions.decision_review(t.experiment_docs, t, params.as_of(spark, as_of), alpha), "decision_review")


def segment_effects(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Effects of every registry experiment by platform, country and visitor kind, stored under ``segment_effects``."""
    users = comparisons.user_experiment_wide(spark, root, as_of)
    countries = retention.user_country(Tables(spark, root).backend_log)
    return _published(spark, decisions.segment_effects(users, catalog.registry(spark, root, as_of), countries), "segment_effects")


def experiment_interactions(spark: SparkSession, root: str, control=None) -> DataFrame:
    """Whether the effect of an experiment depends on a user's arm in another one."""
    return decisions.experiment_interactions(Tables(spark, root), params.setting(spark, "armada.control", control))
