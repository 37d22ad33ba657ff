"""Retention jobs for one experiment: wide counts, rates, comparisons and the stored reports.

Every function takes the session, the folder of raw tables and optional
experiment parameters (see ``armada.plans.params``).  Jobs that store a table
return what they stored, read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from armada import sinks
from armada.operators import retention as ret
from armada.plans import params
from armada.sources.tables import Tables


def _inputs(spark: SparkSession, root: str, kw: dict):
    return Tables(spark, root), params.study(spark, **kw)


def _report_path(spark: SparkSession, name: str) -> str:
    return f"{params.output_root(spark)}/reports/{name}"


def store(df: DataFrame, spark: SparkSession, name: str, experiment: str) -> DataFrame:
    """Replace the experiment's rows of report ``name`` and return them as stored."""
    path = _report_path(spark, name)
    sinks.write_report(df, path, experiment)
    return sinks.read_report(spark, path, experiment).select(*df.columns)


def new_user_wide(spark, root, **kw) -> DataFrame:
    t, s = _inputs(spark, root, kw)
    return ret.new_user_retention_wide(t.user_first_visit, t.user_active_day, t.assignment_log, s)


def active_user_wide(spark, root, **kw) -> DataFrame:
    t, s = _inputs(spark, root, kw)
    return ret.active_user_retention_wide(t.user_active_day, t.assignment_log, s)


def new_user_retention_wide(spark: SparkSession, root: str, **kw) -> DataFrame:
    """Store and return the new-user wide table of the experiment."""
    s = params.study(spark, **kw)
    return store(new_user_wide(spark, root, **kw), spark, "new_user_retention_wide", s.experiment)


def new_user_retention_rolling(spark: SparkSession, root: str, **kw) -> DataFrame:
    """Per first-visit day and arm: cohort size and users back on day 1/3/7/15 or any later day."""
    t, s = _inputs(spark, root, kw)
    return ret.new_user_retention_rolling(t.user_first_visit, t.user_active_day, t.assignment_log, s)


def active_user_retention_wide(spark: SparkSession, root: str, **kw) -> DataFrame:
    """Store and return the active-user wide table of the experiment."""
    s = params.study(spark, **kw)
    return store(active_user_wide(spark, root, **kw), spark, "active_user_retention_wide", s.experiment)


def user_country(spark: SparkSession, root: str) -> DataFrame:
    return ret.user_country(Tables(spark, root).backend_log)


def country_active_retention(spark: SparkSession, root: str, **kw) -> DataFrame:
    t, s = _inputs(spark, root, kw)
    return ret.country_active_retention(t.user_active_day, t.assignment_log, t.backend_log, s)


def retention_curve(spark: SparkSession, root: str, event_name: str | None = None,
                    max_day: int = 16, **kw) -> DataFrame:
    t, s = _inputs(spark, root, kw)
    return ret.retention_curve(t.user_first_visit, t.backend_log, t.assignment_log, s,
                               params.setting(spark, "armada.retention.event", event_name), max_day)


def baseline_retention_test(spark: SparkSession, root: str, **kw) -> DataFrame:
    return ret.baseline_retention_test(retention_curve(spark, root, **kw))


def retention_rates(spark: SparkSession, root: str, **kw) -> DataFrame:
    return ret.retention_rates(new_user_wide(spark, root, **kw))


def retention_significance(spark: SparkSession, root: str, **kw) -> DataFrame:
    s = params.study(spark, **kw)
    return ret.retention_significance(retention_rates(spark, root, **kw), s.control)


def retention_report_frequentist(spark: SparkSession, root: str, **kw) -> DataFrame:
    s = params.study(spark, **kw)
    return ret.retention_report_frequentist(new_user_wide(spark, root, **kw), s.control)


def retention_report_display(spark: SparkSession, root: str, **kw) -> DataFrame:
    return ret.retention_report_display(retention_report_frequentist(spark, root, **kw))


def mean_retention_curve(spark: SparkSession, root: str, **kw) -> DataFrame:
    s = params.study(spark, **kw)
    return ret.mean_retention_curve(retention_rates(spark, root, **kw), s.control)


def new_user_retention_report(spark: SparkSession, root: str, **kw) -> DataFrame:
    """Store the wide counts, then the trimmed Bayesian D1 report built from the stored counts."""
    s = params.study(spark, **kw)
    wide = new_user_retention_wide(spark, root, **kw)
    report = ret.retention_report_bayes(wide, s.control, trim=True)
    return store(report, spark, "new_user_retention_report", s.experiment)


def active_user_retention_report(spark: SparkSession, root: str, **kw) -> DataFrame:
    """Store the wide counts, then the untrimmed Bayesian D1 report built from the stored counts."""
    s = params.study(spark, **kw)
    wide = active_user_retention_wide(spark, root, **kw)
    report = ret.retention_report_bayes(wide, s.control, trim=False)
    return store(report, spark, "active_user_retention_report", s.experiment)


def pooled_new_user_retention(spark: SparkSession, root: str, **kw) -> DataFrame:
    s = params.study(spark, **kw)
    return ret.pooled_retention(new_user_wide(spark, root, **kw), s.control)


def pooled_active_retention(spark: SparkSession, root: str, **kw) -> DataFrame:
    s = params.study(spark, **kw)
    return ret.pooled_retention(active_user_wide(spark, root, **kw), s.control)


def large_count_chance_to_win(spark: SparkSession, root: str, **kw) -> DataFrame:
    s = params.study(spark, **kw)
    return ret.large_count_chance_to_win(new_user_wide(spark, root, **kw), s.control)


def bayes_interval_sampled(spark: SparkSession, root: str, **kw) -> DataFrame:
    s = params.study(spark, **kw)
    return ret.bayes_interval_sampled(new_user_wide(spark, root, **kw), s.control, trim=True)
