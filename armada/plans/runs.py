"""Whole runs: everything for one tag's experiment, every engagement report, and all tags.

A run refreshes the registry, resolves the tag to its experiment (one
registry row reaches the driver), and stores each report under
``<output>/reports/<name>`` partitioned by experiment.  The returned
DataFrame lists every stored report with its row count for the experiment.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armada import sinks
from armada.operators import attribution as attr
from armada.operators import catalog as cat
from armada.operators import engagement as eng
from armada.operators import experiments as multi
from armada.operators import monetization as mon
from armada.operators import retention as ret
from armada.plans import catalog as catalog_jobs
from armada.plans import params
from armada.plans.engagement import chat_depth_report_path, inner_days, refresh_chat_depth
from armada.sources.tables import SCHEMAS, Tables
from armada.study import Study

SUMMARY_SCHEMA = "report string, experiment_id string, rows bigint"


def _stored(spark: SparkSession, name: str, experiment: str) -> DataFrame:
    path = f"{params.output_root(spark)}/reports/{name}"
    return (sinks.read_report(spark, path, experiment)
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("report"), F.lit(experiment).alias("experiment_id"), "rows"))


def _store_all(spark: SparkSession, reports: dict[str, DataFrame], experiment: str) -> DataFrame:
    root = f"{params.output_root(spark)}/reports"
    for name, df in reports.items():
        sinks.write_report(df, f"{root}/{name}", experiment)
    return reduce(DataFrame.unionByName, [_stored(spark, n, experiment) for n in reports])


def engagement_reports(t: Tables, s: Study) -> dict[str, DataFrame]:
    """Every engagement metric of the experiment except the day-refreshed chat depth."""
    chat, ui, asg = t.chat_send_log, t.ui_event_log, t.assignment_log
    return {
        "continue_daily": eng.continue_daily(chat, asg, s),
        "regenerate_daily": eng.regenerate_daily(chat, asg, s),
        "edit_daily": eng.edit_daily(chat, asg, s),
        "conversations_daily": eng.conversations_daily(chat, asg, s),
        "reset_daily": eng.reset_daily(ui, asg, s),
        "view_daily": eng.view_daily(ui, asg, s),
        "follow_daily": eng.follow_daily(ui, asg, s),
        "click_rate_daily": eng.click_rate_daily(ui, asg, s),
        "chat_start_rate_daily": eng.chat_start_rate_daily(ui, chat, asg, s),
        "session_time_daily": eng.session_time_daily(t.app_sessions, asg, s),
        "edits_per_user_day": eng.edits_per_user_day(chat, asg, s),
        "chat_total": eng.chat_total(t.backend_log, asg, s),
        "continue_total": eng.continue_total(chat, asg, s),
        "reset_total": eng.reset_total(ui, asg, s),
        "follow_total": eng.follow_total(ui, asg, s),
        "edit_total": eng.edit_total(chat, asg, s),
        "new_conversations_total": eng.new_conversations_total(chat, asg, s),
        "regenerate_total": eng.regenerate_total(chat, asg, s),
        "view_total": eng.view_total(ui, asg, s),
        "dwell_time": eng.dwell_time(ui, asg, s),
    }


def revenue_reports(t: Tables, s: Study) -> dict[str, DataFrame]:
    buy, asg = t.purchase_log, t.assignment_log
    recharge = mon.recharge_metrics(buy, asg, s)
    subs = mon.subscription_metrics(t.store_notices, buy, asg, s)
    ads = mon.ad_metrics(t.ad_log, asg, s)
    return {
        "arpu_daily": mon.arpu_daily(buy, t.ui_event_log, asg, s),
        "arppu_daily": mon.arppu_daily(buy, asg, s),
        "ltv_daily": mon.ltv_daily(buy, asg, s),
        "payment_rate_daily": mon.payment_rate_daily(buy, asg, s),
        "arpu_total": mon.arpu_total(buy, asg, s),
        "arppu_total": mon.arppu_total(buy, asg, s),
        "ltv_from_first_payment": mon.ltv_from_first_payment(buy, asg, s),
        "recharge_metrics": recharge,
        "recharge_comparison": mon.recharge_comparison(recharge, s.control),
        "subscription_metrics": subs,
        "subscription_comparison": mon.subscription_comparison(subs, s.control),
        "subscription_metrics_by_flag": mon.subscription_metrics_by_flag(buy, asg, s),
        "ad_metrics": ads,
        "ad_comparison": mon.ad_comparison(ads, s.control),
    }


def _retention(spark: SparkSession, t: Tables, s: Study) -> DataFrame:
    """Store both wide tables first, then build every retention report from the stored counts."""
    root = f"{params.output_root(spark)}/reports"
    new_wide = ret.new_user_retention_wide(t.user_first_visit, t.user_active_day, t.assignment_log, s)
    act_wide = ret.active_user_retention_wide(t.user_active_day, t.assignment_log, s)
    sinks.write_report(new_wide, f"{root}/new_user_retention_wide", s.experiment)
    sinks.write_report(act_wide, f"{root}/active_user_retention_wide", s.experiment)
    new_wide = sinks.read_report(spark, f"{root}/new_user_retention_wide", s.experiment).select(
        *ret.WIDE_COLUMNS)
    act_wide = sinks.read_report(spark, f"{root}/active_user_retention_wide", s.experiment).select(
        *ret.WIDE_COLUMNS)
    rates = ret.retention_rates(new_wide)
    frequentist = ret.retention_report_frequentist(new_wide, s.control)
    reports = {
        "retention_rates": rates,
        "retention_significance": ret.retention_significance(rates, s.control),
        "retention_report_frequentist": frequentist,
        "retention_report_display": ret.retention_report_display(frequentist),
        "mean_retention_curve": ret.mean_retention_curve(rates, s.control),
        "new_user_retention_report": ret.retention_report_bayes(new_wide, s.control, trim=True),
        "active_user_retention_report": ret.retention_report_bayes(act_wide, s.control, trim=False),
        "pooled_new_user_retention": ret.pooled_retention(new_wide, s.control),
        "pooled_active_retention": ret.pooled_retention(act_wide, s.control),
    }
    summary = _store_all(spark, reports, s.experiment)
    return summary.unionByName(_stored(spark, "new_user_retention_wide", s.experiment)).unionByName(
        _stored(spark, "active_user_retention_wide", s.experiment))


def _chat_depth(spark: SparkSession, t: Tables, s: Study) -> DataFrame:
    target = chat_depth_report_path(spark)
    refresh_chat_depth(t.chat_send_log, t.assignment_log, s, inner_days(s), target)
    return _stored(spark, "chat_depth_daily", s.experiment)


SLICED_LOGS = ("chat_send_log", "ui_event_log")


class _SlicedTables:
    """Raw tables, except that the sliced logs are read from their written slices."""

    def __init__(self, tables: Tables, slices: dict[str, DataFrame]):
        self._tables, self._slices = tables, slices

    def __getattr__(self, name: str) -> DataFrame:
        return self._slices[name] if name in self._slices else getattr(self._tables, name)


@contextmanager
def written_once(spark: SparkSession, tables: dict[str, DataFrame]):
    """The given tables, written to the shared folder and read back; the copies go when the block ends."""
    folder = f"{params.shared_dir(spark)}/armada-slices/{uuid.uuid4().hex}"
    try:
        for name, df in tables.items():
            df.write.parquet(f"{folder}/{name}")
        yield {name: spark.read.schema(df.schema).parquet(f"{folder}/{name}") for name, df in tables.items()}
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def experiment_slice(spark: SparkSession, t: Tables, s: Study):
    """The experiment's rows of the chat and client logs, written once to the shared folder.

    A row is kept when its user ever held an arm of the experiment and its
    event date lies in [date(S), date(E)] or its ingest time in [S, E]; every
    metric of a run filters within that, so all of them read the slice instead
    of the whole logs.
    """
    users = attr.ever_arms(t.assignment_log, s).select("user_id").distinct()
    keep = s.dates_in_window("event_date") | s.instant_in_window("ingest_timestamp")
    with written_once(spark, {name: t[name].filter(keep).join(users, "user_id", "left_semi").select(*t[name].columns)
                              for name in SLICED_LOGS}) as slices:
        yield _SlicedTables(t, slices)


def resolve(spark: SparkSession, root: str, tag: str | None, as_of) -> Study | None:
    """Refresh the stored registry and resolve ``tag`` to its experiment's study."""
    registry = catalog_jobs.experiment_registry_refresh(spark, root, as_of)
    return cat.resolve_study(registry, params.setting(spark, "armada.tag", tag))


def full_tag_run(spark: SparkSession, root: str, tag: str | None = None, as_of=None) -> DataFrame:
    """Every retention, engagement, revenue and comparison report of the tag's experiment."""
    s = resolve(spark, root, tag, as_of)
    if s is None:
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    t = Tables(spark, root)
    parts = [_retention(spark, t, s)]
    with experiment_slice(spark, t, s) as sliced:
        parts += [_chat_depth(spark, sliced, s),
                  _store_all(spark, engagement_reports(sliced, s), s.experiment),
                  _store_all(spark, revenue_reports(sliced, s), s.experiment)]
    return reduce(DataFrame.unionByName, parts)


def engagement_refresh_run(spark: SparkSession, root: str, tag: str | None = None,
                           as_of=None) -> DataFrame:
    """Every engagement report of the tag's experiment, daily chat depth refreshed day by day."""
    s = resolve(spark, root, tag, as_of)
    if s is None:
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    with experiment_slice(spark, Tables(spark, root), s) as sliced:
        return _chat_depth(spark, sliced, s).unionByName(
            _store_all(spark, engagement_reports(sliced, s), s.experiment))


def all_tags_metrics(t: Tables, studies: multi.Studies) -> dict[str, DataFrame]:
    """Every report that is computed from the logs, for all studies at once."""
    chat, ui, buy, asg = t.chat_send_log, t.ui_event_log, t.purchase_log, t.assignment_log
    return {
        "new_user_retention_wide": multi.new_user_retention_wide(t.user_first_visit, t.user_active_day, asg, studies),
        "active_user_retention_wide": multi.active_user_retention_wide(t.user_active_day, asg, studies),
        "country_active_retention": multi.active_user_retention_wide(
            t.user_active_day, asg, studies, country=ret.user_country(t.backend_log)),
        "chat_depth_daily": multi.chat_depth_daily(chat, asg, studies),
        "continue_daily": multi.continue_daily(chat, asg, studies),
        "regenerate_daily": multi.regenerate_daily(chat, asg, studies),
        "edit_daily": multi.edit_daily(chat, asg, studies),
        "reset_daily": multi.reset_daily(ui, asg, studies),
        "view_daily": multi.view_daily(ui, asg, studies),
        "follow_daily": multi.follow_daily(ui, asg, studies),
        "conversations_daily": multi.conversations_daily(chat, asg, studies),
        "session_time_daily": multi.session_time_daily(t.app_sessions, asg, studies),
        "click_rate_daily": multi.click_rate_daily(ui, asg, studies),
        "chat_start_rate_daily": multi.chat_start_rate_daily(ui, chat, asg, studies),
        "edits_per_user_day": multi.edits_per_user_day(chat, asg, studies),
        "chat_total": multi.chat_total(t.backend_log, asg, studies),
        "continue_total": multi.continue_total(chat, asg, studies),
        "regenerate_total": multi.regenerate_total(chat, asg, studies),
        "edit_total": multi.edit_total(chat, asg, studies),
        "reset_total": multi.reset_total(ui, asg, studies),
        "view_total": multi.view_total(ui, asg, studies),
        "follow_total": multi.follow_total(ui, asg, studies),
        "new_conversations_total": multi.new_conversations_total(chat, asg, studies),
        "dwell_time": multi.dwell_time(ui, asg, studies),
        "arpu_daily": multi.arpu_daily(buy, ui, asg, studies),
        "arppu_daily": multi.arppu_daily(buy, asg, studies),
        "ltv_daily": multi.ltv_daily(buy, asg, studies),
        "payment_rate_daily": multi.payment_rate_daily(buy, asg, studies),
        "arpu_total": multi.arpu_total(buy, asg, studies),
        "arppu_total": multi.arppu_total(buy, asg, studies),
        "ltv_from_first_payment": multi.ltv_from_first_payment(buy, asg, studies),
        "recharge_metrics": multi.recharge_metrics(buy, asg, studies),
        "subscription_metrics": multi.subscription_metrics(t.store_notices, buy, asg, studies),
        "subscription_metrics_by_flag": multi.subscription_metrics_by_flag(buy, asg, studies),
        "ad_metrics": multi.ad_metrics(t.ad_log, asg, studies),
    }


def all_tags_comparisons(stored: dict[str, DataFrame], studies: multi.Studies) -> dict[str, DataFrame]:
    """Every report that compares arms with control, from the stored metrics of all studies."""
    controls, by, control = studies.windows.select("experiment_id", "control"), ["experiment_id", "control"], F.col("control")
    new, active, recharge, subscriptions, ads = (stored[name].join(controls, "experiment_id") for name in (
        "new_user_retention_wide", "active_user_retention_wide", "recharge_metrics", "subscription_metrics", "ad_metrics"))
    reports = {
        "new_user_retention_report": ret.retention_report_bayes(new, control, trim=True, by=by),
        "active_user_retention_report": ret.retention_report_bayes(active, control, trim=False, by=by),
        "pooled_new_user_retention": ret.pooled_retention(new, control, by=by),
        "pooled_active_retention": ret.pooled_retention(active, control, by=by),
        "retention_report_frequentist": ret.retention_report_frequentist(new, control, by=by),
        "recharge_comparison": mon.recharge_comparison(recharge, control, by),
        "subscription_comparison": mon.subscription_comparison(subscriptions, control, by),
        "ad_comparison": mon.ad_comparison(ads, control, by),
    }
    return {name: df.drop("control") for name, df in reports.items()}


def all_tags_path(spark: SparkSession, report: str) -> str:
    """Where ``all_tags_run`` stores a report, partitioned by ``experiment_id`` as ``row_windows`` writes it."""
    return f"{params.output_root(spark)}/tag_reports/{report}"


def all_tags_run(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Refresh the registry, then compute and store every report for each of its rows.

    Each report is one plan for all registry rows, over assignments and logs that are cut to the
    rows' users and windows once. A row's previous results are replaced. Returns one row per registry
    row and report, ``row_count`` being the number of its stored rows, perhaps 0.
    """
    registry = catalog_jobs.experiment_registry_refresh(spark, root, as_of)
    studies = multi.Studies.of(multi.row_windows(registry))
    if studies.count == 0:
        return spark.createDataFrame([], "tags string, experiment_id string, report string, row_count bigint")
    t, owned, stored = Tables(spark, root), studies.windows.select("experiment_id"), {}
    asg = multi.row_assignments(t.assignment_log, studies)
    users = multi.ever_arms(asg, studies).select("user_id").distinct()
    keep = studies.dates_in_span("event_date") | studies.instants_in_span("ingest_timestamp")

    def store(reports: dict[str, DataFrame]) -> None:
        for name, df in reports.items():
            path = all_tags_path(spark, name)
            sinks.replace_partitions(df, path, owned, ["experiment_id"])
            stored[name] = sinks.read_report(spark, path, schema=df.schema)

    with written_once(spark, {"assignment_log": asg} | {
            name: t[name].filter(keep).join(users, "user_id", "left_semi").select(*t[name].columns)
            for name in SLICED_LOGS}) as slices:
        store(all_tags_metrics(_SlicedTables(t, slices), studies))
    store(all_tags_comparisons(stored, studies))
    counts = reduce(DataFrame.unionByName, [
        df.groupBy("experiment_id").agg(F.count(F.lit(1)).alias("n")).withColumn("report", F.lit(name))
        for name, df in stored.items()])
    every = studies.windows.select("tags", "experiment", "experiment_id",
                                   F.explode(F.array(*map(F.lit, stored))).alias("report"))
    return every.join(counts, ["experiment_id", "report"], "left").select(
        "tags", F.col("experiment").alias("experiment_id"), "report",
        F.coalesce("n", F.lit(0)).cast("long").alias("row_count"))
