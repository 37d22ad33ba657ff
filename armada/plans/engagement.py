"""Engagement jobs for one experiment, plus the stored daily chat-depth report and its day refresh."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armada import sinks
from armada.operators import attribution as attr
from armada.operators import engagement as eng
from armada.operators import usage
from armada.plans import params
from armada.sources.tables import Tables
from armada.study import Study


def _inputs(spark: SparkSession, root: str, kw: dict):
    return Tables(spark, root), params.study(spark, **kw)


def _chat(op):
    def job(spark: SparkSession, root: str, **kw) -> DataFrame:
        t, s = _inputs(spark, root, kw)
        return op(t.chat_send_log, t.assignment_log, s)
    job.__doc__ = op.__doc__
    job.__name__ = op.__name__
    return job


def _ui(op):
    def job(spark: SparkSession, root: str, **kw) -> DataFrame:
        t, s = _inputs(spark, root, kw)
        return op(t.ui_event_log, t.assignment_log, s)
    job.__doc__ = op.__doc__
    job.__name__ = op.__name__
    return job


continue_daily = _chat(eng.continue_daily)
regenerate_daily = _chat(eng.regenerate_daily)
edit_daily = _chat(eng.edit_daily)
conversations_daily = _chat(eng.conversations_daily)
edits_per_user_day = _chat(eng.edits_per_user_day)
continue_total = _chat(eng.continue_total)
edit_total = _chat(eng.edit_total)
regenerate_total = _chat(eng.regenerate_total)
new_conversations_total = _chat(eng.new_conversations_total)
reset_daily = _ui(eng.reset_daily)
view_daily = _ui(eng.view_daily)
follow_daily = _ui(eng.follow_daily)
click_rate_daily = _ui(eng.click_rate_daily)
reset_total = _ui(eng.reset_total)
follow_total = _ui(eng.follow_total)
view_total = _ui(eng.view_total)
dwell_time = _ui(eng.dwell_time)


def chat_depth(spark: SparkSession, root: str, **kw) -> DataFrame:
    t, s = _inputs(spark, root, kw)
    return eng.chat_depth_daily(t.chat_send_log, t.assignment_log, s)


def session_time_daily(spark: SparkSession, root: str, **kw) -> DataFrame:
    t, s = _inputs(spark, root, kw)
    return eng.session_time_daily(t.app_sessions, t.assignment_log, s)


def approx_session_quantiles(spark: SparkSession, root: str, **kw) -> DataFrame:
    t, s = _inputs(spark, root, kw)
    return eng.approx_session_quantiles(t.app_sessions, t.assignment_log, s)


def chat_start_rate_daily(spark: SparkSession, root: str, **kw) -> DataFrame:
    t, s = _inputs(spark, root, kw)
    return eng.chat_start_rate_daily(t.ui_event_log, t.chat_send_log, t.assignment_log, s)


def chat_total(spark: SparkSession, root: str, **kw) -> DataFrame:
    t, s = _inputs(spark, root, kw)
    return eng.chat_total(t.backend_log, t.assignment_log, s)


def ui_sessions(spark: SparkSession, root: str) -> DataFrame:
    return eng.ui_sessions(Tables(spark, root).ui_event_log)


def approx_daily_active_users(spark: SparkSession, root: str, **kw) -> DataFrame:
    t, s = _inputs(spark, root, kw)
    return eng.approx_daily_active_users(t.user_active_day, t.assignment_log, s)


def full_funnel(spark: SparkSession, root: str, **kw) -> DataFrame:
    """Users who go in order from a bot's card to its page, a chat and a payment, per arm."""
    t, s = _inputs(spark, root, kw)
    return eng.full_funnel(t.assignment_log, t.ui_event_log, t.chat_send_log, t.purchase_log, s)


# -- the stored daily chat-depth report ---------------------------------------------------

CHAT_DEPTH_REPORT = "chat_depth_daily"


def inner_days(study: Study) -> list[dt.date]:
    """The calendar days strictly between date(S) and date(E)."""
    n = (study.end_date - study.start_date).days
    return [study.start_date + dt.timedelta(days=i) for i in range(1, n)]


def chat_depth_report_path(spark: SparkSession) -> str:
    return f"{params.output_root(spark)}/reports/{CHAT_DEPTH_REPORT}"


def refresh_chat_depth(chat_sends: DataFrame, asg: DataFrame, study: Study, days, target: str) -> None:
    """Recompute chat depth for ``days`` only (facts pruned to those days) and replace them in ``target``."""
    days = sorted({d for d in days if study.start_date < d < study.end_date})
    if not days:
        return
    facts = chat_sends.filter(F.col("event_date").isin(*[F.lit(d) for d in days]))
    sinks.refresh_days(eng.chat_depth_daily(facts, asg, study), target, study.experiment, days)


def read_chat_depth(spark: SparkSession, experiment: str, target: str | None = None) -> DataFrame:
    path = target or chat_depth_report_path(spark)
    return sinks.read_report(spark, path, experiment).select(
        "event_date", "variation", "rounds", "users", "bots", "rounds_per_bot", "rounds_per_user",
        "rounds_per_user_bot")


def chat_depth_daily(spark: SparkSession, root: str, **kw) -> DataFrame:
    """Refresh every inner day of the experiment in the stored report and return its rows."""
    t, s = _inputs(spark, root, kw)
    if not inner_days(s):  # nothing to store, and perhaps no report to read yet
        return eng.chat_depth_daily(t.chat_send_log.filter("false"), t.assignment_log, s)
    target = chat_depth_report_path(spark)
    refresh_chat_depth(t.chat_send_log, t.assignment_log, s, inner_days(s), target)
    return read_chat_depth(spark, s.experiment, target)


def daily_report_refresh(spark: SparkSession, chat_sends: DataFrame, asg: DataFrame,
                         new_rows: DataFrame, study: Study, target: str | None = None) -> DataFrame:
    """Replace the days touched by ``new_rows`` (already part of ``chat_sends``) in the stored report.

    Touched days are the distinct event dates of the new rows (one row per
    day reaches the driver).  Days whose recomputed result is empty are
    cleared; all other days and experiments keep their stored rows.
    """
    path = target or chat_depth_report_path(spark)
    touched = [r[0] for r in new_rows.select("event_date").distinct().collect()]
    refresh_chat_depth(chat_sends, asg, study, touched, path)
    return read_chat_depth(spark, study.experiment, path).select(
        "event_date", "variation", "rounds", "users")


def rolling_usage_report(spark: SparkSession, root: str, days=None, **kw) -> DataFrame:
    """Active users and session lengths per arm over the last 1, 7 and 28 days, for every day of the window.

    ``days`` names the days to summarise anew: a day that has just ended, or one that got late rows. The
    report needs the facts of those days only; summaries of the others are stored. Without it all days are summarised.
    """
    t, s = _inputs(spark, root, kw)
    window = [s.start_date + dt.timedelta(days=i) for i in range((s.end_date - s.start_date).days + 1)]
    days = window if days is None else [d for d in days if d in window]
    target = f"{params.output_root(spark)}/usage_days/{params.slug(root)}/{params.slug(f'{s.start.isoformat()}_{s.end.isoformat()}')}"
    if days:
        sinks.refresh_days(usage.daily_usage(t.user_active_day, t.app_sessions, t.assignment_log, s, days), target, s.experiment, days)
    return usage.rolling_usage(sinks.read_report(spark, target, s.experiment))


# -- assignment views -----------------------------------------------------------------------

def first_exposure(spark: SparkSession, root: str, **kw) -> DataFrame:
    t, s = _inputs(spark, root, kw)
    return attr.first_exposure(t.assignment_log, s)


def daily_assigned(spark: SparkSession, root: str, **kw) -> DataFrame:
    t, s = _inputs(spark, root, kw)
    return attr.daily_assigned(t.assignment_log, s)


def assignment_extract(spark: SparkSession, root: str, lo=None, hi=None, export_to: str | None = None,
                       **kw) -> DataFrame:
    """Distinct assignment records of the experiment between two dates (default: the window's), exported as CSV."""
    t, s = _inputs(spark, root, kw)
    lo = lo or s.start_date
    hi = hi or s.end_date
    out = attr.assignment_extract(t.assignment_log, s.experiment, lo, hi)
    sinks.export_csv(out, export_to or f"{params.output_root(spark)}/exports/assignments/{s.experiment}")
    return out
