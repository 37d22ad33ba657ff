"""Reports for every registry experiment at once, one plan per report keyed by experiment_id.

Each job builds the registry as of ``as_of``, resolves every tag key to its
experiment, and computes the report for all of them in a single pass over
the logs.  Rows equal those of the single-experiment job run for each
experiment, with ``experiment_id`` as the first column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from armada.operators import experiments as multi
from armada.plans import catalog as catalog_jobs
from armada.sources.tables import Tables


def studies(spark: SparkSession, root: str, as_of=None) -> multi.Studies:
    """The windows of the experiments the registry's tag keys resolve to."""
    return multi.Studies.of(multi.registry_windows(catalog_jobs.registry(spark, root, as_of)))


def experiments_chat_depth_daily(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Chat depth per (experiment, inner day, arm) for every registry experiment."""
    t = Tables(spark, root)
    return multi.chat_depth_daily(t.chat_send_log, t.assignment_log, studies(spark, root, as_of))


def experiments_view_daily(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Bot views per (experiment, inner day, arm) for every registry experiment."""
    t = Tables(spark, root)
    return multi.view_daily(t.ui_event_log, t.assignment_log, studies(spark, root, as_of))


def experiments_arppu_daily(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Payer revenue per (experiment, inner day, arm) for every registry experiment."""
    t = Tables(spark, root)
    return multi.arppu_daily(t.purchase_log, t.assignment_log, studies(spark, root, as_of))


def experiments_new_user_retention_wide(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The new-user retention wide table per (experiment, cohort day, arm) for every registry experiment."""
    t = Tables(spark, root)
    return multi.new_user_retention_wide(t.user_first_visit, t.user_active_day, t.assignment_log,
                                         studies(spark, root, as_of))


def _chat_report(op, spark: SparkSession, root: str, as_of) -> DataFrame:
    t = Tables(spark, root)
    return op(t.chat_send_log, t.assignment_log, studies(spark, root, as_of))


def _ui_report(op, spark: SparkSession, root: str, as_of) -> DataFrame:
    t = Tables(spark, root)
    return op(t.ui_event_log, t.assignment_log, studies(spark, root, as_of))


def experiments_continue_daily(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """'continue' messages per (experiment, inner day, arm) for every registry experiment."""
    return _chat_report(multi.continue_daily, spark, root, as_of)


def experiments_regenerate_daily(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Regenerated replies per (experiment, inner day, arm) for every registry experiment."""
    return _chat_report(multi.regenerate_daily, spark, root, as_of)


def experiments_edit_daily(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Edited messages per (experiment, inner day, same-day arm) for every registry experiment."""
    return _chat_report(multi.edit_daily, spark, root, as_of)


def experiments_conversations_daily(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Conversations with a message per (experiment, inner day, arm) for every registry experiment."""
    return _chat_report(multi.conversations_daily, spark, root, as_of)


def experiments_reset_daily(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Conversation resets per (experiment, inner day, arm) for every registry experiment."""
    return _ui_report(multi.reset_daily, spark, root, as_of)


def experiments_follow_daily(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Bot follows per (experiment, ingest day, arm) for every registry experiment."""
    return _ui_report(multi.follow_daily, spark, root, as_of)


def experiments_active_user_retention_wide(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The active-user retention wide table per (experiment, active day, arm) for every registry experiment."""
    t = Tables(spark, root)
    return multi.active_user_retention_wide(t.user_active_day, t.assignment_log, studies(spark, root, as_of))


def experiments_arpu_daily(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Revenue per page-viewing user per (experiment, inner day, arm) for every registry experiment."""
    t = Tables(spark, root)
    return multi.arpu_daily(t.purchase_log, t.ui_event_log, t.assignment_log, studies(spark, root, as_of))


def experiments_click_rate_daily(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Share of shown bots then viewed per (experiment, inner day, arm) for every registry experiment."""
    return _ui_report(multi.click_rate_daily, spark, root, as_of)


def experiments_continue_total(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """'continue' messages per (experiment, arm) over each window for every registry experiment."""
    return _chat_report(multi.continue_total, spark, root, as_of)


def experiments_regenerate_total(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Regenerations per (experiment, arm) over each window for every registry experiment."""
    return _chat_report(multi.regenerate_total, spark, root, as_of)


def experiments_edit_total(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Edited messages per (experiment, arm) over each window for every registry experiment."""
    return _chat_report(multi.edit_total, spark, root, as_of)


def experiments_new_conversations_total(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Conversations started per (experiment, arm) over each window for every registry experiment."""
    return _chat_report(multi.new_conversations_total, spark, root, as_of)


def experiments_reset_total(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Conversation resets per (experiment, arm) over each window for every registry experiment."""
    return _ui_report(multi.reset_total, spark, root, as_of)


def experiments_follow_total(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Bot follows per (experiment, arm) over each window for every registry experiment."""
    return _ui_report(multi.follow_total, spark, root, as_of)


def experiments_view_total(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Bot views per (experiment, arm) over each window for every registry experiment."""
    return _ui_report(multi.view_total, spark, root, as_of)


def experiments_chat_start_rate_daily(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Share of viewed bots then chatted with per (experiment, inner day, arm) for every registry experiment."""
    t = Tables(spark, root)
    return multi.chat_start_rate_daily(t.ui_event_log, t.chat_send_log, t.assignment_log,
                                       studies(spark, root, as_of))


def experiments_session_time_daily(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Session minutes per (experiment, inner day, first arm) for every registry experiment."""
    t = Tables(spark, root)
    return multi.session_time_daily(t.app_sessions, t.assignment_log, studies(spark, root, as_of))


def experiments_arpu_total(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """All-time paid revenue per assigned user per (experiment, arm) for every registry experiment."""
    t = Tables(spark, root)
    return multi.arpu_total(t.purchase_log, t.assignment_log, studies(spark, root, as_of))


def experiments_arppu_total(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """All-time paid revenue per payer per (experiment, arm) for every registry experiment."""
    t = Tables(spark, root)
    return multi.arppu_total(t.purchase_log, t.assignment_log, studies(spark, root, as_of))


def experiments_recharge_metrics(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Currency-purchase metrics per (experiment, arm) over each window for every registry experiment."""
    t = Tables(spark, root)
    return multi.recharge_metrics(t.purchase_log, t.assignment_log, studies(spark, root, as_of))


def experiments_ltv_daily(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Payers, revenue and 7-day LTV per (experiment, arm, purchase day) for every registry experiment."""
    t = Tables(spark, root)
    return multi.ltv_daily(t.purchase_log, t.assignment_log, studies(spark, root, as_of))


def experiments_payment_rate_daily(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Daily LTV measures plus the payment rate per (experiment, arm, day) for every registry experiment."""
    t = Tables(spark, root)
    return multi.payment_rate_daily(t.purchase_log, t.assignment_log, studies(spark, root, as_of))


def experiments_chat_total(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Backend chat events per (experiment, arm) over each window for every registry experiment."""
    t = Tables(spark, root)
    return multi.chat_total(t.backend_log, t.assignment_log, studies(spark, root, as_of))
