"""Revenue jobs for one experiment: purchases, subscriptions, ads and their comparisons with control."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from armada.operators import monetization as mon
from armada.plans import params
from armada.sources.tables import Tables


def _inputs(spark: SparkSession, root: str, kw: dict):
    return Tables(spark, root), params.study(spark, **kw)


def _purchases(op):
    def job(spark: SparkSession, root: str, **kw) -> DataFrame:
        t, s = _inputs(spark, root, kw)
        return op(t.purchase_log, t.assignment_log, s)
    job.__doc__ = op.__doc__
    job.__name__ = op.__name__
    return job


arppu_daily = _purchases(mon.arppu_daily)
ltv_daily = _purchases(mon.ltv_daily)
payment_rate_daily = _purchases(mon.payment_rate_daily)
arpu_total = _purchases(mon.arpu_total)
arppu_total = _purchases(mon.arppu_total)
ltv_from_first_payment = _purchases(mon.ltv_from_first_payment)
recharge_metrics = _purchases(mon.recharge_metrics)
subscription_metrics_by_flag = _purchases(mon.subscription_metrics_by_flag)


def user_day_revenue(spark: SparkSession, root: str) -> DataFrame:
    return mon.user_day_revenue(Tables(spark, root).purchase_log)


def arpu_daily(spark: SparkSession, root: str, **kw) -> DataFrame:
    t, s = _inputs(spark, root, kw)
    return mon.arpu_daily(t.purchase_log, t.ui_event_log, t.assignment_log, s)


def subscription_ledger(spark: SparkSession, root: str, **kw) -> DataFrame:
    t, s = _inputs(spark, root, kw)
    return mon.subscription_ledger(t.store_notices, t.purchase_log, s)


def subscription_metrics(spark: SparkSession, root: str, **kw) -> DataFrame:
    t, s = _inputs(spark, root, kw)
    return mon.subscription_metrics(t.store_notices, t.purchase_log, t.assignment_log, s)


def ad_metrics(spark: SparkSession, root: str, **kw) -> DataFrame:
    t, s = _inputs(spark, root, kw)
    return mon.ad_metrics(t.ad_log, t.assignment_log, s)


def recharge_comparison(spark: SparkSession, root: str, **kw) -> DataFrame:
    s = params.study(spark, **kw)
    return mon.recharge_comparison(recharge_metrics(spark, root, **kw), s.control)


def subscription_comparison(spark: SparkSession, root: str, **kw) -> DataFrame:
    s = params.study(spark, **kw)
    return mon.subscription_comparison(subscription_metrics(spark, root, **kw), s.control)


def ad_comparison(spark: SparkSession, root: str, **kw) -> DataFrame:
    s = params.study(spark, **kw)
    return mon.ad_comparison(ad_metrics(spark, root, **kw), s.control)
