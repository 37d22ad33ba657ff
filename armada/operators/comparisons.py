"""Users of experiments with what they did, and comparisons of arms built on one row per user.

Facts of all logs are first reduced to one row per user and day. Only those rows meet the
assignments, so a heavy user or a repeated delivery costs no more than its days.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armada.functions import stats
from armada.functions.columns import arm_sort_key, attach_control, ingest_seconds, money_sum, ratio, valid_arm
from armada.operators.engagement import session_minutes
from armada.operators.experiments import Studies
from armada.operators.monetization import purchases
from armada.study import Study

COUNTS = ("logins", "active_days", "messages", "session_minutes", "subscription_orders", "currency_orders")
AMOUNTS = ("subscription_revenue", "currency_revenue", "ad_revenue")


def user_days(facts: list[DataFrame]) -> DataFrame:
    """One row per user and ``day`` with the sums of all ``facts``; measures that a fact lacks are null."""
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), facts)
    return rows.groupBy("user_id", "day").agg(*_sums(rows.columns))


def _sums(columns) -> list[Column]:
    return ([F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in COUNTS if c in columns]
            + [F.coalesce(money_sum(c), F.lit(0.0)).alias(c) for c in AMOUNTS if c in columns])


def totals_of(users: DataFrame, days: DataFrame, key: list[str]) -> DataFrame:
    """``users`` with the sums of their ``days`` from ``start_date`` to ``end_date``; zeros without any.

    ``key`` names the columns that tell the rows of ``users`` apart, ``user_id`` among them.
    """
    totals = (users.select(*key, "start_date", "end_date").join(days, "user_id")
              .filter(F.col("day").between(F.col("start_date"), F.col("end_date"))).groupBy(*key).agg(*_sums(days.columns)))
    return users.join(totals, key, "left").fillna(0, [c for c in (*COUNTS, *AMOUNTS) if c in days.columns])


def active_days(user_active_day: DataFrame) -> DataFrame:
    """Each user's days with activity, once."""
    return (user_active_day.filter("keep_alive_flag = 1").select("user_id", F.col("active_date").alias("day")).distinct()
            .withColumn("active_days", F.lit(1)))


def sent_messages(chat_sends: DataFrame) -> DataFrame:
    return (chat_sends.select("event_id", "user_id", F.col("event_date").alias("day")).distinct()
            .select("user_id", "day", F.lit(1).alias("messages")))


def paid_orders(purchase_log: DataFrame) -> DataFrame:
    """Orders and revenue by type; refunds stay negative."""
    kinds = ("subscription", "currency")
    return purchases(purchase_log).filter("paid").select(
        "user_id", F.col("event_date").alias("day"),
        *[(F.col("type") == k).cast("int").alias(f"{k}_orders") for k in kinds],
        *[F.when(F.col("type") == k, F.col("revenue")).alias(f"{k}_revenue") for k in kinds])


def first_logins(backend_log: DataFrame) -> DataFrame:
    """Logins, each event once per user on the UTC day of its earliest arrival."""
    return (backend_log.filter("event_name = 'login'").groupBy("user_id", "event_id").agg(F.min("ingest_timestamp").alias("ms"))
            .select("user_id", F.to_date(ingest_seconds("ms")).alias("day"), F.lit(1).alias("logins")))


def finished_ads(ad_log: DataFrame) -> DataFrame:
    return (ad_log.filter("kind = 'end'").select("event_id", "user_id", "event_date", "ad_revenue").distinct()
            .select("user_id", F.col("event_date").alias("day"), "ad_revenue"))


def user_experiment_wide(tables, studies: Studies) -> DataFrame:
    """Per registry row and assigned user: first arm in the window, and activity from its first to its last day.

    ``tables`` has the logs as attributes, ``studies`` the windows of registry rows
    (``experiments.row_windows``). Users without facts have zeros.
    """
    asg = tables.assignment_log.filter(valid_arm("variation_id") & F.col("user_id").isNotNull() & studies.instants_in_span("timestamp_assigned"))
    windows = studies.windows.select("experiment", "tags", "start_ts", "end_ts", "start_date", "end_date")
    arms = (asg.select(F.col("experiment_id").alias("experiment"), "user_id", "variation_id", "timestamp_assigned")
            .join(windows, "experiment").filter(F.col("timestamp_assigned").between(F.col("start_ts"), F.col("end_ts")))
            .groupBy("experiment", "tags", "user_id", "start_date", "end_date")
            .agg(F.min(F.struct(F.col("timestamp_assigned").alias("at"), arm_sort_key("variation_id").alias("arm"))).alias("first"))
            .select("experiment", "tags", "user_id", "start_date", "end_date", F.col("first.arm.text").alias("variation"),
                    F.col("first.at").alias("assigned_at")))
    span = studies.dates_in_span
    days = user_days([
        first_logins(tables.backend_log).filter(span("day")),
        active_days(tables.user_active_day.filter(span("active_date"))),
        sent_messages(tables.chat_send_log.filter(span("event_date"))),
        session_minutes(tables.app_sessions.filter(span("event_date")))
        .select("user_id", F.col("event_date").alias("day"), F.col("minutes").alias("session_minutes")),
        paid_orders(tables.purchase_log.filter(span("event_date"))),
        finished_ads(tables.ad_log.filter(span("event_date")))])
    key = ["experiment", "tags", "user_id"]
    first_visits = tables.user_first_visit.select("user_id", "platform", "first_visit_date").distinct()
    return (totals_of(arms, days, key).join(first_visits, "user_id", "left")
            .select(F.col("experiment").alias("experiment_id"), "tags", "user_id", "variation", "assigned_at", "platform",
                    "first_visit_date", *COUNTS, *AMOUNTS))


def scorecard(users: DataFrame, registry: DataFrame) -> DataFrame:
    """Per registry row, core metric and treatment arm: means per assigned user against control.

    ``users`` are rows of ``user_experiment_wide``; the control arm is the registry's.
    """
    revenue = F.col("subscription_revenue") + F.col("currency_revenue")
    metrics = {"active_days": F.col("active_days"), "messages": F.col("messages"), "session_minutes": F.col("session_minutes"),
               "ad_revenue": F.col("ad_revenue"), "revenue": revenue,
               "payer": (F.col("subscription_orders") + F.col("currency_orders") > 0).cast("int")}
    arms = users.groupBy("experiment_id", "tags", "variation").agg(
        F.count(F.lit(1)).alias("users"),
        *[f(m.cast("double")).alias(f"{name}_{part}") for name, m in metrics.items() for part, f in (("mean", F.avg), ("var", F.var_samp))])
    rows = (arms.select("experiment_id", "tags", "variation", "users", F.inline(F.array(*[
                F.struct(F.lit(m).alias("metric"), F.col(f"{m}_mean").alias("mean"), F.col(f"{m}_var").alias("var")) for m in metrics])))
            .join(registry.select("experiment_id", "tags", "control_group_key"), ["experiment_id", "tags"]))
    j = attach_control(rows, ["experiment_id", "tags", "metric"], F.col("control_group_key"), ["users", "mean", "var"])
    square = lambda var, n: F.col(var) / F.col(n)
    se2 = square("var", "users") + square("c_var", "c_users")
    z = F.try_divide(F.col("mean") - F.col("c_mean"), F.sqrt(se2))
    uplift = ratio("mean", "c_mean") - 1
    spread = stats.Z95 * F.sqrt(F.try_divide(square("var", "users"), F.col("mean") * F.col("mean"))
                                + F.try_divide(square("c_var", "c_users"), F.col("c_mean") * F.col("c_mean")))
    return j.select("experiment_id", "tags", "metric", "variation", F.col("c_users").alias("control_users"), "users",
                    F.col("c_mean").alias("control_mean"), "mean", uplift.alias("uplift"), (uplift - spread).alias("uplift_low"),
                    (uplift + spread).alias("uplift_high"), F.round(F.when(z.isNotNull(), stats.two_sided_p(z)), 6).alias("p_value"),
                    F.round(F.when(z.isNotNull(), stats.normal_cdf(z)), 6).alias("chance_to_win"))


def _first_assignments(asg: DataFrame, study: Study) -> DataFrame:
    """``user_id, variation, since``: each user's earliest arm in the window and the day it began."""
    rows = asg.filter((F.col("experiment_id") == study.experiment) & valid_arm("variation_id") & F.col("user_id").isNotNull()
                      & study.instant_in_window("timestamp_assigned"))
    first = F.min(F.struct(F.col("timestamp_assigned").alias("at"), arm_sort_key("variation_id").alias("arm")))
    return (rows.groupBy("user_id").agg(first.alias("first"))
            .select("user_id", F.col("first.arm.text").alias("variation"), F.to_date("first.at").alias("since")))


def pre_period_adjusted(tables, study: Study, days: int = 14) -> DataFrame:
    """Per metric and treatment arm: the difference from control, less what the ``days`` before the window explain.

    Every user's total is corrected by ``theta`` times how far the user's earlier total lies from the
    mean. Means and variances of the corrected totals follow from the moments of both totals.
    """
    begun = F.lit(study.start_date)
    span = lambda c: F.col(c).between(F.date_sub(begun, days), F.lit(study.end_date))
    per_day = user_days([active_days(tables.user_active_day.filter(span("active_date"))),
                          sent_messages(tables.chat_send_log.filter(span("event_date"))),
                          paid_orders(tables.purchase_log.filter(span("event_date")))])
    metrics = {"active_days": F.col("active_days"), "messages": F.col("messages"),
               "revenue": F.col("subscription_revenue") + F.col("currency_revenue")}
    during = F.col("day") >= begun
    totals = per_day.groupBy("user_id").agg(*[money_sum(F.when(when, m).otherwise(0)).alias(f"{name}_{part}")
                                              for name, m in metrics.items() for part, when in (("y", during), ("p", ~during))])
    users = _first_assignments(tables.assignment_log, study).join(totals, "user_id", "left").fillna(0)
    moments = {"mean_y": lambda y, p: F.avg(y), "mean_p": lambda y, p: F.avg(p), "var_y": lambda y, p: F.var_samp(y),
               "var_p": lambda y, p: F.var_samp(p), "cov": F.covar_samp}
    # The row without an arm holds all users.
    arms = users.rollup("variation").agg(F.count(F.lit(1)).alias("users"), *[
        f(f"{m}_y", f"{m}_p").alias(f"{m}_{part}") for m in metrics for part, f in moments.items()])
    rows = arms.select("variation", "users", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), *[F.col(f"{m}_{part}").alias(part) for part in moments]) for m in metrics])))
    total = lambda c: F.max(F.when(F.col("variation").isNull(), F.col(c))).over(Window.partitionBy("metric"))
    theta = F.coalesce(F.try_divide(total("cov"), total("var_p")), F.lit(0.0))
    rows = (rows.withColumns({"theta": theta, "all_p": total("mean_p"), "removed": F.when(total("var_y") > 0, theta * total("cov") / total("var_y"))})
            .filter("variation IS NOT NULL")
            .withColumn("mean", F.expr("mean_y - theta * (mean_p - all_p)"))
            .withColumn("se2", F.expr("greatest(var_y + theta * theta * var_p - 2 * theta * cov, 0D) / users"))
            .withColumn("se2", F.when(F.col("users") > 1, F.col("se2"))))
    j = attach_control(rows, ["metric"], study.control, ["users", "mean", "se2"])
    difference, se = F.col("mean") - F.col("c_mean"), F.sqrt(F.col("se2") + F.col("c_se2"))
    return j.select("metric", "variation", F.col("c_users").alias("control_users"), "users", F.col("c_mean").alias("control_mean"), "mean",
                    difference.alias("difference"), (difference - stats.Z95 * se).alias("ci_low"), (difference + stats.Z95 * se).alias("ci_high"),
                    F.round(F.when(se > 0, stats.two_sided_p(difference / se)), 6).alias("p_value"), F.col("removed").alias("variance_removed"))


def daily_results(asg: DataFrame, purchase_log: DataFrame, study: Study) -> DataFrame:
    """Per day of the window and treatment arm: conversion to currency purchases as it stood that evening.

    A user counts from the day of assignment, a payer from the later of that day and the first order.
    """
    orders = (purchase_log.filter((F.col("type") == "currency") & study.dates_in_window("event_date"))
              .groupBy("user_id").agg(F.min("event_date").alias("ordered")))
    users = _first_assignments(asg, study).join(orders, "user_id", "left")
    paid_since = F.when(F.col("ordered").isNotNull(), F.greatest("since", "ordered"))
    events = users.select("variation", F.inline(F.array(
        F.struct(F.col("since").alias("day"), F.lit(1).alias("users"), F.lit(0).alias("payers")),
        F.struct(paid_since.alias("day"), F.lit(0).alias("users"), F.lit(1).alias("payers"))))).filter("day IS NOT NULL")
    changes = events.groupBy("variation", "day").agg(F.sum("users").alias("users"), F.sum("payers").alias("payers"))
    every_day = F.explode(F.sequence(F.lit(study.start_date), F.lit(study.end_date)))
    grid = changes.select("variation").distinct().select("variation", every_day.alias("day"), F.lit(0).alias("users"), F.lit(0).alias("payers"))
    so_far = Window.partitionBy("variation").orderBy("day")
    rows = (changes.union(grid).groupBy("variation", "day").agg(F.sum("users").alias("users"), F.sum("payers").alias("payers"))
            .select("variation", "day", *[F.sum(c).over(so_far).alias(c) for c in ("users", "payers")]).filter("users > 0"))
    j = attach_control(rows, ["day"], study.control, ["users", "payers"])
    rate, control_rate = ratio("payers", "users"), ratio("c_payers", "c_users")
    return j.select("day", "variation", F.col("c_users").alias("control_users"), "users", F.col("c_payers").alias("control_payers"), "payers",
                    F.coalesce(F.try_divide(rate - control_rate, control_rate), F.lit(0.0)).alias("uplift"),
                    F.round(stats.beta_chance_to_win("payers", "users", "c_payers", "c_users"), 6).alias("chance_to_win"))
