"""Attribution: which arm(s) of an experiment an event or a user belongs to.

Every mapping is reduced to at most one row per user (or per user-day) before it
meets the facts, so joins with event tables are on user keys with small,
de-duplicated build sides.  Assignments are never broadcast by force: they grow
with the user base, and AQE broadcasts them on its own when the measured size
allows.

Modes:
  * ``ever_arms``      distinct (user, arm), any time; a user in two arms counts in both.
  * ``window_arms``    the same restricted to assignments inside the window.
  * ``first_arm``      one arm per user: the earliest in-window assignment (ties: lowest arm).
  * ``day_min_arm``    one arm per (user, day): the lowest arm assigned that day.
  * ``day_arms``       every arm assigned to the user on that day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armada.functions.columns import arm_sort_key, valid_arm
from armada.study import Study


def experiment_assignments(asg: DataFrame, experiment: str) -> DataFrame:
    """Assignment rows of one experiment with a valid arm, as (user_id, variation, timestamp_assigned, event_date)."""
    return (asg.filter((F.col("experiment_id") == F.lit(experiment)) & valid_arm("variation_id")
                       & F.col("user_id").isNotNull())
            .select("user_id", F.col("variation_id").alias("variation"), "timestamp_assigned",
                    "event_date"))


def ever_arms(asg: DataFrame, study: Study, dedupe: bool = True) -> DataFrame:
    """(user_id, variation) over all of the experiment's assignments, each once.

    ``dedupe=False`` keeps one row per assignment: sums over it weigh users by how often they were logged, as
    some older reports did.
    """
    rows = experiment_assignments(asg, study.experiment).select("user_id", "variation")
    return rows.distinct() if dedupe else rows


def window_arms(asg: DataFrame, study: Study, bound: str = "ts") -> DataFrame:
    """Distinct (user_id, variation) from assignments inside the window.

    ``bound`` chooses the comparison: ``ts`` = S <= timestamp_assigned <= E;
    ``date_ts`` = S <= midnight of event_date <= E; ``days`` = date(S) <= event_date <= date(E).
    """
    rows = experiment_assignments(asg, study.experiment)
    if bound == "ts":
        cond = study.instant_in_window("timestamp_assigned")
    elif bound == "date_ts":
        cond = study.midnight_in_window("event_date")
    elif bound == "days":
        cond = study.dates_in_window("event_date")
    else:
        raise ValueError(f"unknown bound {bound!r}")
    return rows.filter(cond).select("user_id", "variation").distinct()


def first_assignment(asg: DataFrame, study: Study) -> DataFrame:
    """One (user_id, variation, timestamp_assigned) per user: the earliest in-window assignment, ties by lowest arm.

    A single partial/final aggregate (``min`` over a struct) replaces a
    ``row_number`` window, so heavy users are reduced map-side.
    """
    rows = experiment_assignments(asg, study.experiment).filter(
        study.instant_in_window("timestamp_assigned"))
    best = F.min(F.struct(F.col("timestamp_assigned").alias("ts"),
                          arm_sort_key("variation").alias("arm")))
    return (rows.groupBy("user_id").agg(best.alias("_best"))
            .select("user_id", F.col("_best.arm.text").alias("variation"), F.col("_best.ts").alias("timestamp_assigned")))


def first_arm(asg: DataFrame, study: Study) -> DataFrame:
    """One (user_id, variation) per user, from ``first_assignment``."""
    return first_assignment(asg, study).select("user_id", "variation")


def user_assignments(asg: DataFrame, study: Study) -> DataFrame:
    """One row per user of the experiment with all that reports by cohort day ask of the assignment log.

    Returns ``user_id, first_arm, window_arms, assigned``: the arm of the earliest in-window assignment (null
    without one), all arms of in-window assignments, and the distinct (day, arm) pairs by event date within
    the window's dates. A user's sets are bounded by the days of the window and the arms.
    """
    inside = study.instant_in_window("timestamp_assigned")
    first = F.min(F.when(inside, F.struct(F.col("timestamp_assigned").alias("ts"), arm_sort_key("variation").alias("arm"))))
    day_arm = F.struct(F.col("event_date").alias("dt"), F.col("variation").alias("variation"))
    return (experiment_assignments(asg, study.experiment).groupBy("user_id")
            .agg(first.alias("_first"), F.collect_set(F.when(inside, F.col("variation"))).alias("window_arms"),
                 F.collect_set(F.when(study.dates_in_window("event_date"), day_arm)).alias("assigned"))
            .select("user_id", F.col("_first.arm.text").alias("first_arm"), "window_arms", "assigned"))


def day_min_arm(asg: DataFrame, study: Study) -> DataFrame:
    """One (user_id, event_date, variation) per user-day: the lowest arm assigned that day."""
    rows = experiment_assignments(asg, study.experiment)
    return (rows.groupBy("user_id", "event_date")
            .agg(F.min(arm_sort_key("variation")).alias("_arm"))
            .select("user_id", "event_date", F.col("_arm.text").alias("variation")))


def day_arms(asg: DataFrame, study: Study) -> DataFrame:
    """Distinct (user_id, event_date, variation): every arm assigned to the user that day."""
    return (experiment_assignments(asg, study.experiment)
            .select("user_id", "event_date", "variation").distinct())


def first_exposure(asg: DataFrame, study: Study) -> DataFrame:
    """Per (user, arm), the earliest assignment date with S <= midnight of event_date <= E."""
    return (experiment_assignments(asg, study.experiment)
            .filter(study.midnight_in_window("event_date"))
            .groupBy("user_id", "variation").agg(F.min("event_date").alias("first_date")))


def daily_assigned(asg: DataFrame, study: Study) -> DataFrame:
    """Distinct users per (UTC day of timestamp_assigned, arm), with no window."""
    return (experiment_assignments(asg, study.experiment)
            .select(F.to_date("timestamp_assigned").alias("dt"), "variation", "user_id").distinct()
            .groupBy("dt", "variation").agg(F.count(F.lit(1)).alias("users")))


def assigned_by_event_date(asg: DataFrame, study: Study) -> DataFrame:
    """Distinct users per (assignment event_date, arm), any time: the ``total_assigned`` counter."""
    return (experiment_assignments(asg, study.experiment)
            .select(F.col("event_date").alias("dt"), "variation", "user_id").distinct()
            .groupBy("dt", "variation").agg(F.count(F.lit(1)).alias("total_assigned")))


def assignment_extract(asg: DataFrame, experiment: str, lo, hi) -> DataFrame:
    """Distinct assignment records of one experiment with lo <= event_date <= hi, with totals.

    Null and 'null' arms are kept as they are.  The totals are two global
    aggregates attached as scalar subqueries (no join, no driver round trip).
    """
    rows = (asg.filter((F.col("experiment_id") == F.lit(experiment))
                       & F.col("event_date").between(F.lit(lo), F.lit(hi)))
            .select("user_id", "variation_id", "timestamp_assigned", "event_date").distinct())
    totals = rows.agg(F.count(F.lit(1)).alias("r"), F.count_distinct("user_id").alias("u"))
    return rows.select("*", totals.select("r").scalar().alias("rows_total"),
                       totals.select("u").scalar().alias("users_total"))
