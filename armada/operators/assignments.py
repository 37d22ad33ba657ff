"""Checks of the assignment log: traffic splits, overlapping experiments, faulty rows.

Every check first reduces the log to one arm per user and experiment by a map-side aggregate, so
what is joined afterwards has one row per user and experiment at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armada.functions.columns import arm_sort_key, parse_iso_time, valid_arm
from armada.functions.stats import chi_square_p
from armada.study import instant_literal


def earliest_arm(rows: DataFrame, *keys: str) -> DataFrame:
    """Per ``keys``, the arm of the earliest assignment and its time ``assigned_at``; ties by the lowest arm."""
    first = F.min(F.struct("timestamp_assigned", arm_sort_key("variation_id").alias("arm")))
    return rows.groupBy(*keys).agg(first.alias("_first")).select(*keys, F.col("_first.arm.text").alias("variation"),
                                                                    F.col("_first.timestamp_assigned").alias("assigned_at"))


def _open_end(text: Column, end: Column) -> Column:
    """The parsed end of a phase, or ``end`` where none is given."""
    return F.when(text.isNull() | (F.trim(text) == ""), end).otherwise(parse_iso_time(text))


def document_windows(docs: DataFrame, as_of) -> DataFrame:
    """``document_id, experiment_id, variations, start_ts, end_ts``: the last phase of each document.

    Open phases end at ``as_of`` (UTC); documents without phases or with unreadable times drop out.
    """
    last = F.try_element_at("phases", F.lit(-1))
    return docs.select(
        F.col("id").alias("document_id"), F.col("name").alias("experiment_id"), "variations",
        parse_iso_time(last["dateStarted"]).alias("start_ts"),
        _open_end(last["dateEnded"], instant_literal(as_of)).alias("end_ts"),
    ).filter("start_ts IS NOT NULL AND end_ts IS NOT NULL")


def srm_check(docs: DataFrame, splits: DataFrame, asg: DataFrame, as_of, alpha: float = 0.001) -> DataFrame:
    """Per (document, planned arm): users against the planned share, with a chi-square test per document.

    A document's window is its last phase, open phases ending at ``as_of`` (UTC). Each user counts
    once, in the earliest arm of the window. Without positive weights, all variations share the
    traffic evenly; users of unplanned arms are left out.
    """
    windows = document_windows(docs, as_of)
    positive = F.filter("weights", lambda w: w["weight"] > 0)
    even = F.transform(F.array_distinct("variations"), lambda v: F.struct(v["key"].alias("key"), F.lit(1.0).alias("weight")))
    planned = (windows.join(splits, "document_id", "left")
               .select("document_id", "experiment_id", F.explode(F.when(F.size(positive) > 0, positive).otherwise(even)).alias("arm"))
               .groupBy("document_id", "experiment_id", F.col("arm.key").alias("variation"))
               .agg(F.sum("arm.weight").alias("weight")))
    held = (asg.filter(valid_arm("variation_id")).join(windows, "experiment_id")
            .filter(F.col("timestamp_assigned").between(F.col("start_ts"), F.col("end_ts"))))
    users = earliest_arm(held, "document_id", "user_id").groupBy("document_id", "variation").agg(F.count(F.lit(1)).alias("users"))
    document = Window.partitionBy("document_id")  # one row per arm
    rows = (planned.join(users, ["document_id", "variation"], "left").fillna(0, ["users"])
            .withColumn("planned_share", F.col("weight") / F.sum("weight").over(document))
            .withColumn("expected_users", F.col("planned_share") * F.sum("users").over(document))
            .filter("expected_users > 0")
            .withColumn("chi_square", F.sum((F.col("users") - F.col("expected_users")) ** 2 / F.col("expected_users")).over(document))
            .withColumn("_arms", F.count(F.lit(1)).over(document)))
    p = F.when(F.col("_arms") == 1, 1.0).otherwise(chi_square_p("chi_square", F.col("_arms") - 1))
    return (rows.withColumn("p_value", F.round(p, 6))
            .select("document_id", "experiment_id", "variation", "planned_share", "users", "expected_users",
                    "chi_square", "p_value", (F.col("p_value") < alpha).alias("mismatch")))


def experiment_overlap(asg: DataFrame) -> DataFrame:
    """Per two experiments with users in common: their number, and whether arms were assigned independently.

    A user is paired only with their own experiments, of which there are few. Empty cells of the
    table of arms add their expected counts to chi-square.
    """
    arms = earliest_arm(asg.filter(valid_arm("variation_id")), "experiment_id", "user_id")
    a = arms.select("user_id", F.col("experiment_id").alias("experiment_a"), F.col("variation").alias("arm_a"))
    b = arms.select("user_id", F.col("experiment_id").alias("experiment_b"), F.col("variation").alias("arm_b"))
    pair = ["experiment_a", "experiment_b"]
    cells = (a.join(b, "user_id").filter("experiment_a < experiment_b")
             .groupBy(*pair, "arm_a", "arm_b").agg(F.count(F.lit(1)).alias("n")))
    total = lambda *keys: F.sum("n").over(Window.partitionBy(*pair, *keys))
    cells = cells.withColumn("expected", total("arm_a").cast("double") * total("arm_b") / total())
    out = cells.groupBy(*pair).agg(
        F.sum("n").alias("shared_users"),
        F.sum((F.col("n") - F.col("expected")) ** 2 / F.col("expected")).alias("_filled"), F.sum("expected").alias("_expected"),
        ((F.count_distinct("arm_a") - 1) * (F.count_distinct("arm_b") - 1)).cast("int").alias("degrees"))
    chi = F.col("_filled") + F.greatest(F.col("shared_users") - F.col("_expected"), F.lit(0.0))
    return out.withColumn("chi_square", chi).select(
        *pair, "shared_users", "chi_square", "degrees",
        F.round(F.when(F.col("degrees") > 0, chi_square_p("chi_square", "degrees")), 6).alias("p_value"))


def audited_assignments(asg: DataFrame, docs: DataFrame) -> DataFrame:
    """The distinct rows of the log, each with the first ``status`` that applies.

    ``no_arm``, ``unknown_experiment`` (no document has this name), ``unknown_arm``,
    ``outside_phases`` (of all documents of the name), ``switched`` (the user's earliest sound row in
    the experiment has another arm), else ``valid``.
    """
    never = F.lit("9999-12-31").cast("timestamp")
    phases = F.transform(F.coalesce("phases", F.array()), lambda p: F.struct(
        parse_iso_time(p["dateStarted"]).alias("start"), _open_end(p["dateEnded"], never).alias("end")))
    known = (docs.select(F.col("name").alias("experiment_id"), F.col("variations.key").alias("arms"), phases.alias("phases"))
             .groupBy("experiment_id").agg(F.flatten(F.collect_list("arms")).alias("_arms"),
                                           F.flatten(F.collect_list("phases")).alias("_phases")))
    at = F.col("timestamp_assigned")
    running = F.exists("_phases", lambda p: F.coalesce(at.between(p["start"], p["end"]), F.lit(False)))
    fault = (F.when(~valid_arm("variation_id"), "no_arm").when(F.col("_arms").isNull(), "unknown_experiment")
             .when(~F.coalesce(F.array_contains("_arms", F.col("variation_id")), F.lit(False)), "unknown_arm")
             .when(~running, "outside_phases"))
    rows = asg.distinct().join(known, "experiment_id", "left").select(*asg.columns, fault.alias("fault"))
    first = earliest_arm(rows.filter("fault IS NULL"), "experiment_id", "user_id")
    switched = F.when(F.col("variation") != F.col("variation_id"), "switched")
    return (rows.join(first, ["experiment_id", "user_id"], "left")
            .select(*asg.columns, F.coalesce("fault", switched, F.lit("valid")).alias("status")))


def audit_counts(rows: DataFrame) -> DataFrame:
    """Assignments and users per (experiment, status)."""
    return rows.groupBy("experiment_id", "status").agg(
        F.count(F.lit(1)).alias("assignments"), F.count_distinct("user_id").alias("users"))
