"""Reports behind decisions: when a result could be called, whether a declared winner holds, for whom a treatment works.

Each report first reduces the logs to one row per user (and experiment), then to a few moments per
arm. Corrections for many tests and running minima work on those aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armada.functions.columns import attach_control, ratio, valid_arm
from armada.functions.stats import chi_square_p, two_sided_p
from armada.operators.assignments import document_windows, earliest_arm
from armada.operators.comparisons import active_days, paid_orders, sent_messages, totals_of, user_days
from armada.study import instant_literal

#: Metrics of the user-level reports, as SQL over summed user days.
METRICS = {"active_days": "active_days", "messages": "messages", "revenue": "subscription_revenue + currency_revenue"}


def moments(users: DataFrame, *keys: str, metrics: dict[str, str] = METRICS) -> DataFrame:
    """Per ``keys`` and metric: ``users``, and the ``mean`` and sample variance ``var`` over them."""
    sums = users.groupBy(*keys).agg(F.count(F.lit(1)).alias("users"), *[
        f(F.expr(m).cast("double")).alias(f"{name}_{part}") for name, m in metrics.items() for part, f in (("mean", F.avg), ("var", F.var_samp))])
    return sums.select(*keys, "users", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"{m}_mean").alias("mean"), F.col(f"{m}_var").alias("var")) for m in metrics])))


def difference_of_means(rows: DataFrame, keys: list[str], control: str | Column) -> DataFrame:
    """Treatment rows of ``moments`` with their ``difference`` from control and its standard error ``se``."""
    j = attach_control(rows, keys, control, ["users", "mean", "var"])
    return j.withColumns({"difference": F.col("mean") - F.col("c_mean"),
                          "se": F.sqrt(F.col("var") / F.col("users") + F.col("c_var") / F.col("c_users"))})


def activity(tables, first=None, last=None) -> DataFrame:
    """Active days, messages and paid orders per user and day, from the day ``first`` to ``last`` if given."""
    span = lambda day: F.col(day).between(F.lit(first), F.lit(last)) if first and last else F.lit(True)
    return user_days([active_days(tables.user_active_day.filter(span("active_date"))),
                      sent_messages(tables.chat_send_log.filter(span("event_date"))),
                      paid_orders(tables.purchase_log.filter(span("event_date")))])


def _document_users(windows: DataFrame, asg: DataFrame) -> DataFrame:
    """Each user's earliest arm in the window of each document, with the document's first and last day."""
    own = windows.select("document_id", "experiment_id", "start_ts", "end_ts").distinct()
    held = (asg.filter(valid_arm("variation_id") & F.col("user_id").isNotNull()).join(own, "experiment_id")
            .filter(F.col("timestamp_assigned").between(F.col("start_ts"), F.col("end_ts")))
            .withColumns({"start_date": F.to_date("start_ts"), "end_date": F.to_date("end_ts")}))
    return earliest_arm(held, "document_id", "experiment_id", "start_date", "end_date", "user_id")


def stopping_report(docs: DataFrame, asg: DataFrame, purchase_log: DataFrame, as_of, alpha: float = 0.05,
                    tau: float = 0.01, least_users: int = 100) -> DataFrame:
    """Per document and treatment arm: the day on which its purchase result could be called, if any.

    A mixture sequential test: the likelihood ratio of a conversion difference drawn from a normal
    with deviation ``tau`` against none. The p-value of a day is the lowest so far, so it stays valid
    however often people look, and never rises. A day on which an arm has fewer than ``least_users``
    users adds no evidence. A user counts from the day of assignment, a payer from the later of that
    day and the first currency order of the window.
    """
    windows = document_windows(docs, as_of)
    last_day = F.to_date(instant_literal(as_of))
    users = _document_users(windows, asg).withColumn("since", F.to_date("assigned_at"))
    orders = purchase_log.filter("type = 'currency'").select("user_id", "event_date").distinct()
    ordered = (users.select("document_id", "user_id", "start_date", "end_date").join(orders, "user_id")
               .filter(F.col("event_date").between(F.col("start_date"), F.col("end_date")))
               .groupBy("document_id", "user_id").agg(F.min("event_date").alias("ordered")))
    event = lambda day, n, paid: F.struct(day.alias("day"), F.lit(n).alias("users"), F.lit(paid).alias("payers"))
    paid_since = F.when(F.col("ordered").isNotNull(), F.greatest("since", "ordered"))
    changes = (users.join(ordered, ["document_id", "user_id"], "left")
               .select("document_id", "variation", F.inline(F.array(event(F.col("since"), 1, 0), event(paid_since, 0, 1))))
               .filter(F.col("day") <= last_day)
               .groupBy("document_id", "variation", "day").agg(F.sum("users").alias("users"), F.sum("payers").alias("payers")))
    days = (windows.select("document_id", F.to_date("start_ts").alias("first"), F.least(F.to_date("end_ts"), last_day).alias("last")).distinct()
            .filter("first <= last").select("document_id", F.explode(F.sequence("first", "last")).alias("day")))
    grid = changes.select("document_id", "variation").distinct().join(days, "document_id").select(
        "document_id", "variation", "day", F.lit(0).alias("users"), F.lit(0).alias("payers"))
    so_far = Window.partitionBy("document_id", "variation").orderBy("day")  # one row per day
    counts = (changes.union(grid).groupBy("document_id", "variation", "day").agg(F.sum("users").alias("users"), F.sum("payers").alias("payers"))
              .select("document_id", "variation", "day", *[F.sum(c).over(so_far).alias(c) for c in ("users", "payers")]).filter("users > 0"))
    control = windows.select("document_id", "experiment_id", F.try_element_at("variations", F.lit(1))["key"].alias("control")).distinct()
    j = attach_control(counts.join(control, "document_id"), ["document_id", "day"], F.col("control"), ["users", "payers"])
    pooled = (F.col("payers") + F.col("c_payers")) / (F.col("users") + F.col("c_users"))
    j = j.withColumns({"difference": ratio("payers", "users") - ratio("c_payers", "c_users"),
                       "v": pooled * (1 - pooled) * (1 / F.col("users") + 1 / F.col("c_users"))})
    t2, v = tau * tau, F.col("v")
    evidence = 0.5 * F.log(v / (v + t2)) + t2 * F.col("difference") ** 2 / (2 * v * (v + t2))  # logarithm of the ratio
    seen = (v > 0) & (F.least("users", "c_users") >= least_users)
    j = j.withColumn("evidence", F.when(seen, evidence).otherwise(0.0))
    j = j.withColumn("p", F.least(F.lit(1.0), F.exp(-F.max("evidence").over(so_far))))
    called = F.col("p") < alpha
    last = lambda c: F.max_by(c, "day")
    return (j.groupBy("document_id", "experiment_id", "variation")
            .agg(last("c_users").alias("control_users"), last("users").alias("users"), last("difference").alias("difference"),
                 F.round(last("p"), 6).alias("p_value"), F.min(F.when(called, F.struct("day", "difference"))).alias("called"))
            .select("document_id", "experiment_id", "variation", "control_users", "users", "difference", "p_value",
                    F.col("called.day").alias("decided_on"),
                    F.when(F.col("called").isNull(), "open").when(F.col("called.difference") > 0, "better").otherwise("worse").alias("decision")))


def decision_review(docs: DataFrame, tables, as_of, alpha: float = 0.05) -> DataFrame:
    """Per stopped document, metric and treatment arm: the effect, and whether it bears out the declared winner.

    p-values are corrected by Holm's method over all tests of a document. A winner is confirmed when
    the arm is better at ``alpha``; an arm that was not declared is confirmed when it is not.
    """
    stopped = docs.filter("status = 'stopped' AND resultSummary IS NOT NULL")
    windows = document_windows(stopped, as_of)
    users = _document_users(windows, tables.assignment_log)
    span = windows.agg(F.to_date(F.min("start_ts")), F.to_date(F.max("end_ts"))).first()  # literal days reach the scans
    rows = moments(totals_of(users, activity(tables, *span), ["document_id", "user_id"]), "document_id", "variation")
    planned = (stopped.select(F.col("id").alias("document_id"), F.col("name").alias("experiment_id"), F.col("resultSummary.winner").alias("winner"),
                              F.try_element_at("variations", F.lit(1))["key"].alias("control"), F.explode("variations.key").alias("variation")).distinct())
    j = difference_of_means(rows.join(planned, ["document_id", "variation"]), ["document_id", "metric"], F.col("control"))
    j = j.withColumn("p", two_sided_p(F.when(F.col("se") > 0, F.col("difference") / F.col("se"))))
    tested = F.col("p").isNotNull()
    ranked = Window.partitionBy("document_id").orderBy(F.col("p").asc_nulls_last(), "metric", "variation")
    left = F.count("p").over(Window.partitionBy("document_id")) - F.row_number().over(ranked) + 1
    j = j.withColumn("step", F.when(tested, F.least(F.lit(1.0), F.col("p") * left)))
    j = j.withColumn("adjusted", F.when(tested, F.max("step").over(ranked)))
    declared = F.coalesce(F.col("winner") == F.col("variation"), F.lit(False))
    better = (F.col("difference") > 0) & F.coalesce(F.col("adjusted") < alpha, F.lit(False))
    return j.select("document_id", "experiment_id", "metric", "variation", declared.alias("declared_winner"), F.col("c_users").alias("control_users"),
                    "users", F.col("c_mean").alias("control_mean"), "mean", "difference", F.round("p", 6).alias("p_value"),
                    F.round("adjusted", 6).alias("adjusted_p_value"), (declared == better).alias("confirmed"))


def segment_effects(users: DataFrame, registry: DataFrame, countries: DataFrame) -> DataFrame:
    """Per registry row, metric, segment and treatment arm: the effect, and a test that all segments share one.

    ``users`` are rows of ``user_experiment_wide``, ``countries`` has ``user_id, country``. Each user has
    a platform, a country, and is new or returning by whether the first visit fell before the
    experiment's first day. ``segments_p_value`` is Cochran's test of equal effects.
    """
    row = ["experiment_id", "tags"]
    known = (users.join(registry.select(*row, "control_group_key", F.to_date("phase_start_time").alias("begun")), row)
             .join(countries, "user_id", "left"))
    visitor = F.when(F.col("first_visit_date") >= F.col("begun"), "new").when(F.col("first_visit_date").isNotNull(), "returning")
    segment = lambda name, value: F.struct(F.lit(name).alias("dimension"), F.coalesce(value, F.lit("unknown")).alias("segment"))
    dealt = known.select("*", F.inline(F.array(segment("platform", F.col("platform")), segment("country", F.col("country")),
                                               segment("visitor", visitor))))
    rows = moments(dealt, *row, "control_group_key", "dimension", "segment", "variation").filter("users > 1")
    j = difference_of_means(rows, [*row, "metric", "dimension", "segment"], F.col("control_group_key"))
    test = Window.partitionBy(*row, "metric", "dimension", "variation")  # one row per segment
    weight = F.when(F.col("se") > 0, 1 / F.col("se") ** 2)
    shared = F.sum(weight * F.col("difference")).over(test) / F.sum(weight).over(test)
    j = j.withColumns({"shared": shared, "weight": weight})
    j = j.withColumns({"q": F.sum(F.col("weight") * (F.col("difference") - F.col("shared")) ** 2).over(test),
                       "degrees": F.count("weight").over(test) - 1})
    return j.select(*row, "metric", "dimension", "segment", "variation", F.col("c_users").alias("control_users"), "users",
                    F.col("c_mean").alias("control_mean"), "mean", "difference", "se",
                    F.round(F.when(F.col("degrees") > 0, chi_square_p("q", "degrees")), 6).alias("segments_p_value"))


def experiment_interactions(tables, control: str = "0") -> DataFrame:
    """Per two experiments with users in common: does the effect of an arm in one depend on the arm in the other?

    Only activity after both assignments counts. The later assignment is one of the two, so activity is
    summed once per user and experiment, and a pair takes the sums of the experiment that came later.
    """
    arms = (earliest_arm(tables.assignment_log.filter(valid_arm("variation_id") & F.col("user_id").isNotNull()), "experiment_id", "user_id")
            .withColumns({"start_date": F.date_add(F.to_date("assigned_at"), 1), "end_date": F.lit("9999-12-31").cast("date")}))
    users = totals_of(arms, activity(tables), ["experiment_id", "user_id"])
    measures = F.struct("start_date", *[F.expr(m).alias(name) for name, m in METRICS.items()])
    side = lambda s: users.select("user_id", F.col("experiment_id").alias(f"experiment_{s}"), F.col("variation").alias(f"variation_{s}"),
                                  measures.alias(f"since_{s}"))
    pair = ["experiment_a", "experiment_b"]
    later = F.greatest("since_a", "since_b")  # by date; on one day both hold the same sums
    shared = side("a").join(side("b"), "user_id").filter("experiment_a < experiment_b").select(*pair, "variation_a", "variation_b", later.alias("since"))
    cells = (moments(shared, *pair, "variation_a", "variation_b", metrics={m: f"since.{m}" for m in METRICS})
             .filter("users > 1"))
    cells = cells.withColumn("cell", F.struct("users", "mean", (F.col("var") / F.col("users")).alias("square")))
    a, b = F.col("variation_a") == control, F.col("variation_b") == control
    among = lambda when, *keys: F.max(F.when(when, F.col("cell"))).over(Window.partitionBy(*pair, "metric", *keys))
    j = (cells.withColumns({"ac": among(b, "variation_a"), "cb": among(a, "variation_b"), "cc": among(a & b)})
         .filter(~a & ~b & F.col("ac").isNotNull() & F.col("cb").isNotNull() & F.col("cc").isNotNull()))
    total = lambda part: sum((F.col(f"{c}.{part}") for c in ("ac", "cb", "cc")), F.col(f"cell.{part}"))
    alone, together = F.col("ac.mean") - F.col("cc.mean"), F.col("cell.mean") - F.col("cb.mean")
    j = j.select(*pair, "metric", "variation_a", "variation_b", total("users").alias("users"), alone.alias("effect_alone"),
                 together.alias("effect_together"), (together - alone).alias("interaction"), F.sqrt(total("square")).alias("se"))
    p = F.round(two_sided_p(F.when(F.col("se") > 0, F.col("interaction") / F.col("se"))), 6)
    return j.withColumn("p_value", p).drop("se")
