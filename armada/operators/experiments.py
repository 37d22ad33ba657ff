"""Daily reports and retention counts of many experiments in one plan, keyed by ``experiment_id``.

The single-experiment operators turn one window into literal bounds.  Here
the windows are a DataFrame (one row per experiment, from the registry), so
every log is scanned once for all experiments and each result row carries its
``experiment_id``.  The scan still gets literal bounds (the union of all
windows) for pushdown; facts are reduced to distinct rows before they meet
the assignments, and the assignments are cut to one row per (experiment,
user) or (experiment, user, day) first.

The results equal the single-experiment operators run once per experiment.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armada.functions.columns import arm_sort_key, ingest_seconds, money_sum, ratio, valid_arm
from armada.operators import monetization as mon
from armada.operators.engagement import combine_metrics, dwell_summary, page_views, session_minutes, user_dwell
from armada.operators.monetization import LTV_DAYS, purchases, user_day_revenue
from armada.operators.retention import FOLLOWUP_DAYS, HORIZONS, WIDE_COLUMNS
from armada.session import shared_dir
from armada.study import Study

def registry_windows(registry: DataFrame) -> DataFrame:
    """The experiment each non-empty tag key resolves to, one row per experiment, as a window.

    A key resolves like a single-tag lookup: the registry row whose tag text
    equals the key exactly, latest phase start first, ties by experiment id;
    a key whose row has no start or end resolves to nothing.  When several
    keys resolve to one experiment, the smallest key's row is kept.
    """
    keyed = registry.filter((F.trim("tags") == F.col("tags")) & (F.col("tags") != ""))
    per_key = Window.partitionBy("tags").orderBy(F.col("phase_start_time").desc_nulls_last(),
                                                 "experiment_id")
    best = (keyed.withColumn("_rank", F.row_number().over(per_key))
            .filter((F.col("_rank") == 1) & F.col("phase_start_time").isNotNull()
                    & F.col("phase_end_time").isNotNull()))
    per_experiment = Window.partitionBy("experiment_id").orderBy("tags")
    one = best.withColumn("_rank", F.row_number().over(per_experiment)).filter("_rank = 1")
    return _windows(one, F.col("experiment_id"))


def row_windows(registry: DataFrame) -> DataFrame:
    """Every registry row as a study of its own, with its ``tags`` and its ``experiment``.

    Rows may share an experiment and differ in their windows, so ``experiment_id`` holds the tag key
    (URL-encoded), a slash and the experiment's name; ``row_assignments`` uses the same key.
    """
    key = F.concat(F.url_encode("tags"), F.lit("/"), F.col("experiment_id"))
    return _windows(registry.filter("phase_start_time IS NOT NULL AND phase_end_time IS NOT NULL"), key,
                    "tags", F.col("experiment_id").alias("experiment"))


def row_assignments(asg: DataFrame, studies: "Studies") -> DataFrame:
    """The assignment log once per study of its experiment, keyed like ``row_windows``."""
    return (asg.withColumnRenamed("experiment_id", "experiment")
            .join(studies.windows.select("experiment", "experiment_id"), "experiment")
            .select(*asg.columns))


def _windows(registry: DataFrame, key: Column, *more) -> DataFrame:
    return registry.select(
        key.alias("experiment_id"),
        F.coalesce(F.col("control_group_key"), F.lit("0")).alias("control"),
        F.col("phase_start_time").alias("start_ts"), F.col("phase_end_time").alias("end_ts"),
        F.to_date("phase_start_time").alias("start_date"),
        F.to_date("phase_end_time").alias("end_date"), *more)


@dataclass(frozen=True)
class Studies:
    """Windows of many experiments: a stored table, plus literal bounds for the scans."""

    windows: DataFrame
    count: int
    first_date: dt.date | None
    last_date: dt.date | None

    @classmethod
    def of(cls, windows: DataFrame) -> "Studies":
        """Store ``windows`` (one row per experiment) in the shared folder and measure the table.

        Plans that join it several times then never recompute it from the documents, and Spark
        chooses each join by the table's size on disk.
        """
        spark = windows.sparkSession
        folder = f"{shared_dir(spark)}/armada-windows/{uuid.uuid4().hex}"
        windows.write.parquet(folder)
        table = spark.read.schema(windows.schema).parquet(folder)
        size = table.agg(F.count(F.lit(1)).alias("n"), F.min("start_date").alias("lo"),
                         F.max("end_date").alias("hi")).first()
        return cls(table, size["n"], size["lo"], size["hi"])

    def dates_in_span(self, date_col: str) -> Column:
        """first date(S) <= d <= last date(E) over all windows: a literal bound for pushdown."""
        if self.count == 0:
            return F.lit(False)
        return F.col(date_col).between(F.lit(self.first_date), F.lit(self.last_date))

    def instants_in_span(self, ts_col: str) -> Column:
        """Midnight of the first date(S) <= ts < midnight after the last date(E): literal scan bounds."""
        if self.count == 0:
            return F.lit(False)
        return ((F.col(ts_col) >= F.lit(self.first_date).cast("timestamp"))
                & (F.col(ts_col) < F.date_add(F.lit(self.last_date), 1).cast("timestamp")))

    def assignments(self, asg: DataFrame) -> DataFrame:
        """Assignment rows of the experiments with a valid arm: experiment_id, user_id, variation, timestamp_assigned, event_date."""
        rows = asg.filter(valid_arm("variation_id") & F.col("user_id").isNotNull())
        rows = rows.select("experiment_id", "user_id", F.col("variation_id").alias("variation"),
                           "timestamp_assigned", "event_date")
        return rows.join(self.windows.select("experiment_id"), "experiment_id", "left_semi")


def _inner(date_col: str) -> Column:
    """date(S) < d < date(E) against the window columns of the row's experiment."""
    return (F.col(date_col) > F.col("start_date")) & (F.col(date_col) < F.col("end_date"))


def ever_arms(asg: DataFrame, studies: Studies) -> DataFrame:
    """Distinct (experiment_id, user_id, variation) over all assignments of each experiment."""
    return studies.assignments(asg).select("experiment_id", "user_id", "variation").distinct()


def day_min_arm(asg: DataFrame, studies: Studies) -> DataFrame:
    """(experiment_id, user_id, event_date, variation): the lowest arm per user-day, inner days only."""
    rows = studies.assignments(asg).join(studies.windows, "experiment_id").filter(_inner("event_date"))
    return (rows.groupBy("experiment_id", "user_id", "event_date")
            .agg(F.min(arm_sort_key("variation")).alias("_arm"))
            .select("experiment_id", "user_id", "event_date", F.col("_arm.text").alias("variation")))


def chat_depth_daily(chat_sends: DataFrame, asg: DataFrame, studies: Studies) -> DataFrame:
    """Per (experiment, day, arm): chat rounds, users, bots and rounds per bot / user / user-bot pair.

    Messages are reduced to (user, day, bot) counts once for all experiments;
    each count joins the user's lowest arm of that day in every experiment
    whose inner days hold the day.
    """
    msgs = (chat_sends.filter(studies.dates_in_span("event_date"))
            .select("user_id", "event_date", "bot_id", "event_id").distinct()
            .groupBy("user_id", "event_date", "bot_id").agg(F.count(F.lit(1)).alias("n")))
    joined = msgs.join(day_min_arm(asg, studies), ["user_id", "event_date"])
    out = joined.groupBy("experiment_id", "event_date", "variation").agg(
        F.sum("n").alias("rounds"), F.count_distinct("user_id").alias("users"),
        F.count_distinct("bot_id").alias("bots"))
    return out.select(
        "experiment_id", "event_date", "variation", "rounds", "users", "bots",
        ratio("rounds", "bots", 2).alias("rounds_per_bot"),
        ratio("rounds", "users", 2).alias("rounds_per_user"),
        ratio(F.col("rounds"), F.col("users") * F.col("bots"), 4).alias("rounds_per_user_bot"))


def view_daily(ui_events: DataFrame, asg: DataFrame, studies: Studies) -> DataFrame:
    """Per (experiment, day, arm): bot views, viewing users, views per viewer (inner days)."""
    views = (ui_events.filter((F.col("event_name") == "bot_view") & studies.dates_in_span("event_date"))
             .select("user_id", "event_id", "event_date").distinct())
    joined = (views.join(ever_arms(asg, studies), "user_id")
              .join(studies.windows.select("experiment_id", "start_date", "end_date"), "experiment_id")
              .filter(_inner("event_date")))
    out = joined.groupBy("experiment_id", "event_date", "variation").agg(
        F.count_distinct("event_id").alias("total"), F.count_distinct("user_id").alias("users"))
    return out.select("experiment_id", "event_date", "variation", "total", "users",
                      ratio("total", "users", 4).alias("ratio"))


def _window_cols() -> list[str]:
    return ["experiment_id", "start_ts", "end_ts", "start_date", "end_date"]


def _ts_in_window(ts_col: str) -> Column:
    """S <= ts <= E against the window columns of the row's experiment."""
    return F.col(ts_col).between(F.col("start_ts"), F.col("end_ts"))


def intensity(events: DataFrame, arms: DataFrame, studies: Studies, key: str, keep: Column, *,
              day: str = "event_date", carry: tuple[str, ...] = (), on_day: bool = False) -> DataFrame:
    """Per (experiment, day, arm): total = distinct ``key``, users = distinct users, ratio = total / users.

    ``events`` are already cut to the span of all windows.  They are reduced to
    distinct (user, key, day, *carry) rows once for every experiment, joined
    with ``arms`` (experiment_id, user_id, variation[, day]) on the user (and
    the day when ``on_day``), and kept where ``keep`` holds against the
    experiment's window columns; ``carry`` names the columns ``keep`` reads.
    """
    reduced = events.select("user_id", key, day, *carry).distinct()
    on = ["user_id", day] if on_day else ["user_id"]
    joined = (reduced.join(arms.withColumnRenamed("event_date", day) if on_day else arms, on)
              .join(studies.windows.select(*_window_cols()), "experiment_id").filter(keep))
    out = joined.groupBy("experiment_id", day, "variation").agg(
        F.count_distinct(key).alias("total"), F.count_distinct("user_id").alias("users"))
    return out.select("experiment_id", F.col(day).alias("event_date"), "variation", "total", "users",
                      ratio("total", "users", 4).alias("ratio"))


def day_arms(asg: DataFrame, studies: Studies) -> DataFrame:
    """Distinct (experiment_id, user_id, event_date, variation): every arm assigned that day."""
    return (studies.assignments(asg)
            .select("experiment_id", "user_id", "event_date", "variation").distinct())


def _chat_method(chat_sends: DataFrame, studies: Studies, method: str) -> DataFrame:
    return chat_sends.filter((F.col("method") == F.lit(method)) & studies.dates_in_span("event_date"))


def _ui_event(ui_events: DataFrame, studies: Studies, name: str) -> DataFrame:
    return ui_events.filter((F.col("event_name") == F.lit(name)) & studies.dates_in_span("event_date"))


def continue_daily(chat_sends: DataFrame, asg: DataFrame, studies: Studies) -> DataFrame:
    """Per (experiment, inner day, arm): 'continue' messages sent in [S, E], users, messages per user."""
    return intensity(_chat_method(chat_sends, studies, "continue"), ever_arms(asg, studies), studies,
                     "event_id", _inner("event_date") & _ts_in_window("ingest_timestamp"),
                     carry=("ingest_timestamp",))


def regenerate_daily(chat_sends: DataFrame, asg: DataFrame, studies: Studies) -> DataFrame:
    """Per (experiment, inner day, arm): regenerated replies, users, regenerations per user."""
    return intensity(_chat_method(chat_sends, studies, "regenerate"), ever_arms(asg, studies), studies,
                     "event_id", _inner("event_date"))


def edit_daily(chat_sends: DataFrame, asg: DataFrame, studies: Studies) -> DataFrame:
    """Per (experiment, inner day, arm): edited messages and editors, by arms assigned the same day."""
    return intensity(_chat_method(chat_sends, studies, "edit"), day_arms(asg, studies), studies,
                     "event_id", _inner("event_date"), on_day=True)


def reset_daily(ui_events: DataFrame, asg: DataFrame, studies: Studies) -> DataFrame:
    """Per (experiment, inner day, arm): conversation resets in [S, E], users, resets per user."""
    return intensity(_ui_event(ui_events, studies, "conversation_reset"), ever_arms(asg, studies),
                     studies, "event_id", _inner("event_date") & _ts_in_window("ingest_timestamp"),
                     carry=("ingest_timestamp",))


def follow_daily(ui_events: DataFrame, asg: DataFrame, studies: Studies) -> DataFrame:
    """Per (experiment, ingest day, arm): follows by non-test users in [S, E]; inner days when the window exceeds 2 days."""
    events = (ui_events.filter((F.col("event_name") == "bot_follow")
                               & studies.instants_in_span("ingest_timestamp")
                               & ~F.col("user_id").startswith("test"))
              .withColumn("ingest_day", F.to_date("ingest_timestamp")))
    long_window = F.timestamp_diff("DAY", F.col("start_ts"), F.col("end_ts")) > 2
    keep = _ts_in_window("ingest_timestamp") & (~long_window | _inner("ingest_day"))
    return intensity(events, ever_arms(asg, studies), studies, "event_id", keep, day="ingest_day",
                     carry=("ingest_timestamp",))


def conversations_daily(chat_sends: DataFrame, asg: DataFrame, studies: Studies) -> DataFrame:
    """Per (experiment, inner day, arm): conversations with a message sent in [S, E] that day, users, ratio."""
    events = chat_sends.filter(F.col("conversation_id").isNotNull() & studies.dates_in_span("event_date"))
    return intensity(events, ever_arms(asg, studies), studies, "conversation_id",
                     _inner("event_date") & _ts_in_window("ingest_timestamp"), carry=("ingest_timestamp",))


def _triples(events: DataFrame) -> DataFrame:
    return (events.select("user_id", "bot_id", "event_date").filter(F.col("bot_id").isNotNull())
            .distinct())


def funnel(first: DataFrame, second: DataFrame, asg: DataFrame, studies: Studies,
           names=("shown", "clicked")) -> DataFrame:
    """Per (experiment, inner day, arm): distinct bots at step one and those the same user reached at step two that day.

    Both steps are reduced to distinct (user, bot, day) once for all
    experiments; the arm is the user's lowest arm of that day.
    """
    a = _triples(first.filter(studies.dates_in_span("event_date")))
    b = _triples(second.filter(studies.dates_in_span("event_date"))).withColumn("_hit", F.lit(True))
    j = (a.join(b, ["user_id", "bot_id", "event_date"], "left")
         .join(day_min_arm(asg, studies), ["user_id", "event_date"]))
    n1, n2 = names
    out = j.groupBy("experiment_id", "event_date", "variation").agg(
        F.count_distinct("bot_id").alias(n1),
        F.count_distinct(F.when(F.col("_hit"), F.col("bot_id"))).alias(n2))
    return out.withColumn("rate", ratio(n2, n1, 4))


def click_rate_daily(ui_events: DataFrame, asg: DataFrame, studies: Studies) -> DataFrame:
    """Per (experiment, inner day, arm): share of shown bots that the same user viewed that day."""
    name = F.col("event_name")
    return funnel(ui_events.filter(name == "card_show"), ui_events.filter(name == "bot_view"), asg,
                  studies, ("shown", "clicked"))


def chat_start_rate_daily(ui_events: DataFrame, chat_sends: DataFrame, asg: DataFrame,
                          studies: Studies) -> DataFrame:
    """Per (experiment, inner day, arm): share of viewed bots that the same user chatted with that day."""
    return funnel(ui_events.filter(F.col("event_name") == "bot_view"), chat_sends, asg, studies,
                  ("viewed", "chatted"))


def whole_window(events: DataFrame, arms: DataFrame, studies: Studies, key: str, keep: Column,
                 carry: tuple[str, ...]) -> DataFrame:
    """Per (experiment, arm) over each window: distinct ``key``, distinct users and their ratio.

    Events are reduced to distinct (user, key, *carry) rows once; ``keep``
    checks the carried columns against the row's own window after the join.
    """
    reduced = events.select("user_id", key, *carry).distinct()
    joined = (reduced.join(arms, "user_id")
              .join(studies.windows.select(*_window_cols()), "experiment_id").filter(keep))
    out = joined.groupBy("experiment_id", "variation").agg(
        F.count_distinct(key).alias("total"), F.count_distinct("user_id").alias("users"))
    return out.select("experiment_id", "variation", "total", "users",
                      ratio("total", "users", 4).alias("ratio"))


def _in_window_total(events: DataFrame, asg: DataFrame, studies: Studies, key: str = "event_id"):
    events = events.filter(studies.instants_in_span("ingest_timestamp"))
    return whole_window(events, ever_arms(asg, studies), studies, key,
                        _ts_in_window("ingest_timestamp"), ("ingest_timestamp",))


def continue_total(chat_sends: DataFrame, asg: DataFrame, studies: Studies) -> DataFrame:
    """Per (experiment, arm) over the window: continue messages, users, continues per user."""
    return _in_window_total(chat_sends.filter(F.col("method") == "continue"), asg, studies)


def regenerate_total(chat_sends: DataFrame, asg: DataFrame, studies: Studies) -> DataFrame:
    """Per (experiment, arm) over the window: regenerations, users, regenerations per user."""
    return _in_window_total(chat_sends.filter(F.col("method") == "regenerate"), asg, studies)


def edit_total(chat_sends: DataFrame, asg: DataFrame, studies: Studies) -> DataFrame:
    """Per (experiment, arm) over the window: edited messages, editors, edits per editor."""
    return _in_window_total(chat_sends.filter(F.col("method") == "edit"), asg, studies)


def new_conversations_total(chat_sends: DataFrame, asg: DataFrame, studies: Studies) -> DataFrame:
    """Per (experiment, arm) over the window: conversations whose first message was seen, users, ratio."""
    events = chat_sends.filter(F.col("conversation_id").isNotNull() & (F.col("conversation_length") == 1))
    return _in_window_total(events, asg, studies, key="conversation_id")


def reset_total(ui_events: DataFrame, asg: DataFrame, studies: Studies) -> DataFrame:
    """Per (experiment, arm) over the window: conversation resets, users, resets per user."""
    return _in_window_total(ui_events.filter(F.col("event_name") == "conversation_reset"), asg, studies)


def follow_total(ui_events: DataFrame, asg: DataFrame, studies: Studies) -> DataFrame:
    """Per (experiment, arm) over the window: bot follows (test users included), users, ratio."""
    return _in_window_total(ui_events.filter(F.col("event_name") == "bot_follow"), asg, studies)


def view_total(ui_events: DataFrame, asg: DataFrame, studies: Studies) -> DataFrame:
    """Per (experiment, arm): bot views whose day's midnight lies in [S, E], viewers, views per viewer."""
    events = ui_events.filter((F.col("event_name") == "bot_view") & studies.dates_in_span("event_date"))
    keep = F.col("event_date").between(_first_midnight_date(), F.col("end_date"))
    return whole_window(events, ever_arms(asg, studies), studies, "event_id", keep, ("event_date",))


def session_time_daily(app_sessions: DataFrame, asg: DataFrame, studies: Studies) -> DataFrame:
    """Per (experiment, inner day, arm): session minutes, users with sessions, minutes per user.

    Sessions are reduced to minutes per (user, day) once for all experiments;
    each user takes the arm of their first in-window assignment.
    """
    per_user_day = (session_minutes(app_sessions.filter(studies.dates_in_span("event_date")))
                    .groupBy("user_id", "event_date").agg(F.sum("minutes").alias("minutes")))
    out = (per_user_day.join(first_arm(asg, studies), "user_id")
           .join(studies.windows.select(*_window_cols()), "experiment_id")
           .filter(_inner("event_date"))
           .groupBy("experiment_id", "event_date", "variation")
           .agg(F.sum("minutes").alias("minutes"), F.count(F.lit(1)).alias("users")))
    return out.withColumn("minutes_per_user", ratio("minutes", "users", 2))


def arppu_daily(purchase_log: DataFrame, asg: DataFrame, studies: Studies) -> DataFrame:
    """Per (experiment, day, arm) with a paid order: revenue by type, payers and revenue per payer."""
    revenue = user_day_revenue(purchase_log.filter(studies.dates_in_span("event_date")))
    joined = (revenue.join(ever_arms(asg, studies), "user_id")
              .join(studies.windows.select("experiment_id", "start_date", "end_date"), "experiment_id")
              .filter(_inner("event_date")))
    out = joined.groupBy("experiment_id", "event_date", "variation").agg(
        money_sum("subscription_revenue").alias("subscription_revenue"),
        money_sum("currency_revenue").alias("currency_revenue"),
        money_sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("payers"))
    return out.select("experiment_id", "event_date", "variation", "subscription_revenue",
                      "currency_revenue", "revenue", "payers", F.col("payers").alias("active_users"),
                      ratio("revenue", "payers", 4).alias("arppu"))


def _first_midnight_date() -> Column:
    """The first date whose midnight is at or after the experiment's start instant."""
    return F.when(F.col("start_ts") == F.to_timestamp(F.col("start_date")), F.col("start_date")
                  ).otherwise(F.date_add("start_date", 1))


def _keyed_wide(cohort_arms: DataFrame, active: DataFrame, asg: DataFrame, studies: Studies,
                lo: Column, hi: Column, horizons, extra=()) -> DataFrame:
    """Counts per (experiment, dt, arm) from cohort rows (experiment_id, user_id, dt, variation).

    Each cohort user-day becomes one probe per horizon, kept when the probed
    day lies in [lo, hi] (columns over the window), and is semi-joined with
    the distinct active user-days, which every experiment shares.
    """
    w = studies.windows
    probes = (cohort_arms.select("experiment_id", "user_id", "dt").distinct()
              .join(w, "experiment_id")
              .select("experiment_id", "user_id", "dt", lo.alias("_lo"), hi.alias("_hi"),
                      F.explode(F.array(*[F.lit(h) for h in horizons])).alias("n"))
              .withColumn("active_date", F.date_add("dt", F.col("n")))
              .filter(F.col("active_date").between(F.col("_lo"), F.col("_hi"))))
    flags = (probes.join(active, ["user_id", "active_date"], "left_semi")
             .groupBy("experiment_id", "user_id", "dt")
             .agg(*[F.max(F.when(F.col("n") == h, 1).otherwise(0)).alias(f"d{h}") for h in horizons]))
    counts = (cohort_arms.join(flags, ["experiment_id", "user_id", "dt"], "left")
              .groupBy("experiment_id", "dt", "variation", *extra)
              .agg(F.count(F.lit(1)).alias("users"),
                   *[F.coalesce(F.sum(f"d{h}"), F.lit(0)).cast("long").alias(f"d{h}") for h in horizons]))
    assigned = (studies.assignments(asg)
                .select("experiment_id", F.col("event_date").alias("dt"), "variation", "user_id").distinct()
                .groupBy("experiment_id", "dt", "variation").agg(F.count(F.lit(1)).alias("total_assigned")))
    wide = counts.join(assigned, ["experiment_id", "dt", "variation"], "left").withColumn(
        "total_assigned", F.coalesce("total_assigned", F.lit(0)).cast("long"))
    return wide.select("experiment_id", *WIDE_COLUMNS, *extra)


def _real_activity(activity: DataFrame, span: Column) -> DataFrame:
    """Distinct (user_id, active_date) with flag 1 and a non-empty user, cut to ``span``."""
    return (activity.filter((F.col("keep_alive_flag") == 1) & F.col("user_id").isNotNull()
                            & (F.col("user_id") != "") & span)
            .select("user_id", "active_date").distinct())


def new_user_retention_wide(first_visits: DataFrame, activity: DataFrame, asg: DataFrame,
                            studies: Studies, horizons=HORIZONS) -> DataFrame:
    """Per (experiment, first-visit day, arm): cohort size, users back exactly 1/3/7/15 days later, users assigned.

    Per experiment this is the single-experiment wide table: cohort days in
    [date(S), date(E)], arms from assignments in [S, E], returns counted only
    on days whose midnight lies in [S, E], total_assigned over all of the
    experiment's assignments.
    """
    w = studies.windows
    cohort = (first_visits.filter(studies.dates_in_span("first_visit_date")
                                  & F.col("user_id").isNotNull() & (F.col("user_id") != ""))
              .select("user_id", F.col("first_visit_date").alias("dt")).distinct())
    members = (studies.assignments(asg).join(w, "experiment_id")
               .filter(F.col("timestamp_assigned").between(F.col("start_ts"), F.col("end_ts")))
               .select("experiment_id", "user_id", "variation").distinct())
    cohort_arms = (cohort.join(members, "user_id").join(w, "experiment_id")
                   .filter(F.col("dt").between(F.col("start_date"), F.col("end_date")))
                   .select("experiment_id", "user_id", "dt", "variation"))
    active = _real_activity(activity, studies.dates_in_span("active_date"))
    return _keyed_wide(cohort_arms, active, asg, studies, _first_midnight_date(), F.col("end_date"),
                       horizons)


def first_arm(asg: DataFrame, studies: Studies) -> DataFrame:
    """(experiment_id, user_id, variation): each user's earliest assignment in [S, E], ties by lowest arm."""
    best = F.min(F.struct(F.col("timestamp_assigned").alias("ts"), arm_sort_key("variation").alias("arm")))
    return (studies.assignments(asg).join(studies.windows, "experiment_id")
            .filter(F.col("timestamp_assigned").between(F.col("start_ts"), F.col("end_ts")))
            .groupBy("experiment_id", "user_id").agg(best.alias("_best"))
            .select("experiment_id", "user_id", F.col("_best.arm.text").alias("variation")))


def active_user_retention_wide(activity: DataFrame, asg: DataFrame, studies: Studies,
                               horizons=HORIZONS, followup_days: int = FOLLOWUP_DAYS,
                               country: DataFrame | None = None) -> DataFrame:
    """Per (experiment, active day, arm): active users and those active again exactly 1/3/7/15 days later.

    Per experiment this is the single-experiment active-user table: cohort days
    whose midnight lies in [S, E], each user in the arm of their first
    in-window assignment, returns counted until date(E) + ``followup_days``.  With
    ``country`` (user_id, country) the counts are split by country, users without
    one drop out, and cohort days are all dates from date(S) to date(E).
    """
    span = F.col("active_date").between(F.lit(studies.first_date), F.date_add(
        F.lit(studies.last_date), followup_days)) if studies.count else F.lit(False)
    active = _real_activity(activity, span)
    first = _first_midnight_date() if country is None else F.col("start_date")
    extra = [] if country is None else ["country"]
    arms = first_arm(asg, studies)
    cohort_arms = (active.join(arms if country is None else arms.join(country, "user_id"), "user_id")
                   .join(studies.windows, "experiment_id")
                   .filter(F.col("active_date").between(first, F.col("end_date")))
                   .select("experiment_id", "user_id", F.col("active_date").alias("dt"), "variation", *extra))
    return _keyed_wide(cohort_arms, active, asg, studies, F.lit(dt.date(1970, 1, 1)),
                       F.date_add("end_date", followup_days), horizons, extra)


def arpu_daily(purchase_log: DataFrame, ui_events: DataFrame, asg: DataFrame, studies: Studies) -> DataFrame:
    """Per (experiment, inner day, arm): revenue of same-day-attributed user-days over users with a page view."""
    arms = (day_arms(asg, studies).join(studies.windows.select(*_window_cols()), "experiment_id")
            .filter(_inner("event_date")).select("experiment_id", "user_id", "event_date", "variation"))
    keys = ["experiment_id", "event_date", "variation"]
    rev = (user_day_revenue(purchase_log.filter(studies.dates_in_span("event_date")))
           .join(arms, ["user_id", "event_date"]).groupBy(*keys).agg(money_sum("revenue").alias("revenue")))
    act = (ui_events.filter((F.col("event_name") == "page_view") & studies.dates_in_span("event_date"))
           .select("user_id", "event_date").distinct()
           .join(arms, ["user_id", "event_date"])
           .groupBy(*keys).agg(F.count(F.lit(1)).alias("active_users")))
    out = act.join(rev, keys, "left").withColumn("revenue", F.coalesce("revenue", F.lit(0.0)))
    return out.select(*keys, "revenue", "active_users", ratio("revenue", "active_users", 4).alias("arpu"))


def midnight_arms(asg: DataFrame, studies: Studies) -> DataFrame:
    """Distinct (experiment_id, user_id, variation) from assignments whose day's midnight lies in [S, E]."""
    return (studies.assignments(asg).join(studies.windows, "experiment_id")
            .filter(F.col("event_date").between(_first_midnight_date(), F.col("end_date")))
            .select("experiment_id", "user_id", "variation").distinct())


def _paid_revenue_per_user(purchase_log: DataFrame) -> DataFrame:
    return purchases(purchase_log).filter("paid").groupBy("user_id").agg(money_sum("revenue").alias("revenue"))


def arpu_total(purchase_log: DataFrame, asg: DataFrame, studies: Studies) -> DataFrame:
    """Per (experiment, arm): all-time paid revenue of assigned users / assigned users."""
    out = (midnight_arms(asg, studies).join(_paid_revenue_per_user(purchase_log), "user_id", "left")
           .groupBy("experiment_id", "variation")
           .agg(F.count(F.lit(1)).alias("assigned_users"),
                F.coalesce(money_sum("revenue"), F.lit(0.0)).alias("revenue")))
    return out.select("experiment_id", "variation", "assigned_users", "revenue",
                      ratio("revenue", "assigned_users", 4).alias("arpu"))


def arppu_total(purchase_log: DataFrame, asg: DataFrame, studies: Studies) -> DataFrame:
    """Per (experiment, arm) with a payer: all-time paid revenue of assigned payers / payers."""
    out = (midnight_arms(asg, studies).join(_paid_revenue_per_user(purchase_log), "user_id")
           .groupBy("experiment_id", "variation")
           .agg(F.count(F.lit(1)).alias("payers"), money_sum("revenue").alias("revenue")))
    return out.select("experiment_id", "variation", "payers", "revenue",
                      ratio("revenue", "payers", 4).alias("arppu"))


def recharge_metrics(purchase_log: DataFrame, asg: DataFrame, studies: Studies) -> DataFrame:
    """Per (experiment, arm): assigned users, currency orders in the window, payers, revenue and ratios.

    Currency orders are reduced to (user, day) counts once; each experiment
    keeps the days whose midnight lies in its window, then sums per user.
    """
    members = midnight_arms(asg, studies)
    per_day = (purchases(purchase_log)
               .filter((F.col("type") == "currency") & studies.dates_in_span("event_date"))
               .groupBy("user_id", "event_date").agg(F.count(F.lit(1)).alias("orders"),
                                                     money_sum("revenue").alias("revenue")))
    per_user = (per_day.join(members.select("experiment_id", "user_id").distinct(), "user_id")
                .join(studies.windows.select(*_window_cols()), "experiment_id")
                .filter(F.col("event_date").between(_first_midnight_date(), F.col("end_date")))
                .groupBy("experiment_id", "user_id")
                .agg(F.sum("orders").alias("orders"), money_sum("revenue").alias("revenue")))
    out = (members.join(per_user, ["experiment_id", "user_id"], "left")
           .groupBy("experiment_id", "variation").agg(
               F.count(F.lit(1)).alias("assigned_users"),
               F.coalesce(F.sum("orders"), F.lit(0)).cast("long").alias("orders"),
               F.count("orders").alias("payers"),
               F.coalesce(money_sum("revenue"), F.lit(0.0)).alias("revenue")))
    has = F.col("orders") > 0
    return out.select("experiment_id", "variation", "assigned_users", "orders", "payers", "revenue",
                      F.when(has, ratio("revenue", "assigned_users")).alias("arpu"),
                      F.when(has, ratio("payers", "assigned_users")).alias("conversion"),
                      F.when(has, ratio("orders", "payers")).alias("orders_per_payer"))


def first_exposure(asg: DataFrame, studies: Studies) -> DataFrame:
    """Per (experiment, user, arm): the earliest assignment day whose midnight lies in [S, E]."""
    return (studies.assignments(asg).join(studies.windows, "experiment_id")
            .filter(F.col("event_date").between(_first_midnight_date(), F.col("end_date")))
            .groupBy("experiment_id", "user_id", "variation").agg(F.min("event_date").alias("first_date")))


def _exposed_days(per_day: DataFrame, asg: DataFrame, studies: Studies) -> DataFrame:
    """Per-user-day rows on or after the user's first exposure to the arm and up to date(E)."""
    return (per_day.join(first_exposure(asg, studies), "user_id")
            .join(studies.windows.select(*_window_cols()), "experiment_id")
            .filter((F.col("event_date") >= F.col("first_date")) & (F.col("event_date") <= F.col("end_date"))))


def ltv_daily(purchase_log: DataFrame, asg: DataFrame, studies: Studies) -> DataFrame:
    """Per (experiment, arm, purchase day after first exposure): payers, revenue, 7-day LTV and revenue per payer.

    Each experiment's earliest qualifying purchase day (pooled over its arms)
    is dropped; the window behind that minimum holds one row per (arm, day).
    """
    per_day = (purchases(purchase_log).filter(F.col("paid") & studies.dates_in_span("event_date"))
               .groupBy("user_id", "event_date").agg(money_sum("revenue").alias("revenue")))
    rows = _exposed_days(per_day, asg, studies).withColumn(
        "offset", F.datediff("event_date", "first_date"))
    out = rows.groupBy("experiment_id", "variation", "event_date").agg(
        F.count(F.lit(1)).alias("payers"), money_sum("revenue").alias("revenue"),
        money_sum(F.when(F.col("offset") <= LTV_DAYS, F.col("revenue")).otherwise(0.0)).alias("_r7"))
    out = (out.withColumn("_first", F.min("event_date").over(Window.partitionBy("experiment_id")))
           .filter(F.col("event_date") > F.col("_first")))
    return out.select("experiment_id", "variation", "event_date", "payers",
                      F.round("revenue", 4).alias("revenue"), ratio("_r7", "payers", 4).alias("ltv7"),
                      ratio("revenue", "payers", 4).alias("arppu"))


def payment_rate_daily(purchase_log: DataFrame, asg: DataFrame, studies: Studies) -> DataFrame:
    """ltv_daily per experiment plus users with any purchase row that day (on or after exposure) and payers / those users."""
    keys = ["experiment_id", "variation", "event_date"]
    anyone_days = (purchases(purchase_log).filter(studies.dates_in_span("event_date"))
                   .select("user_id", "event_date").distinct())
    anyone = (_exposed_days(anyone_days, asg, studies)
              .groupBy(*keys).agg(F.count(F.lit(1)).alias("purchase_users")))
    out = ltv_daily(purchase_log, asg, studies).join(anyone, keys, "left")
    return out.select(*keys, "payers", "revenue", "ltv7", "arppu",
                      F.coalesce("purchase_users", F.lit(0)).cast("long").alias("purchase_users"),
                      ratio("payers", "purchase_users", 4).alias("payment_rate"))


def chat_total(backend: DataFrame, asg: DataFrame, studies: Studies) -> DataFrame:
    """Per (experiment, arm): backend chat events whose epoch-ms time, floored to seconds, lies in [S, E].

    The scan is cut to the milliseconds of the span of all windows; each
    experiment's own bounds are checked after the join.
    """
    if studies.count == 0:
        span = F.lit(False)
    else:
        lo = F.unix_millis(F.lit(studies.first_date).cast("timestamp"))
        hi = F.unix_millis(F.date_add(F.lit(studies.last_date), 1).cast("timestamp"))
        span = (F.col("ingest_timestamp") >= lo) & (F.col("ingest_timestamp") < hi)
    events = (backend.filter((F.col("event_name") == "chat") & span)
              .withColumn("_ts", ingest_seconds("ingest_timestamp")))
    return whole_window(events, ever_arms(asg, studies), studies, "event_id", _ts_in_window("_ts"),
                        ("_ts",))


def edits_per_user_day(chat_sends: DataFrame, asg: DataFrame, studies: Studies) -> DataFrame:
    """Per (experiment, arm): daily edits and editors summed over each window, and edits per editor-day."""
    daily = intensity(_chat_method(chat_sends, studies, "edit"), ever_arms(asg, studies), studies, "event_id",
                      F.col("event_date").between(F.col("start_date"), F.col("end_date")))
    return combine_metrics(daily, ["experiment_id", "variation"], {"edits": "total", "editor_days": "users"},
                           {"ratio": ("edits", "editor_days", 4)})


def dwell_time(ui_events: DataFrame, asg: DataFrame, studies: Studies) -> DataFrame:
    """Per (experiment, arm): dwell minutes between page views, users and per-user means.

    A window cuts a user's runs of views, so views are repeated for each study of their user.
    """
    arms = ever_arms(asg, studies)
    views = (page_views(ui_events.filter(studies.dates_in_span("event_date")))
             .join(arms.select("experiment_id", "user_id").distinct(), "user_id")
             .join(studies.windows.select(*_window_cols()), "experiment_id")
             .filter(F.col("event_date").between(_first_midnight_date(), F.col("end_date")))
             .withColumn("user_id", F.struct("experiment_id", "user_id")))
    users = user_dwell(views).select("user_id.*", "minutes", "per_day", "per_page")
    return dwell_summary(users.join(arms, ["experiment_id", "user_id"]), ["experiment_id"])


def ltv_from_first_payment(purchase_log: DataFrame, asg: DataFrame, studies: Studies) -> DataFrame:
    """Per (experiment, arm): revenue in the 8 days from each payer's first payment and up to date(E)."""
    days = (mon.payment_days(purchase_log).join(midnight_arms(asg, studies), "user_id")
            .join(studies.windows.select("experiment_id", "end_date"), "experiment_id"))
    return mon.first_payment_summary(days, F.col("end_date"), ["experiment_id"])


def date_arms(asg: DataFrame, studies: Studies) -> DataFrame:
    """Distinct (experiment_id, user_id, variation) from assignments on dates from date(S) to date(E)."""
    return (studies.assignments(asg).join(studies.windows, "experiment_id")
            .filter(F.col("event_date").between(F.col("start_date"), F.col("end_date")))
            .select("experiment_id", "user_id", "variation").distinct())


def _per_member(rows: DataFrame, arms: DataFrame, studies: Studies, keep: Column, sums: list[Column]) -> DataFrame:
    """``arms`` with the sums of each user's ``rows`` that ``keep`` admits to the experiment's window."""
    per_user = (rows.join(arms.select("experiment_id", "user_id").distinct(), "user_id")
                .join(studies.windows.select(*_window_cols()), "experiment_id").filter(keep)
                .groupBy("experiment_id", "user_id").agg(*sums))
    return arms.join(per_user, ["experiment_id", "user_id"], "left")


def subscription_metrics(store_notices: DataFrame, purchase_log: DataFrame, asg: DataFrame,
                         studies: Studies) -> DataFrame:
    """Per (experiment, arm): new subscribers and events, revenue and renewals from the store notices."""
    span = Study.of("", str(studies.first_date), str(studies.last_date))
    ledger = mon.subscription_ledger(store_notices, purchase_log, span)
    due = F.col("expiration_date").between(F.col("start_date").cast("timestamp"), F.col("end_date").cast("timestamp"))
    keep = F.to_date("sub_date").between(F.col("start_date"), F.col("end_date"))
    users = _per_member(ledger, date_arms(asg, studies), studies, keep, mon.notice_sums(due))
    return mon.subscription_summary(users, ["experiment_id"])


def subscription_metrics_by_flag(purchase_log: DataFrame, asg: DataFrame, studies: Studies) -> DataFrame:
    """Per (experiment, arm): new and renewing subscribers and revenue from the purchase flags."""
    users = _per_member(mon.flagged_subscriptions(purchase_log), midnight_arms(asg, studies), studies, F.lit(True),
                        mon.flag_sums(_ts_in_window("sub_date"), _ts_in_window("expiration_date")))
    return mon.flag_summary(users, ["experiment_id"])


def ad_metrics(ad_log: DataFrame, asg: DataFrame, studies: Studies) -> DataFrame:
    """Per (experiment, arm): ad revenue, exposed users and impressions of assigned users."""
    users = date_arms(asg, studies).join(mon.ads_per_user(ad_log), "user_id", "left")
    return mon.ad_summary(users, ["experiment_id"])
