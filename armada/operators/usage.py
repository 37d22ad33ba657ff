"""Active users and session lengths over the last days, from one stored summary per day and arm.

A summary holds a theta sketch of the day's users and a KLL sketch of its session minutes. Both merge, so
a report over any span of days reads summaries only, and a new day costs no more than its own facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armada.operators import attribution as attr
from armada.operators.engagement import session_minutes
from armada.functions.columns import valid_user
from armada.study import Study

#: 2^14 kept hashes: user counts lie within 1.6% of the true ones in 95 of 100 cases.
USERS_LOG_SIZE = 14
#: Ranks of session lengths are off by about 0.3%.
MINUTES_SIZE = 1000
SPANS = (1, 7, 28)


def daily_usage(activity: DataFrame, app_sessions: DataFrame, asg: DataFrame, study: Study, days) -> DataFrame:
    """Summaries of the given ``days``: ``event_date, variation, users, minutes, sessions``.

    Each user counts for the arm of their first in-window assignment, from its UTC day on. An arm has a row
    for every day since its first user came, also without facts. Only facts of ``days`` are read.
    """
    wanted = lambda day: F.col(day).isin(*[F.lit(d) for d in days])
    arms = attr.first_assignment(asg, study).select("user_id", "variation", F.to_date("timestamp_assigned").alias("since"))
    active = (activity.filter((F.col("keep_alive_flag") == 1) & valid_user("user_id") & wanted("active_date"))
              .select("user_id", F.col("active_date").alias("event_date"), F.col("user_id").alias("active"), F.lit(None).cast("long").alias("minutes")))
    ended = session_minutes(app_sessions.filter(wanted("event_date"))).select("user_id", "event_date", F.lit(None).cast("string").alias("active"), "minutes")
    facts = (active.unionByName(ended).join(arms, "user_id").filter(F.col("event_date") >= F.col("since"))
             .groupBy("event_date", "variation").agg(
                 F.theta_sketch_agg("active", USERS_LOG_SIZE).alias("users"), F.kll_sketch_agg_bigint("minutes", MINUTES_SIZE).alias("minutes"),
                 F.count("minutes").alias("sessions")))
    grid = (arms.groupBy("variation").agg(F.min("since").alias("since"))
            .withColumn("event_date", F.explode(F.array(*[F.lit(d) for d in days]))).filter(F.col("event_date") >= F.col("since")))
    return (grid.join(facts, ["event_date", "variation"], "left")
            .select("event_date", "variation", "users", "minutes", F.coalesce("sessions", F.lit(0)).alias("sessions")))


def rolling_usage(summaries: DataFrame, spans=SPANS) -> DataFrame:
    """Per day, span of days up to it and arm: active users, sessions, and median and 90th percentile of their minutes."""
    def ends(n: int):
        """The spans of ``n`` days that a day belongs to, by how much later they end."""
        return F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda later: F.struct(F.lit(n).alias("days"), later.alias("later")))

    spread = (summaries.select("*", F.inline(F.flatten(F.array(*map(ends, spans))))).withColumn("day", F.date_add("event_date", F.col("later")))
              .groupBy("day", "days", "variation").agg(
                  F.theta_union_agg("users", USERS_LOG_SIZE).alias("users"),
                  F.kll_merge_agg_bigint(F.when(F.col("sessions") > 0, F.col("minutes")), MINUTES_SIZE).alias("minutes"),
                  F.sum("sessions").alias("sessions"), F.min("later").alias("nearest"))
              .filter("nearest = 0"))  # days after the last summary have none of their own
    quantile = lambda share: F.when(F.col("sessions") > 0, F.kll_sketch_get_quantile_bigint("minutes", F.lit(share))).cast("double")
    return spread.select("day", "days", "variation", F.coalesce(F.theta_sketch_estimate("users"), F.lit(0)).alias("active_users"), "sessions",
                         quantile(0.5).alias("p50"), quantile(0.9).alias("p90"))
