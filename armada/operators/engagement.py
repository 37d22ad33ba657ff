"""Engagement metrics per (day, arm) or per arm.

Most presets are one operator, ``intensity``: filter the facts, reduce them to
distinct (user, day, key) rows, join the user's arm(s), and count distinct keys
and users per group.  Reducing before the join shrinks the shuffle to one row
per distinct event (copies and repeated keys collapse map-side), and the join
keys (user, or user + day) are evenly spread even when one bot or one
experiment dominates the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armada.functions.columns import ratio
from armada.operators import attribution as attr
from armada.study import Study

# Page-view gap, in seconds, beyond which dwell time restarts at 0.
DWELL_GAP_SECONDS = 1800
# Inactivity gap, in seconds, beyond which a new client session starts.
SESSION_GAP_SECONDS = 1800


def intensity(events: DataFrame, arms: DataFrame, key: str, *, daily: bool = True,
              day: str = "event_date", join_on_day: bool = False, owned: bool = True) -> DataFrame:
    """total = distinct ``key``, users = distinct users, ratio = total / users (4 places).

    ``arms`` is (user_id, variation) or, with ``join_on_day``, (user_id, event_date, variation).
    Groups without events give no row. A client event belongs to one user and day, so events are counted
    before they meet the arms; conversations, and keys that aren't ``owned`` by a user, are counted after.
    """
    cols = ["user_id"] + ([day] if daily or join_on_day else [])
    reduced = events.select(*cols, key).distinct()
    total, users = F.count_distinct(key), F.count_distinct("user_id")
    if owned and key == "event_id" and daily >= join_on_day:
        reduced = reduced.groupBy(*cols).agg(F.count(key).alias("_n"))
        total, users = F.sum("_n"), F.count(F.lit(1))
    if join_on_day:
        joined = reduced.join(arms.withColumnRenamed("event_date", day), ["user_id", day])
    else:
        joined = reduced.join(arms, "user_id")
    keys = ([day] if daily else []) + ["variation"]
    out = joined.groupBy(*keys).agg(total.alias("total"), users.alias("users"))
    out = out.withColumn("ratio", ratio("total", "users", 4))
    if daily and day != "event_date":
        out = out.withColumnRenamed(day, "event_date")
    return out.select(*(["event_date"] if daily else []), "variation", "total", "users", "ratio")


# -- daily presets ------------------------------------------------------------------------

def chat_depth_daily(chat_sends: DataFrame, asg: DataFrame, study: Study) -> DataFrame:
    """Per (day, arm): chat rounds, chatting users, bots, and rounds per bot / user / user-bot pair.

    Each message takes the lowest arm its user was assigned on the message's day.
    Messages are first reduced to (user, day, bot) counts, which is what the
    arm join and the distinct counts need.
    """
    msgs = (chat_sends.filter(study.inner_days("event_date"))
            .select("user_id", "event_date", "bot_id", "event_id").distinct()
            .groupBy("user_id", "event_date", "bot_id").agg(F.count(F.lit(1)).alias("n")))
    joined = msgs.join(attr.day_min_arm(asg, study), ["user_id", "event_date"])
    out = joined.groupBy("event_date", "variation").agg(
        F.sum("n").alias("rounds"), F.count_distinct("user_id").alias("users"),
        F.count_distinct("bot_id").alias("bots"))
    return out.select(
        "event_date", "variation", "rounds", "users", "bots",
        ratio("rounds", "bots", 2).alias("rounds_per_bot"),
        ratio("rounds", "users", 2).alias("rounds_per_user"),
        ratio(F.col("rounds"), F.col("users") * F.col("bots"), 4).alias("rounds_per_user_bot"))


def _method(chat_sends: DataFrame, method: str) -> DataFrame:
    return chat_sends.filter(F.col("method") == F.lit(method))


def _ui(ui_events: DataFrame, name: str) -> DataFrame:
    return ui_events.filter(F.col("event_name") == F.lit(name))


def continue_daily(chat_sends: DataFrame, asg: DataFrame, study: Study) -> DataFrame:
    """Per (day, arm): 'continue' messages, users who continued, messages per such user."""
    ev = _method(chat_sends, "continue").filter(study.inner_days("event_date")
                                                & study.instant_in_window("ingest_timestamp"))
    return intensity(ev, attr.ever_arms(asg, study), "event_id")


def regenerate_daily(chat_sends: DataFrame, asg: DataFrame, study: Study) -> DataFrame:
    """Per (day, arm): regenerated replies, users who regenerated, regenerations per such user."""
    ev = _method(chat_sends, "regenerate").filter(study.inner_days("event_date"))
    return intensity(ev, attr.ever_arms(asg, study), "event_id")


def edit_daily(chat_sends: DataFrame, asg: DataFrame, study: Study) -> DataFrame:
    """Per (day, arm): edited messages and editors, attributed to arms assigned the same day."""
    ev = _method(chat_sends, "edit").filter(study.inner_days("event_date"))
    return intensity(ev, attr.day_arms(asg, study), "event_id", join_on_day=True)


def reset_daily(ui_events: DataFrame, asg: DataFrame, study: Study) -> DataFrame:
    """Per (day, arm): conversation resets, users who reset, resets per such user."""
    ev = _ui(ui_events, "conversation_reset").filter(study.inner_days("event_date")
                                                    & study.instant_in_window("ingest_timestamp"))
    return intensity(ev, attr.ever_arms(asg, study), "event_id")


def view_daily(ui_events: DataFrame, asg: DataFrame, study: Study) -> DataFrame:
    """Per (day, arm): bot views, viewing users, views per viewer."""
    ev = _ui(ui_events, "bot_view").filter(study.inner_days("event_date"))
    return intensity(ev, attr.ever_arms(asg, study), "event_id")


def follow_daily(ui_events: DataFrame, asg: DataFrame, study: Study) -> DataFrame:
    """Per (ingest day, arm): follows by non-test users; inner days only when the window exceeds 2 days."""
    ev = (_ui(ui_events, "bot_follow")
          .filter(study.instant_in_window("ingest_timestamp") & ~F.col("user_id").startswith("test"))
          .withColumn("ingest_day", F.to_date("ingest_timestamp")))
    if study.whole_days > 2:
        ev = ev.filter(study.inner_days("ingest_day"))
    return intensity(ev, attr.ever_arms(asg, study), "event_id", day="ingest_day")


def conversations_daily(chat_sends: DataFrame, asg: DataFrame, study: Study) -> DataFrame:
    """Per (day, arm): conversations with a message that day, their users, conversations per user."""
    ev = chat_sends.filter(F.col("conversation_id").isNotNull() & study.inner_days("event_date")
                           & study.instant_in_window("ingest_timestamp"))
    return intensity(ev, attr.ever_arms(asg, study), "conversation_id")


def edits_per_user_day(chat_sends: DataFrame, asg: DataFrame, study: Study) -> DataFrame:
    """Per arm: daily edits and editors summed over days; ratio = edits per editor-day."""
    ev = _method(chat_sends, "edit").filter(study.dates_in_window("event_date"))
    daily = intensity(ev, attr.ever_arms(asg, study), "event_id")
    return combine_metrics(daily, ["variation"], {"edits": "total", "editor_days": "users"},
                           {"ratio": ("edits", "editor_days", 4)})


def combine_metrics(df: DataFrame, keys: list[str], sums: dict[str, str],
                    ratios: dict[str, tuple[str, str, int | None]]) -> DataFrame:
    """Sum additive counters over ``keys`` and recompute ratios from the sums (never sum rates)."""
    out = df.groupBy(*keys).agg(*[F.sum(src).alias(name) for name, src in sums.items()])
    for name, (num, den, places) in ratios.items():
        out = out.withColumn(name, ratio(num, den, places))
    return out


def session_minutes(app_sessions: DataFrame) -> DataFrame:
    """One row per session_id with whole minutes; sessions without an end or ending early drop out."""
    return (app_sessions.dropDuplicates(["session_id"])
            .filter(F.col("end_time").isNotNull() & (F.col("end_time") >= F.col("start_time")))
            .withColumn("minutes", F.timestamp_diff("MINUTE", "start_time", "end_time")))


def session_time_daily(app_sessions: DataFrame, asg: DataFrame, study: Study) -> DataFrame:
    """Per (day, arm): session minutes, users with sessions and minutes per user, by first in-window arm."""
    per_user_day = (session_minutes(app_sessions.filter(study.inner_days("event_date")))
                    .groupBy("user_id", "event_date").agg(F.sum("minutes").alias("minutes")))
    out = (per_user_day.join(attr.first_arm(asg, study), "user_id")
           .groupBy("event_date", "variation")
           .agg(F.sum("minutes").alias("minutes"), F.count(F.lit(1)).alias("users")))
    return out.withColumn("minutes_per_user", ratio("minutes", "users", 2))


def approx_session_quantiles(app_sessions: DataFrame, asg: DataFrame, study: Study,
                             accuracy: int = 10_000) -> DataFrame:
    """Per arm: session count and approximate p25/p50/p75/p90 of whole session minutes.

    ``percentile_approx`` keeps a bounded sketch per arm (rank error about
    1/accuracy of the row count), so a dominant arm never gathers its rows in one task.
    """
    s = session_minutes(app_sessions.filter(study.dates_in_window("event_date")))
    j = s.join(attr.first_arm(asg, study), "user_id")
    q = F.percentile_approx("minutes", [0.25, 0.5, 0.75, 0.9], accuracy)
    out = j.groupBy("variation").agg(F.count(F.lit(1)).alias("sessions"), q.alias("q"))
    return out.select("variation", "sessions",
                      *[F.col("q")[i].cast("double").alias(n)
                        for i, n in enumerate(["p25", "p50", "p75", "p90"])])


def approx_daily_active_users(activity: DataFrame, asg: DataFrame, study: Study,
                              rsd: float = 0.008) -> DataFrame:
    """Per (active_date, arm): approximate distinct active users (HyperLogLog++, relative sd ``rsd``).

    Each partition keeps a fixed-size sketch per group, so the cost does not
    grow with the number of distinct users; rsd 0.008 keeps the error under 2%
    with 95% probability.  Users count for every arm they ever held.
    """
    days = (activity.filter((F.col("keep_alive_flag") == 1) & F.col("user_id").isNotNull()
                            & (F.col("user_id") != "") & study.dates_in_window("active_date"))
            .select("user_id", "active_date"))
    return (days.join(attr.ever_arms(asg, study), "user_id")
            .groupBy("active_date", "variation")
            .agg(F.approx_count_distinct("user_id", rsd).alias("users")))


def _distinct_triples(df: DataFrame) -> DataFrame:
    return df.select("user_id", "bot_id", "event_date").filter(F.col("bot_id").isNotNull()).distinct()


def funnel(first: DataFrame, second: DataFrame, asg: DataFrame, study: Study,
           names=("shown", "clicked")) -> DataFrame:
    """Per (day, arm): distinct bots at step one and those the same user reached at step two that day.

    Both sides are reduced to distinct (user, bot, day) before the join; the
    arm is the lowest one assigned to the user that day.  Event order is ignored.
    """
    a = _distinct_triples(first.filter(study.inner_days("event_date")))
    b = _distinct_triples(second.filter(study.inner_days("event_date"))).withColumn("_hit", F.lit(True))
    j = (a.join(b, ["user_id", "bot_id", "event_date"], "left")
         .join(attr.day_min_arm(asg, study), ["user_id", "event_date"]))
    n1, n2 = names
    out = j.groupBy("event_date", "variation").agg(
        F.count_distinct("bot_id").alias(n1),
        F.count_distinct(F.when(F.col("_hit"), F.col("bot_id"))).alias(n2))
    return out.withColumn("rate", ratio(n2, n1, 4))


def click_rate_daily(ui_events: DataFrame, asg: DataFrame, study: Study) -> DataFrame:
    """Per (day, arm): share of shown bots that the same user viewed that day."""
    return funnel(_ui(ui_events, "card_show"), _ui(ui_events, "bot_view"), asg, study,
                  ("shown", "clicked"))


def chat_start_rate_daily(ui_events: DataFrame, chat_sends: DataFrame, asg: DataFrame,
                          study: Study) -> DataFrame:
    """Per (day, arm): share of viewed bots that the same user chatted with that day."""
    return funnel(_ui(ui_events, "bot_view"), chat_sends, asg, study, ("viewed", "chatted"))


# -- whole-window presets --------------------------------------------------------------------

def chat_total(backend: DataFrame, asg: DataFrame, study: Study) -> DataFrame:
    """Per arm: backend chat events in the window (epoch ms floored to seconds), users, chats per user."""
    start_ms, end_ms = _epoch_ms_bounds(study)
    ev = backend.filter((F.col("event_name") == "chat")
                        & F.col("ingest_timestamp").between(F.lit(start_ms), F.lit(end_ms)))
    return intensity(ev, attr.ever_arms(asg, study), "event_id", daily=False, owned=False)


def _epoch_ms_bounds(study: Study) -> tuple[int, int]:
    """Millisecond bounds equivalent to S <= floor_seconds(ms) <= E."""
    import calendar
    import math

    def secs(t):
        return calendar.timegm(t.timetuple()) + t.microsecond / 1e6

    return math.ceil(secs(study.start)) * 1000, math.floor(secs(study.end)) * 1000 + 999


def _total(events: DataFrame, asg: DataFrame, study: Study, key: str = "event_id") -> DataFrame:
    return intensity(events.filter(study.instant_in_window("ingest_timestamp")),
                     attr.ever_arms(asg, study), key, daily=False)


def continue_total(chat_sends: DataFrame, asg: DataFrame, study: Study) -> DataFrame:
    """Per arm over the window: continue messages, continuing users, continues per user."""
    return _total(_method(chat_sends, "continue"), asg, study)


def reset_total(ui_events: DataFrame, asg: DataFrame, study: Study) -> DataFrame:
    """Per arm over the window: conversation resets ('conversation ended'), users, resets per user."""
    return _total(_ui(ui_events, "conversation_reset"), asg, study)


def follow_total(ui_events: DataFrame, asg: DataFrame, study: Study) -> DataFrame:
    """Per arm over the window: bot follows (test users included), users, follows per user."""
    return _total(_ui(ui_events, "bot_follow"), asg, study)


def edit_total(chat_sends: DataFrame, asg: DataFrame, study: Study) -> DataFrame:
    """Per arm over the window: edited messages, distinct editors, edits per editor."""
    return _total(_method(chat_sends, "edit"), asg, study)


def regenerate_total(chat_sends: DataFrame, asg: DataFrame, study: Study) -> DataFrame:
    """Per arm over the window: regenerations, regenerating users, regenerations per user."""
    return _total(_method(chat_sends, "regenerate"), asg, study)


def new_conversations_total(chat_sends: DataFrame, asg: DataFrame, study: Study) -> DataFrame:
    """Per arm over the window: conversations whose first message was seen, their users, per user."""
    ev = chat_sends.filter(F.col("conversation_id").isNotNull() & (F.col("conversation_length") == 1))
    return _total(ev, asg, study, key="conversation_id")


def view_total(ui_events: DataFrame, asg: DataFrame, study: Study) -> DataFrame:
    """Per arm: bot views with S <= midnight of event_date <= E, viewers, views per viewer."""
    ev = _ui(ui_events, "bot_view").filter(study.midnight_in_window("event_date"))
    return intensity(ev, attr.ever_arms(asg, study), "event_id", daily=False)


# -- ordered per-user metrics ------------------------------------------------------------

def session_fragments(events: DataFrame, gap: int, ts: str = "ingest_timestamp", bucket_seconds: int = 3600) -> DataFrame:
    """Runs of a user's events inside time buckets, as (user_id, _start, _end, _n, _bots); ``merge_fragments`` joins them.

    The buckets keep every group bounded, so one very active user is spread over many tasks.
    """
    bucket = F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * 1_000_000))
    return (events.groupBy("user_id", bucket.alias("_bucket"),
                           F.session_window(ts, f"{gap * 1_000_000 + 1} microseconds").alias("_w"))
            .agg(F.min(ts).alias("_start"), F.max(ts).alias("_end"), F.count(F.lit(1)).alias("_n"),
                 F.collect_set("bot_id").alias("_bots"))
            .select("user_id", "_start", "_end", "_n", "_bots"))


def merge_fragments(fragments: DataFrame, gap: int) -> DataFrame:
    """Fragments of each user joined wherever no pause between them exceeds ``gap`` seconds; the result can be merged again."""
    span = F.concat((F.unix_micros("_end") - F.unix_micros("_start") + F.lit(gap * 1_000_000 + 1)).cast("string"),
                    F.lit(" microseconds"))
    return (fragments.groupBy("user_id", F.session_window("_start", span).alias("_s"))
            .agg(F.min("_start").alias("_first"), F.max("_end").alias("_last"), F.sum("_n").alias("_count"),
                 F.array_distinct(F.flatten(F.collect_list("_bots"))).alias("_all"))
            .select("user_id", F.col("_first").alias("_start"), F.col("_last").alias("_end"), F.col("_count").alias("_n"),
                    F.col("_all").alias("_bots")))


def as_sessions(merged: DataFrame) -> DataFrame:
    """Sessions with start, end, events and distinct bots from merged fragments."""
    return merged.select("user_id", F.col("_start").alias("session_start"), F.col("_end").alias("session_end"),
                         F.col("_n").alias("events"), F.size("_bots").cast("long").alias("bots"))


def sessions(events: DataFrame, gap: int, ts: str = "ingest_timestamp",
             bucket_seconds: int = 3600) -> DataFrame:
    """Per user, runs of events with no pause over ``gap`` seconds: start, end, events, distinct bots.

    Two session-window aggregations keep every group bounded: events become fragments inside time buckets,
    and a user's fragments (at most a few per bucket) become sessions. A pause of exactly ``gap`` seconds
    stays in the session; one microsecond more starts a new one.
    """
    return as_sessions(merge_fragments(session_fragments(events, gap, ts, bucket_seconds), gap))


def dwell_time(ui_events: DataFrame, asg: DataFrame, study: Study,
               gap: int = DWELL_GAP_SECONDS) -> DataFrame:
    """Per arm: dwell minutes between page views (gaps over ``gap`` s count 0), users, per-user means.

    The dwell of a view is the time since the user's previous view, or 0 after
    a longer pause, so a user's total dwell is the summed span of their view
    sessions.  Per user: minutes, minutes per distinct active day and per
    distinct page; per arm the sum, the user count and the means over users.
    """
    views = page_views(ui_events.filter(study.midnight_in_window("event_date")))
    return dwell_summary(user_dwell(views, gap).join(attr.ever_arms(asg, study), "user_id"))


def page_views(ui_events: DataFrame) -> DataFrame:
    """Distinct page views; repeated events are exact copies."""
    return (_ui(ui_events, "page_view")
            .select("user_id", "event_id", "bot_id", "ingest_timestamp", "event_date", "page_name").distinct())


def user_dwell(views: DataFrame, gap: int = DWELL_GAP_SECONDS) -> DataFrame:
    """Per user: dwell minutes in all, per distinct active day and per distinct page."""
    spans = (sessions(views, gap)
             .withColumn("_s", F.unix_micros("session_end") - F.unix_micros("session_start"))
             .groupBy("user_id").agg((F.sum("_s") / 6e7).alias("minutes")))
    spread = views.groupBy("user_id").agg(F.count_distinct("event_date").alias("days"),
                                          F.count_distinct("page_name").alias("pages"))
    return spans.join(spread, "user_id").select(
        "user_id", "minutes", ratio("minutes", "days").alias("per_day"), ratio("minutes", "pages").alias("per_page"))


def dwell_summary(users: DataFrame, by=()) -> DataFrame:
    """Dwell measures per arm from one row per user and arm."""
    out = users.groupBy(*by, "variation").agg(
        F.sum("minutes").alias("minutes"), F.count(F.lit(1)).alias("users"),
        F.avg("per_day").alias("mean_minutes_per_day"), F.avg("per_page").alias("mean_minutes_per_page"))
    return out.select(*by, "variation", "minutes", "users", ratio("minutes", "users").alias("minutes_per_user"),
                      "mean_minutes_per_day", "mean_minutes_per_page")


def ui_sessions(ui_events: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Client sessions: a new session starts at a user's first event or after more than ``gap`` s idle."""
    ev = ui_events.dropDuplicates(["event_id"]).select("user_id", "event_id", "bot_id", "ingest_timestamp")
    return sessions(ev, gap).select("user_id", "session_start", "session_end", "events", "bots")


def full_funnel(asg: DataFrame, ui_events: DataFrame, chat_sends: DataFrame, purchase_log: DataFrame,
                study: Study) -> DataFrame:
    """Per arm: assigned users who went in order from a bot's card to its page, a chat with it and a payment.

    Steps are followed per (user, bot) within [S, E]; only the earliest time that completes a step
    matters for the next one, so each step leaves one row per (user, bot). A payment counts on any
    day from the first such chat's to date(E). Each user takes the arm of their first in-window assignment.
    """
    keys, ts = ["user_id", "bot_id"], "ingest_timestamp"
    reached = None
    steps = {}
    for name, events in {"shown": _ui(ui_events, "card_show"), "viewed": _ui(ui_events, "bot_view"), "chatted": chat_sends}.items():
        events = events.filter(F.col("bot_id").isNotNull() & study.instant_in_window(ts)).select(*keys, ts)
        if reached is not None:
            events = events.join(reached, keys).filter(F.col(ts) >= F.col("since"))
        reached = events.groupBy(*keys).agg(F.min(ts).alias("since"))
        steps[name] = reached.groupBy("user_id").agg(F.min("since").alias(name))
    paid = (purchase_log.filter(F.col("type").isin("subscription", "currency") & (F.col("event_date") <= F.lit(study.end_date)))
            .groupBy("user_id").agg(F.max("event_date").alias("last_paid")))
    users = attr.first_arm(asg, study)
    for step in (*steps.values(), paid):
        users = users.join(step, "user_id", "left")
    out = users.groupBy("variation").agg(
        F.count(F.lit(1)).alias("assigned_users"), *[F.count(name).alias(f"{name}_users") for name in steps],
        F.count(F.when(F.col("last_paid") >= F.to_date("chatted"), 1)).alias("paying_users"))
    return out.select("*", ratio("viewed_users", "shown_users").alias("view_rate"),
                      ratio("chatted_users", "viewed_users").alias("chat_rate"),
                      ratio("paying_users", "chatted_users").alias("pay_rate"))
