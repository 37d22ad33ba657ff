"""One event table out of the six activity logs, kept current by day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armada.functions.columns import valid_user

COLUMNS = ("source", "event_id", "user_id", "event_time", "event_date", "kind", "bot_id", "amount")
SOURCES = ("chat_send_log", "ui_event_log", "backend_log", "app_sessions", "purchase_log", "ad_log")


def _day_of_arrival(ms: str) -> Column:
    return F.to_date(F.timestamp_millis(ms))


def _rows(log: DataFrame, source: str, event_id: str, kind: Column, time: Column | None, day: Column | None = None,
          bot: Column | None = None, amount: Column | None = None) -> DataFrame:
    none = F.lit(None)
    return log.select(
        F.lit(source).alias("source"), F.col(event_id).cast("string").alias("event_id"), "user_id",
        (none if time is None else time).cast("timestamp").alias("event_time"), (F.col("event_date") if day is None else day).alias("event_date"),
        kind.alias("kind"), (none if bot is None else bot).cast("long").alias("bot_id"),
        (none if amount is None else amount).cast("double").alias("amount"))


def first_arrivals(backend_log: DataFrame) -> DataFrame:
    """Server events, each once per user as it first arrived; of names at one time, the lowest."""
    return (backend_log.groupBy("event_id", "user_id").agg(F.min(F.struct("ingest_timestamp", "event_name")).alias("first"))
            .select("event_id", "user_id", "first.*"))


def log_events(tables, source: str, days: Column | None = None) -> DataFrame:
    """Events of one log in the columns ``COLUMNS``, repeated deliveries once, users without a name included.

    ``days`` is a condition on ``event_date``. Copies of an event bear one day, so it reaches the scan;
    only server events, which come again at other times, are told apart over the whole log first.
    """
    log = tables[source]
    if days is not None and source != "backend_log":
        log = log.filter(days)
    if source == "chat_send_log":
        return _rows(log, source, "event_id", F.col("method"), F.col("ingest_timestamp"), bot=F.col("bot_id")).distinct()
    if source == "ui_event_log":
        return _rows(log, source, "event_id", F.col("event_name"), F.col("ingest_timestamp"), bot=F.col("bot_id")).distinct()
    if source == "backend_log":
        rows = _rows(first_arrivals(log), source, "event_id", F.col("event_name"), F.timestamp_millis("ingest_timestamp"),
                     _day_of_arrival("ingest_timestamp"))
        return rows if days is None else rows.filter(days)
    if source == "app_sessions":
        minutes = F.when(F.col("end_time") >= F.col("start_time"), F.timestamp_diff("MINUTE", "start_time", "end_time"))
        return _rows(log, source, "session_id", F.lit("session"), F.col("start_time"), amount=minutes).distinct()
    if source == "purchase_log":
        return _rows(log, source, "order_id", F.col("type"), None, amount=F.col("revenue")).distinct()
    return _rows(log, source, "event_id", F.col("kind"), F.col("event_time"), amount=F.col("ad_revenue")).distinct()


def unified_events(tables, days: Column | None = None) -> DataFrame:
    """Events of all logs, those without a user included; ``with_user`` tells them apart."""
    return reduce(DataFrame.union, (log_events(tables, source, days) for source in SOURCES))


def with_user() -> Column:
    return F.coalesce(valid_user("user_id"), F.lit(False))


def arrived(tables) -> DataFrame:
    """``source, event_date, arrived, events``: rows of each log by day, read from their days alone.

    A server event that arrives again, dated earlier, moves to another day; ``events`` counts them by
    the day on which they stand, and is 0 for the other logs.
    """
    day = lambda source: _day_of_arrival("ingest_timestamp") if source == "backend_log" else F.col("event_date")
    rows = [tables[source].select(F.lit(source).alias("source"), day(source).alias("event_date"), F.lit(1).alias("arrived"), F.lit(0).alias("events"))
            for source in SOURCES]
    placed = first_arrivals(tables.backend_log).select(F.lit("backend_log"), _day_of_arrival("ingest_timestamp"), F.lit(0), F.lit(1))
    return (reduce(DataFrame.union, [*rows, placed]).groupBy("source", "event_date")
            .agg(F.sum("arrived").alias("arrived"), F.sum("events").alias("events")))
