"""Shuffles of reports that run over whole logs: each log is reduced once, then the counts are summed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from armada.functions.daybits import DayBits
from armada.plans import engagement, retention


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_active_retention_shuffles_each_log_once(spark, sf001):
    plan = _plan(retention.active_user_wide(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 3 and plan.count("FileScan") == 2


def test_event_counts_are_not_expanded(spark, sf001):
    for report in (engagement.view_daily, engagement.continue_total, engagement.edit_daily):
        assert "Expand" not in _plan(report(spark, sf001))


def test_days_beyond_one_word_of_bits(spark):
    """Days made up for the test, at both ends of three words and outside of the span."""
    first = dt.date(2024, 1, 1)
    span = DayBits(first, first + dt.timedelta(days=150))
    days = {first + dt.timedelta(days=i) for i in (0, 63, 64, 127, 128, 150)}
    rows = spark.createDataFrame([(1, d) for d in [*days, *days, first - dt.timedelta(days=1), first + dt.timedelta(days=151), None]], "u int, d date")
    bits = rows.groupBy("u").agg(span.collect("d").alias("days"))
    assert set(bits.select(span.between("days", first, first + dt.timedelta(days=400))).first()[0]) == days
    every = [first + dt.timedelta(days=i) for i in range(220)]
    held = bits.select(F.array(*[span.holds("days", F.lit(d)) for d in every])).first()[0]
    assert {d for d, h in zip(every, held, strict=True) if h} == days
    assert spark.createDataFrame([(None,)], "days array<long>").select(span.holds("days", F.lit(first))).first()[0] is False
