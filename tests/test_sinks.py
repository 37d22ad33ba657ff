"""Report storage: replacing one experiment, refreshing days (emptied days cleared), reruns unchanged."""

from __future__ import annotations

import datetime as dt
import tempfile

from armada import sinks

SCHEMA = "event_date date, variation string, rounds long"
D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)


def _rows(spark, target, experiment):
    return sorted(tuple(r) for r in sinks.read_report(spark, target, experiment)
                  .select("event_date", "variation", "rounds").collect())


def test_refresh_days(spark):
    target = tempfile.mkdtemp(prefix="report-") + "/daily"
    first = spark.createDataFrame([(D1, "0", 1), (D2, "0", 2), (D3, "0", 3)], SCHEMA)
    sinks.refresh_days(first, target, "a", [D1, D2, D3])
    sinks.refresh_days(first, target, "b", [D1, D2, D3])
    # D2 changes, D3 becomes empty, D1 is not touched
    update = spark.createDataFrame([(D2, "1", 20)], SCHEMA)
    sinks.refresh_days(update, target, "a", [D2, D3])
    assert _rows(spark, target, "a") == [(D1, "0", 1), (D2, "1", 20)]
    assert _rows(spark, target, "b") == [(D1, "0", 1), (D2, "0", 2), (D3, "0", 3)]
    sinks.refresh_days(update, target, "a", [D2, D3])
    assert _rows(spark, target, "a") == [(D1, "0", 1), (D2, "1", 20)]


def test_write_report_replaces_one_experiment(spark):
    target = tempfile.mkdtemp(prefix="report-") + "/totals"
    sinks.write_report(spark.createDataFrame([(D1, "0", 1)], SCHEMA), target, "a")
    sinks.write_report(spark.createDataFrame([(D1, "0", 5)], SCHEMA), target, "b")
    sinks.write_report(spark.createDataFrame([(D2, "1", 7)], SCHEMA), target, "a")
    assert _rows(spark, target, "a") == [(D2, "1", 7)]
    sinks.write_report(spark.createDataFrame([], SCHEMA), target, "a")
    assert _rows(spark, target, "a") == []
    assert _rows(spark, target, "b") == [(D1, "0", 5)]


def test_materialize_reuses(spark):
    path = tempfile.mkdtemp(prefix="stored-") + "/t"
    a = sinks.materialize(spark.createDataFrame([(D1, "0", 1)], SCHEMA), path)
    b = sinks.materialize(spark.createDataFrame([(D1, "0", 2)], SCHEMA), path)
    assert [tuple(r) for r in a.collect()] == [tuple(r) for r in b.collect()] == [(D1, "0", 1)]


def test_append_report_keeps_earlier_rows(spark):
    target = tempfile.mkdtemp(prefix="report-") + "/appended"
    for n in (1, 2):
        sinks.append_report(spark.createDataFrame([(D1, "0", n)], SCHEMA), target, "a")
    assert _rows(spark, target, "a") == [(D1, "0", 1), (D1, "0", 2)]
