"""Results at the edges: equal or missing bots, short windows, stopped writes, spaces, huge counts and pushed filters."""

from __future__ import annotations

import os
import tempfile

import pytest

from armada import sinks
from armada.functions.beta import chance_to_win, sampled_uplift_interval, uplift_interval
from armada.operators import catalog, content
from armada.operators.monetization import purchases
from armada.plans import engagement


@pytest.mark.parametrize("n", [10, 10**4, 2 * 10**8, 10**10])
def test_equal_arms_win_half_the_time(n):
    assert chance_to_win(n + 1, 9 * n + 1, n + 1, 9 * n + 1) == pytest.approx(0.5, abs=5e-7)


def test_chance_to_win_in_closed_form():
    assert chance_to_win(1, 1, 2, 1) == pytest.approx(1 / 3, abs=1e-6)  # E[1 - X] for X ~ Beta(2, 1)
    assert chance_to_win(1, 1, 1, 10**6) == pytest.approx(1 - 1 / (10**6 + 1), abs=1e-6)


def test_sampled_interval_is_close_to_the_exact_one():
    for seed in range(5):
        assert sampled_uplift_interval(4, 60, 3, 70, seed) == pytest.approx(uplift_interval(4, 60, 3, 70), abs=0.01)


def test_equal_bots_form_one_cluster(spark):
    columns = ", ".join(f"{f} double" for f in content.FEATURES)
    bots = spark.createDataFrame([(i, *[0.0] * len(content.FEATURES)) for i in range(6)], f"bot_id long, {columns}")
    assert {(r.cluster, r.k) for r in content.cluster_items(bots).collect()} == {(0, 1)}
    assert content.project_items(bots.limit(0)).count() == 0


def test_creation_times_keep_their_fraction(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/experiment_docs.parquet")
    times = [r.date_created for r in catalog.flatten_experiments(docs).collect() if r.date_created]
    assert any(t.microsecond for t in times)


def test_csv_keeps_outer_spaces(spark):
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    sinks.export_csv(spark.createDataFrame([("  a ",)], "t string"), path)
    assert "  a " in "".join(r.value for r in spark.read.text(path).collect())


def test_stopped_write_is_not_reused(spark):
    path = tempfile.mkdtemp(prefix="stored-") + "/t"
    os.makedirs(f"{path}/_temporary")
    assert sinks.materialize(spark.range(3).toDF("id"), path).count() == 3
    assert sinks.materialize(spark.range(9).toDF("id"), path).count() == 3


def test_window_without_inner_days_has_no_chat_depth(spark, sf001):
    out = engagement.chat_depth_daily(spark, sf001, start="2024-01-03T12:00:00Z", end="2024-01-04T12:00:00Z")
    assert out.count() == 0 and "rounds_per_user" in out.columns


def test_purchase_filters_reach_the_scan(spark, sf001):
    log = spark.read.parquet(f"{sf001}/purchase_log.parquet")
    plan = purchases(log).filter("paid AND event_date > DATE'2024-01-10'")._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(event_date" in plan and "In(type" in plan and "SortAggregate" not in plan
