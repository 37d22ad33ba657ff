"""User-level comparisons against plain Python over the same tables, and the stored history."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from armada import sinks
from armada.operators import comparisons
from armada.plans import catalog, params
from armada.plans import comparisons as jobs
from armada.plans import decisions as decision_jobs
from armada.sources.tables import SCHEMAS, Tables
from armada.study import Study
from tests.test_assignments import documents


def first_arms(rows, start, end):
    """user -> (time, arm) of the earliest valid row, ties by the lower arm."""
    found = {}
    for r in rows:
        if r.variation_id not in (None, "null") and start <= r.timestamp_assigned <= end:
            number = r.variation_id.isdigit()
            key = (r.timestamp_assigned, not number, int(r.variation_id) if number else 0, r.variation_id)
            found[r.user_id] = min(found.get(r.user_id, key), key)
    return {u: (k[0], k[3]) for u, k in found.items()}


def per_user_day(t):
    """(user, day) -> totals of every measure, with repeated deliveries removed."""
    out = defaultdict(lambda: defaultdict(float))
    logins = {}
    for r in t.backend_log.filter("event_name = 'login'").collect():
        logins[r.user_id, r.event_id] = min(logins.get((r.user_id, r.event_id), r.ingest_timestamp), r.ingest_timestamp)
    for (user, _), ms in logins.items():
        out[user, dt.datetime.fromtimestamp(ms // 1000, dt.timezone.utc).date()]["logins"] += 1
    for r in t.user_active_day.filter("keep_alive_flag = 1").distinct().collect():
        out[r.user_id, r.active_date]["active_days"] = 1
    for r in {r.event_id: r for r in t.chat_send_log.collect()}.values():
        out[r.user_id, r.event_date]["messages"] += 1
    for r in {r.session_id: r for r in t.app_sessions.collect()}.values():
        if r.end_time and r.end_time >= r.start_time:
            out[r.user_id, r.event_date]["session_minutes"] += (r.end_time - r.start_time).total_seconds() // 60
    for r in {r.order_id: r for r in t.purchase_log.collect()}.values():
        if r.type in ("subscription", "currency"):
            out[r.user_id, r.event_date][f"{r.type}_orders"] += 1
            out[r.user_id, r.event_date][f"{r.type}_revenue"] += r.revenue or 0
    for r in {r.event_id: r for r in t.ad_log.filter("kind = 'end'").collect()}.values():
        out[r.user_id, r.event_date]["ad_revenue"] += r.ad_revenue or 0
    return out


@pytest.fixture(scope="module")
def facts(spark, sf001):
    return per_user_day(Tables(spark, sf001))


def test_wide_table_and_scorecard(spark, sf001, facts):
    by_user = defaultdict(list)
    for (user, day), measures in facts.items():
        by_user[user].append((day, measures))
    logs = defaultdict(list)
    for r in Tables(spark, sf001).assignment_log.collect():
        logs[r.experiment_id].append(r)
    wide = {(r.experiment_id, r.tags, r.user_id): r for r in jobs.user_experiment_wide(spark, sf001).collect()}
    registry, n = catalog.registry(spark, sf001).collect(), 0
    for e in registry:
        for user, (at, arm) in first_arms(logs[e.experiment_id], e.phase_start_time, e.phase_end_time).items():
            r, n = wide[e.experiment_id, e.tags, user], n + 1
            assert (r.variation, r.assigned_at) == (arm, at)
            inside = [m for day, m in by_user[user] if e.phase_start_time.date() <= day <= e.phase_end_time.date()]
            for c in (*comparisons.COUNTS, *comparisons.AMOUNTS):
                assert r[c] == pytest.approx(sum(m[c] for m in inside), abs=1e-6), c
    assert n == len(wide) > 0
    values = defaultdict(list)
    for r in wide.values():
        values[r.experiment_id, r.tags, r.variation].append((r.messages, r.subscription_orders + r.currency_orders > 0))
    control = {(e.experiment_id, e.tags): e.control_group_key for e in registry}
    card = jobs.experiment_scorecard(spark, sf001).collect()
    assert len(card) == 6 * sum(v != control[e, t] and (e, t, control[e, t]) in values for e, t, v in values)
    for r in card:
        if r.metric in ("messages", "payer"):
            x, c = (np.array(values[r.experiment_id, r.tags, v], float)[:, int(r.metric == "payer")] for v in (r.variation, control[r.experiment_id, r.tags]))
            assert (r.users, r.control_users, r.mean, r.control_mean) == (len(x), len(c), pytest.approx(x.mean()), pytest.approx(c.mean()))
            if x.mean() and c.mean() and min(len(x), len(c)) > 1:
                half = 1.96 * np.sqrt(x.var(ddof=1) / len(x) / x.mean()**2 + c.var(ddof=1) / len(c) / c.mean()**2)
                assert (r.uplift_low, r.uplift_high) == (pytest.approx(r.uplift - half), pytest.approx(r.uplift + half))
                assert min(r.chance_to_win, 1 - r.chance_to_win) * 2 == pytest.approx(r.p_value, abs=2e-6)


def test_pre_period_adjustment(spark, sf001, facts):
    study = params.study(spark)
    arms = first_arms(Tables(spark, sf001).assignment_log.filter(f"experiment_id = '{study.experiment}'").collect(), study.start, study.end)
    users, first = list(arms), study.start_date - dt.timedelta(days=14)
    at = {u: i for i, u in enumerate(users)}
    got = {(r.metric, r.variation): r for r in jobs.pre_period_adjusted_comparison(spark, sf001).collect()}
    labels = np.array([arms[u][1] for u in users])
    assert {v for _, v in got} == set(labels) - {"0"}
    for metric, parts in {"active_days": ["active_days"], "messages": ["messages"], "revenue": ["subscription_revenue", "currency_revenue"]}.items():
        y, p = np.zeros(len(users)), np.zeros(len(users))
        for (user, day), m in facts.items():
            if user in at and first <= day <= study.end_date:
                (y if day >= study.start_date else p)[at[user]] += sum(m[c] for c in parts)
        theta = np.cov(y, p)[0, 1] / p.var(ddof=1) if p.any() else 0
        fixed = y - theta * (p - p.mean())
        for v in set(labels) - {"0"}:
            r, t, c = got[metric, v], fixed[labels == v], fixed[labels == "0"]
            se = np.sqrt(t.var(ddof=1) / len(t) + c.var(ddof=1) / len(c))
            assert (r.mean, r.control_mean, r.ci_low) == tuple(pytest.approx(x) for x in (t.mean(), c.mean(), t.mean() - c.mean() - 1.96 * se))
            assert r.variance_removed == pytest.approx(1 - fixed.var() / y.var(), abs=1e-9)


def test_history_by_hand(spark, tmp_path):
    """Made-up users: u0 paid before being assigned, u1 afterwards, u3 too late."""
    at = lambda day: dt.datetime(2024, 1, day, 9)
    asg = spark.createDataFrame([("x", f"u{i}", str(i % 2), at(d), at(d).date()) for i, d in enumerate((3, 2, 4, 3))], SCHEMAS["assignment_log"])
    orders = spark.createDataFrame([(f"o{i}", u, at(d).date(), kind, 5.0, "USD", None, None, None) for i, (u, d, kind) in enumerate(
        [("u0", 1, "currency"), ("u1", 4, "currency"), ("u3", 6, "currency"), ("u2", 4, "subscription")])], SCHEMAS["purchase_log"])
    results = comparisons.daily_results(asg, orders, Study.of("x", at(1), at(5)))
    rows = [tuple(r)[:7] for r in results.orderBy("day").collect()]
    assert rows == [(at(3).date(), "1", 1, 2, 1, 0, -1.0), (at(4).date(), "1", 2, 2, 1, 1, 0.0), (at(5).date(), "1", 2, 2, 1, 1, 0.0)]
    target = str(tmp_path / "history")
    sinks.append_new_days(results.filter("day < '2024-01-05'"), target, "x", "day")
    sinks.append_new_days(results.selectExpr("day", "variation", "users + 100 AS users"), target, "x", "day")
    stored = sinks.read_report(spark, target, "x", "day date, users long, experiment_id string").orderBy("day").collect()
    assert [r.users for r in stored] == [2, 2, 102]


def test_empty_tables(spark):
    none = SimpleNamespace(**{name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()})
    study = Study.of("x", "2024-01-01", "2024-01-05")
    assert comparisons.pre_period_adjusted(none, study).count() == comparisons.daily_results(none.assignment_log, none.purchase_log, study).count() == 0


@pytest.fixture
def one_experiment(spark, tmp_path, monkeypatch):
    """Tables with one made-up experiment from 10 March 2024 on and four users; jobs store what they find beside them."""
    at = dt.datetime(2024, 3, 11, 9)
    tables = {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()}
    tables["experiment_docs"] = documents(spark, [("d", "x", "01", [("2024-03-10T00:00:00Z", None)])]).withColumn("tags", F.array(F.lit("chat")))
    tables["assignment_log"] = spark.createDataFrame([("x", f"u{i}", str(i % 2), at, at.date()) for i in range(4)], SCHEMAS["assignment_log"])
    for name, rows in tables.items():
        rows.coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    monkeypatch.setattr(params, "output_root", lambda spark: f"{tmp_path}/stored")
    return str(tmp_path)


BEFORE, AFTER = "2024-03-01T00:00:00Z", "2024-03-20T00:00:00Z"


def test_wide_table_before_any_experiment_is_eligible(spark, one_experiment):
    assert jobs.user_experiment_wide(spark, one_experiment, BEFORE).count() == 0
    stored = lambda: spark.read.parquet(f"{one_experiment}/stored/user_experiment_wide")
    columns = stored().columns
    assert {"experiment_id", "user_id", "variation", "messages"} <= set(columns) and stored().count() == 0
    assert jobs.user_experiment_wide(spark, one_experiment, AFTER).count() == 4
    assert stored().columns == columns and {(r.experiment_id, r.user_id) for r in stored().collect()} == {("x", f"u{i}") for i in range(4)}
    assert jobs.user_experiment_wide(spark, one_experiment, BEFORE).count() == 0 and stored().count() == 4


def test_scorecard_before_any_experiment_is_eligible(spark, one_experiment):
    card = jobs.experiment_scorecard(spark, one_experiment, BEFORE)
    assert card.count() == 0 and spark.read.parquet(f"{one_experiment}/stored/experiment_scorecard").columns == card.columns
    rows = jobs.experiment_scorecard(spark, one_experiment, AFTER).collect()
    assert len(rows) == 6 and {(r.experiment_id, r.variation, r.control_users, r.users) for r in rows} == {("x", "1", 2, 2)}


def test_segment_effects_before_any_experiment_is_eligible(spark, one_experiment):
    effects = decision_jobs.segment_effects(spark, one_experiment, BEFORE)
    assert effects.count() == 0 and spark.read.parquet(f"{one_experiment}/stored/segment_effects").columns == effects.columns
    rows = decision_jobs.segment_effects(spark, one_experiment, AFTER).collect()
    assert len(rows) == 9 and {(r.experiment_id, r.segment, r.control_users, r.users) for r in rows} == {("x", "unknown", 2, 2)}
