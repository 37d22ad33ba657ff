"""Decision reports against plain Python over the same tables, and on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from armada.operators import decisions
from armada.plans import catalog, comparisons, params, retention
from armada.plans import decisions as jobs
from armada.sources.tables import SCHEMAS, Tables
from tests.test_assignments import documents
from tests.test_comparisons import first_arms, per_user_day

METRICS = {"active_days": ["active_days"], "messages": ["messages"], "revenue": ["subscription_revenue", "currency_revenue"]}


@pytest.fixture(scope="module")
def days(spark, sf001):
    found = defaultdict(list)
    for (user, day), measures in per_user_day(Tables(spark, sf001)).items():
        found[user].append((day, measures))
    return found


@pytest.fixture(scope="module")
def logs(spark, sf001):
    found = defaultdict(list)
    for r in Tables(spark, sf001).assignment_log.collect():
        found[r.experiment_id].append(r)
    return found


def total(days, user, metric, first, last):
    return sum(m[c] for day, m in days.get(user, ()) if first <= day <= last for c in METRICS[metric])


def effect(treated, control):
    t, c = np.array(treated, float), np.array(control, float)
    spread = t.var(ddof=1) / len(t) + c.var(ddof=1) / len(c) if min(len(t), len(c)) > 1 else 0
    return t.mean() - c.mean(), math.sqrt(spread)


def p_of(z):
    return math.erfc(abs(z) / math.sqrt(2))


def windows(spark, root):
    """(document, start, end) of every document whose last phase can be read."""
    as_of = params.as_of(spark)
    for d in Tables(spark, root).experiment_docs.collect():
        try:
            read = lambda text: dt.datetime.fromisoformat(text.strip()).astimezone(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
            last = d.phases[-1]
            yield d, read(last.dateStarted), read(last.dateEnded) if (last.dateEnded or "").strip() else as_of
        except (IndexError, ValueError, AttributeError, TypeError):
            continue


def test_decision_review(spark, sf001, days, logs):
    got = {(r.document_id, r.metric, r.variation): r for r in jobs.decision_review(spark, sf001).collect()}
    n = 0
    for d, start, end in windows(spark, sf001):
        if d.status != "stopped" or d.resultSummary is None:
            continue
        arms = defaultdict(list)
        for user, (_, arm) in first_arms(logs[d.name], start, end).items():
            arms[arm].append(user)
        control, *others = [v.key for v in d.variations]
        tests = {}
        for metric in METRICS:
            y = {a: [total(days, u, metric, start.date(), end.date()) for u in users] for a, users in arms.items()}
            for a in set(others) & set(y) if control in y else ():
                r, n = got[d.id, metric, a], n + 1
                difference, se = effect(y[a], y[control])
                assert (r.users, r.control_users, r.difference) == (len(y[a]), len(y[control]), pytest.approx(difference, abs=1e-9))
                assert r.declared_winner == (d.resultSummary.winner == a)
                if se > 0:
                    tests[metric, a] = p_of(difference / se)
                else:
                    assert r.p_value is None and r.adjusted_p_value is None and r.confirmed != r.declared_winner
        worst = 0
        for k, (key, p) in enumerate(sorted(tests.items(), key=lambda item: item[1])):
            r, worst = got[d.id, *key], max(worst, min(1, p * (len(tests) - k)))
            assert (r.p_value, r.adjusted_p_value) == (pytest.approx(p, abs=2e-6), pytest.approx(worst, abs=2e-6))
            assert r.confirmed == (r.declared_winner == (r.difference > 0 and worst < 0.05))
    assert n == len(got) > 0


@pytest.mark.parametrize("least,tau", [(100, 0.01), (5, 0.3)])
def test_stopping_report(spark, sf001, logs, least, tau):
    orders = defaultdict(list)
    for r in Tables(spark, sf001).purchase_log.filter("type = 'currency'").collect():
        orders[r.user_id].append(r.event_date)
    got = {(r.document_id, r.variation): r for r in jobs.stopping_report(spark, sf001, alpha=0.3, tau=tau, least_users=least).collect()}
    n, today = 0, params.as_of(spark).date()
    for d, start, end in windows(spark, sf001):
        users = [(arm, at.date(), min([o for o in orders[u] if start.date() <= o <= end.date()], default=None))
                 for u, (at, arm) in first_arms(logs[d.name], start, end).items()]
        control, last = d.variations[0].key, min(end.date(), today)
        for arm in {a for a, *_ in users} - {control}:
            p, called, counts = 1.0, None, None
            for k in range((last - start.date()).days + 1):
                day = start.date() + dt.timedelta(days=k)
                (nt, xt), (nc, xc) = [(sum(a == v and s <= day for a, s, _ in users), sum(a == v and s <= day and o is not None and o <= day for a, s, o in users))
                                      for v in (arm, control)]
                if not nt or not nc:
                    continue
                difference, r = xt / nt - xc / nc, (xt + xc) / (nt + nc)
                v, counts = r * (1 - r) * (1 / nt + 1 / nc), (nc, nt)
                if v and min(nt, nc) >= least:
                    p = min(p, 1 / (math.sqrt(v / (v + tau**2)) * math.exp(tau**2 * difference**2 / (2 * v * (v + tau**2)))))
                if p < 0.3 and not called:
                    called = (day, "better" if difference > 0 else "worse")
            if counts:
                row, n = got[d.id, arm], n + 1
                assert ((row.control_users, row.users), row.p_value) == (counts, pytest.approx(p, abs=2e-6))
                assert row.difference == pytest.approx(difference) and (row.decided_on, row.decision) == (called or (None, "open"))
    assert n == len(got) > 0


def test_a_clear_result_is_called_once(spark):
    """Made-up users: half of arm 1 buys on the third day, nobody else does."""
    at = lambda day: dt.datetime(2024, 1, day, 9)
    docs = documents(spark, [("d", "x", "01", [("2024-01-01T00:00:00Z", None)]), ("late", "x", "01", [("2024-03-01T00:00:00Z", None)])])
    asg = spark.createDataFrame([("x", f"u{i}", str(i % 2), at(2), at(2).date()) for i in range(400)] * 2, SCHEMAS["assignment_log"])
    orders = spark.createDataFrame([(f"o{i}", f"u{i}", at(3).date(), "currency", 5.0, "USD", None, None, None) for i in range(1, 400, 4)], SCHEMAS["purchase_log"])
    [row] = decisions.stopping_report(docs, asg, orders, at(20)).collect()
    assert (row.document_id, row.users, row.control_users, row.difference, row.decided_on, row.decision) == ("d", 200, 200, 0.5, at(3).date(), "better")
    assert decisions.stopping_report(docs, asg.limit(0), orders, at(20)).count() == 0


def test_segment_effects(spark, sf001):
    registry = {(e.experiment_id, e.tags): e for e in catalog.registry(spark, sf001).collect()}
    country = {r.user_id: r.country for r in retention.user_country(spark, sf001).collect()}
    values = defaultdict(list)
    for r in comparisons.user_experiment_wide(spark, sf001).collect():
        begun, first = registry[r.experiment_id, r.tags].phase_start_time.date(), r.first_visit_date
        segments = {"platform": r.platform, "country": country.get(r.user_id), "visitor": first and ("new" if first >= begun else "returning")}
        for dimension, segment in segments.items():
            for metric, parts in METRICS.items():
                values[r.experiment_id, r.tags, metric, dimension, segment or "unknown", r.variation].append(sum(r[c] for c in parts))
    rows, groups = jobs.segment_effects(spark, sf001).collect(), defaultdict(list)
    control = lambda key: (*key[:5], registry[key[:2]].control_group_key)
    assert len(rows) == sum(key != control(key) and min(len(v), len(values.get(control(key), ()))) > 1 for key, v in list(values.items())) > 0
    for r in rows:
        key = (r.experiment_id, r.tags, r.metric, r.dimension, r.segment, r.variation)
        difference, se = effect(values[key], values[control(key)])
        assert (r.difference, r.se) == (pytest.approx(difference, abs=1e-9), pytest.approx(se, abs=1e-9))
        groups[key[:4] + key[5:]].append((difference, se, r.segments_p_value))
    some = 0
    for found in groups.values():
        tested = np.array([(d, 1 / se**2) for d, se, _ in found if se > 0])
        [p] = {p for *_, p in found}
        assert (p is None) == (len(tested) < 2)
        if len(tested) in (2, 3):  # the chi-square tails of 1 and 2 degrees have a closed form
            q = (tested[:, 1] * (tested[:, 0] - np.average(tested[:, 0], weights=tested[:, 1])) ** 2).sum()
            assert p == pytest.approx(p_of(math.sqrt(q)) if len(tested) == 2 else math.exp(-q / 2), abs=2e-6)
            some += 1
    assert some


def test_experiment_interactions(spark, sf001, days, logs):
    arms = {name: first_arms(rows, dt.datetime.min, dt.datetime.max) for name, rows in logs.items()}
    want = {}
    for a, b in combinations(sorted(arms), 2):
        for metric in METRICS:
            cells = defaultdict(list)
            for user in arms[a].keys() & arms[b].keys():
                since = max(arms[a][user][0], arms[b][user][0]).date() + dt.timedelta(days=1)
                cells[arms[a][user][1], arms[b][user][1]].append(total(days, user, metric, since, dt.date.max))
            for x, y in list(cells):
                four = [cells.get(k, ()) for k in ((x, y), ("0", y), (x, "0"), ("0", "0"))]
                if "0" not in (x, y) and min(map(len, four)) > 1:
                    (together, s1), (alone, s2) = effect(*four[:2]), effect(*four[2:])
                    want[a, b, metric, x, y] = (sum(map(len, four)), alone, together, math.hypot(s1, s2))
    got = {tuple(r)[:5]: r for r in jobs.experiment_interactions(spark, sf001).collect()}
    assert got.keys() == want.keys() and got
    for key, (users, alone, together, se) in want.items():
        r = got[key]
        assert (r.users, r.effect_alone, r.effect_together) == (users, pytest.approx(alone, abs=1e-9), pytest.approx(together, abs=1e-9))
        assert r.interaction == pytest.approx(together - alone, abs=1e-9)
        assert r.p_value == (pytest.approx(p_of((together - alone) / se), abs=2e-6) if se else None)
