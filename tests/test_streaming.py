"""Streaming jobs over a folder that receives files in several drops, restarted between drops.

After each restart the results must equal the batch computation over all
files so far; a late file revises the days it touches.
"""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from armada import streaming
from armada.streaming import revenue
from armada.operators import engagement as eng
from armada.plans.engagement import read_chat_depth
from armada.sources.tables import SCHEMAS
from armada.study import Study

STUDY = Study.of("exp", "2024-01-01T06:00:00Z", "2024-01-09T06:00:00Z")
ASG = "experiment_id string, user_id string, variation_id string, timestamp_assigned timestamp, event_date date"


def chat_rows(seed, days, start_id):
    rng = random.Random(seed)
    rows = []
    for i in range(200):
        d = rng.choice(days)
        t = dt.datetime.combine(d, dt.time(rng.randint(0, 23), rng.randint(0, 59)))
        row = (start_id + i, f"u{rng.randint(0, 9)}", rng.randint(1, 4), f"c{rng.randint(0, 30)}",
               rng.randint(1, 5), rng.choice(["send", "continue"]), t + dt.timedelta(hours=rng.choice([0, 30])), d)
        rows.append(row)
        if rng.random() < 0.05:
            rows.append(row)
    return rows


def assignments(spark):
    rows = []
    for u in range(10):
        for k in range(9):
            d = dt.date(2024, 1, 1) + dt.timedelta(days=k)
            rows.append(("exp", f"u{u}", str((u + k) % 3), dt.datetime.combine(d, dt.time(1)), d))
    return spark.createDataFrame(rows, ASG)


def _write(spark, rows, folder, name):
    spark.createDataFrame(rows, SCHEMAS["chat_send_log"]).coalesce(1).write.parquet(f"{folder}/{name}")


def test_chat_depth_stream_restarts(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    src, target, ckpt = f"{base}/src", f"{base}/report", f"{base}/ckpt"
    asg = assignments(spark)
    days = [dt.date(2024, 1, d) for d in range(1, 10)]
    _write(spark, chat_rows(1, days[:5], 0), src, "drop=1")
    _write(spark, chat_rows(2, days[4:], 1000), src, "drop=2")
    streaming.run_chat_depth(spark, src + "/*", asg, STUDY, target, ckpt, max_files=1)
    late = chat_rows(3, days[2:4], 2000)
    _write(spark, late, src, "drop=3")
    streaming.run_chat_depth(spark, src + "/*", asg, STUDY, target, ckpt, max_files=1)
    streaming.run_chat_depth(spark, src + "/*", asg, STUDY, target, ckpt, max_files=1)
    log = spark.read.schema(SCHEMAS["chat_send_log"]).parquet(src + "/*")
    expected = sorted(tuple(r) for r in eng.chat_depth_daily(log, asg, STUDY).collect())
    got = sorted(tuple(r) for r in read_chat_depth(spark, "exp", target).collect())
    assert got == expected and len(got) > 0


def test_first_assignment_stream_restarts(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    src, target, ckpt = f"{base}/src", f"{base}/state", f"{base}/ckpt"
    t0 = dt.datetime(2024, 1, 2, 10)
    first = [("e", "u1", "1", t0, t0.date()), ("e", "u2", "null", t0, t0.date()),
             ("e", "u3", "10", t0, t0.date())]
    later = [("e", "u1", "0", t0 - dt.timedelta(hours=1), t0.date()),  # an earlier row arrives late
             ("e", "u2", "2", t0 + dt.timedelta(hours=1), t0.date()),
             ("e", "u3", "2", t0, t0.date()),                             # same instant, lower arm
             ("f", "u1", "3", t0, t0.date())]
    spark.createDataFrame(first, ASG).coalesce(1).write.parquet(f"{src}/drop=1")
    streaming.run_first_assignment(spark, src + "/*", target, ckpt)
    spark.createDataFrame(later, ASG).coalesce(1).write.parquet(f"{src}/drop=2")
    streaming.run_first_assignment(spark, src + "/*", target, ckpt)
    got = {(r["experiment_id"], r["user_id"]): (r["variation"], r["timestamp_assigned"])
           for r in streaming.read_first_assignment(spark, target).collect()}
    assert got == {("e", "u1"): ("0", t0 - dt.timedelta(hours=1)), ("e", "u2"): ("2", t0 + dt.timedelta(hours=1)),
                   ("e", "u3"): ("2", t0), ("f", "u1"): ("3", t0)}


def ui_rows(seed: int, hours: range, first_id: int):
    """Made-up client events; copies of an event are equal rows."""
    rng, rows = random.Random(seed), []
    for i in range(250):
        t = dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.choice(hours), seconds=rng.randint(0, 3599))
        rows.append((first_id + i, f"u{rng.randint(0, 5)}", "bot_view", None, rng.choice([None, 1, 2, 3]), t, t.date()))
        rows += [rows[-1]] * (rng.random() < 0.1)
    return rows


def _drop(spark, rows, folder, name):
    spark.createDataFrame(rows, SCHEMAS["ui_event_log"]).coalesce(1).write.parquet(f"{folder}/drop={name}")


def _batch_sessions(spark, rows):
    return sorted(map(tuple, eng.ui_sessions(spark.createDataFrame(rows, SCHEMAS["ui_event_log"])).collect()))


def exposures_and_orders(seed: int):
    """Made-up assignments, repeated and switching arms, and orders around them; a few are copies."""
    rng, start = random.Random(seed), dt.datetime(2024, 1, 1)
    asg = [(f"e{rng.randint(0, 2)}", f"u{rng.randint(0, 40)}", rng.choice(["0", "1", "2", "10", "null", None]), t, t.date())
           for t in (start + dt.timedelta(hours=rng.randint(0, 24 * 40)) for _ in range(300))]
    orders = [(f"o{i}", f"u{rng.randint(0, 45)}", start.date() + dt.timedelta(days=rng.randint(0, 45)), rng.choice(["subscription", "currency", "other"]),
               rng.choice([None, 5.25, 9.99, -3.0]), "USD", False, None, None) for i in range(300)]
    return asg + asg[:20], orders + orders[:20]


REVENUE_SQL = """
    WITH a AS (SELECT experiment_id, user_id, min(struct(timestamp_assigned AS at, CAST(variation_id AS INT) AS arm)) AS f FROM asg
               WHERE variation_id IS NOT NULL AND variation_id <> 'null' GROUP BY ALL),
    o AS (SELECT DISTINCT order_id, user_id, event_date, coalesce(revenue, 0) AS revenue FROM orders WHERE type IN ('subscription', 'currency')),
    u AS (SELECT experiment_id, a.user_id, f.arm AS variation, count(order_id) AS orders, coalesce(sum(revenue), 0) AS revenue
          FROM a LEFT JOIN o ON a.user_id = o.user_id AND datediff(event_date, to_date(f.at)) BETWEEN 0 AND 7 GROUP BY ALL)
    SELECT experiment_id, CAST(variation AS STRING), count(*), count_if(orders > 0), sum(orders), round(sum(revenue), 6) FROM u GROUP BY ALL"""


def _expected_revenue(spark, asg, orders):
    spark.createDataFrame(asg, ASG).createOrReplaceTempView("asg")
    spark.createDataFrame(orders, SCHEMAS["purchase_log"]).createOrReplaceTempView("orders")
    return sorted(map(tuple, spark.sql(REVENUE_SQL).collect()))


def _revenue(spark, target):
    rows = revenue.read_revenue(spark, target).collect()
    assert all(r.revenue_per_user == r.revenue / r.assigned_users for r in rows)
    return sorted((r.experiment_id, r.variation, r.assigned_users, r.payers, r.orders, round(r.revenue, 6)) for r in rows)


def _arrive(spark, base, number, asg, orders):
    spark.createDataFrame(asg, ASG).coalesce(1).write.parquet(f"{base}/asg/drop={number}")
    spark.createDataFrame(orders, SCHEMAS["purchase_log"]).coalesce(1).write.parquet(f"{base}/orders/drop={number}")


def test_revenue_stream_equals_the_batch_join_in_any_order(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    asg, orders = exposures_and_orders(1)
    cuts = [(asg[200:], orders[:150]), (asg[:100], orders[150:]), (asg[100:200], orders[:3])]  # arms are corrected by later drops
    for i, (a, o) in enumerate(cuts):
        _arrive(spark, base, i, a, o)
        revenue.run_revenue(spark, f"{base}/asg/*", f"{base}/orders/*", f"{base}/state", f"{base}/ckpt")
        seen = cuts[:i + 1]
        assert _revenue(spark, f"{base}/state") == _expected_revenue(spark, [r for a, _ in seen for r in a], [r for _, o in seen for r in o])


def test_revenue_stream_forgets_users_whose_days_are_over(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    asg, orders = exposures_and_orders(2)
    by_time = lambda lo, hi: ([r for r in asg if lo <= (r[3] - dt.datetime(2024, 1, 1)).days < hi],
                              [r for r in orders if lo <= (r[2] - dt.date(2024, 1, 1)).days < hi])
    kept = []
    for i, (lo, hi) in enumerate([(0, 12), (12, 24), (24, 36), (36, 60)]):
        _arrive(spark, base, i, *by_time(lo, hi))
        query = revenue.run_revenue(spark, f"{base}/asg/*", f"{base}/orders/*", f"{base}/state", f"{base}/ckpt", lateness=13 * 86_400)
        kept.append(query.lastProgress.stateOperators[0].numRowsTotal)
    assert _revenue(spark, f"{base}/state") == _expected_revenue(spark, asg, orders)
    start = dt.datetime(2024, 3, 20)
    last = [("e9", "new", "1", start, start.date())]
    for i, rows in ((8, last), (9, asg[:5])):  # the second drop is two months late
        _arrive(spark, base, i, rows, [])
        query = revenue.run_revenue(spark, f"{base}/asg/*", f"{base}/orders/*", f"{base}/state", f"{base}/ckpt", lateness=13 * 86_400)
    assert _revenue(spark, f"{base}/state") == _expected_revenue(spark, asg + last, orders)
    assert query.lastProgress.stateOperators[0].numRowsTotal < min(kept)
    assert streaming.late_rows(spark, f"{base}/state/late") == sum(r[2] not in (None, "null") for r in asg[:5])
