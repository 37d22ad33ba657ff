"""Rolling usage from stored daily summaries."""

from __future__ import annotations

import datetime as dt
import tempfile

import duckdb

from armada.plans import engagement
from armada.plans.reference_sql import placeholders

EXACT = """
WITH a AS (SELECT user_id, min_by(variation_id, (timestamp_assigned, TRY_CAST(variation_id AS BIGINT), variation_id)) AS variation,
                  CAST(min(timestamp_assigned) AS DATE) AS since
           FROM '{root}/assignment_log.parquet' WHERE experiment_id = '{X}' AND timestamp_assigned BETWEEN '{S}' AND '{E}'
             AND variation_id IS NOT NULL AND variation_id <> 'null' GROUP BY user_id),
grid AS (SELECT CAST(d AS DATE) AS day, n AS days, variation
         FROM range(DATE '{SD}', DATE '{ED}' + 1, INTERVAL 1 DAY) t(d), (VALUES (1), (7), (28)) n(n), (SELECT variation, min(since) AS s FROM a GROUP BY 1)
         WHERE d >= s),
act AS (SELECT DISTINCT user_id, active_date AS d, variation FROM '{root}/user_active_day.parquet' JOIN a USING (user_id)
        WHERE keep_alive_flag = 1 AND user_id <> '' AND active_date >= since AND active_date BETWEEN DATE '{SD}' AND DATE '{ED}'),
ses AS (SELECT DISTINCT session_id, event_date AS d, variation, floor(epoch(end_time - start_time) / 60) AS m
        FROM '{root}/app_sessions.parquet' JOIN a USING (user_id)
        WHERE end_time >= start_time AND event_date >= since AND event_date BETWEEN DATE '{SD}' AND DATE '{ED}')
SELECT g.day, g.days, g.variation,
  (SELECT count(DISTINCT user_id) FROM act WHERE act.variation = g.variation AND d > g.day - g.days AND d <= g.day) AS active_users,
  (SELECT list(m ORDER BY m) FROM ses WHERE ses.variation = g.variation AND d > g.day - g.days AND d <= g.day) AS minutes
FROM grid g"""


def _exact(root):
    return {(str(r[0])[:10], *r[1:3]): r[3:] for r in duckdb.sql(EXACT.format(root=root, **placeholders())).fetchall()}


def _check(report, exact):
    rows = {(str(r.day), r.days, r.variation): r for r in report.collect()}
    assert rows.keys() == exact.keys()
    near = 0
    for key, (users, minutes) in exact.items():
        r, minutes = rows[key], minutes or []
        near += abs(r.active_users - users) <= 0.02 * users
        assert r.sessions == len(minutes)
        for share, value in ((0.5, r.p50), (0.9, r.p90)):
            if not minutes:
                assert value is None
                continue
            slack = max(1, 0.01 * len(minutes))
            low, high = sum(m < value for m in minutes), sum(m <= value for m in minutes)
            assert value in minutes and low - slack <= share * len(minutes) <= high + slack
    assert near >= 0.95 * len(exact)


def test_rolling_usage_equals_exact_counts(spark, sf001, odd_dir):
    for root in (sf001, odd_dir):
        _check(engagement.rolling_usage_report(spark, root), _exact(root))


def test_a_new_day_and_a_late_day_read_no_other_facts(spark, sf001):
    """Facts of the days already summarised are gone from the second folder, so the report can only come from summaries."""
    root = tempfile.mkdtemp(prefix="tables-")
    late, new = dt.date(2024, 1, 20), dt.date(2024, 2, 20)

    def write(keep):
        for table, day in (("user_active_day", "active_date"), ("app_sessions", "event_date"), ("assignment_log", None)):
            rows = spark.read.parquet(f"{sf001}/{table}.parquet")
            (rows.filter(keep.format(day)) if day else rows).write.mode("overwrite").parquet(f"{root}/{table}.parquet")

    write(f"{{0}} < DATE '{new}' AND ({{0}} <> DATE '{late}' OR hash(user_id) % 3 = 0)")
    engagement.rolling_usage_report(spark, root)
    write(f"{{0}} IN (DATE '{new}', DATE '{late}')")
    _check(engagement.rolling_usage_report(spark, root, days=[late, new]), _exact(sf001))
