"""Rolling retention on small invented tables: later returns count, window edges and flags are respected."""

from __future__ import annotations

import datetime as dt

from armada.operators import retention as ret
from armada.sources.tables import SCHEMAS
from armada.study import Study

STUDY = Study.of("exp", "2024-01-01T00:00:00Z", "2024-01-20T00:00:00Z")


def d(day):
    return dt.date(2024, 1, day)


def test_rolling_counts_any_later_return(spark):
    visits = spark.createDataFrame([
        ("u1", d(2), "ios", "1"), ("u1", d(2), "ios", "1"),   # a copied row
        ("u2", d(2), "ios", "1"), ("u3", d(2), "ios", "1"), ("u4", d(2), "ios", "1"),
        ("", d(2), "ios", "1"),                               # empty user is not a cohort member
    ], SCHEMAS["user_first_visit"])
    activity = spark.createDataFrame([
        ("u1", d(3), 1),            # back the next day only: d1
        ("u2", d(12), 1),           # back once, 10 days later: d1, d3, d7 but not d15
        ("u3", d(19), 0),           # flag 0 does not count
        ("u3", d(21), 1),           # after the window end does not count
        ("u4", d(17), 1), ("u4", d(5), 1),   # last return decides: all four horizons
    ], SCHEMAS["user_active_day"])
    asg = spark.createDataFrame([
        ("exp", u, "0", dt.datetime(2024, 1, 2, 8), d(2)) for u in ("u1", "u2", "u3", "u4")
    ], SCHEMAS["assignment_log"])
    rows = ret.new_user_retention_rolling(visits, activity, asg, STUDY).collect()
    assert [(r.dt, r.variation, r.users, r.d1, r.d3, r.d7, r.d15, r.total_assigned) for r in rows] == [
        (d(2), "0", 4, 3, 2, 2, 1, 4)]
    exact = ret.new_user_retention_wide(visits, activity, asg, STUDY).collect()
    assert [(r.d1, r.d3, r.d7, r.d15) for r in exact] == [(1, 1, 0, 1)]
