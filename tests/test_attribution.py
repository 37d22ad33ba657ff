"""Arm attribution on small invented assignment logs: copies, crossovers, null arms and window edges."""

from __future__ import annotations

import datetime as dt

from armada.operators import attribution as attr
from armada.study import Study

STUDY = Study.of("exp", "2024-01-03T12:00:00Z", "2024-01-10T12:00:00Z")
SCHEMA = "experiment_id string, user_id string, variation_id string, timestamp_assigned timestamp, event_date date"


def ts(s):
    return dt.datetime.fromisoformat(s)


def rows():
    return [
        ("exp", "u1", "1", ts("2024-01-04 08:00:00"), dt.date(2024, 1, 4)),
        ("exp", "u1", "1", ts("2024-01-04 08:00:00"), dt.date(2024, 1, 4)),   # exact copy
        ("exp", "u1", "0", ts("2024-01-05 09:00:00"), dt.date(2024, 1, 5)),   # crossover
        ("exp", "u2", "10", ts("2024-01-06 10:00:00"), dt.date(2024, 1, 6)),
        ("exp", "u2", "2", ts("2024-01-06 10:00:00"), dt.date(2024, 1, 6)),   # tie: "2" < "10"
        ("exp", "u3", "null", ts("2024-01-06 10:00:00"), dt.date(2024, 1, 6)),
        ("exp", "u3", None, ts("2024-01-06 10:00:00"), dt.date(2024, 1, 6)),
        ("exp", "u4", "1", ts("2024-01-03 11:59:59"), dt.date(2024, 1, 3)),   # just before S
        ("exp", "u4", "0", ts("2024-01-10 12:00:00"), dt.date(2024, 1, 10)),  # exactly E
        ("other", "u1", "5", ts("2024-01-04 08:00:00"), dt.date(2024, 1, 4)),
    ]


def test_ever_arms(spark):
    df = attr.ever_arms(spark.createDataFrame(rows(), SCHEMA), STUDY)
    got = sorted(tuple(r) for r in df.collect())
    assert got == [("u1", "0"), ("u1", "1"), ("u2", "10"), ("u2", "2"), ("u4", "0"), ("u4", "1")]


def test_first_arm_ties_and_bounds(spark):
    df = attr.first_arm(spark.createDataFrame(rows(), SCHEMA), STUDY)
    assert dict((r["user_id"], r["variation"]) for r in df.collect()) == {"u1": "1", "u2": "2", "u4": "0"}


def test_window_arms_by_midnight(spark):
    df = attr.window_arms(spark.createDataFrame(rows(), SCHEMA), STUDY, "date_ts")
    # midnight of 2024-01-03 precedes S, midnight of 2024-01-10 lies inside
    assert sorted(tuple(r) for r in df.collect()) == [("u1", "0"), ("u1", "1"), ("u2", "10"), ("u2", "2"),
                                                      ("u4", "0")]


def test_day_min_arm_is_numeric(spark):
    df = attr.day_min_arm(spark.createDataFrame(rows(), SCHEMA), STUDY)
    got = {(r["user_id"], r["event_date"]): r["variation"] for r in df.collect()}
    assert got[("u2", dt.date(2024, 1, 6))] == "2"
    assert ("u3", dt.date(2024, 1, 6)) not in got
