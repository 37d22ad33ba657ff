"""The uplift model: features by hand, calibration, and scores that don't depend on the user's own outcome."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from armada.operators import uplift
from armada.plans import comparisons
from armada.sources.tables import SCHEMAS
from armada.study import Study

STUDY = Study.of("exp", "2024-01-10T00:00:00Z", "2024-01-20T00:00:00Z")


def made_up_users(seed: int = 1, n: int = 4000):
    """Treatment helps users who were active before, and harms the others."""
    draw = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        active, arm = draw.random() < 0.4, str(i % 2)
        chance = 0.3 + (0.3 if active else -0.15) * (arm == "1")
        rows.append([f"u{i}", arm, bool(draw.random() < chance), 1.0, float(draw.random()), float(active), *[float(draw.random()) for _ in range(5)], 0.0])
    return rows


def scored(spark, rows):
    columns = ["user_id", "variation", "returned", *uplift.FEATURES]
    schema = "user_id string, variation string, returned boolean, " + ", ".join(f"{f} double" for f in uplift.FEATURES)
    assert len(columns) == len(rows[0])
    return {r.user_id: r for r in uplift.uplift_model(spark.createDataFrame(rows, schema), "0", "1").collect()}


def test_scores_are_calibrated_and_blind_to_the_own_outcome(spark):
    rows = made_up_users()
    got = scored(spark, rows)
    for arm, column in (("0", "control_score"), ("1", "treatment_score")):
        own = [r for r in got.values() if r.variation == arm]
        assert abs(np.mean([r[column] for r in own]) - np.mean([r.returned for r in own])) < 0.01
    gain = {active: np.mean([got[r[0]].predicted_uplift for r in rows if r[5] == active]) for active in (0.0, 1.0)}
    assert gain[1.0] > 0.2 and gain[0.0] < -0.05
    rows[7][2] = not rows[7][2]
    again = scored(spark, rows)["u7"]
    assert again.returned != got["u7"].returned
    assert (again.control_score, again.treatment_score) == (got["u7"].control_score, got["u7"].treatment_score)


def test_small_and_missing_arms(spark):
    rows = made_up_users(n=40)
    assert scored(spark, [r for r in rows if r[1] == "0"]) == {}
    few = scored(spark, [*[r for r in rows if r[1] == "0"], rows[1]])
    assert len(few) == 21 and all(0 <= r.treatment_score <= 1 for r in few.values())
    assert few["u1"].treatment_score == 0.5


def test_features_are_dated_before_the_assignment(spark):
    day = lambda d: dt.date(2024, 1, d)
    at = lambda d: dt.datetime(2024, 1, d, 15)
    frame = lambda table, rows: spark.createDataFrame(rows, SCHEMAS[table])
    asg = frame("assignment_log", [("exp", "a", "0", at(12), day(12)), ("exp", "a", "1", at(13), day(13)), ("exp", "b", "1", at(15), day(15)),
                                   ("exp", "c", "2", at(12), day(12)), ("exp", "d", "1", at(9), day(9))])
    visits = frame("user_first_visit", [("a", day(2), "WEB", "1"), ("b", day(15), "WEB", "1")])
    activity = frame("user_active_day", [("a", day(11), 1), ("a", day(11), 1), ("a", day(3), 1), ("a", day(12), 1), ("a", day(13), 1), ("b", day(16), 0), ("b", day(14), 0)])
    chats = frame("chat_send_log", [(i, "a", 1, "c", 1, "send", at(d), day(d)) for i, d in enumerate((4, 6, 12))])
    orders = frame("purchase_log", [("o1", "b", day(14), "currency", 5.0, "USD", None, None, None), ("o2", "b", day(15), "currency", 5.0, "USD", None, None, None)])
    got = {r.user_id: r.asDict() for r in uplift.users_before_assignment(asg, visits, activity, chats, orders, STUDY, "1").collect()}
    assert got.keys() == {"a", "b"} and (got["a"]["returned"], got["b"]["returned"]) == (True, False)
    log = np.log1p
    assert [got["a"][f] for f in uplift.FEATURES] == pytest.approx([1, log(10), 1, 1, 2, log(1), log(2), 0, 1])
    assert [got["b"][f] for f in uplift.FEATURES] == pytest.approx([0, 0, 0, 0, 0, 0, 0, log(1), 0])


def test_the_job_scores_every_user_of_both_arms(spark, sf001):
    rows = comparisons.uplift_model(spark, sf001).collect()
    assert len(rows) == len({r.user_id for r in rows}) > 100 and {r.variation for r in rows} == {"0", "1"}
    for arm, column in (("0", "control_score"), ("1", "treatment_score")):
        own = [r for r in rows if r.variation == arm]
        assert abs(np.mean([r[column] for r in own]) - np.mean([r.returned for r in own])) < 0.02
