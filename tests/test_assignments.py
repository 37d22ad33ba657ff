"""Checks of the assignment log and the ordered funnel on small made-up rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from armada.operators import assignments
from armada.operators import engagement as eng
from armada.sources.tables import SCHEMAS
from armada.study import Study


def at(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


def log(spark, rows):
    """Made-up assignments from (experiment, user, arm, day)."""
    return spark.createDataFrame([(e, u, v, at(d), at(d).date()) for e, u, v, d in rows], SCHEMAS["assignment_log"])


def documents(spark, rows):
    """Made-up experiment documents from (id, name, arms, phases)."""
    fields = SCHEMAS["experiment_docs"].fieldNames()
    return spark.createDataFrame([tuple({
        "id": i, "name": n, "variations": [(a,) for a in arms], "phases": [("Main", *p) for p in phases]}.get(f) for f in fields)
        for i, n, arms, phases in rows], SCHEMAS["experiment_docs"])


def test_srm_check(spark):
    docs = documents(spark, [("d1", "a", "01", [("2024-01-01T00:00:00Z", None)]), ("d2", "b", "0", [("2024-01-01T00:00:00Z", "")]),
                             ("d3", "a", "01", []), ("d4", "none", "01", [("2024-01-01T00:00:00Z", None)])])
    splits = spark.createDataFrame([("d1", [("0", 3.0), ("1", 1.0), ("2", 0.0)]), ("d2", None)], SCHEMAS["traffic_splits"])
    rows = [("a", f"u{i}", "0" if i < 10 else "1", 2) for i in range(20)]
    rows += [("a", "u0", "1", 3), ("a", "x", "2", 2), ("a", "y", "null", 2), ("a", "late", "1", 30), ("b", "u1", "0", 2)]
    got = {(r.document_id, r.variation): r for r in
           assignments.srm_check(docs, splits, log(spark, rows), at(20)).collect()}
    assert set(got) == {("d1", "0"), ("d1", "1"), ("d2", "0")}
    zero = got["d1", "0"]
    assert (zero.users, zero.planned_share, zero.expected_users, zero.mismatch) == (10, 0.75, 15.0, False)
    assert zero.chi_square == pytest.approx(25 / 15 + 25 / 5)
    assert zero.p_value == pytest.approx(0.009823, abs=1e-6)  # erfc(sqrt(20 / 3 / 2))
    assert (got["d2", "0"].users, got["d2", "0"].p_value) == (1, 1.0)


def test_experiment_overlap(spark):
    rows = [("a", f"u{i}", str(i % 2), 1) for i in range(8)] + [("b", f"u{i}", str(i % 2), 1) for i in range(8)]
    rows += [("b", "u0", "1", 2), ("c", "u0", "0", 1), ("d", "nobody", "0", 1), ("c", "u1", "null", 1)]
    got = {(r[0], r[1]): tuple(r)[2:] for r in assignments.experiment_overlap(log(spark, rows + rows)).collect()}
    assert got["a", "b"] == (8, 8.0, 1, pytest.approx(0.004678, abs=1e-6))
    assert got["a", "c"] == got["b", "c"] == (1, 0.0, 0, None)
    assert len(got) == 3


def test_assignment_audit(spark):
    docs = documents(spark, [("d1", "a", "01", [("2024-01-01T00:00:00Z", "2024-01-05T00:00:00Z"), ("unreadable", None)]),
                             ("d2", "a", "2", [("2024-01-10T00:00:00Z", None)])])
    rows = [("a", "u", "0", 1), ("a", "u", "0", 1), ("a", "u", "1", 5), ("a", "u", "2", 7), ("a", "v", "2", 12), ("a", "v", "9", 12),
            ("A", "v", "0", 1), ("a", "w", None, 1), ("A", "w", "null", 1)]
    audited = assignments.audited_assignments(log(spark, rows), docs)
    got = {(r[0], r[1]): (r[2], r[3]) for r in assignments.audit_counts(audited).collect()}
    assert got == {("a", "valid"): (2, 2), ("a", "switched"): (1, 1), ("a", "outside_phases"): (1, 1), ("a", "unknown_arm"): (1, 1),
                   ("A", "unknown_experiment"): (1, 1), ("a", "no_arm"): (1, 1), ("A", "no_arm"): (1, 1)}


def test_full_funnel(spark):
    study = Study.of("a", "2024-01-01", "2024-01-10")
    asg = log(spark, [("a", u, "0", 2) for u in "stuvw"])
    ui = spark.createDataFrame([(i, u, name, "p", bot, at(d, h), at(d).date()) for i, (u, name, bot, d, h) in enumerate([
        ("s", "card_show", 1, 1, 5), ("s", "bot_view", 1, 1, 5), ("t", "card_show", 1, 2, 5), ("t", "bot_view", 1, 2, 4),
        ("u", "card_show", 1, 2, 1), ("u", "bot_view", 1, 2, 2), ("v", "card_show", 1, 2, 1), ("v", "bot_view", 1, 2, 2),
        ("w", "card_show", None, 2, 1)])], SCHEMAS["ui_event_log"])
    chat = spark.createDataFrame([(i, u, bot, "c", 1, "send", at(d, h), at(d).date()) for i, (u, bot, d, h) in enumerate([
        ("s", 1, 3, 0), ("t", 1, 3, 0), ("u", 2, 3, 0), ("v", 1, 3, 0)])], SCHEMAS["chat_send_log"])
    buy = spark.createDataFrame([(f"o{i}", u, at(d).date(), kind, 1.0, "USD", None, None, None) for i, (u, d, kind) in enumerate([
        ("s", 3, "currency"), ("v", 2, "currency"), ("v", 11, "currency"), ("v", 4, "refund"), ("t", 5, "currency")])], SCHEMAS["purchase_log"])
    rows = eng.full_funnel(asg, ui.union(ui), chat, buy, study).collect()
    assert [tuple(r) for r in rows] == [("0", 5, 4, 3, 2, 1, 0.75, 2 / 3, 0.5)]
