"""The reports people read first, on a few rows with figures worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pytest

from armada.operators import attribution, catalog, content, monetization, retention
from armada.sources import files
from armada.sources.tables import EXPERIMENT_DOC_SCHEMA, SCHEMAS
from armada.study import Study

WIDE = "dt date, variation string, users long, d1 long, d3 long, d7 long, d15 long, total_assigned long"


def day(n):
    return dt.date(2024, 1, n)


@pytest.fixture(scope="module")
def wide(spark):
    """Day 2 has 40 of 100 control users back, and 50 of 100 in arm 1; arm 2 has nobody back; day 4 has no control."""
    return spark.createDataFrame([
        (day(1), "0", 10, 1, 0, 0, 0, 20), (day(1), "1", 10, 9, 0, 0, 0, 20),
        (day(2), "0", 100, 40, 30, 20, 10, 200), (day(2), "1", 100, 50, 25, 10, 5, 250), (day(2), "2", 50, 0, 0, 0, 0, 50),
        (day(3), "0", 60, 20, 0, 0, 0, 60), (day(3), "1", 40, 10, 0, 0, 0, 80), (day(4), "1", 30, 3, 0, 0, 0, 30)], WIDE)


def chance(x_t, n_t, x_c, n_c):
    """P(treatment > control) by adding up both Beta posteriors on a fine grid."""
    grid = (np.arange(200_000) + 0.5) / 200_000
    density = lambda x, n: x * np.log(grid) + (n - x) * np.log1p(-grid)
    t, c = (np.exp(d - d.max()) for d in (density(x_t, n_t), density(x_c, n_c)))
    t, c = t / t.sum(), c / c.sum()
    return float((t * (np.cumsum(c) - c / 2)).sum())


def test_significance_of_one_day(wide):
    rates = retention.retention_rates(wide.filter("dt = '2024-01-02'"))
    got = {(r.variation, r.day): r for r in retention.retention_significance(rates).collect()}
    one = got["1", 1]
    # Standard errors: sqrt(0.5 * 0.5 / 100) = 0.05 and sqrt(0.4 * 0.6 / 100) = 0.04899; together 0.07.
    assert (one.rate, one.baseline, one.uplift) == (0.5, 0.4, pytest.approx(0.25))
    assert (one.z, one.p_value) == (pytest.approx(0.1 / 0.07), pytest.approx(0.1531, abs=1e-4))
    assert one.uplift_high - one.uplift == pytest.approx(1.96 * np.hypot(0.05 / 0.5, np.sqrt(0.0024) / 0.4))
    assert got["2", 1].uplift is None and got["2", 1].uplift_low is None
    older = retention.retention_significance(rates, error="absolute").filter("variation = '1' AND day = 1").first()
    assert older.uplift == pytest.approx(0.25) and older.uplift_high - older.uplift == pytest.approx(1.96 * 0.07)


def test_frequentist_report_and_its_display(wide):
    report = retention.retention_report_frequentist(wide)
    got = {(r.dt, r.variation): r for r in report.collect()}
    assert got.keys() == {(day(1), "1"), (day(2), "1"), (day(2), "2"), (day(3), "1")}
    one = got[day(2), "1"]
    assert tuple(one)[2:9] == (100, 100, 0.4, 0.5, 0.25, 0.1, 0.05)
    assert (one.d1_ci_low, one.d1_ci_high) == (pytest.approx(0.402), pytest.approx(0.598))
    assert (one.uplift, one.z, one.p_value) == (pytest.approx(0.25), pytest.approx(1.42857, abs=1e-5), pytest.approx(0.1531, abs=1e-4))
    assert got[day(2), "2"].z is None and got[day(2), "2"].p_value is None
    # The uplift's interval is 1.96 * sqrt(0.0025 / 0.25 + 0.0024 / 0.16) = 0.3099 to either side.
    shown = {(r.dt, r.variation): tuple(r)[2:] for r in retention.retention_report_display(report).collect()}
    assert shown[day(2), "1"] == ("40.00%", "50.00%", "25.00%", "10.00%", "5.00%", "(40.20%, 59.80%)", "25.00%", "(-5.99%, 55.99%)", "(1.43, 0.15)")
    assert shown[day(2), "2"][1:5] == ("/", "/", "/", "/") and shown[day(2), "2"][6:] == ("/", "/", "/")


def test_bayesian_report_and_pooled_result(wide):
    assert {r.dt for r in retention.trim_observed_days(wide).collect()} == {day(2), day(3)}
    two = wide.filter("dt < '2024-01-03'")
    assert retention.trim_observed_days(two).count() == two.count()
    got = {(r.dt, r.variation): r for r in retention.retention_report_bayes(wide).collect()}
    assert got.keys() == {(day(2), "1"), (day(2), "2"), (day(3), "1")}
    one = got[day(2), "1"]
    # Posterior means are 51/102 and 41/102.
    assert (one.control_d1, one.d1, one.uplift, one.coverage_ratio) == (0.4, 0.5, pytest.approx(10 / 41), 0.4)
    assert one.chance_to_win == pytest.approx(chance(50, 100, 40, 100), abs=1e-6)
    assert one.uplift_low < 0 < one.uplift_high
    pooled = {r.variation: r for r in retention.pooled_retention(wide).collect()}
    # Days 2 and 3 together: control 60 of 160, arm 1 60 of 140.
    assert tuple(pooled["1"])[1:7] == (160, 60, 140, 60, 0.375, 0.428571)
    assert pooled["1"].uplift == pytest.approx((61 / 142) / (61 / 162) - 1, abs=1e-6)
    assert pooled["1"].chance_to_win == pytest.approx(chance(60, 140, 60, 160), abs=2e-6)


def test_comparisons_of_revenue(spark):
    """Control: 20 of 100 pay, 2 each user; treatment: 30 of 100, 3 each."""
    rows = [("0", 20, 100, 200.0), ("1", 30, 100, 300.0), ("2", 0, 10, 0.0)]
    cases = [(monetization.recharge_comparison, "payers", "conversion", "conversion"), (monetization.ad_comparison, "exposed_users", "exposure_rate", "exposure"),
             (monetization.subscription_comparison, "new_events", "new_rate", "new")]
    for compare, count, rate, stem in cases:
        metrics = spark.createDataFrame(rows, f"variation string, {count} long, assigned_users long, revenue double")
        got = {r.variation: r for r in compare(metrics).collect()}
        shown = (0.2, 0.3) if rate != "new_rate" else (round(21 / 102, 6), round(31 / 102, 6))
        assert (got["1"][f"control_{rate}"], got["1"][rate]) == shown
        assert (got["1"][f"{stem}_uplift"], got["1"].arpu_uplift) == (0.5, 0.5)
        assert got["1"][f"{stem}_chance_to_win"] == pytest.approx(chance(30, 100, 20, 100), abs=2e-6)
        # Revenue: means 3 and 2 with a fifth of them as deviation, so z = 1 / sqrt(0.36 + 0.16) = 1.38675.
        assert (got["1"].control_arpu, got["1"].arpu, got["1"].arpu_chance_to_win) == (2.0, 3.0, pytest.approx(0.917241, abs=2e-6))
        assert (got["2"].arpu, got["2"].arpu_uplift, got["2"].arpu_chance_to_win) == (0.0, -1.0, pytest.approx(0.0, abs=1e-6))
        assert compare(metrics.filter("variation <> '0'")).count() == 0


def test_prototype_retention_test(spark):
    """The first arm's mean rate is 0.5; arm 1 has 60 of 100 back on day 1, so z = 0.1 / 0.05."""
    curve = spark.createDataFrame([("0", 1, 100, 60), ("0", 2, 100, 40), ("1", 1, 100, 60), (None, 1, 10, 5), ("2", 1, 0, 0)],
                                  "variation string, day int, users long, retained long")
    (one,) = retention.baseline_retention_test(curve).collect()
    assert (one.variation, one.day, one.rate, one.baseline) == ("1", 1, 0.6, 0.5)
    assert (one.uplift, one.z, one.p_value) == (pytest.approx(0.1), pytest.approx(2.0), pytest.approx(0.0455, abs=1e-4))
    assert one.ci_high - one.uplift == pytest.approx(1.96 * np.sqrt(0.0024))


def test_welch_test_and_cluster_examples(spark):
    """Means 2 and 5, variances 1 and 1, three rows each: t = -3 / sqrt(2/3) with 4 degrees of freedom, p = 0.0213."""
    schema = "bot_id long, click_rate double, chat_rate double, chat_depth double, conv_per_user double"
    tagged = spark.createDataFrame([(i, float(i), 1.0, 1.0, float(i)) for i in (1, 2, 3)], schema)
    other = spark.createDataFrame([(i, float(i), 1.0, 2.0, float(i - 3)) for i in (4, 5, 6)], schema)
    got = {r.metric: r for r in content.welch_test(content.labelled_groups(tagged, other)).collect()}
    assert tuple(got["click_rate"])[1:] == (2.0, 5.0, -3.0, 0.0213, True)
    assert (got["conv_per_user"].p_value, got["conv_per_user"].significant, got["chat_rate"].p_value) == (1.0, False, None)
    clusters = spark.createDataFrame([(1, 0, 2), (2, 0, 2), (3, 0, 2), (4, 1, 2)], "bot_id long, cluster int, k int")
    titles = spark.createDataFrame([(1, "one"), (2, "two"), (4, "four")], "bot_id long, title string")
    near = content.cluster_examples(clusters, tagged.unionByName(other), titles, n=2).collect()
    assert sorted(map(str, map(tuple, near))) == ["(0, 1, 2, 'two')", "(0, 2, 1, 'one')", "(1, 1, 4, 'four')"]


def _document(id, tags, phases, arms=("0", "1"), **other):
    return {"id": id, "name": f"name-{id}", "project": "p", "hypothesis": None, "description": 'two\nlines, "quoted"', "owner": "o", "tags": tags,
            "dateCreated": "2024-01-01T10:00:00.250Z", "dateUpdated": "2024-01-05T00:00:00Z", "archived": False, "status": "running",
            "autoRefresh": True, "hashAttribute": "id", "hashVersion": 2, "variations": [{"key": a} for a in arms],
            "phases": [{"name": n, "dateStarted": s, "dateEnded": e} for n, s, e in phases], "resultSummary": None, **other}


def test_landed_documents_become_the_catalog_and_the_registry(spark, tmp_path):
    """Documents made up for the test: one is too young, one too long, one lost its tag to a later experiment."""
    docs = [_document("a", ["chat", " new tag"], [("P1", "2023-12-01T00:00:00Z", "2023-12-10T00:00:00Z"), ("P2", "2024-02-01T12:00:00.900Z", None)], "012"),
            _document("b", ["chat"], [("P", "2024-01-01T00:00:00Z", "2024-01-20T00:00:00Z")]),
            _document("young", ["young"], [("P", "2024-02-28T12:00:01Z", None)]),
            _document("long", ["long"], [("P", "2023-10-01T00:00:00Z", "2024-01-02T00:00:00Z")])]
    for i, page in enumerate((docs[:3], docs[3:])):
        (tmp_path / f"page{i}.json").write_text(json.dumps({"experiments": page}, indent=1))
    landed = files.read_experiment_pages(spark, str(tmp_path))
    assert landed.schema.fieldNames() == EXPERIMENT_DOC_SCHEMA.fieldNames() and landed.count() == 4
    flat = {r.experiment_id: r for r in catalog.flatten_experiments(landed).collect()}
    a = flat["a"]
    assert (a.tags, a.variations, a.control_group_id, a.description) == ("chat,  new tag", 3, "0", 'two\nlines, "quoted"')
    assert a.phases_info == "P1 (2023-12-01T00:00:00Z - 2023-12-10T00:00:00Z); P2 (2024-02-01T12:00:00.900Z - None)"
    assert a.date_created == dt.datetime(2024, 1, 1, 10, 0, 0, 250_000)
    manual = spark.createDataFrame([("name-a", "chat_newtag", None, None, 9, "9"), ("by hand", "x", dt.datetime(2024, 1, 1), None, 2, "0")], catalog.REGISTRY_SCHEMA)
    registry = sorted(map(tuple, catalog.build_registry(landed, "2024-03-01T12:00:00Z", manual).collect()))
    assert registry == [("by hand", "x", dt.datetime(2024, 1, 1), None, 2, "0"),
                        ("name-a", "chat_newtag", dt.datetime(2024, 2, 1, 12), dt.datetime(2024, 3, 1, 12), 3, "0")]


def test_csv_with_quotes_and_line_breaks(spark, tmp_path):
    (tmp_path / "t.csv").write_text('n,text\n1,"a, ""b""\nc"\n2,\n')
    assert [tuple(r) for r in files.read_csv(spark, str(tmp_path / "t.csv"), "n int, text string").orderBy("n").collect()] == [(1, 'a, "b"\nc'), (2, None)]


def test_raw_assignments_and_sized_samples(spark):
    at = dt.datetime(2024, 1, 2)
    asg = spark.createDataFrame([("e", "u", "1", at, at.date())] * 3 + [("e", "u", "0", at, at.date()), ("f", "u", "1", at, at.date())], SCHEMAS["assignment_log"])
    study = Study.of("e", "2024-01-01", "2024-01-31")
    assert attribution.ever_arms(asg, study).count() == 2 and attribution.ever_arms(asg, study, dedupe=False).count() == 4
    target = spark.createDataFrame([(i, i) for i in range(1, 11)], "bot_id long, clicks long")
    pool = spark.createDataFrame([(100 + i, i % 11) for i in range(110)], "bot_id long, clicks long")
    count = lambda size: sorted(r["count"] for r in content.matched_sample(target, pool, size=size).groupBy("bin").count().collect())
    assert count(None) == [2] * 5 and count(36) == [7] * 5
