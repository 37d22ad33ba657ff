"""Reports keyed by experiment equal the single-experiment reports run once per experiment.

The registries here are made up for the test: overlapping windows over the
real assignment and event tables, a tag key with padding (never resolved), a
tag held by two experiments (the later start wins), two keys naming one
experiment, and a row without a start.
"""

from __future__ import annotations

import datetime as dt
import os
from urllib.parse import quote_plus

import pytest

from armada import sinks
from armada.operators import catalog as cat
from armada.operators import engagement as eng
from armada.operators import experiments as multi
from armada.operators import monetization as mon
from armada.operators import retention as ret
from armada.plans import catalog as catalog_jobs
from armada.plans import runs
from armada.sources.tables import Tables
from tests.compare import frame_difference


def ts(text):
    return dt.datetime.fromisoformat(text)


REGISTRY = [
    ("chat_memory_v2", "chat", ts("2024-01-03 12:00:00"), ts("2024-02-20 12:00:00"), 2, "0"),
    ("memory_garden_v4", "chat", ts("2024-01-01 00:00:00"), ts("2024-01-20 00:00:00"), 2, "0"),
    ("search_harbor_v4", "search", ts("2024-01-02 00:00:00"), ts("2024-02-05 00:00:00"), 2, "0"),
    ("onboarding_sunny_v4", "onboarding", ts("2024-01-10 06:30:00"), ts("2024-02-25 23:00:00"), 3, None),
    ("onboarding_sunny_v4", "welcome", ts("2024-01-10 06:30:00"), ts("2024-02-25 23:00:00"), 3, None),
    ("ads_echo_v1", " ads ", ts("2024-02-01 00:00:00"), ts("2024-02-28 00:00:00"), 2, "0"),
    ("pricing_maple_v2", "pricing", None, ts("2024-02-28 00:00:00"), 2, "0"),
    ("recs_night_v2", "recs", ts("2024-01-05 00:00:00"), ts("2024-01-07 00:00:00"), 2, "0"),
]


def made_up_registry(spark):
    return spark.createDataFrame(REGISTRY, cat.REGISTRY_SCHEMA)


def per_experiment(registry):
    """The studies a per-tag loop resolves, keyed by experiment."""
    out = {}
    for key in sorted(r["tag_key"] for r in cat.list_tags(registry).collect()):
        study = cat.resolve_study(registry, key)
        if study is not None:
            out.setdefault(study.experiment, study)
    return out


def test_registry_windows_resolve_like_tag_lookups(spark):
    registry = made_up_registry(spark)
    studies = multi.Studies.of(multi.registry_windows(registry))
    singles = per_experiment(registry)
    windows = {r["experiment_id"]: r for r in studies.windows.collect()}
    assert set(singles) == set(windows) == {"chat_memory_v2", "onboarding_sunny_v4", "recs_night_v2", "search_harbor_v4"}
    for experiment, study in singles.items():
        assert windows[experiment]["start_ts"] == study.start
        assert windows[experiment]["end_ts"] == study.end
        assert windows[experiment]["control"] == study.control


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_keyed_reports_equal_per_experiment_reports(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    t = Tables(spark, root)
    registry = made_up_registry(spark)
    studies = multi.Studies.of(multi.registry_windows(registry))
    singles = per_experiment(registry)
    reports = {
        "chat_depth_daily": (multi.chat_depth_daily(t.chat_send_log, t.assignment_log, studies),
                             lambda s: eng.chat_depth_daily(t.chat_send_log, t.assignment_log, s)),
        "view_daily": (multi.view_daily(t.ui_event_log, t.assignment_log, studies),
                       lambda s: eng.view_daily(t.ui_event_log, t.assignment_log, s)),
        "arppu_daily": (multi.arppu_daily(t.purchase_log, t.assignment_log, studies),
                        lambda s: mon.arppu_daily(t.purchase_log, t.assignment_log, s)),
        **{name: (getattr(multi, name)(log, t.assignment_log, studies),
                  lambda s, name=name, log=log: getattr(eng, name)(log, t.assignment_log, s))
           for name, log in [("continue_daily", t.chat_send_log), ("regenerate_daily", t.chat_send_log),
                             ("edit_daily", t.chat_send_log), ("conversations_daily", t.chat_send_log),
                             ("reset_daily", t.ui_event_log), ("follow_daily", t.ui_event_log),
                             ("click_rate_daily", t.ui_event_log),
                             ("continue_total", t.chat_send_log), ("regenerate_total", t.chat_send_log),
                             ("edit_total", t.chat_send_log), ("new_conversations_total", t.chat_send_log),
                             ("reset_total", t.ui_event_log), ("follow_total", t.ui_event_log),
                             ("view_total", t.ui_event_log)]},
        **{name: (getattr(multi, name)(t.purchase_log, t.assignment_log, studies),
                  lambda s, name=name: getattr(mon, name)(t.purchase_log, t.assignment_log, s))
           for name in ["arpu_total", "arppu_total", "recharge_metrics", "ltv_daily", "payment_rate_daily"]},
        "chat_total": (multi.chat_total(t.backend_log, t.assignment_log, studies),
                       lambda s: eng.chat_total(t.backend_log, t.assignment_log, s)),
        "session_time_daily": (multi.session_time_daily(t.app_sessions, t.assignment_log, studies),
                               lambda s: eng.session_time_daily(t.app_sessions, t.assignment_log, s)),
        "chat_start_rate_daily": (
            multi.chat_start_rate_daily(t.ui_event_log, t.chat_send_log, t.assignment_log, studies),
            lambda s: eng.chat_start_rate_daily(t.ui_event_log, t.chat_send_log, t.assignment_log, s)),
        "active_user_retention_wide": (
            multi.active_user_retention_wide(t.user_active_day, t.assignment_log, studies),
            lambda s: ret.active_user_retention_wide(t.user_active_day, t.assignment_log, s)),
        "arpu_daily": (multi.arpu_daily(t.purchase_log, t.ui_event_log, t.assignment_log, studies),
                       lambda s: mon.arpu_daily(t.purchase_log, t.ui_event_log, t.assignment_log, s)),
        **{name: (getattr(multi, name)(*logs, t.assignment_log, studies),
                  lambda s, name=name, ops=ops, logs=logs: getattr(ops, name)(*logs, t.assignment_log, s))
           for name, ops, logs in [
               ("edits_per_user_day", eng, [t.chat_send_log]), ("dwell_time", eng, [t.ui_event_log]),
               ("ltv_from_first_payment", mon, [t.purchase_log]), ("ad_metrics", mon, [t.ad_log]),
               ("subscription_metrics", mon, [t.store_notices, t.purchase_log]),
               ("subscription_metrics_by_flag", mon, [t.purchase_log])]},
        "country_active_retention": (
            multi.active_user_retention_wide(t.user_active_day, t.assignment_log, studies,
                                             country=ret.user_country(t.backend_log)),
            lambda s: ret.country_active_retention(t.user_active_day, t.assignment_log, t.backend_log, s)),
        "new_user_retention_wide": (
            multi.new_user_retention_wide(t.user_first_visit, t.user_active_day, t.assignment_log, studies),
            lambda s: ret.new_user_retention_wide(t.user_first_visit, t.user_active_day,
                                                  t.assignment_log, s)),
    }
    for name, (keyed, single) in reports.items():
        got = keyed.toPandas()
        assert set(got["experiment_id"]) <= set(singles), name
        for experiment, study in singles.items():
            part = got[got["experiment_id"] == experiment].drop(columns="experiment_id")
            diff = frame_difference(part.reset_index(drop=True), single(study).toPandas())
            assert diff is None, f"{name} {experiment}: {diff}"


def test_all_tags_run_stores_every_report_of_every_registry_row(spark, sf001):
    as_of = "2024-03-01T00:00:00Z"
    summary = runs.all_tags_run(spark, sf001, as_of=as_of).toPandas()
    rows = catalog_jobs.registry(spark, sf001, as_of).collect()
    assert rows and len(summary) == 43 * len(rows)
    t = Tables(spark, sf001)
    for row in rows:
        study = cat.registry_study(row)
        new = ret.new_user_retention_wide(t.user_first_visit, t.user_active_day, t.assignment_log, study)
        directs = runs.engagement_reports(t, study) | runs.revenue_reports(t, study) | {
            "chat_depth_daily": eng.chat_depth_daily(t.chat_send_log, t.assignment_log, study),
            "new_user_retention_report": ret.retention_report_bayes(new, study.control),
            "pooled_new_user_retention": ret.pooled_retention(new, study.control),
            "retention_report_frequentist": ret.retention_report_frequentist(new, study.control)}
        mine = summary[(summary["experiment_id"] == row["experiment_id"]) & (summary["tags"] == row["tags"])]
        counts = dict(zip(mine["report"], mine["row_count"], strict=True))
        key = f"{quote_plus(row['tags'])}/{row['experiment_id']}"
        for name, direct in directs.items():
            stored = sinks.read_report(spark, runs.all_tags_path(spark, name), key).select(*direct.columns).toPandas()
            expected = direct.toPandas()
            assert frame_difference(stored, expected) is None, f"{name} {key}"
            assert counts[name] == len(expected), f"{name} {key}"
