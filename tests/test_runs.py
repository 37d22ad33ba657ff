"""A whole tag run stores, for its experiment, the same reports the single jobs compute from the raw tables.

The run reads a written slice of the logs; this checks that the slice loses
no row any metric needs.
"""

from __future__ import annotations

import pytest

from armada import sinks
from armada.operators import catalog as cat
from armada.plans import catalog as catalog_jobs
from armada.plans import params, runs
from armada.sources.tables import Tables
from tests.compare import frame_difference

AS_OF = "2024-03-01T00:00:00Z"


@pytest.fixture(scope="module")
def run(spark, sf001):
    summary = runs.full_tag_run(spark, sf001, tag="chat", as_of=AS_OF).toPandas()
    registry = catalog_jobs.registry(spark, sf001, AS_OF)
    return summary, cat.resolve_study(registry, "chat")


def test_summary_lists_every_report(run):
    summary, study = run
    assert set(summary["experiment_id"]) == {study.experiment}
    assert {"chat_depth_daily", "view_daily", "arpu_daily", "pooled_active_retention"} <= set(summary["report"])


@pytest.mark.parametrize("group", ["engagement", "revenue"])
def test_stored_reports_equal_direct_results(spark, sf001, run, group):
    _, study = run
    t = Tables(spark, sf001)
    direct = runs.engagement_reports(t, study) if group == "engagement" else runs.revenue_reports(t, study)
    root = f"{params.output_root(spark)}/reports"
    for name, df in direct.items():
        stored = sinks.read_report(spark, f"{root}/{name}", study.experiment).select(*df.columns)
        diff = frame_difference(stored.toPandas(), df.toPandas())
        assert diff is None, f"{name}: {diff}"
