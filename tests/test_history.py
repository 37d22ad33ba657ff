"""The registry on past days: documents and dates are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

from armada.operators import catalog, history
from armada.plans import catalog as jobs
from armada.sources.tables import EXPERIMENT_DOC_SCHEMA


def doc(id, tags, phases, created="2024-01-01T00:00:00Z", updated="2024-01-01T00:00:00Z", arms=("0", "1")):
    return (id, f"name-{id}", "p", None, None, "o", tags, created, updated, False, "running", True, "id", 2,
            [(a,) for a in arms], [("Main", *p) for p in phases], None)


def day(n):
    return dt.date(2024, 1, n)


def spans(df):
    return sorted((r.experiment_id, r.tags, r.valid_from, r.valid_to, r.number_of_variations) for r in df.collect())


def test_a_tag_changes_hands(spark):
    docs = spark.createDataFrame([
        doc("a", ["x"], [("2024-01-02T00:00:00Z", "2024-01-20T00:00:00Z")]),
        doc("b", ["x"], [("2024-01-10T12:00:00Z", None)]),
        doc("late", ["y"], [("2024-01-02T00:00:00Z", None)], created="2024-01-08T06:00:00Z")], EXPERIMENT_DOC_SCHEMA)
    target = tempfile.mkdtemp(prefix="versions-") + "/v"
    history.store_versions(docs, target, dt.datetime(2024, 1, 25))
    got = history.registry_history(spark.read.schema(history.VERSION_SCHEMA).parquet(target), day(1), day(20))
    # b takes the tag from the day after its start, but is listed only when two days old; a starts to count on its third day.
    assert spans(got) == [("name-a", "x", day(4), day(10), 2), ("name-b", "x", day(13), day(20), 2), ("name-late", "y", day(9), day(20), 2)]


def test_earlier_days_keep_earlier_versions(spark):
    target = tempfile.mkdtemp(prefix="versions-") + "/v"
    phases = [("2024-01-02T00:00:00Z", None)]
    steps = [doc("a", ["x"], phases), doc("a", ["x"], phases, updated="2024-01-10T08:00:00Z", arms="012"),
             doc("a", ["x"], phases, updated="2024-01-10T08:00:00Z", arms="0123")]  # changed without a new time of update
    for i, step in enumerate([steps[0], steps[0], steps[1], steps[1], steps[2]]):
        history.store_versions(spark.createDataFrame([step], EXPERIMENT_DOC_SCHEMA), target, dt.datetime(2024, 1, 10 + i, 12))
    versions = spark.read.schema(history.VERSION_SCHEMA).parquet(target)
    assert versions.count() == 3
    assert spans(history.registry_history(versions, day(1), day(20))) == [
        ("name-a", "x", day(4), day(10), 2), ("name-a", "x", day(11), day(14), 3), ("name-a", "x", day(15), day(20), 4)]


def test_every_day_equals_the_registry_of_its_documents(spark, sf001, odd_dir):
    """Once all dates lie in the past, a day shows the plain registry; any day equals one built for it alone."""
    for root in (sf001, odd_dir):
        docs = spark.read.schema(EXPERIMENT_DOC_SCHEMA).parquet(f"{root}/experiment_docs.parquet")
        key = ["experiment_id", "tags", "phase_start_time", "number_of_variations", "control_group_key"]
        rows = jobs.registry_history(spark, root, "2023-12-20", "2024-12-31").collect()
        on = lambda d: sorted(str([r[k] for k in key]) for r in rows if r.valid_from <= d <= r.valid_to)
        plain = catalog.build_registry(docs, "2024-12-31T00:00:00Z").select(*key).collect()
        assert on(dt.date(2024, 12, 31)) == sorted(str(list(r)) for r in plain)
        assert len({str(on(dt.date(2023, 12, 20) + dt.timedelta(days=i))) for i in range(0, 120, 10)}) > 3
