"""Jobs that check the assignment log before any metric is read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from armada import sinks
from armada.operators import assignments
from armada.plans import params
from armada.sources.tables import Tables


def srm_check(spark: SparkSession, root: str, as_of=None, alpha: float = 0.001) -> DataFrame:
    """Assigned users per arm against the planned traffic split of every experiment document."""
    t = Tables(spark, root)
    return assignments.srm_check(t.experiment_docs, t.traffic_splits, t.assignment_log, params.as_of(spark, as_of), alpha)


def experiment_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Users shared by every two experiments, and a test of independent assignment."""
    return assignments.experiment_overlap(Tables(spark, root).assignment_log)


def assignment_audit(spark: SparkSession, root: str) -> DataFrame:
    """Store sound assignments and faulty ones apart, and count both per experiment and status."""
    t, out = Tables(spark, root), f"{params.output_root(spark)}/assignments"
    with sinks.evaluated_once(assignments.audited_assignments(t.assignment_log, t.experiment_docs)) as rows:
        sinks.replace_table(rows.filter("status = 'valid'"), f"{out}/valid")
        sinks.replace_table(rows.filter("status != 'valid'"), f"{out}/faulty")
        schema = rows.schema
    stored = spark.read.schema(schema)
    return assignments.audit_counts(stored.parquet(f"{out}/valid").union(stored.parquet(f"{out}/faulty")))
