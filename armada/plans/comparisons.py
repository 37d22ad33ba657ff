"""Jobs that compare arms by one row per user, and keep what they find in named tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armada import sinks
from armada.operators import comparisons, uplift
from armada.operators.experiments import Studies, row_windows
from armada.plans import catalog, params
from armada.sources.tables import Tables


def user_experiment_wide(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Every assigned user of every registry experiment, stored under ``user_experiment_wide``.

    An experiment's earlier rows are replaced; those of experiments outside the registry stay.
    """
    registry = catalog.registry(spark, root, as_of)
    wide = comparisons.user_experiment_wide(Tables(spark, root), Studies.of(row_windows(registry)))
    target, owned = f"{params.output_root(spark)}/user_experiment_wide", registry.select("experiment_id").distinct()
    sinks.replace_partitions(wide, target, owned, ["experiment_id"])
    return sinks.read_report(spark, target, schema=wide.schema).select(*wide.columns).join(owned, "experiment_id", "left_semi")


def experiment_scorecard(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """All core metrics of every registry experiment against control, stored under ``experiment_scorecard``."""
    card = comparisons.scorecard(user_experiment_wide(spark, root, as_of), catalog.registry(spark, root, as_of))
    target = f"{params.output_root(spark)}/experiment_scorecard"
    sinks.replace_table(card, target)
    return spark.read.schema(card.schema).parquet(target)


def pre_period_adjusted_comparison(spark: SparkSession, root: str, experiment=None, start=None, end=None, control=None,
                                   days: int = 14) -> DataFrame:
    """Treatment arms against control, corrected by what users did in the ``days`` before the experiment."""
    return comparisons.pre_period_adjusted(Tables(spark, root), params.study(spark, experiment, start, end, control), days)


def daily_result_history(spark: SparkSession, root: str, experiment=None, start=None, end=None, control=None) -> DataFrame:
    """The experiment's result at the end of each day; days stored by an earlier run stay as they were.

    Each folder of tables, window and control arm has a history of its own.
    """
    t, study = Tables(spark, root), params.study(spark, experiment, start, end, control)
    own = params.slug(f"{root}_{study.start.isoformat()}_{study.end.isoformat()}_{study.control}")
    target = f"{params.output_root(spark)}/daily_result_history/{own}"
    results = comparisons.daily_results(t.assignment_log, t.purchase_log, study)
    sinks.append_new_days(results, target, study.experiment, "day")
    schema = results.withColumn("experiment_id", F.lit(study.experiment)).schema
    return sinks.read_report(spark, target, study.experiment, schema).select(*results.columns)


def uplift_model(spark: SparkSession, root: str, treatment: str = "1", **kw) -> DataFrame:
    """Chance of return on the next day under control and treatment for every user of both arms."""
    t, s = Tables(spark, root), params.study(spark, **kw)
    users = uplift.users_before_assignment(t.assignment_log, t.user_first_visit, t.user_active_day, t.chat_send_log, t.purchase_log, s, treatment)
    return uplift.uplift_model(users, s.control, treatment)
