"""Tag analysis jobs: tagged bots against matched comparison bots, clusters and distributions.

Behaviour features are stored under a path that names their parameters (tag,
date, bot set), so later jobs with the same parameters reuse them instead of
rescanning the event logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from armada import sinks
from armada.operators import content as con
from armada.plans import params
from armada.plans.params import slug
from armada.sources.tables import Tables


def _tag(spark, tag):
    return params.setting(spark, "armada.item.tag", tag)


def items_with_tag(spark: SparkSession, root: str, tag: str | None = None) -> DataFrame:
    return con.items_with_tag(Tables(spark, root).bot_catalog, _tag(spark, tag))


def comparison_items(spark: SparkSession, root: str, tag: str | None = None,
                     exclusive: bool = True) -> DataFrame:
    return con.comparison_items(Tables(spark, root).bot_catalog, _tag(spark, tag), exclusive)


def _bots(spark, root, tag, group: str) -> DataFrame:
    if group == "tagged":
        return items_with_tag(spark, root, tag)
    return comparison_items(spark, root, tag)


def item_behaviour(spark: SparkSession, root: str, tag: str | None = None, after=None,
                   group: str = "tagged") -> DataFrame:
    t = Tables(spark, root)
    return con.item_behaviour(_bots(spark, root, tag, group), t.ui_event_log, t.chat_send_log,
                              params.after_date(spark, after))


def stored_behaviour(spark: SparkSession, root: str, tag: str | None = None, after=None,
                     group: str = "tagged") -> DataFrame:
    """item_behaviour, stored once per (tables, tag, date, group) and reused when present."""
    tag, after = _tag(spark, tag), params.after_date(spark, after)
    path = (f"{params.output_root(spark)}/item_behaviour/root={slug(root)}/tag={slug(tag)}"
            f"/after={after.isoformat()}/group={group}")
    return sinks.materialize(item_behaviour(spark, root, tag, after, group), path)


def item_features(spark: SparkSession, root: str, tag: str | None = None, after=None,
                  group: str = "tagged") -> DataFrame:
    return con.item_features(stored_behaviour(spark, root, tag, after, group))


def sample_items(spark: SparkSession, root: str, n: int = 8000, seed: int = 42,
                 tag: str | None = None, after=None) -> DataFrame:
    """A reproducible sample of the comparison bots' feature rows."""
    return con.sample_items(item_features(spark, root, tag, after, "comparison"), n, seed)


def matched_sample(spark: SparkSession, root: str, tag: str | None = None, after=None,
                   bins: int = 5, seed: int = 42) -> DataFrame:
    target = stored_behaviour(spark, root, tag, after, "tagged")
    pool = stored_behaviour(spark, root, tag, after, "comparison")
    return con.matched_sample(target, pool, bins, seed)


def groups(spark: SparkSession, root: str, tag: str | None = None, after=None) -> DataFrame:
    """Feature rows labelled 'tagged' (bots with the tag) and 'other' (the matched sample)."""
    tagged = item_features(spark, root, tag, after, "tagged")
    matched = matched_sample(spark, root, tag, after).select("bot_id")
    other = item_features(spark, root, tag, after, "comparison").join(matched, "bot_id", "left_semi")
    return con.labelled_groups(tagged, other)


def standardized_features(spark: SparkSession, root: str, tag: str | None = None, after=None) -> DataFrame:
    return con.standardized_features(item_features(spark, root, tag, after, "tagged"))


def cluster_items(spark: SparkSession, root: str, tag: str | None = None, after=None) -> DataFrame:
    return con.cluster_items(standardized_features(spark, root, tag, after))


def project_items(spark: SparkSession, root: str, tag: str | None = None, after=None) -> DataFrame:
    return con.project_items(standardized_features(spark, root, tag, after))


def cluster_examples(spark: SparkSession, root: str, tag: str | None = None, after=None) -> DataFrame:
    std = standardized_features(spark, root, tag, after)
    return con.cluster_examples(con.cluster_items(std), std, Tables(spark, root).bot_catalog)


def distribution_summary(spark: SparkSession, root: str, tag: str | None = None, after=None) -> DataFrame:
    return con.distribution_summary(groups(spark, root, tag, after))


def density_table(spark: SparkSession, root: str, tag: str | None = None, after=None,
                  grid: int = 100) -> DataFrame:
    return con.density_table(groups(spark, root, tag, after), grid)


def tagged_vs_matched_test(spark: SparkSession, root: str, tag: str | None = None, after=None,
                           publish_to: str | None = None) -> DataFrame:
    """The Welch comparison, published together with the cluster and distribution summaries."""
    tag = _tag(spark, tag)
    test = con.welch_test(groups(spark, root, tag, after))
    out = publish_to or f"{params.output_root(spark)}/tag_analysis/tag={slug(tag)}"
    test.write.mode("overwrite").parquet(f"{out}/comparison")
    cluster_items(spark, root, tag, after).write.mode("overwrite").parquet(f"{out}/clusters")
    distribution_summary(spark, root, tag, after).write.mode("overwrite").parquet(f"{out}/distribution")
    return spark.read.parquet(f"{out}/comparison")


def embed_titles(spark: SparkSession, root: str, encoder=None, dim: int = 64) -> DataFrame:
    """Mean token vector of every bot title, from the caller's language model, else from vectors learnt over the catalog."""
    catalog = Tables(spark, root).bot_catalog
    if encoder:
        return con.embed_text(catalog, "title", encoder, dim)
    return con.embed_by_tokens(catalog, "title", con.token_vectors(catalog, "title", dim), dim)
