"""Content analysis: compare bots carrying a tag with matched other bots, and cluster the tagged ones.

The bot catalog is a bounded dimension (it stops growing at its full size), so
Spark broadcasts bot sets built from it.  Behaviour counts come from the event
logs, which are scanned once per log, semi-joined with the bot set and
aggregated per bot.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armada.functions import stats
from armada.functions.columns import guarded_ratio

FEATURES = ["click_rate", "chat_rate", "chat_depth", "conv_per_user"]
BEHAVIOUR = ["clicks", "click_users", "shows", "chats", "chat_users", "conversations", "follows"]
# |z| at or above which a bot counts as an outlier before clustering.
OUTLIER_Z = 3.0


def items_with_tag(catalog: DataFrame, tag: str) -> DataFrame:
    """Bots whose tag list contains ``tag`` exactly (case and spaces kept)."""
    return catalog.filter(F.array_contains("tags", F.lit(tag))).select("bot_id", "title")


def comparison_items(catalog: DataFrame, tag: str, exclusive: bool = True) -> DataFrame:
    """Bots with at least one tag other than ``tag``; with ``exclusive``, bots carrying ``tag`` are removed."""
    other = F.exists("tags", lambda t: t != F.lit(tag))
    cond = F.coalesce(other, F.lit(False))
    if exclusive:
        cond = cond & ~F.coalesce(F.array_contains("tags", F.lit(tag)), F.lit(False))
    return catalog.filter(cond).select("bot_id", "title")


def item_behaviour(bots: DataFrame, ui_events: DataFrame, chat_sends: DataFrame, after) -> DataFrame:
    """Per bot in ``bots``: views, viewers, shows, chats, chatters, conversations and follows after a date."""
    ids = bots.select("bot_id").distinct()
    ui = (ui_events.filter((F.col("event_date") > F.lit(after))
                           & F.col("event_name").isin("bot_view", "card_show", "bot_follow"))
          .select("bot_id", "event_name", "event_id", "user_id").join(ids, "bot_id", "left_semi"))
    is_view, is_show, is_follow = (F.col("event_name") == n for n in ("bot_view", "card_show", "bot_follow"))
    ui_counts = ui.groupBy("bot_id").agg(
        F.count_distinct(F.when(is_view, F.col("event_id"))).alias("clicks"),
        F.count_distinct(F.when(is_view, F.col("user_id"))).alias("click_users"),
        F.count_distinct(F.when(is_show, F.col("event_id"))).alias("shows"),
        F.count_distinct(F.when(is_follow, F.col("event_id"))).alias("follows"))
    chats = (chat_sends.filter(F.col("event_date") > F.lit(after))
             .select("bot_id", "event_id", "user_id", "conversation_id").join(ids, "bot_id", "left_semi")
             .groupBy("bot_id").agg(F.count_distinct("event_id").alias("chats"),
                                    F.count_distinct("user_id").alias("chat_users"),
                                    F.count_distinct("conversation_id").alias("conversations")))
    out = bots.select("bot_id").distinct().join(ui_counts, "bot_id", "left").join(chats, "bot_id", "left")
    return out.select("bot_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in BEHAVIOUR])


def item_features(behaviour: DataFrame) -> DataFrame:
    """Four behaviour ratios per bot; a zero denominator is read as 1."""
    return behaviour.select(
        "bot_id",
        guarded_ratio("clicks", "shows").alias("click_rate"),
        guarded_ratio("chat_users", "click_users").alias("chat_rate"),
        guarded_ratio("chats", "chat_users").alias("chat_depth"),
        guarded_ratio("conversations", "chat_users").alias("conv_per_user"))


def _hash_order(seed: int, key: str = "bot_id") -> F.Column:
    return F.xxhash64(F.lit(seed), F.col(key))


def sample_items(pool: DataFrame, n: int = 8000, seed: int = 42) -> DataFrame:
    """min(n, pool size) distinct pool rows, chosen by a seeded hash order (reproducible)."""
    return pool.dropDuplicates(["bot_id"]).orderBy(_hash_order(seed), "bot_id").limit(n)


def click_bin_edges(target: DataFrame, bins: int = 5) -> F.Column:
    """The target's click quantiles at 0, 1/bins, ..., 1 (linear interpolation), as a scalar array."""
    probs = [i / bins for i in range(bins + 1)]
    return target.select(F.percentile(F.col("clicks").cast("double"), probs)).scalar()


def assign_bins(df: DataFrame, edges: F.Column, bins: int = 5) -> DataFrame:
    """Bin = number of interior edges strictly below the value; values outside go to the end bins."""
    v = F.col("clicks").cast("double")
    below = [F.when(v > edges[i], 1).otherwise(0) for i in range(1, bins)]
    return df.withColumn("bin", reduce(lambda x, y: x + y, below, F.lit(0)).cast("int"))


def matched_sample(target: DataFrame, pool: DataFrame, bins: int = 5, seed: int = 42, size: int | None = None) -> DataFrame:
    """Pool bots drawn to match the target's click distribution over the target's quantile bins.

    Per bin the quota is the target's count there, or an equal share of ``size``, capped by the pool's supply;
    bots are taken in a seeded hash order.
    """
    edges = click_bin_edges(target, bins)
    t = assign_bins(target.select("bot_id", "clicks"), edges, bins)
    share = F.count(F.lit(1)) if size is None else F.lit(size // bins)
    quota = t.groupBy("bin").agg(share.alias("quota"))
    p = assign_bins(pool.select("bot_id", "clicks"), edges, bins)
    rank = F.row_number().over(Window.partitionBy("bin").orderBy(_hash_order(seed), "bot_id"))
    return (p.withColumn("_r", rank).join(F.broadcast(quota), "bin")
            .filter(F.col("_r") <= F.col("quota")).select("bot_id", "bin", "clicks"))


def _long(groups: DataFrame) -> DataFrame:
    """(group_name, metric, value) rows from labelled feature rows."""
    stack = F.explode(F.array(*[F.struct(F.lit(f).alias("metric"), F.col(f).cast("double").alias("value"))
                                for f in FEATURES]))
    return groups.select("group_name", stack.alias("_m")).select("group_name", "_m.metric", "_m.value")


def labelled_groups(tagged: DataFrame, other: DataFrame) -> DataFrame:
    """Feature rows of both groups with a ``group_name`` of 'tagged' or 'other'."""
    return (tagged.select(F.lit("tagged").alias("group_name"), "bot_id", *FEATURES)
            .unionByName(other.select(F.lit("other").alias("group_name"), "bot_id", *FEATURES)))


def welch_test(groups: DataFrame) -> DataFrame:
    """Per metric: both group means, difference, Welch two-sided p (4 places), p < 0.05."""
    long = _long(groups)
    agg = long.groupBy("metric").agg(
        *[F.avg(F.when(F.col("group_name") == g, F.col("value"))).alias(f"m_{g}") for g in ("tagged", "other")],
        *[F.var_samp(F.when(F.col("group_name") == g, F.col("value"))).alias(f"v_{g}") for g in ("tagged", "other")],
        *[F.count(F.when(F.col("group_name") == g, F.col("value"))).alias(f"n_{g}") for g in ("tagged", "other")])
    p = stats.welch_p_value("m_tagged", "v_tagged", "n_tagged", "m_other", "v_other", "n_other")
    out = agg.select("metric", F.col("m_tagged").alias("tagged_mean"), F.col("m_other").alias("other_mean"),
                     (F.col("m_tagged") - F.col("m_other")).alias("difference"),
                     F.round(p, 4).alias("p_value"))
    return out.withColumn("significant", F.col("p_value") < 0.05)


def _scalar_stats(df: DataFrame) -> dict[str, F.Column]:
    """Population mean and sd of each feature as scalar subqueries (merged into one scan by Catalyst)."""
    s = df.agg(*[F.avg(f).alias(f"mean_{f}") for f in FEATURES],
               *[F.stddev_pop(f).alias(f"sd_{f}") for f in FEATURES])
    return {c: s.select(c).scalar() for c in s.columns}


def _z(f: str, st: dict[str, F.Column]) -> F.Column:
    sd = st[f"sd_{f}"]
    return F.when(sd > 0, (F.col(f) - st[f"mean_{f}"]) / sd).otherwise(F.lit(0.0))


def standardized_features(features: DataFrame, z: float = OUTLIER_Z) -> DataFrame:
    """Drop rows with |z| >= ``z`` on any feature, then rescale to zero mean and unit population sd."""
    st = _scalar_stats(features)
    keep = None
    for f in FEATURES:
        c = F.abs(_z(f, st)) < z
        keep = c if keep is None else keep & c
    kept = features.filter(keep)
    st2 = _scalar_stats(kept)
    return kept.select("bot_id", *[_z(f, st2).alias(f) for f in FEATURES])


def _vectors(df: DataFrame) -> DataFrame:
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(df)


def mean_silhouettes(rows: DataFrame, labels: dict[int, str], block_rows: int = 2_048) -> dict[int, float]:
    """The mean Euclidean silhouette of each clustering of ``rows`` (``bot_id``, the features, and a label column per k).

    Rows are compared in pairs of blocks, so a task never holds more than two of them. Each row gets the sum
    of its distances to every cluster of every clustering in one pass. A row alone in its cluster counts 0.
    """
    clusters = [(k, c) for k in labels for c in range(k)]
    sums = [f"s{k}_{c}" for k, c in clusters]
    blocks = -(-rows.count() // block_rows)
    data = rows.select("bot_id", *FEATURES, *labels.values(), F.pmod(F.xxhash64("bot_id"), F.lit(blocks)).alias("block"))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")).alias("other")

    def distances(own: pa.Table, other: pa.Table) -> pa.Table:
        a, b = (np.stack([t.column(f).to_numpy() for f in FEATURES], axis=1) for t in (own, other))
        apart = np.sqrt(((a[:, None] - b[None]) ** 2).sum(axis=2))
        member = np.stack([other.column(labels[k]).to_numpy() == c for k, c in clusters], axis=1)
        return pa.table({"bot_id": own.column("bot_id"), **dict(zip(sums, (apart @ member).T, strict=True))})

    left = data.select("*", every)
    right = data.select("bot_id", *FEATURES, *labels.values(), F.col("block").alias("other"), every.alias("block"))
    total = (left.groupBy("block", "other").cogroup(right.toDF(*right.columns).groupBy("block", "other"))
             .applyInArrow(distances, ", ".join(["bot_id long", *(f"{s} double" for s in sums)]))
             .groupBy("bot_id").agg(*[F.sum(s).alias(s) for s in sums]))
    sizes = data.agg(*[F.count_if(F.col(labels[k]) == c).alias(f"n{k}_{c}") for k, c in clusters]).first()

    def silhouette(k: int) -> F.Column:
        own = F.col(labels[k])
        within = F.coalesce(*[F.when(own == c, F.col(f"s{k}_{c}") / max(sizes[f"n{k}_{c}"] - 1, 1)) for c in range(k)])
        between = F.array_min(F.array(*[F.when(own != c, F.col(f"s{k}_{c}") / sizes[f"n{k}_{c}"]) for c in range(k) if sizes[f"n{k}_{c}"]]))
        alone = own.isin(*[c for c in range(k) if sizes[f"n{k}_{c}"] == 1])
        return F.when(alone, 0.0).otherwise(F.coalesce(F.try_divide(between - within, F.greatest(between, within)), F.lit(0.0)))

    means = total.join(data.select("bot_id", *labels.values()), "bot_id").agg(*[F.avg(silhouette(k)).alias(str(k)) for k in labels]).first()
    return {k: means[str(k)] for k in labels}


def cluster_items(standardized: DataFrame, ks=range(2, 7), seed: int = 42) -> DataFrame:
    """K-means for each k (below the row count); the best mean Euclidean silhouette wins, smallest k on ties.

    Bots that are all alike, or a single one, form cluster 0 with k = 1.

    The feature vectors are cached because every k refits over them.
    """
    from pyspark.ml.clustering import KMeans

    data = _vectors(standardized).select("bot_id", *FEATURES, "features").cache()
    rows = data.count()
    fitted, labels = data, {}
    for k in ks:
        if k >= rows:
            break
        model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol=f"k{k}").fit(data)
        fitted = model.transform(fitted)
        labels[k] = f"k{k}"
    if labels:  # equal rows can't be told apart
        found = fitted.agg(*[F.count_distinct(c).alias(c) for c in labels.values()]).first()
        labels = {k: c for k, c in labels.items() if found[c] > 1}
    if not labels:
        data.unpersist()
        return standardized.select("bot_id", F.lit(0).alias("cluster"), F.lit(1).alias("k"))
    scores = mean_silhouettes(fitted, labels)
    k = min(k for k, score in scores.items() if score >= max(scores.values()) - 1e-12)
    return fitted.select("bot_id", F.col(labels[k]).cast("int").alias("cluster"), F.lit(k).alias("k"))


def project_items(standardized: DataFrame, k: int = 2) -> DataFrame:
    """Projections on the top principal components of the centred features.

    Each component's sign makes its largest-magnitude loading positive.  The
    4 x k loading matrix is a model parameter; the projection is a column expression.
    """
    from pyspark.ml.feature import PCA

    if standardized.isEmpty():
        return standardized.select("bot_id", *[F.lit(0.0).alias(f"pc{j + 1}") for j in range(k)])
    st = _scalar_stats(standardized)
    centred = standardized.select("bot_id", *[(F.col(f) - st[f"mean_{f}"]).alias(f) for f in FEATURES])
    model = PCA(k=k, inputCol="features", outputCol="pcs").fit(_vectors(centred))
    pc = model.pc.toArray()
    cols = []
    for j in range(k):
        load = pc[:, j]
        sign = 1.0 if load[abs(load).argmax()] >= 0 else -1.0
        expr = sum((F.col(f) * float(sign * load[i]) for i, f in enumerate(FEATURES)), F.lit(0.0))
        cols.append(expr.alias(f"pc{j + 1}"))
    return centred.select("bot_id", *cols)


def cluster_examples(clusters: DataFrame, standardized: DataFrame, catalog: DataFrame,
                     n: int = 5) -> DataFrame:
    """Per cluster, the n bots nearest the cluster mean (squared Euclidean, ties by bot_id), with titles."""
    j = clusters.join(standardized, "bot_id")
    centres = j.groupBy("cluster").agg(*[F.avg(f).alias(f"c_{f}") for f in FEATURES])
    d = j.join(F.broadcast(centres), "cluster").withColumn(
        "_d2", sum(((F.col(f) - F.col(f"c_{f}")) ** 2 for f in FEATURES), F.lit(0.0)))
    rank = F.row_number().over(Window.partitionBy("cluster").orderBy("_d2", "bot_id"))
    top = d.withColumn("rank", rank).filter(F.col("rank") <= n)
    return (top.join(catalog.select("bot_id", "title"), "bot_id", "left")
            .select("cluster", F.col("rank").cast("int").alias("rank"), "bot_id", "title"))


def distribution_summary(groups: DataFrame) -> DataFrame:
    """Per (group, metric): quartiles, 1.5 IQR whiskers (extreme values inside the fences) and outlier count."""
    long = _long(groups)
    q = long.groupBy("group_name", "metric").agg(
        F.percentile("value", [0.25, 0.5, 0.75]).alias("_q"))
    q = q.select("group_name", "metric", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                 F.col("_q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    fenced = long.join(F.broadcast(q), ["group_name", "metric"]).withColumn(
        "_in", F.col("value").between(F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr))
    return fenced.groupBy("group_name", "metric", "q1", "median", "q3").agg(
        F.min(F.when(F.col("_in"), F.col("value"))).alias("whisker_low"),
        F.max(F.when(F.col("_in"), F.col("value"))).alias("whisker_high"),
        F.count(F.when(~F.col("_in"), 1)).alias("outliers"))


def density_table(groups: DataFrame, grid: int = 100) -> DataFrame:
    """Gaussian kernel density per (group, metric) on ``grid`` points from min to max, Scott bandwidth.

    The grid (groups x metrics x points) is small and broadcast; each value
    meets every grid point of its own (group, metric) once.
    """
    long = _long(groups)
    st = long.groupBy("group_name", "metric").agg(
        F.min("value").alias("lo"), F.max("value").alias("hi"), F.stddev_samp("value").alias("sd"),
        F.count(F.lit(1)).alias("n"))
    st = st.withColumn("h", F.col("sd") * F.pow(F.col("n").cast("double"), -0.2)).filter(F.col("h") > 0)
    step = F.when(F.lit(grid) > 1, (F.col("hi") - F.col("lo")) / (grid - 1)).otherwise(F.lit(0.0))
    points = st.select("group_name", "metric", "h", "lo", step.alias("step"),
                       F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("i"))
    points = points.select("group_name", "metric", "h", "i", (F.col("lo") + F.col("i") * F.col("step")).alias("x"))
    u = (F.col("x") - F.col("value")) / F.col("h")
    kern = F.exp(-0.5 * u * u) / (F.col("h") * math.sqrt(2.0 * math.pi))
    return (long.join(F.broadcast(points), ["group_name", "metric"])
            .groupBy("group_name", "metric", "i", "x").agg(F.avg(kern).alias("density"))
            .select("group_name", "metric", "x", "density"))


# -- text embedding -----------------------------------------------------------------------

def _tokens(column: str) -> F.Column:
    """Words and single symbols of a text in lower case, in order."""
    return F.regexp_extract_all(F.lower(F.coalesce(column, F.lit(""))), F.lit(r"(?U)(\w+|[^\w\s])"), F.lit(1))


def token_vectors(catalog: DataFrame, column: str = "title", dim: int = 64, window: int = 5) -> DataFrame:
    """``token, vector``: unit vectors learnt from what each token of the catalog's texts occurs with.

    A token's contexts are the tokens at most ``window`` places away and the tags of its item. Each context adds its
    positive pointwise mutual information along a direction drawn from its hash, so tokens with like contexts get like
    vectors, and the table of all pairs is never held.
    """
    items = catalog.select(_tokens(column).alias("tokens"), F.coalesce("tags", F.array().cast("array<string>")).alias("tags"))
    near = lambda i: F.concat(F.slice("tokens", F.greatest(i - window + 1, F.lit(1)), F.least(i, F.lit(window))),
                              F.slice("tokens", i + 2, F.lit(window)))
    tags = F.transform(F.filter("tags", lambda t: t.isNotNull()), lambda t: F.concat(F.lit("tag:"), t))
    pairs = (items.select("tokens", tags.alias("tags"), F.posexplode("tokens").alias("i", "token"))
             .select("token", F.explode(F.concat(near(F.col("i")), "tags")).alias("context"))
             .groupBy("token", "context").agg(F.count(F.lit(1)).alias("n")))
    sums = {c: pairs.groupBy(c).agg(F.sum("n").alias(f"{c}_n")) for c in ("token", "context")}
    total = pairs.agg(F.sum("n").alias("n")).select("n").scalar()
    informed = pairs.join(sums["token"], "token").join(sums["context"], "context").select(
        "token", *[F.xxhash64("context", F.lit(at)).alias(f"h{at}") for at in range(0, dim, 64)],
        F.greatest(F.ln(F.col("n") * total / (F.col("token_n") * F.col("context_n"))), F.lit(0.0)).alias("w"))
    bit = lambda j: F.getbit(f"h{j // 64 * 64}", F.lit(j % 64))
    rows = informed.groupBy("token").agg(F.array(*[F.sum(F.when(bit(j) == 1, F.col("w")).otherwise(-F.col("w"))) for j in range(dim)]).alias("v"))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda acc, x: acc + x * x))
    return rows.withColumn("length", length).select(
        "token", F.transform("v", lambda x: F.coalesce(F.try_divide(x, F.col("length")), F.lit(0.0))).alias("vector"))


def embed_by_tokens(df: DataFrame, column: str, vectors: DataFrame, dim: int = 64, key: str = "bot_id") -> DataFrame:
    """Mean vector of each text's tokens; unknown tokens count nothing, and a text without known ones gets a zero vector."""
    means = (df.select(key, F.explode(_tokens(column)).alias("token")).groupBy(key, "token").agg(F.count(F.lit(1)).alias("n"))
             .join(vectors, "token").groupBy(key)
             .agg(F.array(*[F.sum(F.col("n") * F.col("vector")[j]) / F.sum("n") for j in range(dim)]).alias("embedding")))
    zero = F.array_repeat(F.lit(0.0), dim)
    return df.select(key).join(means, key, "left").select(key, F.coalesce("embedding", zero).cast("array<float>").alias("embedding"))


def embed_text(df: DataFrame, column: str, encoder, dim: int = 64, key: str = "bot_id") -> DataFrame:
    """Mean of the token vectors that ``encoder(token_lists) -> matrices`` gives each text, in Arrow batches on the executors.

    Texts are tokenized whole (Unicode word characters and single symbols);
    an empty text gets a zero vector.
    """
    import regex

    token_re = regex.compile(r"\w+|[^\w\s]", regex.UNICODE)

    @F.pandas_udf("array<float>")
    def _embed(texts: pd.Series) -> pd.Series:
        token_lists = [token_re.findall((t or "").lower()) for t in texts]
        mats = encoder(token_lists)
        return pd.Series([m.mean(axis=0).astype(np.float32).tolist() if len(m) else [0.0] * dim
                          for m in mats])

    return df.select(key, _embed(F.col(column)).alias("embedding"))
