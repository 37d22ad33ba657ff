"""Content analysis on invented feature rows: scaling, planted clusters, matching, box plots and densities."""

from __future__ import annotations

import numpy as np
import pytest

from armada.operators import content as con

FEATURE_SCHEMA = "bot_id long, click_rate double, chat_rate double, chat_depth double, conv_per_user double"


def planted(spark, per=30, seed=0):
    rng = np.random.default_rng(seed)
    centres = np.array([[0, 0, 0, 0], [6, 6, 0, 0], [0, 6, 6, 6]], dtype=float)
    rows = []
    for c, centre in enumerate(centres):
        for i in range(per):
            v = centre + rng.normal(0, 0.3, 4)
            rows.append((c * 1000 + i, *map(float, v)))
    return spark.createDataFrame(rows, FEATURE_SCHEMA)


def test_standardized_features(spark):
    rows = [(i, float(i), 1.0, float(i % 3), float(i * i % 7)) for i in range(40)] + [(99, 500.0, 1.0, 1.0, 1.0)]
    out = con.standardized_features(spark.createDataFrame(rows, FEATURE_SCHEMA)).toPandas()
    assert 99 not in set(out["bot_id"])  # the outlier is dropped
    for f in con.FEATURES:
        assert abs(out[f].mean()) < 1e-9
        assert out[f].std(ddof=0) == pytest.approx(1.0 if f != "chat_rate" else 0.0, abs=1e-9)


def test_cluster_items_recovers_planted_groups(spark):
    out = con.cluster_items(planted(spark)).toPandas()
    assert set(out["k"]) == {3}
    labels = out.assign(group=out["bot_id"] // 1000).groupby("group")["cluster"].nunique()
    assert (labels == 1).all()
    assert out.groupby("cluster")["bot_id"].count().tolist() == [30, 30, 30]


def test_project_items_sign_and_variance(spark):
    df = planted(spark)
    out = con.project_items(df).toPandas()
    x = df.toPandas()[con.FEATURES].to_numpy()
    x = x - x.mean(axis=0)
    top = np.sort(np.linalg.eigvalsh(np.cov(x.T, ddof=1)))[::-1][:2]
    assert out["pc1"].var(ddof=1) == pytest.approx(top[0], rel=1e-6)
    assert out["pc2"].var(ddof=1) == pytest.approx(top[1], rel=1e-6)


def test_matched_sample_bin_counts(spark):
    target = spark.createDataFrame([(i, i % 10) for i in range(50)], "bot_id long, clicks long")
    pool = spark.createDataFrame([(1000 + i, (i * 7) % 23) for i in range(300)], "bot_id long, clicks long")
    t = con.assign_bins(target, con.click_bin_edges(target)).groupBy("bin").count().toPandas()
    m = con.matched_sample(target, pool).groupBy("bin").count().toPandas()
    p = con.assign_bins(pool, con.click_bin_edges(target)).groupBy("bin").count().toPandas()
    want = {b: min(n, int(p.set_index("bin")["count"].get(b, 0))) for b, n in zip(t["bin"], t["count"])}
    assert dict(zip(m["bin"], m["count"])) == {b: n for b, n in want.items() if n > 0}


def test_sample_items_reproducible(spark):
    pool = spark.createDataFrame([(i, 0.1, 0.2, 0.3, 0.4) for i in range(100)], FEATURE_SCHEMA)
    a = sorted(r[0] for r in con.sample_items(pool, 30, 42).collect())
    b = sorted(r[0] for r in con.sample_items(pool, 30, 42).collect())
    assert a == b and len(set(a)) == 30
    assert con.sample_items(pool, 500, 1).count() == 100


def test_distribution_and_density(spark):
    rng = np.random.default_rng(5)
    vals = np.concatenate([rng.normal(0, 1, 50), [8.0, -9.0]])
    tagged = spark.createDataFrame([(i, float(v), 0.0, 0.0, 0.0) for i, v in enumerate(vals)], FEATURE_SCHEMA)
    other = spark.createDataFrame([(100 + i, float(v), 0.0, 0.0, 0.0) for i, v in enumerate(vals[:20])],
                                  FEATURE_SCHEMA)
    groups = con.labelled_groups(tagged, other)
    box = {(r["group_name"], r["metric"]): r for r in con.distribution_summary(groups).collect()}
    q1, med, q3 = np.percentile(vals, [25, 50, 75])
    r = box[("tagged", "click_rate")]
    assert (r["q1"], r["median"], r["q3"]) == pytest.approx((q1, med, q3))
    inside = vals[(vals >= q1 - 1.5 * (q3 - q1)) & (vals <= q3 + 1.5 * (q3 - q1))]
    assert r["whisker_low"] == pytest.approx(inside.min()) and r["outliers"] == len(vals) - len(inside)
    dens = con.density_table(groups, grid=11).filter("group_name = 'tagged' AND metric = 'click_rate'").toPandas()
    h = vals.std(ddof=1) * len(vals) ** -0.2
    xs = np.linspace(vals.min(), vals.max(), 11)
    want = [np.mean(np.exp(-0.5 * ((x - vals) / h) ** 2) / (h * np.sqrt(2 * np.pi))) for x in xs]
    got = dens.sort_values("x")["density"].to_numpy()
    assert got == pytest.approx(want, rel=1e-9)
    assert con.density_table(groups).filter("metric = 'chat_rate'").count() == 0  # h = 0 gives no rows


def test_euclidean_silhouette_chooses_the_number_of_clusters(spark):
    """Points made up for the test; the silhouette is computed over all pairs."""
    draw = np.random.default_rng(5)
    centres = np.array([[0, 0, 0, 0], [6, 0, 0, 0], [0, 7, 0, 0], [0, 0, 8, 0]])
    points = np.concatenate([c + draw.standard_normal((n, 4)) for c, n in zip(centres, (40, 30, 20, 1), strict=True)])
    rows = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(points)], ["bot_id", *con.FEATURES])

    def brute(labels):
        apart = np.linalg.norm(points[:, None] - points[None], axis=2)
        out = []
        for i, own in enumerate(labels):
            if (labels == own).sum() == 1:
                out.append(0.0)
                continue
            a = apart[i][labels == own].sum() / ((labels == own).sum() - 1)
            b = min(apart[i][labels == c].mean() for c in set(labels) if c != own)
            out.append((b - a) / max(a, b))
        return np.mean(out)

    two, four = np.arange(len(points)) % 2, np.repeat([0, 1, 2, 3], (40, 30, 20, 1))
    frame = spark.createDataFrame([(i, *map(float, p), int(two[i]), int(four[i])) for i, p in enumerate(points)],
                                  ["bot_id", *con.FEATURES, "k2", "k4"])
    got = con.mean_silhouettes(frame, {2: "k2", 4: "k4"}, block_rows=20)
    assert got == pytest.approx({2: brute(two), 4: brute(four)})
    clusters = con.cluster_items(rows).orderBy("bot_id").collect()
    assert clusters[0].k in (3, 4) and len({r.cluster for r in clusters[:40]}) == 1
    scores = {}
    for k in range(2, 7):
        own = con.cluster_items(rows, ks=[k]).orderBy("bot_id").collect()
        scores[k] = brute(np.array([r.cluster for r in own]))
    assert clusters[0].k == max(scores, key=scores.get)
    same = spark.createDataFrame([(i, 1.0, 1.0, 1.0, 1.0) for i in range(5)], ["bot_id", *con.FEATURES])
    assert {(r.cluster, r.k) for r in con.cluster_items(same).collect()} == {(0, 1)}


def test_titles_that_share_tags_lie_closer(spark):
    """A catalog made up for the test: each topic has tags and words of its own, and all share some words."""
    draw = np.random.default_rng(8)
    topics = {"Space": "rocket star orbit planet comet moon", "Food": "bread soup spice oven honey salt", "Sea": "wave harbor tide sail anchor reef"}
    rows, topic = [], []
    for i in range(240):
        tag = list(topics)[i % 3]
        words = [*draw.choice(topics[tag].split(), 2), *draw.choice(["the", "my", "great", "little"], 2)]
        rows.append((i, " ".join(draw.permutation(words)).title(), [tag, "Chat"]))
        topic.append(i % 3)
    rows += [(900, "", ["Sea"]), (901, "★ Rocket", None), (902, "long " * 3000, [])]
    catalog = spark.createDataFrame(rows, "bot_id long, title string, tags array<string>")
    got = {r.bot_id: np.array(r.embedding) for r in con.embed_by_tokens(catalog, "title", con.token_vectors(catalog)).collect()}
    assert len(got) == len(rows) and not got[900].any() and all(len(v) == 64 for v in got.values())
    unit = np.stack([got[i] / np.linalg.norm(got[i]) for i in range(240)])
    near, same = unit @ unit.T, np.equal.outer(topic, topic)
    np.fill_diagonal(same, False)
    other = ~np.equal.outer(topic, topic)
    assert near[same].mean() > near[other].mean() + 0.2
    nearest = np.argmax(np.where(np.eye(240, dtype=bool), -1, near), axis=1)
    assert np.mean(np.array(topic)[nearest] == topic) > 0.95


def test_titles_by_the_callers_encoder(spark):
    catalog = spark.createDataFrame([(1, "Ab c!", None), (2, None, None)], "bot_id long, title string, tags array<string>")
    lengths = lambda lists: [np.array([[len(t), 1.0] for t in tokens]).reshape(-1, 2) for tokens in lists]
    got = {r.bot_id: list(r.embedding) for r in con.embed_text(catalog, "title", lengths, dim=2).collect()}
    assert got == {1: pytest.approx([4 / 3, 1.0]), 2: [0.0, 0.0]}
