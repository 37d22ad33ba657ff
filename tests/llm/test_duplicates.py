"""Exact, near and embedding duplicates against brute force."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

from armada.llm import components, embedding_dedup, exact_dedup, simhash
from tests.llm.rows import documents, empty, texts


def groups(n: int, pairs) -> list[int]:
    """Smallest member of everyone's group, by plain union."""
    root = list(range(n))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return [find(i) for i in range(n)]


def test_longest_original_of_equal_texts_stays(spark):
    rows = exact_dedup.exact_duplicates(documents(spark), salts=4).collect()
    assert len(rows) == len(texts()) + 2
    bare = ["".join((t or "").translate({ord(c): None for c in " \t\n\x0b\x0c\r"})) for t in texts()]
    given = [*range(len(bare)), 3, len(bare) - 4]
    for r in rows:
        same = [i for i in given if bare[i] == bare[r.doc_id]]
        assert (r.keep_id, r.group_size) == (min(same, key=lambda i: (-len(texts()[i] or ""), i)), len(same))
        assert r.kept == (r.keep_id == r.doc_id)
    assert exact_dedup.exact_duplicates(empty(spark)).count() == 0


def test_missing_id_loses_ties(spark):
    rows = exact_dedup.exact_duplicates(spark.createDataFrame([(None, "ab"), (7, "ab"), (None, "only")], "doc_id long, text string"))
    assert sorted((str(r.doc_id), str(r.keep_id), r.kept) for r in rows.collect()) == [("7", "7", True), ("None", "7", False), ("None", "None", True)]


def plain_simhash(text: str, k: int) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).replace("\x0b", " ").replace("\x0c", " ")
    words = [w for w in words.replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if w]
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("bits", [4, 14])
def test_simhash_groups_equal_brute_force(spark, bits):
    given = [t or "" for t in texts()]
    prints = [plain_simhash(t, 4) for t in given]
    pairs = [(i, j) for i in range(len(given)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= bits]
    want = groups(len(given), pairs)
    got = simhash.near_duplicates(documents(spark), 4, bits).collect()
    assert len(got) == len(given) + 2
    assert all((r.fingerprint, r.component_id) == (f"{prints[r.doc_id]:016x}", want[r.doc_id]) for r in got)
    assert simhash.near_duplicates(empty(spark)).count() == 0


def test_crowded_and_reached_shards_lose_no_link(spark):
    """Random centres with neighbours a few bits away, over many small shards and blocks."""
    draw = np.random.default_rng(1)
    centres = draw.integers(0, 2**64, 300, np.uint64)
    flips = [np.bitwise_or.reduce(np.uint64(1) << draw.integers(0, 64, draw.integers(1, 5)).astype(np.uint64)) for _ in range(900)]
    prints = np.unique(np.concatenate([centres, np.repeat(centres, 3) ^ np.array(flips)]))
    draw.shuffle(prints)
    near = np.argwhere(np.bitwise_count(prints[:, None] ^ prints) <= 4)
    df = spark.createDataFrame([(int(p), i) for i, p in enumerate(prints.view(np.int64))], "fingerprint long, id long")
    edges = simhash.link_near(df, 4, shard_rows=64, sample_rows=200).collect()
    assert groups(len(prints), [(e.a, e.b) for e in edges]) == groups(len(prints), near.tolist())


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(50, 90)] + [(200, 200), (7, 6)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys([*range(50, 90), 100], 50)}


@pytest.mark.parametrize("unit_rows", [8192, 150])
def test_embedding_links_equal_brute_force(spark, unit_rows):
    """Vectors made up for the test: loose ones, tight groups, copies and unusable ones."""
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(12, 16))
    v = np.concatenate([draw.normal(size=(300, 16)), np.repeat(centres, 15, axis=0) + draw.normal(size=(180, 16)) * 0.12, np.repeat(centres[:2], 30, axis=0)])
    label = np.arange(len(v)) % 2
    label[300:] = 1
    rows = [(i, x.tolist(), int(k), "x") for i, (x, k) in enumerate(zip(v.astype(np.float32), label, strict=True))]
    n = len(rows)
    rows += [(n, None, 1, "x"), (n + 1, [0.0] * 16, 1, "x"), (n + 2, [float("nan")] * 16, 1, "x"), (n + 3, rows[400][1], None, "x"),
             (n + 4, [None, *rows[400][1][1:]], 1, "x"), (n + 5, [], 1, "x")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, cells string")
    u = np.array([r[1] for r in rows[:n]], float)
    u /= np.linalg.norm(u, axis=1)[:, None]
    near = (u @ u.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    want = groups(n, np.argwhere(near).tolist())
    got = {r.vec_id: r for r in embedding_dedup.near_embeddings(df, unit_rows=unit_rows).collect()}
    assert len(got) == len(rows)
    found = np.array([got[i].n_links for i in range(n)])
    assert (found <= near.sum(axis=1)).all() and found.sum() >= 0.99 * near.sum()
    assert np.mean([got[i].component_id == want[i] for i in range(n)]) >= 0.99
    assert all(got[i].n_links == 0 and got[i].kept for i in range(n, len(rows)))
    assert embedding_dedup.near_embeddings(df.limit(0)).count() == 0


def test_close_embeddings_meet_in_a_crowded_label(spark):
    """Vectors made up for the test: pairs just above the threshold, all around one centre, over about 140 pivots."""
    draw = np.random.default_rng(3)
    unit = lambda x: x / np.linalg.norm(x, axis=1)[:, None]
    one = unit(np.eye(1, 32) * 1.4 + unit(draw.normal(size=(1500, 32))))
    aside = draw.normal(size=one.shape)
    aside = unit(aside - (aside * one).sum(axis=1)[:, None] * one)
    v = np.concatenate([one, 0.94 * one + (1 - 0.94 ** 2) ** 0.5 * aside])
    near = (v @ v.T >= 0.93).sum(axis=1) - 1
    df = spark.createDataFrame([(i, x.tolist(), 1) for i, x in enumerate(v)], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r.n_links for r in embedding_dedup.near_embeddings(df, unit_rows=64).collect()}
    assert all(found[i] <= n for i, n in enumerate(near)) and sum(found.values()) >= 0.99 * near.sum()


def test_two_texts_under_one_number_keep_their_groups(spark):
    """Texts made up for the test; number 5 stands for two of them."""
    first, second = " ".join(f"alpha{i}" for i in range(80)), " ".join(f"beta{i}" for i in range(80))
    rows = [(5, first), (5, second), (7, first), (3, second), (None, "no number"), (9, "another")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    groups = sorted((str(r.doc_id), str(r.component_id)) for r in got)
    assert groups == [("3", "3"), ("5", "3"), ("5", "5"), ("7", "5"), ("9", "9"), ("None", "None")]
