"""Groups of linked documents, inside one task and over the whole cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armada.llm.store import drop_folder, new_folder, stored


class Forest:
    """Union of numbered nodes of one task; ``root[i]`` is the smallest node linked with ``i``."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.root[a], self.root[b]
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(up := self.root[self.root], self.root):
                self.root = up


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``, longs); a component is named by its smallest node.

    Each round, every node joins its lowest neighbour in a random order, and the joined nodes become
    one. Chains and stars alike shrink by a constant factor a round. Rounds are written to the shared
    folder and read back, which also leaves Spark free to split the rows of a node with many links.
    """
    spark, base = edges.sparkSession, new_folder(edges.sparkSession, "components")
    real = edges.where("a != b")
    # A hash of one long is a permutation of the longs: nodes stay distinct, their order becomes random.
    links = stored(real.select(F.xxhash64("a").alias("u"), F.xxhash64("b").alias("v"))
                   .union(real.select(F.xxhash64("b"), F.xxhash64("a"))).distinct(), f"{base}/links-0")
    labels = stored(real.select(F.col("a").alias("node")).union(real.select("b")).distinct()
                    .withColumn("u", F.xxhash64("node")), f"{base}/labels-0")
    k = 0
    while not links.isEmpty():
        k += 1
        parent = stored(links.groupBy("u").agg(F.min("v").alias("v")).select("u", F.least("u", "v").alias("p")), f"{base}/parent-{k}")
        new_links = stored(links.join(parent, "u").select(F.col("p").alias("pu"), F.col("v").alias("u"))
                           .join(parent, "u").where("pu != p").select(F.col("pu").alias("u"), F.col("p").alias("v")).distinct(),
                           f"{base}/links-{k}")
        new_labels = stored(labels.join(parent, "u", "left").select("node", F.coalesce("p", "u").alias("u")), f"{base}/labels-{k}")
        for old in (f"links-{k - 1}", f"labels-{k - 1}", f"parent-{k}"):
            drop_folder(spark, f"{base}/{old}")
        links, labels = new_links, new_labels
    names = stored(labels.groupBy("u").agg(F.min("node").alias("component")), f"{base}/names")
    return labels.join(names, "u").select("node", "component")
