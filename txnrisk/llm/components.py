"""Connected components of a link table, by star contraction on Spark."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.session import materialize


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``root`` for each linked node but the roots; a root is its component's smallest node.

    ``links`` has whole numbers in ``a`` and ``b``. In turns, every node's larger
    neighbours and then its smaller ones are tied to its smallest neighbour, until
    only stars are left. That takes about as many rounds as the logarithm of the
    longest chain, and each round is written once, so a lost executor costs no
    earlier round. Links stay in Spark throughout.
    """
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node > root").distinct()
    links, before = materialize(links, "links"), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == before or not state[0]:
            return links
        before = state
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        larger = both.join(least, "node").where("root > node").select(
            F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").where("root > least").select(
            F.col("root").alias("node"), F.col("least").alias("root"))
        links = materialize(smaller.unionByName(least.withColumnRenamed("least", "root")).distinct(), "links")


def roots_of(linked: np.ndarray) -> np.ndarray:
    """Smallest member of each row's component in a symmetric boolean matrix."""
    n = len(linked)
    root = np.arange(n)
    while n:
        near = np.minimum(root, np.where(linked, root, n).min(axis=1))
        near = near[near]
        if (near == root).all():
            break
        root = near
    return root


def tie(root: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
    """Join the trees of each pair ``x``, ``y`` in ``root``, in place; roots are smallest members."""
    while True:
        a, b = root[x], root[y]
        apart = a != b
        if not apart.any():
            return
        np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (root[root] != root).any():
            root[:] = root[root]
