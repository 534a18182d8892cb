"""Connected components of an edge list, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecadence.storage import checkpoint_root


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Label every node of ``edges`` with the smallest node it can reach.

    Returns one row (node, component) per node with at least one edge to
    another node. Rows with a null end and edges from a node to itself say
    nothing about connections and are skipped, as are repeats.

    Each round hangs a node's larger neighbours on its smallest one (large
    star), then its smaller neighbours likewise (small star). The distance to
    the smallest node shrinks by a factor each round, so a chain of n nodes
    needs about log n rounds, and the loop ends when no edge moves. Nothing is
    gathered per node: minima are aggregated before the shuffle and joined
    back, and Spark splits the join where one node has very many edges.
    """
    checkpoint_root(edges.sparkSession)
    x, y = F.col(a), F.col(b)
    stars = (edges.where(x.isNotNull() & y.isNotNull() & (x != y))
                  .select(F.greatest(x, y).alias("node"), F.least(x, y).alias("near"))
                  .distinct().checkpoint())
    seen = _checksum(stars)
    while seen[0]:
        stars = _small_star(_large_star(stars)).checkpoint()
        now = _checksum(stars)
        if now == seen:
            break
        seen = now
    roots = stars.select(F.col("near").alias("node")).distinct()
    return (stars.select("node", F.col("near").alias("component"))
                 .unionByName(roots.select("node", F.col("node").alias("component"))))


def _checksum(stars: DataFrame) -> tuple:
    """Row count and two order-free hashes of the distinct edges; equal for equal sets of any size."""
    return tuple(stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "near")),
                           F.bit_xor(F.xxhash64("near", "node"))).first())


def _large_star(stars: DataFrame) -> DataFrame:
    both = stars.unionByName(stars.select(F.col("near").alias("node"), F.col("node").alias("near")))
    low = both.groupBy("node").agg(F.min("near").alias("low"))
    return (both.join(low, "node").where(F.col("near") > F.col("node"))
                .select(F.col("near").alias("node"), F.least("node", "low").alias("near")).distinct())


def _small_star(stars: DataFrame) -> DataFrame:
    low = stars.groupBy("node").agg(F.min("near").alias("low"))
    moved = (stars.join(low, "node").where(F.col("near") != F.col("low"))
                  .select(F.col("near").alias("node"), F.col("low").alias("near")))
    return moved.unionByName(low.select("node", F.col("low").alias("near"))).distinct()
