"""Iterative graph algorithms over edge DataFrames.

Each iteration is a join of the current node values with the edges and a
grouped aggregate, so the work is distributed like any other join. Lineage
is cut with reliable ``checkpoint()`` (written to the session's shared
checkpoint folder) every iteration, so a lost executor recomputes one
at most and plans stay shallow. Only one number per check
(the change since the last check) reaches the driver.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanmove.sources.workspace import checkpoint_root

def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    check_every: int = 1,
) -> DataFrame:
    """Weighted PageRank with dangling-node mass spread evenly over all nodes.

    ``nodes`` has ``node``; ``edges`` has ``src, dst, weight`` between listed
    nodes. Returns ``node, rank``; ranks sum to 1. Iterates until the L1
    change over ``check_every`` iterations is below ``tol``, which the damping makes sure of.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("__out"))
    transitions = edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("__out")).alias("__p"))
    transitions = transitions.checkpoint()
    nodes = nodes.checkpoint()
    dangling = nodes.join(out_weight.withColumnRenamed("src", "node"), "node", "left_anti").select("node")
    dangling = dangling.checkpoint()
    ranks = nodes.select("node", F.lit(1.0 / n).alias("rank")).checkpoint()
    base = (1.0 - damping) / n
    previous = ranks
    for it in count(1):
        # The dangling mass is one number per iteration: a one-row aggregate
        # joined on a constant key, which Spark broadcasts.
        lost = ranks.join(dangling, "node").agg(F.coalesce(F.sum("rank"), F.lit(0.0)).alias("__lost"))
        inflow = (
            ranks.join(transitions, ranks["node"] == transitions["src"])
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("__p")).alias("__in"))
        )
        ranks = (
            nodes.join(inflow, "node", "left")
            .withColumn("__k", F.lit(1))
            .join(lost.withColumn("__k", F.lit(1)), "__k")
            .select(
                "node",
                (F.lit(base) + F.lit(damping) * (F.coalesce("__in", F.lit(0.0)) + F.col("__lost") / F.lit(n))).alias(
                    "rank"
                ),
            )
        )
        if it % check_every == 0:
            ranks = ranks.checkpoint()
            delta = (
                ranks.alias("a")
                .join(previous.alias("b"), "node")
                .agg(F.sum(F.abs(F.col("a.rank") - F.col("b.rank"))))
                .first()[0]
            )
            if delta is not None and delta < tol:
                break
            previous = ranks
    return ranks


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its undirected component.

    ``nodes`` has ``node``; ``edges`` has ``src, dst``. Nodes without edges are
    their own component. Returns ``node, label``.
    """
    linked = component_labels(edges)
    return nodes.join(linked, "node", "left").select("node", F.coalesce("label", "node").alias("label"))


def component_labels(edges: DataFrame) -> DataFrame:
    """Smallest node id of the component of every node that has an edge to another.

    Star contraction: in turn, every node links its larger neighbours, then its
    smaller ones, to the smallest node it knows. Both steps keep components and
    shorten paths, so long chains collapse in about log(length) rounds. It ends
    when a round changes nothing, which is when each component is one star.
    """
    checkpoint_root(edges.sparkSession)
    links = (
        edges.filter(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("other"))
        .distinct()
        .checkpoint()  # links that a recomputation would give anew must not change between the reads below
    )
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        lowest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low"))
        links = both.join(lowest, "node").filter(F.col("other") > F.col("node")).select(F.col("other").alias("node"), F.col("low").alias("other")).distinct().checkpoint()
        lowest = links.groupBy("node").agg(F.min("other").alias("low"))
        smaller = links.join(lowest, "node").filter(F.col("other") > F.col("low")).select(F.col("other").alias("node"), F.col("low").alias("other"))
        links = smaller.unionByName(lowest.withColumnRenamed("low", "other")).distinct().checkpoint()
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == seen:
            return links.withColumnRenamed("other", "label").unionByName(links.select(F.col("other").alias("node"), F.col("other").alias("label")).distinct())
        seen = state
