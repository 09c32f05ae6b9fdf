"""Connected components of a graph that Spark holds."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.store import written


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang each node's neighbours (the larger or the smaller ones) on its least neighbour."""
    if larger:
        edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    hung = edges.join(least, "a")
    if larger:
        return hung.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
    own = least.select("a", F.col("root").alias("b"))
    return (hung.filter(F.col("b") != F.col("root")).select(F.col("b").alias("a"), F.col("root").alias("b"))
            .union(own).distinct())


def components(links: DataFrame, folder: str) -> DataFrame:
    """(node, root) for each node of the links (a, b); root is the least node it is connected to.

    Alternates large-star and small-star steps until the edges stay the same, and writes the
    edges to ``folder`` after each round. Self-links and repeated links are harmless.
    """
    edges = written(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                    os.path.join(folder, "0"))
    state, step = None, 0
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state, step = now, step + 1
        edges = written(_stars(_stars(edges, True), False), os.path.join(folder, str(step)))
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.union(nodes.select("root", "root").distinct())
