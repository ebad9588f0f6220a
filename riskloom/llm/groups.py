"""Group documents or vectors into exact duplicates and connected components."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.runtime import RollingCheckpoint, join_skewed, materialize


def find_exact_duplicates(df: DataFrame) -> DataFrame:
    """Return each `id` with a duplicate `digest`, along with its group's smallest id (`original`) and size."""
    digests = df.filter("digest IS NOT NULL").select("id", "digest")
    groups = digests.groupBy("digest").agg(
        F.min("id").alias("original"), F.count("*").alias("copies")
    )
    return materialize(
        join_skewed(
            digests, materialize(groups.filter("copies > 1")), ["digest"], "copies"
        ).drop("digest")
    )


def _edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    edges = df.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    return edges.filter("high != low").distinct()


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    joined = join_skewed(edges, nodes.withColumnRenamed("id", "low"), ["low"], "degree")
    return _edges(joined, F.col("high"), F.col("lowest"))


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum among them."""
    joined = join_skewed(
        edges, nodes.withColumnRenamed("id", "high"), ["high"], "degree"
    )
    return _edges(joined, F.expr("if(low = lowest, high, low)"), F.col("lowest"))


def connected_components(links: DataFrame) -> DataFrame:
    """Map each `id` in a two-column edge list to its smallest connected id (`component`), omitting component roots.

    Large-star and small-star steps alternate until every component is a star (Kiveris et al., 2014). The edge count
    never grows, even long chains converge in few steps, and no task sees all neighbors of a high-degree node.
    """
    edge_checkpoint = RollingCheckpoint()
    node_checkpoint = RollingCheckpoint()
    steps = cycle([_small_star, _large_star])
    edges = edge_checkpoint.advance(_edges(links, links[0], links[1]))
    while True:
        endpoints = edges.select(F.explode(F.array("high", "low")).alias("id"), "low")
        nodes = node_checkpoint.advance(
            endpoints.groupBy("id").agg(
                F.min("low").alias("lowest"), F.count("*").alias("degree")
            )
        )
        if not nodes.filter("lowest < id AND degree > 1").count():
            return edges.toDF("id", "component")
        edges = edge_checkpoint.advance(next(steps)(edges, nodes))
