"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclens.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: ``node, component``.

    ``edges`` has columns ``a, b`` of one orderable type; direction and repeats
    do not matter, and only nodes with an edge to another node are returned.
    Every round links the larger neighbours of each node to its smallest one and
    then does the same for the smaller neighbours, which turns each component
    into a star around its smallest node in a logarithmic number of rounds.
    Neighbourhoods are only ever aggregated, so a node may have any number of
    edges.  Each round is checkpointed to shared storage.
    """
    checkpoint_root(edges.sparkSession)
    links = _links(edges, "a", "b").checkpoint()
    before = None
    while True:
        links = _small_star(_large_star(links)).checkpoint()
        # Both steps keep a star as it is, so equal sums of hashes mean that no link changed.
        after = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("node")).distinct()
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(roots.withColumn("component", F.col("node"))))


def _links(df: DataFrame, a: str, b: str) -> DataFrame:
    """Each link once, from its larger node ``a`` to its smaller node ``b``."""
    return (df.where(F.col(a) != F.col(b))
            .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())


def _large_star(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node around it."""
    smallest = links.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("least"))
    linked = (links.join(smallest, links.b == smallest.hub, "left")
              .select("a", F.coalesce("least", "b").alias("b")))
    return _links(linked, "a", "b")


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("a").agg(F.min("b").alias("least"))
    linked = (links.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
              .unionByName(smallest.select("a", F.col("least").alias("b"))))
    return _links(linked, "a", "b")
