"""Connected components of a link table, and tables written between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicledger.session import new_output_dir


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared work folder and read again, which cuts its lineage and survives lost executors."""
    path = new_output_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``): the smallest node reachable from it.

    Alternates two steps until nothing changes: every larger neighbour of a node
    is linked to the node's smallest neighbour, then every smaller one is.  The
    number of rounds grows with the logarithm of a component's size.
    """

    def to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
        smallest = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to"))
        wanted = F.col("b") > F.col("a") if larger else F.col("b") < F.col("a")
        moved = edges.join(smallest, "a").filter(wanted).select(F.col("b").alias("a"), F.col("to").alias("b"))
        kept = smallest.filter(F.col("to") < F.col("a")).select("a", F.col("to").alias("b"))
        return (moved if larger else moved.union(kept)).filter("a <> b").distinct()

    def both_ways(edges: DataFrame) -> DataFrame:
        return edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))

    def digest(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = written(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct(), "links"
    )
    before, now = None, digest(edges)
    while now != before:
        edges = written(to_smallest(to_smallest(both_ways(edges), larger=True), larger=False), "links")
        before, now = now, digest(edges)
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
