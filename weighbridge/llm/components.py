"""Connected components of a graph given as edges, as repeated Spark joins.

Edges are turned into stars: in turns, every node's larger and smaller
neighbours are linked to its smallest one, until each component is a star
around its smallest node. Rounds are written to the shared working folder, so
a lost executor costs no more than the round at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weighbridge.session import fresh_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared working storage and read it back."""
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _smallest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (both.join(_smallest(both), "a").where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = _smallest(edges)
    moved = edges.join(smallest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, its component's smallest node, for every node but the roots.

    ``edges`` has two columns of one orderable type; nulls and loops are ignored.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    stars = stored(edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(),
                   "edges")
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen or state[0] == 0:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        stars = stored(_small_star(_large_star(stars)), "edges")
