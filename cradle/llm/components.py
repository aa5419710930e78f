"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cradle.session import broadcast_if_small, work_path, write_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node of ``edges`` (columns ``a``, ``b``).

    ``component`` is the smallest node reachable; nodes may be of any type that
    can be ordered.  Repeated edges, loops and either direction are fine; an
    empty table gives an empty result.

    Each round ties every node to the smallest node next to it (first its larger
    neighbours, then its smaller ones), which ends with one star per component
    after a number of rounds that grows with the logarithm of the longest path.
    Only minima are gathered by node, so a node with very many edges is combined
    before the shuffle.  Minima and rounds are written to the shared folder; read from
    there, the minima are sent to every task or, if there are too many, joined by a
    shuffle in which Spark can split the edges of the root of a large group.
    """
    spark = edges.sparkSession
    path = work_path(spark, "components")
    oriented = edges.where("a > b").select("a", "b").union(edges.where("a < b").select("b", "a"))
    stars = write_table(oriented.toDF("hi", "lo").distinct(), f"{path}/0")
    turn = 0
    while not _are_stars(stars):
        turn += 1
        both = stars.union(stars.select("lo", "hi")).toDF("u", "v")
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.when(F.col("m") < F.col("u"), F.col("m")).otherwise(F.col("u")).alias("m"))
        low = broadcast_if_small(write_table(low, f"{path}/{turn}-next"), 500_000)
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        large = write_table(large, f"{path}/{turn}-large")
        low = write_table(large.groupBy("hi").agg(F.min("lo").alias("m")), f"{path}/{turn}-low")
        small = large.join(broadcast_if_small(low, 500_000), "hi").where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        stars = write_table(small.union(low).distinct(), f"{path}/{turn}")
    roots = stars.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return stars.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(roots)


def _are_stars(edges: DataFrame) -> bool:
    """True when every node is either a root or tied to one root alone."""
    ends = edges.select(F.col("hi").alias("node"), F.lit(1).alias("above"), F.lit(0).alias("below")).union(edges.select("lo", F.lit(0), F.lit(1)))
    ties = ends.groupBy("node").agg((F.sum("above") + F.max("below")).alias("ties"))
    return ties.where("ties > 1").count() == 0
