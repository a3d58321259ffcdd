"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.sources.tables import store


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node that has a link; a component is named by its least node.

    Every round hangs each node's larger neighbours on its least one, then each node and its
    smaller neighbours on the least of those, until all links point at the least node.  Each
    round is written to the shared folder, so a lost executor costs one round at most.
    """
    down = lambda x, y: (F.greatest(x, y).alias("a"), F.least(x, y).alias("b"))
    edges = store(links.where(F.col(a) != F.col(b)).select(*down(F.col(a), F.col(b))).distinct(), "components")
    sign = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        hung = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(edges.groupBy("a").agg(F.min("b").alias("b"))).distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("m"))
        again = hung.join(least, "a").where("b != m").select(*down(F.col("b"), F.col("m"))).union(least)
        edges = store(again.distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == sign:
            break
        sign = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
