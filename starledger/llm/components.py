"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.session import stored


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Each round first links every node's larger neighbours to its smallest one,
    then its smaller neighbours, so trees flatten in a number of rounds that
    grows with the logarithm of the nodes.  Self links and repeated links do no
    harm; nodes without links don't appear.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    mark = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("n")).agg(F.least(F.min("b"), F.col("n")).alias("m"))
        large = (both.join(least, F.col("a") == F.col("n")).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a != b").distinct())
        large = stored(large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "links-large")
        roots = large.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
        small = large.join(roots, F.col("a") == F.col("n")).where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(small.unionByName(roots.select(F.col("n").alias("a"), F.col("m").alias("b"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if now == mark:
            break
        mark = now
    whole = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return whole.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
