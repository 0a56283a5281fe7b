"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalis.sources.tables import checkpoint


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, root`` for every node that has a link; ``root`` is the smallest node reachable.

    Rounds of two steps shorten all paths towards the smallest neighbour (large-star:
    a node's larger neighbours are linked to its smallest one; small-star: so are the
    node itself and its smaller neighbours), until every node hangs on its root. The
    number of rounds grows with the logarithm of the longest path. Links stay in Spark,
    and each round is checkpointed.
    """
    pairs = checkpoint(links.select(F.greatest(a, b).alias("v"), F.least(a, b).alias("u")).filter("v > u").distinct())
    while True:
        both = pairs.unionByName(pairs.select(F.col("u").alias("v"), F.col("v").alias("u")))
        smallest = both.groupBy("v").agg(F.least("v", F.min("u")).alias("m"))
        large = both.join(smallest, "v").filter("u > v").select(F.col("u").alias("v"), F.col("m").alias("u")).distinct()
        lowest = large.groupBy("v").agg(F.min("u").alias("m"))
        small = large.join(lowest, "v").select(F.when(F.col("u") == F.col("m"), F.col("v")).otherwise(F.col("u")).alias("v"), F.col("m").alias("u"))
        shorter = checkpoint(small.filter("v > u").distinct())
        state = [t.agg(F.count("*"), F.sum(F.xxhash64("v", "u").cast("decimal(20,0)"))).first() for t in (pairs, shorter)]
        if state[0] == state[1]:
            return shorter.select(F.col("v").alias("node"), F.col("u").alias("root")).unionByName(
                shorter.select(F.col("u").alias("node"), F.col("u").alias("root")).distinct())
        pairs = shorter
