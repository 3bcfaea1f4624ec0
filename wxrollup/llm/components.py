"""Connected components of a graph given by its edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxrollup.llm import tables


def components(edges: DataFrame) -> DataFrame:
    """node and component (the smallest node it is connected with) for every node of ``edges`` (a, b).

    Each round links the neighbours of every node to the smallest of them,
    first the larger ones and then the smaller ones, until every component
    is a star. A round moves each edge a bounded number of times, so a node
    with very many neighbours costs no more than they do; the number of
    rounds grows with the logarithm of the longest chain.
    """
    links = tables.stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                          .filter("a > b").distinct(), "links")
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = (both.join(least, "a").filter("b > a AND b > m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(low, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.*").filter("a > b").distinct())
        new = tables.stored(small, "links")
        # A forest of stars: no node is both a centre and a point of one.
        ends = new.groupBy("a").count().filter("count > 1").limit(1).count()
        chains = new.select("b").distinct().join(new.select(F.col("a").alias("b")), "b", "left_semi").limit(1).count()
        links = new
        if not ends and not chains:
            break
    centres = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres)
