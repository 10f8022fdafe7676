"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerobrief.session import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest ``node`` reachable from every node that has an edge.

    ``edges`` has two columns of node ids. Rounds alternate two steps until
    nothing changes: every node ties its larger neighbours, then its smaller
    ones, to the smallest one around it. The number of edges never grows, the
    rounds are few (about the logarithm of the longest path), and each round is
    written out, so a lost executor doesn't repeat earlier ones.
    """
    a, b = edges.columns
    links = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct()
    links = saved(links, "components")
    mark = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))]
    before = links.agg(*mark).first()
    while before[0]:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = saved(smaller.union(low).distinct(), "components")
        after = links.agg(*mark).first()
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
