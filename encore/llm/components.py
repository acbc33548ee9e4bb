"""Connected components of a graph whose links are a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node (a, b) can reach, as (node, root).

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest neighbour it knows. Each
    step is one aggregation and one join, so a node with very many links is no
    more than a large key of a join; the number of rounds grows with the
    logarithm of the number of nodes.
    """
    edge = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "links",
    )
    before = None
    while True:
        state = edge.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or state[0] == 0:
            return edge.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
        both = edge.union(edge.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edge = stored(small.union(least.select("u", F.col("m").alias("v"))).distinct(), "links")
