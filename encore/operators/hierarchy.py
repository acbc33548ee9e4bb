"""Reachability over parent pointers that may form loops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import run_dir


def ancestors(nodes: DataFrame, id_col: str = "id", parent_col: str = "parent_id") -> DataFrame:
    """Pairs (``above``, ``id``): every node with itself and all that its parent pointers lead to.

    A parent without a row ends a chain; each pair stands once, on loops too. Every round
    doubles the distance covered, so a chain of n steps takes about log2(n) rounds. Each
    round is written to the shared folder, which keeps the plan short and survives lost executors.
    """
    root = run_dir(nodes.sparkSession, "ancestors")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return df.sparkSession.read.parquet(f"{root}/{name}")

    ids = nodes.select(F.col(id_col).alias("id")).distinct()
    known = ids.withColumnRenamed("id", "jump")
    # jump: the node 1, 2, 4, ... steps above; one row per node.
    jumps = kept(nodes.select(F.col(id_col).alias("id"), F.col(parent_col).alias("jump")).join(known, "jump"), "jumps-0")
    pairs = kept(ids.select(F.col("id").alias("above"), "id"), "pairs-0")
    size, level = pairs.count(), 0
    while True:
        level += 1
        further = pairs.join(jumps.withColumnRenamed("id", "above"), "above").select(F.col("jump").alias("above"), "id")
        pairs = kept(pairs.unionByName(further).distinct(), f"pairs-{level}")
        grown = pairs.count()
        if grown == size:
            return pairs
        size = grown
        twice = jumps.select("id", F.col("jump").alias("via")).join(
            jumps.select(F.col("id").alias("via"), "jump"), "via"
        )
        jumps = kept(twice.select("id", "jump"), f"jumps-{level}")
