"""Exact deduplication by sorting whole texts.

Normalised texts are dealt out by range with sampled splitters and sorted, so
that equal texts become neighbours; each row is compared in full with the one
before it. Ranges are cut by a short prefix and a hash, not by the text, which
keeps the sampled splitters small whatever the texts' length. Equal texts are
further split by a salt of their id, so that one text repeated over a third of
the corpus is sorted by many tasks. A run of equal neighbours gives its best id
and its length in its last row; only these rows, at most ``SALTS`` for one text,
are then brought together, and every run reads its text's result by its own key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.storage import documents, stored

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SALTS = 64
PREFIX = 24


def ascii_lower(text):
    """Lower-case A to Z only. Pure ASCII text takes the faster built-in."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


def content_sort_dedup(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest"
) -> DataFrame:
    """Group equal texts and mark the row of each group that stays.

    Returns one row per input row: the id (as ``id_col``), keep_id, group_size,
    kept, text_sha256. ``keep`` is "smallest" or "largest" id. A null text
    counts as empty; a null id is kept only if its group has no other. Of rows
    that repeat both id and text, one is kept. Other columns of ``docs`` are
    not read. An empty table gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    id_, text = F.col(id_col), F.col(text_col)
    rows = docs.select(id_.alias("id"), ascii_lower(F.coalesce(text, F.lit(""))).alias("norm"))
    ranged = rows.select(
        "id",
        "norm",
        F.substring("norm", 1, PREFIX).alias("prefix"),
        F.xxhash64("norm").alias("code"),
        F.pmod(F.xxhash64("id"), F.lit(SALTS)).alias("salt"),
    ).repartitionByRange("prefix", "code", "salt")

    best_first = F.col("id").asc_nulls_last() if keep == "smallest" else F.col("id").desc_nulls_last()
    # The ranges already hold each of these partitions whole: no second shuffle.
    neighbours = Window.partitionBy("prefix", "code", "salt").orderBy("norm", best_first)
    so_far = neighbours.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before, after = F.lag("norm").over(neighbours), F.lead("norm").over(neighbours)
    compared = ranged.withColumns(
        {
            "leads": before.isNull() | (before != F.col("norm")),
            "closes": after.isNull() | (after != F.col("norm")),
            "place": F.row_number().over(neighbours),
        }
    )
    head = F.last(F.when(F.col("leads"), F.struct("id", "place")), ignorenulls=True).over(so_far)
    marked = stored(
        compared.withColumn("head", head).select(
            "id",
            "salt",
            "leads",
            F.sha2("norm", 256).alias("sha"),
            F.when(F.col("closes"), F.struct("head.id", (F.col("place") - F.col("head.place") + 1).alias("n"))).alias("run"),
        ),
        "content-sort",
    )

    pick = F.min if keep == "smallest" else F.max
    same_text = Window.partitionBy("sha")
    runs = marked.where("run is not null").select(
        "sha",
        "salt",
        pick("run.id").over(same_text).alias("keep_id"),
        F.sum("run.n").over(same_text).alias("group_size"),
    )
    return marked.join(runs, ["sha", "salt"]).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        (F.col("leads") & F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the row of its equal texts that stays: the largest id."""
    return content_sort_dedup(documents(spark, tables_dir, "doc_id", "text"), keep="largest")
