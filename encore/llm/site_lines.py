"""Removal of lines that many pages of one site share.

For each site, the share of its different pages that hold a line tells
boilerplate from content. Copies of a page count once, since they would
otherwise turn its content into boilerplate. Lines above the ratio are few per site (their number is at most the
mean number of lines per page divided by the ratio), so each site's lines fit
one array, which is joined to the site's pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.storage import documents, stored

RATIO = 0.05
MIN_PAGES = 5


# White space at a line's ends, the carriage return of CRLF texts included.
BLANKS = " \t\r\x0b\x0c\xa0\u3000"


def _trimmed(line):
    return F.trim(line, F.lit(BLANKS))


def _line_key(line):
    return F.xxhash64(_trimmed(line))


def _length(array):
    return F.when(array.isNull(), 0).otherwise(F.size(array)).cast("long")


def boilerplate_lines(
    docs: DataFrame,
    host_col: str = "source",
    text_col: str = "text",
    ratio: float = RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Per site, the keys of the lines on more than ``ratio`` of its different pages.

    Pages with the same lines count as one, and a line counts once per page.
    Lines on fewer than ``min_pages`` different pages and blank lines are never
    boilerplate. Rows without a site form one site.
    """
    filled = F.filter(F.split(F.col(text_col), "\n"), lambda x: _trimmed(x) != "")
    pages = docs.select(
        F.col(host_col).alias("host"),
        F.array_distinct(F.transform(filled, _line_key)).alias("lines"),
    ).distinct()
    totals = pages.groupBy("host").agg(F.count(F.lit(1)).alias("n_pages"))
    # Unlike explode, explode_outer adds no filter below the shuffle, so both counts share it.
    lines = pages.select("host", F.explode_outer("lines").alias("line"))
    counts = (
        lines.groupBy("host", "line")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("line").isNotNull() & (F.col("n") >= min_pages))
    )
    common = counts.alias("c").join(
        totals.alias("t"),
        F.col("c.host").eqNullSafe(F.col("t.host")) & (F.col("n") > F.col("n_pages") * ratio),
    )
    return common.groupBy(F.col("c.host").alias("host")).agg(F.collect_set("line").alias("common"))


def drop_site_lines(
    docs: DataFrame,
    host_col: str = "source",
    text_col: str = "text",
    ratio: float = RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """``docs`` with boilerplate lines cut out of ``text_col``.

    Keeps every row and column and the order of the remaining lines; adds
    n_lines and n_dropped, replacing columns of those names. A null text stays
    null with zero lines; a text of boilerplate only becomes empty.
    """
    common = stored(
        boilerplate_lines(docs, host_col, text_col, ratio, min_pages).select(
            F.col("host").alias("__host"), F.col("common").alias("__common")
        ),
        "site-lines",
    )
    lines = F.split(F.col(text_col), "\n")
    kept = F.filter(
        lines, lambda x: (_trimmed(x) == "") | ~F.array_contains(F.col("__common"), _line_key(x))
    )
    joined = docs.join(common, F.col(host_col).eqNullSafe(F.col("__host")), "left")
    cut = joined.withColumn(
        "__kept", F.when(F.col("__common").isNull(), lines).otherwise(kept)
    )
    return (
        cut.withColumn("n_lines", _length(lines))
        .withColumn("n_dropped", F.col("n_lines") - _length(F.col("__kept")))
        .withColumn(
            text_col,
            F.when(F.col("n_dropped") == 0, F.col(text_col)).otherwise(F.array_join("__kept", "\n")),
        )
        .drop("__host", "__common", "__kept")
    )


def site_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats across pages."""
    docs = documents(spark, tables_dir, "doc_id", "source", "text")
    return drop_site_lines(docs).select("doc_id", "source", "n_lines", "n_dropped", "text")
