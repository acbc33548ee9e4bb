"""Cleaning pipeline for a training corpus.

Each stage takes (spark, docs, tables_dir) and returns what it keeps. ``run``
applies them to the documents table, writing every stage's result to the shared
folder, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.compression import score_texts
from encore.llm.decontaminate import find_items
from encore.llm.jaccard_groups import similar_documents
from encore.llm.passages import fit_quality
from encore.llm.piece_transducer import encode_texts, read_model
from encore.llm.site_lines import drop_site_lines
from encore.llm.storage import documents, stored

MIN_QUALITY = 0.5
NEAR_SHINGLE_WORDS = 5
NEAR_PERCENT = 80


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labels table, accepts."""
    model = fit_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    scored = score_texts(docs, model, score_col="__quality", keep_text=True)
    return scored.where(F.col("__quality") >= MIN_QUALITY).select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that their source repeats across pages."""
    cut = drop_site_lines(docs)
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    Texts without words have no copies. Of rows that repeat id and text, one stays.
    """
    found = similar_documents(docs, NEAR_SHINGLE_WORDS, NEAR_PERCENT)
    keys = {"__id": F.xxhash64("doc_id"), "__text": F.xxhash64("text")}
    stays = found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(
        F.xxhash64("doc_id").alias("__id"), F.col("text_code").alias("__text")
    )
    kept = docs.withColumns(keys).join(stays, ["__id", "__text"], "left_semi")
    return kept.dropDuplicates(["__id", "__text"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark table."""
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return find_items(docs, items).where(F.size("item_ids") == 0).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The piece ids of every document, and whether they decode to its text."""
    encoded = encode_texts(docs, read_model())
    return encoded.select("doc_id", "lang", "source", "n_tokens", "decoded_equal", "token_ids")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_boilerplate),
    ("ngram_jaccard_join", keep_one_of_similar),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table after all stages."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
