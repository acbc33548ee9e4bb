"""Empty tables, missing labels and foreign line ends."""

import pytest

import corpus_pipeline
from encore.llm import compression, passages, site_lines

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LABELS = "doc_id bigint, quality int, toxic int"


def tables(spark, folder, docs=(), labels=()):
    spark.createDataFrame(list(docs), DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), LABELS).write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.mark.parametrize("scores", [compression.toxicity_scores, passages.quality_scores])
def test_scores_without_documents_or_labels(spark, tmp_path, scores):
    assert scores(spark, tables(spark, tmp_path / "none")).collect() == []
    unlabelled = tables(spark, tmp_path / "some", [(1, "a text", "en", "s", 6), (2, None, "en", "s", 0)], [(1, 1, 1)])
    assert sorted((r.doc_id, r.score, r.predicted) for r in scores(spark, unlabelled).collect()) == [(1, 0.5, 0), (2, 0.5, 0)]


def test_pipeline_without_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, tables(spark, tmp_path)).collect() == []


def test_blank_lines_of_crlf_texts_stay(spark):
    rows = [(f"own {i}\r\n\r\nshared\r\nsecond {i}", "s") for i in range(6)]
    cut = site_lines.drop_site_lines(spark.createDataFrame(rows, "text string, source string"))
    assert {r.text for r in cut.collect()} == {f"own {i}\r\n\r\nsecond {i}" for i in range(6)}
