"""Toxicity by how well two zstandard dictionaries compress a text's windows.

Two dictionaries are built from labelled texts. Both hold the segments that
ordinary texts use most; the toxic one also holds the segments that set toxic
texts apart. A window that the toxic dictionary compresses better than the
ordinary one holds such segments. How many bytes it saves, in the best windows
and on average, is turned into a probability by a calibrated logistic curve.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.codes import LOWER, texts
from encore.llm.jaccard_groups import shingle_set
from encore.llm.labelled import Undecided, balanced_weights, fold, training_sample
from encore.llm.storage import documents
from encore.llm.worker import release
from encore.session import TEXT_CONF, prepare

WINDOW = 256
OVERLAP = 16
PREFIXES = (4, 5, 6, 8, 10)
MIN_TEXTS = 4
MIN_DEVIATIONS = 6.5
COMMON_SEGMENTS = 12
DICTIONARY_BYTES = 4096
COPY_SHINGLE_WORDS = 3
SKETCH_BITS = 6
FOLDS, HELD_FOLD = 3, 1
THRESHOLD = 0.7


def _segments(text: bytes) -> set[bytes]:
    words = {w for w in text.translate(LOWER).split() if len(w) >= PREFIXES[0]}
    return {b" " + w[:k] for w in words for k in PREFIXES}


def different_texts(group: Iterable[bytes]) -> list[bytes]:
    """The texts of ``group`` without near copies of an earlier one.

    Of each text's word shingles, the smallest code in each of 64 ranges is
    kept. The share of these codes that agree estimates the Jaccard similarity.
    Texts are near copies from a quarter on: two copies of one text in which
    every tenth word was changed have 0.36, unrelated texts below 0.1.
    """
    group = list(group)
    empty = np.uint64(2**64 - 1)
    sketches = np.full((len(group), 1 << SKETCH_BITS), empty)
    different: list[bytes] = []
    for text in group:
        codes = shingle_set(text, COPY_SHINGLE_WORDS)
        ranges, smallest = np.unique(codes >> np.uint64(64 - SKETCH_BITS), return_index=True)
        sketch = sketches[len(different)]
        sketch[:] = empty
        sketch[ranges.astype(np.intp)] = codes[smallest]
        known, filled = sketches[: len(different)], sketch != empty
        agree = ((known == sketch) & filled).sum(1)
        if not (4 * agree >= ((known != empty) | filled).sum(1)).any():
            different.append(text)
    return different


def build_dictionaries(toxic: Iterable[bytes], ordinary: Iterable[bytes]) -> tuple[bytes, bytes]:
    """Contents of the toxic and of the ordinary dictionary.

    A segment is toxic when the share of toxic texts that hold it exceeds that
    of ordinary texts by ``MIN_DEVIATIONS`` standard deviations. Near copies
    count once, so that copies of one text do not vote for its words.
    """
    counts, totals = (Counter(), Counter()), [0, 0]
    for kind, group in enumerate((ordinary, toxic)):
        for text in different_texts(group):
            counts[kind].update(_segments(text))
            totals[kind] += 1
    n_ordinary, n_toxic = (max(1, n) for n in totals)
    lift = {}
    for segment, n in counts[1].items():
        if n >= MIN_TEXTS:
            other = counts[0][segment]
            p = (n + other) / (n_toxic + n_ordinary)
            spread = (p * (1 - p) * (1 / n_toxic + 1 / n_ordinary)) ** 0.5
            lift[segment] = (n / n_toxic - other / n_ordinary) / max(spread, 1e-9)
    picked: list[bytes] = []
    for segment in sorted(lift, key=lambda s: (-round(lift[s], 1), len(s), s)):
        if lift[segment] >= MIN_DEVIATIONS and not any(segment.startswith(p) for p in picked):
            picked.append(segment)
    frequent = sorted(counts[0].items(), key=lambda x: (-x[1], x[0]))
    common = b"".join([s for s, _ in frequent if len(s) > 6][:COMMON_SEGMENTS])
    special = b"".join(picked)[:DICTIONARY_BYTES]
    return special + common, common


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        window_log=14,
        hash_log=12,
        chain_log=12,
        search_log=4,
        min_match=5,
        strategy=zstandard.STRATEGY_GREEDY,
        write_content_size=False,
        write_checksum=False,
        write_dict_id=False,
    )
    if len(content) < 8:  # zstandard takes no shorter dictionary
        return zstandard.ZstdCompressor(compression_params=settings)
    return zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
        compression_params=settings,
    )


@dataclass
class CompressionClassifier:
    """Dictionaries and calibration; small enough to travel with each task."""

    toxic: bytes
    ordinary: bytes
    weights: np.ndarray | None = None

    def features(self, batch: Iterable[bytes]) -> np.ndarray:
        """Per text: bytes saved in the best window, the best three and on average."""
        with_toxic = _compressor(self.toxic).compress
        with_ordinary = _compressor(self.ordinary).compress
        rows = []
        for text in batch:
            text = text.translate(LOWER)
            saved = np.array(
                [
                    len(with_ordinary(w)) - len(with_toxic(w))
                    for at in range(0, max(1, len(text) - OVERLAP), WINDOW - OVERLAP)
                    for w in (b" " + text[at : at + WINDOW],)
                ],
                float,
            )
            best = np.sort(saved)[::-1][:3]
            rows.append(
                (1.0, best[0], best.mean(), saved.mean(), (saved >= 4).mean(), np.log1p(len(saved)))
            )
        return np.array(rows).reshape(-1, 6)

    def calibrate(self, batch: list[bytes], labels: np.ndarray, steps: int = 30) -> None:
        """Fit the logistic curve by Newton's method with a small ridge."""
        x, w = self.features(batch), balanced_weights(labels) ** 1.5
        beta = np.zeros(x.shape[1])
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
            gradient = x.T @ (w * (labels - p)) - 1e-2 * beta
            curvature = (x * (w * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(beta))
            beta += np.linalg.solve(curvature, gradient)
        self.weights = beta

    def scores(self, batch: Iterable[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(batch) @ self.weights, -30, 30)))


def fit(sample: list[tuple[str, int]]) -> CompressionClassifier | Undecided:
    """Dictionaries from one half of the sample, calibration on the other.

    Unless either half has texts of both labels, nothing can be told apart, and every text scores 0.5.
    """
    rows = [(text.encode(), label) for text, label in sample]
    first, second = rows[::2], rows[1::2]
    if any(len({label for _, label in half}) < 2 for half in (first, second)):
        return Undecided()
    model = CompressionClassifier(
        *build_dictionaries([t for t, y in first if y], [t for t, y in first if not y])
    )
    model.calibrate([t for t, _ in second], np.array([y for _, y in second]))
    return model


def score_texts(
    docs: DataFrame, model, text_col: str = "text", score_col: str = "score", keep_text: bool = False
) -> DataFrame:
    """``docs`` with ``score_col``, in place of ``text_col`` unless ``keep_text``.

    A null text counts as empty. A column named ``score_col`` is replaced.
    """
    prepare(docs.sparkSession, TEXT_CONF)
    names = [n for n in docs.columns if n != score_col and (keep_text or n != text_col)]

    def scored(batches):
        release()
        for batch in batches:
            table = pa.Table.from_batches([batch])
            scores = model.scores(texts(table[text_col])) if table.num_rows else np.zeros(0)
            out = table.select(names).append_column(score_col, pa.array(scores, pa.float64()))
            yield from out.combine_chunks().to_batches()

    schema = docs.select(*names).withColumn(score_col, F.lit(0.0)).schema
    read = names if keep_text else [*names, text_col]
    return docs.select(*read).mapInArrow(scored, schema)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document; labels of the held-out fold are never read.

    Without toxic and ordinary labels to learn from, every score is 0.5.
    """
    docs = documents(spark, tables_dir, "doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = fit(training_sample(docs, labels, "toxic", FOLDS, HELD_FOLD))
    return score_texts(docs, model).select(
        "doc_id",
        (fold("doc_id", FOLDS) == HELD_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
