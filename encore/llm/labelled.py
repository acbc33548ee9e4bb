"""Labelled documents for training, and measures of a classifier."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN_DOCS = 8_000
TRAIN_CHARS = 200_000


def fold(id_col: str, folds: int) -> Column:
    """The fold of a row: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def training_sample(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    folds: int,
    held_fold: int,
    limit: int = TRAIN_DOCS,
    max_chars: int = TRAIN_CHARS,
) -> list[tuple[str, int]]:
    """At most ``limit`` texts with their label, none from the held-out fold.

    The rows are those with the smallest hashed ids, so a rerun takes the same
    ones. Texts over ``max_chars`` are passed over, which bounds the sample's
    size on the driver to ``limit * max_chars``. Rows without id, text or a 0/1
    label are not used.
    """
    chosen = (
        labels.where((fold("doc_id", folds) != held_fold) & F.col(label).isin(0, 1))
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    rows = (
        docs.where(F.length("text") <= max_chars)
        .select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id", F.xxhash64("text"))
        .limit(limit)
    )
    return [(r.text, r.label) for r in rows.collect()]


class Undecided:
    """Stands in for a classifier that has no examples to learn from: every text scores 0.5."""

    def scores(self, batch: Iterable[bytes]) -> np.ndarray:
        return np.array([0.5 for _ in batch])


def balanced_weights(labels: np.ndarray) -> np.ndarray:
    """Row weights under which both classes weigh the same in total."""
    labels = np.asarray(labels)
    positive = max(1, int(labels.sum()))
    negative = max(1, len(labels) - positive)
    return np.where(labels == 1, len(labels) / (2 * positive), len(labels) / (2 * negative))


def area_under_curve(scores: np.ndarray, labels: np.ndarray) -> float:
    """Chance that a row labelled 1 scores above one labelled 0; ties count half."""
    scores, labels = np.asarray(scores, float), np.asarray(labels)
    ordered = np.sort(scores)
    ranks = (np.searchsorted(ordered, scores) + np.searchsorted(ordered, scores, "right") + 1) / 2
    n = int(labels.sum())
    return float((ranks[labels == 1].sum() - n * (n + 1) / 2) / (n * (len(labels) - n)))
