"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages. Each passage is encoded from its byte classes
and word repetition; a gated attention layer, trained from document labels
alone, weighs the passages, and the weighted representation is scored. One bad
passage in a long document can thus decide, which a plain mean would hide.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.codes import BYTE_CODES, span_codes, word_spans
from encore.llm.compression import score_texts
from encore.llm.labelled import Undecided, balanced_weights, fold, training_sample
from encore.llm.storage import documents

PASSAGE_WORDS = 128
FOLDS, HELD_FOLD = 4, 2
THRESHOLD = 0.7

# Byte classes: each ASCII punctuation mark by itself; digits, upper case,
# lower case, white space, control and non-ASCII bytes as groups.
_CLASS = np.zeros(256, np.intp)
for _i, _group in enumerate(
    [range(0, 32), (9, 10, 11, 12, 13, 32), range(48, 58), range(65, 91), range(97, 123), range(128, 256)]
):
    _CLASS[list(_group)] = _i
_marks = [b for b in range(33, 127) if not chr(b).isalnum()]
_CLASS[_marks] = 6 + np.arange(len(_marks))
N_CLASSES = 6 + len(_marks)
N_FEATURES = N_CLASSES + 6


def encode_passages(text: bytes) -> np.ndarray:
    """One feature row per ``PASSAGE_WORDS`` words; a text without words has one."""
    starts, ends = word_spans(text)
    if not len(starts):
        return np.zeros((1, N_FEATURES))
    data = np.frombuffer(text, np.uint8)
    firsts = np.arange(0, len(starts), PASSAGE_WORDS)
    n = len(firsts)
    cuts = np.append(starts[firsts], len(data))
    cuts[0] = 0
    passage = np.repeat(np.arange(n), np.diff(cuts))
    classes = np.bincount(passage * N_CLASSES + _CLASS[data], minlength=n * N_CLASSES)
    shares = np.sqrt(classes.reshape(n, N_CLASSES) / np.maximum(np.diff(cuts), 1)[:, None])

    words = span_codes(BYTE_CODES[data], starts, ends)
    of = np.arange(len(words)) // PASSAGE_WORDS
    size = np.bincount(of)
    order = np.lexsort((words, of))
    new = np.ones(len(words), bool)
    new[1:] = (words[order][1:] != words[order][:-1]) | (of[order][1:] != of[order][:-1])
    follows = np.zeros(len(words), bool)
    follows[1:] = words[1:] == words[:-1]
    length = (ends - starts).astype(float)
    mean = np.bincount(of, length) / size
    extra = [
        np.bincount(of[order], new) / size,
        np.bincount(of, follows) / size,
        mean / 10,
        np.sqrt(np.maximum(np.bincount(of, length**2) / size - mean**2, 0)) / 10,
        np.log1p(size) / 5,
        np.full(n, np.log1p(len(words)) / 10),
    ]
    return np.column_stack([shares, *extra])


class AttentionClassifier:
    """Gated attention over encoded passages, trained with Adam."""

    def __init__(self, hidden: int = 32, gates: int = 16, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.p = {
            "w": rng.normal(0, N_FEATURES**-0.5, (N_FEATURES, hidden)),
            "b": np.zeros(hidden),
            "tanh": rng.normal(0, hidden**-0.5, (hidden, gates)),
            "gate": rng.normal(0, hidden**-0.5, (hidden, gates)),
            "attend": rng.normal(0, gates**-0.5, gates),
            "out": rng.normal(0, hidden**-0.5, hidden),
            "bias": np.zeros(1),
        }
        self.mean, self.scale = np.zeros(N_FEATURES), np.ones(N_FEATURES)

    def _forward(self, x: np.ndarray, first: np.ndarray, bag: np.ndarray) -> dict:
        p = self.p
        h = np.maximum(x @ p["w"] + p["b"], 0)
        t, g = np.tanh(h @ p["tanh"]), 1 / (1 + np.exp(-h @ p["gate"]))
        e = (t * g) @ p["attend"]
        a = np.exp(e - np.maximum.reduceat(e, first)[bag])
        a /= np.add.reduceat(a, first)[bag]
        z = np.add.reduceat(a[:, None] * h, first)
        score = 1 / (1 + np.exp(-np.clip(z @ p["out"] + p["bias"], -30, 30)))
        return {"h": h, "t": t, "g": g, "a": a, "z": z, "score": score}

    def _gradients(self, x, first, bag, y, weight) -> dict:
        p, f = self.p, self._forward(x, first, bag)
        d_logit = weight * (f["score"] - y) / len(y)
        d_z = d_logit[:, None] * p["out"]
        d_a = (f["h"] * d_z[bag]).sum(1)
        d_e = f["a"] * (d_a - np.add.reduceat(f["a"] * d_a, first)[bag])
        d_tg = d_e[:, None] * p["attend"]
        d_t, d_g = d_tg * f["g"] * (1 - f["t"] ** 2), d_tg * f["t"] * f["g"] * (1 - f["g"])
        d_h = f["a"][:, None] * d_z[bag] + d_t @ p["tanh"].T + d_g @ p["gate"].T
        d_h *= f["h"] > 0
        return {
            "w": x.T @ d_h,
            "b": d_h.sum(0),
            "tanh": f["h"].T @ d_t,
            "gate": f["h"].T @ d_g,
            "attend": (f["t"] * f["g"]).T @ d_e,
            "out": f["z"].T @ d_logit,
            "bias": np.array([d_logit.sum()]),
        }

    def train(self, bags: list[np.ndarray], labels: np.ndarray, steps: int = 1500, size: int = 256):
        rng, weight = np.random.default_rng(11), balanced_weights(labels)
        every = np.concatenate(bags)
        self.mean, self.scale = every.mean(0), every.std(0) + 1e-2
        bags = [np.clip((b - self.mean) / self.scale, -8, 8) for b in bags]
        m = {k: np.zeros_like(v) for k, v in self.p.items()}
        s = {k: np.zeros_like(v) for k, v in self.p.items()}
        for step in range(1, steps + 1):
            pick = rng.choice(len(bags), min(size, len(bags)), replace=False)
            counts = np.array([len(bags[i]) for i in pick])
            first, bag = np.cumsum(counts) - counts, np.repeat(np.arange(len(pick)), counts)
            x = np.concatenate([bags[i] for i in pick])
            rate = 5e-3 * (1 - step / (steps + 1))
            for k, d in self._gradients(x, first, bag, labels[pick], weight[pick]).items():
                d = d + 1e-4 * self.p[k]
                m[k] = 0.9 * m[k] + 0.1 * d
                s[k] = 0.99 * s[k] + 0.01 * d * d
                unbiased = (m[k] / (1 - 0.9**step)) / (np.sqrt(s[k] / (1 - 0.99**step)) + 1e-8)
                self.p[k] = self.p[k] - rate * unbiased

    def scores(self, batch: Iterable[bytes]) -> np.ndarray:
        """Probability of label 1 for each text."""
        out = []
        for text in batch:
            x = np.clip((encode_passages(text) - self.mean) / self.scale, -8, 8)
            out.append(self._forward(x, np.zeros(1, np.intp), np.zeros(len(x), np.intp))["score"][0])
        return np.array(out, float)


def fit(sample: list[tuple[str, int]]) -> AttentionClassifier | Undecided:
    """A classifier trained on (text, label) pairs; without examples of both labels every text scores 0.5."""
    labels = np.array([label for _, label in sample])
    if len(set(labels.tolist())) < 2:
        return Undecided()
    model = AttentionClassifier()
    model.train([encode_passages(text.encode()) for text, _ in sample], labels)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame) -> AttentionClassifier | Undecided:
    """The quality classifier, trained without the held-out fold."""
    return fit(training_sample(docs, labels, "quality", FOLDS, HELD_FOLD))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document; labels of the held-out fold are never read.

    Without good and bad labels to learn from, every score is 0.5.
    """
    docs = documents(spark, tables_dir, "doc_id", "text")
    model = fit_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_texts(docs, model).select(
        "doc_id",
        (fold("doc_id", FOLDS) == HELD_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
