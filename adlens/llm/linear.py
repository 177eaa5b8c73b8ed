"""Linear classifiers over which features a document has, for texts and their metadata.

A document is the set of its features' numbers.  Each feature is scaled by how
much more often one class has it than the other (the naive Bayes log-count
ratio) before logistic regression weighs it, so rare but telling features
count from the start.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 18


def feature(*values: object) -> int:
    """The number of a named feature, the same in every process."""
    return int(_mixed(np.frombuffer(repr(values).encode("utf-32-le"), np.uint32).astype(np.uint64)))


def _mixed(symbols: np.ndarray) -> np.uint64:
    with np.errstate(over="ignore"):
        h = np.uint64(0)
        for x in symbols:
            h = h * np.uint64(0x9E3779B97F4A7C15) + x
        return _bucket(np.array([h]))[0]


def _bucket(hashes: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers over the features, by their high bits after mixing."""
    mixed = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed >> np.uint64(64 - FEATURES.bit_length() + 1)


def ngrams(text: str | None, sizes: Sequence[int]) -> tuple[np.ndarray, float]:
    """The distinct runs of ``sizes`` characters in a text, as features, and their share of all runs.

    White space of any kind counts as one character each, and the text starts
    and ends with one, so that a run tells whether it begins or ends a word.
    """
    symbols = np.frombuffer(f" {text or ''} ".encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    symbols[(symbols >= 9) & (symbols <= 13)] = 32
    found, hashes = [np.empty(0, np.uint64)], symbols
    with np.errstate(over="ignore"):
        for size in range(2, min(max(sizes), len(symbols)) + 1):
            hashes = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + symbols[size - 1 :]
            if size in sizes:
                found.append(_bucket(hashes))
    runs = np.concatenate(found).astype(np.int32)
    last, order = np.empty(FEATURES, np.int32), np.arange(len(runs), dtype=np.int32)
    last[runs] = order
    distinct = runs[last[runs] == order]
    return distinct, len(distinct) / max(len(runs), 1)


@dataclass(frozen=True)
class LinearModel:
    """A weight per feature and one for all documents."""

    weights: np.ndarray
    bias: float

    def margin(self, features: np.ndarray) -> float:
        """Positive where class 1 is likelier; the log of its odds."""
        return self.bias + float(self.weights[features].sum(dtype=np.float64))


def probability(margin: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit(
    documents: Sequence[np.ndarray], labels: np.ndarray, least_ratio: float = 1.0, epochs: int = 6, rate: float = 0.1
) -> LinearModel:
    """Train on documents with labels 0 and 1.

    Features in fewer than three documents, or about as frequent in both
    classes (a log ratio under ``least_ratio``), are left out.  With one class
    only, or none, the model gives every document that class's smoothed share.
    """
    labels = np.asarray(labels, np.float64)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    if not 0 < labels.sum() < len(labels):
        return LinearModel(np.zeros(FEATURES, np.float32), float(np.log(share / (1 - share))))
    counts = [np.ones(FEATURES), np.ones(FEATURES)]
    for doc, label in zip(documents, labels, strict=True):
        counts[int(label)][doc] += 1
    sizes = [len(labels) - labels.sum() + 2, labels.sum() + 2]
    ratio = np.log(counts[1] / sizes[1]) - np.log(counts[0] / sizes[0])
    ratio[(counts[0] + counts[1] < 5) | (np.abs(ratio) < least_ratio)] = 0
    telling = [doc[ratio[doc] != 0] for doc in documents]

    random = np.random.default_rng(0)
    weights, seen = np.zeros(FEATURES), np.full(FEATURES, 1e-6)
    bias, bias_seen = float(np.log(share / (1 - share))), 1e-6
    for _ in range(epochs):
        order = random.permutation(len(telling))
        for batch in np.array_split(order, max(len(order) // 32, 1)):
            docs = [telling[i] for i in batch]
            margins = np.array([bias + weights[d] @ ratio[d] for d in docs])
            wrong = (probability(margins) - labels[batch]) / len(batch)
            used, place = np.unique(np.concatenate(docs), return_inverse=True)
            slope = np.bincount(place, np.repeat(wrong, [len(d) for d in docs]), len(used)) * ratio[used]
            seen[used] += slope**2
            weights[used] -= rate * slope / np.sqrt(seen[used])
            bias_seen += wrong.sum() ** 2
            bias -= rate * wrong.sum() / np.sqrt(bias_seen)
    return LinearModel((weights * ratio).astype(np.float32), float(bias))


def labelled_sample(labels: DataFrame, id_col: str, label_col: str, limit: int) -> DataFrame:
    """At most ``limit`` rows (id, label) with a label of 0 or 1, the same at every run."""
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    chosen = known.orderBy(F.xxhash64(id_col), id_col, label_col).limit(limit)
    return chosen.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
