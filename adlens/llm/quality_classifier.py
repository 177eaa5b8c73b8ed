"""Document quality by co-training two classifiers that see different things.

One classifier sees the text's characters, the other only metadata: source,
language, length and how the text is laid out in lines.  Labels are few, so the
two teach each other.  In every round, each labels the unlabelled documents of
which it is surest, and the other learns from them.  At the end, documents kept
out of the training show how far each can be trusted, and both together score
all documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.linear import LinearModel, feature, fit, labelled_sample, ngrams, probability
from adlens.llm.tables import stored

RUNS = (2, 3)
METADATA = ("source", "lang")


def text_features(text: str | None) -> np.ndarray:
    """Runs of two and three characters, and how varied they are for a text of this length."""
    found, variety = ngrams(text, RUNS)
    return np.append(found, np.int32(feature("variety", _scale(len(text or "")), int(20 * variety))))


def metadata_features(text: str | None, fields: Sequence[object]) -> np.ndarray:
    """Each field's value, and the text's size and layout on coarse scales."""
    lines = (text or "").split("\n")
    layout = {
        "characters": _scale(len(text or "")),
        "lines": _scale(len(lines)),
        "longest line": _scale(max(map(len, lines))),
        "mean line": _scale(len(text or "") // len(lines)),
        "short lines": 10 * sum(len(line) < 40 for line in lines) // len(lines),
        "distinct lines": 10 * len(set(lines)) // len(lines),
    }
    named = [*enumerate(fields), *layout.items()]
    return np.unique(np.array([feature(*pair) for pair in named], np.int32))


def _scale(n: int) -> int:
    """Half steps of powers of two."""
    return int(2 * np.log2(n + 1))


@dataclass(frozen=True)
class QualityModel:
    """Both classifiers, and the weights that turn their margins into one probability."""

    text: LinearModel
    metadata: LinearModel
    blend: np.ndarray

    def margins(self, text: str | None, fields: Sequence[object]) -> tuple[float, float]:
        return self.text.margin(text_features(text)), self.metadata.margin(metadata_features(text, fields))


def _blend(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression on the two margins: their weights and a constant.

    It is drawn to weights of one half, as if ten documents had asked for them,
    which decides when hardly any labels are left for it.
    """
    x, start = np.column_stack([np.clip(margins, -20, 20), np.ones(len(margins))]), np.array([0.5, 0.5, 0.0])

    def loss(w: np.ndarray) -> float:
        return float(np.logaddexp(0, x @ w).sum() - labels @ (x @ w) + 5 * ((w - start) ** 2).sum())

    weights = start
    for _ in range(25):
        p = probability(x @ weights)
        slope = x.T @ (p - labels) + 10 * (weights - start)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 10 * np.eye(3), slope)
        while loss(weights - step) > loss(weights) and np.abs(step).max() > 1e-9:
            step = step / 2
        weights = weights - step
    return weights


#: A document's features for the text and for the metadata classifier.
Views = tuple[np.ndarray, np.ndarray]


def _surest(margins: np.ndarray, good: float, taken: set[int], count: int) -> dict[int, int]:
    """Up to ``count`` documents not yet taken, with labels, that the margins are surest about.

    A share of ``good`` of them is good, and each needs odds of at least 19 to 1.
    """
    found: dict[int, int] = {}
    for label, share in ((1, good), (0, 1 - good)):
        order = np.argsort(-margins if label else margins, kind="stable")
        sure = [int(i) for i in order if abs(margins[i]) > np.log(19) and (margins[i] > 0) == label and i not in taken]
        found |= dict.fromkeys(sure[: int(np.ceil(count * share))], label)
    return found


def quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    metadata: Sequence[str] = METADATA,
    max_labelled: int = 6000,
    rounds: int = 2,
    per_round: int = 300,
) -> QualityModel:
    """Co-train on at most ``max_labelled`` labelled documents and on all others.

    Spark scores all documents with what the labels alone teach.  Of the
    unlabelled ones, those of which either classifier is surest, ``per_round``
    times ``rounds`` of each label, form a pool.  In every round, each
    classifier picks the ``per_round`` it is now surest about, and the other
    learns from them.  Only the pool and the labelled sample reach the driver,
    as feature numbers.  Every fourth label only calibrates.
    """

    @F.pandas_udf("struct<text:binary,metadata:binary>")
    def packed(texts: pd.Series, fields: pd.DataFrame) -> pd.DataFrame:
        rows = zip(texts, fields.itertuples(index=False, name=None), strict=True)
        both = [(text_features(t).tobytes(), metadata_features(t, f).tobytes()) for t, f in rows]
        return pd.DataFrame(both, columns=["text", "metadata"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), _fields(metadata).alias("fields"))
    texts = texts.where("id IS NOT NULL")

    def features_of(chosen: DataFrame) -> list[tuple[int, Views]]:
        rows = texts.join(F.broadcast(chosen), "id").select("id", "label", packed("text", "fields").alias("features")).collect()
        rows.sort(key=lambda r: (r["id"], r["label"]))
        return [(r, tuple(np.frombuffer(r["features"][v], np.int32) for v in ("text", "metadata"))) for r in rows]

    sample = features_of(labelled_sample(labels, id_col, label_col, max_labelled))
    known, views = np.array([r["label"] for r, _ in sample], np.int64), [v for _, v in sample]
    held = np.arange(len(known)) % 4 == 3
    taught: list[dict[int, int]] = [{}, {}]
    pool: list[Views] = []

    def learn(view: int) -> LinearModel:
        own = [(views[i][view], known[i]) for i in np.flatnonzero(~held)]
        own += [(pool[i][view], label) for i, label in taught[view].items()]
        return fit([doc for doc, _ in own], np.array([label for _, label in own]), least_ratio=(1.0, 0.0)[view])

    models = [learn(0), learn(1)]
    scored = stored(_with_margins(texts, *models), "quality-margins")
    unlabelled = scored.join(labels.select(F.col(id_col).alias("id")), "id", "left_anti")
    good = unlabelled.agg(*[F.avg((F.col(view) > 0).cast("double")) for view in ("text", "metadata")]).first()
    surest = [
        unlabelled.orderBy(order(view), "id").limit(per_round * rounds).select("id")
        for view in ("text", "metadata")
        for order in (F.asc, F.desc)
    ]
    chosen = stored(reduce(DataFrame.union, surest).distinct().withColumn("label", F.lit(0)), "quality-pool")
    pool += [both for _, both in features_of(chosen)]
    for _ in range(rounds if pool else 0):
        for teacher, pupil in ((0, 1), (1, 0)):
            margins = np.array([models[teacher].margin(doc[teacher]) for doc in pool])
            taught[pupil] |= _surest(margins, good[teacher], set(taught[pupil]), per_round)
        models = [learn(0), learn(1)]
    checked = np.array([[m.margin(views[i][v]) for v, m in enumerate(models)] for i in np.flatnonzero(held)])
    return QualityModel(*models, _blend(checked.reshape(-1, 2), known[held]))


def _with_margins(texts: DataFrame, text_model: LinearModel, metadata_model: LinearModel) -> DataFrame:
    """Rows (id, text, metadata): how sure each classifier is of each document, and of what."""
    model = QualityModel(text_model, metadata_model, np.zeros(3))

    @F.pandas_udf("struct<text:double,metadata:double>")
    def margins(texts: pd.Series, fields: pd.DataFrame) -> pd.DataFrame:
        rows = zip(texts, fields.itertuples(index=False, name=None), strict=True)
        return pd.DataFrame([model.margins(t, f) for t, f in rows], columns=["text", "metadata"], dtype=np.float64)

    return texts.select("id", margins("text", "fields").alias("margins")).select("id", "margins.*")


def _fields(metadata: Sequence[str]):
    return F.struct(*[F.col(c).cast("string").alias(f"field{i}") for i, c in enumerate(metadata)])


def with_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text", metadata: Sequence[str] = METADATA
) -> DataFrame:
    """Every document beside its scores: columns ``document`` (the row) and ``scores``.

    ``scores`` holds the probability of good quality by the text alone
    (``text``), by the metadata alone (``metadata``) and by both (``quality``).
    A NULL text counts as empty, a NULL field as a value of its own.  Repeated
    rows get equal scores; an empty table gives an empty result.
    """

    @F.pandas_udf("struct<text:double,metadata:double,quality:double>")
    def scores(texts: pd.Series, fields: pd.DataFrame) -> pd.DataFrame:
        rows = zip(texts, fields.itertuples(index=False, name=None), strict=True)
        margins = np.array([model.margins(t, f) for t, f in rows], np.float64).reshape(-1, 2)
        both = np.clip(margins, -20, 20) @ model.blend[:2] + model.blend[2]
        views = probability(margins)
        return pd.DataFrame({"text": views[:, 0], "metadata": views[:, 1], "quality": probability(both)})

    return docs.select(F.struct("*").alias("document"), scores(text_col, _fields(metadata)).alias("scores"))
