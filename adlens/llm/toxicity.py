"""Toxicity of documents, by a linear classifier over the characters of their texts.

The features are the runs of three to five characters that a text has, scaled
by naive Bayes log-count ratios (see ``linear``).  Runs of characters catch a
word in all its forms and spellings, without a list of words.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from adlens.llm.linear import LinearModel, fit, labelled_sample, ngrams, probability

RUNS = (3, 4, 5)


def _features(text: str | None) -> np.ndarray:
    return ngrams((text or "").lower(), RUNS)[0]


@F.pandas_udf(BinaryType())
def _packed_features(texts: pd.Series) -> pd.Series:
    return pd.Series([_features(t).tobytes() for t in texts])


def toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_labelled: int = 6000,
) -> LinearModel:
    """Learn from the documents that ``labels`` marks 1 (toxic) or 0, at most ``max_labelled`` of each.

    The sample is the only thing that reaches the driver, as feature numbers.
    """
    of_class = lambda value: labelled_sample(labels.where(F.col(label_col) == value), id_col, label_col, max_labelled // 2)
    sample = of_class(0).unionByName(of_class(1))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = texts.join(F.broadcast(sample), "id").select("label", _packed_features("text").alias("features")).collect()
    share = labels.where(F.col(label_col).isin(0, 1)).agg(F.avg(F.col(label_col).cast("double"))).first()[0]
    model = fit([np.frombuffer(r["features"], np.int32) for r in rows], np.array([r["label"] for r in rows]))
    return _with_share(model, share, np.mean([r["label"] for r in rows]) if rows else None)


def _with_share(model: LinearModel, true: float | None, sampled: float | None) -> LinearModel:
    """Correct the odds for a sample that holds more of one class than the labels do."""
    if not true or not sampled or true == 1 or sampled == 1:
        return model
    odds = lambda share: np.log(share / (1 - share))
    return LinearModel(model.weights, model.bias + float(odds(true) - odds(sampled)))


def toxicity_scores(
    docs: DataFrame, model: LinearModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The probability that each text is toxic: one row (id, ``score``) per input row.

    The whole text counts, whatever its length.  A NULL text counts as empty
    and gets the score of a text without telling features.  Repeated rows get
    equal scores; an empty table gives an empty result.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(probability(np.array([model.margin(_features(t)) for t in texts], np.float64)))

    return docs.select(F.col(id_col), score(text_col).alias("score"))
