"""How well a topic model fits its documents: the variational bound on their log-likelihood.

``LDAModel.logLikelihood`` takes exponents of the whole topic table for every
document.  Here the table is prepared once, and a document only looks at its
own terms, so the cost follows the length of the texts.
"""

from __future__ import annotations

from math import lgamma

import numpy as np
import pandas as pd
from pyspark.ml.clustering import LDAModel
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def _lgamma(x: np.ndarray) -> np.ndarray:
    return np.vectorize(lgamma, otypes=[float])(x)


def digamma(x: np.ndarray) -> np.ndarray:
    """Derivative of log gamma for positive x: the asymptotic series at x + 8."""
    x = np.asarray(x, dtype=np.float64)
    below = sum(1.0 / (x + k) for k in range(8))
    y = x + 8
    s = 1.0 / (y * y)
    return np.log(y) - 0.5 / y - s * (1 / 12 - s * (1 / 120 - s * (1 / 252 - s / 240))) - below


def topics_bound(weights: np.ndarray, eta: float) -> float:
    """The topics' own part of the bound; ``weights`` has one row per topic."""
    expected = digamma(weights) - digamma(weights.sum(axis=1, keepdims=True))
    bound = ((eta - weights) * expected).sum() + (_lgamma(weights) - lgamma(eta)).sum()
    return float(bound + (lgamma(eta * weights.shape[1]) - _lgamma(weights.sum(axis=1))).sum())


def document_bound(spark: SparkSession, model: LDAModel, weights: np.ndarray, counts: str, mixture: str) -> Column:
    """A document's part of the bound, from its term counts (a sparse vector) and its topic mixture (an array)."""
    alpha = np.asarray(model.estimatedDocConcentration().toArray())
    expected = digamma(weights) - digamma(weights.sum(axis=1, keepdims=True))
    table = spark.sparkContext.broadcast(np.ascontiguousarray(expected.T))
    start = lgamma(alpha.sum()) - _lgamma(alpha).sum()

    @F.pandas_udf("double")
    def bound(terms: pd.Series, times: pd.Series, mixtures: pd.Series) -> pd.Series:
        found = []
        for ids, n, share in zip(terms, times, mixtures):
            if not len(ids):
                found.append(0.0)
                continue
            gamma = share * (n.sum() + alpha.sum())  # a mixture is gamma scaled to one
            topic = digamma(gamma) - digamma(gamma.sum())
            logs = table.value[ids] + topic
            top = logs.max(axis=1)
            words = n @ (top + np.log(np.exp(logs - top[:, None]).sum(axis=1)))
            found.append(words + (alpha - gamma) @ topic + _lgamma(gamma).sum() - lgamma(gamma.sum()) + start)
        return pd.Series(found, dtype="float64")

    vector = F.unwrap_udt(F.col(counts))
    return bound(vector["indices"], vector["values"], F.col(mixture))
