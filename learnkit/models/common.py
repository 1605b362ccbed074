"""Helpers shared by the learners: seeded splits, score columns, reports."""

from __future__ import annotations

import json

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnkit.operators.sampling import split_frames

SEED = 42


def train_test(df: DataFrame, key: str, train_share: float, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Seeded split by key; the same rows land on the same side on any layout."""
    return split_frames(df, key, train_share, seed)


def positive_score(probability: str = "probability", index: int = 1) -> Column:
    """Element ``index`` of a probability vector."""
    return F.get(vector_to_array(F.col(probability)), index)


def margin_score(raw: str = "rawPrediction") -> Column:
    """Sigmoid of the positive-class margin, 1 / (1 + exp(-m)); not calibrated."""
    return 1.0 / (1.0 + F.exp(-F.get(vector_to_array(F.col(raw)), 1)))


def round_to_class(col: Column, lo: int | None = None, hi: int | None = None) -> Column:
    """Round half to even, then clamp to [lo, hi] when given."""
    out = F.bround(col, 0)
    if lo is not None:
        out = F.greatest(out, F.lit(float(lo)))
    if hi is not None:
        out = F.least(out, F.lit(float(hi)))
    return out.cast("int")


def write_report(spark: SparkSession, path: str, report: dict) -> None:
    """A small JSON report (model-sized: coefficients, histories, rules)."""
    spark.createDataFrame([(json.dumps(report),)], "value string").write.mode("overwrite").text(path)


def majority_share(df: DataFrame, label: str) -> float:
    counts = df.groupBy(label).count().collect()
    total = sum(r["count"] for r in counts)
    return max((r["count"] for r in counts), default=0) / total if total else 0.0
