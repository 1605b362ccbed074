"""Evaluation of scored rows.

Binary metrics (ROC, AUC, precision/recall, PR curve, F1) all derive from one
table: positives and negatives per distinct score, accumulated from the
highest score down, so a row counts as predicted positive when its score is at
least the threshold.  The accumulation runs distributed (see ``ordering``).

Multiclass metrics derive from the confusion counts, one row per
(label, prediction) pair; label and prediction are keyword arguments so they
cannot be swapped by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnkit.operators.ordering import running_totals


def threshold_table(df: DataFrame, *, score: str, label: str) -> DataFrame:
    """One row per distinct score, highest first.

    Columns: ``threshold``, ``pos``, ``neg`` (rows at exactly that score),
    ``tp``, ``fp`` (rows with score >= threshold), ``P``, ``N`` (totals) and
    ``position`` (1 for the highest score).  Rows with a null score or label
    are ignored.  Only the per-partition totals reach the driver.
    """
    scored = df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    counts = scored.groupBy(F.col(score).cast("double").alias("threshold")).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("long").alias("neg"),
    )
    cum = running_totals(
        counts, [F.col("threshold").desc()], ["pos", "neg"], prefix="cum_", count_col="position"
    )
    totals = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).collect()[0]
    big_p = int(totals["P"] or 0)
    big_n = int(totals["N"] or 0)
    return cum.select(
        "threshold",
        "pos",
        "neg",
        F.col("cum_pos").alias("tp"),
        F.col("cum_neg").alias("fp"),
        F.lit(big_p).cast("long").alias("P"),
        F.lit(big_n).cast("long").alias("N"),
        F.col("position").cast("int").alias("position"),
    )


def _degenerate(table: DataFrame) -> DataFrame:
    """Rows only when both classes are present."""
    return table.where((F.col("P") > 0) & (F.col("N") > 0))


def roc_curve(df: DataFrame, *, score: str, label: str) -> DataFrame:
    """(fpr, tpr) per distinct score, with (0,0) first and (1,1) last."""
    t = _degenerate(threshold_table(df, score=score, label=label))
    inner = t.select(
        F.col("position").alias("point"),
        "threshold",
        (F.col("fp") / F.col("N")).alias("fpr"),
        (F.col("tp") / F.col("P")).alias("tpr"),
    )
    bounds = t.agg(F.max("position").alias("last")).where(F.col("last").isNotNull())
    first = bounds.select(
        F.lit(0).alias("point"),
        F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"),
        F.lit(0.0).alias("tpr"),
    )
    last = bounds.select(
        (F.col("last") + 1).cast("int").alias("point"),
        F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("fpr"),
        F.lit(1.0).alias("tpr"),
    )
    return first.unionByName(inner).unionByName(last).select(
        F.col("point").cast("int"), "threshold", "fpr", "tpr"
    )


def auc(df: DataFrame, *, score: str, label: str) -> DataFrame:
    """Trapezoid area under the ROC curve, with P and N.

    Each distinct score adds neg * (positives strictly above + pos / 2); the
    sum divided by P * N is the area (ties count one half).
    """
    t = threshold_table(df, score=score, label=label)
    spark = df.sparkSession
    agg = t.agg(
        F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / 2.0)).alias("area"),
    ).collect()[0]
    totals = t.select("P", "N").limit(1).collect()
    big_p = totals[0]["P"] if totals else 0
    big_n = totals[0]["N"] if totals else 0
    value = None
    if big_p and big_n:
        value = float(agg["area"]) / (big_p * big_n)
    return spark.createDataFrame(
        [(value, int(big_p), int(big_n))], "auc double, positives bigint, negatives bigint"
    )


def precision_recall_by_threshold(df: DataFrame, *, score: str, label: str) -> DataFrame:
    t = _degenerate(threshold_table(df, score=score, label=label))
    return t.select(
        "threshold",
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        (F.col("tp") / F.col("P")).alias("recall"),
    )


def pr_curve(df: DataFrame, *, score: str, label: str) -> DataFrame:
    """(recall, precision) per distinct score, falling threshold; no added point."""
    t = _degenerate(threshold_table(df, score=score, label=label))
    return t.select(
        (F.col("position") - 1).cast("int").alias("point"),
        (F.col("tp") / F.col("P")).alias("recall"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
    )


def f1_by_threshold(df: DataFrame, *, score: str, label: str) -> DataFrame:
    t = _degenerate(threshold_table(df, score=score, label=label))
    return t.select(
        "threshold",
        (2.0 * F.col("tp") / (F.col("tp") + F.col("fp") + F.col("P"))).alias("f1"),
    )


def confusion_matrix(df: DataFrame, *, label: str, prediction: str) -> DataFrame:
    """Row count per (label, prediction) pair that occurs."""
    return df.groupBy(F.col(label), F.col(prediction)).agg(F.count(F.lit(1)).alias("count"))


def per_class_metrics(df: DataFrame, *, label: str, prediction: str) -> DataFrame:
    """Precision, recall and F1 per true class (0 where a denominator is 0)."""
    cm = confusion_matrix(df, label=label, prediction=prediction)
    correct = cm.where(F.col(label) == F.col(prediction)).select(
        F.col(label).alias("_cls"), F.col("count").alias("correct")
    )
    actual = cm.groupBy(F.col(label).alias("_cls")).agg(F.sum("count").alias("actual"))
    predicted = cm.groupBy(F.col(prediction).alias("_cls")).agg(F.sum("count").alias("predicted"))
    joined = (
        actual.join(correct, "_cls", "left")
        .join(predicted, "_cls", "left")
        .fillna(0, subset=["correct", "predicted"])
    )
    p = F.when(F.col("predicted") > 0, F.col("correct") / F.col("predicted")).otherwise(F.lit(0.0))
    r = F.when(F.col("actual") > 0, F.col("correct") / F.col("actual")).otherwise(F.lit(0.0))
    with_pr = joined.select(
        F.col("_cls").alias(label), "actual", "correct", p.alias("precision"), r.alias("recall")
    )
    f1 = F.when(
        (F.col("precision") + F.col("recall")) > 0,
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
    ).otherwise(F.lit(0.0))
    return with_pr.withColumn("f1", f1)


def multiclass_metrics(df: DataFrame, *, label: str, prediction: str) -> DataFrame:
    """Accuracy and class-weighted precision, recall and F1 (one row)."""
    pc = per_class_metrics(df, label=label, prediction=prediction)
    total = F.sum("actual")
    return pc.agg(
        (F.sum("correct") / total).alias("accuracy"),
        (F.sum(F.col("precision") * F.col("actual")) / total).alias("weighted_precision"),
        (F.sum(F.col("recall") * F.col("actual")) / total).alias("weighted_recall"),
        (F.sum(F.col("f1") * F.col("actual")) / total).alias("weighted_f1"),
    )


def log_loss(df: DataFrame, *, probability: str, label: str, eps: float = 1e-15) -> DataFrame:
    """Mean binary cross-entropy, a positive number; p clipped to [eps, 1 - eps]."""
    p = F.least(F.greatest(F.col(probability).cast("double"), F.lit(eps)), F.lit(1.0 - eps))
    y = F.col(label).cast("double")
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(-(y * F.log(p) + (1.0 - y) * F.log1p(-p))).alias("log_loss"),
    )


def accuracy(df: DataFrame, *, label: str, prediction: str) -> float | None:
    row = df.agg(F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("a")).collect()[0]
    return row["a"]
