"""Specimen jobs against DuckDB reference SQL, plus laws the SQL cannot state."""

import pytest
from pyspark.sql import functions as F
from learnkit.plans import specimens as sp

CASES = [
    (sp.roc_curve, "specimen_roc_curve"),
    (sp.auc, "specimen_auc"),
    (sp.precision_recall_by_threshold, "specimen_precision_recall_by_threshold"),
    (sp.pr_curve, "specimen_pr_curve"),
    (sp.f1_by_threshold, "specimen_f1_by_threshold"),
    (sp.confusion_matrix, "specimen_confusion_matrix"),
    (sp.per_class_metrics, "specimen_per_class_metrics"),
    (sp.multiclass_metrics, "specimen_multiclass_metrics"),
    (sp.bucketize, "specimen_bucketize"),
    (sp.standardize, "specimen_standardize"),
    (sp.min_max_scale, "specimen_min_max_scale"),
    (sp.normalize, "specimen_normalize"),
    (sp.slot_categories, "specimen_slot_categories"),
    (sp.class_filter, "specimen_class_filter"),
    (sp.validation, "specimen_validation"),
]


def test_bucketize_inline_example(spark):
    from learnkit.operators.features import bucket_expr

    vals = [-999.9, -0.5, -0.3, 0.0, 0.2, 999.9, 500.2, None]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(bucket_expr(F.col("x"), sp.DEFAULT_SPLITS)).collect()]
    assert got == [0, 1, 1, 2, 2, 3, 3, None]


def test_standardize_law(spark, data_dir):
    out = sp.standardize(spark, data_dir)
    stats = out.agg(F.avg("petal_length"), F.stddev_samp("petal_length")).collect()[0]
    assert abs(stats[0]) < 1e-9 and abs(stats[1] - 1) < 1e-9


def test_roc_empty_when_one_class(spark):
    from learnkit.operators import evaluation as ev

    df = spark.createDataFrame([(0.1, 1), (0.5, 1)], "score double, label int")
    assert ev.roc_curve(df, score="score", label="label").count() == 0
    assert ev.auc(df, score="score", label="label").collect()[0]["auc"] is None
