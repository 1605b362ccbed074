"""Jobs that measure or tune models, and message campaigns."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from learnkit.plans import digits, specimen_models


def test_forest_tuning(spark, data_dir):
    rows = digits.forest_tuning(spark, data_dir, depths=(2, 8), leaf_rows=(1, 3)).collect()
    assert len(rows) == 4 and sum(r["chosen"] for r in rows) == 1
    best = next(r for r in rows if r["chosen"])
    assert best["validation_accuracy"] == max(r["validation_accuracy"] for r in rows)
    assert 0 <= best["forest_accuracy"] <= 1
    assert all(r["forest_accuracy"] is None for r in rows if not r["chosen"])


def test_label_errors(spark, data_dir):
    rows = digits.label_errors(spark, data_dir).collect()
    assert {r["image_id"] for r in rows} == {r[0] for r in digits.labelled_images(spark, data_dir).select("image_id").collect()}
    assert [r["rank"] for r in sorted(rows, key=lambda r: (r["label_probability"], r["image_id"]))] == list(range(1, len(rows) + 1))
    for r in rows:
        assert r["fold"] == r["image_id"] % 5 and r["label_probability"] <= r["prediction_probability"]
        assert (r["prediction"] != r["label"]) or r["label_probability"] == r["prediction_probability"]


def test_tree_keeps_every_species(spark, data_dir, tmp_path):
    rows = spark.read.parquet(f"{data_dir}/specimens.parquet")
    fourth = F.when(F.pmod("specimen_id", F.lit(4)) == 0, " Alpina").otherwise(F.col("species"))
    rows.withColumn("species", fourth).write.parquet(f"{tmp_path}/specimens.parquet")
    found = specimen_models.decision_tree(spark, str(tmp_path)).select("species").distinct().collect()
    assert {r[0] for r in found} == {"alpina", "vernalis", "montana", "palustris"}
