"""Newton boosting: learns a planted rule, handles missing values, saves and loads."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from learnkit.models.boosting import NewtonBooster, fit_newton_boost
from learnkit.plans import specimen_models


def test_specimen_boosted_trees_beat_majority(spark, data_dir):
    rows = specimen_models.boosted_trees(spark, data_dir).collect()
    assert len({r["specimen_id"] for r in rows}) == len(rows)
    acc = sum(r["species"] == r["prediction"] for r in rows) / len(rows)
    assert acc > max(Counter(r["species"] for r in rows).values()) / len(rows)
    assert all(0 < r["probability"] <= 1 for r in rows)


def test_planted_rule_with_missing(spark, tmp_path):
    rng = np.random.default_rng(0)
    x = rng.uniform(0, 10, 400)
    z = rng.uniform(0, 10, 400)
    y = (x > 5).astype(int) + (z > 7).astype(int)
    rows = [(int(i), float(a) if i % 10 else -999.0, float(b), int(c)) for i, (a, b, c) in enumerate(zip(x, z, y))]
    df = spark.createDataFrame(rows, "id long, x double, z double, y int")
    model = fit_newton_boost(df, ["x", "z"], "y", 3, rounds=15, eta=0.3, max_depth=3)
    out = model.transform(df).collect()
    sums = [sum(r["probability"]) for r in out]
    assert np.allclose(sums, 1.0)
    acc = np.mean([r["prediction"] == r["y"] for r in out if r["x"] != -999.0])
    assert acc > 0.9
    back = NewtonBooster.from_json(model.to_json())
    again = back.transform(df).select("prediction").collect()
    assert [r[0] for r in again] == [r["prediction"] for r in out]
