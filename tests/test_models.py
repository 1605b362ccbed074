"""Learners: each held-out score beats the majority class (or a trivial baseline)."""

import pytest
from pyspark.sql import functions as F

from helpers import duck, sf_dir
from learnkit.operators import evaluation as ev
from learnkit.plans import digits, specimen_models


def _acc(rows, a, b):
    return sum(1 for r in rows if r[a] == r[b]) / len(rows)


def _majority(values):
    from collections import Counter

    c = Counter(values)
    return max(c.values()) / len(values)


@pytest.mark.parametrize("job", [specimen_models.decision_tree, specimen_models.mlp])
def test_specimen_classifiers_beat_majority(spark, data_dir, job):
    rows = job(spark, data_dir).collect()
    assert len({r["specimen_id"] for r in rows}) == len(rows)
    assert _acc(rows, "species", "prediction") > _majority([r["species"] for r in rows])


@pytest.mark.parametrize("job", [specimen_models.gbt_binary, specimen_models.logistic_binary])
def test_specimen_binary_auc(spark, data_dir, job):
    out = job(spark, data_dir)
    rows = out.collect()
    assert all(0 <= r["probability"] <= 1 for r in rows)
    assert ev.auc(out, score="probability", label="label").first()["auc"] > 0.5


def test_pca_matches_numpy(spark, data_dir):
    import numpy as np

    got = {r["image_id"]: (r["pc1"], r["pc2"]) for r in digits.pca_projection(spark, data_dir).collect()}
    rows, _ = duck("SELECT image_id, pixels FROM digit_images WHERE len(pixels) = 784", data_dir)
    x = np.array([p for _, p in rows], dtype=np.float64)
    cov = np.cov(x, rowvar=False)
    w, v = np.linalg.eigh(cov)
    comps = v[:, np.argsort(w)[::-1][:2]]
    for j in range(2):
        i = np.argmax(np.abs(comps[:, j]))
        if comps[i, j] < 0:
            comps[:, j] *= -1
    proj = x @ comps
    for (iid, _), p in zip(rows, proj):
        np.testing.assert_allclose(got[iid], p, rtol=1e-6, atol=1e-6)


def test_binarize_and_holdout(spark, data_dir):
    rows = {r["image_id"]: r["on"] for r in digits.binarize(spark, data_dir).collect()}
    raw, _ = duck("SELECT image_id, pixels FROM digit_images WHERE len(pixels) = 784", data_dir)
    assert rows == {i: [k for k, v in enumerate(p) if v > 40] for i, p in raw}
    parts = digits.ordered_holdout_parts(spark, data_dir, n=20).collect()
    test_ids = sorted(r["image_id"] for r in parts if r["part"] == "test")
    all_ids = sorted(r["image_id"] for r in parts)
    assert test_ids == all_ids[:20]


@pytest.mark.parametrize(
    "job", [digits.multinomial_logistic, digits.random_forest, digits.gbt_regression_rounded, digits.one_vs_rest]
)
def test_digit_classifiers_beat_majority(spark, job):
    d = sf_dir("sf0.1")
    rows = job(spark, d).collect()
    assert _acc(rows, "label", "prediction") > _majority([r["label"] for r in rows])


def test_digit_svm(spark):
    rows = digits.linear_svm(spark, sf_dir("sf0.1")).collect()
    assert all((r["score"] > 0.5) == (r["prediction"] == 1) for r in rows)
    assert _acc(rows, "label", "prediction") > _majority([r["label"] for r in rows])


def test_digit_submission(spark, data_dir):
    out = digits.submission(spark, data_dir).collect()
    n_test, _ = duck("SELECT count(*) FROM digit_images WHERE split = 'test'", data_dir)
    assert len(out) == n_test[0][0] and all(0 <= r["Label"] <= 9 for r in out)


def test_topic_likelihood_equals_the_models_own(spark):
    """Term counts made up for the test, one document without terms among them."""
    from pyspark.ml.clustering import LDA
    from pyspark.ml.functions import vector_to_array
    from pyspark.ml.linalg import Vectors
    from pyspark.sql import functions as F

    from learnkit.models.topic_likelihood import document_bound, topics_bound

    rows = [(Vectors.sparse(12, {(d % 3) * 4 + t: 1.0 + (d * t) % 5 for t in range(4)}),) for d in range(30)]
    docs = spark.createDataFrame([*rows, (Vectors.sparse(12, {}),)], ["counts"])
    model = LDA(k=3, maxIter=5, featuresCol="counts", seed=1).fit(docs)
    weights = model.topicsMatrix().toArray().T
    mixed = model.transform(docs).select("counts", vector_to_array("topicDistribution").alias("mixture"))
    found = mixed.agg(F.sum(document_bound(spark, model, weights, "counts", "mixture"))).first()[0] + topics_bound(weights, 1 / 3)
    assert abs(found / model.logLikelihood(docs) - 1) < 1e-3


@pytest.mark.parametrize("job,sql", [
    (digits.binarize, "digit_binarize"),
    (digits.ordered_holdout_parts, "digit_ordered_holdout"),
], ids=["binarize", "holdout"])
def test_digit_features_match_reference_sql(spark, job, sql):
    from helpers import assert_same
    from learnkit.plans.sql import reference_sql

    d = sf_dir("sf0.1")
    rows, _ = duck(reference_sql(sql), d)
    assert_same(job(spark, d), rows)
