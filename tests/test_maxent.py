"""Maximum entropy: weights equal an independent NumPy run of the same rounds."""

import math
from collections import defaultdict

import numpy as np
import pytest
from learnkit.models import maxent
from learnkit.models.maxent import fit_maxent, score_maxent


def _reference(events, rounds):
    outcomes = sorted({y for y, _ in events})
    obs = defaultdict(float)
    for y, fs in events:
        for f in fs:
            obs[(f, y)] += 1
    w = {k: 0.0 for k in obs}
    c = max(len(fs) for _, fs in events)
    for _ in range(rounds):
        exp = defaultdict(float)
        for _, fs in events:
            s = np.array([sum(w.get((f, y), 0.0) for f in fs) for y in outcomes])
            p = np.exp(s - s.max())
            p /= p.sum()
            for f in fs:
                for i, y in enumerate(outcomes):
                    exp[(f, y)] += p[i]
        w = {k: v + math.log(obs[k] / exp[k]) / c for k, v in w.items()}
    return w


def test_small_example(spark):
    # Three made-up events and a query, as in the classic worked example.
    data = [(1, "A", ["dog", "cat", "mouse"]), (2, "B", ["text", "print", "mouse"]), (3, "A", ["dog", "pig", "cat", "mouse"])]
    df = spark.createDataFrame(data, "id long, outcome string, features array<string>")
    w = fit_maxent(df, "id", "outcome", "features", rounds=1)
    got = {(r[0], r[1]): r[2] for r in w.collect()}
    want = _reference([(y, fs) for _, y, fs in data], 1)
    assert got.keys() == want.keys()
    for k in want:
        assert abs(got[k] - want[k]) < 1e-12
    q = spark.createDataFrame([(9, ["cat", "pig", "mouse"])], "id long, features array<string>")
    p = score_maxent(q, "id", "features", w, ["A", "B"]).first()
    assert abs(p["p_A"] - 0.627115) < 1e-6


def test_events_are_read_once(spark, monkeypatch):
    monkeypatch.setattr(maxent, "staged", lambda df, job: df.localCheckpoint())
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    df = spark.createDataFrame([(1, "1", ["a"]), (2, "0", ["a", "b"]), (3, "0", None)], "id long, outcome string, features array<string>")
    fit_maxent(df.mapInArrow(count, df.schema), "id", "outcome", "features", rounds=1).collect()
    assert read.value == 3


def test_zero_rounds_all_zero(spark):
    df = spark.createDataFrame([(1, "1", ["a"]), (2, "0", ["a", "b"])], "id long, outcome string, features array<string>")
    assert {r[2] for r in fit_maxent(df, "id", "outcome", "features", rounds=0).collect()} == {0.0}
