"""Review jobs against DuckDB reference SQL and brute-force NumPy/Python versions."""

import math
import os
import re
from collections import Counter

import numpy as np
import pytest

from helpers import duck, sf_dir
from learnkit.plans import reviews as rv

CASES = [
    (rv.clean_text, "review_clean_text"),
    (rv.tokens, "review_tokens"),
    (rv.term_counts, "review_term_counts"),
    (rv.tfidf, "review_tfidf"),
    (rv.exact_duplicates, "review_exact_duplicates"),
    (rv.hash_split_parts, "review_hash_split"),
    (rv.export_lines, "labeled_text_export"),
    (rv.labeled_text_roundtrip, "labeled_text_roundtrip"),
    (rv.near_duplicates, "review_near_duplicates"),
    (rv.file_ingest, "review_file_ingest"),
]


def _raw_reviews(d):
    rows, _ = duck("SELECT DISTINCT review_id, split, sentiment, review FROM reviews", d)
    return rows


WS = re.compile("[ \t\n\x0b\f\r]+")


def _vectors(d):
    rows, _ = duck("SELECT word, vector FROM word_vectors", d)
    return {w: np.array(v, dtype=np.float32) for w, v in rows}


def _plain_tokens(text):
    t = text.replace('"', "").replace("\\", "").replace("<br />", "")
    return [x for x in WS.split(t.lower()) if x]


def test_mean_word_vectors_brute_force(spark):
    d = sf_dir("sf0.01")
    vec = _vectors(d)
    got = {r["review_id"]: r for r in rv.mean_word_vectors(spark, d).collect()}
    for rid, _, _, text in _raw_reviews(d):
        if text is None:
            assert rid not in got
            continue
        known = [vec[t] for t in _plain_tokens(text) if t in vec]
        row = got[rid]
        assert row["known"] == len(known)
        if known:
            np.testing.assert_allclose(np.array(row["vector"]), np.mean(np.array(known, dtype=np.float64), axis=0), atol=1e-9)
        else:
            assert row["vector"] is None


def test_sequences_brute_force(spark):
    d = sf_dir("sf0.01")
    vec = _vectors(d)
    got = {r["review_id"]: r for r in rv.sequences(spark, d).collect()}
    for rid, _, sentiment, text in _raw_reviews(d):
        if text is None:
            continue
        known = [vec[t] for t in _plain_tokens(text) if t in vec][:100]
        row = got[rid]
        assert row["length"] == len(known) and row["label"] == sentiment
        assert len(row["steps"]) == 100 and len(row["mask"]) == 100
        assert row["mask"] == [1] * len(known) + [0] * (100 - len(known))
        for t, v in enumerate(known):
            np.testing.assert_array_equal(np.array(row["steps"][t], dtype=np.float32), v)
        assert all(not any(s) for s in row["steps"][len(known):])


def test_sequences_flat_is_dimension_first(spark):
    d = sf_dir("sf0.001")
    seq = {r["review_id"]: r for r in rv.sequences(spark, d).collect()}
    flat = {r["review_id"]: r for r in rv.sequences_flat(spark, d).collect()}
    rid = next(k for k, r in seq.items() if r["length"] > 1)
    steps, values = seq[rid]["steps"], flat[rid]["values"]
    assert len(values) == 100 * 100
    assert values[3 * 100 + 1] == steps[1][3]


def test_random_split_share_and_repeatability(spark, data_dir):
    a = {r[0]: r[1] for r in rv.random_split_parts(spark, data_dir).collect()}
    b = {r[0]: r[1] for r in rv.random_split_parts(spark, data_dir).collect()}
    assert a == b
    n = len(a)
    share = sum(1 for v in a.values() if v == "train") / n
    assert abs(share - 0.8) <= 4 * math.sqrt(0.16 / n)


def test_length_quantiles_rank_error(spark, data_dir):
    got = rv.length_quantiles(spark, data_dir).collect()
    rows, _ = duck("SELECT DISTINCT review_id, split, length(review) FROM reviews WHERE review IS NOT NULL", data_dir)
    by_split = {}
    for _, sp, n in rows:
        by_split.setdefault(sp, []).append(n)
    for r in got:
        xs = sorted(by_split[r["split"]])
        n = len(xs)
        lo = sum(1 for x in xs if x < r["length_at"])
        hi = sum(1 for x in xs if x <= r["length_at"])
        assert lo <= (r["q"] + 0.01) * n and hi >= (r["q"] - 0.01) * n


def test_flat_sequences_are_written_as_gzipped_csv(spark, small_dir, tmp_path):
    out = str(tmp_path / "csv")
    rows = rv.sequences_flat(spark, small_dir, out_path=out).collect()
    files = [f for f in os.listdir(out) if f.startswith("part-")]
    assert files and all(f.endswith(".gz") for f in files)
    lines = [r[0].split(",") for r in spark.read.text(out).collect()]
    assert len(lines) == len(rows) and {len(x) for x in lines} == {1 + len(rows[0]["values"])}


def test_fingerprints_hold_no_shingles(spark, tmp_path):
    rows = [("r1", "train", 1, "made up for this test")]
    spark.createDataFrame(rows, "review_id string, split string, sentiment int, review string").write.parquet(f"{tmp_path}/reviews.parquet")
    found = rv.shingle_fingerprints(spark, str(tmp_path))
    grouped = re.findall(r"Aggregate \[([^\]]*)\]", found._jdf.queryExecution().optimizedPlan().toString())
    assert grouped and not any("shingle" in keys for keys in grouped)
