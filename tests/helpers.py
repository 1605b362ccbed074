"""Helpers that tests share: the test-data folder and a DuckDB oracle."""

from __future__ import annotations

import math
import os

DATA_ROOT = os.environ["TEST_DATA_DIR"]

TABLES = [
    "impressions", "impressions_test", "reviews", "review_lines", "digit_images",
    "specimens", "short_messages", "lexicon", "word_vectors",
]


def sf_dir(name: str = "sf0.01") -> str:
    return os.path.join(DATA_ROOT, name)


def duck(sql: str, data_dir: str):
    """Run ``sql`` in DuckDB with every table of ``data_dir`` as a view."""
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(df, digits: int = 9):
    return sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=repr)


def assert_same(spark_df, duck_rows, digits: int = 9):
    got = rows_of(spark_df, digits)
    want = sorted((tuple(_norm(v, digits) for v in r) for r in duck_rows), key=repr)
    assert len(got) == len(want), (len(got), len(want), got[:5], want[:5])
    for g, w in zip(got, want):
        assert g == w, (g, w)
