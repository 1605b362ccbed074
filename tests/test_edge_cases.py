"""Small hand-made tables for single clauses of the jobs."""

from __future__ import annotations

import pytest
from learnkit.operators.sampling import ordered_holdout
from learnkit.plans import reviews
from learnkit.sources.formats import read_wide_csv


def test_holdout_of_no_rows(spark):
    assert ordered_holdout(spark.range(3), "id", 0).where("part = 'test'").count() == 0


def test_wide_csv_quarantines_bad_first_field(spark, tmp_path):
    (tmp_path / "in.csv").write_text("label,p0,p1\nx,2,3\n1,2,3\n")
    bad = str(tmp_path / "bad")
    assert read_wide_csv(spark, str(tmp_path / "in.csv"), 2, True, bad).count() == 1
    assert [r.line for r in spark.read.parquet(bad).collect()] == ["x,2,3"]


def test_reviews_that_clean_to_nothing_are_duplicates(spark, tmp_path):
    # Review texts made up for the test.
    rows = [("1_8", "test", None, "<br />"), ("2_8", "test", None, '""'), ("3_8", "test", None, ""), ("4_8", "test", None, None)]
    spark.createDataFrame(rows, "review_id string, split string, sentiment int, review string").write.parquet(str(tmp_path / "reviews.parquet"))
    assert {r.review_id for r in reviews.exact_duplicates(spark, str(tmp_path)).collect()} == {"1_8", "2_8"}
