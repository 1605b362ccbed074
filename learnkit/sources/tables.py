"""Readers for the Parquet tables the jobs consume.

Each reader reads one table from a folder holding ``<name>.parquet`` and, where
a table may carry redelivered copies (rows equal in their key are identical),
keeps one row per key.  Column pruning and filters written after these calls
still reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The 22 source columns of the click log besides id, click and arrival time.
CLICK_CATEGORY_COLUMNS = [
    "C1", "banner_pos", "site_id", "site_domain", "site_category", "app_id",
    "app_domain", "app_category", "device_id", "device_ip", "device_model",
    "device_type", "device_conn_type", "C14", "C15", "C16", "C17", "C18",
    "C19", "C20", "C21",
]

# The 19 categorical columns the click model is trained on, in model order.
CLICK_MODEL_COLUMNS = [
    "C1", "banner_pos", "site_id", "site_domain", "site_category", "app_id",
    "app_domain", "app_category", "device_model", "device_type",
    "device_conn_type", "C14", "C15", "C16", "C17", "C18", "C19", "C20", "C21",
]

MEASUREMENTS = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
SPECIES = ["vernalis", "montana", "palustris"]
MISSING_SENTINEL = -999.0


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def one_per_key(df: DataFrame, *keys: str) -> DataFrame:
    """Keep one row per key where rows equal in the key are copies."""
    return df.dropDuplicates(list(keys))


def impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click log, one row per impression id (redelivered copies removed)."""
    return one_per_key(read_table(spark, data_dir, "impressions"), "id")


def impressions_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "impressions_test")


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews, one row per review_id."""
    return one_per_key(read_table(spark, data_dir, "reviews"), "review_id")


def labelled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-set reviews with a sentiment and a text, one per review_id."""
    return reviews(spark, data_dir).where(
        (F.col("split") == "train")
        & F.col("sentiment").isNotNull()
        & F.col("review").isNotNull()
    )


def specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    return one_per_key(read_table(spark, data_dir, "specimens"), "specimen_id")


def digit_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "digit_images")


def short_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return one_per_key(read_table(spark, data_dir, "short_messages"), "msg_id")


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lexicon")


def word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_vectors")


def review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_lines")
