"""Round trips through file formats: LIBSVM and TFRecord."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnkit.plans.specimens import labelled_specimens
from learnkit.session import work_dir
from learnkit.sources import tables
from learnkit.sources.formats import read_libsvm, write_libsvm
from learnkit.sources.tables import MEASUREMENTS
from learnkit.sources.tfrecord import read_tfrecords, write_tfrecords

TFRECORD_SCHEMA = (
    "id bigint, species string, sepal_length float, sepal_width float, petal_length float, "
    "petal_width float, measures array<float>"
)


def libsvm_roundtrip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    path = path or work_dir(spark, "specimen_libsvm_roundtrip") + "/libsvm"
    df = labelled_specimens(spark, data_dir)
    write_libsvm(df, path, "label", MEASUREMENTS)
    return read_libsvm(spark, path, len(MEASUREMENTS))


def tfrecord_roundtrip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Every specimen row (repeats kept) written as Examples, one shard per task, and read back."""
    path = path or work_dir(spark, "tfrecord_roundtrip") + "/records"
    raw = tables.read_table(spark, data_dir, "specimens")
    df = raw.select(
        F.col("specimen_id").alias("id"), "species", *MEASUREMENTS,
        F.array(*[F.col(c) for c in MEASUREMENTS]).alias("measures"),
    )
    write_tfrecords(df, path)
    return read_tfrecords(spark, path, TFRECORD_SCHEMA)
