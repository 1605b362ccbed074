"""Row selection and splitting.

Splits are functions of a row's key or content, not of its partition or
position, so the same input gives the same split on any cluster layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnkit.functions.hashing import md5_bucket

_UNIT = float(1 << 53)


def seeded_uniform(key: Column, seed: int) -> Column:
    """A value in [0, 1) that is a fixed pseudo-random function of (seed, key)."""
    return F.pmod(F.xxhash64(F.lit(int(seed)), key), F.lit(1 << 53).cast("long")) / F.lit(_UNIT)


def random_split(df: DataFrame, key: str, train_share: float = 0.8, seed: int = 42) -> DataFrame:
    """Adds ``part`` = 'train' with probability ``train_share``, else 'test'."""
    u = seeded_uniform(F.col(key), seed)
    return df.withColumn("part", F.when(u < F.lit(train_share), F.lit("train")).otherwise(F.lit("test")))


def split_frames(df: DataFrame, key: str, train_share: float, seed: int) -> tuple[DataFrame, DataFrame]:
    parted = random_split(df, key, train_share, seed)
    return (
        parted.where(F.col("part") == "train").drop("part"),
        parted.where(F.col("part") == "test").drop("part"),
    )


def hash_split(df: DataFrame, content: Column, train_pct: int = 80) -> DataFrame:
    """Adds ``bucket`` (MD5 of the content mod 100) and ``part``; equal content, equal side."""
    return df.withColumn("bucket", md5_bucket(content)).withColumn(
        "part", F.when(F.col("bucket") < train_pct, F.lit("train")).otherwise(F.lit("test"))
    )


def ordered_holdout(df: DataFrame, order_col: str, n: int = 1000) -> DataFrame:
    """The first ``n`` rows by ``order_col`` (unique) are 'test', the rest 'train'.

    The n-th smallest key is found with a bounded top-n, then one filter.
    """
    if n <= 0:
        return df.withColumn("part", F.lit("train"))
    cut = df.select(order_col).orderBy(F.col(order_col).asc()).limit(n).agg(F.max(order_col)).first()[0]
    if cut is None:
        return df.withColumn("part", F.lit("test"))
    return df.withColumn("part", F.when(F.col(order_col) <= F.lit(cut), F.lit("test")).otherwise(F.lit("train")))


def select_classes(df: DataFrame, label: Column, keep: Sequence) -> DataFrame:
    """Keep rows whose label is in ``keep``; ``label`` becomes its position in ``keep``."""
    keep = list(keep)
    pos = F.array_position(F.array(*[F.lit(k) for k in keep]), label)
    return df.where(label.isin(keep)).withColumn("label", (pos - 1).cast("int"))


def binarize_positions(pixels: Column, threshold: float = 40) -> Column:
    """Ascending 0-based positions whose value is strictly above ``threshold``."""
    marked = F.transform(pixels, lambda x, i: F.when(x > F.lit(threshold), i))
    return F.filter(marked, lambda i: i.isNotNull())


def binarize_dense(pixels: Column, threshold: float = 40) -> Column:
    """1.0 where the value is strictly above ``threshold``, else 0.0."""
    return F.transform(pixels, lambda x: F.when(x > F.lit(threshold), F.lit(1.0)).otherwise(F.lit(0.0)))
