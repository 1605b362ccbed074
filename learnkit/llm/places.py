"""Places of rows within ordered groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnkit.llm.corpus import stage


def numbered(df: DataFrame, group: str, order: list[str], place: str = "place") -> DataFrame:
    """Add the place, from 0, of each row among those of its ``group`` in ``order``.

    Ranges of (group, order) are sorted by a task each, so a group that holds
    most rows is spread over many.  A second pass adds how many rows of the group
    earlier ranges hold: a table of one row per range and group in it.  ``group``
    must not be null.
    """
    spread = df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    held = stage(spread.withColumns({"_range": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}), "places")
    ranges = held.groupBy(group, "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows")
    return held.join(ranges, [group, "_range"]).withColumn(place, F.col("_at") - F.col("_first") + F.col("_before")).drop(
        "_range", "_at", "_first", "_before")
