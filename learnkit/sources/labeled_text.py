"""Label-prefixed text lines: ``__label__<y>``, a tab, then the text.

Texts are cleaned (quotes, backslashes and ``<br />`` deleted) and made single
line (tab, line feed and carriage return become spaces) before writing, so
every written line holds at most one tab.  Rows without a label are written
as the bare text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnkit.functions.text import clean_text, single_line

LABEL_PREFIX = "__label__"


def export_text(text: Column) -> Column:
    return single_line(clean_text(text))


def format_labeled_line(label: Column, text: Column) -> Column:
    body = export_text(text)
    return F.when(label.isNotNull(), F.concat(F.lit(LABEL_PREFIX), label.cast("string"), F.lit("\t"), body)).otherwise(body)


def write_labeled_text(df: DataFrame, path: str, label: str | None, text: str, mode: str = "overwrite") -> None:
    """One line per row; one file per task (no single-file funnel)."""
    line = format_labeled_line(F.col(label), F.col(text)) if label else export_text(F.col(text))
    df.select(line.alias("value")).write.mode(mode).text(path)


def read_labeled_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines starting ``__label__<digits><TAB>`` give (label, text after the first
    tab); any other line gives a null label and the whole line."""
    pattern = "^" + LABEL_PREFIX + "([0-9]+)\t"
    line = F.col("value")
    matched = line.rlike(pattern)
    label = F.when(matched, F.regexp_extract(line, pattern, 1).cast("int"))
    text = F.when(matched, F.regexp_replace(line, pattern, "")).otherwise(line)
    return spark.read.text(path).select(label.alias("label"), text.alias("text"))
