"""Text formats: LIBSVM, word vectors as text, wide digit CSV.

All readers are Spark plans over ``spark.read.text`` or Spark's own LIBSVM
source; malformed lines are filtered (and, where a job asks, quarantined).
Numbers are written with Spark's own number-to-text cast, which gives the
shortest text that reads back to the same value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


# ------------------------------------------------------------ LIBSVM
def libsvm_line(label: Column, values: Sequence[Column]) -> Column:
    """'label i:v ...' with 1-based indices and zero values left out."""
    pairs = F.filter(
        F.array(
            *[F.when(v != 0, F.concat(F.lit(str(i + 1)), F.lit(":"), v.cast("double").cast("string"))) for i, v in enumerate(values)]
        ),
        lambda x: x.isNotNull(),
    )
    return F.concat_ws(" ", label.cast("double").cast("string"), F.array_join(pairs, " "))


def write_libsvm(df: DataFrame, path: str, label: str, cols: Sequence[str]) -> None:
    df.select(F.trim(libsvm_line(F.col(label), [F.col(c) for c in cols])).alias("value")).write.mode("overwrite").text(path)


def read_libsvm(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    """(label, features as a dense double array) via Spark's LIBSVM source."""
    df = spark.read.format("libsvm").option("numFeatures", num_features).load(path)
    return df.select(F.col("label"), vector_to_array("features").alias("features"))


# ------------------------------------------------------------ word vectors
def read_word_vectors(spark: SparkSession, path: str, dim: int = 100) -> DataFrame:
    """'word v1 ... vd' lines to (word, vector array<float>).

    A first line of two integers (count and dimension) and any line whose
    field count is not d + 1 are skipped.
    """
    lines = spark.read.text(path)
    fields = F.split(F.col("value"), " ")
    ok = lines.where(F.size(fields) == dim + 1)
    vals = F.transform(F.slice(fields, 2, dim), lambda x: x.cast("float"))
    return ok.select(F.get(fields, 0).alias("word"), vals.alias("vector"))


# ------------------------------------------------------------ wide digit CSV
def read_wide_csv(
    spark: SparkSession, path: str, values: int = 784, labelled: bool = True, quarantine_path: str | None = None
) -> DataFrame:
    """Header CSV of integers: (label, then ``values`` columns) or values only.

    A line is valid with exactly the expected field count, all integers.  The
    header (a line of names only) is dropped.  Invalid lines are
    written to ``quarantine_path`` with a reason when it is given.
    Returns (label int, features array<double>); label is null without labels.
    """
    expected = values + 1 if labelled else values
    # A header names its columns: as many fields as a line has, each starting with a letter.
    header = r"^[A-Za-z][^,]*(,[A-Za-z][^,]*){%d}\s*$" % (expected - 1)
    lines = spark.read.text(path).where(~F.col("value").rlike(header))
    fields = F.split(F.col("value"), ",", -1)
    all_ints = F.forall(fields, lambda x: x.rlike("^-?[0-9]+$"))
    reason = F.when(F.size(fields) != expected, F.lit("field_count")).when(~all_ints, F.lit("not_integer"))
    tagged = lines.select("value", fields.alias("f"), reason.alias("reason"))
    if quarantine_path:
        tagged.where(F.col("reason").isNotNull()).select(F.col("value").alias("line"), "reason").write.mode(
            "overwrite"
        ).parquet(quarantine_path)
    good = tagged.where(F.col("reason").isNull())
    if labelled:
        return good.select(
            F.get(F.col("f"), 0).cast("int").alias("label"),
            F.transform(F.slice(F.col("f"), 2, values), lambda x: x.cast("double")).alias("features"),
        )
    return good.select(
        F.lit(None).cast("int").alias("label"),
        F.transform(F.col("f"), lambda x: x.cast("double")).alias("features"),
    )


# ------------------------------------------------------------ generic CSV
def read_csv(spark: SparkSession, path: str, schema=None, header: bool = False) -> DataFrame:
    """Typed headerless CSV with ``schema``, or header CSV read as strings."""
    reader = spark.read.option("header", header)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", False).csv(path)


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "overwrite", single_file: bool = False) -> None:
    """CSV sink, one file per task; ``single_file`` funnels through one task on request only."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).option("header", header).csv(path)


def export_predictions(
    df: DataFrame,
    path: str,
    prediction_col: str,
    id_col: str | None = None,
    order_by: Sequence[str] = (),
    header: bool = True,
    id_name: str = "id",
) -> DataFrame:
    """Write 'id,prediction' lines.  Without an id column, rows are numbered
    from 1 in ``order_by`` order (a total order) by a distributed global
    position, not a one-task window.  Returns what was written."""
    from learnkit.operators.ordering import global_position

    if id_col is None:
        numbered = global_position(df, [F.col(c).asc() for c in order_by], "position")
        out = numbered.select(F.col("position").alias(id_name), F.col(prediction_col).alias("prediction"))
    else:
        out = df.select(F.col(id_col).alias(id_name), F.col(prediction_col).alias("prediction"))
    write_csv(out, path, header=header)
    return out
