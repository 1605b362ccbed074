"""Jobs over the flower-measurement table.

Each job takes ``(spark, data_dir)``, reads ``specimens`` from that folder and
returns a DataFrame.  Specimen rows repeated under one id are copies, so jobs
keep one row per id first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnkit.session import work_dir
from learnkit.operators import evaluation as ev
from learnkit.operators import features as fe
from learnkit.sources import tables
from learnkit.sources.tables import MEASUREMENTS, MISSING_SENTINEL, SPECIES

# Split points for bucketing measurements; the outer edges are infinite.
DEFAULT_SPLITS = [float("-inf"), -0.5, 0.0, 0.5, float("inf")]

# Petal-length cut points of the rule-based species prediction used to
# exercise the multiclass metrics.
RULE_CUTS = [(2.5, "vernalis"), (4.8, "montana")]


def canonical_species() -> F.Column:
    return F.lower(F.trim(F.col("species")))


def valid(col: str) -> F.Column:
    return F.col(col).isNotNull() & (F.col(col) != F.lit(MISSING_SENTINEL))


def all_valid() -> F.Column:
    cond = valid(MEASUREMENTS[0])
    for c in MEASUREMENTS[1:]:
        cond = cond & valid(c)
    return cond


def clean_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per specimen with all four measurements present."""
    return tables.specimens(spark, data_dir).where(all_valid())


def labelled_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows with a known species, as ``species`` (canonical) and ``label``."""
    df = clean_measurements(spark, data_dir).withColumn("species", canonical_species())
    df = df.where(F.col("species").isin(SPECIES))
    label = F.array_position(F.array(*[F.lit(s) for s in SPECIES]), F.col("species")) - 1
    return df.withColumn("label", label.cast("int"))


# ------------------------------------------------------------ binary evaluation
def binary_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score = petal length, label = species is palustris."""
    df = tables.specimens(spark, data_dir).where(
        F.col("species").isNotNull() & valid("petal_length")
    )
    return df.select(
        F.col("petal_length").alias("score"),
        (canonical_species() == F.lit("palustris")).cast("int").alias("label"),
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.roc_curve(binary_scored(spark, data_dir), score="score", label="label")


def auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.auc(binary_scored(spark, data_dir), score="score", label="label")


def precision_recall_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.precision_recall_by_threshold(binary_scored(spark, data_dir), score="score", label="label")


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.pr_curve(binary_scored(spark, data_dir), score="score", label="label")


def f1_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.f1_by_threshold(binary_scored(spark, data_dir), score="score", label="label")


# ------------------------------------------------------------ multiclass evaluation
def rule_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """True species and a petal-length rule's prediction."""
    df = tables.specimens(spark, data_dir).where(valid("petal_length"))
    df = df.withColumn("species", canonical_species()).where(F.col("species").isin(SPECIES))
    pred = F.when(F.col("petal_length") < RULE_CUTS[0][0], RULE_CUTS[0][1])
    pred = pred.when(F.col("petal_length") < RULE_CUTS[1][0], RULE_CUTS[1][1]).otherwise("palustris")
    return df.select("species", pred.alias("prediction"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.confusion_matrix(rule_predictions(spark, data_dir), label="species", prediction="prediction")


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.per_class_metrics(
        rule_predictions(spark, data_dir), label="species", prediction="prediction"
    ).select("species", "precision", "recall", "f1")


def multiclass_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.multiclass_metrics(rule_predictions(spark, data_dir), label="species", prediction="prediction")


# ------------------------------------------------------------ features
def slot_categories(spark: SparkSession, data_dir: str, max_categories: int = 4) -> DataFrame:
    return fe.slot_categories(clean_measurements(spark, data_dir), MEASUREMENTS, max_categories)


def bucketize(spark: SparkSession, data_dir: str, splits=None) -> DataFrame:
    df = tables.specimens(spark, data_dir).select("specimen_id", *MEASUREMENTS)
    out = fe.bucketize(df, MEASUREMENTS, splits or DEFAULT_SPLITS)
    return out.select("specimen_id", *[c + "_bucket" for c in MEASUREMENTS])


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    df = clean_measurements(spark, data_dir).select("specimen_id", *MEASUREMENTS)
    return fe.standardize(df, MEASUREMENTS)


def min_max_scale(spark: SparkSession, data_dir: str, lo: float = -1.0, hi: float = 1.0) -> DataFrame:
    df = clean_measurements(spark, data_dir).select("specimen_id", *MEASUREMENTS)
    return fe.min_max_scale(df, MEASUREMENTS, lo, hi)


def normalize(spark: SparkSession, data_dir: str, p: float = 1.0) -> DataFrame:
    df = clean_measurements(spark, data_dir).select("specimen_id", *MEASUREMENTS)
    return fe.normalize(df, MEASUREMENTS, p)


# ------------------------------------------------------------ selection and checks
def class_filter(spark: SparkSession, data_dir: str, keep=("montana", "palustris")) -> DataFrame:
    """Keep chosen species; label = position in ``keep`` from 0."""
    keep = list(keep)
    df = tables.specimens(spark, data_dir).withColumn("_sp", canonical_species())
    pos = F.array_position(F.array(*[F.lit(k) for k in keep]), F.col("_sp"))
    return df.where(F.col("_sp").isin(keep)).select(
        "specimen_id", (pos - 1).cast("int").alias("label")
    )


def validation_problems(df: DataFrame) -> DataFrame:
    """(specimen_id, problem) for every problem found on raw rows."""
    # One shuffle: copies under one id are identical, so any row stands for them.
    one = df.groupBy("specimen_id").agg(
        F.count(F.lit(1)).alias("_n"), *[F.first(c).alias(c) for c in ["species", *MEASUREMENTS]]
    )
    sp = canonical_species()
    checks = [
        F.when(F.col("_n") > 1, F.lit("duplicate")),
        F.when(F.col("species").isNull(), F.lit("null_species")),
        F.when(F.col("species").isNotNull() & ~sp.isin(SPECIES), F.lit("unknown_species")),
        F.when(sp.isin(SPECIES) & (sp != F.col("species")), F.lit("noncanonical_species")),
    ] + [F.when(~valid(c), F.lit(f"missing_{c}")) for c in MEASUREMENTS]
    return one.select(
        "specimen_id", F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("problem")
    )


def validation(spark: SparkSession, data_dir: str, clean_path: str | None = None) -> DataFrame:
    """Problems per specimen; problem-free rows (one per id) go to a clean table."""
    raw = tables.read_table(spark, data_dir, "specimens")
    problems = validation_problems(raw)
    clean_path = clean_path or work_dir(spark, "specimen_validation") + "/clean"
    clean = tables.one_per_key(raw, "specimen_id").join(problems, "specimen_id", "left_anti")
    clean.write.mode("overwrite").parquet(clean_path)
    return problems
