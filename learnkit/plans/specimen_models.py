"""Classifiers over flower measurements (Spark MLlib estimators)."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler, VectorIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnkit.models.common import SEED, positive_score, train_test, write_report
from learnkit.plans.specimens import canonical_species, clean_measurements, labelled_specimens
from learnkit.session import work_dir
from learnkit.sources.tables import MEASUREMENTS, SPECIES


def _assembled(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=MEASUREMENTS, outputCol="features").transform(df)


def decision_tree(spark: SparkSession, data_dir: str, rules_path: str | None = None) -> DataFrame:
    """Index species by frequency, mark slots with <= 4 values categorical, fit a Gini tree."""
    df = clean_measurements(spark, data_dir).withColumn("species", canonical_species()).where("species is not null")
    train, test = train_test(_assembled(df), "specimen_id", 0.7, SEED)
    indexer = StringIndexer(inputCol="species", outputCol="species_idx", stringOrderType="frequencyDesc", handleInvalid="keep")
    slots = VectorIndexer(inputCol="features", outputCol="slots", maxCategories=4, handleInvalid="keep")
    tree = DecisionTreeClassifier(featuresCol="slots", labelCol="species_idx", impurity="gini", seed=SEED)
    model = Pipeline(stages=[indexer, slots, tree]).fit(train)
    labels = model.stages[0].labels
    write_report(
        spark, rules_path or work_dir(spark, "specimen_decision_tree") + "/rules",
        {"labels": labels, "rules": model.stages[2].toDebugString},
    )
    decode = IndexToString(inputCol="prediction", outputCol="predicted_species", labels=labels)
    return decode.transform(model.transform(test)).select(
        "specimen_id", "species", F.col("predicted_species").alias("prediction")
    )


def gbt_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """montana (0) against palustris (1); the score is P(label = 1) whatever the
    internal order, because the numeric label is used directly."""
    df = labelled_specimens(spark, data_dir).where(F.col("species").isin("montana", "palustris"))
    df = _assembled(df).withColumn("y", (F.col("species") == "palustris").cast("double"))
    train, test = train_test(df, "specimen_id", 0.7, SEED)
    model = GBTClassifier(featuresCol="features", labelCol="y", maxIter=10, seed=SEED).fit(train)
    return model.transform(test).select(
        "specimen_id", F.col("y").cast("int").alias("label"), positive_score().alias("probability")
    )


def logistic_binary(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Drop the first species, rebase labels to 0/1, elastic-net logistic regression."""
    df = labelled_specimens(spark, data_dir).where(F.col("label") > 0.5).withColumn(
        "y", (F.col("label") - 1).cast("double")
    )
    df = _assembled(df)
    train, test = train_test(df, "specimen_id", 0.7, SEED)
    model = LogisticRegression(featuresCol="features", labelCol="y", maxIter=10, regParam=0.3, elasticNetParam=0.8).fit(train)
    summary = model.summary
    roc = [(r["FPR"], r["TPR"]) for r in summary.roc.collect()]
    write_report(
        spark, report_path or work_dir(spark, "specimen_logistic_binary") + "/summary",
        {
            "coefficients": list(model.coefficients.toArray()),
            "intercept": model.intercept,
            "objective_history": list(summary.objectiveHistory),
            "training_roc": roc,
            "training_auc": summary.areaUnderROC,
        },
    )
    return model.transform(test).select(
        "specimen_id", F.col("y").cast("int").alias("label"), positive_score().alias("probability")
    )


def mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed-forward network 4 -> 10 -> 3 (sigmoid hidden layer, softmax output)."""
    df = _assembled(labelled_specimens(spark, data_dir)).withColumn("y", F.col("label").cast("double"))
    train, test = train_test(df, "specimen_id", 0.7, SEED)
    model = MultilayerPerceptronClassifier(
        featuresCol="features", labelCol="y", layers=[4, 10, 3], seed=123, maxIter=200
    ).fit(train)
    names = F.array(*[F.lit(s) for s in SPECIES])
    return model.transform(test).select(
        "specimen_id", "species", F.element_at(names, F.col("prediction").cast("int") + 1).alias("prediction")
    )


def boosted_trees(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Second-order boosted trees (20 rounds, learning rate 0.1); -999.0 and null
    are missing and each split learns their side.  Saves the booster."""
    from learnkit.models.boosting import NewtonBooster, fit_newton_boost
    from learnkit.plans.specimens import canonical_species
    from learnkit.sources import tables

    df = tables.specimens(spark, data_dir).withColumn("species", canonical_species()).where(F.col("species").isNotNull())
    names = [r[0] for r in df.select("species").distinct().orderBy("species").collect()]
    label = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("species")) - 1
    df = df.withColumn("y", label.cast("int"))
    train, test = train_test(df, "specimen_id", 0.7, SEED)
    model = fit_newton_boost(train, MEASUREMENTS, "y", len(names), rounds=20, eta=0.1, max_depth=3)
    model.labels = names
    model.save(spark, model_path or work_dir(spark, "specimen_boosted_trees") + "/booster")
    out = NewtonBooster.load(spark, model_path) if model_path else model
    scored = out.transform(test)
    lookup = F.array(*[F.lit(n) for n in names])
    return scored.select(
        "specimen_id", "species", F.element_at(lookup, F.col("prediction") + 1).alias("prediction"),
        F.col("confidence").alias("probability"),
    )
