"""Jobs over 28x28 digit images: binarized features, projections and classifiers.

Pixels are 0-based on every path.  Feature vectors are built with Spark ML
(``array_to_vector`` then ``Binarizer``, which keeps vectors sparse), and
the learners are Spark MLlib estimators; only fitted models reach the driver.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark.ml import Pipeline
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    OneVsRest,
    RandomForestClassifier,
)
from pyspark.ml.feature import PCA, Binarizer, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnkit.models.common import SEED, margin_score, round_to_class, train_test, write_report
from learnkit.operators import evaluation as ev
from learnkit.operators.ordering import global_position
from learnkit.operators.sampling import binarize_positions, ordered_holdout, seeded_uniform
from learnkit.session import staged, work_dir
from learnkit.sources import tables

PIXELS = 784
THRESHOLD = 40.0


def complete_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.digit_images(spark, data_dir).where(F.size("pixels") == PIXELS)


def labelled_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete_images(spark, data_dir).where((F.col("split") == "train") & F.col("label").isNotNull())


def with_binary_features(df: DataFrame, out: str = "features", pad: bool = False) -> DataFrame:
    """Sparse 0/1 vector: pixel i is on when its value is above the threshold."""
    pixels = F.col("pixels").cast("array<double>")
    if pad:
        short = F.greatest(F.lit(PIXELS) - F.size("pixels"), F.lit(0))
        pixels = F.slice(F.concat(pixels, F.array_repeat(F.lit(0.0), short)), 1, PIXELS)
    dense = df.withColumn("_px", array_to_vector(pixels))
    return Binarizer(threshold=THRESHOLD, inputCol="_px", outputCol=out).transform(dense).drop("_px")


# ------------------------------------------------------------ features
def binarize(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    df = complete_images(spark, data_dir)
    return df.select("image_id", "label", binarize_positions(F.col("pixels"), threshold).cast("array<int>").alias("on"))


def ordered_holdout_parts(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    df = tables.digit_images(spark, data_dir).where((F.col("split") == "train") & F.col("label").isNotNull())
    return ordered_holdout(df.select("image_id"), "image_id", n)


def pca_projection(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Top-k principal components of the pixel covariance (divisor n - 1).

    Each component is signed so its largest-magnitude entry is positive; the
    projection is of the raw, uncentred pixel vector.
    """
    df = complete_images(spark, data_dir).withColumn("v", array_to_vector(F.col("pixels").cast("array<double>")))
    model = PCA(k=k, inputCol="v", outputCol="p").fit(df)
    pc = model.pc.toArray()
    signs = []
    for j in range(k):
        col = pc[:, j]
        i = int(abs(col).argmax())
        signs.append(1.0 if col[i] >= 0 else -1.0)
    out = model.transform(df).withColumn("_p", vector_to_array("p"))
    return out.select(
        "image_id",
        "label",
        *[(F.get(F.col("_p"), j) * F.lit(signs[j])).alias(f"pc{j + 1}") for j in range(k)],
    )


# ------------------------------------------------------------ classifiers
def _split(spark, data_dir, share=0.7):
    feats = with_binary_features(labelled_images(spark, data_dir)).select("image_id", "label", "features")
    feats = feats.withColumn("label_d", F.col("label").cast("double"))
    return train_test(feats, "image_id", share, SEED)


def linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = with_binary_features(labelled_images(spark, data_dir).where(F.col("label").isin(0, 1)))
    feats = feats.withColumn("label_d", F.col("label").cast("double"))
    train, test = train_test(feats, "image_id", 0.7, SEED)
    model = LinearSVC(featuresCol="features", labelCol="label_d", maxIter=10, regParam=0.1).fit(train)
    scored = model.transform(test)
    margin = F.get(vector_to_array("rawPrediction"), 1)
    return scored.select(
        "image_id", "label", (margin > 0).cast("int").alias("prediction"), margin_score().alias("score")
    )


def _multinomial():
    return LogisticRegression(
        featuresCol="scaled", labelCol="label_d", family="multinomial", maxIter=100, regParam=0.001, elasticNetParam=0.1
    )


def _multinomial_pipeline() -> Pipeline:
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True)
    return Pipeline(stages=[scaler, _multinomial()])


def multinomial_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _split(spark, data_dir)
    model = _multinomial_pipeline().fit(train)
    return model.transform(test).select("image_id", "label", F.col("prediction").cast("int").alias("prediction"))


def _forest() -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol="features", labelCol="label_d", numTrees=19, maxDepth=15, minInstancesPerNode=3,
        featureSubsetStrategy="0.1", impurity="entropy", seed=SEED,
    )


def random_forest(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    train, test = _split(spark, data_dir)
    model = _forest().fit(train)
    write_report(spark, report_path or work_dir(spark, "digit_random_forest") + "/trees", {"trees": model.toDebugString})
    return model.transform(test).select("image_id", "label", F.col("prediction").cast("int").alias("prediction"))


def _gbt_regressor() -> GBTRegressor:
    return GBTRegressor(
        featuresCol="features", labelCol="label_d", maxDepth=26, maxIter=10, featureSubsetStrategy="0.2", seed=SEED
    )


def gbt_regression_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _split(spark, data_dir)
    model = _gbt_regressor().fit(train)
    out = model.transform(test)
    return out.select(
        "image_id", "label", F.col("prediction").alias("raw"), round_to_class(F.col("prediction"), 0, 9).alias("prediction")
    )


def _one_vs_rest() -> OneVsRest:
    base = GBTClassifier(maxDepth=26, maxIter=10, featureSubsetStrategy="0.2", seed=SEED)
    return OneVsRest(classifier=base, featuresCol="features", labelCol="label_d", parallelism=4)


def one_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _split(spark, data_dir)
    model = _one_vs_rest().fit(train)
    return model.transform(test).select("image_id", "label", F.col("prediction").cast("int").alias("prediction"))


def classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and held-out accuracy of four classifiers on one seeded 70/30 split."""
    train, test = _split(spark, data_dir)
    train = train.persist()
    test = test.persist()
    rows = []
    fitted = {
        "multinomial_logistic": (_multinomial_pipeline().fit(train), None),
        "random_forest": (_forest().fit(train), None),
        "gbt_regression_rounded": (_gbt_regressor().fit(train), (0, 9)),
        "one_vs_rest_gbt": (_one_vs_rest().fit(train), None),
    }
    for name, (model, clamp) in fitted.items():
        accs = []
        for part in (train, test):
            out = model.transform(part)
            pred = round_to_class(F.col("prediction"), *clamp) if clamp else F.col("prediction").cast("int")
            out = out.select("label", pred.alias("pred"))
            accs.append(ev.accuracy(out, label="label", prediction="pred"))
        rows.append((name, accs[0], accs[1]))
    train.unpersist()
    test.unpersist()
    return spark.createDataFrame(rows, "model string, train_accuracy double, test_accuracy double")


def forest_tuning(spark: SparkSession, data_dir: str, depths=(5, 10, 15), leaf_rows=(1, 3, 10)) -> DataFrame:
    """Choose tree depth and smallest leaf with single trees, then measure a forest with them.

    Trees learn on 60% of the images and are compared on 20%.  The forest learns
    on both parts and is measured on the rest, which nothing else has seen.
    """
    feats = with_binary_features(labelled_images(spark, data_dir)).select("label", "features", F.col("label").cast("double").alias("label_d"), "image_id")
    feats = feats.withColumn("place", seeded_uniform(F.col("image_id"), SEED)).persist()
    train, validation = feats.where("place < 0.6"), feats.where("place >= 0.6 and place < 0.8")

    def fitted(pair: tuple[int, int]) -> tuple[float | None, float | None]:
        tree = DecisionTreeClassifier(featuresCol="features", labelCol="label_d", impurity="entropy", maxDepth=pair[0], minInstancesPerNode=pair[1], seed=SEED)
        model = tree.fit(train)
        return tuple(ev.accuracy(model.transform(part), label="label_d", prediction="prediction") for part in (train, validation))

    pairs = [(depth, rows) for depth in depths for rows in leaf_rows]
    with ThreadPool(3) as pool:  # each tree is a series of small Spark jobs
        found = dict(zip(pairs, pool.map(fitted, pairs)))
    best = max(pairs, key=lambda pair: (found[pair][1] or 0.0, -pair[0], pair[1]))
    forest = _forest().setMaxDepth(best[0]).setMinInstancesPerNode(best[1]).fit(feats.where("place < 0.8"))
    measured = ev.accuracy(forest.transform(feats.where("place >= 0.8")), label="label_d", prediction="prediction")
    feats.unpersist()
    return spark.createDataFrame(
        [(*pair, *found[pair], pair == best, measured if pair == best else None) for pair in pairs],
        "max_depth int, min_leaf_rows int, train_accuracy double, validation_accuracy double, chosen boolean, forest_accuracy double")


def label_errors(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Images by how improbable a model that never saw them finds their label."""
    feats = with_binary_features(labelled_images(spark, data_dir)).select(
        "image_id", F.pmod("image_id", F.lit(folds)).cast("int").alias("fold"), "label", F.col("label").cast("double").alias("label_d"), "features").persist()
    present = sorted(r[0] for r in feats.select("fold").distinct().collect())
    schema = "image_id long, fold int, label int, label_probability double, prediction int, prediction_probability double"
    found = spark.createDataFrame([], schema)
    for fold in present if len(present) > 1 else ():
        model = _multinomial_pipeline().fit(feats.where(F.col("fold") != fold))
        scored = model.transform(feats.where(F.col("fold") == fold)).withColumn("p", vector_to_array("probability"))
        best = F.array_max("p")
        found = found.unionByName(scored.select(
            "image_id", "fold", "label", F.coalesce(F.get("p", F.col("label")), F.lit(0.0)).alias("label_probability"),
            (F.array_position("p", best) - 1).cast("int").alias("prediction"), best.alias("prediction_probability")))
    ranked = global_position(staged(found, "label_probabilities"), [F.col("label_probability"), F.col("image_id")], "rank")
    feats.unpersist()
    return ranked


def submission(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Predicted digit per unlabelled image; writes 'ImageId,Label' CSV ordered by ImageId.

    A model fitted on a seeded 70% of labelled images is measured on the other
    30% (the figure is written beside the job's files); the model that predicts
    is then fitted on all of them.  Images with fewer than 784 values are padded
    with zeros.
    """
    folder = work_dir(spark, "digit_submission")
    train, held = _split(spark, data_dir)
    measured = _multinomial_pipeline().fit(train).transform(held)
    write_report(spark, f"{folder}/accuracy", {"heldout_accuracy": ev.accuracy(measured, label="label", prediction="prediction")})
    model = _multinomial_pipeline().fit(train.unionByName(held))
    unl = tables.digit_images(spark, data_dir).where(F.col("split") == "test")
    feats = with_binary_features(unl, pad=True)
    out = model.transform(feats).select(
        F.col("image_id").alias("ImageId"), F.col("prediction").cast("int").alias("Label")
    )
    path = out_path or f"{folder}/csv"
    out.orderBy("ImageId").write.mode("overwrite").option("header", True).csv(path)
    return spark.read.option("header", True).schema("ImageId bigint, Label int").csv(path)
