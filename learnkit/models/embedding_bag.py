"""Bag-of-embeddings text classifier whose embedding table is a Spark table.

The table has one row per token id; row ``OUTPUT`` holds the softmax layer.
In each round every shard of the training rows receives only the table rows
that its texts use, trains on them, and sends back their changes, weighted by
its share of the texts.  Adding the changes to the table gives the row-weighted
average of the shards' parameters.  Each round's table is written below the
checkpoint folder, from where a stopped run resumes.  The vocabulary may be of
any size: no process holds the whole table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnkit.models.networks import BagOfEmbeddings
from learnkit.session import default_parallelism

OUTPUT = -1
TABLE_SCHEMA = "tid long, vector binary"
BLOCK_VALUES = 1 << 25  # values that one task adds up at a time


def _start_table(spark: SparkSession, net: BagOfEmbeddings) -> DataFrame:
    def fill(batches):
        for pdf in batches:
            tids = pdf["id"].to_numpy()
            if len(tids):
                rows = net.start_rows(int(tids[0]), len(tids))
                yield pd.DataFrame({"tid": tids, "vector": [r.tobytes() for r in rows]})

    output = bytearray(np.zeros(net.dim * net.classes, dtype=np.float32).tobytes())
    return spark.range(net.vocab).mapInPandas(fill, TABLE_SCHEMA).unionByName(
        spark.createDataFrame([(OUTPUT, output)], TABLE_SCHEMA)
    )


def _last_round(spark: SparkSession, path: str, size: int) -> int:
    """The latest round whose table is complete; 0 if there is none."""
    try:
        rounds = spark.read.parquet(f"{path}/tables").groupBy("round").count()
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return 0
    return rounds.where(F.col("count") == size).agg(F.coalesce(F.max("round"), F.lit(0))).first()[0]


def train(
    spark: SparkSession, rows: DataFrame, key: str, net: BagOfEmbeddings, rounds: int, checkpoint_path: str,
    shards: int | None = None, min_rows_per_shard: int = 2000,
) -> DataFrame:
    """(tid, vector) after ``rounds`` rounds over ``rows`` (key, label, ids); vectors are float32 bytes."""
    rows = rows.where(F.size("ids") > 0).select("label", "ids", F.col(key).alias("place")).checkpoint(eager=True)
    total = rows.count()
    if shards is None:
        shards = max(1, min(default_parallelism(spark), total // max(1, min_rows_per_shard)))
    data = rows.withColumn("shard", F.pmod(F.xxhash64("place"), F.lit(shards)).cast("int"))
    used = data.select("shard", F.explode(F.array_distinct(F.concat("ids", F.array(F.lit(OUTPUT))))).alias("tid"))
    used = used.distinct().checkpoint(eager=True)
    per_block = max(1, BLOCK_VALUES // (net.dim * (shards + 1)))

    def learn(r: int):
        def run(texts: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
            texts, known = texts.sort_values("place"), known.sort_values("tid")
            tids = known["tid"].to_numpy()[1:]  # OUTPUT comes first
            before = {
                "emb": np.frombuffer(b"".join(known["vector"].iloc[1:]), dtype=np.float32).reshape(-1, net.dim),
                "out": np.frombuffer(known["vector"].iloc[0], dtype=np.float32).reshape(net.dim, net.classes),
            }
            local = pd.DataFrame({"ids": [np.searchsorted(tids, i) for i in texts["ids"]], "label": texts["label"].to_numpy()})
            after, _, seen, _ = net.local_pass({k: v.copy() for k, v in before.items()}, {}, [local], r)
            share = np.float32(seen / total)
            changes = [((after["out"] - before["out"]) * share).tobytes()]
            changes += [((a - b) * share).tobytes() for a, b in zip(after["emb"], before["emb"])]
            return pd.DataFrame({"tid": known["tid"].to_numpy(), "vector": changes})

        return run

    def add_up(part: pd.DataFrame) -> pd.DataFrame:
        sums = {}
        for tid, vector in zip(part["tid"], part["vector"]):
            values = np.frombuffer(vector, dtype=np.float32)
            sums[tid] = sums[tid] + values if tid in sums else values
        return pd.DataFrame({"tid": list(sums), "vector": [v.tobytes() for v in sums.values()]})

    def stored(r: int) -> DataFrame:
        return spark.read.schema(TABLE_SCHEMA).parquet(f"{checkpoint_path}/tables/round={r}")

    done = _last_round(spark, checkpoint_path, net.vocab + 1)
    table = stored(done) if done else _start_table(spark, net)
    for r in range(done, rounds if total else done):
        known = used.join(table, "tid")
        changes = data.groupBy("shard").cogroup(known.groupBy("shard")).applyInPandas(learn(r), TABLE_SCHEMA)
        summed = table.unionByName(changes).groupBy(F.floor(F.col("tid") / per_block)).applyInPandas(add_up, TABLE_SCHEMA)
        summed.write.mode("overwrite").parquet(f"{checkpoint_path}/tables/round={r + 1}")
        table = stored(r + 1)
    return table


def predict(table: DataFrame, tokens: DataFrame, key: str, net: BagOfEmbeddings) -> DataFrame:
    """(key, prediction, probability) from (key, tid) rows, one per token; a null tid is a text without known tokens.

    The output layer is linear, so tokens are scored before their texts' means are taken.
    """
    out = np.frombuffer(table.where(F.col("tid") == OUTPUT).first()["vector"], dtype=np.float32).reshape(net.dim, net.classes)

    def score(batches):
        for pdf in batches:
            emb = np.frombuffer(b"".join(pdf["vector"]), dtype=np.float32).reshape(-1, net.dim)
            yield pd.DataFrame({"tid": pdf["tid"], "scores": list((emb @ out).astype(np.float64))})

    scores = table.where(F.col("tid") != OUTPUT).mapInPandas(score, "tid long, scores array<double>")
    counts = tokens.groupBy(key, "tid").agg(F.count(F.lit(1)).alias("n"))
    means = counts.join(scores, "tid", "left").groupBy(key).agg(F.array(*[
        F.coalesce(F.sum(F.col("n") * F.get("scores", F.lit(c))) / F.sum(F.when(F.col("tid").isNotNull(), F.col("n"))), F.lit(0.0))
        for c in range(net.classes)
    ]).alias("z"))
    top = F.array_max("z")
    odds = F.aggregate("z", F.lit(0.0), lambda total, z: total + F.exp(z - top))
    return means.select(key, (F.array_position("z", top) - 1).cast("int").alias("prediction"), (1 / odds).alias("probability"))
