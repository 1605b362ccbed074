"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir), works on all documents that the stage
before it kept, and returns a table with the columns of documents; the last one
returns packed token pieces.  ``sf_dir`` holds the tables that stages look
things up in: ``labels`` and ``benchmark``.

Empty texts are clean and stay, and are packed as an end-of-text token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnkit.llm import near_copies, phrase_index, pseudonyms, sequence_packing, toxicity
from learnkit.llm.corpus import read, stage
from learnkit.llm.jobs import pseudonym_key, tokenizer_json


def _row_key():
    """Names a document row; only rows with equal ids and texts share it."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model, fitted on all labels, marks as toxic."""
    letters = toxicity.letter_model(docs)
    labels = read(spark, sf_dir, "labels").select("doc_id", "toxic")
    weights, intercept = toxicity.learn(docs.select("doc_id", "text").join(labels, "doc_id"), letters)
    return toxicity.score(docs, letters, weights, intercept).where("predicted = 0").select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that of the smallest id, of every group of near copies.

    Documents are near copies if they share 80% of their five-word shingles.
    """
    found = stage(near_copies.near_copies(docs.select(_row_key().alias("key"), "text"), key="key", width=5, percent=80), "copies")
    extra = found.where("key != component").select(F.col("key").alias("_key")).distinct()
    kept = docs.withColumn("_key", _row_key()).join(extra, "_key", "left_anti")
    repeated = found.groupBy("key").count().where("count > 1").select(F.col("key").alias("_key"))
    if repeated.head(1):
        once = kept.join(repeated, "_key", "left_anti")
        kept = once.unionByName(kept.join(repeated, "_key", "left_semi").dropDuplicates(["_key"]))
    return kept.select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that repeat ten words in a row, or a whole shorter item, of a benchmark."""
    row = F.xxhash64("doc_id", "text")
    found = phrase_index.contamination(docs.select(row.alias("key"), "text"), read(spark, sf_dir, "benchmark"), key="key")
    hit = stage(found.where("n_hit > 0").select(F.col("key").alias("_key")).distinct(), "contaminated")
    return docs.withColumn("_key", row).join(hit, "_key", "left_anti").select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put pseudonyms for personal numbers, dates and addresses."""
    return pseudonyms.pseudonymise(docs, pseudonym_key(spark), count=None)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of 2048."""
    return sequence_packing.pack_documents(docs, tokenizer_json(), keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", keep_one_copy),
    ("decontamination", drop_contaminated),
    ("personal_data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each one's result is written and read again."""
    docs = read(spark, sf_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
