"""The corpus operators applied to the tables of a corpus folder.

Each job takes (spark, data_dir), reads whole tables and returns one row per
document, page or piece.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnkit.llm import (
    language_profiles,
    near_copies,
    page_text,
    phrase_index,
    pseudonyms,
    quality_vote,
    repeated_lines,
    repeated_passages,
    sequence_packing,
    toxicity,
    web_archive,
)
from learnkit.llm.corpus import crc_mod, read


def tokenizer_json(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Text of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and report what each capture holds.

    The pages carry no time of capture, so each is dated by its number in
    seconds from the start of 2026.
    """
    seconds = F.timestamp_seconds(F.lit(1767225600) + F.coalesce("page_id", F.lit(0)))
    pages = read(spark, data_dir, "pages").withColumn("captured", F.date_format(seconds, "yyyy-MM-dd'T'HH:mm:ss'Z'"))
    return web_archive.archive_and_index(pages).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long"), "url_key", "captured", "range", "position",
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract(read(spark, data_dir, "pages"))


def pseudonym_key(spark: SparkSession) -> str:
    """The secret that pseudonyms depend on, from spark.learnkit.pseudonymKey.

    Without one, the session draws its own at random: pseudonyms are then linked
    within the session only, and nobody can undo them later.
    """
    key = spark.conf.get("spark.learnkit.pseudonymKey", None)
    if not key:
        key = secrets.token_hex(32)
        spark.conf.set("spark.learnkit.pseudonymKey", key)
    return key


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal numbers, dates and addresses replaced by pseudonyms."""
    return pseudonyms.pseudonymise(read(spark, data_dir, "documents"), pseudonym_key(spark))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document and whether the quality rules, weighed by their accuracy, keep it."""
    return quality_vote.assess(read(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model learned from the labels of four of five folds."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(crc_mod("doc_id", 5) == 0, F.lit(False))
    model = toxicity.letter_model(docs)
    labels = read(spark, data_dir, "labels").select("doc_id", "toxic")
    weights, intercept = toxicity.learn(docs.where(~held_out).join(labels, "doc_id"), model)
    return toxicity.score(docs.withColumn("held_out", held_out), model, weights, intercept, dropped=("text",))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur elsewhere."""
    return repeated_passages.without_repeats(read(spark, data_dir, "documents"))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to: they share 90% of their three-word shingles."""
    found = near_copies.near_copies(read(spark, data_dir, "documents"), width=3, percent=90)
    return found.withColumnRenamed("component", "component_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences of 2048."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return sequence_packing.pack_documents(docs, tokenizer_json())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with profiles learned from three of four folds."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = crc_mod("doc_id", 4) == 2
    profiles = language_profiles.learn_profiles(docs.where(~F.coalesce(held_out, F.lit(False))))
    marked = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    return language_profiles.predict_language(marked, profiles, dropped=("text",))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items that every document repeats, and how many of its words they cover."""
    found = phrase_index.contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select(
        F.col("key").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without lines that a document of a smaller id also has."""
    return repeated_lines.without_repeated_lines(read(spark, data_dir, "documents"))
