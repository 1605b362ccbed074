"""Jobs over the pretrained word-vector table (a fixed reference table)."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnkit.functions import text as tx
from learnkit.operators.similarity import nearest_neighbours, one_edit_pairs
from learnkit.sources import tables


def _nonzero_vectors(spark, data_dir) -> DataFrame:
    wv = tables.word_vectors(spark, data_dir)
    return wv.where(F.exists(F.col("vector"), lambda x: x != 0))


def nearest_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top-k cosine neighbours of every word with a non-zero vector."""
    return nearest_neighbours(_nonzero_vectors(spark, data_dir), "word", "vector", k)


def review_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tokens of all reviews: cleaned, lower-cased, white-space split."""
    reviews = tables.reviews(spark, data_dir).where(F.col("review").isNotNull())
    toks = reviews.select(F.explode_outer(tx.tokenize(tx.clean_text(F.col("review")))).alias("token"))
    return toks.where(F.col("token").isNotNull()).distinct()


def oov_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-vocabulary review tokens paired with vocabulary words one edit away."""
    vocab = tables.word_vectors(spark, data_dir).select("word")
    oov = review_words(spark, data_dir).join(vocab, F.col("token") == F.col("word"), "left_anti")
    return one_edit_pairs(oov, "token", vocab, "word")


def char_ngrams(word: F.Column, minn: int = 3, maxn: int = 6) -> F.Column:
    """Character n-grams (minn..maxn code points) of the word wrapped in '<' and '>'."""
    w = F.concat(F.lit("<"), word, F.lit(">"))
    n = F.char_length(w)
    grams = [
        F.transform(
            F.sequence(F.lit(1), F.greatest(n - F.lit(size) + 1, F.lit(1))),
            lambda i, size=size: F.when(n >= size, F.substring(w, i, size)),
        )
        for size in range(minn, maxn + 1)
    ]
    return F.filter(F.array_distinct(F.flatten(F.array(*grams))), lambda g: g.isNotNull())


def subword_vectors(spark: SparkSession, data_dir: str, minn: int = 3, maxn: int = 6) -> DataFrame:
    """A vector for every table word and every review token, from character n-grams.

    Each n-gram's vector is the mean vector of the table words containing it;
    a word's vector is the mean of its known n-gram vectors (null if none).
    Table words keep n-gram-derived vectors too, so seen and unseen words are
    treated alike; ``in_vocabulary`` says which is which.
    """
    wv = tables.word_vectors(spark, data_dir)
    grams = wv.select(F.explode(char_ngrams(F.col("word"), minn, maxn)).alias("gram"), array_to_vector("vector").alias("v"))
    gram_vec = grams.groupBy("gram").agg(Summarizer.mean(F.col("v")).alias("gv"))
    words = wv.select("word", F.lit(True).alias("in_vocabulary")).unionByName(
        review_words(spark, data_dir)
        .join(wv.select("word"), F.col("token") == F.col("word"), "left_anti")
        .select(F.col("token").alias("word"), F.lit(False).alias("in_vocabulary"))
    )
    exploded = words.select("word", "in_vocabulary", F.explode(char_ngrams(F.col("word"), minn, maxn)).alias("gram"))
    joined = exploded.join(gram_vec, "gram")
    agg = joined.groupBy("word").agg(
        F.count(F.lit(1)).cast("int").alias("ngrams_used"), Summarizer.mean(F.col("gv")).alias("m")
    )
    return words.join(agg, "word", "left").select(
        "word",
        "in_vocabulary",
        F.coalesce(F.col("ngrams_used"), F.lit(0)).alias("ngrams_used"),
        vector_to_array(F.col("m")).alias("vector"),
    )
