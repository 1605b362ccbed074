"""Jobs over movie reviews: cleaning, tokens, term features, fingerprints,
duplicates, splits, file ingest and label-prefixed text.

Rows repeated under one ``review_id`` are copies; every job keeps one row per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnkit.functions import text as tx
from learnkit.functions.hashing import md5_64, murmur64a_utf8
from learnkit.operators import similarity as sim
from learnkit.operators import text_features as tf
from learnkit.operators.sampling import hash_split, random_split
from learnkit.operators.spelling import correct_words
from learnkit.session import work_dir
from learnkit.sources import tables
from learnkit.sources.labeled_text import format_labeled_line, read_labeled_text, write_labeled_text
from learnkit.sources.reviews_tsv import ingest_review_lines

VOCAB_MIN_DF = 5
VOCAB_SIZE = 819200
SEQUENCE_LENGTH = 100


def _reviews(spark, data_dir) -> DataFrame:
    return tables.reviews(spark, data_dir)


def _with_text(spark, data_dir) -> DataFrame:
    return _reviews(spark, data_dir).where(F.col("review").isNotNull())


# ------------------------------------------------------------ cleaning and tokens
def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reviews(spark, data_dir).select("review_id", tx.clean_text(F.col("review")).alias("text"))


def tokens(spark: SparkSession, data_dir: str, stop_words=None) -> DataFrame:
    return _with_text(spark, data_dir).select(
        "review_id", tx.review_tokens(F.col("review"), stop_words).alias("tokens")
    )


def training_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.labelled_reviews(spark, data_dir).select(
        "review_id", tx.review_tokens(F.col("review")).alias("tokens")
    )


def _vocabulary(train_counts: DataFrame) -> DataFrame:
    return tf.fit_vocabulary(train_counts, "review_id", VOCAB_MIN_DF, VOCAB_SIZE)


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = tf.term_counts(training_tokens(spark, data_dir), "review_id", "tokens")
    counts = counts.checkpoint(eager=True)
    vocab = _vocabulary(counts)
    return tf.vocabulary_counts(counts, vocab).select("review_id", "term", F.col("count").cast("long"))


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    train = training_tokens(spark, data_dir)
    train_counts = tf.term_counts(train, "review_id", "tokens").checkpoint(eager=True)
    num_docs = train.count()
    vocab = _vocabulary(train_counts).checkpoint(eager=True)
    all_counts = tf.term_counts(tokens(spark, data_dir), "review_id", "tokens")
    return tf.tf_idf(all_counts, vocab, num_docs).select(
        "review_id", "term", F.col("count").cast("long"), "weight"
    )


def hashed_term_counts(spark: SparkSession, data_dir: str, num_features: int = 4096) -> DataFrame:
    docs = _with_text(spark, data_dir).select("review_id", tx.tokenize(F.col("review")).alias("tokens"))
    return tf.hashed_term_counts(docs, "review_id", "tokens", num_features).select(
        "review_id", F.col("slot").cast("int"), F.col("count").cast("long")
    )


def _plain_tokens(spark, data_dir) -> DataFrame:
    """Cleaned, lower-cased, white-space split; stop words kept."""
    return _with_text(spark, data_dir).select(
        "review_id", "sentiment", tx.tokenize(tx.clean_text(F.col("review"))).alias("tokens")
    )


def mean_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = _plain_tokens(spark, data_dir)
    return tf.mean_vectors(docs, "review_id", "tokens", tables.word_vectors(spark, data_dir))


def sequences(spark: SparkSession, data_dir: str, max_len: int = SEQUENCE_LENGTH) -> DataFrame:
    docs = _plain_tokens(spark, data_dir)
    enc = tf.encode_sequences(docs, "review_id", "tokens", tables.word_vectors(spark, data_dir), max_len, keep=["sentiment"])
    return enc.select("review_id", F.col("sentiment").cast("int").alias("label"), "length", "steps", "mask")


def sequences_flat(spark: SparkSession, data_dir: str, max_len: int = SEQUENCE_LENGTH, out_path: str | None = None) -> DataFrame:
    """Dimension-first rows; also written as gzipped CSV lines: label, then the values."""
    seq = sequences(spark, data_dir, max_len)
    first = tables.word_vectors(spark, data_dir).select(F.size("vector")).first()
    dim = int(first[0]) if first else 0
    flat = seq.select("review_id", "label", tf.flatten_sequences("steps", max_len, dim).alias("values"))
    out_path = out_path or work_dir(spark, "review_sequences_flat") + "/csv"
    line = F.concat_ws(
        ",", F.coalesce(F.col("label").cast("string"), F.lit("")), F.array_join(F.col("values").cast("array<string>"), ",")
    )
    flat.select(line.alias("value")).write.mode("overwrite").option("compression", "gzip").text(out_path)
    return flat


# ------------------------------------------------------------ fingerprints and duplicates
def char_simhash(spark: SparkSession, data_dir: str) -> DataFrame:
    """64-bit SimHash over code points, MurmurHash64A (seed 0) per code point."""
    docs = _with_text(spark, data_dir).select("review_id", "review")
    chars = docs.select("review_id", F.explode_outer(tx.code_points(F.col("review"))).alias("ch")).where(
        F.col("ch").isNotNull()
    )
    counted = chars.groupBy("review_id", "ch").agg(F.count(F.lit(1)).alias("w"))
    hashed = counted.withColumn("h", murmur64a_utf8(F.col("ch")))
    fp = sim.simhash(hashed, "review_id", "h", "w")
    return docs.select("review_id").join(fp, "review_id", "left").select(
        "review_id", F.coalesce(F.col("fingerprint"), F.lit(0).cast("long")).alias("fingerprint")
    )


def shingle_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash over 3-token shingles of cleaned, lower-cased text (MD5 per shingle)."""
    # Tokens become a column first: inside the shingle lambda a column is read
    # once per row, while an inline expression would be re-evaluated per shingle.
    toks = _with_text(spark, data_dir).select("review_id", tx.tokenize(tx.clean_text(F.col("review"))).alias("tokens"))
    docs = toks.select("review_id", tx.shingles(F.col("tokens"), 3).alias("sh"))
    # explode_outer keeps the optimizer from inferring a non-empty filter that
    # would evaluate the shingle array a second time.
    shingled = docs.select("review_id", F.explode_outer("sh").alias("shingle")).where(F.col("shingle").isNotNull())
    # Every occurrence votes for itself: counting equal shingles first would hold all shingles of a task in memory.
    hashed = shingled.select("review_id", md5_64(F.col("shingle")).alias("h"), F.lit(1).alias("w"))
    return sim.simhash(hashed, "review_id", "h", "w")


def near_duplicates(spark: SparkSession, data_dir: str, max_distance: int = 3) -> DataFrame:
    fps = shingle_fingerprints(spark, data_dir).checkpoint(eager=True)
    return sim.hamming_join(fps, "review_id", max_distance)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews sharing their cleaned text with another id, named by the smallest id.

    Grouping is on a SHA-256 digest of the cleaned text, so long texts are not
    shuffled; the result holds one row per review in a shared group.
    """
    docs = _with_text(spark, data_dir).where("review != ''").select("review_id", tx.clean_text(F.col("review")).alias("t"))
    keyed = docs.select("review_id", F.sha2(F.col("t"), 256).alias("k"))
    groups = keyed.groupBy("k").agg(
        F.min("review_id").alias("group_id"), F.count(F.lit(1)).alias("group_size")
    ).where(F.col("group_size") >= 2)
    return keyed.join(groups, "k").select("review_id", "group_id", F.col("group_size").cast("long"))


def length_quantiles(spark: SparkSession, data_dir: str, qs=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    docs = _with_text(spark, data_dir).select("split", F.char_length("review").alias("n"))
    g = docs.groupBy("split").agg(F.percentile_approx("n", list(qs), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("length_at"))
    return g.select("split", F.explode(pairs).alias("p")).select(
        "split", F.col("p.q").alias("q"), F.col("p.length_at").cast("long").alias("length_at")
    )


def length_by_sentiment(spark: SparkSession, data_dir: str, percents=(10, 25, 50, 75, 90, 99)) -> DataFrame:
    """Exact length quantiles of each sentiment's reviews.

    Reviews are counted by length first; a sentiment then has as many rows as
    there are different lengths.
    """
    lengths = tables.labelled_reviews(spark, data_dir).groupBy("sentiment", F.char_length("review").alias("length")).agg(F.count("*").alias("n"))
    upto = Window.partitionBy("sentiment").orderBy("length")
    totals = lengths.select("sentiment", "length", F.sum("n").over(upto).alias("within"), F.sum("n").over(Window.partitionBy("sentiment")).alias("reviews"))
    wanted = totals.withColumn("percent", F.explode(F.array(*map(F.lit, percents)))).where("100 * within >= percent * reviews")
    return wanted.groupBy("sentiment", "percent").agg(
        F.first("reviews").alias("reviews"), F.min("length").cast("long").alias("length_at"))


def spelling_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with unknown words replaced by vocabulary words one edit away."""
    texts = _with_text(spark, data_dir).select("review_id", F.lower(tx.clean_text(F.col("review"))).alias("text"))
    return correct_words(texts, "review_id", "text", tables.word_vectors(spark, data_dir))


def sentiment_phrases(spark: SparkSession, data_dir: str, least: int = 5) -> DataFrame:
    """Odds ratio, with its 95% interval, of every word and two-word phrase between positive and negative reviews."""
    docs = tables.labelled_reviews(spark, data_dir).where(F.col("sentiment").isin(0, 1)).select(
        "sentiment", tx.tokenize(tx.clean_text(F.col("review"))).alias("tokens")).checkpoint(eager=True)
    sizes = docs.agg(F.count(F.when(F.col("sentiment") == 1, True)), F.count(F.when(F.col("sentiment") == 0, True))).first()
    neighbours = F.filter(F.zip_with("tokens", F.slice("tokens", 2, F.greatest(F.size("tokens"), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b)), lambda t: t.isNotNull())
    terms = docs.select("sentiment", F.explode_outer(F.array_distinct(F.concat("tokens", neighbours))).alias("term")).where("term is not null")
    counts = terms.groupBy("term").agg(
        F.sum("sentiment").cast("long").alias("positive_reviews"), F.sum(1 - F.col("sentiment")).cast("long").alias("negative_reviews"),
    ).where(F.col("positive_reviews") + F.col("negative_reviews") >= least)
    p, n = F.col("positive_reviews") + 0.5, F.col("negative_reviews") + 0.5
    without_p, without_n = F.lit(sizes[0] + 1.0) - p, F.lit(sizes[1] + 1.0) - n
    spread = 1.96 * F.sqrt(1 / p + 1 / without_p + 1 / n + 1 / without_n)
    ratio = p * without_n / (n * without_p)
    return counts.select(
        "term", "positive_reviews", "negative_reviews", ratio.alias("odds_ratio"),
        (ratio * F.exp(-spread)).alias("odds_low"), (ratio * F.exp(spread)).alias("odds_high"))


# ------------------------------------------------------------ splits
def random_split_parts(spark: SparkSession, data_dir: str, seed: int = 42, train_share: float = 0.8) -> DataFrame:
    df = tables.labelled_reviews(spark, data_dir).select("review_id")
    return random_split(df, "review_id", train_share, seed).select("review_id", "part")


def hash_split_parts(spark: SparkSession, data_dir: str, train_pct: int = 80) -> DataFrame:
    df = tables.labelled_reviews(spark, data_dir).select("review_id", tx.clean_text(F.col("review")).alias("text"))
    return hash_split(df, F.col("text"), train_pct).select("review_id", "bucket", "part")


# ------------------------------------------------------------ label-prefixed text
def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _with_text(spark, data_dir)
    return df.select("review_id", format_labeled_line(F.col("sentiment"), F.col("review")).alias("line"))


def labeled_text_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes labelled lines and the bare (unlabelled) corpus as text files."""
    out_dir = out_dir or work_dir(spark, "labeled_text_export")
    lines = export_lines(spark, data_dir).checkpoint(eager=True)
    df = _with_text(spark, data_dir)
    write_labeled_text(df.where(F.col("sentiment").isNotNull()), f"{out_dir}/labeled", "sentiment", "review")
    write_labeled_text(df.where(F.col("sentiment").isNull()), f"{out_dir}/unlabeled", None, "review")
    return lines


def labeled_text_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or work_dir(spark, "labeled_text_roundtrip")
    df = _with_text(spark, data_dir)
    write_labeled_text(df, f"{out_dir}/all", "sentiment", "review")
    return read_labeled_text(spark, f"{out_dir}/all")


# ------------------------------------------------------------ raw file ingest
def file_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or work_dir(spark, "review_file_ingest")
    return ingest_review_lines(spark, tables.review_lines(spark, data_dir), out_dir)

