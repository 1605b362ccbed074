"""Character n-gram language models, one per class, as count tables.

Training counts, per (class, order, context, next code point), how often the
code point follows the context of ``order`` preceding code points (orders 0
to n-1).  Context totals N(h) and the number of distinct followers T(h) come
from one more aggregate.  Scoring interpolates from the lowest order up
(Witten-Bell):

    p_0(c)   = 1 / V                                  (V: training alphabet + 1)
    p_o(c|h) = (C(h, c) + T(h) p_{o-1}(c)) / (N(h) + T(h))   when N(h) > 0

and a document's score under a class is the sum of log p over its code
points; the class with the highest joint probability wins.  Everything is
joins and aggregates: no model or document is gathered on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnkit.session import staged

BROADCAST_GRAMS = 1_000_000  # up to this many different grams are sent to every task


def _grams(text: Column, n: int) -> Column:
    """Every code point of a text together with the up to ``n - 1`` before it."""
    starts = F.array(*[F.when(F.char_length(text) >= k, F.substring(text, 1, k)) for k in range(1, n)]).cast("array<string>")
    return F.concat(starts, F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}}))."), 1))


def _counted_grams(df: DataFrame, keys: Sequence[str], text: str, n: int) -> DataFrame:
    """(keys, gram, times) over all texts."""
    grams = df.select(*keys, F.explode_outer(_grams(F.col(text), n)).alias("gram")).where(F.col("gram").isNotNull())
    return grams.groupBy(*keys, "gram").agg(F.count(F.lit(1)).alias("times"))


def _orders(grams: DataFrame, n: int) -> DataFrame:
    """Each gram's last code point ``c`` with every shorter context ``ctx`` of it."""
    size = F.char_length("gram")
    found = [F.when(size > o, F.struct(F.lit(o).alias("order"), F.substring(F.col("gram"), size - o, F.lit(o)).alias("ctx"))) for o in range(n)]
    each = grams.select("*", F.substring(F.col("gram"), size, F.lit(1)).alias("c"), F.explode(F.array(*found)).alias("o"))
    return each.where(F.col("o").isNotNull()).select(*grams.columns, "c", "o.order", "o.ctx")


def fit_char_lm(df: DataFrame, key: str, text: Column, label: str, n: int = 4) -> dict:
    """Returns count tables: ``counts`` (label, order, ctx, c, count),
    ``contexts`` (label, order, ctx, total, followers) and ``alphabet`` (V)."""
    grams = _counted_grams(df.select(F.col(label).alias("label"), text.alias("_t")), ["label"], "_t", n)
    counts = _orders(grams, n).groupBy("label", "order", "ctx", "c").agg(F.sum("times").alias("count")).checkpoint(eager=True)
    contexts = counts.groupBy("label", "order", "ctx").agg(
        F.sum("count").alias("total"), F.count(F.lit(1)).alias("followers")
    ).checkpoint(eager=True)
    alphabet = counts.where(F.col("order") == 0).select("c").distinct().count() + 1
    labels = [r[0] for r in counts.select("label").distinct().orderBy("label").collect()]
    return {"counts": counts, "contexts": contexts, "alphabet": alphabet, "labels": labels, "n": n}


def _gram_scores(model: dict, grams: DataFrame) -> DataFrame:
    """(gram, lp_0, lp_1, ...): log p of each gram's last code point under every class."""
    n, labels = model["n"], model["labels"]
    labelled = _orders(grams, n).select("*", F.explode(F.array(*map(F.lit, labels))).alias("label"))
    joined = labelled.join(model["counts"], ["label", "order", "ctx", "c"], "left").join(
        model["contexts"], ["label", "order", "ctx"], "left"
    )
    each = joined.groupBy("gram", "label").agg(
        *[F.max(F.when(F.col("order") == o, F.coalesce(F.col("count"), F.lit(0)))).alias(f"C{o}") for o in range(n)],
        *[F.max(F.when(F.col("order") == o, F.col("total"))).alias(f"N{o}") for o in range(n)],
        *[F.max(F.when(F.col("order") == o, F.col("followers"))).alias(f"T{o}") for o in range(n)],
    )
    p = F.lit(1.0 / model["alphabet"])
    for o in range(n):
        num = F.col(f"C{o}") + F.col(f"T{o}") * p
        den = F.col(f"N{o}") + F.col(f"T{o}")
        p = F.when(F.coalesce(F.col(f"N{o}"), F.lit(0)) > 0, num / den).otherwise(p)
    scored = each.select("gram", "label", F.log(p).alias("lp"))
    return scored.groupBy("gram").agg(*[F.max(F.when(F.col("label") == x, F.col("lp"))).alias(f"lp_{i}") for i, x in enumerate(labels)])


def score_char_lm(model: dict, df: DataFrame, key: str, text: Column) -> DataFrame:
    """(key, label, log_prob) for every document and class.

    A code point's probability depends on its gram alone, so it is worked out
    once for each different gram.
    """
    n, labels = model["n"], model["labels"]
    texts = staged(df.select(key, text.alias("_t")), "scored_texts")
    scores = staged(_gram_scores(model, _counted_grams(texts, [], "_t", n).select("gram")), "gram_scores")
    if scores.count() <= BROADCAST_GRAMS:
        scores = F.broadcast(scores)
    grams = texts.select(key, F.explode_outer(_grams(F.col("_t"), n)).alias("gram")).where(F.col("gram").isNotNull())
    totals = grams.join(scores, "gram").groupBy(key).agg(*[F.sum(f"lp_{i}").alias(f"lp_{i}") for i in range(len(labels))])
    each = F.array(*[F.struct(F.lit(x).alias("label"), F.col(f"lp_{i}").alias("log_prob")) for i, x in enumerate(labels)])
    return totals.select(key, F.explode(each).alias("x")).select(key, "x.*")


def classify(model: dict, df: DataFrame, key: str, text: Column) -> DataFrame:
    """(key, prediction, log probabilities per class as a map)."""
    totals = score_char_lm(model, df, key, text)
    return totals.groupBy(key).agg(
        F.max_by("label", "log_prob").alias("prediction"),
        F.map_from_entries(F.collect_list(F.struct("label", "log_prob"))).alias("log_probs"),
    )
