"""Strings that may be words missing from a lexicon, found in unspaced text.

A word-like string holds together (its parts meet far more often than chance
has it) and stands beside many different characters.  Texts that occur often
are cut up once and weighed, and every string is counted map-side before it is
shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnkit.functions.text import code_points

HAN = "[\\x{4E00}-\\x{9FFF}]"


def _strings(texts: DataFrame, longest: int) -> DataFrame:
    """Counts ``n`` of each string of up to ``longest`` Han characters with its neighbours ('' at the ends of a text)."""
    chars = texts.select("n", code_points(F.col("text")).alias("chars"))
    places = chars.select("n", F.posexplode_outer(F.transform(
        "chars", lambda _, i: F.struct(
            F.when(i > 0, F.get("chars", i - 1)).otherwise("").alias("before"),
            F.slice("chars", i + 1, longest + 1).alias("ahead")))).alias("at", "place")).where("place is not null")
    run = F.regexp_extract(F.array_join(F.slice("place.ahead", 1, longest), ""), f"^{HAN}*", 0)
    runs = places.select("n", "place.before", "place.ahead", run.alias("run")).where("run != ''")
    lengths = F.explode(F.sequence(F.lit(1), F.char_length("run")))
    cut = runs.select("n", "before", "ahead", "run", lengths.alias("size"))
    return cut.select(
        F.substring(F.col("run"), F.lit(1), F.col("size")).alias("word"), "before",
        F.coalesce(F.get("ahead", F.col("size")), F.lit("")).alias("after"), "n",
    ).groupBy("word", "before", "after").agg(F.sum("n").alias("n"))


def _entropy(strings: DataFrame, totals: DataFrame, side: str) -> DataFrame:
    """How varied the neighbours on one side are; 0 if there is only one."""
    share = F.col("n") / F.col("occurrences")
    return strings.groupBy("word", side).agg(F.sum("n").alias("n")).join(totals, "word").groupBy("word").agg(
        F.greatest(-F.sum(share * F.log(share)), F.lit(0.0)).alias("entropy"))


def new_words(texts: DataFrame, text: str, lexicon: DataFrame, longest: int = 4, least: int = 5) -> DataFrame:
    """Strings of 2 to ``longest`` Han characters that occur at least ``least`` times and are no lexicon word.

    Gives ``word``, ``occurrences``, ``cohesion`` (the least pointwise mutual
    information of its two parts, over all cuts), ``left_entropy`` and
    ``right_entropy``.
    """
    repeated = texts.select(F.col(text).alias("text")).where("text is not null").groupBy("text").agg(F.count("*").alias("n"))
    strings = _strings(repeated, longest).checkpoint(eager=True)
    counts = strings.groupBy("word").agg(F.sum("n").alias("occurrences")).where(F.col("occurrences") >= least).checkpoint(eager=True)
    characters = strings.where(F.char_length("word") == 1).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    found = counts.where(F.char_length("word") > 1).join(lexicon.select("word"), "word", "left_anti")

    # The parts of a string occur at least as often as it does, so they are among the counts.
    cuts = found.select("word", "occurrences", F.explode(F.sequence(F.lit(1), F.char_length("word") - 1)).alias("cut")).select(
        "word", "occurrences", F.substring(F.col("word"), F.lit(1), F.col("cut")).alias("first"),
        F.substring(F.col("word"), F.col("cut") + 1, F.lit(longest)).alias("second"))
    part = lambda name: counts.select(F.col("word").alias(name), F.col("occurrences").alias(f"n_{name}"))
    together = F.log(F.lit(float(characters)) * F.col("occurrences") / (F.col("n_first").cast("double") * F.col("n_second")))
    cohesion = cuts.join(part("first"), "first").join(part("second"), "second").groupBy("word").agg(F.min(together).alias("cohesion"))

    return found.join(cohesion, "word").join(
        _entropy(strings, found, "before").withColumnRenamed("entropy", "left_entropy"), "word").join(
        _entropy(strings, found, "after").withColumnRenamed("entropy", "right_entropy"), "word")
