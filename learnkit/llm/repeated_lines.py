"""Removal of lines that many documents share.

Lines are exploded, normalised and hashed; the documents that hold each hash
are counted, and lines of too many documents go from all but one of them.  What
stays is put together again by position.  Only hashes and positions are
shuffled by line; a hash that a third of all documents hold is pre-aggregated
when counted, and adaptive execution splits it in the join.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnkit.llm.corpus import BLANKS, stage


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z as a-z and all other characters as they are."""
    one_byte = F.octet_length(text) == F.char_length(text)
    return F.when(one_byte, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def without_repeated_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", least_chars: int = 10, least_documents: int = 2, keep_text: bool = False,
) -> DataFrame:
    """Whole texts without the lines that ``least_documents`` or more share.

    Lines are compared without the ASCII white space around them and with A-Z in
    lower case; those of fewer than ``least_chars`` code points always stay.  The
    document of the smallest key keeps its lines, however often it repeats them.
    Gives one row per input row: ``key``, ``n_lines``, ``n_dropped``,
    ``kept_sha256`` and, if asked, ``kept``.

    Null and empty texts are one empty line.  Rows with equal keys count as one
    document, as do all rows without a key, whose lines never are the ones kept
    if a document with a key has them.
    """
    lines = F.split(F.coalesce(F.col(text).cast("string"), F.lit("")), "\n", -1)
    texts = docs.select(F.col(key).alias("key"), lines.alias("lines"), F.xxhash64(key, text).alias("row"))
    exploded = texts.select("key", "row", F.posexplode_outer("lines").alias("at", "line"))
    normal = exploded.withColumn("line", F.btrim("line", F.lit(BLANKS))).where(F.char_length("line") >= least_chars)
    normal = normal.withColumn("line", lower_ascii(F.col("line")))
    # 96 bits tell the lines of any corpus apart.
    hashed = stage(normal.select("key", "row", "at", F.xxhash64("line").alias("hash"), F.hash("line").alias("check")), "line_hashes")

    shared = hashed.groupBy("hash", "check").agg(F.count_distinct(F.xxhash64("key")).alias("documents"), F.min("key").alias("keeper"))
    # Written first, so that the join can split a hash that many documents hold.
    shared = stage(shared.where(F.col("documents") >= least_documents).drop("documents"), "shared_lines")
    extra = hashed.join(shared, ["hash", "check"]).where(~F.col("key").eqNullSafe(F.col("keeper")))
    dropped = extra.groupBy("row").agg(F.collect_set("at").alias("dropped"))  # bounded by the text's lines

    found = texts.join(dropped, "row", "left").withColumn("dropped", F.coalesce("dropped", F.array().cast("array<int>")))
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    kept = F.when(F.size("dropped") == 0, F.array_join("lines", "\n")).otherwise(
        F.array_join(F.transform(places, lambda at: F.get("lines", at)), "\n"))
    found = found.select(
        F.col("key").alias(key), F.size("lines").cast("long").alias("n_lines"), F.size("dropped").cast("long").alias("n_dropped"), kept.alias("kept"))
    found = found.withColumn("kept_sha256", F.sha2("kept", 256))
    return found if keep_text else found.drop("kept")
