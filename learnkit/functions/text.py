"""Text column expressions: cleaning, tokenising, stop words, masking.

All are built-in Spark SQL expressions, so they run inside generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s: space, tab, line feed, vertical tab, form feed, carriage return.
# A no-break space is not white space.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"
WHITESPACE_RUN = WHITESPACE_CLASS + "+"

# The two masking rules applied to short messages: ASCII digit runs, then
# ASCII lower-case letter runs, each replaced by a fixed placeholder word.
DEFAULT_MASK_RULES = [("[0-9]+", "数字"), ("[a-z]+", "小写字母")]


def clean_text(col: Column) -> Column:
    """Delete double quotes, then backslashes, then ``<br />``; no space is put in."""
    c = F.replace(col, F.lit('"'), F.lit(""))
    c = F.replace(c, F.lit("\\"), F.lit(""))
    return F.replace(c, F.lit("<br />"), F.lit(""))


def single_line(col: Column) -> Column:
    """Turn each tab, line feed or carriage return into one space."""
    return F.translate(col, "\t\n\r", "   ")


def split_whitespace(col: Column) -> Column:
    """Split on runs of white space, dropping empty tokens."""
    return F.filter(F.split(col, WHITESPACE_RUN), lambda t: t != F.lit(""))


def tokenize(col: Column, lower: bool = True) -> Column:
    """Lower-cased (full Unicode case mapping) white-space tokens."""
    return split_whitespace(F.lower(col) if lower else col)


def english_stop_words() -> list[str]:
    """Spark's default English stop-word list."""
    from pyspark.ml.feature import StopWordsRemover

    return list(StopWordsRemover.loadDefaultStopWords("english"))


def remove_stop_words(tokens: Column, words: Sequence[str] | None = None, case_sensitive: bool = False) -> Column:
    """Drop every token equal to a stop word, keeping order and repeats."""
    words = english_stop_words() if words is None else list(words)
    if not case_sensitive:
        words = sorted({w.lower() for w in words})
        stop = F.array(*[F.lit(w) for w in words]) if words else F.array().cast("array<string>")
        return F.filter(tokens, lambda t: ~F.array_contains(stop, F.lower(t)))
    stop = F.array(*[F.lit(w) for w in words]) if words else F.array().cast("array<string>")
    return F.filter(tokens, lambda t: ~F.array_contains(stop, t))


def review_tokens(review: Column, stop_words: Sequence[str] | None = None) -> Column:
    """Cleaned, lower-cased, white-space split review with stop words removed."""
    return remove_stop_words(tokenize(clean_text(review)), stop_words)


def mask_patterns(col: Column, rules: Sequence[tuple[str, str]] = DEFAULT_MASK_RULES) -> Column:
    """Apply ordered (regex, name) rules; each replaces every match by its name."""
    out = col
    for pattern, name in rules:
        out = F.regexp_replace(out, pattern, name.replace("\\", "\\\\").replace("$", "\\$"))
    return out


def shingles(tokens: Column, n: int = 3) -> Column:
    """Every run of ``n`` consecutive tokens joined by one space.

    A list shorter than ``n`` (but not empty) gives one shingle of all tokens.
    """
    size = F.size(tokens)
    runs = F.transform(
        F.sequence(F.lit(0), size - F.lit(n)),
        lambda i: F.array_join(F.slice(tokens, i + 1, n), " "),
    )
    return (
        F.when(size == 0, F.array().cast("array<string>"))
        .when(size < n, F.array(F.array_join(tokens, " ")))
        .otherwise(runs)
    )


def code_points(col: Column) -> Column:
    """The text as an array of code points (surrogate pairs kept whole)."""
    return F.regexp_extract_all(col, F.lit("(?s)."), 0)


def code_point_length(col: Column) -> Column:
    return F.char_length(col)
