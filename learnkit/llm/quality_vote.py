"""Quality filtering by weak supervision.

Each rule votes for a text (1), against it (-1) or abstains (0).  No rule is
trusted outright: expectation-maximisation over the votes of the whole corpus
estimates how often each rule votes how on good texts and on texts with each
kind of fault, and a text's posterior probability of being good decides.

Statistics and votes are Spark expressions.  Estimation only needs how many
texts share each pattern of votes, at most three to the number of rules.
"""

from __future__ import annotations

from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnkit.llm.corpus import stage

SPACE = r"[\x20\x09-\x0D]+"
TRUST = 10.0
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` reads it per element."""
    return F.transform(F.array(value), use)[0]


def repeated_window_words(words: Column, width: int = 5) -> Column:
    """How many words stand in a window of ``width`` words that occurs twice or more in the text."""

    def hashes(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - width), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(width)]))

    def starts(s: Column) -> Column:
        same = lambda p, j: F.coalesce(F.get(s, j)["h"] == p["h"], F.lit(False))
        return F.array_sort(F.filter(
            F.transform(s, lambda p, i: F.when(same(p, i - 1) | same(p, i + 1), p["i"])), lambda x: x.isNotNull()))

    def covered(s: Column) -> Column:
        first = F.struct(F.lit(-width).alias("at"), F.lit(0).alias("n"))
        step = lambda a, i: F.struct(i.alias("at"), (a["n"] + F.least(F.lit(width), i - a["at"])).alias("n"))
        return F.aggregate(starts(s), first, step, lambda a: a["n"])

    placed = lambda h: F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
    count = lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), _let(placed(h), covered)).otherwise(0)
    return F.when(F.size(words) > width, _let(words, lambda w: _let(hashes(w), count))).otherwise(0)


def statistics(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Counts that the rules read, for every whole text; a null text has no words.

    ``word_chars`` are code points in words, ``n_dup_lines`` lines with a word
    equal to an earlier line, ``n_repeat_words`` words in repeated windows.
    """
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    read = docs.select(*keep, value.alias("_text"), F.array_remove(F.split(value, SPACE), "").alias("_words"))
    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    long = lambda c: c.cast("long")
    return read.select(
        *keep,
        long(F.size("_words")).alias("n_words"),
        long(F.length(F.array_join("_words", ""))).alias("word_chars"),
        long(F.regexp_count("_text", F.lit(r"[#*$%&|<>]"))).alias("n_symbols"),
        long(_let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))).alias("n_dup_lines"),
        long(repeated_window_words(F.col("_words"))).alias("n_repeat_words"),
        long(F.size(F.array_distinct("_words"))).alias("n_distinct"),
        long(F.regexp_count("_text", F.lit(r"\p{Lu}"))).alias("n_upper"),
        long(F.regexp_count("_text", F.lit(r"[!?]{2}"))).alias("n_shouts"),
        long(_let(lines, F.size)).alias("n_lines"),
    )


def rules() -> dict[str, Column]:
    """Votes of every rule over the columns of ``statistics``."""

    def share(part: str, whole: str, good: float, bad: float) -> Column:
        ratio = F.col(part) / F.greatest(F.col(whole), F.lit(1))
        return F.when(ratio <= good, 1).when(ratio > bad, -1).otherwise(0)

    word_length = F.col("word_chars") / F.greatest("n_words", F.lit(1))
    return {
        "enough_words": F.when(F.col("n_words") < 10, -1).when(F.col("n_words") >= 30, 1).otherwise(0),
        "word_length": F.when(word_length.between(3, 10), 1).when((word_length < 2) | (word_length > 14), -1).otherwise(0),
        "few_symbols": share("n_symbols", "n_words", 0.02, 0.1),
        "few_repeated_windows": share("n_repeat_words", "n_words", 0.05, 0.2),
        "few_repeated_lines": F.when(F.col("n_lines") < 3, 0).otherwise(share("n_dup_lines", "n_lines", 0.05, 0.3)),
        "few_capitals": share("n_upper", "word_chars", 0.1, 0.3),
        "no_shouting": share("n_shouts", "n_words", 0.01, 0.05),
        "varied_words": F.when(F.col("n_words") < 50, 0).when(F.col("n_distinct") < 0.1 * F.col("n_words"), -1).otherwise(0),
    }


def estimate(patterns: dict[tuple[int, ...], int], rounds: int = 60) -> list[tuple[float, list[dict[int, float]]]]:
    """Log-probabilities of each kind of text and, per rule, of its votes on that kind.

    The first kind are good texts; each further one has the fault that one rule
    looks for, as texts bad in different ways get different votes.  Starts from
    texts with a vote against them having just that fault, then re-estimates how
    each rule votes and what each text is until both settle.  Abstaining says
    nothing either way.  One virtual text per vote keeps the estimates finite.  A fault that only one rule sees could
    as well be that rule's error on good texts, so votes against these are taken
    to be TRUST times rarer than counted.
    """
    width = len(next(iter(patterns), ()))
    against = {v: [i + 1 for i, x in enumerate(v) if x < 0] or [0] for v in patterns}
    share = {v: [1 / len(k) if c in k else 0.0 for c in range(width + 1)] for v, k in against.items()}
    kinds: list[tuple[float, list[dict[int, float]]]] = []
    for _ in range(rounds):
        kinds = []
        for c in range(width + 1):
            seen = [{-1: 1.0, 1: 1.0} for _ in range(width)]
            mass = 1.0
            for votes, n in patterns.items():
                part = n * share[votes][c]
                mass += part
                for s, v in zip(seen, votes):
                    if v:
                        s[v] += part
            if c == 0:
                for s in seen:
                    s[1] *= TRUST
            kinds.append((log(mass), [{0: 0.0} | {v: log(x / sum(s.values())) for v, x in s.items()} for s in seen]))
        for votes in patterns:
            fit = [p + sum(s[v] for s, v in zip(seen, votes)) for p, seen in kinds]
            odds = [exp(f - max(fit)) for f in fit]
            share[votes] = [o / sum(odds) for o in odds]
    return kinds


def assess(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",), least: float = 0.5) -> DataFrame:
    """``keep`` columns, statistics, ``base_failed``, ``quality`` and ``kept`` of every row.

    ``base_failed`` marks texts with under 10 words or over a fifth of them in
    repeated windows, null and empty ones included; these are never kept.
    ``quality`` is the posterior probability of a good text, and others are kept
    from ``least`` on.  Repeated rows are each assessed.
    """
    votes = rules()
    counted = stage(statistics(docs, text, keep), "text_statistics").withColumns({f"_{k}": v for k, v in votes.items()})
    names = [f"_{k}" for k in votes]
    patterns = {tuple(r)[:-1]: r["count"] for r in counted.groupBy(*names).count().collect()}
    fits = []
    for prior, seen in estimate(patterns):
        fit = F.lit(prior)
        for name, w in zip(names, seen):
            fit = fit + F.when(F.col(name) == 1, w[1]).when(F.col(name) == -1, w[-1]).otherwise(w[0])
        fits.append(fit)
    faulty = sum((F.exp(fit - fits[0]) for fit in fits[1:]), F.lit(0.0))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = counted.withColumn("base_failed", failed).withColumn("quality", 1 / (1 + faulty))
    return judged.select(
        *keep, *STATISTICS, "base_failed", (~F.col("base_failed") & (F.col("quality") >= least)).alias("kept"), "quality")
