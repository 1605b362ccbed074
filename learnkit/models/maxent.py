"""Maximum entropy over string features, fitted by generalised iterative scaling.

An event is an outcome with a bag of feature strings.  Weights exist only for
(feature, outcome) pairs seen together and start at 0.  Each round:

    P(y | e)       = exp(s_y) / sum_y' exp(s_y'),  s_y = sum of e's weights for y
    expected(f, y) = sum of P(y | e) over events containing f
    w(f, y)       += ln(observed(f, y) / expected(f, y)) / C

with C the largest number of features of any event, all from the same
round's P.

What an event adds to the expectations depends on its features alone, so equal
bags are merged into one row that holds their features as numbers and how many
events it stands for.  In a round every task reads its bags, adds up what it
expects of each feature, and only these sums are shuffled.  The weights, one
vector per outcome, go to all tasks while there are at most
``BROADCAST_FEATURE_LIMIT`` features.  Beyond that the bags are exploded once
and joined with the weight table in every round.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from learnkit.session import staged

# Weight tables up to this many features are shipped to every task.
BROADCAST_FEATURE_LIMIT = 2_000_000


def feature_strings(cols: Sequence[str]) -> Column:
    """'<column>=<value>' for each non-null column value."""
    return F.filter(
        F.array(*[F.when(F.col(c).isNotNull(), F.concat(F.lit(f"{c}="), F.col(c).cast("string"))) for c in cols]),
        lambda x: x.isNotNull(),
    )


def merged_events(events: DataFrame) -> DataFrame:
    """One row per different list of ``features``: ``bag``, ``features`` and the number of events ``n``."""
    bags = events.groupBy("features").agg(F.count("*").alias("n"))
    return staged(bags.withColumn("bag", F.monotonically_increasing_id()), "event_bags")


def numbered_bags(events: DataFrame, names: np.ndarray) -> DataFrame:
    """Every different list ``on`` of features and its number of events ``n``.

    A feature's number is the place of its hash in the sorted ``names``, which
    every task has, so events are merged as short lists of numbers.
    """
    sent = events.sparkSession.sparkContext.broadcast(names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column(0)
            ends = np.r_[0, np.cumsum(hashes.value_lengths().to_numpy())]
            places = np.searchsorted(sent.value, hashes.flatten().to_numpy())
            on = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(places, pa.int32()))
            yield pa.RecordBatch.from_arrays([on], names=["on"])

    hashed = events.select(F.transform("features", lambda f: F.xxhash64(f)).alias("hashes"))
    return staged(hashed.mapInArrow(run, "on array<int>").groupBy("on").agg(F.count("*").alias("n")), "numbered_bags")


def fit_maxent(events: DataFrame, key: str, outcome: str, features: str, rounds: int = 10) -> DataFrame:
    """Returns the weight table (feature, outcome, weight) after ``rounds`` rounds."""
    read = events.select(F.col(outcome).cast("string").alias("outcome"), F.col(features).alias("features"))
    bags = staged(read, "outcome_events").where(F.size("features") > 0)  # the only pass over ``events``
    pairs = bags.select("outcome", F.explode("features").alias("feature"))
    observed = staged(pairs.groupBy("feature", "outcome").agg(F.count("*").cast("double").alias("observed")).withColumn(
        "name", F.xxhash64("feature")), "observed_features")
    outcomes = sorted(r[0] for r in observed.select("outcome").distinct().collect())
    most = bags.agg(F.max(F.size("features"))).first()[0] or 1
    different, hashes = observed.agg(F.count_distinct("feature"), F.count_distinct("name")).first()
    if different > BROADCAST_FEATURE_LIMIT or hashes < different:
        return _fit_by_joins(merged_events(bags), observed.drop("name"), outcomes, rounds, most)

    place = F.array_position(F.array(*map(F.lit, outcomes)), F.col("outcome")) - 1 if outcomes else F.lit(0)
    table = observed.select("name", place.cast("int").alias("y"), "observed").toArrow()  # as large as the model
    name, y, seen = (table[c].to_numpy() for c in ("name", "y", "observed"))
    names, at = np.unique(name, return_inverse=True)
    held = numbered_bags(bags, names)

    weights = np.zeros((len(outcomes), len(names)))
    for _ in range(rounds):
        found = expectations(held, weights).toArrow()
        expected = np.zeros_like(weights)
        expected[found["y"].to_numpy(), found["at"].to_numpy()] = found["expected"].to_numpy()
        weights[y, at] += np.log(seen / expected[y, at]) / most
    fitted = pa.table({"name": name, "outcome": pa.array([outcomes[i] for i in y], pa.string()), "weight": weights[y, at]})
    return observed.join(events.sparkSession.createDataFrame(fitted), ["name", "outcome"]).select("feature", "outcome", "weight")


def expectations(bags: DataFrame, weights: np.ndarray) -> DataFrame:
    """What the model ``weights`` (outcomes x features) expects of each feature ``at`` with outcome ``y``."""
    sent = bags.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = sent.value
        total = np.zeros_like(weights)
        for batch in batches:
            if not batch.num_rows:
                continue
            on = batch.column("on")
            features, sizes = on.flatten().to_numpy(), on.value_lengths().to_numpy()
            scores = np.add.reduceat(weights[:, features], np.r_[0, np.cumsum(sizes)[:-1]], axis=1)
            odds = np.exp(scores - scores.max(0))
            events = odds / odds.sum(0) * batch.column("n").to_numpy()
            for row, share in zip(total, events):
                row += np.bincount(features, np.repeat(share, sizes), len(row))
        y, at = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(y, pa.int32()), pa.array(at, pa.int32()), pa.array(total[y, at])], names=["y", "at", "expected"])

    sums = bags.select("n", "on").mapInArrow(run, "y int, at int, expected double")
    return sums.groupBy("y", "at").agg(F.sum("expected").alias("expected"))


# ------------------------------------------------------------ weights too many to ship
def _wide(weights: DataFrame, outcomes: Sequence[str]) -> DataFrame:
    return weights.groupBy("feature").agg(
        *[F.max(F.when(F.col("outcome") == y, F.col("weight"))).alias(f"w_{i}") for i, y in enumerate(outcomes)]
    )


def _join_weights(pairs: DataFrame, wide: DataFrame, n_features: int) -> DataFrame:
    side = F.broadcast(wide) if n_features <= BROADCAST_FEATURE_LIMIT else wide
    return pairs.join(side, "feature", "left")


def _probabilities(joined: DataFrame, outcomes: Sequence[str], key: str) -> DataFrame:
    """Adds p_i = P(outcome i | event) to each (event, feature) row."""
    w = Window.partitionBy(key)
    scored = joined
    for i in range(len(outcomes)):
        scored = scored.withColumn(f"s_{i}", F.sum(F.coalesce(F.col(f"w_{i}"), F.lit(0.0))).over(w))
    top = F.greatest(*[F.col(f"s_{i}") for i in range(len(outcomes))]) if len(outcomes) > 1 else F.col("s_0")
    scored = scored.withColumn("_top", top)
    denom = sum((F.exp(F.col(f"s_{i}") - F.col("_top")) for i in range(1, len(outcomes))), F.exp(F.col("s_0") - F.col("_top")))
    for i in range(len(outcomes)):
        scored = scored.withColumn(f"p_{i}", F.exp(F.col(f"s_{i}") - F.col("_top")) / denom)
    return scored


def _fit_by_joins(bags: DataFrame, observed: DataFrame, outcomes: Sequence[str], rounds: int, most: int) -> DataFrame:
    """The same rounds with the weights as a table that is joined with the exploded bags."""
    pairs = staged(bags.select("bag", "n", F.explode("features").alias("feature")), "exploded_bags")
    weights = observed.select("feature", "outcome", F.lit(0.0).alias("weight"))
    for _ in range(rounds):
        known = _probabilities(pairs.join(_wide(weights, outcomes), "feature"), outcomes, "bag")
        sums = known.groupBy("feature").agg(*[F.sum(F.col(f"p_{i}") * F.col("n")).alias(f"e_{i}") for i in range(len(outcomes))])
        each = F.explode(F.array(*[F.struct(F.lit(y).alias("outcome"), F.col(f"e_{i}").alias("expected")) for i, y in enumerate(outcomes)]))
        expected = sums.select("feature", each.alias("x")).select("feature", "x.*")
        weights = staged(weights.join(observed, ["feature", "outcome"]).join(expected, ["feature", "outcome"]).select(
            "feature", "outcome", (F.col("weight") + F.log(F.col("observed") / F.col("expected")) / most).alias("weight")), "feature_weights")
    return weights


def score_maxent(
    events: DataFrame, key: str, features: str, weights: DataFrame, outcomes: Sequence[str]
) -> DataFrame:
    """(key, p_<outcome> ...) per event; a missing (feature, outcome) pair adds 0,
    and events with no known feature get equal probabilities."""
    outcomes = list(outcomes)
    n_features = weights.select("feature").distinct().count()
    wide = _wide(weights, outcomes)
    pairs = events.select(key, F.explode_outer(features).alias("feature"))
    joined = _join_weights(pairs, wide, n_features)
    sums = joined.groupBy(key).agg(
        *[F.sum(F.coalesce(F.col(f"w_{i}"), F.lit(0.0))).alias(f"s_{i}") for i in range(len(outcomes))]
    )
    top = F.greatest(*[F.col(f"s_{i}") for i in range(len(outcomes))]) if len(outcomes) > 1 else F.col("s_0")
    denom = sum((F.exp(F.col(f"s_{i}") - top) for i in range(1, len(outcomes))), F.exp(F.col("s_0") - top))
    return sums.select(key, *[(F.exp(F.col(f"s_{i}") - top) / denom).alias(f"p_{y}") for i, y in enumerate(outcomes)])
