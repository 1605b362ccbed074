"""Tabular feature operators.

Fitting an operator computes a few statistics with one aggregate (mean,
deviation, minimum, maximum, value counts); only those statistics reach the
driver, and they are applied as literals in a projection, so the transform
stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnkit.operators.ordering import running_totals


# ---------------------------------------------------------------- bucketing
def bucket_expr(x: Column, splits: Sequence[float]) -> Column:
    """Left-closed bucket index of ``x``; the last bucket includes its upper edge.

    Values outside [splits[0], splits[-1]] and nulls give null.
    """
    splits = [float(s) for s in splits]
    if len(splits) < 2 or any(b <= a for a, b in zip(splits, splits[1:])):
        raise ValueError("splits must be strictly ascending with at least two values")
    expr = F.lit(None).cast("int")
    last = len(splits) - 2
    # Build from the top bucket down so the first matching WHEN wins.
    conds = []
    for i in range(len(splits) - 1):
        lo, hi = splits[i], splits[i + 1]
        if i == last:
            conds.append(((x >= F.lit(lo)) & (x <= F.lit(hi)), i))
        else:
            conds.append(((x >= F.lit(lo)) & (x < F.lit(hi)), i))
    expr = None
    for cond, i in conds:
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(None).cast("int"))


def bucketize(df: DataFrame, cols: Sequence[str], splits: Sequence[float], suffix: str = "_bucket") -> DataFrame:
    return df.select("*", *[bucket_expr(F.col(c), splits).alias(c + suffix) for c in cols])


# ---------------------------------------------------------------- scaling
def fit_standardize(df: DataFrame, cols: Sequence[str]) -> dict:
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_samp(c).alias(f"s_{c}")]
    row = df.agg(*aggs).collect()[0]
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def standardize(df: DataFrame, cols: Sequence[str], stats: dict | None = None) -> DataFrame:
    """(x - mean) / sample deviation; a column with deviation 0 (or one row) gives 0."""
    stats = stats or fit_standardize(df, cols)
    out = []
    for c in df.columns:
        if c in stats:
            mean, sd = stats[c]
            if mean is None or sd is None or sd == 0 or sd != sd:
                out.append(F.when(F.col(c).isNotNull(), F.lit(0.0)).alias(c))
            else:
                out.append(((F.col(c) - F.lit(mean)) / F.lit(sd)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def fit_min_max(df: DataFrame, cols: Sequence[str]) -> dict:
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}")]
    row = df.agg(*aggs).collect()[0]
    return {c: (row[f"lo_{c}"], row[f"hi_{c}"]) for c in cols}


def min_max_scale(
    df: DataFrame, cols: Sequence[str], lo: float = -1.0, hi: float = 1.0, stats: dict | None = None
) -> DataFrame:
    """(x - min) / (max - min) * (hi - lo) + lo; (lo + hi) / 2 when max = min."""
    stats = stats or fit_min_max(df, cols)
    out = []
    for c in df.columns:
        if c in stats:
            mn, mx = stats[c]
            if mn is None or mx is None or mx == mn:
                out.append(F.when(F.col(c).isNotNull(), F.lit((lo + hi) / 2.0)).alias(c))
            else:
                out.append(
                    ((F.col(c) - F.lit(mn)) / F.lit(mx - mn) * F.lit(hi - lo) + F.lit(lo)).alias(c)
                )
        else:
            out.append(F.col(c))
    return df.select(*out)


def normalize(df: DataFrame, cols: Sequence[str], p: float = 1.0) -> DataFrame:
    """Divide each row's values by the row's p-norm; a zero row stays zero."""
    if p == float("inf"):
        norm = F.greatest(*[F.abs(F.col(c)) for c in cols])
    elif p == 1:
        norm = sum((F.abs(F.col(c)) for c in cols[1:]), F.abs(F.col(cols[0])))
    else:
        norm = F.pow(sum((F.pow(F.abs(F.col(c)), p) for c in cols[1:]), F.pow(F.abs(F.col(cols[0])), p)), 1.0 / p)
    out = []
    for c in df.columns:
        if c in cols:
            out.append(F.when(norm == 0, F.lit(0.0)).otherwise(F.col(c) / norm).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


# ---------------------------------------------------------------- categorical slots
def slot_categories(df: DataFrame, cols: Sequence[str], max_categories: int = 4) -> DataFrame:
    """Which slots have at most ``max_categories`` distinct values, and their values.

    Distinct (slot, value) pairs are aggregated map-side; values are listed
    only for categorical slots, so no list grows with the data.
    """
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("slot"), F.col(c).cast("double").alias("value")) for i, c in enumerate(cols)])
        ).alias("s")
    ).select("s.slot", "s.value")
    distinct = stacked.where(F.col("value").isNotNull()).distinct()
    counts = distinct.groupBy("slot").agg(F.count(F.lit(1)).alias("distinct_values"))
    small = counts.where(F.col("distinct_values") <= max_categories)
    values = (
        distinct.join(small.select("slot"), "slot", "left_semi")
        .groupBy("slot")
        .agg(F.sort_array(F.collect_list("value")).alias("values_map"))
    )
    all_slots = df.sparkSession.createDataFrame([(i,) for i in range(len(cols))], "slot int")
    return (
        all_slots.join(counts, "slot", "left")
        .join(values, "slot", "left")
        .select(
            F.col("slot").cast("int"),
            F.coalesce(F.col("distinct_values"), F.lit(0)).cast("long").alias("distinct_values"),
            (F.coalesce(F.col("distinct_values"), F.lit(0)) <= max_categories).alias("categorical"),
            "values_map",
        )
    )


# ---------------------------------------------------------------- category indexes
def category_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value, count) for every non-null value; partial aggregation
    combines hot values (placeholders, anonymous devices) before the shuffle."""
    stacked = df.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols]
            )
        ).alias("s")
    ).select("s.column_name", "s.value")
    return (
        stacked.where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def index_categories(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rank each column's values by descending count, ties by ascending value.

    Returns ``(column_name, value, count, index)`` with index from 0.  The rank
    is computed with a distributed global order over (column, -count, value);
    a column's first position comes from the per-column value counts.
    """
    counts = category_counts(df, cols)
    ranked = running_totals(
        counts,
        [F.col("column_name").asc(), F.col("count").desc(), F.col("value").asc()],
        [],
        count_col="position",
    )
    starts = ranked.groupBy("column_name").agg(F.min("position").alias("_start"))
    return ranked.join(F.broadcast(starts), "column_name").select(
        "column_name",
        "value",
        F.col("count").cast("long"),
        (F.col("position") - F.col("_start")).cast("int").alias("index"),
    )


def category_sizes(index: DataFrame) -> dict:
    """Number of indexed values per column (driver-side, one row per column)."""
    return {r["column_name"]: int(r["n"]) for r in index.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()}
