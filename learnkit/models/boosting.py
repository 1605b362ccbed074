"""Multiclass boosted trees with second-order (Newton) steps.

Per round, softmax gradients g = p - y and Hessians h = max(2p(1 - p), eps)
are computed for every class.  Trees grow level by level: one aggregation
pass per level sums (g, h) per (class, node, feature, bin) for all classes at
once, where bins come from approximate quantiles of each feature (null and
the missing-value sentinel form their own bin).  The histogram is bounded by
classes x nodes x features x bins, independent of the row count, so it is
the only thing that reaches the driver; there the best split per node is
chosen with

    gain = 1/2 [GL^2/(HL+l) + GR^2/(HR+l) - G^2/(H+l)] - gamma

trying missing values on both sides.  Leaves are -G / (H + l), shrunk by the
learning rate.  Every task sums its own rows before anything is shuffled, and
margins are written every few rounds, so few trees are worked out again.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnkit.session import staged

EPS = 1e-16


@dataclass
class Tree:
    """Nodes keyed by id (root 0, children 2n+1 left / 2n+2 right)."""

    splits: dict = field(default_factory=dict)  # node -> (feature index, bin cut, missing goes left)
    leaves: dict = field(default_factory=dict)  # node -> value

    def to_json(self) -> dict:
        return {"splits": {str(k): v for k, v in self.splits.items()}, "leaves": {str(k): v for k, v in self.leaves.items()}}

    @staticmethod
    def from_json(d: dict) -> "Tree":
        return Tree({int(k): tuple(v) for k, v in d["splits"].items()}, {int(k): v for k, v in d["leaves"].items()})


@dataclass
class NewtonBooster:
    features: list[str]
    thresholds: list[list[float]]
    classes: int
    trees: list[list[Tree]]  # rounds x classes
    missing: float | None
    labels: list | None = None

    # ------------------------------------------------------------ expressions
    def bin_exprs(self) -> list[Column]:
        return [_bin_expr(_clean(F.col(c), self.missing), t) for c, t in zip(self.features, self.thresholds)]

    def margin_exprs(self, bins: Sequence[Column]) -> list[Column]:
        out = []
        for k in range(self.classes):
            total = F.lit(0.0)
            for round_trees in self.trees:
                total = total + _tree_expr(round_trees[k], bins)
            out.append(total)
        return out

    def transform(self, df: DataFrame, prefix: str = "") -> DataFrame:
        """Adds ``probability`` (array, sums to 1), ``prediction`` (class index)
        and ``confidence`` (probability of the predicted class)."""
        bins = [F.col(f"_b{j}") for j in range(len(self.features))]
        work = df.select("*", *[e.alias(f"_b{j}") for j, e in enumerate(self.bin_exprs())])
        margins = self.margin_exprs(bins)
        work = work.select("*", *[m.alias(f"_m{k}") for k, m in enumerate(margins)])
        probs = _softmax([F.col(f"_m{k}") for k in range(self.classes)])
        work = work.withColumn("probability", F.array(*probs))
        best = F.array_position(F.col("probability"), F.array_max("probability")) - 1
        return work.withColumn("prediction", best.cast("int")).withColumn(
            "confidence", F.array_max("probability")
        ).drop(*[f"_b{j}" for j in range(len(self.features))], *[f"_m{k}" for k in range(self.classes)])

    # ------------------------------------------------------------ persistence
    def to_json(self) -> str:
        return json.dumps({
            "features": self.features, "thresholds": self.thresholds, "classes": self.classes,
            "missing": self.missing, "labels": self.labels,
            "trees": [[t.to_json() for t in rt] for rt in self.trees],
        })

    @staticmethod
    def from_json(text: str) -> "NewtonBooster":
        d = json.loads(text)
        return NewtonBooster(
            d["features"], d["thresholds"], d["classes"],
            [[Tree.from_json(t) for t in rt] for rt in d["trees"]], d["missing"], d.get("labels"),
        )

    def save(self, spark, path: str) -> None:
        spark.createDataFrame([(self.to_json(),)], "value string").coalesce(1).write.mode("overwrite").text(path)

    @staticmethod
    def load(spark, path: str) -> "NewtonBooster":
        return NewtonBooster.from_json(spark.read.text(path).first()[0])


def _clean(c: Column, missing: float | None) -> Column:
    c = c.cast("double")
    if missing is None:
        return c
    return F.when(c != F.lit(missing), c)


def _bin_expr(x: Column, thresholds: Sequence[float]) -> Column:
    """Number of thresholds <= x (0..T); null stays null (missing)."""
    if not thresholds:
        return F.when(x.isNotNull(), F.lit(0))
    arr = F.array(*[F.lit(float(t)) for t in thresholds])
    return F.when(x.isNotNull(), F.size(F.filter(arr, lambda t: t <= x)))


def _goes_left(b: Column, cut: int, missing_left: bool) -> Column:
    return F.when(b.isNull(), F.lit(missing_left)).otherwise(b < F.lit(cut))


def _tree_expr(tree: Tree, bins: Sequence[Column], node: int = 0) -> Column:
    if node in tree.leaves:
        return F.lit(float(tree.leaves[node]))
    if node not in tree.splits:
        return F.lit(0.0)
    j, cut, mleft = tree.splits[node]
    return F.when(_goes_left(bins[j], cut, mleft), _tree_expr(tree, bins, 2 * node + 1)).otherwise(
        _tree_expr(tree, bins, 2 * node + 2)
    )


def _softmax(margins: Sequence[Column]) -> list[Column]:
    top = F.greatest(*margins) if len(margins) > 1 else margins[0]
    exps = [F.exp(m - top) for m in margins]
    denom = exps[0]
    for e in exps[1:]:
        denom = denom + e
    return [e / denom for e in exps]


def _best_split(hist: dict, total: tuple, reg_lambda: float, gamma: float, min_child_weight: float, nbins: list[int]):
    """hist[(j, bin)] = (g, h) with bin -1 for missing; returns
    (gain, j, cut, missing_left, left sums, right sums) or None."""
    big_g, big_h = total
    parent = big_g * big_g / (big_h + reg_lambda)
    best = None
    for j, nb in enumerate(nbins):
        mg, mh = hist.get((j, -1), (0.0, 0.0))
        gl = hl = 0.0
        for cut in range(1, nb + 1):
            g, h = hist.get((j, cut - 1), (0.0, 0.0))
            gl += g
            hl += h
            for mleft in (True, False):
                lg, lh = (gl + mg, hl + mh) if mleft else (gl, hl)
                rg, rh = big_g - lg, big_h - lh
                if lh < min_child_weight or rh < min_child_weight:
                    continue
                gain = 0.5 * (lg * lg / (lh + reg_lambda) + rg * rg / (rh + reg_lambda) - parent) - gamma
                if gain > 1e-12 and (best is None or gain > best[0] + 1e-12):
                    best = (gain, j, cut, mleft, (lg, lh), (rg, rh))
    return best


def _nodes(tree: Tree, bins: np.ndarray) -> np.ndarray:
    """The node that each column of ``bins`` (features x rows, -1 for missing) reaches."""
    node = np.zeros(bins.shape[1], np.int64)
    for n, (j, cut, missing_left) in sorted(tree.splits.items()):
        at = np.flatnonzero(node == n)
        b = bins[j, at]
        node[at] = np.where(np.where(b < 0, missing_left, b < cut), 2 * n + 1, 2 * n + 2)
    return node


def _histograms(rows: DataFrame, added: list[list[Tree]], growing: list[Tree], nbins: list[int]) -> DataFrame:
    """Sums of gradients and Hessians per class, node, feature and bin.

    Each task adds up its own rows, so what is shuffled does not grow with them.
    ``rows`` has ``y``, ``bins`` and the ``margins`` without the trees in ``added``.
    """
    width = max(nbins, default=0) + 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            bins = batch.column("bins").flatten().to_numpy().reshape(batch.num_rows, -1).T
            margins = batch.column("margins").flatten().to_numpy().reshape(batch.num_rows, -1).T.copy()
            for trees in added:
                for k, tree in enumerate(trees):
                    nodes = _nodes(tree, bins)
                    leaf = np.zeros(int(nodes.max()) + 1)
                    for n, value in tree.leaves.items():
                        if n < len(leaf):
                            leaf[n] = value
                    margins[k] += leaf[nodes]
            odds = np.exp(margins - margins.max(0))
            p = odds / odds.sum(0)
            for k, tree in enumerate(growing):
                g, h = p[k] - (batch.column("y").to_numpy() == k), np.maximum(2 * p[k] * (1 - p[k]), EPS)
                nodes = _nodes(tree, bins)
                for n in np.unique(nodes).tolist():
                    if n in tree.leaves:
                        continue
                    own = nodes == n
                    held = total.setdefault((k, n), np.zeros((len(nbins), width, 2)))
                    for j, b in enumerate(bins[:, own]):
                        held[j, :, 0] += np.bincount(b + 1, g[own], width)
                        held[j, :, 1] += np.bincount(b + 1, h[own], width)
        out = [(k, n, j, b - 1, *held[j, b].tolist()) for (k, n), held in total.items() for j, b in np.argwhere(held[:, :, 1]).tolist()]
        columns = list(zip(*out)) or [()] * 6
        types = [pa.int32()] * 4 + [pa.float64()] * 2
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["k", "node", "j", "bin", "g", "h"])

    found = rows.select("y", "bins", "margins").mapInArrow(run, "k int, node int, j int, bin int, g double, h double")
    return found.groupBy("k", "node", "j", "bin").agg(F.sum("g").alias("g"), F.sum("h").alias("h"))


def fit_newton_boost(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    num_classes: int,
    rounds: int = 20,
    eta: float = 0.1,
    max_depth: int = 3,
    reg_lambda: float = 1.0,
    gamma: float = 0.0,
    min_child_weight: float = 1.0,
    bins: int = 32,
    missing: float | None = -999.0,
    checkpoint_every: int = 5,
) -> NewtonBooster:
    """``label`` holds class indices 0..num_classes-1; at least one feature is needed."""
    features = list(features)
    cleaned = df.select(F.col(label).cast("int").alias("y"), *[_clean(F.col(c), missing).alias(c) for c in features])
    probs = [i / bins for i in range(1, bins)]
    thresholds = [sorted({float(v) for v in q if v is not None and not math.isnan(v)}) for q in cleaned.approxQuantile(features, probs, 0.001)]
    model = NewtonBooster(features, thresholds, num_classes, [], missing)
    nbins = [len(t) for t in thresholds]
    binned = F.array(*[F.coalesce(_bin_expr(F.col(c), t), F.lit(-1)) for c, t in zip(features, thresholds)])
    work = staged(cleaned.select("y", binned.alias("bins"), F.array(*[F.lit(0.0)] * num_classes).alias("margins")), "boosting_rows")

    added: list[list[Tree]] = []  # rounds whose trees the stored margins lack
    for r in range(rounds):
        trees = [Tree() for _ in range(num_classes)]
        open_nodes = {(k, 0) for k in range(num_classes)}
        sums: dict[tuple[int, int], tuple[float, float]] = {}
        for depth in range(max_depth):
            hist: dict[tuple[int, int], dict] = {}
            for k, node, j, b, g, h in _histograms(work, added, trees, nbins).collect():
                hist.setdefault((k, node), {})[j, b] = (g, h)
            ahead = set()
            for k, n in sorted(open_nodes & hist.keys()):
                found = hist[k, n]
                total = tuple(sum(v[i] for (j, _), v in found.items() if j == 0) for i in (0, 1))
                best = _best_split(found, total, reg_lambda, gamma, min_child_weight, nbins)
                if best is None:
                    trees[k].leaves[n] = -total[0] / (total[1] + reg_lambda) * eta
                    continue
                _, j, cut, missing_left, left, right = best
                trees[k].splits[n] = (j, cut, missing_left)
                sums[k, 2 * n + 1], sums[k, 2 * n + 2] = left, right
                ahead |= {(k, 2 * n + 1), (k, 2 * n + 2)}
            open_nodes = ahead
            if not open_nodes:
                break
        for k, n in open_nodes:  # the deepest nodes take the sums found when their parent split
            g, h = sums[k, n]
            trees[k].leaves[n] = -g / (h + reg_lambda) * eta
        model.trees.append(trees)
        added.append(trees)
        if len(added) == checkpoint_every and r + 1 < rounds:
            at = [F.when(F.get("bins", F.lit(j)) >= 0, F.get("bins", F.lit(j))) for j in range(len(features))]
            margins = [sum((_tree_expr(t[k], at) for t in added), F.get("margins", F.lit(k))) for k in range(num_classes)]
            work, added = staged(work.select("y", "bins", F.array(*margins).alias("margins")), "boosting_rows"), []
    return model
