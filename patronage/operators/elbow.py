"""Smallest within-cluster inertia of single metrics, for choosing how many levels each needs.

On a line, clusters are intervals, so the best grouping can be computed instead of searched for.
Spark sums the values up in cells; cells are split until the grouping of whole cells is provably
close to the best grouping of the values. Only the cells' sums, some hundred rows, are collected.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.session import materialize

PARTS = 8  # a cell is split into this many of equal width


def _interval_inertias(n: np.ndarray, mean: np.ndarray, within: np.ndarray, ks: Sequence[int]) -> dict[int, float]:
    """The least inertia of at most k intervals of whole cells, for every k of ``ks``."""
    centred = mean - np.average(mean, weights=n)
    weight, first, second = (np.concatenate(([0.0], np.cumsum(n * centred**p))) for p in range(3))
    count = weight[None, :] - weight[:, None]
    total = first[None, :] - first[:, None]
    cost = np.maximum(second[None, :] - second[:, None] - total**2 / np.where(count > 0, count, 1), 0)
    cost[np.tril_indices(len(cost), -1)] = np.inf
    np.fill_diagonal(cost, 0)
    best, starts, out = cost[0], [], {}
    for k in range(1, max(ks) + 1):
        if k > 1:
            reached = best[:, None] + cost
            starts.append(reached.argmin(axis=0))
            best = reached.min(axis=0)
        edges = [len(n)]
        for start in reversed(starts):
            edges.append(int(start[edges[-1]]))
        inertia = float(within.sum())
        for stop, start in zip(edges, [*edges[1:], 0]):
            if stop > start:
                own = slice(start, stop)
                inertia += float(np.sum(n[own] * (mean[own] - np.average(mean[own], weights=n[own])) ** 2))
        out[k] = inertia
    return {k: out[k] for k in ks}


def _close_enough(inertia: float, within: float, tolerance: float) -> bool:
    """Whether the inertia of whole cells is at most ``tolerance`` above the best possible one.

    Moving every value to its cell's mean changes the root of a grouping's inertia by at most the
    root of the inertia within cells, which bounds the best inertia from below.
    """
    least = max(0.0, np.sqrt(max(0.0, inertia - within)) - np.sqrt(within)) ** 2
    return within == 0 or inertia <= (1 + tolerance) * least


def metric_elbow_sweep(df: DataFrame, metrics: Sequence[str], ks: Sequence[int] = tuple(range(1, 10)), tolerance: float = 0.05) -> DataFrame:
    """Inertia of each metric on its own for at most k clusters: metric, k, inertia.

    No inertia is more than ``tolerance`` above the smallest that any grouping reaches. Nulls are
    left out; a metric without values has inertia 0.
    """
    spark = df.sparkSession
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    rows = materialize(df.select(F.inline(pairs)).where("value IS NOT NULL")).withColumn("cell", F.lit(0))
    found = {m: dict.fromkeys(ks, 0.0) for m in metrics}
    while True:
        sums = rows.groupBy("metric", "cell").agg(
            F.count("*").alias("n"), F.avg("value").alias("mean"), (F.var_pop("value") * F.count("*")).alias("within"),
            F.min("value").alias("low"), F.max("value").alias("high"),
        ).collect()
        cells = []
        for metric in metrics:
            own = sorted((r for r in sums if r["metric"] == metric), key=lambda r: r["low"])
            if not own:
                continue
            n, mean, within = (np.array([r[c] for r in own], float) for c in ("n", "mean", "within"))
            found[metric] = _interval_inertias(n, mean, within, ks)
            least = min(found[metric].values())
            if _close_enough(least, within.sum(), tolerance):
                continue
            allowed = least * tolerance**2 / (8 * len(own))
            for number, r in enumerate(own):
                split = r["within"] > allowed and r["high"] > r["low"]
                cells.append((metric, r["cell"], number * PARTS, r["low"], (r["high"] - r["low"]) / PARTS if split else None))
        if not cells:
            break
        table = spark.createDataFrame(cells, "metric string, cell int, first int, low double, width double")
        part = F.least(F.floor((F.col("value") - F.col("low")) / F.col("width")), F.lit(PARTS - 1))
        rows = rows.join(F.broadcast(table), ["metric", "cell"]).select(
            "metric", "value", (F.col("first") + F.coalesce(part, F.lit(0))).cast("int").alias("cell")
        )
    return spark.createDataFrame([(m, k, found[m][k]) for m in metrics for k in ks], "metric string, k int, inertia double")
