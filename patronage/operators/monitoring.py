"""How customers change from month end to month end: segment moves and feature drift."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.numeric import MONEY_DIGITS
from patronage.functions.ranking import exact_percentiles
from patronage.functions.time import ts_lit, whole_days
from patronage.operators.features import FEATURE_COLUMNS
from patronage.operators.segmentation import rfm_quartile_scores, rfm_rule_segments
from patronage.session import materialize

DECILES = tuple(i / 10 for i in range(1, 10))
LEAST_SHARE = 0.0001  # stands for smaller shares in the stability index, whose logarithm needs one


def rfm_at_snapshots(clean: DataFrame, snapshots: Sequence[dt.datetime]) -> DataFrame:
    """RFM of every customer at each snapshot from their first line on, and the spend since the one before.

    Lines are summed up per customer and period first; running totals then give all snapshots in
    one pass, over at most one row per snapshot for each customer.
    """
    every = F.array(*[ts_lit(s) for s in sorted(snapshots)])
    period = F.element_at(F.filter(every, lambda s: s >= F.col("invoice_date")), 1)
    lines = clean.where(F.col("invoice_date") <= ts_lit(max(snapshots))).withColumn("snapshot", period)
    spend = lines.groupBy("customer_id", "snapshot").agg(F.sum("total_sales").alias("spend"), F.max("invoice_date").alias("last"))
    invoices = lines.where("invoice_no IS NOT NULL").groupBy("customer_id", "invoice_no").agg(F.min("snapshot").alias("snapshot"))
    new = invoices.groupBy("customer_id", "snapshot").agg(F.count("*").alias("new"))
    grid = spend.groupBy("customer_id").agg(F.min("snapshot").alias("first")).select(
        "customer_id", F.explode(F.filter(every, lambda s: s >= F.col("first"))).alias("snapshot")
    )
    so_far = Window.partitionBy("customer_id").orderBy("snapshot").rowsBetween(Window.unboundedPreceding, 0)
    return grid.join(spend, ["customer_id", "snapshot"], "left").join(new, ["customer_id", "snapshot"], "left").select(
        "snapshot",
        "customer_id",
        whole_days(F.max("last").over(so_far), F.col("snapshot")).alias("recency"),
        F.coalesce(F.sum("new").over(so_far), F.lit(0)).alias("frequency"),
        F.round(F.sum("spend").over(so_far), MONEY_DIGITS).alias("monetary"),
        F.coalesce("spend", F.lit(0.0)).alias("spend"),
    )


def segment_migration(clean: DataFrame, snapshots: Sequence[dt.datetime]) -> DataFrame:
    """Customers who moved from one RFM segment to another between neighbouring snapshots.

    Segments use each snapshot's own quartiles. Customers without an earlier line come from
    ``New``. ``share`` is that of all who were in the same segment before; ``spend`` is what the
    movers spent between the two snapshots.
    """
    rfm = materialize(rfm_at_snapshots(clean, snapshots))
    segments = rfm_rule_segments(rfm_quartile_scores(rfm, by=["snapshot"]), by=["snapshot"])
    before = F.lag("rfm_segment").over(Window.partitionBy("customer_id").orderBy("snapshot"))
    moves = segments.join(rfm.select("snapshot", "customer_id", "spend"), ["snapshot", "customer_id"]).select(
        "snapshot", F.coalesce(before, F.lit("New")).alias("from_segment"), F.col("rfm_segment").alias("to_segment"), "spend"
    )
    counts = moves.where(F.col("snapshot") > ts_lit(min(snapshots))).groupBy("snapshot", "from_segment", "to_segment").agg(
        F.count("*").alias("customers"), F.sum("spend").alias("spend")
    )
    left = F.sum("customers").over(Window.partitionBy("snapshot", "from_segment"))
    return counts.select("snapshot", "from_segment", "to_segment", "customers", (F.col("customers") / left).alias("share"), "spend")


def feature_drift(features: DataFrame, reference: dt.datetime, names: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Population stability index of each feature at every later snapshot against ``reference``.

    ``features`` has one row per snapshot and customer, the reference snapshot included, and
    should be a written table, as it is read twice. Bins end at the distinct deciles of the
    reference; equal values share a bin. Without reference customers there are no rows.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in names])
    values = features.select("snapshot", F.inline(pairs))
    is_reference = F.col("snapshot") == ts_lit(reference)
    deciles = exact_percentiles(values.where(is_reference), "value", DECILES, group_cols=["feature"])
    edges = materialize(deciles.groupBy("feature").agg(F.collect_set("q").alias("edges")))  # one row per feature
    place = F.lit(1) + F.size(F.filter("edges", lambda e: e < F.col("value")))
    counts = materialize(
        values.join(F.broadcast(edges), "feature").groupBy("snapshot", "feature", place.alias("bin")).agg(F.count("*").alias("n"), F.sum("value").alias("total"))
    )
    whole = Window.partitionBy("snapshot", "feature")
    shares = counts.select(
        "snapshot", "feature", "bin", (F.col("n") / F.sum("n").over(whole)).alias("share"),
        F.sum("n").over(whole).alias("customers"), (F.sum("total").over(whole) / F.sum("n").over(whole)).alias("mean"),
    )
    old = shares.where(is_reference).select("feature", "bin", F.col("share").alias("p"), F.col("mean").alias("reference_mean"))
    means = old.select("feature", "reference_mean").distinct()
    now = shares.where(~is_reference)
    bins = edges.select("feature", F.explode(F.sequence(F.lit(1), F.size("edges") + 1)).alias("bin"))
    each = now.select("snapshot", "feature", "customers", F.col("mean").alias("current_mean")).distinct().join(bins, "feature")
    both = each.join(now.select("snapshot", "feature", "bin", F.col("share").alias("q")), ["snapshot", "feature", "bin"], "left").join(
        old.drop("reference_mean"), ["feature", "bin"], "left"
    )
    p, q = (F.greatest(F.coalesce(c, F.lit(0.0)), F.lit(LEAST_SHARE)) for c in ("p", "q"))
    index = both.groupBy("snapshot", "feature", "customers", "current_mean").agg(F.sum((q - p) * F.log(q / p)).alias("psi"))
    return index.join(means, "feature").select("snapshot", "feature", "customers", "reference_mean", "current_mean", "psi")
