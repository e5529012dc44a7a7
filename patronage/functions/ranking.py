"""Exact global ranks, cumulative counts and percentiles without a single-task stage.

Spark's ``percentile``/``median`` aggregates keep every distinct value of a group in one task,
and an unpartitioned window (``percent_rank`` over the whole table) moves every row into one
partition. Both break on customer-sized tables at scale. The helpers here instead:

1. count rows per distinct value (a partially aggregated shuffle), so ties cost nothing;
2. write these counts range-partitioned by value, each row with the number of its partition;
3. run the cumulative sum inside each partition and add the totals of the partitions before it.

Tables of any size take this one way; how the values are cut into ranges never changes a result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.session import materialize

TIED_SHARE = 1000  # a value that one row in this many has is matched apart from the others


def _same(groups: Sequence[str], left: str, right: str) -> Column:
    """Whether rows of two aliased tables belong to the same group, null being a group as well."""
    condition = F.lit(True)
    for group in groups:
        condition = condition & F.col(f"{left}.{group}").eqNullSafe(F.col(f"{right}.{group}"))
    return condition


def cumulative_counts(
    df: DataFrame,
    value: str | Column,
    measures: dict[str, Column] | None = None,
    group_cols: Sequence[str] = (),
    descending: bool = False,
    ranges: int | None = None,
) -> DataFrame:
    """One row per group and distinct non-null value.

    Columns: the group columns, ``value``, ``cnt`` (rows with that value) and for each extra
    integer measure ``m`` its sum ``m``; ``cnt_before``/``m_before`` = totals over all values
    strictly earlier in the order (ascending, or descending when asked); ``cnt_total``/
    ``m_total`` = group totals. Measures must be integer-valued so that totals are exact.
    ``ranges`` fixes the number of value ranges; Spark chooses it by the size of the data otherwise.
    """
    measures = dict(measures or {})
    groups, names = list(group_cols), ["cnt", *measures]
    val = F.col(value) if isinstance(value, str) else value
    rows = df.select(*groups, val.cast("double").alias("value"), *[m.cast("bigint").alias(name) for name, m in measures.items()])
    key = -F.col("value") if descending else F.col("value")
    counts = rows.where(F.col("value").isNotNull() & ~F.isnan("value")).groupBy(*groups, "value").agg(
        F.count(F.lit(1)).alias("cnt"), *[F.sum(name).alias(name) for name in measures]
    ).withColumn("_key", key)
    ranged = counts.repartitionByRange(ranges, "_key") if ranges else counts.repartitionByRange("_key")
    counts = materialize(ranged.withColumn("_range", F.spark_partition_id()))

    earlier = Window.partitionBy(*groups, "_range").orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
    inside = counts.select("*", *[F.coalesce(F.sum(m).over(earlier), F.lit(0)).alias(f"_{m}_in") for m in names])
    totals = counts.groupBy(*groups, "_range").agg(*[F.sum(m).alias(m) for m in names])
    # as many rows as groups and ranges: each window here holds the ranges of one group
    ranges_before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups, "_range", *[F.coalesce(F.sum(m).over(ranges_before), F.lit(0)).alias(f"_{m}_off") for m in names],
        *[F.sum(m).over(Window.partitionBy(*groups)).alias(f"{m}_total") for m in names],
    )
    joined = inside.alias("i").join(offsets.alias("o"), (F.col("i._range") == F.col("o._range")) & _same(groups, "i", "o"))
    cols = [F.col(f"i.{g}") for g in groups] + [F.col("value")]
    for m in names:
        cols += [F.col(m), (F.col(f"_{m}_off") + F.col(f"_{m}_in")).alias(f"{m}_before"), F.col(f"{m}_total")]
    return joined.select(*cols)


def average_rank_pct(df: DataFrame, key_col: str, value: str, out_col: str, ranges: int | None = None) -> DataFrame:
    """Adds ``out_col`` = (1-based average rank of ``value`` among ties) / non-null count.

    Null values get a null rank; ties share the mean of their positions. At most TIED_SHARE values can
    each have one row in TIED_SHARE or more. Their ranks are broadcast, and in the join that finds all
    other ranks their rows are spread by ``key_col``, so no task gets all rows of a popular value.
    """
    cum = cumulative_counts(df, value, ranges=ranges)
    rank = (F.col("cnt_before") + (F.col("cnt") + F.lit(1)) / F.lit(2.0)) / F.col("cnt_total")
    popular = F.col("cnt") * TIED_SHARE >= F.col("cnt_total")
    tied = cum.where(popular).select(F.col("value").alias("_tv"), rank.alias("_tied"))
    others = cum.where(~popular).select(F.col("value").alias("_rv"), rank.alias("_rank"), F.lit(0).alias("_rs"))
    own = F.col(value).cast("double")
    spread = F.when(F.col("_tied").isNull() & own.isNotNull(), 0).otherwise(1 + F.pmod(F.hash(key_col), F.lit(TIED_SHARE)))
    marked = df.join(F.broadcast(tied), own == F.col("_tv"), "left").withColumn("_spread", spread)
    ranked = marked.join(others, (own == F.col("_rv")) & (F.col("_spread") == F.col("_rs")), "left")
    return ranked.withColumn(out_col, F.coalesce("_tied", "_rank")).drop("_tv", "_tied", "_spread", "_rv", "_rank", "_rs")


def exact_percentiles(df: DataFrame, value: str | Column, probs: Sequence[float], group_cols: Sequence[str] = (), ranges: int | None = None) -> DataFrame:
    """Linear-interpolation percentiles (numpy ``linear``, SQL ``percentile_cont``), exactly.

    Returns one row per group and probability: group columns, ``p`` and ``q``. Position
    ``p * (n - 1)`` counts from 0 over the non-null values; the result interpolates between the
    order statistics at the floor and ceiling of that position. Groups with no values are absent.
    """
    cum = cumulative_counts(df, value, group_cols=group_cols, ranges=ranges)

    def holds(place: Column) -> Column:
        return (place >= F.col("cnt_before")) & (place < F.col("cnt_before") + F.col("cnt"))

    # every value knows which positions it covers, so the few that are asked for need no join
    places = F.array(*[F.struct(F.lit(float(p)).alias("p"), (F.lit(float(p)) * (F.col("cnt_total") - 1)).alias("at")) for p in probs])
    asked = F.filter(places, lambda place: holds(F.floor(place["at"])) | holds(F.ceil(place["at"])))
    found = cum.select(*group_cols, "value", "cnt", "cnt_before", F.inline(asked))
    ends = found.groupBy(*group_cols, "p", "at").agg(
        F.max(F.when(holds(F.floor("at")), F.col("value"))).alias("low"), F.max(F.when(holds(F.ceil("at")), F.col("value"))).alias("high")
    )
    return ends.select(*group_cols, "p", (F.col("low") + (F.col("at") - F.floor("at")) * (F.col("high") - F.col("low"))).alias("q"))


def percentile_row(df: DataFrame, value: str | Column, probs: Sequence[float], prefix: str = "q") -> DataFrame:
    """One row with a column ``{prefix}{i}`` per probability (exact, distributed)."""
    pct = exact_percentiles(df, value, probs)
    aggs = [
        F.max(F.when(F.col("p") == F.lit(float(p)), F.col("q"))).alias(f"{prefix}{i}")
        for i, p in enumerate(probs)
    ]
    return pct.agg(*aggs)


def quantile_band_index(x: Column, edges: Column) -> Column:
    """1 + number of distinct edges strictly below ``x`` (right-closed bins; tied edges collapse)."""
    return F.lit(1) + F.size(F.filter(F.array_distinct(edges), lambda e: e < x))
