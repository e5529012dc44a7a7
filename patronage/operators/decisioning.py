"""Banding, ranking and retention actions.

Value bands use exact quantile edges (distributed), churn bands are fixed thresholds, actions
come from a playbook lookup joined as a size-checked broadcast, and the priority score averages
two exact percentile ranks computed without a single-partition window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.numeric import finite_or
from patronage.functions.ranking import average_rank_pct, percentile_row, quantile_band_index
from patronage.session import materialize
from patronage.sources.lookups import bounded_broadcast, playbook_actions

# Value band labels, lowest first, and the quantiles whose distinct values cut them.
CLV_BANDS = ("Low", "Occasional", "Active", "Loyal", "Champions")
LOG_CLV_BANDS = ("Low CLV", "Occasional CLV", "Active CLV", "Loyal CLV", "Champions CLV")
BAND_QUANTILES = (0.2, 0.4, 0.6, 0.8)
# Churn bands: right-closed at 0.2 and 0.5 (three bands) or 0.2, 0.5, 0.8, 1.0 (four bands).
CHURN_BANDS = ("Low", "Moderate", "High")
CHURN_BANDS_FOUR = ("Low Risk", "Moderate Risk", "High Risk", "Very High Risk")
PLAYBOOK_MAX_ROWS = 10_000


def quantile_bands(df: DataFrame, x: Column, labels: Sequence[str], out: str,
                   probs: Sequence[float] = BAND_QUANTILES) -> DataFrame:
    """Label = labels[1 + number of distinct quantile edges strictly below x] (right-closed
    bins; when edges tie the top labels go unused)."""
    tmp = df.withColumn("_bx", x)
    edges = percentile_row(tmp, "_bx", probs, prefix="_e")
    arr = F.array(*[F.col(f"_e{i}") for i in range(len(probs))])
    idx = quantile_band_index(F.col("_bx"), arr)
    lab = F.array(*[F.lit(v) for v in labels])
    return (
        tmp.crossJoin(F.broadcast(edges))
        .withColumn(out, F.element_at(lab, idx))
        .drop("_bx", *[f"_e{i}" for i in range(len(probs))])
    )


def clv_bands(df: DataFrame, clv: str = "clv", out: str = "clv_band") -> DataFrame:
    """Quintile value bands of clv, with null and infinite values counted as 0."""
    return quantile_bands(df, finite_or(F.col(clv).cast("double"), 0.0), CLV_BANDS, out)


def churn_band(p: Column) -> Column:
    """<= 0.2 Low, <= 0.5 Moderate, otherwise (or missing) High."""
    return F.when(p <= 0.2, F.lit("Low")).when(p <= 0.5, F.lit("Moderate")).otherwise(F.lit("High"))


def churn_band_four(p: Column) -> Column:
    """Right-closed four bands on [0, 1]; null outside it or when missing."""
    return (
        F.when((p >= 0) & (p <= 0.2), F.lit(CHURN_BANDS_FOUR[0]))
        .when((p > 0.2) & (p <= 0.5), F.lit(CHURN_BANDS_FOUR[1]))
        .when((p > 0.5) & (p <= 0.8), F.lit(CHURN_BANDS_FOUR[2]))
        .when((p > 0.8) & (p <= 1.0), F.lit(CHURN_BANDS_FOUR[3]))
    )


def recommend_actions(segments: DataFrame, playbook: DataFrame) -> DataFrame:
    """Attach the (clv_band, churn_risk) playbook actions, or the default actions."""
    acts = playbook_actions(playbook)
    pairs = bounded_broadcast(acts.where(F.col("clv_band").isNotNull() & F.col("churn_risk").isNotNull()),
                              PLAYBOOK_MAX_ROWS)
    # an aggregate, so there is one row even without default actions
    default = acts.where(F.col("clv_band").isNull() & F.col("churn_risk").isNull()).agg(
        F.coalesce(F.first("recommendations"), F.array().cast("array<string>")).alias("_default")
    )
    out = segments.join(pairs, ["clv_band", "churn_risk"], "left").crossJoin(F.broadcast(default))
    return out.withColumn("recommendations", F.coalesce("recommendations", "_default")).drop("_default")


def priority_score(df: DataFrame, key: str = "customer_id") -> DataFrame:
    """Mean of the percentile ranks of clv and churn_probability (average tie rank / count);
    null when either is null."""
    ranked = average_rank_pct(df, key, "clv", "_pr_clv")
    ranked = average_rank_pct(ranked, key, "churn_probability", "_pr_churn")
    return ranked.withColumn("priority_score", (F.col("_pr_clv") + F.col("_pr_churn")) / F.lit(2.0)).drop(
        "_pr_clv", "_pr_churn"
    )


def score_and_recommend(scored: DataFrame, playbook: DataFrame) -> DataFrame:
    """Value band, churn band, combined segment, playbook actions and priority per customer."""
    base = materialize(scored.select("customer_id", "clv", "churn_probability"))
    banded = clv_bands(base).withColumn("churn_risk", churn_band(F.col("churn_probability")))
    banded = banded.withColumn("combined_segment", F.concat_ws("_", "clv_band", "churn_risk"))
    with_actions = recommend_actions(banded, playbook)
    ranked = priority_score(with_actions)
    return ranked.select(
        "customer_id", "clv", "churn_probability", "clv_band", "churn_risk", "combined_segment",
        "priority_score", "recommendations",
    )


def priority_order() -> tuple[Column, Column]:
    """Priority score descending (nulls last), then customer id ascending."""
    return F.col("priority_score").desc_nulls_last(), F.col("customer_id").asc()


def top_priority(recs: DataFrame, n: int = 100) -> DataFrame:
    """First n customers by priority (nulls last, ties by id) with rank and value at risk."""
    top = recs.orderBy(*priority_order()).limit(n)
    # n rows: the ranking window runs on the bounded top-k
    return top.select(
        F.row_number().over(Window.orderBy(*priority_order())).cast("int").alias("rank"),
        "customer_id", "clv", "churn_probability", "clv_band", "churn_risk", "priority_score",
        (F.col("clv") * F.col("churn_probability")).alias("value_at_risk"),
    )


def action_plan(recs: DataFrame, n: int = 10) -> DataFrame:
    """Per combined segment: its customer count and the first n ids in priority order.

    ``row_number() <= n`` lets Spark keep only n rows per segment before the shuffle.
    """
    w = Window.partitionBy("combined_segment").orderBy(*priority_order())
    top = recs.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    ids = top.groupBy("combined_segment").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_rn", "customer_id"))), lambda s: s["customer_id"]).alias(
            "customer_ids"
        )
    )
    counts = recs.groupBy("combined_segment").agg(F.count(F.lit(1)).cast("bigint").alias("customers"))
    return counts.join(ids, "combined_segment").select("combined_segment", "customers", "customer_ids")


def log_clv_bands(dclv: DataFrame) -> DataFrame:
    """Quintile bands of ln(1 + clv_3m) with the 'Low CLV' .. 'Champions CLV' labels."""
    return quantile_bands(dclv, F.log1p(F.col("clv_3m")), LOG_CLV_BANDS, "clv_segment")


def log_clv_quintiles(dclv: DataFrame) -> DataFrame:
    """Customers and mean clv_3m per log-CLV band."""
    banded = log_clv_bands(dclv)
    return banded.groupBy("clv_segment").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"), F.avg("clv_3m").alias("mean_clv")
    )


def churn_bands_four(scored: DataFrame) -> DataFrame:
    """Each customer's churn probability in four right-closed risk bands."""
    return scored.select(
        "customer_id", "churn_probability", churn_band_four(F.col("churn_probability")).alias("churn_risk_segment")
    )


def next_best_action(dclv: DataFrame, scored: DataFrame, rules: DataFrame) -> DataFrame:
    """One action per repeat buyer from its log-CLV band and its high/low churn group; the rule
    with both keys null is the default."""
    banded = log_clv_bands(dclv).select("customer_id", "clv_segment")
    risk = churn_bands_four(scored).select("customer_id", "churn_risk_segment")
    df = banded.join(risk, "customer_id", "left")
    group = (
        F.when(F.col("churn_risk_segment").isin(CHURN_BANDS_FOUR[2], CHURN_BANDS_FOUR[3]), F.lit("high"))
        .when(F.col("churn_risk_segment").isin(CHURN_BANDS_FOUR[0], CHURN_BANDS_FOUR[1]), F.lit("low"))
    )
    df = df.withColumn("risk_group", group)
    keyed = bounded_broadcast(
        rules.where(F.col("clv_segment").isNotNull() & F.col("risk_group").isNotNull())
        .groupBy("clv_segment", "risk_group").agg(F.min_by("action", "rule_id").alias("action")),
        PLAYBOOK_MAX_ROWS,
    )
    default = rules.where(F.col("clv_segment").isNull() & F.col("risk_group").isNull()).agg(
        F.min_by("action", "rule_id").alias("_default")
    )
    out = df.join(keyed, ["clv_segment", "risk_group"], "left").crossJoin(F.broadcast(default))
    combined = F.when(
        F.col("clv_segment").isNotNull() & F.col("churn_risk_segment").isNotNull(),
        F.concat_ws("|", "clv_segment", "churn_risk_segment"),
    )
    return out.select(
        "customer_id", "clv_segment", "churn_risk_segment", combined.alias("combined"),
        F.coalesce("action", "_default").alias("action"),
    )


def segment_crosstab(nba: DataFrame) -> DataFrame:
    """Customers per (log-CLV band, four-level churn band), every pair present, empty ones 0."""
    spark = nba.sparkSession
    grid = spark.createDataFrame(
        [(c, r) for c in LOG_CLV_BANDS for r in CHURN_BANDS_FOUR], "clv_segment string, churn_risk_segment string"
    )
    counts = nba.groupBy("clv_segment", "churn_risk_segment").agg(F.count(F.lit(1)).alias("_n"))
    return grid.join(counts, ["clv_segment", "churn_risk_segment"], "left").select(
        "clv_segment", "churn_risk_segment", F.coalesce("_n", F.lit(0)).cast("bigint").alias("customers")
    )


def approx_band_edges(scored: DataFrame, clv: str = "clv", accuracy: int = 10_000) -> DataFrame:
    """Approximate value-band edges with rank error about n / accuracy (a bounded sketch per
    task, merged), for populations too large for exact percentiles."""
    x = finite_or(F.col(clv).cast("double"), 0.0)
    probs = F.array(*[F.lit(p) for p in BAND_QUANTILES])
    one = scored.agg(F.percentile_approx(x, probs, accuracy).alias("_e"))
    return one.select(F.inline(F.arrays_zip(probs.alias("q"), F.col("_e").alias("edge")))).select(
        F.col("q").cast("double"), F.col("edge").cast("double")
    )
