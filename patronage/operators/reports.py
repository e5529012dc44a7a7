"""Reports over scored and recommended customers: segment summaries, headline figures,
profiles, campaign economics, lookups and the executive view.

Top-n audiences are bounded (n <= 10,000): they are cut with a top-k (no full sort) and their
running totals computed on the bounded prefix, so pricing many campaign requests is a join on
rank, not a per-request scan of the customer table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.ranking import exact_percentiles
from patronage.operators.decisioning import churn_band, priority_order

# Campaign defaults and bounds.
DEFAULT_TOP_N = 100
DEFAULT_MARGIN_RATE = 0.40
DEFAULT_OFFER_COST = 5.00
DEFAULT_UPLIFT = 0.10
MAX_TOP_N = 10_000


def segment_summary(recs: DataFrame) -> DataFrame:
    """Per (clv_band, churn_risk): customers; mean, exact median and total clv; mean churn."""
    keys = ["clv_band", "churn_risk"]
    base = recs.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.avg("clv").alias("mean_clv"),
        F.sum("clv").alias("total_clv"),
        F.avg("churn_probability").alias("mean_churn"),
    )
    med = exact_percentiles(recs, "clv", [0.5], group_cols=keys).select(*keys, F.col("q").alias("median_clv"))
    out = base.join(med, keys, "left")
    return out.select(
        *keys, "customers", F.round("mean_clv", 2).alias("mean_clv"), F.round("median_clv", 2).alias("median_clv"),
        F.round("total_clv", 2).alias("total_clv"), F.round("mean_churn", 2).alias("mean_churn"),
    )


def _top(recs: DataFrame, n: int) -> DataFrame:
    return recs.orderBy(*priority_order()).limit(n)


def business_summary(recs: DataFrame, top_n: int = DEFAULT_TOP_N, high_churn: float = 0.5) -> DataFrame:
    """Headline figures for all customers and for the first ``top_n`` by priority."""
    var = F.col("clv") * F.col("churn_probability")
    allc = recs.agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.sum("clv").alias("total_clv"),
        F.avg("clv").alias("mean_clv"),
        F.avg("churn_probability").alias("mean_churn"),
        F.count_if(F.col("churn_probability") > high_churn).cast("bigint").alias("high_churn_customers"),
        F.sum(var).alias("value_at_risk"),
    ).withColumn(
        "high_churn_share", F.when(F.col("customers") > 0, F.col("high_churn_customers") / F.col("customers"))
    )
    top = _top(recs, top_n).agg(
        F.count(F.lit(1)).cast("bigint").alias("top_customers"),
        F.sum("clv").alias("top_total_clv"),
        F.avg("clv").alias("top_mean_clv"),
        F.sum(var).alias("top_value_at_risk"),
    )
    return allc.crossJoin(top).select(
        "customers", "total_clv", "mean_clv", "mean_churn", "high_churn_customers", "high_churn_share",
        "value_at_risk", "top_customers", "top_total_clv", "top_mean_clv", "top_value_at_risk",
    )


def customer_profiles(rfm_section: DataFrame, model_section: DataFrame, decision_section: DataFrame) -> DataFrame:
    """One row per customer in any source, each source a nullable struct section."""
    rfm = rfm_section.select(
        "customer_id",
        F.struct(
            F.col("recency").cast("bigint").alias("recency"), F.col("frequency").cast("bigint").alias("frequency"),
            F.col("monetary").cast("double").alias("monetary"), F.col("rfm_segment").alias("rfm_segment"),
        ).alias("rfm"),
    )
    model = model_section.select(
        "customer_id", F.struct("clv", "churn_probability").alias("model")
    )
    decision = decision_section.select(
        "customer_id", F.struct("clv_band", "churn_risk", "priority_score", "recommendations").alias("decision")
    )
    out = rfm.join(model, "customer_id", "full_outer").join(decision, "customer_id", "full_outer")
    return out.select("customer_id", "rfm", "model", "decision")


def _economics(customers, total_clv, churn_sum, var, margin_rate, offer_cost, uplift):
    retained = var * uplift
    margin = retained * margin_rate
    cost = customers * offer_cost
    net = margin - cost
    return {
        "customers": customers.cast("bigint"),
        "total_clv": total_clv,
        "mean_churn": churn_sum / customers,
        "value_at_risk": var,
        "expected_retained_revenue": retained,
        "expected_gross_margin": margin,
        "campaign_cost": cost,
        "expected_net_value": net,
        "roi": F.when(cost != 0, net / cost),
    }


def campaign_roi_batch(requests: DataFrame, recs: DataFrame) -> DataFrame:
    """Price every campaign request: validate settings, pick the audience (listed ids, or the
    first top_n by priority), and report value at risk and campaign economics."""
    req = requests.select(
        "request_id", "customer_ids",
        F.coalesce("top_n", F.lit(DEFAULT_TOP_N)).alias("top_n"),
        F.coalesce("margin_rate", F.lit(DEFAULT_MARGIN_RATE)).alias("margin_rate"),
        F.coalesce("offer_cost", F.lit(DEFAULT_OFFER_COST)).alias("offer_cost"),
        F.coalesce("uplift", F.lit(DEFAULT_UPLIFT)).alias("uplift"),
    )
    valid = (
        F.col("top_n").between(1, MAX_TOP_N)
        & F.col("margin_rate").between(0.0, 1.0)
        & F.col("uplift").between(0.0, 1.0)
        & (F.col("offer_cost") >= 0)
    )
    req = req.withColumn("_valid", F.coalesce(valid, F.lit(False)))
    # prefix totals over the first MAX_TOP_N customers by priority (a bounded top-k)
    top = _top(recs, MAX_TOP_N)
    w = Window.orderBy(*priority_order())
    run = Window.orderBy(*priority_order()).rowsBetween(Window.unboundedPreceding, 0)
    prefix = top.select(
        F.row_number().over(w).alias("_rank"),
        F.count(F.lit(1)).over(run).alias("_n"),
        F.sum("clv").over(run).alias("_clv"),
        F.sum("churn_probability").over(run).alias("_churn"),
        F.sum(F.col("clv") * F.col("churn_probability")).over(run).alias("_var"),
    )
    size = prefix.agg(F.max("_rank").alias("_size"))
    by_rank = req.where(F.col("customer_ids").isNull() & F.col("_valid")).crossJoin(F.broadcast(size)).join(
        prefix, F.col("_rank") == F.least(F.col("top_n"), F.col("_size"))
    ).select("request_id", "_n", "_clv", "_churn", "_var")
    listed = req.where(F.col("customer_ids").isNotNull() & F.col("_valid")).select(
        "request_id", F.explode(F.array_distinct("customer_ids")).alias("customer_id")
    )
    by_list = listed.join(recs.select("customer_id", "clv", "churn_probability"), "customer_id").groupBy(
        "request_id"
    ).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("clv").alias("_clv"), F.sum("churn_probability").alias("_churn"),
        F.sum(F.col("clv") * F.col("churn_probability")).alias("_var"),
    )
    figures = by_rank.unionByName(by_list)
    out = req.join(figures, "request_id", "left")
    ok = F.col("_valid") & F.coalesce(F.col("_n") > 0, F.lit(False))
    status = F.when(~F.col("_valid"), F.lit("invalid")).when(~ok, F.lit("empty_audience")).otherwise(F.lit("ok"))
    eco = _economics(F.col("_n"), F.col("_clv"), F.col("_churn"), F.col("_var"), F.col("margin_rate"),
                     F.col("offer_cost"), F.col("uplift"))
    return out.select(
        "request_id", status.alias("status"), *[F.when(ok, c).alias(k) for k, c in eco.items()]
    )


def campaign_roi_by_segment(recs: DataFrame, top_n: int = DEFAULT_TOP_N, margin_rate: float = DEFAULT_MARGIN_RATE,
                            offer_cost: float = DEFAULT_OFFER_COST, uplift: float = DEFAULT_UPLIFT) -> DataFrame:
    """Economics of the default campaign (first ``top_n`` by priority) per value and churn band."""
    aud = _top(recs, top_n)
    per = aud.groupBy("clv_band", "churn_risk").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("clv").alias("total_clv"),
        F.sum(F.col("clv") * F.col("churn_probability")).alias("value_at_risk"),
    )
    retained = F.col("value_at_risk") * F.lit(uplift)
    cost = F.col("_n") * F.lit(offer_cost)
    net = retained * F.lit(margin_rate) - cost
    return per.select(
        "clv_band", "churn_risk", F.col("_n").cast("bigint").alias("customers"), "total_clv", "value_at_risk",
        retained.alias("expected_retained_revenue"), cost.alias("campaign_cost"), net.alias("expected_net_value"),
        F.when(cost != 0, net / cost).alias("roi"),
    )


def priority_band_summary(top: DataFrame) -> DataFrame:
    """Customers, total clv and mean priority per band of a top list."""
    return top.groupBy("clv_band", "churn_risk").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"), F.sum("clv").alias("total_clv"),
        F.avg("priority_score").alias("mean_priority"),
    )


def executive_actions(leaders: DataFrame, business: DataFrame) -> DataFrame:
    """Five decision rows (Protect, Reactivate, Grow, Prioritize, Risk Manage) with a focus and
    the figure behind it."""
    one = leaders.crossJoin(business)
    def row(area, focus, figure):
        return F.struct(F.lit(area).alias("decision_area"), focus.cast("string").alias("focus"),
                        figure.cast("double").alias("figure"))

    rows = F.array(
        row("Protect", F.col("top_spend_segment"), F.col("top_spend")),
        row("Reactivate", F.col("largest_segment"), F.col("largest_customers")),
        row("Grow", F.col("top_frequency_segment"), F.col("top_frequency")),
        row("Prioritize", F.lit("Top 100 customers"), F.col("top_total_clv")),
        row("Risk Manage", F.lit("High churn customers"), F.col("high_churn_customers")),
    )
    return one.select(F.inline(rows))


def run_summary(recs: DataFrame, top_ids: int = 10) -> DataFrame:
    """Customers, mean and total clv, mean churn, customers per value band, top ids."""
    allc = recs.agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"), F.avg("clv").alias("mean_clv"),
        F.sum("clv").alias("total_clv"), F.avg("churn_probability").alias("mean_churn"),
    )
    bands = recs.groupBy("clv_band").agg(F.count(F.lit(1)).cast("bigint").alias("_n")).agg(
        F.map_from_entries(F.collect_list(F.struct("clv_band", "_n"))).alias("band_counts")
    )
    top = _top(recs, top_ids).select(F.row_number().over(Window.orderBy(*priority_order())).alias("_r"), "customer_id")
    ids = top.agg(F.transform(F.array_sort(F.collect_list(F.struct("_r", "customer_id"))), lambda s: s["customer_id"])
                  .alias("top_ids"))
    return allc.crossJoin(bands).crossJoin(ids)


def _clamp0(c: str):
    """A factor clamped at 0, a missing factor counting as 0."""
    return F.greatest(F.coalesce(F.col(c), F.lit(0.0)), F.lit(0.0))


def prediction_lookup_batch(requests: DataFrame, scored: DataFrame) -> DataFrame:
    """Answer each distinct request entry with the saved scores of the requested customer.

    Ids are trimmed of surrounding white space and must then equal a scored id exactly.
    Value at risk clamps each factor at 0 and counts a missing factor as 0.
    """
    entries = requests.dropDuplicates(["entry_id"]).select(
        "entry_id", "request_id", F.regexp_replace("customer_id", r"^\s+|\s+$", "").alias("customer_id")
    )
    sc = scored.select(F.col("customer_id").alias("_sid"), "clv", "churn_probability")
    out = entries.join(sc, F.col("customer_id") == F.col("_sid"), "left")
    found = F.col("_sid").isNotNull()
    return out.select(
        "entry_id", "request_id", "customer_id", found.alias("found"),
        F.when(found, F.col("clv")).alias("clv"),
        F.when(found, F.col("churn_probability")).alias("churn_probability"),
        F.when(found, churn_band(F.col("churn_probability"))).alias("churn_risk"),
        F.when(found, _clamp0("clv") * _clamp0("churn_probability")).alias("value_at_risk"),
    )


def write_recommendations_text(recs: DataFrame, path: str) -> None:
    """Write recommendations as CSV text; the action list becomes a list literal."""
    recs.select(
        "customer_id", "clv", "churn_probability", "clv_band", "churn_risk", "combined_segment", "priority_score",
        F.to_json("recommendations").alias("recommendations"),
    ).write.mode("errorifexists").option("header", True).option("escape", '"').csv(path)


RECOMMENDATIONS_TEXT_SCHEMA = (
    "customer_id string, clv double, churn_probability double, clv_band string, churn_risk string, "
    "combined_segment string, priority_score double, recommendations string"
)


def read_recommendations_text(spark, path: str) -> DataFrame:
    """Read recommendations text files back for serving: ids as text, trimmed names, action
    text parsed to a list (null or empty -> [], not a list literal -> [text])."""
    raw = spark.read.option("header", True).option("escape", '"').schema(RECOMMENDATIONS_TEXT_SCHEMA).csv(path)
    text = F.col("recommendations")
    empty = text.isNull() | (F.trim(text) == "")
    parsed = F.from_json(text, "array<string>", {"allowSingleQuotes": "true", "mode": "PERMISSIVE"})
    recs = F.when(empty, F.array().cast("array<string>")).otherwise(F.coalesce(parsed, F.array(text)))
    return raw.select(
        F.col("customer_id").cast("string"), "clv", "churn_probability",
        F.trim("clv_band").alias("clv_band"), F.trim("churn_risk").alias("churn_risk"),
        F.trim("combined_segment").alias("combined_segment"), "priority_score", recs.alias("recommendations"),
        (F.col("clv") * F.col("churn_probability")).alias("value_at_risk"),
    )
