"""Report jobs over the recommendations, the scores and the RFM segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import decisioning as dec
from patronage.operators import reports as rep
from patronage.operators import segmentation as seg
from patronage.plans.common import sql_with, table
from patronage.plans.customers import rfm_features as _rfm
from patronage.plans.decisions import RECOMMENDATION_CTES, recommendations
from patronage.plans.forecasts import scored_customers
from patronage.plans.segments import NAMED_CTES, SCORES_CTES
from patronage.plans.segments import segment_leaders as _leaders
from patronage.session import run_folder

SEGMENT_SUMMARY_SQL = sql_with(
    *RECOMMENDATION_CTES,
    """SELECT clv_band, churn_risk, count(*) AS customers, round(avg(clv), 2) AS mean_clv,
       round(quantile_cont(clv, 0.5), 2) AS median_clv, round(sum(clv), 2) AS total_clv,
       round(avg(churn_probability), 2) AS mean_churn
FROM recommendations GROUP BY clv_band, churn_risk""",
)

# CTE: headline figures (all customers and the first 100 by priority).
BUSINESS_CTES = RECOMMENDATION_CTES + (
    """business AS (
  SELECT count(*) AS customers, sum(clv) AS total_clv, avg(clv) AS mean_clv, avg(churn_probability) AS mean_churn,
         count(*) FILTER (WHERE churn_probability > 0.5) AS high_churn_customers,
         CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE churn_probability > 0.5) / count(*) END AS high_churn_share,
         sum(clv * churn_probability) AS value_at_risk,
         (SELECT count(*) FROM top100) AS top_customers, (SELECT sum(clv) FROM top100) AS top_total_clv,
         (SELECT avg(clv) FROM top100) AS top_mean_clv,
         (SELECT sum(clv * churn_probability) FROM top100) AS top_value_at_risk
  FROM recommendations)""",
)

BUSINESS_SUMMARY_SQL = sql_with(*BUSINESS_CTES, "SELECT * FROM business")

CAMPAIGN_ROI_BY_SEGMENT_SQL = sql_with(
    *RECOMMENDATION_CTES,
    """seg AS (SELECT clv_band, churn_risk, count(*) AS customers, sum(clv) AS total_clv,
               sum(clv * churn_probability) AS value_at_risk FROM top100 GROUP BY clv_band, churn_risk)""",
    """SELECT clv_band, churn_risk, customers, total_clv, value_at_risk,
       value_at_risk * 0.10 AS expected_retained_revenue, customers * 5.00 AS campaign_cost,
       value_at_risk * 0.10 * 0.40 - customers * 5.00 AS expected_net_value,
       CASE WHEN customers * 5.00 <> 0 THEN (value_at_risk * 0.10 * 0.40 - customers * 5.00) / (customers * 5.00) END AS roi
FROM seg""",
)

PRIORITY_BAND_SUMMARY_SQL = sql_with(
    *RECOMMENDATION_CTES,
    """SELECT clv_band, churn_risk, count(*) AS customers, sum(clv) AS total_clv, avg(priority_score) AS mean_priority
FROM top100 GROUP BY clv_band, churn_risk""",
)

RUN_SUMMARY_SQL = sql_with(
    *RECOMMENDATION_CTES,
    "bands AS (SELECT clv_band, count(*) AS n FROM recommendations GROUP BY clv_band)",
    """SELECT count(*) AS customers, avg(clv) AS mean_clv, sum(clv) AS total_clv, avg(churn_probability) AS mean_churn,
       (SELECT map_from_entries(list(struct_pack(k := clv_band, v := n))) FROM bands) AS band_counts,
       (SELECT list(customer_id ORDER BY rank) FROM (SELECT * FROM top100 ORDER BY rank LIMIT 10)) AS top_ids
FROM recommendations""",
)

EXECUTIVE_ACTIONS_SQL = sql_with(
    *BUSINESS_CTES,
    *NAMED_CTES,
    "ns AS (SELECT * FROM seg_summary WHERE segment IS NOT NULL)",
    """SELECT 'Protect' AS decision_area, (SELECT segment FROM ns ORDER BY monetary DESC, segment LIMIT 1) AS focus,
       (SELECT CAST(max(monetary) AS DOUBLE) FROM ns) AS figure
UNION ALL SELECT 'Reactivate', (SELECT segment FROM ns ORDER BY customers DESC, segment LIMIT 1),
       (SELECT CAST(max(customers) AS DOUBLE) FROM ns)
UNION ALL SELECT 'Grow', (SELECT segment FROM ns ORDER BY frequency DESC, segment LIMIT 1),
       (SELECT CAST(max(frequency) AS DOUBLE) FROM ns)
UNION ALL SELECT 'Prioritize', 'Top 100 customers', (SELECT CAST(top_total_clv AS DOUBLE) FROM business)
UNION ALL SELECT 'Risk Manage', 'High churn customers', (SELECT CAST(high_churn_customers AS DOUBLE) FROM business)""",
)

CUSTOMER_PROFILES_SQL = sql_with(
    *RECOMMENDATION_CTES,
    *SCORES_CTES,
    """rules AS (
  SELECT s.customer_id, r.recency, r.frequency, r.monetary,
    CASE WHEN s.r_quartile >= 3 AND s.f_quartile >= 3 AND s.m_quartile >= 3 THEN 'Loyal'
         WHEN s.r_quartile >= 3 AND s.f_quartile >= 2 THEN 'Promising'
         WHEN s.r_quartile >= 2 AND s.f_quartile >= 2 THEN 'Potential'
         WHEN s.r_quartile >= 2 OR s.f_quartile >= 2 OR s.m_quartile >= 2 THEN 'Sleep'
         ELSE 'Dormant' END AS rfm_segment
  FROM scored s JOIN rfm r ON s.customer_id = r.customer_id)""",
    """ids AS (SELECT customer_id FROM rules UNION SELECT customer_id FROM scored_customers
             UNION SELECT customer_id FROM recommendations)""",
    """SELECT i.customer_id,
  CASE WHEN r.customer_id IS NULL THEN NULL ELSE struct_pack(recency := r.recency, frequency := r.frequency,
       monetary := r.monetary, rfm_segment := r.rfm_segment) END AS rfm,
  CASE WHEN m.customer_id IS NULL THEN NULL ELSE struct_pack(clv := m.clv, churn_probability := m.churn_probability) END AS model,
  CASE WHEN d.customer_id IS NULL THEN NULL ELSE struct_pack(clv_band := d.clv_band, churn_risk := d.churn_risk,
       priority_score := d.priority_score, recommendations := d.recommendations) END AS decision
FROM ids i LEFT JOIN rules r ON i.customer_id = r.customer_id
LEFT JOIN scored_customers m ON i.customer_id = m.customer_id
LEFT JOIN recommendations d ON i.customer_id = d.customer_id""",
)

CAMPAIGN_ROI_BATCH_SQL = sql_with(
    *RECOMMENDATION_CTES,
    """req AS (
  SELECT request_id, customer_ids, COALESCE(top_n, 100) AS top_n, COALESCE(margin_rate, 0.40) AS mr,
         COALESCE(offer_cost, 5.00) AS oc, COALESCE(uplift, 0.10) AS up,
         COALESCE(COALESCE(top_n, 100) BETWEEN 1 AND 10000 AND COALESCE(margin_rate, 0.40) BETWEEN 0 AND 1
                  AND COALESCE(uplift, 0.10) BETWEEN 0 AND 1 AND COALESCE(offer_cost, 5.00) >= 0, false) AS valid
  FROM campaign_requests)""",
    """ranked AS (SELECT *, row_number() OVER (ORDER BY priority_score DESC NULLS LAST, customer_id) AS rk
               FROM recommendations)""",
    """listed AS (SELECT DISTINCT request_id, unnest(customer_ids) AS cid FROM req
               WHERE customer_ids IS NOT NULL AND valid)""",
    """aud AS (
  SELECT r.request_id, k.clv, k.churn_probability FROM req r JOIN ranked k ON k.rk <= r.top_n
  WHERE r.customer_ids IS NULL AND r.valid
  UNION ALL
  SELECT l.request_id, k.clv, k.churn_probability FROM listed l JOIN recommendations k ON k.customer_id = l.cid)""",
    """fig AS (SELECT request_id, count(*) AS n, sum(clv) AS tc, avg(churn_probability) AS mc,
               sum(clv * churn_probability) AS var FROM aud GROUP BY request_id)""",
    """SELECT r.request_id,
  CASE WHEN NOT r.valid THEN 'invalid' WHEN COALESCE(f.n, 0) = 0 THEN 'empty_audience' ELSE 'ok' END AS status,
  CASE WHEN r.valid AND f.n > 0 THEN f.n END AS customers,
  CASE WHEN r.valid AND f.n > 0 THEN f.tc END AS total_clv,
  CASE WHEN r.valid AND f.n > 0 THEN f.mc END AS mean_churn,
  CASE WHEN r.valid AND f.n > 0 THEN f.var END AS value_at_risk,
  CASE WHEN r.valid AND f.n > 0 THEN f.var * r.up END AS expected_retained_revenue,
  CASE WHEN r.valid AND f.n > 0 THEN f.var * r.up * r.mr END AS expected_gross_margin,
  CASE WHEN r.valid AND f.n > 0 THEN f.n * r.oc END AS campaign_cost,
  CASE WHEN r.valid AND f.n > 0 THEN f.var * r.up * r.mr - f.n * r.oc END AS expected_net_value,
  CASE WHEN r.valid AND f.n > 0 AND f.n * r.oc <> 0 THEN (f.var * r.up * r.mr - f.n * r.oc) / (f.n * r.oc) END AS roi
FROM req r LEFT JOIN fig f ON r.request_id = f.request_id""",
)

PREDICTION_LOOKUP_BATCH_SQL = sql_with(
    *RECOMMENDATION_CTES,
    """e AS (SELECT DISTINCT ON (entry_id) entry_id, request_id,
             regexp_replace(customer_id, '^\\s+|\\s+$', '', 'g') AS customer_id FROM score_requests ORDER BY entry_id)""",
    """SELECT e.entry_id, e.request_id, e.customer_id, s.customer_id IS NOT NULL AS found, s.clv, s.churn_probability,
  CASE WHEN s.customer_id IS NULL THEN NULL WHEN s.churn_probability <= 0.2 THEN 'Low'
       WHEN s.churn_probability <= 0.5 THEN 'Moderate' ELSE 'High' END AS churn_risk,
  CASE WHEN s.customer_id IS NOT NULL THEN greatest(COALESCE(s.clv, 0.0), 0.0) * greatest(COALESCE(s.churn_probability, 0.0), 0.0) END AS value_at_risk
FROM e LEFT JOIN scored_customers s ON e.customer_id = s.customer_id""",
)

RELOAD_SAVED_RESULTS_SQL = sql_with(
    *RECOMMENDATION_CTES,
    """SELECT customer_id, clv, churn_probability, clv_band, churn_risk, combined_segment, priority_score,
       recommendations, clv * churn_probability AS value_at_risk FROM recommendations""",
)


def segment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers, mean, median and total CLV and mean churn per value and churn band."""
    return rep.segment_summary(recommendations(spark, tables_dir))


def business_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures for all customers and the top-100 priority group."""
    return rep.business_summary(recommendations(spark, tables_dir), 100)


def campaign_roi_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Economics of the default top-100 campaign per value and churn band."""
    return rep.campaign_roi_by_segment(recommendations(spark, tables_dir))


def priority_band_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, total CLV and mean priority per band among the top-100 customers."""
    return rep.priority_band_summary(dec.top_priority(recommendations(spark, tables_dir), 100))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers, CLV, churn, customers per value band and the ten top-priority ids."""
    return rep.run_summary(recommendations(spark, tables_dir), 10)


def executive_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five decision rows with their focus and the figure behind each."""
    return rep.executive_actions(_leaders(spark, tables_dir), business_summary(spark, tables_dir))


def customer_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile per customer with optional RFM, model and decision sections."""
    rfm = _rfm(spark, tables_dir)
    rules = seg.rfm_rule_segments(seg.rfm_quartile_scores(rfm)).join(rfm, "customer_id")
    return rep.customer_profiles(rules, scored_customers(spark, tables_dir), recommendations(spark, tables_dir))


def campaign_roi_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every campaign request validated, its audience chosen and its economics priced."""
    return rep.campaign_roi_batch(table(spark, tables_dir, "campaign_requests"), recommendations(spark, tables_dir))


def prediction_lookup_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scoring-request entry answered from the saved scores, unknown ids flagged."""
    return rep.prediction_lookup_batch(table(spark, tables_dir, "score_requests"), scored_customers(spark, tables_dir))


def reload_saved_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the recommendations as text files and read them back for serving."""
    path = run_folder(spark, "recommendations_text")
    rep.write_recommendations_text(recommendations(spark, tables_dir), path)
    return rep.read_recommendations_text(spark, path)
