"""Decision jobs: bands, playbook actions, priority, work lists and next-best actions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import btyd
from patronage.operators import decisioning as dec
from patronage.plans.common import clean_lines, sql_with, table
from patronage.plans.forecasts import (
    SCORED_CTES,
    SCORING_BGNBD,
    SCORING_GAMMA_GAMMA,
    calibration_summary,
    scored_customers,
)
from patronage.plans.forecasts import DISCOUNTED_CLV_SQL as _DCLV_SQL
from patronage.session import run_folder, shared
from patronage.sources.tables import table_path

# CTEs: scored customers banded by value quintiles and churn thresholds, with playbook actions
# and the priority score (mean of average-tie percentile ranks of clv and churn).
RECOMMENDATION_CTES = SCORED_CTES + (
    """sr_x AS (
  SELECT customer_id, clv, churn_probability,
         CASE WHEN clv IS NULL OR isnan(clv) OR isinf(clv) THEN 0.0 ELSE clv END AS xv
  FROM scored_customers)""",
    """sr_e AS (
  SELECT list_distinct(list_value(quantile_cont(xv, 0.2), quantile_cont(xv, 0.4), quantile_cont(xv, 0.6),
                                  quantile_cont(xv, 0.8))) AS edges FROM sr_x)""",
    """sr_b AS (
  SELECT x.customer_id, x.clv, x.churn_probability,
         list_value('Low', 'Occasional', 'Active', 'Loyal', 'Champions')[1 + len(list_filter(e.edges, lambda v: v < x.xv))] AS clv_band,
         CASE WHEN x.churn_probability <= 0.2 THEN 'Low' WHEN x.churn_probability <= 0.5 THEN 'Moderate'
              ELSE 'High' END AS churn_risk
  FROM sr_x x CROSS JOIN sr_e e)""",
    "pb AS (SELECT DISTINCT clv_band, churn_risk, action_rank, action FROM action_playbook)",
    "acts AS (SELECT clv_band, churn_risk, list(action ORDER BY action_rank) AS recs FROM pb GROUP BY clv_band, churn_risk)",
    """sr_r AS (
  SELECT customer_id,
    (rank() OVER (ORDER BY clv) + (count(*) OVER (PARTITION BY clv) - 1) / 2.0) / count(*) OVER () AS pr_clv,
    (rank() OVER (ORDER BY churn_probability) + (count(*) OVER (PARTITION BY churn_probability) - 1) / 2.0)
      / count(*) OVER () AS pr_churn
  FROM scored_customers)""",
    """recommendations AS (
  SELECT b.customer_id, b.clv, b.churn_probability, b.clv_band, b.churn_risk,
         b.clv_band || '_' || b.churn_risk AS combined_segment, (r.pr_clv + r.pr_churn) / 2 AS priority_score,
         COALESCE(a.recs, (SELECT recs FROM acts WHERE clv_band IS NULL AND churn_risk IS NULL)) AS recommendations
  FROM sr_b b JOIN sr_r r ON b.customer_id = r.customer_id
  LEFT JOIN acts a ON a.clv_band = b.clv_band AND a.churn_risk = b.churn_risk)""",
    """top100 AS (
  SELECT CAST(row_number() OVER (ORDER BY priority_score DESC NULLS LAST, customer_id) AS INTEGER) AS rank, *
  FROM recommendations ORDER BY priority_score DESC NULLS LAST, customer_id LIMIT 100)""",
)

SCORE_AND_RECOMMEND_SQL = sql_with(*RECOMMENDATION_CTES, "SELECT * FROM recommendations")

TOP_PRIORITY_SQL = sql_with(
    *RECOMMENDATION_CTES,
    """SELECT rank, customer_id, clv, churn_probability, clv_band, churn_risk, priority_score,
       clv * churn_probability AS value_at_risk FROM top100""",
)

ACTION_PLAN_SQL = sql_with(
    *RECOMMENDATION_CTES,
    """SELECT combined_segment, count(*) AS customers,
       list_slice(list(customer_id ORDER BY priority_score DESC NULLS LAST, customer_id), 1, 10) AS customer_ids
FROM recommendations GROUP BY combined_segment""",
)

def _dclv_cte() -> str:
    """The discounted-CLV query as a CTE named ``dclv``."""
    select = _DCLV_SQL[_DCLV_SQL.index("SELECT customer_id, predicted_monetary AS expected_value"):]
    return f"dclv AS ({select})"


# CTEs: repeat buyers' discounted CLV with log-CLV quintile bands, four-level churn bands and
# the next-best action from the rules (exact key match, else the rule with both keys null).
LOG_CLV_CTES = SCORED_CTES + (
    _dclv_cte(),
    """lq AS (
  SELECT list_distinct(list_value(quantile_cont(ln(1 + clv_3m), 0.2), quantile_cont(ln(1 + clv_3m), 0.4),
                                  quantile_cont(ln(1 + clv_3m), 0.6), quantile_cont(ln(1 + clv_3m), 0.8))) AS edges
  FROM dclv)""",
    """dclv_b AS (
  SELECT d.customer_id, d.clv_3m,
         list_value('Low CLV', 'Occasional CLV', 'Active CLV', 'Loyal CLV', 'Champions CLV')
           [1 + len(list_filter(q.edges, lambda v: v < ln(1 + d.clv_3m)))] AS clv_segment
  FROM dclv d CROSS JOIN lq q)""",
    """churn4 AS (
  SELECT customer_id, churn_probability,
    CASE WHEN churn_probability >= 0 AND churn_probability <= 0.2 THEN 'Low Risk'
         WHEN churn_probability > 0.2 AND churn_probability <= 0.5 THEN 'Moderate Risk'
         WHEN churn_probability > 0.5 AND churn_probability <= 0.8 THEN 'High Risk'
         WHEN churn_probability > 0.8 AND churn_probability <= 1.0 THEN 'Very High Risk' END AS churn_risk_segment
  FROM scored_customers)""",
    """nba AS (
  SELECT b.customer_id, b.clv_segment, c.churn_risk_segment,
         CASE WHEN b.clv_segment IS NOT NULL AND c.churn_risk_segment IS NOT NULL
              THEN b.clv_segment || '|' || c.churn_risk_segment END AS combined,
         COALESCE(
           (SELECT min_by(action, rule_id) FROM next_action_rules r WHERE r.clv_segment = b.clv_segment
              AND r.risk_group = CASE WHEN c.churn_risk_segment IN ('High Risk', 'Very High Risk') THEN 'high'
                                      WHEN c.churn_risk_segment IN ('Low Risk', 'Moderate Risk') THEN 'low' END),
           (SELECT min_by(action, rule_id) FROM next_action_rules WHERE clv_segment IS NULL AND risk_group IS NULL)
         ) AS action
  FROM dclv_b b LEFT JOIN churn4 c ON b.customer_id = c.customer_id)""",
)

LOG_CLV_QUINTILES_SQL = sql_with(
    *LOG_CLV_CTES,
    "SELECT clv_segment, count(*) AS customers, avg(clv_3m) AS mean_clv FROM dclv_b GROUP BY clv_segment",
)

CHURN_BANDS_FOUR_SQL = sql_with(*LOG_CLV_CTES, "SELECT * FROM churn4")

NEXT_BEST_ACTION_SQL = sql_with(*LOG_CLV_CTES, "SELECT * FROM nba")

SEGMENT_CROSSTAB_SQL = sql_with(
    *LOG_CLV_CTES,
    """SELECT g.clv_segment, g.churn_risk_segment, count(n.customer_id) AS customers
FROM (SELECT * FROM (VALUES ('Low CLV'), ('Occasional CLV'), ('Active CLV'), ('Loyal CLV'), ('Champions CLV')) a(clv_segment),
                    (VALUES ('Low Risk'), ('Moderate Risk'), ('High Risk'), ('Very High Risk')) b(churn_risk_segment)) g
LEFT JOIN nba n ON n.clv_segment = g.clv_segment AND n.churn_risk_segment = g.churn_risk_segment
GROUP BY g.clv_segment, g.churn_risk_segment""",
)


def recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recommendations table (materialized once per session and input version)."""
    return shared(
        spark, "recommendations",
        [table_path(tables_dir, "invoice_lines"), table_path(tables_dir, "action_playbook")],
        lambda: dec.score_and_recommend(scored_customers(spark, tables_dir), table(spark, tables_dir, "action_playbook")),
    )


def write_recommendations(recs: DataFrame, path: str) -> DataFrame:
    """Write the recommendations table in priority order (range-partitioned sort, so the files
    are in order) and return it as read back."""
    recs.orderBy(*dec.priority_order()).write.mode("errorifexists").parquet(path)
    return recs.sparkSession.read.parquet(path)


def score_and_recommend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bands, actions and priority for every scored customer, written in priority order."""
    return write_recommendations(recommendations(spark, tables_dir), run_folder(spark, "recommendations"))


def top_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred customers with the highest retention priority, with value at risk."""
    return dec.top_priority(recommendations(spark, tables_dir), 100)


def action_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per value-and-risk segment: its size and its ten highest-priority customer ids."""
    return dec.action_plan(recommendations(spark, tables_dir), 10)


def _dclv(spark: SparkSession, tables_dir: str) -> DataFrame:
    summary = calibration_summary(clean_lines(spark, tables_dir))
    return btyd.discounted_clv(summary, SCORING_BGNBD, SCORING_GAMMA_GAMMA, months=3, monthly_rate=0.01)


def log_clv_quintiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeat buyers in five log-CLV bands, with count and mean CLV per band."""
    return dec.log_clv_quintiles(_dclv(spark, tables_dir))


def churn_bands_four(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn probability of each scored customer in four right-closed risk bands."""
    return dec.churn_bands_four(scored_customers(spark, tables_dir))


def next_best_action(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One rule-based next action per repeat buyer from its value band and risk group."""
    clean = clean_lines(spark, tables_dir)
    summary = calibration_summary(clean)
    dclv = btyd.discounted_clv(summary, SCORING_BGNBD, SCORING_GAMMA_GAMMA, months=3, monthly_rate=0.01)
    sc = btyd.score_customers(summary, SCORING_BGNBD, SCORING_GAMMA_GAMMA)
    return dec.next_best_action(dclv, sc, table(spark, tables_dir, "next_action_rules"))


def segment_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per log-CLV band and four-level churn band, every pair shown."""
    return dec.segment_crosstab(next_best_action(spark, tables_dir))


def approx_clv_band_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate CLV quintile edges with bounded rank error, for very large populations."""
    return dec.approx_band_edges(scored_customers(spark, tables_dir))

