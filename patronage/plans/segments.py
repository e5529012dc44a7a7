"""Segmentation jobs: quartile scores and rules, named segments, cluster statistics, k-means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators import elbow, monitoring
from patronage.operators import segmentation as seg
from patronage.operators.features import standardize
from patronage.plans.cleaning import CLEAN_LINES_CTES
from patronage.plans.common import clean_lines, sql_with, table
from patronage.plans.customers import RFM_CTES, month_ends, sql_days
from patronage.plans.customers import rfm_features as _rfm
from patronage.plans.customers import rfm_line_features as _rfm_lines
from patronage.session import run_folder

# CTEs: quartile scores over the cutoff RFM (q = 1 + edges strictly below; recency reversed).
SCORES_CTES = RFM_CTES + (
    """edges AS (
  SELECT quantile_cont(recency, 0.25) AS r1, quantile_cont(recency, 0.5) AS r2, quantile_cont(recency, 0.75) AS r3,
         quantile_cont(frequency, 0.25) AS f1, quantile_cont(frequency, 0.5) AS f2, quantile_cont(frequency, 0.75) AS f3,
         quantile_cont(monetary, 0.25) AS m1, quantile_cont(monetary, 0.5) AS m2, quantile_cont(monetary, 0.75) AS m3
  FROM rfm)""",
    """scores AS (
  SELECT customer_id, recency, frequency, monetary,
    CAST(4 - (CAST(r1 < recency AS INT) + CAST(r2 < recency AS INT) + CAST(r3 < recency AS INT)) AS INTEGER) AS r_quartile,
    CAST(1 + CAST(f1 < frequency AS INT) + CAST(f2 < frequency AS INT) + CAST(f3 < frequency AS INT) AS INTEGER) AS f_quartile,
    CAST(1 + CAST(m1 < monetary AS INT) + CAST(m2 < monetary AS INT) + CAST(m3 < monetary AS INT) AS INTEGER) AS m_quartile
  FROM rfm CROSS JOIN edges)""",
    """scored AS (
  SELECT *, CAST(r_quartile AS VARCHAR) || CAST(f_quartile AS VARCHAR) || CAST(m_quartile AS VARCHAR) AS rfm_score
  FROM scores)""",
)

RFM_QUARTILE_SCORES_SQL = sql_with(*SCORES_CTES, "SELECT * FROM scored")

RFM_RULE_SEGMENTS_SQL = sql_with(
    *SCORES_CTES,
    """SELECT customer_id, rfm_score,
  CASE WHEN r_quartile >= 3 AND f_quartile >= 3 AND m_quartile >= 3 THEN 'Loyal'
       WHEN r_quartile >= 3 AND f_quartile >= 2 THEN 'Promising'
       WHEN r_quartile >= 2 AND f_quartile >= 2 THEN 'Potential'
       WHEN r_quartile >= 2 OR f_quartile >= 2 OR m_quartile >= 2 THEN 'Sleep'
       ELSE 'Dormant' END AS rfm_segment
FROM scored""",
)

SEGMENT_MIGRATION_SQL = sql_with(
    *CLEAN_LINES_CTES,
    """snaps AS (SELECT CAST(last_day(d) AS TIMESTAMP) AS s
  FROM generate_series(DATE '2010-03-01', DATE '2011-11-01', INTERVAL 1 MONTH) g(d))""",
    f"""rfm AS (
  SELECT s, customer_id, {sql_days('max(invoice_date)', 's')} AS r, count(DISTINCT invoice_no) AS f,
         round(sum(total_sales), 4) AS m,
         coalesce(sum(total_sales) FILTER (WHERE invoice_date > last_day(s - INTERVAL 1 MONTH)), 0) AS spend
  FROM clean JOIN snaps ON invoice_date <= s GROUP BY s, customer_id)""",
    """edges AS (
  SELECT s, quantile_cont(r, [0.25, 0.5, 0.75]) AS er, quantile_cont(f, [0.25, 0.5, 0.75]) AS ef,
         quantile_cont(m, [0.25, 0.5, 0.75]) AS em FROM rfm GROUP BY s)""",
    """scores AS (
  SELECT s, customer_id, spend, 4 - len(list_filter(er, lambda e: e < r)) AS r,
         1 + len(list_filter(ef, lambda e: e < f)) AS f, 1 + len(list_filter(em, lambda e: e < m)) AS m
  FROM rfm JOIN edges USING (s))""",
    """segs AS (
  SELECT *, CASE WHEN r >= 3 AND f >= 3 AND m >= 3 THEN 'Loyal' WHEN r >= 3 AND f >= 2 THEN 'Promising'
                 WHEN r >= 2 AND f >= 2 THEN 'Potential' WHEN r >= 2 OR f >= 2 OR m >= 2 THEN 'Sleep'
                 ELSE 'Dormant' END AS seg FROM scores)""",
    """moves AS (
  SELECT s, coalesce(lag(seg) OVER (PARTITION BY customer_id ORDER BY s), 'New') AS from_segment, seg AS to_segment, spend
  FROM segs)""",
    """SELECT s AS snapshot, from_segment, to_segment, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY s, from_segment) AS share, sum(spend) AS spend
FROM moves WHERE s > TIMESTAMP '2010-03-31' GROUP BY s, from_segment, to_segment""",
)

# CTEs: named segments through the score lookup (latest listing wins) and their summary.
NAMED_CTES = SCORES_CTES + (
    "lk AS (SELECT rfm_score, arg_max(segment, listed_order) AS segment FROM score_segments GROUP BY rfm_score)",
    "named AS (SELECT s.customer_id, s.rfm_score, l.segment FROM scored s LEFT JOIN lk l ON s.rfm_score = l.rfm_score)",
    """seg_summary AS (
  SELECT n.segment, avg(r.recency) AS recency, avg(r.frequency) AS frequency, avg(r.monetary) AS monetary,
         count(*) AS customers
  FROM named n JOIN rfm r ON n.customer_id = r.customer_id GROUP BY n.segment)""",
)

SCORE_LOOKUP_SEGMENTS_SQL = sql_with(
    *NAMED_CTES,
    "SELECT customer_id, rfm_score, segment, count(*) OVER (PARTITION BY segment) AS segment_customers FROM named",
)

SEGMENT_RFM_SUMMARY_SQL = sql_with(*NAMED_CTES, "SELECT * FROM seg_summary")

RFM_SEGMENT_HEALTH_SQL = sql_with(
    *NAMED_CTES,
    """SELECT CAST(row_number() OVER (ORDER BY customers DESC, segment) AS INTEGER) AS rank, segment, recency,
       frequency, monetary, customers, 100.0 * customers / (SELECT sum(customers) FROM seg_summary) AS share
FROM seg_summary WHERE segment IS NOT NULL""",
)

SEGMENT_LEADERS_SQL = sql_with(
    *NAMED_CTES,
    "ns AS (SELECT * FROM seg_summary WHERE segment IS NOT NULL)",
    """SELECT (SELECT segment FROM ns ORDER BY customers DESC, segment LIMIT 1) AS largest_segment,
       (SELECT max(customers) FROM ns) AS largest_customers,
       (SELECT segment FROM ns ORDER BY monetary DESC, segment LIMIT 1) AS top_spend_segment,
       (SELECT max(monetary) FROM ns) AS top_spend,
       (SELECT segment FROM ns ORDER BY frequency DESC, segment LIMIT 1) AS top_frequency_segment,
       (SELECT max(frequency) FROM ns) AS top_frequency""",
)

# CTE: customers labelled with cluster = monetary quartile - 1.
CLUSTERED_CTES = SCORES_CTES + ("clustered AS (SELECT *, m_quartile - 1 AS cluster FROM scored)",)

ORDER_CLUSTERS_SQL = sql_with(
    *CLUSTERED_CTES,
    """ord AS (SELECT cluster, CAST(row_number() OVER (ORDER BY avg(monetary), cluster) - 1 AS INTEGER) AS ordered_cluster
        FROM clustered GROUP BY cluster)""",
    "SELECT c.customer_id, CAST(c.cluster AS INTEGER) AS cluster, o.ordered_cluster FROM clustered c JOIN ord o USING (cluster)",
)

CLUSTER_PROFILE_SQL = sql_with(
    *CLUSTERED_CTES,
    """SELECT CAST(cluster AS INTEGER) AS cluster, count(*) AS customers,
       round(avg(recency), 2) AS recency_mean, round(quantile_cont(recency, 0.5), 2) AS recency_median,
       round(avg(frequency), 2) AS frequency_mean, round(quantile_cont(frequency, 0.5), 2) AS frequency_median,
       round(avg(monetary), 2) AS monetary_mean, round(quantile_cont(monetary, 0.5), 2) AS monetary_median,
       round(sum(monetary), 2) AS monetary_total
FROM clustered GROUP BY cluster""",
)

CLUSTER_INDEX_SQL = sql_with(
    *CLUSTERED_CTES,
    """long AS (
  SELECT cluster, 'recency' AS metric, CAST(recency AS DOUBLE) AS value FROM clustered
  UNION ALL SELECT cluster, 'frequency', CAST(frequency AS DOUBLE) FROM clustered
  UNION ALL SELECT cluster, 'monetary', monetary FROM clustered)""",
    "per AS (SELECT cluster, metric, avg(value) AS cluster_mean FROM long GROUP BY cluster, metric)",
    "ov AS (SELECT metric, avg(value) AS o FROM long GROUP BY metric)",
    """SELECT CAST(p.cluster AS INTEGER) AS cluster, p.metric, p.cluster_mean,
       CASE WHEN ov.o <> 0 THEN p.cluster_mean / ov.o END AS vs_overall,
       CASE WHEN max(p.cluster_mean) OVER (PARTITION BY p.metric) <> 0
            THEN p.cluster_mean / max(p.cluster_mean) OVER (PARTITION BY p.metric) END AS vs_max
FROM per p JOIN ov USING (metric)""",
)

REVENUE_BY_CLUSTER_SQL = sql_with(
    *CLUSTERED_CTES,
    "per AS (SELECT cluster, sum(monetary) AS revenue FROM clustered GROUP BY cluster)",
    """SELECT CAST(cluster AS INTEGER) AS cluster, revenue,
       CASE WHEN (SELECT sum(revenue) FROM per) <> 0 THEN revenue / (SELECT sum(revenue) FROM per) END AS share
FROM per""",
)


def rfm_quartile_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and spend scored 1-4 by value quartiles, with the three-digit score."""
    return seg.rfm_quartile_scores(_rfm(spark, tables_dir))


def rfm_rule_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule-based segment of every customer from its quartile scores."""
    return seg.rfm_rule_segments(rfm_quartile_scores(spark, tables_dir))


def score_lookup_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named segment per customer from the score lookup, with segment sizes."""
    return seg.score_lookup_segments(rfm_quartile_scores(spark, tables_dir), table(spark, tables_dir, "score_segments"))


def segment_rfm_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean recency, frequency, spend and customers per named segment."""
    rfm = _rfm(spark, tables_dir)
    named = seg.score_lookup_segments(seg.rfm_quartile_scores(rfm), table(spark, tables_dir, "score_segments"))
    return seg.segment_rfm_summary(named, rfm)


def rfm_segment_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named segments ranked by size with their share of all customers."""
    return seg.rfm_segment_health(segment_rfm_summary(spark, tables_dir))


def segment_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest, highest-spending and most frequent named segment."""
    return seg.segment_leaders(segment_rfm_summary(spark, tables_dir))


def quartile_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with cluster = monetary quartile - 1, a fixed stand-in for fitted labels."""
    return rfm_quartile_scores(spark, tables_dir).withColumn("cluster", F.col("m_quartile") - F.lit(1))


def order_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend-quartile clusters relabelled 0..k-1 by mean spend."""
    return seg.order_clusters(quartile_clusters(spark, tables_dir))


def cluster_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Means, exact medians, counts and total spend per cluster."""
    return seg.cluster_profile(quartile_clusters(spark, tables_dir))


def cluster_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster means against the overall mean and the largest cluster mean."""
    return seg.cluster_index(quartile_clusters(spark, tables_dir))


def revenue_by_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total spend per cluster and its share of all spend."""
    return seg.revenue_by_cluster(quartile_clusters(spark, tables_dir))


def _standardized_rfm_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    z = standardize(_rfm(spark, tables_dir), ["recency", "frequency", "monetary_log"])
    return seg.assemble(z, ["recency_z", "frequency_z", "monetary_log_z"])


def kmeans_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inertia and silhouette for k = 2..10 on standardized RFM."""
    return seg.kmeans_sweep(_standardized_rfm_vectors(spark, tables_dir))


def choose_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of clusters chosen from the inertia sweep (smallest second difference, at most 5)."""
    return seg.choose_k(kmeans_sweep(spark, tables_dir), cap=5)


def kmeans_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best of ten seeded k-means runs, k chosen by the inertia sweep, clusters ordered by spend."""
    return seg.kmeans_segments(_rfm(spark, tables_dir), k=None, n_init=10, seed=42)


def rfm_kmeans_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and spend scored 1-4 by one-dimensional k-means on window RFM."""
    return seg.rfm_kmeans_scores(_rfm_lines(spark, tables_dir), k=4, seed=0)


def persona_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four k-means personas on standardized log scores, named by centroid."""
    return seg.persona_segments(rfm_kmeans_scores(spark, tables_dir), k=4, seed=42)


def notebook_persona_segmentation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notebook flow end to end; the persona summary is written as a CSV file and returned."""
    summary = seg.persona_summary(persona_segments(spark, tables_dir))
    path = run_folder(spark, "segment_summary")
    summary.coalesce(1).write.mode("errorifexists").option("header", True).csv(path)
    return spark.read.option("header", True).schema(summary.schema).csv(path)


def segment_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves between RFM segments from month end to month end, and what the movers spent."""
    return monitoring.segment_migration(clean_lines(spark, tables_dir), month_ends())


def metric_elbow_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inertia of recency, frequency and spend, each on its own, for one to nine clusters."""
    return elbow.metric_elbow_sweep(_rfm_lines(spark, tables_dir), seg.RFM_METRICS)
