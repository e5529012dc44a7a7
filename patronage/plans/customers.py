"""Per-customer feature jobs: RFM, purchase summaries, snapshot features and targets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators import features as feat
from patronage.plans.cleaning import CLEAN_LINES_CTES, WINDOW_LINES_CTES
from patronage.plans.common import CUTOFF, HOLDOUT_END, clean_lines, sql_with, window_lines
from patronage.session import run_folder


def sql_days(start: str, end: str) -> str:
    """SQL for floored elapsed whole days from ``start`` to ``end``."""
    return f"CAST(floor(date_diff('microsecond', {start}, {end}) / 86400000000.0) AS BIGINT)"


CUTOFF_TS = "TIMESTAMP '2011-06-30 00:00:00'"

# CTE: RFM at the cutoff over calibration-period clean lines.
RFM_CTES = CLEAN_LINES_CTES + (
    f"""rfm AS (
  SELECT customer_id, {sql_days('max(invoice_date)', CUTOFF_TS)} AS recency,
         count(DISTINCT invoice_no) AS frequency, round(sum(total_sales), 4) AS monetary,
         ln(1 + round(sum(total_sales), 4)) AS monetary_log
  FROM clean WHERE invoice_date <= {CUTOFF_TS} GROUP BY customer_id)""",
)

RFM_FEATURES_SQL = sql_with(*RFM_CTES, "SELECT * FROM rfm")

RFM_LINE_FEATURES_SQL = sql_with(
    *WINDOW_LINES_CTES,
    f"""SELECT customer_id, {sql_days('max(invoice_date)', CUTOFF_TS)} AS recency,
       count(*) AS frequency, round(sum(total_sales), 4) AS monetary
FROM window_lines GROUP BY customer_id""",
)

STANDARDIZE_RFM_SQL = sql_with(
    *RFM_CTES,
    """rfm_stats AS (
  SELECT avg(recency) AS mr, stddev_pop(recency) AS sr, avg(frequency) AS mf,
         stddev_pop(frequency) AS sf, avg(monetary_log) AS mm, stddev_pop(monetary_log) AS sm
  FROM rfm)""",
    """SELECT customer_id,
       CASE WHEN sr > 0 THEN (recency - mr) / sr ELSE 0.0 END AS recency_z,
       CASE WHEN sf > 0 THEN (frequency - mf) / sf ELSE 0.0 END AS frequency_z,
       CASE WHEN sm > 0 THEN (monetary_log - mm) / sm ELSE 0.0 END AS monetary_log_z
FROM rfm CROSS JOIN rfm_stats""",
)


def purchase_summary_ctes(source: str, name: str, end_sql: str | None = None) -> tuple[str, ...]:
    """CTEs computing the repeat-purchase summary ``name`` from lines in ``source``."""
    end = end_sql or f"(SELECT max(day) FROM {name}_days)"
    return (
        f"""{name}_days AS (
  SELECT customer_id, CAST(invoice_date AS DATE) AS day, sum(total_sales) AS spend
  FROM {source} GROUP BY customer_id, CAST(invoice_date AS DATE))""",
        f"""{name}_span AS (
  SELECT customer_id, min(day) AS first_day, max(day) AS last_day, count(*) AS n
  FROM {name}_days GROUP BY customer_id)""",
        f"""{name}_repeat AS (
  SELECT d.customer_id, avg(d.spend) AS mv FROM {name}_days d JOIN {name}_span s
    ON d.customer_id = s.customer_id AND d.day > s.first_day GROUP BY d.customer_id)""",
        f"""{name} AS (
  SELECT s.customer_id, CAST(s.n - 1 AS DOUBLE) AS frequency,
         CAST(s.last_day - s.first_day AS DOUBLE) AS recency,
         CAST({end} - s.first_day AS DOUBLE) AS t,
         COALESCE(r.mv, 0.0) AS monetary_value
  FROM {name}_span s LEFT JOIN {name}_repeat r ON s.customer_id = r.customer_id)""",
    )


PURCHASE_SUMMARY_SQL = sql_with(
    *CLEAN_LINES_CTES, *purchase_summary_ctes("clean", "summary"), "SELECT * FROM summary"
)

# CTEs: calibration (days <= 2011-06-30) summary plus holdout purchase days to 2011-12-31.
CAL_HOLDOUT_CTES = CLEAN_LINES_CTES + (
    """cal_lines AS (SELECT * FROM clean WHERE CAST(invoice_date AS DATE) <= DATE '2011-06-30')""",
    *purchase_summary_ctes("cal_lines", "cal", "DATE '2011-06-30'"),
    """hold AS (
  SELECT customer_id, count(DISTINCT CAST(invoice_date AS DATE)) AS n FROM clean
  WHERE CAST(invoice_date AS DATE) > DATE '2011-06-30' AND CAST(invoice_date AS DATE) <= DATE '2011-12-31'
  GROUP BY customer_id)""",
    """cal_holdout AS (
  SELECT c.customer_id, c.frequency AS frequency_cal, c.recency AS recency_cal, c.t AS t_cal,
         c.monetary_value AS monetary_value_cal, CAST(COALESCE(h.n, 0) AS DOUBLE) AS frequency_holdout,
         CAST(DATE '2011-12-31' - DATE '2011-06-30' AS DOUBLE) AS duration_holdout
  FROM cal c LEFT JOIN hold h ON c.customer_id = h.customer_id)""",
)

CALIBRATION_HOLDOUT_SUMMARY_SQL = sql_with(*CAL_HOLDOUT_CTES, "SELECT * FROM cal_holdout")

FEATURE_SELECT = """f.frequency, f.recency, f.avg_basket_size_90d, f.orders_last_7d, f.orders_last_30d,
       f.orders_last_90d, f.spend_last_30d, f.spend_last_90d, f.unique_products_90d,
       f.customer_tenure_days, f.spend_trend_30d_vs_90d, f.orders_trend_30d_vs_90d,
       f.frequency_recency_ratio"""


def snapshot_feature_ctes(snaps_sql: str, prefix: str = "sf") -> tuple[str, ...]:
    """CTEs building the 13 snapshot features (90-day window) for every snapshot in ``snaps_sql``
    (a query with one timestamp column ``s``) over the ``clean`` lines; result CTE ``{prefix}``."""
    p = prefix
    return (
        f"""{p}_snaps AS ({snaps_sql})""",
        f"""{p}_routed AS (
  SELECT s.s AS snapshot, c.* FROM clean c JOIN {p}_snaps s
    ON c.invoice_date > s.s - INTERVAL 90 DAY AND c.invoice_date <= s.s)""",
        f"""{p}_inv AS (
  SELECT snapshot, customer_id, invoice_no, sum(quantity) AS qty FROM {p}_routed
  GROUP BY snapshot, customer_id, invoice_no)""",
        f"""{p}_basket AS (
  SELECT snapshot, customer_id, avg(qty) AS avg_basket FROM {p}_inv GROUP BY snapshot, customer_id)""",
        f"""{p}_first AS (SELECT customer_id, min(invoice_date) AS first_ts FROM clean GROUP BY customer_id)""",
        f"""{p}_agg AS (
  SELECT snapshot, customer_id, count(DISTINCT invoice_no) AS f, max(invoice_date) AS last_ts,
    count(DISTINCT CASE WHEN invoice_date > snapshot - INTERVAL 7 DAY THEN invoice_no END) AS o7,
    count(DISTINCT CASE WHEN invoice_date > snapshot - INTERVAL 30 DAY THEN invoice_no END) AS o30,
    sum(CASE WHEN invoice_date > snapshot - INTERVAL 30 DAY THEN total_sales ELSE 0.0 END) AS s30,
    sum(total_sales) AS s90, count(DISTINCT stock_code) AS up
  FROM {p}_routed GROUP BY snapshot, customer_id)""",
        f"""{p} AS (
  SELECT a.snapshot, a.customer_id, a.f AS frequency, {sql_days('a.last_ts', 'a.snapshot')} AS recency,
    b.avg_basket AS avg_basket_size_90d, a.o7 AS orders_last_7d, a.o30 AS orders_last_30d,
    a.f AS orders_last_90d, a.s30 AS spend_last_30d, a.s90 AS spend_last_90d,
    a.up AS unique_products_90d, {sql_days('fi.first_ts', 'a.snapshot')} AS customer_tenure_days,
    CASE WHEN a.s90 <> 0 THEN a.s30 / a.s90 ELSE 0.0 END AS spend_trend_30d_vs_90d,
    CASE WHEN a.f <> 0 THEN CAST(a.o30 AS DOUBLE) / a.f ELSE 0.0 END AS orders_trend_30d_vs_90d,
    CAST(a.f AS DOUBLE) / ({sql_days('a.last_ts', 'a.snapshot')} + 1) AS frequency_recency_ratio
  FROM {p}_agg a JOIN {p}_basket b ON a.snapshot = b.snapshot AND a.customer_id = b.customer_id
  JOIN {p}_first fi ON a.customer_id = fi.customer_id)""",
    )


def snapshot_target_ctes(features: str, prefix: str = "st", cap_sql: str | None = None) -> tuple[str, ...]:
    """CTEs with 90-day outcomes after each (snapshot, customer) of ``features``."""
    cap = f" AND (f.snapshot >= {cap_sql} OR c.invoice_date <= {cap_sql})" if cap_sql else ""
    return (
        f"""{prefix}_fut AS (
  SELECT f.snapshot, f.customer_id, count(DISTINCT c.invoice_no) AS n, sum(c.total_sales) AS v
  FROM {features} f JOIN clean c ON c.customer_id = f.customer_id
   AND c.invoice_date > f.snapshot AND c.invoice_date <= f.snapshot + INTERVAL 90 DAY{cap}
  GROUP BY f.snapshot, f.customer_id)""",
        f"""{prefix} AS (
  SELECT f.snapshot, f.customer_id, COALESCE(u.n, 0) AS future_purchases,
         COALESCE(u.v, 0.0) AS clv_90d, CAST(CASE WHEN COALESCE(u.n, 0) = 0 THEN 1 ELSE 0 END AS INTEGER) AS churn_90d
  FROM {features} f LEFT JOIN {prefix}_fut u ON f.snapshot = u.snapshot AND f.customer_id = u.customer_id)""",
    )


SNAPSHOT_FEATURES_SQL = sql_with(
    *CLEAN_LINES_CTES,
    *snapshot_feature_ctes(f"SELECT {CUTOFF_TS} AS s"),
    f"SELECT f.customer_id, {FEATURE_SELECT} FROM sf f",
)

SNAPSHOT_TARGETS_SQL = sql_with(
    *CLEAN_LINES_CTES,
    *snapshot_feature_ctes(f"SELECT {CUTOFF_TS} AS s"),
    *snapshot_target_ctes("sf"),
    "SELECT customer_id, future_purchases, clv_90d, churn_90d FROM st",
)

OUT_OF_TIME_SETS_SQL = sql_with(
    *CLEAN_LINES_CTES,
    *snapshot_feature_ctes(
        f"SELECT TIMESTAMP '2011-04-01 00:00:00' AS s UNION ALL SELECT {CUTOFF_TS} AS s"
    ),
    *snapshot_target_ctes("sf", cap_sql=CUTOFF_TS),
    f"""SELECT CASE WHEN f.snapshot = {CUTOFF_TS} THEN 'validation' ELSE 'train' END AS split,
       f.customer_id, {FEATURE_SELECT}, t.future_purchases, t.clv_90d, t.churn_90d
FROM sf f JOIN st t ON f.snapshot = t.snapshot AND f.customer_id = t.customer_id""",
)

MONTHLY_FEATURE_SNAPSHOTS_SQL = sql_with(
    *CLEAN_LINES_CTES,
    *snapshot_feature_ctes(
        "SELECT CAST(last_day(d) AS TIMESTAMP) AS s FROM generate_series(DATE '2010-03-01', "
        "DATE '2011-11-01', INTERVAL 1 MONTH) g(d)"
    ),
    f"SELECT f.snapshot, f.customer_id, {FEATURE_SELECT} FROM sf f",
)


def month_ends(first: str = "2010-03-31", last: str = "2011-11-30") -> list[dt.datetime]:
    """Midnight of the last day of each month from ``first`` to ``last`` inclusive."""
    start = dt.date.fromisoformat(first)
    stop = dt.date.fromisoformat(last)
    out = []
    y, m = start.year, start.month
    while True:
        nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
        end = nxt - dt.timedelta(days=1)
        if end > stop:
            break
        if end >= start:
            out.append(dt.datetime(end.year, end.month, end.day))
        y, m = nxt.year, nxt.month
    return out


def rfm_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, invoice frequency and spend per customer at the cutoff, from calibration lines."""
    return feat.rfm_features(clean_lines(spark, tables_dir), CUTOFF, upto=CUTOFF)


def rfm_line_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, line frequency and spend per customer over the segmentation window."""
    return feat.rfm_line_features(window_lines(spark, tables_dir), CUTOFF)


def standardize_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population-standardized recency, frequency and log spend, the clustering input."""
    rfm = rfm_features(spark, tables_dir)
    return feat.standardize(rfm, ["recency", "frequency", "monetary_log"])


def purchase_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeat purchase days, span, age and mean repeat-day spend per customer (all clean lines)."""
    return feat.purchase_summary(clean_lines(spark, tables_dir))


def calibration_holdout_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calibration-period summary plus holdout purchase days, for out-of-time validation."""
    return feat.calibration_holdout_summary(clean_lines(spark, tables_dir), CUTOFF, HOLDOUT_END)


def snapshot_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 13 point-in-time features of customers active in the 90 days before the cutoff."""
    return feat.snapshot_features(clean_lines(spark, tables_dir), CUTOFF, 90)


def snapshot_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """90-day outcomes after the cutoff for the customers featured at it."""
    return feat.snapshot_targets(clean_lines(spark, tables_dir), CUTOFF, 90)


def out_of_time_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training (2011-04-01) and validation (cutoff) rows: features joined to their targets."""
    return feat.out_of_time_sets(clean_lines(spark, tables_dir), CUTOFF, 90)


def write_feature_snapshots(features: DataFrame, path: str) -> DataFrame:
    """Write snapshot features partitioned by snapshot (old snapshots never change, so later
    runs can add partitions) and return the table as read back.

    The rebalance hint keeps rows clustered by snapshot while adaptive execution splits large
    snapshots over several writers and merges small ones, so no single task writes a whole
    snapshot and files stay evenly sized.
    """
    features.hint("rebalance", "snapshot").write.mode("errorifexists").partitionBy("snapshot").parquet(path)
    spark = features.sparkSession
    back = spark.read.parquet(path)
    return back.select(
        F.col("snapshot").cast("timestamp_ntz").alias("snapshot"), "customer_id", *feat.FEATURE_COLUMNS
    )


def monthly_feature_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot features at every month end from 2010-03-31 to 2011-11-30, written partitioned."""
    feats = feat.snapshot_features_at(clean_lines(spark, tables_dir), month_ends(), 90)
    return write_feature_snapshots(feats, run_folder(spark, "feature_snapshots"))
