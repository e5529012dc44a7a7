"""Cleaning jobs: landing, the two cleaning orders, the calibration split, the window cut."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.operators.cleaning import observation_window as _window
from patronage.operators.cleaning import split_calibration_holdout as _split
from patronage.plans.common import CUTOFF, HOLDOUT_END, WINDOW_START, clean_lines, notebook_lines, sql_with
from patronage.session import run_folder
from patronage.sources.invoices import ingest_invoice_lines as _ingest
from patronage.sources.tables import table_path

# CTEs: invoice lines cleaned in the training order (known customer, ID text, country mode,
# purchases, revenue, quantity then price sample z-score < 3).
CLEAN_LINES_CTES = (
    """known AS (
  SELECT CAST(CAST(customer_id AS BIGINT) AS VARCHAR) AS customer_id, invoice_no, stock_code,
         description, quantity, unit_price, invoice_date, country
  FROM invoice_lines WHERE customer_id IS NOT NULL AND NOT isnan(customer_id))""",
    """country_mode AS (
  SELECT country AS mode_country FROM known WHERE country IS NOT NULL
  GROUP BY country ORDER BY count(*) DESC, country ASC LIMIT 1)""",
    """purchases AS (
  SELECT k.customer_id, k.invoice_no, k.stock_code, k.description, k.quantity, k.unit_price,
         k.invoice_date, COALESCE(k.country, m.mode_country) AS country,
         k.quantity * k.unit_price AS total_sales
  FROM known k CROSS JOIN country_mode m WHERE k.quantity > 0)""",
    """quantity_stats AS (SELECT avg(quantity) AS mu, stddev_samp(quantity) AS sd FROM purchases)""",
    """quantity_kept AS (
  SELECT p.* FROM purchases p CROSS JOIN quantity_stats s
  WHERE s.sd IS NULL OR s.sd = 0 OR abs(p.quantity - s.mu) / s.sd < 3)""",
    """price_stats AS (SELECT avg(unit_price) AS mu, stddev_samp(unit_price) AS sd FROM quantity_kept)""",
    """clean AS (
  SELECT q.customer_id, q.invoice_no, q.stock_code, q.description, q.quantity, q.unit_price,
         q.invoice_date, q.country, q.total_sales
  FROM quantity_kept q CROSS JOIN price_stats s
  WHERE s.sd IS NULL OR s.sd = 0 OR abs(q.unit_price - s.mu) / s.sd < 3)""",
)

CLEAN_INVOICE_LINES_SQL = sql_with(*CLEAN_LINES_CTES, "SELECT * FROM clean")

# CTEs: the analysis notebook's cleaning order (complete rows, ID text, 'Unspecified' filled
# with the mode of the other countries, joint population z-score <= 3, purchases, revenue).
NOTEBOOK_LINES_CTES = (
    """complete AS (
  SELECT CAST(CAST(customer_id AS BIGINT) AS VARCHAR) AS customer_id, invoice_no, stock_code,
         description, quantity, unit_price, invoice_date, country
  FROM invoice_lines
  WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
    AND quantity IS NOT NULL AND invoice_date IS NOT NULL AND unit_price IS NOT NULL
    AND NOT isnan(unit_price) AND customer_id IS NOT NULL AND NOT isnan(customer_id)
    AND country IS NOT NULL)""",
    """nb_mode AS (
  SELECT country AS mode_country FROM complete WHERE country <> 'Unspecified'
  GROUP BY country ORDER BY count(*) DESC, country ASC LIMIT 1)""",
    """nb_filled AS (
  SELECT c.customer_id, c.invoice_no, c.stock_code, c.description, c.quantity, c.unit_price,
         c.invoice_date,
         CASE WHEN c.country = 'Unspecified' THEN m.mode_country ELSE c.country END AS country
  FROM complete c CROSS JOIN nb_mode m)""",
    """nb_stats AS (
  SELECT avg(quantity) AS mq, stddev_pop(quantity) AS sq,
         avg(unit_price) AS mp, stddev_pop(unit_price) AS sp FROM nb_filled)""",
    """nb_clean AS (
  SELECT f.customer_id, f.invoice_no, f.stock_code, f.description, f.quantity, f.unit_price,
         f.invoice_date, f.country, f.quantity * f.unit_price AS total_sales
  FROM nb_filled f CROSS JOIN nb_stats s
  WHERE NOT (s.sq > 0 AND abs(f.quantity - s.mq) / s.sq > 3)
    AND NOT (s.sp > 0 AND abs(f.unit_price - s.mp) / s.sp > 3)
    AND f.quantity > 0)""",
)

NOTEBOOK_CLEAN_LINES_SQL = sql_with(*NOTEBOOK_LINES_CTES, "SELECT * FROM nb_clean")

# CTE: notebook-cleaned lines inside the segmentation window 2011-03-01 .. 2011-06-30 (midnight).
WINDOW_LINES_CTES = NOTEBOOK_LINES_CTES + (
    """window_lines AS (
  SELECT * FROM nb_clean
  WHERE invoice_date BETWEEN TIMESTAMP '2011-03-01 00:00:00' AND TIMESTAMP '2011-06-30 00:00:00')""",
)

OBSERVATION_WINDOW_SQL = sql_with(*WINDOW_LINES_CTES, "SELECT * FROM window_lines")

SPLIT_CALIBRATION_HOLDOUT_SQL = sql_with(
    *CLEAN_LINES_CTES,
    """SELECT CASE WHEN invoice_date <= TIMESTAMP '2011-06-30 00:00:00' THEN 'calibration'
            ELSE 'holdout' END AS period,
       customer_id, invoice_no, stock_code, quantity, unit_price, invoice_date, total_sales
FROM clean WHERE invoice_date <= TIMESTAMP '2011-12-31 00:00:00'""",
)

# Landing form of the raw lines: customer_id as whole-number text, the rest unchanged.
INGEST_INVOICE_LINES_SQL = """SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price,
       CAST(CAST(customer_id AS BIGINT) AS VARCHAR) AS customer_id, country, loaded_at
FROM invoice_lines"""


def ingest_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the raw lines under the declared schema into a fresh landing folder."""
    return _ingest(spark, table_path(tables_dir, "invoice_lines"), run_folder(spark, "landing"))


def clean_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean purchase lines with revenue: known customers, filled country, purchases only, outliers removed."""
    return clean_lines(spark, tables_dir)


def notebook_clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines cleaned in the analysis order (complete rows, joint z-score, then purchases)."""
    return notebook_lines(spark, tables_dir)


def split_calibration_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean lines labelled calibration (to the cutoff midnight) or holdout (to the holdout end)."""
    return _split(clean_lines(spark, tables_dir), CUTOFF, HOLDOUT_END)


def observation_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analysis-cleaned lines inside the segmentation window, both ends included."""
    return _window(notebook_lines(spark, tables_dir), WINDOW_START, CUTOFF)
