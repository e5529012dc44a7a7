"""Streaming and incremental jobs over the arriving invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.plans.cleaning import INGEST_INVOICE_LINES_SQL
from patronage.plans.common import invoice_lines
from patronage.session import is_folder, run_folder
from patronage.sources.tables import table_path
from patronage.streaming import daily_revenue, incremental, ingest

STREAM_INVOICE_INGEST_SQL = INGEST_INVOICE_LINES_SQL

STREAMING_DAILY_REVENUE_SQL = """WITH f AS (
  SELECT CAST(invoice_date AS DATE) AS invoice_day, invoice_no, quantity * unit_price AS v,
         loaded_at > invoice_date + INTERVAL 30 DAY AS late FROM invoice_lines)
SELECT invoice_day, count(*) FILTER (WHERE NOT late) AS lines,
       count(DISTINCT invoice_no) FILTER (WHERE NOT late) AS invoices,
       COALESCE(sum(v) FILTER (WHERE NOT late), 0.0) AS revenue,
       count(*) FILTER (WHERE late) AS late_lines
FROM f GROUP BY invoice_day"""

INCREMENTAL_CUSTOMER_RFM_UPSERT_SQL = """SELECT CAST(CAST(customer_id AS BIGINT) AS VARCHAR) AS customer_id,
       min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase,
       count(DISTINCT invoice_no) AS invoices, count(*) AS lines, sum(quantity * unit_price) AS net_spend
FROM invoice_lines WHERE customer_id IS NOT NULL GROUP BY 1"""


def _arriving(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    """The folder that the invoice lines arrive in and the names of their files: the table itself
    if it is a folder of part files, else its single file in ``tables_dir``."""
    path = table_path(tables_dir, "invoice_lines")
    return (path, "*.parquet") if is_folder(spark, path) else (tables_dir, "invoice_lines.parquet")


def stream_invoice_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the invoice lines arriving in ``tables_dir`` through the exactly-once stream and
    return the committed landing table."""
    out = run_folder(spark, "stream_landing")
    source, names = _arriving(spark, tables_dir)
    q = ingest.start_invoice_ingest(spark, source, f"{out}/landing", f"{out}/checkpoint", file_glob=names)
    q.awaitTermination()
    return ingest.read_landing(spark, f"{out}/landing")


def streaming_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals kept by the checkpointed stream, read over all committed batches."""
    out = run_folder(spark, "daily_revenue")
    source, names = _arriving(spark, tables_dir)
    q = daily_revenue.start_daily_revenue(spark, source, f"{out}/table", f"{out}/checkpoint", file_glob=names)
    q.awaitTermination()
    return daily_revenue.read_daily_revenue(spark, f"{out}/table")


def incremental_customer_rfm_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every landed day, in day order, to a fresh state folder; return the state."""
    state_dir = run_folder(spark, "customer_state")
    lines = invoice_lines(spark, tables_dir)
    last_day = lines.agg(F.max(F.to_date("loaded_at"))).first()[0]
    incremental.apply_pending(lines, state_dir, through_day=last_day)
    return incremental.current_state(spark, state_dir)
