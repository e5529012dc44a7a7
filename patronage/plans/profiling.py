"""Profiling jobs over raw and clean invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import features as feat
from patronage.operators import profiling as prof
from patronage.plans.cleaning import CLEAN_LINES_CTES
from patronage.plans.common import clean_lines, invoice_lines, sql_with
from patronage.plans.customers import RFM_CTES, purchase_summary_ctes, sql_days
from patronage.plans.customers import rfm_features as _rfm_features

# Columns of the raw table, in table order, and the profiled subsets.
RAW_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
    "loaded_at",
)
NUMERIC_COLUMNS = ("quantity", "unit_price")
TEXT_COLUMNS = ("invoice_no", "stock_code", "description", "country")
DEPENDENCIES = (
    ("invoice_no", "country"),
    ("invoice_no", "invoice_date"),
    ("customer_id", "country"),
    ("stock_code", "description"),
)

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, "
    f"count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if c in ('unit_price', 'customer_id') else ''}) AS nulls, "
    f"count(*) - count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if c in ('unit_price', 'customer_id') else ''}) AS non_nulls "
    "FROM invoice_lines"
    for c in RAW_COLUMNS
)

DESCRIBE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
       CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50,
       quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM invoice_lines"""
    for c in NUMERIC_COLUMNS
)

DESCRIBE_CATEGORICAL_SQL = "\nUNION ALL\n".join(
    f"""(WITH v AS (SELECT {c} AS value, count(*) AS n FROM invoice_lines WHERE {c} IS NOT NULL GROUP BY {c})
 SELECT '{c}' AS column_name, (SELECT sum(n) FROM v)::BIGINT AS count, (SELECT count(*) FROM v) AS distinct,
        (SELECT value FROM v ORDER BY n DESC, value ASC LIMIT 1) AS top, (SELECT max(n) FROM v) AS freq)"""
    for c in TEXT_COLUMNS
)

DUPLICATE_ROWS_SQL = """SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id,
       country, count(*) AS copies
FROM invoice_lines
GROUP BY ALL HAVING count(*) > 1"""

DEPENDENCY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{k}->{d}' AS dependency, {"CAST(CAST(customer_id AS BIGINT) AS VARCHAR)" if k == "customer_id" else f"CAST({k} AS VARCHAR)"} AS key_value,
       count(DISTINCT {d}) AS values
FROM invoice_lines WHERE {k} IS NOT NULL AND {d} IS NOT NULL GROUP BY 2 HAVING count(DISTINCT {d}) > 1"""
    for k, d in DEPENDENCIES
)

CUSTOMERS_BY_COUNTRY_SQL = sql_with(
    *CLEAN_LINES_CTES,
    "per AS (SELECT country, count(DISTINCT customer_id) AS customers FROM clean GROUP BY country)",
    """SELECT CAST(row_number() OVER (ORDER BY customers DESC, country) AS INTEGER) AS rank, country, customers,
       round(100.0 * customers / (SELECT sum(customers) FROM per), 2) AS percent
FROM per ORDER BY customers DESC, country LIMIT 10""",
)

TOP_PRODUCTS_SQL = sql_with(
    *CLEAN_LINES_CTES,
    """top AS (SELECT stock_code, count(*) AS lines FROM clean GROUP BY stock_code
        ORDER BY lines DESC, stock_code LIMIT 10)""",
    """SELECT CAST(row_number() OVER (ORDER BY lines DESC, stock_code) AS INTEGER) AS rank, stock_code, lines,
       avg(lines) OVER () AS top_mean FROM top""",
)

TOP_CUSTOMERS_BY_REVENUE_SQL = sql_with(
    *CLEAN_LINES_CTES,
    """top AS (SELECT customer_id, round(sum(total_sales), 4) AS revenue FROM clean GROUP BY customer_id
        ORDER BY revenue DESC, customer_id LIMIT 20)""",
    """SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_id) AS INTEGER) AS rank, customer_id, revenue
FROM top""",
)

CUSTOMER_QUARTERLY_PURCHASES_SQL = sql_with(
    *CLEAN_LINES_CTES,
    """SELECT customer_id, year(invoice_date) || 'Q' || quarter(invoice_date) AS quarter, count(*) AS lines
FROM clean GROUP BY ALL""",
)

QUARTERLY_TREND_SQL = sql_with(
    *CLEAN_LINES_CTES,
    """SELECT year(invoice_date) || 'Q' || quarter(invoice_date) AS quarter, count(*) AS lines,
       sum(total_sales) AS revenue, count(DISTINCT customer_id) AS customers
FROM clean GROUP BY 1""",
)

BOX_STATS_SQL = "\nUNION ALL\n".join(
    f"""(WITH q AS (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median,
                   quantile_cont({c}, 0.75) AS q3 FROM invoice_lines),
      f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
 SELECT '{c}' AS column_name, q1, median, q3, iqr,
        (SELECT CAST(min({c}) AS DOUBLE) FROM invoice_lines WHERE {c} >= lo) AS lower_whisker,
        (SELECT CAST(max({c}) AS DOUBLE) FROM invoice_lines WHERE {c} <= hi) AS upper_whisker,
        (SELECT count(*) FROM invoice_lines WHERE {c} < lo OR {c} > hi) AS outliers
 FROM f)"""
    for c in NUMERIC_COLUMNS
)

HISTOGRAM_SQL = sql_with(
    *RFM_CTES,
    "rng AS (SELECT min(monetary) AS lo, max(monetary) AS hi, (max(monetary) - min(monetary)) / 20.0 AS w FROM rfm)",
    """binned AS (
  SELECT CASE WHEN w = 0 THEN 1 ELSE least(CAST(floor((monetary - lo) / w) AS INTEGER) + 1, 20) END AS bin
  FROM rfm CROSS JOIN rng)""",
    "counts AS (SELECT bin, count(*) AS n FROM binned GROUP BY bin)",
    """SELECT CAST(g.i AS INTEGER) AS bin, lo + (g.i - 1) * w AS lower, lo + g.i * w AS upper,
       COALESCE(c.n, 0) AS customers
FROM range(1, 21) g(i) CROSS JOIN rng LEFT JOIN counts c ON c.bin = g.i""",
)

OBSERVATION_SPAN_SQL = sql_with(
    *CLEAN_LINES_CTES,
    "span AS (SELECT min(invoice_date) AS first_ts, max(invoice_date) AS last_ts FROM clean)",
    f"""SELECT first_ts, last_ts, {sql_days('first_ts', 'last_ts')} AS span_days,
       first_ts + INTERVAL 200 DAY AS calibration_end,
       {sql_days('first_ts + INTERVAL 200 DAY', 'last_ts')} AS holdout_days
FROM span""",
)

FREQUENCY_MONETARY_CORR_SQL = sql_with(
    *CLEAN_LINES_CTES,
    *purchase_summary_ctes("clean", "summary"),
    """SELECT count(*) AS customers,
       CASE WHEN count(*) >= 2 AND NOT isnan(corr(frequency, monetary_value))
            THEN corr(frequency, monetary_value) END AS corr
FROM summary WHERE monetary_value > 0""",
)

CUSTOMER_COHORT_RETENTION_SQL = sql_with(
    *CLEAN_LINES_CTES,
    "cm AS (SELECT DISTINCT customer_id, date_trunc('month', invoice_date) AS month FROM clean)",
    "firsts AS (SELECT customer_id, min(month) AS first_month FROM cm GROUP BY customer_id)",
    """act AS (SELECT strftime(f.first_month, '%Y-%m') AS cohort,
                  CAST(date_diff('month', f.first_month, c.month) AS INTEGER) AS months_since
           FROM cm c JOIN firsts f ON c.customer_id = f.customer_id)""",
    "cnt AS (SELECT cohort, months_since, count(*) AS customers FROM act GROUP BY cohort, months_since)",
    """SELECT c.cohort, c.months_since, c.customers, s.customers AS cohort_size,
       CAST(c.customers AS DOUBLE) / s.customers AS retention
FROM cnt c JOIN cnt s ON s.cohort = c.cohort AND s.months_since = 0""",
)


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, nulls and non-nulls per column of the raw lines."""
    return prof.null_profile(invoice_lines(spark, tables_dir).select(*RAW_COLUMNS))


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample sd, min, exact quartiles and max of raw quantity and unit price."""
    return prof.describe_numeric(invoice_lines(spark, tables_dir), NUMERIC_COLUMNS)


def describe_categorical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, distinct values, most frequent value and its frequency of the raw text columns."""
    return prof.describe_categorical(invoice_lines(spark, tables_dir), TEXT_COLUMNS)


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line content occurring more than once, with its number of copies."""
    return prof.duplicate_rows(invoice_lines(spark, tables_dir), RAW_COLUMNS[:-1])


def dependency_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys carrying several values of what they should determine."""
    return prof.dependency_violations(invoice_lines(spark, tables_dir), DEPENDENCIES)


def customers_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten countries with most customers and their share of the summed counts."""
    return prof.customers_by_country(clean_lines(spark, tables_dir), 10)


def approx_customers_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customers per country estimated with HyperLogLog++."""
    return prof.approx_customers_by_country(clean_lines(spark, tables_dir))


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten stock codes on the most clean lines and their mean line count."""
    return prof.top_products(clean_lines(spark, tables_dir), 10)


def top_customers_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty customers with the largest revenue in clean lines."""
    return prof.top_customers_by_revenue(clean_lines(spark, tables_dir), 20)


def customer_quarterly_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line count per customer and calendar quarter."""
    return prof.customer_quarterly_purchases(clean_lines(spark, tables_dir))


def quarterly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, revenue and customers per calendar quarter."""
    return prof.quarterly_trend(clean_lines(spark, tables_dir))


def box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of raw quantity and unit price."""
    return prof.box_stats(invoice_lines(spark, tables_dir), NUMERIC_COLUMNS)


def histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty equal-width bins of customer spend at the cutoff."""
    return prof.histogram(_rfm_features(spark, tables_dir), "monetary", 20)


def observation_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last purchase, span and the 200-day calibration end."""
    return prof.observation_span(clean_lines(spark, tables_dir), 200)


def frequency_monetary_corr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of repeat frequency and mean repeat spend (Gamma-Gamma assumption check)."""
    return prof.frequency_monetary_corr(feat.purchase_summary(clean_lines(spark, tables_dir)))


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly acquisition cohorts: customers active n months after their first purchase."""
    return prof.cohort_retention(clean_lines(spark, tables_dir))
