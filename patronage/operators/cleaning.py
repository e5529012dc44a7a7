"""Cleaning: missing customers, ID and date normalization, country fill, returns, outliers.

The single steps join their statistics (mode, mean, standard deviation) as one-row aggregates. The two
cleaners first read theirs off the lines and then clean with constants, so that a job cleans while it
scans. The order of the steps changes the result, so each cleaner fixes its own order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage.functions.time import ts_lit
from patronage.sources.invoices import REQUIRED_COLUMNS, customer_text, require_columns, typed

CLEAN_COLUMNS = (
    "customer_id",
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "unit_price",
    "invoice_date",
    "country",
    "total_sales",
)


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null (or NaN) in any of ``cols``."""
    cond = F.lit(True)
    for c in cols:
        col = F.col(c)
        dtype = dict(df.dtypes)[c]
        missing = col.isNull() | (F.isnan(col) if dtype in ("double", "float") else F.lit(False))
        cond = cond & ~missing
    return df.where(cond)


def normalize_types(df: DataFrame, strict: bool = True) -> DataFrame:
    """Type text inputs: customer number to whole-number text, quantity and price to numbers,
    invoice date to a zone-less timestamp.

    Strict mode truncates the customer number and fails the job on a value that does not parse
    (whatever the session's ANSI setting); lenient mode rounds the customer number and turns
    unparsable values into null.
    """
    number = typed("customer_id", T.DoubleType(), strict)
    return df.withColumns(
        {
            "customer_id": (number if strict else F.rint(number)).cast("bigint").cast("string"),
            "invoice_date": typed("invoice_date", T.TimestampNTZType(), strict),
            "quantity": typed("quantity", T.LongType(), strict),
            "unit_price": typed("unit_price", T.DoubleType(), strict),
        }
    )


def with_customer_text(df: DataFrame) -> DataFrame:
    """customer_id (a whole number held as double) becomes whole-number text."""
    return df.withColumn("customer_id", customer_text(F.col("customer_id")))


def most_frequent(df: DataFrame, col: str, exclude: Sequence[str] = ()) -> DataFrame:
    """One row holding the most frequent non-null value of ``col`` (ties: smallest value)."""
    vals = df.where(F.col(col).isNotNull())
    if exclude:
        vals = vals.where(~F.col(col).isin(list(exclude)))
    counts = vals.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(
        F.min_by(F.col(col), F.struct((-F.col("_n")).alias("n"), F.col(col).alias("v"))).alias(
            "_mode"
        )
    )


def impute_mode(df: DataFrame, col: str = "country", sentinels: Sequence[str] = ()) -> DataFrame:
    """Fill nulls (and any ``sentinels``) in ``col`` with the most frequent other value."""
    mode = most_frequent(df, col, exclude=sentinels)
    missing = F.col(col).isNull()
    if sentinels:
        missing = missing | F.col(col).isin(list(sentinels))
    return (
        df.crossJoin(F.broadcast(mode))
        .withColumn(col, F.when(missing, F.col("_mode")).otherwise(F.col(col)))
        .drop("_mode")
    )


def drop_returns(df: DataFrame) -> DataFrame:
    """Keep purchases (quantity > 0); price is not filtered."""
    return df.where(F.col("quantity") > 0)


def line_revenue(df: DataFrame) -> DataFrame:
    """total_sales = quantity x unit_price."""
    return df.withColumn("total_sales", F.col("quantity") * F.col("unit_price"))


def zscore_filter(df: DataFrame, cols: Sequence[str], threshold: float = 3.0) -> DataFrame:
    """One column after another keep |x - mean| / sample sd < threshold.

    Statistics of each column are taken over the rows that survived the previous columns.
    A column whose sd is 0 or undefined keeps every row; absent columns are skipped.
    """
    for c in cols:
        if c not in df.columns:
            continue
        stats = df.agg(F.avg(c).alias("_mu"), F.stddev_samp(c).alias("_sd"))
        z_ok = F.abs(F.col(c) - F.col("_mu")) / F.col("_sd") < F.lit(threshold)
        keep = F.col("_sd").isNull() | (F.col("_sd") == 0) | F.coalesce(z_ok, F.lit(False))
        df = df.crossJoin(F.broadcast(stats)).where(keep).drop("_mu", "_sd")
    return df


def zscore_filter_joint(df: DataFrame, cols: Sequence[str], threshold: float = 3.0) -> DataFrame:
    """Drop a row if |x - mean| / population sd > threshold for any of ``cols`` (one pass)."""
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.avg(c).alias(f"_mu{i}"), F.stddev_pop(c).alias(f"_sd{i}")]
    stats = df.agg(*aggs)
    drop: Column = F.lit(False)
    for i, c in enumerate(cols):
        sd = F.col(f"_sd{i}")
        out = (sd > 0) & (F.abs(F.col(c) - F.col(f"_mu{i}")) / sd > F.lit(threshold))
        drop = drop | F.coalesce(out, F.lit(False))
    extra = [n for i in range(len(cols)) for n in (f"_mu{i}", f"_sd{i}")]
    return df.crossJoin(F.broadcast(stats)).where(~drop).drop(*extra)


@dataclass(frozen=True)
class CleaningRules:
    """What cleaning needs to know of the lines as a whole: a few numbers, read off them beforehand.

    With these as constants, cleaning is a filter and a projection of the raw lines. Jobs clean while
    they scan, read only their columns, and skip files and row groups by the limits; no clean copy of
    the lines has to be written.
    """

    country: str | None  # fills missing countries
    spread: dict[str, tuple[float | None, float | None]]  # mean and standard deviation of a column


def _usual(column: str, rules: CleaningRules, threshold: float, closed: bool = False) -> Column:
    """Whether a value is less than ``threshold`` standard deviations from the mean (``closed``: at most).

    The distance itself can't be compared with the statistics of a file, so its limits, slightly
    widened, stand beside it.
    """
    mean, sd = rules.spread[column]
    if not sd:
        return F.lit(True)
    value = F.col(column)
    distance = F.abs(value - F.lit(mean)) / F.lit(sd)
    exact = distance <= threshold if closed else distance < threshold
    reach = threshold * sd * (1 + 1e-9) + 1e-9 * abs(mean)
    if not math.isfinite(reach):
        return exact
    if column == "quantity":
        return value.between(math.floor(mean - reach), math.ceil(mean + reach)) & exact
    return value.between(mean - reach, mean + reach) & exact


def _spread(rows: DataFrame, columns: Sequence[str], deviation) -> dict[str, tuple[float | None, float | None]]:
    found = rows.agg(*(f(c).alias(f"{c} {f.__name__}") for c in columns for f in (F.avg, deviation))).first()
    return {c: (found[f"{c} avg"], found[f"{c} {deviation.__name__}"]) for c in columns}


def _filled_country(rules: CleaningRules, missing: Column) -> Column:
    return F.when(missing, F.lit(rules.country)).otherwise(F.col("country"))


def _purchases(lines: DataFrame) -> DataFrame:
    require_columns(lines, REQUIRED_COLUMNS)
    return drop_returns(drop_missing(lines.select(*REQUIRED_COLUMNS), ["customer_id"]))


def cleaning_rules(lines: DataFrame, threshold: float = 3.0) -> CleaningRules:
    """The constants of :func:`clean_invoice_lines`: two passes over three columns of the lines."""
    purchases = _purchases(lines)
    country = most_frequent(drop_missing(lines.select(*REQUIRED_COLUMNS), ["customer_id"]), "country").first()["_mode"]
    rules = CleaningRules(country, _spread(purchases, ["quantity"], F.stddev_samp))
    survivors = purchases.where(_usual("quantity", rules, threshold))
    return CleaningRules(country, rules.spread | _spread(survivors, ["unit_price"], F.stddev_samp))


def clean_invoice_lines(lines: DataFrame, threshold: float = 3.0, rules: CleaningRules | None = None) -> DataFrame:
    """Training cleaning order: known customers, ID text, country fill, purchases, revenue,
    then quantity and price outliers by sample z-score. Repeated rows are kept and counted.

    ``rules`` are those of all lines; they are worked out first if none are given."""
    rules = rules or cleaning_rules(lines, threshold)
    usual = _purchases(lines).where(_usual("quantity", rules, threshold) & _usual("unit_price", rules, threshold))
    filled = with_customer_text(usual).withColumn("country", _filled_country(rules, F.col("country").isNull()))
    return line_revenue(filled).select(*CLEAN_COLUMNS)


UNKNOWN_COUNTRY = "Unspecified"


def _complete(lines: DataFrame) -> DataFrame:
    require_columns(lines, REQUIRED_COLUMNS)
    return drop_missing(lines.select(*REQUIRED_COLUMNS), list(REQUIRED_COLUMNS))


def notebook_cleaning_rules(lines: DataFrame) -> CleaningRules:
    """The constants of :func:`notebook_clean_lines`, over its complete lines, returns included."""
    complete = _complete(lines)
    country = most_frequent(complete, "country", exclude=(UNKNOWN_COUNTRY,)).first()["_mode"]
    return CleaningRules(country, _spread(complete, ["quantity", "unit_price"], F.stddev_pop))


def notebook_clean_lines(lines: DataFrame, threshold: float = 3.0, rules: CleaningRules | None = None) -> DataFrame:
    """Analysis cleaning order: complete rows only, ID text, 'Unspecified' country filled,
    joint population z-score outliers dropped (returns included), then purchases and revenue."""
    rules = rules or notebook_cleaning_rules(lines)
    usual = _usual("quantity", rules, threshold, closed=True) & _usual("unit_price", rules, threshold, closed=True)
    purchases = drop_returns(_complete(lines).where(usual))
    filled = with_customer_text(purchases).withColumn("country", _filled_country(rules, F.col("country") == UNKNOWN_COUNTRY))
    return line_revenue(filled).select(*CLEAN_COLUMNS)


def split_calibration_holdout(clean: DataFrame, calibration_end, holdout_end) -> DataFrame:
    """Label lines 'calibration' (ts <= calibration end) or 'holdout' (up to holdout end).

    Bare dates mean midnight, so purchases later on the cutoff day fall in the holdout.
    """
    cal, hold = ts_lit(calibration_end), ts_lit(holdout_end)
    return clean.where(F.col("invoice_date") <= hold).select(
        F.when(F.col("invoice_date") <= cal, F.lit("calibration")).otherwise(F.lit("holdout")).alias(
            "period"
        ),
        "customer_id",
        "invoice_no",
        "stock_code",
        "quantity",
        "unit_price",
        "invoice_date",
        "total_sales",
    )


def observation_window(df: DataFrame, start, end=None, col: str = "invoice_date") -> DataFrame:
    """Closed window start <= ts <= end, or ts > start when no end is given."""
    if end is None:
        return df.where(F.col(col) > ts_lit(start))
    return df.where(F.col(col).between(ts_lit(start), ts_lit(end)))
