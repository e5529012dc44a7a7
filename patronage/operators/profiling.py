"""Profiling aggregations over invoice lines and customer tables.

Column-wise profiles unpivot the profiled columns into (column_name, value) rows and aggregate
per column, so one scan serves all columns. Quantiles use the exact distributed percentile
helper; "most frequent" uses min_by over (-count, value), which aggregates partially instead of
holding every distinct value of a column in one task as ``mode`` would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.numeric import money_sum
from patronage.functions.ranking import exact_percentiles
from patronage.functions.time import quarter_label, whole_days
from patronage.sources.invoices import customer_text


def _is_missing(df: DataFrame, c: str) -> Column:
    col = F.col(c)
    if dict(df.dtypes)[c] in ("double", "float"):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def unpivot(df: DataFrame, cols: Sequence[str], value_type: str, keep: Sequence[str] = ()) -> DataFrame:
    """(column_name, value) rows for ``cols`` (values cast to ``value_type``), after those of ``keep``."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias("value")) for c in cols]
    )
    return df.select(*keep, F.inline(pairs))


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: total rows, nulls (NaN counts as null) and non-nulls."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(_is_missing(df, c)).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    one = df.agg(*aggs)
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls")) for i, c in enumerate(df.columns)]
    )
    return one.select(F.col("_rows").alias("rows"), F.inline(pairs)).select(
        "column_name",
        F.col("rows").cast("bigint"),
        F.col("nulls").cast("bigint"),
        (F.col("rows") - F.col("nulls")).cast("bigint").alias("non_nulls"),
    )


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample std (null below 2 values), min, exact quartiles and max per column."""
    long = unpivot(df, cols, "double").where(F.col("value").isNotNull() & ~F.isnan("value"))
    basic = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    pct = exact_percentiles(long, "value", [0.25, 0.5, 0.75], group_cols=["column_name"])
    q = pct.groupBy("column_name").agg(
        *[F.max(F.when(F.col("p") == p, F.col("q"))).alias(n) for p, n in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"))]
    )
    return basic.join(q, "column_name").select(
        "column_name", F.col("count").cast("bigint"), "mean", "std", "min", "q25", "q50", "q75", "max"
    )


def describe_categorical(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Non-null count, distinct values, most frequent value (ties: smallest) and its frequency."""
    long = unpivot(df, cols, "string").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy("column_name").agg(
        F.sum("_n").cast("bigint").alias("count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct"),
        F.min_by("value", F.struct((-F.col("_n")).alias("n"), F.col("value").alias("v"))).alias("top"),
        F.max("_n").cast("bigint").alias("freq"),
    )


def duplicate_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Each distinct content of ``cols`` occurring more than once, with its number of copies."""
    return (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(*cols, F.col("copies").cast("bigint"))
    )


def dependency_violations(df: DataFrame, dependencies: Sequence[tuple[str, str]]) -> DataFrame:
    """Keys carrying several distinct dependent values, for each (key, dependent) pair.

    Rows with a null key or dependent are ignored; values compare exactly.
    """
    parts = []
    for key, dep in dependencies:
        k = customer_text(F.col(key)) if dict(df.dtypes)[key] in ("double", "float") else F.col(key).cast("string")
        sub = df.select(k.alias("key_value"), F.col(dep).alias("_dep")).where(
            F.col("key_value").isNotNull() & F.col("_dep").isNotNull()
        )
        parts.append(
            sub.groupBy("key_value")
            .agg(F.count_distinct("_dep").alias("values"))
            .where(F.col("values") > 1)
            .select(F.lit(f"{key}->{dep}").alias("dependency"), "key_value", F.col("values").cast("bigint"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ranked_top(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """First ``n`` rows in ``order`` with rank 1..n (a bounded top-k, then a window over n rows)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def customers_by_country(clean: DataFrame, n: int = 10) -> DataFrame:
    """Distinct customers per country, share of the summed counts (2 decimals), top n."""
    per = clean.select("country", "customer_id").distinct().groupBy("country").agg(
        F.count(F.lit(1)).alias("customers")
    )
    total = per.agg(F.sum("customers").alias("_total"))
    with_pct = per.crossJoin(F.broadcast(total)).withColumn(
        "percent", F.round(F.lit(100.0) * F.col("customers") / F.col("_total"), 2)
    )
    top = ranked_top(with_pct, [F.col("customers").desc(), F.col("country").asc()], n)
    return top.select("rank", "country", F.col("customers").cast("bigint"), "percent")


def top_products(clean: DataFrame, n: int = 10) -> DataFrame:
    """Stock codes on the most lines, with the mean line count of the returned codes."""
    per = clean.groupBy("stock_code").agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
    top = ranked_top(per, [F.col("lines").desc(), F.col("stock_code").asc()], n)
    return top.select("rank", "stock_code", "lines", F.avg("lines").over(Window.partitionBy()).alias("top_mean"))


def top_customers_by_revenue(clean: DataFrame, n: int = 20) -> DataFrame:
    """The first n customers by summed line revenue, ties by id."""
    per = clean.groupBy("customer_id").agg(money_sum("total_sales").alias("revenue"))
    top = ranked_top(per, [F.col("revenue").desc(), F.col("customer_id").asc()], n)
    return top.select("rank", "customer_id", "revenue")


def customer_quarterly_purchases(clean: DataFrame) -> DataFrame:
    """Line count per customer and calendar quarter (yyyyQn)."""
    return clean.groupBy("customer_id", quarter_label(F.col("invoice_date")).alias("quarter")).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines")
    )


def quarterly_trend(clean: DataFrame) -> DataFrame:
    """Lines, revenue and distinct customers per calendar quarter."""
    return clean.groupBy(quarter_label(F.col("invoice_date")).alias("quarter")).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum("total_sales").alias("revenue"),
        F.count_distinct("customer_id").cast("bigint").alias("customers"),
    )


def box_stats(df: DataFrame, cols: Sequence[str], whis: float = 1.5) -> DataFrame:
    """Exact quartiles, fences at ``whis`` IQRs, whiskers (extreme values inside the fences)
    and the number of values outside them, per column."""
    long = unpivot(df, cols, "double").where(F.col("value").isNotNull() & ~F.isnan("value"))
    pct = exact_percentiles(long, "value", [0.25, 0.5, 0.75], group_cols=["column_name"])
    q = pct.groupBy("column_name").agg(
        *[F.max(F.when(F.col("p") == p, F.col("q"))).alias(n) for p, n in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))]
    )
    q = q.withColumn("iqr", F.col("q3") - F.col("q1")).withColumn(
        "_lo", F.col("q1") - F.lit(whis) * F.col("iqr")
    ).withColumn("_hi", F.col("q3") + F.lit(whis) * F.col("iqr"))
    v = F.col("value")
    stats = long.join(F.broadcast(q.select("column_name", "_lo", "_hi")), "column_name").groupBy("column_name").agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
        F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).cast("bigint").alias("outliers"),
    )
    return q.join(stats, "column_name").select(
        "column_name", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers"
    )


def histogram(df: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Equal-width bins between min and max; bin i covers [lower, upper), the max goes in the
    last bin; empty bins have count 0. With min = max all values fall in bin 1."""
    spark = df.sparkSession
    vals = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    rng = vals.agg(F.min("v").alias("_lo"), F.max("v").alias("_hi")).withColumn(
        "_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    )
    idx = F.when(F.col("_w") == 0, F.lit(1)).otherwise(
        F.least(F.floor((F.col("v") - F.col("_lo")) / F.col("_w")).cast("int") + F.lit(1), F.lit(bins))
    )
    counts = vals.crossJoin(F.broadcast(rng)).groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("_n"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(rng))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (F.col("_lo") + (F.col("bin") - F.lit(1)) * F.col("_w")).alias("lower"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("upper"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("customers"),
    )


def observation_span(clean: DataFrame, calibration_days: int = 200) -> DataFrame:
    """First and last purchase, whole-day span, calibration end and whole holdout days."""
    one = clean.agg(F.min("invoice_date").alias("first_ts"), F.max("invoice_date").alias("last_ts"))
    cal_end = F.col("first_ts") + F.expr(f"INTERVAL {int(calibration_days)} DAYS")
    return one.select(
        "first_ts",
        "last_ts",
        whole_days(F.col("first_ts"), F.col("last_ts")).alias("span_days"),
        cal_end.alias("calibration_end"),
        whole_days(cal_end, F.col("last_ts")).alias("holdout_days"),
    )


def frequency_monetary_corr(summary: DataFrame) -> DataFrame:
    """Pearson correlation of frequency and monetary_value over repeat buyers with spend > 0."""
    rep = summary.where(F.col("monetary_value") > 0)
    one = rep.agg(F.count(F.lit(1)).alias("customers"), F.corr("frequency", "monetary_value").alias("_c"))
    c = F.col("_c")
    return one.select(
        F.col("customers").cast("bigint"),
        F.when((F.col("customers") >= 2) & c.isNotNull() & ~F.isnan(c), c).alias("corr"),
    )


def approx_customers_by_country(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct customers per country estimated with HyperLogLog++ (relative sd ``rsd``)."""
    return clean.groupBy("country").agg(F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers"))


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Customers still buying n months after their first purchase month, per monthly cohort.

    Lines are first reduced to distinct (customer, month) pairs, so a customer with many lines
    weighs no more than one row per month; the cohort of each customer is the minimum month.
    """
    months = clean.select("customer_id", F.trunc(F.to_date("invoice_date"), "month").alias("month")).distinct()
    first = months.groupBy("customer_id").agg(F.min("month").alias("_first"))
    active = months.join(first, "customer_id").select(
        F.date_format("_first", "yyyy-MM").alias("cohort"),
        F.months_between("month", "_first").cast("int").alias("months_since"),
    )
    counts = active.groupBy("cohort", "months_since").agg(F.count(F.lit(1)).cast("bigint").alias("customers"))
    sizes = counts.where(F.col("months_since") == 0).select("cohort", F.col("customers").alias("cohort_size"))
    # one row per cohort month: bounded by the calendar
    return counts.join(F.broadcast(sizes), "cohort").select(
        "cohort", "months_since", "customers", "cohort_size",
        (F.col("customers") / F.col("cohort_size")).alias("retention"),
    )
