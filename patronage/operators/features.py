"""Per-customer features: RFM, repeat-purchase summaries and point-in-time snapshots.

All features are grouped aggregates keyed by customer (partial aggregation makes a customer
holding a large share of the lines cheap). Snapshot features for many snapshots are built in
one pass: each line is routed to the snapshots whose window contains it, then aggregated by
(snapshot, customer, invoice) and (snapshot, customer).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.numeric import finite_or, money_sum, zero_div
from patronage.functions.time import to_datetime, ts_lit, whole_days

# The 13 point-in-time model features, in model input order.
FEATURE_COLUMNS = (
    "frequency",
    "recency",
    "avg_basket_size_90d",
    "orders_last_7d",
    "orders_last_30d",
    "orders_last_90d",
    "spend_last_30d",
    "spend_last_90d",
    "unique_products_90d",
    "customer_tenure_days",
    "spend_trend_30d_vs_90d",
    "orders_trend_30d_vs_90d",
    "frequency_recency_ratio",
)

TARGET_COLUMNS = ("future_purchases", "clv_90d", "churn_90d")


def rfm_features(clean: DataFrame, cutoff, upto=None) -> DataFrame:
    """Recency (floored whole days from the last purchase to ``cutoff``), frequency (distinct
    invoices), monetary (summed line revenue) and ln(1 + monetary), per customer.

    Lines are not filtered by ``cutoff`` unless ``upto`` is given (then ts <= upto).
    """
    df = clean if upto is None else clean.where(F.col("invoice_date") <= ts_lit(upto))
    agg = df.groupBy("customer_id").agg(
        F.max("invoice_date").alias("_last"),
        F.count_distinct("invoice_no").alias("frequency"),
        money_sum("total_sales").alias("monetary"),
    )
    return agg.select(
        "customer_id",
        whole_days(F.col("_last"), ts_lit(cutoff)).alias("recency"),
        F.col("frequency").cast("bigint"),
        F.col("monetary").cast("double"),
        F.log1p("monetary").alias("monetary_log"),
    )


def rfm_line_features(lines: DataFrame, cutoff) -> DataFrame:
    """RFM where frequency is the number of lines (repeated rows included)."""
    agg = lines.groupBy("customer_id").agg(
        F.max("invoice_date").alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        money_sum("total_sales").alias("monetary"),
    )
    return agg.select(
        "customer_id",
        whole_days(F.col("_last"), ts_lit(cutoff)).alias("recency"),
        F.col("frequency").cast("bigint"),
        F.col("monetary").cast("double"),
    )


def standardize(df: DataFrame, cols: Sequence[str], key: str = "customer_id", log: bool = False,
                suffix: str = "_z") -> DataFrame:
    """z = (x - mean) / population sd per column (``log1p`` first if asked); sd 0 gives z = 0."""
    src = df.select(key, *[(F.log1p(c) if log else F.col(c)).cast("double").alias(c) for c in cols])
    stats = src.agg(
        *[F.avg(c).alias(f"_mu_{c}") for c in cols], *[F.stddev_pop(c).alias(f"_sd_{c}") for c in cols]
    )
    out = src.crossJoin(F.broadcast(stats))
    zs = []
    for c in cols:
        sd = F.col(f"_sd_{c}")
        zs.append(
            F.when(sd > 0, (F.col(c) - F.col(f"_mu_{c}")) / sd).otherwise(F.lit(0.0)).alias(f"{c}{suffix}")
        )
    return out.select(key, *zs)


def _customer_days(clean: DataFrame) -> DataFrame:
    return clean.groupBy("customer_id", F.to_date("invoice_date").alias("day")).agg(
        F.sum("total_sales").alias("spend")
    )


def purchase_summary(clean: DataFrame, observation_end=None) -> DataFrame:
    """Repeat-purchase summary by calendar day of purchase.

    frequency = purchase days - 1; recency = last day - first day; t = observation end - first
    day (default end: the latest purchase day in the input); monetary_value = mean day spend
    over purchase days other than the first, 0 without repeats. Days after the end are dropped.
    """
    days = _customer_days(clean)
    if observation_end is None:
        end = days.agg(F.max("day").alias("_end"))
    else:
        end_day = to_datetime(observation_end).date()
        days = days.where(F.col("day") <= F.lit(end_day))
        end = days.sparkSession.range(1).select(F.lit(end_day).alias("_end"))
    per = days.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("day").alias("_first"),
        F.max("day").alias("_last"),
        F.sum("spend").alias("_total"),
        F.min_by("spend", "day").alias("_first_spend"),
    )
    freq = F.col("_n") - F.lit(1)
    return per.crossJoin(F.broadcast(end)).select(
        "customer_id",
        freq.cast("double").alias("frequency"),
        F.datediff("_last", "_first").cast("double").alias("recency"),
        F.datediff("_end", "_first").cast("double").alias("t"),
        F.when(freq > 0, (F.col("_total") - F.col("_first_spend")) / freq)
        .otherwise(F.lit(0.0))
        .alias("monetary_value"),
    )


def calibration_holdout_summary(clean: DataFrame, calibration_end, observation_end) -> DataFrame:
    """Purchase summary over days <= calibration end (age measured to that day), plus the number
    of purchase days in (calibration end, observation end] and the holdout length in days."""
    cal = to_datetime(calibration_end).date()
    obs = to_datetime(observation_end).date()
    days = _customer_days(clean).where(F.col("day") <= F.lit(obs))
    in_cal = F.col("day") <= F.lit(cal)
    per = days.groupBy("customer_id").agg(
        F.count(F.when(in_cal, F.lit(1))).alias("_n"),
        F.min("day").alias("_first"),
        F.max(F.when(in_cal, F.col("day"))).alias("_last"),
        F.sum(F.when(in_cal, F.col("spend"))).alias("_total"),
        F.min_by("spend", "day").alias("_first_spend"),
        F.count(F.when(~in_cal, F.lit(1))).alias("_hold"),
    ).where(F.col("_n") > 0)
    freq = F.col("_n") - F.lit(1)
    return per.select(
        "customer_id",
        freq.cast("double").alias("frequency_cal"),
        F.datediff("_last", "_first").cast("double").alias("recency_cal"),
        F.datediff(F.lit(cal), "_first").cast("double").alias("t_cal"),
        F.when(freq > 0, (F.col("_total") - F.col("_first_spend")) / freq)
        .otherwise(F.lit(0.0))
        .alias("monetary_value_cal"),
        F.col("_hold").cast("double").alias("frequency_holdout"),
        F.lit(float((obs - cal).days)).alias("duration_holdout"),
    )


def orders_in_window(clean: DataFrame, snapshot, days: int) -> DataFrame:
    """Distinct invoices per customer in (snapshot - days, snapshot]."""
    s = to_datetime(snapshot)
    ts = F.col("invoice_date")
    sub = clean.where((ts > ts_lit(s - dt.timedelta(days=days))) & (ts <= ts_lit(s)))
    return sub.groupBy("customer_id").agg(F.count_distinct("invoice_no").cast("bigint").alias(f"orders_last_{days}d"))


def spend_in_window(clean: DataFrame, snapshot, days: int) -> DataFrame:
    """Summed line revenue per customer in (snapshot - days, snapshot]."""
    s = to_datetime(snapshot)
    ts = F.col("invoice_date")
    sub = clean.where((ts > ts_lit(s - dt.timedelta(days=days))) & (ts <= ts_lit(s)))
    return sub.groupBy("customer_id").agg(F.sum("total_sales").alias(f"spend_last_{days}d"))


def avg_basket_size(clean: DataFrame) -> DataFrame:
    """Mean over a customer's invoices of the invoice's summed quantity."""
    inv = clean.groupBy("customer_id", "invoice_no").agg(F.sum("quantity").alias("_q"))
    return inv.groupBy("customer_id").agg(F.avg("_q").alias("avg_basket_size"))


def _check_window(days: int) -> None:
    if days is None or days <= 0:
        raise ValueError(f"window must be a positive number of days, got {days}")


def _snapshot_array(snapshots: Sequence) -> Column:
    return F.array(*[ts_lit(s) for s in snapshots])


def snapshot_features_at(clean: DataFrame, snapshots: Sequence, window_days: int = 90) -> DataFrame:
    """The 13 point-in-time features per (snapshot, customer active in the window).

    Window W = (s - w, s]; the 7- and 30-day windows are cut from W; tenure counts from the
    customer's first line ever. No line after a snapshot is used for it.
    """
    _check_window(window_days)
    snaps = [to_datetime(s) for s in snapshots]
    lo = min(snaps) - dt.timedelta(days=window_days)
    hi = max(snaps)
    w = F.expr(f"INTERVAL {int(window_days)} DAYS")
    d7 = F.expr(f"INTERVAL {min(7, window_days)} DAYS")
    d30 = F.expr(f"INTERVAL {min(30, window_days)} DAYS")
    ts = F.col("invoice_date")
    base = clean.select("customer_id", "invoice_no", "stock_code", "quantity", "total_sales", "invoice_date")
    routed = base.where((ts > ts_lit(lo)) & (ts <= ts_lit(hi))).withColumn(
        "snapshot",
        F.explode(F.filter(_snapshot_array(snaps), lambda s: (ts > s - w) & (ts <= s))),
    )
    s = F.col("snapshot")
    inv = routed.groupBy("snapshot", "customer_id", "invoice_no").agg(
        F.sum("quantity").alias("_qty"),
        F.sum("total_sales").alias("_spend"),
        F.max(ts).alias("_last"),
        F.max((ts > s - d7).cast("int")).alias("_in7"),
        F.max((ts > s - d30).cast("int")).alias("_in30"),
        F.sum(F.when(ts > s - d30, F.col("total_sales")).otherwise(F.lit(0.0))).alias("_spend30"),
    )
    cust = inv.groupBy("snapshot", "customer_id").agg(
        F.count(F.lit(1)).alias("frequency"),
        F.max("_last").alias("_last"),
        F.avg("_qty").alias("avg_basket_size_90d"),
        F.sum("_in7").alias("orders_last_7d"),
        F.sum("_in30").alias("orders_last_30d"),
        F.sum("_spend30").alias("spend_last_30d"),
        F.sum("_spend").alias("spend_last_90d"),
    )
    products = routed.groupBy("snapshot", "customer_id").agg(
        F.count_distinct("stock_code").alias("unique_products_90d")
    )
    first = clean.groupBy("customer_id").agg(F.min("invoice_date").alias("_first"))
    out = cust.join(products, ["snapshot", "customer_id"]).join(first, "customer_id")
    freq = F.col("frequency")
    recency = whole_days(F.col("_last"), s)
    return out.select(
        "snapshot",
        "customer_id",
        freq.cast("bigint").alias("frequency"),
        recency.alias("recency"),
        F.col("avg_basket_size_90d").cast("double"),
        F.col("orders_last_7d").cast("bigint"),
        F.col("orders_last_30d").cast("bigint"),
        freq.cast("bigint").alias("orders_last_90d"),
        F.col("spend_last_30d").cast("double"),
        F.col("spend_last_90d").cast("double"),
        F.col("unique_products_90d").cast("bigint"),
        whole_days(F.col("_first"), s).alias("customer_tenure_days"),
        zero_div(F.col("spend_last_30d"), F.col("spend_last_90d")).alias("spend_trend_30d_vs_90d"),
        zero_div(F.col("orders_last_30d").cast("double"), freq.cast("double")).alias(
            "orders_trend_30d_vs_90d"
        ),
        (freq.cast("double") / (recency + F.lit(1)).cast("double")).alias("frequency_recency_ratio"),
    )


def snapshot_features(clean: DataFrame, snapshot="2011-06-30", window_days: int = 90) -> DataFrame:
    """The 13 features at one snapshot (see snapshot_features_at)."""
    return snapshot_features_at(clean, [snapshot], window_days).drop("snapshot")


def with_outcomes(featured: DataFrame, clean: DataFrame, ends: Mapping) -> DataFrame:
    """``featured`` (rows with a snapshot and a customer) with what each customer did after the snapshot.

    ``ends`` gives the last moment that counts for each snapshot. future_purchases = distinct
    invoices, clv_90d = their revenue, churn_90d = 1 with none; without any such line 0, 0.0 and 1.
    The lines are read once, however many snapshots there are, and ``featured`` isn't worked out twice.
    """
    spans = [(ts_lit(start), ts_lit(end)) for start, end in ends.items()]
    ts = F.col("invoice_date")
    inside = [F.when((ts > start) & (ts <= end), start) for start, end in spans]
    base = clean.select("customer_id", "invoice_no", "total_sales", "invoice_date").where(
        (ts > ts_lit(min(ends))) & (ts <= ts_lit(max(ends.values())))
    )
    fut = base.withColumn("snapshot", F.explode(F.array_compact(F.array(*inside)))).groupBy("snapshot", "customer_id").agg(
        F.count_distinct("invoice_no").alias("_n"), F.sum("total_sales").alias("_v")
    )
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return featured.join(fut, ["snapshot", "customer_id"], "left").select(
        *featured.columns,
        n.alias("future_purchases"),
        F.coalesce(F.col("_v"), F.lit(0.0)).cast("double").alias("clv_90d"),
        F.when(n == 0, F.lit(1)).otherwise(F.lit(0)).cast("int").alias("churn_90d"),
    )


def outcome_end(snapshot, window_days: int, cap=None) -> dt.datetime:
    """The last moment of the outcomes of a snapshot, which never lie after ``cap``."""
    _check_window(window_days)
    end = to_datetime(snapshot) + dt.timedelta(days=window_days)
    return end if cap is None else min(end, to_datetime(cap))


def snapshot_targets(clean: DataFrame, snapshot="2011-06-30", window_days: int = 90, target_days: int | None = None) -> DataFrame:
    """Outcomes after one snapshot, over the next ``target_days`` (as many as the window if none are
    given), for the customers featured at it."""
    _check_window(window_days)
    s, ts = to_datetime(snapshot), F.col("invoice_date")
    active = clean.where((ts > ts_lit(s - dt.timedelta(days=window_days))) & (ts <= ts_lit(s))).select(ts_lit(s).alias("snapshot"), "customer_id")
    return with_outcomes(active.distinct(), clean, {s: outcome_end(s, target_days or window_days)}).drop("snapshot")


def out_of_time_sets(
    clean: DataFrame, validation_snapshot="2011-06-30", window_days: int = 90, target_days: int | None = None, training_snapshot=None
) -> DataFrame:
    """Training rows at the training snapshot (by default a window before the validation snapshot) and
    validation rows at the validation snapshot: features joined to their targets; training targets
    never look past the validation date."""
    target_days = window_days if target_days is None else target_days
    val = to_datetime(validation_snapshot)
    train = val - dt.timedelta(days=window_days) if training_snapshot is None else to_datetime(training_snapshot)
    ends = {train: outcome_end(train, target_days, cap=val), val: outcome_end(val, target_days)}
    out = with_outcomes(snapshot_features_at(clean, [train, val], window_days), clean, ends)
    split = F.when(F.col("snapshot") == ts_lit(val), F.lit("validation")).otherwise(F.lit("train"))
    return out.select(split.alias("split"), "customer_id", *FEATURE_COLUMNS, *TARGET_COLUMNS)


def conform_features(df: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Model input: null, NaN and ±inf become 0, missing feature columns are added as 0, and
    features follow ``columns`` order (other columns are kept in front)."""
    keep = [c for c in df.columns if c not in columns]
    feats = [
        (finite_or(F.col(c).cast("double")) if c in df.columns else F.lit(0.0)).alias(c) for c in columns
    ]
    return df.select(*keep, *feats)
