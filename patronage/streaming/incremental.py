"""Per-customer purchase state maintained by merging each landed day of invoice lines.

Batches are loaded_at calendar days applied in day order. Each apply call merges the pending
days (all of them, or the first ``max_days``) in one distributed pass:

* per (customer, day) deltas of lines, net spend and first/last purchase;
* new (customer, invoice) pairs found by an anti join against the pairs seen so far, so an
  invoice re-sent on a later day is not counted twice;
* a running total per customer over the pending days, giving the state after every day
  (kept as a delta-encoded history), and the upserted current state keyed by customer_id.

Everything is written to fresh folders; the applied-batch log is appended last and is the
commit: readers only follow folders named in the log, so a crash mid-apply leaves the previous
state intact, and days already in the log are never applied again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage.functions.time import to_datetime
from patronage.session import path_exists
from patronage.sources.invoices import customer_text

STATE_COLUMNS = ("customer_id", "first_purchase", "last_purchase", "invoices", "lines", "net_spend")
LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_day", T.DateType()),
        T.StructField("commit_id", T.StringType()),
        T.StructField("state_folder", T.StringType()),
        T.StructField("pairs_folder", T.StringType()),
        T.StructField("history_folder", T.StringType()),
        T.StructField("applied_at", T.TimestampNTZType()),
    ]
)
STATE_SCHEMA = (
    "customer_id string, first_purchase timestamp_ntz, last_purchase timestamp_ntz, invoices bigint, "
    "lines bigint, net_spend double"
)


def customer_state(lines: DataFrame) -> DataFrame:
    """Full recomputation: the state table over all given lines (known customers only)."""
    known = lines.where(F.col("customer_id").isNotNull()).withColumn("customer_id", _cid(lines))
    return known.groupBy("customer_id").agg(
        F.min("invoice_date").alias("first_purchase"),
        F.max("invoice_date").alias("last_purchase"),
        F.count_distinct("invoice_no").cast("bigint").alias("invoices"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("net_spend"),
    )


def _cid(lines: DataFrame):
    c = F.col("customer_id")
    return customer_text(c) if dict(lines.dtypes)["customer_id"] in ("double", "float") else c.cast("string")


def _log(spark: SparkSession, state_dir: str) -> DataFrame:
    if path_exists(spark, f"{state_dir}/log"):
        return spark.read.schema(LOG_SCHEMA).parquet(f"{state_dir}/log")
    return spark.createDataFrame([], LOG_SCHEMA)


def _last_commit(spark: SparkSession, state_dir: str):
    """(last applied day, state folder, list of pairs folders, list of history folders)."""
    log = _log(spark, state_dir)
    # one row per applied day: bounded by the calendar
    commits = log.groupBy("commit_id", "state_folder", "pairs_folder", "history_folder").agg(
        F.max("batch_day").alias("last_day")
    ).collect()
    if not commits:
        return None, None, [], []
    commits.sort(key=lambda r: r["last_day"])
    last = commits[-1]
    return last["last_day"], last["state_folder"], [r["pairs_folder"] for r in commits], [
        r["history_folder"] for r in commits
    ]


def current_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The state table after the last committed batch (empty before the first)."""
    _, folder, _, _ = _last_commit(spark, state_dir)
    if folder is None:
        return spark.createDataFrame([], STATE_SCHEMA)
    return spark.read.schema(STATE_SCHEMA).parquet(folder)


def state_as_of(spark: SparkSession, state_dir: str, day) -> DataFrame:
    """The state table right after the batch of ``day`` (or the latest batch before it)."""
    _, _, _, histories = _last_commit(spark, state_dir)
    if not histories:
        return spark.createDataFrame([], STATE_SCHEMA)
    hist = spark.read.parquet(*histories).where(F.col("batch_day") <= F.lit(to_datetime(day).date()))
    latest = hist.groupBy("customer_id").agg(F.max_by(F.struct(*STATE_COLUMNS[1:]), "batch_day").alias("_s"))
    return latest.select("customer_id", "_s.*")


def applied_days(spark: SparkSession, state_dir: str) -> list[dt.date]:
    """The landing days already merged into the state, in order."""
    return sorted(r["batch_day"] for r in _log(spark, state_dir).select("batch_day").distinct().collect())


def apply_pending(lines: DataFrame, state_dir: str, through_day=None, max_days: int | None = None) -> list[dt.date]:
    """Merge the landed days after the last applied one (up to ``through_day``, and at most
    ``max_days`` of them) into the state; returns the days applied. Re-running applies nothing
    new, and a run after a stop resumes from the next unapplied day.

    An applied day is closed: lines that land on it later would be missed. So by default the
    latest landing day waits until lines of a later day are there; pass it as ``through_day`` once
    it is complete."""
    spark = lines.sparkSession
    last_day, state_folder, pairs_folders, _ = _last_commit(spark, state_dir)
    rows = lines.where(F.col("customer_id").isNotNull()).select(
        _cid(lines).alias("customer_id"), "invoice_no", "invoice_date", "quantity", "unit_price",
        F.to_date("loaded_at").alias("batch_day"),
    )
    if last_day is not None:
        rows = rows.where(F.col("batch_day") > F.lit(last_day))
    if through_day is None:
        latest = lines.agg(F.max(F.to_date("loaded_at"))).first()[0]
        rows = rows.where(F.col("batch_day") < F.lit(latest))
    else:
        rows = rows.where(F.col("batch_day") <= F.lit(to_datetime(through_day).date()))
    # distinct landing days: bounded by the calendar, not by the data
    days = sorted(r["batch_day"] for r in rows.select("batch_day").distinct().collect())
    if max_days is not None:
        days = days[: int(max_days)]
    if not days:
        return []
    rows = rows.where(F.col("batch_day").isin(days))

    deltas = rows.groupBy("customer_id", "batch_day").agg(
        F.min("invoice_date").alias("d_first"), F.max("invoice_date").alias("d_last"),
        F.count(F.lit(1)).alias("d_lines"), F.sum(F.col("quantity") * F.col("unit_price")).alias("d_spend"),
    )
    seen_pairs = rows.groupBy("customer_id", "invoice_no").agg(F.min("batch_day").alias("batch_day"))
    if pairs_folders:
        old_pairs = spark.read.parquet(*pairs_folders).select("customer_id", "invoice_no")
        seen_pairs = seen_pairs.join(old_pairs, ["customer_id", "invoice_no"], "left_anti")
    inv = seen_pairs.groupBy("customer_id", "batch_day").agg(F.count(F.lit(1)).alias("d_invoices"))
    day_rows = deltas.join(inv, ["customer_id", "batch_day"], "left").fillna(0, ["d_invoices"])

    old = (spark.read.schema(STATE_SCHEMA).parquet(state_folder) if state_folder
           else spark.createDataFrame([], STATE_SCHEMA))
    base = old.join(day_rows.select("customer_id").distinct(), "customer_id", "left_semi").select(
        "customer_id", F.lit(None).cast("date").alias("batch_day"), F.col("first_purchase").alias("d_first"),
        F.col("last_purchase").alias("d_last"), F.col("lines").alias("d_lines"), F.col("net_spend").alias("d_spend"),
        F.col("invoices").alias("d_invoices"),
    )
    # per customer: at most one row per landing day plus the previous state, so the running
    # window is bounded by the number of days even for the largest customer
    w = Window.partitionBy("customer_id").orderBy(F.col("batch_day").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    running = base.unionByName(day_rows.select(*base.columns)).select(
        "customer_id", "batch_day",
        F.min("d_first").over(w).alias("first_purchase"), F.max("d_last").over(w).alias("last_purchase"),
        F.sum("d_invoices").over(w).cast("bigint").alias("invoices"), F.sum("d_lines").over(w).cast("bigint").alias("lines"),
        F.sum("d_spend").over(w).alias("net_spend"),
    ).where(F.col("batch_day").isNotNull())

    commit_id = uuid.uuid4().hex
    history_folder = f"{state_dir}/history/{commit_id}"
    running.write.parquet(history_folder)
    history = spark.read.parquet(history_folder)
    latest = history.groupBy("customer_id").agg(F.max_by(F.struct(*STATE_COLUMNS[1:]), "batch_day").alias("_s")).select(
        "customer_id", "_s.*"
    )
    new_state = old.join(latest, "customer_id", "left_anti").unionByName(latest.select(*STATE_COLUMNS))
    new_state_folder = f"{state_dir}/state/{commit_id}"
    new_state.write.parquet(new_state_folder)
    pairs_folder = f"{state_dir}/pairs/{commit_id}"
    seen_pairs.select("customer_id", "invoice_no").write.parquet(pairs_folder)
    now = dt.datetime.now().replace(microsecond=0)
    log_rows = [(d, commit_id, new_state_folder, pairs_folder, history_folder, now) for d in days]
    spark.createDataFrame(log_rows, LOG_SCHEMA).write.mode("append").parquet(f"{state_dir}/log")
    return days
