"""Daily line, invoice and revenue totals by invoice day from a stream of arriving lines.

A line is late when it lands more than ``late_days`` after its invoice time; late lines are
counted per day but excluded from lines, invoices and revenue. Distinct invoices per day are
not additive, so each micro-batch writes per-(day, invoice) partial totals to an append-only
table with a commit marker (``foreachBatch``). A replayed batch writes a new attempt and marker;
readers take one committed attempt per batch, so restarts never double count. The daily table is
a batch aggregation over the committed partials.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patronage.sources.invoices import INVOICE_LINE_SCHEMA
from patronage.sources.lookups import bounded_broadcast

# A line landing more than this many days after its invoice time is late.
LATE_DAYS = 30


def late_flag(late_days: int = LATE_DAYS):
    """True for a line landing more than ``late_days`` after its invoice time."""
    return F.col("loaded_at") > F.col("invoice_date") + F.expr(f"INTERVAL {int(late_days)} DAYS")


def day_partials(lines: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Per (invoice day, invoice): on-time lines and revenue, and late lines."""
    late = late_flag(late_days)
    return lines.groupBy(F.to_date("invoice_date").alias("invoice_day"), "invoice_no").agg(
        F.count_if(~late).cast("bigint").alias("lines"),
        F.sum(F.when(~late, F.col("quantity") * F.col("unit_price")).otherwise(F.lit(0.0))).alias("revenue"),
        F.count_if(late).cast("bigint").alias("late_lines"),
    )


def daily_totals(partials: DataFrame) -> DataFrame:
    """Daily table from per-(day, invoice) partials (any number of partial rows per pair)."""
    inv = partials.groupBy("invoice_day", "invoice_no").agg(
        F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"), F.sum("late_lines").alias("late_lines")
    )
    return inv.groupBy("invoice_day").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.count_if(F.col("lines") > 0).cast("bigint").alias("invoices"),
        F.sum("revenue").alias("revenue"),
        F.sum("late_lines").cast("bigint").alias("late_lines"),
    )


def _write_batch(out_dir: str, late_days: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = "a" + uuid.uuid4().hex  # a letter first keeps the partition value text
        day_partials(batch, late_days).write.mode("errorifexists").parquet(
            f"{out_dir}/partials/batch={batch_id}/attempt={attempt}"
        )
        batch.sparkSession.createDataFrame([(int(batch_id), attempt)], "batch long, attempt string").write.mode(
            "append"
        ).parquet(f"{out_dir}/commits")

    return write


def start_daily_revenue(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_path: str,
    file_glob: str = "*.parquet",
    late_days: int = LATE_DAYS,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the daily-revenue stream over Parquet files arriving in ``source_dir``."""
    reader = spark.readStream.schema(INVOICE_LINE_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    lines = reader.parquet(source_dir).select("invoice_no", "invoice_date", "quantity", "unit_price", "loaded_at")
    writer = lines.writeStream.foreachBatch(_write_batch(out_dir, late_days)).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_daily_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    """The daily table over every committed batch (one committed attempt per batch)."""
    commits = spark.read.parquet(f"{out_dir}/commits")
    # one row per micro-batch (replays add an attempt): broadcast after a size check
    chosen = commits.withColumn("_r", F.row_number().over(Window.partitionBy("batch").orderBy("attempt"))).where(
        F.col("_r") == 1
    ).select("batch", "attempt")
    partials = spark.read.parquet(f"{out_dir}/partials").join(
        bounded_broadcast(chosen, 1_000_000), ["batch", "attempt"], "left_semi"
    )
    return daily_totals(partials)
