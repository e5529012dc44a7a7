"""Continuous landing of invoice lines: stream read with a declared schema, exactly-once append.

The Parquet file sink records every committed micro-batch in its metadata log and the query
records consumed source files in its checkpoint, so a stop at any point followed by a restart
neither loses nor repeats rows. Readers of the landing folder see committed files only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from patronage.sources.invoices import INVOICE_LINE_SCHEMA, normalize_landing


def start_invoice_ingest(
    spark: SparkSession,
    source_dir: str,
    landing_path: str,
    checkpoint_path: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the landing stream from Parquet files arriving in ``source_dir``.

    ``available_now`` processes everything present and stops (restart later to continue);
    otherwise the stream runs on ``processing_time`` triggers until stopped.
    """
    reader = spark.readStream.schema(INVOICE_LINE_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    landing = normalize_landing(reader.parquet(source_dir))
    writer = (
        landing.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start(landing_path)


def read_landing(spark: SparkSession, landing_path: str) -> DataFrame:
    """The committed landing table."""
    return spark.read.schema(normalize_landing_schema()).parquet(landing_path)


def normalize_landing_schema() -> T.StructType:
    """Landing-table schema: the raw schema with customer_id as text."""
    return T.StructType(
        [T.StructField(f.name, T.StringType() if f.name == "customer_id" else f.dataType) for f in INVOICE_LINE_SCHEMA.fields]
    )
