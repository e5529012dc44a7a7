"""Invoice lines from headered CSV text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from patronage.sources.invoices import INVOICE_LINE_SCHEMA, REQUIRED_COLUMNS, normalize_landing, require_columns, typed

NO_TEXT = "\uffff"  # no character of any text, so only fields without quotes and content are null


def read_invoice_csv(spark: SparkSession, path: str, encoding: str = "ISO-8859-1", null_values: str = NO_TEXT, **options) -> DataFrame:
    """Read headered CSV as text columns and check the required ones, whatever their order.

    Quoted fields may hold commas, line breaks and doubled quotes. Fields without content are
    null, quoted empty ones are empty text; ``null_values`` names a further text that is read as
    null (e.g. "NA"). Every value stays text, to be typed strictly or leniently afterwards. All
    files of a folder must have the same header; lines with too few or many fields fail the job.
    """
    settings = {
        "header": True, "encoding": encoding, "escape": '"', "nullValue": null_values, "emptyValue": "", "multiLine": True,
        "mode": "FAILFAST", "enforceSchema": False, **options,
    }
    header = spark.read.options(**settings).csv(path).columns
    schema = T.StructType([T.StructField(name, T.StringType()) for name in header])
    return require_columns(spark.read.options(**settings).schema(schema).csv(path), REQUIRED_COLUMNS)


def ingest_invoice_csv(
    spark: SparkSession, source_path: str, landing_path: str, encoding: str = "ISO-8859-1", strict: bool = True
) -> DataFrame:
    """Type the invoice lines of CSV files and write them as the landing table.

    A missing column fails the job before the table exists. So does a value that doesn't fit its
    type, unless ``strict`` is off: then it lands as null. Returns the landing table as read back
    from ``landing_path``.
    """
    raw = read_invoice_csv(spark, source_path, encoding)
    lines = raw.select(*[typed(f.name, f.dataType, strict) for f in INVOICE_LINE_SCHEMA.fields if f.name in raw.columns])
    normalize_landing(lines).write.mode("errorifexists").parquet(landing_path)
    return spark.read.parquet(landing_path)
