"""Raw invoice lines: declared schema, required-column check, ID normalization, landing."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INVOICE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("customer_id", T.DoubleType()),
        T.StructField("country", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

# The eight source columns every invoice-line input must carry (loaded_at is optional).
REQUIRED_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
)


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns a job needs."""


def require_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise if any of ``names`` is absent (schema check, no job)."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise MissingColumnsError(f"input lacks required columns: {', '.join(missing)}")
    return df


def typed(name: str, data_type: T.DataType, strict: bool = True) -> Column:
    """A column as the given type, whatever the session's ANSI setting. A value that doesn't fit fails
    the job if ``strict``, and is null otherwise."""
    raw = F.col(name)
    value = raw.cast("string").try_cast(data_type) if isinstance(data_type, T.TimestampNTZType) else raw.try_cast(data_type)
    if strict:
        error = F.raise_error(F.concat(F.lit(f"unparsable {name}: "), raw.cast("string"))).cast(data_type)
        value = F.when(raw.isNotNull() & value.isNull(), error).otherwise(value)
    return value.alias(name)


def customer_text(c: Column) -> Column:
    """A customer number held as double (10001.0) as whole-number text ('10001'); null/NaN -> null."""
    clean = F.when(~F.isnan(c), c)
    return clean.cast("bigint").cast("string")


def read_invoice_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw invoice lines from Parquet and check the required columns."""
    df = spark.read.parquet(path)
    return require_columns(df, REQUIRED_COLUMNS)


def normalize_landing(df: DataFrame) -> DataFrame:
    """Landing form: customer_id as whole-number text; every other column copied unchanged."""
    require_columns(df, REQUIRED_COLUMNS)
    cols = []
    for f in INVOICE_LINE_SCHEMA.fields:
        if f.name == "customer_id":
            cols.append(customer_text(F.col("customer_id")).alias("customer_id"))
        elif f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def ingest_invoice_lines(spark: SparkSession, source_path: str, landing_path: str) -> DataFrame:
    """Read with the declared schema, reject inputs lacking required columns, write the landing table.

    The column check runs on the file footers before any data is read or written, so a bad input
    writes nothing. Returns the landing table as read back from ``landing_path``.
    """
    found = spark.read.parquet(source_path).columns
    missing = [n for n in REQUIRED_COLUMNS if n not in found]
    if missing:
        raise MissingColumnsError(f"input lacks required columns: {', '.join(missing)}")
    fields = [f for f in INVOICE_LINE_SCHEMA.fields if f.name in found]
    raw = spark.read.schema(T.StructType(fields)).parquet(source_path)
    normalize_landing(raw).write.mode("errorifexists").parquet(landing_path)
    return spark.read.parquet(landing_path)
