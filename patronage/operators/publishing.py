"""Publish result files that belong together: all of them or none.

Each publication writes its files to a new folder and reads them back to check them. Only then is one
row added to the log of publications, which is what makes the new files the current ones. Readers
take the folder from the latest row, so they see the old set or the new one, never a mixture, and a
failed publication leaves no trace but unused files.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage.session import path_exists

LOG_SCHEMA = "version string, published_at timestamp_ntz"


def write_text(table: DataFrame, path: str) -> None:
    """Write a table as CSV text with a header; lists and structs become JSON. Row order is kept."""
    nested = (T.ArrayType, T.StructType, T.MapType)
    columns = [F.to_json(f"`{f.name}`").alias(f.name) if isinstance(f.dataType, nested) else F.col(f"`{f.name}`") for f in table.schema]
    table.select(*columns).write.mode("errorifexists").option("header", True).option("escape", '"').csv(path)


def read_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read such a file, all columns as text; line breaks inside values don't end a row."""
    schema = T.StructType([T.StructField(name, T.StringType()) for name in columns])
    return spark.read.option("header", True).option("escape", '"').option("multiLine", True).schema(schema).csv(path)


def publish(
    spark: SparkSession, folder: str, files: Mapping[str, DataFrame], check: Callable[[dict[str, DataFrame]], None], now: dt.datetime | None = None
) -> dict[str, DataFrame]:
    """Write all ``files`` and make them current if ``check`` accepts them; returns them as read back.

    ``check`` gets the files as read back and raises an error if they must not be published.
    """
    version = uuid.uuid4().hex
    written = {}
    for name, table in files.items():
        path = f"{folder}/versions/{version}/{name}"
        write_text(table, path)
        written[name] = read_text(spark, path, table.columns)
    check(written)
    entry = spark.createDataFrame([(version, now or dt.datetime.now())], LOG_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(f"{folder}/published")
    return written


def current_folder(spark: SparkSession, folder: str) -> str | None:
    """Where the current files are; null if nothing was published yet."""
    if not path_exists(spark, f"{folder}/published"):
        return None
    latest = spark.read.schema(LOG_SCHEMA).parquet(f"{folder}/published").agg(F.max_by("version", "published_at")).first()[0]
    return latest and f"{folder}/versions/{latest}"
