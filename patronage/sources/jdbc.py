"""Invoice lines from a relational database query (Spark's JDBC source)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.sources.invoices import REQUIRED_COLUMNS, require_columns


def read_sql(
    spark: SparkSession,
    url: str | None,
    query: str | None,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int | None = None,
    required: tuple[str, ...] = REQUIRED_COLUMNS,
) -> DataFrame:
    """Read the result of ``query`` through JDBC; both a connection URL and a query are required.

    With ``partition_column`` and bounds, Spark splits the read into ``num_partitions`` range
    queries that run in parallel on the executors; otherwise one connection reads everything.
    The result must carry the required invoice-line columns.
    """
    if not url or not str(url).strip():
        raise ValueError("a database connection URL is required")
    if not query or not str(query).strip():
        raise ValueError("a SQL query is required")
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"({query}) AS invoice_source")
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", int(num_partitions))
        )
    return require_columns(reader.load(), required)
