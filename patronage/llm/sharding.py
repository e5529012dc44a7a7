"""Deal rows into shards that all have the mixture of the whole, by proportional interleaving.

Rows are shuffled by a seeded hash and ranked within their source. A rank divided by the size of
its source spreads every source evenly over the range from 0 to 1, so after sorting by it any
stretch of rows, and thus each shard, holds every source in proportion, to within about a row.

Ranks are exact, yet no task sees a whole source: rows are cut into about as many buckets as a
bucket has rows, numbered within the buckets, and moved up by the rows of earlier buckets.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.session import materialize

DRAW_BITS = 40


def _draw(*values: Column) -> Column:
    """A hash of the values as a whole number of DRAW_BITS bits."""
    return F.shiftrightunsigned(F.xxhash64(*values), 64 - DRAW_BITS)


def _ranked(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add each row's rank from 0 within its group and the group's size.

    ``rows`` must be a written table whose column ``bucket`` rises with the order.
    """
    earlier = Window.partitionBy(group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(group, "bucket").agg(F.count("*").alias("own"))
    offsets = counts.select(
        group, "bucket", F.coalesce(F.sum("own").over(earlier), F.lit(0)).alias("before"), F.sum("own").over(Window.partitionBy(group)).alias("group_size")
    )
    within = F.row_number().over(Window.partitionBy(group, "bucket").orderBy(*order)) - 1
    return rows.withColumn("rank", within).join(offsets, [group, "bucket"]).withColumn("rank", F.col("rank") + F.col("before")).drop("before", "bucket")


def interleaved_shards(documents: DataFrame, shards: int, seed: int = 1) -> DataFrame:
    """All rows with a struct ``row`` of their columns, their shard and their slot in it, both from 0.

    Row counts of shards differ by at most one, and so, nearly, do those of any one source. Slots
    have no gaps; reading a shard in their order is reading it shuffled. Null sources are a source
    of their own. The deal depends on doc_id, source and seed; only rows that share an id may change
    places between runs. Columns may have any names; texts are moved along if ``documents`` has them.
    """
    drawn = materialize(
        documents.select(
            F.struct(*documents.columns).alias("row"),
            F.xxhash64("source").alias("stratum"),
            _draw(F.lit(seed), F.col("doc_id")).alias("draw"),
            F.monotonically_increasing_id().alias("tie"),
        )
    )
    total = drawn.count()
    buckets = max(1, isqrt(total))
    shuffled = _ranked(drawn.withColumn("bucket", F.shiftright(F.col("draw") * buckets, DRAW_BITS)), "stratum", ["draw", "tie"])
    # each source starts at a place of its own, or all sources of one row would meet in the middle
    phase = _draw(F.lit(seed), F.lit("phase"), F.col("stratum")) / float(1 << DRAW_BITS)
    fraction = (F.col("rank") + phase) / F.col("group_size")
    spread = materialize(
        shuffled.select("row", "draw", "tie", fraction.alias("fraction"))
        .withColumn("bucket", F.floor(F.col("fraction") * buckets))
        .withColumn("everything", F.lit(0))
    )
    placed = _ranked(spread, "everything", ["fraction", "draw", "tie"])
    shard = F.expr(f"rank * {shards} div {max(1, total)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return placed.select("row", "rank", shard.alias("shard")).select("row", F.col("shard").cast("int").alias("shard"), (F.col("rank") - first).alias("slot"))


def write_shards(documents: DataFrame, folder: str, shards: int, seed: int = 1) -> None:
    """Write all rows as Parquet, one folder ``shard=N`` each, in the order of their slots.

    ``folder`` must not exist yet. A column named shard or slot is replaced by the one dealt.
    """
    own = [f"row.`{name}`" for name in documents.columns if name.lower() not in ("shard", "slot")]
    placed = interleaved_shards(documents, shards, seed).select(*own, "shard", "slot")
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
