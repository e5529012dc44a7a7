"""Prepare a text corpus for language-model training, stage by stage.

Toxic documents go, passages that repeat earlier ones are cut, one document of each group of near
duplicates stays, documents with benchmark passages go, and the rest is tokenized and packed into
training sequences. Every stage takes the documents that the one before kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.decontamination import benchmark_hits
from patronage.llm.jobs import SEQUENCE_TOKENS, TOKENIZER
from patronage.llm.line_dedup import drop_repeated_passages
from patronage.llm.packing import pack_pieces, tokenize_pieces
from patronage.llm.simhash import near_duplicate_groups
from patronage.llm.toxicity import toxicity_score, train_toxicity
from patronage.session import materialize, run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are more likely clean than toxic."""
    model = train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity_score(F.col("text"), model) < 0.5)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand in an earlier document; documents with nothing else become empty."""
    cut = drop_repeated_passages(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Rows are told apart by a key of their own, so documents that have no id, or share one, only go
    if they are near duplicates. Documents without an id come last in their group.
    """
    keyed = materialize(docs.select(F.monotonically_increasing_id().alias("row_key"), F.struct(*docs.columns).alias("doc")))
    rank = F.struct(F.col("doc.doc_id").isNull().alias("no_id"), F.col("doc.doc_id").alias("id"), "row_key")
    groups = near_duplicate_groups(keyed.select(rank.alias("doc_id"), F.col("doc.text").alias("text")))
    kept = groups.where("doc_id = component_id").select("doc_id.row_key")
    return keyed.join(kept.hint("merge"), "row_key", "left_semi").select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no passage of a benchmark item."""
    hits = benchmark_hits(F.col("text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.where(F.size(hits["items"]) == 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of token ids with their places in training sequences."""
    pieces = tokenize_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), SEQUENCE_TOKENS)
    return pack_pieces(materialize(pieces), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_passages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables, each written before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_folder(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
