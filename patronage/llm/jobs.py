"""Corpus jobs over a folder of tables, ``(spark, tables_dir) -> DataFrame``, with production settings.

Each job applies one operator of this subpackage to its whole table and returns one row per
document, page or piece.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.decontamination import benchmark_hits
from patronage.llm.filter_audit import audit_filters, repeats_earlier, text_failures
from patronage.llm.infilling import fill_in_middle, restored_text
from patronage.llm.language_id import language_prediction, train_languages
from patronage.llm.licence_scan import licence_matches
from patronage.llm.line_dedup import drop_repeated_passages
from patronage.llm.packing import pack_pieces, tokenize_pieces
from patronage.llm.pseudonyms import pseudonymized, with_secret
from patronage.llm.sharding import interleaved_shards
from patronage.llm.simhash import near_duplicate_groups
from patronage.llm.toxicity import toxicity_score, train_toxicity
from patronage.llm.url_templates import judge_urls
from patronage.session import materialize

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
SHARDS = 40
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
LEAST_COVERAGE = 0.8  # share of a licence notice that must be found to name it
PSEUDONYM_SECRET = "spark.patronage.pseudonymSecret"  # session setting with the key; Spark hides settings of such names


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents for toxicity; one fifth of the labels is held out for evaluation."""
    documents = _table(spark, tables_dir, "documents")
    model = train_toxicity(documents, _table(spark, tables_dir, "labels").where(_fold(5) != 0))
    scored = documents.select("doc_id", (_fold(5) == 0).alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block all pages by rules and, where none fits, by the host's path templates."""
    return judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place all documents' token pieces in training sequences of 4096 tokens."""
    pieces = tokenize_pieces(_table(spark, tables_dir, "documents"), _tokenizer_file(), SEQUENCE_TOKENS)
    digests = materialize(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return pack_pieces(digests, SEQUENCE_TOKENS)


def licence_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name the licences that each document mentions or quotes."""
    found = _table(spark, tables_dir, "documents").select("doc_id", licence_matches(F.col("text")).alias("m")).select("doc_id", "m.*")
    covered = F.filter(F.arrays_zip("notices", "coverage"), lambda n: n["coverage"] >= LEAST_COVERAGE)
    named = F.array_distinct("phrase_labels")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrase_starts").cast("long").alias("n_base"),
        F.array_min("phrase_starts").alias("first_word"),
        F.array_max("phrase_starts").alias("last_word"),
        F.array_join(F.array_sort(named), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, covered["notices"])), ",").alias("labels"),
        F.when(F.size(named) > 0, 1.0).otherwise(F.coalesce(F.array_max("coverage"), F.lit(0.0))).alias("score"),
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the words of each document that lie in passages of benchmark items."""
    hits = benchmark_hits(F.col("text"), _table(spark, tables_dir, "benchmark"))
    found = _table(spark, tables_dir, "documents").select("doc_id", hits.alias("h")).select("doc_id", "h.*")
    n_hit = F.aggregate(F.zip_with("starts", "stops", lambda a, b: b - a), F.lit(0).cast("long"), lambda total, n: total + n)
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("items") > 0).alias("contaminated"),
    )


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of all documents; one quarter of them is held out from training."""
    documents = _table(spark, tables_dir, "documents")
    model = train_languages(documents.where(_fold(4) != 2))
    return documents.select("doc_id", (_fold(4) == 2).alias("held_out"), language_prediction(F.col("text"), model).alias("p")).select(
        "doc_id", "held_out", "p.*"
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents by linked SimHash fingerprints."""
    groups = near_duplicate_groups(_table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def private_data_pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms.

    The secret key comes from the session setting ``spark.patronage.pseudonymSecret``. Without one a
    key is drawn for this run, so its pseudonyms agree among its documents but with no other run.
    """
    secret = spark.conf.get(PSEUDONYM_SECRET, None) or secrets.token_hex(32)
    documents = with_secret(_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source"), secret)
    replaced = documents.withColumn("p", pseudonymized(F.col("text"), F.col("secret")))
    return replaced.select("doc_id", "p.text", "lang", "source", "p.n_private")


def passage_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that repeat earlier ones."""
    return drop_repeated_passages(_table(spark, tables_dir, "documents"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five quality filters removes from each source, for all orders of the filters.

    The fifth filter, E, removes documents whose text stands under a smaller id. Also counted are the
    removed documents labelled as good and as toxic; where an id has several labels, any such label
    counts.
    """
    text = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(text, 256)).alias("digest")
    failures = [fails.alias(name) for name, fails in text_failures(text).items()]
    judged = materialize(_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("source", F.lit("")).alias("part"), digest, *failures))
    labels = _table(spark, tables_dir, "labels").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good_lost"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic_lost")
    )
    rows = repeats_earlier(judged).join(labels, "doc_id", "left")
    filters = {name: F.col(name) for name in "ABCD"} | {"E": F.col("repeats")}
    audit = audit_filters(rows, F.col("part"), filters, {name: F.col(name) for name in ("good_lost", "toxic_lost")})
    return audit.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def infilling_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents rearranged for fill-in-the-middle training, as digests of the output and of the
    text rebuilt from it."""
    rearranged = fill_in_middle(_table(spark, tables_dir, "documents"))
    restored = restored_text(F.col("output"), F.col("form"))
    digests = [F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256")]
    return rearranged.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def mixed_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents into 40 shards of equal row counts that all have the mixture of sources."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    rows = _table(spark, tables_dir, "documents").select("doc_id", "source", size.alias("size"), checksum.alias("text_crc32"))
    placed = interleaved_shards(rows, SHARDS)
    own = ("row.doc_id", "row.size", "row.text_crc32")
    return placed.select(*own, F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
