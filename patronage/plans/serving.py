"""The files that the serving side reads at startup, refreshed together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators import publishing
from patronage.operators import supervised as sup
from patronage.operators.decisioning import priority_order
from patronage.plans import decisions, models, segments
from patronage.session import checkpoint_root, side_by_side

SERVING_FOLDER = "spark.patronage.servingFolder"  # session setting: where the published files are kept
CUSTOMER_FILES = ("boosted_predictions", "customer_recommendations", "customer_segments")


class UnfitFilesError(ValueError):
    """The files don't belong together and must not be published."""


def serving_folder(spark: SparkSession) -> str:
    """The folder that the session names for published files, else one under the checkpoint folder."""
    return spark.conf.get(SERVING_FOLDER, None) or f"{checkpoint_root(spark)}/patronage/serving"


def check_customers(files: dict[str, DataFrame]) -> None:
    """Customer files have one row per customer, with whole-number ids; recommendations and segments
    hold the same customers, and predictions hold no others."""
    ids = {name: files[name].select("customer_id") for name in CUSTOMER_FILES}
    for name, column in ids.items():
        whole = F.coalesce(F.col("customer_id").rlike("^[0-9]+$"), F.lit(False))
        found = column.agg(F.count("*").alias("rows"), F.countDistinct("customer_id").alias("customers"), F.count_if(~whole).alias("other")).first()
        if found["other"] or found["rows"] != found["customers"]:
            raise UnfitFilesError(f"{name}: {found['rows']} rows, {found['customers']} customers, {found['other']} ids that are no whole number")
    predicted, recommended, segmented = (ids[name] for name in CUSTOMER_FILES)
    for some, others, what in (
        (recommended, segmented, "recommendations without a segment"),
        (segmented, recommended, "segments without recommendations"),
        (predicted, recommended, "predictions without recommendations"),
    ):
        missing = some.join(others, "customer_id", "left_anti").count()
        if missing:
            raise UnfitFilesError(f"{missing} customers have {what}")


def publish_serving_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Make all six files from one state of the tables, publish them together, and count what was published.

    If a file can't be made or the customers of the files don't agree, the job fails and the files
    published before stay current.
    """
    # each of these trains or writes something; the longest comes first
    steps = (models.champion_models, segments.kmeans_segments, segments.notebook_persona_segmentation, decisions.recommendations)
    champion, clusters, personas, recommended = side_by_side(lambda step: step(spark, tables_dir), steps)
    metrics = spark.createDataFrame([(name, None if v is None else float(v)) for name, v in champion.metrics.items()], "metric string, value double")
    files = {
        "rfm_segment_summary": personas,
        "boosted_predictions": models.champion_scores(spark, tables_dir, champion),
        "customer_recommendations": recommended.orderBy(*priority_order()),
        "customer_segments": clusters,
        "feature_importance": sup.feature_importance(spark, champion.registry, champion.version, champion.features),
        "model_metrics": metrics,
    }
    written = publishing.publish(spark, serving_folder(spark), files, check_customers)
    counts = []
    for name, table in written.items():
        customers = F.countDistinct("customer_id") if name in CUSTOMER_FILES else F.lit(None).cast("bigint")
        counts.append(table.agg(F.lit(name).alias("file"), F.count("*").alias("records"), customers.alias("customers")))
    result = counts[0]
    for count in counts[1:]:
        result = result.unionByName(count)
    return result
