"""Boosted-model jobs: training, champion scoring, importance, registry review, full run."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from patronage.functions.time import to_datetime
from patronage.operators import btyd
from patronage.operators import decisioning as dec
from patronage.operators import features as feat
from patronage.operators import monitoring
from patronage.operators import segmentation as seg
from patronage.operators import supervised as sup
from patronage.operators.cleaning import split_calibration_holdout
from patronage.operators.evaluation import classification_metrics, regression_metrics
from patronage.operators.registry import record_decision, registered_runs, with_own_runs
from patronage.plans.common import CUTOFF, HOLDOUT_END, clean_lines, sql_with, table
from patronage.plans.customers import month_ends
from patronage.plans.decisions import write_recommendations
from patronage.plans.forecasts import ANNUAL_DISCOUNT, HORIZON_DAYS, calibration_summary, scored_customers
from patronage.session import input_signature, materialize, run_folder, side_by_side
from patronage.sources.invoices import ingest_invoice_lines
from patronage.sources.tables import table_path

TRAINING_SNAPSHOT = "2011-04-01"
VALIDATION_SNAPSHOT = CUTOFF
EVALUATION_SNAPSHOT = "2011-08-31"
WINDOW_DAYS = 90
LOG = logging.getLogger(__name__)

LOAD_CHAMPION_SQL = """SELECT arg_max(model_version, model_version) AS model_version,
       arg_max(trained_at, model_version) AS trained_at, arg_max(feature_columns, model_version) AS feature_columns,
       arg_max(feature_window_days, model_version) AS feature_window_days,
       arg_max(target_window_days, model_version) AS target_window_days, count(*) AS promoted_runs
FROM model_runs WHERE promoted HAVING count(*) > 0"""

MODEL_PROMOTION_REVIEW_SQL = sql_with(
    """champ AS (
  SELECT r.model_version, arg_max(c.model_version, c.trained_at) AS champion_version,
         arg_max(c.metrics, c.trained_at) AS cm
  FROM model_runs r LEFT JOIN model_runs c ON c.promoted AND c.trained_at < r.trained_at
  GROUP BY r.model_version)""",
    """newm AS (SELECT model_version, m.name AS name, m.value AS v
            FROM (SELECT model_version, unnest(metrics) AS m FROM model_runs) WHERE m.value IS NOT NULL)""",
    """oldm AS (SELECT model_version, m.name AS name, m.value AS v
            FROM (SELECT model_version, unnest(cm) AS m FROM champ) WHERE m.value IS NOT NULL)""",
    """cmp AS (
  SELECT n.model_version, n.name,
         CASE WHEN n.name IN ('clv_mae', 'clv_rmse') THEN n.v - o.v < 0 ELSE n.v - o.v > 0 END AS better,
         n.name IN ('clv_rmse', 'clv_mae', 'churn_roc_auc', 'churn_pr_auc') AS is_key
  FROM newm n JOIN oldm o ON n.model_version = o.model_version AND n.name = o.name)""",
    """per AS (SELECT model_version, count(*) AS shared, count(*) FILTER (WHERE better) AS improved,
                  count(*) FILTER (WHERE is_key) AS k, count(*) FILTER (WHERE is_key AND better) AS ki
           FROM cmp GROUP BY model_version)""",
    """SELECT c.model_version, c.champion_version, COALESCE(p.shared, 0) AS shared_metrics,
       COALESCE(p.improved, 0) AS improved_metrics,
       CASE WHEN c.champion_version IS NULL THEN 'promote_new_model'
            WHEN COALESCE(p.shared, 0) = 0 THEN 'no_previous_metrics_to_compare'
            WHEN p.k > 0 AND p.ki = p.k THEN 'promote_new_model'
            WHEN p.ki > 0 THEN 'review_tradeoffs_before_promotion'
            ELSE 'keep_old_model' END AS recommendation
FROM champ c LEFT JOIN per p ON c.model_version = p.model_version""",
)

MODEL_METRIC_COMPARISON_SQL = sql_with(
    """entries AS (
  SELECT model_version, trained_at, promoted, unnest(metrics).name AS metric, unnest(metrics).value AS value,
         generate_subscripts(metrics, 1) AS place FROM model_runs)""",
    """latest AS (
  SELECT model_version, metric, arg_max(coalesce(value, 'NaN'), place) AS value
  FROM entries WHERE metric IS NOT NULL GROUP BY model_version, metric)""",
    """champ AS (
  SELECT r.model_version, max((c.trained_at, c.model_version)) AS c
  FROM model_runs r JOIN model_runs c ON c.promoted AND c.trained_at < r.trained_at GROUP BY r.model_version)""",
    """SELECT n.model_version, o.model_version AS champion_version, n.metric, o.value AS old_value, n.value AS new_value,
       n.value - o.value AS delta,
       CASE WHEN n.metric IN ('clv_mae', 'clv_rmse') THEN n.value < o.value ELSE n.value > o.value END AS improved
FROM latest n JOIN champ ON champ.model_version = n.model_version
JOIN latest o ON o.model_version = c[2] AND o.metric = n.metric
WHERE NOT isnan(n.value) AND NOT isnan(o.value)""",
)

MODEL_REGISTRY = "spark.patronage.modelRegistry"  # session setting: a lasting folder for trained models


def _registry(spark: SparkSession, otherwise: str | None = None) -> str:
    """The folder of saved models: the one that the session names, else one for this run only."""
    return spark.conf.get(MODEL_REGISTRY, None) or otherwise or run_folder(spark, "model_registry")


def model_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry table and, if the session names a lasting folder of models, the runs saved there."""
    runs, own = table(spark, tables_dir, "model_runs"), spark.conf.get(MODEL_REGISTRY, None)
    return with_own_runs(runs, registered_runs(spark, own)) if own else runs


_MODELS: dict = {}


def _trained(spark: SparkSession, tables_dir: str, kind: str, train: DataFrame, features=feat.FEATURE_COLUMNS,
             settings=(TRAINING_SNAPSHOT, VALIDATION_SNAPSHOT, WINDOW_DAYS, WINDOW_DAYS)):
    """The boosted model of ``kind`` ('clv' or 'churn') for these inputs and settings, trained
    once per session and input version and reused by later jobs (each job still saves its run)."""
    key = (spark.sparkContext.applicationId, input_signature(spark, [table_path(tables_dir, "invoice_lines")]),
           kind, tuple(features), tuple(str(v) for v in settings))
    if key not in _MODELS:
        train_fn = sup.train_clv_regressor if kind == "clv" else sup.train_churn_classifier
        _MODELS[key] = train_fn(train, features)
    return _MODELS[key]


def _trained_both(spark: SparkSession, tables_dir: str, train: DataFrame, *settings):
    """The CLV and the churn model of :func:`_trained`, trained side by side."""
    return side_by_side(lambda kind: _trained(spark, tables_dir, kind, train, *settings), ("clv", "churn"))


def _out_of_time(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Materialized training and validation sets (customer-sized, read by several passes)."""
    sets = materialize(feat.out_of_time_sets(clean_lines(spark, tables_dir), VALIDATION_SNAPSHOT, WINDOW_DAYS))
    return sets.where(F.col("split") == "train"), sets.where(F.col("split") == "validation")


def _run(version: str, metrics: dict, features=feat.FEATURE_COLUMNS, train_s=TRAINING_SNAPSHOT,
         val_s=VALIDATION_SNAPSHOT, fw=WINDOW_DAYS, tw=WINDOW_DAYS, status: str = "trained") -> sup.ModelRun:
    return sup.ModelRun(version, dt.datetime.now().replace(microsecond=0), to_datetime(train_s),
                        None if val_s is None else to_datetime(val_s), fw, tw, tuple(features), metrics,
                        None, status)


def train_clv_regressor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the CLV regressor at the training snapshot, save the run, predict validation."""
    train, val = _out_of_time(spark, tables_dir)
    model = _trained(spark, tables_dir, "clv", train)
    pred = materialize(sup.predict_clv(model, val))
    version = sup.new_version()
    sup.save_model_run(spark, _registry(spark), _run(version, sup.clv_metrics(pred)), clv=model)
    return pred.select("customer_id", "predicted_clv_90d")


def train_churn_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the churn classifier at the training snapshot, save the run, predict validation."""
    train, val = _out_of_time(spark, tables_dir)
    model = _trained(spark, tables_dir, "churn", train)
    pred = materialize(sup.predict_churn(model, val))
    metrics = sup.churn_metrics(pred) if model is not None else {}
    sup.save_model_run(spark, _registry(spark), _run(sup.new_version(), metrics), churn=model)
    return pred.select("customer_id", "churn_probability")


def _train_both(spark: SparkSession, tables_dir: str, registry: str, version: str):
    train, val = _out_of_time(spark, tables_dir)
    clv, churn = _trained_both(spark, tables_dir, train)
    pred = materialize(sup.predict_churn(churn, sup.predict_clv(clv, val)))
    metrics = {**sup.clv_metrics(pred), **(sup.churn_metrics(pred) if churn is not None else {})}
    sup.save_model_run(spark, registry, _run(version, metrics), clv=clv, churn=churn)
    return clv, churn, metrics


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train both boosted models, save them, and report gain and splits per feature."""
    registry = _registry(spark)
    version = sup.new_version()
    _train_both(spark, tables_dir, registry, version)
    return sup.feature_importance(spark, registry, version)


def load_champion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest promoted run of the model registry, with its features and windows."""
    return sup.champion(model_runs(spark, tables_dir)).select(
        "model_version", "trained_at", "feature_columns", "feature_window_days", "target_window_days", "promoted_runs"
    )


def model_promotion_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every registered run compared with the champion before it: promote, review or keep."""
    return sup.promotion_review(model_runs(spark, tables_dir))


def model_metric_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each metric of every registered run changed against the champion before it."""
    _, changes = sup.metric_changes(model_runs(spark, tables_dir))
    return changes.select(
        "model_version", "champion_version", F.col("name").alias("metric"), F.col("old").alias("old_value"),
        F.col("new").alias("new_value"), "delta", "improved",
    )


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far customers' features moved, month by month, from those the champion was trained on."""
    champ = sup.champion(model_runs(spark, tables_dir)).where("training_snapshot IS NOT NULL").first()
    reference = to_datetime(champ["training_snapshot"] if champ else TRAINING_SNAPSHOT)
    later = [s for s in month_ends(reference.date().isoformat()) if s > reference]
    window = int(champ["feature_window_days"]) if champ else WINDOW_DAYS
    features = materialize(feat.snapshot_features_at(clean_lines(spark, tables_dir), [reference, *later], window))
    drift = monitoring.feature_drift(features, reference)
    return drift if champ else drift.limit(0)


def forecast_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probabilistic baseline and the boosted models, judged on the same customers' next 90 days."""
    train, val = _out_of_time(spark, tables_dir)
    clv, churn = _trained_both(spark, tables_dir, train)
    actual = ["customer_id", "clv_90d", "churn_90d"]
    boosted = sup.predict_churn(churn, sup.predict_clv(clv, val)).select(*actual, F.col("predicted_clv_90d").alias("clv"), "churn_probability")
    scores = scored_customers(spark, tables_dir).select("customer_id", F.greatest("clv", F.lit(0.0)).alias("clv"), "churn_probability")
    rows = []
    for model, predicted in (("baseline", val.select(*actual).join(scores, "customer_id")), ("boosted", boosted)):
        predicted = materialize(predicted)
        value = regression_metrics(predicted, "clv", "clv_90d").select("customers", *[F.col(c).alias(f"clv_{c}") for c in ("mae", "rmse", "r2")])
        risk = classification_metrics(predicted, "churn_probability", "churn_90d").select(
            F.col("roc_auc").alias("churn_roc_auc"), F.col("average_precision").alias("churn_pr_auc"),
            *[F.col(c).alias(f"churn_{c}") for c in ("precision", "recall", "f1")],
        )
        rows.append(value.crossJoin(risk).select(F.lit(model).alias("model"), "*"))  # one row each
    return rows[0].unionByName(rows[1])


@dataclass(frozen=True)
class RunModels:
    """The models of a registered run, ready to score, with the registry folder that holds them."""

    version: str
    features: tuple[str, ...]
    feature_window: int
    registry: str
    metrics: dict[str, float | None]
    clv: GBTRegressionModel | None
    churn: GBTClassificationModel | None


def _training_sets(clean: DataFrame, train_s, val_s, fw: int, tw: int) -> tuple[DataFrame, DataFrame]:
    """The rows that a run trains on and those that it is judged on: the same ones without a validation snapshot."""
    if val_s is None or val_s == train_s:
        train = materialize(sup.labelled_snapshot(clean, train_s, fw, tw, cap=val_s))
        return train, train if val_s is None else materialize(sup.labelled_snapshot(clean, val_s, fw, tw))
    sets = materialize(feat.out_of_time_sets(clean, val_s, fw, tw, train_s))
    return sets.where(F.col("split") == "train"), sets.where(F.col("split") == "validation")


def _evaluated(actual: DataFrame, clv, churn, features) -> dict[str, float | None]:
    """Metrics of two models on customers whose outcomes are known."""
    predicted = materialize(sup.predict_churn(churn, sup.predict_clv(clv, actual, features), features))
    return {**sup.clv_metrics(predicted), **(sup.churn_metrics(predicted) if churn is not None else {})}


def run_models(spark: SparkSession, tables_dir: str, run: Row | None) -> RunModels:
    """Load the models of a run, or train them with its settings and save them.

    They are looked for in the folder of ``spark.patronage.modelRegistry``. Without that setting, or
    where they are missing, they are trained, which takes minutes and is logged. Metrics are those of
    the models used, at the run's validation snapshot (its training snapshot if it has none). ``None``
    stands for the default settings.
    """
    if run is None:
        version, features, fw, tw = sup.new_version(), feat.FEATURE_COLUMNS, WINDOW_DAYS, WINDOW_DAYS
        train_s, val_s = TRAINING_SNAPSHOT, VALIDATION_SNAPSHOT
    else:
        version, features = run["model_version"], tuple(run["feature_columns"])
        fw, tw = int(run["feature_window_days"]), int(run["target_window_days"])
        train_s, val_s = run["training_snapshot"], run["validation_snapshot"]
    registry = _registry(spark)
    clv, churn = sup.load_models(registry, version)
    if clv is None:
        LOG.warning("No models of run %s in %s; training them. Set %s to keep them.", version, registry, MODEL_REGISTRY)
        train, actual = _training_sets(clean_lines(spark, tables_dir), train_s, val_s, fw, tw)
        settings = (train_s, val_s, fw, tw)
        clv, churn = _trained_both(spark, tables_dir, train, features, settings)
        metrics = _evaluated(actual, clv, churn, features)
        sup.save_model_run(spark, registry, _run(version, metrics, features, train_s, val_s, fw, tw, "rebuilt"), clv, churn)
        clv, churn = sup.load_models(registry, version)
    saved = registered_runs(spark, registry).where(F.col("model_version") == version).first()
    return RunModels(version, tuple(features), fw, registry, {m["name"]: m["value"] for m in saved["metrics"]}, clv, churn)


def champion_models(spark: SparkSession, tables_dir: str) -> RunModels:
    """The models that serve: those of the champion, or ones with the default settings if there is none."""
    return run_models(spark, tables_dir, sup.champion(model_runs(spark, tables_dir)).first())


def champion_scores(spark: SparkSession, tables_dir: str, champion: RunModels) -> DataFrame:
    """Boosted scores of the customers active at the cutoff."""
    return sup.score_at(clean_lines(spark, tables_dir), CUTOFF, champion.clv, champion.churn, champion.features, champion.feature_window)


def gbt_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score customers at the cutoff with the champion's boosted models (see :func:`run_models`)."""
    return champion_scores(spark, tables_dir, champion_models(spark, tables_dir))


def challenger_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest run against the champion: both score the same customers, whose next 90 days are known.

    Each run's models see the features of their own window; customers are those active in both. No
    rows if there is no champion or it is the newest run itself.
    """
    runs = model_runs(spark, tables_dir)
    champion, newest = sup.champion(runs).first(), runs.orderBy(F.desc("model_version")).first()
    if champion is None or champion["model_version"] == newest["model_version"]:
        return spark.createDataFrame([], "metric string, champion_version string, challenger_version string, customers bigint, "
                                         "champion_value double, challenger_value double, delta double, improved boolean, recommendation string")
    clean = clean_lines(spark, tables_dir)
    actual = feat.snapshot_targets(clean, EVALUATION_SNAPSHOT, max(r["feature_window_days"] for r in (champion, newest)), WINDOW_DAYS)
    judged, scores = [], actual.select("customer_id", "clv_90d", "churn_90d")
    for name, run in (("champion", champion), ("challenger", newest)):
        own = run_models(spark, tables_dir, run)
        judged.append(own)
        scored = sup.score_at(clean, EVALUATION_SNAPSHOT, own.clv, own.churn, own.features, own.feature_window)
        scores = scores.join(scored.select("customer_id", F.struct("predicted_clv_90d", "churn_probability").alias(name)), "customer_id")
    scores = materialize(scores)
    rows = []
    for trained_at, (name, own) in enumerate(zip(("champion", "challenger"), judged)):
        predicted = scores.select("clv_90d", "churn_90d", f"{name}.*")
        metrics = {**sup.clv_metrics(predicted), **(sup.churn_metrics(predicted) if own.churn is not None else {})}
        found = [(metric, float(value)) for metric, value in metrics.items() if value is not None]
        rows.append((own.version, dt.datetime(2000, 1, 1 + trained_at), name == "champion", found))
    measured = spark.createDataFrame(rows, "model_version string, trained_at timestamp_ntz, promoted boolean, metrics array<struct<name string, value double>>")
    _, changes = sup.metric_changes(measured)
    advice = sup.promotion_review(measured).select("model_version", "recommendation")
    return changes.join(advice, "model_version").select(
        F.col("name").alias("metric"), "champion_version", F.col("model_version").alias("challenger_version"),
        F.lit(scores.count()).cast("bigint").alias("customers"), F.col("old").alias("champion_value"), F.col("new").alias("challenger_value"),
        "delta", "improved", "recommendation",
    )


def clv_training_run(spark: SparkSession, tables_dir: str, holdout: bool = True, boosted: bool = True) -> DataFrame:
    """The whole training flow, writing every output under one run folder.

    Ingest (landing table) -> clean -> calibration/holdout split -> RFM -> k-means segments ->
    BG/NBD and Gamma-Gamma fits -> fitted scores -> recommendations in priority order -> boosted
    models and metrics (saved run) -> comparison with the registered champion. Returns one row
    describing the run.

    Landing, segments, forecasts and boosted models need nothing of each other and run side by side.

    Boosted models are saved in the folder of ``spark.patronage.modelRegistry``, if it is set, and
    promoted if they improve on the champion; later sessions then score with them. Without
    ``boosted`` none are trained; without ``holdout`` all lines count as calibration lines.
    """
    out = run_folder(spark, "training_run")
    clean = clean_lines(spark, tables_dir)
    version, registry = (sup.new_version(), _registry(spark, f"{out}/model_registry")) if boosted else (None, None)

    def train() -> dict:
        return _train_both(spark, tables_dir, registry, version)[2] if boosted else {}

    def land() -> tuple[int, dict[str, int]]:
        landed = ingest_invoice_lines(spark, table_path(tables_dir, "invoice_lines"), f"{out}/landing").count()
        if not holdout:
            return landed, {"calibration": clean.count()}
        split = split_calibration_holdout(clean, CUTOFF, HOLDOUT_END)
        return landed, {r["period"]: r["n"] for r in split.groupBy("period").agg(F.count(F.lit(1)).alias("n")).collect()}

    def segment() -> int:
        rfm = feat.rfm_features(clean, CUTOFF, upto=CUTOFF)
        seg.kmeans_segments(rfm, k=None, n_init=10, seed=42).write.parquet(f"{out}/customer_segments")
        return spark.read.parquet(f"{out}/customer_segments").select("cluster").distinct().count()

    def forecast() -> tuple[btyd.BgNbdFit, btyd.GammaGammaFit, int]:
        summary = materialize(calibration_summary(clean))
        bg, gg = side_by_side(lambda fit: fit(summary), (btyd.fit_bgnbd, btyd.fit_gamma_gamma))
        btyd.score_customers(summary, bg.params, gg.params, HORIZON_DAYS, ANNUAL_DISCOUNT).write.parquet(f"{out}/clv_predictions")
        scores = spark.read.parquet(f"{out}/clv_predictions")
        recs = write_recommendations(dec.score_and_recommend(scores, table(spark, tables_dir, "action_playbook")), f"{out}/recommendations")
        return bg, gg, recs.count()

    # the longest first, as Spark serves the jobs in the order in which they come
    metrics, (landed, periods), clusters, (bg, gg, customers) = side_by_side(lambda step: step(), (train, land, segment, forecast))
    decision = None
    if boosted:
        history = with_own_runs(table(spark, tables_dir, "model_runs"), registered_runs(spark, registry))
        decision = sup.promotion_review(history).where(F.col("model_version") == version).first()
        if decision["recommendation"] == "promote_new_model":
            record_decision(spark, registry, version, True)
    row = (
        version, out, landed, periods.get("calibration", 0), periods.get("holdout", 0),
        clusters, bg.params.r, bg.params.alpha, bg.params.a, bg.params.b,
        gg.params.p, gg.params.q, gg.params.v, customers, metrics.get("clv_rmse"), metrics.get("churn_roc_auc"),
        None if decision is None else decision["champion_version"], None if decision is None else decision["recommendation"],
    )
    schema = (
        "model_version string, output_dir string, landed_lines bigint, calibration_lines bigint, "
        "holdout_lines bigint, segments bigint, bgnbd_r double, bgnbd_alpha double, bgnbd_a double, "
        "bgnbd_b double, gg_p double, gg_q double, gg_v double, customers bigint, clv_rmse double, "
        "churn_roc_auc double, champion_version string, recommendation string"
    )
    return spark.createDataFrame([row], schema)
