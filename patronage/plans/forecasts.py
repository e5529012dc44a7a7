"""Probabilistic CLV jobs: scoring with fixed parameters, fits, validation and diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.functions.btyd import BgNbdParams, GammaGammaParams, expected_purchases
from patronage.functions.time import ts_lit
from patronage.operators import btyd
from patronage.operators.evaluation import classification_metrics, regression_metrics
from patronage.operators import features as feat
from patronage.plans.cleaning import CLEAN_LINES_CTES
from patronage.plans.common import CUTOFF, FORECAST_END, HOLDOUT_END, clean_lines, sql_with, table
from patronage.plans.customers import CAL_HOLDOUT_CTES, purchase_summary_ctes
from patronage.session import run_folder, shared
from patronage.sources.tables import table_path

# Fixed scoring parameters in days (BG/NBD r, alpha, a, b; Gamma-Gamma p, q, v), the
# forecast horizon in days and the annual discount rate.
SCORING_BGNBD = BgNbdParams(r=2.0, alpha=400.0, a=0.8, b=2.5)
SCORING_GAMMA_GAMMA = GammaGammaParams(p=6.0, q=4.0, v=100000.0)
HORIZON_DAYS = 90
ANNUAL_DISCOUNT = 0.01
# Penalizers compared by holdout error when tuning BG/NBD.
PENALIZER_GRID = (0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0)


def _ey_sql(t: str, x: str = "x", tx: str = "tx", T: str = "T") -> str:
    """SQL: BG/NBD conditional expected purchases in ``t`` days at r 2, alpha 400, a 0.8, b 2.5,
    from the untransformed series 2F1(r+x, b+x; a+b+x-1; z) summed over 400 terms."""
    z = f"(({t}) / (400.0 + {T} + ({t})))"
    term = (
        f"exp(lgamma(2.0 + {x} + k) - lgamma(2.0 + {x}) + lgamma(2.5 + {x} + k) - lgamma(2.5 + {x})"
        f" - lgamma(2.3 + {x} + k) + lgamma(2.3 + {x}) - lgamma(k + 1) + k * ln({z}))"
    )
    series = f"list_sum(list_transform(range(0, 400), lambda k: {term}))"
    palive = f"(CASE WHEN {x} > 0 THEN 1.0 / (1.0 + 0.8 / (2.5 + {x} - 1) * exp((2.0 + {x}) * ln((400.0 + {T}) / (400.0 + {tx})))) ELSE 1.0 END)"
    return (
        f"(CASE WHEN ({t}) <= 0 THEN 0.0 ELSE {palive} * (2.3 + {x}) / (0.8 - 1.0) * "
        f"(1.0 - exp((2.0 + {x}) * ln((400.0 + {T}) / (400.0 + {T} + ({t})))) * {series}) END)"
    )


def _palive_sql(x: str = "x", tx: str = "tx", T: str = "T") -> str:
    return (
        f"(CASE WHEN {x} > 0 THEN 1.0 / (1.0 + 0.8 / (2.5 + {x} - 1) * "
        f"exp((2.0 + {x}) * ln((400.0 + {T}) / (400.0 + {tx})))) ELSE 1.0 END)"
    )


def _em_sql(x: str = "x", m: str = "m") -> str:
    return f"(CASE WHEN {x} > 0 AND {m} > 0 THEN 6.0 * (100000.0 + {x} * {m}) / (6.0 * {x} + 4.0 - 1.0) ELSE 0.0 END)"


# CTEs: fixed-parameter scores of the calibration customers (lines up to the cutoff midnight).
SCORED_CTES = CLEAN_LINES_CTES + (
    "cal_clean AS (SELECT * FROM clean WHERE invoice_date <= TIMESTAMP '2011-06-30 00:00:00')",
    *purchase_summary_ctes("cal_clean", "summary"),
    f"""btyd_scored AS (
  SELECT customer_id, frequency, recency, t, monetary_value,
         {_ey_sql('90.0', 'frequency', 'recency', 't')} AS predicted_purchases,
         {_em_sql('frequency', 'monetary_value')} AS predicted_monetary
  FROM summary)""",
    f"""scored_customers AS (
  SELECT *, round(predicted_purchases * predicted_monetary * power(0.99, 90.0 / 365.0), 6) AS clv,
         round(1.0 - {_palive_sql('frequency', 'recency', 't')}, 6) AS churn_probability
  FROM btyd_scored)""",
)

SCORED_CUSTOMERS_SQL = sql_with(*SCORED_CTES, "SELECT * FROM scored_customers")

DISCOUNTED_CLV_SQL = sql_with(
    *SCORED_CTES,
    f"""SELECT customer_id, predicted_monetary AS expected_value,
       predicted_monetary * ({_ey_sql('30.0', 'frequency', 'recency', 't')}) / 1.01
     + predicted_monetary * ({_ey_sql('60.0', 'frequency', 'recency', 't')} - {_ey_sql('30.0', 'frequency', 'recency', 't')}) / power(1.01, 2)
     + predicted_monetary * ({_ey_sql('90.0', 'frequency', 'recency', 't')} - {_ey_sql('60.0', 'frequency', 'recency', 't')}) / power(1.01, 3) AS clv_3m
FROM scored_customers WHERE monetary_value > 0""",
)

HOLDOUT_CALIBRATION_CURVE_SQL = sql_with(
    *CAL_HOLDOUT_CTES,
    f"""SELECT frequency_cal, count(*) AS customers, avg(frequency_holdout) AS mean_actual,
       avg({_ey_sql('duration_holdout', 'frequency_cal', 'recency_cal', 't_cal')}) AS mean_predicted
FROM cal_holdout GROUP BY frequency_cal""",
)

FREQUENCY_RECENCY_GRID_SQL = sql_with(
    *SCORED_CTES,
    "lim AS (SELECT CAST(max(t) AS BIGINT) AS tmax, CAST(max(frequency) AS BIGINT) AS xmax FROM scored_customers)",
    "grid AS (SELECT f.x AS frequency, r.y AS recency, lim.tmax FROM lim, range(0, lim.xmax + 1) f(x), range(0, lim.tmax + 1) r(y))",
    f"""SELECT frequency, recency,
       {_ey_sql('1.0', 'CAST(frequency AS DOUBLE)', 'CAST(recency AS DOUBLE)', 'CAST(tmax AS DOUBLE)')} AS expected_purchases,
       {_palive_sql('CAST(frequency AS DOUBLE)', 'CAST(recency AS DOUBLE)', 'CAST(tmax AS DOUBLE)')} AS p_alive
FROM grid""",
)

# CTEs: 90-day outcomes after the cutoff for the scored customers.
OUTCOME_CTES = SCORED_CTES + (
    """future AS (
  SELECT customer_id, sum(total_sales) AS spend, count(*) AS n FROM clean
  WHERE invoice_date > TIMESTAMP '2011-06-30 00:00:00' AND invoice_date <= TIMESTAMP '2011-09-28 00:00:00'
  GROUP BY customer_id)""",
    """outcomes AS (
  SELECT s.customer_id, s.clv, s.churn_probability, COALESCE(f.spend, 0.0) AS actual,
         CASE WHEN f.n IS NULL THEN 1 ELSE 0 END AS label
  FROM scored_customers s LEFT JOIN future f ON s.customer_id = f.customer_id)""",
)

CLV_FORECAST_EVALUATION_SQL = sql_with(
    *OUTCOME_CTES,
    "ev AS (SELECT greatest(clv, 0.0) AS p, actual AS a FROM outcomes)",
    """SELECT count(*) AS customers, avg(abs(p - a)) AS mae, sqrt(avg((p - a) * (p - a))) AS rmse,
       CASE WHEN sum((a - (SELECT avg(a) FROM ev)) * (a - (SELECT avg(a) FROM ev))) <> 0
            THEN 1 - sum((a - p) * (a - p)) / sum((a - (SELECT avg(a) FROM ev)) * (a - (SELECT avg(a) FROM ev))) END AS r2
FROM ev""",
)

CHURN_SCORE_EVALUATION_SQL = sql_with(
    *OUTCOME_CTES,
    "pos AS (SELECT churn_probability AS s FROM outcomes WHERE label = 1)",
    "neg AS (SELECT churn_probability AS s FROM outcomes WHERE label = 0)",
    """auc AS (
  SELECT CASE WHEN (SELECT count(*) FROM pos) > 0 AND (SELECT count(*) FROM neg) > 0 THEN
    (SELECT sum(CASE WHEN p.s > n.s THEN 1.0 WHEN p.s = n.s THEN 0.5 ELSE 0.0 END) FROM pos p, neg n)
    / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg)) END AS roc_auc)""",
    """thr AS (
  SELECT churn_probability AS s, sum(label) AS p_at FROM outcomes GROUP BY churn_probability)""",
    """ap AS (
  SELECT CASE WHEN (SELECT sum(label) FROM outcomes) > 0 AND (SELECT count(*) - sum(label) FROM outcomes) > 0 THEN
    sum(t.p_at / (SELECT sum(label) FROM outcomes)
        * (SELECT sum(label) FROM outcomes o WHERE o.churn_probability >= t.s)
        / (SELECT count(*) FROM outcomes o WHERE o.churn_probability >= t.s)) END AS average_precision
  FROM thr t)""",
    """cm AS (
  SELECT count(*) FILTER (WHERE churn_probability >= 0.5 AND label = 1) AS tp,
         count(*) FILTER (WHERE churn_probability >= 0.5) AS pp, sum(label) AS p FROM outcomes)""",
    """SELECT (SELECT count(*) FROM outcomes) AS customers, roc_auc, average_precision,
       CASE WHEN pp > 0 THEN tp / pp ELSE 0.0 END AS precision,
       CASE WHEN p > 0 THEN tp / p ELSE 0.0 END AS recall,
       CASE WHEN pp > 0 AND p > 0 AND tp > 0 THEN 2.0 * (tp / pp) * (tp / p) / ((tp / pp) + (tp / p)) ELSE 0.0 END AS f1
FROM auc, ap, cm""",
)


def calibration_summary(clean: DataFrame, cutoff=CUTOFF) -> DataFrame:
    """Purchase summary over lines up to the cutoff (midnight); the end is the latest day there."""
    return feat.purchase_summary(clean.where(F.col("invoice_date") <= ts_lit(cutoff)))


def scored(clean: DataFrame) -> DataFrame:
    """Calibration customers scored with the fixed parameters."""
    return btyd.score_customers(calibration_summary(clean), SCORING_BGNBD, SCORING_GAMMA_GAMMA, HORIZON_DAYS,
                                ANNUAL_DISCOUNT)


def scored_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed-parameter scores of the calibration customers (materialized once per session)."""
    return shared(spark, "scored_customers", [table_path(tables_dir, "invoice_lines")],
                  lambda: scored(clean_lines(spark, tables_dir)))


def discounted_clv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-by-month discounted three-month CLV of repeat buyers (fixed parameters)."""
    summary = calibration_summary(clean_lines(spark, tables_dir))
    return btyd.discounted_clv(summary, SCORING_BGNBD, SCORING_GAMMA_GAMMA, months=3, monthly_rate=0.01)


def fit_bgnbd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """BG/NBD parameters fitted to the calibration summary (penalizer 0, retry ladder)."""
    fit = btyd.fit_bgnbd(calibration_summary(clean_lines(spark, tables_dir)), penalizer=0.0)
    p = fit.params
    return spark.createDataFrame(
        [(p.r, p.alpha, p.a, p.b, fit.penalizer, fit.neg_log_likelihood)],
        "r double, alpha double, a double, b double, penalizer double, neg_log_likelihood double",
    )


def fit_gamma_gamma(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gamma-Gamma spend parameters fitted to repeat buyers with positive spend."""
    fit = btyd.fit_gamma_gamma(calibration_summary(clean_lines(spark, tables_dir)), penalizer=0.0)
    p = fit.params
    return spark.createDataFrame(
        [(p.p, p.q, p.v, fit.penalizer, fit.neg_log_likelihood, fit.customers)],
        "p double, q double, v double, penalizer double, neg_log_likelihood double, customers bigint",
    )


def _cal_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.calibration_holdout_summary(clean_lines(spark, tables_dir), CUTOFF, HOLDOUT_END)


def holdout_errors(cal_holdout: DataFrame, params: BgNbdParams) -> DataFrame:
    """One row: customers, RMSE, MAE, mean actual and mean predicted holdout purchase days."""
    x, tx, T, d = (F.col(c).cast("double") for c in ("frequency_cal", "recency_cal", "t_cal", "duration_holdout"))
    pred = cal_holdout.select(
        expected_purchases(x, tx, T, d, params).alias("_p"), F.col("frequency_holdout").alias("_a")
    )
    err = F.col("_p") - F.col("_a")
    return pred.agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg("_a").alias("mean_actual"),
        F.avg("_p").alias("mean_predicted"),
    )


def validate_bgnbd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout error of a BG/NBD fit on the calibration period."""
    ch = _cal_holdout(spark, tables_dir)
    fit = btyd.fit_bgnbd(ch, 0.0, x="frequency_cal", t_x="recency_cal", T="t_cal")
    return holdout_errors(ch, fit.params)


def tune_penalizer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout RMSE per penalizer (no retry ladder); the smallest RMSE is marked best."""
    ch = _cal_holdout(spark, tables_dir).persist()
    rows = []
    try:
        fits = btyd.fit_bgnbd_grid(ch, PENALIZER_GRID, x="frequency_cal", t_x="recency_cal", T="t_cal")
        for lam in PENALIZER_GRID:
            fit = fits.get(lam)
            rmse = holdout_errors(ch, fit.params).first()["rmse"] if fit is not None else None
            rows.append((float(lam), None if rmse is None else float(rmse)))
    finally:
        ch.unpersist()
    grid = spark.createDataFrame(rows, "penalizer double, rmse double")
    # eight rows
    w = Window.orderBy(F.col("rmse").asc_nulls_last(), F.col("penalizer").asc())
    return grid.select(
        "penalizer", "rmse", ((F.row_number().over(w) == 1) & F.col("rmse").isNotNull()).alias("best")
    )


def holdout_calibration_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean actual against predicted holdout purchase days per calibration frequency."""
    ch = _cal_holdout(spark, tables_dir)
    x, tx, T, d = (F.col(c).cast("double") for c in ("frequency_cal", "recency_cal", "t_cal", "duration_holdout"))
    pred = ch.withColumn("_p", expected_purchases(x, tx, T, d, SCORING_BGNBD))
    return pred.groupBy("frequency_cal").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.avg("frequency_holdout").alias("mean_actual"),
        F.avg("_p").alias("mean_predicted"),
    )


def frequency_recency_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-day expected purchases and P(alive) over the whole frequency-by-recency grid."""
    return btyd.frequency_recency_grid(scored_customers(spark, tables_dir), SCORING_BGNBD, 1.0)


def repeat_frequency_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed against BG/NBD-expected customers per repeat count, 7+ pooled."""
    return btyd.repeat_frequency_fit(scored_customers(spark, tables_dir), SCORING_BGNBD, 7)


def outcomes(clean: DataFrame, scores: DataFrame, start=CUTOFF, end=FORECAST_END) -> DataFrame:
    """Scored customers with their actual spend and churn label over (start, end]."""
    ts = F.col("invoice_date")
    fut = clean.where((ts > ts_lit(start)) & (ts <= ts_lit(end))).groupBy("customer_id").agg(
        F.sum("total_sales").alias("_spend"), F.count(F.lit(1)).alias("_n")
    )
    out = scores.select("customer_id", "clv", "churn_probability").join(fut, "customer_id", "left")
    return out.select(
        "customer_id", "clv", "churn_probability", F.coalesce("_spend", F.lit(0.0)).alias("actual"),
        F.when(F.col("_n").isNull(), F.lit(1)).otherwise(F.lit(0)).alias("label"),
    )


def clv_forecast_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAE, RMSE and R squared of the 90-day CLV forecast against actual spend."""
    clean = clean_lines(spark, tables_dir)
    out = outcomes(clean, scored_customers(spark, tables_dir)).withColumn("_pred", F.greatest(F.col("clv"), F.lit(0.0)))
    return regression_metrics(out, "_pred", "actual")


def churn_score_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC AUC, average precision and thresholded scores of churn probability against real churn."""
    clean = clean_lines(spark, tables_dir)
    return classification_metrics(outcomes(clean, scored_customers(spark, tables_dir)), "churn_probability", "label",
                                  0.5)


def score_submitted(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Score caller-supplied summaries (distinct entries) with the fixed parameters.

    Returns (scores, quarantine): entries lacking a field or with x < 0, t_x < 0, t_x > T or
    m < 0 go to the quarantine table with a reason instead of being scored.
    """
    entries = requests.dropDuplicates(["entry_id"])
    x, tx, T, m = (F.col(c) for c in ("frequency", "recency", "customer_age", "monetary_value"))
    reason = (
        F.when(x.isNull() | tx.isNull() | T.isNull() | m.isNull(), F.lit("missing_field"))
        .when(x < 0, F.lit("negative_frequency"))
        .when(tx < 0, F.lit("negative_recency"))
        .when(tx > T, F.lit("recency_after_age"))
        .when(m < 0, F.lit("negative_monetary_value"))
    )
    tagged = entries.withColumn("reason", reason)
    quarantine = tagged.where(F.col("reason").isNotNull())
    valid = tagged.where(F.col("reason").isNull()).select(
        "entry_id", "customer_id", x.cast("double").alias("x"), tx.cast("double").alias("tx"),
        T.cast("double").alias("T"), m.cast("double").alias("m"),
    )
    scores = btyd.score_customers(valid, SCORING_BGNBD, SCORING_GAMMA_GAMMA, HORIZON_DAYS, ANNUAL_DISCOUNT,
                                  round_digits=None, x="x", t_x="tx", T="T", m="m")
    return scores.select("entry_id", "customer_id", "predicted_purchases", "predicted_monetary", "clv",
                         "churn_probability"), quarantine


def score_submitted_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores valid entries; invalid ones are written to a quarantine table with a reason."""
    scores, quarantine = score_submitted(table(spark, tables_dir, "score_requests"))
    quarantine.write.mode("errorifexists").parquet(run_folder(spark, "score_requests_quarantine"))
    return scores


SCORE_SUBMITTED_CUSTOMERS_SQL = f"""WITH e AS (
  SELECT DISTINCT ON (entry_id) entry_id, customer_id, CAST(frequency AS DOUBLE) AS x,
         CAST(recency AS DOUBLE) AS tx, customer_age AS T, monetary_value AS m
  FROM score_requests ORDER BY entry_id)
SELECT entry_id, customer_id, {_ey_sql('90.0')} AS predicted_purchases, {_em_sql()} AS predicted_monetary,
       {_ey_sql('90.0')} * {_em_sql()} * power(0.99, 90.0 / 365.0) AS clv, 1.0 - {_palive_sql()} AS churn_probability
FROM e
WHERE x IS NOT NULL AND tx IS NOT NULL AND T IS NOT NULL AND m IS NOT NULL
  AND x >= 0 AND tx >= 0 AND tx <= T AND m >= 0"""

