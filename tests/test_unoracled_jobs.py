"""Jobs without reference SQL: approximations within their bounds, planted clusters found,
the elbow rule, and held-out quality of the boosted models on the real tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronage.operators import decisioning as dec
from patronage.operators import profiling as prof
from patronage.operators import segmentation as seg
from patronage.plans import common, forecasts, models


def test_approximate_country_counts_within_bounds(spark, sf_dir):
    clean = common.clean_lines(spark, sf_dir)
    exact = {r.country: r.n for r in clean.groupBy("country").agg(F.count_distinct("customer_id").alias("n")).collect()}
    approx = {r.country: r.customers for r in prof.approx_customers_by_country(clean).collect()}
    assert approx.keys() == exact.keys()
    for c, n in exact.items():
        assert abs(approx[c] - n) <= (5 if n < 100 else 0.05 * n)


def test_approximate_band_edges_within_rank_error(spark, sf_dir):
    scored = forecasts.scored_customers(spark, sf_dir)
    xs = np.sort(np.array([r.clv or 0.0 for r in scored.select("clv").collect()]))
    n = len(xs)
    edges = sorted((r.q, r.edge) for r in dec.approx_band_edges(scored).collect())
    assert [q for q, _ in edges] == [0.2, 0.4, 0.6, 0.8]
    assert all(a[1] <= b[1] for a, b in zip(edges, edges[1:]))
    for q, e in edges:
        lo, hi = np.quantile(xs, max(q - 0.01, 0)), np.quantile(xs, min(q + 0.01, 1))
        assert lo - 1e-9 <= e <= hi + 1e-9


def _blobs(spark, seed=3):
    rng = np.random.default_rng(seed)
    centers = [(0, 0, 0), (6, 6, 0), (0, 6, 6), (6, 0, 6)]
    rows = []
    for k, c in enumerate(centers):
        for i in range(150):
            p = rng.normal(c, 0.5)
            rows.append((f"{k}-{i}", k, *map(float, p)))
    df = spark.createDataFrame(rows, "customer_id string, truth int, a double, b double, c double")
    return seg.assemble(df, ["a", "b", "c"])


def test_kmeans_finds_planted_clusters_and_sweep_elbow(spark):
    X = _blobs(spark)
    model = seg.best_of_kmeans(X, 4, [42, 43, 44])
    labels = model.transform(X).select("truth", "cluster").distinct().collect()
    assert len(labels) == 4 and len({r.cluster for r in labels}) == 4  # one cluster per blob
    sweep = seg.kmeans_sweep(X, ks=range(2, 8))
    by_k = {r.k: r for r in sweep.collect()}
    assert by_k[4].inertia < 0.2 * by_k[3].inertia
    assert max(by_k.values(), key=lambda r: r.silhouette).k == 4


def test_choose_k_takes_smallest_second_difference_capped(spark):
    inertias = [100.0, 60.0, 40.0, 35.0, 33.0, 32.0, 31.5, 31.2, 31.0]
    sweep = spark.createDataFrame([(k, v, None) for k, v in zip(range(2, 11), inertias)],
                                  "k int, inertia double, silhouette double")
    d2 = [inertias[i + 2] - 2 * inertias[i + 1] + inertias[i] for i in range(7)]
    want = min(int(np.argmin(d2)) + 2, 5)
    got = seg.choose_k(sweep, cap=5).first()
    assert got.k == want and got.elbow_k == int(np.argmin(d2)) + 2


def test_persona_names_follow_centroids(spark):
    rows = []
    for i in range(40):
        rows.append((f"c{i}", 5, 90, 9000.0, 4, 4, 4))   # champions: recent, frequent, big spend
        rows.append((f"l{i}", 20, 40, 3000.0, 3, 3, 3))
        rows.append((f"r{i}", 3, 2, 50.0, 4, 1, 1))      # recent but small
        rows.append((f"d{i}", 100, 2, 40.0, 1, 1, 1))    # dormant
    df = spark.createDataFrame(rows, "customer_id string, recency long, frequency long, monetary double, "
                                     "r_score int, f_score int, m_score int")
    df = df.withColumn("rfm_score", F.concat_ws("", "r_score", "f_score", "m_score"))
    got = {r.customer_id[0]: r.persona for r in seg.persona_segments(df, k=4, seed=42).collect()}
    assert got == {"c": "Champion", "l": "Loyal", "r": "Recent", "d": "Dormant"}


def test_tuned_penalizer_marks_exactly_one_best(spark, sf_dir):
    rows = forecasts.tune_penalizer(spark, sf_dir).collect()
    assert [r.penalizer for r in sorted(rows, key=lambda r: r.penalizer)] == pytest.approx(list(forecasts.PENALIZER_GRID))
    best = [r for r in rows if r.best]
    assert len(best) == 1 and best[0].rmse == min(r.rmse for r in rows if r.rmse is not None)


def test_one_dimensional_scores_are_ordered(spark):
    rng = np.random.default_rng(9)
    rows = []
    for k, (rec, freq, mon) in enumerate([(5, 50, 5000.0), (30, 20, 1500.0), (80, 8, 400.0), (200, 2, 50.0)]):
        for i in range(60):
            rows.append((f"{k}-{i}", int(rec + rng.integers(0, 3)), int(freq + rng.integers(0, 3)), mon + float(rng.normal(0, 5))))
    df = spark.createDataFrame(rows, "customer_id string, recency long, frequency long, monetary double")
    got = {r.customer_id.split("-")[0]: r.rfm_score for r in seg.rfm_kmeans_scores(df, k=4, seed=0).collect()}
    assert got == {"0": "444", "1": "333", "2": "222", "3": "111"}


def test_champion_scoring_covers_active_customers(spark, tiny_dir):
    from patronage.operators import features as feat

    out = models.gbt_scoring(spark, tiny_dir)
    champ = models.load_champion(spark, tiny_dir).first()
    active = feat.snapshot_features(common.clean_lines(spark, tiny_dir), "2011-06-30", int(champ.feature_window_days))
    assert out.count() == active.count() == out.select("customer_id").distinct().count()
    assert out.where(~F.col("churn_probability").between(0, 1) | (F.col("predicted_clv_90d") < 0)).count() == 0
