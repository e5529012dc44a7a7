"""Boosted models on planted signal, the run registry, champion choice and promotion rules."""

import datetime as dt

import numpy as np
import pytest

from patronage import session
from patronage.operators import features as feat
from patronage.operators import segmentation as seg


def _planted(spark, n=600, seed=1):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        f = {c: float(rng.normal()) for c in feat.FEATURE_COLUMNS}
        clv = 100.0 * max(f["spend_last_90d"], 0.0) + 10.0 * rng.normal()
        churn = int(f["recency"] + 0.3 * rng.normal() > 0.3)
        rows.append((str(i), *f.values(), clv, churn))
    schema = "customer_id string, " + ", ".join(f"{c} double" for c in feat.FEATURE_COLUMNS) + ", clv_90d double, churn_90d int"
    return spark.createDataFrame(rows, schema)


def test_out_of_time_targets_never_pass_the_validation_date(spark):
    rows = [("c", "i1", "A", "x", 1, 10.0, dt.datetime(2011, 3, 1), "UK", 10.0),
            ("c", "i2", "A", "x", 1, 20.0, dt.datetime(2011, 6, 30), "UK", 20.0),
            ("c", "i3", "A", "x", 1, 40.0, dt.datetime(2011, 7, 1), "UK", 40.0)]
    clean = spark.createDataFrame(rows, "customer_id string, invoice_no string, stock_code string, description string, "
                                        "quantity bigint, unit_price double, invoice_date timestamp_ntz, country string, "
                                        "total_sales double")
    sets = {r.split: r for r in feat.out_of_time_sets(clean, "2011-06-30", 90).collect()}
    assert sets["train"].clv_90d == 20.0 and sets["validation"].clv_90d == 40.0
    with pytest.raises(ValueError):
        feat.snapshot_targets(clean, "2011-06-30", -1)


def test_outcomes_read_the_lines_once_for_all_snapshots(spark):
    rows = [("c", "i1", "A", 1, dt.datetime(2011, 3, 1), 10.0), ("c", "i2", "A", 1, dt.datetime(2011, 5, 2), 20.0),
            ("c", "i3", "A", 1, dt.datetime(2011, 6, 1), 40.0), ("d", "i4", "A", 1, dt.datetime(2011, 3, 1), 5.0)]
    clean = spark.createDataFrame(rows, "customer_id string, invoice_no string, stock_code string, quantity bigint, invoice_date timestamp_ntz, total_sales double")
    sets = feat.out_of_time_sets(clean, "2011-05-03", 90, 60, training_snapshot="2011-03-05")
    found = {(r.split, r.customer_id): (r.frequency, r.future_purchases, r.clv_90d, r.churn_90d) for r in sets.collect()}
    assert found == {("train", "c"): (1, 1, 20.0, 0), ("train", "d"): (1, 0, 0.0, 1),
                     ("validation", "c"): (2, 1, 40.0, 0), ("validation", "d"): (1, 0, 0.0, 1)}
    reads = sets._jdf.queryExecution().optimizedPlan().collectLeaves().size()
    assert reads == 4  # invoices, products, first purchases and outcomes


def test_kmeans_fits_read_spread_rows_that_are_not_cached_twice(spark, monkeypatch):
    monkeypatch.setattr(session, "FEWEST_ROWS", 20)
    fit, seen = seg.kmeans_fit, []
    monkeypatch.setattr(seg, "kmeans_fit", lambda X, *args: seen.append((X.rdd.getNumPartitions(), X.storageLevel.useMemory)) or fit(X, *args))
    X = seg.assemble(spark.range(0, 60, 1, 1), ["id"])
    sweep = seg.kmeans_sweep(X, (3, 2)).collect()
    best = seg.best_of_kmeans(X, 2, [1, 2])
    assert seen == [(3, False)] * 4
    assert [r.k for r in sweep] == [3, 2] and best.summary.trainingCost == pytest.approx(2 * sum((i - 14.5) ** 2 for i in range(30)))
