"""BG/NBD and Gamma-Gamma: published values, brute-force likelihood, parameter recovery."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronage.functions.btyd import (
    BgNbdParams,
    GammaGammaParams,
    expected_purchases,
    p_alive,
    repeat_count_probabilities,
)
from patronage.operators import btyd

CDNOW = BgNbdParams(r=0.243, alpha=4.414, a=0.793, b=2.426)


def test_published_cdnow_example(spark):
    df = spark.createDataFrame([(2.0, 30.43, 38.86)], "x double, tx double, T double")
    x, tx, T = F.col("x"), F.col("tx"), F.col("T")
    row = df.select(expected_purchases(x, tx, T, 39.0, CDNOW).alias("e"), p_alive(x, tx, T, CDNOW).alias("p")).first()
    assert row.e == pytest.approx(1.2260, abs=5e-4)
    assert row.p == pytest.approx(0.7266, abs=5e-4)


def test_repeat_count_probabilities_sum_to_one(spark):
    df = spark.createDataFrame([(20.0,), (300.0,)], "T double")
    prm = BgNbdParams(2.0, 400.0, 0.8, 2.5)
    rows = df.select(repeat_count_probabilities(F.col("T"), prm, 60).alias("p")).collect()
    for r in rows:
        assert len(r.p) == 61 and r.p[-1] == pytest.approx(0.0, abs=1e-6)
        assert all(v >= 0 for v in r.p[:-1])
    # x = 0 against the closed form: beta1 NB(0), no tail term
    t0 = rows[0].p[0]
    assert t0 == pytest.approx((400 / 420) ** 2.0, rel=1e-12)
    # the mean repeat count equals the expected purchases of a new customer over (0, T]
    zero = F.lit(0.0)
    ey = df.select(expected_purchases(zero, zero, zero, F.col("T"), prm).alias("e")).collect()
    for r, e in zip(rows, ey):
        assert sum(i * v for i, v in enumerate(r.p[:-1])) == pytest.approx(e.e, rel=1e-8)


def _purchases_by_series(x, ratio, prm):
    """Expected purchases of an active customer, from as many series terms as it takes."""
    z = ratio / (1 + ratio)
    A, B, C = prm.a + prm.b - prm.r - 1, prm.a - 1, prm.a + prm.b + x - 1
    k = np.arange(int(40 / -math.log(z)) + 10)
    series = 1 + np.cumprod((A + k) * (B + k) / ((C + k) * (k + 1)) * z).sum()
    return C / (prm.a - 1) * (1 - (1 - z) ** (prm.a - 1) * series)


@pytest.mark.parametrize("prm", [CDNOW, BgNbdParams(2.0, 400.0, 0.8, 2.5), BgNbdParams(0.3, 5.0, 0.06, 0.4), BgNbdParams(1.5, 90.0, 12.0, 40.0)])
def test_long_horizons_equal_the_whole_series(spark, prm):
    cases = [(float(x), ratio) for x in (0, 1, 7, 300, 20_000) for ratio in (18.9, 19.1, 80.0, 900.0, 2e4)]
    df = spark.createDataFrame(cases, "x double, ratio double")
    age = F.lit(50.0)
    # A customer whose last purchase is as recent as can be, so that the chance of being active is known.
    t = F.col("ratio") * (age + prm.alpha)
    rows = df.select((expected_purchases(F.col("x"), age, age, t, prm) / p_alive(F.col("x"), age, age, prm)).alias("e")).collect()
    for (x, ratio), row in zip(cases, rows):
        assert row.e == pytest.approx(_purchases_by_series(x, ratio, prm), rel=1e-7), (x, ratio)


def test_expected_purchases_keep_growing_over_any_horizon(spark):
    df = spark.createDataFrame([(10.0**k,) for k in range(1, 13)], "t double")
    one = F.lit(1.0)
    got = [r.e for r in df.select(expected_purchases(one, one, one, F.col("t"), CDNOW).alias("e")).collect()]
    assert all(0 < a < b < math.inf for a, b in zip(got, got[1:]))


def _simulate_bgnbd(n, prm, seed):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        lam = rng.gamma(prm.r, 1.0 / prm.alpha)
        p = rng.beta(prm.a, prm.b)
        T = float(rng.integers(60, 400))
        t, x, tx = 0.0, 0, 0.0
        while True:
            t += rng.exponential(1.0 / lam)
            if t > T:
                break
            x, tx = x + 1, t
            if rng.random() < p:
                break
        rows.append((str(i), float(x), float(tx), T))
    return rows


def _brute_force_nll(rows, prm):
    r, alpha, a, b = prm.r, prm.alpha, prm.a, prm.b
    tot = 0.0
    for _, x, tx, T in rows:
        a1 = math.lgamma(r + x) - math.lgamma(r) + r * math.log(alpha)
        a2 = math.lgamma(a + b) + math.lgamma(b + x) - math.lgamma(b) - math.lgamma(a + b + x)
        a3 = -(r + x) * math.log(alpha + T)
        a4 = math.log(a) - math.log(b + x - 1) - (r + x) * math.log(alpha + tx) if x > 0 else -math.inf
        tot += a1 + a2 + max(a3, a4) + math.log(math.exp(a3 - max(a3, a4)) + math.exp(a4 - max(a3, a4)))
    return -tot / len(rows)


def test_bgnbd_likelihood_matches_brute_force(spark):
    rows = _simulate_bgnbd(300, BgNbdParams(0.7, 30.0, 0.9, 2.0), 3)
    df = spark.createDataFrame(rows, "customer_id string, frequency double, recency double, t double")
    prm = BgNbdParams(0.5, 25.0, 1.2, 3.0)
    assert btyd.bgnbd_neg_log_likelihood(df, prm) == pytest.approx(_brute_force_nll(rows, prm), rel=1e-10)


def test_bgnbd_fit_recovers_parameters(spark):
    true = BgNbdParams(0.6, 20.0, 0.8, 3.0)
    rows = _simulate_bgnbd(4000, true, 11)
    df = spark.createDataFrame(rows, "customer_id string, frequency double, recency double, t double")
    fit = btyd.fit_bgnbd(df)
    assert fit.penalizer == 0.0
    assert fit.params.r == pytest.approx(true.r, rel=0.3)
    assert fit.params.alpha == pytest.approx(true.alpha, rel=0.35)
    assert fit.params.a == pytest.approx(true.a, rel=0.4)
    assert fit.params.b == pytest.approx(true.b, rel=0.5)
    # it is the optimum: the true parameters and nearby points are no better
    best = btyd.bgnbd_neg_log_likelihood(df, fit.params)
    assert best <= btyd.bgnbd_neg_log_likelihood(df, true) + 1e-12
    for k in ("r", "alpha", "a", "b"):
        moved = BgNbdParams(**{**fit.params.__dict__, k: getattr(fit.params, k) * 1.01})
        assert best <= btyd.bgnbd_neg_log_likelihood(df, moved)


def test_gamma_gamma_fit_recovers_parameters(spark):
    rng = np.random.default_rng(5)
    p, q, v = 6.0, 4.0, 15.0
    rows = []
    for i in range(4000):
        nu = rng.gamma(q, 1.0 / v)
        x = int(rng.integers(1, 8))
        m = float(np.mean(rng.gamma(p, 1.0 / nu, size=x)))
        rows.append((str(i), float(x), m))
    df = spark.createDataFrame(rows, "customer_id string, frequency double, monetary_value double")
    fit = btyd.fit_gamma_gamma(df)
    assert fit.customers == 4000
    assert fit.params.p == pytest.approx(p, rel=0.25)
    assert fit.params.q == pytest.approx(q, rel=0.3)
    assert fit.params.v == pytest.approx(v, rel=0.35)


def test_score_honours_zero_discount_and_one_time_buyers(spark):
    df = spark.createDataFrame([("a", 0.0, 0.0, 50.0, 0.0), ("b", 3.0, 40.0, 50.0, 20.0)],
                               "customer_id string, frequency double, recency double, t double, monetary_value double")
    prm, gg = BgNbdParams(2.0, 400.0, 0.8, 2.5), GammaGammaParams(6.0, 4.0, 100000.0)
    s0 = {r.customer_id: r for r in btyd.score_customers(df, prm, gg, 90, 0.0, round_digits=None).collect()}
    s1 = {r.customer_id: r for r in btyd.score_customers(df, prm, gg, 90, 0.01, round_digits=None).collect()}
    assert s0["a"].clv == 0.0 and s0["a"].churn_probability == 0.0
    assert s0["b"].clv == pytest.approx(s0["b"].predicted_purchases * s0["b"].predicted_monetary)
    assert s1["b"].clv == pytest.approx(s0["b"].clv * 0.99 ** (90 / 365))


def test_fits_without_a_finite_optimum_are_tried_with_larger_penalizers(spark):
    rng = np.random.default_rng(5)
    regular = []  # made-up customers who all buy every ten days until they leave: no spread of rates, so r grows without end
    for left in rng.beta(1.0, 3.0, 600):
        age = int(rng.integers(60, 300))
        days = min(int(rng.geometric(max(left, 1e-3))), age // 10)
        regular.append((days, 10.0 * days, float(age), 20.0))
    table = spark.createDataFrame(regular, "frequency int, recency double, t double, monetary_value double")
    fit = btyd.fit_bgnbd(table)
    assert fit.penalizer == 0.001 and fit.params.r < 1000
    spend = btyd.fit_gamma_gamma(table)  # all spend the same: no finite spread fits best
    assert spend.penalizer > 0
    once = spark.createDataFrame([(0, 0.0, float(50 + i)) for i in range(300)], "frequency int, recency double, t double")
    with pytest.raises(btyd.FitError):
        btyd.fit_bgnbd(once, retry=[0.01])
