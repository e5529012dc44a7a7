"""BG/NBD and Gamma-Gamma closed forms as Spark column expressions.

Formulas follow Fader, Hardie and Lee (2005), "Counting Your Customers the Easy Way", and
Fader and Hardie (2013), "The Gamma-Gamma Model of Monetary Value". ``x`` is the number of
repeat purchases, ``t_x`` the time of the last purchase, ``T`` the customer's age; all times in
the same unit as ``alpha``. Parameters are Python floats or columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

LONGEST_SERIES_Z = 0.95  # up to here the series needs at most some 700 terms


@dataclass(frozen=True)
class BgNbdParams:
    r: float
    alpha: float
    a: float
    b: float


@dataclass(frozen=True)
class GammaGammaParams:
    p: float
    q: float
    v: float


def _c(v) -> Column:
    return v if isinstance(v, Column) else F.lit(float(v))


def p_alive(x: Column, t_x: Column, T: Column, prm: BgNbdParams) -> Column:
    """Probability the customer is still active; 1 for customers with no repeat purchase."""
    r, alpha, a, b = (_c(prm.r), _c(prm.alpha), _c(prm.a), _c(prm.b))
    log_ratio = (
        F.log(a)
        - F.log(b + x - F.lit(1.0))
        + (r + x) * (F.log(alpha + T) - F.log(alpha + t_x))
    )
    return F.when(x > 0, F.lit(1.0) / (F.lit(1.0) + F.exp(log_ratio))).otherwise(F.lit(1.0))


def hyp2f1(A: Column, B: Column, C: Column, z: Column) -> Column:
    """Gauss hypergeometric series 2F1(A, B; C; z) for 0 <= z < 1, summed JVM-side.

    The number of terms comes from ``z`` (about ln(1e-16) / ln z), so short horizons need few.
    """
    n_terms = F.when(z <= 0, F.lit(1)).otherwise(F.greatest(F.ceil(F.lit(-36.9) / F.log(z)) + F.lit(8), F.lit(8))).cast("int")
    init = F.struct(F.lit(1.0).alias("t"), F.lit(1.0).alias("s"))

    def step(acc, k):
        kk = k.cast("double")
        t = acc["t"] * (A + kk - 1) * (B + kk - 1) / ((C + kk - 1) * kk) * z
        return F.struct(t.alias("t"), (acc["s"] + t).alias("s"))

    return F.aggregate(F.sequence(F.lit(1), n_terms), init, step, lambda acc: acc["s"])


def _long_run_purchases(x: Column, ratio: Column, r: Column, a: Column, b: Column) -> Column:
    """Expected purchases of an active customer in a time of ``ratio`` times (alpha + T).

    The mean of (1 - (1 + p ratio)^-(r+x)) / p over the customer's dropout chance p ~ Beta(a, b+x). With
    p = 1 / (1 + e^-u) the integrand fades at both ends of u, where the trapezoidal rule converges
    exponentially. The number of points grows with the logarithm of ``ratio``, and the distribution is
    normalized by the same points.
    """
    c = b + x
    low = F.lit(-30.0) / a - F.log1p(ratio * (r + x)) - F.log1p(c / a)
    high = F.lit(30.0) / c + F.log1p(a / c)
    width = F.least(F.lit(0.25), F.lit(0.7) * F.sqrt(F.lit(1.0) / a + F.lit(1.0) / c))
    peak = a * F.log1p(c / a) + c * F.log1p(a / c)  # keeps the weights of long histories from vanishing

    def step(acc, k):
        u = low + k * width
        log_p = F.least(u, F.lit(0.0)) - F.log1p(F.exp(-F.abs(u)))
        weight = F.exp(peak + a * log_p + c * (log_p - u))
        log_q = F.greatest(log_p, F.lit(-500.0))  # smaller chances change nothing but would underflow
        bought = -F.expm1(-(r + x) * F.log1p(F.exp(log_q) * ratio)) * F.exp(-log_q)
        return F.struct((acc["n"] + weight * bought).alias("n"), (acc["d"] + weight).alias("d"))

    points = F.sequence(F.lit(0), F.ceil((high - low) / width).cast("int"))
    return F.aggregate(points, F.struct(F.lit(0.0).alias("n"), F.lit(0.0).alias("d")), step, lambda acc: acc["n"] / acc["d"])


def expected_purchases(x: Column, t_x: Column, T: Column, t, prm: BgNbdParams) -> Column:
    """Conditional expected number of purchases in the next ``t`` time units.

    Uses Euler's transformation of the hypergeometric term, whose series terms stay bounded
    for large ``x``: E = P(alive) * (a+b+x-1)/(a-1) * [1 - (1-z)^(a-1) 2F1(a+b-1-r, a-1; a+b+x-1; z)]
    with z = t / (alpha + T + t). Horizons of over 19 times alpha + T, where the series gets long, are
    integrated instead.
    """
    r, alpha, a, b = (_c(prm.r), _c(prm.alpha), _c(prm.a), _c(prm.b))
    t = _c(t)
    if not isinstance(prm.a, Column) and abs(float(prm.a) - 1.0) < 1e-9:
        a = F.lit(1.0 + 1e-9)  # removable singularity at a = 1
    z = t / (alpha + T + t)
    series = hyp2f1(a + b - r - F.lit(1.0), a - F.lit(1.0), a + b + x - F.lit(1.0), z)
    bracket = F.lit(1.0) - F.pow(F.lit(1.0) - z, a - F.lit(1.0)) * series
    value = (a + b + x - F.lit(1.0)) / (a - F.lit(1.0)) * bracket
    value = F.when(z <= LONGEST_SERIES_Z, value).otherwise(_long_run_purchases(x, t / (alpha + T), r, a, b))
    return F.when(t <= 0, F.lit(0.0)).otherwise(p_alive(x, t_x, T, prm) * value)


def expected_order_value(x: Column, m: Column, prm: GammaGammaParams) -> Column:
    """Gamma-Gamma posterior mean spend per purchase; 0 unless x > 0 and m > 0."""
    p, q, v = (_c(prm.p), _c(prm.q), _c(prm.v))
    value = p * (v + x * m) / (p * x + q - F.lit(1.0))
    return F.when((x > 0) & (m > 0), value).otherwise(F.lit(0.0))


def discount_factor(horizon_days: float, annual_rate: float) -> float:
    """(1 - rate)^(horizon / 365): the horizon discount applied to the CLV forecast."""
    return (1.0 - annual_rate) ** (horizon_days / 365.0)


def repeat_count_probabilities(T: Column, prm: BgNbdParams, max_x: int) -> Column:
    """[P(X(T) = 0), ..., P(X(T) = max_x - 1), P(X(T) >= max_x)]: repeat purchases in (0, T].

    P(X = x) = B(a, b+x)/B(a, b) NB(x) + 1{x>0} B(a+1, b+x-1)/B(a, b) [1 - sum_{j<x} NB(j)], with
    NB(j) = (r)_j / j! (alpha/(alpha+T))^r (T/(alpha+T))^j. All terms come from one running
    recurrence (JVM-side ``aggregate``): NB(x+1) = NB(x) (r+x)/(x+1) T/(alpha+T),
    B(a, b+x+1)/B(a, b) = B(a, b+x)/B(a, b) (b+x)/(a+b+x), and
    B(a+1, b+x-1)/B(a, b) = a B(a, b+x)/B(a, b) / (b+x-1).
    """
    r, alpha, a, b = (F.lit(float(v)) for v in (prm.r, prm.alpha, prm.a, prm.b))
    share = T / (alpha + T)
    init = F.struct(
        F.pow(alpha / (alpha + T), r).alias("nb"),
        F.lit(1.0).alias("b1"),
        F.lit(0.0).alias("cum"),
        F.array().cast("array<double>").alias("p"),
    )

    def step(acc, k):
        x = k.cast("double")
        p = acc["b1"] * acc["nb"] + F.when(
            x > 0, a * acc["b1"] / (b + x - F.lit(1.0)) * (F.lit(1.0) - acc["cum"])
        ).otherwise(F.lit(0.0))
        return F.struct(
            (acc["nb"] * (r + x) / (x + F.lit(1.0)) * share).alias("nb"),
            (acc["b1"] * (b + x) / (a + b + x)).alias("b1"),
            (acc["cum"] + acc["nb"]).alias("cum"),
            F.concat(acc["p"], F.array(p)).alias("p"),
        )

    probs = F.aggregate(F.sequence(F.lit(0), F.lit(max_x - 1)), init, step, lambda acc: acc["p"])
    return F.concat(probs, F.array(F.lit(1.0) - F.aggregate(probs, F.lit(0.0), lambda s, v: s + v)))
