"""BG/NBD and Gamma-Gamma models: penalized maximum-likelihood fits and customer scoring.

Fitting runs as Spark jobs. Customers are first compressed to their sufficient statistics
(BG/NBD: distinct (x, t_x, T) with counts; Gamma-Gamma: distinct (x, m) with counts). Each
optimizer step is one aggregate returning the log-likelihood and its analytic gradient for
several candidate parameter vectors at once. The log-gamma and digamma terms depend only on the
integer repeat count x, so they are evaluated on the driver from the histogram of x, whose size
is bounded by the number of distinct purchase days, not by the number of customers. Only the
three or four parameters and that histogram ever reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.btyd import (
    BgNbdParams,
    GammaGammaParams,
    discount_factor,
    expected_order_value,
    expected_purchases,
    p_alive,
    repeat_count_probabilities,
)

# Penalizers tried in turn when a fit finds no finite optimum.
RETRY_PENALIZERS = (0.001, 0.01, 0.1, 1.0)
# Log-parameters are kept within +-LOG_BOUND; a fit ending on the bound has no finite optimum.
LOG_BOUND = 30.0
# Where the objective only falls off towards infinity, its slope fades and a fit comes to rest as well.
# But the curvature fades alike: a Newton step from there is about one unit long, whatever the scale,
# while at a minimum it is tiny.
LONGEST_NEWTON_STEP = 0.1
LEAST_CURVATURE = 1e-10
CURVATURE_STEP = 1e-3


class FitError(RuntimeError):
    """No finite optimum was found."""


def lgamma(v: np.ndarray) -> np.ndarray:
    """Log-gamma of each value (driver-side, for the bounded repeat-count histogram)."""
    return np.array([math.lgamma(float(x)) for x in np.atleast_1d(v)])


def digamma(v: np.ndarray) -> np.ndarray:
    """Digamma by upward recurrence to x >= 6 and the asymptotic series (double precision)."""
    x = np.array(np.atleast_1d(v), dtype=float)
    out = np.zeros_like(x)
    small = x < 6.0
    while np.any(small):
        out[small] -= 1.0 / x[small]
        x[small] += 1.0
        small = x < 6.0
    f = 1.0 / (x * x)
    out += np.log(x) - 0.5 / x - f * (1 / 12 - f * (1 / 120 - f * (1 / 252 - f * (1 / 240 - f / 132))))
    return out


ROWS_PER_FIT_PARTITION = 200_000


def _compact(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Persist a sufficient-statistics table; return (view in partitions of about
    ROWS_PER_FIT_PARTITION rows, the persisted table to unpersist when done).

    These tables are small next to the input (distinct statistics, not customers), and every
    optimizer step scans them, so a small table should not schedule many near-empty tasks.
    """
    n = df.persist(StorageLevel.MEMORY_AND_DISK).count()
    return df.coalesce(max(1, -(-n // ROWS_PER_FIT_PARTITION))), df


@dataclass
class _Fit:
    phi: np.ndarray
    f: float
    grad: np.ndarray
    converged: bool


def _bfgs_steps(phi0: np.ndarray, max_iter: int = 200, gtol: float = 1e-8):
    """BFGS on log-parameters as a coroutine: yields lists of candidate points, receives their
    (objective, gradient) pairs, and returns a :class:`_Fit`. Each iteration proposes several step
    lengths at once, so one Spark job evaluates a whole line search."""
    steps = (1.0, 0.5, 0.2, 0.05, 0.01, 1e-3, 1e-4)
    phi = np.clip(phi0.astype(float), -LOG_BOUND, LOG_BOUND)
    (f, g), = yield [phi]
    if not (np.isfinite(f) and np.all(np.isfinite(g))):
        return _Fit(phi, f, g, False)
    n = len(phi)
    H = np.eye(n)
    for _ in range(max_iter):
        if np.max(np.abs(g)) < gtol:
            return _Fit(phi, f, g, True)
        p = -H @ g
        if g @ p >= 0:
            H = np.eye(n)
            p = -g
        p = p / max(1.0, np.max(np.abs(p)) / 5.0)
        cands = [np.clip(phi + s * p, -LOG_BOUND, LOG_BOUND) for s in steps]
        results = yield cands
        chosen = None
        for s, c, (fc, gc) in zip(steps, cands, results):
            if np.isfinite(fc) and np.all(np.isfinite(gc)) and fc <= f + 1e-4 * s * (g @ p):
                chosen = (c, fc, gc)
                break
        if chosen is None:
            # no decrease along the direction: converged to working precision or stuck
            return _Fit(phi, f, g, np.max(np.abs(g)) < 1e-5)
        c, fc, gc = chosen
        s_vec, y = c - phi, gc - g
        sy = s_vec @ y
        if sy > 1e-14:
            rho = 1.0 / sy
            eye = np.eye(n)
            H = (eye - rho * np.outer(s_vec, y)) @ H @ (eye - rho * np.outer(y, s_vec)) + rho * np.outer(s_vec, s_vec)
        small_change = abs(f - fc) <= 1e-15 * max(1.0, abs(f))
        phi, f, g = c, fc, gc
        if small_change and np.max(np.abs(g)) < 1e-6:
            return _Fit(phi, f, g, True)
    return _Fit(phi, f, g, np.max(np.abs(g)) < 1e-6)


def _minimize_many(phi0: np.ndarray, keys, sums, value) -> dict:
    """Run one BFGS per key in lockstep. ``sums(thetas)`` evaluates the Spark part for all
    candidates of all running fits in one job; ``value(key, theta, sums)`` turns it into the
    key's (objective, gradient in log-parameters)."""
    coros = {k: _bfgs_steps(phi0) for k in keys}
    pending = {k: c.send(None) for k, c in coros.items()}
    done: dict = {}
    while pending:
        order = list(pending)
        flat = [ph for k in order for ph in pending[k]]
        all_sums = sums([np.exp(ph) for ph in flat])
        i, nxt = 0, {}
        for k in order:
            m = len(pending[k])
            vals = [value(k, np.exp(ph), sm) for ph, sm in zip(pending[k], all_sums[i:i + m])]
            i += m
            try:
                nxt[k] = coros[k].send(vals)
            except StopIteration as stop:
                done[k] = stop.value
        pending = nxt
    return done


def _at_minimum(fits: dict, sums, value) -> dict:
    """Those fits that came to rest at a minimum, by the second derivatives of the objective there.

    The derivatives are differences of the gradients around the resting points; those of all fits are
    summed up in one Spark job.
    """
    resting = {k: f for k, f in fits.items() if f.converged and np.isfinite(f.f) and np.all(np.abs(f.phi) < LOG_BOUND - 1e-6)}
    if not resting:
        return {}
    around = {k: [f.phi + side * step for step in CURVATURE_STEP * np.eye(len(f.phi)) for side in (1, -1)] for k, f in resting.items()}
    all_sums = iter(sums([np.exp(phi) for points in around.values() for phi in points]))
    found = {}
    for k, points in around.items():
        slopes = np.array([value(k, np.exp(phi), next(all_sums))[1] for phi in points])
        curvature = (slopes[::2] - slopes[1::2]) / (2 * CURVATURE_STEP)
        curvature = (curvature + curvature.T) / 2
        if np.all(np.isfinite(curvature)) and np.linalg.eigvalsh(curvature)[0] > LEAST_CURVATURE:
            if np.max(np.abs(np.linalg.solve(curvature, resting[k].grad))) <= LONGEST_NEWTON_STEP:
                found[k] = resting[k]
    return found


# ---------------------------------------------------------------- BG/NBD fit


@dataclass(frozen=True)
class BgNbdFit:
    params: BgNbdParams  # alpha in the input time unit
    penalizer: float
    neg_log_likelihood: float  # -mean ln L at the optimum, on the scaled time
    scale: float  # max T: the fit ran on times divided by it


def _bgnbd_stats(summary: DataFrame, x: str, t_x: str, T: str) -> DataFrame:
    return summary.groupBy(
        F.col(x).cast("double").alias("x"), F.col(t_x).cast("double").alias("tx"), F.col(T).cast("double").alias("T")
    ).agg(F.count(F.lit(1)).cast("double").alias("n"))


def _bgnbd_terms() -> list[Column]:
    """Per-row log-likelihood terms and gradient parts, with the candidate parameters and the
    time scale read from columns (so the generated code is the same for every step)."""
    r, alpha, a, b = F.col("r"), F.col("alpha"), F.col("a"), F.col("b")
    x, n = F.col("x"), F.col("n")
    T = F.col("T") / F.col("scale")
    tx = F.col("tx") / F.col("scale")
    la = -(r + x) * F.log(alpha + T)
    lb = F.when(x > 0, F.log(a) - F.log(b + x - F.lit(1.0)) - (r + x) * F.log(alpha + tx))
    m = F.greatest(la, F.coalesce(lb, la))
    ll = m + F.log(F.exp(la - m) + F.coalesce(F.exp(lb - m), F.lit(0.0)))
    wa = F.exp(la - ll)
    wb = F.coalesce(F.exp(lb - ll), F.lit(0.0))
    d_r = wa * (-F.log(alpha + T)) + wb * F.coalesce(-F.log(alpha + tx), F.lit(0.0))
    d_alpha = wa * (-(r + x) / (alpha + T)) + F.when(x > 0, wb * (-(r + x) / (alpha + tx))).otherwise(F.lit(0.0))
    d_a = wb / a
    d_b = F.when(x > 0, wb * (F.lit(-1.0) / (b + x - F.lit(1.0)))).otherwise(F.lit(0.0))
    return [F.sum(n * c).alias(f"s{i}") for i, c in enumerate((ll, d_r, d_alpha, d_a, d_b))]


def _evaluate(stats: DataFrame, names: Sequence[str], thetas: Sequence[np.ndarray], aggs: list[Column],
              extra: dict[str, float] | None = None) -> list[list[float]]:
    """Sums ``aggs`` over ``stats`` for each candidate parameter vector in one job.

    Candidates are a small broadcast table joined to every row; results come back per
    candidate. The plan shape never changes between steps, so compiled code is reused.
    """
    spark = stats.sparkSession
    extra = extra or {}
    cols = ["cand", *names, *extra.keys()]
    rows = [(i, *[float(v) for v in th], *extra.values()) for i, th in enumerate(thetas)]
    cands = spark.createDataFrame(rows, ", ".join([f"{c} {'int' if c == 'cand' else 'double'}" for c in cols]))
    res = stats.crossJoin(F.broadcast(cands)).groupBy("cand").agg(*aggs).collect()
    by = {r["cand"]: [float(r[f"s{j}"]) if r[f"s{j}"] is not None else float("nan") for j in range(len(aggs))]
          for r in res}
    return [by.get(i, [float("nan")] * len(aggs)) for i in range(len(thetas))]


def fit_bgnbd(
    summary: DataFrame,
    penalizer: float = 0.0,
    retry: Sequence[float] = RETRY_PENALIZERS,
    x: str = "frequency",
    t_x: str = "recency",
    T: str = "t",
) -> BgNbdFit:
    """Penalized maximum likelihood for BG/NBD (r, alpha, a, b).

    Minimizes -mean ln L + penalizer * (r^2 + alpha^2 + a^2 + b^2) with times divided by max T;
    alpha is returned in the original unit. If no finite optimum is found, retries with each
    penalizer of ``retry`` in turn, then raises :class:`FitError`.
    """
    with _BgNbdProblem(summary, x, t_x, T) as prob:
        for lam in [penalizer, *retry]:
            fit = prob.fit([lam])[lam]
            if fit is not None:
                return fit
    raise FitError("BG/NBD fit found no finite optimum with any penalizer")


def fit_bgnbd_grid(summary: DataFrame, penalizers: Sequence[float], x: str = "frequency",
                   t_x: str = "recency", T: str = "t") -> dict[float, BgNbdFit | None]:
    """One fit per penalizer (no retry ladder), run in lockstep: each optimizer iteration of all
    fits is a single Spark job. A penalizer without a finite optimum maps to None."""
    with _BgNbdProblem(summary, x, t_x, T) as prob:
        return prob.fit(list(penalizers))


class _BgNbdProblem:
    """Sufficient statistics of a BG/NBD fit, persisted while fits run."""

    def __init__(self, summary: DataFrame, x: str, t_x: str, T: str):
        self.stats, self._cached = _compact(_bgnbd_stats(summary, x, t_x, T))

    def __enter__(self):
        head = self.stats.agg(F.max("T").alias("scale"), F.sum("n").alias("N")).first()
        if head is None or head["N"] is None or head["N"] == 0:
            self._cached.unpersist()
            raise FitError("no customers to fit")
        self.scale = float(head["scale"]) if head["scale"] and head["scale"] > 0 else 1.0
        self.N = float(head["N"])
        # distinct repeat counts: bounded by the number of purchase days
        hist = self.stats.groupBy("x").agg(F.sum("n").alias("n")).orderBy("x").collect()
        self.xs = np.array([h["x"] for h in hist], dtype=float)
        self.ns = np.array([h["n"] for h in hist], dtype=float)
        self.terms = _bgnbd_terms()
        return self

    def __exit__(self, *exc):
        self._cached.unpersist()
        return False

    def _sums(self, thetas):
        return _evaluate(self.stats, ("r", "alpha", "a", "b"), thetas, self.terms, {"scale": float(self.scale)})

    def _value(self, lam, th, sums):
        s_ll, s_r, s_alpha, s_a, s_b = sums
        xs, ns, N = self.xs, self.ns, self.N
        r, alpha, a, b = th
        g_ll = np.sum(ns * (lgamma(r + xs) - math.lgamma(r) + math.lgamma(a + b) + lgamma(b + xs)
                            - math.lgamma(b) - lgamma(a + b + xs))) + N * r * math.log(alpha)
        ll = g_ll + s_ll
        d_r = np.sum(ns * (digamma(r + xs) - digamma(r)[0])) + N * math.log(alpha) + s_r
        d_alpha = N * r / alpha + s_alpha
        d_a = np.sum(ns * (digamma(a + b)[0] - digamma(a + b + xs))) + s_a
        d_b = np.sum(ns * (digamma(a + b)[0] + digamma(b + xs) - digamma(b)[0] - digamma(a + b + xs))) + s_b
        f = -ll / N + lam * float(np.sum(th ** 2))
        grad_theta = -np.array([d_r, d_alpha, d_a, d_b]) / N + 2 * lam * th
        return f, grad_theta * th

    def fit(self, lams) -> dict[float, BgNbdFit | None]:
        fits = _minimize_many(np.zeros(4), lams, self._sums, self._value)
        out: dict[float, BgNbdFit | None] = dict.fromkeys(lams)
        for lam, fit in _at_minimum(fits, self._sums, self._value).items():
            r, alpha, a, b = np.exp(fit.phi)
            penalty = lam * float(np.sum(np.exp(fit.phi) ** 2))
            out[lam] = BgNbdFit(BgNbdParams(float(r), float(alpha * self.scale), float(a), float(b)), float(lam),
                                float(fit.f - penalty), self.scale)
        return out


# ---------------------------------------------------------------- Gamma-Gamma fit


@dataclass(frozen=True)
class GammaGammaFit:
    params: GammaGammaParams
    penalizer: float
    neg_log_likelihood: float
    customers: int


def fit_gamma_gamma(
    summary: DataFrame,
    penalizer: float = 0.0,
    retry: Sequence[float] = RETRY_PENALIZERS,
    x: str = "frequency",
    m: str = "monetary_value",
) -> GammaGammaFit:
    """Penalized maximum likelihood for Gamma-Gamma (p, q, v) over repeat buyers with positive
    mean spend; retries with larger penalizers on failure, then raises :class:`FitError`."""
    data = summary.where((F.col(x) > 0) & (F.col(m) > 0)).groupBy(
        F.col(x).cast("double").alias("x"), F.col(m).cast("double").alias("m")
    ).agg(F.count(F.lit(1)).cast("double").alias("n"))
    data, cached = _compact(data)
    try:
        head = data.agg(
            F.sum("n").alias("N"),
            F.sum(F.col("n") * F.col("x") * F.log("m")).alias("S1"),
            F.sum(F.col("n") * F.log("m")).alias("S2"),
            F.sum(F.col("n") * F.col("x") * F.log("x")).alias("S3"),
        ).first()
        if head is None or not head["N"]:
            raise FitError("no repeat buyers with positive spend to fit")
        N, S1, S2, S3 = (float(head[k]) for k in ("N", "S1", "S2", "S3"))
        hist = data.groupBy("x").agg(F.sum("n").alias("n")).orderBy("x").collect()
        xs = np.array([h["x"] for h in hist], dtype=float)
        ns = np.array([h["n"] for h in hist], dtype=float)
        for lam in [penalizer, *retry]:
            fit = _fit_gg_once(data, xs, ns, N, S1, S2, S3, lam)
            if fit is not None:
                return GammaGammaFit(fit[0], float(lam), fit[1], int(N))
        raise FitError("Gamma-Gamma fit found no finite optimum with any penalizer")
    finally:
        cached.unpersist()


def _fit_gg_once(data, xs, ns, N, S1, S2, S3, lam):
    pc, qc, vc = F.col("p"), F.col("q"), F.col("v")
    xm_v = F.col("x") * F.col("m") + vc
    w = pc * F.col("x") + qc
    n = F.col("n")
    aggs = [F.sum(n * w * F.log(xm_v)).alias("s0"), F.sum(n * F.col("x") * F.log(xm_v)).alias("s1"),
            F.sum(n * F.log(xm_v)).alias("s2"), F.sum(n * w / xm_v).alias("s3")]

    def sums(thetas):
        return _evaluate(data, ("p", "q", "v"), thetas, aggs)

    def value(_, th, parts):
        A, Gp, Gq, Gv = parts
        p, q, v = th
        ll = (np.sum(ns * (lgamma(p * xs + q) - lgamma(p * xs))) - N * math.lgamma(q) + N * q * math.log(v)
              + p * S1 - S2 + p * S3 - A)
        d_p = np.sum(ns * xs * (digamma(p * xs + q) - digamma(p * xs))) + S1 + S3 - Gp
        d_q = np.sum(ns * digamma(p * xs + q)) - N * digamma(q)[0] + N * math.log(v) - Gq
        d_v = N * q / v - Gv
        f = -ll / N + lam * float(np.sum(th ** 2))
        return f, (-np.array([d_p, d_q, d_v]) / N + 2 * lam * th) * th

    fit = _at_minimum(_minimize_many(np.zeros(3), [lam], sums, value), sums, value).get(lam)
    if fit is None:
        return None
    th = np.exp(fit.phi)
    penalty = lam * float(np.sum(th ** 2))
    return GammaGammaParams(float(th[0]), float(th[1]), float(th[2])), float(fit.f - penalty)


# ---------------------------------------------------------------- scoring


def score_customers(
    summary: DataFrame,
    bgnbd: BgNbdParams,
    gamma_gamma: GammaGammaParams,
    horizon_days: float = 90.0,
    annual_discount: float = 0.01,
    round_digits: int | None = 6,
    x: str = "frequency",
    t_x: str = "recency",
    T: str = "t",
    m: str = "monetary_value",
) -> DataFrame:
    """Adds predicted_purchases (next ``horizon_days``), predicted_monetary, clv and
    churn_probability = 1 - P(alive); one narrow select, no shuffle. A discount of 0 is honoured.
    clv and churn are rounded to ``round_digits`` so that later ranks and bands are stable."""
    xc, txc, Tc, mc = (F.col(c).cast("double") for c in (x, t_x, T, m))
    pp = expected_purchases(xc, txc, Tc, horizon_days, bgnbd)
    pm = expected_order_value(xc, mc, gamma_gamma)
    disc = discount_factor(horizon_days, annual_discount)
    out = summary.withColumn("predicted_purchases", pp).withColumn("predicted_monetary", pm)
    clv = F.col("predicted_purchases") * F.col("predicted_monetary") * F.lit(disc)
    churn = F.lit(1.0) - p_alive(xc, txc, Tc, bgnbd)
    if round_digits is not None:
        clv, churn = F.round(clv, round_digits), F.round(churn, round_digits)
    return out.withColumn("clv", clv).withColumn("churn_probability", churn)


def discounted_clv(
    summary: DataFrame, bgnbd: BgNbdParams, gamma_gamma: GammaGammaParams, months: int = 3,
    monthly_rate: float = 0.01, month_days: int = 30,
) -> DataFrame:
    """Month-by-month discounted CLV over repeat buyers with positive spend:
    sum_i E[M] (E[Y(30 i)] - E[Y(30 (i-1))]) / (1 + rate)^i."""
    rep = summary.where(F.col("monetary_value") > 0)
    x, tx, T, m = (F.col(c).cast("double") for c in ("frequency", "recency", "t", "monetary_value"))
    em = expected_order_value(x, m, gamma_gamma)
    ey = [F.lit(0.0)] + [expected_purchases(x, tx, T, month_days * i, bgnbd) for i in range(1, months + 1)]
    rep = rep.select("customer_id", em.alias("expected_value"), *[e.alias(f"_ey{i}") for i, e in enumerate(ey)])
    total = sum(
        (F.col("expected_value") * (F.col(f"_ey{i}") - F.col(f"_ey{i - 1}")) / F.lit((1 + monthly_rate) ** i)
         for i in range(1, months + 1)),
        F.lit(0.0),
    )
    return rep.select("customer_id", "expected_value", total.alias("clv_3m"))


def repeat_frequency_fit(summary: DataFrame, bgnbd: BgNbdParams, max_x: int = 7) -> DataFrame:
    """Observed and expected customers per repeat count 0..max_x (last bin: max_x or more).

    Expected counts use the closed-form P(X(T) = x) at each customer's age, summed over the
    histogram of ages (one row per distinct T)."""
    spark = summary.sparkSession
    obs = summary.groupBy(F.least(F.col("frequency").cast("int"), F.lit(max_x)).alias("repeat_purchases")).agg(
        F.count(F.lit(1)).cast("bigint").alias("observed")
    )
    ages = summary.groupBy(F.col("t").cast("double").alias("T")).agg(F.count(F.lit(1)).cast("double").alias("n"))
    probs = ages.select("n", repeat_count_probabilities(F.col("T"), bgnbd, max_x).alias("_p"))
    exp_row = probs.agg(*[F.sum(F.col("n") * F.col("_p")[i]).alias(f"e{i}") for i in range(max_x + 1)])
    exp_long = exp_row.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("repeat_purchases"), F.col(f"e{i}").alias("expected")) for i in range(max_x + 1)
    ])))
    grid = spark.range(max_x + 1).select(F.col("id").cast("int").alias("repeat_purchases"))
    return grid.join(obs, "repeat_purchases", "left").join(exp_long, "repeat_purchases", "left").select(
        F.col("repeat_purchases").cast("int"),
        F.coalesce("observed", F.lit(0)).cast("bigint").alias("observed"),
        F.coalesce("expected", F.lit(0.0)).alias("expected"),
    )


def frequency_recency_grid(summary: DataFrame, bgnbd: BgNbdParams, t: float = 1.0) -> DataFrame:
    """Expected purchases in the next ``t`` and P(alive) on the whole frequency x recency grid
    at the largest customer age; the grid is bounded by the observation span in days."""
    top = summary.agg(F.max("t").cast("bigint").alias("_tmax"), F.max("frequency").cast("bigint").alias("_xmax"))
    grid = top.select(
        "_tmax",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_xmax"))).alias("frequency"),
    ).select("_tmax", "frequency", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_tmax"))).alias("recency"))
    grid = grid.repartition(max(1, summary.sparkSession.sparkContext.defaultParallelism))
    x, tx, T = F.col("frequency").cast("double"), F.col("recency").cast("double"), F.col("_tmax").cast("double")
    return grid.select(
        "frequency",
        "recency",
        expected_purchases(x, tx, T, t, bgnbd).alias("expected_purchases"),
        p_alive(x, tx, T, bgnbd).alias("p_alive"),
    )


def bgnbd_neg_log_likelihood(summary: DataFrame, params: BgNbdParams, x: str = "frequency", t_x: str = "recency",
                             T: str = "t") -> float:
    """-mean ln L of the BG/NBD model at ``params`` (times in the summary's unit)."""
    stats = _bgnbd_stats(summary, x, t_x, T)
    hist = stats.groupBy("x").agg(F.sum("n").alias("n")).collect()
    xs = np.array([h["x"] for h in hist], dtype=float)
    ns = np.array([h["n"] for h in hist], dtype=float)
    N = float(ns.sum())
    theta = np.array([params.r, params.alpha, params.a, params.b])
    (s_ll, *_), = _evaluate(stats, ("r", "alpha", "a", "b"), [theta], _bgnbd_terms(), {"scale": 1.0})
    r, alpha, a, b = theta
    g_ll = np.sum(ns * (lgamma(r + xs) - math.lgamma(r) + math.lgamma(a + b) + lgamma(b + xs)
                        - math.lgamma(b) - lgamma(a + b + xs))) + N * r * math.log(alpha)
    return float(-(g_ll + s_ll) / N)
