"""Customer segmentation: quartile RFM scores and rules, score lookups, cluster statistics,
and MLlib k-means (sweeps, seeded restarts, one-dimensional scoring, named personas).

Cluster and segment tables have a handful of rows, so their per-cluster statistics are joined
back as broadcasts; customer-level work stays distributed. Medians are exact and distributed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.ranking import exact_percentiles
from patronage.operators.features import standardize
from patronage.operators.profiling import unpivot
from patronage.session import materialize, side_by_side, spread
from patronage.sources.lookups import bounded_broadcast

RFM_METRICS = ("recency", "frequency", "monetary")


def quartile_edges(rfm: DataFrame, metrics: Sequence[str] = RFM_METRICS, by: Sequence[str] = ()) -> DataFrame:
    """One row with the exact 25th/50th/75th percentiles of each metric (``{m}_e1..e3``), or one
    for each value of ``by``, which must have few."""
    long = unpivot(rfm, metrics, "double", by).where(F.col("value").isNotNull())
    pct = exact_percentiles(long, "value", [0.25, 0.5, 0.75], group_cols=[*by, "column_name"])
    aggs = []
    for m in metrics:
        for i, p in enumerate((0.25, 0.5, 0.75), start=1):
            aggs.append(F.max(F.when((F.col("column_name") == m) & (F.col("p") == p), F.col("q"))).alias(f"{m}_e{i}"))
    return pct.groupBy(*by).agg(*aggs)


def _edge_count(x: Column, m: str) -> Column:
    return sum((F.coalesce((F.col(f"{m}_e{i}") < x), F.lit(False))).cast("int") for i in (1, 2, 3))


def rfm_quartile_scores(rfm: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Scores 1-4 by value quartiles: q = 1 + number of quartile edges strictly below the value
    (equal edges all count, so ties never split); recency is reversed (recent is 4). Quartiles
    are those of all rows, or of the rows that agree in ``by``."""
    edges = F.broadcast(quartile_edges(rfm, by=by))
    df = rfm.join(edges, list(by)) if by else rfm.crossJoin(edges)
    q = {m: F.lit(1) + _edge_count(F.col(m).cast("double"), m) for m in RFM_METRICS}
    r_q = (F.lit(5) - q["recency"]).cast("int")
    f_q = q["frequency"].cast("int")
    m_q = q["monetary"].cast("int")
    return df.select(
        *by,
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        r_q.alias("r_quartile"),
        f_q.alias("f_quartile"),
        m_q.alias("m_quartile"),
        F.concat(r_q.cast("string"), f_q.cast("string"), m_q.cast("string")).alias("rfm_score"),
    )


def rfm_rule_segments(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """First matching rule: all >= 3 Loyal; R >= 3 and F >= 2 Promising; R >= 2 and F >= 2
    Potential; any >= 2 Sleep; otherwise Dormant."""
    r, f, m = F.col("r_quartile"), F.col("f_quartile"), F.col("m_quartile")
    seg = (
        F.when((r >= 3) & (f >= 3) & (m >= 3), "Loyal")
        .when((r >= 3) & (f >= 2), "Promising")
        .when((r >= 2) & (f >= 2), "Potential")
        .when((r >= 2) | (f >= 2) | (m >= 2), "Sleep")
        .otherwise("Dormant")
    )
    return scores.select(*by, "customer_id", "rfm_score", seg.alias("rfm_segment"))


def latest_listing(lookup: DataFrame) -> DataFrame:
    """Score -> segment with the latest listing winning (copies of a listing collapse)."""
    return lookup.groupBy("rfm_score").agg(F.max_by("segment", "listed_order").alias("segment"))


def score_lookup_segments(scores: DataFrame, lookup: DataFrame) -> DataFrame:
    """Named segment per customer by exact score match, and the customer count of its segment
    (null segments counted together)."""
    lk = bounded_broadcast(latest_listing(lookup), 10_000)
    named = scores.select("customer_id", "rfm_score").join(lk, "rfm_score", "left")
    counts = named.groupBy("segment").agg(F.count(F.lit(1)).cast("bigint").alias("segment_customers"))
    out = named.alias("n").join(counts.alias("c"), F.col("n.segment").eqNullSafe(F.col("c.segment")))
    return out.select("n.customer_id", "n.rfm_score", "n.segment", "c.segment_customers")


def segment_rfm_summary(segments: DataFrame, rfm: DataFrame, by: str = "segment") -> DataFrame:
    """Mean recency, frequency, monetary and customer count per segment (null is its own row)."""
    joined = segments.select("customer_id", by).join(rfm.select("customer_id", *RFM_METRICS), "customer_id")
    return joined.groupBy(by).agg(
        F.avg("recency").alias("recency"),
        F.avg("frequency").alias("frequency"),
        F.avg("monetary").alias("monetary"),
        F.count(F.lit(1)).cast("bigint").alias("customers"),
    )


def rfm_segment_health(summary: DataFrame, segments: Sequence[str] | None = None) -> DataFrame:
    """Named segments with their share of all customers (denominator ignores the filter),
    ranked by customers descending then name."""
    total = summary.agg(F.sum("customers").alias("_total"))
    rows = summary.where(F.col("segment").isNotNull())
    if segments is not None:
        rows = rows.where(F.col("segment").isin(list(segments)))
    rows = rows.crossJoin(F.broadcast(total)).withColumn(
        "share", F.lit(100.0) * F.col("customers") / F.col("_total")
    )
    # one row per segment: a handful of rows
    rank = F.row_number().over(Window.orderBy(F.col("customers").desc(), F.col("segment").asc())).cast("int")
    return rows.select(rank.alias("rank"), "segment", "recency", "frequency", "monetary", "customers", "share")


def segment_leaders(summary: DataFrame) -> DataFrame:
    """Largest, highest-spending and most frequent named segment; ties to the smallest name."""
    named = summary.where(F.col("segment").isNotNull())

    def best(metric: str) -> Column:
        return F.min_by("segment", F.struct((-F.col(metric)).alias("k"), F.col("segment").alias("s")))

    return named.agg(
        best("customers").alias("largest_segment"),
        F.max("customers").cast("bigint").alias("largest_customers"),
        best("monetary").alias("top_spend_segment"),
        F.max("monetary").alias("top_spend"),
        best("frequency").alias("top_frequency_segment"),
        F.max("frequency").alias("top_frequency"),
    )


def cluster_order(df: DataFrame, cluster: str = "cluster", by: str = "monetary", ascending: bool = True) -> DataFrame:
    """Map each cluster label to 0..k-1 by the mean of ``by`` (ties: original label ascending)."""
    means = df.groupBy(cluster).agg(F.avg(by).alias("_mean"))
    order = F.col("_mean").asc() if ascending else F.col("_mean").desc()
    # k rows: the window runs on the small per-cluster table
    return means.select(
        cluster, (F.row_number().over(Window.orderBy(order, F.col(cluster).asc())) - 1).cast("int").alias("ordered_cluster")
    )


def order_clusters(df: DataFrame, cluster: str = "cluster", by: str = "monetary") -> DataFrame:
    """Relabel clusters so 0 has the lowest mean ``by``; one row per customer."""
    mapping = cluster_order(df, cluster, by)
    return df.join(F.broadcast(mapping), cluster).select("customer_id", F.col(cluster).cast("int"), "ordered_cluster")


def cluster_profile(df: DataFrame, cluster: str = "cluster") -> DataFrame:
    """Per cluster: count; mean and exact median of R, F, M; total M; two decimals."""
    base = df.groupBy(cluster).agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        *[F.avg(m).alias(f"{m}_mean") for m in RFM_METRICS],
        F.sum("monetary").alias("monetary_total"),
    )
    long = df.select(cluster, F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in RFM_METRICS
    ])))
    med = exact_percentiles(long, "value", [0.5], group_cols=[cluster, "metric"])
    med_w = med.groupBy(cluster).agg(
        *[F.max(F.when(F.col("metric") == m, F.col("q"))).alias(f"{m}_median") for m in RFM_METRICS]
    )
    out = base.join(med_w, cluster)

    def r2(c: str) -> Column:
        return F.round(F.col(c), 2).alias(c)

    return out.select(
        F.col(cluster).cast("int").alias(cluster),
        "customers",
        r2("recency_mean"),
        r2("recency_median"),
        r2("frequency_mean"),
        r2("frequency_median"),
        r2("monetary_mean"),
        r2("monetary_median"),
        r2("monetary_total"),
    )


def cluster_index(df: DataFrame, cluster: str = "cluster") -> DataFrame:
    """Cluster mean of each metric against the overall mean and the largest cluster mean."""
    long = df.select(cluster, F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in RFM_METRICS
    ])))
    per = long.groupBy(cluster, "metric").agg(F.avg("value").alias("cluster_mean"))
    overall = long.groupBy("metric").agg(F.avg("value").alias("_overall"))
    # clusters x metrics rows
    top = per.groupBy("metric").agg(F.max("cluster_mean").alias("_max"))
    out = per.join(F.broadcast(overall), "metric").join(F.broadcast(top), "metric")
    return out.select(
        F.col(cluster).cast("int").alias(cluster),
        "metric",
        "cluster_mean",
        F.when(F.col("_overall") != 0, F.col("cluster_mean") / F.col("_overall")).alias("vs_overall"),
        F.when(F.col("_max") != 0, F.col("cluster_mean") / F.col("_max")).alias("vs_max"),
    )


def revenue_by_cluster(df: DataFrame, cluster: str = "cluster") -> DataFrame:
    """Summed spend per cluster and its share of all spend."""
    per = df.groupBy(cluster).agg(F.sum("monetary").alias("revenue"))
    total = per.agg(F.sum("revenue").alias("_t"))
    return per.crossJoin(F.broadcast(total)).select(
        F.col(cluster).cast("int").alias(cluster),
        "revenue",
        F.when(F.col("_t") != 0, F.col("revenue") / F.col("_t")).alias("share"),
    )


# ---------------------------------------------------------------- k-means


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Add a feature vector column built from ``cols``."""
    return VectorAssembler(inputCols=list(cols), outputCol=out).transform(df)


def kmeans_fit(X: DataFrame, k: int, seed: int, features: str = "features", max_iter: int = 300):
    """One seeded MLlib k-means fit writing labels to ``cluster``."""
    km = KMeans(k=k, seed=seed, featuresCol=features, predictionCol="cluster", maxIter=max_iter, tol=1e-4)
    return km.fit(X)


def _fit_rows(X: DataFrame, features: str) -> DataFrame:
    """The vectors that several fits read, written before they are counted and spread, so that what
    they are made from is worked out once."""
    return materialize(spread(materialize(X.select(features))))


def kmeans_sweep(X: DataFrame, ks: Sequence[int] = tuple(range(2, 11)), seed: int = 42,
                 features: str = "features") -> DataFrame:
    """Within-cluster inertia (sum of squared distances) and silhouette for each k.

    One MLlib fit per k, several at a time; the sweep table has one row per k. The vectors are
    written once and not cached here, as each fit caches them in a form that is faster to read.
    """
    X = _fit_rows(X, features)
    evaluator = ClusteringEvaluator(featuresCol=features, predictionCol="cluster", distanceMeasure="squaredEuclidean")

    def row(k: int) -> tuple:
        model = kmeans_fit(X, k, seed, features)
        silhouette = float(evaluator.evaluate(model.transform(X))) if k > 1 else None
        return int(k), float(model.summary.trainingCost), silhouette

    return X.sparkSession.createDataFrame(side_by_side(row, ks), "k int, inertia double, silhouette double")


def choose_k(sweep: DataFrame, cap: int = 5) -> DataFrame:
    """k = min(position of the smallest second difference of inertia + 2, cap).

    The second difference at position i is inertia[i+2] - 2 inertia[i+1] + inertia[i] over the
    sweep sorted by k (nine rows, so the windows here are tiny).
    """
    w = Window.orderBy("k")
    d2 = sweep.select(
        "k",
        (F.row_number().over(w) - 1).alias("_pos"),
        (F.lead("inertia", 2).over(w) - F.lit(2) * F.lead("inertia", 1).over(w) + F.col("inertia")).alias("_d2"),
    ).where(F.col("_d2").isNotNull())
    best = d2.agg(F.min_by("_pos", F.struct("_d2", "_pos")).alias("_p"), F.min("_d2").alias("second_difference"))
    return best.select(
        F.least(F.col("_p") + F.lit(2), F.lit(cap)).cast("int").alias("k"),
        (F.col("_p") + F.lit(2)).cast("int").alias("elbow_k"),
        "second_difference",
    )


def best_of_kmeans(X: DataFrame, k: int, seeds: Sequence[int], features: str = "features"):
    """The fit with the lowest inertia among one run per seed (ties: the first)."""
    X = _fit_rows(X, features)
    return min(side_by_side(lambda seed: kmeans_fit(X, k, seed, features), seeds), key=lambda model: model.summary.trainingCost)


def kmeans_segments(rfm: DataFrame, k: int | None = None, n_init: int = 10, seed: int = 42,
                    ks: Sequence[int] = tuple(range(2, 11)), cap: int = 5) -> DataFrame:
    """Cluster customers on standardized (recency, frequency, monetary_log); k given, else chosen
    by the inertia sweep; best of ``n_init`` seeded runs; clusters relabelled by mean spend.

    The input is written once, as every fit and join reads it again."""
    rfm = materialize(rfm)
    Z = standardize(rfm, ["recency", "frequency", "monetary_log"])
    X = assemble(Z, ["recency_z", "frequency_z", "monetary_log_z"])
    if k is None:
        k = choose_k(kmeans_sweep(X, ks, seed), cap).first()["k"]
    model = best_of_kmeans(X, int(k), [seed + i for i in range(n_init)])
    labels = model.transform(X).select("customer_id", "cluster")
    joined = rfm.join(labels, "customer_id")
    mapping = cluster_order(joined, "cluster", "monetary")
    return joined.join(F.broadcast(mapping), "cluster").drop("cluster").withColumnRenamed("ordered_cluster", "cluster")


def one_dim_scores(df: DataFrame, col: str, k: int = 4, seed: int = 0, higher_is_better: bool = True) -> DataFrame:
    """Score 1..k from a one-dimensional k-means on ``col``, 1 for the worst cluster mean."""
    X = assemble(df.select("customer_id", F.col(col).cast("double").alias("_x")), ["_x"])
    model = kmeans_fit(X, k, seed)
    lab = model.transform(X).select("customer_id", "_x", "cluster")
    mapping = cluster_order(lab, "cluster", "_x", ascending=higher_is_better)
    return lab.join(F.broadcast(mapping), "cluster").select(
        "customer_id", (F.col("ordered_cluster") + F.lit(1)).cast("int").alias("score")
    )


def rfm_kmeans_scores(rfm: DataFrame, k: int = 4, seed: int = 0) -> DataFrame:
    """R, F, M scored 1..4 by a one-dimensional k-means each (4 best; low recency is best).

    The input is written once, as all three fits read it."""
    rfm = materialize(rfm)
    r = one_dim_scores(rfm, "recency", k, seed, higher_is_better=False).withColumnRenamed("score", "r_score")
    f = one_dim_scores(rfm, "frequency", k, seed).withColumnRenamed("score", "f_score")
    m = one_dim_scores(rfm, "monetary", k, seed).withColumnRenamed("score", "m_score")
    out = rfm.select("customer_id", *RFM_METRICS).join(r, "customer_id").join(f, "customer_id").join(m, "customer_id")
    return out.withColumn(
        "rfm_score", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string"))
    )


# Persona names, in the order they are assigned from cluster centroids.
PERSONAS = ("Champion", "Loyal", "Recent", "Dormant")


def persona_segments(scores: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """K-means on standardized log1p of the three RFM scores, named by cluster centroid in RFM
    terms: highest mean spend Champion, next Loyal, the more recent of the rest Recent, the last
    Dormant (with k other than 4, further clusters are numbered). The scores are written once."""
    scores = materialize(scores)
    Z = standardize(scores, ["r_score", "f_score", "m_score"], log=True)
    X = assemble(Z, ["r_score_z", "f_score_z", "m_score_z"])
    labels = kmeans_fit(X, k, seed).transform(X).select("customer_id", "cluster")
    joined = scores.join(labels, "customer_id")
    cent = joined.groupBy("cluster").agg(F.avg("monetary").alias("_m"), F.avg("recency").alias("_r"))
    by_spend = Window.orderBy(F.col("_m").desc(), F.col("cluster").asc())
    cent = cent.withColumn("_spend_rank", F.row_number().over(by_spend))
    rest = Window.partitionBy((F.col("_spend_rank") > 2).alias("_rest")).orderBy(F.col("_r").asc(), F.col("cluster").asc())
    cent = cent.withColumn("_rest_rank", F.row_number().over(rest))
    name = (
        F.when(F.col("_spend_rank") == 1, PERSONAS[0])
        .when(F.col("_spend_rank") == 2, PERSONAS[1])
        .when(F.col("_rest_rank") == 1, PERSONAS[2])
        .when(F.col("_rest_rank") == 2, PERSONAS[3])
        .otherwise(F.concat(F.lit("Cluster "), F.col("cluster").cast("string")))
    )
    names = cent.select("cluster", name.alias("persona"))
    return joined.join(F.broadcast(names), "cluster").select(
        "customer_id", F.col("cluster").cast("int"), "persona", *RFM_METRICS, "r_score", "f_score", "m_score", "rfm_score"
    )


def persona_summary(personas: DataFrame) -> DataFrame:
    """Segment summary file layout: mean R, F, M and customer count per persona."""
    return personas.groupBy(F.col("persona").alias("customer_segment")).agg(
        F.avg("recency").alias("Recency"),
        F.avg("frequency").alias("Frequency"),
        F.avg("monetary").alias("Monetary"),
        F.count(F.lit(1)).cast("bigint").alias("Customer Count"),
    )
