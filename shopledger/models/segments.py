"""Cluster customers by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.session import checkpointed

MEASURES = ("recency_days", "order_count", "revenue")

Point = list[float]


def segment_customers(totals: DataFrame, num_segments: int, seed: int = 1) -> DataFrame:
    """Add a k-means ``segment`` to the output of ``compute_customer_totals``; 0 has the lowest revenue.

    The measures are long-tailed, so they are log-transformed and standardised before clustering.
    """
    customers = checkpointed(totals)
    if customers.isEmpty():
        return customers.withColumn("segment", F.lit(0))
    points = customers.withColumn("point", _standardise_measures(customers))
    vectors = points.select(array_to_vector(F.col("point")).alias("features"))
    model = KMeans(k=num_segments, seed=seed, maxIter=200, tol=5e-3).fit(vectors)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    centroids = [
        centroid
        for centroid, size in zip(centroids, model.summary.clusterSizes)
        if size
    ]

    # With few distinct points, k-means can leave clusters empty. Reseed them from the farthest points.
    while len(centroids) < num_segments:
        farthest = F.max(F.struct(_nearest_centroid(centroids)["distance"], "point"))
        distance, point = points.agg(farthest).first()[0]
        if distance < 1e-18:
            break
        centroids.append(point)
    centroids.sort(key=lambda centroid: centroid[::-1])
    return points.withColumn("segment", _nearest_centroid(centroids)["segment"]).drop(
        "point"
    )


def _standardise_measures(customers: DataFrame) -> Column:
    log_exprs = [f"ln(1 + double(greatest({name}, 0)))" for name in MEASURES]
    stats = customers.selectExpr(
        *(
            f"array(avg({x}), IF(min({x}) < max({x}), stddev_pop({x}), 0))"
            for x in log_exprs
        )
    ).first()
    scaled = (
        f"({x} - {mean}D) / {sd}D" if sd else "0D"
        for x, (mean, sd) in zip(log_exprs, stats)
    )
    return F.expr(f"array({', '.join(scaled)})")


def _nearest_centroid(centroids: list[Point]) -> Column:
    """Return a struct of the squared ``distance`` and ``segment`` of the centroid nearest ``point``."""
    candidates = []
    for segment, centroid in enumerate(centroids):
        squared_diffs = (
            f"pow(point[{axis}] - {value}D, 2)" for axis, value in enumerate(centroid)
        )
        candidates.append(
            f"struct({' + '.join(squared_diffs)} AS distance, {segment} AS segment)"
        )
    return F.expr(f"array_min(array({', '.join(candidates)}))")
