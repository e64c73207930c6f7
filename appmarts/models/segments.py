"""Customer segmentation by k-means on recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from appmarts.jobs import job
from appmarts.plans.rfm.history import compute_stats_as_of
from appmarts.scratch import materialize
from appmarts.settings import LAST_SNAPSHOT
from appmarts.sources.inputs import read_input

RFM_FEATURES = ("days_idle", "cnt_orders", "total")

# K-means can converge to a poor local optimum, so keep the best of several initializations.
SEEDS = (1, 2, 3)

Point = list[float]


def standardize_features(buyers: DataFrame) -> Column:
    """Log-transform the RFM features and scale each to mean 0 and variance 1 over ``buyers``."""
    log_features = [F.log1p(F.greatest(name, F.lit(0))) for name in RFM_FEATURES]
    moments = buyers.agg(
        *[F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in log_features]
    ).first()
    return F.array(
        *[
            (feature - mean) / stddev if stddev else F.lit(0.0)
            for feature, (mean, stddev) in zip(log_features, moments, strict=True)
        ]
    )


def find_nearest_centroid(centroids: list[Point]) -> Column:
    """Return the squared ``distance`` and ``cluster`` index of the centroid nearest ``point``."""
    distances = [
        F.struct(
            sum(
                (F.col("point")[axis] - x) ** 2 for axis, x in enumerate(centroid)
            ).alias("distance"),
            F.lit(cluster_id).alias("cluster"),
        )
        for cluster_id, centroid in enumerate(centroids)
    ]
    return F.array_min(F.array(*distances))


def fit_centroids(points: DataFrame, clusters: int) -> list[Point]:
    """Fit centroids to distinct weighted points, ensuring that no cluster is empty."""
    sample_rows = points.limit(clusters + 1).collect()
    if len(sample_rows) <= clusters:
        return sorted(row["point"] for row in sample_rows)

    vectors = points.withColumn("features", array_to_vector("point"))
    kmeans = KMeans(k=clusters, weightCol="count", maxIter=100, tol=0.005)
    models = [kmeans.setSeed(seed).fit(vectors) for seed in SEEDS]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [centroid.tolist() for centroid in best_model.clusterCenters()]
    while True:
        assigned_clusters = (
            points.select(find_nearest_centroid(centroids)["cluster"])
            .distinct()
            .collect()
        )
        centroids = sorted(centroids[cluster_id] for (cluster_id,) in assigned_clusters)
        if len(centroids) == clusters:
            return centroids
        # K-means left a cluster empty; reseed it with the point farthest from its centroid.
        centroids.append(
            points.agg(
                F.max_by("point", find_nearest_centroid(centroids)["distance"])
            ).first()[0]
        )


def cluster_buyers(orders: DataFrame, day: date, clusters: int = 7) -> DataFrame:
    """Assign each buyer as of ``day`` to a ``cluster``, numbered most recently active first."""
    buyers = materialize(
        compute_stats_as_of(orders, day)
        .withColumn("days_idle", F.datediff(F.lit(day), "last_order_day"))
        .fillna({"total": 0})
        .select("user_id", *RFM_FEATURES)
    )
    buyer_features = buyers.withColumn("point", standardize_features(buyers))
    centroids = fit_centroids(
        materialize(buyer_features.groupBy("point").count()), clusters
    )
    cluster = find_nearest_centroid(centroids)["cluster"] if centroids else F.lit(0)
    return buyer_features.withColumn("cluster", cluster).drop("point")


@job
def rfm_clusters(
    spark: SparkSession, input_dir: str, day: date = LAST_SNAPSHOT, clusters: int = 7
) -> DataFrame:
    """Segment customers with k-means, as an alternative to the seven rule-based segments."""
    return cluster_buyers(read_input(spark, input_dir, "shop_orders"), day, clusters)
