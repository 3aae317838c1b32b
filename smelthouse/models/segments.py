"""Customer segmentation by recency, frequency and monetary value (RFM).

K-means needs many iterations and several restarts, so it runs on customers pre-aggregated to a grid, with one
weighted point per non-empty cell. The number of cells levels off as the number of customers grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smelthouse.concurrency import map_jobs
from smelthouse.frames import observe_metrics
from smelthouse.functions.dates import day_literal
from smelthouse.functions.money import total
from smelthouse.plans.layers import Layers
from smelthouse.reports.customers import get_order_lines_until, filter_known_customers
from smelthouse.storage.scratch import pin

FEATURES = ("recency_days", "order_days", "spend")
NUM_SEGMENTS = 5
NUM_RESTARTS = 4

# Cells per standard deviation. The grid is refined while the quantisation error exceeds 1% of the clustering cost.
GRID_RESOLUTIONS = (16, 1_024, 2**40)
MAX_QUANTISATION_ERROR = 0.01

Point = Sequence[float]


def customer_segments(layers: Layers, segments: int = NUM_SEGMENTS) -> DataFrame:
    """Return RFM features and a ``segment`` for each customer with orders. Segment 0 has the lowest typical spend."""
    rfm = (
        get_order_lines_until(layers, layers.today)
        .groupBy("customer_id")
        .agg(
            F.datediff(day_literal(layers.today), F.max("sls_order_dt")).alias(
                "recency_days"
            ),
            F.count_distinct("sls_order_dt").alias("order_days"),
            F.greatest(total("sls_sales"), F.lit(0)).alias("spend"),
        )
    )
    customers = pin(filter_known_customers(rfm, layers))
    features = _standardise_log_features(customers)
    centroids = sorted(
        _fit_centroids(customers.select(*features), segments),
        key=lambda centroid: centroid[::-1],
    )
    distances = [
        F.struct(
            sum((x - c) * (x - c) for x, c in zip(features, centroid, strict=True)),
            F.lit(index).alias("number"),
        )
        for index, centroid in enumerate(centroids)
    ]
    return customers.withColumn("segment", F.array_min(F.array(*distances))["number"])


def _standardise_log_features(customers: DataFrame) -> list[Column]:
    """Log-transform features to limit the influence of catch-all accounts, then standardise to weight them equally."""
    stats = customers.agg(
        *[
            F.struct(F.avg(F.log1p(name)), F.stddev_pop(F.log1p(name)))
            for name in FEATURES
        ]
    )
    return [
        ((F.log1p(name) - mean) / stddev if stddev else F.lit(0.0)).alias(name)
        for name, (mean, stddev) in zip(FEATURES, stats.first(), strict=True)
    ]


def _fit_centroids(points: DataFrame, segments: int) -> list[Point]:
    centroids = []
    for resolution in GRID_RESOLUTIONS:
        cells, metrics = observe_metrics(
            _aggregate_to_grid(points, resolution),
            n=F.count("*"),
            hidden=F.sum("scatter"),
        )
        cells = pin(cells)
        if metrics.get["n"] <= segments:
            centroids = [tuple(cell) for cell in cells.select(*FEATURES).collect()]
            cost = 0.0
        else:
            model = _fit_best_kmeans(cells, segments)
            centroids = [centroid.tolist() for centroid in model.clusterCenters()]
            cost = model.summary.trainingCost
        if (metrics.get["hidden"] or 0.0) <= MAX_QUANTISATION_ERROR * cost:
            break
    return centroids or [(0.0,) * len(FEATURES)]


def _aggregate_to_grid(points: DataFrame, resolution: int) -> DataFrame:
    cell_keys = [
        F.floor(F.col(name) * resolution).alias(f"{name}_cell") for name in FEATURES
    ]
    return points.groupBy(*cell_keys).agg(
        *[F.avg(name).alias(name) for name in FEATURES],
        F.count("*").alias("weight"),
        (sum(map(F.var_pop, FEATURES)) * F.count("*")).alias("scatter"),
    )


def _fit_best_kmeans(cells: DataFrame, segments: int) -> KMeansModel:
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        cells
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=segments, seed=seed, weightCol="weight", maxIter=50, tol=0.01
        ).fit(vectors)

    return min(
        map_jobs(cells.sparkSession, fit, range(NUM_RESTARTS)),
        key=lambda model: model.summary.trainingCost,
    )
