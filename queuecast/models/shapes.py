"""Cluster days by the shape of their wait curve, such as a morning peak or an evening peak."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuecast.operators.observations import is_plausible_wait
from queuecast.schemas import POSTED
from queuecast.sources.workspace import materialize

# Periods of the day, as inclusive ranges of minutes since 06:00.
PERIODS = {
    "morning": (0, 299),
    "midday": (300, 479),
    "afternoon": (480, 659),
    "evening": (660, 1439),
}
SHARE_COLUMNS = [f"{period}_share" for period in PERIODS]

N_SHAPE_CLUSTERS = 6
_SEEDS = range(10)


def compute_day_shapes(observations: DataFrame) -> DataFrame:
    """Return each period's mean posted wait, normalised to sum to 1, per entity and day with data in every period."""
    wait = F.col("observed_wait_time")
    period_means = [
        F.avg(F.when(F.col("mins_since_6am").between(*bounds), wait)).alias(period)
        for period, bounds in PERIODS.items()
    ]
    total = F.expr(" + ".join(PERIODS))
    return (
        observations.filter((F.col("wait_time_type") == POSTED) & is_plausible_wait())
        .groupBy("entity_code", "park_date")
        .agg(*period_means)
        .filter(total > 0)
        .select(
            "entity_code",
            "park_date",
            *((F.col(period) / total).alias(f"{period}_share") for period in PERIODS),
        )
    )


def cluster_shapes(shapes: DataFrame, k: int = N_SHAPE_CLUSTERS) -> DataFrame:
    """Add ``shape_cluster``, from 1 to ``k``, using k-means over all days. Higher-numbered clusters peak earlier."""
    centroids = sorted(_fit_centroids(shapes, k))
    distances = F.transform(
        F.lit(centroids).cast("array<array<double>>"),
        lambda centroid: sum(
            (F.col(name) - centroid[i]) ** 2 for i, name in enumerate(SHARE_COLUMNS)
        ),
    )
    return shapes.withColumn(
        "shape_cluster", F.array_position(distances, F.array_min(distances)).cast("int")
    )


def _fit_centroids(shapes: DataFrame, k: int) -> list[list[float]]:
    distinct_shapes = materialize(
        shapes.groupBy(*SHARE_COLUMNS).count(), "distinct-shapes"
    )
    if distinct_shapes.count() <= k:
        return [
            list(shape) for shape in distinct_shapes.select(SHARE_COLUMNS).collect()
        ]
    vectors = distinct_shapes.withColumn(
        "features", array_to_vector(F.array(*SHARE_COLUMNS))
    )
    for seed in _SEEDS:
        model = KMeans(k=k, weightCol="count", maxIter=300, tol=1e-5, seed=seed).fit(
            vectors
        )
        # K-means occasionally leaves a cluster empty; if so, retry with the next seed.
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return [centroid.tolist() for centroid in model.clusterCenters()]
    raise RuntimeError(
        f"k-means did not fill {k} clusters from any of {len(_SEEDS)} starts"
    )
