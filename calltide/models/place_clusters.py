"""K-means clustering of high-volume locations by the time-of-day distribution of their calls."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calltide.analytics.places import filter_located_calls
from calltide.schemas import CALL_TIME, LOCATION_KEY
from calltide.sources.scratch import cached, materialize, save

BANDS = 6

_SEED = 7
_MAX_STEPS = 100

# Clustering has converged once less than this fraction of locations would be reassigned.
_CONVERGENCE_TOLERANCE = 0.005

Centres = list[list[float]]


def hour_profiles(calls: DataFrame, min_calls: int) -> DataFrame:
    """Return the fraction of calls per 4-hour band for locations with at least ``min_calls``."""
    band_shares = [
        F.count_if(F.col("band") == band) / F.count("*") for band in range(BANDS)
    ]
    return (
        filter_located_calls(calls)
        .withColumn("band", F.floor(F.hour(CALL_TIME) * BANDS / 24))
        .groupBy(*LOCATION_KEY)
        .agg(F.count("*").alias("call_count"), F.array(*band_shares).alias("profile"))
        .filter(F.col("call_count") >= min_calls)
    )


def _distances(centres: Centres) -> Column:
    """Return the Euclidean distance from ``profile`` to each centre."""

    def distance_to(centre: Column) -> Column:
        squared_diffs = F.zip_with("profile", centre, lambda x, y: (x - y) * (x - y))
        return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))

    return F.transform(F.lit(centres).cast("array<array<double>>"), distance_to)


def _nearest(centres: Centres) -> Column:
    distances = _distances(centres)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _cluster_means(points: DataFrame, centres: Centres) -> DataFrame:
    """Assign points to ``centres`` and return the mean profile of each non-empty cluster."""
    weight = F.col("places")
    means = [
        F.sum(F.col("profile")[band] * weight) / F.sum(weight) for band in range(BANDS)
    ]
    return points.groupBy(_nearest(centres).alias("cluster_no")).agg(
        F.array(*means).alias("centre"), F.sum("places").alias("place_count")
    )


def _initial_centres(points: DataFrame, num_clusters: int) -> Centres:
    first_rows = points.take(num_clusters + 1)
    if len(first_rows) <= num_clusters:
        return sorted(row.profile for row in first_rows)
    vectors = points.select(
        array_to_vector(F.col("profile")).alias("features"), "places"
    )
    model = KMeans(k=num_clusters, weightCol="places", seed=_SEED).fit(vectors)
    return [centre.tolist() for centre in model.clusterCenters()]


def _refine_centres(
    points: DataFrame, centres: Centres, num_clusters: int
) -> tuple[Centres, Centres]:
    """Iterate until all clusters are non-empty and stable; return the centres and exact means.

    MLlib stops at a fixed iteration limit and may leave a cluster empty, so its result is checked
    and refined. An empty cluster is reinitialised at the profile farthest from its nearest centre.
    """
    for _ in range(_MAX_STEPS):
        means = [
            row.centre for row in sorted(_cluster_means(points, centres).collect())
        ]
        if len(means) < num_clusters:
            farthest = F.max(F.struct(F.array_min(_distances(means)), "profile"))[
                "profile"
            ]
            centres = [*means, points.agg(farthest).first()[0]]
            continue
        reassigned = (_nearest(centres) != _nearest(means)).cast("long") * F.col(
            "places"
        )
        if (
            points.agg(F.sum(reassigned) / F.sum("places")).first()[0]
            < _CONVERGENCE_TOLERANCE
        ):
            return centres, means
        centres = means
    raise RuntimeError(f"the clusters did not settle within {_MAX_STEPS} steps")


def cluster_places(
    calls: DataFrame, centres_path: str, num_clusters: int = 5, min_calls: int = 10
) -> DataFrame:
    """Return each high-volume location with its k-means cluster and distance to the cluster mean.

    The means are saved to ``centres_path``. Identical profiles are clustered as one weighted point.
    """
    profiles = materialize(hour_profiles(calls, min_calls))
    with cached(
        profiles.groupBy("profile").agg(F.count("*").alias("places"))
    ) as points:
        centres = means = _initial_centres(points, num_clusters)
        if points.count() > num_clusters:
            centres, means = _refine_centres(points, centres, num_clusters)
        save(_cluster_means(points, centres), centres_path)
    return (
        profiles.withColumn("cluster_no", _nearest(centres))
        .withColumn("centre_distance", F.get(_distances(means), F.col("cluster_no")))
        .drop("profile")
    )
