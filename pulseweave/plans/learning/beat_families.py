"""Clusters the archive's beats by waveform shape so clinicians can review clusters instead of individual beats."""

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    avg,
    col,
    count,
    count_if,
    lit,
    struct,
    transform,
)

from pulseweave.operators.beats import get_all_beats
from pulseweave.operators.chunks import get_first_lead_chunks, add_surrounding_values
from pulseweave.sources.archive import Archive
from pulseweave.sources.workspace import materialize

NUM_CLUSTERS = 8

# The waveform is sampled every centisecond, from 0.08 s before the beat to 0.16 s after it.
SHAPE_OFFSETS_CS = range(-8, 17)

# Clustering has converged when another iteration would reassign at most this fraction of the beats.
CONVERGENCE_TOLERANCE = 0.005

# Round to this many decimals (in mV) so shapes that differ only by floating-point error compare equal.
_SHAPE_DECIMALS = 9

Centroids = list[list[float]]


def beat_shapes(archive: Archive) -> DataFrame:
    """Return the mean-centred waveform as ``shape`` for each beat whose surrounding samples are present and finite."""
    mean = aggregate("values", lit(0.0), lambda acc, value: acc + value) / len(
        SHAPE_OFFSETS_CS
    )
    shape = transform(
        "values", lambda value: F.round(value - col("mean"), _SHAPE_DECIMALS)
    )
    return (
        add_surrounding_values(
            get_first_lead_chunks(archive), get_all_beats(archive), SHAPE_OFFSETS_CS
        )
        .withColumn("mean", mean)
        .filter(col("mean").isNotNull())
        .select("record_id", "sample_index", "symbol", shape.alias("shape"))
    )


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return a struct of the squared ``distance`` from ``shape`` to the nearest centroid and its ``cluster`` index."""

    @arrow_udf("distance double, cluster int")
    def nearest_centroid_udf(shapes: pa.Array) -> pa.Array:
        points = shapes.flatten().to_numpy().reshape(len(shapes), len(centroids[0]))
        distances = np.array(
            [np.square(points - centroid).sum(axis=1) for centroid in centroids]
        )
        fields = distances.min(axis=0), distances.argmin(axis=0).astype(np.int32)
        return pa.StructArray.from_arrays(fields, ["distance", "cluster"])

    return nearest_centroid_udf("shape")


def fit_kmeans(shapes: DataFrame, centroids: Centroids, num_clusters: int) -> Centroids:
    """Iterate k-means until the assignments converge with as many non-empty clusters as possible.

    A single pass computes the next centroids and counts the beats reassigned by the previous iteration. An empty
    or missing cluster is reseeded with the shape farthest from its nearest centroid.
    """
    previous: Centroids | None = None
    while True:
        is_reassigned = (
            col("nearest.cluster") != _nearest_centroid(previous)["cluster"]
            if previous
            else lit(True)
        )
        cluster_stats = (
            shapes.withColumn("nearest", _nearest_centroid(centroids))
            .withColumn("moved", is_reassigned)
            .groupBy("nearest.cluster")
            .agg(
                array(
                    *[avg(col("shape")[index]) for index in range(len(centroids[0]))]
                ).alias("mean"),
                F.max(struct("nearest.distance", "shape")).alias("farthest"),
                (F.min("shape") != F.max("shape")).alias("is_mixed"),
                count_if("moved").alias("moved"),
                count("*").alias("beats"),
            )
            .collect()
        )
        if sum(row.moved for row in cluster_stats) <= CONVERGENCE_TOLERANCE * sum(
            row.beats for row in cluster_stats
        ):
            return previous
        means = [row.mean for row in sorted(cluster_stats)]
        farthest_points = [row.farthest for row in cluster_stats if row.is_mixed]
        if len(means) < num_clusters and farthest_points:
            previous, centroids = None, [*means, max(farthest_points).shape]
        else:
            previous, centroids = (
                centroids if len(means) == len(centroids) else None
            ), means


def cluster_shapes(shapes: DataFrame, num_clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Replace each beat's ``shape`` with its ``cluster``. Only per-cluster aggregates are collected to the driver."""
    shapes = materialize(shapes, "beat-shapes")
    if shapes.isEmpty():
        return shapes.withColumn("cluster", lit(0)).drop("shape")
    # The block solver fails when there are fewer distinct shapes than clusters.
    kmeans = KMeans(k=num_clusters, maxIter=25, seed=1, solver="row")
    initial_model = kmeans.fit(
        shapes.select(array_to_vector("shape").alias("features"))
    )
    centroids = fit_kmeans(
        shapes,
        [centroid.tolist() for centroid in initial_model.clusterCenters()],
        num_clusters,
    )
    return shapes.withColumn("cluster", _nearest_centroid(centroids)["cluster"]).drop(
        "shape"
    )


def beat_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the archive's beats into eight clusters by waveform shape."""
    return cluster_shapes(beat_shapes(Archive.load(spark, data_dir)))
