"""Infer operating modes, which machines do not report, by clustering their readings."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit, try_divide, xxhash64, zip_with

from gleanery.functions.bands import N_SIGNALS, SIGNALS, ToleranceBands
from gleanery.functions.numbers import double_array
from gleanery.sources.signals import load_live_readings, load_bands
from gleanery.workspace import materialize_with_metrics, run_concurrently

N_MODES = 4

# k-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
N_STARTS = 3
MAX_ITERATIONS = 2000


def cluster_operating_modes(
    readings: DataFrame, bands: ToleranceBands, n_modes: int = N_MODES
) -> DataFrame:
    """Assign each complete, in-band reading a ``mode_no`` and compute its ``sq_distance`` from that mode's centroid.

    Values are scaled by their nominal values so that large-magnitude signals do not dominate the distance.
    """
    nominal_values = [bands.nominal.get(signal_no, 0.0) for signal_no in SIGNALS]
    scaled_values = zip_with(
        "values",
        double_array(nominal_values),
        lambda value, ref: try_divide(value, ref),
    )
    healthy_readings = readings.filter(lit(all(nominal_values)) & bands.all_inside())
    points = healthy_readings.select(
        "line_id", "machine_id", scaled_values.alias("point")
    )
    points, metrics = materialize_with_metrics(
        points, differ=F.min(xxhash64("point")) != F.max(xxhash64("point"))
    )
    if not metrics["differ"]:
        return points.selectExpr(
            "line_id", "machine_id", "1 AS mode_no", "0D AS sq_distance"
        )

    points = points.withColumn("features", array_to_vector("point"))
    estimators = (
        KMeans(k=n_modes, seed=seed, maxIter=MAX_ITERATIONS, tol=1e-6)
        for seed in range(N_STARTS)
    )
    models = run_concurrently(
        readings.sparkSession,
        *(partial(estimator.fit, points) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= MAX_ITERATIONS:
        raise RuntimeError(f"the modes did not settle in {MAX_ITERATIONS} iterations")

    labelled = best_model.transform(points).selectExpr(
        "line_id", "machine_id", "prediction + 1 AS mode_no", "point"
    )
    means_sql = ", ".join(f"avg(point[{index}])" for index in range(N_SIGNALS))
    centroids = labelled.groupBy("mode_no").agg(
        expr(f"array({means_sql})").alias("centre")
    )
    sq_distance_sql = " + ".join(
        f"pow(point[{index}] - centre[{index}], 2)" for index in range(N_SIGNALS)
    )
    # Safe to broadcast: there are at most `n_modes` centroids.
    return labelled.join(broadcast(centroids), "mode_no").selectExpr(
        "line_id", "machine_id", "mode_no", f"{sq_distance_sql} AS sq_distance"
    )


def machine_operating_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every healthy live reading with one of four operating modes.

    Returns ``line_id``, ``machine_id``, ``mode_no`` and the reading's ``sq_distance`` from that mode's centroid.
    """
    return cluster_operating_modes(
        load_live_readings(spark, data_dir), load_bands(spark, data_dir)
    )
