"""Fit per-machine nominal values as an alternative to one manually maintained global set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from gleanery.functions.bands import TOLERANCE_RATIO, is_out_of_band
from gleanery.functions.numbers import is_finite
from gleanery.operators.joins import lookup_join
from gleanery.operators.medians import exact_medians
from gleanery.plans.signals.alerts import SENSOR_KEY
from gleanery.sources.signals import load_history_readings, load_live_readings, melt
from gleanery.workspace import materialize, output_folder


def compute_nominal_values(history: DataFrame) -> DataFrame:
    """Compute each sensor's ``ref_value`` as the median of its ``n_train`` finite values, which is robust to faults."""
    finite_values = melt(history, "machine_id").filter(is_finite(col("value")))
    return exact_medians(finite_values, SENSOR_KEY, "value").toDF(
        *SENSOR_KEY, "n_train", "ref_value"
    )


def evaluate_nominal_values(
    baseline: DataFrame, readings: DataFrame, ratio: float = TOLERANCE_RATIO
) -> DataFrame:
    """Check readings against a materialized baseline, adding per-sensor counts of checked and out-of-band values."""
    numeric_values = melt(readings, "machine_id").filter(
        "value IS NOT NULL AND NOT isnan(value)"
    )
    out_of_band = is_out_of_band(col("value"), col("ref_value"), ratio)
    counts = (
        lookup_join(numeric_values, baseline, SENSOR_KEY, weight="n_train")
        .groupBy(SENSOR_KEY)
        .agg(count("*").alias("n_checked"), count_if(out_of_band).alias("n_outside"))
    )
    return baseline.join(counts, SENSOR_KEY, "left").fillna(
        0, ["n_checked", "n_outside"]
    )


def signal_baseline_fit(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Learn each machine's nominal values, store them in ``target/machine_refs`` and try them on the live lines.

    Gives each sensor's ``ref_value`` with the ``n_train`` values behind it, and how many live numbers it checked
    (``n_checked``) and would have flagged (``n_outside``).
    """
    nominal_values = compute_nominal_values(load_history_readings(spark, data_dir))
    baseline = materialize(
        nominal_values, f"{output_folder(spark, target)}/machine_refs"
    )
    return evaluate_nominal_values(baseline, load_live_readings(spark, data_dir))
