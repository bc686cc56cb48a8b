"""Multivariate anomaly scoring, which detects faults even when every signal stays within its tolerance band."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, expr

from gleanery.filesystem import FileSystem
from gleanery.functions.bands import N_SIGNALS, ToleranceBands, all_finite
from gleanery.functions.numbers import double_sql
from gleanery.sources.lines import read_lines
from gleanery.sources.signals import (
    load_history_readings,
    load_live_readings,
    load_bands,
    melt,
    parse_valid_readings,
)
from gleanery.workspace import output_folder

MODEL_FILE = "anomaly_model.json"

# Signals are treated as linearly dependent if their correlation matrix has an eigenvalue below this threshold.
SINGULARITY_THRESHOLD = 1e-12


@dataclass(frozen=True)
class AnomalyModel:
    """The ``mean`` and sample ``covariance`` of ``n`` healthy readings; both are None if there are too few samples."""

    n: int
    mean: list[float] | None = None
    covariance: list[list[float]] | None = None

    def save(self, spark: SparkSession, model_dir: str) -> None:
        FileSystem(spark, model_dir).create_text(
            f"{model_dir}/{MODEL_FILE}", json.dumps(asdict(self))
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "AnomalyModel":
        return cls(
            **json.loads(
                FileSystem(spark, model_dir).read_text(f"{model_dir}/{MODEL_FILE}")
            )
        )

    def whitening(self) -> np.ndarray | None:
        """Return the lower triangular whitening matrix, or None if the covariance is missing, non-finite or singular."""
        if (
            self.covariance is None
            or not np.isfinite(self.covariance).all()
            or min(np.diag(self.covariance)) <= 0
        ):
            return None
        stddev = np.sqrt(np.diag(self.covariance))
        correlation = self.covariance / np.outer(stddev, stddev)
        if np.linalg.eigvalsh(correlation)[0] < SINGULARITY_THRESHOLD:
            return None
        return np.linalg.inv(np.linalg.cholesky(correlation)) / stddev


def _deviations_sql(centre: Sequence[float]) -> list[str]:
    """Build SQL expressions that subtract ``centre`` from the values of a complete reading.

    The coalesce makes each value non-nullable, which avoids a null check in every downstream multiplication.
    """
    return [
        f"(coalesce(get(values, {index}), 0D) - {double_sql(value)})"
        for index, value in enumerate(centre)
    ]


def train_anomaly_model(history: DataFrame, bands: ToleranceBands) -> AnomalyModel:
    """Fit one model on the complete, in-band readings of all machines, in a single pass.

    Values are shifted by one of those readings before summing, to avoid catastrophic cancellation when they are large
    relative to their variation.
    """
    healthy_readings = history.filter(bands.all_inside())
    reference_row = healthy_readings.first()
    if reference_row is None:
        return AnomalyModel(n=0)
    deviations = healthy_readings.selectExpr(
        f"array({', '.join(_deviations_sql(reference_row['values']))}) AS values"
    )
    product_sums_sql = ", ".join(
        f"sum(value * get(values, {index}))" for index in range(N_SIGNALS)
    )
    by_signal = melt(deviations, "values").groupBy("signal_no")
    signal_stats = by_signal.agg(
        count("*"), avg("value"), expr(f"array({product_sums_sql})")
    ).collect()

    _, (n, *_), mean_offset, product_sums = zip(*sorted(signal_stats))
    if n <= N_SIGNALS:
        return AnomalyModel(n)
    covariance = (np.array(product_sums) - n * np.outer(mean_offset, mean_offset)) / (
        n - 1
    )
    return AnomalyModel(
        n, np.add(reference_row["values"], mean_offset).tolist(), covariance.tolist()
    )


def score_readings(
    readings: DataFrame, model: AnomalyModel, *keep_cols: str
) -> DataFrame:
    """Return ``keep_cols`` and a ``score`` (squared Mahalanobis distance from the mean) for each complete reading.

    The score is null if the model's covariance is missing or singular.
    """
    complete = readings.filter(all_finite())
    whitening = model.whitening()
    if whitening is None:
        return complete.selectExpr(*keep_cols, "double(NULL) AS score")
    centred = complete.selectExpr(
        *keep_cols,
        *(f"{sql} AS d{j}" for j, sql in enumerate(_deviations_sql(model.mean))),
    )
    components = (
        " + ".join(f"{double_sql(row[j])} * d{j}" for j in range(i + 1))
        for i, row in enumerate(whitening)
    )
    return centred.selectExpr(
        *keep_cols,
        " + ".join(f"pow({component}, 2)" for component in components) + " AS score",
    )


def run_anomaly_scores(spark: SparkSession, source: str, model_dir: str) -> DataFrame:
    """Use a saved model to score the sensor lines in the text files matching a glob pattern."""
    readings = parse_valid_readings(read_lines(spark, source))
    return score_readings(
        readings, AnomalyModel.load(spark, model_dir), "machine_id", "date_time"
    )


def signal_anomaly_scores(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train a covariance model on the historical readings, save it and score the live readings.

    Returns ``line_id``, ``machine_id`` and ``score`` for each complete reading. Healthy readings score about 19 on
    average.
    """
    model = train_anomaly_model(
        load_history_readings(spark, data_dir), load_bands(spark, data_dir)
    )
    model.save(spark, output_folder(spark, target))
    return score_readings(
        load_live_readings(spark, data_dir), model, "line_id", "machine_id"
    )
