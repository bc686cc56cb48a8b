"""Linear regression with an L2-regularised effect per group, for any number of groups."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, covar_pop, lit

from gleanery.operators.joins import lookup_join
from gleanery.workspace import materialize_with_metrics


def with_fitted_values(
    df: DataFrame,
    response_col: str,
    feature_cols: Sequence[str],
    group_col: str,
    penalty: float = 1.0,
) -> DataFrame:
    """Add a ``fitted`` column: the sum of the intercept, the linear feature terms and the row's group effect.

    The fit minimises the squared errors plus ``penalty`` times the squared effects. The effects have a closed
    form given the other coefficients, so one aggregation per group yields a linear system whose size depends only
    on the number of features. ``df`` is scanned twice and must not contain nulls.
    """
    variables = [*feature_cols, response_col]
    index_pairs = list(combinations_with_replacement(range(len(variables) + 1), 2))
    group_stats = df.groupBy(group_col).agg(
        count("*").alias("group_size"),
        array(lit(1.0), *(avg(name) for name in variables)).alias("means"),
        *(
            covar_pop(variables[i - 1], variables[j - 1]).alias(f"covariance_{i}_{j}")
            for i, j in index_pairs
            if i
        ),
    )
    size, means = col("group_size"), col("means")
    shrinkage = size / (size + penalty)

    def build_moment(i: int, j: int):
        within_group = size * col(f"covariance_{i}_{j}") if i else 0
        return F.sum(penalty * shrinkage * means[i] * means[j] + within_group)

    group_stats, metrics = materialize_with_metrics(
        group_stats, moments=array(*(build_moment(i, j) for i, j in index_pairs))
    )
    moments = np.zeros((len(variables) + 1,) * 2)
    for (i, j), value in zip(index_pairs, metrics["moments"]):
        moments[i, j] = moments[j, i] = value or 0.0
    intercept, *slopes = _solve_normal_equations(moments[:-1, :-1], moments[:-1, -1])

    group_trend = sum(
        (slope * means[i] for i, slope in enumerate(slopes, 1)), lit(intercept)
    )
    effects = group_stats.select(
        group_col,
        size,
        (shrinkage * (means[len(variables)] - group_trend)).alias("effect"),
    )
    trend = sum(
        (slope * col(name) for name, slope in zip(feature_cols, slopes)), lit(intercept)
    )
    joined = lookup_join(df, effects, [group_col], weight="group_size")
    return joined.select(*df.columns, (trend + col("effect")).alias("fitted"))


def _solve_normal_equations(matrix: np.ndarray, rhs: np.ndarray) -> list[float]:
    """Solve the normal equations. With collinear features the solution is not unique, but the fitted values are."""
    scale = np.sqrt(np.diag(matrix))
    scale[scale == 0] = 1.0
    solution = np.linalg.lstsq(
        matrix / np.outer(scale, scale), rhs / scale, rcond=1e-12
    )[0]
    return (solution / scale).tolist()
