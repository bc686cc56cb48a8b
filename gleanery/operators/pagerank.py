"""Weighted PageRank, iterated to convergence.

Dangling nodes (those with no outgoing edges) distribute their score uniformly, which only scales all scores by the
same factor. The iteration therefore drops that score and normalises once at the end. Steps then need no global sum,
and on a small graph a whole cycle of steps runs as one Spark job.

After each cycle, the iterates are linearly combined to cancel the slowly decaying error terms (reduced rank
extrapolation; Sidi, 2008). This takes about a third as many steps as plain power iteration.
"""

from collections.abc import Callable
from functools import reduce
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from gleanery.functions.numbers import double_sql
from gleanery.operators.joins import (
    LOOP_BROADCASTS,
    fits_broadcast,
    lazy_hot_keys,
    lookup_join,
    repeated_joins,
)
from gleanery.workspace import materialize, materialize_with_count

CYCLE_STEPS = 10
MAX_CYCLES = 100


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return each ``node`` and its PageRank ``score``, normalised to a mean of 1.

    ``edges`` must be materialized and directed from ``node`` to ``other_node``, with a ``weight``. Iteration stops
    when the relative change from one more step would be at most ``tolerance`` for every score.
    """
    endpoints = edges.selectExpr(
        "inline(array(struct(node, weight), struct(other_node AS node, 0 * weight AS weight)))"
    )
    nodes, n_nodes = materialize_with_count(
        endpoints.groupBy("node").agg(F.sum("weight").alias("outgoing"))
    )
    scores = nodes.select("node", lit(1.0).alias("score"))
    if not n_nodes:
        return scores

    shares = lookup_join(edges, nodes, ["node"], weight="outgoing")
    shares = shares.select(
        "node", "other_node", (damping * col("weight") / col("outgoing")).alias("share")
    )
    # A self-loop with a null share carries each node's earlier iterates into the next step.
    transitions = materialize(shares.union(nodes.select("node", "node", lit(None))))
    # Catalyst would infer this null check for only some steps. Adding it here lets all steps reuse one broadcast.
    transitions = transitions.filter("other_node IS NOT NULL")

    run_cycle = (
        _run_chained_cycle
        if fits_broadcast(transitions, LOOP_BROADCASTS)
        else _run_materialized_cycle
    )
    with repeated_joins(
        transitions, ["node"], lazy_hot_keys(nodes, ["node"], "outgoing")
    ) as along_routes:
        for _ in range(MAX_CYCLES):
            scores = _extrapolate(
                run_cycle(scores.selectExpr("node", "score AS x0"), along_routes)
            )
            mean_score, max_change = scores.selectExpr(
                "avg(score)", "max(abs(change) / score)"
            ).first()
            if max_change <= tolerance:
                return scores.select("node", (col("score") / mean_score).alias("score"))
    raise RuntimeError(f"PageRank did not converge in {MAX_CYCLES * CYCLE_STEPS} steps")


def _run_chained_cycle(
    iterates: DataFrame, along_routes: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add one cycle of iterate columns after ``x0`` in a single query plan, reusing one broadcast for all steps."""
    for step in range(CYCLE_STEPS):
        iterates = _power_iteration_step(
            along_routes(iterates), step, *iterates.columns[1:]
        )
    return iterates


def _run_materialized_cycle(
    start: DataFrame, along_routes: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add one cycle of iterate columns after ``x0``, materializing each step separately.

    In a single plan, every task would report the metrics of all earlier steps to the driver, and every step would
    shuffle all earlier iterates.
    """
    iterates = [start]
    for step in range(CYCLE_STEPS):
        iterates.append(
            materialize(_power_iteration_step(along_routes(iterates[-1]), step))
        )
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), iterates
    )
    return unioned.groupBy("node").agg(
        *(F.max(name).alias(name) for name in unioned.columns[1:])
    )


def _power_iteration_step(contributions: DataFrame, step: int, *kept: str) -> DataFrame:
    """Compute the iterate after ``x<step>``, retaining the ``kept`` columns. Scores are in units of the base score."""
    previous_iterates = (
        expr(f"max(if(share IS NULL, {name}, NULL)) AS {name}") for name in kept
    )
    next_iterate = expr(f"1 + zeroifnull(sum(share * x{step})) AS x{step + 1}")
    return contributions.groupBy(col("other_node").alias("node")).agg(
        *previous_iterates, next_iterate
    )


def _extrapolate(iterates: DataFrame) -> DataFrame:
    """Combine a cycle's iterates into the ``score`` that minimises the residual, which is returned as ``change``."""
    deltas = [f"(x{step + 1} - x{step})" for step in range(CYCLE_STEPS)]
    inner_products = ", ".join(
        f"sum({a} * {b} / x{CYCLE_STEPS})" for a, b in product(deltas, repeat=2)
    )
    iterates = materialize(iterates)
    gram = np.reshape(
        iterates.selectExpr(f"array({inner_products})").first()[0],
        (CYCLE_STEPS, CYCLE_STEPS),
    )

    norms = np.sqrt(np.diag(gram))
    if norms.all():
        regularised = gram / np.outer(norms, norms) + 1e-14 * np.eye(CYCLE_STEPS)
        coefficients = np.linalg.solve(regularised, 1 / norms) / norms
    else:
        coefficients = (norms == 0).astype(float)
    weights = [double_sql(weight) for weight in coefficients / coefficients.sum()]
    score = " + ".join(f"{weight} * x{step}" for step, weight in enumerate(weights, 1))
    residual = " + ".join(
        f"{weight} * {delta}" for weight, delta in zip(weights, deltas)
    )
    return iterates.selectExpr(
        "node", f"greatest({score}, 1D) AS score", f"{residual} AS change"
    )
