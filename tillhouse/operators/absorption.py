"""Absorption probabilities of a Markov chain defined by observed transition counts.

The probabilities solve a linear system with one equation per state. Each iteration is a join and an aggregation.

States with a single successor, such as those on a crawler's long path or cycle, are first eliminated by pointer
jumping, which doubles the distance covered in each iteration. The remaining equations are solved with the generalized
conjugate residual method (Eisenstat, Elman and Schultz, 1983). Unlike fixed-point iteration, it is not slowed down by
walks that stay in a cycle for a long time. It converges because no state is entered more often than it is visited,
which makes the system positive definite when weighted by visits.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import IterationCheckpointer, pin

TOLERANCE = 1e-13
"""Maximum residual: the difference between a state's probability and the weighted mean over its successors."""

MAX_ITERATIONS = 1_000

_MAX_SEARCH_DIRECTIONS = 32
_NEGLIGIBLE_PROBABILITY = 1e-20


class ConvergenceError(ArithmeticError):
    """Raised when the solver does not reach the tolerance within the iteration limit."""


def absorption_probabilities(
    transition_counts: DataFrame,
    tolerance: float = TOLERANCE,
    max_passes: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return each ``state`` with its ``visits`` and the ``probability`` that a walk starting there ends in success.

    ``transition_counts`` has one row per (``state``, ``next_state``), with the observed count in ``moves``. A null
    ``next_state`` ends the walk, and ``successes`` counts the successful endings. The counts must come from complete
    walks so that every walk can terminate. If success is unreachable, every term is exactly 0 and so is the result.
    """
    transition_counts = pin(transition_counts)
    is_exit = ~F.col("next_state").eqNullSafe(F.col("state"))
    states = transition_counts.groupBy("state").agg(
        F.sum("moves").alias("visits"),
        F.sum(F.when(is_exit, F.col("moves"))).alias("exits"),
        F.sum("successes").alias("successes"),
        F.count_if(F.col("next_state") != F.col("state")).alias("successors"),
    )
    states = pin(states.withColumn("gain", F.col("successes") / F.col("exits")))
    transitions = lookup_join(
        transition_counts.filter("next_state != state"),
        states.drop("successes"),
        "state",
        "inner",
    )
    transitions = transitions.select(
        "state",
        "successors",
        "next_state",
        (F.col("moves") / F.col("exits")).alias("chance"),
    )

    is_branching = F.col("successors") > 1
    paths = _compress_paths(
        states.filter(~is_branching).join(
            transitions.filter(~is_branching), "state", "left"
        )
    )
    reduced_transitions = pin(
        _follow_paths(
            transitions.filter(is_branching).withColumn("gain", F.lit(0.0)), paths
        )
    )
    path_gains = reduced_transitions.groupBy("state").agg(
        F.sum("gain").alias("on_paths")
    )
    equations = states.join(path_gains, "state").select(
        "state", "exits", (F.col("gain") + F.col("on_paths")).alias("gain")
    )
    solution = _solve_linear_system(
        equations,
        reduced_transitions.filter(F.col("next_state").isNotNull()),
        tolerance,
        max_passes,
    )

    path_values = lookup_join(
        paths, solution.toDF("next_state", "value"), "next_state"
    ).select("state", F.col("gain") + F.zeroifnull(F.col("chance") * F.col("value")))
    probability = F.when(F.col("value") > 0, F.least("value", F.lit(1.0))).otherwise(
        0.0
    )
    return states.join(solution.union(path_values), "state").select(
        "state", "visits", probability.alias("probability")
    )


def _follow_paths(transitions: DataFrame, paths: DataFrame) -> DataFrame:
    """Redirect each transition that enters one of ``paths`` to the end of that path, accumulating its ``gain``."""
    path_lookup = paths.select(
        F.col("state").alias("next_state"),
        F.struct("gain", "chance", "next_state").alias("path"),
    )
    probability = F.col("chance") * F.when(F.isnull("path"), 1.0).otherwise(
        F.col("path.chance")
    )
    end_state = F.when(F.isnull("path"), F.col("next_state")).otherwise(
        F.col("path.next_state")
    )
    return lookup_join(transitions, path_lookup, "next_state").select(
        "state",
        (F.col("gain") + F.zeroifnull(F.col("chance") * F.col("path.gain"))).alias(
            "gain"
        ),
        probability.alias("chance"),
        F.when(probability > _NEGLIGIBLE_PROBABILITY, end_state).alias("next_state"),
        F.isnotnull("path").alias("moved"),
    )


def _compress_paths(paths: DataFrame) -> DataFrame:
    """Compress paths by pointer jumping. On a cycle, the continuation probability is squared until it is negligible."""
    checkpointer = IterationCheckpointer()
    paths = checkpointer.pin(paths.select("state", "gain", "chance", "next_state"))
    while (
        not (paths := checkpointer.pin(_follow_paths(paths, paths)))
        .filter("moved")
        .isEmpty()
    ):
        pass
    return paths


def _solve_linear_system(
    equations: DataFrame, transitions: DataFrame, tolerance: float, max_passes: int
) -> DataFrame:
    """Solve for each state's ``value``: its ``gain`` plus the probability-weighted values of its successors.

    Each iteration applies the system matrix to the residual to get its ``image``, orthogonalizes both against earlier
    iterations, and takes the step in that direction that minimizes the residual. Only inner products and the maximum
    residual are collected to the driver.
    """
    empty_array = F.array().cast("array<double>")
    initial_columns = {
        "value": F.lit(0.0),
        "residual": F.col("gain"),
        "directions": empty_array,
        "images": empty_array,
    }
    df = equations.withColumns(initial_columns).drop("gain")
    checkpointer = IterationCheckpointer()
    max_residual = math.inf
    for iteration in range(max_passes):
        successor_residuals = lookup_join(
            transitions,
            df.select(F.col("state").alias("next_state"), "residual"),
            "next_state",
            "inner",
        )
        expected = successor_residuals.groupBy("state").agg(
            F.expr("sum(chance * residual) AS expected")
        )
        df = df.join(expected, "state", "left").withColumn(
            "image", F.expr("residual - zeroifnull(expected)")
        )
        previous_images = [
            f"images[{index}]"
            for index in range(min(iteration, _MAX_SEARCH_DIRECTIONS))
        ]
        inner_products = ", ".join(
            f"sum(exits * image * {other})"
            for other in ("image", "residual", *previous_images)
        )
        observation = Observation()
        df = checkpointer.pin(
            df.observe(
                observation,
                F.expr(f"array(max(abs(residual)), {inner_products}) AS figures"),
            )
        )
        max_residual, squared_norm, residual_dot, *coefficients = observation.get[
            "figures"
        ]
        if max_residual is None or max_residual <= tolerance:
            return df.select("state", "value")
        # Floor the norm to guard against catastrophic cancellation. Overestimating it only shortens this step.
        norm = math.sqrt(
            max(
                squared_norm - sum(coeff**2 for coeff in coefficients),
                squared_norm * 1e-14,
            )
        )
        df = _update_solution(df, coefficients, norm, residual_dot / norm)
    raise ConvergenceError(
        f"An equation is still off by {max_residual:.3g} after {max_passes} passes."
    )


def _update_solution(
    df: DataFrame, coefficients: list[float], norm: float, step_size: float
) -> DataFrame:
    def orthonormalize(vector_column: str, basis_column: str) -> Column:
        projection = "".join(
            f" - {coeff!r}D * {basis_column}[{index}]"
            for index, coeff in enumerate(coefficients)
        )
        return F.expr(f"({vector_column}{projection}) / {norm!r}D")

    orthonormalized = {
        "direction": orthonormalize("residual", "directions"),
        "image": orthonormalize("image", "images"),
    }
    return df.withColumns(orthonormalized).selectExpr(
        "state",
        "exits",
        f"value + {step_size!r}D * direction AS value",
        f"residual - {step_size!r}D * image AS residual",
        f"slice(array_prepend(directions, direction), 1, {_MAX_SEARCH_DIRECTIONS}) AS directions",
        f"slice(array_prepend(images, image), 1, {_MAX_SEARCH_DIRECTIONS}) AS images",
    )
