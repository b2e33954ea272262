"""Ridge regression on categorical factors."""

import json
from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftpanel.operators.joins import null_safe_join
from giftpanel.operators.ordered import number_rows
from giftpanel.runtime.workspace import materialise, materialise_with_metrics

# The preconditioner inverts a dense block covering this many of the most frequent levels, which takes 32 MB.
DENSE_VALUES = 2000
_TOLERANCE = 1e-11


def fit_effects(
    df: DataFrame,
    factors: Sequence[str],
    response: str,
    penalty: float,
    dense_values: int = DENSE_VALUES,
) -> DataFrame:
    """Fit one ``effect`` per ``factor`` and ``value``, and return it with the row count ``n``.

    The effects minimise the squared error of the centred response plus an L2 term weighted by ``penalty``.
    The input is scanned once to compute the co-occurrence counts that form the normal equations.
    The matrix and all vectors stay in DataFrames, so there is no limit on factor cardinality.
    ``dense_values`` only affects the number of solver iterations.
    """
    counts = materialise(_aggregate_co_occurrences(df, factors, response))
    marginals = counts.filter(F.col("b").isNull()).withColumn("rarity", -F.col("n"))
    levels, metrics = materialise_with_metrics(
        number_rows(marginals, [], ["rarity", "a"], "id"),
        mean=F.try_divide(F.sum("response"), F.sum("n")),
    )
    pairs = counts.filter(F.col("b").isNotNull())
    for side in ("a", "b"):
        pairs = null_safe_join(
            pairs,
            levels.select(F.col("a").alias(side), F.col("id").alias(f"id_{side}")),
            [side],
        )
    diagonal = levels.select(
        "id", F.col("id").alias("other"), (F.col("n") + float(penalty)).alias("weight")
    )
    matrix = materialise(
        diagonal.union(pairs.select("id_a", "id_b", "n")).union(
            pairs.select("id_b", "id_a", "n")
        )
    )

    centred = F.col("response") - F.col("n") * (metrics["mean"] or 0.0)
    initial_state = levels.select(
        "id",
        "a",
        "n",
        (F.col("n") + penalty).alias("diagonal"),
        centred.alias("residual"),
    )
    return _solve_conjugate_gradient(matrix, initial_state, dense_values).select(
        "a.factor", "a.value", "n", "effect"
    )


def _aggregate_co_occurrences(
    df: DataFrame, factors: Sequence[str], response: str
) -> DataFrame:
    """Count rows and sum the response for each single level ``a`` (``b`` is null) and each pair of levels."""

    def to_level(factor: str) -> Column:
        return F.struct(
            F.lit(factor).alias("factor"), F.col(factor).cast("string").alias("value")
        )

    marginals = [
        F.struct(to_level(factor).alias("a"), F.lit(None).alias("b"))
        for factor in factors
    ]
    pairs = [
        F.struct(to_level(a).alias("a"), to_level(b).alias("b"))
        for a, b in combinations(factors, 2)
    ]
    return (
        df.select(F.inline(F.array(*pairs, *marginals)), response)
        .groupBy("a", "b")
        .agg(F.count("*").alias("n"), F.sum(response).alias("response"))
    )


def _solve_conjugate_gradient(
    matrix: DataFrame, initial_state: DataFrame, dense_values: int
) -> DataFrame:
    """Solve by Chronopoulos-Gear preconditioned conjugate gradients, with one matrix-vector product per iteration."""
    inverse = _invert_dense_block(matrix, dense_values)
    state = initial_state.withColumns(
        dict.fromkeys(("effect", "direction", "image"), F.lit(0.0))
    )
    preconditioned, error = _apply_preconditioner(state, inverse)
    threshold = error * _TOLERANCE**2
    beta = 0.0
    alpha = 1.0
    while error > threshold:
        preconditioned_state = state.withColumn("guess", preconditioned)
        terms = null_safe_join(
            matrix,
            preconditioned_state.select(F.col("id").alias("other"), "guess"),
            ["other"],
        )
        products = terms.groupBy("id").agg(
            F.sum(F.col("weight") * F.col("guess")).alias("product")
        )
        state, metrics = materialise_with_metrics(
            preconditioned_state.join(products, "id"),
            curvature=F.expr("sum(guess * product)"),
        )
        alpha = error / (metrics["curvature"] - beta * error / alpha)
        direction = F.col("guess") + beta * F.col("direction")
        direction_product = F.col("product") + beta * F.col("image")
        updates = {
            "effect": F.col("effect") + alpha * direction,
            "residual": F.col("residual") - alpha * direction_product,
        }
        state = state.withColumns(
            {"direction": direction, "image": direction_product, **updates}
        ).drop("guess", "product")
        previous_error, (preconditioned, error) = error, _apply_preconditioner(
            state, inverse
        )
        beta = error / previous_error
    return state


def _invert_dense_block(matrix: DataFrame, size: int) -> np.ndarray:
    entries = matrix.filter(F.greatest("id", "other") <= size).toArrow()
    row_ids, column_ids, weights = (column.to_numpy() for column in entries.columns)
    dense_block = np.zeros((row_ids.max(initial=0),) * 2)
    dense_block[row_ids - 1, column_ids - 1] = weights
    return np.linalg.inv(dense_block)


def _apply_preconditioner(
    state: DataFrame, inverse: np.ndarray
) -> tuple[Column, float]:
    """Return the preconditioned residual and its dot product with the residual.

    Levels in the dense block use its inverse; all other levels use diagonal scaling.
    """
    residual = F.col("residual")
    scaled = F.col("residual") / F.col("diagonal")
    # Aggregate to one row per level in the dense block, plus one row for all remaining levels.
    aggregated = state.groupBy(F.least("id", F.lit(len(inverse) + 1))).agg(
        F.sum(residual), F.sum(residual * scaled)
    )
    sums = np.array(sorted(aggregated.collect()), float).reshape(-1, 3)
    block_residual = sums[: len(inverse), 1]
    diagonal_terms = sums[len(inverse) :, 2]
    block_solution = inverse @ block_residual
    solution_array = F.from_json(
        F.lit(json.dumps(block_solution.tolist())), "array<double>"
    )
    preconditioned = F.when(
        F.col("id") <= len(inverse), F.get(solution_array, F.col("id").cast("int") - 1)
    ).otherwise(scaled)
    return preconditioned, float(block_residual @ block_solution + diagonal_terms.sum())
