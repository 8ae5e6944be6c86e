"""Weighted least squares for additive effects, exact even for rank-deficient systems."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, inline, lit, posexplode, struct, when

from pricetide.operators.frames import create_small_df
from pricetide.sources.scratch import checkpoint

_TOLERANCE = 1e-12
# Singular values below this fraction of the block's largest are treated as rounding error.
_NOISE = 1e-10


def term(unknown: Column, coefficient: float = 1.0) -> Column:
    """Build an equation term: ``coefficient`` times the effect named by ``unknown``."""
    return struct(unknown.alias("unknown"), lit(coefficient).alias("factor"))


def fit_effects(equations_df: DataFrame, block_size: int = 64) -> DataFrame:
    """Estimate the ``effect`` of each ``unknown`` by weighted least squares.

    Each input row is an equation with a positive ``weight`` and a few ``terms`` that sum to
    ``target``. Spark aggregates any number of them into the normal equations, which stay
    distributed and are solved by block conjugate gradient. Each pass processes ``block_size``
    search directions, so n unknowns take about n / ``block_size`` passes. Only effect vectors are
    collected to the driver.
    """
    spark = equations_df.sparkSession
    coefficient = col("factor")
    weight = col("weight")
    is_diagonal = col("unknown") == col("other.unknown")
    normal_df = checkpoint(
        equations_df.select("*", inline("terms"))
        .withColumn("other", explode("terms"))
        .groupBy("unknown", col("other.unknown").alias("partner"))
        .agg(
            F.sum(weight * coefficient * col("other.factor")).alias("entry"),
            F.sum(when(is_diagonal, weight * coefficient * col("target"))).alias(
                "target"
            ),
        )
    )
    diagonal = sorted(normal_df.filter(col("unknown") == col("partner")).collect())
    index_by_unknown = {row.unknown: index for index, row in enumerate(diagonal)}
    # Scale to a unit diagonal (Jacobi preconditioning) so rare effects are as precise as common ones.
    scale = np.array([row.entry**-0.5 for row in diagonal])
    rhs = np.array([row.target for row in diagonal]) * scale

    def matmul(block: np.ndarray) -> np.ndarray:
        rows = zip(index_by_unknown, (block * scale[:, None]).tolist())
        sums_df = (
            normal_df.join(
                create_small_df(spark, rows, "partner string, values array<double>"),
                "partner",
            )
            .select("unknown", "entry", posexplode("values").alias("column", "value"))
            .groupBy("unknown", "column")
            .agg(F.sum(col("entry") * col("value")))
        )
        unknowns, columns, totals = sums_df.toArrow().to_pydict().values()
        product = np.zeros_like(block)
        product[[index_by_unknown[unknown] for unknown in unknowns], columns] = totals
        return product * scale[:, None]

    solution = _solve_block_cg(matmul, rhs, block_size) if rhs.any() else rhs
    effects = zip(index_by_unknown, (solution * scale).tolist())
    return create_small_df(spark, effects, "unknown string, effect double")


def _solve_block_cg(
    matmul: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, block_size: int
) -> np.ndarray:
    """Solve a linear system with the block conjugate gradient method.

    Random right-hand sides are solved alongside ``rhs`` to provide extra search directions. They
    lie in the matrix's column space, so they are solvable even if the matrix is singular.
    """
    rhs_norm = np.linalg.norm(rhs)
    random_rhs = matmul(
        np.random.default_rng(0).standard_normal((len(rhs), block_size))
    )
    residuals = np.column_stack(
        [rhs / rhs_norm, random_rhs / np.linalg.norm(random_rhs, axis=0)]
    )
    solution = np.zeros_like(rhs)
    directions = residuals
    for _ in range(10 * len(rhs)):
        basis, singular_values, _ = np.linalg.svd(directions, full_matrices=False)
        basis = basis[:, singular_values > _NOISE * singular_values[0]]
        basis_images = matmul(basis)
        inverse = np.linalg.pinv(basis.T @ basis_images, _TOLERANCE, hermitian=True)
        steps = inverse @ (basis.T @ residuals)
        solution = solution + basis @ steps[:, 0]
        residuals = residuals - basis_images @ steps
        if np.linalg.norm(residuals[:, 0]) <= _TOLERANCE:
            return solution * rhs_norm
        directions = residuals - basis @ (inverse @ (basis_images.T @ residuals))
    raise ArithmeticError("the least-squares fit did not converge")
