"""Fit one multiplicative coefficient per factor level so that all marginal totals balance.

This is a Poisson regression on the levels, solved by Newton's method with conjugate gradients. The
solver is matrix-free: each pass sends one value per level to the executors and collects the sums
per level. The same method is used for any number of cells and levels.
"""

import json
import math
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policymart.operators.joins import lookup
from policymart.operators.numbering import number_rows
from policymart.scratch import materialize

# Errors are absolute log ratios. Above the first threshold, rescaling one factor outperforms a
# Newton step. Below the second, rounding may stall the fit. Below the third, it has converged.
_FAR_ERROR_THRESHOLD = 0.5
_ROUNDING_ERROR_THRESHOLD = 1e-10
_CONVERGENCE_TOLERANCE = 1e-13
_STEP_TOLERANCE = 1e-3
# Coefficients are only identifiable up to a scale per factor. The ridge term prevents scale drift.
_RIDGE = 1e-13


def balance_marginals(
    cells: DataFrame, factors: Sequence[str], weight_col: str, total_col: str
) -> DataFrame:
    """Add ``fitted`` so that ``fitted * weight_col`` and ``total_col`` have equal sums per level.

    ``cells`` must be a materialized aggregate with non-null string ``factors`` and positive
    weights and totals.
    """
    design = _DesignMatrix(cells, factors)
    fitted = design.product(_solve(design, F.col(weight_col), F.col(total_col)))
    return design.cells.select(*cells.columns, fitted.alias("fitted"))


class _DesignMatrix:
    """Implicit design matrix: cells with level indices numbered consecutively across factors."""

    def __init__(self, cells: DataFrame, factors: Sequence[str]) -> None:
        unpivoted = cells.select(
            F.posexplode(F.array(*factors)).alias("factor", "level")
        )
        distinct = materialize(unpivoted.distinct(), "levels")
        levels = materialize(
            number_rows(distinct, distinct.columns, "number", after=-1), "levels"
        )
        indexed = cells
        self._numbers = [f"_number_{name}" for name in factors]
        for i, (name, index_col) in enumerate(zip(factors, self._numbers)):
            factor_levels = (
                levels.filter(F.col("factor") == i).drop("factor").toDF(name, index_col)
            )
            indexed = lookup(
                indexed, factor_levels, [name], row_id=factors, sample_from=cells
            )
        self.cells = materialize(indexed, "numbered-cells")
        level_counts = [
            count for _, count in sorted(distinct.groupBy("factor").count().collect())
        ]
        self.classification = np.repeat(np.arange(len(level_counts)), level_counts)

    def at_levels(self, vector: np.ndarray) -> list[Column]:
        """Return the entries of ``vector`` at each of a cell's level indices."""
        entries = F.from_json(F.lit(json.dumps(vector.tolist())), "array<double>")
        return [entries[F.col(index_col).cast("int")] for index_col in self._numbers]

    def product(self, vector: np.ndarray) -> Column:
        """Return the product of the ``vector`` entries for a cell's levels."""
        return math.prod(self.at_levels(vector))

    def per_level(self, *exprs: Column) -> list[np.ndarray]:
        """Sum each expression by level, returning one array per expression."""
        columns = {f"sum{i}": expr for i, expr in enumerate(exprs)}
        sums = (
            self.cells.withColumns(columns)
            .select(F.explode(F.array(*self._numbers)).alias("number"), *columns)
            .groupBy("number")
            .sum(*columns)
        )
        return [
            column.to_numpy() for column in sums.toArrow().sort_by("number").columns[1:]
        ]


def _solve(design: _DesignMatrix, weight: Column, total: Column) -> np.ndarray:
    """Solve for the multiplicative coefficient of each level."""
    coefficients = np.ones(len(design.classification))
    error = math.inf
    while True:
        expected = weight * design.product(coefficients)
        targets, fitted_totals, residuals = design.per_level(
            total, expected, total - expected
        )
        level_errors = np.abs(np.log(targets / fitted_totals))
        prev_error = error
        error = level_errors.max(initial=0)
        if not math.isfinite(error):
            raise ArithmeticError(
                "The totals are beyond the range of floating-point numbers"
            )
        if (
            error <= _CONVERGENCE_TOLERANCE
            or prev_error / 2 < error <= _ROUNDING_ERROR_THRESHOLD
        ):
            return coefficients
        if error > _FAR_ERROR_THRESHOLD:
            factor_mask = (
                design.classification == design.classification[level_errors.argmax()]
            )
            coefficients = np.where(
                factor_mask, coefficients * (targets / fitted_totals), coefficients
            )
        else:
            coefficients = coefficients * np.exp(
                _newton_step(design, expected, fitted_totals, residuals)
            )


def _newton_step(
    design: _DesignMatrix,
    expected: Column,
    fitted_totals: np.ndarray,
    residuals: np.ndarray,
) -> np.ndarray:
    """Compute the Newton update to the log coefficients for ``residuals``, damping large steps."""

    def hessian_vector_product(vector: np.ndarray) -> np.ndarray:
        (sums,) = design.per_level(expected * sum(design.at_levels(vector)))
        return sums + _RIDGE * fitted_totals * vector

    step = _conjugate_gradients(
        hessian_vector_product, residuals, diagonal=fitted_totals
    )
    max_step_per_factor = np.zeros(design.classification[-1] + 1)
    np.maximum.at(max_step_per_factor, design.classification, np.abs(step))
    return (
        step * math.log1p(max_step_per_factor.sum()) / (max_step_per_factor.sum() or 1)
    )


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    residual: np.ndarray,
    diagonal: np.ndarray,
) -> np.ndarray:
    """Solve the positive definite system ``matvec(x) = residual``, preconditioned by its diagonal."""
    solution = np.zeros(len(residual))
    direction = residual / diagonal
    rho = residual @ direction
    tolerance = max(
        _STEP_TOLERANCE * np.abs(direction).max(), _CONVERGENCE_TOLERANCE / 10
    )
    while np.abs(residual / diagonal).max() > tolerance:
        product = matvec(direction)
        step_size = rho / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        prev_rho = rho
        rho = residual @ (residual / diagonal)
        direction = residual / diagonal + rho / prev_rho * direction
    return solution
