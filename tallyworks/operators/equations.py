"""Solve the sparse normal equations of a least-squares fit by conjugate gradients.

A system is a DataFrame of ``_term``, ``_other`` and ``_value``: the entries of a symmetric positive
semi-definite matrix, which may be singular. Each additional column is a right-hand side (RHS), read
from the diagonal entries. The solution has one row per ``_term`` and one column per RHS.

A single loop solves all right-hand sides together with a Jacobi (diagonal) preconditioner. An RHS
converges when the sum of its squared residuals, each divided by its diagonal entry, is within its
tolerance. System size only determines whether the vectors are held on the driver or distributed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.joins import join_lookup
from tallyworks.sources.scratch import Scratch, materialize

# A system with more entries than this stays distributed instead of being collected to the driver.
MAX_COLLECTED_ENTRIES = 1_000_000


def solve(
    system: DataFrame, tolerances: Mapping[str, float], most_entries: int
) -> DataFrame:
    """Solve for each RHS in ``tolerances``. ``most_entries`` is an upper bound on the row count."""
    with Scratch() as scratch:
        if most_entries > MAX_COLLECTED_ENTRIES:
            system = scratch.store(system)
            most_entries = system.count()
        if most_entries > MAX_COLLECTED_ENTRIES:
            vectors = _DistributedVectors(system, list(tolerances), scratch)
        else:
            vectors = _InMemory(system, list(tolerances))
        _conjugate_gradients(vectors, np.array(list(tolerances.values())))
        return vectors.best_solution()


def _conjugate_gradients(
    vectors: _InMemory | _DistributedVectors, tolerances: np.ndarray
) -> None:
    """Iterate beyond the tolerances until no RHS benefits from further iterations."""
    errors = min_errors = vectors.errors()
    active = np.ones(len(tolerances), bool)

    def divide_active(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return np.divide(
            numerator, denominator, out=np.zeros(len(active)), where=active
        )

    # Exact arithmetic needs at most one iteration per unknown; allow more for rounding error.
    for _ in range(10 * vectors.size + 100):
        diverging = (min_errors <= tolerances) & (errors > 100 * min_errors)
        active &= (errors > tolerances * 1e-8) & ~diverging
        if not active.any():
            break
        curvatures = vectors.curvatures()
        active &= curvatures > 0
        vectors.advance(divide_active(errors, curvatures))
        previous_errors, errors = errors, vectors.errors()
        vectors.turn(
            divide_active(errors, previous_errors), improved=errors < min_errors
        )
        min_errors = np.fmin(min_errors, errors)
    if not (min_errors <= tolerances).all():
        raise ArithmeticError("the least-squares fit did not converge")


class _InMemory:
    """Driver-side solver vectors, stored as arrays with one row per term and one column per RHS."""

    def __init__(self, system: DataFrame, rhs_columns: Sequence[str]) -> None:
        self._spark = system.sparkSession
        self._sides = rhs_columns
        entries = system.toArrow()
        diagonal_rows = entries.filter(pc.equal(entries["_term"], entries["_other"]))
        self._terms = diagonal_rows["_term"].combine_chunks()
        self._row = pc.index_in(entries["_term"], self._terms).to_numpy()
        self._column = pc.index_in(entries["_other"], self._terms).to_numpy()
        self._values = entries["_value"].to_numpy()

        self.size = len(self._terms)
        self._diagonal = diagonal_rows["_value"].to_numpy()[:, np.newaxis]
        self._residual = np.column_stack(
            [diagonal_rows[rhs].to_numpy() for rhs in rhs_columns]
        )
        self._solution = self._best = self._image = np.zeros_like(self._residual)
        self._direction = self._residual / self._diagonal

    def errors(self) -> np.ndarray:
        return (self._residual**2 / self._diagonal).sum(axis=0)

    def curvatures(self) -> np.ndarray:
        products = self._values * self._direction[self._column].T
        self._image = np.column_stack(
            [np.bincount(self._row, weights) for weights in products]
        )
        return (self._direction * self._image).sum(axis=0)

    def advance(self, steps: np.ndarray) -> None:
        self._solution = self._solution + steps * self._direction
        self._residual = self._residual - steps * self._image

    def turn(self, betas: np.ndarray, improved: np.ndarray) -> None:
        self._direction = self._residual / self._diagonal + betas * self._direction
        self._best = np.where(improved, self._solution, self._best)

    def best_solution(self) -> DataFrame:
        solution = dict(zip(self._sides, self._best.T.copy()))
        return self._spark.createDataFrame(pa.table({"_term": self._terms, **solution}))


class _DistributedVectors:
    """Solver vectors in a DataFrame with one row per term and one array element per RHS.

    Each iteration materializes the DataFrame once, releases the previous one, and collects two
    scalars per RHS.
    """

    def __init__(
        self, system: DataFrame, rhs_columns: Sequence[str], scratch: Scratch
    ) -> None:
        self._matrix = system.select("_term", "_other", "_value")
        self._sides, self._scratch = rhs_columns, scratch
        zeros = F.lit([0.0] * len(rhs_columns))
        self._stored = self._vectors = scratch.store(
            system.filter(F.col("_term") == F.col("_other"))
            .select(
                "_term",
                F.col("_value").alias("diagonal"),
                F.array(*rhs_columns).alias("residual"),
            )
            .withColumns(
                {
                    "solution": zeros,
                    "best": zeros,
                    "direction": _preconditioned_residual(),
                }
            )
        )
        self.size = self._stored.count()

    def errors(self) -> np.ndarray:
        return self._dot(F.col("residual"), _preconditioned_residual())

    def curvatures(self) -> np.ndarray:
        directions = self._vectors.select(F.col("_term").alias("_other"), "direction")
        sums = (
            F.sum(F.col("_value") * entry)
            for entry in self._entries(F.col("direction"))
        )
        products = join_lookup(self._matrix, directions, ["_other"])
        matvec = products.groupBy("_term").agg(F.array(*sums).alias("image"))
        self._vectors = self._scratch.store(
            self._vectors.drop("image").join(matvec, "_term")
        )
        self._scratch.release(self._stored)
        self._stored = self._vectors
        return self._dot(F.col("direction"), F.col("image"))

    def advance(self, steps: np.ndarray) -> None:
        solution = self._plus(F.col("solution"), steps, F.col("direction"))
        residual = self._plus(F.col("residual"), -steps, F.col("image"))
        self._vectors = self._vectors.withColumns(
            {"solution": solution, "residual": residual}
        )

    def turn(self, betas: np.ndarray, improved: np.ndarray) -> None:
        direction = self._plus(_preconditioned_residual(), betas, F.col("direction"))
        best = (
            F.col("solution" if is_better else "best")[i]
            for i, is_better in enumerate(improved)
        )
        self._vectors = self._vectors.withColumns(
            {"direction": direction, "best": F.array(*best)}
        )

    def best_solution(self) -> DataFrame:
        solution = self._vectors.select("_term", *self._entries(F.col("best")))
        return materialize(solution.toDF("_term", *self._sides))

    def _entries(self, vector: Column) -> list[Column]:
        return [vector[i] for i in range(len(self._sides))]

    def _dot(self, left: Column, right: Column) -> np.ndarray:
        pairs = zip(self._entries(left), self._entries(right))
        return np.array(self._vectors.agg(*(F.sum(a * b) for a, b in pairs)).first())

    def _plus(self, left: Column, factors: np.ndarray, right: Column) -> Column:
        operands = zip(self._entries(left), factors.tolist(), self._entries(right))
        return F.array(*(a + factor * b for a, factor, b in operands))


def _preconditioned_residual() -> Column:
    return F.transform("residual", lambda entry: entry / F.col("diagonal"))
