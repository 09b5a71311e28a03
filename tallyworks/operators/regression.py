"""Least-squares models with a fixed effect per category and a slope per numeric covariate.

They generalise the group mean: with one factor and no covariates, the fit is each group's mean.

One pass aggregates the rows to means and covariances per cell (combination of categories). The
fixed effects are then partialled out of the target and each covariate, and the slopes are fitted
to the residuals (the Frisch-Waugh-Lovell theorem). Unlike solving one joint system, this stays
accurate when a covariate is nearly collinear with the factors.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.numbers import null_to_zero
from tallyworks.functions.predicates import all_not_null, is_finite
from tallyworks.operators.equations import solve
from tallyworks.operators.joins import join_lookup
from tallyworks.sources.scratch import Scratch

# Differences below this fraction of a variable's magnitude are treated as floating-point noise.
_SOLVER_TOLERANCE = 1e-11


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: ``baseline`` plus a fixed effect per factor and a linear term per covariate.

    The fixed effects (``amounts``) and ``slopes`` apply to deviations from the training means
    (``centres``), so an unseen category or a missing covariate is treated as average. With no
    training rows, the baseline and all predictions are null.
    """

    baseline: float | None
    factors: Sequence[str]
    amounts: DataFrame | None
    slopes: Mapping[str, float]
    centres: Mapping[str, float]

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Append each row's prediction as ``output_col``."""
        prediction = F.lit(self.baseline).cast("double")
        for covariate, slope in self.slopes.items():
            deviation = F.when(
                is_finite(covariate), F.col(covariate) - self.centres[covariate]
            )
            prediction += slope * null_to_zero(deviation)
        df = df.withColumn(output_col, prediction)
        if self.amounts is None:
            return df
        return _add_fixed_effects(
            df, self.factors, self.amounts.toDF("_term", output_col)
        )


def fit_additive_model(
    df: DataFrame, target: str, factors: Sequence[str], covariates: Sequence[str] = ()
) -> AdditiveModel:
    """Fit an unregularised model on the rows where ``target`` and all ``covariates`` are finite.

    Null is treated as its own category, and factors may have any cardinality. The fit runs
    eagerly.
    """
    if not factors:
        raise ValueError("at least one factor is needed")
    variables = [*covariates, target]
    for variable in variables:
        df = df.filter(is_finite(variable))
    with Scratch() as scratch:
        return _fit_cells(
            scratch.store(_aggregate_cells(df, factors, variables)),
            target,
            factors,
            covariates,
        )


def with_predictions(
    df: DataFrame,
    target: str,
    factors: Sequence[str],
    covariates: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Append ``output_col``, the prediction of ``target`` from each row's non-missing inputs.

    A separate model is fitted for each observed combination of non-missing inputs, using all rows
    that have a target and at least those inputs, so every labelled row is used. A combination with
    no training rows falls back to its largest trainable subset. The fits run eagerly and share a
    single scan of the input.
    """
    variables = [*covariates, target]
    presence_checks = {a: all_not_null(a) for a in factors} | {
        a: is_finite(a) for a in variables
    }
    present_cols = F.array_compact(
        F.array(*(F.when(present, F.lit(a)) for a, present in presence_checks.items()))
    )
    df = df.withColumn("_known", present_cols)

    def all_present(columns: Sequence[str]) -> Column:
        return F.size(F.array_except(F.lit(list(columns)), "_known")) == 0

    with Scratch() as scratch:
        cells = scratch.store(_aggregate_cells(df, [*factors, "_known"], variables))
        patterns = sorted(row[0] for row in cells.select("_known").distinct().collect())
        predictions = {}
        for inputs in _find_trainable_input_sets(patterns, target):
            input_groups = (
                [a for a in group if a in inputs] for group in (factors, covariates)
            )
            column = f"_prediction_{len(predictions)}"
            df = _fit_cells(
                cells.filter(all_present([*inputs, target])), target, *input_groups
            ).predict(df, column)
            predictions[column] = F.when(all_present(inputs), F.col(column))
    best_prediction = F.coalesce(*predictions.values(), F.lit(None).cast("double"))
    return df.withColumn(output_col, best_prediction).drop("_known", *predictions)


def _find_trainable_input_sets(
    patterns: Sequence[Sequence[str]], target: str
) -> list[tuple[str, ...]]:
    """Return the largest input set each pattern shares with a labelled pattern, largest first."""
    training_inputs = [
        [a for a in pattern if a != target] for pattern in patterns if target in pattern
    ]
    overlaps = (
        [tuple(a for a in cols if a in pattern) for cols in training_inputs]
        for pattern in patterns
    )
    input_sets = {max(candidates, key=len) for candidates in overlaps if candidates}
    return sorted(input_sets, key=lambda inputs: (-len(inputs), inputs))


def _fit_cells(
    cells: DataFrame, target: str, factors: Sequence[str], covariates: Sequence[str]
) -> AdditiveModel:
    """Fit a model on cells aggregated by ``factors`` or at a finer grain."""
    variables = [*covariates, target]
    cell_count, means, sums_of_squares = cells.agg(
        F.count("*"),
        F.struct(
            *(
                (_size_weighted_sum(F.col(a)) / F.sum("_size")).alias(a)
                for a in variables
            )
        ),
        F.struct(*(_sum_of_products(a, a).alias(a) for a in variables)),
    ).first()
    if not cell_count:
        return AdditiveModel(None, (), None, {}, {})

    tolerances = {a: _SOLVER_TOLERANCE**2 * sums_of_squares[a] for a in variables}
    cells = cells.withColumns({a: F.col(a) - means[a] for a in variables})
    if not factors:
        slopes = _fit_slopes(cells, covariates, target, tolerances)
        return AdditiveModel(means[target], (), None, slopes, means.asDict())
    equations = _build_normal_equations(cells, factors, variables)
    effects = solve(equations, tolerances, most_entries=cell_count * len(factors) ** 2)

    negated_effects = effects.withColumns({a: -F.col(a) for a in variables})
    slopes = _fit_slopes(
        _add_fixed_effects(cells, factors, negated_effects),
        covariates,
        target,
        tolerances,
    )
    net_effect = F.col(target) - sum(
        slope * F.col(covariate) for covariate, slope in slopes.items()
    )
    fixed_effects = effects.select("_term", net_effect.alias("amount"))
    return AdditiveModel(means[target], factors, fixed_effects, slopes, means.asDict())


def _aggregate_cells(
    df: DataFrame, factors: Sequence[str], variables: Sequence[str]
) -> DataFrame:
    """Compute each cell's row count, means and covariances. Means keep their variable's name."""
    return df.groupBy(*factors).agg(
        F.count("*").cast("double").alias("_size"),
        *(F.avg(F.col(a).cast("double")).alias(a) for a in variables),
        *(
            F.covar_pop(a, b).alias(f"_cov_{a}_{b}")
            for a in variables
            for b in variables
        ),
    )


def _size_weighted_sum(cell_mean: Column) -> Column:
    return F.sum(F.col("_size") * cell_mean)


def _sum_of_products(a: str, b: str) -> Column:
    return _size_weighted_sum(F.col(a) * F.col(b) + F.col(f"_cov_{a}_{b}"))


def _term_name(factor: str) -> Column:
    """Return a category's model term name: ``factor=category``, or just ``factor`` for null."""
    return F.concat_ws("=", F.lit(factor), F.col(factor).cast("string"))


def _build_normal_equations(
    cells: DataFrame, factors: Sequence[str], variables: Sequence[str]
) -> DataFrame:
    """Build the normal equations for regressing each variable on the factors."""
    entries = [F.struct(_term_name(a), _term_name(b)) for a in factors for b in factors]
    return (
        cells.select("*", F.inline(F.array(*entries)).alias("_term", "_other"))
        .groupBy("_term", "_other")
        .agg(
            F.sum("_size").alias("_value"),
            *(_size_weighted_sum(F.col(a)).alias(a) for a in variables),
        )
    )


def _add_fixed_effects(
    df: DataFrame, factors: Sequence[str], effects: DataFrame
) -> DataFrame:
    """Add the fixed effects of each row's categories to the columns shared with ``effects``."""
    effect_cols = effects.drop("_term").columns
    lookup = effects.select("_term", F.struct(*effect_cols).alias("_amounts"))
    for factor in factors:
        df = (
            join_lookup(
                df.withColumn("_term", _term_name(factor)), lookup, ["_term"], "left"
            )
            .withColumns(
                {
                    name: F.col(name) + null_to_zero(F.col("_amounts")[name])
                    for name in effect_cols
                }
            )
            .drop("_term", "_amounts")
        )
    return df


def _fit_slopes(
    residuals: DataFrame,
    covariates: Sequence[str],
    target: str,
    tolerances: Mapping[str, float],
) -> dict[str, float]:
    """Regress the target residuals on the covariate residuals that exceed their noise tolerance."""
    variables = [*covariates, target]
    sums = residuals.agg(
        *(_sum_of_products(a, b) for a in variables for b in variables)
    ).first()
    gram_matrix = np.reshape(sums, (len(variables), len(variables)))
    usable = [
        i
        for i, covariate in enumerate(covariates)
        if gram_matrix[i, i] > tolerances[covariate]
    ]
    # Normalise the covariates so that collinearity detection does not depend on their units.
    norms = np.sqrt(gram_matrix[usable, usable])
    correlations = gram_matrix[np.ix_(usable, usable)] / np.outer(norms, norms)
    scaled_slopes = np.linalg.pinv(correlations, _SOLVER_TOLERANCE) @ (
        gram_matrix[usable, -1] / norms
    )
    return {
        covariates[i]: float(slope) for i, slope in zip(usable, scaled_slopes / norms)
    }
