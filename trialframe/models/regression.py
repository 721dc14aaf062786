"""Unpenalised logistic and Cox regression with standard errors, by Newton's method, for any number of arms.

Each Newton step is one distributed aggregation over *cells*: one row per distinct covariate pattern, with its
``n_subjects`` and ``n_cases``. A cell belongs to one arm, so arms need no one-hot columns. The few other terms are
aggregated per arm, and the information matrix is assembled from those sums.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from trialframe.functions.intervals import Z_95

# Iteration limit to prevent infinite loops; a normal fit needs far fewer passes.
MAX_PASSES = 1000


class ConvergenceError(ArithmeticError):
    """Newton's method neither converged nor detected that no maximum exists."""


@dataclass(frozen=True)
class RegressionDesign:
    """A model specification: the cells, their numeric ``terms``, and the ``trt01a`` values that get an indicator."""

    cells: DataFrame
    terms: Mapping[str, Column]
    arms: list[str]

    @property
    def names(self) -> list[str]:
        return [*self.terms, *(f"arm:{arm}" for arm in self.arms)]


class FitResult(NamedTuple):
    coefficients: np.ndarray
    standard_errors: np.ndarray


class _Likelihood(NamedTuple):
    log: float
    score: np.ndarray
    information: np.ndarray


def fit_logistic_regression(design: RegressionDesign) -> FitResult | None:
    """Fit maximum-likelihood log odds ratios; None without a unique finite maximum. Pass any intercept as a term."""

    def compute_cell_stats(
        x: np.ndarray, log_odds: np.ndarray, subjects: np.ndarray, cases: np.ndarray
    ) -> list[np.ndarray]:
        log_p = -np.logaddexp(0, -log_odds)
        log_q = -np.logaddexp(0, log_odds)
        log_likelihood = cases * log_p + (subjects - cases) * log_q
        return [
            log_likelihood,
            (cases - subjects * np.exp(log_p)) * x,
            subjects * np.exp(log_p + log_q) * _outer_products(x),
        ]

    def evaluate_likelihood(beta: np.ndarray) -> _Likelihood:
        _, arm_indices, (log_likelihood, score, information) = _aggregate_cells(
            design, beta, lit(0), compute_cell_stats
        )
        return _Likelihood(
            log_likelihood.sum(),
            _assemble_vectors(design, arm_indices, score)[0],
            _assemble_matrix(design, arm_indices, information),
        )

    return _maximise_likelihood(evaluate_likelihood, len(design.names))


def fit_cox_regression(design: RegressionDesign, day_col: str) -> FitResult | None:
    """Fit log hazard ratios with Breslow's method for ties. Return None if there is no unique finite maximum.

    Spark aggregates the cells by ``day_col`` and arm. Risk sets are then accumulated over the distinct days, whose
    number is bounded by the length of follow-up.
    """

    def compute_cell_stats(
        x: np.ndarray, log_risk: np.ndarray, subjects: np.ndarray, cases: np.ndarray
    ) -> list[np.ndarray]:
        risk = subjects * np.exp(log_risk)
        return [cases * x, risk * x, risk * _outer_products(x)]

    def evaluate_likelihood(beta: np.ndarray) -> _Likelihood:
        day_indices, arm_indices, (case_sums, first_moments, second_moments) = (
            _aggregate_cells(design, beta, col(day_col), compute_cell_stats)
        )
        cases = np.bincount(day_indices, case_sums[:, -1], 1)
        observed = _assemble_vectors(design, arm_indices, case_sums)[0]
        has_events = cases > 0
        risk = np.where(
            has_events,
            np.cumsum(np.bincount(day_indices, first_moments[:, -1], 1)[::-1])[::-1],
            1,
        )
        mean = (
            np.cumsum(
                _assemble_vectors(design, arm_indices, first_moments, day_indices)[
                    ::-1
                ],
                axis=0,
            )[::-1]
            / risk[:, None]
        )[has_events]
        # A cell is in the risk set of every day up to its own, so it is weighted by that day's cumulative hazard.
        cumulative_hazard = np.cumsum(cases / risk)
        information = (
            _assemble_matrix(
                design,
                arm_indices,
                cumulative_hazard[day_indices, None] * second_moments,
            )
            - (mean.T * cases[has_events]) @ mean
        )
        return _Likelihood(
            observed @ beta - cases @ np.log(risk),
            observed - cases[has_events] @ mean,
            information,
        )

    return _maximise_likelihood(evaluate_likelihood, len(design.names))


def build_ratio_table(
    design: RegressionDesign, fit: FitResult | None, ratio_col: str
) -> DataFrame:
    """Return one row per term with its ratio and 95% Wald limits (null without a fit) and the subject counts."""
    n_params = len(design.names)
    table = {"term": design.names}
    for name, z in {ratio_col: 0, "lower": -Z_95, "upper": Z_95}.items():
        table[name] = (
            np.exp(fit.coefficients + z * fit.standard_errors)
            if fit
            else pa.nulls(n_params, pa.float64())
        )
    counts = design.cells.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in ("n_subjects", "n_cases"))
    ).first()
    table |= {name: [count] * n_params for name, count in counts.asDict().items()}
    return design.cells.sparkSession.createDataFrame(pa.table(table))


def _outer_products(x: np.ndarray) -> np.ndarray:
    """Return the flattened outer product of each row with itself."""
    return (x[:, :, None] * x[:, None, :]).reshape(len(x), x.shape[1] ** 2)


def _aggregate_cells(
    design: RegressionDesign,
    beta: np.ndarray,
    key: Column,
    compute_cell_stats: Callable[..., list[np.ndarray]],
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Sum the arrays returned by ``compute_cell_stats`` on the cluster, grouped by ``key`` and arm.

    The callback receives the terms followed by a column of ones, the linear predictor, and the subject and case counts.
    Returns each group's key rank, arm index and sums. Arms without an indicator share the last index.
    """
    n_terms = len(design.terms)
    arms = pd.Index(design.arms, dtype=object)
    slopes = beta[:n_terms, None]
    offsets = np.append(beta[n_terms:], 0)
    widths = [
        stat.shape[1]
        for stat in compute_cell_stats(np.ones((0, n_terms + 1)), *np.ones((3, 0, 1)))
    ]
    stat_cols = [f"s{index}" for index in range(sum(widths))]

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            subjects, cases, x = np.split(
                batch.iloc[:, 2:].to_numpy(float), [1, 2], axis=1
            )
            predictor = (
                x[:, :-1] @ slopes + offsets[arms.get_indexer(batch.trt01a), None]
            )
            with np.errstate(all="ignore"):
                stats = pd.DataFrame(
                    np.hstack(compute_cell_stats(x, predictor, subjects, cases)),
                    columns=stat_cols,
                )
            yield stats.groupby([batch.key, batch.trt01a]).sum().reset_index()

    x = [
        term.cast("double").alias(f"x{index}")
        for index, term in enumerate([*design.terms.values(), lit(1)])
    ]
    cells = design.cells.select(
        key.cast("int").alias("key"), "trt01a", "n_subjects", "n_cases", *x
    )
    schema = ", ".join(
        ["key int, trt01a string", *(f"{name} double" for name in stat_cols)]
    )
    totals = (
        cells.mapInPandas(compute_partial_sums, schema)
        .groupBy("key", "trt01a")
        .sum(*stat_cols)
        .toArrow()
        .to_pandas()
    )
    stats = np.split(totals.iloc[:, 2:].to_numpy(float), np.cumsum(widths)[:-1], axis=1)
    return (
        np.unique(totals.key, return_inverse=True)[1],
        arms.get_indexer(totals.trt01a) % len(offsets),
        stats,
    )


def _assemble_vectors(
    design: RegressionDesign,
    arm_indices: np.ndarray,
    sums: np.ndarray,
    keys: np.ndarray | int = 0,
) -> np.ndarray:
    """Assemble each key's vector of term and indicator sums from per-arm sums of the terms and the ones column."""
    n_terms = len(design.terms)
    keys = np.broadcast_to(keys, arm_indices.shape)
    vectors = np.zeros((keys.max(initial=0) + 1, len(design.names) + 1))
    np.add.at(vectors[:, :n_terms], keys, sums[:, :-1])
    np.add.at(vectors, (keys, n_terms + arm_indices), sums[:, -1])
    return vectors[:, :-1]


def _assemble_matrix(
    design: RegressionDesign, arm_indices: np.ndarray, sums: np.ndarray
) -> np.ndarray:
    """Assemble the cross-product matrix of terms and indicators from per-arm products of the terms and ones column."""
    n_terms = len(design.terms)
    indices = np.column_stack(
        [np.tile(np.arange(n_terms), (len(arm_indices), 1)), n_terms + arm_indices]
    )
    matrix = np.zeros((len(design.names) + 1,) * 2)
    np.add.at(
        matrix,
        (indices[:, :, None], indices[:, None, :]),
        sums.reshape(-1, n_terms + 1, n_terms + 1),
    )
    return matrix[:-1, :-1]


def _maximise_likelihood(
    evaluate_likelihood: Callable[[np.ndarray], _Likelihood], n_params: int
) -> FitResult | None:
    beta = np.zeros(n_params)
    step = np.zeros(n_params)
    best_loglik = -np.inf
    for _ in range(MAX_PASSES):
        with np.errstate(all="ignore"):
            candidate = evaluate_likelihood(beta + step)
        if step.any() and not (
            np.isfinite(candidate.log)
            and candidate.log >= best_loglik - 1e-12 * abs(best_loglik)
        ):
            step = step / 2
            continue
        beta, best_loglik = beta + step, candidate.log
        if (covariance := _invert_information(candidate.information)) is None:
            return None
        step = covariance @ candidate.score
        # Unlike the step size, the squared Newton decrement does not depend on the scale of the terms.
        decrement = step @ candidate.score
        if decrement < 1e-19 * abs(best_loglik):
            return FitResult(beta + step, np.sqrt(np.diag(covariance)))
        if np.abs(step).max() > 0.1 and decrement < 1e-9:
            # A large step with negligible improvement means that a coefficient is diverging.
            return None
    raise ConvergenceError(
        f"The regression has not converged after {MAX_PASSES} passes."
    )


def _invert_information(information: np.ndarray) -> np.ndarray | None:
    """Invert the information matrix, or return None if a term is constant or collinear with the others."""
    variances = np.diag(information)
    if not np.isfinite(information).all() or variances.min() <= 1e-12:
        return None
    scale = np.sqrt(np.outer(variances, variances))
    return (
        np.linalg.inv(information / scale) / scale
        if np.linalg.eigvalsh(information / scale)[0] > 1e-11
        else None
    )
