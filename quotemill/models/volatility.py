"""A GARCH(1,1) model with variance targeting for each coin (Bollerslev, 1986).

The likelihood of a short series often has several local optima, so each coin is fitted with a coarse
grid search over the valid parameter space, followed by a fine grid search around the best point.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotemill.operators.matrices import to_padded_matrix
from quotemill.operators.series import (
    has_enough_returns,
    has_nonzero_return,
    return_series,
)
from quotemill.schemas import DOUBLE, LONG, TEXT, struct
from quotemill.workspace import target_parallelism

_GARCH_FIT_SCHEMA = struct(
    coin_id=TEXT,
    return_days=LONG,
    base_variance=DOUBLE,
    alpha=DOUBLE,
    beta=DOUBLE,
    loss=DOUBLE,
    next_variance=DOUBLE,
)

# Parameters are searched in integer hundredths. Stationarity requires alpha + beta < 1, so that shocks decay.
_MAX_PERSISTENCE = 98
_COARSE_GRID = np.array(
    [
        (a, b)
        for a in range(0, 100, 5)
        for b in range(0, 100, 5)
        if a + b <= _MAX_PERSISTENCE
    ]
)
_FINE_GRID_OFFSETS = np.array([(a, b) for a in range(-3, 4) for b in range(-3, 4)])

# Sized so that the coin-by-grid arrays fit in the CPU cache.
_COINS_PER_CHUNK = 128


def fit_volatility(facts: DataFrame) -> DataFrame:
    """Return each coin's fitted `alpha` and `beta`, their `loss`, and the one-step-ahead variance forecast."""
    series = (
        return_series(facts)
        .filter(has_enough_returns() & has_nonzero_return())
        .select("coin_id", "returns")
    )
    # Rows are small but CPU-intensive, so Spark's size-based partitioning would create too few tasks.
    return series.repartition(
        target_parallelism(facts.sparkSession), "coin_id"
    ).mapInArrow(_fit_batches, _GARCH_FIT_SCHEMA)


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _COINS_PER_CHUNK):
            yield _fit_garch(batch.slice(start, _COINS_PER_CHUNK))


def _fit_garch(batch: pa.RecordBatch) -> pa.RecordBatch:
    returns, valid_mask = to_padded_matrix(batch["returns"])
    squared_returns = returns**2
    days = valid_mask.sum(axis=1)
    base_variance = squared_returns.sum(axis=1) / days

    coarse_loss, _ = _evaluate_garch_params(
        squared_returns, valid_mask, base_variance, _COARSE_GRID[None]
    )
    coarse_best = _COARSE_GRID[coarse_loss.argmin(axis=1)][:, None]
    fine_grid = coarse_best + _FINE_GRID_OFFSETS
    is_feasible = (fine_grid.min(axis=2) >= 0) & (
        fine_grid.sum(axis=2) <= _MAX_PERSISTENCE
    )
    fine_grid = np.where(is_feasible[..., None], fine_grid, coarse_best)
    loss, variance = _evaluate_garch_params(
        squared_returns, valid_mask, base_variance, fine_grid
    )

    best = np.arange(len(base_variance)), loss.argmin(axis=1)
    alpha, beta = fine_grid[best].T / 100
    return pa.record_batch(
        [
            batch["coin_id"],
            days,
            base_variance,
            alpha,
            beta,
            loss[best],
            variance[best],
        ],
        _GARCH_FIT_SCHEMA.names,
    )


def _evaluate_garch_params(
    squared_returns: np.ndarray,
    valid_mask: np.ndarray,
    base_variance: np.ndarray,
    param_grid: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the loss and final variance for each coin (rows) and parameter pair in hundredths (columns)."""
    alpha = param_grid[..., 0] / 100
    beta = param_grid[..., 1] / 100
    omega = base_variance[:, None] * (1 - alpha - beta)
    variance = np.repeat(base_variance[:, None], omega.shape[1], axis=1)
    loss = np.zeros_like(variance)
    for day in range(squared_returns.shape[1]):
        squared_return = squared_returns[:, day, None]
        is_valid = valid_mask[:, day, None]
        np.add(
            loss, np.log(variance) + squared_return / variance, out=loss, where=is_valid
        )
        np.add(
            omega + alpha * squared_return,
            beta * variance,
            out=variance,
            where=is_valid,
        )
    return loss, variance
