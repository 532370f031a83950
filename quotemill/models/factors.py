"""Common factors in daily returns across all coins.

The factors are the leading right singular vectors of the coin-by-day return matrix. That matrix is
tall and skinny, so its day-by-day Gram matrix is aggregated across tasks. Only the Gram matrix, whose
size depends solely on the number of days, is decomposed on the driver.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.matrices import to_daily_matrix
from quotemill.operators.series import has_enough_returns, return_series
from quotemill.schemas import DATE, DOUBLE, INT, struct
from quotemill.workspace import create_local_df

_GRAM_ENTRY_SCHEMA = struct(day=INT, other_day=INT, product=DOUBLE)
_FACTORS_SCHEMA = struct(
    factor_no=INT, quote_day=DATE, factor_value=DOUBLE, explained_share=DOUBLE
)

# Relative differences below this are floating-point noise.
_RANK_TOLERANCE = 1e-12


def extract_common_factors(
    facts: DataFrame, num_factors: int = 3, clip_at: float = 0.5
) -> DataFrame:
    """Return the top `num_factors` factors, limited by the matrix rank, with one row per factor and day.

    Returns are clipped to `clip_at` so that bad ticks do not become factors. Each factor has unit
    norm, with the sign chosen so that its largest-magnitude entry is positive.
    """
    gram, days = _compute_gram_matrix(
        return_series(facts).filter(has_enough_returns()), clip_at
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    rows = []
    for factor_no, (eigenvalue, vector) in enumerate(
        zip(eigenvalues[::-1][:num_factors], eigenvectors.T[::-1], strict=False), 1
    ):
        if eigenvalue <= _RANK_TOLERANCE * eigenvalues[-1]:
            break
        max_abs_index = np.flatnonzero(
            np.abs(vector) >= np.abs(vector).max() * (1 - _RANK_TOLERANCE)
        )[0]
        values = vector * np.sign(vector[max_abs_index])
        rows += [
            (factor_no, day, value, eigenvalue / gram.trace())
            for day, value in zip(days, values, strict=True)
        ]
    return create_local_df(facts.sparkSession, rows, _FACTORS_SCHEMA)


def _compute_gram_matrix(series: DataFrame, clip_at: float) -> tuple[np.ndarray, list]:
    """Compute the lower triangle of the returns' Gram matrix and the date of each row."""
    entries = (
        series.select("days", "returns")
        .mapInArrow(
            partial(_compute_partial_grams, clip_at=clip_at), _GRAM_ENTRY_SCHEMA
        )
        .groupBy("day", "other_day")
        .agg(F.sum("product").alias("product"))
        .toArrow()
    )
    day, other_day, product = (column.to_numpy() for column in entries.columns)
    days = np.unique(day)
    gram = np.zeros((len(days), len(days)))
    gram[np.searchsorted(days, day), np.searchsorted(days, other_day)] = product
    return gram, days.astype("datetime64[D]").tolist()


def _compute_partial_grams(
    batches: Iterator[pa.RecordBatch], clip_at: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        returns, days = to_daily_matrix(batch, missing=0.0)
        clipped = np.clip(returns, -clip_at, clip_at)
        rows, columns = np.tril_indices(len(days))
        yield pa.record_batch(
            [days[rows], days[columns], (clipped.T @ clipped)[rows, columns]],
            _GRAM_ENTRY_SCHEMA.names,
        )
