"""Tiled computation of the correlation matrix of many series.

A self-join on the step column would produce a row for every pair and step. Instead, each task
receives two bounded sets of series as matrices and returns only their final correlations.
"""

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SERIES_PER_TILE = 128


def compute_correlation_matrix(
    rows: DataFrame, key: str, step: str, value: str, n_series: int, min_steps: int
) -> DataFrame:
    """Compute the Pearson `correlation` of series `first` < `second` over their shared `n_steps`.

    Pairs with fewer than `min_steps` shared steps are omitted. The correlation is null if either
    series is constant over those steps. `key` must be a string column, and `n_series` is an upper
    bound on its cardinality.
    """
    n_tiles = max(ceil(n_series / SERIES_PER_TILE), 1)
    tiled_df = rows.select(
        F.col(key).alias("key"),
        F.col(step).alias("step"),
        F.col(value).alias("value"),
        F.pmod(F.hash(key), n_tiles).alias("tile"),
        F.explode(F.sequence(F.lit(0), F.lit(n_tiles - 1))).alias("other_tile"),
    ).withColumns(
        {"low": F.least("tile", "other_tile"), "high": F.greatest("tile", "other_tile")}
    )

    def correlate(tiles: tuple[int, int], pdf: pd.DataFrame) -> pd.DataFrame:
        pairs = _correlate_tiles(pdf, same_tile=tiles[0] == tiles[1])
        return pairs[pairs["n_steps"] >= min_steps]

    schema = "first string, second string, n_steps int, correlation double"
    return tiled_df.groupBy("low", "high").applyInPandas(correlate, schema)


def _correlate_tiles(pdf: pd.DataFrame, same_tile: bool) -> pd.DataFrame:
    matrix = pdf.pivot(
        index=["key", "tile"], columns="step", values="value"
    ).sort_index()
    keys, tiles = (
        matrix.index.get_level_values(name).to_numpy() for name in ("key", "tile")
    )
    values = matrix.to_numpy()
    first_idx, second_idx = np.nonzero(
        np.triu(same_tile | (tiles[:, None] != tiles), k=1)
    )
    chunks = np.array_split(np.arange(len(first_idx)), len(keys))
    results = [
        _pearson(values[first_idx[chunk]], values[second_idx[chunk]])
        for chunk in chunks
    ]
    n_steps, correlation = np.hstack(results)
    return pd.DataFrame(
        {
            "first": keys[first_idx],
            "second": keys[second_idx],
            "n_steps": n_steps.astype("int32"),
            "correlation": correlation,
        }
    )


def _pearson(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise count and correlation of the columns where neither input is NaN."""
    is_valid = ~np.isnan(left) & ~np.isnan(right)
    n_valid = is_valid.sum(axis=1)

    def subtract_mean(values: np.ndarray) -> np.ndarray:
        # Subtract the minimum first so a constant series is exactly 0 and its correlation is NaN.
        row_min = values.min(axis=1, where=is_valid, initial=np.inf, keepdims=True)
        shifted = np.where(is_valid, values - row_min, 0)
        return np.where(is_valid, shifted - (shifted.sum(axis=1) / n_valid)[:, None], 0)

    with np.errstate(invalid="ignore", divide="ignore"):
        x, y = subtract_mean(left), subtract_mean(right)
        correlation = (x * y).sum(axis=1) / np.sqrt(
            (x * x).sum(axis=1) * (y * y).sum(axis=1)
        )
    return np.stack([n_valid, np.clip(correlation, -1, 1)])
