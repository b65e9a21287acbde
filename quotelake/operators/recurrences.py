"""Helpers for recurrence relations over series, which window functions can't express."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

ROWS_PER_FRAME = 500_000


def map_series(
    df: DataFrame,
    key_col: str,
    order_col: str,
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Apply `func` to pandas batches of complete series, sorted by `key_col` and `order_col`.

    `applyInPandas` makes one call per series, and that overhead dominates when most are short. Each
    series must fit in memory, so use this for calendar-bounded series, not for raw ticks.
    """

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return map(func, rebatch_by_key(batches, key_col))

    return (
        df.repartition(key_col)
        .sortWithinPartitions(key_col, order_col)
        .mapInPandas(process_partition, schema)
    )


def rebatch_by_key(
    batches: Iterable[pd.DataFrame], key_col: str, min_rows: int = ROWS_PER_FRAME
) -> Iterator[pd.DataFrame]:
    """Regroup batches sorted by `key_col` to about `min_rows` rows each, never splitting a key."""
    buffer, n_new_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_new_rows += len(batch)
        if n_new_rows >= min_rows:
            pdf = pd.concat(buffer, ignore_index=True)
            is_last_key = pdf[key_col] == pdf[key_col].iloc[-1]
            buffer, n_new_rows = [pdf[is_last_key]], 0
            if not is_last_key.all():
                yield pdf[~is_last_key]
    if buffer:
        yield pd.concat(buffer, ignore_index=True)


def group_rows_by_position(positions: np.ndarray) -> list[np.ndarray]:
    """Group the row indices of concatenated series by their position within each series.

    Iterating over the groups vectorizes each step of a recurrence across all series.
    """
    return np.split(
        np.argsort(positions, kind="stable"), np.cumsum(np.bincount(positions))[:-1]
    )
