"""Exact distinct counts without shuffling full rows.

`distinct` shuffles every row and spreads each group across all tasks. Instead, each group is
pre-aggregated by id range, so only a row's offset within its range is shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.columns import ColumnOrName

# Each range covers 2^16 ids, which bounds the size of the set collected per group and range.
_RANGE_BITS = 16


def count_distinct_by_id_range(
    rows: DataFrame, keys: Sequence[ColumnOrName], id_col: str, **aggregates: Column
) -> DataFrame:
    """Compute the distinct `count` of `id_col` and the named `aggregates` per group and `id_range`.

    Duplicates share an id, so a group's total count is the sum over its ranges. `aggregates` must
    be insensitive to duplicates, such as `min` and `max`.
    """
    id_range = F.shiftright(id_col, _RANGE_BITS).alias("id_range")
    offsets = F.collect_set(F.pmod(id_col, 2**_RANGE_BITS).cast("int"))
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return rows.groupBy(id_range, *keys).agg(F.size(offsets).alias("count"), *agg_exprs)
