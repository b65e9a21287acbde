"""Export of the snapshot history for consumers that access rows by position."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.columns import quote_name
from quotelake.operators.blocks import build_blocked_series
from quotelake.operators.running import running_count, with_running_aggregates
from quotelake.schemas import STORED_ASSETS, measure_column_names
from quotelake.session import SHUFFLE_PARTITIONS
from quotelake.sources.parquet import replace_table
from quotelake.sources.scratch import materialize

# Spark pads part numbers to five digits; beyond that, filename order would not match row order.
_MAX_FILES = 100_000


def number_snapshots(
    gold_df: DataFrame, assets: Sequence[str] = STORED_ASSETS
) -> DataFrame:
    """Assign each snapshot a 1-based `row_no`, ordered by timestamp (nulls last), then measures."""
    columns = ["exact_time", *map(quote_name, measure_column_names(assets))]
    # Duplicates need unique ids to be split across tasks. The ids are only stable once materialized.
    with_ids_df = materialize(
        gold_df.select(
            F.col("exact_time").isNull().alias("untimed"),
            *columns,
            F.monotonically_increasing_id().alias("copy_id"),
        )
    )
    series = build_blocked_series(with_ids_df, [], ["untimed", *columns, "copy_id"])
    return with_running_aggregates(series, row_no=running_count()).select(
        "row_no", *columns
    )


def export_history(
    gold_df: DataFrame, path: str, assets: Sequence[str] = STORED_ASSETS
) -> DataFrame:
    """Overwrite `path` with the numbered history, sorted by `row_no` across files in name order."""
    n_files = min(SHUFFLE_PARTITIONS.get(gold_df.sparkSession), _MAX_FILES)

    def sort_by_row_number(df: DataFrame) -> DataFrame:
        return df.repartitionByRange(n_files, "row_no").sortWithinPartitions("row_no")

    return replace_table(
        number_snapshots(gold_df, assets), path, arrange=sort_by_row_number
    )
