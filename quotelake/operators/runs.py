"""Detection of runs of equal values (gaps and islands) in series of any length."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotelake.operators.blocks import BLOCK_COL, BlockedSeries


def assign_run_ids(
    df: DataFrame, window: WindowSpec, continues_run: Column, run_id_col: str
) -> DataFrame:
    """Add `run_id_col`, which increments over `window` where `continues_run` is false or null."""
    flagged_df = df.withColumn(run_id_col, F.when(continues_run, 0).otherwise(1))
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return flagged_df.withColumn(run_id_col, F.sum(run_id_col).over(cumulative_window))


def find_equal_value_runs(
    series: BlockedSeries, value_col: str, min_length: int
) -> DataFrame:
    """Return each maximal run of at least `min_length` consecutive rows with equal `value_col`.

    Each output row has the keys, `value_col`, the run's `length`, and the order columns of its
    `first` and `last` rows as structs. Runs are detected per block. Only boundary runs, at most two
    per block, are then merged in a window over the whole key. `value_col` must not contain nulls.
    """
    is_boundary_run = F.col("_opens") | F.col("_closes")
    meets_min_length = F.col("length") >= min_length
    block_runs_df = (
        _find_runs_in_blocks(series, value_col, keep_singles=min_length <= 1)
        .filter(is_boundary_run | meets_min_length)
        .withColumn("_inside", F.when(~is_boundary_run, F.col(BLOCK_COL)))
    )
    merge_window = Window.partitionBy(*series.keys, "_inside").orderBy("first")
    continues_run = F.col("_opens") & (
        F.lag(value_col).over(merge_window) == F.col(value_col)
    )
    runs_df = (
        assign_run_ids(block_runs_df, merge_window, continues_run, "_run")
        .groupBy(*series.keys, "_inside", "_run", value_col)
        .agg(
            F.sum("length").alias("length"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
    )
    return runs_df.filter(meets_min_length).drop("_inside", "_run")


def _find_runs_in_blocks(
    series: BlockedSeries, value_col: str, keep_singles: bool
) -> DataFrame:
    """Find the runs in each block, flagging those at its start (`_opens`) or end (`_closes`)."""
    row_window = series.within_block().orderBy(*series.order)
    # The lag comparison is null on a block's first row, and the lead comparison on its last.
    compared_df = series.rows_for_windows().withColumns(
        {
            "_as_previous": F.lag(value_col).over(row_window) == F.col(value_col),
            "_as_next": F.lead(value_col).over(row_window) == F.col(value_col),
        }
    )
    equals_previous = F.col("_as_previous")
    equals_next = F.col("_as_next")
    if not keep_singles:
        compared_df = compared_df.filter(
            ~(equals_previous | equals_next).eqNullSafe(False)
        )
    sort_key = F.struct(*series.order)
    return (
        assign_run_ids(compared_df, row_window, equals_previous, "_piece")
        .groupBy(*series.keys, BLOCK_COL, "_piece", value_col)
        .agg(
            F.count("*").alias("length"),
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
            F.bool_or(equals_previous.isNull()).alias("_opens"),
            F.bool_or(equals_next.isNull()).alias("_closes"),
        )
    )
