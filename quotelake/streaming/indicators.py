"""Live indicators computed from the tick stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quotelake.dashboard.indicators import asset_indicators
from quotelake.functions.measures import pct_change
from quotelake.functions.times import HOUR, QUARTER_HOUR
from quotelake.layers.ticks import usable_ticks
from quotelake.streaming.job import UpsertJob, format_duration
from quotelake.streaming.lookups import read_matching_versions


class LiveIndicators(UpsertJob):
    """Maintains the latest dashboard indicators for each asset.

    State holds one row per asset and never expires, so late ticks are never dropped. Each batch
    upserts the indicators for the assets it contains.
    """

    columns = (
        "asset string, first_price double, latest_time timestamp, latest_price double, "
        "latest_vol double, pct_change double, n_points bigint"
    )
    key = ("asset",)

    def writers(self, ticks: DataFrame) -> dict[str, DataStreamWriter]:
        return {"cards": self.upserting(asset_indicators(ticks, tiebreak=["tick_id"]))}


class SharpMoves(UpsertJob):
    """Tracks each asset's price range in one-hour windows that slide every 15 minutes.

    Late ticks are always accepted, so windows never close. To avoid unbounded streaming state,
    windows are stored in the table, and each batch reads only the day partitions it affects.
    """

    columns = (
        "asset string, window_start timestamp, low_price double, high_price double, "
        "range_pct double"
    )
    key = ("window_start", "asset")
    day_of = "window_start"

    def writers(self, ticks: DataFrame) -> dict[str, DataStreamWriter]:
        return {"windows": self.upserting(usable_ticks(ticks, "received_at"))}

    def changes(self, batch_df: DataFrame, version: int) -> DataFrame:
        window = F.window(
            "exact_time", format_duration(HOUR), format_duration(QUARTER_HOUR)
        )
        prices = batch_df.withColumn("window_start", window["start"])
        existing_df = read_matching_versions(self.table, prices, version)
        low = F.least("low", "low_price")
        high = F.greatest("high", "high_price")
        return (
            prices.unionByName(existing_df, allowMissingColumns=True)
            .groupBy(*self.key)
            .agg(
                F.min("price").alias("low"),
                F.max("price").alias("high"),
                F.min("low_price").alias("low_price"),
                F.max("high_price").alias("high_price"),
            )
            .filter(
                ~(
                    low.eqNullSafe(F.col("low_price"))
                    & high.eqNullSafe(F.col("high_price"))
                )
            )
            .withColumns(
                {
                    "low_price": low,
                    "high_price": high,
                    "range_pct": pct_change(low, high),
                }
            )
        )

    def result(self, above_pct: float = 5) -> DataFrame:
        """Return the windows whose price range exceeds `above_pct` percent."""
        return self.table.read(where=F.col("range_pct") > above_pct)
