"""Trigger watchlist price alerts from the tick stream."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quotelake.layers.ticks import usable_ticks
from quotelake.operators.blocks import build_blocked_series
from quotelake.operators.intervals import Span
from quotelake.operators.thresholds import find_first_crossings
from quotelake.sources.archive import TABLE_SCHEMAS
from quotelake.sources.scratch import materialize
from quotelake.streaming.job import UpsertJob

_ENTRY_COLUMNS = TABLE_SCHEMAS["watchlist_entries"]
_TRIGGER_COLUMNS = ("fired_at", "tick_id", "price")


class PriceAlerts(UpsertJob):
    """Fires each watchlist alert once, on the first tick that reaches its threshold.

    Ticks are evaluated in arrival order, and only if their event time is at or after the entry's
    `added_at`. Entries are reloaded from `entries_path` every batch, so new ones need no restart.
    """

    columns = (
        "entry_id bigint, side string, tick_id bigint, fired_at timestamp, price double"
    )
    key = ("entry_id", "side")

    def __init__(self, spark: SparkSession, folder: str, entries_path: str):
        super().__init__(spark, folder)
        self.entries_path = entries_path

    def writers(self, ticks: DataFrame) -> dict[str, DataStreamWriter]:
        valid_ticks = usable_ticks(ticks, "received_at").withColumnRenamed(
            "received_at", "fired_at"
        )
        return {"alerts": self.upserting(valid_ticks)}

    def changes(self, batch_df: DataFrame, version: int) -> DataFrame:
        alerts = self._alerts(version)
        ticks = materialize(_find_running_extremes(batch_df, alerts))
        events = ticks.select(
            "asset",
            F.col("exact_time").alias("time"),
            _explode_sides(above=F.col("price"), below=F.col("price")),
            F.struct(*_TRIGGER_COLUMNS).alias("event"),
        ).filter(
            F.when(F.col("side") == "above", F.col("is_high")).otherwise(
                F.col("is_low")
            )
        )
        existing_trigger = F.col("threshold.fired")
        return (
            find_first_crossings(
                events, self._open_alerts(alerts, ticks), ["asset", "side"]
            )
            .filter(existing_trigger.isNull() | (F.col("event") < existing_trigger))
            .select("threshold.entry_id", "side", "event.*")
        )

    @staticmethod
    def _open_alerts(alerts: DataFrame, batch_df: DataFrame) -> DataFrame:
        """Return the alerts that `batch_df` could fire.

        Ticks with the same arrival time can span batches, so an alert's triggering tick is only
        final once the stream has advanced past that arrival time.
        """
        batch_start = Span.of(batch_df, "fired_at").start()
        trigger = F.col("threshold.fired")
        return alerts.filter(trigger.isNull() | (trigger["fired_at"] >= batch_start))

    def _alerts(self, version: int) -> DataFrame:
        """Load alert thresholds, each with the tick that `fired` it before `version`, if any."""
        fired_df = self.table.read(before=version).select(
            *self.key, F.struct(*_TRIGGER_COLUMNS).alias("fired")
        )
        entries = self.spark.read.schema(_ENTRY_COLUMNS).parquet(self.entries_path)
        return materialize(
            entries.select(
                "*",
                _explode_sides(above=F.col("alert_above"), below=F.col("alert_below")),
            )
            .filter(F.col("value").isNotNull())
            .join(fired_df, list(self.key), "left")
            .select(
                "asset",
                F.col("added_at").alias("time"),
                "side",
                "value",
                F.struct("entry_id", "fired").alias("threshold"),
            )
        )


def _find_running_extremes(ticks: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return ticks that could be first to reach a threshold, flagged `is_high`, `is_low` or both.

    Alert creation times split an asset's ticks into segments. All ticks in a segment are eligible
    for the same alerts, so only those that set a new high or low in arrival order are needed.
    """
    alert_times = alerts.select(
        "asset", F.col("time").alias("exact_time"), F.lit(True).alias("is_alert")
    )
    combined_df = ticks.unionByName(alert_times, allowMissingColumns=True)
    series = build_blocked_series(combined_df, ["asset"], ["exact_time"])
    segment_id = F.count("is_alert").over(series.within_block().orderBy("exact_time"))
    arrival_window = series.within_block("stretch").orderBy(*_TRIGGER_COLUMNS)
    preceding_window = arrival_window.rowsBetween(Window.unboundedPreceding, -1)

    def exceeds_running_max(value: Column) -> Column:
        # Exclude null arrival times from the max, so the batch's first arrival is always kept.
        running_max = F.max(F.when(F.col("fired_at").isNotNull(), value)).over(
            preceding_window
        )
        return F.coalesce(value > running_max, F.lit(True))

    price = F.col("price")
    return (
        series.rows.withColumn("stretch", segment_id)
        .filter(F.col("is_alert").isNull())
        .withColumns(
            {
                "is_high": exceeds_running_max(price),
                "is_low": exceeds_running_max(-price),
            }
        )
        .filter(F.col("is_high") | F.col("is_low"))
        .select(*ticks.columns, "is_high", "is_low")
    )


def _explode_sides(above: Column, below: Column) -> Column:
    """Explode to one row per `side`, negating `below` so both sides compare `value` with `>=`."""
    signed_values = F.create_map(F.lit("above"), above, F.lit("below"), -below)
    return F.explode(signed_values).alias("side", "value")
