"""Assembles the dashboard as one DataFrame per panel."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quotelake.dashboard.charts import price_series, volume_series
from quotelake.dashboard.indicators import indicator_cards
from quotelake.dashboard.storage import compute_storage_stats
from quotelake.dashboard.tables import latest_snapshots, sort_by_time
from quotelake.schemas import CHARTED_ASSETS


def build_panels(
    gold: DataFrame, assets: Sequence[str] = CHARTED_ASSETS
) -> dict[str, DataFrame]:
    """Build the dashboard panels from a stored gold table, in display order."""
    return {
        "cards": indicator_cards(gold, assets),
        "price_chart": sort_by_time(price_series(gold, assets)),
        "volume_chart": sort_by_time(volume_series(gold, assets)),
        "latest_snapshots": latest_snapshots(gold, assets=assets),
        "footer": compute_storage_stats({"gold": gold}),
    }
