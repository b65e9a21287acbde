"""Dashboard tables: latest snapshots, recent quotes and the daily summary."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.dashboard.indicators import max_price
from quotelake.functions import labels
from quotelake.functions.columns import column_named
from quotelake.functions.measures import pct_of_max
from quotelake.layers.gold import measure_column, to_quotes, with_all_measures
from quotelake.layers.ticks import TICK_ORDER, has_event_time
from quotelake.operators.ranking import top_n, top_n_distinct
from quotelake.schemas import (
    CHARTED_ASSETS,
    STORED_ASSETS,
    measure_column_name,
    measure_column_names,
)
from quotelake.sources.parquet import query_layer

NO_TIME = "—"

GOLD_VIEW = "gold"
QUOTES_VIEW = "gold_quotes"

DAILY_VIEW_SQL = f"""
SELECT *,
       CASE WHEN first_price = 0 THEN 0
            ELSE (last_price - first_price) / first_price * 100 END AS pct_change
FROM (
    SELECT date_jour,
           asset,
           count(*) AS n_points,
           min(price) AS min_price,
           max(price) AS max_price,
           min(struct(exact_time, price, vol)).price AS first_price,
           max(struct(exact_time, price, vol)).price AS last_price,
           max(struct(exact_time, price, vol)).vol AS last_vol
    FROM {QUOTES_VIEW}
    WHERE exact_time IS NOT NULL
    GROUP BY date_jour, asset
)
"""


def sort_by_time(snapshots: DataFrame) -> DataFrame:
    """Sort snapshots by `exact_time`, nulls last; return them unchanged if the column is missing."""
    if "exact_time" not in snapshots.columns:
        return snapshots
    return snapshots.orderBy(F.asc_nulls_last("exact_time"))


def latest_n(
    gold: DataFrame, n: int = 10, assets: Sequence[str] = CHARTED_ASSETS
) -> DataFrame:
    """Return the `n` latest snapshots, with `row_no` 1 for the newest.

    Rows with a null timestamp are excluded, and ties are broken by the measures in descending
    order. If the schema has no timestamp column, rows are ranked by the measures alone.
    """
    sort_cols = measure_column_names(assets)
    if "exact_time" in gold.columns:
        gold, sort_cols = gold.filter(has_event_time()), ["exact_time", *sort_cols]
    return top_n(
        gold, [], [column_named(name).desc() for name in sort_cols], n, "row_no"
    )


def latest_snapshots(
    gold: DataFrame, n: int = 10, assets: Sequence[str] = CHARTED_ASSETS
) -> DataFrame:
    """Format the `n` latest snapshots, with a bar for each price's percentage of its all-time high.

    A missing timestamp column is shown as a dash, and a missing measure as 0 with an empty bar.
    """
    max_prices = []
    price_labels = []
    volume_labels = []
    bar_labels = []
    for asset in assets:
        price = measure_column(asset, "price")
        has_price_col = measure_column_name(asset, "price") in gold.columns
        max_prices.append(F.max(price if has_price_col else F.lit(1.0)).alias(asset))
        price_labels.append(labels.price_label(price).alias(f"{asset}_price_label"))
        volume_labels.append(
            labels.volume_label(measure_column(asset, "vol")).alias(
                f"{asset}_vol_label"
            )
        )
        pct_of_high = pct_of_max(price, F.col("highs")[asset])
        bar_labels.append(labels.percent_label(pct_of_high).alias(f"{asset}_bar"))
    time_label = (
        labels.time_label("exact_time")
        if "exact_time" in gold.columns
        else F.lit(NO_TIME)
    )
    return (
        latest_n(with_all_measures(gold, assets), n, assets)
        .withColumn("highs", gold.agg(F.struct(*max_prices)).scalar())
        .select(
            "row_no",
            time_label.alias("time_label"),
            *price_labels,
            *volume_labels,
            *bar_labels,
        )
    )


def recent_quotes(ticks: DataFrame, n: int = 10) -> DataFrame:
    """Return the `n` latest quotes per asset, with each price's percentage of its all-time high."""
    timestamped_ticks = ticks.filter(has_event_time()).select(
        "asset", *TICK_ORDER, "price", "vol"
    )
    latest_ticks = top_n_distinct(
        timestamped_ticks, ["asset"], [F.desc(name) for name in TICK_ORDER], n, "row_no"
    )
    pct_of_high = pct_of_max("price", "max_price").alias("pct_of_max")
    return latest_ticks.join(ticks.groupBy("asset").agg(max_price()), "asset").select(
        "asset", "row_no", "tick_id", "exact_time", "price", "vol", pct_of_high
    )


def query_gold(
    gold: DataFrame, sql: str, assets: Sequence[str] = STORED_ASSETS
) -> DataFrame:
    """Run `sql` against the temp views `gold` (wide format) and `gold_quotes` (long format)."""
    to_quotes(gold, assets, keep=["date_jour"]).createOrReplaceTempView(QUOTES_VIEW)
    return query_layer(gold, GOLD_VIEW, sql)


def daily_view(gold: DataFrame, assets: Sequence[str] = STORED_ASSETS) -> DataFrame:
    """Compute daily OHLC prices, closing volume and percentage change per asset."""
    return query_gold(gold, DAILY_VIEW_SQL, assets)
