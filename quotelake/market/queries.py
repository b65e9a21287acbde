"""Market analytics over the archive's tables."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.layers.ticks import daily_closes, daily_returns, daily_volumes, snapshots
from quotelake.market import (
    breadth,
    comovement,
    extremes,
    prices,
    risk,
    trends,
    volumes,
)
from quotelake.market.allocation import compute_min_variance_weights
from quotelake.market.backtest import run_walk_forward
from quotelake.market.watchlists import compute_watchlist_risk, compute_watchlist_totals
from quotelake.sources.archive import read_table, read_ticks
from quotelake.sources.parquet import replace_table
from quotelake.sources.scratch import create_scratch_folder

BITCOIN = "bitcoin"


def price_candles(spark: SparkSession, archive: str) -> DataFrame:
    """Build and store hourly, daily and weekly OHLC candles for each asset."""
    candles = prices.build_candles(read_ticks(spark, archive))
    return replace_table(candles, create_scratch_folder(spark, "gold_candles"))


def trailing_changes(spark: SparkSession, archive: str) -> DataFrame:
    """Return each asset's latest price with its 1-hour, 24-hour and 7-day change."""
    return prices.compute_lookback_changes(read_ticks(spark, archive))


def filled_snapshot_grid(spark: SparkSession, archive: str) -> DataFrame:
    """Resample each asset to 15-minute intervals, forward-filling gaps of up to an hour."""
    return prices.forward_fill_snapshots(read_ticks(spark, archive))


def rolling_24h_stats(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each asset's trailing 24-hour low, high and mean price at every quote."""
    return prices.compute_trailing_day_stats(read_ticks(spark, archive))


def time_weighted_price(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the daily time-weighted average price (TWAP), so quote bursts don't dominate."""
    return prices.compute_daily_twap(read_ticks(spark, archive))


def price_in_bitcoin(spark: SparkSession, archive: str) -> DataFrame:
    """Convert all other assets' quotes to bitcoin, using the bitcoin price as of each quote."""
    renames = {"base_price": "bitcoin_price", "relative_price": "price_btc"}
    return prices.convert_to_base_asset(
        read_ticks(spark, archive), BITCOIN
    ).withColumnsRenamed(renames)


def new_high_events(spark: SparkSession, archive: str) -> DataFrame:
    """Return every quote that set a new all-time high for its asset."""
    return extremes.find_new_highs(read_ticks(spark, archive))


def max_drawdown(spark: SparkSession, archive: str) -> DataFrame:
    """Return each asset's maximum drawdown, and whether and when it recovered."""
    return extremes.compute_max_drawdowns(read_ticks(spark, archive))


def moving_average_crossovers(spark: SparkSession, archive: str) -> DataFrame:
    """Find crossovers between each asset's 5-day and 20-day moving averages."""
    return trends.find_crossovers(_closes(spark, archive))


def macd_momentum(spark: SparkSession, archive: str) -> DataFrame:
    """Compute EMAs, MACD and its signal line from each asset's daily closes."""
    return trends.compute_macd(_closes(spark, archive))


def relative_strength(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the 14-period relative strength index over each asset's 15-minute snapshots."""
    return trends.rsi(snapshots(read_ticks(spark, archive)))


def price_swings(spark: SparkSession, archive: str) -> DataFrame:
    """Find each asset's swing highs and lows, confirmed by a 5% reversal."""
    return trends.find_swing_points(snapshots(read_ticks(spark, archive)))


def daily_top_movers(spark: SparkSession, archive: str) -> DataFrame:
    """Return each day's top five gainers and top five losers."""
    return breadth.get_top_movers(_closes(spark, archive))


def category_rollup(spark: SparkSession, archive: str) -> DataFrame:
    """Roll up daily market breadth and volume by asset category, with a market-wide total row."""
    return breadth.compute_category_breadth(
        _closes(spark, archive, "vol"), _read_tracked_assets(spark, archive)
    )


def market_index(spark: SparkSession, archive: str) -> DataFrame:
    """Compute a daily volume-weighted index of the ten most traded tracked assets."""
    return breadth.compute_volume_weighted_index(
        _closes(spark, archive, "vol"), _read_tracked_assets(spark, archive)
    )


def hour_of_week_profile(spark: SparkSession, archive: str) -> DataFrame:
    """Profile price movement by hour of week for each category of tracked assets."""
    return breadth.compute_weekly_seasonality(
        read_ticks(spark, archive), _read_tracked_assets(spark, archive)
    )


def volume_share(spark: SparkSession, archive: str) -> DataFrame:
    """Compute daily total market volume, with each asset's share and rank."""
    return volumes.compute_market_shares(daily_volumes(read_ticks(spark, archive)))


def volume_surges(spark: SparkSession, archive: str) -> DataFrame:
    """Find days when an asset traded at least three times its trailing median volume."""
    return volumes.detect_surges(daily_volumes(read_ticks(spark, archive)))


def watchlist_totals(spark: SparkSession, archive: str) -> DataFrame:
    """Return the total volume and best performer of each watchlist."""
    return compute_watchlist_totals(
        read_table(spark, archive, "watchlist_entries"), read_ticks(spark, archive)
    )


def watchlist_risk(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each watchlist's historical value at risk and expected shortfall at the 5% tail."""
    entries = read_table(spark, archive, "watchlist_entries")
    return compute_watchlist_risk(entries, _closes(spark, archive))


def least_risk_allocation(spark: SparkSession, archive: str) -> DataFrame:
    """Compute minimum-variance portfolio weights for each watchlist."""
    entries = read_table(spark, archive, "watchlist_entries")
    return compute_min_variance_weights(entries, _closes(spark, archive))


def walk_forward_backtest(spark: SparkSession, archive: str) -> DataFrame:
    """Backtest the best trend rule to date against buy-and-hold, ten closes at a time."""
    return run_walk_forward(_closes(spark, archive))


def rolling_volatility(spark: SparkSession, archive: str) -> DataFrame:
    """Compute annualised 30-day rolling volatility per asset and day."""
    return risk.compute_volatility(daily_returns(_closes(spark, archive)))


def beta_to_bitcoin(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate each asset's beta to bitcoin by least-squares regression on daily returns."""
    return risk.compute_betas(daily_returns(_closes(spark, archive)), BITCOIN)


def return_correlations(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the correlation matrix of the tracked assets' daily returns."""
    return comovement.compute_correlations(
        _closes(spark, archive), _read_tracked_assets(spark, archive)
    )


def comovement_groups(spark: SparkSession, archive: str) -> DataFrame:
    """Group tracked assets that are linked by correlation, directly or transitively."""
    return comovement.find_correlated_groups(
        _closes(spark, archive), _read_tracked_assets(spark, archive)
    )


def similar_price_weeks(spark: SparkSession, archive: str) -> DataFrame:
    """For each asset and week, find the three other assets with the most similar returns."""
    return comovement.find_similar_weeks(daily_returns(_closes(spark, archive)))


def _closes(spark: SparkSession, archive: str, *extra_cols: str) -> DataFrame:
    return daily_closes(read_ticks(spark, archive), *extra_cols)


def _read_tracked_assets(spark: SparkSession, archive: str) -> DataFrame:
    return read_table(spark, archive, "tracked_assets")
