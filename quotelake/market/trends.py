"""Technical indicators computed from daily closes and 15-minute snapshots."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.operators.recurrences import map_series, group_rows_by_position

# Averages within this relative tolerance count as equal, so rounding can't cause a crossover.
_CROSSOVER_TOLERANCE = 1e-9
# Standard MACD fast, slow and signal periods.
_MACD_PERIODS = (12, 26, 9)
_PEAK, _TROUGH = 1, -1


def find_crossovers(
    closes: DataFrame, short_period: int = 5, long_period: int = 20
) -> DataFrame:
    """Find days when the short moving average of closes crossed the long moving average."""
    window = Window.partitionBy("asset").orderBy("date_jour")
    moving_avgs = closes.withColumns(
        {
            "short_avg": F.mean("close").over(window.rowsBetween(1 - short_period, 0)),
            "long_avg": F.mean("close").over(window.rowsBetween(1 - long_period, 0)),
            "n_closes": F.row_number().over(window),
        }
    )
    spread = F.col("short_avg") / F.col("long_avg") - 1
    candidates = moving_avgs.where(
        (F.col("n_closes") >= long_period) & (F.abs(spread) > _CROSSOVER_TOLERANCE)
    )
    return (
        candidates.withColumn("direction", F.when(spread > 0, "up").otherwise("down"))
        .withColumn("previous_direction", F.lag("direction").over(window))
        .where(F.col("direction") != F.col("previous_direction"))
        .select("asset", "date_jour", "direction", "short_avg", "long_avg")
    )


def compute_macd(closes: DataFrame) -> DataFrame:
    """Compute daily 12- and 26-period EMAs, the MACD line and its 9-period signal line."""
    schema = (
        "asset string, date_jour date, ema_12 double, ema_26 double, macd double, "
        "macd_signal double"
    )
    series = closes.select("asset", "date_jour", "close")
    return map_series(series, "asset", "date_jour", _compute_macd_batch, schema)


def rsi(snapshots: DataFrame, period: int = 14) -> DataFrame:
    """Compute Wilder's relative strength index once an asset has `period` price changes."""
    rsi_df = map_series(
        _to_epoch_seconds(snapshots),
        "asset",
        "second",
        lambda pdf: _compute_rsi_batch(pdf, period),
        "asset string, second bigint, rsi double",
    )
    return rsi_df.select(
        "asset", F.timestamp_seconds("second").alias("slot_start"), "rsi"
    )


def find_swing_points(snapshots: DataFrame, min_reversal: float = 0.05) -> DataFrame:
    """Find each asset's peaks and troughs, and the slot where a reversal confirmed each one."""
    swing_points = map_series(
        _to_epoch_seconds(snapshots),
        "asset",
        "second",
        lambda pdf: _find_swing_points_batch(pdf, min_reversal),
        "asset string, kind string, second bigint, price double, confirmed bigint",
    )
    return swing_points.select(
        "asset",
        F.timestamp_seconds("second").alias("slot_start"),
        "kind",
        "price",
        F.timestamp_seconds("confirmed").alias("confirmed_slot"),
    )


def _to_epoch_seconds(snapshots: DataFrame) -> DataFrame:
    """Convert timestamps to epoch seconds, since pandas would receive ambiguous local times."""
    return snapshots.select(
        "asset", F.unix_seconds("slot_start").alias("second"), "price"
    )


def _compute_ema(values: pd.Series, assets: pd.Series, alpha: float) -> pd.Series:
    """Compute a per-asset EMA with smoothing factor `alpha`, seeded with the first value."""
    ema = values.groupby(assets, sort=False).ewm(alpha=alpha, adjust=False).mean()
    return pd.Series(ema.to_numpy(), index=values.index)


def _compute_macd_batch(closes: pd.DataFrame) -> pd.DataFrame:
    fast_alpha, slow_alpha, signal_alpha = (
        2 / (period + 1) for period in _MACD_PERIODS
    )
    fast = _compute_ema(closes["close"], closes["asset"], fast_alpha)
    slow = _compute_ema(closes["close"], closes["asset"], slow_alpha)
    signal = _compute_ema(fast - slow, closes["asset"], signal_alpha)
    asset_days = closes[["asset", "date_jour"]]
    return asset_days.assign(
        ema_12=fast, ema_26=slow, macd=fast - slow, macd_signal=signal
    )


def _compute_rsi_batch(snapshots: pd.DataFrame, period: int) -> pd.DataFrame:
    assets = snapshots["asset"]
    prices = snapshots["price"].groupby(assets, sort=False)
    change = prices.diff()
    n_changes = prices.cumcount()
    has_full_period = n_changes >= period

    def apply_wilder_smoothing(values: pd.Series) -> pd.Series:
        seeded = values.mask(
            n_changes == period, values.groupby(assets, sort=False).cumsum() / period
        )
        return _compute_ema(
            seeded[has_full_period], assets[has_full_period], 1 / period
        )

    avg_gain = apply_wilder_smoothing(change.clip(lower=0))
    avg_loss = apply_wilder_smoothing((-change).clip(lower=0))
    rsi_values = (100 * (avg_gain / (avg_gain + avg_loss))).fillna(50.0)
    return snapshots.loc[has_full_period, ["asset", "second"]].assign(rsi=rsi_values)


def _find_swing_points_batch(
    snapshots: pd.DataFrame, min_reversal: float
) -> pd.DataFrame:
    """Find swing points, vectorised across assets, by tracking running high and low row indices."""
    by_asset = snapshots.groupby("asset", sort=False)
    asset_codes = by_asset.ngroup().to_numpy()
    prices = snapshots["price"].to_numpy()
    first_rows, *later_rows = group_rows_by_position(by_asset.cumcount().to_numpy())
    high_indices = first_rows.copy()
    low_indices = first_rows.copy()
    last_kinds = np.zeros_like(first_rows)
    swing_kinds, swing_indices = np.zeros((2, len(prices)), int)
    for rows in later_rows:
        assets, price = asset_codes[rows], prices[rows]
        high_idx = high_indices[assets]
        low_idx = low_indices[assets]
        last_kind = last_kinds[assets]
        is_peak = (last_kind != _PEAK) & (
            price <= (1 - min_reversal) * prices[high_idx]
        )
        is_trough = (
            ~is_peak
            & (last_kind != _TROUGH)
            & (price >= (1 + min_reversal) * prices[low_idx])
        )
        swing_kinds[rows] = is_peak * _PEAK + is_trough * _TROUGH
        swing_indices[rows] = np.where(is_peak, high_idx, low_idx)
        high_indices[assets] = np.where(
            is_trough | (price > prices[high_idx]), rows, high_idx
        )
        low_indices[assets] = np.where(
            is_peak | (price < prices[low_idx]), rows, low_idx
        )
        last_kinds[assets] = np.where(is_peak | is_trough, swing_kinds[rows], last_kind)
    confirmation_indices = np.flatnonzero(swing_kinds)
    return snapshots.iloc[swing_indices[confirmation_indices]].assign(
        kind=np.where(swing_kinds[confirmation_indices] == _PEAK, "peak", "trough"),
        confirmed=snapshots["second"].to_numpy()[confirmation_indices],
    )
