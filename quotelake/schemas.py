"""Schemas of the bronze, silver and gold layers for any list of assets."""

from collections.abc import Sequence

from pyspark.sql.types import (
    DateType,
    DoubleType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STORED_ASSETS = ("bitcoin", "ethereum", "solana")
CHARTED_ASSETS = ("bitcoin", "ethereum")

# Maps each measure to its field name in price service payloads.
PAYLOAD_FIELDS = {"price": "usd", "vol": "usd_24h_vol"}

PAYLOAD = MapType(StringType(), MapType(StringType(), DoubleType()))
ENVELOPE_HEADER = StructType(
    [
        StructField("source", StringType()),
        StructField("ingestion_timestamp", StringType()),
    ]
)
ENVELOPE = StructType([*ENVELOPE_HEADER, StructField("raw_payload", PAYLOAD)])


def measure_column_name(asset: str, measure: str) -> str:
    """Return the wide-format column name for an asset and measure, such as `bitcoin_price`."""
    return f"{asset}_{measure}"


def measure_column_names(assets: Sequence[str]) -> list[str]:
    """Return the price and volume column names for `assets`, in schema order."""
    return [
        measure_column_name(asset, measure)
        for asset in assets
        for measure in PAYLOAD_FIELDS
    ]


def total_volume_column_name(assets: Sequence[str]) -> str:
    """Return the gold column name for the total volume of `assets`."""
    return f"total_market_volume_top{len(assets)}"


def silver_schema(assets: Sequence[str] = STORED_ASSETS) -> StructType:
    """Return the silver schema: flattened snapshots with the timestamp as a string."""
    header = [
        StructField("ingestion_timestamp", StringType()),
        StructField("source", StringType()),
    ]
    return StructType(header + _double_fields(measure_column_names(assets)))


def gold_schema(assets: Sequence[str] = STORED_ASSETS) -> StructType:
    """Return the gold schema: snapshots with a parsed timestamp, UTC date and total volume."""
    header = [
        StructField("exact_time", TimestampType()),
        StructField("date_jour", DateType()),
    ]
    return StructType(
        header
        + _double_fields(
            [*measure_column_names(assets), total_volume_column_name(assets)]
        )
    )


def _double_fields(names: Sequence[str]) -> list[StructField]:
    return [StructField(name, DoubleType()) for name in names]
