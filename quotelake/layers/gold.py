"""Gold layer: snapshots with a parsed timestamp, date and total volume, plus their long format."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.columns import column_named
from quotelake.functions.measures import total_volume
from quotelake.functions.times import parse_time, snapshot_date
from quotelake.layers.bronze import filter_envelope_objects, unwrap_envelopes
from quotelake.layers.silver import flatten_wide
from quotelake.schemas import (
    PAYLOAD_FIELDS,
    STORED_ASSETS,
    measure_column_name,
    measure_column_names,
    total_volume_column_name,
)


def measure_column(asset: str, measure: str) -> Column:
    """Return the wide-format column for an asset's `price` or `vol`."""
    return column_named(measure_column_name(asset, measure))


def build_gold(
    silver: DataFrame, assets: Sequence[str] = STORED_ASSETS, keep: Sequence[str] = ()
) -> DataFrame:
    """Map each silver row to gold and append the `keep` columns. Invalid timestamps become null."""
    parsed = silver.withColumn("exact_time", parse_time("ingestion_timestamp"))
    return parsed.select(*_gold_columns("exact_time", assets), *keep)


def build_dated_gold(
    objects: DataFrame, assets: Sequence[str] = STORED_ASSETS
) -> DataFrame:
    """Build gold rows from objects with a valid timestamp, keeping `object_key` and `stored_at`."""
    lineage_cols = ("object_key", "stored_at")
    silver = flatten_wide(
        unwrap_envelopes(filter_envelope_objects(objects)), assets, keep=lineage_cols
    )
    return build_gold(silver, assets, keep=lineage_cols).filter(
        F.col("exact_time").isNotNull()
    )


def to_quotes(
    gold: DataFrame, assets: Sequence[str] = STORED_ASSETS, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot snapshots to rows of `exact_time`, `asset`, `price` and `vol`, keeping nulls."""

    def build_quote_struct(asset: str) -> Column:
        measures = [
            measure_column(asset, name).cast("double").alias(name)
            for name in PAYLOAD_FIELDS
        ]
        return F.struct(F.lit(asset).alias("asset"), *measures)

    return gold.select(
        "exact_time", F.inline(F.array(*map(build_quote_struct, assets))), *keep
    )


def from_quotes(
    quotes: DataFrame, time: str, assets: Sequence[str] = STORED_ASSETS
) -> DataFrame:
    """Pivot quotes to the wide gold schema. Expects at most one row per asset and `time`."""
    pivot_exprs = [
        F.max(F.when(F.col("asset") == asset, F.col(measure))).alias(
            measure_column_name(asset, measure)
        )
        for asset in assets
        for measure in PAYLOAD_FIELDS
    ]
    pivoted = (
        quotes.filter(F.col("asset").isin(*assets)).groupBy(time).agg(*pivot_exprs)
    )
    return pivoted.select(*_gold_columns(time, assets))


def add_missing_columns(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Add missing columns with literal defaults. Nulls in existing columns are not filled."""
    missing_cols = {
        name: F.lit(value) for name, value in defaults.items() if name not in df.columns
    }
    return df.withColumns(missing_cols)


def with_all_measures(
    snapshots: DataFrame, assets: Sequence[str] = STORED_ASSETS
) -> DataFrame:
    """Cast all measures to double, defaulting columns missing from an older schema to 0."""
    measure_cols = measure_column_names(assets)
    with_defaults = add_missing_columns(snapshots, dict.fromkeys(measure_cols, 0.0))
    return with_defaults.withColumns(
        {name: column_named(name).cast("double") for name in measure_cols}
    )


def with_all_columns(
    gold: DataFrame, assets: Sequence[str] = STORED_ASSETS
) -> DataFrame:
    """Apply `with_all_measures` and add a null `exact_time` column if it is missing."""
    defaults = {"exact_time": F.lit(None).cast("timestamp")}
    return add_missing_columns(with_all_measures(gold, assets), defaults)


def _gold_columns(time: str, assets: Sequence[str]) -> list[Column]:
    volumes = [measure_column(asset, "vol") for asset in assets]
    return [
        F.col(time),
        snapshot_date(time).alias("date_jour"),
        *[column_named(name).cast("double") for name in measure_column_names(assets)],
        total_volume(*volumes).cast("double").alias(total_volume_column_name(assets)),
    ]
