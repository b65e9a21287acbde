"""Silver layer: envelopes flattened to one column per asset and measure."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.columns import column_named
from quotelake.functions.times import parse_time
from quotelake.schemas import PAYLOAD_FIELDS, STORED_ASSETS, measure_column_name

UNKNOWN_SOURCE = "unknown"


def flatten_wide(
    bronze: DataFrame, assets: Sequence[str] = STORED_ASSETS, keep: Sequence[str] = ()
) -> DataFrame:
    """Flatten each envelope to a silver row and append `keep` columns. Missing fields are null."""
    measures = [
        F.col("raw_payload")[asset][field].alias(measure_column_name(asset, measure))
        for asset in assets
        for measure, field in PAYLOAD_FIELDS.items()
    ]
    return bronze.select("ingestion_timestamp", "source", *measures, *keep)


def explode_payloads(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode each payload to one quote per asset, without requiring a fixed asset list."""
    exploded = bronze.withColumn(
        "exact_time", parse_time("ingestion_timestamp")
    ).select(
        *keep,
        F.explode("raw_payload").alias("asset", "measures"),
        "source",
        "exact_time"
    )
    measures = {
        measure: F.col("measures")[field] for measure, field in PAYLOAD_FIELDS.items()
    }
    return exploded.withColumns(measures).drop("measures")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with different schemas by column name.

    Missing columns are filled with nulls, and integers widen to doubles where the types differ.
    Column order follows the DataFrame with the most columns, regardless of input order.
    """
    widest_first = sorted(dfs, key=lambda df: (-len(df.columns), df.columns))
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), widest_first
    )


def source_or_unknown() -> Column:
    """Return `source` with nulls replaced by `UNKNOWN_SOURCE`."""
    return F.coalesce("source", F.lit(UNKNOWN_SOURCE)).alias("source")


def get_invalid_time_rows(silver: DataFrame) -> DataFrame:
    """Return the rows that `clean_snapshots` rejects for a missing or invalid timestamp."""
    return silver.filter(parse_time("ingestion_timestamp").isNull())


def clean_snapshots(
    silver: DataFrame, assets: Sequence[str] = STORED_ASSETS
) -> DataFrame:
    """Null out invalid prices and volumes, then deduplicate by source and parsed timestamp.

    Keeps the row with the most non-null measures, breaking ties by the greatest values. Measures
    are never combined across rows, so each result is an observed snapshot. `n_merged` is the
    number of input rows in each group.
    """
    measures = []
    for asset in assets:
        price, vol = (measure_column_name(asset, measure) for measure in PAYLOAD_FIELDS)
        measures.append(
            F.when(column_named(price) > 0, column_named(price)).alias(price)
        )
        measures.append(F.when(column_named(vol) >= 0, column_named(vol)).alias(vol))
    n_non_null = sum(measure.isNotNull().cast("int") for measure in measures)

    exact_time = parse_time("ingestion_timestamp").alias("exact_time")
    deduplicated = silver.groupBy(source_or_unknown(), exact_time).agg(
        F.max(F.struct(n_non_null.alias("n_filled"), *measures)).alias("best"),
        F.count("*").alias("n_merged"),
    )
    valid_snapshots = deduplicated.filter(F.col("exact_time").isNotNull())
    return valid_snapshots.select("source", "exact_time", "best.*", "n_merged").drop(
        "n_filled"
    )
