"""Reconciliation of snapshots across the bronze, silver and gold layers."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.columns import column_named
from quotelake.layers.gold import build_gold
from quotelake.layers.silver import flatten_wide
from quotelake.plans.refresh import Lake
from quotelake.schemas import gold_schema
from quotelake.sources.bronze import read_bronze
from quotelake.sources.parquet import read_gold, read_silver


def audit_layers(spark: SparkSession, lake: Lake) -> DataFrame:
    """Report daily row counts per layer, and whether silver and gold match their upstream layers.

    Each layer is converted to the gold schema and aggregated to a daily count and sum of row hashes.
    This detects missing, duplicated and modified rows in one scan per layer, without a join. Rows
    without a valid timestamp are checked too, under a null `date_jour`.
    """
    assets = lake.assets
    layers = {
        "bronze": build_gold(
            flatten_wide(read_bronze(spark, lake.bronze), assets), assets
        ),
        "silver": build_gold(read_silver(spark, lake.silver, assets), assets),
        "gold": read_gold(spark, lake.gold, assets),
    }
    digest = _row_hash(gold_schema(assets).names).cast("decimal(19, 0)").alias("digest")
    digest_dfs = [
        df.select("date_jour", F.lit(layer).alias("layer"), digest)
        for layer, df in layers.items()
    ]
    layer_digests = {
        layer: F.when(F.col("layer") == layer, F.col("digest")) for layer in layers
    }
    return (
        reduce(DataFrame.unionByName, digest_dfs)
        .groupBy("date_jour")
        .agg(
            *[F.count(layer_digests[layer]).alias(f"n_{layer}") for layer in layers],
            F.sum(layer_digests["silver"])
            .eqNullSafe(F.sum(layer_digests["bronze"]))
            .alias("silver_agrees"),
            F.sum(layer_digests["gold"])
            .eqNullSafe(F.sum(layer_digests["silver"]))
            .alias("gold_agrees"),
        )
    )


def _row_hash(column_names: list[str]) -> Column:
    """Hash the columns together with their null flags, since `xxhash64` skips nulls."""
    columns = list(map(column_named, column_names))
    return F.xxhash64(*columns, *[column.isNull() for column in columns])
