"""Data profiling with column statistics and bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.columns import column_named
from quotelake.functions.times import snapshot_date
from quotelake.layers.silver import source_or_unknown
from quotelake.schemas import STORED_ASSETS, measure_column_names

# Limits the relative rank error of approximate percentiles to 1/2000.
_PERCENTILE_ACCURACY = 2000
# 2^14 registers take 16 KB and have a standard error of 0.8%.
_HLL_PRECISION = 14
# Enough counters to keep the error of each estimated count below 0.1% of the rows.
_MAX_ITEMS_TRACKED = 4096
# Frequency sketches are pre-merged in this many buckets, so no task merges those of all input files.
_MERGE_BUCKETS = 256


def profile_measures(
    silver: DataFrame, assets: Sequence[str] = STORED_ASSETS
) -> DataFrame:
    """Profile each measure column per provider: null and invalid counts, range and spread."""
    measures = [column_named(name) for name in measure_column_names(assets)]
    unpivoted = silver.select(source_or_unknown(), *measures).unpivot(
        "source", None, "measure", "value"
    )
    value = F.col("value")
    return unpivoted.groupBy("source", "measure").agg(
        F.count("*").alias("n_rows"),
        F.count_if(value.isNull()).alias("n_null"),
        F.count_if(value == 0).alias("n_zero"),
        F.count_if(value < 0).alias("n_negative"),
        F.count_distinct(value).alias("n_distinct"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.mean(value).alias("mean_value"),
        F.stddev_samp(value).alias("stddev_value"),
    )


def estimate_price_quantiles(ticks: DataFrame) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles of each asset's positive prices."""
    probabilities = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    quantiles = F.percentile_approx(
        "price", list(probabilities.values()), _PERCENTILE_ACCURACY
    )
    return (
        ticks.filter(F.col("price") > 0)
        .groupBy("asset")
        .agg(
            F.count("*").alias("n_rows"),
            *[quantiles[index].alias(name) for index, name in enumerate(probabilities)],
        )
    )


def asset_sketches(ticks: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of the quoted assets per provider and arrival date."""
    sketch = F.hll_sketch_agg(F.xxhash64("asset"), _HLL_PRECISION).alias("sketch")
    return ticks.groupBy(
        "source", snapshot_date("received_at").alias("received_date")
    ).agg(sketch)


def estimate_active_assets(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct asset counts from `asset_sketches` output."""
    week_window = (
        Window.partitionBy("source")
        .orderBy(F.unix_date("received_date"))
        .rangeBetween(-6, 0)
    )
    return sketches.select(
        "source",
        "received_date",
        F.hll_sketch_estimate("sketch").alias("assets_day"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(week_window)).alias(
            "assets_7d"
        ),
    )


def find_frequent_assets(ticks: DataFrame, min_share: float = 0.009) -> DataFrame:
    """Find the assets estimated to make up at least `min_share` of a provider's rows.

    The default allows for sketch error, so no asset with a 1% share is missed. The long tail of
    rare assets is never shuffled.
    """
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("asset"), F.lit(_MAX_ITEMS_TRACKED)
    )
    bucket_sketches = (
        ticks.select(
            "source",
            "asset",
            F.pmod(F.spark_partition_id(), _MERGE_BUCKETS).alias("lane"),
        )
        .groupBy("source", "lane")
        .agg(sketch.alias("sketch"), F.count("*").alias("n_rows"))
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(_MAX_ITEMS_TRACKED)
    )
    source_sketches = bucket_sketches.groupBy("source").agg(
        merged_sketch.alias("sketch"), F.sum("n_rows").alias("source_rows")
    )
    estimates = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(_MAX_ITEMS_TRACKED)
    )
    return source_sketches.select(
        "source", F.inline(estimates).alias("asset", "est_rows"), "source_rows"
    ).filter(F.col("est_rows") >= min_share * F.col("source_rows"))
