"""Joins that keep partitions balanced under key skew."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.times import shift
from quotelake.operators.blocks import BlockedSeries, build_blocked_series
from quotelake.operators.running import running_max, with_running_aggregates
from quotelake.session import MIN_BLOCK_ROWS, SHUFFLE_PARTITIONS, get_broadcast_limit
from quotelake.sources.folders import Folder
from quotelake.sources.scratch import materialize, create_scratch_folder

# Skew detection samples about this many rows from the smallest key worth splitting.
_SAMPLES_PER_BLOCK = 256
# Maximum number of 64-bit words in a Bloom filter, which bounds its broadcast size.
_BLOOM_FILTER_WORDS = 2**22
_KEYS_PER_WORD = 4


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a computed lookup table that has one row per key.

    Supports inner, left, left_semi and left_anti joins. The lookup table is materialized to measure
    its size, then broadcast if it is small enough; otherwise skewed keys are salted. Adaptive query
    execution does not cover this case: it skips skew join optimisation when an aggregation on the
    same key follows.
    """
    spark = df.sparkSession
    path = create_scratch_folder(spark, "facts")
    lookup_df = materialize(lookup_df, path)
    if Folder(spark, path).size() <= get_broadcast_limit(spark):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return _salted_join(df, lookup_df, list(keys), how)


def split_by_bloom_filter(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key is definitely not in `other_df` and rows that may match.

    Only the latter need to be joined. Neither output is shuffled, because the keys of `other_df`
    are broadcast as a size-bounded blocked Bloom filter. The false positive rate is about 1% for up
    to 16 million keys; far beyond that, fewer rows are pruned but the result remains correct.
    """
    # Equal keys have equal hashes only if they have the same type.
    other_df = other_df.select(
        *[F.col(key).try_cast(df.schema[key].dataType) for key in keys]
    )
    n_words = min(other_df.count() // _KEYS_PER_WORD + 1, _BLOOM_FILTER_WORDS)
    key_hash = F.xxhash64(*keys)
    one = F.lit(1).cast("bigint")
    word_index = F.pmod(F.shiftright(key_hash, 18), n_words).alias("_word_no")
    bit_positions = [
        F.pmod(F.shiftright(key_hash, offset), 64).cast("int") for offset in (0, 6, 12)
    ]
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", one, position) for position in bit_positions
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)

    bloom_df = materialize(
        other_df.groupBy(word_index).agg(F.bit_or(mask).alias("_word"))
    )
    probed_df = df.select("*", word_index).join(
        F.broadcast(bloom_df), "_word_no", "left"
    )
    may_match = F.col("_word").bitwiseAND(mask).eqNullSafe(mask)
    unmatched_df = probed_df.filter(~may_match)
    candidates_df = probed_df.filter(may_match)
    return unmatched_df.select(*df.columns), candidates_df.select(*df.columns)


def bloom_anti_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti join `df` to `other_df`, shuffling only possible matches. Best when few rows match."""
    unmatched_df, candidates_df = split_by_bloom_filter(df, other_df, keys)
    return unmatched_df.unionByName(
        candidates_df.join(other_df, list(keys), "left_anti")
    )


def asof_join(
    df: DataFrame,
    quotes: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: timedelta,
) -> DataFrame:
    """Add a `quote` struct holding the latest quote at or before each row's `time_col`.

    The struct is null if no such quote exists for the same `keys` or it is older than `tolerance`.
    Timestamp ties resolve to the greatest quote, comparing the remaining columns in order.
    Timestamps must not be null. Both sides are unioned into one series, which avoids join fan-out.
    """
    value_cols = [name for name in quotes.columns if name not in (*keys, time_col)]
    quote_structs_df = quotes.select(
        *keys, time_col, F.struct(time_col, *value_cols).alias("_offer")
    )
    series = build_blocked_series(
        df.unionByName(quote_structs_df, allowMissingColumns=True), keys, [time_col]
    )
    matched_df = with_latest_quote(series, F.col("_offer"), tolerance)
    return matched_df.filter(F.col("_offer").isNull()).select(*df.columns, "quote")


def with_latest_quote(
    series: BlockedSeries, quote_struct: Column, tolerance: timedelta
) -> DataFrame:
    """Forward-fill `quote_struct` as `quote`, like `asof_join` within one time-ordered series.

    `quote_struct` must have the time column as its first field and be null on rows with no quote.
    """
    [time_col] = series.order
    quote = F.col("quote")
    is_fresh = quote[time_col] >= shift(time_col, -tolerance)
    return with_running_aggregates(series, quote=running_max(quote_struct)).withColumn(
        "quote", F.when(is_fresh, quote)
    )


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join after salting each key that would fill more than a quarter of a shuffle partition.

    Skewed keys are detected by sampling, which affects only load balancing, never results.
    """
    spark = df.sparkSession
    n_buckets = 4 * SHUFFLE_PARTITIONS.get(spark)
    fraction = min(_SAMPLES_PER_BLOCK / MIN_BLOCK_ROWS.get(spark), 1.0)
    key_counts_df = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    n_salts = F.ceil(
        F.col("count") * n_buckets / key_counts_df.agg(F.sum("count")).scalar()
    )
    # Fewer than `n_buckets` keys can each need more than one bucket, which bounds this broadcast.
    skewed_keys_df = key_counts_df.filter("count > 1").select(
        *keys, n_salts.alias("_n_salts")
    )
    skewed_keys_df = F.broadcast(
        materialize(skewed_keys_df.filter("_n_salts > 1").repartition(1))
    )
    salts_per_key = F.coalesce("_n_salts", F.lit(1))
    # Hash the partition id too, so even exact duplicate rows can get different salts.
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *df.columns), salts_per_key)
    salted_df = df.join(skewed_keys_df, keys, "left").select(
        *df.columns, salt.alias("_salt")
    )
    replicated_df = lookup_df.join(skewed_keys_df, keys, "left").select(
        *lookup_df.columns,
        F.explode(F.sequence(F.lit(0), salts_per_key - 1)).alias("_salt")
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")
