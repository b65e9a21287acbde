"""The three jobs of the scheduled refresh: ingestion, silver and gold."""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import Self, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.times import snapshot_date
from quotelake.layers.bronze import (
    accept_responses,
    parse_ingested_envelopes,
    serialize_envelope,
    wrap_envelope,
)
from quotelake.layers.gold import build_gold
from quotelake.layers.silver import flatten_wide
from quotelake.operators.joins import lookup_join
from quotelake.schemas import STORED_ASSETS
from quotelake.sources.bronze import read_bronze, read_lines, write_bronze
from quotelake.sources.by_day import collect_distinct_days, rebalance_by_day
from quotelake.sources.folders import Folder
from quotelake.sources.parquet import read_silver, replace_table

SILVER_VIEW = "silver"
RETRY_DELAY = timedelta(minutes=1)

_FETCHED_DATE_COL = "fetched_date"
_log = logging.getLogger(__name__)
Result = TypeVar("Result")


@dataclass(frozen=True)
class Lake:
    """Storage paths of the three layers, and the assets included in the silver and gold schemas."""

    bronze: str
    silver: str
    gold: str
    assets: Sequence[str] = STORED_ASSETS

    @classmethod
    def under(cls, root: str, assets: Sequence[str] = STORED_ASSETS) -> Self:
        """Return a lake with the default layout: one subdirectory of `root` per layer."""
        return cls(f"{root}/bronze", f"{root}/silver", f"{root}/gold", assets)


def ingest(responses: DataFrame, bronze_path: str) -> None:
    """Append an envelope for each accepted response that is not already in bronze.

    Bronze is the source of truth for what was ingested, so the next run recovers from a partial
    failure. Only the partitions matching the responses' fetch dates are read for this check.
    """
    if partition_paths := _get_matching_partitions(responses, bronze_path):
        existing_df = parse_ingested_envelopes(
            read_lines(responses.sparkSession, *partition_paths)
        )
        responses = lookup_join(
            responses, existing_df.select("poll_id"), ["poll_id"], "left_anti"
        )
    fetched_date = F.substring_index("ingestion_timestamp", "T", 1).alias(
        _FETCHED_DATE_COL
    )
    lines_df = wrap_envelope(accept_responses(responses)).select(
        fetched_date, serialize_envelope().alias("raw_text")
    )
    write_bronze(lines_df, bronze_path, [_FETCHED_DATE_COL])


def write_silver(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    assets: Sequence[str] = STORED_ASSETS,
) -> DataFrame:
    """Overwrite silver with all flattened bronze envelopes and return the written table."""
    return replace_table(
        flatten_wide(read_bronze(spark, bronze_path), assets), silver_path
    )


def write_gold(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    assets: Sequence[str] = STORED_ASSETS,
    by_day: bool = False,
) -> DataFrame:
    """Rebuild gold from silver and return the written table. Registers the temp view `silver`.

    Setting `by_day` partitions gold by date, which costs a shuffle but enables partition pruning.
    """
    silver_df = read_silver(spark, silver_path, assets)
    silver_df.createOrReplaceTempView(SILVER_VIEW)
    gold_df = build_gold(silver_df, assets)
    if by_day:
        return replace_table(
            rebalance_by_day(gold_df, "date_jour"), gold_path, "date_jour"
        )
    return replace_table(gold_df, gold_path)


def refresh(
    responses: DataFrame, lake: Lake, retry_delay: timedelta = RETRY_DELAY
) -> DataFrame:
    """Ingest `responses`, fully rebuild silver and gold, and return the written gold table.

    A failed stage is retried once. If it fails again, downstream stages don't run.
    """
    spark = responses.sparkSession
    _retry_once(retry_delay, ingest, responses, lake.bronze)
    _retry_once(retry_delay, write_silver, spark, lake.bronze, lake.silver, lake.assets)
    return _retry_once(
        retry_delay, write_gold, spark, lake.silver, lake.gold, lake.assets
    )


def _get_matching_partitions(responses: DataFrame, bronze_path: str) -> list[str]:
    bronze_dir = Folder(responses.sparkSession, bronze_path)
    if not bronze_dir.glob(f"{_FETCHED_DATE_COL}=*"):
        return []
    return bronze_dir.partitions(
        _FETCHED_DATE_COL, collect_distinct_days(responses, snapshot_date("fetched_at"))
    )


def _retry_once(
    delay: timedelta, stage: Callable[..., Result], *args: object
) -> Result:
    try:
        return stage(*args)
    except Exception:
        _log.exception("%s failed and is tried again in %s", stage.__name__, delay)
    time.sleep(delay.total_seconds())
    return stage(*args)
