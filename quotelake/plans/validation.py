"""Data quality checks between layers that pass valid rows downstream and quarantine the rest."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.layers.silver import clean_snapshots, get_invalid_time_rows
from quotelake.quality.envelopes import with_rejection_reason
from quotelake.schemas import STORED_ASSETS
from quotelake.sources.bronze import overwrite_bronze
from quotelake.sources.parquet import replace_table


def quarantine_objects(
    objects_df: DataFrame,
    clean_path: str,
    quarantine_path: str,
    assets: Sequence[str] = STORED_ASSETS,
) -> DataFrame:
    """Split bronze objects into valid and invalid sets and return the written quarantine table.

    Valid objects overwrite `clean_path`, a bronze directory for the silver job. Invalid objects
    overwrite the Parquet table at `quarantine_path`.
    """
    validated_df = with_rejection_reason(objects_df, assets)
    is_invalid = F.col("reason").isNotNull()
    overwrite_bronze(validated_df.filter(~is_invalid), clean_path)
    invalid_df = validated_df.filter(is_invalid).select(
        "object_key", "reason", "raw_text"
    )
    return replace_table(invalid_df, quarantine_path)


def write_clean_silver(
    silver_df: DataFrame,
    clean_path: str,
    rejected_path: str,
    assets: Sequence[str] = STORED_ASSETS,
) -> DataFrame:
    """Overwrite and return the cleaned silver table.

    Rows without a valid timestamp overwrite the table at `rejected_path`.
    """
    replace_table(get_invalid_time_rows(silver_df), rejected_path)
    return replace_table(clean_snapshots(silver_df, assets), clean_path)
