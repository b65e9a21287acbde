"""Validation checks and rejection reasons for stored bronze objects."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.envelopes import is_blank
from quotelake.functions.times import parse_time
from quotelake.layers.bronze import is_upload_complete, with_envelope
from quotelake.operators.joins import lookup_join
from quotelake.schemas import PAYLOAD_FIELDS, STORED_ASSETS
from quotelake.sources.scratch import materialize


def build_payload_checks(payload: Column, assets: Sequence[str]) -> dict[str, Column]:
    """Return the failure conditions for a parsed payload, keyed by name, most severe first."""
    prices = [payload[asset][PAYLOAD_FIELDS["price"]] for asset in assets]
    volumes = [payload[asset][PAYLOAD_FIELDS["vol"]] for asset in assets]
    range_violations = [price <= 0 for price in prices] + [
        volume < 0 for volume in volumes
    ]
    return {
        "bad_payload": payload.isNull(),
        "missing_price": reduce(or_, [price.isNull() for price in prices]),
        "bad_value": reduce(or_, range_violations),
    }


def first_failed_check(checks: dict[str, Column]) -> Column:
    """Return the name of the first check whose failure condition is true, or null if none is."""
    return F.coalesce(*[F.when(failed, name) for name, failed in checks.items()])


def with_rejection_reason(
    objects: DataFrame, assets: Sequence[str] = STORED_ASSETS
) -> DataFrame:
    """Add a `reason` column with each object's most severe failed check, or null if it is valid.

    Among valid objects with identical text, all but the earliest stored are marked `duplicate`.
    Duplicates are detected by hash to avoid shuffling the raw text.
    """
    envelope = F.col("envelope")
    checks = {
        "wrong_suffix": ~is_upload_complete(),
        "blank": is_blank("raw_text"),
        "malformed": envelope.isNull(),
        "bad_time": parse_time(envelope["ingestion_timestamp"]).isNull(),
        **build_payload_checks(envelope["raw_payload"], assets),
    }
    digest = F.unhex(F.sha2("raw_text", 256)).alias("digest")
    checked_objects = materialize(
        with_envelope(objects).select(
            *objects.columns, first_failed_check(checks).alias("reason"), digest
        )
    )

    arrival_order = F.struct("stored_at", "object_key")
    duplicate_digests = (
        checked_objects.filter(F.col("reason").isNull())
        .groupBy("digest")
        .agg(
            F.min(arrival_order).alias("first_arrival"), F.count("*").alias("n_copies")
        )
        .filter(F.col("n_copies") > 1)
    )
    duplicate_reason = F.when(arrival_order > F.col("first_arrival"), "duplicate")
    return lookup_join(checked_objects, duplicate_digests, ["digest"], "left").select(
        *objects.columns, F.coalesce("reason", duplicate_reason).alias("reason")
    )
