"""Bronze layer: accepted responses stored in raw form with ingestion metadata."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.columns import prevent_inlining
from quotelake.functions.envelopes import (
    build_envelope_line,
    is_blank,
    is_json_object,
    parse_envelope,
    to_single_line,
    snapshot_key,
    split_envelope_line,
)
from quotelake.functions.times import iso_timestamp

HTTP_OK = 200

# Polls whose IDs differ only in these low bits are grouped together, which bounds the group size.
_LOCALITY_BITS = 10
# Metadata fields written before the payload. Later runs use `poll_id` to detect ingested polls.
_HEADER = ("poll_id", "source", "ingestion_timestamp", "object_key")


def accept_responses(responses: DataFrame) -> DataFrame:
    """Return deduplicated responses that have status 200 and a JSON object body.

    The deduplication shuffle also co-locates adjacent polls, so each partition spans few days and
    can be written without repartitioning.
    """
    successful_responses = responses.filter(F.col("status_code") == HTTP_OK)
    distinct_polls = F.collect_set(F.struct("poll_id", "source", "fetched_at", "body"))
    return (
        successful_responses.filter(is_json_object("body"))
        .groupBy(F.shiftright("poll_id", _LOCALITY_BITS))
        .agg(distinct_polls.alias("polls"))
        .select(F.inline("polls"))
    )


def wrap_envelope(responses: DataFrame) -> DataFrame:
    """Wrap accepted responses with an ingestion timestamp and an object key for lineage."""
    return responses.select(
        "poll_id",
        "source",
        iso_timestamp("fetched_at").alias("ingestion_timestamp"),
        snapshot_key("fetched_at", "poll_id").alias("object_key"),
        to_single_line("body").alias("raw_payload"),
    )


def serialize_envelope() -> Column:
    """Serialize a `wrap_envelope` row as a bronze JSON line."""
    return build_envelope_line(F.struct(*_HEADER), "raw_payload")


def parse_ingested_envelopes(lines: DataFrame) -> DataFrame:
    """Parse `serialize_envelope` lines into `wrap_envelope` rows, plus each payload's `n_keys`."""
    header, payload = split_envelope_line("raw_text")
    header_fields = F.json_tuple(header, *_HEADER).alias(*_HEADER)
    n_keys = F.size(F.json_object_keys("raw_payload"))
    return lines.select(header_fields, payload.alias("raw_payload")).withColumns(
        {"poll_id": F.col("poll_id").cast("bigint"), "n_keys": n_keys}
    )


def is_upload_complete() -> Column:
    """Check whether an object is fully uploaded. In-progress uploads end in `.json.tmp`."""
    return F.col("object_key").endswith(".json")


def filter_envelope_objects(objects: DataFrame) -> DataFrame:
    """Keep stored objects that are fully uploaded and not blank."""
    return objects.filter(is_upload_complete() & ~is_blank("raw_text"))


def with_envelope(lines: DataFrame) -> DataFrame:
    """Add the parsed `envelope` struct, which is null if `raw_text` is not a valid JSON object."""
    return lines.withColumn("envelope", prevent_inlining(parse_envelope("raw_text")))


def unwrap_envelopes(lines: DataFrame) -> DataFrame:
    """Replace each non-blank `raw_text` with `source`, `ingestion_timestamp` and `raw_payload`.

    Malformed lines are kept with null fields so that row counts match across layers.
    """
    passthrough_cols = [name for name in lines.columns if name != "raw_text"]
    return with_envelope(lines.filter(~is_blank("raw_text"))).select(
        *passthrough_cols, "envelope.*"
    )
