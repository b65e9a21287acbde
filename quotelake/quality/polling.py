"""Health metrics for the collectors that poll the price services."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.columns import prevent_inlining, let
from quotelake.functions.envelopes import is_blank, is_json_object, parse_payload
from quotelake.functions.times import (
    QUARTER_HOUR,
    period_number,
    period_start,
    snapshot_date,
)
from quotelake.layers.bronze import HTTP_OK
from quotelake.quality.envelopes import first_failed_check, build_payload_checks
from quotelake.schemas import STORED_ASSETS

HTTP_TOO_MANY_REQUESTS = 429
HTTP_SERVER_ERRORS = (500, 599)


def compute_daily_poll_stats(responses: DataFrame) -> DataFrame:
    """Count request failures by cause, runs recovered by retry and failed runs per provider and day.

    A run consists of all attempts by one collector for one scheduled time.
    """
    status = F.col("status_code")
    request_counts = {
        "n_requests": F.count("*"),
        "n_throttled": F.count_if(status == HTTP_TOO_MANY_REQUESTS),
        "n_server_errors": F.count_if(status.between(*HTTP_SERVER_ERRORS)),
        "n_timeouts": F.count_if(status.isNull()),
    }
    run_keys = ["source", "collector_id", "scheduled_at"]
    requests = responses.select(
        "poll_id", *run_keys, "attempt", "status_code"
    ).distinct()
    runs = requests.groupBy(*run_keys).agg(
        *[count.alias(name) for name, count in request_counts.items()],
        F.bool_or(_is_http_ok()).alias("succeeded"),
        F.bool_or(_is_http_ok() & (F.col("attempt") == 1)).alias("succeeded_at_once"),
    )
    succeeded = F.col("succeeded")
    return runs.groupBy("source", snapshot_date("scheduled_at").alias("date_jour")).agg(
        *[F.sum(name).alias(name) for name in request_counts],
        F.count("*").alias("n_runs"),
        F.count_if(succeeded & ~F.col("succeeded_at_once")).alias("n_recovered"),
        F.count_if(~succeeded).alias("n_lost"),
        (F.count_if(succeeded) / F.count("*")).alias("success_rate"),
    )


def count_incomplete_responses(
    responses: DataFrame, assets: Sequence[str] = STORED_ASSETS
) -> DataFrame:
    """Count HTTP 200 responses with missing or invalid `assets` data by provider, day and `reason`.

    These responses count as successes and are never retried, but each leaves a gap in gold.
    """
    body = F.col("body")
    reason = let(
        parse_payload(body),
        lambda payload: first_failed_check(
            {
                "blank": body.isNull() | is_blank(body),
                "malformed": payload.isNull() & ~is_json_object(body),
                **build_payload_checks(payload, assets),
            }
        ),
    )
    return (
        responses.filter(_is_http_ok())
        .withColumn("reason", prevent_inlining(reason))
        .filter(F.col("reason").isNotNull())
        .groupBy("source", snapshot_date("scheduled_at").alias("date_jour"), "reason")
        .agg(
            F.count_distinct("poll_id").alias("n_responses"),
            F.min("poll_id").alias("example_poll_id"),
        )
    )


def find_outages(responses: DataFrame) -> DataFrame:
    """Find consecutive 15-minute slots in which a collector had no successful poll.

    Each successful slot closes the range since the previous successful one, so slots with no
    requests at all are detected without generating rows for them.
    """
    slot, succeeded = F.col("slot"), F.col("good")
    slots = responses.groupBy(
        "collector_id", period_number("scheduled_at", QUARTER_HOUR).alias("slot")
    ).agg(F.bool_or(_is_http_ok()).alias("good"))

    window = Window.partitionBy("collector_id").orderBy(slot)
    last_success_slot = F.max(F.when(succeeded, slot)).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    slot_ranges = (
        slots.withColumn(
            "start", F.coalesce(last_success_slot + 1, F.min(slot).over(window))
        )
        .groupBy("collector_id", "start")
        .agg(
            F.max(F.when(succeeded, slot).otherwise(slot + 1)).alias("end"),
            F.count_if(~succeeded).alias("n_failed"),
        )
    )
    n_slots = F.col("end") - F.col("start")
    return slot_ranges.filter(n_slots > 0).select(
        "collector_id",
        period_start("start", QUARTER_HOUR).alias("outage_start"),
        period_start("end", QUARTER_HOUR).alias("outage_end"),
        "n_failed",
        (n_slots - F.col("n_failed")).alias("n_skipped"),
    )


def _is_http_ok() -> Column:
    return F.col("status_code").eqNullSafe(HTTP_OK)
