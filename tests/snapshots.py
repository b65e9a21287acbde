"""Builders for synthetic test snapshots in each layer's schema."""

import json

from quotelake.layers.gold import build_gold
from quotelake.schemas import silver_schema
from quotelake.sources.archive import TABLE_SCHEMAS
from tests.support import at, table


def payload(bitcoin=100.0, **other_prices):
    """Build a response body in which each asset's volume is ten times its price."""
    prices = {"bitcoin": bitcoin, "ethereum": 10.0, "solana": 1.0} | other_prices
    return {
        asset: {"usd": price, "usd_24h_vol": price * 10}
        for asset, price in prices.items()
        if price is not None
    }


def envelope(time, bitcoin=100.0, **other_prices):
    """Build a bronze envelope as a JSON line."""
    body = payload(bitcoin, **other_prices)
    return json.dumps(
        {"source": "feed", "ingestion_timestamp": time, "raw_payload": body}
    )


def responses_table(spark, *polls):
    """Build a poll responses DataFrame from (poll ID, time, status, body) tuples."""
    rows = [
        (poll_id, 1, "feed", at(time), 1, at(time), *response)
        for poll_id, time, *response in polls
    ]
    return table(spark, TABLE_SCHEMAS["poll_responses"], rows)


def objects_table(spark, *objects):
    """Build a bronze objects DataFrame from (key, landing time, text) tuples."""
    rows = [(key, at(stored_at), text) for key, stored_at, text in objects]
    return table(spark, TABLE_SCHEMAS["bronze_objects"], rows)


def lines_table(spark, *texts):
    return table(spark, "raw_text string", [(text,) for text in texts])


def silver_table(spark, *snapshots):
    """Build a silver DataFrame from (time string, bitcoin price); other measures are constant."""
    rows = [
        (time, "feed", price, 2e9, 10.0, 3e6, 1.0, 500.0) for time, price in snapshots
    ]
    return table(spark, silver_schema(), rows)


def gold_table(spark, *snapshots):
    return build_gold(silver_table(spark, *snapshots))
