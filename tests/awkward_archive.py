"""A small synthetic test archive with ties, duplicates, boundary values and malformed records."""

import json
from datetime import datetime, timedelta
from math import exp
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from quotelake.sources.archive import table_path

START = datetime(2024, 2, 1)
N_DAYS = 45

ASSETS = [
    "bitcoin",
    "ethereum",
    "solana",
    "peg",
    "éclair",
    "🙂coin",
    "ｗide",
    "a.b",
    "other",
]
UNTRACKED_ASSETS = ["BITCOIN", " solana ", "", "once"]

TIMESTAMP_STRINGS = [
    "2024-03-10T05:30:00.123456+00:00",
    "2024-03-10T05:30:00.123456Z",
    "2024-03-10T02:30:00",
    "  2024-03-10 02:30:00  ",
    "2024-03-09T23:30:00-02:00",
    "2024-03-11T01:00:00.5+05:30",
    "2024-03-10",
    "2024-02-29T23:59:59.999999+00:00",
    "1969-12-31T23:59:59.5+00:00",
    "2024-02-30T10:00:00+00:00",
    "2024-03-10T25:61:00+00:00",
    "12:30:00",
    "2024",
    "n/a",
    "",
    None,
]
MALFORMED_RECORDS = [
    "",
    "   ",
    "null",
    "[]",
    '[{"source": "feed_a"}]',
    '{"source": "feed_a", "ingestion_timestamp": "2024-03-10", "raw_payload": {"bitcoin"',
    '{"source": "feed_a"} and more',
    '{"source": "feed_a"}{"source": "feed_b"}',
    '{"source": "feed_a"},{"source": "feed_b"}',
    '{"source": "feed_a"}]',
    '{"source": "feed_a"},null],"closed":true} junk',
    '{"source": "feed_a"},null]}} junk',
    '{"source": "feed_a"},null],"other":[null',
    'null],"values":[{"source": "feed_a"}',
    '\ufeff{"source": "feed_a"}',
    "{'source': 'feed_a'}",
    "<html>pausé</html>",
]


def write_edge_case_archive(folder, seed=7):
    rng = Random(seed)
    ticks = _generate_ticks(rng)
    silver = _generate_snapshots(rng, ["bitcoin", "ethereum", "solana"], 150)
    legacy = _generate_snapshots(rng, ["ethereum", "bitcoin"], 30)
    tables = {
        "poll_responses": _generate_responses(rng),
        "bronze_objects": _generate_objects(rng),
        "silver_snapshots": silver + silver[:1] * 40,
        "legacy_snapshots": [
            row | {"bitcoin_price": rng.choice([None, 0, 41])} for row in legacy
        ],
        "quote_ticks": _with_duplicates(rng, ticks) + ticks[-1:] * 500,
        "quote_revisions": _with_duplicates(rng, _generate_revisions(rng, ticks)),
        "tick_reviews": _generate_reviews(rng, ticks),
        "watchlist_entries": _generate_watchlist_entries(rng, ticks),
        "tracked_assets": _generate_tracked_assets(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        inferred_table = pa.Table.from_pylist(rows)
        schema = pa.schema(map(_to_utc_field, inferred_table.schema))
        pq.write_table(inferred_table.cast(schema), table_path(folder, name))


def _to_utc_field(field):
    is_timestamp = pa.types.is_timestamp(field.type)
    return field.with_type(pa.timestamp("us", "UTC")) if is_timestamp else field


def _random_boundary_time(rng, day=None):
    """Return a time around midnight, on or next to a quarter hour, to test ties and boundaries."""
    return START + timedelta(
        days=rng.randrange(N_DAYS) if day is None else day,
        minutes=15 * rng.choice([0, 1, 2, 4, 8, 14, 92, 94, 95]),
        microseconds=rng.choice([0, 0, 0, 1, 899_999_999]),
    )


def _with_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 10)


def _generate_ticks(rng):
    quotes, market_log_return = [], 0.0
    for day in range(N_DAYS):
        market_log_return += rng.gauss(0, 0.08)
        for asset in ASSETS:
            for _ in range(rng.choice([0, 2, 4, 4, 6, 6, 6, 9, 9])):
                price = round(100 * exp(market_log_return + rng.gauss(0, 0.03)), 0)
                price = rng.choice([price] * 60 + [price * 10, 0.0, -1.0, None])
                quotes.append(
                    (
                        asset,
                        _random_boundary_time(rng, day),
                        1.0 if asset == "peg" else price,
                    )
                )
    quotes += [(asset, _random_boundary_time(rng), 5.0) for asset in UNTRACKED_ASSETS]
    quotes += [(asset, None, 5000.0) for asset in ["bitcoin", "timeless"]]
    quotes += [
        ("worthless", START - timedelta(days=3), 0.0),
        ("worthless", START, None),
    ]
    burst_time = _random_boundary_time(rng, day=20)
    quotes += [
        ("bitcoin", burst_time, rng.choice([90.0] * 6 + [2000.0])) for _ in range(400)
    ]

    lags = [0, 0, 0, 0, 900, 901, 3600, 3601, -3600, -3601, 86400 * 18]
    tick_ids = rng.sample(range(1, 10_000), len(quotes))
    return [
        {
            "tick_id": tick_id,
            "asset": asset,
            "source": rng.choice(["feed_a", "feed_a", "feed_b", "feed_c"]),
            "exact_time": event_time,
            "received_at": min(
                (event_time or START) + timedelta(seconds=rng.choice(lags)),
                START + timedelta(days=N_DAYS - 1),
            ),
            "price": price,
            "vol": rng.choice([None, -1.0, 0.0, 10.0, 10.0, 20.0, 20.0, 30.0, 500.0]),
        }
        for tick_id, (asset, event_time, price) in zip(tick_ids, quotes)
    ]


def _generate_revisions(rng, ticks):
    unknown_ticks = [row | {"tick_id": row["tick_id"] + 10_000} for row in ticks[:20]]
    revised_ticks = rng.choices(ticks, k=400) + unknown_ticks + ticks[:1] * 60
    deleted_ticks = [row for row in ticks if row["asset"] in ("other", "once")][-70:]
    delays = [-86401, -86400, -60, 0, 60, 60, 86400, 86401, 86400 * 20]
    return [
        {
            "revision_id": revision_id,
            "tick_id": row["tick_id"],
            "revised_at": row["received_at"] + timedelta(seconds=delay),
            "is_delete": is_delete,
            "asset": rng.choice([row["asset"]] * 9 + ["ethereum"]),
            "source": row["source"],
            "exact_time": rng.choice(
                [row["exact_time"]] * 3 + [_random_boundary_time(rng), None]
            ),
            "price": rng.choice([row["price"], 77.0, 150.0, 0.0, None]),
            "vol": row["vol"],
        }
        for revision_id, (row, delay, is_delete) in enumerate(
            [(row, rng.choice(delays), rng.random() < 0.3) for row in revised_ticks]
            + [(row, 86400 * 30, True) for row in deleted_ticks]
        )
    ]


def _generate_reviews(rng, ticks):
    return [
        {
            "tick_id": row["tick_id"],
            "reviewed_at": row["received_at"],
            "is_bad": None if row["price"] is None else not 0 < row["price"] < 400,
        }
        for row in rng.sample(ticks, 1500) + [ticks[0] | {"tick_id": 0}]
    ]


def _generate_watchlist_entries(rng, ticks):
    return [
        {
            "entry_id": entry_id,
            "watchlist_id": rng.randrange(80),
            "asset": rng.choice([row["asset"]] * 9 + ["never"]),
            "added_at": rng.choice(
                [row["exact_time"] or START, _random_boundary_time(rng)]
            ),
            "alert_above": rng.choice([None, row["price"], 120.0, 900.0, 1e9]),
            "alert_below": rng.choice([None, row["price"], 80.0, 0.0]),
        }
        for entry_id, row in enumerate(rng.choices(ticks, k=200))
    ]


def _generate_tracked_assets(rng):
    return [
        {
            "asset": asset,
            "symbol": asset[:3],
            "display_name": asset,
            "category": rng.choice(["base_chain", "meme", None]),
        }
        for asset in [*ASSETS[:-1], "Bitcoin", "never", "worthless"]
    ]


def _generate_snapshots(rng, assets, n_rows):
    values = [
        None,
        0.0,
        -0.001,
        -5.0,
        0.125,
        2.675,
        999.999,
        1234.565,
        999999.999,
        1.5e12,
    ]
    measure_cols = [
        f"{asset}_{measure}" for asset in assets for measure in ("price", "vol")
    ]
    return [
        {
            "ingestion_timestamp": rng.choice(TIMESTAMP_STRINGS),
            "source": rng.choice(["feed_a", "unknown", None]),
            **{name: rng.choice(values) for name in measure_cols},
        }
        for _ in range(n_rows)
    ]


def _generate_payload(rng):
    valid_payload = {
        asset: {"usd": rng.choice([1, 2.5]), "usd_24h_vol": 0} for asset in ASSETS[:3]
    }
    edge_cases = [
        {"solana": None},
        {"solana": {}},
        {"solana": {"usd": 0}},
        {"solana": {"usd": 3.0, "usd_24h_vol": -1}},
        {"solana": {"usd": None, "USD": 4}},
        {"Bitcoin": {"usd": 1e-30}, 'é"': {"age": 5.0}},
        {"other": {"usd": "12"}},
        {"other": {"usd": "NaN"}},
        {"flag": {"on": True}},
        {"list": [{"usd": 1}]},
        {"fault": {"a": {"b": {"c": {"d": {"e": {"f": None}}}}}}},
    ]
    return rng.choice(
        [valid_payload] * 8
        + [valid_payload | edge_case for edge_case in edge_cases]
        + [{}]
    )


def _generate_objects(rng):
    texts = MALFORMED_RECORDS + ["{}"]
    for _ in range(150):
        fields = [
            ("source", rng.choice(["feed_a", "féed", None])),
            ("ingestion_timestamp", rng.choice(TIMESTAMP_STRINGS)),
            (
                "raw_payload",
                rng.choice(
                    [_generate_payload(rng)] * 12 + [None, [], '{"bitcoin": {}}']
                ),
            ),
        ]
        sampled_fields = rng.sample(fields, rng.choice([3] * 9 + [2]))
        texts.append(json.dumps(dict(sampled_fields), ensure_ascii=False))
    return [
        {
            "object_key": f"spot/{index}.json" + rng.choice([""] * 19 + [".tmp"]),
            "stored_at": _random_boundary_time(rng, day=rng.randrange(36, 41)),
            "raw_text": text,
        }
        for index, text in enumerate(texts * 2)
    ]


def _generate_responses(rng):
    responses = []
    statuses = [200] * 5 + [429, 500, 599, None]
    for poll_id in range(200):
        scheduled_at = START + timedelta(days=38, minutes=15 * rng.randrange(-20, 30))
        body = json.dumps(_generate_payload(rng), indent=rng.choice([None, 1]))
        responses.append(
            {
                "poll_id": poll_id,
                "collector_id": rng.randrange(5),
                "source": rng.choice(["feed_a", 'feed "b"}']),
                "scheduled_at": scheduled_at,
                "attempt": pa.scalar(rng.choice([1, 2]), pa.int32()),
                "fetched_at": scheduled_at
                + timedelta(microseconds=rng.choice([0, 120_000])),
                "status_code": pa.scalar(rng.choice(statuses), pa.int32()),
                "body": rng.choice([body] * 4 + [rng.choice(MALFORMED_RECORDS), None]),
            }
        )
    return _with_duplicates(rng, responses)
