"""Small synthetic versions of every dataset, covering as many edge cases as their schemas allow.

The data includes nulls, duplicates, ties, non-finite numbers, deliberately corrupted payloads and names that are unsafe in
directory paths. It is also skewed: one symbol, one producer and one partition each hold over a third of the rows.
"""

import json
import math
import random
from functools import cache

from tests.builders import (
    ABSENT,
    at,
    make_bronze_row,
    make_event,
    make_message,
    make_tick,
)

DAY = 86_400
SYMBOLS = ["HOT"] * 4 + ["ACME", "BOLT", "CORE", "DYNE"]
EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "hot",
    " HOT ",
    "A/B",
    "a=b",
    "%41",
    "..",
    "É",
    "Ａ",
    "😀",
    "x" * 300,
    "007",
]
EDGE_CASE_NAMES += [
    "__HIVE_DEFAULT_PARTITION__",
    "__other__",
    "a._COPYING_",
    'say "hi"\\',
    "line\nbreak",
]
EDGE_CASE_NUMBERS = [
    None,
    0.0,
    -1.5,
    math.nan,
    math.inf,
    -math.inf,
    1e-6,
    12_345_678.9,
    425.0,
]
EDGE_CASE_VOLUMES = [None, 0, -300, 3_000_000_000]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2025",
    "2025-02-30T10:00:00Z",
    "2025-03-03",
    "2025-03-03 10:00:00",
]
EDGE_CASE_TIMESTAMPS += [
    "2025-03-03T19:30:00.1234567+09:30",
    "2025-03-03T25:00:00",
    "1969-12-31T23:59:59.5Z",
]
MISTYPED_VALUES = [
    ABSENT,
    "12.5",
    " 7 ",
    "1e2",
    "-3",
    "NaN",
    "many",
    "",
    True,
    1.5,
    7,
    [1],
    {"b": 1, "a": "x"},
]
NON_OBJECT_PAYLOADS = [
    None,
    b"",
    b"  ",
    b"[1, 2]",
    b'[{"symbol": "HOT", "price": 1}]',
    b"7",
    b'"text"',
    b"null",
    b"\xff\xfe{}",
]
NON_OBJECT_PAYLOADS += [
    b'{"symbol": "HOT", "price": 1',
    b'{"symbol": "HOT", "price": 1} x',
    b'{"symbol": "\xe9", "price": 1}',
]
EXTRA_FIELDS = {
    "route_code": ["R1", 7, None, {"z": [1, "a b"]}],
    "conditions": [[], ["odd", None, "odd", 3], "none", None],
    "Price": [1.0],
    "régime": ["calm"],
    "a,b": [None],
    "": [0],
}


def _random_second(rng: random.Random) -> float:
    """Return a time offset in seconds, sampled from bursts over three days. Ties are common, and one burst spans midnight."""
    burst_start = rng.choice(
        [0, 70, 400, 1_790, 14 * 3_600 - 60, *range(0, 20_000, 1_800)]
    )
    return (
        rng.randrange(3) * DAY
        + burst_start
        + rng.choice([0, 0, 60, rng.randrange(130), rng.randrange(10**7) / 1e6])
    )


def _maybe_edge_case(
    rng: random.Random, edge_cases: list, default, probability: float = 0.08
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_market_fields(rng: random.Random) -> dict:
    price_cents = 4_200 + rng.randrange(12) * 25
    return {
        "symbol": _maybe_edge_case(rng, EDGE_CASE_NAMES, rng.choice(SYMBOLS), 0.12),
        "price": _maybe_edge_case(rng, EDGE_CASE_NUMBERS, price_cents / 100),
        "volume": _maybe_edge_case(rng, EDGE_CASE_VOLUMES, rng.randrange(1, 50) * 100),
        "bid": _maybe_edge_case(
            rng, EDGE_CASE_NUMBERS, (price_cents - rng.randrange(4)) / 100
        ),
        "ask": _maybe_edge_case(
            rng, EDGE_CASE_NUMBERS, (price_cents + rng.randrange(-1, 5)) / 100
        ),
        "exchange": _maybe_edge_case(
            rng, EDGE_CASE_NAMES[:3] + ["É", "east"], rng.choice(["EAST", "WEST"])
        ),
    }


def _generate_tick_fields(rng: random.Random, second: float) -> dict:
    version = rng.choice(["v1", "v2"])
    fields = _generate_market_fields(rng) | {
        "event_id": _maybe_edge_case(
            rng,
            [None, "", "EVT-", "EVT-" + "9" * 19, "evt-1"],
            f"EVT-{rng.randrange(25):08d}",
        ),
        "schema_version": _maybe_edge_case(rng, [None, "", "v1", "v2", "V3"], version),
        "event_timestamp": _maybe_edge_case(
            rng,
            EDGE_CASE_TIMESTAMPS,
            at(second + rng.choice([0, -1, -700, 5])).isoformat(),
            0.15,
        ),
        "producer_id": _maybe_edge_case(
            rng, EDGE_CASE_NAMES, rng.choice(["feed-1", "feed-1", "feed-2"])
        ),
    }
    if version == "v2":
        fields["analyst_rating"] = _maybe_edge_case(
            rng, [None, "buy", "SELL"], "BUY" if second < DAY else "HOLD", 0.3
        )
        fields["market_cap_billions"] = _maybe_edge_case(
            rng, EDGE_CASE_NUMBERS, float(rng.randrange(10, 99)), 0.3
        )
    return fields


def _generate_payload(rng: random.Random, second: float) -> dict | str | bytes | None:
    fields = _generate_tick_fields(rng, second)
    for name in ("price", "volume", rng.choice(list(fields))):
        fields[name] = _maybe_edge_case(rng, MISTYPED_VALUES, fields[name])
    fields |= {
        name: rng.choice(values)
        for name, values in EXTRA_FIELDS.items()
        if rng.random() < second / DAY / 30
    }
    fields = make_event(**fields)
    compact_json = json.dumps(
        fields, ensure_ascii=False, separators=(",", ":"), sort_keys=True
    )
    duplicate_keys_json = (
        '{"price": 1.5, "symbol": null, "event_id": "early", ' + compact_json[1:]
    )
    return _maybe_edge_case(
        rng,
        [*NON_OBJECT_PAYLOADS, "{}"],
        _maybe_edge_case(
            rng, [compact_json, f" {compact_json}\n", duplicate_keys_json], fields, 0.2
        ),
    )


def _generate_raw_events(rng: random.Random) -> list[dict]:
    rows, offsets = [], {0: 0, 1: 2**32, 7: 50}
    for second in sorted(_random_second(rng) for _ in range(600)):
        payload = _generate_payload(rng, second)
        for delay in _maybe_edge_case(rng, [(0, 0), (0, 3), (0, 30, DAY)], (0,)):
            partition = rng.choice([0, 0, 1, 7])
            offsets[partition] += _maybe_edge_case(rng, [2, 40], 1)
            rows.append(
                make_message(payload, offsets[partition], second + delay, partition)
            )
    return rows


def _generate_checkpoint_offsets(rng: random.Random) -> list[dict]:
    rows = [
        {
            "consumer": consumer,
            "batch_id": batch_id,
            "kafka_partition": partition,
            "next_offset": first_offset + batch_id * offsets_per_batch,
            "committed_at": (
                at(batch_id * 50_000 - 10) if batch_id < committed_batches else None
            ),
        }
        for consumer, offsets_per_batch, committed_batches in [
            ("bronze", 40, 5),
            ("far/ahead", 900, 6),
            ("never done", 1, 0),
        ]
        for partition, first_offset in [(0, 0), (1, 2**32), (99, 0)]
        for batch_id in range(6)
    ]
    return rows + rng.sample(rows, 8)


def _generate_bronze_ticks(rng: random.Random) -> list[dict]:
    rows = []
    for offset in range(500):
        second = _random_second(rng)
        ingested_at = at(second // 10 * 10 + (600 if second // 10 % 7 == 0 else 10))
        fields = _maybe_edge_case(
            rng, [dict.fromkeys(make_event())], _generate_tick_fields(rng, second), 0.03
        )
        rows.append(
            make_bronze_row(
                offset,
                second,
                **fields,
                kafka_partition=offset % 2,
                ingested_at=ingested_at,
            )
        )
    replayed_rows = [
        row | {"ingested_at": at(4 * DAY)} for row in rows if row["batch_id"] % 5 == 0
    ]
    return rows + replayed_rows + rng.choices(rows + replayed_rows, k=40)


def _generate_tick_history(rng: random.Random) -> list[dict]:
    rows = []
    for tick_id in rng.sample(range(5_000), 890) + [2**33 + n for n in range(10)]:
        second = _random_second(rng)
        timestamps = {
            "event_ts": _maybe_edge_case(
                rng, [None, at(-60 * 365 * DAY - 0.5)], at(second), 0.03
            ),
            "received_at": at(
                second + _maybe_edge_case(rng, [-5, 11, 900, 901, DAY], 0.25, 0.2)
            ),
        }
        rows.append(make_tick(tick_id, **_generate_market_fields(rng), **timestamps))
    return rows


def _generate_symbol_ratings(rng: random.Random) -> list[dict]:
    return [
        {
            "rating_id": rating_id,
            "symbol": _maybe_edge_case(
                rng, EDGE_CASE_NAMES, rng.choice(SYMBOLS[:-1]), 0.3
            ),
            "effective_at": rng.choice(
                [None, at(-DAY), at(0), at(0), at(DAY + 60), at(9 * DAY)]
            ),
            "analyst_rating": rng.choice([None, "BUY", "HOLD", "SELL"]),
            "market_cap_billions": _maybe_edge_case(
                rng, EDGE_CASE_NUMBERS, float(rng.randrange(10, 99)), 0.3
            ),
        }
        for rating_id in rng.sample(range(100), 60)
    ]


def _generate_schema_versions(rng: random.Random) -> list[dict]:
    baseline = list(make_event())
    field_lists = [
        baseline,
        [],
        ["b", "a", "b", "É"],
        ["a", 1],
        ["a", None],
        {"a": 1},
        baseline[::-1],
        "a",
    ]
    serialized_fields = [
        *map(json.dumps, field_lists),
        '["cut',
        "",
        json.dumps([*baseline[2:], "régime", "régime"]),
    ]
    rows = [
        {
            "id": 3 * n + 1,
            "version": f"v{n + 1}",
            "fields": fields_json,
            "registered_at": at(-n).isoformat(),
        }
        for n, fields_json in enumerate(serialized_fields)
    ]
    return rng.sample(rows, len(rows))


def _generate_evolution_log(rng: random.Random) -> list[dict]:
    return [
        {
            "id": entry_id,
            "detected_at": at(_random_second(rng)).isoformat(),
            "event_id": rng.choice([None, "", *map(str, range(9))]),
            "change_type": _maybe_edge_case(
                rng, ["RENAMED"], rng.choice(["NEW_FIELD", "REMOVED_FIELD"])
            ),
            "field_name": _maybe_edge_case(
                rng, EDGE_CASE_NAMES[1:], rng.choice(["bid", "bid", "Bid"]), 0.2
            ),
            "details": None,
        }
        for entry_id in rng.sample(range(900), 300)
    ]


def _generate_inconsistent_layers(
    rng: random.Random, messages: list[dict]
) -> dict[str, list[dict]]:
    """Generate layers with randomly missing or duplicated messages, and a topic missing some messages and an entire partition."""
    layers = {
        f"stored_{name}": rng.choices(messages, k=len(messages))
        for name in ("bronze", "silver", "dead_letters")
    }
    sorted_messages = sorted(
        messages, key=lambda row: (row["kafka_partition"], row["kafka_offset"])
    )
    retained = [
        row
        for row in sorted_messages[20:]
        if row["kafka_partition"] != sorted_messages[-1]["kafka_partition"]
    ]
    return {"retained_events": rng.sample(retained, len(retained) - 10), **layers}


@cache
def odd_datasets(seed: int = 1) -> dict[str, list[dict]]:
    """Return the generated edge-case rows, keyed by dataset name."""
    rng = random.Random(seed)
    legacy_ticks = [_generate_tick_fields(rng, _random_second(rng)) for _ in range(200)]
    listed_symbols = ["HOT", "ACME", "BOLT", "SILENT", "", "É", "hot"]
    datasets = {
        "raw_events": _generate_raw_events(rng),
        "checkpoint_offsets": _generate_checkpoint_offsets(rng),
        "bronze_ticks": _generate_bronze_ticks(rng),
        "legacy_ticks": legacy_ticks + legacy_ticks[:9],
        "tick_history": _generate_tick_history(rng),
        "symbol_ratings": _generate_symbol_ratings(rng),
        "schema_versions": _generate_schema_versions(rng),
        "schema_evolution_log": _generate_evolution_log(rng),
        "listings": [
            {"symbol": symbol, "base_price": price}
            for symbol, price in zip(listed_symbols, [42.0, *EDGE_CASE_NUMBERS])
        ],
    }
    return datasets | _generate_inconsistent_layers(rng, datasets["raw_events"])
