"""A small synthetic test dataset with many ties, nulls, boundary values and deliberately malformed strings."""

import json
import math
import random
from datetime import datetime, timedelta

from quotemill.schemas import RAW_TO_FACT_COLUMNS, SNAPSHOT_SCHEMA
from tests.support import NOW, make_response_row, make_watchlist_row

_START = datetime(2025, 2, 1)
_DAYS = 55
_COINS = [f"coin-{i}" for i in range(14)] + ["Coin-1", "coin-1 ", "币", "🌙", "ｚ"]
_SYMBOLS = ["abc", "ABC", " abc ", "", None, "Ξ", "ξ", 'a,"b"\\', "🌙" * 50]
_INVALID_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -1.0]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "NaT",
    "2025-02-30T01:00:00",
    "09/03/2025 02:30",
    "1741161968",
    "2025",
    "2025-03",
]

_MALFORMED_JSON_OBJECTS = [
    '{"id": 7, "symbol": true, "current_price": "1.5", "market_cap": {"usd": 2}, "total_volume": "n/a"}',
    '{"ID": "coin-2", "current_price": 3, "extra": {"Depth": {"x": [1]}}}',
    '{"id": null, "current_price": 1e3}',
    '{"id": "", "symbol": "", "market_cap": 12345678901234567890123, "total_volume": "NaN"}',
    '{"id": " a,\\"b\\" ", "symbol": "\\u901a#\\\\", "current_price": [1], "total_volume": "-Infinity"}',
    '{"id": "coin-3", "current_price": "", "market_cap": false, "tags": []}',
    "{}",
]
_MALFORMED_PAYLOADS = [
    "",
    " \r\n",
    "[]",
    "null",
    '"text"',
    "<html>\n</html>",
    '{"status": {"code": 429}}',
    '{"id": "coin-4", "current_price": 2}',
    '[{"id": "coin-4"}, null]',
    '[{"id": "coin-4"}, 5]',
    '[[{"id": "coin-4"}]]',
    '[{"id": "coin-4"}] trailing',
    '{"id": "coin-4"},',
    '{"id": "coin-4"}, {"id": "coin-5"}',
    "[{'id': 'coin-4'}]",
    '[{"id": "coin-4"}, {"id": "coi',
    '[\r\n  {"id": "coin-4", "current_price": 1},\r\n  {"id": "coin-5"}\r\n]',
]


def generate_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(5)
    facts = _generate_facts(rng)
    return {
        "fact_market_data": facts,
        "staged_rows": _generate_staged_rows(rng, facts),
        "staged_legacy": [_generate_legacy_row(rng) for _ in range(60)],
        "raw_quotes": [
            _generate_raw_quote(rng, row) for row in rng.choices(facts[-500:], k=700)
        ],
        "watchlists": _generate_watchlists(rng),
        "service_quotes": [_generate_service_quote(rng, coin) for coin in _COINS[2:]],
        "api_responses": [_generate_response(rng, i) for i in range(300)],
        "landed_files": [_generate_landed_file(rng, i) for i in range(150)],
        "snapshot_files": _generate_snapshot_files(),
    }


def _maybe_corrupt(
    rng: random.Random, value, replacements: list, probability: float = 0.08
):
    return rng.choice(replacements) if rng.random() < probability else value


def _generate_facts(rng: random.Random) -> list[dict]:
    """Generate fact rows with rounded prices and half-hour timestamps, so ties and boundary values are common."""
    rows = []
    log_prices = dict.fromkeys(_COINS, 0.0)
    for day in range(_DAYS):
        trends = [rng.gauss(0, 0.1) for _ in range(3)]
        for i, coin in enumerate(_COINS):
            log_prices[coin] += trends[i % 3] + rng.gauss(0, 0.05)
            for _ in range(
                25 if i == 0 else rng.choice([0, 1, 2, 2, 2, 2, 3, 3, 4, 4])
            ):
                price = (
                    1.0 if i == 5 else float(f"{20 * math.exp(log_prices[coin]):.2g}")
                )
                timestamp = _START + timedelta(days=day, minutes=30 * rng.randrange(48))
                row = {
                    "coin_id": _maybe_corrupt(rng, coin, [None, ""], 0.02),
                    "coin_symbol": _maybe_corrupt(
                        rng, f"s{i // 2}-{day // 20}", _SYMBOLS
                    ),
                    "price_usd": _maybe_corrupt(
                        rng, price, _INVALID_NUMBERS + [price * 10] * (i < 2)
                    ),
                    "market_cap_usd": _maybe_corrupt(
                        rng,
                        3.0 ** (i // 2) * rng.choice([1, 1, 3]),
                        [*_INVALID_NUMBERS, 1e30],
                    ),
                    "volume_24h_usd": _maybe_corrupt(
                        rng, float(rng.randrange(1, 9)), _INVALID_NUMBERS
                    ),
                    "source_timestamp": _maybe_corrupt(
                        rng, timestamp, [None, timestamp + timedelta(microseconds=1)]
                    ),
                    "load_date": _maybe_corrupt(
                        rng,
                        _START + timedelta(days=day // 3 * 3 + rng.choice([2, 5])),
                        [None],
                        0.001,
                    ),
                }
                rows += [row] * rng.choice([1, 1, 1, 2])
    return rows[:1] * 300 + rows


def _generate_staged_rows(rng: random.Random, facts: list[dict]) -> list[dict]:
    keyed_rows = [
        row for row in facts[-1500:] if row["coin_id"] is not None and row["load_date"]
    ]
    later_load_date = _START + timedelta(days=_DAYS + 10)
    run_overrides = [
        {},
        {"load_date": later_load_date},
        {"price_usd": math.nan, "volume_24h_usd": None},
        {"object_key": "left/over.PARQUET"},
        {"coin_symbol": "x" * 51},
        {"coin_id": "y" * 255, "coin_symbol": "🌙" * 50},
        {"price_usd": 21.0},
    ]
    filenames = ["a.parquet", "deep/b.parquet", "c.parquet.tmp"]
    return [
        row
        | {"run_id": run_id, "object_key": f"{run_id}/{rng.choice(filenames)}"}
        | overrides
        for run_id, overrides in enumerate(run_overrides)
        for row in rng.choices(keyed_rows, k=700 if run_id < 2 else 20)
    ]


def _generate_timestamp_string(
    rng: random.Random, timestamp: datetime | None
) -> str | None:
    timestamp = timestamp or NOW
    format_variants = [
        f"{timestamp.isoformat()}+00:00",
        f" {timestamp.isoformat()}Z ",
        str(timestamp),
        f"{(timestamp + timedelta(hours=5, minutes=30)).isoformat()}+05:30",
        str(timestamp.date()),
    ]
    return _maybe_corrupt(rng, rng.choice(format_variants), _INVALID_TIMESTAMPS, 0.2)


def _generate_object_key(rng: random.Random, index: int, timestamp: datetime) -> str:
    name = f"market_data_{timestamp:%Y-%m-%d-%H-%M-%S}.json"
    invalid_names = [
        f"_{name}",
        f".{name}",
        name.upper(),
        f"x{name}",
        "market_data_2025-02-30-00-00-00.json",
        "note.txt",
    ]
    return f"raw/{index}/{_maybe_corrupt(rng, name, invalid_names, 0.25)}"


def _generate_legacy_row(rng: random.Random) -> dict:
    return {
        "coin_id": rng.choice(_COINS),
        "source_timestamp": _generate_timestamp_string(rng, NOW),
        "volume_24h_usd": rng.choice([None, 0, 2**53]),
        "market_cap_usd": rng.randrange(10**12),
        "price_usd": _maybe_corrupt(rng, 2.5, _INVALID_NUMBERS, 0.5),
        "load_date": _generate_timestamp_string(rng, NOW),
    }


def _generate_raw_quote(rng: random.Random, row: dict) -> dict:
    timestamp = (row["source_timestamp"] or NOW) - timedelta(days=rng.choice([0, 15]))
    return {
        raw_col: row[fact_col] for raw_col, fact_col in RAW_TO_FACT_COLUMNS.items()
    } | {
        "ingestion_timestamp": _generate_timestamp_string(rng, timestamp),
        "object_key": _generate_object_key(rng, 0, timestamp),
        "landed_at": timestamp + timedelta(minutes=rng.choice([0, 30, 60, 60, 9000])),
    }


def _generate_watchlists(rng: random.Random) -> list[dict]:
    coin_ids = [*_COINS, None, "", "a,b", "unknown"]
    watchlists = [
        make_watchlist_row(
            watchlist_id,
            ["coin-0", *rng.choices(coin_ids, k=5)],
            vs_currency=rng.choice(["usd", "usd", "USD", "eur"]),
            poll_minutes=[20, 60, None, 0, 12, 1][watchlist_id % 6],
        )
        for watchlist_id in range(8)
    ]
    long_coin_list = [f"coin-{i}" for i in range(250, 8, -1)] + ["币"]
    return [
        *watchlists,
        make_watchlist_row(8, []),
        make_watchlist_row(9, long_coin_list),
        make_watchlist_row(10, long_coin_list[::-1]),
    ]


def _generate_service_quote(rng: random.Random, coin: str) -> dict:
    measures = {
        name: _maybe_corrupt(rng, 1e-7, _INVALID_NUMBERS, 0.4)
        for name in ("current_price", "market_cap", "total_volume")
    }
    return {"id": coin, "symbol": rng.choice(_SYMBOLS)} | measures


def _generate_json_objects(rng: random.Random, **overrides) -> list[str]:
    defaults = {
        "symbol": "abc",
        "current_price": 0.25,
        "market_cap": 10**12,
        "total_volume": 5,
    }
    coins = rng.choices(_COINS, k=3)
    return [
        _maybe_corrupt(
            rng,
            json.dumps({"id": coin} | defaults | overrides),
            _MALFORMED_JSON_OBJECTS,
            0.3,
        )
        for coin in coins
    ]


def _generate_response(rng: random.Random, index: int) -> dict:
    return make_response_row(
        index,
        _maybe_corrupt(
            rng,
            f"[{', '.join(_generate_json_objects(rng))}]",
            [None, *_MALFORMED_PAYLOADS],
            0.5,
        ),
        watchlist_id=rng.choice([0, 0, 0, 1, 2, 3, 4, 99]),
        polled_at=NOW + timedelta(minutes=30 * rng.randrange(-40, 60)),
        vs_currency=_maybe_corrupt(rng, "usd", ["USD", "eur"]),
        ids=",".join(rng.choices([*_COINS[:5], "", "7", " coin-2"], k=4)),
        http_status=_maybe_corrupt(rng, 200, [None, 399, 400, 429, 503], 0.35),
    )


def _generate_landed_file(rng: random.Random, index: int) -> dict:
    landed_at = NOW + timedelta(days=rng.choice([0, 1, 15]))
    objects = _generate_json_objects(
        rng,
        ingestion_timestamp=_generate_timestamp_string(rng, landed_at),
        total_volume=rng.choice([5, math.nan]),
    )
    text = rng.choice([f"[{','.join(objects)}]", "\r\n\r\n".join(objects) + "\n"])
    key = _generate_object_key(rng, index, landed_at)
    return {
        "object_key": key,
        "landed_at": landed_at,
        "file_text": _maybe_corrupt(rng, text, _MALFORMED_PAYLOADS, 0.5),
    }


def _generate_snapshot_files() -> list[dict]:
    header = ",".join(SNAPSHOT_SCHEMA.names)
    lines = [
        "coin-1,abc,1.5,2e3,-3,2025-03-09,2025-03-09T02:30:00+00:00,feed",
        ' coin-1 ,"a,""b""\\",+.5,"12,500",NaN,2025-03-09, 2025-03-09 02:30:00 ,feed',
        '#coin,"",1.,0x10,1d,junk,NaT,',
        ",abc,1,2,3,2025-03-09,2025-03-09,feed",
        "",
        "coin-2,abc, 1,Infinity,,,,",
        "coin-2,abc,1,2,3,2025-03-09,2025-03-09,feed,",
        'coin-2,"ab',
    ]
    texts = [
        "",
        header,
        f"{header}\r\n",
        "\r\n".join([header, *lines]),
        "\n".join([header, *lines[:3] * 2, ""]),
    ]
    return [
        {"object_key": f"data/{i}.csv", "landed_at": NOW, "file_text": text}
        for i, text in enumerate(texts)
    ]
