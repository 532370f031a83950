import json
from types import SimpleNamespace

import pytest
import requests
from pyspark import TaskContext

from quotemill.plans.extract import extract
from quotemill.sources.quote_service import (
    HttpTransport,
    QuoteService,
    fetch_quotes,
    build_merged_requests,
    build_watchlist_requests,
)
from quotemill.sources.snapshot_csv import read_snapshots
from tests.support import (
    NOW,
    collect_sorted_column,
    make_fake_service,
    collect_rows,
    table,
    make_watchlist_row,
)

MANY_COINS = [f"coin-{i:03}" for i in range(250)]


def test_http_transport_sends_currency_ids_and_timeout(monkeypatch):
    calls = []

    def fake_get(_, url, **kwargs):
        calls.append((url, kwargs))
        return SimpleNamespace(status_code=200, content='["币"]'.encode())

    monkeypatch.setattr(requests.Session, "get", fake_get)
    # Dummy URL that is never contacted.
    transport = HttpTransport("https://quotes.invalid/markets")
    assert transport({"watchlist_id": 1, "vs_currency": "usd", "ids": "a,b"}, 10.0) == (
        200,
        '["币"]',
    )
    expected_params = {"vs_currency": "usd", "ids": "a,b"}
    assert calls == [
        (
            transport.endpoint,
            {"params": expected_params, "headers": None, "timeout": 10.0},
        )
    ]


def test_transport_failure_records_error_with_null_status_and_body(spark):
    requests_df = build_watchlist_requests(
        table(spark, "watchlists", [make_watchlist_row(1, ["a"])])
    )
    [response] = (
        QuoteService(HttpTransport("no-such-scheme://quotes"), max_concurrent=1)
        .send(requests_df)
        .collect()
    )
    assert (response.http_status, response.body) == (None, None)
    assert response.error.startswith("InvalidSchema: ")


def test_each_known_coin_is_fetched_once(spark):
    watchlists = [
        make_watchlist_row(1, [*MANY_COINS, "unknown", None, "", "a,b"]),
        make_watchlist_row(2, MANY_COINS[:5] * 2),
    ]
    quotes = fetch_quotes(
        build_merged_requests(table(spark, "watchlists", watchlists)),
        make_fake_service(),
    )
    assert collect_sorted_column(quotes, "id") == MANY_COINS


@pytest.mark.parametrize(
    "coin", ["causes-429", "causes-timeout", "causes-html", "causes-error-object"]
)
def test_fetch_raises_if_any_request_fails(spark, coin):
    requests_df = build_watchlist_requests(
        table(
            spark,
            "watchlists",
            [make_watchlist_row(1, ["a"]), make_watchlist_row(2, [coin])],
        )
    )
    with pytest.raises(RuntimeError, match=coin):
        fetch_quotes(requests_df, make_fake_service())


def test_concurrency_is_limited_and_requests_are_not_repeated(spark):
    def fake_transport(request, timeout):
        return 200, json.dumps([TaskContext.get().taskAttemptId(), timeout])

    requests_df = build_watchlist_requests(
        table(spark, "watchlists", [make_watchlist_row(1, MANY_COINS)]), batch_size=1
    )
    responses = QuoteService(fake_transport, max_concurrent=2).send(requests_df)
    bodies = collect_sorted_column(responses, "body")
    assert len(bodies) == len(MANY_COINS)
    assert [json.loads(body)[1] for body in set(bodies)] == [10.0, 10.0]
    assert collect_sorted_column(responses, "body") == bodies


def test_batched_watchlist_yields_one_snapshot_unless_a_batch_fails(spark, tmp_path):
    watchlists = [
        make_watchlist_row(1, MANY_COINS),
        make_watchlist_row(2, [*MANY_COINS, "causes-429"]),
        make_watchlist_row(3, ["a"], vs_currency="eur"),
        make_watchlist_row(4, [*MANY_COINS, "causes-error-object"]),
    ]
    requests_df = build_watchlist_requests(table(spark, "watchlists", watchlists))
    report = extract(
        requests_df, make_fake_service(), f"{tmp_path}/raw", f"{tmp_path}/csv", NOW
    )
    assert collect_sorted_column(report, "outcome") == [
        "failed",
        *["landed"] * 8,
        "skipped",
    ]
    assert collect_sorted_column(report.dropna(subset="cause"), "cause") == ["HTTP 429"]
    snapshots = collect_rows(read_snapshots(spark, f"{tmp_path}/csv"))
    assert sorted((row["watchlist_id"], row["coin_id"]) for row in snapshots) == [
        (1, coin) for coin in MANY_COINS
    ]
