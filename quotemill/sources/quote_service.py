"""Quote service client: builds requests from watchlists and sends them from the executors."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import Any

import pyarrow as pa
import requests
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    ceil,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    transform,
    when,
)

from quotemill.functions.json_text import is_json, parse_json_object_array
from quotemill.operators.slices import Slices
from quotemill.schemas import INT, TABLE_SCHEMAS, TEXT, struct
from quotemill.workspace import materialize, overwrite_parquet

IDS_PER_REQUEST = 100

# Yield responses to Spark in small batches to limit how many bodies a task holds in memory.
_RESPONSES_PER_BATCH = 64

# Sends one request row with a timeout in seconds, and returns the HTTP status and body.
# Raises OSError (including TimeoutError) if no response is received.
Transport = Callable[[Mapping[str, Any], float], tuple[int, str]]


@dataclass
class HttpTransport:
    """Sends GET requests to `endpoint` with the `vs_currency` and `ids` parameters, using one connection per task."""

    endpoint: str
    headers: dict[str, str] | None = None

    @cached_property
    def _session(self) -> requests.Session:
        return requests.Session()

    def __call__(self, request: Mapping[str, Any], timeout: float) -> tuple[int, str]:
        params = {name: request[name] for name in ("vs_currency", "ids")}
        response = self._session.get(
            self.endpoint, params=params, headers=self.headers, timeout=timeout
        )
        return response.status_code, response.content.decode(errors="replace")


@dataclass(frozen=True)
class QuoteService:
    """Quote service client with at most `max_concurrent` requests in flight across the cluster."""

    transport: Transport
    timeout_seconds: float = 10.0
    max_concurrent: int = 8

    def send(self, requests_df: DataFrame, location: str | None = None) -> DataFrame:
        """Eagerly send each request row and add `http_status` and `body`, or `error` if there was no response.

        Responses are materialized immediately, by default in a work folder, so reusing the result does not
        resend the requests.
        """
        schema = struct(requests_df.schema, http_status=INT, body=TEXT, error=TEXT)
        responses_df = requests_df.repartition(self.max_concurrent).mapInArrow(
            self._answer, schema
        )
        return (
            overwrite_parquet(responses_df, location)
            if location
            else materialize(responses_df, "answers")
        )

    def _answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                chunk = batch.slice(start, _RESPONSES_PER_BATCH)
                statuses, bodies, errors = zip(
                    *map(self._call, chunk.to_pylist()), strict=True
                )
                chunk = chunk.append_column(
                    "http_status", pa.array(statuses, pa.int32())
                )
                chunk = chunk.append_column("body", pa.array(bodies, pa.string()))
                yield chunk.append_column("error", pa.array(errors, pa.string()))

    def _call(
        self, request: Mapping[str, Any]
    ) -> tuple[int | None, str | None, str | None]:
        try:
            return *self.transport(request, self.timeout_seconds), None
        except OSError as error:
            return None, None, f"{type(error).__name__}: {error}"


def is_success(http_status: Column) -> Column:
    """Check whether the HTTP status is below 400. False for a null status, such as after a timeout."""
    return http_status.isNotNull() & (http_status < 400)


def has_json_response() -> Column:
    """Check whether a response is successful and has a JSON body. Empty arrays and error objects count as JSON."""
    return is_success(col("http_status")) & is_json(col("body"))


def parse_response_coins() -> Column:
    """Parse the five quote fields of each coin in a response; null if it failed or is not an array of objects."""
    return when(
        is_success(col("http_status")),
        parse_json_object_array(col("body"), TABLE_SCHEMAS["service_quotes"]),
    )


def _requestable_ids(coin_ids: Column) -> Column:
    """Deduplicate coin IDs, dropping any that are empty or contain the comma delimiter."""
    return array_distinct(
        F.filter(coin_ids, lambda coin_id: (coin_id != "") & ~coin_id.contains(","))
    )


def build_merged_requests(
    watchlists_df: DataFrame, batch_size: int = IDS_PER_REQUEST
) -> DataFrame:
    """Batch the distinct coin IDs for each currency into the minimum number of requests."""
    ids_df = watchlists_df.select(
        "vs_currency", explode(_requestable_ids(col("coin_ids"))).alias("id")
    )
    distinct_ids_df = materialize(ids_df.distinct(), "wanted-ids")
    ranked_df = Slices.balancing(distinct_ids_df, "vs_currency", "id").with_rank(
        distinct_ids_df, "place", total="currency_ids"
    )
    batch_no = ceil(col("place") / batch_size).cast("int").alias("batch_no")
    return ranked_df.groupBy("vs_currency", batch_no).agg(
        array_join(sort_array(collect_list("id")), ",").alias("ids"),
        count("*").cast("int").alias("id_count"),
        F.max("currency_ids").alias("currency_ids"),
    )


def build_watchlist_requests(
    watchlists_df: DataFrame, batch_size: int = IDS_PER_REQUEST
) -> DataFrame:
    """Build the requests for one poll of each watchlist, splitting long watchlists into multiple `parts`."""
    coins = col("coins")
    batches = transform(
        sequence(lit(1), size(coins), lit(batch_size)),
        lambda start: array_join(F.slice(coins, start, batch_size), ","),
    )
    return (
        watchlists_df.withColumn("coins", _requestable_ids(col("coin_ids")))
        .filter(size(coins) > 0)
        .withColumn("parts", ceil(size(coins) / batch_size).cast("int"))
        .select(
            "watchlist_id",
            "poll_minutes",
            "vs_currency",
            "parts",
            explode(batches).alias("ids"),
        )
    )


def fetch_quotes(requests_df: DataFrame, service: QuoteService) -> DataFrame:
    """Send the requests and return one row per quoted coin. Raises if any response failed or is not a coin array."""
    responses_df = service.send(requests_df)
    failures_df = responses_df.filter(parse_response_coins().isNull())
    failure_count, sample_failure = failures_df.agg(
        count("*"), F.min(F.struct("ids", "http_status", "error"))
    ).first()
    if failure_count:
        raise RuntimeError(
            f"{failure_count} requests got no usable answer, such as {sample_failure.asDict()}"
        )
    return responses_df.select(inline(parse_response_coins()))
