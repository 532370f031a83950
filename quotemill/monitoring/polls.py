"""Health reports for the quote API and its polling schedules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_intersect,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    floor,
    inline,
    isnull,
    lit,
    octet_length,
    schema_of_variant,
    size,
    split,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import VariantType

from quotemill.functions.binding import let
from quotemill.functions.json_text import (
    is_json,
    parse_json_object_array,
    remove_line_breaks,
)
from quotemill.functions.object_keys import poll_file_name
from quotemill.functions.times import hour_start, seconds_between
from quotemill.operators.slices import Slices, next_non_null
from quotemill.schemas import FACT_CURRENCY, TEXT, struct
from quotemill.sources.raw_zone import find_payloads

_POLL_OUTCOMES = (
    "timeouts",
    "rate_limited",
    "http_errors",
    "bad_bodies",
    "empty_answers",
    "good_polls",
)


def compute_hourly_poll_health(responses: DataFrame) -> DataFrame:
    """Count polls by outcome, and the quotes returned by successful polls, per UTC hour."""
    status = col("http_status")
    quote_count = col("quotes")
    outcome = (
        when(status.isNull(), "timeouts")
        .when(status == 429, "rate_limited")
        .when(status >= 400, "http_errors")
        .when(quote_count.isNull(), "bad_bodies")
        .when(quote_count == 0, "empty_answers")
        .otherwise("good_polls")
    )
    records = parse_json_object_array(col("body"), struct(id=TEXT))
    return (
        responses.withColumn("quotes", when(status < 400, array_size(records)))
        .groupBy(hour_start(col("polled_at")).alias("poll_hour"))
        .agg(
            count("*").alias("polls"),
            *(count_if(outcome == name).alias(name) for name in _POLL_OUTCOMES),
            coalesce(F.sum(quote_count), lit(0)).alias("quotes"),
        )
    )


def get_upload_statuses(responses: DataFrame, raw_zone: str) -> DataFrame:
    """Return each logged poll's raw zone upload `status`, `file_name` and stored `size_bytes`.

    The status is the first match among 'skipped' (another currency), 'timeout', 'http_error', 'not_json',
    'confirmed' (a stored payload matches on response ID, file name and checksum) and 'missing'.
    """
    status = col("http_status")
    payload = col("payload")
    skip_reason = (
        when(col("vs_currency") != FACT_CURRENCY, "skipped")
        .when(status.isNull(), "timeout")
        .when(status >= 400, "http_error")
        .when(~is_json(col("body")), "not_json")
    )
    logged = responses.select(
        "response_id",
        "watchlist_id",
        status,
        skip_reason.alias("excuse"),
        poll_file_name(col("polled_at")).alias("file_name"),
        xxhash64(remove_line_breaks(col("body"))).alias("checksum"),
    )
    stored = find_payloads(responses.sparkSession, raw_zone).select(
        "response_id",
        "file_name",
        xxhash64(payload).alias("checksum"),
        octet_length(payload).alias("size"),
    )
    is_upload_expected = col("excuse").isNull()
    return logged.join(
        stored.distinct(), ["response_id", "file_name", "checksum"], "left"
    ).select(
        "response_id",
        "watchlist_id",
        status,
        coalesce(
            "excuse", when(isnull("size"), "missing").otherwise("confirmed")
        ).alias("status"),
        when(is_upload_expected, col("file_name")).alias("file_name"),
        when(is_upload_expected, col("size").cast("long")).alias("size_bytes"),
    )


def find_polling_gaps(responses: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Find gaps longer than 1.5 polling intervals between a watchlist's successful polls."""
    polls = responses.filter(col("http_status") < 400).select(
        "watchlist_id", "polled_at"
    )
    poll_gaps = Slices.balancing(responses, "watchlist_id", "polled_at").with_running(
        polls.distinct(), polls, gap_end=next_non_null("polled_at")
    )
    schedules = watchlists.filter(col("poll_minutes") > 0).select(
        "watchlist_id", "poll_minutes"
    )
    gap_seconds = seconds_between(col("polled_at"), col("gap_end"))
    half_interval = col("poll_minutes").cast("long") * 30
    # The minimum interval is one minute, so prefiltering leaves under 1,000 gaps per watchlist per day to join.
    return (
        poll_gaps.filter(gap_seconds > 90)
        .join(schedules, "watchlist_id")
        .filter(gap_seconds > 3 * half_interval)
        .select(
            "watchlist_id",
            col("polled_at").alias("gap_start"),
            "gap_end",
            "poll_minutes",
            (
                floor(
                    (floor(gap_seconds).cast("long") + half_interval)
                    / (2 * half_interval)
                )
                - 1
            ).alias("missed_ticks"),
        )
    )


def find_unanswered_coins(responses: DataFrame) -> DataFrame:
    """Find each watchlist's coins missing from at least one successful, non-empty response, such as misspelled IDs."""
    requested_ids = array_distinct(array_remove(split("ids", ","), ""))
    parsed_body = parse_json_object_array(col("body"), struct(id=VariantType()))

    def build_outcomes(records: Column) -> Column:
        returned_ids = transform(
            records, lambda record: _json_string_or_null(record.id)
        )
        hits = transform(
            array_intersect(requested_ids, returned_ids),
            lambda coin_id: _outcome_struct(coin_id, True),
        )
        misses = transform(
            array_except(requested_ids, returned_ids),
            lambda coin_id: _outcome_struct(coin_id, False),
        )
        return when(size(records) > 0, concat(hits, misses))

    return (
        responses.filter(col("http_status") < 400)
        .select("watchlist_id", "polled_at", inline(let(parsed_body, build_outcomes)))
        .groupBy("watchlist_id", "coin_id")
        .agg(
            count("*").alias("requests"),
            count_if(~col("is_answered")).alias("misses"),
            F.max(when(col("is_answered"), col("polled_at"))).alias("last_answered_at"),
        )
        .filter(col("misses") > 0)
    )


def _json_string_or_null(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, else null, so the number 7 does not match the ID '7'."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def _outcome_struct(coin_id: Column, is_answered: bool) -> Column:
    return F.struct(coin_id.alias("coin_id"), lit(is_answered).alias("is_answered"))
