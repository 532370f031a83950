import json
import math
import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, lit
from pyspark.sql.types import ArrayType

from quotemill.functions.json_text import is_json, parse_json_records
from quotemill.functions.measures import array_median, is_positive
from quotemill.functions.object_keys import is_hidden, poll_file_name, poll_time
from quotemill.functions.times import epoch_seconds, hour_start, parse_utc, utc_literal
from quotemill.operators.staging import normalize_utc
from quotemill.schemas import DOUBLE, RAW_SCHEMA, TEXT, TIME, struct
from quotemill.workspace import create_local_df
from tests.support import NOW


def evaluate(spark, column_fn, values, data_type=TEXT) -> list:
    input_df = create_local_df(
        spark, [(value,) for value in values], struct(value=data_type)
    )
    return [
        result for (result,) in input_df.select(column_fn(F.col("value"))).collect()
    ]


def test_iso_timestamps_are_parsed_as_utc(spark):
    expected = {
        "2025-03-09T02:30:15.123456+00:00": NOW,
        " 2025-03-09 02:30:15.123456 ": NOW,
        "2025-03-09T08:00:15.123456+05:30": NOW,
        "2025-03-09T02:30:15.123456789Z": NOW,
        "2024-03-01T01:00:00+0200": datetime(2024, 2, 29, 23),
        "2024-03-01T01:00-02": datetime(2024, 3, 1, 3),
        "2024-03-01T01:00": datetime(2024, 3, 1, 1),
        "1500-03-01": datetime(1500, 3, 1),
    }
    assert evaluate(spark, parse_utc, expected) == list(expected.values())


def test_invalid_timestamps_are_parsed_as_null(spark):
    invalid_inputs = [
        None,
        "",
        "NaT",
        "now",
        "2024",
        "2024-3-1",
        "2025-02-30",
        "1741161968",
        "10:20:30",
        "0000-01-01",
    ]
    invalid_inputs += [
        "2024-03-01T24:00:00",
        "2024-03-01T10:20:60",
        "2024-03-01T10:20:30 Europe/Paris",
        "2024-03-01T10:20+25:00",
    ]
    assert evaluate(spark, parse_utc, invalid_inputs) == [None] * len(invalid_inputs)


def test_strict_parsing_requires_poller_timestamp_format(spark):
    inputs = [
        "2025-03-09T02:30:15.123456Z",
        "2025-03-09T02:30",
        "2025-03-09T02:30:15+0100",
        "2025-03-09\n",
    ]
    assert evaluate(spark, lambda col: parse_utc(col, strict=True), inputs) == [
        NOW,
        None,
        None,
        None,
    ]


def test_timezone_aware_and_naive_columns_normalize_to_same_utc_timestamp(spark):
    aware_timestamp = NOW.replace(hour=4, tzinfo=timezone(timedelta(hours=2)))
    timestamps_df = spark.range(1).select(
        lit(aware_timestamp).alias("source_timestamp"),
        utc_literal(aware_timestamp).alias("load_date"),
    )
    assert tuple(normalize_utc(timestamps_df).first()) == (NOW, NOW)
    assert normalize_utc(timestamps_df.drop("load_date")).columns == [
        "source_timestamp"
    ]


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    assert evaluate(spark, hour_start, [NOW], TIME) == [datetime(2025, 3, 9, 2)]
    assert evaluate(spark, poll_file_name, [NOW], TIME) == [
        "market_data_2025-03-09-02-30-15.json"
    ]
    assert evaluate(
        spark, epoch_seconds, [NOW, datetime(1969, 12, 31, 23, 59, 59, 5)], TIME
    ) == [1741487415, -1]


def test_poll_time_requires_exact_file_name_format(spark):
    name = "market_data_2025-03-09-02-30-15.json"
    invalid_names = [
        f"_{name}",
        f"{name}\n",
        f"{name}/x",
        name.replace("-15", "-60"),
        name.upper(),
        "2025-03-09",
    ]
    assert evaluate(spark, poll_time, [f"a/{name}", *invalid_names]) == [
        NOW.replace(microsecond=0)
    ] + [None] * len(invalid_names)


def test_is_hidden_checks_only_basename(spark):
    assert evaluate(spark, is_hidden, ["a/_b", ".b", "_a/b", "a/"]) == [
        True,
        True,
        False,
        False,
    ]


def test_is_positive_excludes_nan_and_infinity(spark):
    values = [5e-324, 0.0, -1.0, math.inf, math.nan, None]
    assert evaluate(spark, is_positive, values, DOUBLE) == [
        True,
        False,
        False,
        False,
        False,
        None,
    ]


def test_array_median(spark):
    arrays = [[3.0, None, 1.0, 2.0], [4.0, 1.0], [1e308, 1e308], [None], []]
    assert evaluate(spark, array_median, arrays, ArrayType(DOUBLE)) == [
        2.0,
        2.5,
        1e308,
        None,
        None,
    ]


def test_json_validation_matches_python_parser(spark):
    # Synthetic responses, deliberately corrupted by splicing in random characters.
    rng = random.Random(1)
    originals = [
        '[{"id": "a", "current_price": 1.5, "roi": {"x": [1, null]}}, {"id": "b\\n"}]',
        ' {"id": "c"} ',
    ]
    inputs = [*originals, "", "1", "1 2", "1,2", "[] []"]
    for original in rng.choices(originals, k=4000):
        offset = rng.randrange(len(original) + 1)
        inputs.append(
            original[:offset]
            + rng.choice("[]{}\",:'\\ \t0-e")
            + original[offset + rng.randrange(4) :]
        )

    def get_expected_result(text: str) -> tuple[bool, int | None]:
        try:
            value = json.loads(text)
        except ValueError:
            return False, None
        records = value if isinstance(value, list) else [value]
        return True, (
            len(records)
            if all(isinstance(record, dict) for record in records)
            else None
        )

    results = evaluate(
        spark,
        lambda col: F.struct(
            is_json(col), array_size(parse_json_records(col, RAW_SCHEMA))
        ),
        inputs,
    )
    assert [
        (text, tuple(actual))
        for text, actual in zip(inputs, results, strict=True)
        if actual != get_expected_result(text)
    ] == []
