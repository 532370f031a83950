import random
from itertools import accumulate

import pyarrow as pa
from pyspark.sql.functions import col, greatest, lit

from quotemill.llm.frames import (
    hash_sample,
    partition_by_range,
    with_exclusive_prefix_sum,
)
from quotemill.llm.texts import ascii_lower, chunk_bounds, word_count
from tests.llm.support import create_df


def test_prefix_sum_spans_partitions_and_skewed_group_is_split(spark):
    rng = random.Random(1)
    groups = {
        "hot": [rng.randrange(9) for _ in range(900)],
        None: [5, 6, 7],
        "small": [1],
    }
    rows = [
        (name, i, amount)
        for name, amounts in groups.items()
        for i, amount in enumerate(amounts)
    ]
    partitioned_df = partition_by_range(
        create_df(spark, "name string, at long, amount long", rows), ["at"]
    )
    prefix_sums = with_exclusive_prefix_sum(
        partitioned_df, "before", col("amount"), ["at"], ["name"]
    ).collect()
    for name, amounts in groups.items():
        actual = [
            row.before
            for row in sorted(prefix_sums, key=lambda row: row.at)
            if row.name == name
        ]
        assert actual == [0, *accumulate(amounts)][:-1]
    assert len({row.piece for row in prefix_sums if row.name == "hot"}) >= 8


def test_hash_sample_is_bounded_distinct_and_independent_of_partitioning(spark):
    df = spark.range(3000).select(greatest("id", lit(1000)).alias("value"))
    sample = hash_sample(df, 200).collect()
    assert 100 < len(set(sample)) == len(sample) <= 200
    assert hash_sample(df.repartition(3), 200).collect() == sample


def test_lowercasing_and_word_splitting_are_ascii_only(spark):
    texts_df = create_df(
        spark,
        "text string",
        [("AÉİ\u212aZ\u00a0x",), ("A\x0bB\x1fC \r\n",), ("",), (None,)],
    )
    actual = texts_df.select(
        ascii_lower(col("text")), word_count(col("text"))
    ).collect()
    assert actual == [
        ("aÉİ\u212az\u00a0x", 1),
        ("a\x0bb\x1fc \r\n", 2),
        ("", 0),
        (None, 0),
    ]


def test_chunks_cover_all_texts_and_split_after_oversized_text():
    texts = pa.array(["a", None, "x" * 5_000_000, "", "b"])
    assert list(chunk_bounds(texts)) == [slice(0, 3), slice(3, 5)]
    assert list(chunk_bounds(texts[:0])) == []
