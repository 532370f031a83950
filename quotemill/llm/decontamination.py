"""Detect and remove benchmark contamination in training documents.

The normalised benchmark items are indexed in a generalised suffix automaton. Streaming a document's words through it
yields the longest match ending at each word. A match counts as contamination if it is long enough or covers enough of
an item. Documents are only shuffled if the benchmark needs several automata, whose results are then joined back once.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, octet_length, sha2
from pyspark.sql.types import ArrayType, LongType

from quotemill.llm.frames import (
    partition_by_range,
    get_unused_column_name,
    expand_struct,
    with_exclusive_prefix_sum,
)
from quotemill.llm.suffix_automaton import SuffixAutomaton
from quotemill.llm.texts import map_texts
from quotemill.operators.groups import salted_join
from quotemill.schemas import TEXT, struct
from quotemill.workspace import materialize

_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_CONTAMINATION_SCHEMA = struct(
    n_words=LongType(),
    n_hit=LongType(),
    longest_match=LongType(),
    item_ids=ArrayType(TEXT),
    spans=ArrayType(struct(start=LongType(), end=LongType())),
    clean_text=TEXT,
)

Span = tuple[int, int]
BenchmarkItem = tuple[str | None, bytes]


@dataclass(frozen=True)
class MatchLimits:
    """Contamination thresholds: a match needs at least `words` words, or a `coverage` fraction of an item's words.

    Each automaton indexes about `automaton_bytes` of item text and uses on the order of 100 times that in memory.
    Larger benchmarks are sharded across several automata, each costing one more scan of the documents. Only
    contaminated texts are materialized.
    """

    words: int = 10
    coverage: float = 1.0
    automaton_bytes: int = 2**22

    def __post_init__(self):
        if self.words < 1 or self.automaton_bytes < 1 or not 0 < self.coverage <= 1:
            raise ValueError("limits must be positive, and coverage at most 1")

    def window(self, n_item_words: int) -> int:
        """Return the minimum match length that counts as contamination for an item with `n_item_words` words."""
        return min(self.words, math.ceil(self.coverage * n_item_words))


def find_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, limits: MatchLimits = MatchLimits()
) -> DataFrame:
    """Annotate each document with the overlap between its `text` and the items in `benchmark_df` (`item_id`, `text`).

    Adds `n_words`; `n_hit`, the number of contaminated words; `longest_match`, the length of the longest qualifying
    match, or 0; `item_ids`, the distinct matched ids as sorted strings; `spans`, the zero-based, half-open ranges of
    contaminated words; and `clean_text`, where a newline replaces each span and any new match created by the removals.

    Rows are evaluated independently, including duplicates. A null text has no words and stays null. Items without
    words never match. Items with a null id are matched but omitted from `item_ids`.
    """
    result_col = get_unused_column_name(docs_df)
    text = col("text")
    shards = _split_benchmark_items(benchmark_df, limits.automaton_bytes)
    if len(shards) == 1:
        scanned_df = docs_df.withColumn(
            result_col, _match_items(text, shards[0].collect(), limits)
        )
    else:
        digest = sha2(text, 256).alias("digest")
        matches_df = _match_contaminated_texts(
            docs_df.select(text), shards, limits
        ).select(digest, "found")
        joined_df = salted_join(
            docs_df.select(digest, F.struct("*").alias("row")),
            matches_df,
            "digest",
            "left",
        )
        no_match_result = _match_items(col("row.text"), [], limits)
        scanned_df = joined_df.select(
            "row.*", coalesce("found", no_match_result).alias(result_col)
        )
    result = col(result_col).withField(
        "clean_text", coalesce(col(result_col)["clean_text"], "text")
    )
    return expand_struct(scanned_df, result).drop(result_col)


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    limits: MatchLimits = MatchLimits(),
    max_hit_ratio: float = 0.5,
) -> DataFrame:
    """Remove contaminated spans from `text`, leaving all other columns unchanged.

    Documents whose fraction of contaminated words exceeds `max_hit_ratio` are dropped. Null and empty texts are kept.
    """
    annotated_df = find_contamination(
        docs_df.select(F.struct("*").alias("row"), "text"), benchmark_df, limits
    )
    filtered_df = annotated_df.filter(col("n_hit") <= max_hit_ratio * col("n_words"))
    return filtered_df.select(
        col("row").withField("text", col("clean_text")).alias("row")
    ).select("row.*")


def _split_benchmark_items(
    benchmark_df: DataFrame, shard_bytes: int
) -> list[DataFrame]:
    """Split the benchmark items into shards of at most `shard_bytes` plus one item."""
    items_df = benchmark_df.filter(col("text") != "").select(
        col("item_id").cast("string"), col("text").cast("binary")
    )
    item_bytes = octet_length("text")
    if (items_df.agg(F.sum(item_bytes)).first()[0] or 0) <= shard_bytes:
        return [items_df]
    offsets_df = materialize(
        with_exclusive_prefix_sum(
            partition_by_range(items_df, items_df.columns),
            "offset",
            item_bytes,
            items_df.columns,
        ),
        "items",
    )
    shard_expr = floor(col("offset") / shard_bytes)
    shard_ids = sorted(offsets_df.select(shard_expr).distinct().collect())
    return [
        offsets_df.filter(shard_expr == shard_id).select(*items_df.columns)
        for (shard_id,) in shard_ids
    ]


def _match_items(
    text: Column,
    items: Iterable[BenchmarkItem],
    limits: MatchLimits,
    prior_result: Column | None = None,
) -> Column:
    """Match `text` against one automaton built from `items`, merging in `prior_result` if given."""
    return map_texts(
        _BenchmarkMatcher(items, limits).inspect_all,
        _CONTAMINATION_SCHEMA,
        text,
        lit(prior_result).cast(_CONTAMINATION_SCHEMA),
    )


def _match_contaminated_texts(
    texts_df: DataFrame, shards: list[DataFrame], limits: MatchLimits
) -> DataFrame:
    """Return each distinct contaminated `text`, with the results from all shards merged in `found`.

    Each task holds only one automaton.
    """

    def match_all_shards(df: DataFrame, text: Column, output_col: str) -> DataFrame:
        df = df.withColumn(output_col, lit(None))
        for shard_df in shards:
            df = materialize(
                df.withColumn(
                    output_col,
                    _match_items(text, shard_df.collect(), limits, col(output_col)),
                ),
                "findings",
            )
        return df

    text = col("text")
    matched_dfs = (
        materialize(
            texts_df.filter(
                _match_items(text, shard_df.collect(), limits)["n_hit"] > 0
            ),
            "hits",
        )
        for shard_df in shards
    )
    results_df = match_all_shards(
        reduce(DataFrame.union, matched_dfs).distinct(), text, "found"
    )
    # Removing a span can create a new match against any shard, so rescan until none remain.
    while True:
        rescanned_df = match_all_shards(results_df, col("found.clean_text"), "again")
        if rescanned_df.filter("again.n_hit > 0").isEmpty():
            return results_df
        clean_text = coalesce("again.clean_text", "found.clean_text")
        results_df = rescanned_df.select(
            text, col("found").withField("clean_text", clean_text).alias("found")
        )


class _BenchmarkMatcher:
    """A suffix automaton over benchmark items that marks the states where a match reaches its length threshold."""

    def __init__(self, items: Iterable[BenchmarkItem], limits: MatchLimits):
        tokenized_items = [
            (item_id, words)
            for item_id, text in items
            if (words := _tokenize(bytes(text)))
        ]
        self._automaton = automaton = SuffixAutomaton(
            words for _, words in tokenized_items
        )
        self._marks: dict[int, dict[int, set]] = defaultdict(dict)
        for item_id, words in tokenized_items:
            window = limits.window(len(words))
            for state, length in automaton.stream(words, window):
                if length == window:
                    self._marks[state].setdefault(window, set()).add(item_id)
        # Map each state to the first marked state on its suffix link chain, or 0 if there is none.
        self._next_mark = [0] * len(automaton.link)
        for state in sorted(
            range(1, len(automaton.link)), key=automaton.longest.__getitem__
        ):
            self._next_mark[state] = (
                state
                if state in self._marks
                else self._next_mark[automaton.link[state]]
            )
        min_window = min(
            (limits.window(len(words)) for _, words in tokenized_items), default=1
        )
        self._known_stretch = re.compile(b"\x01{%d,}" % min_window)

    def inspect_all(
        self, texts: list[bytes], prior_results: list[dict | None]
    ) -> list[dict]:
        return list(map(self._inspect_one, texts, prior_results))

    def _inspect_one(self, text: bytes, prior_result: dict | None) -> dict:
        """Return the contamination result for one text, merged with the result from earlier automata."""
        words = _tokenize(text)
        spans, item_ids, longest_match = self._offences(words)
        if prior_result:
            spans = _merge_spans(
                [
                    *spans,
                    *((span["start"], span["end"]) for span in prior_result["spans"]),
                ]
            )
            item_ids.update(prior_result["item_ids"])
            longest_match = max(longest_match, prior_result["longest_match"])
        return {
            "n_words": len(words),
            "n_hit": sum(end - start for start, end in spans),
            "longest_match": longest_match,
            "item_ids": sorted(item_ids - {None}),
            "spans": spans,
            "clean_text": self._without(text, spans) if spans else None,
        }

    def _offences(self, words: list[bytes]) -> tuple[list[Span], set, int]:
        """Return the contaminated spans, the matched item ids and the length of the longest qualifying match."""
        automaton = self._automaton
        spans = []
        matched_windows = set()
        longest_match = 0
        # Out-of-vocabulary words reset the automaton, so runs between them that are too short to qualify are skipped.
        in_vocab = bytes(map(automaton.moves[0].__contains__, words))
        for run_start, run_end in (
            run.span() for run in self._known_stretch.finditer(in_vocab)
        ):
            for end, (state, length) in enumerate(
                automaton.stream(words[run_start:run_end]), run_start + 1
            ):
                while state := self._next_mark[state]:
                    for window in self._marks[state]:
                        if window <= length:
                            spans.append((end - window, end))
                            matched_windows.add((state, window))
                            longest_match = max(longest_match, length)
                    state = automaton.link[state]
        return (
            _merge_spans(spans),
            set().union(
                *(self._marks[state][window] for state, window in matched_windows)
            ),
            longest_match,
        )

    def _without(self, text: bytes, spans: list[Span]) -> str:
        while spans:
            word_offsets = [
                word.span()
                for word in re.finditer(rb"\S+", text.translate(_NORMALIZATION_TABLE))
            ]
            starts = [0, *(word_offsets[end - 1][1] for _, end in spans)]
            ends = [*(word_offsets[start][0] for start, _ in spans), len(text)]
            text = b"\n".join(
                text[start:end] for start, end in zip(starts, ends, strict=True)
            )
            spans, _, _ = self._offences(_tokenize(text))
        return text.decode(errors="replace")


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _merge_spans(spans: list[Span]) -> list[Span]:
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged
