"""Format conversations as training text with a loss mask, using only native Spark expressions.

Each conversation's turns are collected and sorted, consecutive turns with the same role are merged into one message,
and the messages are concatenated:

    <|im_start|>user<|im_sep|>first turn<|im_join|>second turn<|im_end|><|im_start|>assistant<|im_sep|>...

Roles and texts are escaped so they cannot be mistaken for special tokens: a backslash is inserted after a token's
first character, and existing backslashes are doubled. The original turns can therefore be recovered losslessly.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    floor,
    get,
    isnull,
    lit,
    log2,
    octet_length,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from quotemill.functions.binding import let
from quotemill.llm.frames import partition_by_range, with_exclusive_prefix_sum
from quotemill.operators.groups import salted_join
from quotemill.workspace import materialize


@dataclass(frozen=True)
class ChatTemplate:
    """The four message markers, plus `reserved` special tokens from other templates that are also escaped."""

    start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    joint: str = "<|im_join|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self):
        if any(
            len(token) < 2 or "\\" in token for token in (*self.markers, *self.reserved)
        ):
            raise ValueError(
                "a control string needs at least two characters, and no backslash"
            )
        first_chars = {marker[0] for marker in self.markers}
        prefix_matches = sum(
            marker.startswith(prefix)
            for marker in self.markers
            for prefix in self.markers
        )
        if prefix_matches > len(self.markers) or any(
            first_chars & set(marker[1:]) for marker in self.markers
        ):
            raise ValueError("markers must not be able to overlap")

    @property
    def markers(self) -> tuple[str, ...]:
        return self.start, self.role_end, self.joint, self.end

    def escape(self, text: Column) -> Column:
        patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in (*self.markers, *self.reserved)
        )
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    @staticmethod
    def unescape(text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_role: str = "assistant",
    turns_per_part: int = 10_000,
) -> DataFrame:
    """Format each conversation in `turns` (`conv_id`, `turn`, `role`, `text`) as training text.

    Returns `formatted`, `n_messages` and `loss_spans`. The spans give the zero-based `start` and the `length`, in
    UTF-8 bytes, of each `loss_role` text, in order.

    A conversation with at most `turns_per_part` turns produces one row, with `part` 0 and `n_parts` 1. Longer ones
    are split into parts of that many consecutive turns, which are formatted independently and can run in any task.

    Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by role and then text, and
    duplicate rows are preserved. Rows with a null `conv_id` form one conversation. Other columns are ignored.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    turn = struct(isnull("turn").alias("lacks_number"), "turn", role, text)
    group_keys = ["conv_id", "part", "n_parts"]
    parts_df = _split_into_parts(
        turns.select("conv_id", turn.alias("turn")), turns_per_part
    )
    sorted_turns_df = parts_df.groupBy(*group_keys).agg(
        sort_array(collect_list("turn")).alias("turns")
    )
    messages_df = sorted_turns_df.select(
        *group_keys, let(col("turns"), _merge_consecutive_turns).alias("messages")
    )
    segments = flatten(
        transform(
            "messages",
            lambda message: _render_message_segments(message, template, loss_role),
        )
    )
    segments_df = messages_df.select(
        *group_keys,
        size("messages").cast("long").alias("n_messages"),
        segments.alias("pieces"),
    )
    formatted = array_join(col("pieces.text"), "").alias("formatted")
    return segments_df.select(
        *group_keys,
        formatted,
        "n_messages",
        _compute_loss_spans(col("pieces")).alias("loss_spans"),
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a formatted conversation back into `(role, text)` turns, reversing the merging and escaping."""

    def parse_message(fields: Column) -> Column:
        role = template.unescape(fields[0]).alias("role")
        texts = split(fields[1], re.escape(template.joint))
        return transform(
            texts, lambda text: struct(role, template.unescape(text).alias("text"))
        )

    chunks = split(formatted, re.escape(template.start))
    messages = transform(
        array_remove(chunks, ""), lambda chunk: substring_index(chunk, template.end, 1)
    )
    message_fields = transform(
        messages, lambda message: split(message, re.escape(template.role_end))
    )
    return flatten(transform(message_fields, parse_message))


def extract_loss_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text covered by `loss_spans`, concatenated in order without a separator."""

    def slice_spans(encoded: Column) -> Column:
        return transform(
            loss_spans,
            lambda span: encoded.substr(span["start"] + 1, span["length"]).cast(
                "string"
            ),
        )

    return template.unescape(array_join(let(formatted.cast("binary"), slice_spans), ""))


def _split_into_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add each turn's `part` and its conversation's `n_parts`. Only oversized conversations are ranked."""
    if turns_per_part < 1:
        raise ValueError("a part needs a turn")
    keyed_df = turns.withColumn("key", struct("conv_id"))
    part_counts_df = keyed_df.groupBy("key").agg(
        ceil(count("*") / turns_per_part).alias("n_parts")
    )
    oversized_df = materialize(part_counts_df.filter("n_parts > 1"), "overlong-chats")
    single_part_cols = {"part": lit(0).cast("long"), "n_parts": lit(1).cast("long")}
    if oversized_df.isEmpty():
        return turns.withColumns(single_part_cols)
    joined_df = salted_join(keyed_df, oversized_df, "key", "left")
    partitioned_df = partition_by_range(
        joined_df.filter("n_parts > 1"), ["conv_id", "turn.lacks_number", "turn.turn"]
    )
    ranked_df = with_exclusive_prefix_sum(
        partitioned_df, "place", lit(1), ["turn"], ["conv_id"]
    )
    split_df = ranked_df.withColumn("part", floor(col("place") / turns_per_part)).drop(
        "piece", "place"
    )
    return (
        joined_df.filter("n_parts IS NULL")
        .withColumns(single_part_cols)
        .unionByName(split_df)
    )


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge each run of sorted turns with the same role into a message of `role` and `texts`."""
    n_turns = size(turns)
    boundaries = F.filter(
        sequence(lit(0), n_turns),
        lambda i: ~get(turns, i)["role"].eqNullSafe(get(turns, i - 1)["role"]),
    )

    def build_message(start: Column, end: Column) -> Column:
        texts = transform(sequence(start, end - 1), lambda i: turns[i]["text"])
        return struct(turns[start]["role"].alias("role"), texts.alias("texts"))

    return let(
        boundaries,
        lambda b: zip_with(
            F.slice(b, 1, size(b) - 1), F.slice(b, 2, size(b) - 1), build_message
        ),
    )


def _render_message_segments(
    message: Column, template: ChatTemplate, loss_role: str
) -> Column:
    """Render a message as ordered `text` segments, with `is_learned` set on those that contribute to the loss."""

    def build_segment(text: Column, in_loss: Column | bool = False) -> Column:
        return struct(text.alias("text"), lit(in_loss).alias("is_learned"))

    def render_turn(text: Column, index: Column) -> Column:
        header = concat(
            lit(template.start),
            template.escape(message["role"]),
            lit(template.role_end),
        )
        prefix = when(index == 0, header).otherwise(template.joint)
        return array(
            build_segment(prefix),
            build_segment(template.escape(text), message["role"] == loss_role),
        )

    return array_append(
        flatten(transform(message["texts"], render_turn)),
        build_segment(lit(template.end)),
    )


def _compute_loss_spans(segments: Column) -> Column:
    def build_span(segment: Column, end: Column) -> Column:
        length = octet_length(segment["text"])
        return when(
            segment["is_learned"],
            struct((end - length).alias("start"), length.alias("length")),
        )

    end_offsets = _prefix_sums(
        transform(segments, lambda segment: octet_length(segment["text"]))
    )
    return array_compact(zip_with(segments, end_offsets, build_span))


def _prefix_sums(values: Column) -> Column:
    """Compute inclusive prefix sums with a Hillis-Steele scan. Appending one sum at a time would be quadratic."""

    def scan_step(sums: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    return aggregate(
        sequence(lit(0), log2(size(values)).cast("int")), values, scan_step
    )
