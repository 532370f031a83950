"""Strict single-pass JSON parsing.

`from_json` stops after the first value and ignores trailing content, so it would accept a fragment
such as `{"id": "a"},` as a record. The text is therefore parsed as the first element of an array that
ends in a sentinel: it is well formed if and only if the sentinel is parsed as the second and last element.
"""

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    ltrim,
    replace,
    size,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType

from quotemill.functions.binding import let
from quotemill.functions.quoting import sql_text
from quotemill.schemas import TEXT, struct

_END_SENTINEL = "end-of-text-5c1e9b7d"
_LENIENT_PARSE_MARKER = "forgiven"
_JSON_WHITESPACE = " \t\r\n"


def json_options(*, allow_nan: bool) -> dict[str, str]:
    """Return reader options for standard JSON, optionally allowing NaN and Infinity."""
    return {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": str(allow_nan).lower(),
    }


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only whitespace."""
    return ~text.rlike(r"(?U)\S")


def is_json(text: Column, *, allow_nan: bool = False) -> Column:
    """Check whether the text is exactly one well-formed JSON value. Return false for null."""
    wrapped = concat(lit("["), text, lit(f',"{_END_SENTINEL}"]'))
    values = from_json(wrapped, ArrayType(TEXT), json_options(allow_nan=allow_nan))
    return F.slice(values, 2, 2).eqNullSafe(F.array(lit(_END_SENTINEL)))


def parse_json_object_array(
    text: Column, element_type: DataType, *, allow_nan: bool = False
) -> Column:
    """Parse a JSON array containing only objects, returning null for any other input.

    `element_type` must be a map type or a struct with a string field `id`. A value that does not match
    its field's type becomes null without affecting other fields.
    """

    def extract_if_valid(parsed: Column) -> Column:
        arrays = parsed["arrays"]
        objects = get(arrays, 0)
        sentinel = get(get(arrays, 1), 0)["id"].try_cast("string")
        is_complete = (
            (size(arrays) == 2)
            & (sentinel == _END_SENTINEL)
            & forall(objects, isnotnull)
        )
        # Permissive mode tolerates both type mismatches and syntax errors inside a value. Reject only the latter.
        return when(
            is_complete
            & (
                parsed[_LENIENT_PARSE_MARKER].isNull()
                | is_json(text, allow_nan=allow_nan)
            ),
            objects,
        )

    wrapped = concat(lit('{"arrays":['), text, lit(f',[{{"id":"{_END_SENTINEL}"}}]]}}'))
    schema = struct(
        arrays=ArrayType(ArrayType(element_type)), **{_LENIENT_PARSE_MARKER: TEXT}
    )
    options = json_options(allow_nan=allow_nan) | {
        "columnNameOfCorruptRecord": _LENIENT_PARSE_MARKER
    }
    return let(from_json(wrapped, schema, options), extract_if_valid)


def as_json_array(text: Column) -> Column:
    """Wrap the text in array brackets if it starts as a JSON object; otherwise return it unchanged."""
    is_object = ltrim(text, lit(_JSON_WHITESPACE)).startswith("{")
    return when(is_object, concat(lit("["), text, lit("]"))).otherwise(text)


def parse_json_records(
    text: Column, element_type: DataType, *, allow_nan: bool = True
) -> Column:
    """Parse a single JSON object or an array of objects into records, returning null for any other input."""
    is_array = ltrim(text, lit(_JSON_WHITESPACE)).startswith("[")
    objects = parse_json_object_array(
        as_json_array(text), element_type, allow_nan=allow_nan
    )
    return let(objects, lambda records: when(is_array | (size(records) == 1), records))


def parse_json_records_sql(json_expr: str) -> str:
    """Build `parse_json_records` for `json_expr` as SQL that a catalog can store. Records are maps of JSON text."""
    first_char = f"left(trim(LEADING {sql_text(_JSON_WHITESPACE)} FROM {json_expr}), 1)"
    array = f"if({first_char} = '{{', '[' || {json_expr} || ']', {json_expr})"
    wrapped = f"""'{{"arrays":[' || {array} || ',[{{"id":"{_END_SENTINEL}"}}]]}}'"""
    parsed = from_json_sql(
        wrapped,
        f"arrays ARRAY<ARRAY<MAP<STRING, STRING>>>, {_LENIENT_PARSE_MARKER} STRING",
    )
    objects = "get(it.arrays, 0)"
    sentinel = "get(get(it.arrays, 1), 0)['id']"
    is_complete = f"it.{_LENIENT_PARSE_MARKER} IS NULL AND size(it.arrays) = 2 AND {sentinel} = '{_END_SENTINEL}'"
    are_records = f"forall({objects}, one -> one IS NOT NULL) AND ({first_char} = '[' OR size({objects}) = 1)"
    return f"transform(array({parsed}), it -> if({is_complete} AND {are_records}, {objects}, NULL))[0]"


def from_json_sql(json_expr: str, schema: str) -> str:
    """Build SQL that parses `json_expr` as standard JSON, also allowing NaN and Infinity."""
    options = json_options(allow_nan=True) | {
        "columnNameOfCorruptRecord": _LENIENT_PARSE_MARKER
    }
    return f"from_json({json_expr}, '{schema}', map({', '.join(map(sql_text, chain(*options.items())))}))"


def encode_json(value: Column) -> Column:
    """Serialise a struct or array as single-line JSON, including null fields."""
    return to_json(value, {"ignoreNullFields": "false"})


def remove_line_breaks(text: Column) -> Column:
    """Remove line breaks from JSON text, where they are insignificant whitespace."""
    return replace(replace(text, lit("\r")), lit("\n"))
