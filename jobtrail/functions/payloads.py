"""Strict JSON parsing of recorded response bodies."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    octet_length,
    regexp_replace,
    size,
    struct,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
    # By default the parser treats very long values as corrupt.
    **dict.fromkeys(("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)),
}
_END_SENTINEL = "_end_of_payload"

# The parser also rejects keys longer than this many bytes, and the limit is not configurable.
_MAX_KEY_LENGTH = 50_000
_JSON_CHAR_PATTERN = r'[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4}'
# Matches each JSON string. Group 1 is its content (unless it is a long, valid key); group 2 is its closing quote.
_JSON_STRING_PATTERN = rf'(?s)"(?:(?:{_JSON_CHAR_PATTERN}){{1000,}}+(?="[ \t\r\n]*+:)|((?:[^"\\]++|\\.)*+))("?)'


def decode(payload: Column, fields_ddl: str) -> Column:
    """Parse a JSON payload using the fields in ``fields_ddl``. Inspect the result with `is_whole` and `body`.

    ``from_json`` alone ignores content after the first value and treats JSON ``null`` as corrupt. The
    payload is therefore wrapped in an array that ends with a sentinel, which is parsed as the second
    element only if the payload was exactly one value. The sentinel is the payload's hash, so the payload
    cannot contain it. Oversized keys are never in the schema and are emptied before parsing.
    """
    sentinel = xxhash64(payload)
    sanitized = regexp_replace(payload, _JSON_STRING_PATTERN, '"$1$2')
    text = when(octet_length(payload) > _MAX_KEY_LENGTH, sanitized).otherwise(payload)
    envelope_json = concat(
        lit('{"items":['),
        text,
        lit(f',{{"{_END_SENTINEL}":'),
        sentinel.cast("string"),
        lit("}]}"),
    )
    schema = (
        f"items array<struct<{fields_ddl}, {_END_SENTINEL} bigint>>, corrupt string"
    )
    return struct(
        from_json(envelope_json, schema, _STRICT_JSON_OPTIONS).alias("envelope"),
        sentinel.alias("mark"),
    )


def is_whole(decoded: Column) -> Column:
    """Check whether the entire payload was a valid JSON object or JSON null."""
    items = decoded["envelope"]["items"]
    ends_with_sentinel = (size(items) == 2) & (
        get(items, 1)[_END_SENTINEL] == decoded["mark"]
    )
    return coalesce(
        decoded["envelope"]["corrupt"].isNull() & ends_with_sentinel, lit(False)
    )


def body(decoded: Column) -> Column:
    """Return the parsed object, or null for JSON null and malformed input. Never returns a partial result."""
    return when(is_whole(decoded), get(decoded["envelope"]["items"], 0))


def may_contain_any(payload: Column, words: Iterable[str]) -> Column:
    """Build a cheap prefilter that is false only if no JSON string can equal one of the ASCII ``words``.

    In JSON, a string of letters appears either verbatim or with some letters as ``\\u`` escapes.
    """
    return reduce(or_, (payload.contains(substring) for substring in (*words, "\\u00")))
