"""Strict parsing and serialization of JSON message payloads.

:func:`with_payload_fields` parses the ``payload`` column once. The accessors that follow it inspect top-level
keys of the parsed payload. Keys are case-sensitive, and duplicate keys resolve to the last value.
"""

import secrets
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.functions.times import format_time, parse_time
from wardwatch.schema import EVENT_KEYS

_FIELDS_COLUMN = "_fields"
_END_SENTINEL = "_end_of_payload"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_broken",
}

# Matches text that could be a serialized JSON number, boolean, array or object. Anything else was a JSON string.
_MAYBE_NON_STRING_PATTERN = r'\A(?:[\[{"]|true\z|false\z|[-+.0-9Ee]+\z)'

# Random token, so that producers cannot spoof this module's markers in a payload.
_NUMBER_MARKER = secrets.token_hex(8)

# Anchored to the previous match. Captures everything before the next number outside a string, then the number itself.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+)(?=\s*+[,\]}])"
)


def _with_parsed_object(
    messages: DataFrame, payload: Column, object_schema: str
) -> DataFrame:
    """Add the payload parsed with ``object_schema``, or null unless it is exactly one valid JSON object.

    Spark's parser ignores trailing content after the first value, so the payload is wrapped in an array that must end
    with a sentinel. The result passes through ``inline`` so that downstream filters reuse it instead of reparsing.
    """
    wrapped = F.concat(
        F.lit('{"_values":['),
        payload,
        F.lit(f',{{"{_END_SENTINEL}":"{_NUMBER_MARKER}"}}]}}'),
    )
    parsed = F.from_json(
        wrapped, f"_values array<{object_schema}>, _broken string", _STRICT_JSON_OPTIONS
    )
    values = F.col("_values")
    is_valid = (
        F.col("_broken").isNull()
        & (F.array_size(values) == 2)
        & (F.get(values, 1)[_END_SENTINEL] == _NUMBER_MARKER)
    )
    return messages.select("*", F.inline(F.array(parsed))).select(
        *messages.columns, F.when(is_valid, F.get(values, 0)).alias(_FIELDS_COLUMN)
    )


def _is_json_string(value_text: Column, variant_value: Column) -> Column:
    """Check whether a value was a JSON string. Only the few ambiguous values, such as ``7``, need a second parse."""
    return (
        F.when(value_text.isNull(), False)
        .when(
            value_text.rlike(_MAYBE_NON_STRING_PATTERN),
            F.schema_of_variant(variant_value).eqNullSafe("STRING"),
        )
        .otherwise(True)
    )


def with_payload_fields(
    messages: DataFrame, keys: Iterable[str] = EVENT_KEYS.values()
) -> DataFrame:
    """Parse the given keys from each payload without dropping any rows.

    Spark would round decimals to doubles, so in the few payloads that contain any, numbers are parsed as tagged strings.
    """
    tagged_payload = F.regexp_replace(
        "payload", _NEXT_NUMBER_PATTERN, f'$1"<{_NUMBER_MARKER}>$2"'
    )
    payload = F.when(
        F.col("payload").rlike(r"\d[.eE][-+\d]"), tagged_payload
    ).otherwise(F.col("payload"))
    return _with_parsed_object(
        messages,
        payload,
        f"struct<{', '.join(f'`{key}`: string' for key in (*keys, _END_SENTINEL))}>",
    )


def is_object() -> Column:
    """Check whether the payload is a single valid JSON object."""
    return F.col(_FIELDS_COLUMN).isNotNull()


def text(key: str) -> Column:
    """Return the key's value: strings unchanged, other types as compact JSON, and null for JSON null or a missing key."""
    value = F.col(_FIELDS_COLUMN)[key]
    return F.when(
        value.contains(_NUMBER_MARKER),
        F.regexp_replace(value, f'"?<{_NUMBER_MARKER}>([^"]+)"?', "$1"),
    ).otherwise(value)


def has_key(key: str) -> Column:
    """Check whether the key is present, even if its value is JSON null."""
    return (
        F.when(F.col(_FIELDS_COLUMN)[key].isNotNull(), True)
        .when(is_object(), F.array_contains(F.json_object_keys("payload"), key))
        .otherwise(False)
    )


def is_string(key: str) -> Column:
    """Check whether the key's value is a JSON string."""
    return _is_json_string(
        text(key), F.from_json("payload", f"`{key}` variant", _STRICT_JSON_OPTIONS)[key]
    )


def missing_event_keys() -> Column:
    """Return the missing event keys as a comma-separated string, which is empty if all five are present."""
    return F.concat_ws(
        ",", *[F.when(~has_key(key), key) for key in EVENT_KEYS.values()]
    )


def raw_event_fields() -> list[Column]:
    """Return the five event columns as strings."""
    return [text(key).alias(column) for column, key in EVENT_KEYS.items()]


def event_time() -> Column:
    """Return the event timestamp, or null if it is missing or unparseable."""
    return parse_time(text("Timestamp"))


def event_fields() -> list[Column]:
    """Return the five event columns, with ``event_time`` parsed as a timestamp."""
    return [
        (event_time() if column == "event_time" else text(key)).alias(column)
        for column, key in EVENT_KEYS.items()
    ]


def explode_key_types(messages: DataFrame) -> DataFrame:
    """Explode each message into one row per top-level key, with ``key_name`` and its JSON type in ``json_kind``.

    A payload that is not a JSON object yields one row of type ``not_an_object``; an empty object yields no rows.
    """
    keys = F.map_keys(_FIELDS_COLUMN)
    entries = (
        _with_parsed_object(messages, F.col("payload"), "map<string, string>")
        .withColumn(
            "_repeats", F.array_size(F.array_distinct(keys)) < F.array_size(keys)
        )
        .select(
            "*", F.posexplode_outer(_FIELDS_COLUMN).alias("_place", "key_name", "_text")
        )
    )
    position, value = F.col("_place"), F.col("_text")
    later_keys = F.slice(keys, position + 2, F.array_size(keys))
    is_overridden = F.when(
        F.col("_repeats"), F.array_contains(later_keys, F.col("key_name"))
    ).otherwise(False)
    variant_value = F.get(
        F.map_values(
            F.from_json("payload", "map<string, variant>", _STRICT_JSON_OPTIONS)
        ),
        position,
    )
    json_type = (
        F.when(~is_object(), "not_an_object")
        .when(value.isNull(), "null")
        .when(_is_json_string(value, variant_value), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
    return entries.filter(
        ~is_object() | (position.isNotNull() & ~is_overridden)
    ).select(*messages.columns, "key_name", json_type.alias("json_kind"))


def encode_event() -> Column:
    """Serialize the five typed event columns as single-line JSON, omitting null fields."""
    values = {column: F.col(column) for column in EVENT_KEYS} | {
        "event_time": format_time(F.col("event_time"))
    }
    record = F.struct(
        *[values[column].alias(key) for column, key in EVENT_KEYS.items()]
    )
    return F.to_json(record, {"ignoreNullFields": "true"})
