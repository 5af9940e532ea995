"""Strict JSON parsing built on `from_json`, and exact JSON serialization."""

import secrets
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.functions.measures import PRICE_TYPE
from tillflow.functions.times import iso_time_text

END_MARKER = "_end_mark"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_INTEGER = r"\A-?\d+\z"
_NUMBER = r"\A-?\d+(\.\d+)?([eE][+-]?\d{1,3})?\z"
_STRING_TOKEN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_PRINTABLE = "[ -~]"

# Captures everything up to the next number, consuming strings whole, then the number unless it is used as a key.
_NEXT_NUMBER = (
    r'(?s)\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*:)"
)
# Randomized so that a message cannot spoof the tag.
_NUMBER_TAG = f"#{secrets.token_hex(6)}#"

# Two-character JSON escape sequences for control characters.
_SHORT_ESCAPES = {"\b": r"\b", "\f": r"\f", "\n": r"\n", "\r": r"\r", "\t": r"\t"}


def decode_utf8(payload: Column) -> Column:
    """Decode a binary payload as UTF-8, returning null if it is invalid."""
    return F.try_validate_utf8(payload.cast("string"))


def parse_with_end_marker(text: Column, object_type: str) -> Column:
    """Parse `text` with an end marker appended. Pass the result to `extract_complete_object`.

    `from_json` stops after the first value and ignores trailing content. The parser only reaches the marker
    if there is no trailing content. The marker is a hash of the text, so a payload cannot spoof it.
    `object_type` must be a map of strings, or a struct with a string field named by `END_MARKER`.
    """
    wrapped = F.concat(
        F.lit('{"items":['),
        text,
        F.lit(f',{{"{END_MARKER}":'),
        _end_marker(text),
        F.lit("}]}"),
    )
    return F.from_json(
        wrapped, f"items array<{object_type}>, corrupt string", _STRICT_JSON_OPTIONS
    )


def extract_complete_object(parsed: Column, text: Column) -> Column:
    """Return the object parsed by `parse_with_end_marker`, or null if `text` is not exactly one JSON object."""
    reached_end = F.get(parsed["items"], 1)[END_MARKER] == _end_marker(text)
    return F.when(parsed["corrupt"].isNull() & reached_end, F.get(parsed["items"], 0))


def _end_marker(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def tag_numbers(text: Column) -> Column:
    """Rewrite each JSON number as a tagged string, preserving its exact digits for the converters below.

    Without the tag, parsing as a string would make 12 indistinguishable from "12" and turn 1.50 into 1.5.
    """
    return F.regexp_replace(text, _NEXT_NUMBER, f'$1"{_NUMBER_TAG}$2"')


def bare_integer(token: Column, sql_type: str) -> Column:
    """Cast an unquoted JSON integer to `sql_type`, returning null on overflow or for any other value."""
    return F.when(token.startswith(_NUMBER_TAG), quotable_integer(token, sql_type))


def quotable_integer(token: Column, sql_type: str) -> Column:
    """Cast a quoted or unquoted integer to `sql_type`, returning null on overflow or for any other value."""
    digits = F.replace(token, F.lit(_NUMBER_TAG))
    return F.when(digits.rlike(_INTEGER), digits.try_cast(sql_type))


def price_value(token: Column) -> Column:
    """Cast a quoted or unquoted number to `PRICE_TYPE`, rounding half up. Return null if invalid or out of range."""
    digits = F.replace(token, F.lit(_NUMBER_TAG))
    return F.when(digits.rlike(_NUMBER), digits.try_cast(PRICE_TYPE))


def text_value(token: Column) -> Column:
    """Return strings unchanged and other values as JSON text, with number tags removed."""
    untagged = F.regexp_replace(token, f'"?{_NUMBER_TAG}([^"]*)"?', "$1")
    return F.when(token.contains(_NUMBER_TAG), untagged).otherwise(token)


def tag_strings(text: Column) -> Column:
    """Prefix every JSON string and key with `$` so that "12" and 12 parse differently."""
    return F.regexp_replace(text, _STRING_TOKEN, r'"\$$1')


def untag(tagged: Column) -> Column:
    return F.substr(tagged, F.lit(2))


def tagged_type(value: Column) -> Column:
    """Infer the JSON type of a value parsed as a string from the output of `tag_strings`."""
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith("$"), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(_INTEGER), "integer")
        .otherwise("float")
    )


def string_token(text: Column) -> Column:
    """Quote a string, escaping embedded quotes and backslashes. `escape_to_ascii` handles other characters."""
    for character in ("\\", '"'):
        text = F.replace(text, F.lit(character), F.lit(f"\\{character}"))
    return F.concat(F.lit('"'), text, F.lit('"'))


def integer_token(number: Column) -> Column:
    return number.cast("string")


def time_token(time: Column) -> Column:
    return F.concat(F.lit('"'), iso_time_text(time), F.lit('"'))


def price_token(price: Column) -> Column:
    """Format a price as the shortest JSON number with a fractional part, e.g. 12.0, 12.5 or 12.55."""
    return F.regexp_replace(price.cast("string"), r"0\z", "")


def format_json_object(tokens: Mapping[str, Column]) -> Column:
    """Build a JSON object from serialized values, with one space after each comma and colon."""
    members = [
        F.concat(F.lit(f'"{key}": '), F.coalesce(token, F.lit("null")))
        for key, token in tokens.items()
    ]
    return F.concat(F.lit("{"), F.concat_ws(", ", *members), F.lit("}"))


def escape_to_ascii(text: Column) -> Column:
    """Escape every character outside printable ASCII in a single line of JSON."""
    segments = F.regexp_extract_all(
        text, F.lit(rf"(?s){_PRINTABLE}+|\P{{ASCII}}+|."), 0
    )
    return F.when(text.rlike(rf"\A{_PRINTABLE}*+\z"), text).otherwise(
        F.array_join(F.transform(segments, _escape), "")
    )


def _escape(piece: Column) -> Column:
    """Escape one control character or a run of non-ASCII characters, leaving printable ASCII unchanged."""
    escaped = F.when(F.ascii(piece).between(ord(" "), ord("~")), piece)
    for character, escape_sequence in _SHORT_ESCAPES.items():
        escaped = escaped.when(piece == character, escape_sequence)
    code_units = F.translate(F.hex(F.encode(piece, "UTF-16BE")), "ABCDEF", "abcdef")
    return escaped.otherwise(F.regexp_replace(code_units, "(....)", r"\\u$1"))
