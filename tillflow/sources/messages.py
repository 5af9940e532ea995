"""The wire format of the topics: one UTF-8 JSON object per message."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions import json
from tillflow.functions.times import parse_iso_time
from tillflow.functions.validation import is_accepted, first_failed_rule

REJECT_COLUMNS = (
    "topic",
    "msg_partition",
    "msg_offset",
    "msg_time",
    "msg_value",
    "reason",
    "bad_fields",
)


@dataclass(frozen=True)
class WireType:
    """The deserializer and serializer for one type of message value.

    Every value is first parsed as a string, which accepts any JSON. A type mismatch therefore affects only that
    field, and a parse error always means malformed JSON.
    """

    read: Callable[[Column], Column]
    write: Callable[[Column], Column]


_ID = WireType(partial(json.bare_integer, sql_type="bigint"), json.integer_token)
_QUOTABLE_ID = WireType(
    partial(json.quotable_integer, sql_type="bigint"), json.integer_token
)
_COUNT = WireType(partial(json.bare_integer, sql_type="int"), json.integer_token)
_PRICE = WireType(json.price_value, json.price_token)
_TEXT = WireType(json.text_value, json.string_token)
_TIME = WireType(parse_iso_time, json.time_token)


@dataclass(frozen=True)
class Field:
    """A message field. Its column name is the JSON `key` unless overridden by `stored_as`."""

    key: str
    wire_type: WireType
    required: bool = False
    stored_as: str | None = None

    @property
    def column(self) -> str:
        return self.stored_as or self.key


@dataclass(frozen=True)
class MessageFormat:
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    def decode(self, messages: DataFrame) -> DataFrame:
        """Add typed columns parsed from `msg_value` to a batch or streaming DataFrame. Invalid fields are null.

        `reason` is null for valid messages, otherwise 'empty', 'malformed' or 'invalid_field'.
        For 'invalid_field', `bad_fields` lists the required keys that are missing or invalid.
        """
        fields_ddl = ", ".join(f"{field.key} string" for field in self.fields)
        json_text = json.tag_numbers(json.decode_utf8(F.col("msg_value")))
        parsed = with_json_object(
            messages, json_text, f"struct<{fields_ddl}, {json.END_MARKER} string>"
        )
        body = F.col("body")
        typed_columns = [
            field.wire_type.read(body[field.key]).alias(field.column)
            for field in self.fields
        ]
        decoded = parsed.select(
            *messages.columns,
            _evaluate_once(body.isNotNull().alias("is_object"), *typed_columns),
        )

        missing_keys = [
            F.when(F.isnull(field.column), field.key)
            for field in self.fields
            if field.required
        ]
        bad_fields = F.when(
            F.col("is_object"), F.nullif(F.concat_ws(",", *missing_keys), F.lit(""))
        )
        reason = first_failed_rule(
            empty=F.length("msg_value") > 0,
            malformed=F.col("is_object"),
            invalid_field=F.isnull("bad_fields"),
        )
        return (
            decoded.withColumn("bad_fields", bad_fields)
            .withColumn("reason", reason)
            .drop("is_object")
        )

    def encode(self, events: DataFrame) -> DataFrame:
        """Serialize each event to a JSON `payload` column that matches the shop's producers byte for byte."""
        json_text = json.format_json_object(
            {
                field.key: field.wire_type.write(F.col(field.column))
                for field in self.fields
            }
        )
        return events.withColumn("payload", json_text).withColumn(
            "payload", json.escape_to_ascii(F.col("payload"))
        )


# The fields of each message type, in serialization order.
TRANSACTION_FORMAT = MessageFormat(
    (
        Field("transaction_id", _ID, required=True),
        Field("customer_id", _QUOTABLE_ID, required=True),
        Field("product_id", _ID, required=True),
        Field("pname", _TEXT, required=True),
        Field("category", _TEXT),
        Field("price", _PRICE, required=True),
        Field("supplier", _TEXT),
        Field("quantity", _COUNT, required=True),
        Field("date_time", _TIME, required=True),
        Field("status", _TEXT),
        Field("payment_method", _TEXT),
        Field("country", _TEXT),
        Field("region", _TEXT),
    )
)
VIEW_FORMAT = MessageFormat(
    (
        Field("view_id", _QUOTABLE_ID, required=True),
        Field("customer_id", _QUOTABLE_ID, required=True),
        Field("product_id", _QUOTABLE_ID, required=True),
        Field("cname", _TEXT),
        Field("pname", _TEXT),
        Field("category", _TEXT),
        Field("price", _PRICE),
        Field("supplier", _TEXT),
        Field("timestamp", _TIME, required=True, stored_as="event_time"),
        Field("view_duration", _COUNT),
    )
)
INTERACTION_FORMAT = MessageFormat(
    (
        Field("interaction_id", _TEXT, required=True),
        Field("customer_id", _QUOTABLE_ID),
        Field("product_id", _QUOTABLE_ID),
        Field("timestamp", _TIME, stored_as="event_time"),
        Field("interaction_type", _TEXT),
        Field("details", _TEXT),
    )
)
LOG_FORMAT = MessageFormat(
    (
        Field("log_id", _TEXT, required=True),
        Field("timestamp", _TIME, stored_as="event_time"),
        Field("level", _TEXT, stored_as="log_level"),
        Field("message", _TEXT),
    )
)


def with_json_object(messages: DataFrame, json_text: Column, schema: str) -> DataFrame:
    """Add a `body` column with `json_text` parsed as `schema`, or null unless it is exactly one JSON object."""
    parsed = messages.withColumn("_text", json_text).select(
        "*",
        _evaluate_once(
            json.parse_with_end_marker(F.col("_text"), schema).alias("_framed")
        ),
    )
    return parsed.select(
        *messages.columns,
        json.extract_complete_object(F.col("_framed"), F.col("_text")).alias("body"),
    )


def rejects(decoded: DataFrame) -> DataFrame:
    """Return the rejected messages with their partition, offset, raw payload and rejection reason."""
    return decoded.filter(~is_accepted()).select(*REJECT_COLUMNS)


def drop_accepted_payloads(decoded: DataFrame) -> DataFrame:
    """Keep the raw payload for rejected messages only, which halves the cached or shuffled data."""
    return decoded.withColumn("msg_value", F.when(~is_accepted(), F.col("msg_value")))


def _evaluate_once(*columns: Column) -> Column:
    """Wrap the columns in a single-row generator. A filter on a plain projection would re-parse each message."""
    return F.inline(F.array(F.struct(*columns)))
