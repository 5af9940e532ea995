"""The wire format. The damaged payloads here are made up for the tests."""

import json
from datetime import datetime
from decimal import Decimal

import pytest

from tests.support import assert_rows, frame, write_shop_tables, run_sql
from tillflow import reports
from tillflow.jobs import publishing
from tillflow.sources.messages import TRANSACTION_FORMAT, VIEW_FORMAT
from tillflow.sources.topics import FolderTopic

PURCHASE = {
    "transaction_id": "1",
    "customer_id": "2",
    "product_id": "3",
    "pname": '"Lamp"',
    "price": "4.5",
    "quantity": "5",
    "date_time": '"2025-01-02T03:04:05"',
}


def payload(**overrides: str) -> bytes:
    return (
        "{"
        + ", ".join(
            f'"{key}": {token}' for key, token in (PURCHASE | overrides).items()
        )
        + "}"
    ).encode()


def decode(spark, payloads, message_format=TRANSACTION_FORMAT) -> list:
    messages = frame(spark, enumerate(payloads), "msg_offset bigint, msg_value binary")
    return sorted(message_format.decode(messages).collect())


def test_fields_are_parsed_strictly(spark):
    cases = [
        ("transaction_id", str(2**63 - 1), 2**63 - 1),
        ("transaction_id", str(2**63), None),
        ("transaction_id", "-0", 0),
        ("transaction_id", "12.0", None),
        ("transaction_id", "1e2", None),
        ("transaction_id", '"12"', None),
        ("transaction_id", "true", None),
        ("transaction_id", '1, "transaction_id": 2', 2),
        ("transaction_id", '1, "transaction_id": "x"', None),
        ("customer_id", '"12"', 12),
        ("customer_id", '"12.0"', None),
        ("customer_id", '" 12"', None),
        ("customer_id", '{"ref": 12}', None),
        ("quantity", str(2**31), None),
        ("quantity", "-1", -1),
        ("price", "10.455", Decimal("10.46")),
        ("price", "-10.455", Decimal("-10.46")),
        ("price", "10.454999999999999999999", Decimal("10.45")),
        ("price", '"10.445"', Decimal("10.45")),
        ("price", "1e2", Decimal(100)),
        ("price", "9999999999.994", Decimal("9999999999.99")),
        ("price", "9999999999.995", None),
        ("price", '"1,000"', None),
        ("price", '"NaN"', None),
        ("pname", "739", "739"),
        ("pname", "1.50", "1.50"),
        ("pname", "-1e400", "-1e400"),
        ("pname", '[1.50,"2"]', '[1.50,"2"]'),
        ("pname", r'"\\\" 12 -3"', '\\" 12 -3'),
        ("quantity", '{"a":1,"a":2}', None),
        ("pname", "false", "false"),
        ("pname", '{"b":1,"a":[2]}', '{"b":1,"a":[2]}'),
        ("pname", '""', ""),
        ("pname", r'" Ч🧺\n"', " Ч🧺\n"),
        ("pname", 'null, "Pname": "Lamp"', None),
        (
            "date_time",
            '"2024-03-10T02:30:00.000001"',
            datetime(2024, 3, 10, 2, 30, 0, 1),
        ),
        (
            "date_time",
            '"2025-01-02T03:04:05.5Z"',
            datetime(2025, 1, 2, 3, 4, 5, 500_000),
        ),
        ("date_time", '"2025-01-02T03:04:05+05:30"', datetime(2025, 1, 1, 21, 34, 5)),
        ("date_time", '"2025-01-02T03:04-0600"', datetime(2025, 1, 2, 9, 4)),
        ("date_time", '"20240101T100000Z"', datetime(2024, 1, 1, 10)),
        ("date_time", '"20240101T1030+0100"', datetime(2024, 1, 1, 9, 30)),
        (
            "date_time",
            '"2024-01-01T10:00:00,25"',
            datetime(2024, 1, 1, 10, 0, 0, 250_000),
        ),
        ("date_time", '"20240101T10000"', None),
        ("date_time", '"2025-02-30T10:15:00"', None),
        ("date_time", '"2025-01-02T25:00:00"', None),
        ("date_time", '"0000-01-01T00:00:00"', None),
        ("date_time", '"2025"', None),
        ("date_time", '"now"', None),
        ("date_time", "1735787045", None),
    ]
    rows = decode(spark, [payload(**{key: token}) for key, token, _ in cases])
    for row, (key, token, expected) in zip(rows, cases, strict=True):
        expected_error = ("invalid_field", key) if expected is None else (None, None)
        assert (row[key], row.reason, row.bad_fields) == (
            expected,
            *expected_error,
        ), f"{key}: {token}"


def test_payload_must_be_single_utf8_json_object(spark):
    valid_payload = payload()
    cases = {
        None: "empty",
        b"": "empty",
        b" \n" + valid_payload + b"\t": None,
        payload(corrupt='"x"', items="[]", _end_mark="1"): None,
        b" ": "malformed",
        b"null": "malformed",
        b'"text"': "malformed",
        valid_payload[:-1]: "malformed",
        valid_payload + b" x": "malformed",
        valid_payload + valid_payload: "malformed",
        valid_payload + b"," + valid_payload: "malformed",
        valid_payload + b',{"_end_mark":1}]}': "malformed",
        b"[" + valid_payload + b"]": "malformed",
        valid_payload.replace(b"Lamp", b"La\xffp"): "malformed",
        valid_payload.replace(b'"', b"'"): "malformed",
        payload(extra="NaN"): "malformed",
        payload(extra=r'"\q"'): "malformed",
        payload(extra="01"): "malformed",
        payload(extra="1."): "malformed",
        payload(extra="-"): "malformed",
        payload(extra="{12: 3}"): "malformed",
        payload(extra=str(["x"] * 50_000 + [1]).replace("'", '"')): None,
        b"{}": "invalid_field",
    }
    rows = decode(spark, cases)
    assert dict(zip(cases, (row.reason for row in rows))) == cases
    assert (
        rows[-1].bad_fields
        == "transaction_id,customer_id,product_id,pname,price,quantity,date_time"
    )


def test_view_format_accepts_quoted_ids_and_unparseable_price(spark):
    fields = {
        "view_id": "1",
        "customer_id": "2",
        "product_id": "3",
        "price": "n/a",
        "view_duration": "4",
    }
    payloads = [
        json.dumps(fields | {key: "2025-01-02T03:04:05"}).encode()
        for key in ("timestamp", "event_time")
    ]
    accepted, rejected = decode(spark, payloads, VIEW_FORMAT)
    assert (
        accepted.view_id,
        accepted.product_id,
        accepted.price,
        accepted.view_duration,
    ) == (1, 3, None, None)
    assert (accepted.reason, rejected.bad_fields) == (None, "timestamp")


def test_field_profile_infers_types_and_uses_last_duplicate_key(spark, tmp_path):
    text = rf'{{"a": 1, "a": "1", "b": 12.0, "c": 1{"0" * 50}, "$\"": "{{", "": 1e999, "d": {{"x": 1, "x": 2}}}}'
    messages = [
        {"msg_offset": n, "msg_value": value}
        for n, value in enumerate([text.encode(), b"{}", b"[1]"])
    ]
    profile = reports.message_field_profile(
        spark, write_shop_tables(tmp_path, view_messages=messages)
    )
    expected_types = {
        "a": "string",
        "b": "float",
        "c": "integer",
        '$"': "string",
        "": "float",
        "d": "object",
    }
    assert_rows(
        profile.select("field_name", "json_type", "share"),
        [(*entry, 0.5) for entry in expected_types.items()],
    )


@pytest.mark.parametrize(
    ("replay", "message_format", "table", "topic"),
    [
        (
            publishing.replay_transactions_to_topic,
            TRANSACTION_FORMAT,
            "shop_transactions",
            "transactions",
        ),
        (
            publishing.replay_views_to_topic,
            VIEW_FORMAT,
            "product_views",
            "product_views",
        ),
    ],
)
@pytest.mark.parametrize("shop", ["awkward_shop", "sample_shop"])
def test_replayed_events_match_wire_format_and_round_trip(
    spark, request, output_dir, shop, replay, message_format, table, topic
):
    data_dir = request.getfixturevalue(shop)
    columns = message_format.columns
    _, source_rows = run_sql(
        f"SELECT doc_id, {', '.join(columns)} FROM {table} WHERE {columns[0]} IS NOT NULL",
        data_dir,
    )

    def serialize(values) -> str:
        fields = {
            field.key: value for field, value in zip(message_format.fields, values)
        }
        return json.dumps(
            fields,
            default=lambda v: v.isoformat() if isinstance(v, datetime) else float(v),
        )

    replay(spark, data_dir, output_dir)
    assert_rows(
        replay(spark, data_dir, output_dir),
        [(doc_id, serialize(values)) for doc_id, *values in source_rows],
    )
    published = FolderTopic(spark, f"{output_dir}/{topic}").read()
    assert_rows(
        message_format.decode(published).select(*columns),
        [row[1:] for row in source_rows],
    )
