"""Encode and decode WARC 1.1 (ISO 28500) response and identical-payload revisit records for HTML pages."""

import base64
import hashlib
import re
from typing import NamedTuple
from urllib.parse import quote

_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_PLACEHOLDER_URL = "about:blank"
_UNSAFE_URL_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7F]")


class WarcRecord(NamedTuple):
    """A decoded record. A revisit has no `payload`, only the payload size and digest of the page it `refers_to`."""

    page_id: int | None
    record_type: str
    url: str | None
    captured_at: str
    payload: bytes | None
    payload_bytes: int
    payload_digest: str
    refers_to: int | None


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'unknown' if page_id is None else page_id}>"


def encode(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    captured_at: str,
) -> bytes:
    """Serialize a response, or a revisit if `refers_to` is set, escaping spaces and control characters in the URL."""
    http_headers = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = http_headers + payload if refers_to is None else http_headers
    revisit_fields = (
        {}
        if refers_to is None
        else {"WARC-Refers-To": record_id(refers_to), "WARC-Profile": _REVISIT_PROFILE}
    )
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": captured_at,
        "WARC-Target-URI": _UNSAFE_URL_CHAR_PATTERN.sub(
            lambda match: quote(match[0]), url or _PLACEHOLDER_URL
        ),
        "WARC-Payload-Digest": f"sha1:{_compute_digest(payload)}",
        **revisit_fields,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers(_VERSION, fields) + block + _BLANK_LINE


def decode(record: bytes) -> WarcRecord:
    """Parse a record written by `encode`. Raise ValueError on a length or digest mismatch."""
    version, fields, body = _parse_message(record)
    if version != _VERSION or body[int(fields["Content-Length"]) :] != _BLANK_LINE:
        raise ValueError("not one whole WARC record")
    _, http_headers, payload = _parse_message(body.removesuffix(_BLANK_LINE))
    is_response = fields["WARC-Type"] == "response"
    size = int(http_headers["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if is_response and (len(payload), _compute_digest(payload)) != (size, digest):
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    return WarcRecord(
        page_id=_parse_page_id(fields["WARC-Record-ID"]),
        record_type=fields["WARC-Type"],
        url=(
            None
            if fields["WARC-Target-URI"] == _PLACEHOLDER_URL
            else fields["WARC-Target-URI"]
        ),
        captured_at=fields["WARC-Date"],
        payload=payload if is_response else None,
        payload_bytes=size,
        payload_digest=digest,
        refers_to=None if is_response else _parse_page_id(fields["WARC-Refers-To"]),
    )


def _parse_page_id(identifier: str) -> int | None:
    return (
        None
        if identifier == record_id(None)
        else int(identifier.rpartition(":")[2].removesuffix(">"))
    )


def _compute_digest(payload: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def _format_headers(start_line: str, fields: dict[str, str | int]) -> bytes:
    return (
        "\r\n".join(
            [start_line, *(f"{name}: {value}" for name, value in fields.items())]
        ).encode()
        + _BLANK_LINE
    )


def _parse_message(message: bytes) -> tuple[str, dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    start_line, *lines = header.decode().split("\r\n")
    return start_line, dict(line.split(": ", 1) for line in lines), body
