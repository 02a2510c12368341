"""Build and parse WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

GZIP_LEVEL = 4

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the warcinfo record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(date, file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: shelfwatch\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(page: dict, copy_index: int, date: str) -> bytes:
    """Build a response record, or a revisit record if the page has an ``original``.

    ``copy_index`` gives duplicate rows distinct record ids.
    """
    original = page["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(
            date, page["page_id"], page["url"], page["digest"], copy_index
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_url(page["url"]),
        "WARC-Payload-Digest": _format_digest(bytes.fromhex(page["digest"])),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                date, original["page_id"], original["url"], page["digest"], 0
            ),
            "WARC-Refers-To-Target-URI": _escape_url(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['n_bytes']}"
    return _build_gzip_member(
        headers,
        http_headers.encode() + _BLANK_LINE + (b"" if original else page["payload"]),
    )


def read_pages(stream: BinaryIO) -> Iterator[dict]:
    """Yield response and revisit records from a decompressed stream. Raise on corrupt data or a digest mismatch."""
    for headers, block in _parse_records(stream):
        if headers["WARC-Type"] not in ("response", "revisit"):
            continue
        http_headers, _, payload = block.partition(_BLANK_LINE)
        is_response = headers["WARC-Type"] == "response"
        if is_response:
            _verify_digest(headers, "WARC-Payload-Digest", payload)
        yield {
            "page_id": _parse_optional_int(headers.get("Page-ID")),
            "url": headers["WARC-Target-URI"] or None,
            "record_id": headers["WARC-Record-ID"],
            "record_type": headers["WARC-Type"],
            "refers_to": _parse_optional_int(headers.get("Refers-To-Page-ID")),
            "refers_to_record": headers.get("WARC-Refers-To"),
            "payload_bytes": (
                len(payload)
                if is_response
                else int(re.search(rb"Content-Length: (\d+)", http_headers)[1])
            ),
            "payload_digest": base64.b32decode(
                headers["WARC-Payload-Digest"].removeprefix("sha1:")
            ).hex(),
            "payload": payload if is_response else None,
        }


def _parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    while version := stream.readline():
        if version != _VERSION:
            raise ValueError(f"a record starts with {version[:20]!r}")
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        block = stream.read(int(headers["Content-Length"]))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(f"record {headers['WARC-Record-ID']} is cut short")
        _verify_digest(headers, "WARC-Block-Digest", block)
        yield headers, block


def _build_gzip_member(headers: dict, block: bytes) -> bytes:
    headers = headers | {
        "WARC-Block-Digest": _format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    header_lines = "\r\n".join(
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    # zlib's gzip header has no timestamp or file name, so the output is deterministic.
    return zlib.compress(
        _VERSION + header_lines.encode() + _BLANK_LINE + block + _BLANK_LINE,
        GZIP_LEVEL,
        wbits=31,
    )


def _verify_digest(headers: dict[str, str], header_name: str, content: bytes) -> None:
    if headers[header_name] != _format_digest(hashlib.sha1(content).digest()):
        raise ValueError(
            f"the {header_name} of record {headers['WARC-Record-ID']} does not fit"
        )


def _record_id(*key_parts: str | int | None) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, json.dumps(key_parts)).urn}>"


def _format_digest(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()


def _escape_url(url: str | None) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "")


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
