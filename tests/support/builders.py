"""Builders for synthetic test data in each input format."""

import struct
import zlib
from collections.abc import Iterable
from datetime import datetime, timedelta
from xml.sax.saxutils import escape

EPOCH = datetime(1970, 1, 1)
NOON = datetime(2024, 5, 1, 12)

DUMP_HEADER = '<mediawiki xmlns="http://wiki.example/export" version="0.10">\n  <siteinfo></siteinfo>\n'
DUMP_TRAILER = "</mediawiki>\n"


def build_revision_xml(
    revision_id=10, timestamp="2024-05-01T12:00:00Z", text="text", more=""
) -> str:
    values = {"id": revision_id, "timestamp": timestamp, "text": text}
    children = "".join(
        f"<{tag}>{value}</{tag}>" for tag, value in values.items() if value is not None
    )
    return f"<revision>{children}{more}</revision>"


def build_page_xml(page_id=1, title="Title", body=None) -> str:
    """Build a page element. ``title`` and ``body`` are not escaped, so they may contain markup."""
    id_xml = "" if page_id is None else f"<id>{page_id}</id>"
    content = build_revision_xml() if body is None else body
    return f"  <page>\n    <title>{title}</title><ns>0</ns>{id_xml}\n    {content}\n  </page>\n"


def escape_xml(text: str) -> str:
    return escape(text, {"\r": "&#13;"})


def build_dump_xml(pages: Iterable[str]) -> str:
    return DUMP_HEADER + "".join(pages) + DUMP_TRAILER


def flat(page_id: int | None, **values) -> dict:
    """Build a flattened page row, using defaults for unspecified columns."""
    defaults = {
        "revision_id": 10,
        "parent_id": None,
        "ts": NOON,
        "sha1": "h",
        "is_redirect": False,
    }
    return {
        "page_id": page_id,
        **defaults,
        "revision_text": "text",
        "title": "Title",
    } | values


def serialize_record(
    row: dict, byte_order: str = "<", seconds: int | None = None
) -> bytes:
    def encode_string(value: str | bytes | None) -> bytes:
        if value is None:
            return b"\xff\xff\xff\xff"
        raw = value.encode() if isinstance(value, str) else value
        return struct.pack(f"{byte_order}I", len(raw)) + raw

    parent_id = -1 if row["parent_id"] is None else row["parent_id"]
    seconds = (
        (row["ts"] - EPOCH) // timedelta(seconds=1) if seconds is None else seconds
    )
    return b"".join(
        [
            b"\xdd"
            + struct.pack(f"{byte_order}q", row["page_id"])
            + encode_string(row["title"]),
            struct.pack(f"{byte_order}3q", row["revision_id"], parent_id, seconds),
            encode_string(row["sha1"])
            + encode_string(row["revision_text"])
            + bytes([row["is_redirect"]]),
        ]
    )


def build_block_file(payload: bytes, byte_order: str = "<") -> bytes:
    compressed = zlib.compress(payload)
    return b"\x94\x23" + struct.pack(f"{byte_order}I", len(compressed)) + compressed


def serialize_block(rows: Iterable[dict], byte_order: str = "<") -> bytes:
    return build_block_file(
        b"\xfe" + b"".join(serialize_record(row, byte_order) for row in rows) + b"\xd0",
        byte_order,
    )


def build_log_line(ts: datetime, total_pages: int, queue_length: int = 0) -> str:
    payload = (
        f'"pages_ps":1.5,"tot_ps":2.5,"total_pages":{total_pages},'
        f'"cycle_pages":3,"queue_length":{queue_length}'
    )
    return f"[{ts.isoformat(timespec='milliseconds')}Z] {{{payload}}}"


def build_run_log(
    run_id: int, page_deltas: Iterable[int], queue_length: int = 0
) -> list[dict]:
    """Build log rows whose page total starts at 0 and grows by the next delta every 500 ms."""
    lines, total = [], 0
    for index, delta in enumerate([0, *page_deltas]):
        total += delta
        line = build_log_line(
            NOON + timedelta(milliseconds=500 * index), total, queue_length
        )
        lines.append({"run_id": run_id, "line_no": index + 1, "line": line})
    return lines
