"""Row-by-row reference parsers in pure Python that share no code with the library."""

import bz2
import io
import json
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

WHITESPACE = " \t\r\n"


def integer(text: str) -> int | None:
    is_valid = (
        re.fullmatch(r"[+-]?[0-9]+", text.strip(WHITESPACE))
        and -(2**63) <= int(text) < 2**63
    )
    return int(text) if is_valid else None


def boolean(text: str) -> bool | None:
    return {"true": True, "yes": True, "false": False, "no": False}.get(text.lower())


def utc_time(text: str) -> datetime | None:
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?"
    try:
        ts = (
            datetime.fromisoformat(text)
            if re.fullmatch(pattern, text, re.ASCII)
            else None
        )
    except ValueError:
        return None
    return ts.astimezone(UTC).replace(tzinfo=None) if ts and ts.tzinfo else ts


def parse_json_object(text: str | None) -> dict | None:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def is_int64(value: object) -> bool:
    return type(value) is int and -(2**63) <= value < 2**63


def parse_xml_tree(document: str | bytes) -> Element | None:
    parser = expat.ParserCreate()
    builder = TreeBuilder()
    parser.StartElementHandler, parser.EndElementHandler = builder.start, builder.end
    parser.CharacterDataHandler = builder.data
    try:
        parser.Parse(document, True)
    except expat.ExpatError:
        return None
    return builder.close()


PAGE_FIELD_PARSERS = {"title": str, "id": integer, "is_redirect": boolean}
REVISION_FIELD_PARSERS = {
    "id": integer,
    "parentid": integer,
    "timestamp": utc_time,
    "sha1": str,
    "text": str,
}
_PARSE_ERROR_CODES = {
    integer: "bad_integer",
    boolean: "bad_boolean",
    utc_time: "bad_timestamp",
}


def parse_declared_fields(element: Element, parsers: dict, errors: set[str]) -> dict:
    values = dict.fromkeys(parsers)
    for name, child in {
        child.tag: child for child in element if child.tag in parsers
    }.items():
        values[name] = parsers[name](child.text or "")
        if len(child):
            errors.add("nested_value")
        elif values[name] is None:
            errors.add(_PARSE_ERROR_CODES[parsers[name]])
    return values


@dataclass
class Page:
    place: dict
    element: Element | None
    fault: str | None = "malformed"
    values: dict = field(default_factory=dict)
    revisions: list[dict] = field(default_factory=list)

    def __post_init__(self) -> None:
        if self.element is None:
            return
        errors = set()
        self.values = parse_declared_fields(self.element, PAGE_FIELD_PARSERS, errors)
        self.revisions = [
            parse_declared_fields(r, REVISION_FIELD_PARSERS, errors)
            for r in self.named("revision")
        ]
        if len(self.revisions) == 1:
            required_values = (
                self.values["id"],
                self.revisions[0]["id"],
                self.revisions[0]["timestamp"],
            )
            errors |= {"missing_field"} if None in required_values else set()
        error_precedence = [
            "nested_value",
            *_PARSE_ERROR_CODES.values(),
            "missing_field",
        ]
        self.fault = next(
            (error for error in error_precedence if error in errors), None
        )

    def named(self, tag: str) -> list[Element]:
        return [child for child in self.element if child.tag == tag]

    @property
    def is_staged(self) -> bool:
        return self.fault is None and len(self.revisions) == 1

    @property
    def redirect_title(self) -> str | None:
        redirects = self.named("redirect")
        return redirects[-1].get("title") if redirects else None

    def raw_row(self, revision: dict) -> dict:
        return {
            "page_id": self.values["id"],
            "revision_id": revision.get("id"),
            "parent_id": revision.get("parentid"),
            "ts": revision.get("timestamp"),
            "sha1": revision.get("sha1"),
            "is_redirect": self.values["is_redirect"],
            "revision_text": revision.get("text"),
            "title": self.values["title"],
        }

    def flat_row(self, revision: dict | None = None) -> dict:
        row = self.raw_row(revision or self.revisions[0])
        return row | {
            "parent_id": None if row["parent_id"] == -1 else row["parent_id"],
            "ts": row["ts"].replace(microsecond=0),
            "is_redirect": bool(row["is_redirect"]),
        }


def parse_dump_pages(fragments: Iterable[dict]) -> list[Page]:
    """Parse the page fragments, ordered by dump file and sequence number."""
    return [
        Page(
            {"dump_file": row["dump_file"], "seq": row["seq"]},
            parse_xml_tree(row["xml"]),
        )
        for row in sorted(fragments, key=lambda row: (row["dump_file"], row["seq"]))
        if row["xml"].lstrip(WHITESPACE).startswith("<page>")
    ]


def parse_archive(archive: dict) -> tuple[dict, list[Page]]:
    """Return an archive's audit row and parsed pages."""
    name = archive["file_name"]
    content = archive["content"]
    audit = {
        "file_name": name,
        "file_bytes": len(content),
        "xml_bytes": None,
        "n_pages": None,
    }
    try:
        document = bz2.decompress(content or b"not compressed")
    except (OSError, ValueError):
        return audit | {"status": "bad_compression"}, []
    root, audit["xml_bytes"] = parse_xml_tree(document), len(document)
    if root is None:
        return audit | {"status": "malformed"}, []
    elements = [
        child for child in root if (root.tag, child.tag) == ("mediawiki", "page")
    ]
    pages = [
        Page({"file_name": name, "ordinal": n}, e)
        for n, e in enumerate(elements, start=1)
    ]
    return audit | {"status": "ok", "n_pages": len(pages)}, pages


def _parse_block_records(block: io.BytesIO, byte_order: str) -> Iterator[dict]:
    def read_exact(size: int) -> bytes:
        if len(data := block.read(size)) < size:
            raise ValueError("cut record")
        return data

    def read_int64() -> int:
        return int.from_bytes(read_exact(8), byte_order, signed=True)

    def read_string() -> str | None:
        size = int.from_bytes(read_exact(4), byte_order)
        return None if size == 2**32 - 1 else read_exact(size).decode()

    for marker in iter(lambda: block.read(1), b""):
        if marker == b"\xdd":
            row = {
                "page_id": read_int64(),
                "title": read_string(),
                "revision_id": read_int64(),
            }
            row["parent_id"] = None if (parent_id := read_int64()) == -1 else parent_id
            row["ts"] = datetime(1970, 1, 1) + timedelta(seconds=read_int64())
            yield row | {
                "sha1": read_string(),
                "revision_text": read_string(),
                "is_redirect": read_exact(1) == b"\1",
            }
        elif marker != b"\xd0":
            raise ValueError("wrong marker")


def parse_block(content: bytes) -> tuple[str, list[dict]]:
    """Decode a block and return its status and records."""
    if content[:2] != b"\x94\x23":
        return "bad_magic", []
    byte_orders = [
        o
        for o in ("little", "big")
        if int.from_bytes(content[2:6], o) == len(content) - 6
    ]
    if not byte_orders:
        return "bad_length", []
    try:
        block = io.BytesIO(zlib.decompress(content[6:]))
    except zlib.error:
        return "bad_stream", []
    if block.read(1) != b"\xfe":
        return "bad_block", []
    try:
        return "ok", list(_parse_block_records(block, byte_orders[0]))
    except (ValueError, OverflowError):
        return "bad_record", []


def parse_block_files(files: Iterable[dict]) -> list[tuple[dict, str, list[dict]]]:
    """Return (file key, status, records) for each block, ordered by folder and file name."""
    return [
        (
            {"folder": file["folder"], "file_name": file["file_name"]},
            *parse_block(file["content"]),
        )
        for file in sorted(files, key=lambda file: (file["folder"], file["file_name"]))
        if file["file_name"].endswith(".zwi")
    ]


def is_loadable(row: dict) -> bool:
    ids = (row[name] or 0 for name in ("page_id", "revision_id", "parent_id"))
    has_required_fields = None not in (row["page_id"], row["is_redirect"])
    return has_required_fields and all(-(2**31) <= n < 2**31 for n in ids)


def deduplicate_loadable_rows(ordered_rows: Iterable[dict]) -> list[dict]:
    rows_by_page_id = {}
    for row in filter(is_loadable, ordered_rows):
        rows_by_page_id.setdefault(row["page_id"], row)
    return list(rows_by_page_id.values())
