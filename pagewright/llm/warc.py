"""Write and read web archives (WARC 1.1), and make them splittable.

An archive compressed as a single gzip stream can only be read sequentially, by one task. The
normaliser decompresses such a file once, rewrites each record as a separate gzip member and stores
the members' offsets in a sidecar index. Any record can then be fetched with one read, and many
tasks can read a file in parallel.

Files are streamed: a task holds one record in memory at a time. Each job writes to a new folder.
"""

import gzip
import hashlib
import json
import zlib
from collections.abc import Iterator
from itertools import accumulate, groupby, tee
from typing import BinaryIO

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewright import storage
from pagewright.operators.columns import with_columns_once
from pagewright.operators.joins import join_sparse, materialize_with_size
from pagewright.tasks import create_file, map_rows, open_file

MIN_REVISIT_BYTES = 1_000
ARCHIVE_BYTES = 2**30
INDEX_SUFFIX = ".index.jsonl"

# Constants defined by the WARC format.
_LINE_END = "\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_MAX_HEADER_BYTES = 2**24
_SPLIT_BYTES = 4 * 2**20
_INDEX_SCHEMA = "file string, offset long, length long, record_type string, record_id string, url string"


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Serialise a header block to bytes, omitting fields with a null value."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws(_LINE_END, F.lit(first_line), *lines, F.lit(_LINE_END)).cast(
        "binary"
    )


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID, so a revisit record can derive its response's id without a lookup."""
    hex_digest = F.md5(F.concat_ws(" ", page_id_col, "digest"))
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _target_uri() -> Column:
    url = F.coalesce(
        F.nullif("url", F.lit("")), F.concat_ws(":", F.lit("urn:page"), "page_id")
    )
    for character in " \t\r\n":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return url


def page_records(
    pages: DataFrame, capture_time: str, min_revisit_bytes: int = MIN_REVISIT_BYTES
) -> DataFrame:
    """Serialise each ``page_id, url, html`` row as a WARC record, returning ``page_id, record``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the largest ``page_id`` gets the
    response record and the others get revisit records. Duplicate rows produce identical records,
    and a null id sorts lowest. Null HTML becomes an empty payload and a missing URL becomes
    ``urn:page:<id>``. ``capture_time`` is the ISO 8601 timestamp for all records. Page ids and the
    payload length are stored in extension fields.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    pages = with_columns_once(pages, digest=F.sha1("payload"), size=F.length("payload"))
    originals = (
        pages.where(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.when(F.count("*") > 1, F.max("page_id")).alias("original"))
        .dropna()
    )
    pages = join_sparse(
        pages,
        *materialize_with_size(originals),
        ["digest"],
        "left",
        spread_by=["page_id"],
    )

    is_revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(
        F.col("page_id")
    )
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": pages.size,
    }
    http_header = _build_header("HTTP/1.1 200 OK", http_fields)
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": F.lit(capture_time),
        "WARC-Target-URI": _target_uri(),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("original")),
        "Page-ID": F.col("page_id"),
        "Refers-To-Page-ID": F.when(is_revisit, F.col("original")),
        "Payload-Length": F.col("size"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header) + F.length(body),
    }
    record = F.concat(
        _build_header("WARC/1.1", warc_fields), http_header, body, F.lit(_BLANK_LINE)
    )
    return pages.select("page_id", record.alias("record"))


def write_monolithic(
    records: DataFrame,
    folder: str,
    archive_bytes: int = ARCHIVE_BYTES,
    compression_level: int = 1,
) -> DataFrame:
    """Write ``record`` bytes to single-stream gzip archives and return ``path, n_records``."""
    folder = storage.create_folder(records.sparkSession, folder)

    def write_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        record_iter, sizing_iter = tee(row["record"] for row in rows)
        with_offsets = zip(record_iter, accumulate(map(len, sizing_iter), initial=0))
        for file_index, file_records in groupby(
            with_offsets, lambda entry: entry[1] // archive_bytes
        ):
            path = f"{folder}/pages-{TaskContext.get().partitionId():05d}-{file_index:03d}.warc.gz"
            with (
                create_file(path) as file,
                gzip.GzipFile("", "wb", compression_level, file, 0) as stream,
            ):
                n_records = 0
                for record, _ in file_records:
                    stream.write(record)
                    n_records += 1
            yield path, n_records

    # Sort so that a retried task writes the same records to the same files.
    sorted_records = records.sortWithinPartitions("page_id", F.length("record")).select(
        "record"
    )
    return storage.materialize(
        map_rows(sorted_records, write_partition, "path string, n_records long")
    )


def _fields(header: bytes) -> dict[str, str]:
    """Parse a header block into a dict keyed by lowercase field name."""
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    parts = (line.partition(":") for line in unfolded.split(_LINE_END)[1:] if line)
    return {name.strip().lower(): value.strip(" \t") for name, _, value in parts}


def _stream_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and bytes from a decompressed archive. Raise if corrupt."""
    while header := bytearray(stream.readline(_MAX_HEADER_BYTES)):
        if header.isspace():
            continue
        if not header.startswith(b"WARC/"):
            raise ValueError("a record does not begin with WARC/")
        while not header.endswith(_BLANK_LINE):
            if not (line := stream.readline(_MAX_HEADER_BYTES - len(header))):
                raise ValueError("a record's header does not end")
            header += line
        fields = _fields(header)
        length = fields.get("content-length", "")
        if not length.isdecimal() or int(length) >= 2**31:
            raise ValueError("a record has no usable Content-Length")
        body = stream.read(int(length) + len(_BLANK_LINE))
        if body[int(length) :] != _BLANK_LINE:
            raise ValueError("a record does not end where its Content-Length says")
        yield fields, bytes(header) + body


def _normalise_file(source: str, folder: str, compression_level: int) -> tuple:
    stem = (
        source.rpartition("/")[2].removesuffix(".gz").removesuffix(".warc").lstrip("._")
    )
    filename = f"{stem}-{hashlib.sha1(source.encode()).hexdigest()[:16]}.warc.gz"
    path = f"{folder}/{filename}"
    offset = 0
    n_records = 0
    error_message = None
    with (
        open_file(source) as source_file,
        create_file(path + INDEX_SUFFIX) as index,
        create_file(path) as archive,
    ):
        try:
            for fields, record in _stream_records(
                gzip.GzipFile(fileobj=source_file, mode="rb")
            ):
                member = gzip.compress(record, compression_level, mtime=0)
                entry = {
                    "file": filename,
                    "offset": offset,
                    "length": len(member),
                    "record_type": fields.get("warc-type"),
                    "record_id": fields.get("warc-record-id"),
                    "url": fields.get("warc-target-uri"),
                }
                archive.write(member)
                index.write(f"{json.dumps(entry)}\n".encode())
                offset, n_records = offset + len(member), n_records + 1
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            error_message = str(error)
    return source, path, n_records, error_message


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path`` of every ``.warc.gz`` file at or below ``path``."""
    reader = spark.read.options(pathGlobFilter="*.warc.gz", recursiveFileLookup="true")
    return reader.format("binaryFile").load(path).select("path")


def normalise_archives(
    archives: DataFrame, folder: str, compression_level: int = 6
) -> DataFrame:
    """Rewrite the files in the ``path`` column with one gzip member per record, and index them.

    Returns ``source, path, n_records, damage``. Record bytes are unchanged. For a corrupt file, the
    records before the error are kept, the error is reported in ``damage`` and other files are
    unaffected.
    """
    folder = storage.create_folder(archives.sparkSession, folder)
    sources = archives.select("path").dropna().distinct()
    sources, metrics = storage.materialize_observed(sources, n=F.count("*"))
    return storage.materialize(
        map_rows(
            sources.repartitionByRange(max(1, metrics["n"]), "path"),
            lambda rows: (
                _normalise_file(row["path"], folder, compression_level) for row in rows
            ),
            "source string, path string, n_records long, damage string",
        )
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``path, offset, length, record_type, record_id, url`` for a folder of normalised archives."""
    reader = spark.read.schema(_INDEX_SCHEMA).options(
        pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )
    path = F.concat(F.lit(f"{storage.qualify_path(spark, folder)}/"), "file")
    return reader.json(folder).select(path.alias("path"), "*").drop("file")


def _fetch_records(entries: Iterator[dict]) -> Iterator[tuple]:
    for path, members in groupby(entries, lambda entry: entry["path"]):
        with open_file(path) as archive:
            for member in members:
                record = gzip.decompress(
                    archive.read_at(member["length"], member["offset"])
                )
                header, _, content = record.removesuffix(_BLANK_LINE).partition(
                    _BLANK_LINE
                )
                fields = _fields(header)
                if fields.get("content-type", "").startswith("application/http"):
                    content = content.partition(_BLANK_LINE)[2]
                yield path, member["offset"], list(fields.items()), content


def read_records(index: DataFrame) -> DataFrame:
    """Read ``path, offset, fields, payload`` for any subset of the rows from :func:`read_index`.

    ``fields`` maps lowercase header names to values. ``payload`` excludes the HTTP header, if there
    is one. Each file is distributed across tasks in splits of a few megabytes.
    """
    split_id = F.floor(F.col("offset") / _SPLIT_BYTES)
    entries = index.select("path", "offset", "length").repartition("path", split_id)
    schema = "path string, offset long, fields map<string, string>, payload binary"
    return map_rows(
        entries.sortWithinPartitions("path", "offset"), _fetch_records, schema
    )
