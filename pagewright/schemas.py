"""Schemas for pages, flat rows and metrics."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIME = TimestampNTZType()


def struct_of(*parts: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``parts`` followed by the named ``fields``."""
    base_fields = [field for schema in parts for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


# XML dump schemas. Field names match element names, and "@" marks an attribute.
REVISION_SCHEMA = struct_of(
    id=LONG, parentid=LONG, timestamp=TIME, sha1=STRING, text=STRING
)
PAGE_SCHEMA = struct_of(
    title=STRING, id=LONG, is_redirect=BOOLEAN, revision=ArrayType(REVISION_SCHEMA)
)
PAGE_WITH_REDIRECT_SCHEMA = struct_of(
    PAGE_SCHEMA, redirect=struct_of(**{"@title": STRING})
)

# Schema of a JSON page record.
PAGE_RECORD_SCHEMA = struct_of(
    title=STRING, id=LONG, is_redirect=BOOLEAN, revisions=ArrayType(REVISION_SCHEMA)
)

# A page and one revision, flattened into a single row for staging and loading.
FLAT_ROW_SCHEMA = struct_of(
    page_id=LONG,
    revision_id=LONG,
    parent_id=LONG,
    ts=TIME,
    sha1=STRING,
    is_redirect=BOOLEAN,
    revision_text=STRING,
    title=STRING,
)
FLAT_COLUMNS = tuple(FLAT_ROW_SCHEMA.names)
ID_COLUMNS = ("page_id", "revision_id", "parent_id")
STRING_COLUMNS = ("sha1", "revision_text", "title")

# Conversion outcomes for pages and for a dump's header or trailer.
STAGED = "staged"
SKIPPED = "skipped"
REJECTED = "rejected"
HEADER_OR_TRAILER = "frame"

# Conversion outcomes for files that are accepted or rejected as a whole.
VALID_FILE = "sound_file"
CORRUPT_FILE = "damaged_file"

# Change types for target table rows.
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"

# Sentinel parent id for a revision with no parent.
NO_PARENT = -1

# The target table declares its ids as 32-bit integers.
MIN_TARGET_ID = -(2**31)
MAX_TARGET_ID = 2**31 - 1

# Default number of database connections per load.
DEFAULT_WORKERS = 2

# Each load event tracks one batch of rows from enqueue to write.
LOAD_EVENT_SCHEMA = struct_of(
    event_id=LONG,
    run_id=LONG,
    worker=INT,
    enqueued_ts=TIME,
    taken_ts=TIME,
    done_ts=TIME,
    n_rows=LONG,
    n_bytes=LONG,
)

# Interval between a load's throughput reports.
REPORT_INTERVAL_MS = 500

# The JSON payload of a metrics log line, with fields in serialization order.
METRICS_SCHEMA = struct_of(
    pages_ps=DOUBLE,
    tot_ps=DOUBLE,
    total_pages=LONG,
    cycle_pages=LONG,
    queue_length=LONG,
)
