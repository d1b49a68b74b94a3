"""Recover pages from malformed or truncated dump files."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewright import storage
from pagewright.sources.text import read_records

PAGE_START = "<page>"
PAGE_END = "</page>"
DUMP_START = "<mediawiki"
DUMP_END = "</mediawiki>"

_HEADER_PATTERN = rf"\A\s*+(?:\z|(?s:<[?!].*?)?{DUMP_START}\b|<siteinfo\b)"
_PROLOG_PATTERN = rf"(?s)\A\s*+<[?!].*?(?={DUMP_START}\b)"

# Content that follows a page but is not part of it: the trailer or any non-closing tag.
_AFTER_PAGE_PATTERN = rf"\A\s*+(?:{DUMP_END}|<[^/])"

# Markup that may cause this reader to miss a page or detect a false page boundary.
_SPECIAL_MARKUP_PATTERN = r"<(?:[!?]|page[\s/])"


def _placeholder_fragments(records_df: DataFrame) -> DataFrame:
    """Return an empty fragment without ``seq`` for each input file.

    An empty file, or a ``.bz2`` file with no bzip2 block, yields neither a record nor an error.
    The placeholder ensures it is reported as incomplete instead of being silently dropped.
    """
    files = pa.table(
        {"dump_file": pa.array(storage.input_files(records_df), pa.string())}
    )
    return records_df.sparkSession.createDataFrame(files).withColumn("xml", F.lit(""))


def read_dump_fragments(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read ``.xml`` or ``.xml.bz2`` dumps as ``(dump_file, seq, xml)``: header, pages and trailer.

    Spark's XML source reads each file in one task. The text source can split even a single bzip2
    stream at block boundaries, so it is used instead, with ``<page>`` as the delimiter. Splitting
    on the opening tag preserves each page's closing tag, so a truncated page stays malformed.

    A malformed page does not affect other pages, and a corrupt bzip2 stream is read up to the
    error. This relies on guarantees from dump writers: page tags have no attributes and are direct
    children of the root, and text is escaped. Fragments that may violate these have ``damage`` set
    to ``unusual_markup``. :mod:`pagewright.sources.split_dumps` needs no such guarantees.
    """
    record = F.col("value")
    tail = F.substring_index(record, PAGE_END, -1)
    has_end_tag = F.octet_length(tail) < F.octet_length(record)
    is_header = ~has_end_tag & record.rlike(_HEADER_PATTERN)
    restored_xml = F.when(
        is_header, F.regexp_replace(record, _PROLOG_PATTERN, "")
    ).otherwise(F.concat(F.lit(PAGE_START), record))
    records_df = read_records(spark, paths, PAGE_START, ignoreCorruptFiles="true")
    records_df = records_df.withColumn("value", restored_xml)

    page_and_tail = F.array(F.left(record, F.length(record) - F.length(tail)), tail)
    pieces = F.when(
        has_end_tag & tail.rlike(_AFTER_PAGE_PATTERN), page_and_tail
    ).otherwise(F.array(record))
    exploded_df = records_df.select(
        "path", "position", F.posexplode(pieces).alias("piece", "xml")
    )
    fragments_df = exploded_df.select(
        F.col("path").alias("dump_file"),
        (F.col("position") + F.col("piece")).alias("seq"),
        "xml",
    )
    fragments_df = fragments_df.withColumn(
        "damage",
        F.when(exploded_df.xml.rlike(_SPECIAL_MARKUP_PATTERN), "unusual_markup"),
    )
    return fragments_df.unionByName(
        _placeholder_fragments(records_df), allowMissingColumns=True
    )
