"""Parse XML fragments into typed pages, validate them and flatten them into rows.

Parsing, casting and routing are row-level JVM expressions, so they need no shuffle and work in
both batch and streaming queries.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from pagewright.functions import markup
from pagewright.functions.scalars import WHITESPACE, parse_as
from pagewright.operators.columns import with_columns_once
from pagewright.operators.flat_rows import normalize_fields
from pagewright.schemas import (
    BOOLEAN,
    FLAT_COLUMNS,
    HEADER_OR_TRAILER,
    LONG,
    PAGE_SCHEMA,
    PAGE_WITH_REDIRECT_SCHEMA,
    REJECTED,
    SKIPPED,
    STAGED,
    TIME,
)
from pagewright.session import built_once
from pagewright.sources.dumps import PAGE_START

MISSING_FIELD = "missing_field"

# Error code for an invalid value of each type, in order of precedence.
_PARSE_ERRORS_BY_TYPE = {
    LONG: "bad_integer",
    BOOLEAN: "bad_boolean",
    TIME: "bad_timestamp",
}

# Maps each flat column to the child element of a revision that it is read from.
REVISION_COLUMNS = {
    "revision_id": "id",
    "parent_id": "parentid",
    "ts": "timestamp",
    "sha1": "sha1",
    "revision_text": "text",
}


@dataclass(frozen=True)
class ConversionOptions:
    """Options for converting pages to flat rows.

    ``redirect_tags`` lets a ``<redirect>`` element mark a page as a redirect and adds
    ``redirect_title``; by default only ``<is_redirect>`` is used. ``latest_revision`` stages the
    latest revision of a multi-revision page; by default only single-revision pages are staged.
    """

    redirect_tags: bool = False
    latest_revision: bool = False


def is_page_fragment() -> Column:
    """Check whether the ``xml`` of a dump fragment is a page rather than a header or trailer."""
    return F.ltrim(F.col("xml"), F.lit(WHITESPACE)).startswith(PAGE_START)


def page_markup() -> Column:
    """Return a page's ``xml`` without large text content, which does not affect its structure."""
    return markup.strip_large_element_text(F.col("xml"), "text")


def _parse_typed_value(raw: Column, dtype: DataType) -> Column:
    if isinstance(dtype, ArrayType):
        return F.coalesce(
            F.transform(raw, lambda item: _parse_typed_value(item, dtype.elementType)),
            F.array(),
        )
    if isinstance(dtype, StructType):
        fields = [
            _parse_typed_value(raw[field.name], field.dataType).alias(field.name)
            for field in dtype
        ]
        return F.when(raw.isNotNull(), F.struct(*fields))
    return parse_as(raw, dtype)


def _invalid_value_conditions(
    raw: Column, typed: Column, dtype: DataType, scalar_type: DataType
) -> list[Column]:
    """Return conditions that each detect a ``scalar_type`` value that is present but invalid."""
    if isinstance(dtype, ArrayType):

        def is_invalid(raw_item: Column, typed_item: Column) -> Column:
            return _any(
                _invalid_value_conditions(
                    raw_item, typed_item, dtype.elementType, scalar_type
                )
            )

        return [F.array_contains(F.zip_with(raw, typed, is_invalid), True)]
    if isinstance(dtype, StructType):
        per_field = (
            _invalid_value_conditions(
                raw[f.name], typed[f.name], f.dataType, scalar_type
            )
            for f in dtype
        )
        return [condition for conditions in per_field for condition in conditions]
    return [raw.isNotNull() & typed.isNull()] if dtype == scalar_type else []


def _any(conditions: Sequence[Column]) -> Column:
    return reduce(or_, conditions) if conditions else F.lit(False)


def _is_complete(revision: Column) -> Column:
    return revision["id"].isNotNull() & revision["timestamp"].isNotNull()


def _first_page_error(declared: StructType) -> Column:
    """Return a page's first error code, using the intermediate columns of :func:`_parsing_steps`."""
    raw_fields = F.col("_texts")
    page = F.col("_page")
    outline = F.col("_outline")
    is_complex = ~F.col("_plain")
    is_invalid_xml = ~markup.is_single_element(
        outline
    ) | markup.has_forbidden_characters(F.col("xml"))
    root = F.get(markup.children(outline), 0)

    error = F.when(
        markup.is_corrupt_record(raw_fields) | (is_complex & is_invalid_xml),
        "malformed",
    )
    error = error.when(
        is_complex & markup.has_nested_value(root, declared), "nested_value"
    )
    for scalar_type, code in _PARSE_ERRORS_BY_TYPE.items():
        error = error.when(
            _any(_invalid_value_conditions(raw_fields, page, declared, scalar_type)),
            code,
        )
    if {"id", "revision"} <= set(declared.names):
        has_required = page["id"].isNotNull() & _is_complete(F.get(page["revision"], 0))
        error = error.when(
            (F.array_size(page["revision"]) == 1) & ~has_required, MISSING_FIELD
        )
    return error


@built_once
def _parsing_steps(declared: StructType) -> list[dict[str, Column]]:
    """Return the intermediate columns of each parsing step, followed by the output columns."""
    xml = F.col("xml")
    stripped_xml = F.col("_markup")
    is_simple = F.col("_plain")
    masked_xml = F.when(is_simple, xml).when(
        ~is_simple, markup.mask_case_variants(xml, declared)
    )
    return [
        {"_markup": page_markup()},
        {
            "_plain": F.when(
                F.col("is_page"), markup.is_simple_xml(stripped_xml, "page", declared)
            )
        },
        {
            "_texts": markup.parse_string_fields(masked_xml, declared),
            "_outline": F.when(
                ~is_simple,
                markup.parse_outline(stripped_xml, markup.schema_depth(declared) + 1),
            ),
        },
        {"_page": _parse_typed_value(F.col("_texts"), declared)},
        {"page": F.col("_page"), "fault": _first_page_error(declared)},
    ]


def parse_pages(
    fragments: DataFrame,
    declared: StructType = PAGE_SCHEMA,
    is_page: Column | None = None,
) -> DataFrame:
    """Parse the ``xml`` column, adding ``is_page``, the typed ``page`` and a ``fault`` error code.

    Only direct children in the ``declared`` schema are read; other subtrees are dropped, valid or
    not. Missing values become null, missing lists become empty, and repeated values resolve to the
    last occurrence. ``fault`` is the first applicable code of ``malformed``, ``nested_value``,
    ``bad_integer``, ``bad_boolean``, ``bad_timestamp`` and ``missing_field`` (a single-revision
    page lacking a page id, revision id or timestamp). Non-page rows get a null ``page`` and
    ``fault``.
    """
    *steps, results = _parsing_steps(declared)
    flagged = fragments.withColumn(
        "is_page", is_page_fragment() if is_page is None else is_page
    )
    parsed = with_columns_once(reduce(DataFrame.withColumns, steps, flagged), **results)
    return parsed.select(*fragments.columns, "is_page", "page", "fault")


def flat_row(page: Column, revision: Column) -> dict[str, Column]:
    """Flatten a page and one of its revisions into ordered columns, without normalizing them."""
    values = {name: revision[child] for name, child in REVISION_COLUMNS.items()}
    values |= {
        "page_id": page["id"],
        "title": page["title"],
        "is_redirect": page["is_redirect"],
    }
    return {name: values[name] for name in FLAT_COLUMNS}


def _only_revision(page: Column) -> Column:
    return F.when(F.array_size(page["revision"]) == 1, F.get(page["revision"], 0))


def _latest_revision(page: Column) -> Column:
    """Return the latest complete revision, breaking ties by highest id, then last position."""

    def build_sort_key(revision: Column, index: Column) -> Column:
        sort_key = F.struct(revision["timestamp"], revision["id"], index.alias("index"))
        return F.when(_is_complete(revision), sort_key)

    latest_index = F.array_max(F.transform(page["revision"], build_sort_key))["index"]
    return F.when(page["id"].isNotNull(), F.get(page["revision"], latest_index))


@built_once
def _routing_steps(rules: ConversionOptions) -> tuple[Column, list[Column]]:
    """Return the revision to stage and the output columns, which read it from ``_revision``."""
    select_revision = _latest_revision if rules.latest_revision else _only_revision
    page = F.col("page")
    revision = F.col("_revision")
    error = F.col("fault")
    n_revisions = F.array_size(page["revision"])

    outcome = (
        F.when(~F.col("is_page"), HEADER_OR_TRAILER)
        .when(error.isNotNull(), REJECTED)
        .when(revision.isNull(), SKIPPED)
        .otherwise(STAGED)
    )
    skip_reason = F.when(n_revisions == 0, "no_revision").otherwise(
        "incomplete_history" if rules.latest_revision else "multi_revision"
    )
    flat_cols = flat_row(page, revision)
    metadata_cols = {
        "revision_count": n_revisions,
        "text_bytes": F.octet_length(revision["text"]),
        "reason": F.coalesce(error, F.when(outcome == SKIPPED, skip_reason)),
        "xml": F.when(outcome.isin(REJECTED, HEADER_OR_TRAILER), F.col("xml")),
        "outcome": outcome,
    }
    if rules.redirect_tags:
        flat_cols["is_redirect"] = page["is_redirect"] | page["redirect"].isNotNull()
        metadata_cols["redirect_title"] = page["redirect"]["@title"]

    columns = [
        column.alias(name) for name, column in (flat_cols | metadata_cols).items()
    ]
    return F.when(error.isNull(), select_revision(page)), columns


def route_pages(
    fragments: DataFrame,
    position_cols: Sequence[str],
    rules: ConversionOptions = ConversionOptions(),
    is_page: Column | None = None,
) -> DataFrame:
    """Assign each fragment an ``outcome`` and populate the columns for that outcome.

    Staged pages get their flat row. Skipped pages keep their id, title and ``revision_count``, and
    rejected pages keep their raw ``xml``; both get a ``reason``. Headers and trailers keep their
    ``xml``. ``position_cols`` come first in the output, and any other input columns come last.
    """
    schema = PAGE_WITH_REDIRECT_SCHEMA if rules.redirect_tags else PAGE_SCHEMA
    revision, columns = _routing_steps(rules)
    passthrough_cols = [
        name for name in fragments.columns if name not in (*position_cols, "xml")
    ]
    parsed = parse_pages(fragments, schema, is_page).withColumn("_revision", revision)
    return normalize_fields(parsed.select(*position_cols, *columns, *passthrough_cols))
