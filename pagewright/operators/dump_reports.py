"""Reports on a dump's fragments that show what a conversion stages, skips and rejects."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagewright.functions import markup
from pagewright.functions.scalars import WHITESPACE
from pagewright.operators.columns import with_columns_once
from pagewright.operators.ordered import Ordering, row_number
from pagewright.operators.pages import (
    MISSING_FIELD,
    REVISION_COLUMNS,
    is_page_fragment,
    page_markup,
    parse_pages,
)
from pagewright.schemas import (
    HEADER_OR_TRAILER,
    PAGE_SCHEMA,
    REJECTED,
    REVISION_SCHEMA,
    SKIPPED,
    STAGED,
)
from pagewright.sources.dumps import DUMP_END, DUMP_START

DUMP_POSITION_COLUMNS = ("dump_file", "seq")


def _with_ordinals(pages: DataFrame) -> DataFrame:
    return Ordering.by_position(*DUMP_POSITION_COLUMNS).scan(
        pages, ordinal=row_number()
    )


def parse_nested_pages(fragments: DataFrame) -> DataFrame:
    """Return one typed record per page with valid values, with ``revisions`` in document order.

    Values are not normalized, and a page may lack fields that a flat row requires.
    """
    fault = F.col("fault")
    return (
        parse_pages(fragments)
        .where(F.col("is_page") & (fault.isNull() | (fault == MISSING_FIELD)))
        .select(
            *DUMP_POSITION_COLUMNS,
            F.col("page.id").alias("page_id"),
            "page.title",
            "page.is_redirect",
            F.col("page.revision").alias("revisions"),
        )
    )


def filter_single_revision_pages(pages: DataFrame) -> DataFrame:
    """Return the nested pages that have exactly one revision."""
    return pages.where(F.array_size("revisions") == 1)


def page_revisions(pages: DataFrame) -> DataFrame:
    """Explode pages to one row per revision, numbered from 1. A page with none gets position 0."""
    exploded = pages.withColumn("revision_count", F.array_size("revisions")).select(
        "*", F.posexplode_outer("revisions").alias("index", "revision")
    )
    return exploded.select(
        *DUMP_POSITION_COLUMNS,
        F.coalesce(F.col("index") + 1, F.lit(0)).alias("position"),
        "revision_count",
        "page_id",
        "title",
        "is_redirect",
        *(
            F.col("revision")[child].alias(name)
            for name, child in REVISION_COLUMNS.items()
        ),
    )


def project_pages(fragments: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse only the given top-level ``fields`` of each page, ignoring errors in other fields."""
    parsed = parse_pages(fragments, StructType([PAGE_SCHEMA[name] for name in fields]))
    is_valid = F.col("fault").isNull() | (F.col("fault") == MISSING_FIELD)
    return parsed.where(F.col("is_page") & is_valid).select(
        *DUMP_POSITION_COLUMNS, "page.*"
    )


def number_pages(fragments: DataFrame) -> DataFrame:
    """Number each file's pages from 1, including invalid ones, and label them like ``[000042]``."""
    numbered = _with_ordinals(
        fragments.where(is_page_fragment()).select(*DUMP_POSITION_COLUMNS)
    )
    return numbered.withColumn("label", F.format_string("[%06d]", "ordinal"))


def list_skipped_pages(routed: DataFrame) -> DataFrame:
    """Return the skipped pages from routed fragments, with their ordinals and skip reasons."""
    details = F.struct("page_id", "title", "revision_count", "reason")
    pages = routed.where(F.col("outcome") != HEADER_OR_TRAILER).select(
        *DUMP_POSITION_COLUMNS,
        F.when(F.col("outcome") == SKIPPED, details).alias("skipped"),
    )
    skipped = _with_ordinals(pages).where(F.col("skipped").isNotNull())
    return skipped.select("dump_file", "ordinal", "skipped.*")


def summarize_files(routed: DataFrame) -> DataFrame:
    """Count each dump file's pages by outcome and report whether it has a header and trailer."""
    outcome = F.col("outcome")
    reason = F.col("reason")
    seq = F.col("seq")
    text = F.btrim(F.col("xml"), F.lit(WHITESPACE))
    has_header = F.min(seq) == F.min(F.when(text.startswith(DUMP_START), seq))
    has_trailer = F.max(seq) == F.max(F.when(text.endswith(DUMP_END), seq))
    return routed.groupBy("dump_file").agg(
        F.count_if(outcome != HEADER_OR_TRAILER).alias("n_pages"),
        F.count_if(outcome == STAGED).alias("staged"),
        F.count_if(reason == "no_revision").alias("no_revision"),
        F.count_if(reason == "multi_revision").alias("multi_revision"),
        F.count_if(outcome == REJECTED).alias("rejected"),
        F.coalesce(F.sum("text_bytes"), F.lit(0)).alias("text_bytes"),
        F.coalesce(has_header & has_trailer, F.lit(False)).alias("complete"),
        *([F.max("damage").alias("damage")] if "damage" in routed.columns else []),
    )


def _undeclared_elements(nodes: Column, parent: str, schema: StructType) -> Column:
    names = F.filter(
        F.transform(nodes, markup.name_of), lambda name: ~name.isin(schema.names)
    )
    return F.transform(
        names,
        lambda name: F.struct(F.lit(parent).alias("parent"), name.alias("element")),
    )


def _count_page_outlines(fragments: DataFrame) -> DataFrame:
    """Return each ``outline`` of the well-formed pages, with the number of ``pages`` sharing it.

    Pages vary far more in text than in tag structure, so few outlines need to be parsed.
    """
    tags, outline = F.col("tags"), F.col("outline")
    is_malformed = markup.is_corrupt_record(
        markup.parse_string_fields(F.col("xml"), StructType([PAGE_SCHEMA["id"]]))
    )
    structure = F.when(
        markup.is_simple_xml(tags, "page", PAGE_SCHEMA),
        markup.strip_attributes_and_text(tags),
    ).otherwise(tags)
    structure_counts = (
        with_columns_once(fragments.where(is_page_fragment()), broken=is_malformed)
        .where(~F.col("broken"))
        .select(page_markup().alias("tags"))
        .groupBy(structure.alias("tags"))
        .agg(F.count("*").alias("pages"))
    )
    with_outlines = with_columns_once(
        structure_counts,
        outline=markup.parse_outline(tags, markup.schema_depth(PAGE_SCHEMA)),
        forbidden=markup.has_forbidden_characters(tags),
    )
    return with_outlines.where(markup.is_single_element(outline) & ~F.col("forbidden"))


def count_ignored_elements(fragments: DataFrame) -> DataFrame:
    """Count the direct children of well-formed pages and revisions that are not in the schema."""
    page = F.get(markup.children(F.col("outline")), 0)
    revisions = markup.children(page, "revision")
    revision_children = F.flatten(
        F.transform(revisions, lambda node: markup.children(node))
    )
    ignored = F.concat(
        _undeclared_elements(markup.children(page), "page", PAGE_SCHEMA),
        _undeclared_elements(revision_children, "revision", REVISION_SCHEMA),
    )

    # In a page's sorted array, an element is a first occurrence if it differs from the previous one.
    def mark_first_occurrence(element: Column, index: Column) -> Column:
        return element.withField(
            "first", ~element.eqNullSafe(F.get("ignored", index - 1))
        )

    return (
        _count_page_outlines(fragments)
        .select("pages", F.sort_array(ignored).alias("ignored"))
        .select("pages", F.inline(F.transform("ignored", mark_first_occurrence)))
        .groupBy("parent", "element")
        .agg(
            F.sum("pages").alias("occurrences"),
            F.sum(F.when(F.col("first"), F.col("pages"))).alias("n_pages"),
        )
    )
