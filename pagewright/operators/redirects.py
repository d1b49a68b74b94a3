"""Resolve a dump's redirects to their final targets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewright import storage
from pagewright.operators.chains import traverse_links
from pagewright.operators.dump_reports import DUMP_POSITION_COLUMNS
from pagewright.operators.joins import broadcast_or_salted_join, size_aggregates
from pagewright.operators.pages import parse_pages
from pagewright.schemas import PAGE_WITH_REDIRECT_SCHEMA


def deduplicate_pages_by_title(fragments: DataFrame) -> DataFrame:
    """Return the ``page_id`` and any redirect ``target`` of the first valid page per title."""
    page = F.col("page")
    details = F.struct(
        page["id"].alias("page_id"), page["redirect"]["@title"].alias("target")
    )
    return (
        parse_pages(fragments, PAGE_WITH_REDIRECT_SCHEMA)
        .where(
            F.col("fault").isNull() & page["id"].isNotNull() & page["title"].isNotNull()
        )
        .groupBy(page["title"].alias("title"))
        .agg(F.min_by(details, F.struct(*DUMP_POSITION_COLUMNS)).alias("first"))
        .select("title", "first.*")
    )


def resolve_redirects(unique_pages: DataFrame) -> DataFrame:
    """Follow each redirect chain and classify it as ``resolved``, ``dangling`` or ``loop``."""
    pages, size = storage.materialize_observed(
        unique_pages, **size_aggregates(unique_pages)
    )
    chains = traverse_links(
        pages.dropna(subset="target").withColumnRenamed("title", "node")
    )
    articles = pages.where(F.col("target").isNull()).select(
        F.col("title").alias("target"), F.col("page_id").alias("final_page_id")
    )
    status = F.when(F.col("loops"), "loop").when(
        F.col("final_page_id").isNull(), "dangling"
    )
    return broadcast_or_salted_join(
        chains, articles, size, "target", ["node"], "left"
    ).select(
        F.col("node").alias("title"),
        "page_id",
        status.otherwise("resolved").alias("status"),
        F.col("target").alias("final_title"),
        "final_page_id",
        (F.col("hops") + 1).alias("hops"),
    )
