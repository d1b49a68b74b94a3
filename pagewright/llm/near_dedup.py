"""Near-duplicate detection with one-permutation MinHash, LSH banding and star-graph comparisons.

1. Documents with identical shingle sets are collapsed into one node.
2. In each bucket, every member is compared with one centre (a star), so the number of candidate
   pairs is linear in the bucket size. Every pair is verified against the full shingle sets.
3. A star misses members that are similar to each other but not to its centre. Nodes whose bucket
   still spans several components are therefore re-bucketed by their rarest shingles. This prefix
   filter (Xiao et al., 2008) loses no edges and splits up large groups that only share
   boilerplate. Star comparisons repeat until no bucket could merge two components.

Edges and components stay in DataFrames throughout. Shingles are compared by 64-bit hashes.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagewright import storage
from pagewright.llm.components import connected_components, relabel_components
from pagewright.llm.documents import (
    DOC_KEY,
    key_columns,
    map_column,
    text,
    exclude_documents,
)
from pagewright.llm.minhash import LshBanding, to_sorted_sets, set_digests, shingle_sets
from pagewright.llm.ragged import Ragged
from pagewright.operators.joins import (
    broadcast_if_small,
    find_hot_keys,
    join_lookup,
    broadcast_or_salted_join,
    join_sparse,
    materialize_with_size,
    salted_join,
)

# Stars per bucket grow fourfold with each pass, up to this cap. Passes repeat until convergence.
_MAX_STARS_PER_PASS = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their shingle sets have a Jaccard similarity of at least ``percent``."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError("shingle_words must be positive and percent from 1 to 100")

    def reached(self, overlap: Column, total_size: Column) -> Column:
        return 100 * overlap >= self.percent * (total_size - overlap)


def _unpack_shingles(packed: Ragged) -> Ragged:
    return Ragged(np.frombuffer(packed.values.tobytes(), np.int64), packed.offsets // 8)


def _compute_signatures(
    docs: DataFrame, similarity: SimilarityConfig, banding: LshBanding
) -> DataFrame:
    """Return each row's key, ``n_shingles``, ``buckets``, ``row`` id and shingle-set ``node``."""

    def compute_batch_signatures(texts: Ragged):
        sets = shingle_sets(texts, similarity.shingle_words)
        return {
            "n_shingles": sets.lengths,
            "digest": set_digests(sets).to_binary(),
            "buckets": banding.buckets(sets).to_lists(),
        }

    schema = "n_shingles long, digest binary, buckets array<long>"
    signatures = map_column(
        docs.select(*key_columns(), text()), "text", compute_batch_signatures, schema
    )
    id_columns = {"digest": F.base64("digest"), "row": F.monotonically_increasing_id()}
    signatures = storage.materialize(signatures.withColumns(id_columns))
    duplicate_sets = (
        signatures.where(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("row").alias("node"), F.count("*").alias("n"))
        .where(F.col("n") > 1)
    )
    joined = join_lookup(
        signatures, duplicate_sets.drop("n"), "digest", ["row"], "left"
    )
    return joined.withColumn("node", F.coalesce("node", "row"))


def _shingles_for_nodes(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``node, shingles`` for the given nodes only, with the hashes packed into bytes."""
    nodes, size = materialize_with_size(nodes.select(*DOC_KEY, "node"))
    texts = docs.select(F.struct(*key_columns()).alias("key"), text())
    node_keys = nodes.select(F.struct(*DOC_KEY).alias("key"), "node")
    texts = join_sparse(texts, node_keys, size, ["key"], "inner")
    return storage.materialize(
        map_column(
            texts.select("node", "text").distinct(),
            "text",
            lambda batch: {
                "shingles": shingle_sets(batch, similarity.shingle_words).to_binary()
            },
            "shingles binary",
        )
    )


def _filter_by_nodes(df: DataFrame, nodes: DataFrame) -> DataFrame:
    """Filter ``df``, which has one row per node, to the nodes present in ``nodes``."""
    nodes, size = materialize_with_size(nodes.select("node").distinct())
    return df.join(broadcast_if_small(nodes, **size), "node", "left_semi")


class _StarSearch:
    """Merges connected components by comparing nodes within each bucket.

    Operates on *members*: rows of ``bucket, node, n_shingles, most``, where ``most`` is an upper
    bound on the overlap of any match that must be found in that bucket.
    """

    def __init__(self, sets: DataFrame, similarity: SimilarityConfig) -> None:
        self._sets = sets
        self._similarity = similarity
        self._draws = count()
        self.labels, self._n_labels = materialize_with_size(
            sets.select("node", sets.node.alias("component"))
        )

    def open_members(self, members: DataFrame) -> DataFrame | None:
        """Return the members that could still merge two components, with their ``component``."""
        size = F.col("n_shingles")
        max_overlap = F.col("most")
        meets_threshold = self._similarity.reached
        members = members.select("bucket", "node", size, max_overlap)
        members = members.join(
            broadcast_if_small(self.labels, **self._n_labels), "node"
        )
        buckets = members.groupBy("bucket").agg(
            (F.min("component") < F.max("component")).alias("mixed"),
            # The smaller set of a matching pair could also match a set of its own size.
            F.min(F.when(meets_threshold(max_overlap, 2 * size), size)).alias(
                "smallest"
            ),
            # Estimate the largest component by sampling a random member, reseeded on each call.
            F.min_by("component", F.xxhash64("node", F.lit(next(self._draws)))).alias(
                "crowd"
            ),
        )
        buckets, buckets_size = materialize_with_size(
            buckets.where(F.col("mixed") & F.col("smallest").isNotNull())
        )
        if not buckets_size["n_rows"]:
            return None
        members = broadcast_or_salted_join(
            members, buckets, buckets_size, "bucket", ["node"]
        )
        return storage.materialize(
            members.where(meets_threshold(max_overlap, size + F.col("smallest")))
        )

    def draw_stars(self, members: DataFrame, per_bucket: int) -> DataFrame:
        """Compare centres with their buckets, merge matches and return the non-centre members."""
        centres, centres_size = materialize_with_size(
            self._centres(members, per_bucket)
        )
        centre_lookup = centres.select(
            "bucket",
            F.col("node").alias("centre"),
            F.struct("component", "n_shingles", "most").alias("hub"),
        )
        max_overlap = F.least("most", "hub.most")
        pairs = (
            broadcast_or_salted_join(
                members, centre_lookup, centres_size, "bucket", ["node"]
            )
            .where(F.col("component") != F.col("hub.component"))
            .where(
                self._similarity.reached(
                    max_overlap, F.col("n_shingles") + F.col("hub.n_shingles")
                )
            )
            .selectExpr("node", "centre", "component AS a", "hub.component AS b")
        )
        pairs, pairs_size = materialize_with_size(pairs.distinct())
        if pairs_size["n_rows"]:
            edges, edges_size = materialize_with_size(self._confirmed(pairs))
            if edges_size["n_rows"]:
                merged = connected_components(edges)
                self.labels = storage.materialize(
                    relabel_components(self.labels, merged)
                )
        processed_centres = broadcast_if_small(
            centres.select("bucket", "node"), **centres_size
        )
        return members.join(processed_centres, ["bucket", "node"], "left_anti")

    @staticmethod
    def _centres(members: DataFrame, per_bucket: int) -> DataFrame:
        """Select centres, preferring nodes outside the dominant component (they resolve a bucket),
        then nodes with the largest buckets (the most representative, and stable across bands).
        """
        bucket_counts = members.groupBy("bucket").agg(F.count("*").alias("fill"))
        members = join_lookup(members, bucket_counts, "bucket", ["node"])
        members = members.withColumn(
            "company", F.sum("fill").over(Window.partitionBy("node"))
        )
        priority_window = Window.partitionBy("bucket").orderBy(
            F.col("component") == F.col("crowd"), F.desc("company"), "node"
        )
        # Spark applies this limit in every task before the shuffle, so hot buckets cause no skew.
        ranked = members.withColumn("rank", F.row_number().over(priority_window))
        centres = ranked.where(F.col("rank") <= per_bucket)
        return centres.select("bucket", "node", "component", "n_shingles", "most")

    def _confirmed(self, pairs: DataFrame) -> DataFrame:
        """Return component edges ``a, b`` for pairs whose full sets meet the Jaccard threshold."""
        endpoints = pairs.select(F.explode(F.array("node", "centre")).alias("node"))
        sets = _filter_by_nodes(self._sets, endpoints)
        pairs_with_sets = pairs
        for join_key, salt_key in (("centre", "node"), ("node", "centre")):
            lookup = sets.toDF(join_key, f"of_{join_key}").hint("merge")
            pairs_with_sets = salted_join(
                pairs_with_sets,
                lookup,
                join_key,
                [salt_key],
                hot=find_hot_keys(pairs, join_key),
            )

        def count_overlap(packed: Ragged):
            shingles = _unpack_shingles(packed)
            return {
                "both_sizes": shingles.lengths,
                "overlap": shingles.lengths - to_sorted_sets(shingles).lengths,
            }

        concatenated = pairs_with_sets.select(
            "a", "b", F.concat("of_node", "of_centre").alias("both")
        )
        overlaps = map_column(
            concatenated, "both", count_overlap, "both_sizes long, overlap long"
        )
        is_similar = self._similarity.reached(F.col("overlap"), F.col("both_sizes"))
        return overlaps.where(is_similar).select("a", "b")

    def by_rare_shingles(self, members: DataFrame) -> DataFrame:
        """Re-bucket the nodes by prefix filtering, with one bucket per rare shingle.

        Under a global shingle order, two sets overlap by at most the length of either suffix from
        their first common shingle. Shingles unique to one component sort first and need no bucket.
        """
        sets = _filter_by_nodes(self._sets, members)
        sets = sets.join(broadcast_if_small(self.labels, **self._n_labels), "node")
        sets = sets.withColumn(
            "n_shingles", F.shiftright(F.octet_length("shingles"), 3)
        )
        unpacked = map_column(
            sets,
            "shingles",
            lambda packed: {"all": _unpack_shingles(packed).to_lists()},
            "all array<long>",
        )
        exploded = (
            storage.materialize(unpacked)
            .withColumn("bucket", F.explode("all"))
            .drop("all")
        )
        shared_shingles = (
            exploded.groupBy("bucket")
            .agg(
                F.when(F.min("component") < F.max("component"), F.count("*")).alias(
                    "holders"
                )
            )
            .dropna()
        )
        frequency_window = Window.partitionBy("node").orderBy(
            F.desc("holders"), "bucket"
        )
        ranked = join_lookup(
            exploded.drop("component"), shared_shingles, "bucket", ["node"]
        )
        ranked = ranked.withColumn(
            "most", F.row_number().over(frequency_window).cast("long")
        )
        size = F.col("n_shingles").cast("long")
        prefixes = ranked.where(100 * F.col("most") >= self._similarity.percent * size)
        return storage.materialize(prefixes.select("bucket", "node", size, "most"))


def _find_components(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``node, component`` for the nodes that share a bucket with another node."""
    members = nodes.select("node", "n_shingles", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        members.groupBy("bucket").count().where(F.col("count") > 1).select("bucket")
    )
    members = join_lookup(members, shared_buckets, "bucket", ["node"])
    members = storage.materialize(members.withColumn("most", F.col("n_shingles")))
    search = _StarSearch(
        _shingles_for_nodes(docs, _filter_by_nodes(nodes, members), similarity),
        similarity,
    )

    if (members := search.open_members(members)) is not None:
        members = search.open_members(search.draw_stars(members, per_bucket=1))
    if members is not None:
        members = search.open_members(search.by_rare_shingles(members))
    n_stars = 1
    while members is not None:
        n_stars = min(4 * n_stars, _MAX_STARS_PER_PASS)
        members = search.open_members(search.draw_stars(members, n_stars))
    return search.labels


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    banding: LshBanding = LshBanding(),
) -> DataFrame:
    """Return ``doc_id, text_hash, n_shingles, component_id, kept`` for every row.

    ``component_id`` is the smallest id in the connected component, and that document is ``kept``.
    Texts without words match nothing. Null ids sort last, and duplicate rows get the same result.
    The default ``banding`` suits similarity thresholds of 80 percent or more.
    """
    signatures = _compute_signatures(docs, similarity, banding)
    labels = _find_components(
        docs, signatures.where(F.col("node") == F.col("row")), similarity
    )
    rows = signatures.select(*DOC_KEY, "n_shingles", "row", "node")
    rows = join_lookup(rows, labels, "node", ["row"], "left")
    rows = storage.materialize(
        rows.withColumn("component", F.coalesce("component", "node"))
    )
    groups = rows.groupBy("component").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    rows = join_lookup(rows, groups.where(F.col("n") > 1), "component", ["row"], "left")
    component_id = F.coalesce("first", "doc_id")
    is_canonical = F.col("doc_id").eqNullSafe(component_id)
    return rows.select(
        *DOC_KEY,
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    banding: LshBanding = LshBanding(),
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`find_near_duplicates` group."""
    return exclude_documents(
        docs, find_near_duplicates(docs, similarity, banding).where(~F.col("kept"))
    )
