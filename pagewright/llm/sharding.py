"""Shard documents by balanced label propagation using only built-in DataFrame functions.

This follows Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs"
(2013). Linked documents start evenly distributed. Each then proposes a move to the shard with most
of its neighbours, and the highest-gain moves are applied under quotas that keep every shard within
its capacity. Unlinked documents skip the iterations and fill the remaining capacity at the end.

Only totals per shard and per shard pair are collected to the driver. Ranks are computed in segments
and joins on a neighbour are broadcast or salted, so no single task processes an entire shard or all
edges of a hub (high-degree node).
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagewright import storage
from pagewright.llm.documents import doc_id, text
from pagewright.operators.joins import (
    broadcast_if_small,
    join_lookup,
    broadcast_or_salted_join,
    materialize_with_size,
)
from pagewright.operators.ordered import Ordering, running_sum

BALANCE_MODES = ("rows", "bytes")

# Rows are ranked by a hash of their id, in 2 ** 12 segments per group.
_SEGMENT_BITS = 12
_FINGERPRINT_COLUMNS = ("doc_id", "size", "text_crc32")


def duplicate_text_edges(docs: DataFrame) -> DataFrame:
    """Return ``src, dst`` edges from each duplicate to the smallest id with the same text."""
    digests = storage.materialize(
        docs.select(doc_id(), F.sha2(text(), 256).alias("digest"))
    )
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("dst"), F.count("*").alias("n")
    )
    duplicate_groups = groups.where(F.col("n") > 1).drop("n")
    links = join_lookup(digests, duplicate_groups, "digest", ["doc_id"])
    return links.select(F.col("doc_id").alias("src"), "dst").where("src <> dst")


def _even_split(total: int, n_shards: int) -> list[int]:
    return [total // n_shards + (shard < total % n_shards) for shard in range(n_shards)]


def _with_cumulative_weight(
    df: DataFrame, keys: Sequence[str], weight: Column, sort_key: Column
) -> DataFrame:
    """Add ``reach``, the inclusive running weight per group, ordered by ``sort_key`` then hash."""
    hashed = df.withColumns(
        {
            "first": sort_key.cast("long"),
            "lot": F.xxhash64(*_FINGERPRINT_COLUMNS, *keys),
        }
    )
    segment = F.shiftleft("first", _SEGMENT_BITS) + F.shiftright(
        "lot", 64 - _SEGMENT_BITS
    )
    ordering = Ordering(keys or ["first"], ["first", "lot", "row"], segment)
    return ordering.scan(hashed, reach=running_sum(weight)).drop("first", "lot")


def _weight_midpoint() -> Column:
    """Return the group's cumulative weight at the midpoint of a ranked row."""
    return F.col("reach") - F.shiftright(F.col("weight") + 1, 1)


def _long_array_literal(values: Sequence[int]) -> Column:
    return F.from_json(F.lit(str(list(values))), "array<long>")


def _fill_shards(df: DataFrame, rooms: Sequence[int]) -> DataFrame:
    """Add ``shard``, filling the free capacities in ``rooms`` as closely as row weights allow."""
    ranked = _with_cumulative_weight(df, [], F.col("weight"), F.lit(0))
    boundaries = _long_array_literal(list(accumulate(rooms))[:-1])
    shard = F.size(
        F.filter(boundaries, lambda boundary: boundary <= _weight_midpoint())
    )
    return ranked.select(*df.columns, shard.alias("shard"))


def _remaining_capacities(assigned: DataFrame, capacities: Sequence[int]) -> list[int]:
    loads = dict(assigned.groupBy("shard").agg(F.sum("weight")).collect())
    return [capacity - loads.get(shard, 0) for shard, capacity in enumerate(capacities)]


def compute_move_quotas(
    demands: Mapping[tuple[int, int], int], rooms: Sequence[int]
) -> dict[tuple[int, int], int]:
    """Compute how much of the requested weight may move for each ``(source, target)`` shard pair.

    Demands in opposite directions are matched as swaps. The remaining demands share the target's
    free capacity in ``rooms``, smallest demand first.
    """
    quotas = {
        pair: min(weight, demands.get(pair[::-1], 0))
        for pair, weight in demands.items()
    }
    free_capacity = [max(0, capacity) for capacity in rooms]
    for unmet, pair in sorted(
        (demands[pair] - swapped, pair) for pair, swapped in quotas.items()
    ):
        extra_quota = min(unmet, free_capacity[pair[1]])
        quotas[pair] += extra_quota
        free_capacity[pair[1]] -= extra_quota
    return {pair: weight for pair, weight in quotas.items() if weight}


def _propose_moves(
    assigned: DataFrame, size: Mapping[str, int], edges: DataFrame
) -> DataFrame:
    """Return the rows that have more neighbours in another shard, with that shard as ``target``."""
    neighbour_shards = assigned.select(
        F.col("doc_id").alias("neighbour"), F.col("shard").alias("target")
    )
    votes = broadcast_or_salted_join(
        edges, neighbour_shards, size, "neighbour", ["doc_id"]
    )
    votes = votes.groupBy("doc_id", "target").agg(F.count("*").alias("votes"))
    current_shard_votes = F.max(
        F.when(F.col("target") == F.col("shard"), F.col("votes")).otherwise(0)
    )
    votes_by_doc = votes.join(broadcast_if_small(assigned, **size), "doc_id").groupBy(
        *assigned.columns
    )
    return votes_by_doc.agg(
        F.max_by("target", F.struct("votes", "target")).alias("target"),
        (F.max("votes") - current_shard_votes).alias("gain"),
        F.sum("votes").alias("degree"),
    ).where(F.col("gain") > 0)


def _drop_neighbour_swaps(
    proposals: DataFrame, size: Mapping[str, int], edges: DataFrame, hubs_wait: bool
) -> DataFrame:
    """Drop one move from each pair of neighbours that would only swap shards.

    The higher-degree node's move is dropped if ``hubs_wait``, otherwise the lower-degree node's.
    """

    def proposals_keyed_by(endpoint: str) -> DataFrame:
        rank = F.struct("degree", "doc_id").alias("rank")
        proposal = F.struct("shard", "target", rank).alias(f"of_{endpoint}")
        return proposals.select(F.col("doc_id").alias(endpoint), proposal)

    pairs = broadcast_or_salted_join(
        edges, proposals_keyed_by("doc_id"), size, "doc_id", ["neighbour"]
    )
    pairs = broadcast_or_salted_join(
        pairs, proposals_keyed_by("neighbour"), size, "neighbour", ["doc_id"]
    )
    node = F.col("of_doc_id")
    neighbour = F.col("of_neighbour")
    is_swap = (node["target"] == neighbour["shard"]) & (
        node["shard"] == neighbour["target"]
    )
    deferred = pairs.where(is_swap & ((node["rank"] > neighbour["rank"]) == hubs_wait))
    deferred = broadcast_if_small(deferred.select("doc_id").distinct(), **size)
    return storage.materialize(proposals.join(deferred, "doc_id", "left_anti"))


def _select_moves_within_quota(
    proposals: DataFrame, quotas: Mapping[tuple[int, int], int], n_shards: int
) -> DataFrame:
    """Return ``row, target`` for the moves that fit their quota, prioritising the highest gains."""
    quota_array = _long_array_literal(
        [
            quotas.get((shard, target), 0)
            for shard in range(n_shards)
            for target in range(n_shards)
        ]
    )
    ranked = _with_cumulative_weight(
        proposals, ["shard", "target"], F.col("weight"), -F.col("gain")
    )
    quota = F.get(quota_array, F.col("shard") * n_shards + F.col("target"))
    return ranked.where(F.col("reach") <= quota).select("row", "target")


def _propagate_labels(
    linked: DataFrame, edges: DataFrame, capacities: Sequence[int], iterations: int
) -> DataFrame:
    """Assign a ``shard`` to each linked row by balanced label propagation."""
    n_shards = len(capacities)
    linked, metrics = storage.materialize_observed(linked, weight=F.sum("weight"))
    assigned, size = materialize_with_size(
        _fill_shards(linked, _even_split(metrics["weight"] or 0, n_shards))
    )
    previously_stalled = False
    for iteration in range(iterations):
        proposals, proposals_size = materialize_with_size(
            _propose_moves(assigned, size, edges)
        )
        if not proposals_size["n_rows"]:
            break
        # Alternate which side is deferred, so a hub can leave a shard that cannot fit its neighbours.
        proposals = _drop_neighbour_swaps(
            proposals, proposals_size, edges, hubs_wait=iteration % 2 == 0
        )
        totals = proposals.groupBy("shard", "target").agg(F.sum("weight")).collect()
        demands = {(shard, target): weight for shard, target, weight in totals}
        quotas = compute_move_quotas(
            demands, _remaining_capacities(assigned, capacities)
        )
        if quotas:
            moves = broadcast_if_small(
                _select_moves_within_quota(proposals, quotas, n_shards),
                **proposals_size,
            )
            updated = assigned.join(moves, "row", "left")
            updated = updated.withColumn("shard", F.coalesce("target", "shard")).drop(
                "target"
            )
            assigned = storage.materialize(updated)
        elif previously_stalled:
            break
        previously_stalled = not quotas
    return assigned


def _enforce_capacity(assigned: DataFrame, capacities: Sequence[int]) -> DataFrame:
    """Drop rows that exceed a shard's capacity, which swaps of unequal weights can cause."""
    ranked = _with_cumulative_weight(assigned, ["shard"], F.col("weight"), F.lit(0))
    within_capacity = ranked.where(
        _weight_midpoint() < F.get(_long_array_literal(capacities), F.col("shard"))
    )
    return storage.materialize(within_capacity.drop("reach"))


def _fingerprint_columns() -> list[Column]:
    size = F.octet_length(text()).cast("long") + 1
    return [
        doc_id(),
        size.alias("size"),
        F.crc32(text().cast("binary")).alias("text_crc32"),
    ]


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    n_shards: int = 16,
    law: str = "rows",
    iterations: int = 10,
) -> DataFrame:
    """Return ``doc_id, size, text_crc32, shard, slot`` for every row, keeping the edge cut small.

    ``links`` has the id columns ``src`` and ``dst``; direction, duplicates, nulls and unknown ids
    are ignored. ``law`` is the balance mode. With ``rows``, shard row counts differ by at most one.
    With ``bytes``, shard sizes (UTF-8 bytes plus one per row) are within the largest row's size of
    the mean. ``slot`` is the zero-based row number within a shard, in a deterministic pseudo-random
    order.

    A connected component larger than a shard is split. If rows share an id, only one gets that id's
    links; the others, like rows with a null id, are treated as unlinked.
    """
    if law not in BALANCE_MODES or n_shards < 1:
        raise ValueError(f"law must be one of {BALANCE_MODES} and n_shards positive")
    weight = F.col("size") if law == "bytes" else F.lit(1).cast("long")
    nodes = docs.select(
        *_fingerprint_columns(), F.monotonically_increasing_id().alias("row")
    )
    nodes, metrics = storage.materialize_observed(
        nodes.withColumn("weight", weight), n=F.sum("weight")
    )
    capacities = _even_split(metrics["n"] or 0, n_shards)

    valid_links = links.select(
        F.col("src").cast("long"), F.col("dst").cast("long")
    ).where("src <> dst")
    symmetric_links = valid_links.union(valid_links.select("dst", "src")).toDF(
        "doc_id", "neighbour"
    )
    edges = storage.materialize(symmetric_links.distinct())
    linked = join_lookup(
        nodes, edges.select("doc_id").distinct(), "doc_id", ["row"], "left_semi"
    )
    deduplicated = linked.groupBy("doc_id").agg(
        F.min(F.struct(*nodes.columns)).alias("first")
    )
    assigned = _propagate_labels(
        deduplicated.select("first.*"), edges, capacities, iterations
    )
    if law == "bytes":
        assigned = _enforce_capacity(assigned, capacities)

    unassigned = join_lookup(nodes, assigned.select("row"), "row", ["row"], "left_anti")
    sharded = storage.materialize(
        assigned.unionByName(
            _fill_shards(unassigned, _remaining_capacities(assigned, capacities))
        )
    )
    ranked = _with_cumulative_weight(sharded, ["shard"], F.lit(1), F.lit(0))
    return ranked.select(
        *_FINGERPRINT_COLUMNS, "shard", (F.col("reach") - 1).alias("slot")
    )


def write_shards(docs: DataFrame, assignment: DataFrame, output_dir: str) -> None:
    """Write ``slot, doc_id, text`` to new ``output_dir/shard=N`` partitions, sorted by slot."""
    texts = docs.select(
        F.struct(*_fingerprint_columns()).alias("key"), "text"
    ).dropDuplicates(["key"])
    keyed_assignment = assignment.select(
        F.struct(*_FINGERPRINT_COLUMNS).alias("key"), "shard", "slot", "doc_id"
    )
    sharded_docs = storage.materialize(keyed_assignment.join(texts, "key").drop("key"))
    sharded_docs.orderBy("shard", "slot").write.partitionBy("shard").parquet(
        output_dir, compression="zstd"
    )
