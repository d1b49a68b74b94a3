"""Traversal of linked chains of any length to their terminal nodes, using pointer jumping.

Every node has at most one outgoing link, such as a revision's parent or a redirect's target. The
algorithm has three steps:

1. Nodes that are likely to link to each other are co-located in one partition, and all links
   within that partition are followed locally.
2. Only the *hubs*, the targets of unresolved paths, are iteratively self-joined. Each iteration at
   least doubles the length of their paths.
3. Every other path is extended once with the resolved path of its hub.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewright import storage
from pagewright.operators.joins import broadcast_or_salted_join, size_aggregates
from pagewright.schemas import LONG
from pagewright.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Path states: may continue at ``target``, has terminated, or is known to contain a cycle.
_OPEN, _ENDED, _LOOP = 0, 1, 2

# Maximum number of nodes that a task traverses in memory at a time.
_NODES_IN_MEMORY = 1_000_000

_WALK = ("last", "target", "hops", "state")


def _extend_walks_locally(paths: pa.Table) -> pa.Table:
    """Extend each open path as far as possible using only the nodes in ``paths``."""
    state = paths["state"].to_numpy()
    target_idx = (
        pc.index_in(paths["target"], value_set=paths["node"]).fill_null(-1).to_numpy()
    )
    has_next = (state == _OPEN) & (target_idx >= 0)
    initial_hops = paths["hops"].to_numpy()

    end_idx = np.where(has_next, target_idx, np.arange(len(paths)))
    hops_to_end = np.where(has_next, initial_hops + 1, 0)
    for _ in range(len(paths).bit_length()):
        if not has_next[end_idx].any():
            break
        hops_to_end += hops_to_end[end_idx]
        end_idx = end_idx[end_idx]

    has_cycle = has_next[end_idx]
    extended = {
        "last": paths["last"].take(end_idx),
        "target": paths["target"].take(end_idx),
        "hops": np.where(has_cycle, 0, hops_to_end + initial_hops[end_idx]),
        "state": np.where(has_cycle, _LOOP, state[end_idx]),
    }
    return pa.table(
        {n: extended.get(n, paths[n]) for n in paths.column_names}, paths.schema
    )


def _extend_paths_in_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffered = []
    for batch in batches:
        paths = pa.Table.from_batches([*buffered, batch])
        while len(paths) >= _NODES_IN_MEMORY:
            yield from _extend_walks_locally(paths[:_NODES_IN_MEMORY]).to_batches()
            paths = paths[_NODES_IN_MEMORY:]
        buffered = paths.to_batches() if len(paths) else []
    if buffered:
        yield from _extend_walks_locally(pa.Table.from_batches(buffered)).to_batches()


def _extend_paths_locally(
    paths: DataFrame, nearness: Sequence[str]
) -> tuple[DataFrame, dict]:
    """Range-partition and extend the paths, returning them with size and ``n_open`` metrics."""
    partitioned = paths.repartitionByRange(*nearness).sortWithinPartitions(*nearness)
    return storage.materialize_observed(
        partitioned.mapInArrow(_extend_paths_in_partition, paths.schema),
        n_open=F.count_if(F.col("state") == _OPEN),
        **size_aggregates(paths),
    )


def _extend_paths_by_join(paths: DataFrame, hubs: DataFrame, size: dict) -> DataFrame:
    """Extend each open path with its target's path, or end it if the target does not exist."""
    is_open = F.col("state") == _OPEN
    next_path = F.col("onward")
    hub_lookup = hubs.select(
        F.col("node").alias("target"), F.struct(*_WALK).alias("onward")
    )
    joined = broadcast_or_salted_join(
        paths.where(is_open), hub_lookup, size, "target", ["node"], "left"
    )
    # The hop count can only overflow for a cyclic path, whose length is never reported.
    hops = F.try_add(F.try_add(F.col("hops"), next_path["hops"]), F.lit(1))
    extended = joined.withColumns(
        {
            "last": F.coalesce(next_path["last"], "last"),
            "target": F.when(next_path.isNull(), F.col("target")).otherwise(
                next_path["target"]
            ),
            "hops": F.coalesce(hops, "hops"),
            "state": F.coalesce(next_path["state"], F.lit(_ENDED)),
        }
    )
    return paths.where(~is_open).unionByName(extended.drop("onward"))


def traverse_links(links: DataFrame, nearness: Sequence[str] = ("node",)) -> DataFrame:
    """Follow ``target`` links from every ``node`` to its terminal node.

    ``links`` has one row per node; extra columns are preserved. Sorting by ``nearness`` should tend
    to place linked nodes close together, which affects only performance. In the result, ``last`` is
    the terminal node and ``hops`` is the number of links followed. ``target`` is the terminal
    node's link, which is null or dangling. If ``loops`` is true, these three columns are null.
    """
    initial_paths = links.withColumns(
        {
            "last": F.col("node"),
            "hops": F.lit(0).cast(LONG),
            "state": F.when(F.col("target").isNull(), _ENDED).otherwise(_OPEN),
        }
    )
    paths, metrics = _extend_paths_locally(initial_paths, nearness)

    if metrics["n_open"]:
        targets = paths.where(F.col("state") == _OPEN).select(
            F.col("target").alias("node")
        )
        hubs = paths.join(targets.distinct(), "node", "left_semi")
        hubs, metrics = _extend_paths_locally(hubs, nearness)
        # Each iteration resolves at least one path until only cyclic paths remain open.
        prev_n_open = None
        while metrics["n_open"] not in (0, prev_n_open):
            prev_n_open = metrics["n_open"]
            hubs, metrics = _extend_paths_locally(
                _extend_paths_by_join(hubs, hubs, metrics), nearness
            )
        paths = _extend_paths_by_join(paths, hubs, metrics)

    has_ended = F.col("state") == _ENDED
    result_columns = {
        name: F.when(has_ended, F.col(name)) for name in ("last", "target", "hops")
    }
    return paths.withColumns(result_columns | {"loops": ~has_ended}).drop("state")
