"""Connected components by randomised contraction (Boegeholz, Brand and Todor, 2020).

Every node merges into the neighbour with the smallest hash, which removes a constant fraction of
the nodes in each iteration, on long paths as well as around high-degree nodes.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewright.operators.joins import (
    join_lookup,
    broadcast_or_salted_join,
    materialize_with_size,
)
from pagewright.tasks import ship_package

# Once contraction leaves at most this many edges (8 MB), a single task labels the remaining graph.
MAX_LOCAL_EDGES = 500_000


def _label_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edges:
        return
    nodes, endpoints = np.unique(np.concatenate(edges, axis=1), return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    yield pa.record_batch({"node": nodes, "component": nodes[roots]})


def relabel_components(labels_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Relabel ``node, component`` rows by looking up each component as a node in ``mapping_df``.

    Unmatched rows keep their current component.
    """
    lookup_df = mapping_df.select(
        F.col("node").alias("component"), F.col("component").alias("merged")
    )
    joined_df = join_lookup(labels_df, lookup_df, "component", ["node"], "left")
    return joined_df.select(
        "node", F.coalesce("merged", "component").alias("component")
    )


def connected_components(
    edges_df: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Return ``node, component`` for every endpoint of the edges ``a, b``.

    Each component is labelled with the id of one of its nodes.
    """
    ship_package(edges_df.sparkSession)
    parent_mappings = []
    for iteration in count():
        endpoints_df = edges_df.select(
            F.explode(F.array("a", "b")).alias("node"), "a", "b"
        )
        neighbours_df = endpoints_df.select(
            "node", F.explode(F.array("a", "b")).alias("other")
        )
        parent = F.min_by("other", F.xxhash64("other", F.lit(iteration)))
        parents_df, parents_size = materialize_with_size(
            neighbours_df.groupBy("node").agg(parent.alias("component"))
        )
        parent_mappings.append(parents_df)
        for join_key, other_col in ("ab", "ba"):
            edges_df = broadcast_or_salted_join(
                edges_df,
                parents_df.toDF(join_key, "component"),
                parents_size,
                join_key,
                [other_col],
            )
            edges_df = edges_df.select(other_col, F.col("component").alias(join_key))
        edges_df = edges_df.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges_df, edges_size = materialize_with_size(
            edges_df.where("a <> b").distinct()
        )
        if edges_size["n_rows"] <= max_local_edges:
            break
    labels_df = edges_df.coalesce(1).mapInArrow(
        _label_components_locally, "node long, component long"
    )
    for parents_df in reversed(parent_mappings):
        labels_df = relabel_components(parents_df, labels_df)
    return labels_df
