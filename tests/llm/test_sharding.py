"""Tests that balanced label propagation meets its balance constraints with a low edge cut."""

import random
import re
import zlib
from collections import Counter, defaultdict

from pagewright.llm.sharding import (
    assign_shards,
    duplicate_text_edges,
    compute_move_quotas,
    write_shards,
)
from tests.llm.corpus import (
    collect_by_doc_id,
    create_documents_df,
    make_edge_case_texts,
    get_executed_plan,
)


def assert_shards_balanced_and_contiguous(rows, n_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    counts = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert len(slots_by_shard) == n_shards and max(counts) - min(counts) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_duplicate_texts_are_colocated_in_balanced_shards(spark, written_plans):
    duplicates = [f"group {size}" for size in (2, 3, 4, 5, 9, 17) for _ in range(size)]
    texts = [*make_edge_case_texts(), *duplicates, *map(str, range(250))]
    docs = create_documents_df(spark, enumerate(texts))
    assignments_df = assign_shards(docs, duplicate_text_edges(docs), n_shards=7)
    rows = collect_by_doc_id(assignments_df)
    assert_shards_balanced_and_contiguous(rows.values(), 7)
    assert (
        len({(texts[n] or "", row.shard) for n, row in rows.items()})
        == len(set(texts)) - 1
    )
    for doc_id, content in enumerate(texts):
        encoded = (content or "").encode()
        assert rows[doc_id][1:3] == (len(encoded) + 1, zlib.crc32(encoded))
    assert not re.search(
        "Python|Pandas|Arrow",
        "".join([*written_plans, get_executed_plan(assignments_df)]),
    )


def test_oversized_group_fills_a_shard(spark, nothing_is_small):
    docs = create_documents_df(spark, enumerate(["hot"] * 40 + [*map(str, range(80))]))
    rows = assign_shards(
        docs, duplicate_text_edges(docs), n_shards=6, iterations=1
    ).collect()
    assert_shards_balanced_and_contiguous(rows, 6)
    assert max(Counter(row.shard for row in rows if row.doc_id < 40).values()) == 20


def test_swaps_reduce_edge_cut_when_shards_are_full(spark):
    rng = random.Random(1)
    edges = [(n, n // 6 * 6 + rng.randrange(6)) for n in range(240) for _ in range(3)]
    docs = create_documents_df(
        spark, ((n, "x" * rng.randrange(20)) for n in range(240))
    )
    edges_df = spark.createDataFrame(
        [*edges, (1, None), (2, 999)], "src long, dst long"
    )
    rows = collect_by_doc_id(
        assign_shards(docs, edges_df, n_shards=4, law="bytes", iterations=3)
    )
    # Random shard assignment cuts about 5/8 of these edges.
    assert sum(rows[a].shard != rows[b].shard for a, b in edges) < 0.25 * len(edges)
    sizes = [
        sum(row.size for row in rows.values() if row.shard == shard)
        for shard in range(4)
    ]
    assert all(abs(size - sum(sizes) / 4) <= 20 for size in sizes)


def test_quotas_allocate_swaps_first_then_spare_capacity():
    quotas = compute_move_quotas(
        {(0, 1): 5, (1, 0): 2, (2, 1): 1, (1, 2): 0, (0, 2): 4}, rooms=[0, 3, 0]
    )
    assert quotas == {(0, 1): 4, (1, 0): 2, (2, 1): 1}


def test_duplicate_rows_and_null_ids_are_assigned_and_written(spark, tmp_path):
    input_rows = [
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (2, "b"),
        (None, "a"),
        (None, None),
        (3, "c"),
    ]
    docs = create_documents_df(spark, input_rows)
    write_shards(
        docs,
        assign_shards(docs, duplicate_text_edges(docs), 2),
        str(tmp_path / "shards"),
    )
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert_shards_balanced_and_contiguous(rows, 2)
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(input_rows)
