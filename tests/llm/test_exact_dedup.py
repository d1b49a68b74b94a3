"""Tests for exact deduplication against a dictionary-based reference implementation."""

import hashlib
import re
from collections import Counter, defaultdict

from pagewright.llm.documents import doc_id, text
from pagewright.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_heavy_hitters,
    text_digest,
)
from tests.llm.corpus import (
    create_documents_df,
    to_lowercase_bytes,
    make_edge_case_texts,
    get_executed_plan,
)

TEXTS = [
    *make_edge_case_texts(),
    "É",
    "é",
    "ÉA",
    "Éa",
    *["Hot", "HOT"] * 40,
    *map(str, [*range(50)] * 2),
]


def test_duplicate_groups_match_reference(spark, written_plans):
    groups = defaultdict(list)
    for document_id, content in enumerate(TEXTS):
        groups[to_lowercase_bytes(content)].append(document_id)
    expected = [
        (
            document_id,
            max(ids),
            len(ids),
            document_id == max(ids),
            hashlib.sha256(lowercased).hexdigest(),
        )
        for lowercased, ids in groups.items()
        for document_id in ids
    ]
    docs = create_documents_df(spark, enumerate(TEXTS))
    result_df = find_exact_duplicates(docs, counters=10)
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)
    assert not re.search(
        "Python|Pandas|Arrow", "".join([*written_plans, get_executed_plan(result_df)])
    )

    deduplicated_df = drop_exact_duplicates(docs, counters=10)
    assert deduplicated_df.dtypes == docs.dtypes
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(
        map(max, groups.values())
    )


def test_only_verified_heavy_hitters_are_broadcast(spark):
    docs = create_documents_df(spark, enumerate(TEXTS))
    digests_df = docs.select(doc_id(), text_digest(text()).alias("text_sha256"))
    [heavy_hitter] = find_heavy_hitters(digests_df, len(TEXTS), counters=10).collect()
    assert (heavy_hitter.text_sha256, heavy_hitter.group_size) == (
        hashlib.sha256(b"hot").hexdigest(),
        80,
    )


def test_handles_duplicate_rows_and_null_ids(spark):
    docs = create_documents_df(
        spark, [(1, "a"), (1, "a"), (1, "b"), (None, "a"), (None, "c"), (None, "c")]
    )
    result_counts = Counter(row[:4] for row in find_exact_duplicates(docs).collect())
    assert result_counts == {
        (1, 1, 3, True): 2,
        (1, 1, 1, True): 1,
        (None, 1, 3, False): 1,
        (None, None, 2, True): 2,
    }
    deduplicated_counts = Counter(
        row[:2] for row in drop_exact_duplicates(docs).collect()
    )
    assert deduplicated_counts == Counter([(1, "a"), (1, "b"), (None, "c")])
