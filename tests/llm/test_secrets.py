"""Tests for secret scanning against Python's `re` module. All credentials here are fake."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagewright import storage
from pagewright.llm.secrets import RULES, SecretRule, find_secrets
from pagewright.llm.trigrams import (
    MATCH_ALL,
    TrigramQuery,
    build_index,
    search_index,
    trigram_query,
)
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_texts,
    get_executed_plan,
)

FAKE_SECRETS = [
    '😀 PassWord\' = "made-up-value"',
    "token=token: swallowed-by-the-short-match",
    "apikey:1234567 API_KEY:12345678",
    "secret=AKIA" + "EXAMPLE00000",
    "AKIA" + "TOOSHORT000 " + "f" * 31,
    "token=" + "0a" * 16,
    "ghp_" + "x" * 36,
    "xoxb-" + "0" * 10,
    "sk_live_" + "x" * 16,
    "AIza" + "x" * 35,
    "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
    "Bearer " + "x" * 20,
    "ftp://nobody:made-up@example.org",
    "-----BEGIN MADE UP PRIVATE KEY-----",
]


def find_secrets_brute_force(content, rules=RULES):
    return [
        (rule_index, rule.kind, *match.span(rule.group))
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, content or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]


def matches_query(query, content: str) -> bool:
    if not isinstance(query, TrigramQuery):
        return query in content.lower()
    return (all if query.needs_all else any)(
        matches_query(part, content) for part in query.parts
    )


def test_spans_match_full_scan(spark, written_plans, nothing_is_small):
    rng = random.Random(1)
    mixed_texts = [
        rng.choice(["", " ", "é\n"]).join(rng.choices(FAKE_SECRETS, k=5))
        for _ in range(100)
    ]
    chunk_boundary_texts = [
        " " * padding + FAKE_SECRETS[3] for padding in range(240, 260)
    ]
    texts = [
        *make_edge_case_texts(),
        *FAKE_SECRETS,
        *mixed_texts,
        *chunk_boundary_texts,
        " ".join(FAKE_SECRETS * 300),
    ]
    rows = [*enumerate(texts, -70), (None, FAKE_SECRETS[0]), (0, FAKE_SECRETS[5])]
    secrets_df = find_secrets(create_documents_df(spark, rows + rows[-5:]))
    expected = [
        (doc_id, *span)
        for doc_id, content in rows
        for span in find_secrets_brute_force(content)
    ]
    spans = [tuple(row) for row in secrets_df.drop("text_hash").collect()]
    assert sorted(spans, key=str) == sorted(expected, key=str)
    assert {kind for _, _, kind, *_ in spans} == {rule.kind for rule in RULES}
    assert not re.search(
        "Python|Pandas|Arrow", "".join([*written_plans, get_executed_plan(secrets_df)])
    )


def test_stored_index_returns_candidates_and_restricts_scan(spark):
    docs = create_documents_df(
        spark, enumerate(["needle", "NEE edl eed dle", "need", "hay"])
    )
    index_df = storage.materialize(build_index(docs))
    rules = [SecretRule("needle", "needle")]
    assert search_index(index_df, {"bits": trigram_query("needle")}).collect() == [
        (0, 0b11)
    ]
    assert [row.doc_id for row in find_secrets(docs, rules, index_df).collect()] == [0]
    assert find_secrets(docs, rules, index_df.limit(0)).isEmpty()


def test_only_rules_without_required_trigrams_use_full_scan():
    assert [
        rule.kind for rule in RULES if trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assert trigram_query("AKIA[A-Z]+").trigrams() == {"aki", "kia"}


@pytest.mark.parametrize(
    "pattern",
    [
        "ab",
        "abc|d",
        "(abc)*",
        r"\p{L}abc",
        "[a[b]]cde",
        "[a-z&&[^b]]cde",
        "(?iu)secret",
    ],
)
def test_unindexable_patterns_fall_back_to_full_scan(pattern):
    assert trigram_query(pattern) == MATCH_ALL


REGEX_TEMPLATES = st.sampled_from(
    ["{}{}", "({}|{})", "({})?{}", "({})+{}", "({}){{2}}"]
)
PATTERNS = st.recursive(
    st.sampled_from(["a", "Bc", "abc", "[ab]", "[^a]", ".", r"\d", "é"]),
    lambda subpattern: st.builds(str.format, REGEX_TEMPLATES, subpattern, subpattern),
    max_leaves=8,
)


@settings(deadline=None, max_examples=200)
@given(st.data())
def test_trigram_query_has_no_false_negatives(data):
    pattern = data.draw(PATTERNS)
    assert matches_query(trigram_query(pattern), data.draw(st.from_regex(pattern)))
