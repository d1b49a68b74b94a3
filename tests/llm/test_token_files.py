"""Tests for token shards: parity with the `tokenizers` library, round trips and random access."""

import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pagewright.llm import tokenizer as encoding
from pagewright.llm.grammar import compress
from pagewright.llm.queries import WORD_VOCABULARY, vocabulary_path
from pagewright.llm.ragged import Ragged, lengths_to_offsets
from pagewright.llm.token_files import (
    ShardReader,
    read_token_files,
    read_token_range,
    serialise_shard,
    write_token_files,
)
from tests.llm.corpus import create_documents_df, make_edge_case_texts, generate_text


def load(name: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(name).removeprefix("file:"))


def unpack_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@pytest.fixture(scope="module")
def library():
    return load(WORD_VOCABULARY)


@pytest.fixture(scope="module")
def encoder(library):
    return encoding.TextEncoder(library.to_str())


@pytest.mark.parametrize("vocabulary", [WORD_VOCABULARY, "byte_bpe_50k.json"])
def test_token_files_store_reference_ids_in_order(spark, tmp_path, vocabulary):
    rng = random.Random(1)
    output_dir = str(tmp_path / "tokens")
    tokenizer = load(vocabulary)
    texts = [
        *make_edge_case_texts(),
        *(generate_text(rng, rng.randrange(200), "bb") for _ in range(80)),
    ]
    rows = [(None, "no id"), *enumerate(texts, -5), (500, "twice"), (500, "twice")]
    docs = create_documents_df(spark, rng.sample(rows, len(rows)))
    manifest_df = write_token_files(
        docs, output_dir, vocabulary_path(vocabulary), 1, shard_tokens=4_000
    )
    assert manifest_df.count() > 3

    ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for _, text in rows
    ]
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (row[0], start, len(token_ids), token_ids)
        for row, start, token_ids in zip(rows, starts, ids)
    ]
    actual = read_token_files(spark, output_dir).orderBy("start").collect()
    assert [(*row[:3], unpack_token_ids(row.ids)) for row in actual] == expected

    stream = sum(ids, [])
    range_df = read_token_range(
        spark, output_dir, len(stream) - 9_001, len(stream) - 7
    ).orderBy("start")
    assert (
        unpack_token_ids(b"".join(row.ids for row in range_df.collect()))
        == stream[-9_001:-7]
    )


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text() | st.text(" \n\x1c\x85aAs'.,1Σé́<|>"), min_size=1))
def test_cached_word_encoding_matches_full_text_encoding(library, encoder, texts):
    actual = encoder.encode(Ragged.of_bytes(pa.array(texts)))
    expected = library.encode_batch(texts, add_special_tokens=False)
    assert [ids.tolist() for ids in actual] == [encoded.ids for encoded in expected]


def test_word_cache_reset_does_not_change_ids(library, monkeypatch):
    monkeypatch.setattr(encoding, "MEMORY_SLOTS", 2)
    encoder = encoding.TextEncoder(library.to_str())
    for content in (
        "one Two, two",
        "TWO's three<|ENDOFTEXT|>. A<|endoftext|>,",
        "1234567890" * 9,
    ):
        actual = encoder.encode(Ragged.of_bytes(pa.array([content])))
        assert (
            actual.values.tolist()
            == library.encode(content, add_special_tokens=False).ids
        )


TOKEN_SEQUENCES = st.lists(st.sampled_from([0, 1, 2, 70_000]), min_size=1, max_size=8)


@settings(deadline=None, max_examples=100)
@given(st.lists(st.tuples(TOKEN_SEQUENCES, st.integers(1, 40)), min_size=1), st.data())
def test_arbitrary_token_range_round_trips(sequences, data):
    ids = np.concatenate([sequence * n_repeats for sequence, n_repeats in sequences])
    content = serialise_shard(
        pa.array([7]), Ragged(ids, lengths_to_offsets([len(ids)]))
    )
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    reader = ShardReader(pa.BufferReader(content))
    assert reader.read(start, stop).tolist() == ids[start:stop].tolist()
    assert reader.read(0, len(ids)).tolist() == ids.tolist()


def test_repeats_compress_to_nested_rules_with_correct_lengths():
    ids = np.tile(np.random.default_rng(1).integers(5_000, size=500), 64)
    grammar, symbols = compress(ids)
    lengths = grammar.symbol_lengths()
    assert len(symbols) + 3 * len(grammar.lengths) < len(ids) / 10
    assert (grammar.lengths == lengths[grammar.left] + lengths[grammar.right]).all()
    assert lengths[symbols].sum() == len(ids)


def test_rejects_truncated_file():
    content = serialise_shard(
        pa.array([7]), Ragged(np.arange(100), lengths_to_offsets([100]))
    )
    with pytest.raises(ValueError, match="not as long"):
        ShardReader(pa.BufferReader(content[:-1]))
