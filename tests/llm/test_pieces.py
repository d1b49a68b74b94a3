"""Tests for BPE-dropout: parity with SentencePiece and a naive encoder, and round trips."""

import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from pagewright.llm.pieces import (
    DropoutEncoder,
    PieceModel,
    decode_pieces,
    encode_pieces,
)
from pagewright.llm.queries import PIECE_MODEL, vocabulary_path
from pagewright.llm.ragged import Ragged
from pagewright.llm.words import mix64
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_doc_id,
    create_documents_df,
    make_edge_case_texts,
    generate_text,
)

TEXTS = [
    *make_edge_case_texts(),
    *(generate_text(random.Random(1), 200, language) for language in SYLLABLES),
]


@pytest.fixture(scope="module")
def model(spark):
    return PieceModel.load(spark, vocabulary_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        vocabulary_path(PIECE_MODEL).removeprefix("file:")
    )


@pytest.fixture(scope="module")
def encoder(model):
    return DropoutEncoder(model, 0.25)


def test_ids_match_sentencepiece_without_dropout(spark, model, library):
    texts = [content for content in TEXTS if "▁" not in (content or "")]
    rows = collect_by_doc_id(
        encode_pieces(create_documents_df(spark, enumerate(texts)), model, dropout=0)
    )
    assert [rows[n].ids for n in range(len(texts))] == [
        library.encode(t or "") for t in texts
    ]
    assert not any(row.n_skipped for row in rows.values())


def test_seed_changes_ids_but_not_decoded_text(spark, model, library):
    docs = create_documents_df(spark, [*enumerate(TEXTS), (None, TEXTS[-1])])
    baseline_rows = collect_by_doc_id(
        decode_pieces(encode_pieces(docs, model, seed=1), model)
    )
    for doc_id, content in enumerate(TEXTS):
        assert (
            baseline_rows[doc_id].text
            == library.decode(baseline_rows[doc_id].ids)
            == (content or "")
        )
    same_seed_rows = collect_by_doc_id(
        encode_pieces(docs.repartition(2), model, seed=1, decode=True)
    )
    other_seed_rows = collect_by_doc_id(encode_pieces(docs, model, seed=2))
    last_id = len(TEXTS) - 1
    assert all(
        same_seed_rows[doc_id].asDict() == row.asDict()
        for doc_id, row in baseline_rows.items()
    )
    assert (
        other_seed_rows[last_id].ids
        != baseline_rows[last_id].ids
        != baseline_rows[None].ids
    )


def encode_with_naive_dropout(
    processor, content: str, key: int, dropout: float
) -> tuple[list[int], int]:
    """Encode text by rescanning all adjacent pairs for the best unskipped merge at each step."""
    symbols = list(enumerate(processor.normalize(content)))
    skipped = set()
    while True:
        candidates = [
            (-processor.get_score(piece_id), offset, piece_id, index)
            for index, ((offset, left), (_, right)) in enumerate(
                zip(symbols, symbols[1:])
            )
            if (piece_id := processor.piece_to_id(left + right))
            and (offset, piece_id) not in skipped
        ]
        if not candidates:
            return [processor.piece_to_id(symbol) for _, symbol in symbols], len(
                skipped
            )
        _, offset, piece_id, index = min(candidates)
        if mix64(np.array([key + (offset << 32) + piece_id]))[0] / 2**64 < dropout:
            skipped.add((offset, piece_id))
        else:
            symbols[index : index + 2] = [(offset, processor.id_to_piece(piece_id))]


def test_short_and_long_runs_match_naive_encoder(encoder, library):
    texts = [
        generate_text(random.Random(2), 40, "bb"),
        "information" * 12,
        " " * 90 + "=" * 70,
    ]
    ids, n_skipped = encoder.encode(Ragged.of_bytes(pa.array(texts)), np.arange(3))
    expected = [
        encode_with_naive_dropout(library, content, key, 0.25)
        for key, content in enumerate(texts)
    ]
    assert [(piece_ids.tolist(), n) for piece_ids, n in zip(ids, n_skipped)] == expected


@settings(deadline=None, max_examples=100)
@given(st.lists(st.text() | st.text(" ab\n▁é"), min_size=1))
def test_arbitrary_text_round_trips(model, encoder, texts):
    ids, _ = encoder.encode(Ragged.of_bytes(pa.array(texts)), np.arange(len(texts)))
    assert [content.tobytes().decode() for content in model.decode(ids)] == texts


def test_decode_handles_null_special_and_invalid_ids(spark, model, library):
    word_id = library.piece_to_id("▁the")
    lead_byte_id = library.piece_to_id("<0xC3>")
    id_lists = [None, [], [1, word_id, None, -5, 10**6, word_id, 2], [lead_byte_id]]
    encoded_df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, ids array<long>"
    )
    rows = collect_by_doc_id(decode_pieces(encoded_df, model))
    assert [rows[n].text for n in range(4)] == ["", "", "the the", "�"]
