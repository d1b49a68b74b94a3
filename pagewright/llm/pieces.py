"""SentencePiece BPE encoding with seeded BPE-dropout, and decoding.

BPE processes a priority queue of candidate merges, highest score first and leftmost on ties. With
dropout (Provilov et al., 2020) a candidate may be skipped when it is dequeued. Here that is decided
by a hash of the seed, the document id, the position and the piece. Segmentation therefore varies
with the seed, but is deterministic across retries and independent of partitioning.

The ``sentencepiece`` library only loads the model, as its own sampling cannot be seeded this way.
Without dropout the ids match the library's, except that a literal U+2581 uses byte fallback so
that it does not decode to a space.
"""

import heapq
import sys
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewright import storage
from pagewright.llm.documents import doc_id, key_columns, map_column, valid_text
from pagewright.llm.ragged import Ragged, lengths_to_offsets, ranges, chunk_bounds
from pagewright.llm.words import code_points, mix64

_SPACE_MARK = "\u2581"
_TOMBSTONE = -1

# A queue entry packs a piece's rank into the high 32 bits and its position into the low 32 bits.
_POSITION_MASK = 2**32 - 1
_NO_CANDIDATE = 2**62

# Runs up to this length use vectorised merging, in chunks that fit the CPU cache.
_LONG_RUN = 64
_CHUNK_SIZE = 2**17

# Encoding uses about 60 bytes of memory per byte of text.
_BATCH_BYTES = 2**19


class PairTable:
    """A sparse lookup table keyed by pairs of piece ids, compressed by row displacement."""

    def __init__(
        self, entries: Mapping[tuple[int, int], int], n_pieces: int, default: int
    ) -> None:
        rows = defaultdict(dict)
        rng = np.random.default_rng(0)
        for (left, right), value in entries.items():
            rows[left][right] = value
        self._default = default
        self._origins = np.zeros(n_pieces, np.int64)
        # Each cell stores the id of the row that owns it, and its value.
        self._cells = np.full((2 * (n_pieces + len(entries)), 2), -1, np.int32)
        for left, row in sorted(rows.items(), key=lambda item: -len(item[1])):
            right_ids = np.fromiter(row, np.int64)
            offsets = rng.integers(len(self._cells) - n_pieces, size=64)
            free_offsets = offsets[
                (self._cells[offsets[:, None] + right_ids, 0] < 0).all(axis=1)
            ]
            self._origins[left] = offset = (
                free_offsets[0] if len(free_offsets) else len(self._cells)
            )
            if not len(free_offsets):
                self._cells = np.pad(
                    self._cells, ((0, n_pieces), (0, 0)), constant_values=-1
                )
            self._cells[offset + right_ids] = [(left, value) for value in row.values()]

    def get(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        rows, values = self._cells.take(
            self._origins.take(left_ids) + right_ids, axis=0
        ).T
        return (values - self._default) * (rows == left_ids) + self._default


@dataclass(frozen=True)
class PieceModel:
    """Lookup tables for a BPE model with byte fallback and no text normalisation."""

    unknown: int
    surfaces: Ragged
    of_character: np.ndarray
    of_byte: np.ndarray
    # The merged piece id for each mergeable pair, and each piece's priority in the merge queue.
    merges: dict[tuple[int, int], int]
    priorities: np.ndarray
    # Character pairs that are adjacent in at least one piece. No merge can span any other pair.
    bonds: set[tuple[int, int]]

    @classmethod
    def load(cls, spark: SparkSession, model_file: str) -> "PieceModel":
        """Load a ``.model`` file, raising ``ValueError`` if it cannot decode losslessly."""
        proto = storage.read_small_file(spark, model_file)
        processor = sentencepiece.SentencePieceProcessor(model_proto=proto)
        ids = range(processor.get_piece_size())
        unk_id = processor.unk_id()
        byte_to_id = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        vocab = {
            processor.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in ids
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        probe = " A  \ufb01\n"
        preserves_text = (
            processor.normalize(probe).replace(_SPACE_MARK, " ") == f" {probe}"
        )
        if (
            unk_id in byte_to_id
            or not preserves_text
            or not set("".join(vocab)) <= set(vocab)
        ):
            raise ValueError(
                f"{model_file} is no lossless BPE model with byte fallback"
            )

        surfaces = [b""] * len(ids)
        for byte, piece_id in enumerate(byte_to_id):
            surfaces[piece_id] = bytes([byte])
        char_to_id = np.full(sys.maxunicode + 1, unk_id, np.int32)
        merges = {}
        for piece, piece_id in vocab.items():
            surfaces[piece_id] = piece.encode()
            if len(piece) == 1:
                char_to_id[ord(piece)] = piece_id
            for split in range(1, len(piece)):
                if piece[:split] in vocab and piece[split:] in vocab:
                    merges[vocab[piece[:split]], vocab[piece[split:]]] = piece_id
        _, ranks = np.unique(
            [-processor.get_score(piece_id) for piece_id in ids], return_inverse=True
        )
        char_bigrams = {
            (vocab[a], vocab[b]) for piece in vocab for a, b in pairwise(piece)
        }
        return cls(
            unk_id,
            Ragged(
                np.frombuffer(b"".join(surfaces), np.uint8),
                lengths_to_offsets([*map(len, surfaces)]),
            ),
            char_to_id,
            byte_to_id,
            merges,
            np.where(np.array(ids) == unk_id, _NO_CANDIDATE, ranks << 32),
            char_bigrams,
        )

    def decode(self, ids: Ragged) -> Ragged:
        """Decode each list of ids to bytes, stripping the leading space added by encoding."""
        in_vocab = (ids.values >= 0) & (ids.values < len(self.surfaces))
        texts = self.surfaces.take(np.where(in_vocab, ids.values, self.unknown)).joined(
            ids.offsets
        )
        starts = texts.starts[texts.lengths > 0]
        keep_mask = np.ones(len(texts.values), bool)
        keep_mask[starts] = texts.values[starts] != ord(" ")
        return texts.where(keep_mask)


class DropoutEncoder:
    """Encodes batches of texts, skipping each candidate merge with probability ``dropout``."""

    def __init__(self, model: PieceModel, dropout: float) -> None:
        if not 0 <= dropout <= 1:
            raise ValueError("dropout must be from 0 to 1")
        self.model = model
        self._threshold = np.uint64(dropout * 2**63)
        self._products = PairTable(model.merges, len(model.surfaces), model.unknown)
        self._bonds = PairTable(dict.fromkeys(model.bonds, 1), len(model.surfaces), 0)

    def _skips(self, salts: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        return mix64(salts + piece_ids) >> np.uint64(1) < self._threshold

    def _merge_together(
        self, runs: Ragged, salts: np.ndarray, skip_counts: np.ndarray
    ) -> None:
        """Apply BPE merges to many short runs in place, one candidate per run per iteration."""
        model, end = self.model, len(runs.values)
        symbols = np.append(runs.values, model.unknown)
        next_pos = np.arange(1, end + 2)
        prev_pos = np.arange(-1, end)
        next_pos[runs.offsets - 1] = prev_pos[runs.starts] = end
        # Start with all adjacent pairs, except those across run boundaries or inside long runs.
        right_ids = np.append(symbols[1:], model.unknown)
        right_ids[runs.offsets - 1] = model.unknown
        is_long = runs.lengths > _LONG_RUN
        right_ids[ranges(runs.starts[is_long], runs.lengths[is_long]).values] = (
            model.unknown
        )
        candidate_ids = self._products.get(symbols, right_ids)
        queue = model.priorities.take(candidate_ids) | np.arange(end + 1)

        def update_candidates(
            pos: np.ndarray, left_ids: np.ndarray, right_ids: np.ndarray
        ) -> None:
            candidate_ids[pos] = piece_ids = self._products.get(left_ids, right_ids)
            queue[pos] = model.priorities.take(piece_ids) | pos

        active_starts = runs.starts
        while len(active_starts):
            best = np.minimum.reduceat(queue, active_starts)
            unfinished = np.flatnonzero(best < _NO_CANDIDATE)
            active_starts, pos = (
                active_starts[unfinished],
                best[unfinished] & _POSITION_MASK,
            )
            queue[pos] = _NO_CANDIDATE
            skip_mask = self._skips(salts[pos], candidate_ids[pos])
            skip_counts[pos[skip_mask]] += 1
            pos = pos[~skip_mask]
            removed_pos = next_pos[pos]
            merged_ids = candidate_ids[pos]
            left_pos = prev_pos[pos]
            symbols[pos], symbols[removed_pos], queue[removed_pos] = (
                merged_ids,
                _TOMBSTONE,
                _NO_CANDIDATE,
            )
            next_pos[pos] = right_pos = next_pos[removed_pos]
            prev_pos[right_pos] = pos
            update_candidates(pos, merged_ids, symbols[right_pos])
            update_candidates(left_pos, symbols[left_pos], merged_ids)
        runs.values[:] = symbols[:-1]

    def _merge_alone(
        self, run: np.ndarray, salts: np.ndarray, skip_counts: np.ndarray
    ) -> None:
        """Merge one long run in place using a heap, with the same result as the vectorised path."""
        symbols = [*run.tolist(), self.model.unknown]
        end = len(run)
        queue = []
        next_pos = [*range(1, end + 1), end]
        prev_pos = [end, *range(end)]

        def get_merged_id(pos: int) -> int | None:
            return self.model.merges.get((symbols[pos], symbols[next_pos[pos]]))

        def push_candidate(pos: int) -> None:
            if (piece_id := get_merged_id(pos)) is not None:
                heapq.heappush(
                    queue, (int(self.model.priorities[piece_id]), pos, piece_id)
                )

        for pos in range(end):
            push_candidate(pos)
        while queue:
            _, pos, piece_id = heapq.heappop(queue)
            if get_merged_id(pos) != piece_id:
                continue
            if self._skips(salts[pos : pos + 1], piece_id)[0]:
                skip_counts[pos] += 1
                continue
            removed_pos = next_pos[pos]
            symbols[pos], symbols[removed_pos] = piece_id, _TOMBSTONE
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            push_candidate(pos)
            push_candidate(prev_pos[pos])
        run[:] = symbols[:-1]

    def encode(self, texts: Ragged, keys: np.ndarray) -> tuple[Ragged, np.ndarray]:
        """Return each text's ids and skipped-merge count, seeding dropout with its 64-bit key."""
        model, non_empty = self.model, texts.lengths > 0
        prefixed = np.insert(texts.values, texts.starts[non_empty], ord(" "))
        prefixed = Ragged(prefixed, texts.offsets + lengths_to_offsets(non_empty))
        chars = code_points(prefixed)
        symbols = model.of_character[chars.values].astype(np.int64)
        salts = np.arange(0, len(symbols) << 32, 1 << 32)
        salts += np.repeat(keys - (chars.starts << 32), chars.lengths)
        skip_counts = np.zeros(len(symbols), np.int32)

        is_run_start = np.ones(len(symbols) + 1, bool)
        is_run_start[1:-1] = self._bonds.get(symbols[:-1], symbols[1:]) == 0
        is_run_start[chars.offsets] = True
        run_offsets = np.flatnonzero(is_run_start)
        for start, stop in chunk_bounds(run_offsets, _CHUNK_SIZE):
            span = slice(run_offsets[start], run_offsets[stop])
            runs = Ragged(symbols[span], run_offsets[start : stop + 1] - span.start)
            self._merge_together(runs, salts[span], skip_counts[span])
        for run in np.flatnonzero(np.diff(run_offsets) > _LONG_RUN):
            span = slice(run_offsets[run], run_offsets[run + 1])
            self._merge_alone(symbols[span], salts[span], skip_counts[span])

        # UTF-8 continuation bytes belong to their character's piece, unless it needs byte fallback.
        continuation_pos = np.flatnonzero((prefixed.values & 0xC0) == 0x80)
        insert_pos = continuation_pos - np.arange(len(continuation_pos))
        fill_ids = np.where(
            symbols[insert_pos - 1] == model.unknown, model.unknown, _TOMBSTONE
        )
        ids = np.insert(symbols.astype(np.int32), insert_pos, fill_ids)
        fallback_pos = np.flatnonzero(ids == model.unknown)
        ids[fallback_pos] = model.of_byte[prefixed.values[fallback_pos]]
        n_skipped = chars.holding(skip_counts).sums().astype(np.int64)
        return prefixed.holding(ids).where(ids != _TOMBSTONE), n_skipped


def _decode_utf8(column_name: str) -> Column:
    return F.make_valid_utf8(F.col(column_name).cast("string"))


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    dropout: float = 0.1,
    seed: int = 0,
    decode: bool = False,
) -> DataFrame:
    """Return ``doc_id, text_hash, ids, n_skipped`` for every row, without a shuffle.

    An empty text has no ids. Duplicate texts are segmented independently unless they share an id.
    ``decode`` adds the ``text`` column of :func:`decode_pieces` without a second worker per task.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(DropoutEncoder(model, dropout))

    def encode_batch(texts: Ragged, keys: np.ndarray):
        ids, n_skipped = encoder.value.encode(texts, keys)
        decoded = (
            {"text": encoder.value.model.decode(ids).to_binary()} if decode else {}
        )
        return {"ids": ids.to_lists(), "n_skipped": n_skipped, **decoded}

    key = F.xxhash64(F.lit(seed).cast("long"), doc_id()).alias("key")
    texts = docs.select(*key_columns(), valid_text(), key)
    schema = "ids array<int>, n_skipped long" + (", text binary" if decode else "")
    encoded = map_column(texts, "text", encode_batch, schema, ["key"], _BATCH_BYTES)
    return encoded.withColumn("text", _decode_utf8("text")) if decode else encoded


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode the ``ids`` column into ``text``, passing all other columns through.

    Control ids, unknown ids and nulls produce no text. Invalid UTF-8 is replaced with U+FFFD.
    """
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(model)

    def decode_batch(ids: Ragged):
        return {
            "ids": ids.to_lists(),
            "text": broadcast_model.value.decode(ids).to_binary(),
        }

    ids_df = encoded.drop("text").withColumn("ids", F.col("ids").cast("array<int>"))
    decoded = map_column(
        ids_df, "ids", decode_batch, "ids array<int>, text binary", (), _BATCH_BYTES
    )
    return decoded.withColumn("text", _decode_utf8("text"))
