"""Store token ids as grammar-compressed binary shards that support random access.

Documents are sorted by id, tokenized and split into shards, each compressed with Re-Pair by a
single task. ``manifest.parquet`` lists the shards with their global token offsets. The shard
layout is little-endian:

===========  =================================================================================
header       ``PWRP0001``, then the fields of :class:`_ShardHeader` as 64-bit integers
doc ids      64 bits each; null ids sort first and are not stored
doc ends     64 bits each: the token offset at which each document ends
seek points  64 bits each: the token offset of every 256th symbol
rules        all left symbols, all right symbols, all expansion lengths; bit-packed
symbols      the compressed sequence; bit-packed
===========  =================================================================================
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewright import storage
from pagewright.llm.documents import doc_id, split_batches, text
from pagewright.llm.grammar import Grammar, compress
from pagewright.llm.ragged import Ragged, lengths_to_offsets, chunk_bounds
from pagewright.llm.tokenizer import TextEncoder
from pagewright.operators.ordered import Ordering, running_sum
from pagewright.session import shuffle_partitions
from pagewright.tasks import create_file, map_rows, open_file, ship_package

SHARD_TOKENS = 2**21
MANIFEST_FILE = "manifest.parquet"

_MAGIC = b"PWRP0001"
_SYMBOLS_PER_SEEK_POINT = 256
_SHARD_SCHEMA = """
    file string, task long, number long, first_doc_id long, last_doc_id long,
    n_docs long, n_tokens long, n_bytes long
"""


class _ShardHeader(NamedTuple):
    n_docs: int
    n_doc_ids: int
    n_terminals: int
    n_rules: int
    n_symbols: int
    symbol_bits: int
    length_bits: int


def _packed_size(count: int, bits: int) -> int:
    return -(-count // 8) * bits


def _lanes(data: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.uint64]]:
    """Yield a strided 64-bit view of ``data`` and a bit shift for each of the eight lanes.

    Each group of eight values packs into ``bits`` bytes. Lane ``i`` is value ``i`` of every group.
    """
    n_groups = (len(data) - 8) // bits
    for lane in range(8 if n_groups else 0):
        byte_offset, shift = divmod(lane * bits, 8)
        yield np.ndarray(n_groups, "<u8", data, byte_offset, (bits,)), np.uint64(shift)


def _pack_bits(values: np.ndarray, bits: int) -> bytes:
    groups = np.pad(values.astype(np.uint64), (0, -len(values) % 8)).reshape(-1, 8)
    data = np.zeros(len(groups) * bits + 8, np.uint8)
    for column, (words, shift) in zip(groups.T, _lanes(data, bits)):
        words |= column << shift
    return data[:-8].tobytes()


def _unpack_bits(packed: bytes, bits: int, count: int) -> np.ndarray:
    groups = np.empty((len(packed) // bits, 8), np.uint64)
    data = np.frombuffer(packed + bytes(8), np.uint8)
    for column, (words, shift) in zip(groups.T, _lanes(data, bits)):
        column[:] = words >> shift & np.uint64(2**bits - 1)
    return groups.view(np.int64).ravel()[:count]


def serialise_shard(doc_ids: pa.Array, token_ids: Ragged) -> bytes:
    """Serialise one shard. Documents must be sorted by id, nulls first."""
    grammar, symbols = compress(token_ids.values)
    non_null_doc_ids = doc_ids.drop_null().to_numpy()
    header = _ShardHeader(
        n_docs=len(token_ids),
        n_doc_ids=len(non_null_doc_ids),
        n_terminals=grammar.n_terminals,
        n_rules=len(grammar.lengths),
        n_symbols=len(symbols),
        symbol_bits=max(
            8, (grammar.n_terminals + len(grammar.lengths) - 1).bit_length()
        ),
        length_bits=max(8, int(grammar.lengths.max(initial=0)).bit_length()),
    )
    seek_points = lengths_to_offsets(grammar.symbol_lengths()[symbols])[
        :-1:_SYMBOLS_PER_SEEK_POINT
    ]
    return b"".join(
        [
            _MAGIC,
            np.concatenate(
                [header, non_null_doc_ids, token_ids.offsets[1:], seek_points]
            )
            .astype("<i8")
            .tobytes(),
            _pack_bits(grammar.left, header.symbol_bits),
            _pack_bits(grammar.right, header.symbol_bits),
            _pack_bits(grammar.lengths, header.length_bits),
            _pack_bits(symbols, header.symbol_bits),
        ]
    )


class ShardReader:
    """Loads a shard's index and rules eagerly and reads its symbols on demand."""

    def __init__(self, file: pa.NativeFile) -> None:
        def read_int64s(count: int) -> np.ndarray:
            return np.frombuffer(file.read(8 * count), "<i8", count)

        def read_packed(count: int, bits: int) -> np.ndarray:
            return _unpack_bits(file.read(_packed_size(count, bits)), bits, count)

        if file.read(len(_MAGIC)) != _MAGIC:
            raise ValueError("not a token shard")
        self._header = header = _ShardHeader(
            *read_int64s(len(_ShardHeader._fields)).tolist()
        )
        null_doc_ids = [None] * (header.n_docs - header.n_doc_ids)
        self.doc_ids: list[int | None] = (
            null_doc_ids + read_int64s(header.n_doc_ids).tolist()
        )
        self.doc_offsets = np.append(0, read_int64s(header.n_docs))
        self._marks = read_int64s(-(-header.n_symbols // _SYMBOLS_PER_SEEK_POINT))
        bit_widths = header.symbol_bits, header.symbol_bits, header.length_bits
        self.grammar = Grammar(
            header.n_terminals,
            *(read_packed(header.n_rules, bits) for bits in bit_widths),
        )
        self._file, self._symbols_at = file, file.tell()
        if file.size() != file.tell() + _packed_size(
            header.n_symbols, header.symbol_bits
        ):
            raise ValueError("a token shard is not as long as its header says")

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the shard's token ids in ``[start, stop)`` as unsigned 32-bit integers."""
        if not 0 <= start <= stop <= self.doc_offsets[-1]:
            raise IndexError(f"the shard has no ids {start} to {stop}")
        seek_after_start, seek_after_stop = np.searchsorted(
            self._marks, [start, stop], "right"
        ).tolist()
        first_symbol = (seek_after_start - 1) * _SYMBOLS_PER_SEEK_POINT
        bits = self._header.symbol_bits
        count = (
            min(seek_after_stop * _SYMBOLS_PER_SEEK_POINT, self._header.n_symbols)
            - first_symbol
        )
        byte_offset = self._symbols_at + _packed_size(first_symbol, bits)
        token_offset = self._marks[seek_after_start - 1]
        symbols = _unpack_bits(
            self._file.read_at(_packed_size(count, bits), byte_offset), bits, count
        )
        if stop - start == self.doc_offsets[-1]:
            return self.grammar.expand_all(symbols)
        return self.grammar.expand(symbols, start - token_offset, stop - token_offset)


def _group_into_shards(
    encoded: Iterable[tuple[pa.Array, Ragged]], shard_tokens: int
) -> Iterator[tuple[pa.Array, Ragged]]:
    """Regroup documents into shards of about ``shard_tokens`` tokens, never splitting a document."""
    doc_ids = pa.array([], pa.int64())
    buffer = Ragged(np.zeros(0, np.int32), np.zeros(1, np.int64))
    for batch_doc_ids, batch_tokens in encoded:
        doc_ids = pa.concat_arrays([doc_ids, batch_doc_ids])
        offsets = np.append(
            buffer.offsets, buffer.offsets[-1] + batch_tokens.offsets[1:]
        )
        buffer = Ragged(np.concatenate([buffer.values, batch_tokens.values]), offsets)
        *full_shards, (tail_start, tail_stop) = chunk_bounds(
            buffer.offsets, shard_tokens
        )
        for start, stop in full_shards:
            yield doc_ids[start:stop], buffer.part(start, stop)
        doc_ids = doc_ids[tail_start:]
        buffer = buffer.part(tail_start, tail_stop)
    if len(buffer):
        yield doc_ids, buffer


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenize all texts, append ``end_id`` to each and write the shards to a new directory.

    ``tokenizer_file`` is a ``tokenizers`` JSON file. Documents are sorted by ascending id, nulls
    first, with ties broken by a hash of the text. An empty text encodes to just ``end_id``.
    Returns the manifest, which is written last and serves as the completion marker.
    """
    spark = docs.sparkSession
    if not 0 <= end_id < 2**30 or shard_tokens < 1:
        raise ValueError("end_id must be a token id and shard_tokens positive")
    ship_package(spark)
    tokenizer_json = storage.read_small_file(spark, tokenizer_file).decode()
    encoder = spark.sparkContext.broadcast(TextEncoder(tokenizer_json))
    output_dir = storage.create_folder(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        encode = encoder.value.encode
        encoded = (
            (batch["doc_id"], encode(Ragged.of_bytes(batch["text"])).ending_in(end_id))
            for batch in split_batches(batches, "text")
        )
        for shard_index, (doc_ids, token_ids) in enumerate(
            _group_into_shards(encoded, shard_tokens)
        ):
            file_name = f"tokens-{partition_id:06d}-{shard_index:04d}.bin"
            content = serialise_shard(doc_ids, token_ids)
            with create_file(f"{output_dir}/{file_name}") as file:
                file.write(content)
            location = {
                "file": [file_name],
                "task": [partition_id],
                "number": [shard_index],
            }
            bounds = {"first_doc_id": doc_ids[:1], "last_doc_id": doc_ids[-1:]}
            sizes = {
                "n_docs": [len(token_ids)],
                "n_tokens": [len(token_ids.values)],
                "n_bytes": [len(content)],
            }
            yield pa.record_batch(location | bounds | sizes)

    sorted_docs = docs.select(doc_id(), text()).orderBy("doc_id", F.xxhash64("text"))
    shards = storage.materialize(sorted_docs.mapInArrow(write_partition, _SHARD_SCHEMA))
    ordering = Ordering(["corpus"], ["number"], segment=F.col("task"))
    with_offsets = ordering.scan(
        shards.withColumn("corpus", F.lit(0)), end=running_sum("n_tokens")
    )
    manifest = with_offsets.select(
        *shards.columns, (F.col("end") - F.col("n_tokens")).alias("start")
    )
    return storage.write_table(manifest, f"{output_dir}/{MANIFEST_FILE}")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read ``doc_id, start, n_tokens, ids`` for every document in a directory of shards.

    ``start`` is the document's global token offset. ``ids`` holds little-endian unsigned 32-bit
    integers, including the end-of-document token.
    """
    input_dir = storage.qualify_path(spark, input_dir)

    def read_partition(shards: Iterator[dict]) -> Iterator[tuple]:
        for shard in shards:
            with open_file(f"{input_dir}/{shard['file']}") as file:
                reader = ShardReader(file)
                doc_tokens = Ragged(
                    reader.read(0, shard["n_tokens"]), reader.doc_offsets
                )
            for document_id, start, token_ids in zip(
                reader.doc_ids, doc_tokens.starts.tolist(), doc_tokens
            ):
                yield document_id, shard["start"] + start, len(
                    token_ids
                ), token_ids.tobytes()

    shards = spark.read.parquet(f"{input_dir}/{MANIFEST_FILE}").repartition(
        shuffle_partitions(spark)
    )
    return map_rows(
        shards, read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, input_dir: str, start: int, stop: int
) -> DataFrame:
    """Read the corpus's token ids in ``[start, stop)`` as one ``start, ids`` row per shard.

    Only the symbols that cover the range are read and expanded.
    """
    input_dir = storage.qualify_path(spark, input_dir)

    def read_partition(shards: Iterator[dict]) -> Iterator[tuple]:
        for shard in shards:
            local_start = max(0, start - shard["start"])
            local_stop = stop - shard["start"]
            with open_file(f"{input_dir}/{shard['file']}") as file:
                token_ids = ShardReader(file).read(
                    local_start, min(local_stop, shard["n_tokens"])
                )
            yield shard["start"] + local_start, token_ids.tobytes()

    overlap_end = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop))
    shards = spark.read.parquet(f"{input_dir}/{MANIFEST_FILE}")
    overlapping = shards.where(F.greatest("start", F.lit(start)) < overlap_end)
    return map_rows(
        overlapping.repartition(shuffle_partitions(spark)),
        read_partition,
        "start long, ids binary",
    )
