"""Shared helpers for operators that process a documents table."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagewright.llm.ragged import Ragged, chunk_bounds
from pagewright.operators.joins import join_sparse, materialize_with_size
from pagewright.session import set_conf_if_unset
from pagewright.tasks import ship_package

# Approximate amount of text a task processes at once. A single longer text is processed whole.
BATCH_BYTES = 2 * 2**20

# Spark defaults to 64 MB, which the JVM and the Python worker would each hold off-heap.
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Composite key that identifies documents even when ids are null or duplicated.
DOC_KEY = ("doc_id", "text_hash")


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit("")).alias("text")


def valid_text() -> Column:
    """Return :func:`text` with invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8(text()).alias("text")


def key_columns() -> list[Column]:
    """Return the column expressions for :data:`DOC_KEY`."""
    return [doc_id(), F.xxhash64(text()).alias("text_hash")]


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded`` on :data:`DOC_KEY`.

    If there are too many excluded keys to broadcast, only texts that might match are shuffled.
    """
    keys, size = materialize_with_size(excluded.select(*DOC_KEY).distinct())
    keys = keys.select(F.struct(*DOC_KEY).alias("key"))
    packed = docs.select(
        F.struct("*").alias("row"), F.struct(*key_columns()).alias("key")
    )
    return join_sparse(packed, keys, size, ["key"], "left_anti").select("row.*")


def _arrow_to_ragged(column: pa.Array) -> Ragged:
    return (
        Ragged.of_lists(column)
        if pa.types.is_list(column.type)
        else Ragged.of_bytes(column)
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a task's batches so that each holds about ``target_size`` values in ``column``."""
    for batch in batches:
        for start, stop in chunk_bounds(
            _arrow_to_ragged(batch[column]).offsets, target_size
        ):
            yield batch.slice(start, stop - start)
    # Workers are reused across tasks and would otherwise retain their peak memory in later stages.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _prepare_workers(spark: SparkSession) -> None:
    ship_package(spark)
    set_conf_if_unset(spark, _ARROW_BATCH_SETTING, str(2 * BATCH_BYTES))


def filter_by_text(
    docs: DataFrame, text_col: Column, predicate: Callable[[Ragged], np.ndarray]
) -> DataFrame:
    """Filter rows with a vectorized ``predicate`` on their text. Other columns stay in the JVM."""
    _prepare_workers(docs.sparkSession)

    @F.arrow_udf("boolean")
    def predicate_udf(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_batches(
            (pa.record_batch({"text": array}) for array in arrays), "text"
        ):
            yield pa.array(predicate(Ragged.of_bytes(batch["text"])))

    return docs.where(predicate_udf(text_col))


def map_column(
    df: DataFrame,
    column: str,
    batch_fn: Callable[..., Mapping[str, np.ndarray | pa.Array]],
    schema: str,
    extra_cols: Iterable[str] = (),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Replace a text or list column with the columns in ``schema``, computed per batch.

    ``batch_fn`` receives the column's bytes or values as a :class:`Ragged`, followed by the non-null
    numeric columns named in ``extra_cols``, which are also dropped. Other columns pass through.
    """
    _prepare_workers(df.sparkSession)
    extra_cols, added_schema = list(extra_cols), StructType.fromDDL(schema)
    passthrough_fields = [
        field for field in df.schema if field.name not in (column, *extra_cols)
    ]
    output_schema = StructType(passthrough_fields + added_schema.fields)

    def compute_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, column, batch_bytes):
            computed = batch_fn(
                _arrow_to_ragged(batch[column]),
                *(batch[name].to_numpy() for name in extra_cols)
            )
            passthrough = [batch[field.name] for field in passthrough_fields]
            yield pa.record_batch(
                passthrough + [computed[name] for name in added_schema.names],
                output_schema.names,
            )

    return df.mapInArrow(compute_batches, output_schema)
