"""Helpers for Python tasks on executors: package distribution and shared storage access.

Tasks access files through Arrow, which supports mounted folders, HDFS, S3 and Google Cloud Storage.
"""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import quote
from weakref import WeakSet

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagewright import storage

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Flush buffered rows to the JVM at this size. A fixed per-row estimate covers small values.
_BATCH_BYTES = 2 * 2**20
_ROW_BYTES = 512

_contexts_with_package = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so tasks can import it on executors where it is not installed."""
    context = spark.sparkContext
    package_root = Path(__file__).parent
    # A package imported from an archive was already distributed with the application.
    if context in _contexts_with_package or not package_root.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_root.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_root.parent).as_posix(), module.read_bytes()
            )
    path = f"{storage.create_app_temp_folder(spark, 'code')}/{package_root.name}-{uuid.uuid4().hex}.zip"
    storage.write_small_file(spark, path, zip_buffer.getvalue())
    context.addPyFile(path)
    _contexts_with_package.add(context)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func``, for processing files and whole records."""
    ship_package(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, 64)
            for batch in batches
            for offset in range(0, len(batch), 64)
        )
        buffered_rows, buffered_bytes = [], 0
        for row in func(row for chunk in chunks for row in chunk.to_pylist()):
            buffered_rows.append(row)
            buffered_bytes += _ROW_BYTES + sum(
                len(value) for value in row if isinstance(value, bytes)
            )
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*buffered_rows)), arrow_schema)
                buffered_rows, buffered_bytes = [], 0
        if buffered_rows:
            yield pa.record_batch(list(zip(*buffered_rows)), arrow_schema)

    return df.mapInArrow(process_batches, output_schema)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = path.partition(":")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, '/:@')}"
    )


def list_files(path: str) -> Iterator[tuple[str, int, int]]:
    """Yield the path, size and mtime of a file, or of every non-hidden file under a folder."""
    file_system, resolved_path = _resolve_filesystem(path)
    entries = [file_system.get_file_info(resolved_path)]
    if entries[0].type == fs.FileType.Directory:
        entries = file_system.get_file_info(
            fs.FileSelector(resolved_path, recursive=True)
        )
    for entry in entries:
        relative_path = entry.path.removeprefix(resolved_path)
        if entry.is_file and "/." not in relative_path and "/_" not in relative_path:
            yield path + relative_path, entry.size, entry.mtime_ns


def open_file(path: str) -> pa.NativeFile:
    """Open a path from :func:`~pagewright.storage.qualify_path` for random-access reading."""
    file_system, resolved_path = _resolve_filesystem(path)
    return file_system.open_input_file(resolved_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to ``path`` when complete, so task retries are safe."""
    file_system, resolved_path = _resolve_filesystem(path)
    folder, _, name = resolved_path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    file_system.move(temp_path, resolved_path)
