"""Utilities for paths and intermediate tables on the cluster's shared file system."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pagewright.session import is_local_mode

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
OUTPUT_FOLDER_SETTING = "spark.pagewright.output.dir"
SUCCESS_MARKER = "_SUCCESS"

_scoped_scratch_folders: ContextVar[list[str]] = ContextVar("made_in_block")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with a scheme, so it resolves the same on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or the total size of all files in a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def input_files(rows: DataFrame) -> list[str]:
    """Return the input paths of ``rows`` as a scan reports them: one slash if there is no host.

    Avoids ``DataFrame.inputFiles``, which makes one JVM call per path.
    """
    paths = rows.sparkSession._jvm.scala.Predef.genericWrapArray(rows._jdf.inputFiles())
    return [
        path.replace(":///", ":/", 1)
        for path in paths.mkString("\n").split("\n")
        if path
    ]


def count_input_files(rows: DataFrame) -> int:
    """Count the input files of ``rows`` without fetching their paths."""
    return len(rows._jdf.inputFiles())


def fingerprint_files(spark: SparkSession, paths: str | Sequence[str]) -> int:
    """Return a hash of file metadata that changes when a file is added, removed or replaced."""
    files_df = spark.read.format("binaryFile").load(paths)
    return (
        files_df.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()[0]
        or 0
    )


def matching_paths(spark: SparkSession, pattern: str) -> Iterable[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return (
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def read_small_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file, such as a vocabulary, into driver memory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_small_file(spark: SparkSession, path: str, content: str | bytes) -> None:
    """Create or overwrite a file with in-memory content."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content.encode() if isinstance(content, str) else content)
    finally:
        stream.close()


def publish_small_file(spark: SparkSession, path: str, content: str | bytes) -> None:
    """Like :func:`write_small_file`, but atomic where the file system supports it."""
    parent, separator, name = path.rpartition("/")
    temp_path = f"{parent}{separator}.{name}.{uuid.uuid4().hex}"
    write_small_file(spark, temp_path, content)
    file_system, temp_hadoop_path = _resolve_hadoop_path(spark, temp_path)
    if not file_system.rename(temp_hadoop_path, _resolve_hadoop_path(spark, path)[1]):
        write_small_file(spark, path, content)
        file_system.delete(temp_hadoop_path, False)


@contextmanager
def growing_file(spark: SparkSession, path: str) -> Iterator[Callable[[str], None]]:
    """Create or overwrite a file, and yield a function that appends text and flushes it."""
    shared_file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    # Local checksumming buffers trailing bytes, so disable it on a private FileSystem instance.
    file_system = shared_file_system.newInstance(
        shared_file_system.getUri(), spark._jsc.hadoopConfiguration()
    )
    file_system.setWriteChecksum(False)
    stream = file_system.create(hadoop_path, True)

    def append(text: str) -> None:
        stream.write(text.encode())
        stream.flush()
        stream.hflush()

    try:
        yield append
    finally:
        stream.close()
        file_system.close()


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="pagewright-")


def shared_folder(spark: SparkSession) -> str:
    """Return the folder that is accessible to all executors and survives executor loss.

    It must be configured on a cluster. Only local mode falls back to a temporary folder.
    """
    configured_folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"file:{_local_temp_folder()}"


def create_app_temp_folder(spark: SparkSession, label: str) -> str:
    """Create a subfolder of the shared folder that is deleted when the application exits."""
    path = f"{shared_folder(spark).rstrip('/')}/pagewright-{label}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Like :func:`create_app_temp_folder`, but scoped to any active :func:`short_lived_scratch`."""
    path = create_app_temp_folder(spark, label)
    _scoped_scratch_folders.get([]).append(path)
    return path


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch folders created in this context on exit. Intended for long-running jobs."""
    created_folders: list[str] = []
    token = _scoped_scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for path in created_folders:
            file_system, hadoop_path = _resolve_hadoop_path(spark, path)
            file_system.cancelDeleteOnExit(hadoop_path)
            file_system.delete(hadoop_path, True)


def create_output_folder(spark: SparkSession, label: str) -> str:
    """Return a new output folder for a named query. It is temporary if no output root is set."""
    output_root = spark.conf.get(OUTPUT_FOLDER_SETTING, None)
    return (
        f"{output_root}/{label}-{uuid.uuid4().hex}"
        if output_root
        else create_scratch_folder(spark, label)
    )


def create_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and return its fully qualified path. Raise if it already exists."""
    if exists(spark, path):
        raise FileExistsError(f"{path} exists already")
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return qualify_path(spark, path)


def claim_output_path(spark: SparkSession, path: str) -> None:
    """Mark ``path`` as safe to overwrite, or raise if it holds data this library did not write.

    The hidden ownership marker is stored next to the path so that it survives a partial write.
    """
    parent, separator, name = path.rstrip("/").rpartition("/")
    marker_path = f"{parent}{separator}.{name}.pagewright"
    if exists(spark, marker_path):
        return
    if exists(spark, path):
        raise FileExistsError(
            f"{path} was not written by this library, so it is not replaced"
        )
    write_small_file(spark, marker_path, "")


def _write_and_read(rows: DataFrame, path: str, mode: str) -> DataFrame:
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.parquet(path, mode, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _attach_observation(
    rows: DataFrame, aggregates: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return (
        rows.observe(
            observation, *(column.alias(name) for name, column in aggregates.items())
        ),
        observation,
    )


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to ``path`` as Parquet, overwriting our previous output, and read it back."""
    claim_output_path(rows.sparkSession, path)
    return _write_and_read(rows, path, "overwrite")


def write_observed(
    rows: DataFrame, path: str, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`write_table`, but also compute ``aggregates`` in the same pass."""
    observed_df, observation = _attach_observation(rows, aggregates)
    return write_table(observed_df, path), observation.get


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage. The result survives executor loss.

    Unlike a checkpoint, a Parquet table supports column pruning and gives the optimizer accurate
    size statistics.
    """
    return _write_and_read(
        rows, f"{create_scratch_folder(rows.sparkSession, 'step')}/rows", "error"
    )


def materialize_observed(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also compute ``aggregates`` in the same pass."""
    observed_df, observation = _attach_observation(rows, aggregates)
    return materialize(observed_df), observation.get
