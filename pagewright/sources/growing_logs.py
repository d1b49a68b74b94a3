"""A streaming source for text files that are still being appended to.

Spark's file source reads each file only once. This source checkpoints the offset after the last
complete line read from each file and assigns new byte ranges to executors. Each offset is stored
with a fingerprint of the bytes at the start of the file and just before the offset. A mismatch
means a new load has replaced the file, so it is reread from the beginning.
"""

import hashlib
from collections.abc import Iterator
from contextlib import suppress
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from pagewright import storage, tasks
from pagewright.session import set_conf_if_unset, register_pickle_by_value
from pagewright.sources.logs import run_id_from_path
from pagewright.tasks import list_files, open_file

TASK_BYTES = 16 * 2**20

# Without this, availableNow on a Python source would stop after replaying an uncommitted batch.
_AVAILABLE_NOW_WRAPPER_CONF = "spark.sql.streaming.triggerAvailableNowWrapper.enabled"

_FINGERPRINT_BYTES = 256
_SEARCH_BYTES = 2**16
_ARROW_SCHEMA = pa.schema(
    {"path": pa.string(), "byte_offset": pa.int64(), "line": pa.binary()}
)


class _Range(NamedTuple):
    """A file split covering the lines that begin in the byte range ``[start, stop)``."""

    path: str
    start: int
    stop: int


def _file_fingerprint(file: pa.NativeFile, offset: int) -> str | None:
    if offset > file.size():
        return None
    length = min(offset, _FINGERPRINT_BYTES)
    return hashlib.sha1(
        file.read_at(length, 0) + file.read_at(length, offset - length)
    ).hexdigest()


def _last_complete_line_end(file: pa.NativeFile) -> int:
    """Return the offset after the file's last line feed, or 0 if there is none."""
    for stop in range(file.size(), 0, -_SEARCH_BYTES):
        start = max(0, stop - _SEARCH_BYTES)
        if (newline_index := file.read_at(stop - start, start).rfind(b"\n")) >= 0:
            return start + newline_index + 1
    return 0


def _lines(split: _Range) -> Iterator[tuple[int | None, bytes | None]]:
    if split.start == 0:
        yield None, None
    with suppress(FileNotFoundError), open_file(split.path) as file:
        # Read the preceding byte to check whether the split starts on a line boundary.
        offset = file.seek(min(max(0, split.start - 1), file.size()))
        content = bytearray(file.read(split.stop - offset))
        while not content.endswith(b"\n") and (chunk := file.read(_SEARCH_BYTES)):
            content += b"".join(chunk.partition(b"\n")[:2])
        for line in bytes(content).split(b"\n")[:-1]:
            if split.start <= offset < split.stop:
                yield offset, line
            offset += len(line) + 1


class _Tail(DataSourceStreamReader):
    def __init__(self, path: str, task_bytes: int) -> None:
        self._path, self._task_bytes = path, task_bytes
        self._seen: dict[tuple, list] = {}

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        cursors = {}
        for file_info in sorted(list_files(self._path)):
            if file_info in self._seen:
                cursors[file_info] = self._seen[file_info]
                continue
            with suppress(FileNotFoundError), open_file(file_info[0]) as file:
                cursors[file_info] = [
                    offset := _last_complete_line_end(file),
                    _file_fingerprint(file, offset),
                ]
        self._seen = cursors
        return {path: cursor for (path, *_), cursor in cursors.items()}

    def _new_ranges(
        self, path: str, previous: list | None, current: list
    ) -> Iterator[_Range]:
        with suppress(FileNotFoundError), open_file(path) as file:
            # If the file was replaced after this batch was planned, the next batch rereads it.
            if _file_fingerprint(file, current[0]) == current[1]:
                resume_offset = (
                    previous[0]
                    if previous and _file_fingerprint(file, previous[0]) == previous[1]
                    else 0
                )
                for start in range(resume_offset, max(current[0], 1), self._task_bytes):
                    yield _Range(path, start, min(start + self._task_bytes, current[0]))

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        split_groups, group_bytes = [[]], 0
        for path in (path for path, cursor in end.items() if cursor != start.get(path)):
            for split in self._new_ranges(path, start.get(path), end[path]):
                if group_bytes >= self._task_bytes:
                    split_groups, group_bytes = [*split_groups, []], 0
                split_groups[-1].append(split)
                group_bytes += split.stop - split.start + _SEARCH_BYTES
        return [InputPartition(group) for group in split_groups]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for split in partition.value:
            if lines := list(_lines(split)):
                yield pa.record_batch(
                    [[split.path] * len(lines), *zip(*lines)], _ARROW_SCHEMA
                )


class _GrowingFiles(DataSource):
    @classmethod
    def name(cls) -> str:
        return "pagewright_growing_files"

    def schema(self) -> str:
        return "path string, byte_offset long, line binary"

    def streamReader(self, schema) -> _Tail:
        return _Tail(self.options["path"], int(self.options["task_bytes"]))


def tail_logs(
    spark: SparkSession, path: str, task_bytes: int = TASK_BYTES
) -> DataFrame:
    """Stream ``run_id, path, byte_offset, line`` by tailing a log, or all logs under a folder.

    A line is emitted only once it is terminated by a line feed. A row with a null offset and line
    signals that a new or replaced file is being read from the beginning.
    """
    for module in (__name__, tasks.__name__):
        register_pickle_by_value(module)
    set_conf_if_unset(spark, _AVAILABLE_NOW_WRAPPER_CONF, "true")
    spark.dataSource.register(_GrowingFiles)
    reader = spark.readStream.format(_GrowingFiles.name()).option(
        "task_bytes", task_bytes
    )
    return reader.load(storage.qualify_path(spark, path)).select(
        run_id_from_path(F.col("path")).alias("run_id"),
        "path",
        "byte_offset",
        F.make_valid_utf8(F.col("line").cast("string")).alias("line"),
    )
