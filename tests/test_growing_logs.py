"""Tests for tailing text logs that grow, end mid-character or are replaced."""

from datetime import timedelta
from itertools import accumulate

from pagewright.sources.growing_logs import tail_logs
from pagewright.streaming.logs import LogTailer
from tests.support.builders import NOON, build_log_line, build_run_log


def parse_complete_lines(run_id: int, content: bytes) -> list[tuple]:
    lines = content.split(b"\n")[:-1]
    offsets = accumulate((len(line) + 1 for line in lines), initial=0)
    return [
        (run_id, n, offset, line.decode())
        for n, (line, offset) in enumerate(zip(lines, offsets), 1)
    ]


def test_tailer_reads_complete_lines_exactly_once_and_resets_on_replaced_log(
    spark, tmp_path
):
    (log_dir := tmp_path / "my logs").mkdir()
    lines = [row["line"] for row in build_run_log(1, [10] * 30)]
    full_log = "\n".join(
        [*lines[:10], "", "no\rpoint é", *lines[10:], "unfinished"]
    ).encode()
    mid_char_offset = full_log.index("é".encode()) + 1
    short_log = full_log[: full_log.index(b"\n\n")]
    # Run 2's log is replaced twice: first by a longer file, then by an empty one.
    replacement_log = (
        f"{build_log_line(NOON + timedelta(days=1), 7)}\n{'x' * 2_000}\n".encode()
    )

    def write_and_tail(**contents: bytes) -> dict:
        for name, content in contents.items():
            (log_dir / f"{name}.log").write_bytes(content)
        tailer = LogTailer(spark, str(tmp_path / "job"))
        tailer.catch_up(tail_logs(spark, str(log_dir), task_bytes=700))
        expected = [
            parse_complete_lines(int(name[-1]), content)
            for name, content in contents.items()
        ]
        assert sorted(row[:4] for row in tailer.result().collect()) == sum(expected, [])
        status_df = tailer.status().select(
            "run_id", "n_lines", "n_points", "total_pages", "pages_ps"
        )
        return {row[0]: row[1:] for row in status_df.collect()}

    assert write_and_tail(run1=full_log[:mid_char_offset], run2=short_log) == {
        1: (11, 10, 90, 20.0),
        2: (9, 9, 80, 20.0),
    }
    assert write_and_tail(run1=full_log, run2=replacement_log) == {
        1: (33, 31, 300, 20.0),
        2: (2, 1, 7, None),
    }
    for commit_file in (tmp_path / "job/checkpoint/commits").glob("*1*"):
        commit_file.unlink()
    assert write_and_tail(run1=full_log, run2=b"", run3=b"new\n") == {
        1: (33, 31, 300, 20.0),
        2: (0, 0, None, None),
        3: (1, 0, None, None),
    }
