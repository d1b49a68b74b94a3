"""Tests for restarting the corpus pipeline after a failure or an input change."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture
def job(spark, tmp_path, monkeypatch):
    """Provide a runner for a three-stage pipeline in which each stage drops one ID.

    The runner returns the indexes of the stages that started and the remaining IDs.
    """
    write_ids(tmp_path, "documents", range(5))
    write_ids(tmp_path, "benchmark", range(1))

    def run_pipeline(failing_stage: int | None = None) -> tuple[list[int], list[int]]:
        started_stages = []

        def make_stage(index: int):
            def stage(spark, docs, sf_dir):
                started_stages.append(index)
                if index == failing_stage:
                    return docs.where(
                        F.assert_true(docs.doc_id < 4, "broken stage").isNull()
                    )
                return docs.where(docs.doc_id != index)

            return f"without_{index}", stage

        monkeypatch.setattr(corpus_pipeline, "STAGES", [*map(make_stage, range(3))])
        corpus_pipeline.main(
            ["--tables", str(tmp_path), "--out-dir", f"{tmp_path}/out"]
        )
        remaining_rows = spark.read.parquet(
            f"{tmp_path}/out/without_2.parquet"
        ).collect()
        return started_stages, sorted(row.doc_id for row in remaining_rows)

    return run_pipeline


def write_ids(directory, name: str, ids: range) -> None:
    pq.write_table(pa.table({"doc_id": ids}), directory / f"{name}.parquet")


def test_resumes_from_failed_stage(job):
    with pytest.raises(Exception, match="broken stage"):
        job(failing_stage=1)
    assert job() == ([1, 2], [3, 4])
    assert job() == ([], [3, 4])


@pytest.mark.parametrize(
    "table, left", [("documents", [3, 4, 5]), ("benchmark", [3, 4])]
)
def test_changed_input_reruns_all_stages(job, tmp_path, table, left):
    job()
    write_ids(tmp_path, table, range(6))
    assert job() == ([0, 1, 2], left)


def test_does_not_overwrite_externally_written_table(job, tmp_path):
    (tmp_path / "out").mkdir()
    write_ids(tmp_path / "out", "without_0", range(9))
    with pytest.raises(FileExistsError):
        job()
    assert len(pq.read_table(tmp_path / "out/without_0.parquet")) == 9
