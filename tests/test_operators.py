"""Tests for the core operators, using standard Spark windows and pure Python as references."""

import hashlib
import random
from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pagewright import cli, storage
from pagewright.operators import chains, joins, ordered, throughput
from pagewright.operators.sampler import select_samples
from pagewright.queries import events, stage
from pagewright.schemas import METRICS_SCHEMA
from pagewright.sinks.logs import write_run_logs
from pagewright.sources.logs import read_log_lines
from tests.support import by_hand
from tests.support.builders import EPOCH, NOON
from tests.support.tables import assert_same_rows, create_df, collect_rows


def test_segmented_windows_match_standard_windows(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice("aaaabc"), n, rng.randrange(-9, 9))
        for n in rng.sample(range(-300, 300), 250)
    ]
    df = spark.createDataFrame(rows, "key STRING, position LONG, value LONG")
    ordering = ordered.Ordering(["key"], ["position"], F.shiftright("position", 5))
    reference_window = Window.partitionBy("key").orderBy("position")

    scanned_df = ordering.scan(
        df,
        nth=ordered.row_number(),
        total=ordered.running_sum("value"),
        record=ordered.running_max("value", include_row=False),
        following=ordered.next_value("position"),
        least=ordered.group_aggregate(F.min, "value"),
    )
    expected_cols = {
        "nth": F.row_number().over(reference_window),
        "total": F.sum("value").over(reference_window),
        "record": F.max("value").over(
            reference_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "following": F.lead("position").over(reference_window),
        "least": F.min("value").over(Window.partitionBy("key")),
    }
    assert_same_rows(scanned_df, df.withColumns(expected_cols))

    def build_rolling_cols(window):
        return {"recent": F.collect_list("value").over(window.rowsBetween(-3, 0))}

    assert_same_rows(
        ordering.look_back(df, 3, build_rolling_cols),
        df.withColumns(build_rolling_cols(reference_window)),
    )


def test_segment_size_is_bounded_when_all_timestamps_tie(spark):
    tied_df = spark.range(200_000).selectExpr("1 AS key", "0 AS ts", "-id AS tie_break")
    ordering, segmented_df = ordered.Ordering.by_sorting(
        tied_df, ["key"], ["ts", "tie_break"]
    )
    assert (
        segmented_df.groupBy(ordering.segment).count().agg(F.max("count")).first()[0]
        <= 2**16
    )
    numbered_df = ordering.scan(segmented_df, nth=ordered.row_number())
    assert numbered_df.where("nth = 200000 + tie_break").count() == 200_000


def test_salted_join_salts_only_hot_keys_and_matches_unsalted_join(spark):
    join_key = F.when(F.col("id") % 3 == 0, 4).when(F.col("id") % 3 == 1, F.col("id"))
    facts_df = spark.range(90_000).withColumn("key", join_key)
    lookup_df = spark.range(0, 90_000, 2).selectExpr("id AS key", "-id AS found")
    # Key 4 and null each fill exactly four salt buckets, but the sketch may slightly overestimate.
    bucket_counts = list(joins.find_hot_keys(facts_df, "key").values())
    assert len(bucket_counts) == 2 and set(bucket_counts) <= {4, 5}
    joined_df = joins.salted_join(facts_df, lookup_df, "key", ["id"], "left")
    assert_same_rows(joined_df, facts_df.join(lookup_df, "key", "left"))


@pytest.mark.parametrize("broadcast_bytes", [0, joins.BROADCAST_BYTES])
def test_traverses_chains_exceeding_in_memory_node_limit(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(chains, "_NODES_IN_MEMORY", 10)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "MIN_PIECE_ROWS", 1)
    node_ids = random.Random(4).sample(range(1_000), 120)
    links = dict(zip(node_ids, node_ids[1:] + [None]))
    links |= {node_ids[20]: node_ids[3], node_ids[50]: -7, node_ids[60]: node_ids[60]}
    links |= {source: node_ids[70] for source in range(2_000, 2_060)}

    expected = []
    for start in links:
        node, hops = start, 0
        while links[node] in links and hops <= len(links):
            node, hops = links[node], hops + 1
        chain_end = {"last": node, "target": links[node], "hops": hops}
        has_cycle = hops > len(links)
        expected.append(
            {"node": start, "loops": has_cycle}
            | (dict.fromkeys(chain_end) if has_cycle else chain_end)
        )
    links_df = spark.createDataFrame(links.items(), "node LONG, target LONG")
    assert_same_rows(chains.traverse_links(links_df), expected)


@pytest.mark.parametrize("gap_ms", [1, 70_000, 3_000_000])
def test_sampling_across_segments_matches_sequential_scan(spark, gap_ms):
    rng = random.Random(gap_ms)
    timestamps_by_job = {
        1: range(-(10**7), 10**7, 10_000),
        2: sorted(rng.sample(range(2 * 10**7), 1_500)),
        3: [2**20 * n + offset for n in range(9) for offset in (-1, 0)],
    }
    readings, expected = [], []
    for job_id, timestamps in timestamps_by_job.items():
        last_sample_ms = None
        for ms in timestamps:
            readings.append(
                {
                    "job_id": job_id,
                    "ts": EPOCH + timedelta(milliseconds=ms),
                    "total_pages": ms,
                }
            )
            if last_sample_ms is None or ms - last_sample_ms >= gap_ms:
                previous_state = {
                    "origin_ms": timestamps[0],
                    "previous_ms": last_sample_ms,
                    "previous_pages": last_sample_ms,
                }
                expected.append(readings[-1] | previous_state)
                last_sample_ms = ms
    assert_same_rows(
        select_samples(create_df(spark, "counter_readings", readings), gap_ms), expected
    )


def test_checksum_audit(spark, tables):
    expected = []
    for row in tables.rows("wiki_pages"):
        text, stored = row["revision_text"], row["sha1"]
        digest = int(hashlib.sha1((text or "").encode()).hexdigest(), 16)
        computed = None if text is None else np.base_repr(digest, 36).lower().zfill(31)
        if computed is None or computed != stored:
            status = (
                "no_text" if text is None else "mismatch" if stored else "no_checksum"
            )
            expected.append(
                {
                    "page_id": row["page_id"],
                    "status": status,
                    "sha1": stored,
                    "computed": computed,
                }
            )
    assert_same_rows(stage.checksum_audit(spark, tables.path), expected)


def test_written_log_lines_contain_event_metrics(spark, tables):
    rows = collect_rows(events.metrics_log_write(spark, tables.path))
    for row in rows:
        ts_prefix, _, payload = row.pop("line").partition("] ")
        assert ts_prefix == f"[{row['ts'].isoformat(timespec='milliseconds')}Z"
        assert list(by_hand.parse_json_object(payload).items()) == [
            (name, row[name]) for name in METRICS_SCHEMA.names
        ]
    assert_same_rows(rows, tables.sql(events.LOGGED_METRICS_SQL))


def test_write_run_logs_overwrites_only_affected_partition_and_preserves_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("pagewright.sinks.logs.LINES_PER_PART", 100)

    def write_logs(seconds_by_run):
        completed_events = [
            {
                "event_id": 1_000 * run_id + n,
                "run_id": run_id,
                "done_ts": NOON + timedelta(seconds=n),
            }
            for run_id, seconds in seconds_by_run.items()
            for n in range(seconds)
        ]
        write_run_logs(
            throughput.sample_metrics(
                create_df(spark, "load_events", completed_events)
            ),
            str(tmp_path),
        )

    write_logs({1: 300, 2: 9})
    write_logs({2: 4})
    assert len(list(tmp_path.glob("run_id=1/part-*"))) > 1
    lines = read_log_lines(spark, str(tmp_path)).orderBy("run_id", "line_no").collect()
    assert [line["line_no"] for line in lines] == [*range(1, 301), *range(1, 5)]
    assert lines == sorted(lines, key=lambda line: (line["run_id"], line["line"]))


def test_materialize_writes_to_session_shared_folder(spark):
    shared_dir = storage.shared_folder(spark).removeprefix("file:")
    assert all(
        shared_dir in path for path in storage.materialize(spark.range(3)).inputFiles()
    )


def test_short_lived_scratch_removes_only_folders_created_in_context(spark):
    existing_dir = storage.create_scratch_folder(spark, "test")
    with storage.short_lived_scratch(spark):
        scoped_dir = storage.create_scratch_folder(spark, "test")
    assert storage.exists(spark, existing_dir) and not storage.exists(spark, scoped_dir)


def test_query_command_saves_result_and_intermediate_tables(spark, tables, tmp_path):
    cli.main(
        ["query", "kv_export", "--tables", tables.path, "--out-dir", str(tmp_path)]
    )
    (pairs_dir,) = tmp_path.glob("export-*/pairs")
    assert (
        pq.read_table(pairs_dir).num_rows
        == pq.read_table(tmp_path / "kv_export").num_rows
        > 0
    )
