"""Tests that sketch estimates stay within their error bounds relative to exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from pagewright.queries import events, revisions, stage
from tests.support.builders import EPOCH, NOON
from tests.support.tables import Tables, collect_rows


@pytest.fixture(scope="module")
def large(tables, tmp_path_factory):
    """Copy the shared tables and add enough rows to force every sketch to approximate."""
    large_tables = Tables(tmp_path_factory.mktemp("large"))
    rng = random.Random(5)

    def random_page_id():
        return rng.choice(
            [7, int(rng.paretovariate(0.5)), rng.randrange(10**6), rng.randrange(10**6)]
        )

    def random_timestamp():
        return NOON + timedelta(seconds=rng.randrange(4 * 10**7))

    row_factories = {
        "page_revisions": lambda n: {
            "revision_id": n,
            "page_id": random_page_id(),
            "ts": random_timestamp(),
        },
        "staged_pages": lambda n: {
            "page_id": n * n,
            "revision_text": "é" * int(rng.expovariate(0.02)),
        },
        "load_events": lambda n: {
            "event_id": n,
            "run_id": 1,
            "enqueued_ts": NOON,
            "done_ts": random_timestamp(),
        },
    }
    for name, make_row in row_factories.items():
        large_tables.write(
            name, [*tables.rows(name), *map(make_row, range(-60_000, 0))]
        )
    return large_tables


def is_within_rank_tolerance(sorted_values, value, rank, tolerance):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    return min_rank <= max_rank and min_rank - tolerance <= rank <= max_rank + tolerance


def test_approx_page_size_quantiles(spark, large):
    sizes = defaultdict(list)
    for row in large.rows("staged_pages"):
        if row["revision_text"] is not None:
            sizes[bool(row["is_redirect"])].append(len(row["revision_text"].encode()))
    actual = collect_rows(stage.approx_page_size_quantiles(spark, large.path))
    assert sorted(row["permille"] for row in actual) == sorted([500, 900, 990, 999] * 2)
    for row in actual:
        sorted_sizes = sorted(sizes[row["is_redirect"]])
        rank = row["permille"] * len(sorted_sizes) / 1000
        assert row["n_rows"] == len(sorted_sizes)
        assert is_within_rank_tolerance(
            sorted_sizes, row["text_bytes"], rank, 0.0005 * len(sorted_sizes) + 1
        )


def test_approx_latency_quantiles(spark, large):
    latencies_by_run = defaultdict(list)
    millisecond = timedelta(milliseconds=1)
    for event in {
        event["event_id"]: event for event in large.rows("load_events")
    }.values():
        enqueued_ts = event["enqueued_ts"]
        done_ts = event["done_ts"]
        if enqueued_ts and done_ts and done_ts >= enqueued_ts:
            latencies_by_run[event["run_id"]].append(
                (done_ts - EPOCH) // millisecond - (enqueued_ts - EPOCH) // millisecond
            )
    actual = collect_rows(events.approx_latency_quantiles(spark, large.path))
    assert sorted(row["run_id"] for row in actual) == sorted(latencies_by_run)
    for row in actual:
        latencies = sorted(latencies_by_run[row["run_id"]])
        assert (row["n_events"], row["max_ms"]) == (len(latencies), latencies[-1])
        for p in (50, 95, 99):
            assert is_within_rank_tolerance(
                latencies,
                row[f"p{p}_ms"],
                p * len(latencies) / 100,
                0.005 * len(latencies) + 1,
            )


def test_approx_changed_pages(spark, large):
    page_ids_by_period = defaultdict(list)
    for row in large.rows("page_revisions"):
        for period in (
            (f"{row['ts']:%Y-%m}", f"{row['ts']:%Y}", "all") if row["ts"] else ()
        ):
            page_ids_by_period[period].append(row["page_id"])
    actual = collect_rows(revisions.approx_changed_pages(spark, large.path))
    expected_counts = {period: len(ids) for period, ids in page_ids_by_period.items()}
    assert {row["period"]: row["n_rows"] for row in actual} == expected_counts
    for row in actual:
        assert row["changed_pages"] == pytest.approx(
            len(set(page_ids_by_period[row["period"]])), rel=0.05, abs=2
        )


def test_approx_most_revised_pages(spark, large):
    exact_counts = Counter(row["page_id"] for row in large.rows("page_revisions"))
    estimates = dict(revisions.approx_most_revised_pages(spark, large.path).collect())
    total = exact_counts.total()
    assert {
        page for page, count in exact_counts.items() if count > 0.001 * total
    } <= estimates.keys()
    for page, estimate in estimates.items():
        assert (
            exact_counts[page] >= 0.0005 * total
            and abs(estimate - exact_counts[page]) <= 0.0005 * total
        )


@pytest.mark.parametrize("source", ["tables", "large"])
def test_approx_key_ranges(spark, request, source):
    input_tables = request.getfixturevalue(source)
    ids = sorted(
        row["page_id"]
        for row in input_tables.rows("staged_pages")
        if row["page_id"] is not None
    )
    max_range_rows = len(ids) / 16 + 0.005 * len(ids) + 2 * max(Counter(ids).values())
    ranges = sorted(stage.approx_key_ranges(spark, input_tables.path).collect())
    offset = 0
    for expected_no, (range_no, low, high, n_rows) in enumerate(ranges, start=1):
        assert (range_no, low, high) == (
            expected_no,
            ids[offset],
            ids[offset + n_rows - 1],
        )
        assert (
            n_rows == bisect_right(ids, high) - bisect_left(ids, low) <= max_range_rows
        )
        offset += n_rows
    assert offset == len(ids) and len(ranges) <= 16
