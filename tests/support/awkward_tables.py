"""Synthetic edge-case rows, both valid and corrupt, to add to the base test tables.

Gaps in positions and timestamps are large enough to cross the segment boundaries of large groups.
"""

import bz2
import random
import re
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from pathlib import Path

from pagewright.sources.tables import TABLE_SCHEMAS
from tests.support.builders import (
    EPOCH,
    DUMP_HEADER,
    NOON,
    DUMP_TRAILER,
    build_block_file,
    serialize_block,
    build_dump_xml,
    flat,
    build_log_line,
    build_page_xml,
    serialize_record,
    build_revision_xml,
)
from tests.support.tables import Tables

# Generated IDs start here to avoid collisions with IDs in the base tables.
FIRST_ID = 1_000_000

# Just before the Unix epoch and each DST transition in the test session's time zone.
START_TIMESTAMPS = (
    EPOCH - timedelta(seconds=7),
    datetime(2024, 3, 10, 1, 59, 50),
    datetime(2024, 11, 3, 1, 59, 50),
)

INTEGERS = (
    " 12\n",
    "+7",
    "-0",
    "010",
    "",
    "1.0",
    "0x1A",
    "1_000",
    "1 2",
    "\u0661",
    "\u00a05",
    "5L",
)
BOUNDARY_INTEGERS = (
    2**31 - 1,
    2**31,
    -(2**31),
    -(2**31) - 1,
    2**63 - 1,
    2**63,
    -(2**63),
    "0" * 30 + "9",
)
BOOLEANS = ("true", "YES", "False", "no", "1", "t", " true", "")
TIMESTAMPS = (
    "2024-03-10T02:30:00",
    "2024-05-01T02:00:01.9+02:00",
    "2024-05-01T02:00:01.1234567891-23:59",
    "1969-12-31T23:59:59.5Z",
    "1500-02-28T00:00:00Z",
    "2024-02-29T00:00:00-00:30",
    "2023-02-29T00:00:00Z",
    "2024-05-01T24:00:00Z",
    "2024-05-01T00:00:60Z",
    "2024-05-01T00:00:00+24:00",
    "2024-05-01T00:00:00+0200",
    "2024-05-01T00:00:00.Z",
    "2024-05-01T00:00:00Z\n",
    "2024-05-01 00:00:00",
    "0000-01-01T00:00:00Z",
    "2024-05-01",
    "",
)
TEXTS = (
    "",
    " \n\t",
    "  a &amp; é 😀 ",
    "&lt;b&gt;x&lt;/b&gt; &amp;lt; &#60;&#x1F600; > ]]",
    "a\r\nb\rc&#13;",
    "a<!-- <b> --> <?pi <c> ?>b",
    "<![CDATA[<Title>x</Title></page> & ]]>",
    "null",
    "a<b>x</b>",
    "<b/>",
    "a<text>b</text>",
    "a & b",
    "&nbsp;",
    "&#1;",
    "a]]>b",
    "\uffff",
)
PAGE_EXTRAS = (
    "<Title>other</Title><ID>x</ID><Revision/>",
    '<x:title>other</x:title><title xmlns="urn:x" a="/>">second</title>',
    "<title><b/></title><title>last</title>",
    "<title/>",
    "<id>junk</id><id>77</id>",
    "<upload><id>u</id><title><b/></title><revision><timestamp>n/a</timestamp></revision></upload>",
    "<page><id>5</id></page>",
    "<revisions>x</revisions><titles><b/></titles><title-x/><é/><_title/><e n='1'/>",
    "loose text<!-- <hidden/> --><![CDATA[<hidden/>]]>",
    "<redirect/>",
    "<is_redirect>no</is_redirect><redirect title='A &amp; \"B\"&#10;'/>",
    '<redirect title="a"/><redirect other="b"><title>c</title></redirect>',
    '<redirect title="right" Title="wrong"/><Redirect title="x"/>',
    '<redirect TITLE="wrong"/>',
    '<u a="1" a="2"/>',
    "<u></U>",
    "</page><page>",
)

JSON_DOCUMENTS = (
    None,
    "",
    "{}",
    " {\n} ",
    "null",
    "12",
    '"{}"',
    "[{}]",
    "{} {}",
    "{},{}",
    '{},{"end":0}]',
    "{}]",
    '{}"',
    '{"id":1,}',
    "{'id':1}",
    '{"id":01}',
    '{"x":NaN}',
    '{"x":"a\tb"}',
    '{"x":"\\q"}',
    '{"title":"cut',
    '{"title":["a"}],"id":1}',
    '{"title":"\\u00e","id":1}',
    '{"title":"\'a\\"b\\\\ \\u00e9 😀","Title":5,"end":1}',
    '{"\\u0069d":3,"title":""}',
    '{"id":"x","id":4,"title":"a","title":null}',
    '{"title":123456789012345678901234567890,"id":9223372036854775807}',
    '{"title":1.0,"id":9223372036854775808}',
    '{"title":false,"id":1.0,"is_redirect":0.0}',
    '{"title":["a"],"id":1e2,"is_redirect":[]}',
    '{"title":1e999,"id":-0,"is_redirect":100000000000000000000}',
    '{"title":"true","id":" +5\\n","is_redirect":"yEs"}',
    '{"id":true,"is_redirect":" no"}',
    '{"is_redirect":0,"revisions":null}',
    '{"is_redirect":true,"revisions":null,"x":{"id":"nested"}}',
    '{"x":{"revisions":null}}',
    '{"revisions":"[]"}',
    '{"revisions":{"id":1}}',
    '{"revisions":[null,1,"a",[],{"id":2}]}',
    '{"revisions":["{\\"id\\":2}"]}',
    '{"revisions":[[{"id":2}]]}',
    '{"revisions":[{"id":"x","id":"7","timestamp":"2024-03-10T02:30:00.25+01:00"},{"id":"x"}]}',
    '{"revisions":[{"id":{},"timestamp":5,"parentid":"junk"}]}',
)


def _maybe_null(
    rng: random.Random, value: object, null_probability: float = 0.08
) -> object:
    return None if rng.random() < null_probability else value


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 5)


def generate_mutations(
    texts: Sequence[str], tokens: Sequence[str], count: int
) -> Iterator[str]:
    """Yield texts with random insertions, deletions or uppercasing, mostly near punctuation."""
    rng = random.Random(count)
    for text in rng.choices(texts, k=count):
        for _ in range(rng.choice([1, 1, 2, 3])):
            boundaries = [
                match.start() + rng.randrange(2) for match in re.finditer(r"\W", text)
            ]
            offset = rng.choice([*boundaries, *rng.choices(range(len(text) + 1), k=5)])
            head, tail = text[:offset], text[offset:]
            extended_tail = rng.choice(tokens) + tail
            text = head + rng.choice(
                [*[extended_tail] * 6, tail[2:], tail[:1].upper() + tail[1:]]
            )
        yield text


def make_edge_case_pages() -> list[str]:
    """Build pages covering each parsing rule, plus chained, dangling and cyclic redirects."""
    revision = build_revision_xml()
    bodies = [
        *(
            build_revision_xml(revision_id=value)
            for value in (*INTEGERS, *BOUNDARY_INTEGERS, None)
        ),
        *(f"<is_redirect>{value}</is_redirect>{revision}" for value in BOOLEANS),
        *(build_revision_xml(timestamp=value) for value in (*TIMESTAMPS, None)),
        *(build_revision_xml(text=value) for value in (*TEXTS, None)),
        *(revision + extra for extra in PAGE_EXTRAS),
        build_revision_xml(
            more='<parentid>-1</parentid><text bytes="0" /><sha1/><minor/><minor/><Text/>'
        ),
        build_revision_xml(
            more="<contributor><id>x</id></contributor><parentid>-2</parentid>"
        ),
        build_revision_xml("x", "y", "<b/>") + "<is_redirect>z</is_redirect>",
        build_revision_xml("x", "y") + "<is_redirect>z</is_redirect>",
        build_revision_xml(1, "y") + "<is_redirect>z</is_redirect>",
        "",
        "<revision/>",
        "<revision/><revision/>",
        revision + build_revision_xml(timestamp="never"),
        build_revision_xml(9, "2024-05-01T12:00:00.5Z")
        + revision
        + build_revision_xml(99, None),
        build_revision_xml(11, text="a") + build_revision_xml(11, text="b") + revision,
        build_revision_xml(text="long " * 300_000),
    ]
    pages = [
        build_page_xml(FIRST_ID + n, f"Page {n}", body) for n, body in enumerate(bodies)
    ]
    valid_page = build_page_xml(FIRST_ID, "Page 0", build_revision_xml(text="repeated"))
    pages += [
        valid_page,
        valid_page + "x",
        valid_page + "<!-- end -->",
        valid_page[:-12],
        valid_page[:40],
        "<page></page>",
    ]
    pages += [
        build_page_xml(None),
        build_page_xml(None, body=revision + revision),
        build_page_xml(2**31),
        build_page_xml("x", body=""),
    ]

    redirects = {f"Chain {n}": f"Chain {n + 1}" for n in range(40)} | {
        "Chain 40": "Page 1"
    }
    redirects |= {
        "Self": "Self",
        "A": "B",
        "B": "C",
        "C": "A",
        "Tail": "A",
        "Lost": "page 1",
        "Via": "Lost",
    }
    for index, (title, target) in enumerate(
        [*redirects.items(), ("A", "Page 1"), ("Blank", "")]
    ):
        pages.append(
            build_page_xml(
                FIRST_ID + 1000 + index,
                title,
                f'<redirect title="{target}" />{revision}',
            )
        )
    return pages


def _generate_dump_fragments(_rng: random.Random) -> Iterator[dict]:
    files = {
        "awkward": [DUMP_HEADER, *make_edge_case_pages(), DUMP_TRAILER],
        "frame only": [f" \n{DUMP_HEADER}{DUMP_TRAILER} "],
        "inside out": [
            DUMP_TRAILER,
            build_page_xml(FIRST_ID + 5000),
            DUMP_HEADER,
            '<page id="1"></page>',
        ],
        "trailer attached": [
            DUMP_HEADER,
            build_page_xml(FIRST_ID + 5001) + DUMP_TRAILER,
        ],
    }
    for name, fragments in files.items():
        for index, xml in enumerate(fragments):
            yield {"dump_file": name, "seq": index**3 - 1000, "xml": xml}


def _generate_dump_archives(_rng: random.Random) -> Iterator[dict]:
    def compress(document: str) -> bytes:
        return bz2.compress(document.encode())

    dump_xml = build_dump_xml(
        [
            build_page_xml(FIRST_ID + 1, body=build_revision_xml(text="tie")),
            "<page/>",
            "<page a='1'/>",
        ]
    )
    contents = [
        compress(build_dump_xml([page])) for page in make_edge_case_pages()[:100]
    ]
    contents += [
        compress(dump_xml),
        compress(f'\ufeff<?xml version="1.0"?>\n{dump_xml}<!-- end -->'),
        compress(dump_xml[:90]) + compress(dump_xml[90:]),
        compress(
            build_dump_xml(
                [
                    f"<held>{build_page_xml()}</held>",
                    build_page_xml(7).replace("<page>", '<page n="1">'),
                ]
            )
        ),
        compress(f"<export>{dump_xml}{build_page_xml()}</export>"),
        compress(dump_xml + dump_xml),
        compress(dump_xml[:-5]),
        compress(""),
        bz2.compress(b"<mediawiki>\xff</mediawiki>"),
        compress(dump_xml)[:-3],
        compress(dump_xml[:-20] + "<<" + "x" * 3_000_000)[:-3],
        dump_xml.encode(),
        b"",
    ]
    for index, content in enumerate(contents):
        yield {
            "file_name": f"awkward-{index:03d}.bz2",
            "arrived_ts": NOON,
            "content": content,
        }


def _generate_page_records(_rng: random.Random) -> Iterator[dict]:
    for index, doc in enumerate(JSON_DOCUMENTS):
        yield {"record_id": FIRST_ID + index, "doc": doc}


def _generate_block_files(rng: random.Random) -> Iterator[dict]:
    row = flat(FIRST_ID, title=None, sha1="", revision_text=" é😀\n", parent_id=-2)
    record = serialize_record(row)
    valid_block = serialize_block([row, flat(FIRST_ID + 1, is_redirect=True)])
    contents = [
        valid_block,
        serialize_block(
            [flat(2**40), flat(FIRST_ID + 2, revision_id=2**31), flat(FIRST_ID + 2)],
            ">",
        ),
        serialize_block([flat(FIRST_ID + 3, is_redirect=2, ts=datetime(1969, 1, 1))]),
        serialize_block([]),
        build_block_file(b"\xfe\xd0" + record + b"\xd0\xd0" + record),
        build_block_file(b"\xfe" + record + record[:-1]),
        build_block_file(b"\xfe" + record + record[:-6]),
        build_block_file(b"\xfe" + record + b"\x00"),
        build_block_file(b"\xfe" + serialize_record(row, seconds=253_402_300_800)),
        serialize_block([row | {"title": b"\xed\xa0\x80"}]),
        build_block_file(record),
        build_block_file(b""),
        valid_block[:-1] + bytes([valid_block[-1] ^ 1]),
        valid_block[:-1],
        valid_block[:4],
        valid_block[1:],
        b"\x94",
        b"",
    ]
    file_numbers = [
        2,
        3,
        3,
        7,
        65_535,
        65_536,
        65_540,
        200_000,
        2**40,
        2**63 - 1,
        2**63,
        0,
        *range(9, 15),
    ]
    for folder in ("awkward", "awkward-2"):
        for index, (file_no, content) in enumerate(
            zip(file_numbers, rng.sample(contents, len(contents)))
        ):
            modified_ts = NOON + timedelta(seconds=rng.randrange(5))
            name = f"{file_no:07d} copy {index}.zwi"
            yield {
                "folder": folder,
                "file_name": name,
                "modified_ts": modified_ts,
                "content": content,
            }
    for folder, name in (
        ("strays", "1.ZWI"),
        ("strays", "2.zwi.tmp"),
        ("unnumbered", "spare.zwi"),
    ):
        yield {
            "folder": folder,
            "file_name": name,
            "modified_ts": EPOCH,
            "content": valid_block,
        }


def _generate_flat_row(rng: random.Random, page_id: int | None) -> dict:
    return {
        "page_id": page_id,
        "revision_id": _maybe_null(rng, rng.choice([10, 10, 11, -(2**31)])),
        "parent_id": rng.choice([None, None, None, -1, -2]),
        "ts": _maybe_null(
            rng,
            rng.choice(
                [NOON, NOON, START_TIMESTAMPS[0] + timedelta(microseconds=1_500)]
            ),
            0.2,
        ),
        "sha1": rng.choice([None, "", *["phoiac9h4m842xq45sp7s6u21eteeq1"] * 4]),
        "is_redirect": rng.random() < 0.1,
        "revision_text": rng.choice([None, "", "", "", " ", 'é😀 "\\\r\n']),
        "title": rng.choice([None, "a", "a", "a", "a", "A", "a "]),
    }


def _generate_staged_pages(rng: random.Random) -> Iterator[dict]:
    for index in range(400):
        row = _generate_flat_row(
            rng, FIRST_ID + rng.choice([0, rng.randrange(150), rng.randrange(150)])
        )
        if rng.random() < 0.2:
            bad_id = rng.choice([None, 2**31, -(2**63)])
            row[rng.choice(["page_id", "revision_id", "parent_id"])] = bad_id
        row["is_redirect"] = _maybe_null(rng, row["is_redirect"])
        yield row | {
            "stage_file": rng.choice(["a", "a-1", "\uff5e", "😀"]),
            "row_no": index - 50,
        }
    yield flat(None) | {"stage_file": "all refused", "row_no": 1}


def _generate_wiki_pages(rng: random.Random) -> Iterator[dict]:
    return (
        _generate_flat_row(rng, FIRST_ID + index)
        for index in range(200)
        if index % 4 != 3
    )


def _generate_page_revisions(rng: random.Random) -> list[dict]:
    rows = []
    for index in range(1_500):
        revision_id = FIRST_ID + index
        random_parent_id = rng.choice(
            [None, -1, 5, revision_id, FIRST_ID, FIRST_ID + rng.randrange(1_500)]
        )
        cycle_parent_id = FIRST_ID + 700 + (index + 1) % 300
        parent_id = (
            revision_id - 1
            if index < 700
            else cycle_parent_id if index < 1000 else random_parent_id
        )
        ts = rng.choice([*START_TIMESTAMPS, NOON]) + timedelta(
            hours=rng.choice([0, 1, rng.randrange(900)])
        )
        rows.append(
            {
                "revision_id": revision_id,
                "page_id": FIRST_ID + rng.choice([0, rng.randrange(200)]),
                "parent_id": parent_id,
                "ts": _maybe_null(rng, ts),
                "sha1": _maybe_null(rng, "h"),
            }
        )
    return _add_duplicates(rng, rows)


def _generate_timestamps(rng: random.Random, count: int) -> Iterator[datetime]:
    """Yield mostly increasing timestamps, with some duplicates, backward steps and large gaps."""
    steps_us = [
        0,
        400,
        1_000,
        250_000,
        *[500_000] * 6,
        1_999_999,
        2_000_000,
        2_000_001,
        -3_000_000,
    ]
    ts = rng.choice(START_TIMESTAMPS)
    for _ in range(count):
        gap_us = (
            rng.choice([11, 1_100, 50_000, 140_000]) * 10**6
            if rng.random() < 0.015
            else 0
        )
        ts += timedelta(microseconds=rng.choice(steps_us) + gap_us)
        yield ts


def _generate_skewed_group_sizes(rng: random.Random) -> list[tuple[int, int]]:
    """Return (run or job ID, row count) pairs. The first ID has about half of all rows."""
    return [
        (-3, 900),
        *((FIRST_ID + n, rng.choice([1, 2, 12, 30, 45])) for n in range(60)),
    ]


def _generate_load_runs(rng: random.Random) -> Iterator[dict]:
    yield {"run_id": -3, "config_id": 1, "db_host": "db.example", "outcome": "finished"}
    for index in range(3, 64):
        yield {
            "run_id": FIRST_ID + index,
            "config_id": _maybe_null(rng, rng.choice([1, 1, 1, 2, 12, 99])),
            "workers": rng.choice([None, 2, 2, 2, 1, 4, 16, 0, -1]),
            "db_host": _maybe_null(
                rng, rng.choice(["db.example", "db.example", "DB.example"])
            ),
            "started_ts": _maybe_null(
                rng, NOON + timedelta(hours=10 * rng.randrange(8))
            ),
            "planned_pages": _maybe_null(
                rng, rng.choice([0, -5, 2_000, 90_000, 90_000])
            ),
            "outcome": _maybe_null(
                rng, rng.choice([*["finished"] * 8, "failed", "Finished"])
            ),
        }


def _generate_load_events(rng: random.Random) -> list[dict]:
    rows = []
    for run_id, count in _generate_skewed_group_sizes(rng):
        for enqueued_ts in _generate_timestamps(rng, count):
            taken_ts = enqueued_ts + timedelta(
                microseconds=rng.choice([0, 700, 1_200_000, 3_000_000, -900])
            )
            done_ts = taken_ts + timedelta(
                microseconds=rng.choice([0, 500, rng.randrange(10**6), -2_500_000])
            )
            n_rows = rng.choice([0, 1, 5_000, 5_000, 10_001])
            rows.append(
                {
                    "event_id": FIRST_ID + len(rows),
                    "run_id": run_id,
                    "worker": _maybe_null(rng, rng.randrange(3)),
                    "enqueued_ts": _maybe_null(rng, enqueued_ts),
                    "taken_ts": _maybe_null(rng, taken_ts),
                    "done_ts": _maybe_null(rng, done_ts, 0.3 if n_rows <= 1 else 0.004),
                    "n_rows": _maybe_null(rng, n_rows),
                    "n_bytes": _maybe_null(rng, rng.randrange(10**6)),
                }
            )
    return _add_duplicates(rng, rows)


def _generate_log_lines(rng: random.Random) -> Iterator[dict]:
    for run_id, count in _generate_skewed_group_sizes(rng):
        line_no, total = -20, rng.choice([0, -15_000])
        for ts in _generate_timestamps(rng, count):
            line_no += rng.choice([*[1] * 30, 2, 30_000, 70_000])
            total = (
                0
                if rng.random() < 0.02
                else total + rng.choice([0, 0, 0, 700, rng.randrange(9_000)])
            )
            utc_line = build_log_line(ts, total, rng.randrange(20_000))
            offset_line = f'[{(ts + timedelta(hours=2)).isoformat()}+02:00] {{"total_pages": {total}}}'
            malformed_line = rng.choice(
                [
                    "",
                    utc_line[:-9],
                    utc_line[1:],
                    utc_line.replace("T", " "),
                    utc_line[:27] + "{}",
                ]
            )
            line = rng.choice(
                [*[utc_line] * 6, offset_line, offset_line, offset_line, malformed_line]
            )
            yield {"run_id": run_id, "line_no": line_no, "line": line}


def _generate_counter_readings(rng: random.Random) -> list[dict]:
    rows = [
        {
            "job_id": job_id,
            "ts": _maybe_null(rng, ts),
            "total_pages": _maybe_null(rng, rng.randrange(-5, 10**6)),
        }
        for job_id, count in _generate_skewed_group_sizes(rng)
        for ts in _generate_timestamps(rng, 2 * count)
    ]
    return _add_duplicates(rng, rows)


_EDGE_CASE_GENERATORS = {
    "dump_fragments": _generate_dump_fragments,
    "dump_archives": _generate_dump_archives,
    "page_records": _generate_page_records,
    "block_files": _generate_block_files,
    "staged_pages": _generate_staged_pages,
    "wiki_pages": _generate_wiki_pages,
    "page_revisions": _generate_page_revisions,
    "load_runs": _generate_load_runs,
    "load_events": _generate_load_events,
    "log_lines": _generate_log_lines,
    "counter_readings": _generate_counter_readings,
    "db_configs": lambda _rng: (),
}


def write_edge_case_tables(base_tables: Tables, folder: Path, seed: int) -> Tables:
    """Write each base table with its edge-case rows added, in random row order."""
    tables, rng = Tables(folder), random.Random(seed)
    for name in TABLE_SCHEMAS:
        rows = [
            *base_tables.rows(name),
            *(
                _EDGE_CASE_GENERATORS[name](rng)
                if name in _EDGE_CASE_GENERATORS
                else ()
            ),
        ]
        tables.write(name, rng.sample(rows, len(rows)))
    return tables
