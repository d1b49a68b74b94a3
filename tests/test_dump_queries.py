"""Tests for the XML dump queries, using a pure-Python tree parser as the reference."""

from collections import Counter, defaultdict

import pytest

from pagewright.queries import dumps
from tests.support import by_hand
from tests.support.awkward_tables import make_edge_case_pages, generate_mutations
from tests.support.tables import Tables, assert_same_rows


@pytest.fixture(scope="module")
def pages(tables):
    return by_hand.parse_dump_pages(tables.rows("dump_fragments"))


@pytest.fixture(scope="module")
def valid_pages(pages):
    return [page for page in pages if page.fault in (None, "missing_field")]


@pytest.fixture(scope="module")
def staged_rows(pages):
    return [page.flat_row() for page in pages if page.is_staged]


@pytest.fixture(scope="module")
def archives(tables):
    files = sorted(
        tables.rows("dump_archives"), key=lambda archive: archive["file_name"]
    )
    return [by_hand.parse_archive(archive) for archive in files]


def test_convert_dump(spark, tables, staged_rows):
    assert_same_rows(dumps.convert_dump(spark, tables.path), staged_rows)


def test_stream_convert(spark, tables, pages):
    expected = (page.place | page.flat_row() for page in pages if page.is_staged)
    assert_same_rows(dumps.stream_convert(spark, tables.path), expected)


def test_reject_rows(spark, tables, pages):
    fragments = {
        (row["dump_file"], row["seq"]): row for row in tables.rows("dump_fragments")
    }
    expected = (
        fragments[*page.place.values()] | {"fault": page.fault}
        for page in pages
        if page.fault
    )
    assert_same_rows(dumps.reject_rows(spark, tables.path), expected)


def test_convert_with_redirect_tags(spark, tables, pages):
    expected = []
    for page in filter(lambda page: page.is_staged, pages):
        row = page.place | page.flat_row() | {"redirect_title": page.redirect_title}
        expected.append(
            row | {"is_redirect": row["is_redirect"] or bool(page.named("redirect"))}
        )
    assert_same_rows(dumps.convert_with_redirect_tags(spark, tables.path), expected)


def test_convert_latest_revision(spark, tables, pages):
    expected = []
    for page in pages:
        valid_revisions = [
            r for r in page.revisions if None not in (r["id"], r["timestamp"])
        ]
        if valid_revisions and not page.fault and page.values["id"] is not None:
            latest = sorted(
                valid_revisions,
                key=lambda revision: (revision["timestamp"], revision["id"]),
            )[-1]
            expected.append(
                page.place
                | page.flat_row(latest)
                | {"revision_count": len(page.revisions)}
            )
    assert_same_rows(dumps.convert_latest_revision(spark, tables.path), expected)


def test_dump_scan(spark, tables, valid_pages):
    expected = (
        page.place
        | page.raw_row(revision)
        | {"position": n, "revision_count": len(page.revisions)}
        for page in valid_pages
        for n, revision in list(enumerate(page.revisions, start=1)) or [(0, {})]
    )
    assert_same_rows(dumps.dump_scan(spark, tables.path), expected)


def test_flatten_pages_and_single_revision_filter(spark, tables, valid_pages):
    rows = [
        p.place | p.raw_row(p.revisions[0])
        for p in valid_pages
        if len(p.revisions) == 1
    ]
    assert_same_rows(dumps.flatten_pages(spark, tables.path), rows)

    columns = ("dump_file", "seq", "page_id", "title", "is_redirect")
    expected = ({name: row[name] for name in columns} for row in rows)
    assert_same_rows(dumps.single_revision_filter(spark, tables.path), expected)


def test_project_declared(spark, tables, pages):
    expected = []
    for page in filter(lambda page: page.fault != "malformed", pages):
        faults = set()
        values = by_hand.parse_declared_fields(
            page.element, {"id": by_hand.integer, "title": str}, faults
        )
        if not faults:
            expected.append(
                page.place | {"page_id": values["id"], "title": values["title"]}
            )
    assert_same_rows(dumps.project_declared(spark, tables.path), expected)


def test_skipped_pages(spark, tables, pages):
    expected, page_counts = [], Counter()
    for page in pages:
        dump_file = page.place["dump_file"]
        page_counts[dump_file] += 1
        if not page.fault and not page.is_staged:
            expected.append(
                {
                    "dump_file": dump_file,
                    "ordinal": page_counts[dump_file],
                    "page_id": page.values["id"],
                    "title": page.values["title"],
                    "revision_count": len(page.revisions),
                    "reason": "multi_revision" if page.revisions else "no_revision",
                }
            )
    assert_same_rows(dumps.skipped_pages(spark, tables.path), expected)


def test_conversion_summary(spark, tables, pages):
    fragments_by_file = defaultdict(list)
    expected = []
    for row in sorted(tables.rows("dump_fragments"), key=lambda row: row["seq"]):
        fragments_by_file[row["dump_file"]].append(row["xml"].strip(by_hand.WHITESPACE))
    for dump_file, xml in fragments_by_file.items():
        file_pages = [page for page in pages if page.place["dump_file"] == dump_file]
        counts = Counter(
            min(len(page.revisions), 2) for page in file_pages if not page.fault
        )
        staged_texts = (
            page.revisions[0]["text"] or "" for page in file_pages if page.is_staged
        )
        expected.append(
            {
                "dump_file": dump_file,
                "n_pages": len(file_pages),
                "staged": counts[1],
                "no_revision": counts[0],
                "multi_revision": counts[2],
                "rejected": len(file_pages) - counts.total(),
                "text_bytes": sum(len(text.encode()) for text in staged_texts),
                "complete": xml[0].startswith("<mediawiki")
                and xml[-1].endswith("</mediawiki>"),
            }
        )
    assert_same_rows(dumps.conversion_summary(spark, tables.path), expected)


def test_ignored_elements(spark, tables, pages):
    occurrences, page_counts = Counter(), Counter()
    for page in filter(lambda page: page.fault != "malformed", pages):
        ignored = [
            ("page", e.tag)
            for e in page.element
            if e.tag not in (*by_hand.PAGE_FIELD_PARSERS, "revision")
        ]
        for revision in page.named("revision"):
            ignored += [
                ("revision", e.tag)
                for e in revision
                if e.tag not in by_hand.REVISION_FIELD_PARSERS
            ]
        occurrences.update(ignored)
        page_counts.update(set(ignored))
    expected = (
        {
            "parent": parent,
            "element": name,
            "occurrences": count,
            "n_pages": page_counts[parent, name],
        }
        for (parent, name), count in occurrences.items()
    )
    assert_same_rows(dumps.ignored_elements(spark, tables.path), expected)


def test_randomly_corrupted_pages(spark, tmp_path):
    tokens = [*"<>/&;\"' \n=:-é", "<text>", "</text>", "<text/>", "<B/>", "<Id>2</Id>"]
    tokens += ["<id>1</id>", "&#32;", "<?xml ?>", "<!-- a -- b -->"]
    tokens += [
        "<!--",
        "-->",
        "<![CDATA[<text>]]>",
        "<?x?>",
        "</page>",
        "<revision/>",
        " a='>'",
    ]
    documents = generate_mutations(
        [xml for xml in make_edge_case_pages() if len(xml) < 1_000], tokens, 10_000
    )
    fragments = [
        {"dump_file": "a", "seq": seq, "xml": xml} for seq, xml in enumerate(documents)
    ]
    corrupted_tables = Tables(tmp_path)
    expected = by_hand.parse_dump_pages(fragments)
    corrupted_tables.write("dump_fragments", fragments)
    test_reject_rows(spark, corrupted_tables, expected)
    test_convert_with_redirect_tags(spark, corrupted_tables, expected)
    test_ignored_elements(spark, corrupted_tables, expected)


def test_redirect_resolution(spark, tables, pages):
    pages_by_title = {}
    for page in pages:
        if not page.fault and None not in (page.values["id"], page.values["title"]):
            pages_by_title.setdefault(page.values["title"], page)
    redirects = {
        t: page.redirect_title
        for t, page in pages_by_title.items()
        if page.redirect_title is not None
    }

    expected = []
    for title in redirects:
        current_title, visited = title, set()
        while current_title in redirects and current_title not in visited:
            visited.add(current_title)
            current_title = redirects[current_title]
        resolution = {
            "status": "dangling",
            "final_title": current_title,
            "final_page_id": None,
            "hops": len(visited),
        }
        if current_title in redirects:
            resolution |= {"status": "loop", "final_title": None, "hops": None}
        elif current_title in pages_by_title:
            resolution |= {
                "status": "resolved",
                "final_page_id": pages_by_title[current_title].values["id"],
            }
        expected.append(
            {"title": title, "page_id": pages_by_title[title].values["id"]} | resolution
        )
    assert_same_rows(dumps.redirect_resolution(spark, tables.path), expected)


def test_compressed_dump_audit(spark, tables, archives):
    assert_same_rows(
        dumps.compressed_dump_audit(spark, tables.path),
        (audit for audit, _ in archives),
    )


def test_convert_compressed_dumps(spark, tables, archives):
    expected = (
        p.place | p.flat_row() for _, pages in archives for p in pages if p.is_staged
    )
    assert_same_rows(dumps.convert_compressed_dumps(spark, tables.path), expected)
