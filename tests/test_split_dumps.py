"""Compare dumps split across tasks against a reference parser that reads each file sequentially."""

import bz2
import random
from collections import defaultdict

import pytest
from pagewright.queries import dumps
from tests.support import by_hand
from tests.support.builders import build_dump_xml, build_page_xml, build_revision_xml
from tests.support.tables import assert_same_rows


def compress_dump(document: str) -> bytes:
    return bz2.compress(document.encode(), compresslevel=1)


def parse_compressed_dump(content: bytes) -> list[by_hand.Page]:
    """Return the pages of a bzip2 dump, or an empty list if it is corrupt or malformed."""
    document = b""
    while content:
        decompressor = bz2.BZ2Decompressor()
        try:
            document += decompressor.decompress(content)
        except OSError:
            return []
        if not decompressor.eof:
            return []
        content = decompressor.unused_data
    root = by_hand.parse_xml_tree(document)
    page_elements = (
        root.findall("page") if root is not None and root.tag == "mediawiki" else []
    )
    return [
        by_hand.Page({"ordinal": n}, page)
        for n, page in enumerate(page_elements, start=1)
    ]


def get_expected_staged_rows(files: dict[str, bytes]) -> list[dict]:
    return [
        {"dump_file": name} | page.place | page.flat_row()
        for name, content in files.items()
        for page in parse_compressed_dump(content)
        if page.is_staged
    ]


def make_dump_with_false_page_markers(rng: random.Random) -> str:
    """Build a synthetic dump in which most <page> markers do not start a top-level page."""

    def make_page(page_id: int, text: str = "") -> str:
        return build_page_xml(
            page_id, body=build_revision_xml(text=f"é{rng.randbytes(150).hex()}{text}")
        )

    def make_false_pages() -> str:
        return "".join(make_page(-1) for _ in range(rng.choice([1, 3, 400])))

    page_builders = [
        lambda n: make_page(n)
        .replace("<page>", "<page\n>")
        .replace("</page>", "</page >"),
        lambda n: make_page(n).replace("<page>", "<page a='>/' b=\"'\">"),
        lambda n: make_page(
            n, f"<![CDATA[{make_false_pages()}]]>a<!-- <page> -->b<?pi </page>?>"
        ),
        lambda n: f"<!--{make_false_pages()}-->{make_page(n)}",
        lambda n: f"<?hidden {make_false_pages()}?>words{make_page(n)}",
        lambda n: f"<deeper>{make_false_pages()}</deeper><Page/><page/><pages/>",
        lambda n: build_page_xml("junk") + build_page_xml(n, body=""),
    ]
    document = build_dump_xml(builder(n) for n, builder in enumerate(page_builders * 5))
    return f'<?xml version="1.0"?>{document}<!---->'


def test_convert_split_dump_matches_reference_parser(spark, tables):
    files = defaultdict(bytes)
    for chunk in sorted(tables.rows("dump_pieces"), key=lambda chunk: chunk["seq"]):
        files[chunk["dump_file"]] += chunk["content"]
    assert_same_rows(
        dumps.convert_split_dump(spark, tables.path), get_expected_staged_rows(files)
    )
