"""Strict parsing of a single XML element with ``from_xml``.

``from_xml`` is lenient in three ways that matter here. It matches names case-insensitively, returns
an element nested in a scalar field as if it were escaped text, and ignores content after the root.
:func:`is_simple_xml` rules out all three in one scan for nearly every page. Only the remaining
pages incur the cost of :func:`mask_case_variants` and :func:`parse_outline`.
"""

import re
from collections.abc import Iterator
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from pagewright.schemas import BINARY, STRING, struct_of

# None of these special field names is a legal XML name, so they cannot collide with an element.
_ATTRIBUTE_PREFIX = "@"
_VALUE_TAG = "#text"
_CORRUPT_RECORD_COLUMN = "#broken"
_XML_OPTIONS = {
    "attributePrefix": _ATTRIBUTE_PREFIX,
    "valueTag": _VALUE_TAG,
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "ignoreSurroundingSpaces": "false",
}

# Code points that XML forbids but the parser accepts.
_NON_CHARACTERS = "\ufffe\uffff"

_CDATA_END = "]]>"
_CDATA_PATTERN = r"<!\[CDATA\[.*?\]\]>"
_COMMENT_OR_PI_PATTERN = (
    r"<!--(?:-?[^-])*+-->|<\?(?!(?i:xml)[\s?])[\p{L}_:][\p{L}\d_:.-]*+(?:\s.*?)?\?>"
)
_OUTLINE_NAME_ATTRIBUTE = "outline-name"


def _element_type(data_type: DataType) -> DataType:
    return data_type.elementType if isinstance(data_type, ArrayType) else data_type


def _with_string_leaves(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_string_leaves(data_type.elementType))
    if isinstance(data_type, StructType):
        return struct_of(
            **{field.name: _with_string_leaves(field.dataType) for field in data_type}
        )
    return STRING


def _leaf_names(schema: StructType) -> Iterator[str]:
    for field in schema:
        element_type = _element_type(field.dataType)
        yield from (
            _leaf_names(element_type)
            if isinstance(element_type, StructType)
            else [field.name]
        )


def _may_have_forbidden_characters(xml: Column) -> Column:
    """Cheaply check for a CDATA terminator or the byte prefix of the two forbidden code points."""
    return xml.contains(_CDATA_END) | xml.contains(
        F.lit(_NON_CHARACTERS.encode()[:2]).cast(STRING)
    )


def strip_large_element_text(xml: Column, tag_name: str) -> Column:
    """Empty the single ``tag_name`` element in ``xml`` if it contains only safe plain text.

    A byte search is much faster than a regex match, so this runs before the markup checks.
    Any other document, such as one with several of these elements, is returned unchanged.
    """
    open_tag = f"<{tag_name}"
    close_tag = f"</{tag_name}>"
    prefix = F.substring_index(xml, open_tag, 1)
    suffix = F.substring_index(xml, close_tag, -1)
    start = F.octet_length(prefix) + len(open_tag)
    size = F.octet_length(xml) - start - F.octet_length(suffix) - len(close_tag)
    content = F.substr(xml.cast(BINARY), start + 1, size).cast(STRING)
    skip_conditions = F.array(
        size < 0, content.contains("<"), _may_have_forbidden_characters(content)
    )
    stripped = F.concat(prefix, F.lit(f"{open_tag}/>"), suffix)
    return F.when(F.array_max(skip_conditions), xml).otherwise(stripped)


def is_simple_xml(xml: Column, root: str, schema: StructType) -> Column:
    """Check that ``xml`` has only lowercase tags, text-only leaf fields and a single ``root``."""
    attributes = '(?: [a-z0-9:]+="[^"]*")*+ ?'
    leaf_name = (
        "(?:"
        + "|".join(re.escape(name) for name in sorted(set(_leaf_names(schema))))
        + ")"
    )
    end_tag = rf"/(?!{root}\b)"
    leaf_element = f"{leaf_name}{attributes}(?:/>|>(?>[^<]*)</)"
    other_tag = rf"(?!{leaf_name}\b|{root}\b)[a-z0-9_]+{attributes}/?>"
    content = f"(?>(?>[^<]*)<(?:{end_tag}|{leaf_element}|{other_tag}))*+(?>[^<]*)"
    matches = xml.rlike(rf"\A\s*+<{root}>{content}</{root}>[ \t\r\n]*+\z")
    return matches & ~_may_have_forbidden_characters(xml)


def strip_attributes_and_text(simple_xml: Column) -> Column:
    """Remove attributes and text from a document that passes :func:`is_simple_xml`."""
    return F.regexp_replace(simple_xml, ' [a-z0-9:]++="[^"]*+"|(>)[^<]*+', "$1")


def mask_case_variants(xml: Column, schema: StructType) -> Column:
    """Repeat names containing uppercase (``Id`` to ``IdId``) so no lowercase field matches them."""
    masked = F.regexp_replace(
        xml,
        rf"(?s)({_CDATA_PATTERN}|{_COMMENT_OR_PI_PATTERN})|(</?)([a-z0-9_]*+[A-Z]\w*+)",
        "$1$2$3$3",
    )
    tag_prefix = (
        r"""<[^\s<>!?]++(?:\s++[^\s=<>]++\s*+=\s*+(?:"[^"]*+"|'[^']*+'))*?\s++"""
    )
    for leaf in _leaf_names(schema):
        if leaf.startswith(_ATTRIBUTE_PREFIX):
            name = re.escape(leaf.removeprefix(_ATTRIBUTE_PREFIX))
            case_variant = rf"(?s)({_CDATA_PATTERN}|{_COMMENT_OR_PI_PATTERN})|({tag_prefix})((?!{name})(?i:{name}))(?=\s*=)"
            masked = F.regexp_replace(masked, case_variant, "$1$2$3$3")
    return masked


def parse_string_fields(xml: Column, schema: StructType) -> Column:
    """Parse the schema's fields as unescaped, untrimmed strings, keeping the last duplicate."""
    return F.from_xml(
        xml,
        struct_of(_with_string_leaves(schema), **{_CORRUPT_RECORD_COLUMN: STRING}),
        _XML_OPTIONS,
    )


def is_corrupt_record(parsed: Column) -> Column:
    """Check whether :func:`parse_string_fields` hit a syntax error before the end of the root."""
    return parsed[_CORRUPT_RECORD_COLUMN].isNotNull()


def has_forbidden_characters(xml: Column) -> Column:
    """Check for characters that make ``xml`` malformed but that the parser may accept.

    These are U+FFFE, U+FFFF, and ``]]>`` in text, which the parser misses at a buffer boundary.
    """
    tag = r"""<(?:[^"'<>]++|"[^"<]*+"|'[^'<]*+')*+>"""
    text_only = F.regexp_replace(
        xml, f"(?s){_CDATA_PATTERN}|{_COMMENT_OR_PI_PATTERN}|{tag}", " "
    )
    has_unmatched_cdata_end = xml.contains(_CDATA_END) & text_only.contains(_CDATA_END)
    return reduce(or_, map(xml.contains, _NON_CHARACTERS), has_unmatched_cdata_end)


def parse_outline(xml: Column, depth: int) -> Column:
    """Parse ``xml`` into a tree of element names ``depth`` levels deep, preserving case and order.

    Every tag is renamed to ``e`` with its original name in an attribute, so one fixed schema can
    parse any document. Returns a synthetic root whose children are the top-level elements.
    """
    # Remove anything that could be mistaken for a tag first. CDATA and character references become
    # placeholder text; comments and processing instructions become a space.
    sanitised = F.regexp_replace(
        xml, rf"(?s)(?=<!\[(C)){_CDATA_PATTERN}|&(#)|{_COMMENT_OR_PI_PATTERN}", "$1$2 "
    )
    start_tags_renamed = F.regexp_replace(
        sanitised, r"<([^\s<>/!?]++)", f'<e {_OUTLINE_NAME_ATTRIBUTE}="$1"'
    )
    all_tags_renamed = F.regexp_replace(start_tags_renamed, r"</[^\s<>]*+", "</e")
    name_schema = struct_of(**{_ATTRIBUTE_PREFIX + _OUTLINE_NAME_ATTRIBUTE: STRING})
    node = name_schema
    for _ in range(depth):
        node = struct_of(name_schema, e=ArrayType(node))
    root_schema = struct_of(
        node, **{_VALUE_TAG: STRING, _CORRUPT_RECORD_COLUMN: STRING}
    )
    return F.from_xml(
        F.concat(F.lit("<top>"), all_tags_renamed, F.lit("</top>")),
        root_schema,
        _XML_OPTIONS,
    )


def schema_depth(data_type: DataType) -> int:
    """Return the XML nesting depth of ``data_type``, including its own element."""
    element_type = _element_type(data_type)
    if isinstance(element_type, StructType):
        return 1 + max(schema_depth(field.dataType) for field in element_type)
    return 1


def name_of(node: Column) -> Column:
    """Return the element name of a :func:`parse_outline` node."""
    return node[_ATTRIBUTE_PREFIX + _OUTLINE_NAME_ATTRIBUTE]


def children(node: Column, name: str | None = None) -> Column:
    """Return a :func:`parse_outline` node's direct children, optionally filtered by ``name``."""
    nodes = F.coalesce(node["e"], F.array())
    return (
        nodes if name is None else F.filter(nodes, lambda child: name_of(child) == name)
    )


def is_single_element(outline: Column) -> Column:
    """Check that a :func:`parse_outline` result is a single element with no surrounding text."""
    return (
        outline[_CORRUPT_RECORD_COLUMN].isNull()
        & outline[_VALUE_TAG].isNull()
        & (F.size(children(outline)) == 1)
    )


def has_nested_value(node: Column, schema: DataType) -> Column:
    """Check whether any scalar field under a :func:`parse_outline` node contains an element.

    Only the last occurrence of a non-array field is checked.
    """
    if not isinstance(schema, StructType):
        return node["e"].isNotNull()

    def field_has_nested_value(name: str, data_type: DataType) -> Column:
        matches = children(node, name)
        if isinstance(data_type, ArrayType):
            return F.exists(
                matches, lambda child: has_nested_value(child, data_type.elementType)
            )
        return has_nested_value(F.try_element_at(matches, F.lit(-1)), data_type)

    return reduce(
        or_, (field_has_nested_value(field.name, field.dataType) for field in schema)
    )
