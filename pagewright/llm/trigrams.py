"""A trigram inverted index, and Boolean queries on it derived from regular expressions.

Follows Cox, "Regular Expression Matching with a Trigram Index" (2012). Each posting is a 64-bit
bitmap of the documents in a block of 64 ids, so intersecting postings is a bitwise AND, and no
trigram's posting list ever has to be collected in a single task.
"""

import operator
import re
import warnings
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagewright.llm.documents import doc_id, text

# A subpattern's exact matches are tracked as long as there are at most this many.
_MAX_EXACT_STRINGS = 16

# Texts are chunked before being exploded into trigrams, to avoid copying a long text to every row.
_CHUNK_BYTES = 256


@dataclass(frozen=True)
class TrigramQuery:
    """An AND or OR query over ``parts``, which are trigrams or nested queries."""

    needs_all: bool
    parts: frozenset

    def trigrams(self) -> set[str]:
        nested = (
            part.trigrams() if isinstance(part, TrigramQuery) else {part}
            for part in self.parts
        )
        return set().union(*nested)

    def evaluate(self, postings: Mapping[str, Column]) -> Column:
        """Return the intersection or union of the trigrams' posting bitmaps."""
        bitmaps = (
            (
                part.evaluate(postings)
                if isinstance(part, TrigramQuery)
                else postings[part]
            )
            for part in sorted(self.parts, key=repr)
        )
        return reduce(
            lambda a, b: a.bitwiseAND(b) if self.needs_all else a.bitwiseOR(b), bitmaps
        )


MATCH_ALL = TrigramQuery(needs_all=True, parts=frozenset())

# The analysis of a subpattern: the exact set of lowercase strings it can match, or else a query.
_RegexInfo = set[str] | TrigramQuery


def _all_of(parts: Iterable[TrigramQuery | str]) -> TrigramQuery:
    return TrigramQuery(True, frozenset(parts) - {MATCH_ALL})


def _any_of(parts: Iterable[TrigramQuery]) -> TrigramQuery:
    parts = frozenset(parts)
    return MATCH_ALL if MATCH_ALL in parts else TrigramQuery(False, parts)


def _as_query(known: _RegexInfo) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    return _any_of(_all_of(s[i : i + 3] for i in range(len(s) - 2)) for s in known)


def _analyse_char_class(members) -> _RegexInfo:
    if any(opcode not in (syntax.LITERAL, syntax.RANGE) for opcode, _ in members):
        return MATCH_ALL
    char_ranges = [
        (value, value) if opcode is syntax.LITERAL else value
        for opcode, value in members
    ]
    if any(last > 127 for _, last in char_ranges):
        return MATCH_ALL
    chars = {
        chr(code).lower()
        for first, last in char_ranges
        for code in range(first, last + 1)
    }
    return chars if len(chars) <= _MAX_EXACT_STRINGS else MATCH_ALL


def _analyse_node(opcode, value) -> _RegexInfo:
    match opcode:
        case syntax.LITERAL:
            return _analyse_char_class([(opcode, value)])
        case syntax.IN:
            return _analyse_char_class(value)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
        case syntax.SUBPATTERN:
            return _analyse_sequence(value[-1])
        case syntax.BRANCH:
            branches = [_analyse_sequence(branch) for branch in value[1]]
            if all(isinstance(branch, set) for branch in branches):
                return set().union(*branches)
            return _any_of(map(_as_query, branches))
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_count, max_count, subpattern = value
            if (min_count, max_count) == (0, 1) and isinstance(
                info := _analyse_sequence(subpattern), set
            ):
                return info | {""}
            return _as_query(_analyse_sequence(list(subpattern) * min(min_count, 3)))
    return MATCH_ALL


def _analyse_sequence(nodes) -> _RegexInfo:
    segments, exact = [], {""}
    for info in (_analyse_node(*node) for node in nodes):
        if isinstance(info, TrigramQuery):
            segments += [exact, info]
            exact = {""}
        elif len(exact) * len(info) > _MAX_EXACT_STRINGS:
            segments.append(exact)
            exact = info
        else:
            exact = {prefix + suffix for prefix in exact for suffix in info}
    return _all_of(map(_as_query, [*segments, exact])) if segments else exact


def trigram_query(pattern: str) -> TrigramQuery:
    """Build a query that every text matching a Java regular expression satisfies once lowercased.

    Uses Python's regex parser. Returns :data:`MATCH_ALL` if Java and Python could interpret the
    pattern differently, or if no trigram is required.
    """
    ambiguous_syntax = r"\[[^\]]*(\[|&&)|\\[0v]|\(\?[a-z]*[ux]"
    if re.search(ambiguous_syntax, re.sub(r"\\[][\\]", "", pattern)):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="error"):
            return _as_query(_analyse_sequence(syntax.parse(pattern)))
    except (re.error, Warning):
        return MATCH_ALL


def slot() -> Column:
    """Return a document's slot in the index. Rows with the same id, or a null id, share a slot."""
    return F.coalesce(doc_id(), F.lit(0)).alias("slot")


def build_index(docs: DataFrame) -> DataFrame:
    """Build ``trigram, block, bits`` postings for every byte trigram of the lowercased texts.

    Persist the index to reuse it across rule sets. If it is queried directly, filter pushdown means
    that only the postings a lookup needs are aggregated and shuffled.
    """

    def explode_substrings(df: DataFrame, size: int, step: int) -> DataFrame:
        last_start = F.greatest(F.length("bytes") - 2, F.lit(1))
        exploded = df.withColumn(
            "at", F.explode(F.sequence(F.lit(1), last_start, F.lit(step)))
        )
        return exploded.select(
            "block", "bit", F.substring("bytes", "at", size).alias("bytes")
        )

    texts = docs.select(
        slot(), F.lower(text()).cast("binary").alias("bytes")
    ).selectExpr(
        "shiftright(slot, 6) AS block", "shiftleft(1L, int(slot & 63)) AS bit", "bytes"
    )
    trigrams = explode_substrings(
        explode_substrings(texts, _CHUNK_BYTES + 2, _CHUNK_BYTES), 3, 1
    )
    grouped = trigrams.groupBy(F.col("bytes").alias("trigram"), "block")
    return grouped.agg(F.bit_or("bit").alias("bits"))


def search_index(index: DataFrame, queries: Mapping[str, TrigramQuery]) -> DataFrame:
    """Return each ``block`` that has a candidate, with a match bitmap column named after each query."""
    trigrams = sorted(set().union(*(query.trigrams() for query in queries.values())))
    filtered_index = index.where(
        F.col("trigram").isin([trigram.encode() for trigram in trigrams])
    )
    entries = F.collect_list(F.struct(F.col("trigram").cast("string"), "bits"))
    blocks = filtered_index.groupBy("block").agg(
        F.map_from_entries(entries).alias("postings")
    )
    postings = {
        trigram: F.coalesce(F.col("postings")[trigram], F.lit(0))
        for trigram in trigrams
    }
    bitmaps = [query.evaluate(postings).alias(name) for name, query in queries.items()]
    has_candidate = reduce(operator.or_, (F.col(name) != 0 for name in queries))
    return blocks.select("block", *bitmaps).where(has_candidate)


def find_candidates(index: DataFrame, queries: Mapping[str, TrigramQuery]) -> DataFrame:
    """Return the ``slot`` of each document matching any query. ``answers`` has a 0 or 1 per query."""
    exploded = search_index(index, queries).withColumn(
        "at", F.explode(F.sequence(F.lit(0), F.lit(63)))
    )
    match_flags = F.concat(*(F.getbit(name, "at").cast("string") for name in queries))
    slots = exploded.select(F.shiftleft("block", 6) + F.col("at"), match_flags).toDF(
        "slot", "answers"
    )
    return slots.where(F.col("answers").contains("1"))
