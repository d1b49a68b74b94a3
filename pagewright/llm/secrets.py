"""Scan documents for credentials using only built-in DataFrame functions.

Each rule's regular expression is translated into a trigram index query and runs only on the
candidate documents that the query returns. A rule without required trigrams runs on all documents.
If the candidate set is too large to broadcast, only the candidates' texts are shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagewright.llm import trigrams
from pagewright.llm.documents import DOC_KEY, doc_id, key_columns, text
from pagewright.operators.joins import join_sparse, materialize_with_size


@dataclass(frozen=True)
class SecretRule:
    """A detection rule whose Java regex ``pattern`` is matched left to right without overlap.

    The secret is capture group ``group``, which must end the match and cannot be empty. A match
    whose secret is shorter than ``min_length`` is dropped, but still consumes its text. The span
    covers only the secret or, with ``whole_match``, also its prefix, such as a variable name.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


# Values assigned to credential-like names, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# Credentials with a documented prefix or format.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    SecretRule(
        "github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,})"
    ),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"\bBearer ([A-Za-z0-9._~+/-]{20,}=*)", group=1),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", group=1),
)

RULES = BASE_RULES + FORMAT_RULES


def _match_lengths(rule: SecretRule, rule_index: int) -> Column:
    """Return the rule's metadata and the lengths of each match, its secret and the preceding gap."""

    def element_lengths(strings: Column, name: str) -> Column:
        return F.transform(strings, F.length).alias(name)

    def extract_group(group: int) -> Column:
        return F.regexp_extract_all("text", F.lit(rule.pattern), group)

    lengths = F.arrays_zip(
        element_lengths(F.split("text", rule.pattern), "gap"),
        element_lengths(extract_group(0), "match"),
        element_lengths(extract_group(rule.group), "secret"),
    )
    return F.struct(
        F.lit(rule_index).alias("rule"),
        F.lit(rule.kind).alias("kind"),
        F.lit(rule.min_length).alias("min_length"),
        F.lit(rule.whole_match).alias("whole_match"),
        lengths.alias("pieces"),
    )


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return one ``doc_id, text_hash, rule, kind, start, end`` row per secret.

    ``rule`` is the rule's index in ``rules``. Offsets are zero-based code point positions with an
    exclusive end. Spans of different rules may overlap. Secrets in duplicate rows are reported once.
    ``index`` may be a precomputed :func:`~pagewright.llm.trigrams.build_index` of the same documents.
    """
    if not rules:
        raise ValueError("at least one rule is needed")
    queries = {
        f"rule_{i}": trigrams.trigram_query(rule.pattern)
        for i, rule in enumerate(rules)
    }
    index_queries = {
        name: query for name, query in queries.items() if query != trigrams.MATCH_ALL
    }
    texts = docs.select(doc_id(), text(), trigrams.slot())
    if index_queries:
        index = trigrams.build_index(docs) if index is None else index
        candidates, size = materialize_with_size(
            trigrams.find_candidates(index, index_queries)
        )
        texts = join_sparse(
            texts, candidates, size, ["slot"], "left", spread_by=["text"]
        )

    def matches_rule(name: str, rule: SecretRule) -> Column:
        has_match = F.col("text").rlike(rule.pattern)
        if name not in index_queries:
            return has_match
        return F.when(
            F.substring("answers", list(index_queries).index(name) + 1, 1) == "1",
            has_match,
        )

    match_columns = [
        F.when(matches_rule(name, rule), _match_lengths(rule, rule_index))
        for rule_index, (name, rule) in enumerate(zip(queries, rules))
    ]
    per_rule = texts.select(
        *key_columns(), F.array_compact(F.array(*match_columns)).alias("found")
    )
    matches = (
        per_rule.select(*DOC_KEY, F.inline_outer("found"))
        .dropna(subset="rule")
        .distinct()
    )
    matches = matches.select("*", F.posexplode("pieces").alias("place", "piece")).drop(
        "pieces"
    )
    window = Window.partitionBy(*DOC_KEY, "rule").orderBy("place")
    spans = matches.withColumn(
        "end", F.sum(F.col("piece.gap") + F.col("piece.match")).over(window)
    )
    span_length = F.when(F.col("whole_match"), F.col("piece.match")).otherwise(
        F.col("piece.secret")
    )
    start = (F.col("end") - span_length).alias("start")
    valid_spans = spans.where(F.col("piece.secret") >= F.col("min_length"))
    return valid_spans.select(*DOC_KEY, "rule", "kind", start, "end")
