"""The corpus operators as named queries over a directory of Parquet tables.

Each is a function of ``(spark, data_dir)``. The tables are ``documents`` (doc_id, text, lang),
``labels`` (doc_id, quality), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
Vocabulary files are read from the directory set in the ``TOKENIZER_DIR`` environment variable.

Each ``*_SQL`` constant is an equivalent DuckDB reference query that is not designed to scale.
"""

import os
from dataclasses import replace
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewright import storage
from pagewright.llm import warc
from pagewright.llm.decontamination import find_contamination
from pagewright.llm.documents import DOC_KEY, key_columns
from pagewright.llm.exact_dedup import find_exact_duplicates
from pagewright.llm.language import fit_language_model, identify_languages
from pagewright.llm.near_dedup import SimilarityConfig, find_near_duplicates
from pagewright.llm.pieces import PieceModel, encode_pieces
from pagewright.llm.quality import (
    DEFAULT_SAMPLE_LIMIT,
    fit_quality_model,
    score_quality,
)
from pagewright.llm.sampling import sample_labelled_texts
from pagewright.llm.secrets import BASE_RULES, FORMAT_RULES, find_secrets
from pagewright.llm.sharding import assign_shards, duplicate_text_edges
from pagewright.llm.token_files import read_token_files, write_token_files
from pagewright.sources.tables import repartition_if_small, table_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_VOCABULARY = "word_bpe_49k.json"

QUALITY_THRESHOLD = 0.3

# The pages table has no fetch timestamp.
_UNKNOWN_TIME = "1970-01-01T00:00:00Z"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning it if it has too few row groups to use all cores."""
    path = table_path(data_dir, name)
    return repartition_if_small(spark.read.parquet(path), path)


def vocabulary_path(name: str) -> str:
    """Return the URI of a file in ``TOKENIZER_DIR``. Executors do not need access to it."""
    return f"file:{Path(os.environ['TOKENIZER_DIR'], name).absolute()}"


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by row count, co-locating duplicate texts."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return assign_shards(
        docs, duplicate_text_edges(docs), n_shards=16, law="rows"
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one fifth of the labels from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _assign_fold(5).eqNullSafe(0)
    labels = read_corpus_table(spark, data_dir, "labels").where(~held_out)
    examples = sample_labelled_texts(docs, labels, "quality", DEFAULT_SAMPLE_LIMIT)
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return score_quality(docs, fit_quality_model(examples)).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def language_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages, holding out one third of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _assign_fold(3).eqNullSafe(1)
    return identify_languages(docs, fit_language_model(docs.where(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.size("spans").alias("n_spans"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and which row of the group is kept."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


_FOLDED_TEXT = """
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
"""

EXACT_COPIES_SQL = f"""
    SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
           doc_id = max(doc_id) OVER equal AS kept, text_sha256
    FROM (SELECT doc_id, sha256({_FOLDED_TEXT}) AS text_sha256 FROM documents)
    WINDOW equal AS (PARTITION BY text_sha256)
"""


def check_piece_round_trip(docs: DataFrame) -> DataFrame:
    """Encode each document with BPE-dropout and report whether the ids decode back to its text."""
    model = PieceModel.load(docs.sparkSession, vocabulary_path(PIECE_MODEL))
    return encode_pieces(docs, model, decode=True).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        "n_skipped",
        F.sha2("text", 256).alias("decoded_sha256"),
        (F.xxhash64("text") == F.col("text_hash")).alias("round_trip"),
    )


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`check_piece_round_trip` on all documents."""
    return check_piece_round_trip(read_corpus_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise matched items."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_FOLDED_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_LEAKS_SQL = f"""
    WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
    items AS (
        SELECT item_id::VARCHAR AS item, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 10) AS n
        FROM benchmark),
    windows AS (
        SELECT item, n, unnest([words[i:i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS words
        FROM items WHERE n > 0),
    places AS (
        SELECT doc_id, unnest(range(len(words))) AS place,
               unnest([words[i:i + 9] FOR i IN range(1, len(words) + 1)]) AS ahead
        FROM docs),
    hits AS (
        SELECT doc_id, item, unnest(range(place, place + n)) AS word
        FROM (SELECT *, ahead[:n] AS words FROM places, (SELECT DISTINCT n FROM windows))
        JOIN windows USING (n, words)),
    found AS (
        SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
               string_agg(DISTINCT item, ',' ORDER BY item) AS items
        FROM hits GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
           coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
           found.n_hit IS NOT NULL AS contaminated
    FROM docs LEFT JOIN found USING (doc_id)
"""


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 80 percent Jaccard similarity on four-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, SimilarityConfig(shingle_words=4)).drop(
        "text_hash"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with base-rule counts and digest.

    A base-rule span covers the whole match, so an assignment's span starts at the variable name.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    rules = [*(replace(rule, whole_match=True) for rule in BASE_RULES), *FORMAT_RULES]
    span = F.struct(
        "start", "rule", F.concat_ws(":", "kind", "start", "end").alias("label")
    )
    matches = find_secrets(docs, rules).groupBy(F.struct(*DOC_KEY).alias("key"))
    matches = matches.agg(F.sort_array(F.collect_list(span)).alias("spans"))
    spans = F.coalesce("spans", F.array())

    def filter_spans(*rule_ids: int) -> Column:
        return F.filter(spans, lambda x: x["rule"].isin(*rule_ids))

    counts = [
        F.size(filter_spans(rule_id)).cast("long").alias(f"n_{rule.kind}")
        for rule_id, rule in enumerate(BASE_RULES)
    ]
    base_labels = F.array_join(filter_spans(*range(len(BASE_RULES)))["label"], ",")
    keys = docs.select(F.struct(*key_columns()).alias("key"))
    return keys.join(matches, "key", "left").select(
        "key.doc_id",
        *counts,
        F.sha2(base_labels, 256).alias("base_sha256"),
        F.array_join(spans["label"], ",").alias("spans"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to monolithic WARC archives, normalise them and read each record back.

    Size and digest come from the payload for responses, and from the header for revisits.
    """
    output_dir = storage.create_output_folder(spark, "warc")
    records = warc.page_records(
        read_corpus_table(spark, data_dir, "pages"), _UNKNOWN_TIME
    )
    archives = warc.write_monolithic(records, f"{output_dir}/monolithic")
    report = warc.normalise_archives(archives, f"{output_dir}/indexed")
    if corrupt := report.dropna(subset="damage").first():
        raise OSError(f"{corrupt.source} could not be read back: {corrupt.damage}")

    def get_header(name: str) -> Column:
        return F.col("fields")[name]

    is_revisit = get_header("warc-type") == "revisit"
    size = F.when(is_revisit, get_header("payload-length").cast("long")).otherwise(
        F.length("payload")
    )
    header_digest = F.substring_index(get_header("warc-payload-digest"), ":", -1)
    return warc.read_records(warc.read_index(spark, f"{output_dir}/indexed")).select(
        get_header("page-id").cast("long").alias("page_id"),
        size.alias("payload_bytes"),
        F.when(is_revisit, header_digest)
        .otherwise(F.sha1("payload"))
        .alias("payload_digest"),
        get_header("warc-type").alias("record_type"),
        get_header("refers-to-page-id").cast("long").alias("refers_to"),
    )


ARCHIVED_PAGES_SQL = """
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
           if(payload_bytes >= 1000 AND page_id < original, 'revisit', 'response') AS record_type,
           if(record_type = 'revisit', original, NULL) AS refers_to
    FROM (SELECT page_id, coalesce(html, '') AS payload,
                 max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
          FROM pages)
"""


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write compressed token shards and read back each document's offset, length and checksum."""
    output_dir = f"{storage.create_output_folder(spark, 'tokens')}/shards"
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(docs, output_dir, vocabulary_path(WORD_VOCABULARY), end_id=1)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
