"""Five-stage pipeline that turns raw documents into a tokenized training corpus.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder containing the
``documents`` and ``benchmark`` Parquet tables. Every stage but the last is a filter that preserves
its input columns. See :mod:`pagewright.llm` for how null, empty and duplicate rows are handled.

To run it as a standalone job that resumes after the last completed stage on restart::

    spark-submit corpus_pipeline.py --tables tables --out-dir corpus
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewright import storage
from pagewright.llm.decontamination import drop_contaminated
from pagewright.llm.exact_dedup import drop_exact_duplicates
from pagewright.llm.language import fit_language_model, filter_by_language
from pagewright.llm.near_dedup import drop_near_duplicates
from pagewright.llm.queries import check_piece_round_trip, read_corpus_table
from pagewright.session import build_session
from pagewright.sources.tables import table_path

log = logging.getLogger(__name__)


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the ``lang`` labels and drop documents in other languages."""
    return filter_by_language(docs, fit_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the row with the largest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% five-word shingle similarity)."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def sentencepiece(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text with BPE-dropout and check that the token ids decode back to it."""
    return check_piece_round_trip(docs)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("sentencepiece", sentencepiece),
]


def prepare_corpus(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Run the stages on ``documents``. Each writes ``<folder>/<stage>.parquet`` for the next.

    A stage is skipped if it has already completed in ``folder`` and the input files are unchanged.
    Use a new folder after changing the code or the vocabulary.
    """
    input_paths = (table_path(sf_dir, name) for name in ("documents", "benchmark"))
    fingerprint = "_".join(
        str(storage.fingerprint_files(spark, path)) for path in input_paths
    )
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = table_path(folder, name)
        # The completion marker is stored in the stage's output folder, so an overwrite removes it.
        marker_path = f"{path}/_from_{fingerprint}"
        if storage.exists(spark, marker_path):
            log.info("%s has finished before", name)
        else:
            with storage.short_lived_scratch(spark):
                _, metrics = storage.write_observed(
                    stage(spark, docs, sf_dir), path, n=F.count("*")
                )
            storage.write_small_file(spark, marker_path, "")
            log.info("%s left %d documents", name, metrics["n"])
        docs = read_corpus_table(spark, folder, name)
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run :func:`prepare_corpus` in a new output folder."""
    return prepare_corpus(spark, sf_dir, storage.create_output_folder(spark, "corpus"))


def main(argv: Sequence[str] | None = None) -> None:
    """Turn documents into a deduplicated, decontaminated corpus of token ids."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--tables", required=True, help="the folder of documents and benchmark"
    )
    parser.add_argument(
        "--out-dir", required=True, help="the folder for each stage's table"
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    prepare_corpus(
        SparkSession.getActiveSession() or build_session(), args.tables, args.out_dir
    )


if __name__ == "__main__":
    main()
