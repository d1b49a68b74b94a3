"""Export staged rows for a key-value store."""

import logging

from pyspark.sql import DataFrame

from pagewright import storage
from pagewright.operators.admission import OUTRANKED, UNFIT, admit_last_per_revision
from pagewright.schemas import INSERT
from pagewright.sinks.key_value import encode_pairs

log = logging.getLogger(__name__)


def export_pairs(stage: DataFrame, folder: str) -> DataFrame:
    """Write the last row for each revision id to ``<folder>/pairs`` as a key-value pair."""
    classified = admit_last_per_revision(stage)
    pairs = storage.write_table(
        encode_pairs(classified.rows(INSERT)), f"{folder}/pairs"
    )
    counts = map(classified.count, (INSERT, OUTRANKED, UNFIT))
    log.info(
        "Exported %d pairs; %d rows were replaced and %d had no revision id", *counts
    )
    return pairs
