"""Bounded training samples. Models are fitted on these and then applied to every document."""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewright import storage
from pagewright.llm.ragged import Ragged
from pagewright.operators.joins import broadcast_or_salted_join, materialize_with_size
from pagewright.tasks import ship_package

Model = TypeVar("Model")


@dataclass(frozen=True)
class SampleLimit:
    """A hard limit on a sample's ``rows`` and a limit on its expected size in ``bytes``.

    Texts are never truncated.
    """

    rows: int
    bytes: int


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: SampleLimit
) -> DataFrame:
    """Return ``text`` and ``label_col`` for at most ``limit.rows`` rows of a separate label table.

    Labels are sampled by a hash of ``doc_id`` before the join, so they can be broadcast and the
    texts are never shuffled, regardless of the size of the label table.
    """
    valid_labels = labels.select("doc_id", label_col).dropna().distinct()
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), label_col).limit(
        limit.rows
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    return storage.materialize(texts.drop("doc_id"))


def draw_sample(
    examples: DataFrame, limit: SampleLimit, *, balanced: bool
) -> DataFrame:
    """Sample ``(label, text)`` rows by a hash of both columns, ordered by that hash.

    The sample is deduplicated and does not depend on ids or partitioning. If ``balanced``, it is
    stratified by label and every label gets an equal share of the limit.
    """
    sample_hash = F.xxhash64("label", "text")
    stratum = F.xxhash64("label") if balanced else F.lit(0).cast("long")
    examples = examples.select(
        "label", "text", sample_hash.alias("draw"), stratum.alias("stratum")
    )
    text_sizes = examples.select(
        "stratum", "draw", F.octet_length("text").alias("size")
    ).distinct()
    strata, strata_size = materialize_with_size(
        text_sizes.groupBy("stratum").agg(
            F.count("*").alias("rows"), F.sum("size").alias("bytes")
        )
    )
    rate = F.least(limit.rows / F.col("rows"), limit.bytes / (F.col("bytes") + 1))
    rates = strata.select(
        "stratum", (rate / max(1, strata_size["n_rows"])).alias("rate")
    )
    with_rates = broadcast_or_salted_join(
        examples, rates, strata_size, "stratum", ["draw"]
    )
    sampled = with_rates.where(F.col("draw") / 2.0**64 + 0.5 < F.col("rate"))
    return sampled.distinct().orderBy("draw").limit(limit.rows).select("label", "text")


def fit_on_executor(
    sample: DataFrame, fit: Callable[[list, Ragged], Model]
) -> Model | None:
    """Run ``fit(labels, texts)`` on a bounded sample in one task. Return None if it is empty."""
    ship_package(sample.sparkSession)

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := [batch for batch in batches if batch.num_rows]:
            table = pa.Table.from_batches(batches)
            model = fit(
                table["label"].to_pylist(),
                Ragged.of_bytes(table["text"].combine_chunks()),
            )
            yield pa.record_batch({"model": [pickle.dumps(model)]})

    model_rows = sample.coalesce(1).mapInArrow(fit_batches, "model binary").collect()
    return pickle.loads(model_rows[0].model) if model_rows else None
