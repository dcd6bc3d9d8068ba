"""A bounded sample of labelled documents, to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most labelled rows a classifier is fitted on.
SAMPLE_ROWS = 20_000


def held_out(id_column: str, parts: int, part: int) -> Column:
    """Whether a row belongs to the part of the ids that is kept from training."""
    return F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(parts)) == part


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, usable: Column | None, rows: int = SAMPLE_ROWS
) -> DataFrame:
    """(text, label) of at most `rows` documents with a label, the same ones each time.

    `usable` is a condition on the labels' `doc_id`.  Rows without an id or a
    label are passed over.  The sampled ids are few enough to broadcast, so
    the documents' texts are not shuffled.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .where(F.lit(True) if usable is None else usable)
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
