"""Classes of related words: clustering of a vocabulary by direction.

Every round sends each word to the class whose centre has the highest cosine
with it and moves each centre to the mean of its words' unit vectors.  Tasks
return sums, not words, so the driver holds the centres only.  A class that
lost all its words starts again at the word that fits its own class least.
The rounds end when nearly all words are nearest to their own class's centre.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordspace.functions import vectors as vec
from wordspace.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CLASSES = 100
#: Settled when at most this share of the words is nearer to another centre.
UNSETTLED = 0.02
MOST_ROUNDS = 200


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("unit").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)


def _nearest(units: np.ndarray, centres: np.ndarray) -> np.ndarray:
    # Rounded, so that words of one direction never part over the last digits.
    return np.round(units @ centres.T, 12).argmax(axis=1)


def _round(before: np.ndarray, centres: np.ndarray):
    """Sum and number of the words nearest to each centre, and how many of them moved."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centres), centres.shape[1] + 2))
        for batch in batches:
            units = _matrix(batch)
            now = _nearest(units, centres)
            rows = np.column_stack([np.ones(len(now)), now != _nearest(units, before), units])
            np.add.at(sums, now, rows)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(sums)), pa.int32()), pa.array(sums.tolist(), pa.list_(pa.float64()))], names=["class", "sums"]
        )

    return scan


def _labels(centres: np.ndarray):
    """Each word's class and how well it fits."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = _matrix(batch)
            own = _nearest(units, centres)
            fit = np.einsum("ij,ij->i", units, centres[own])
            yield pa.RecordBatch.from_arrays(
                [batch.column("word"), batch.column("unit"), pa.array(own, pa.int32()), pa.array(fit)],
                names=["word", "unit", "class", "fit"],
            )

    return scan


def _scaled(sums: np.ndarray) -> np.ndarray:
    return sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-300)


def word_classes(vectors: DataFrame, k: int = CLASSES) -> DataFrame:
    """(word, class) with classes from 1 to k; class is NULL for a zero vector.

    Only directions count.  With fewer distinct ones than k, each is a class.
    """
    normed = materialize(vectors.select("word", vec.as_doubles("vector").alias("vector"), vec.norm("vector").alias("norm")))
    # Rounded, so that vectors of one direction are equal whatever their length.
    unit = F.transform("vector", lambda x: F.round(x / F.col("norm"), 7) + 0.0)
    units = materialize(normed.where("norm > 0").select("word", unit.alias("unit")))
    zero = normed.where("norm = 0 OR norm IS NULL").select("word", F.lit(None).cast("int").alias("class"))
    order = F.xxhash64("unit")
    first = units.select("unit").distinct().orderBy(order, "unit").limit(k).collect()
    if not first:
        return zero
    centres = before = _scaled(np.array([row.unit for row in first]))
    for step in range(MOST_ROUNDS):
        rounds = units.mapInArrow(_round(before, centres), "class int, sums array<double>")
        # One row for each centre and dimension.
        sums = np.zeros((len(centres), centres.shape[1] + 2))
        for row in (
            rounds.select("class", F.posexplode("sums")).groupBy("class", "pos").agg(F.sum("col").alias("sum")).collect()
        ):
            sums[row["class"], row.pos] = row["sum"]
        n, moved = sums[:, 0], sums[:, 1].sum()
        empty = np.flatnonzero(n == 0)
        if step and moved <= UNSETTLED * n.sum() and not len(empty):
            break
        before, centres = centres, _scaled(sums[:, 2:])
        if len(empty):
            labelled = units.mapInArrow(_labels(before), "word string, unit array<double>, class int, fit double")
            far = labelled.groupBy("unit").agg(F.min("fit").alias("fit")).orderBy("fit", "unit").limit(len(empty)).collect()
            centres[empty[: len(far)]] = _scaled(np.array([row.unit for row in far]))
    labelled = units.mapInArrow(_labels(before), "word string, unit array<double>, class int, fit double")
    return labelled.select("word", (F.col("class") + 1).alias("class")).unionByName(zero)
