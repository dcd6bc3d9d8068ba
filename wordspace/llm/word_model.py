"""A smoothed word-frequency model, to compare language models with.

Counts of all words of the training texts stay on the cluster.  The most
frequent words, a bounded number, go to every task; the few others are joined
with their counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordspace.llm import words as w
from wordspace.llm.lookup import Lookup
from wordspace.session import materialize

#: Words whose counts every task holds.
FREQUENT = 300_000
#: Added to every count.
SMOOTHING = 0.1


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [w.words(texts).hash for texts in w.slices(batch.column(0))]
        word, n = np.unique(np.concatenate([np.zeros(0, w.U64), *found]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], names=["word", "n"])


def word_scores(docs: DataFrame, training: Column, extra: dict[str, Column] | None = None) -> DataFrame:
    """Score each document's words by their frequency in the training documents.

    `docs` has doc_id and text; `training` says which rows to count.  A text is
    its words (A-Z lower-cased), then an end, which counts as a word.  Returns
    doc_id, n_tokens, n_known (words seen in training), train_tokens and
    base_score, the sum over words of log10((c + 0.1) / (N + 0.1 (V + 1))), and
    the `extra` columns, computed in the same pass over the texts.  NULL texts
    are empty; every row is scored, repeated ones and those without id too.
    """
    text = F.col("text").cast("string")
    trained = docs.where(training)
    counts = trained.select(text).mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = materialize(counts)
    ends = trained.count()
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, distinct = tokens + ends, distinct + (ends > 0)
    total = tokens + SMOOTHING * (distinct + 1)
    frequent = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas()
    known = Lookup(frequent["word"].to_numpy(np.int64).view(w.U64), frequent["n"].to_numpy(np.int64))
    known = docs.sparkSession.sparkContext.broadcast(known)

    @F.arrow_udf("struct<n: long, known: long, score: double, rare: array<long>>")
    def frequent_words(texts: pa.Array) -> pa.Array:
        out = []
        for part in w.slices(texts):
            found = w.words(part)
            n, hit = known.value.get(found.hash)
            score = np.where(hit, np.log10((n + SMOOTHING) / total), 0)
            per = lambda weight: np.bincount(found.text, weight, len(part))
            rare = np.concatenate([[0], np.cumsum(per(~hit))]).astype(np.int32)
            out.append(
                pa.StructArray.from_arrays(
                    [
                        pa.array(per(None).astype(np.int64)),
                        pa.array(per(hit).astype(np.int64)),
                        pa.array(per(score)),
                        pa.ListArray.from_arrays(pa.array(rare), pa.array(found.hash[~hit].view(np.int64))),
                    ],
                    names=["n", "known", "score", "rare"],
                )
            )
        return pa.concat_arrays(out) if out else pa.array([], pa.struct([("n", pa.int64()), ("known", pa.int64()), ("score", pa.float64()), ("rare", pa.list_(pa.int64()))]))

    extra = extra or {}
    rows = docs.select("doc_id", frequent_words(text).alias("w"), *(c.alias(n) for n, c in extra.items()))
    rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()))
    others = (
        rows.select("row", F.explode("w.rare").alias("word"))
        .join(counts, "word", "left")
        .groupBy("row")
        .agg(
            F.count("n").alias("rare_known"),
            F.sum(F.log10((F.coalesce("n", F.lit(0)) + SMOOTHING) / F.lit(total))).alias("rare_score"),
        )
    )
    end = F.log10((F.lit(float(ends)) + SMOOTHING) / F.lit(total)) if total else F.lit(0.0)
    none = F.lit(0)
    return rows.join(others, "row", "left").select(
        "doc_id",
        (F.col("w.n") + 1).alias("n_tokens"),
        (F.col("w.known") + F.coalesce("rare_known", none) + F.lit(int(ends > 0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("w.score") + F.coalesce("rare_score", F.lit(0.0)) + end).alias("base_score"),
        *extra,
    )
