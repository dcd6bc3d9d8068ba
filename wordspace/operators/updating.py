"""New words for a finished model, without the pages it was trained on.

A word is known by the words around it.  For words that the model has, the mean
vector of their neighbours in the new pages and their own vector are both known,
so least squares gives the linear map from one to the other.  The map then turns
the neighbours of a new word into a vector for it, in the model's own space
("a la carte" embeddings).  There is no training loop: all that the corpus has to
give are counts of neighbouring words and sums of vectors.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from wordspace.operators import related, tokens as tokenops
from wordspace.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_WINDOW = 5
# Occurrences in new pages that weigh as much as half of the old vector.
HALF_WEIGHT = 100
# Places of neighbours that are counted and summed up in one task.
PAIRS_PER_BLOCK = 4_000_000
# Tokens whose neighbours are counted at once.
TOKENS_AT_ONCE = 1_000_000


def neighbour_counts(tokens: DataFrame, window: int = DEFAULT_WINDOW, n_blocks: int | None = None) -> DataFrame:
    """(id, word, n): how often `word` stands at most `window` places from the word `id`.

    All rows of an id are in one of the `n_blocks` partitions.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = batch.column(0)
            words = pc.list_flatten(pages).dictionary_encode()
            codes, names = words.indices.fill_null(len(words.dictionary)).to_numpy().astype(np.int64), words.dictionary
            page = pc.list_parent_indices(pages).to_numpy()
            for at in range(0, len(codes), TOKENS_AT_ONCE):
                pairs = []
                for step in range(1, window + 1):
                    first = np.arange(at, min(at + TOKENS_AT_ONCE, len(codes) - step))
                    first = first[page[first] == page[first + step]]
                    one, other = codes[first], codes[first + step]
                    pairs += [one * (len(names) + 1) + other, other * (len(names) + 1) + one]
                pairs, n = np.unique(np.concatenate(pairs), return_counts=True)
                one, other = np.divmod(pairs, len(names) + 1)
                known = (one < len(names)) & (other < len(names))
                found = [names.take(pa.array(one[known])), names.take(pa.array(other[known])), pa.array(n[known])]
                yield pa.RecordBatch.from_arrays(found, ["id", "word", "n"])

    # Counted on the spot first.  Dealt by id, the counts can then be added up and used without another shuffle.
    partly = tokens.select("tokens").mapInArrow(count, "id string, word string, n long")
    dealt = partly.repartition(n_blocks, "id") if n_blocks else partly.repartition("id")
    return dealt.groupBy("id", "word").agg(F.sum("n").alias("n"))


def _around(tokens: DataFrame, frequent: DataFrame, vectors: DataFrame, window: int) -> DataFrame:
    """(id, vector) of the frequent words: the sum of their neighbours' vectors.

    The counts of neighbours are far more than the tokens.  They go once to where
    their word is summed up, and are not stored.
    """
    n_tokens = tokens.agg(F.sum(F.size("tokens"))).first()[0] or 0
    cores = tokens.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(cores, n_tokens * 2 * window // PAIRS_PER_BLOCK, frequent.count() // related.PAGES_PER_CELL + 1)
    counts = neighbour_counts(tokens, window, n_blocks)
    return related.dealt_sums(counts.join(frequent.select(F.col("word").alias("id")), "id", "left_semi"), vectors)


def _means(around: pd.Series) -> np.ndarray:
    """Mean vectors from sums whose last element counts what was added."""
    sums = np.stack(around.to_numpy()).astype(np.float64)
    return sums[:, :-1] / sums[:, -1:]


def _products(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of U'[U V] for the means U of `around` and the vectors V of one partition."""
    total = None
    for frame in frames:
        if len(frame):
            u, v = _means(frame["around"]), np.stack(frame["vector"].to_numpy()).astype(np.float64)
            product = u.T @ np.hstack([u, v])
            total = product if total is None else total + product
    if total is not None:
        yield pd.DataFrame({"i": np.arange(len(total)), "row": list(total)})


def context_map(known: DataFrame) -> np.ndarray | None:
    """The matrix that best turns the means of `around` into `vector`, both of them columns of `known`.

    It leans towards leaving vectors as they are, with the weight of one word, so
    that a few words are enough.  None without words.
    """
    parts = known.select("around", "vector").mapInPandas(_products, "i int, row array<double>")
    rows = parts.groupBy("i").agg(vector_to_array(Summarizer.sum(array_to_vector("row"))).alias("row")).orderBy("i").collect()
    if not rows:
        return None
    both = np.array([r["row"] for r in rows])
    size = len(both)
    uu, uv = both[:, :size], both[:, size:]
    n = known.count()
    lean = np.eye(size) * max(np.trace(uu) / n, 1e-12)
    # The matrix is symmetric.  OpenBLAS's threaded `solve` can hang in a process that has forked, as Spark's does.
    values, axes = np.linalg.eigh(uu + lean)
    return axes @ ((axes.T @ (uv + lean)) / values[:, None])


def _renewed(old: np.ndarray | None, n: float, learned: np.ndarray) -> np.ndarray:
    """A word's vector after `n` occurrences in new pages."""
    length = np.linalg.norm(learned)
    if old is None or not old.any() or not length:
        return learned if old is None or not old.any() else old
    share = n / (n + HALF_WEIGHT)
    return (old + share * np.linalg.norm(old) / length * learned) / (1 + share)


def updated_vectors(
    old: DataFrame, tokens: DataFrame, min_count: int = tokenops.DEFAULT_MIN_COUNT, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """(word, vector) of a model's words and of all tokens that occur `min_count` times.

    Words of the model that are rarer in the new pages keep their vector bit for
    bit.  The others move towards what the new pages say of them, by up to half
    way: the pages behind the old vector still count, though they are gone.  A new
    word that never stands near a word of the model gets a zero vector.
    """
    old = old.select("word", F.col("vector").cast("array<float>").alias("vector"))
    # Stored, as looking ahead in a token array that is still to be computed would compute it for each word.
    tokens = materialize(tokens.where("tokens IS NOT NULL").select("tokens"))
    frequent = materialize(tokenops.vocabulary(tokens, min_count))
    size = old.select(F.max(F.size("vector"))).first()[0]
    if not size:
        raise ValueError("the model to update has no words")
    # A last element of 1 makes the sum count the neighbours too.
    counted = old.select("word", F.array_append("vector", F.lit(1.0).cast("float")).alias("vector"))
    sums = _around(tokens, frequent, counted, window).select(F.col("id").alias("word"), F.col("vector").alias("around"))
    sums = materialize(sums)
    matrix = context_map(sums.join(old, "word"))
    if matrix is None:
        matrix = np.eye(size)

    @F.pandas_udf(ArrayType(FloatType()))
    def renewed(vector: pd.Series, n: pd.Series, around: pd.Series) -> pd.Series:
        learned = np.zeros((len(n), size))
        known = around.notna().to_numpy()
        if known.any():
            learned[known] = _means(around[known]) @ matrix
        found = [old if np.isnan(count) else _renewed(old, count, new) for old, count, new in zip(vector, n, learned)]
        return pd.Series(found, index=n.index, dtype=object)

    joined = old.join(frequent.join(sums, "word", "left"), "word", "full")
    return joined.select("word", renewed("vector", F.col("n").cast("double"), "around").alias("vector"))
