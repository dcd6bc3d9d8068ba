"""Exact top-k nearest words by cosine similarity, as a blocked Spark job.

Exhaustive search costs queries x vocabulary x dimension.  Both sides are packed
into blocks of bounded size, one row with one matrix each, and stored once.  Every
task takes one block of queries and reads the stored blocks of words one after the
other, so vectors are never copied through a shuffle and no pair of (query, word)
ever becomes a row.  A window with a row-number limit (planned as a partial
`WindowGroupLimit` before the shuffle) merges the blocks' winners into the final
top k.

A block is scored in floats first.  Only words that come within the floats' error
of a query's best ones are scored again in doubles, so the answers are exact.

Ranking: similarity rounded to 6 decimals, descending, then word in
code-point order (Spark's binary string order).  Similarity is the cosine
in doubles, 0.0 when either norm is zero.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordspace.session import materialize

# The scoring kernel runs in Python workers; ship this module's code with the
# task instead of requiring the package to be installed on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCORED_DDL = "qkey string, word string, similarity double"
RANKED_DDL = "qkey string, rank int, word string, similarity double"
PACKED_DDL = "names array<string>, own array<string>, size int, vectors binary, cells binary"

# Block sizes: a task holds one block of either side, and the words are read once
# for each block of queries.
DEFAULT_QUERY_BLOCK = 16_384
DEFAULT_WORD_BLOCK = 32_768
# Largest similarity matrix (queries x words) held at once in a task, and its queries.
CHUNK_CELLS = 4_000_000
CHUNK_QUERIES = 512
# Pairs that are scored in doubles at once.
EXACT_PAIRS = 100_000
# Similarities that are worth a task of their own.
LEAST_CELLS = 500_000
# Extra winners kept per block, so that rounding differences between the
# block pre-selection and the final ranking can never lose a true winner.
EXTRA_PER_BLOCK = 2
# Parts of a row of similarities whose maxima give a first bound for its best ones.
BOUND_PARTS = 64


def _norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", matrix, matrix, dtype=np.float64))


def _units(matrix: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Rows of length 1 in floats; zero stays zero."""
    return (matrix / np.where(norms > 0, norms, 1.0)[:, None]).astype(np.float32)


def _first(rows: np.ndarray, cols: np.ndarray, sims: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The `keep` best of each row, by rounded similarity, then column; and their places from 0."""
    order = np.lexsort((cols, -np.round(sims, 6), rows))
    rows, cols, sims = rows[order], cols[order], sims[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    kept = place < keep
    return rows[kept], cols[kept], sims[kept], place[kept]


def best_words(
    queries: np.ndarray, words: np.ndarray, keep: int, own: np.ndarray | None = None, bound: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, word, similarity) of the `keep` best words of each query, both by row number.

    Of words that are equally similar, those in front are taken.  `own` has the word
    that a query must not get, or -1.  `bound` has the similarity below which a
    query's words are of no use; it is raised to what this block's best words give.
    """
    if queries.shape[1] != words.shape[1]:
        raise ValueError(f"vector sizes differ: queries {queries.shape[1]}, words {words.shape[1]}")
    bound = np.full(len(queries), -np.inf) if bound is None else bound
    qnorms, wnorms = _norms(queries), _norms(words)
    # Words and queries without a finite length are similar to nothing.
    usable = np.flatnonzero(np.isfinite(wnorms))
    wunits = _units(words[usable], wnorms[usable])
    # What a similarity in floats can be off by, and half a unit of the last decimal that counts on either side.
    slack = (queries.shape[1] + 8) * float(np.finfo(np.float32).eps) + 1.1e-6
    width = max(1, CHUNK_CELLS // CHUNK_QUERIES)
    found = []
    for start in range(0, len(queries), CHUNK_QUERIES):
        stop = min(start + CHUNK_QUERIES, len(queries))
        mine = np.arange(start, stop)[np.isfinite(qnorms[start:stop])]
        # A query of length zero is equally similar to all words.
        zero = mine[(qnorms[mine] == 0) & (bound[mine] <= 0)]
        mine = mine[qnorms[mine] > 0]
        front = usable[: keep + 1]
        best = (np.repeat(zero, len(front)), np.tile(front, len(zero)), np.zeros(len(zero) * len(front)))
        if own is not None:
            best = tuple(x[best[1] != own[best[0]]] for x in best)
        found.append(_first(*best, keep)[:3])
        if not len(mine):
            continue
        units, low = _units(queries[mine], qnorms[mine]), bound[mine]
        best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        for left in range(0, len(usable), width):
            sims = units @ wunits[left : left + width].T
            part = sims.shape[1] // BOUND_PARTS
            if left == 0 and part and keep < BOUND_PARTS:
                tops = sims[:, : part * BOUND_PARTS].reshape(len(mine), BOUND_PARTS, part).max(axis=2)
                # One more, as a query's own word may be among them.
                low = np.maximum(low, np.partition(tops, BOUND_PARTS - keep - 1, axis=1)[:, BOUND_PARTS - keep - 1] - slack)
            near = np.flatnonzero(sims >= (low - slack).astype(np.float32)[:, None])
            for at in range(0, len(near), EXACT_PAIRS):
                rows, cols = np.divmod(near[at : at + EXACT_PAIRS], sims.shape[1])
                cols = usable[cols + left]
                if own is not None:
                    other = cols != own[mine[rows]]
                    rows, cols = rows[other], cols[other]
                dots = np.einsum("ij,ij->i", queries[mine[rows]], words[cols], dtype=np.float64)
                lengths = qnorms[mine[rows]] * wnorms[cols]
                exact = np.divide(dots, lengths, out=np.zeros(len(dots)), where=lengths != 0)
                joined = (np.concatenate(pair) for pair in zip(best, (rows, cols, exact)))
                *best, place = _first(*joined, keep)
                last = place == keep - 1
                low[best[0][last]] = np.maximum(low[best[0][last]], best[2][last] - slack)
        bound[mine] = low
        found.append((mine[best[0]], best[1], best[2]))
    return tuple(np.concatenate(parts) for parts in zip(*found))


def _best_rows(one: pa.Table, other: pa.Table, keep: int) -> pa.Table:
    """The `keep` best (row, qkey, word, similarity) of each row in two tables, by rounded similarity, then word."""
    if not len(other):
        return one
    both = pa.concat_tables([one, other])
    order = both.select(["row", "word"]).append_column("far", pa.array(-np.round(both["similarity"].to_numpy(), 6)))
    both = both.take(pc.sort_indices(order, [("row", "ascending"), ("far", "ascending"), ("word", "ascending")]))
    rows = both["row"].to_numpy()
    return both.filter(pa.array(np.arange(len(rows)) - np.searchsorted(rows, rows) < keep)).combine_chunks()


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row with all (name, own, vector, cells) of a partition, by name."""
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches).sort_by("name").combine_chunks()
    sizes = pc.unique(pc.list_value_length(table["vector"])).to_pylist()
    if len(sizes) != 1:
        raise ValueError(f"vector sizes differ: {sorted(sizes)}")
    # Missing elements become NaN.
    values = pc.list_flatten(table["vector"]).to_numpy()
    lists = [pa.array([table[name].to_pylist()], pa.list_(pa.string())) for name in ("name", "own")]
    cells = pc.list_flatten(table["cells"]).to_numpy().astype(np.int32)
    packed = [*lists, pa.array(sizes, pa.int32()), *(pa.array([x.tobytes()], pa.binary()) for x in (values, cells))]
    yield pa.RecordBatch.from_arrays(packed, ["names", "own", "size", "vectors", "cells"])


def _packed(rows: DataFrame, n_blocks: int, by: str = "name", pack=_pack) -> DataFrame:
    """(name, own, vector, cells) rows as `n_blocks` rows at most, each in a partition of its own."""
    dealt = rows.repartitionById(n_blocks, F.pmod(F.xxhash64(by), F.lit(n_blocks)).cast("int"))
    return dealt.mapInArrow(pack, PACKED_DDL)


def stored_words(vectors: DataFrame, word_block: int = DEFAULT_WORD_BLOCK) -> tuple[DataFrame, type]:
    """The words that have a vector in stored blocks (names, vectors, ...), and the type of the vectors' numbers.

    Without any there is one empty block.
    """
    words = _rows(vectors, "word")
    n_words = words.count()
    held = materialize(_packed(words, max(1, math.ceil(n_words / word_block))))
    if not n_words:
        held = vectors.sparkSession.createDataFrame([([], [], 0, b"", b"")], PACKED_DDL)
    return held, np.float64 if _wide(words) else np.float32


def best_in_cells(
    queries: np.ndarray, words: np.ndarray, keep: int, own: np.ndarray | None, bound: np.ndarray,
    probed: np.ndarray, cells: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """`best_words` of each query among the words in the cells that it probes.

    `probed` has a row of cells for each query, `cells` the cell of each word.
    """
    by_probe, by_cell = np.argsort(probed, axis=None, kind="stable"), np.argsort(cells, kind="stable")
    asked, held = probed.ravel()[by_probe], cells[by_cell]
    nothing = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    found = [nothing]
    for cell in np.unique(held):
        rows = by_probe[slice(*np.searchsorted(asked, [cell, cell + 1]))] // probed.shape[1]
        cols = by_cell[slice(*np.searchsorted(held, [cell, cell + 1]))]
        if len(rows):
            at = None
            if own is not None:
                at = np.searchsorted(cols, own[rows]).clip(max=len(cols) - 1)
                at = np.where(cols[at] == own[rows], at, -1)
            low = bound[rows]
            r, c, sims = best_words(queries[rows], words[cols], keep, at, low)
            bound[rows] = low
            found.append((rows[r], cols[c], sims))
    # Each cell has given a query its best words; only the best of all are of use.
    return _first(*(np.concatenate(parts) for parts in zip(*found)), keep)[:3]


def nearest_cells(queries: np.ndarray, centroids: np.ndarray, cells: np.ndarray, probes: int) -> np.ndarray:
    """The cells of the `probes` centroids nearest to each query, one row each; -1 where there are no more."""
    rows, cols, _ = best_words(queries, centroids, probes)
    order = np.argsort(rows, kind="stable")
    rows, cols = rows[order], cols[order]
    probed = np.full((len(queries), probes), -1, np.int32)
    probed[rows, np.arange(len(rows)) - np.searchsorted(rows, rows)] = cells[cols]
    return probed


def top_k(
    query_vectors: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    exclude_self: bool = False,
    skip_best: bool = False,
    query_block: int = DEFAULT_QUERY_BLOCK,
    word_block: int = DEFAULT_WORD_BLOCK,
    in_place: bool = False,
) -> DataFrame:
    """Exact top-k words for each query vector.

    `query_vectors`: (qkey string, vector array) plus `qword` when
    `exclude_self` (the query's own word, never returned).  `vectors`:
    (word, vector array<float>).  With `skip_best`, the best hit is dropped
    and the next k returned, renumbered from 1.  With `in_place`, queries are
    searched for in the partitions they come in, neither stored nor shuffled;
    these must be small enough for a task.  Returns (qkey, rank, word, similarity).
    """
    if k < 0:
        raise ValueError(f"k must be non-negative, got {k}")
    spark = query_vectors.sparkSession
    keep = k + (1 if skip_best else 0)
    queries, words = _rows(query_vectors, "qkey", exclude_self), _rows(vectors, "word")
    n_words = words.count()
    n_queries = None if in_place else queries.count()
    if n_queries == 0 or n_words == 0 or keep == 0:
        return spark.createDataFrame([], RANKED_DDL)
    w_blocks = max(1, math.ceil(n_words / word_block))
    if in_place:
        # One task reads all words, as the queries would be made again for each further one.
        asked, held = queries.mapInArrow(_pack, PACKED_DDL), materialize(_packed(words, w_blocks)).coalesce(1)
        return ranked(asked, None, held, 1, k, exclude_self, skip_best, wide=(_wide(queries), _wide(words)))
    q_blocks = query_blocks(spark, n_queries, n_words, w_blocks, query_block)
    asked, held = materialize(_packed(queries, q_blocks)), materialize(_packed(words, w_blocks))
    return ranked(asked, q_blocks, held, w_blocks, k, exclude_self, skip_best, wide=(_wide(queries), _wide(words)))


def _wide(df: DataFrame) -> bool:
    """Whether vectors are in doubles; stored word vectors are floats."""
    return df.schema["vector"].dataType.simpleString() == "array<double>"


def _rows(df: DataFrame, name: str, with_own: bool = False, cells: Column | None = None) -> DataFrame:
    """(name, own, vector, cells) of queries or words that have a vector, ready to be packed."""
    own = F.col("qword") if with_own else F.lit(None)
    return df.where("vector IS NOT NULL").select(
        F.col(name).cast("string").alias("name"),
        own.cast("string").alias("own"),
        F.col("vector").cast("array<double>" if _wide(df) else "array<float>").alias("vector"),
        (F.array().cast("array<int>") if cells is None else cells).alias("cells"),
    )


def query_blocks(spark: SparkSession, n_queries: int, n_words: int, w_blocks: int, query_block: int) -> int:
    """As many tasks as cores, unless they would have next to nothing to score."""
    busy = min(math.ceil(spark.sparkContext.defaultParallelism / w_blocks), n_queries * n_words // LEAST_CELLS)
    return max(1, busy, math.ceil(n_queries / query_block))


def top_k_in_cells(
    query_vectors: DataFrame, centroids: DataFrame, members: DataFrame, n_words: int, k: int, probes: int,
    exclude_self: bool, query_block: int, word_block: int, in_place: bool = False,
) -> DataFrame:
    """Top-k words for each query vector among those of the `probes` cells nearest to it.

    `query_vectors` and `in_place` are as in `top_k`.  `centroids` (word: cell as
    text, vector) is a small table that every task gets; `members` is (word,
    vector, cluster) with `n_words` words, of which only the probed cells are read.
    A query's vector is stored once, packed and with its cells.
    """
    queries = _rows(query_vectors, "qkey", exclude_self)
    wide = _wide(queries)
    # Of centroids equally near, those whose cell comes first as text are taken.
    middles = centroids.select("word", "vector").orderBy("word").collect()
    if not middles or n_words == 0:
        return query_vectors.sparkSession.createDataFrame([], RANKED_DDL)
    cells = np.array([int(row.word) for row in middles], np.int32)
    middles = np.array([row.vector for row in middles], np.float32)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pack(batches):
            vectors = np.frombuffer(batch["vectors"][0].as_buffer(), np.float64 if wide else np.float32)
            probed = nearest_cells(vectors.reshape(len(batch["names"][0]), -1), middles, cells, probes)
            yield batch.set_column(batch.schema.get_field_index("cells"), "cells", pa.array([probed.tobytes()], pa.binary()))

    w_blocks = max(1, math.ceil(n_words / word_block))
    if in_place:
        asked = materialize(queries.mapInArrow(pack, PACKED_DDL))
        q_blocks = max(1, asked.count())
    else:
        q_blocks = query_blocks(query_vectors.sparkSession, queries.count(), n_words, w_blocks, query_block)
        asked = materialize(_packed(queries, q_blocks, pack=pack))

    def each_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch["cells"]:
                yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.frombuffer(packed.as_buffer(), np.int32)))], ["cluster"])

    # One row per cell that any query probes: a filter that stored members are pruned by.
    probed = [row.cluster for row in asked.select("cells").mapInArrow(each_cell, "cluster int").distinct().collect()]
    words = _rows(members.where(F.col("cluster").isin(probed)), "word", cells=F.array("cluster"))
    held = _packed(words, w_blocks, "cells")
    return ranked(asked, q_blocks, held, w_blocks, k, exclude_self, wide=(wide, _wide(words)))


def ranked(
    asked: DataFrame, q_blocks: int | None, held: DataFrame, w_blocks: int, k: int, exclude_self: bool, skip_best: bool = False,
    wide: tuple[bool, bool] = (False, False),
) -> DataFrame:
    """(qkey, rank, word, similarity) of packed queries and words; `wide` says which of them are in doubles."""
    keep = k + (1 if skip_best else 0)
    per_block = keep + EXTRA_PER_BLOCK
    types = {side: np.float64 if doubles else np.float32 for side, doubles in zip("qw", wide)}

    def matrix(batch: pa.RecordBatch, i: int, side: str) -> np.ndarray:
        values = np.frombuffer(batch[f"{side}_vectors"][i].as_buffer(), types[side])
        return values.reshape(len(batch[f"{side}_names"][i]), -1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds, winners = {}, {}
        for batch in batches:
            for i in range(batch.num_rows):
                keys, names = batch["q_names"][i].values, batch["w_names"][i].values
                own = pc.index_in(batch["q_own"][i].values, names).fill_null(-1).to_numpy() if exclude_self else None
                asked = matrix(batch, i, "q")
                # What the words before have given holds for the next block of words too.
                block = batch["q_id"][i].as_py()
                bound = bounds.setdefault(block, np.full(len(asked), -np.inf))
                cells = [np.frombuffer(batch[f"{side}_cells"][i].as_buffer(), np.int32) for side in "qw"]
                args = (asked, matrix(batch, i, "w"), per_block, own, bound)
                if len(cells[1]):
                    rows, cols, sims = best_in_cells(*args, cells[0].reshape(len(asked), -1), cells[1])
                else:
                    rows, cols, sims = best_words(*args)
                found = [keys.take(pa.array(rows)), names.take(pa.array(cols)), pa.array(sims)]
                found = pa.table([pa.array(rows, pa.int64()), *found], ["row", "qkey", "word", "similarity"])
                # A query's best words so far, of all blocks that this task reads.
                winners[block] = _best_rows(winners[block], found, per_block) if block in winners else found
        for found in winners.values():
            yield from found.drop_columns("row").to_batches()

    side = lambda df, name: df.select(*[F.col(c).alias(f"{name}_{c}") for c in df.columns])
    asked = side(asked.withColumn("id", F.monotonically_increasing_id()), "q")
    # One task reads several blocks of words if there are tasks enough.
    cores = asked.sparkSession.sparkContext.defaultParallelism
    held = side(held, "w").coalesce(min(w_blocks, math.ceil(2 * cores / (q_blocks or cores))))
    scored = held.join(asked.hint("shuffle_replicate_nl")).mapInArrow(score, SCORED_DDL)
    order = Window.partitionBy("qkey").orderBy(F.round("similarity", 6).desc(), F.col("word").asc())
    best = scored.withColumn("rn", F.row_number().over(order)).where(F.col("rn") <= keep)
    if skip_best:
        best = best.where(F.col("rn") >= 2).withColumn("rn", F.col("rn") - 1)
    return best.select("qkey", F.col("rn").cast("int").alias("rank"), "word", "similarity")
