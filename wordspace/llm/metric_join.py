"""Exact similarity join of vectors: all links of at least a given cosine.

On the unit sphere a cosine bound is a distance: links span at most `radius`.
Sampled vectors serve as pivots, and each vector lives in the cell of the pivot
nearest to it.  Links may cross from one cell to another, so vectors near a
boundary are copied.  The boundary is the plane halfway between two pivots; by
the triangle inequality, a vector farther from it than `radius` has no link to
any vector beyond, and all others are copied there.  Each cell then holds every
partner of the vectors that live in it, and is joined by itself.

Equal vectors are joined once, as one vector with a weight.  How many copies the
boundaries need depends on the data: few where vectors lie in groups, and one
for most cells of a label where they point in all directions alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordspace.llm.classes import join_classes
from wordspace.llm.components import components
from wordspace.session import materialize

COSINE = 0.98
#: Most pivots: bounds what every task gets (half a kilobyte each for 64 dimensions).
MOST_PIVOTS = 1 << 16
#: Vectors of a cell that one task joins with as many others; larger cells are split.
PART = 1 << 14
#: Vectors compared with a part at a time.
CHUNK = 512
#: Added to the radius, so that rounding never hides a link.
SLACK = 1e-9


def _unit(column: pa.Array) -> np.ndarray:
    """Rows of a list column as vectors of length 1."""
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    # Scaled by the largest component first, as squares of huge or tiny ones don't fit.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _reached(vectors: np.ndarray, pivots: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's own cell, and whether it may have links into each cell."""
    cosine = vectors @ pivots.T
    own = cosine.argmax(axis=1)
    rows = np.arange(len(vectors))
    apart = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))
    # (own cosine - other cosine) / distance of the pivots: how far the plane is.
    reached = cosine[rows, own][:, None] - cosine <= (radius + SLACK) * apart[own]
    reached[rows, own] = True
    return own, reached


def _by_label(batch: pa.RecordBatch, pivots: dict[str, np.ndarray], radius: float):
    """(label, its rows, own cell, row and cell of every visit) for each label of a batch."""
    labels = batch.column("label").dictionary_encode()
    for i, label in enumerate(labels.dictionary.to_pylist()):
        rows = np.flatnonzero(labels.indices.to_numpy() == i)
        if label in pivots:
            own, reached = _reached(_unit(batch.column("vector").take(pa.array(rows))), pivots[label], radius)
            yield label, rows, own, *np.nonzero(reached)
        else:
            yield label, rows, np.zeros(len(rows), int), np.arange(len(rows)), np.zeros(len(rows), int)


def _count(pivots: dict[str, np.ndarray], radius: float):
    """How many vectors live in each cell, and how many visit it."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for label, _, own, _, cell in _by_label(batch, pivots, radius):
                living, visits = np.bincount(own), np.bincount(cell)
                out += [(label, c, int(living[c]) if c < len(living) else 0, int(visits[c])) for c in np.flatnonzero(visits)]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("label", "cell", "living", "visits"), row)) for row in out],
                pa.schema([("label", pa.string()), ("cell", pa.int32()), ("living", pa.int64()), ("visits", pa.int64())]),
            )

    return scan


def _send(pivots: dict[str, np.ndarray], radius: float, split: dict[tuple[str, int], tuple[int, int]]):
    """Send each vector to the cells it visits.

    A large cell is a grid: those who live there are split over its rows, all
    visitors over its columns, and each meets the other side's every part.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node = batch.column("node").to_numpy()
            for label, rows, own, at, cell in _by_label(batch, pivots, radius):
                sizes = np.array([split.get((label, c), (1, 1)) for c in range(cell.max() + 1)])
                spread = node[rows].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
                row_of = lambda at, cell: spread[at].astype(int) % sizes[cell, 0]
                column_of = lambda at, cell: spread[at].astype(int) // 7 % sizes[cell, 1]
                # As a visitor: one column, all rows.  As one who lives there: one row, all columns.
                across = np.repeat(np.arange(len(at)), sizes[cell, 0])
                i = np.concatenate([np.arange(n) for n in sizes[cell, 0]]) if sizes[:, 0].max() > 1 else np.zeros(len(at), int)
                a, c = at[across], cell[across]
                lives = (c == own[a]) & (i == row_of(a, c))
                sent = [(a, c, i, column_of(a, c), lives, np.ones(len(a), bool))]
                if sizes[:, 1].max() > 1:
                    down = np.repeat(np.arange(len(rows)), sizes[own, 1])
                    j = np.concatenate([np.arange(n) for n in sizes[own, 1]])
                    other = j != column_of(down, own[down])
                    a, j = down[other], j[other]
                    yes = np.ones(len(a), bool)
                    sent.append((a, own[a], row_of(a, own[a]), j, yes, ~yes))
                a, c, i, j, lives, visits = (np.concatenate(x) for x in zip(*sent))
                for start in range(0, len(a), PART):
                    cut = slice(start, start + PART)
                    part = batch.take(pa.array(rows[a[cut]]))
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns, *(pa.array(x[cut], pa.int32()) for x in (c, i, j)), pa.array(lives[cut]), pa.array(visits[cut])],
                        names=[*part.schema.names, "cell", "i", "j", "lives", "visits"],
                    )

    return scan


def _links(least: float):
    """Links between those who live in a part of a cell and its visitors.

    Returns (node, n_links, to): the weight of what each one that lives there is
    linked with, and for all of them links enough to connect what is connected.
    """

    def join(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        node, weight = table.column("node").to_numpy(), table.column("weight").to_numpy()
        lives, visits = (np.flatnonzero(table.column(c).to_numpy()) for c in ("lives", "visits"))
        if not len(lives):
            return pa.table({"node": node[:0], "n_links": weight[:0], "to": node[:0]})
        vectors = _unit(table.column("vector").combine_chunks())
        links = np.zeros(len(lives))
        root = np.arange(len(lives))
        ends = []
        for start in range(0, len(visits), CHUNK):
            asked = visits[start : start + CHUNK]
            linked = vectors[asked] @ vectors[lives].T >= least
            links += weight[asked] @ linked
            some = linked.any(axis=1)
            asked, linked = asked[some], linked[some]
            first = linked.argmax(axis=1)
            outside = ~np.isin(asked, lives)
            ends.append((node[asked[outside]], node[lives[first[outside]]]))
            # Whoever a visitor links is connected; most already are.
            for x in np.flatnonzero((linked & (root != root[first][:, None])).any(axis=1)):
                merged = np.unique(root[linked[x]])
                root[np.isin(root, merged)] = merged[0]
        # A vector is no partner of its own.
        links -= np.isin(lives, visits)
        far, near = (np.concatenate(x) for x in zip(*ends)) if ends else (node[:0], node[:0])
        return pa.table(
            {
                "node": np.concatenate([node[lives], far]),
                "n_links": pa.array(np.concatenate([links, np.zeros(len(far))]).astype(np.int64)),
                "to": np.concatenate([node[lives[root]], near]),
            }
        )

    return join


def _linkable(vector: Column) -> Column:
    """Whether a vector has a direction: components, all finite, not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicates(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    cosine: float = COSINE,
    part: int = PART,
) -> DataFrame:
    """Links and class of every vector: (id, n_links, component_id, kept), one row per row.

    Vectors with one label and one length link when their cosine reaches the
    bound, which must be over 0.  `component_id` is the smallest id reachable by
    links, and `kept` tells whether it is the row's own.  Vectors that are NULL,
    empty or all zeros, hold a NULL or non-finite component, or lack a label or
    id link with nothing.  Each of several equal rows counts as a vector; rows
    that share an id but not their vector get the links of both.  Other columns
    are ignored; an empty table gives no rows.
    """
    vector = F.col(vector_column)
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"),
        # Only vectors of one length are compared.
        F.when(
            _linkable(vector) & F.col(id_column).isNotNull(),
            F.concat(F.size(vector).cast("string"), F.lit(" "), F.col(label_column).cast("string")),
        ).alias("label"),
        vector.alias("vector"),
    )
    key = [F.xxhash64(F.lit(i), "label", "vector").alias(f"key{i}") for i in (0, 1)]
    classes = rows.where("label IS NOT NULL").groupBy("label", "vector").agg(F.min("id").alias("node"), F.count("*").alias("weight"))
    classes = materialize(classes.select(*key, "label", "vector", "node", "weight"))

    # More pivots mean smaller cells but more copies: their square root balances both.
    n_pivots = min(MOST_PIVOTS, int(classes.count() ** 0.5 / 2))
    sampled = classes.orderBy(F.xxhash64("node"), "node").limit(n_pivots).select("label", "vector").toArrow().combine_chunks()
    pivots = {}
    for label in set(sampled.column("label").to_pylist()):
        own = sampled.filter(pc.equal(sampled.column("label"), label))
        pivots[label] = _unit(own.column("vector").combine_chunks())
    radius = (2 - 2 * cosine) ** 0.5

    nodes = classes.select("label", "vector", "node", "weight")
    counts = nodes.mapInArrow(_count(pivots, radius), "label string, cell int, living long, visits long")
    large = counts.groupBy("label", "cell").agg(F.sum("living").alias("living"), F.sum("visits").alias("visits"))
    # At most one row for each `part` vectors or pivot.
    split = {
        (row.label, row.cell): (-(-row.living // part) or 1, -(-row.visits // part))
        for row in large.where(F.col("visits") > part).collect()
    }
    kind = nodes.schema["vector"].dataType.simpleString()
    sent = nodes.mapInArrow(
        _send(pivots, radius, split),
        f"label string, vector {kind}, node long, weight long, cell int, i int, j int, lives boolean, visits boolean",
    )
    found = materialize(
        sent.groupBy("label", "cell", "i", "j").applyInArrow(_links(cosine), "node long, n_links long, to long")
    )
    classes = classes.select("key0", "key1", "node", "weight")
    links = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    joined = components(found.where("node <> to").select(F.col("node").alias("a"), F.col("to").alias("b")))
    classes = materialize(classes.join(links, "node").join(joined, "node", "left"))
    linked = join_classes(
        rows.where("label IS NOT NULL").select("id", *key), classes, ["key0", "key1"], "weight"
    ).select("id", "n_links", "component")
    alone = rows.where("label IS NULL").select("id", F.lit(0).alias("n_links"), F.col("id").alias("component"))
    return linked.unionByName(alone).select(
        F.col("id").alias(id_column),
        F.col("n_links").cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
        (F.coalesce("component", "id") == F.col("id")).alias("kept"),
    )
