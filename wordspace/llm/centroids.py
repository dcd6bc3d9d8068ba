"""K-means over integer vectors, exact to the last bit, by scalar lookup tables.

Components are turned into whole numbers once, and each block of vectors is
stored by the values that occur in each of its dimensions and one code per
component.  A round then squares the difference between a value and a centroid
once for each dimension, occurring value and centroid; distances are gathers
from these tables, added up.  All arithmetic is on integers, so the result does
not depend on how the rows are split over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordspace.session import materialize

CLUSTERS, ROUNDS = 40, 5
DIMENSIONS, SCALE = 64, 256
#: Vectors in a block: bounds the tables and distances that a task holds.
BLOCK = 8192


def _largest(dimensions: int) -> int:
    """Largest whole component whose squared distances still fit 63 bits."""
    return int((2**62 / dimensions) ** 0.5) // 2


def usable(vector: Column, dimensions: int, scale: int) -> Column:
    """Whether a vector has the right length and only finite components in range."""
    fits = lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) * scale < _largest(dimensions)), F.lit(False))
    return F.coalesce((F.size(vector) == dimensions) & F.forall(vector, fits), F.lit(False))


def _encode(dimensions: int, scale: int):
    """Blocks of vectors: ids, the values of each dimension, and a code per component."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                part = batch.slice(start, BLOCK)
                flat = part.column("vector").flatten().to_numpy(zero_copy_only=False)
                whole = np.floor(flat * scale).astype(np.int64).reshape(-1, dimensions)
                values, codes = zip(*(np.unique(column, return_inverse=True) for column in whole.T))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part.column("id")),
                        pa.array([[v.tobytes() for v in values]], pa.list_(pa.binary())),
                        pa.array([[c.astype(np.uint16).tobytes() for c in codes]], pa.list_(pa.binary())),
                    ],
                    names=["ids", "values", "codes"],
                )

    return scan


def _decoded(batches: Iterator[pa.RecordBatch]):
    """(ids, values by dimension, codes by dimension) of each stored block."""
    for batch in batches:
        for i in range(len(batch)):
            read = lambda name, kind: [np.frombuffer(x.as_buffer(), kind) for x in batch.column(name)[i].values]
            yield batch.column("ids")[i].values, read("values", np.int64), read("codes", np.uint16)


def _nearest(values: list, codes: list, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid (of equally near ones the first) and squared distance of each vector."""
    total = np.zeros((len(codes[0]), len(centroids)), np.int64)
    for value, code, centre in zip(values, codes, centroids.T):
        table = (value[:, None] - centre) ** 2
        total += table[code]
    cluster = total.argmin(axis=1)
    return cluster, total[np.arange(len(total)), cluster]


def _sums(centroids: np.ndarray):
    """Each task's number of vectors per cluster, followed by their sum in each dimension."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(centroids)
        sums = np.zeros((k, 1 + centroids.shape[1]), np.int64)
        for _, values, codes in _decoded(batches):
            cluster = _nearest(values, codes, centroids)[0]
            sums[:, 0] += np.bincount(cluster, minlength=k)
            for d, (value, code) in enumerate(zip(values, codes)):
                # Exact in doubles: a block's sums stay far below 2**53.
                sums[:, 1 + d] += np.bincount(cluster, value[code], k).astype(np.int64)
        held = np.flatnonzero(sums[:, 0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(held, pa.int32()), pa.array(sums[held].tolist(), pa.list_(pa.int64()))], names=["cluster", "sums"]
        )

    return scan


def _assigned(centroids: np.ndarray):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, values, codes in _decoded(batches):
            cluster, distance = _nearest(values, codes, centroids)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(cluster, pa.int32()), pa.array(distance)], names=["id", "cluster", "distance"]
            )

    return scan


def cluster(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    k: int = CLUSTERS,
    rounds: int = ROUNDS,
    dimensions: int = DIMENSIONS,
    scale: int = SCALE,
    seed: str = "2",
) -> DataFrame:
    """Nearest of k centroids for every usable vector, after some rounds of k-means.

    Each component x becomes floor(scale * x).  The first centroids are the k
    vectors whose `<seed>:<id>` has the smallest SHA-256; a round replaces every
    non-empty centroid by the floor of its vectors' mean.  Returns (id, cluster,
    distance, cluster_inertia, inertia, centroid_sha256), distances squared.

    Vectors of another length, or that are NULL or hold a NULL, non-finite or
    huge component (over 2**19 by default), give no row.  Rows without an id
    take part, but start a centroid only when there are too few others; repeated
    rows count each.  With fewer than k vectors there are fewer centroids, and
    an empty table gives no rows.  An inertia beyond 64 bits is NULL.  Other
    columns are ignored.
    """
    kept = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector")
    ).where(usable(F.col("vector"), dimensions, scale))
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = kept.orderBy(place.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    centroids = np.floor(np.array([row.vector for row in first]).reshape(-1, dimensions) * scale).astype(np.int64)

    blocks = materialize(
        kept.mapInArrow(_encode(dimensions, scale), "ids array<long>, values array<binary>, codes array<binary>")
    )
    for _ in range(rounds if first else 0):
        sums = blocks.mapInArrow(_sums(centroids), "cluster int, sums array<long>")
        summed = sums.select("cluster", F.posexplode("sums")).groupBy("cluster", "pos").agg(F.sum("col").alias("sum"))
        # At most k x (dimensions + 1) rows, whatever the number of vectors.
        total = np.zeros((len(centroids), 1 + dimensions), np.int64)
        for row in summed.collect():
            total[row.cluster, row.pos] = row.sum
        held = total[:, 0] > 0
        centroids[held] = total[held, 1:] // total[held, :1]

    result = materialize(blocks.mapInArrow(_assigned(centroids), "id long, cluster int, distance long"))
    inertia = result.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("sum")).collect()
    narrow = lambda x: int(x) if x < 2**63 else None
    total = narrow(sum(row["sum"] for row in inertia))
    printed = [hashlib.sha256(",".join(map(str, centre)).encode()).hexdigest() for centre in centroids.tolist()]
    facts = result.sparkSession.createDataFrame(
        [(row.cluster, narrow(row["sum"]), total, printed[row.cluster]) for row in inertia],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return result.join(F.broadcast(facts), "cluster").select(
        F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
