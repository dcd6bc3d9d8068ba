"""Near-duplicate classes: documents whose sets of word shingles overlap by 80%.

The documents by shingles incidence matrix, times its transpose, holds every
pair's overlap.  Most of it need not be computed:

1. One scan sizes each set and digests it; documents with equal sets are one
   class from the start, and only the one with the lowest id goes on.
2. A second scan sends the shingles to buckets by hash, which tell each
   document which of its shingles others have too.  Two linked sets differ in
   at most a fifth of either, so if a document's shingles are put in order,
   rarest first, linked documents share one among the first fifth.  Most
   documents have more than that many shingles of their own and drop out.
3. Documents that share such a shingle form a family.  The sparse product is
   taken family by family, in blocks of bounded size, and overlaps below the
   bound that the two sizes set are discarded.

Every link between different sets is found; only documents within a class are
never paired.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordspace.llm import words as w
from wordspace.llm.classes import join_classes
from wordspace.llm.components import components
from wordspace.session import materialize

PERCENT = 80
SHINGLE_WORDS = 5
#: Shingles in one bucket or block: bounds what a task holds at a time.
BLOCK = 2_000_000
#: Larger sets send the half of their shingles with even hashes, smaller ones
#: all of them.  Sets of sizes between the bounds do both, so that two sets
#: near enough in size to be linked always have one way in common.
SMALL, LARGE = 320, 250
#: A shingle in this share of all documents is common: it is known before the
#: buckets are filled and never sent there.
COMMON = 1 / 64
ALL, HALF = 0, 1


def _sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, shingle) pairs of a slice, in that order."""
    text, shingle = w.shingles(w.words(texts), SHINGLE_WORDS)
    order = np.lexsort((shingle, text))
    text, shingle = text[order], shingle[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])
    return text[new], shingle[new]


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each set's size, even hashes and digest; a slice's first row also lists its common shingles."""
    for batch in batches:
        done = 0
        for texts in w.slices(batch.column("text")):
            text, shingle = _sets(texts)
            n = np.bincount(text, minlength=len(texts))
            even = np.bincount(text[shingle & w.U64(1) == 0], minlength=len(texts))
            digest = []
            for salt in (0, 1):
                total = np.concatenate([np.zeros(1, w.U64), np.cumsum(w.mix(shingle + w.U64(salt)))])
                ends = np.cumsum(n)
                digest.append((total[ends] - total[ends - n]).view(np.int64))
            hashes, counts = np.unique(shingle, return_counts=True)
            often = counts >= max(2, len(texts) * COMMON / 2)
            common = [list(zip(hashes[often].view(np.int64).tolist(), counts[often].tolist()))]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").slice(done, len(texts)),
                    pa.array(n, pa.int64()),
                    pa.array(even, pa.int64()),
                    pa.array(digest[0]),
                    pa.array(digest[1]),
                    pa.array(
                        [[{"h": h, "c": c} for h, c in common[0]]] + [None] * (len(texts) - 1),
                        pa.list_(pa.struct([("h", pa.int64()), ("c", pa.int64())])),
                    ),
                ],
                names=["id", "n", "even", "digest", "digest2", "common"],
            )
            done += len(texts)


def _to_buckets(common: np.ndarray, buckets: int):
    """Send each slice's shingles to buckets: one row per bucket and slice, whose
    `hashes` belong to `ids` by `counts`.  Common ones go to a bucket of their
    slice's own, numbered below zero."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in w.slices(batch.column("text")):
                ids = batch.column("id").slice(done, len(texts)).to_numpy(zero_copy_only=False)
                done += len(texts)
                text, shingle = _sets(texts)
                n = np.bincount(text, minlength=len(texts))[text]
                out = []
                for way, sent in ((ALL, n <= SMALL), (HALF, (n >= LARGE) & (shingle & w.U64(1) == 0))):
                    t, s = text[sent], shingle[sent]
                    known = np.isin(s, common)
                    bucket = (s >> w.U64(8)) % w.U64(buckets)
                    bucket = np.where(known, -1 - int(w.mix(ids[:1].astype(w.U64))[0] % w.U64(buckets)), bucket.astype(np.int64))
                    order = np.argsort(bucket, kind="stable")
                    t, s, bucket = t[order], s[order], bucket[order]
                    edges = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1], True]) if len(t) else [0]
                    for a, b in zip(edges[:-1], edges[1:]):
                        own, counts = np.unique(t[a:b], return_counts=True)
                        out.append((int(bucket[a]), way, ids[own].tobytes(), counts.astype(np.int32).tobytes(), s[a:b].tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, kind) for x, kind in zip(zip(*out) if out else [[]] * 5, (pa.int64(), pa.int32(), *[pa.binary()] * 3))],
                    names=["bucket", "way", "ids", "counts", "hashes"],
                )

    return scan


def _in_bucket(common: np.ndarray, frequency: np.ndarray, parts: int):
    """The shingles of a bucket that several documents have, each as a rank: the
    higher, the more documents have it.  One row for each part of the documents,
    whose `ranks` belong to `ids` by `counts`; those without any are left out."""

    def look(key: tuple, table: pa.Table) -> pa.Table:
        join = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
        ids, counts, hashes = join("ids", np.int64), join("counts", np.int32), join("hashes", w.U64)
        if key[0].as_py() < 0:
            df = frequency[np.searchsorted(common, hashes)]
        else:
            order = np.argsort(hashes)
            ordered = hashes[order]
            edges = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1], True])
            df = np.empty(len(hashes), np.int64)
            df[order] = np.repeat(np.diff(edges), np.diff(edges))
        shared = df > 1
        ids, hashes, df = np.repeat(ids, counts)[shared], hashes[shared], df[shared]
        # Rank: number of documents, on a logarithmic scale, then the hash.
        level = np.minimum(4 * np.log2(df), 126).astype(w.U64)
        ranks = ((level << w.U64(56)) | (hashes >> w.U64(8))).view(np.int64)
        part = (w.mix(ids) % w.U64(parts)).astype(np.int64)
        order = np.lexsort((ids, part))
        rows = _packed(part[order], ids[order], ranks[order])
        return pa.table(
            {
                "part": pa.array([row[0] for row in rows], pa.int64()),
                "way": pa.array([key[1].as_py()] * len(rows), pa.int32()),
                **{name: pa.array([row[i] for row in rows], pa.binary()) for i, name in enumerate(("ids", "counts", "ranks"), 1)},
            }
        )

    return look


def _packed(part: np.ndarray, ids: np.ndarray, values: np.ndarray) -> list[tuple[int, bytes, bytes, bytes]]:
    """Rows (part, ids, number of values of each, values) of values ordered by part and id."""
    edges = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True]) if len(part) else [0]
    rows = []
    for a, b in zip(edges[:-1], edges[1:]):
        own, counts = np.unique(ids[a:b], return_counts=True)
        rows.append((int(part[a]), own.tobytes(), counts.astype(np.int32).tobytes(), values[a:b].tobytes()))
    return rows


def _by_document(key: tuple, table: pa.Table) -> pa.Table:
    """Each document's shared shingles from all buckets, rarest first."""
    join = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
    ids, ranks = np.repeat(join("ids", np.int64), join("counts", np.int32)), join("ranks", np.int64)
    order = np.lexsort((ranks, ids))
    own, starts = np.unique(ids[order], return_index=True)
    offsets = np.append(starts, len(ids)).astype(np.int32)
    return pa.table(
        {
            "id": own,
            "way": pa.array(np.full(len(own), key[1].as_py()), pa.int32()),
            "shared": pa.ListArray.from_arrays(pa.array(offsets), pa.array(ranks[order])),
        }
    )


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's set, once for every pair of blocks that its block is in."""
    for batch in batches:
        done = 0
        for texts in w.slices(batch.column("text")):
            part = batch.slice(done, len(texts))
            done += len(texts)
            text, shingle = _sets(texts)
            ends = np.searchsorted(text, np.arange(len(texts) + 1))
            out = []
            for i, (node, group, n, own) in enumerate(zip(*(part.column(c).to_pylist() for c in ("id", "bin", "blocks", "block")))):
                data = shingle[ends[i] : ends[i + 1]].tobytes()
                out += [(group, min(own, k), max(own, k), own, node, data) for k in range(n)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, kind) for x, kind in zip(zip(*out), (*[pa.int64()] * 5, pa.binary()))],
                names=["bin", "i", "j", "own", "id", "set"],
            )


def _product(key: tuple, table: pa.Table) -> pa.Table:
    """Links within a block, or between two: overlaps row by row of the sparse
    product, kept where they reach the bound set by both sizes."""
    ids, own = table.column("id").to_numpy(), table.column("own").to_numpy()
    sets = [np.frombuffer(x, w.U64) for x in table.column("set").to_pylist()]
    size = np.array([len(x) for x in sets])
    order = np.argsort(size, kind="stable")
    ids, own, size, sets = ids[order], own[order], size[order], [sets[i] for i in order]
    column = np.unique(np.concatenate(sets), return_inverse=True)[1]
    row = np.repeat(np.arange(len(sets)), size)
    by_column = np.argsort(column, kind="stable")
    holders = row[by_column]
    starts = np.searchsorted(column[by_column], np.arange(column.max() + 2))
    ends = np.cumsum(size)
    two = key[1].as_py() != key[2].as_py()
    # A spanning forest says as much as all links, and takes less room.
    root = np.arange(len(sets))
    for x in range(len(sets)):
        mine = column[ends[x] - size[x] : ends[x]]
        lengths = starts[mine + 1] - starts[mine]
        if lengths.max() < 2:
            continue
        at = np.repeat(starts[mine] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        low = np.searchsorted(size, size[x] * PERCENT / 100)
        near = holders[at]
        near = near[(near >= low) & (near < x)] - low
        if not len(near):
            continue
        overlap = np.bincount(near)
        y = np.flatnonzero(overlap)
        o, y = overlap[y], y + low
        linked = y[100 * o >= PERCENT * (size[x] + size[y] - o)]
        if two:
            linked = linked[own[linked] != own[x]]
        merged = np.unique(np.append(root[linked], root[x]))
        if len(merged) > 1:
            root[np.isin(root, merged)] = merged[0]
    kept = np.flatnonzero(root != np.arange(len(sets)))
    return pa.table({"a": ids[kept], "b": ids[root[kept]]})


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Class of every document: (id, n_shingles, component_id), one row per row.

    Links join documents with at least 80% Jaccard similarity of their sets of
    five-word shingles (A-Z lower-cased; a shorter text is one shingle), and a
    component is named by the smallest id in it.  Texts without words, empty or
    NULL, have 0 shingles and no links.  Rows with the same id are one node.  A
    row without an id gets no component.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    sizes = materialize(
        docs.mapInArrow(_sizes, "id long, n long, even long, digest long, digest2 long, common array<struct<h: long, c: long>>")
    )
    total, shingles_total = sizes.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequent = (
        sizes.select(F.explode("common").alias("x"))
        .groupBy("x.h")
        .agg(F.sum("x.c").alias("c"))
        .where(F.col("c") >= max(64, total * COMMON))
        .toPandas()
    )
    common = frequent["h"].to_numpy(np.int64).view(w.U64)
    order = np.argsort(common)
    common, frequency = common[order], frequent["c"].to_numpy(np.int64)[order]

    nodes = sizes.where("id IS NOT NULL AND n > 0").select("id", "n", "even", "digest", "digest2")
    keys = ["n", "digest", "digest2"]
    first = materialize(nodes.groupBy(*keys).agg(F.min("id").alias("first"), F.count("*").alias("rows")))
    copies = materialize(join_classes(nodes, first, keys, "rows").select("id", "first", "n", "even"))

    buckets = int(shingles_total // BLOCK) + 1
    shared = (
        docs.where("id IS NOT NULL")
        .mapInArrow(_to_buckets(common, buckets), "bucket long, way int, ids binary, counts binary, hashes binary")
        .groupBy("bucket", "way")
        .applyInArrow(_in_bucket(common, frequency, buckets), "part long, way int, ids binary, counts binary, ranks binary")
        .groupBy("part", "way")
        .applyInArrow(_by_document, "id long, way int, shared array<long>")
    )
    # Linked sets differ in a fifth at most: so many of the rarest are looked at,
    # and the ones that no other document has come first.
    sent = F.when(F.col("way") == ALL, F.col("n")).otherwise(F.col("even"))
    differ = F.floor(F.col("n") * (100 - PERCENT) / 100) + 1 - (sent - F.size("shared"))
    sharing = (
        shared.join(copies.where("id = first").select("id", "n", "even").distinct(), "id")
        .where(differ > 0)
        .select("id", "way", F.explode(F.slice("shared", F.lit(1), differ.cast("int"))).alias("rank"))
    )
    sharing = materialize(sharing)
    hubs = sharing.groupBy("way", "rank").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last")
    families = components(sharing.join(hubs, ["way", "rank"]).select(F.col("id").alias("a"), F.col("hub").alias("b")))
    members = families.join(copies.select(F.col("id").alias("node"), "n").distinct(), "node")

    # Small families share bins; one over the block size is split into blocks.
    weight = materialize(members.groupBy("component").agg(F.sum("n").alias("weight")))
    bins = int((weight.agg(F.sum("weight")).first()[0] or 0) // BLOCK) + 1
    blocks = F.ceil(F.col("weight") / BLOCK)
    members = members.join(weight, "component").select(
        F.col("node").alias("id"),
        F.when(blocks > 1, F.col("component")).otherwise(-1 - F.pmod(F.xxhash64("component"), F.lit(bins))).alias("bin"),
        blocks.alias("blocks"),
        F.pmod(F.xxhash64("node"), blocks).alias("block"),
    )
    links = (
        docs.join(members, "id")
        .mapInArrow(_blocks, "bin long, i long, j long, own long, id long, set binary")
        .groupBy("bin", "i", "j")
        .applyInArrow(_product, "a long, b long")
    )
    same = copies.select(F.col("id").alias("a"), F.col("first").alias("b")).where("a <> b")
    found = components(links.unionByName(same))
    return (
        sizes.join(found.withColumnRenamed("node", "id"), "id", "left")
        .select(
            F.col("id").alias(id_column),
            F.col("n").alias("n_shingles"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
