"""Merkle manifest of a table: one digest vouches for every row of it.

Each row is a leaf, and each group of rows (such as a source) a tree of its own,
in which every run of 16 nodes hashes to their parent; the trees' roots are the
leaves of one more tree.  A row comes with the digests beside its path to the
root, so anyone who knows the root can check the row alone.

Rows are numbered within their tree by one sort of the whole table and the row
counts of its partitions, so no tree passes through one task.  On each level,
lag and lead columns at fixed offsets, masked by a node's slot and its run's
length, give its siblings; the row in slot 0 hashes the parent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordspace.session import materialize

FANOUT = 16
#: Partition counts up to this many rows (a few MB) are broadcast.
FEW_ROWS = 50_000


def digest(*fields: Column) -> Column:
    """SHA-256 of a row's fields, each `-` if NULL, else its byte count, `:` and value."""
    texts = [field.cast("string") for field in fields]
    sized = [F.concat(F.octet_length(text).cast("string"), F.lit(":"), text) for text in texts]
    return F.sha2(F.concat(*[F.coalesce(field, F.lit("-")) for field in sized]), 256)


def _numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add each leaf's place `at` in its tree and the tree's size `n`."""
    rows = materialize(leaves.orderBy("tree", *order, "hash").withColumn("row", F.monotonically_increasing_id()))
    rows = rows.withColumn("part", F.shiftright("row", 33))
    counts = rows.groupBy("tree", "part").agg(F.count("*").alias("rows"), F.min("row").alias("first"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    moves = materialize(
        counts.select(
            "tree",
            "part",
            (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("move"),
            F.sum("rows").over(tree).alias("n"),
        )
    )
    moves = F.broadcast(moves) if moves.count() <= FEW_ROWS else moves.hint("merge")
    return rows.join(moves, ["tree", "part"]).withColumn("at", F.col("row") + F.col("move")).drop("row", "part", "move")


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Add each node's run and the digests before and after it there.

    Any partition made of whole runs gives the same; with one run in each, the
    rows already lie where the join with their parents needs them.
    """
    nodes = nodes.withColumn("run", F.expr(f"at div {FANOUT}")).withColumn("slot", F.col("at") % FANOUT)
    length = F.least(F.lit(FANOUT), F.col("n") - F.col("run") * FANOUT)
    run = Window.partitionBy("tree", "run").orderBy("slot")
    offsets = range(1, FANOUT)
    before = [F.when(F.col("slot") >= k, F.lag("hash", k).over(run)).otherwise("") for k in reversed(offsets)]
    after = [F.when(F.col("slot") + k < length, F.lead("hash", k).over(run)).otherwise("") for k in offsets]
    return nodes.withColumns({"left": F.concat(*before), "right": F.concat(*after)})


def _levels(leaves: DataFrame, order: list[str]) -> list[DataFrame]:
    """The nodes of all trees, level by level; on the last one, each tree has one node."""
    nodes = materialize(_numbered(leaves, order))
    levels = [nodes]
    widest = nodes.agg(F.max("n")).first()[0] or 0
    while widest > 1:
        parent = F.when(F.col("n") > 1, F.sha2(F.concat("hash", "right"), 256)).otherwise(F.col("hash"))
        above = _with_siblings(levels[-1]).where("slot = 0")
        above = above.select("tree", F.col("run").alias("at"), F.ceil(F.col("n") / FANOUT).alias("n"), parent.alias("hash"))
        levels.append(materialize(above))
        widest = -(-widest // FANOUT)
    return levels


def _with_paths(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """Hand down each tree's columns in `roots` to its leaves, and put each
    level's siblings before the `path` that it brings."""
    above = roots.withColumn("run", F.lit(0).cast("long"))
    for nodes in reversed(levels):
        beside = F.when(F.col("n") > 1, F.array(F.struct("left", "right"))).otherwise(F.array())
        joined = _with_siblings(nodes).join(above, ["tree", "run"])
        joined = joined.withColumn("path", F.concat(beside, "path")).drop("run", "slot", "left", "right")
        above = joined.withColumnRenamed("at", "run").drop("n", "hash") if nodes is not levels[0] else joined
    return above.drop("at", "n")


def with_proofs(leaves: DataFrame, tree: str, order: str, leaf: str = "leaf") -> DataFrame:
    """Add `subroot`, `root` and `path` to a table of leaves.

    `leaf` names the column of digests, `tree` that of the groups (NULL is a
    group of its own) and `order` the one that leaves ascend by within them,
    NULL first; rows that agree on it ascend by leaf.  `path` lists, from the
    leaf up to the root, the digests left and right of the path as
    struct<left,right>.  Further columns are kept, whatever their names; an
    empty table gives no rows.
    """
    others = [F.col(name).alias(f"kept_{i}") for i, name in enumerate(leaves.columns)]
    # NULL comes first, then the groups in the order of their UTF-8 bytes.
    name = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    below = _levels(
        leaves.select(*others, name.alias("tree"), F.col(order).alias("place"), F.col(leaf).alias("hash")), ["place"]
    )
    subroots = below[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "hash")
    top = _levels(subroots, ["name"])
    root = top[-1].select("tree", F.col("hash").alias("root"), F.array().cast("array<struct<left:string,right:string>>").alias("path"))
    roots = _with_paths(top, root).select(F.col("name").alias("tree"), F.col("hash").alias("subroot"), "root", "path")
    found = _with_paths(below, roots)
    return found.select(*[F.col(f"kept_{i}").alias(c) for i, c in enumerate(leaves.columns)], "subroot", "root", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along a path."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all digests of a path, from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), ""), 256)
