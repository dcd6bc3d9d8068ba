"""Connected components of a link table, by repeated contraction on the cluster."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordspace.llm.classes import join_classes
from wordspace.session import materialize

#: Once so few links are left, one task joins their nodes (a few MB).
LAST_LINKS = 100_000


def _roots(table: pa.Table) -> pa.Table:
    """The smallest reachable node of every node of a bounded number of links."""
    a, b = (table.column(c).to_numpy() for c in ("a", "b"))
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[: len(a)], at[len(a) :]
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        low = np.minimum(root[a], root[b])
        for end in (root[a], root[b]):
            np.minimum.at(root, end, low)
        while (root[root] != root).any():
            root = root[root]
    return pa.table({"a": nodes, "to": nodes[root]})


def components(links: DataFrame, last_links: int = LAST_LINKS) -> DataFrame:
    """The smallest reachable node of every node of the links (a, b), whole numbers.

    Returns (node, component), one row per distinct node.  In each step every
    node joins the neighbour that comes first in an order, which differs by step
    and is random after the first, and the links between the merged nodes go on to the next step;
    links shrink by a constant share each time, whatever the graph's shape.
    The last `last_links` at most are joined at once, which saves many steps of
    little work.  Loops and repeated links are allowed; links with a NULL end
    are ignored.
    """
    links = materialize(links.where("a IS NOT NULL AND b IS NOT NULL").select("a", "b").distinct())
    joined = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    links = links.where("a <> b")
    step = 0
    while (left := links.count()) > last_links:
        # The first order is that of the nodes, which ends stars at once; the
        # later ones are told apart by a string, so their generated code is shared.
        order = lambda node: F.xxhash64(node, F.lit(f"step {step}")) if step else F.col(node)
        place = lambda node: F.struct(order(node).alias("place"), F.col(node).alias("node"))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.least(F.min(place("b")), F.min(place("a")))["node"].alias("to"))
        # Merge joins: broadcasts would all be built in the driver's memory.
        first = materialize(first).hint("merge")
        links = materialize(
            links.join(first, "a")
            .select(F.col("to").alias("x"), F.col("b").alias("a"))
            .join(first, "a")
            .select(F.least("x", "to").alias("a"), F.greatest("x", "to").alias("b"))
            .where("a <> b")
            .distinct()
        )
        joined = materialize(_moved(joined, first))
        step += 1
    if left:
        joined = _moved(joined, links.groupBy().applyInArrow(_roots, "a long, to long"))
    joined = materialize(joined)
    lowest = materialize(joined.groupBy("root").agg(F.min("node").alias("component"), F.count("*").alias("nodes")))
    return join_classes(joined, lowest, ["root"], "nodes").select("node", "component")


def _moved(joined: DataFrame, to: DataFrame) -> DataFrame:
    """Give each node the root that its root has joined."""
    moved = joined.join(to.withColumnRenamed("a", "root").hint("merge"), "root", "left")
    return moved.select("node", F.coalesce("to", "root").alias("root"))
