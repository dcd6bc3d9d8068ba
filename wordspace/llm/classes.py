"""Facts about classes of equal rows, handed back to the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A class with more than this share of all rows is joined apart from the others.
LARGE = 1 / 1000


def join_classes(rows: DataFrame, classes: DataFrame, keys: list[str], size: str) -> DataFrame:
    """Inner join of rows with their class, balanced even where one class holds most rows.

    `classes` has one row for each value of `keys`, with the number of its rows
    in `size`.  At most 1,000 classes can be large; they are broadcast, so the
    rows of a large class stay where they are.  Both inputs should be stored.
    """
    total = classes.agg(F.sum(size)).first()[0] or 0
    large = F.broadcast(classes.where(F.col(size) > total * LARGE))
    apart = rows.join(large, keys)
    rest = rows.join(large.select(keys), keys, "left_anti")
    return apart.unionByName(rest.join(classes.where(F.col(size) <= total * LARGE).hint("merge"), keys))
