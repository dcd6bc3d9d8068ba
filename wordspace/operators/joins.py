"""Joins that stay balanced when one key holds a large share of the rows.

Query logs are skewed: one word or expression can be a tenth of all
queries, or more.  Work is therefore done once per distinct key and the
per-key answers are joined back to the query rows with a salted join: the
rows of a key that is frequent are spread over `salts` sub-keys by a hash of
a column that is unique per row (so retries are deterministic), and that
key's answers are copied once per sub-key.  Keys that are not frequent, which
are nearly all, are joined as they are, without copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SALTS = 16
# Rows from which a key is spread.  No more than rows / HOT_ROWS keys can have as many.
HOT_ROWS = 2_000


def salted_join(
    big: DataFrame,
    small: DataFrame,
    keys: list[str],
    spread_by: str,
    how: str = "left",
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Join `big` (skewed keys) to `small` (any number of rows per key) on `keys`.

    `spread_by` names a column of `big` that varies within a hot key (for
    example the query id); its hash picks the sub-key.  `how` is "left" or
    "inner".  NULL keys never match, as in an equi-join.
    """
    if salts <= 1:
        return big.join(small, keys, how)
    big, small = salted_sides(big, small, keys, spread_by, salts)
    return big.join(small, keys + ["_salt"], how).drop("_salt")


def salted_sides(
    big: DataFrame, small: DataFrame, keys: list[str], spread_by: str, salts: int
) -> tuple[DataFrame, DataFrame]:
    """Both sides of a salted join with their `_salt`; only rows of hot keys are copied."""
    hot = big.dropna(subset=keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= HOT_ROWS)
    hot = F.broadcast(hot.select(*keys, F.lit(True).alias("_hot")))
    spread = F.pmod(F.xxhash64(F.col(spread_by)), F.lit(salts)).cast("int")
    # Rows without a key match nothing and are spread too.
    lone = F.coalesce(*[F.when(F.col(key).isNull(), True) for key in keys], F.lit(False))
    salted = big.join(hot, keys, "left").withColumn("_salt", F.when(F.col("_hot") | lone, spread).otherwise(0))
    last = F.when(F.col("_hot"), salts - 1).otherwise(0)
    copied = small.join(hot, keys, "left").withColumn("_salt", F.explode(F.sequence(F.lit(0), last)))
    return salted.drop("_hot"), copied.drop("_hot")
