"""Salted joins: only frequent keys are copied."""

from __future__ import annotations

from pyspark.sql import functions as F

from wordspace.operators import joins


def test_only_rows_of_frequent_keys_are_copied(spark):
    key = F.when(F.col("id") < joins.HOT_ROWS, "often").when(F.col("id") % 2 == 0, F.col("id").cast("string"))
    big = spark.range(joins.HOT_ROWS + 100).select("id", key.alias("key"))
    small = big.select("key").distinct().withColumn("answer", F.concat(F.lit("to "), "key"))
    salted, copied = joins.salted_sides(big, small, ["key"], "id", 4)
    assert copied.groupBy("key").count().where("count > 1").collect() == [("often", 4)]
    assert salted.where("key = 'often'").select("_salt").distinct().count() == 4
    joined = joins.salted_join(big, small, ["key"], "id")
    assert sorted(map(tuple, joined.select("id", "answer").collect())) == [
        (r.id, r.key and f"to {r.key}") for r in big.orderBy("id").collect()
    ]
