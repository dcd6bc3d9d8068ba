"""Vocabulary words spelled like the words that users asked for in vain.

Pairs within two edits are found by an equality join on keys, so no word meets
the whole vocabulary:

* A short vocabulary word is filed under every string that is left when up to
  two of its letters are deleted.  Two words within two edits share one.
* Of a longer one, cut into three pieces, two edits leave one piece whole.  It
  is filed under its pieces; the other word is looked up by the stretches of
  their length that begin at most two places away.

Every pair that shares a key is then measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordspace.functions import arrays, text as textfn

MOST_EDITS = 2
SUGGESTIONS = 5
#: Longest vocabulary word that is filed by deletions: 79 strings at most.
SHORT = 12


def _deletions(word: Column) -> Column:
    """Keys of a word and of what is left of it without one or two letters."""
    without = lambda w, i: F.concat(F.substring(w, F.lit(1), i - 1), F.substring(w, i + 1, F.length(w)))
    places = lambda w: F.when(F.length(w) > 0, F.sequence(F.lit(1), F.length(w))).otherwise(F.array().cast("array<int>"))
    fewer = lambda w: F.transform(places(w), lambda i: without(w, i))
    one = F.array_distinct(fewer(word))
    two = F.flatten(F.transform(one, fewer))
    left = F.array_distinct(F.concat(F.array(word), one, two))
    return F.transform(left, lambda w: F.xxhash64(w))


def _piece(length: Column, number: int) -> tuple[Column, Column]:
    """(start, length) of one of the three pieces of a word."""
    pieces = MOST_EDITS + 1
    start = F.floor(length * number / pieces)
    return start + 1, F.floor(length * (number + 1) / pieces) - start


def _pieces(word: Column) -> Column:
    """Keys of a longer word's three pieces."""
    length = F.length(word)
    keys = []
    for number in range(MOST_EDITS + 1):
        start, size = _piece(length, number)
        keys.append(F.xxhash64(length, F.lit(number), F.substring(word, start.cast("int"), size.cast("int"))))
    return F.array(*keys)


def _stretches(word: Column) -> Column:
    """Keys under which longer words within two edits may be filed."""
    lengths = F.filter(
        F.sequence(F.length(word) - MOST_EDITS, F.length(word) + MOST_EDITS), lambda n: n > SHORT
    )

    def keys(length: Column) -> Column:
        found = []
        for number in range(MOST_EDITS + 1):
            start, size = _piece(length, number)
            for shift in range(-MOST_EDITS, MOST_EDITS + 1):
                stretch = F.substring(word, F.greatest(start + shift, F.lit(1)).cast("int"), size.cast("int"))
                found.append(F.xxhash64(length, F.lit(number), stretch))
        return F.array(*found)

    return F.array_distinct(F.flatten(F.transform(lengths, keys)))


def cleaned(word: Column) -> Column:
    """A typed word as training text is cleaned, without white space around it."""
    return F.regexp_replace(textfn.strip_symbols(word), "^\\s+|\\s+$", "")


def word_suggestions(queries: DataFrame, vectors: DataFrame, n: int = SUGGESTIONS) -> DataFrame:
    """(word, rank, suggestion, distance) for each word of `queries.word` that the model lacks.

    The n nearest vocabulary words within two insertions, deletions or
    substitutions of the cleaned word, ties in code-point order; the empty word
    is never suggested.  Words without any give no row.
    """
    vocabulary = vectors.select(F.col("word").alias("suggestion"))
    asked = queries.select("word").where("word IS NOT NULL").distinct()
    missing = asked.join(vocabulary, F.col("word") == F.col("suggestion"), "left_anti")
    missing = missing.select("word", cleaned(F.col("word")).alias("clean")).where("clean <> ''")

    filed = vocabulary.where("suggestion <> ''")
    own = F.when(F.length("suggestion") <= SHORT, _deletions(F.col("suggestion"))).otherwise(_pieces(F.col("suggestion")))
    filed = filed.select("suggestion", own.alias("keys")).select("suggestion", arrays.explode("keys").alias("key"))
    near_short = F.when(F.length("clean") <= SHORT + MOST_EDITS, _deletions(F.col("clean"))).otherwise(F.array().cast("array<bigint>"))
    looked_up = missing.select("clean").distinct().select(
        "clean", F.concat(near_short, _stretches(F.col("clean"))).alias("keys")
    ).select("clean", arrays.explode("keys").alias("key"))

    distance = F.levenshtein("clean", "suggestion", MOST_EDITS)
    pairs = looked_up.join(filed, "key").select("clean", "suggestion").distinct()
    near = pairs.withColumn("distance", distance).where(F.col("distance") >= 0)
    order = Window.partitionBy("clean").orderBy("distance", "suggestion")
    ranked = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return missing.join(ranked, "clean").select("word", "rank", "suggestion", "distance")
