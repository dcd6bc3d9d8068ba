"""Corpus to tokens, token counts and vocabulary.

Counting explodes the token arrays and groups by token.  The group-by runs a
partial (map-side) count first, so a token that makes up a large share of
the corpus, such as the empty string, is summed per partition before the
shuffle and never piles up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from wordspace.functions import arrays, text as textfn
from wordspace.operators import corpus as corpusops

DEFAULT_MIN_COUNT = 5


def lowercase(corpus: DataFrame) -> DataFrame:
    return corpus.withColumn("text", textfn.lowercase("text"))


def strip_symbols(corpus: DataFrame) -> DataFrame:
    return corpus.withColumn("text", textfn.strip_symbols("text"))


def tokenize(corpus: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """`(doc_id, text)` to `(doc_id, tokens)`, one row per input row.

    The cleaned text is its own projection, which the optimizer keeps apart
    because the split refers to it several times; so the stripping chain is
    evaluated, and compiled, once.
    """
    cleaned = corpus.select("doc_id", *keep, textfn.strip_symbols("text").alias("_clean"))
    return cleaned.select("doc_id", *keep, textfn.split_on_spaces("_clean").alias("tokens"))


def corpus_tokens(pages: DataFrame, page_limit: int | None = None) -> DataFrame:
    """The trainer's token table from stored pages."""
    return tokenize(corpusops.plain_corpus(pages, page_limit))


def token_counts(tokens: DataFrame) -> DataFrame:
    """Every distinct token with its number of occurrences."""
    return (
        tokens.select(arrays.explode("tokens").alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def vocabulary(tokens: DataFrame, min_count: int = DEFAULT_MIN_COUNT) -> DataFrame:
    """Tokens occurring at least `min_count` times: the words a model holds."""
    return token_counts(tokens).where(F.col("n") >= min_count)


def vocabulary_size(tokens: DataFrame, min_count: int = DEFAULT_MIN_COUNT) -> DataFrame:
    return vocabulary(tokens, min_count).agg(F.count(F.lit(1)).alias("n_words"))


def vocabulary_by_min_count(tokens: DataFrame, max_min_count: int = 20) -> DataFrame:
    """Vocabulary size for each minimum count from 1 to `max_min_count`.

    One pass: token counts are folded into a histogram capped at
    `max_min_count` (at most that many rows), whose suffix sums are the
    answers.
    """
    spark = tokens.sparkSession
    hist = (
        token_counts(tokens)
        .groupBy(F.least(F.col("n"), F.lit(max_min_count)).cast("int").alias("min_count"))
        .agg(F.count(F.lit(1)).alias("h"))
    )
    grid = spark.range(1, max_min_count + 1).select(F.col("id").cast("int").alias("min_count"))
    suffix = Window.orderBy(F.col("min_count").desc()).rowsBetween(Window.unboundedPreceding, 0)
    return (
        grid.join(hist, "min_count", "left")
        .select("min_count", F.sum(F.coalesce("h", F.lit(0))).over(suffix).cast("bigint").alias("n_words"))
    )


def vocabulary_coverage(tokens: DataFrame, max_min_count: int = 20) -> DataFrame:
    """For each minimum count 1..max: words kept, tokens they cover, and the share.

    Coverage is the fraction of all corpus tokens (repeats counted) whose
    word a model trained with that minimum count would hold.  Like
    `vocabulary_by_min_count`, one pass folds the token counts into a
    histogram of at most `max_min_count` rows whose suffix sums answer it.
    """
    spark = tokens.sparkSession
    counts = token_counts(tokens)
    hist = counts.groupBy(F.least(F.col("n"), F.lit(max_min_count)).cast("int").alias("min_count")).agg(
        F.count(F.lit(1)).alias("h_words"), F.sum("n").alias("h_tokens")
    )
    grid = spark.range(1, max_min_count + 1).select(F.col("id").cast("int").alias("min_count"))
    suffix = Window.orderBy(F.col("min_count").desc()).rowsBetween(Window.unboundedPreceding, 0)
    table = grid.join(hist, "min_count", "left").select(
        "min_count",
        F.sum(F.coalesce("h_words", F.lit(0))).over(suffix).cast("bigint").alias("n_words"),
        F.sum(F.coalesce("h_tokens", F.lit(0))).over(suffix).cast("bigint").alias("n_tokens_covered"),
    )
    # Every token occurs at least once, so the tokens covered at minimum
    # count 1 are all tokens; the window spans the table's 20 rows.
    total = F.max("n_tokens_covered").over(Window.partitionBy(F.lit(1)))
    return table.select(
        "min_count",
        "n_words",
        "n_tokens_covered",
        F.coalesce(F.try_divide(F.col("n_tokens_covered"), total), F.lit(0.0)).cast("double").alias("coverage"),
    )


def doc_token_stats(tokens: DataFrame) -> DataFrame:
    """Per distinct document: tokens, empty tokens, tokens with inner whitespace."""
    return tokens.select(
        "doc_id",
        F.size("tokens").alias("n_tokens"),
        textfn.count_empty("tokens").alias("n_empty"),
        textfn.count_inner_whitespace("tokens").alias("n_whitespace"),
    ).dropDuplicates(["doc_id"])


def corpus_profile(pages: DataFrame) -> DataFrame:
    """One row: pages, documents, empty documents, tokens, empty and distinct tokens."""
    stripped = corpusops.strip_corpus(corpusops.corpus_of(pages))
    toks = tokenize(stripped.withColumn("is_empty", F.col("text") == ""), keep=("is_empty",))
    doc_stats = toks.agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.sum(F.when(F.col("is_empty"), 1).otherwise(0)).alias("n_empty_docs"),
        F.sum(F.size("tokens")).alias("n_tokens"),
        F.sum(textfn.count_empty("tokens")).alias("n_empty_tokens"),
    )
    distinct = token_counts(toks).agg(F.count(F.lit(1)).alias("n_distinct_tokens"))
    pages_n = corpusops.page_count(pages)
    row = corpusops.one_row(pages_n, doc_stats, distinct)
    return row.select(
        F.col("n_pages").cast("bigint"),
        F.col("n_docs").cast("bigint"),
        F.coalesce("n_empty_docs", F.lit(0)).cast("bigint").alias("n_empty_docs"),
        F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("n_tokens"),
        F.coalesce("n_empty_tokens", F.lit(0)).cast("bigint").alias("n_empty_tokens"),
        F.col("n_distinct_tokens").cast("bigint"),
    )
