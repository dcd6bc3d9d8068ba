"""Synonym and analogy queries over a table of word vectors.

Query logs hold one row per typed line; a row may be delivered twice (same
query_id), so every job first keeps one row per query_id.  Work is then done
once per distinct word or expression (a popular word or expression is
looked up and searched once, however often it was asked), and the answers
are joined back to the queries with a salted join (operators.joins).

Words match the vocabulary exactly: case, whitespace and Unicode all count,
and NULL never matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from wordspace.operators import expressions, neighbours
from wordspace.operators.corpus import one_row
from wordspace.operators.joins import DEFAULT_SALTS, salted_join
from wordspace.schemas import NOT_FOUND, OK, PARSE_ERROR
from wordspace.session import materialize

DEFAULT_K = 5


def distinct_queries(queries: DataFrame, column: str) -> DataFrame:
    """One row per query_id.

    Repeated deliveries of a query are identical copies, so a plain
    `distinct` over (query_id, column) keeps one of each; it runs as a hash
    aggregation with a map-side partial step.
    """
    return queries.select("query_id", column).distinct()


def found_words(words: DataFrame, vectors: DataFrame) -> DataFrame:
    """Distinct non-NULL words of `words.word` that the vocabulary holds, with vectors."""
    asked = words.select("word").where(F.col("word").isNotNull()).distinct()
    return asked.join(vectors.select("word", "vector"), "word", "inner")


def lookup_words(queries: DataFrame, vectors: DataFrame, salts: int = DEFAULT_SALTS) -> DataFrame:
    """(query_id, word, status, vector) for each distinct query_id."""
    q = distinct_queries(queries, "word")
    hits = found_words(queries, vectors)
    joined = salted_join(q, hits, ["word"], "query_id", "left", salts)
    return joined.select(
        "query_id",
        "word",
        F.when(F.col("vector").isNotNull(), F.lit(OK)).otherwise(F.lit(NOT_FOUND)).alias("status"),
        "vector",
    )


def _neighbour_rows(joined: DataFrame) -> DataFrame:
    """Answer rows; a known word without any other in the vocabulary gives none."""
    return joined.where((F.col("status") != OK) | F.col("rank").isNotNull()).select(
        "query_id",
        "status",
        "detail",
        F.col("rank").cast("int").alias("rank"),
        F.col("neighbour").alias("word"),
        F.col("similarity").cast("double").alias("similarity"),
    )


def synonyms(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = DEFAULT_K,
    skip_best: bool = False,
    salts: int = DEFAULT_SALTS,
    search_fn=neighbours.top_k,
    **search,
) -> DataFrame:
    """Nearest other words of each typed word, or why there are none.

    Found words get up to k rows ranked from 1, never the word itself.  With
    `skip_best` (the older behaviour) every word is ranked, the query word
    included, the best hit is dropped and the next k are returned.  Unknown
    words give one 'not_found' row with the word as detail.
    """
    q = distinct_queries(queries, "word")
    hits = found_words(queries, vectors)
    if skip_best:
        search = dict(search, skip_best=True)
    ranked = search_fn(
        hits.select(F.col("word").alias("qkey"), F.col("word").alias("qword"), "vector"),
        vectors,
        k,
        exclude_self=not skip_best,
        **search,
    )
    answers = hits.select("word", F.lit(True).alias("known")).join(
        ranked.select(F.col("qkey").alias("word"), "rank", F.col("word").alias("neighbour"), "similarity"),
        "word",
        "left",
    )
    joined = salted_join(q, answers, ["word"], "query_id", "left", salts)
    known = F.col("known").isNotNull()
    return _neighbour_rows(
        joined.withColumn("status", F.when(known, F.lit(OK)).otherwise(F.lit(NOT_FOUND))).withColumn(
            "detail", F.when(known, F.lit(None).cast("string")).otherwise(F.col("word"))
        )
    )


def synonyms_all_words(vectors: DataFrame, k: int = DEFAULT_K, **search) -> DataFrame:
    """The k nearest other words of every vocabulary word, as a lookup table."""
    ranked = neighbours.top_k(
        vectors.select(F.col("word").alias("qkey"), F.col("word").alias("qword"), "vector"),
        vectors,
        k,
        exclude_self=True,
        **search,
    )
    return ranked.select(F.col("qkey").alias("word"), "rank", F.col("word").alias("neighbour"), "similarity")


def synonyms_from_table(
    queries: DataFrame, neighbour_table: DataFrame, vectors: DataFrame, salts: int = DEFAULT_SALTS
) -> DataFrame:
    """Answer synonym queries from a stored `synonyms_all_words` table.

    The table (word, rank, neighbour, similarity) is computed once per
    model; each query log is then answered by joins only, with the same
    rows `synonyms` gives for the table's k.
    """
    q = distinct_queries(queries, "word")
    known = found_words(queries, vectors).select("word", F.lit(True).alias("known"))
    answers = known.join(neighbour_table.select("word", "rank", "neighbour", "similarity"), "word", "left")
    joined = salted_join(q, answers, ["word"], "query_id", "left", salts)
    is_known = F.col("known").isNotNull()
    return _neighbour_rows(
        joined.withColumn("status", F.when(is_known, F.lit(OK)).otherwise(F.lit(NOT_FOUND))).withColumn(
            "detail", F.when(is_known, F.lit(None).cast("string")).otherwise(F.col("word"))
        )
    )


# ---------------------------------------------------------------- analogies


def attach_vectors(terms: DataFrame, vectors: DataFrame, salts: int = DEFAULT_SALTS) -> DataFrame:
    """Add each term's vector (NULL when the word is unknown).

    Words are looked up once per distinct word; the join back is salted by
    (ekey, pos), so a word used in many expressions stays balanced.
    """
    hits = found_words(terms, vectors)
    spread = terms.withColumn("_spread", F.xxhash64("ekey", "pos"))
    return salted_join(spread, hits, ["word"], "_spread", "left", salts).drop("_spread")


def expression_statuses(exprs: DataFrame, vocabulary: DataFrame, salts: int = DEFAULT_SALTS) -> DataFrame:
    """(ekey, status, detail) per distinct expression, without any vectors.

    Only the vocabulary's words are looked up, so status counts never move
    vectors around.
    """
    parsed = materialize(expressions.parse_expressions(exprs, "expr"))
    errors = parsed.where(F.col("status") == PARSE_ERROR).select("ekey", "status", "detail")
    terms = parsed.where(F.col("status") == OK)
    known = terms.select("word").distinct().join(vocabulary.select("word").distinct(), "word", "inner")
    flagged = salted_join(
        terms.withColumn("_spread", F.xxhash64("ekey", "pos")),
        known.withColumn("known", F.lit(True)),
        ["word"],
        "_spread",
        "left",
        salts,
    )
    missing = flagged.groupBy("ekey").agg(
        F.min(F.when(F.col("known").isNull(), F.struct("pos", "word"))).getField("word").alias("detail")
    )
    resolved = missing.select(
        "ekey",
        F.when(F.col("detail").isNull(), F.lit(OK)).otherwise(F.lit(NOT_FOUND)).alias("status"),
        "detail",
    )
    return resolved.unionByName(errors)


def keyed_queries(queries: DataFrame) -> DataFrame:
    """Distinct expression queries with the key of their expression."""
    return distinct_queries(queries, "expr").withColumn("ekey", expressions.expression_key("expr"))


def analogy_answers(
    outcomes: DataFrame,
    vectors: DataFrame,
    k: int = DEFAULT_K,
    skip_best: bool = False,
    search_fn=neighbours.top_k,
    **search,
) -> DataFrame:
    """Per-expression answer rows: (ekey, status, detail, rank, neighbour, similarity).

    `outcomes` are `expression_outcomes`.  The search adds up the vectors where
    it needs them, so only what else is known of an expression is stored.
    """
    search = dict(search, in_place=True)
    asked, outcomes = outcomes, materialize(outcomes.drop("vector"))
    if skip_best:
        search = dict(search, skip_best=True)
    asked = asked.where(F.col("status") == OK).select(F.col("ekey").alias("qkey"), "vector")
    ranked = search_fn(asked, vectors, k, **search)
    ok = outcomes.where(F.col("status") == OK)
    answered = ok.select("ekey", "status", "detail").join(
        ranked.select(F.col("qkey").alias("ekey"), "rank", F.col("word").alias("neighbour"), "similarity"),
        "ekey",
        "left",
    )
    failed = outcomes.where(F.col("status") != OK).select(
        "ekey",
        "status",
        "detail",
        F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("string").alias("neighbour"),
        F.lit(None).cast("double").alias("similarity"),
    )
    return answered.unionByName(failed)


# ----------------------------------------------------------- query-log stats


def synonym_status_counts(word_queries: DataFrame, vectors: DataFrame) -> DataFrame:
    """(word, status, n): distinct queries per typed word, with its status.

    Queries are counted per word before the vocabulary join, so the join
    sees one row per distinct word however skewed the log is.
    """
    per_word = distinct_queries(word_queries, "word").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocab = vectors.select("word", F.lit(True).alias("known"))
    return per_word.join(vocab, "word", "left").select(
        "word",
        F.when(F.col("known").isNotNull(), F.lit(OK)).otherwise(F.lit(NOT_FOUND)).alias("status"),
        "n",
    )


def analogy_status_counts(expr_queries: DataFrame, vectors: DataFrame, salts: int = DEFAULT_SALTS) -> DataFrame:
    """(expr, status, detail, n): distinct queries per expression, with its outcome."""
    per_expr = (
        distinct_queries(expr_queries, "expr")
        .groupBy("expr")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("ekey", expressions.expression_key("expr"))
    )
    outcomes = expression_statuses(per_expr, vectors, salts)
    known = per_expr.where(F.col("expr").isNotNull()).join(outcomes, "ekey", "left")
    nulls = per_expr.where(F.col("expr").isNull()).select(
        "expr", F.lit(PARSE_ERROR).alias("status"), F.lit(None).cast("string").alias("detail"), "n"
    )
    return known.select("expr", "status", "detail", "n").unionByName(nulls)


def query_status_counts(word_queries: DataFrame, expr_queries: DataFrame, vectors: DataFrame) -> DataFrame:
    """(mode, status, n_queries) for synonym and analogy queries."""
    syn = synonym_status_counts(word_queries, vectors).select(F.lit("synonym").alias("mode"), "status", "n")
    ana = analogy_status_counts(expr_queries, vectors).select(F.lit("analogy").alias("mode"), "status", "n")
    return (
        syn.unionByName(ana)
        .groupBy("mode", "status")
        .agg(F.sum("n").cast("bigint").alias("n_queries"))
    )


def unknown_query_words(word_queries: DataFrame, expr_queries: DataFrame, vectors: DataFrame) -> DataFrame:
    """(word, n_queries): words the model lacks, with the queries each one failed."""
    syn = (
        synonym_status_counts(word_queries, vectors)
        .where((F.col("status") == NOT_FOUND) & F.col("word").isNotNull())
        .select("word", "n")
    )
    ana = (
        analogy_status_counts(expr_queries, vectors)
        .where(F.col("status") == NOT_FOUND)
        .select(F.col("detail").alias("word"), "n")
    )
    return syn.unionByName(ana).groupBy("word").agg(F.sum("n").cast("bigint").alias("n_queries"))


def top_query_words(word_queries: DataFrame, n: int = 20) -> DataFrame:
    """(rank, word, n_queries): the `n` most asked words, ties by word."""
    counts = (
        distinct_queries(word_queries, "word")
        .where(F.col("word").isNotNull())
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n_queries"))
    )
    top = counts.orderBy(F.col("n_queries").desc(), F.col("word").asc()).limit(n)
    order = Window.orderBy(F.col("n_queries").desc(), F.col("word").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "word", "n_queries")
