"""Pages to training corpus: projection, missing-text filter, page limit,
markup stripping, and the counts and audits around them.

A corpus is a DataFrame `(doc_id bigint, text string)`.  Repeated pages stay
repeated: the trainer sees every stored row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordspace.functions import markup, text as textfn


# Rows are compared in JSON; by default it would cut timestamps to milliseconds.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def revision_text(pages: DataFrame) -> DataFrame:
    """Each page's id and revision text, the only field training uses.

    Only `id` and `revision.text` are read, so the Parquet scan prunes every
    other column, nested ones included.
    """
    return pages.select(F.col("id").alias("doc_id"), F.col("revision.text").alias("text"))


def drop_missing_text(corpus: DataFrame) -> DataFrame:
    """Keep rows whose text is present; empty or markup-only texts stay."""
    return corpus.where(F.col("text").isNotNull())


def corpus_of(pages: DataFrame) -> DataFrame:
    """Pages with text, as `(doc_id, text)`; the filter reaches the scan."""
    return drop_missing_text(revision_text(pages))


def limit_pages(corpus: DataFrame, n: int | None, accuracy: int = 100_000) -> DataFrame:
    """At most `n` rows, those with the lowest doc_ids; None keeps all.

    Each copy of a repeated page takes its own place; pages without an id
    come last.  Rather than gathering
    the first `n` rows into one task as `orderBy().limit(n)` does, the job
    finds the n-th smallest id and keeps every row up to it, so the result
    keeps the input's partitions.  An approximate percentile of the ids
    lands within total/accuracy rows of the cut-off; the exact cut-off is
    then found by walking the distinct ids (with their copy counts) between
    the two, at most total/accuracy + 2 of them however many copies a page
    has.  Copies of the cut-off page are taken per partition
    (`take_copies`).
    """
    if n is None:
        return corpus
    if n < 0:
        raise ValueError(f"page limit must be non-negative, got {n}")
    if n == 0:
        return corpus.limit(0)
    ids = corpus.select("doc_id").where("doc_id IS NOT NULL")
    total = ids.count()
    if n >= total:
        return corpus.where("doc_id IS NOT NULL").unionByName(take_copies(corpus.where("doc_id IS NULL"), n - total))
    guess = ids.agg(F.percentile_approx("doc_id", n / total, accuracy)).first()[0]
    copies = ids.groupBy("doc_id").agg(F.count(F.lit(1)).alias("c"))
    at_or_below = ids.where(F.col("doc_id") <= guess).count()
    span = total // accuracy + 2
    while True:
        found = _walk_to_cutoff(copies, guess, at_or_below, n, span)
        if found is not None:
            cutoff, below = found
            break
        span *= 4
    return corpus.where(F.col("doc_id") < cutoff).unionByName(
        take_copies(corpus.where(F.col("doc_id") == cutoff), n - below)
    )


def _walk_to_cutoff(copies: DataFrame, guess, at_or_below: int, n: int, span: int):
    """(cut-off id, rows below it) from the `span` distinct ids next to `guess`.

    Returns None when the cut-off lies further away than `span` ids.
    """
    if at_or_below >= n:
        band = copies.where(F.col("doc_id") <= guess).orderBy(F.col("doc_id").desc()).limit(span).collect()
        rows_at_or_below = at_or_below
        for row in band:
            rows_below = rows_at_or_below - row.c
            if rows_below < n <= rows_at_or_below:
                return row.doc_id, rows_below
            rows_at_or_below = rows_below
        return None
    band = copies.where(F.col("doc_id") > guess).orderBy(F.col("doc_id").asc()).limit(span).collect()
    rows_below = at_or_below
    for row in band:
        if rows_below < n <= rows_below + row.c:
            return row.doc_id, rows_below
        rows_below += row.c
    return None


def take_copies(copies: DataFrame, m: int) -> DataFrame:
    """Any `m` rows of a set of identical copies, without gathering them.

    Each partition counts its copies (one small row per partition); a
    running total over those counts gives each partition its quota, and the
    partition keeps its first rows up to it.  Partition ids and row ids are
    stable for a given input, so a retried task keeps the same rows.
    """
    if m <= 0:
        return copies.limit(0)
    tagged = copies.withColumn("_part", F.spark_partition_id()).withColumn(
        "_row", F.monotonically_increasing_id()
    )
    per_part = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    quotas = per_part.select(
        "_part",
        "_first",
        F.greatest(
            F.lit(0), F.least(F.col("_n"), F.lit(m) - F.coalesce(F.sum("_n").over(before), F.lit(0)))
        ).alias("_quota"),
    )
    kept = tagged.join(F.broadcast(quotas), "_part").where(F.col("_row") - F.col("_first") < F.col("_quota"))
    return kept.drop("_part", "_row", "_first", "_quota")


def strip_corpus(corpus: DataFrame) -> DataFrame:
    """Replace wiki markup by plain text; never drops a row."""
    return corpus.withColumn("text", markup.strip_markup("text"))


def plain_corpus(pages: DataFrame, page_limit: int | None = None) -> DataFrame:
    """The trainer's plain-text corpus: text present, page limit, stripped.

    The limit is applied before stripping (stripping drops no row), so only
    the kept pages pay for the regular expressions.
    """
    return strip_corpus(limit_pages(corpus_of(pages), page_limit))


def page_count(pages: DataFrame) -> DataFrame:
    """One row: every stored row, corrupt rows and copies included."""
    return pages.agg(F.count(F.lit(1)).alias("n_pages"))


def corpus_count(pages: DataFrame, n: int | None = None) -> DataFrame:
    """One row: documents the trainer gets, min(n, pages with text)."""
    if n is not None and n < 0:
        raise ValueError(f"page limit must be non-negative, got {n}")
    counted = corpus_of(pages).agg(F.count(F.lit(1)).alias("n_docs"))
    if n is None:
        return counted
    return counted.select(F.least(F.col("n_docs"), F.lit(n).cast("bigint")).alias("n_docs"))


def markup_residue(pages: DataFrame) -> DataFrame:
    """Pages whose stripped text still holds "{{" or "[[", with counts.

    The residue filter runs before de-duplication, so only the few affected
    pages are shuffled.
    """
    stripped = strip_corpus(corpus_of(pages))
    return (
        stripped.where(F.col("text").contains("{{") | F.col("text").contains("[["))
        .select(
            "doc_id",
            textfn.count_occurrences("text", "{{").alias("n_braces"),
            textfn.count_occurrences("text", "[[").alias("n_brackets"),
        )
        .dropDuplicates(["doc_id"])
    )


def pages_validate(pages: DataFrame) -> DataFrame:
    """One row of data-quality counts for a stored page table."""
    counts = pages.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("_corrupt_record").alias("n_corrupt"),
        F.sum(
            F.when(
                F.col("_corrupt_record").isNull()
                & (F.col("revision").isNull() | F.col("revision.text").isNull()),
                1,
            ).otherwise(0)
        ).alias("n_no_text"),
        F.count("redirect").alias("n_redirect"),
    )
    # Rows are compared by a SHA-256 fingerprint of their full JSON form, so
    # the de-duplication shuffles 64 characters per row instead of whole pages.
    fingerprint = F.sha2(F.to_json(F.struct(*[F.col(c) for c in pages.columns]), JSON_OPTIONS), 256)
    distinct_rows = pages.select(fingerprint.alias("fp")).distinct().agg(F.count(F.lit(1)).alias("n_distinct"))
    return one_row(counts, distinct_rows).select(
        "n_rows",
        "n_corrupt",
        (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated"),
        F.coalesce(F.col("n_no_text"), F.lit(0)).cast("bigint").alias("n_no_text"),
        "n_redirect",
    )


def one_row(*frames: DataFrame) -> DataFrame:
    """Combine single-row aggregates with disjoint columns into one row."""
    combined = frames[0]
    for frame in frames[1:]:
        combined = combined.unionByName(frame, allowMissingColumns=True)
    return combined.agg(*[F.max(c).alias(c) for c in combined.columns])
