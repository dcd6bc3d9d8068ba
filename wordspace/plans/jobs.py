"""Jobs over a folder of Parquet tables, one function per job.

Each job takes a SparkSession and the folder holding the tables it reads
(`wiki_pages`, `word_vectors`, `word_queries`, `expr_queries`, as
`<name>.parquet`) and returns a lazy DataFrame.  Jobs that write (stored
tables, models) put their output in a fresh folder under the cluster's
checkpoint folder unless given one.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordspace.functions import arrays
from wordspace.operators import (
    approx,
    classes,
    corpus as corpusops,
    evaluation,
    expressions,
    importance,
    queries as q,
    related,
    suggestions,
    tokens as tokenops,
)
from wordspace.operators.joins import salted_join
from wordspace.operators.training import TrainSettings
from wordspace.plans import indexes, training as trainplans
from wordspace.session import checkpoint_root, new_work_dir, read_table
from wordspace.sources import models, pages as pagesrc
from wordspace.streaming import jobs as sj

# Default page limit of the jobs that take one: a quick first model.
DEFAULT_PAGE_LIMIT = 1000

log = logging.getLogger(__name__)


def _report_counts(pages: DataFrame, n: int | None) -> None:
    """Log the page count and the corpus count, as the training job reports them."""
    n_pages = corpusops.page_count(pages).first().n_pages
    n_docs = corpusops.corpus_count(pages, n).first().n_docs
    log.info("pages: %d, corpus documents: %d", n_pages, n_docs)


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pagesrc.read_pages(spark, f"{tables_dir.rstrip('/')}/wiki_pages.parquet")


def _vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "word_vectors").select("word", "vector")


def _word_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "word_queries").select("query_id", "word")


def _expr_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "expr_queries").select("query_id", "expr")


# ------------------------------------------------------------------ corpus


def revision_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpusops.revision_text(_pages(spark, tables_dir))


def drop_missing_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpusops.corpus_of(_pages(spark, tables_dir))


def page_limit(spark: SparkSession, tables_dir: str, n: int | None = DEFAULT_PAGE_LIMIT) -> DataFrame:
    return corpusops.limit_pages(corpusops.corpus_of(_pages(spark, tables_dir)), n)


def strip_markup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpusops.strip_corpus(corpusops.corpus_of(_pages(spark, tables_dir)))


def page_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpusops.page_count(_pages(spark, tables_dir))


def corpus_count(spark: SparkSession, tables_dir: str, n: int | None = DEFAULT_PAGE_LIMIT) -> DataFrame:
    return corpusops.corpus_count(_pages(spark, tables_dir), n)


def markup_residue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpusops.markup_residue(_pages(spark, tables_dir))


def pages_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpusops.pages_validate(_pages(spark, tables_dir))


def corpus_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tokenops.corpus_profile(_pages(spark, tables_dir))


def corpus_build(
    spark: SparkSession, tables_dir: str, n: int | None = None, target: str | None = None
) -> DataFrame:
    """Write the plain-text corpus table and return it read back."""
    pages = _pages(spark, tables_dir)
    _report_counts(pages, n)
    target = target or new_work_dir(spark, "corpus")
    corpusops.plain_corpus(pages, n).write.mode("errorifexists").parquet(target)
    return spark.read.schema("doc_id bigint, text string").parquet(target)


def pages_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pages(spark, tables_dir)


def pages_write(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Store the page table in a new folder and return it read back."""
    target = target or new_work_dir(spark, "pages")
    pagesrc.write_pages(_pages(spark, tables_dir), target)
    return pagesrc.read_pages(spark, target)


# ------------------------------------------------------------------ tokens


def _stripped_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tokenops.corpus_tokens(_pages(spark, tables_dir))


def lowercase(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tokenops.lowercase(corpusops.corpus_of(_pages(spark, tables_dir)))


def strip_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tokenops.strip_symbols(corpusops.corpus_of(_pages(spark, tables_dir)))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of the raw revision text (no markup stripping)."""
    return tokenops.tokenize(corpusops.corpus_of(_pages(spark, tables_dir)))


def token_build(
    spark: SparkSession, tables_dir: str, n: int | None = None, target: str | None = None
) -> DataFrame:
    """Write the trainer's token table and return it read back."""
    pages = _pages(spark, tables_dir)
    _report_counts(pages, n)
    target = target or new_work_dir(spark, "tokens")
    tokenops.corpus_tokens(pages, n).write.mode("errorifexists").parquet(target)
    return spark.read.schema("doc_id bigint, tokens array<string>").parquet(target)


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tokenops.token_counts(_stripped_tokens(spark, tables_dir))


def vocabulary(spark: SparkSession, tables_dir: str, min_count: int = 5) -> DataFrame:
    return tokenops.vocabulary(_stripped_tokens(spark, tables_dir), min_count)


def vocabulary_size(spark: SparkSession, tables_dir: str, min_count: int = 5) -> DataFrame:
    return tokenops.vocabulary_size(_stripped_tokens(spark, tables_dir), min_count)


def vocabulary_by_min_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tokenops.vocabulary_by_min_count(_stripped_tokens(spark, tables_dir))


def vocabulary_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of corpus tokens a model holds, for minimum counts 1 to 20."""
    return tokenops.vocabulary_coverage(_stripped_tokens(spark, tables_dir))


def doc_token_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tokenops.doc_token_stats(_stripped_tokens(spark, tables_dir))


def approx_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.frequent_tokens(_stripped_tokens(spark, tables_dir))


def approx_distinct_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.distinct_tokens(_stripped_tokens(spark, tables_dir))


# ---------------------------------------------------------------- training


def train_embeddings(
    spark: SparkSession,
    tables_dir: str,
    n: int | None = None,
    settings: TrainSettings = TrainSettings(),
    out_dir: str | None = None,
) -> DataFrame:
    """Learn word vectors from the stored pages; returns (word, vector).

    Models are kept under the shared output folder (`<checkpoint folder>/out`
    unless given), keyed by the page table's files, page limit and settings,
    so the same training is never run twice.
    """
    out_dir = out_dir or f"{checkpoint_root(spark)}/out"
    return trainplans.train_on_stored_pages(
        spark, f"{tables_dir.rstrip('/')}/wiki_pages.parquet", n, out_dir, settings
    )


def train_on_stored_pages(spark: SparkSession, tables_dir: str, n: int | None = None) -> DataFrame:
    """Train from the stored page table without reading any dump (a restarted run)."""
    return train_embeddings(spark, tables_dir, n)


def train_embeddings_multi_partition(
    spark: SparkSession, tables_dir: str, partitions: int = 4, iterations: int = 100
) -> DataFrame:
    """Training with several trainer partitions: faster, somewhat less accurate."""
    settings = TrainSettings(num_partitions=partitions, iterations=iterations)
    return train_embeddings(spark, tables_dir, None, settings)


def phrase_model(
    spark: SparkSession, tables_dir: str, settings: TrainSettings = TrainSettings(), out_dir: str | None = None
) -> DataFrame:
    """Train on the stored pages with names such as "new york" as words of their own."""
    out_dir = out_dir or f"{checkpoint_root(spark)}/out"
    return trainplans.train_phrase_model(spark, f"{tables_dir.rstrip('/')}/wiki_pages.parquet", out_dir, settings)


def word_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A trained model's vectors as a table: the model is stored, opened as Spark ML's, and read."""
    target = new_work_dir(spark, "model")
    models.save_vectors(_vectors(spark, tables_dir), target)
    return models.word_vectors(models.load_model(target))


def vectors_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.vectors_validate(_vectors(spark, tables_dir))


def model_save(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Store the word vectors as a model folder and return them read back."""
    target = target or new_work_dir(spark, "model")
    models.save_vectors(_vectors(spark, tables_dir), target)
    return models.load_vectors(spark, target)


# ----------------------------------------------------------------- queries


def lookup_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.lookup_words(_word_queries(spark, tables_dir), _vectors(spark, tables_dir))


def synonyms(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return q.synonyms(_word_queries(spark, tables_dir), _vectors(spark, tables_dir), k)


def synonyms_skip_best(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return q.synonyms(_word_queries(spark, tables_dir), _vectors(spark, tables_dir), k, skip_best=True)


def synonyms_all_words(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return q.synonyms_all_words(_vectors(spark, tables_dir), k)


def synonyms_from_table(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Store every word's k nearest words once, then answer the log by joins."""
    target = new_work_dir(spark, "neighbours")
    q.synonyms_all_words(_vectors(spark, tables_dir), k).write.mode("errorifexists").parquet(target)
    table = spark.read.schema("word string, rank int, neighbour string, similarity double").parquet(target)
    return q.synonyms_from_table(_word_queries(spark, tables_dir), table, _vectors(spark, tables_dir))


def expression_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed terms of every distinct expression query; malformed ones flagged."""
    qs = q.keyed_queries(_expr_queries(spark, tables_dir))
    # One row for each expression, so that its key is joined once and not with every term.
    parsed = expressions.parse_expressions(qs, "expr").groupBy("ekey", "status").agg(
        F.collect_list(F.struct("pos", "word", "sign")).alias("terms")
    )
    known = salted_join(qs.where(F.col("expr").isNotNull()), parsed, ["ekey"], "query_id", "inner").select(
        "query_id", "status", arrays.explode("terms").alias("term")
    ).select("query_id", "status", "term.*")
    nulls = qs.where(F.col("expr").isNull()).select(
        "query_id",
        F.lit("parse_error").alias("status"),
        F.lit(None).cast("int").alias("pos"),
        F.lit(None).cast("string").alias("word"),
        F.lit(None).cast("int").alias("sign"),
    )
    return known.unionByName(nulls)


def resolve_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.resolve_terms(_expr_queries(spark, tables_dir), _vectors(spark, tables_dir))


def compose_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.compose_vectors(_expr_queries(spark, tables_dir), _vectors(spark, tables_dir))


def term_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.term_similarity(_expr_queries(spark, tables_dir), _vectors(spark, tables_dir))


def nearest_words(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return q.nearest_words(_expr_queries(spark, tables_dir), _vectors(spark, tables_dir), k)


def analogies(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return q.analogies(_expr_queries(spark, tables_dir), _vectors(spark, tables_dir), k)


def analogies_skip_best(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return q.analogies(_expr_queries(spark, tables_dir), _vectors(spark, tables_dir), k, skip_best=True)


def query_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.query_status_counts(
        _word_queries(spark, tables_dir), _expr_queries(spark, tables_dir), _vectors(spark, tables_dir)
    )


def unknown_query_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.unknown_query_words(
        _word_queries(spark, tables_dir), _expr_queries(spark, tables_dir), _vectors(spark, tables_dir)
    )


def top_query_words(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return q.top_query_words(_word_queries(spark, tables_dir), n)


def approx_synonyms(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return approx.approx_synonyms(_word_queries(spark, tables_dir), _vectors(spark, tables_dir), k)


def approx_analogies(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return approx.approx_analogies(_expr_queries(spark, tables_dir), _vectors(spark, tables_dir), k)


def approx_synonyms_all_words(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return approx.approx_synonyms_all_words(_vectors(spark, tables_dir), k)


def search_index(spark: SparkSession, tables_dir: str, index_dir: str | None = None) -> DataFrame:
    """Answer the word log, which stores the search index, and then the expression log through it."""
    index_dir = index_dir or new_work_dir(spark, "search-index")
    path = f"{tables_dir.rstrip('/')}/word_vectors.parquet"
    synonyms = indexes.answer(spark, "synonym", _word_queries(spark, tables_dir), path, index_dir)
    analogies = indexes.answer(spark, "analogy", _expr_queries(spark, tables_dir), path, index_dir)
    return synonyms.unionByName(analogies)


def word_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary words spelled like the query words that the model lacks."""
    return suggestions.word_suggestions(_word_queries(spark, tables_dir), _vectors(spark, tables_dir))


def related_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five other pages nearest in meaning to each stored page."""
    return related.related_pages(_pages(spark, tables_dir), _vectors(spark, tables_dir))


def page_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How important each stored page is, by the links that lead to it."""
    return importance.page_importance(_pages(spark, tables_dir))


def word_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vocabulary in 100 classes of words with similar vectors."""
    return classes.word_classes(_vectors(spark, tables_dir))


def analogy_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many labelled analogy questions the stored word vectors answer correctly."""
    return evaluation.analogy_accuracy(read_table(spark, tables_dir, "analogy_questions"), _vectors(spark, tables_dir))


# --------------------------------------------------------------- streaming


def _stream_dir(spark: SparkSession, name: str) -> str:
    return new_work_dir(spark, name)



def synonyms_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer the word-query log read as a stream (runs until caught up)."""
    path = f"{tables_dir.rstrip('/')}/word_queries.parquet"
    return sj.synonyms_stream(spark, path, _vectors(spark, tables_dir), _stream_dir(spark, "synonyms-stream"))


def analogies_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer the expression log read as a stream (runs until caught up)."""
    path = f"{tables_dir.rstrip('/')}/expr_queries.parquet"
    return sj.analogies_stream(spark, path, _vectors(spark, tables_dir), _stream_dir(spark, "analogies-stream"))


def query_status_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = tables_dir.rstrip("/")
    return sj.query_status_stream(
        spark, f"{base}/word_queries.parquet", f"{base}/expr_queries.parquet",
        _vectors(spark, tables_dir), _stream_dir(spark, "status-stream"),
    )


def unknown_words_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = tables_dir.rstrip("/")
    return sj.unknown_words_stream(
        spark, f"{base}/word_queries.parquet", f"{base}/expr_queries.parquet",
        _vectors(spark, tables_dir), _stream_dir(spark, "unknown-stream"),
    )


def tokenize_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sj.tokenize_stream(
        spark, f"{tables_dir.rstrip('/')}/wiki_pages.parquet", _stream_dir(spark, "tokenize-stream")
    )
