"""Dump-to-model jobs: get-or-train, train-only mode, training on stored pages.

The model is stored under `<out_dir>/models/<key>/`, where the key is a
digest of the source files' fingerprint (path, size, modification time),
the page limit and every training setting.  So a changed dump, limit or
setting trains a new model, and the same arguments reuse the stored one
without reading the dump.  The completion marker is written last; a model
folder left by a stopped run has none and is trained again.
"""

from __future__ import annotations

import hashlib
import json
import logging
import re
import uuid
from collections.abc import Callable
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordspace.operators import corpus as corpusops
from wordspace.operators import evaluation, phrases, updating
from wordspace.operators import tokens as tokenops
from wordspace.operators.training import EmptyVocabularyError, TrainSettings, train
from wordspace.schemas import VECTORS_SCHEMA
from wordspace.session import materialize
from wordspace.sources import models, pages as pagesrc

log = logging.getLogger(__name__)

# Models trained at the same time: each keeps its vocabulary and vectors on the driver.
MOST_TRAININGS = 4


def _model_slot(out_dir: str, key_payload: dict) -> str:
    digest = hashlib.sha256(json.dumps(key_payload, sort_keys=True).encode("utf-8")).hexdigest()[:20]
    return f"{out_dir.rstrip('/')}/models/{digest}"


def _train_and_store(
    pages: DataFrame,
    page_limit: int | None,
    settings: TrainSettings,
    slot: str,
    expect: dict,
    prepare: Callable[[DataFrame], DataFrame] = lambda tokens: tokens,
) -> str:
    spark = pages.sparkSession
    n_pages = pages.count()
    corpus = corpusops.limit_pages(corpusops.corpus_of(pages), page_limit)
    n_docs = corpus.count()
    log.info("pages: %d, corpus documents: %d", n_pages, n_docs)
    token_table = tokenops.tokenize(corpusops.strip_corpus(corpus))
    model = train(prepare(token_table), settings)
    data_name = f"run-{uuid.uuid4().hex[:12]}"
    models.save_model(model, f"{slot}/{data_name}", settings.as_dict())
    pagesrc.mark_finished(spark, slot, data_name, dict(expect, n_pages=n_pages, n_docs=n_docs))
    return f"{slot}/{data_name}"


def _slot_of(
    spark: SparkSession, dump_path: str, page_limit: int | None, out_dir: str, settings: TrainSettings
) -> tuple[str, dict]:
    """The folder that a dump's model with these settings belongs in, and what its marker must say."""
    if page_limit is not None and page_limit < 0:
        raise ValueError(f"page limit must be non-negative, got {page_limit}")
    source = pagesrc.source_fingerprint(spark, dump_path)
    expect = {"source": source["files"], "page_limit": page_limit, "settings": settings.as_dict()}
    return _model_slot(out_dir, expect), expect


def get_or_train(
    spark: SparkSession,
    dump_path: str,
    page_limit: int | None = None,
    out_dir: str = "out",
    settings: TrainSettings = TrainSettings(),
) -> DataFrame:
    """Word vectors for a dump and settings; trains only when no finished model matches."""
    slot, expect = _slot_of(spark, dump_path, page_limit, out_dir, settings)
    done = pagesrc.finished_folder(spark, slot, expect)
    if done is None:
        pages = pagesrc.load_pages(spark, dump_path, out_dir)
        done = _train_and_store(pages, page_limit, settings, slot, expect)
    return models.load_vectors(spark, done)


FOREIGN_NAME = re.compile(r"^pagelimit(\d+)_iterations(\d+)")


def import_model(spark: SparkSession, model_path: str, dump_path: str, out_dir: str = "out") -> DataFrame:
    """Take over a model that another application trained on a dump, and return its vectors.

    The folder's name says how it was trained: `pagelimit<N>_iterations<I>`; all
    other settings count as the defaults.  The vectors are copied bit for bit to
    where `get_or_train` looks for the dump's model with these settings, so it
    trains nothing.  The folder itself stays as it is.  One without the success
    files of Spark's writers is unfinished and refused.  If there is a finished
    model for these settings already, that one stays and is an error here unless
    it came from this folder.
    """
    name = model_path.rstrip("/").rsplit("/", 1)[-1]
    named = FOREIGN_NAME.match(name)
    if not named:
        raise ValueError(f"model folder is not named pagelimit<N>_iterations<I>: {name}")
    if not models.is_finished(spark, model_path):
        raise FileNotFoundError(f"unfinished model, its success files are missing: {model_path}")
    page_limit, iterations = map(int, named.groups())
    settings = TrainSettings(iterations=iterations)
    slot, expect = _slot_of(spark, dump_path, page_limit, out_dir, settings)
    origin = {"imported_from": pagesrc.source_fingerprint(spark, model_path)["files"]}
    if pagesrc.finished_folder(spark, slot, expect) is None:
        data_name = f"run-{uuid.uuid4().hex[:12]}"
        models.save_vectors(models.load_vectors(spark, model_path), f"{slot}/{data_name}", settings=settings.as_dict())
        pagesrc.mark_finished(spark, slot, data_name, dict(expect, **origin))
    done = pagesrc.finished_folder(spark, slot, dict(expect, **origin))
    if done is None:
        raise FileExistsError(f"another finished model of this dump and these settings exists in {slot}")
    return models.load_vectors(spark, done)


def compare_models(
    spark: SparkSession,
    dump_path: str,
    questions: DataFrame,
    choices: list[tuple[int | None, int]],
    out_dir: str = "out",
    settings: TrainSettings = TrainSettings(),
) -> DataFrame:
    """Train a model for each (page limit, iterations) and compare their analogy accuracy.

    The dump is converted once.  The models are trained at the same time, as one
    trainer partition keeps only one core busy; finished ones are reused.
    `questions` is as in `operators.evaluation.analogy_accuracy`.  Returns
    (page_limit, iterations, n_docs, n_words, n_questions, n_answered,
    n_correct, accuracy), one row per choice.
    """
    if len(set(choices)) != len(choices):
        raise ValueError("the choices of page limit and iterations must differ")
    pages = pagesrc.load_pages(spark, dump_path, out_dir)

    def judged(choice: tuple[int | None, int]) -> DataFrame:
        page_limit, iterations = choice
        own = TrainSettings(**dict(settings.as_dict(), iterations=iterations))
        try:
            vectors = get_or_train(spark, dump_path, page_limit, out_dir, own)
        except EmptyVocabularyError:
            vectors = spark.createDataFrame([], VECTORS_SCHEMA)
        counts = corpusops.one_row(
            corpusops.corpus_count(pages, page_limit),
            vectors.agg(F.count(F.lit(1)).alias("n_words")),
            evaluation.analogy_accuracy(questions, vectors),
        )
        limit = F.lit(page_limit).cast("int").alias("page_limit")
        return materialize(counts.select(limit, F.lit(iterations).alias("iterations"), "*"))

    with ThreadPool(min(len(choices), MOST_TRAININGS)) as pool:
        rows = pool.map(inheritable_thread_target(spark)(judged), choices)
    return reduce(DataFrame.unionByName, rows)


def train_only_mode(
    spark: SparkSession,
    dump_path: str,
    page_limit: int,
    iterations: int = 100,
    out_dir: str = "out",
    settings: TrainSettings | None = None,
) -> DataFrame:
    """Store pages and model for a dump; one row (n_pages, n_docs, n_words).

    A second run with the same arguments trains nothing.
    """
    if page_limit is None or page_limit < 0:
        raise ValueError("train-only mode needs a non-negative page limit")
    base = settings or TrainSettings()
    settings = TrainSettings(**dict(base.as_dict(), iterations=iterations))
    vectors = get_or_train(spark, dump_path, page_limit, out_dir, settings)
    pages = pagesrc.load_pages(spark, dump_path, out_dir)
    n_pages = corpusops.page_count(pages)
    n_docs = corpusops.corpus_count(pages, page_limit)
    n_words = vectors.agg(F.count(F.lit(1)).alias("n_words"))
    return corpusops.one_row(n_pages, n_docs, n_words).select(
        F.col("n_pages").cast("bigint"), F.col("n_docs").cast("bigint"), F.col("n_words").cast("bigint")
    )


def train_on_stored_pages(
    spark: SparkSession,
    pages_path: str,
    page_limit: int | None = None,
    out_dir: str = "out",
    settings: TrainSettings = TrainSettings(),
) -> DataFrame:
    """Train from an already stored page table; the dump is not read."""
    source = pagesrc.source_fingerprint(spark, pages_path)
    expect = {"pages": source["files"], "page_limit": page_limit, "settings": settings.as_dict()}
    slot = _model_slot(out_dir, expect)
    done = pagesrc.finished_folder(spark, slot, expect)
    if done is None:
        done = _train_and_store(pagesrc.read_pages(spark, pages_path), page_limit, settings, slot, expect)
    return models.load_vectors(spark, done)


def train_phrase_model(
    spark: SparkSession,
    pages_path: str,
    out_dir: str = "out",
    settings: TrainSettings = TrainSettings(),
    threshold: float = phrases.DEFAULT_THRESHOLD,
) -> DataFrame:
    """Word vectors from stored pages, in which names of two words have a vector too.

    See `operators.phrases.join_phrases`.  The model is stored and reused like others.
    """
    source = pagesrc.source_fingerprint(spark, pages_path)
    expect = {"pages": source["files"], "phrases": threshold, "settings": settings.as_dict()}
    slot = _model_slot(out_dir, expect)
    done = pagesrc.finished_folder(spark, slot, expect)
    if done is None:
        join = lambda tokens: phrases.join_phrases(tokens, settings.min_count, threshold)
        done = _train_and_store(pagesrc.read_pages(spark, pages_path), None, settings, slot, expect, join)
    return models.load_vectors(spark, done)


def update_model(
    spark: SparkSession, model_path: str, dump_path: str, out_dir: str = "out", min_count: int = tokenops.DEFAULT_MIN_COUNT
) -> DataFrame:
    """A finished model with the words of newly arrived pages added; returns its vectors.

    See `operators.updating.updated_vectors`.  The result is a model of its own
    under `out_dir`, made once for each model and dump; the old one stays as it is.
    """
    old = models.load_vectors(spark, model_path)
    source = {"model": pagesrc.source_fingerprint(spark, model_path), "dump": pagesrc.source_fingerprint(spark, dump_path)}
    expect = {name: found["files"] for name, found in source.items()} | {"min_count": min_count}
    slot = _model_slot(out_dir, expect)
    done = pagesrc.finished_folder(spark, slot, expect)
    if done is None:
        tokens = tokenops.corpus_tokens(pagesrc.load_pages(spark, dump_path, out_dir))
        data_name = f"run-{uuid.uuid4().hex[:12]}"
        done = f"{slot}/{data_name}"
        models.save_vectors(updating.updated_vectors(old, tokens, min_count), done)
        pagesrc.mark_finished(spark, slot, data_name, expect)
    return models.load_vectors(spark, done)
