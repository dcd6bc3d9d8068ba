"""The operators applied to a folder of tables: each takes (spark, folder).

They read `documents`, `embeddings`, `labels`, `benchmark` and `pages`, whole, and
return one row per document, vector or page unless their docstring says otherwise.
"""

from __future__ import annotations

import os
import string
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordspace.llm import (
    bpe,
    centroids,
    context_tree,
    decontaminate,
    fingerprint,
    html_text,
    jaccard,
    manifest,
    metric_join,
    quality,
    toxicity,
    url_filter,
)
from wordspace.llm.labelled import held_out
from wordspace.llm.word_model import word_scores
from wordspace.session import read_table

ALLOWED = ["org/", "com/fr/"]
BLOCKED = ["example.org/es/", "example.org/en/1", "com/de/"]


def vocabulary(folder: str | None = None) -> str:
    """Content of the byte-level BPE file in a folder of tokenizers (default: TOKENIZER_DIR)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold benchmark items: one row per document and item, clean ones left out."""
    hits = decontaminate.covered_items(read_table(spark, sf_dir, "benchmark"))
    docs = read_table(spark, sf_dir, "documents")
    return docs.select("doc_id", F.explode(hits).alias("hit")).select("doc_id", "hit.*")


def judged_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each page's host, path, the rule that decides on it, and the verdict."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    judged = url_filter.judge(pages, ALLOWED, BLOCKED)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def _scored(docs: DataFrame, score: Column, threshold: float, parts: int, part: int) -> DataFrame:
    scored = docs.select("doc_id", held_out("doc_id", parts, part).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of each document; ids with checksum 0 modulo 5 are held out from training."""
    docs = read_table(spark, sf_dir, "documents")
    model = quality.train(docs, read_table(spark, sf_dir, "labels"), ~held_out("doc_id", 5, 0))
    return _scored(docs, model.score(), quality.KEEP, 5, 0)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of each document; ids with checksum 2 modulo 4 are held out from training."""
    docs = read_table(spark, sf_dir, "documents")
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"), ~held_out("doc_id", 4, 2))
    return _scored(docs, model.score(), toxicity.REJECT, 4, 2)


def text_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 probability of each document by context-tree weighting, and by word
    frequencies; ids with checksum 0 modulo 10 are held out from training."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    held = held_out("doc_id", 10, 0)
    training = ~F.coalesce(held, F.lit(False))
    scores = context_tree.log10_probabilities(docs, training)
    scored = word_scores(docs, training, {"key": context_tree.text_key()}).join(scores, "key")
    return scored.withColumn("held_out", held).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def encoded_documents(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Number and digest of each document's token ids, and digest of the text they decode to."""
    content = vocabulary(tokenizers)
    docs = read_table(spark, sf_dir, "documents").select("doc_id", bpe.encode("text", content).alias("ids"))
    decoded = docs.withColumn("decoded", bpe.decode("ids", content))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def edited_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's fingerprint against that of an edited version, whose last
    third is the beginning of the next document (by falling id), and the next one's."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("digests", fingerprint.digests(F.col("text")))
    docs = fingerprint.with_next(docs, "doc_id", ["text", "digests"])
    third = F.floor(F.length("text") / 3).cast("int")
    kept = F.substring("text", F.lit(1), F.length("text") - third)
    docs = docs.withColumn("edited", F.concat(kept, F.substring("next_text", F.lit(1), third)))
    docs = docs.withColumn("edited_digests", fingerprint.digests(F.col("edited")))
    return docs.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprint.printed(F.col("digests")).alias("fingerprint"),
        fingerprint.printed(F.col("edited_digests")).alias("edited_fingerprint"),
        fingerprint.likeness(F.col("digests"), F.col("edited_digests")).alias("near_edited"),
        fingerprint.likeness(F.col("digests"), F.col("next_digests")).alias("near_next"),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of each page and its length in characters."""
    pages = read_table(spark, sf_dir, "pages")
    texts = pages.select("page_id", "url", html_text.main_text(html_text.train(pages)).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of shingles and near-duplicate class of each document."""
    return jaccard.near_duplicates(read_table(spark, sf_dir, "documents"))


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster of each embedding by exact integer k-means; unusable vectors are left out."""
    return centroids.cluster(read_table(spark, sf_dir, "embeddings"))


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of links and near-duplicate class of each embedding, within its label."""
    return metric_join.near_duplicates(read_table(spark, sf_dir, "embeddings"))


def verified_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's place in the Merkle manifest, and whether a later copy still fits it.

    In the later copy, every document whose id's checksum 5 divides was altered:
    its text is lower-cased.  It fits if its digest still leads to the same root.
    """
    docs = read_table(spark, sf_dir, "documents")
    upper, lower = string.ascii_uppercase, string.ascii_lowercase
    altered = F.when(held_out("doc_id", 5, 0), F.translate("text", upper, lower)).otherwise(F.col("text"))
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select(
        "doc_id",
        "source",
        manifest.digest(*fields, F.col("text")).alias("leaf"),
        manifest.digest(*fields, altered).alias("later_leaf"),
    )
    proven = manifest.with_proofs(leaves, tree="source", order="doc_id")
    checked = proven.withColumn("folded_root", manifest.folded(F.col("later_leaf"), F.col("path")))
    return checked.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        manifest.proof_digest(F.col("path")).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
