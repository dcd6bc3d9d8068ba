"""Prepare a corpus for training: filter, deduplicate, decontaminate, encode.

Every stage takes (spark, docs, folder of tables) and returns what it keeps;
its result is stored as Parquet and read again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordspace.llm import bpe, decontaminate, jaccard, quality, toxicity
from wordspace.llm.queries import vocabulary
from wordspace.session import new_work_dir, read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects; none if no document is labelled."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(model.score() < toxicity.REJECT) if model.labelled else docs


def of_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    model = quality.train(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(model.score() >= quality.KEEP)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class, the one with the lowest id.

    Of several rows with that id, one for each text stays; rows without an id all stay.
    """
    first = jaccard.near_duplicates(docs).where("component_id = doc_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.unionByName(docs.where("doc_id IS NULL"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    hits = decontaminate.covered_items(read_table(spark, sf_dir, "benchmark"))
    return docs.where(F.size(hits) == 0)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its exact text."""
    content = vocabulary()
    docs = docs.withColumn("ids", bpe.encode("text", content))
    exact = bpe.decode("ids", content) == F.coalesce("text", F.lit(""))
    return docs.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), exact.alias("exact"))


STAGES = [
    ("toxicity", without_toxic),
    ("quality classifier", of_good_quality),
    ("n-gram Jaccard join", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("BPE encoding and decoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-").lower())
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
