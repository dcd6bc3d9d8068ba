"""Command-line entry for spark-submit: train-only, synonym and analogy modes.

    python -m wordspace train-only --dump PATH --page-limit N [--iterations 100] [--out-dir out]
    python -m wordspace synonym --dump PATH --page-limit N --queries WORDS.parquet --output DIR
    python -m wordspace analogy --dump PATH --page-limit N --queries EXPRS.parquet --output DIR

The query modes read a table of queries (query_id and word, or query_id and
expr) instead of typed lines, get or train the model for the dump, and
write the answers as Parquet.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from wordspace.operators import queries
from wordspace.operators.training import TrainSettings
from wordspace.plans import training


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="wordspace", description="Word vectors from wiki dumps, on Spark.")
    parser.add_argument("mode", choices=["train-only", "synonym", "analogy"])
    parser.add_argument("--dump", required=True, help="dump file, folder or glob")
    parser.add_argument("--page-limit", type=int, required=True, help="pages with text to train on")
    parser.add_argument("--iterations", type=int, default=100, help="training iterations")
    parser.add_argument("--out-dir", default="out", help="folder for stored pages and models")
    parser.add_argument("--queries", help="Parquet table of queries (query modes)")
    parser.add_argument("--output", help="folder to write the answers to (query modes)")
    parser.add_argument("--k", type=int, default=5, help="answers per query")
    args = parser.parse_args(argv)
    if args.page_limit < 0:
        parser.error("--page-limit must be non-negative")
    if args.mode != "train-only" and not (args.queries and args.output):
        parser.error("query modes need --queries and --output")
    return args


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    args = parse_args(argv)
    spark = spark or SparkSession.builder.appName("wordspace").getOrCreate()
    settings = TrainSettings(iterations=args.iterations)
    if args.mode == "train-only":
        training.train_only_mode(spark, args.dump, args.page_limit, args.iterations, args.out_dir).show()
        return
    vectors = training.get_or_train(spark, args.dump, args.page_limit, args.out_dir, settings)
    table = spark.read.parquet(args.queries)
    if args.mode == "synonym":
        answers = queries.synonyms(table.select("query_id", "word"), vectors, args.k)
    else:
        answers = queries.analogies(table.select("query_id", "expr"), vectors, args.k)
    answers.write.mode("errorifexists").parquet(args.output)
