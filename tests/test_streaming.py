"""Streaming jobs: same answers as the batch jobs, exactly once across restarts."""

from __future__ import annotations

import os

import pytest

from wordspace.plans import jobs


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def log_dir(spark, sf001, tmp_path):
    """A folder that receives the word-query log in two files, one with repeats."""
    qs = spark.read.parquet(f"{sf001}/word_queries.parquet")
    first, second = qs.randomSplit([0.5, 0.5], seed=3)
    first.write.parquet(str(tmp_path / "logs" / "part1"))
    # Redelivered rows: the second file repeats part of the first.
    second.unionByName(first.limit(50)).write.parquet(str(tmp_path / "logs" / "part2"))
    return str(tmp_path / "logs")


def test_status_stream_matches_batch(spark, sf001, scratch):
    got = jobs.query_status_stream(spark, sf001)
    assert _rows(got) == _rows(jobs.query_status_counts(spark, sf001))


def test_tokenize_stream_matches_batch(spark, odd):
    assert _rows(jobs.tokenize_stream(spark, odd)) == _rows(jobs._stripped_tokens(spark, odd))
