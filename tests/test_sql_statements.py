"""The jobs agree with their plain-SQL statements, run in DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from wordspace.plans import jobs
from wordspace.plans import sql_statements as sql

CASES = [
    ("revision_text", sql.REVISION_TEXT_SQL),
    ("drop_missing_text", sql.DROP_MISSING_TEXT_SQL),
    ("page_limit", sql.PAGE_LIMIT_SQL),
    ("page_count", sql.PAGE_COUNT_SQL),
    ("corpus_count", sql.CORPUS_COUNT_SQL),
    ("word_vectors", sql.WORD_VECTORS_SQL),
    ("lookup_words", sql.LOOKUP_WORDS_SQL),
    ("top_query_words", sql.TOP_QUERY_WORDS_SQL),
    ("vectors_validate", sql.VECTORS_VALIDATE_SQL),
    ("synonyms", sql.SYNONYMS_SQL),
    ("synonyms_skip_best", sql.SYNONYMS_SKIP_BEST_SQL),
    ("synonyms_all_words", sql.SYNONYMS_ALL_WORDS_SQL),
    ("pages_validate", sql.PAGES_VALIDATE_SQL),
]


def _norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


@pytest.mark.parametrize("name, statement", CASES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, name, statement):
    tables = request.getfixturevalue(folder)
    con = duckdb.connect()
    for t in ["wiki_pages", "word_vectors", "word_queries", "expr_queries"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    want = sorted((_norm(tuple(r)) for r in con.execute(statement).fetchall()), key=repr)
    got = sorted((_norm(tuple(r)) for r in getattr(jobs, name)(spark, tables).collect()), key=repr)
    assert got == want
