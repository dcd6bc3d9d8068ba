"""Plain SQL statements of what some jobs return, for checking them.

Each constant is standard SQL over the tables as views named like the
tables (wiki_pages, word_vectors, word_queries, expr_queries); tests run
them in DuckDB and compare with the Spark jobs.
"""

REVISION_TEXT_SQL = "SELECT id AS doc_id, revision.text AS text FROM wiki_pages"

DROP_MISSING_TEXT_SQL = (
    "SELECT id AS doc_id, revision.text AS text FROM wiki_pages WHERE revision.text IS NOT NULL"
)

# The page limit of the jobs module (1000), lowest ids first.
PAGE_LIMIT_SQL = (
    "SELECT id AS doc_id, revision.text AS text FROM wiki_pages "
    "WHERE revision.text IS NOT NULL ORDER BY id LIMIT 1000"
)

PAGE_COUNT_SQL = "SELECT count(*) AS n_pages FROM wiki_pages"

CORPUS_COUNT_SQL = (
    "SELECT least(count(*), 1000) AS n_docs FROM wiki_pages WHERE revision.text IS NOT NULL"
)

WORD_VECTORS_SQL = "SELECT word, vector FROM word_vectors"

LOOKUP_WORDS_SQL = """
WITH q AS (SELECT DISTINCT ON (query_id) query_id, word FROM word_queries)
SELECT q.query_id, q.word,
       CASE WHEN v.word IS NULL THEN 'not_found' ELSE 'ok' END AS status,
       v.vector
FROM q LEFT JOIN word_vectors v ON q.word = v.word
"""

TOP_QUERY_WORDS_SQL = """
WITH q AS (SELECT DISTINCT ON (query_id) query_id, word FROM word_queries),
c AS (SELECT word, count(*) AS n_queries FROM q WHERE word IS NOT NULL GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n_queries DESC, word) AS INTEGER) AS rank, word, n_queries
FROM c ORDER BY n_queries DESC, word LIMIT 20
"""

VECTORS_VALIDATE_SQL = """
SELECT count(*) AS n_words,
       count(DISTINCT word) AS n_distinct,
       CAST(min(len(vector)) AS INTEGER) AS dim_min,
       CAST(max(len(vector)) AS INTEGER) AS dim_max,
       count(*) FILTER (WHERE word IS NULL OR vector IS NULL
                        OR len(list_filter(vector, lambda x: x IS NULL)) > 0) AS n_null,
       count(*) FILTER (WHERE len(list_filter(vector, lambda x: isnan(x) OR isinf(x))) > 0) AS n_nonfinite,
       count(*) FILTER (WHERE len(list_filter(vector, lambda x: x <> 0)) = 0) AS n_zero
FROM word_vectors
"""

# Exact synonyms: every other word ranked by cosine (0.0 for a zero norm),
# rounded to 6 decimals descending, then word.
SYNONYMS_SQL = """
WITH q AS (SELECT DISTINCT ON (query_id) query_id, word FROM word_queries),
v AS (SELECT word, CAST(vector AS DOUBLE[]) AS vec,
             sqrt(list_sum(list_transform(CAST(vector AS DOUBLE[]), lambda x: x * x))) AS nrm
      FROM word_vectors),
asked AS (SELECT DISTINCT v.word, v.vec, v.nrm FROM q JOIN v ON q.word = v.word),
scored AS (
  SELECT a.word AS qword, c.word AS word,
         CASE WHEN a.nrm * c.nrm = 0 THEN 0.0
              ELSE list_sum(list_transform(list_zip(a.vec, c.vec), lambda p: p[1] * p[2])) / (a.nrm * c.nrm) END AS similarity
  FROM asked a JOIN v c ON a.word <> c.word
),
ranked AS (
  SELECT qword, word, similarity,
         row_number() OVER (PARTITION BY qword ORDER BY round(similarity, 6) DESC, word) AS rank
  FROM scored QUALIFY rank <= 5
)
SELECT q.query_id,
       CASE WHEN a.word IS NULL THEN 'not_found' ELSE 'ok' END AS status,
       CASE WHEN a.word IS NULL THEN q.word END AS detail,
       CAST(r.rank AS INTEGER) AS rank, r.word, r.similarity
FROM q LEFT JOIN asked a ON q.word = a.word
LEFT JOIN ranked r ON r.qword = a.word
"""

# Older behaviour: every word ranked, the query word included; the best hit
# is dropped and the next five returned, renumbered from 1.
SYNONYMS_SKIP_BEST_SQL = """
WITH q AS (SELECT DISTINCT ON (query_id) query_id, word FROM word_queries),
v AS (SELECT word, CAST(vector AS DOUBLE[]) AS vec,
             sqrt(list_sum(list_transform(CAST(vector AS DOUBLE[]), lambda x: x * x))) AS nrm
      FROM word_vectors),
asked AS (SELECT DISTINCT v.word, v.vec, v.nrm FROM q JOIN v ON q.word = v.word),
scored AS (
  SELECT a.word AS qword, c.word AS word,
         CASE WHEN a.nrm * c.nrm = 0 THEN 0.0
              ELSE list_sum(list_transform(list_zip(a.vec, c.vec), lambda p: p[1] * p[2])) / (a.nrm * c.nrm) END AS similarity
  FROM asked a, v c
),
ranked AS (
  SELECT qword, word, similarity,
         row_number() OVER (PARTITION BY qword ORDER BY round(similarity, 6) DESC, word) - 1 AS rank
  FROM scored QUALIFY rank BETWEEN 1 AND 5
)
SELECT q.query_id,
       CASE WHEN a.word IS NULL THEN 'not_found' ELSE 'ok' END AS status,
       CASE WHEN a.word IS NULL THEN q.word END AS detail,
       CAST(r.rank AS INTEGER) AS rank, r.word, r.similarity
FROM q LEFT JOIN asked a ON q.word = a.word
LEFT JOIN ranked r ON r.qword = a.word
"""

# The five nearest other words of every vocabulary word.
SYNONYMS_ALL_WORDS_SQL = """
WITH v AS (SELECT word, CAST(vector AS DOUBLE[]) AS vec,
                  sqrt(list_sum(list_transform(CAST(vector AS DOUBLE[]), lambda x: x * x))) AS nrm
           FROM word_vectors),
scored AS (
  SELECT a.word AS word, c.word AS neighbour,
         CASE WHEN a.nrm * c.nrm = 0 THEN 0.0
              ELSE list_sum(list_transform(list_zip(a.vec, c.vec), lambda p: p[1] * p[2])) / (a.nrm * c.nrm) END AS similarity
  FROM v a JOIN v c ON a.word <> c.word
)
SELECT word, CAST(rank AS INTEGER) AS rank, neighbour, similarity FROM (
  SELECT word, neighbour, similarity,
         row_number() OVER (PARTITION BY word ORDER BY round(similarity, 6) DESC, neighbour) AS rank
  FROM scored
) WHERE rank <= 5
"""

PAGES_VALIDATE_SQL = """
SELECT count(*) AS n_rows,
       count(_corrupt_record) AS n_corrupt,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM wiki_pages)) AS n_repeated,
       count(*) FILTER (WHERE _corrupt_record IS NULL AND (revision IS NULL OR revision.text IS NULL)) AS n_no_text,
       count(redirect) AS n_redirect
FROM wiki_pages
"""
