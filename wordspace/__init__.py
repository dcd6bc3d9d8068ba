"""wordspace: learn and query word embeddings from wiki dumps with Spark.

The package turns MediaWiki XML dumps into a stored page table, wiki markup
into plain text and tokens, tokens into word vectors (Spark ML Word2Vec), and
answers whole tables of synonym and analogy queries against a table of word
vectors.  Everything is a lazy DataFrame plan; only sinks, model training and
the cached get-or-train jobs act eagerly.

Layout:
    sources/    dump XML scan, stored page tables, model folders
    functions/  Column-level helpers: text, markup, vectors, expressions
    operators/  DataFrame operators: corpus, tokens, lookup, search, stats
    plans/      end-to-end jobs over a folder of tables (corpus, training,
                query modes)
    streaming/  Structured Streaming versions of the ingest and query jobs
"""

import logging

__all__ = ["schemas", "session"]


class _Console(logging.StreamHandler):
    """Shows this package's reports as long as the application has no logging of its own."""

    def emit(self, record: logging.LogRecord) -> None:
        if not logging.getLogger().handlers:
            super().emit(record)


# Jobs report their page and corpus counts at this level.
logging.getLogger(__name__).setLevel(logging.INFO)
logging.getLogger(__name__).addHandler(_Console())
