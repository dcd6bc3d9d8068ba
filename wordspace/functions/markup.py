"""Wiki markup to plain text by fixed, ordered rewrite rules.

This is not a wiki renderer: templates are removed, not expanded, and the
rules are regular expressions, so deeply nested or unbalanced markup can
leave residue (see operators.corpus.markup_residue).  The rules run as one
chain of JVM `regexp_replace` calls, with no Python in the plan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The rewrite rules, applied in this order; each replaces every match (Java
# regex syntax).  Template removal runs TEMPLATE_PASSES times so that
# templates nested that deep are removed innermost first.
COMMENTS = ("(?s)<!--.*?-->", "")
SELF_CLOSING_REFS = ("<ref\\b[^>]*/>", "")
REFS = ("(?s)<ref\\b[^>]*>.*?</ref>", "")
TEMPLATES = ("\\{\\{[^{}]*\\}\\}", "")
TEMPLATE_PASSES = 5
TABLES = ("(?s)\\{\\|.*?\\|\\}", "")
MEDIA_AND_CATEGORIES = (
    "(?i)\\[\\[(?:file|image|category):[^\\[\\]]*(?:\\[\\[[^\\[\\]]*\\]\\][^\\[\\]]*)*\\]\\]",
    "",
)
WIKI_LINKS = ("\\[\\[(?:[^\\[\\]|]*\\|)?([^\\[\\]]*)\\]\\]", "$1")
EXTERNAL_LINKS = ("\\[https?://[^\\s\\]]+ ?([^\\]]*)\\]", "$1")
BOLD_ITALIC = ("'{2,5}", "")
HEADINGS = ("(?m)^=+ *(.*?) *=+ *$", "$1")
LIST_MARKERS = ("(?m)^[*#:;]+ *", "")
OTHER_TAGS = ("</?[A-Za-z][^<>]*>", "")

RULES = (
    [COMMENTS, SELF_CLOSING_REFS, REFS]
    + [TEMPLATES] * TEMPLATE_PASSES
    + [TABLES, MEDIA_AND_CATEGORIES, WIKI_LINKS, EXTERNAL_LINKS, BOLD_ITALIC, HEADINGS, LIST_MARKERS, OTHER_TAGS]
)

# HTML entities decoded after the rules, in this order (&amp; last, so that
# "&amp;lt;" becomes "&lt;", not "<").
ENTITIES = [("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&amp;", "&")]


def strip_markup(text) -> Column:
    """Plain text of a wiki-markup column; NULL stays NULL, no row is dropped."""
    c = F.col(text) if isinstance(text, str) else text
    for pattern, replacement in RULES:
        c = F.regexp_replace(c, pattern, replacement)
    for entity, char in ENTITIES:
        c = F.replace(c, F.lit(entity), F.lit(char))
    return c
