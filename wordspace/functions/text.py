"""Column functions that turn plain text into the trainer's tokens.

Text is prepared for the trainer in three steps: lower-cased,
every character other than ASCII letters, digits and whitespace deleted (not
replaced), then split at every single space with trailing empty strings
dropped.  So doubled or leading spaces give empty tokens, and newlines and
tabs stay inside tokens.  All of it runs as JVM built-ins inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that survive symbol stripping: ASCII lower-case letters, digits,
# and Java's \s whitespace (space, tab, newline, vertical tab, form feed, CR).
KEEP_CHARS_PATTERN = "[^a-z0-9 \\t\\n\\x0B\\f\\r]"

# Whitespace other than the space, which stays inside tokens.
INNER_WHITESPACE_PATTERN = "[\\t\\n\\x0B\\f\\r]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lowercase(text) -> Column:
    """Unicode, locale-independent lower-casing."""
    return F.lower(_col(text))


def strip_symbols(text) -> Column:
    """Lower-case, then delete every character but a-z, 0-9 and whitespace."""
    return F.regexp_replace(lowercase(text), KEEP_CHARS_PATTERN, "")


def split_on_spaces(clean) -> Column:
    """Split at every single space, dropping trailing empty strings.

    Mirrors Java's String.split(" "): "" gives [""], a text of only spaces
    gives [], and "a  b" gives ["a", "", "b"].  NULL stays NULL.  Splitting
    the right-trimmed text already gives all of that except for a text of
    only spaces, the one case that needs a branch.
    """
    clean = _col(clean)
    trimmed = F.rtrim(clean)
    only_spaces = (trimmed == "") & (clean != "")
    return F.when(only_spaces, F.array().cast("array<string>")).otherwise(F.split(trimmed, " ", -1))


def tokens(text) -> Column:
    """The trainer's tokens of a text column."""
    return split_on_spaces(strip_symbols(text))


def count_empty(tokens_col) -> Column:
    """Number of empty-string tokens in a token array."""
    return F.size(F.filter(_col(tokens_col), lambda t: t == ""))


def count_inner_whitespace(tokens_col) -> Column:
    """Number of tokens holding a tab, newline, CR, FF or VT."""
    return F.size(F.filter(_col(tokens_col), lambda t: t.rlike(INNER_WHITESPACE_PATTERN)))


def count_occurrences(text, needle: str) -> Column:
    """Non-overlapping occurrences of `needle`, counted left to right."""
    text = _col(text)
    removed = F.length(text) - F.length(F.replace(text, F.lit(needle), F.lit("")))
    return (removed / F.lit(len(needle))).cast("int")
