"""Word expressions such as "king - man + woman" as tables of signed terms.

Grammar: words of one or more ASCII letters, digits or "_", joined by
left-associative "+" and "-", with nested parentheses; Java whitespace
(space, tab, newline, CR, FF, VT) may surround any token.  Every expression
is a signed sum of its words, so instead of building a syntax tree the job
works on a table with one row per token:

* validity is a property of the token-class string ("w" word, "o"
  operator, "(" and ")"): it is non-empty, starts with a word or "(", ends
  with a word or ")", has no forbidden neighbours (two words, two
  operators, "(" then operator or ")", ")" then word or "(", word then
  "("), and its parentheses balance;
* a term's sign is its own operator's sign times -1 for every enclosing
  parenthesis opened after a "-".  Running sums over the token rows give the
  nesting depth; ordering the parentheses by (depth, position) puts each
  ")" right after its "(", so a lag finds which closings end a negated
  group.

All of it is built-in functions and window functions partitioned by the
expression, so it scales with the number of distinct expressions and an
expression with thousands of terms is one bounded group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordspace.schemas import OK, PARSE_ERROR

# A token is a run of word characters or any single non-whitespace character.
TOKEN_PATTERN = "[A-Za-z0-9_]+|[^ \\t\\n\\x0B\\f\\r]"
WORD_PATTERN = "^[A-Za-z0-9_]+$"
# Neighbouring token classes that the grammar never allows.
FORBIDDEN_NEIGHBOURS = "ww|w\\(|oo|o\\)|\\(o|\\(\\)|\\)w|\\)\\("


def _token_class(tok):
    return (
        F.when(tok.rlike(WORD_PATTERN), F.lit("w"))
        .when((tok == "+") | (tok == "-"), F.lit("o"))
        .when(tok == "(", F.lit("("))
        .when(tok == ")", F.lit(")"))
        .otherwise(F.lit("x"))
    )


def _balanced(classes):
    """Parentheses balance and no prefix closes more than it opened."""
    state = F.aggregate(
        classes,
        F.struct(F.lit(0).alias("depth"), F.lit(True).alias("ok")),
        lambda acc, c: F.struct(
            (
                acc["depth"]
                + F.when(c == "(", 1).when(c == ")", -1).otherwise(0)
            ).alias("depth"),
            (
                acc["ok"]
                & ((acc["depth"] + F.when(c == "(", 1).when(c == ")", -1).otherwise(0)) >= 0)
            ).alias("ok"),
        ),
    )
    return state["ok"] & (state["depth"] == 0)


# Expressions up to this many characters are their own key; longer ones are
# keyed by a SHA-256 digest, so rows per token stay small.
INLINE_KEY_CHARS = 64


def expression_key(expr) -> Column:
    """A compact, exact key for an expression text (NULL stays NULL).

    Short texts are kept as they are ("=" prefix), long ones replaced by
    their SHA-256 digest ("#" prefix).  A term row then carries at most 65
    characters of key instead of the whole, possibly very long, text.
    """
    e = F.col(expr) if isinstance(expr, str) else expr
    return F.when(F.length(e) <= INLINE_KEY_CHARS, F.concat(F.lit("="), e)).otherwise(
        F.concat(F.lit("#"), F.sha2(e, 256))
    )


def parse_expressions(exprs: DataFrame, expr_col: str = "expr") -> DataFrame:
    """Parse each distinct non-NULL expression of `exprs`.

    Returns `(ekey, status, pos, word, sign, detail)` keyed by
    `expression_key`: one row per term (pos from 1, in text order) for a
    valid expression with status "ok", and one row with status
    "parse_error", NULL pos, word and sign, and the text as detail for an
    invalid one.
    """
    # Dealt by key, so the windows below find an expression's tokens together and shuffle none.
    keyed = exprs.select(expression_key(expr_col).alias("ekey"), F.col(expr_col).alias("expr"))
    tokenized = keyed.where(F.col("expr").isNotNull()).dropDuplicates(["ekey"]).select(
        "ekey",
        "expr",
        F.regexp_extract_all("expr", F.lit(TOKEN_PATTERN), 0).alias("toks"),
    ).withColumn("classes", F.transform("toks", _token_class))
    cls = F.array_join("classes", "")
    valid = (
        (F.size("toks") > 0)
        & ~cls.contains("x")
        & cls.rlike("^[w(]")
        & cls.rlike("[w)]$")
        & ~cls.rlike(FORBIDDEN_NEIGHBOURS)
        & _balanced(F.col("classes"))
    )
    checked = tokenized.withColumn("valid", valid)

    errors = checked.where(~F.col("valid")).select(
        "ekey",
        F.lit(PARSE_ERROR).alias("status"),
        F.lit(None).cast("int").alias("pos"),
        F.lit(None).cast("string").alias("word"),
        F.lit(None).cast("int").alias("sign"),
        F.col("expr").alias("detail"),
    )

    rows = checked.where(F.col("valid")).select(
        "ekey", F.posexplode(F.arrays_zip("toks", "classes")).alias("i", "t")
    ).select("ekey", "i", F.col("t.toks").alias("tok"), F.col("t.classes").alias("cls"))

    by_pos = Window.partitionBy("ekey").orderBy("i")
    running = by_pos.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (
        rows.withColumn("op", F.when(F.lag("tok").over(by_pos) == "-", -1).otherwise(1))
        .withColumn(
            "depth",
            F.sum(F.when(F.col("cls") == "(", 1).when(F.col("cls") == ")", -1).otherwise(0)).over(running),
        )
        .withColumn(
            "level",
            F.when(F.col("cls") == "(", F.col("depth")).when(F.col("cls") == ")", F.col("depth") + 1),
        )
    )
    # Within one nesting level, "(" and ")" alternate in text order, so the
    # row before a ")" in (level, position) order is its own "(".
    by_level = Window.partitionBy("ekey").orderBy(F.col("level").asc_nulls_last(), "i")
    rows = rows.withColumn("open_op", F.lag("op").over(by_level)).withColumn(
        "negated",
        F.when((F.col("cls") == "(") & (F.col("op") == -1), 1)
        .when((F.col("cls") == ")") & (F.col("open_op") == -1), -1)
        .otherwise(0),
    )
    terms = (
        rows.withColumn("minus_groups", F.sum("negated").over(running))
        .withColumn("pos", F.sum(F.when(F.col("cls") == "w", 1).otherwise(0)).over(running))
        .where(F.col("cls") == "w")
        .select(
            "ekey",
            F.lit(OK).alias("status"),
            F.col("pos").cast("int").alias("pos"),
            F.col("tok").alias("word"),
            (F.col("op") * F.when(F.col("minus_groups") % 2 == 1, -1).otherwise(1)).cast("int").alias("sign"),
            F.lit(None).cast("string").alias("detail"),
        )
    )
    return terms.unionByName(errors)
