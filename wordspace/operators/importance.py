"""Importance of wiki pages by the links between them (PageRank).

The links of a page are one row, so a round of the computation is a join on
the page id and one sum per page that is linked to.  The sum starts before the
shuffle; a page that all others link to costs no task more than the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordspace.operators.joins import salted_join
from wordspace.session import materialize

# What stands between "[[" and the end of a link's target.
TARGET = r"\[\[([^\[\]|#]+)"
DAMPING = 0.85
# Rounds between two looks at how much the weights still change.
ROUNDS = 4
# Largest relative change of any page in the last round.  Later rounds would
# add up to several times that, still far below a thousandth.
SETTLED = 1e-5


def page_links(pages: DataFrame) -> DataFrame:
    """(id, links): the ids that each page links to, every page with an id once.

    A link leads to the page whose title is its target, with `_` as a space, no
    spaces at the ends and a capital first; to the lowest id if several pages
    share the title.  Repeated links, links to the page itself and links to
    titles that no page has don't count.  Corrupt rows are no pages.
    """
    readable = pages.where("id IS NOT NULL AND _corrupt_record IS NULL")
    name = lambda target: F.trim(F.translate(target, "_", " "))
    capital = lambda title: F.concat(F.upper(F.substring(title, 1, 1)), F.substring(title, 2, 2**31 - 1))
    targets = F.transform(F.regexp_extract_all("revision.text", F.lit(TARGET), F.lit(1)), lambda t: capital(name(t)))
    named = readable.select("id", F.explode(F.array_distinct(targets)).alias("title"))
    titles = readable.groupBy("title").agg(F.min("id").alias("to"))
    links = salted_join(named, titles, ["title"], "id", "inner").where("id != to")
    links = links.groupBy("id").agg(F.collect_set("to").alias("links"))
    found = readable.select("id").distinct().join(links, "id", "left")
    return found.select("id", F.coalesce("links", F.array().cast("array<bigint>")).alias("links"))


def page_importance(pages: DataFrame, damping: float = DAMPING, settled: float = SETTLED) -> DataFrame:
    """(id, importance) of every page; all importances sum to 1.

    The share of time that a reader spends on a page who follows a random link
    with probability `damping`, and otherwise, or where there is no link, opens
    any page.  Pages opened at random all gain alike, so it is enough to give each
    a weight of 1, follow the links until the weights settle, and scale the sum.
    """
    graph = materialize(page_links(pages))
    weights = graph.select("id", F.lit(1.0 / (1.0 - damping)).alias("weight"))
    total, change = 0.0, 1.0
    while change > settled:
        for _ in range(ROUNDS):
            before, weights = weights, _followed(graph, weights, damping)
        difference = F.abs(F.col("weight") - F.col("before")) / F.col("weight")
        weights = materialize(weights.join(before.withColumnRenamed("weight", "before"), "id").withColumn("change", difference))
        total, change = weights.agg(F.coalesce(F.sum("weight"), F.lit(0.0)), F.coalesce(F.max("change"), F.lit(0.0))).first()
        weights = weights.select("id", "weight")
    return weights.select("id", (F.col("weight") / F.lit(total)).alias("importance"))


def _followed(graph: DataFrame, weights: DataFrame, damping: float) -> DataFrame:
    """The weights after one round: 1 for each page, and what the pages that link to it pass on."""
    part = (damping * F.col("weight") / F.size("links")).alias("part")
    passed = graph.join(weights, "id").select(F.explode("links").alias("id"), part)
    own = graph.select("id", F.lit(1.0).alias("part"))
    return passed.unionByName(own).groupBy("id").agg(F.sum("part").alias("weight"))
