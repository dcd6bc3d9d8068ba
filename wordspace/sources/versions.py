"""A page table that follows a wiki's dumps, version by version.

The table is a folder.  Each dump is converted into a folder of its own, and
then a small numbered file in `log/` makes it the current version: that file
appears in one step, so a reader finds the old version or the new one, never
a mixture, and an update that is stopped earlier changes nothing.  Versions
are never altered, so running jobs keep reading the one they started on.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordspace.schemas import PAGE_SCHEMA
from wordspace.sources import dump as dumpsrc
from wordspace.sources import fs, pages as pagesrc

LOG = "log"


def _entry(table: str, number: int) -> str:
    return f"{table.rstrip('/')}/{LOG}/{number:010d}.json"


def _current(spark: SparkSession, table: str) -> dict | None:
    """The newest log entry, with its number."""
    entries = [path for path, _, _ in fs.list_files(spark, f"{table.rstrip('/')}/{LOG}") if path.endswith(".json")]
    if not entries:
        return None
    newest = max(entries)
    return dict(fs.read_json(spark, newest), number=int(newest.rsplit("/", 1)[1].removesuffix(".json")))


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The pages of the table's current version."""
    entry = _current(spark, table)
    if entry is None:
        raise FileNotFoundError(f"no finished version in page table {table}")
    return pagesrc.read_pages(spark, f"{table.rstrip('/')}/{entry['data']}")


def changed_pages(old: DataFrame, new: DataFrame) -> DataFrame:
    """(id, change) for each page id whose texts differ between two page tables.

    change is 'added' or 'deleted' when one table alone has the id, and 'edited'
    when the sets of distinct revision texts differ.  Missing text is a value of
    its own; rows without an id are passed over.  Texts are compared by SHA-256,
    so the shuffle holds one short row per distinct text of a page.
    """

    def texts(pages: DataFrame, in_old: bool) -> DataFrame:
        return pages.where("id IS NOT NULL").select(
            "id", F.sha2("revision.text", 256).alias("text"), F.lit(in_old).alias("old"), F.lit(not in_old).alias("new")
        )

    per_text = texts(old, True).unionByName(texts(new, False)).groupBy("id", "text").agg(
        F.max("old").alias("old"), F.max("new").alias("new")
    )
    per_page = per_text.groupBy("id").agg(
        F.max("old").alias("old"), F.max("new").alias("new"), F.max(F.col("old") != F.col("new")).alias("differs")
    )
    change = F.when(~F.col("old"), "added").when(~F.col("new"), "deleted").otherwise("edited")
    return per_page.where("differs").select("id", change.alias("change"))


def update_pages(spark: SparkSession, table: str, dump_path: str) -> DataFrame:
    """Bring the page table up to date with a dump; returns what `changed_pages` finds.

    The table afterwards holds the dump's pages and no others.  The first dump
    fills the table: all its pages are added.  A dump that the current version
    was made from (same files, sizes and modification times) is not read again.
    Of two updates that run at once, the later one fails and leaves the table
    to the other.
    """
    table = table.rstrip("/")
    source = pagesrc.source_fingerprint(spark, dump_path)
    current = _current(spark, table)
    old = read_current(spark, table) if current else spark.createDataFrame([], PAGE_SCHEMA)
    if current and current["source"] == source["files"]:
        return changed_pages(old, old)
    data = f"version-{uuid.uuid4().hex[:12]}"
    pagesrc.write_pages(dumpsrc.read_dump(spark, dump_path), f"{table}/{data}")
    number = current["number"] + 1 if current else 0
    fs.write_json(spark, _entry(table, number), {"data": data, "source": source["files"]})
    return changed_pages(old, pagesrc.read_pages(spark, f"{table}/{data}"))
