"""Removing boilerplate lines by how many pages of their own site carry them.

A menu entry, a cookie notice or a licence footer stands on a large share of a
site's pages; a sentence of an article does not, unless the article was copied.
So equal texts count as one page, and a page that would lose nearly all of its
lines is taken for a copy and left as it is, for near-duplicate removal to judge.

Lines and texts are counted per site as 64-bit hashes, first dealt by line and
text together, so a line on a third of all pages does not fill one task.  What
is left for a site is bounded by its lines per page divided by the ratio.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docintake.llm.tasks import read
from docintake.operators.common import materialize

# A line goes if it stands on more than this share of its site's pages ...
RATIO = 0.1
# ... and on at least this many, so that sites with few pages keep their text.
MIN_PAGES = 5
# A page that would lose at least this share of its lines keeps them all.
COPIED = 0.8
# Boilerplate lines (8 bytes each) are sent to every task up to this many; more are joined by shuffle.
BROADCAST_LINES = 100_000

_LINE_KEYS = r"transform(split(text, '\n'), l -> xxhash64(trim(BOTH ' \t\r' FROM l)))"
_BLANK = r"xxhash64('')"


def drop_site_lines(docs: DataFrame, site: str = "source", ratio: float = RATIO,
                    min_pages: int = MIN_PAGES) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, and their number as dropped_lines.

    Lines are compared without outer spaces, tabs and carriage returns.  A
    line repeated within a page counts once for that page, and all its copies
    go.  Blank lines are layout and always stay.  Pages of a site with equal
    texts count as one.

    - A null text stays null and drops nothing, but its page counts for its site.
    - Rows without a site form a site of their own.
    - An empty table gives an empty result; other columns pass unchanged, and an
      earlier ``dropped_lines`` column is replaced.
    """
    pages = docs.select(F.col(site).alias("site"), "text", F.expr("if(text is null, null, xxhash64(text))").alias("page"))
    totals = pages.groupBy("site").agg((F.count_distinct("page") + F.count_if(F.isnull("page"))).alias("pages"))
    carried = (pages.select("site", "page", F.explode(F.expr(f"array_distinct({_LINE_KEYS})")).alias("line"))
               .where(f"line <> {_BLANK}").groupBy("site", "line").agg(F.count_distinct("page").alias("n"))
               .where(F.col("n") >= min_pages))
    frequent = materialize(
        carried.join(totals, carried["site"].eqNullSafe(totals["site"])).where(F.col("n") > ratio * F.col("pages"))
        .select(carried["site"], "line"), "site_lines")
    lists = frequent.groupBy("site").agg(F.collect_list("line").alias("lines"))
    if frequent.limit(BROADCAST_LINES + 1).count() <= BROADCAST_LINES:
        lists = F.broadcast(lists)

    # The row travels as one value, so no column of the input can clash with those used here.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    matched = rows.join(lists, F.col(f"row.{site}").eqNullSafe(lists["site"]), "left")
    kept = (r"filter(split(row.text, '\n'), "
            r"l -> not array_contains(lines, xxhash64(trim(BOTH ' \t\r' FROM l))))")
    cleaned = matched.select(
        "row", F.expr(f"if(lines is null, split(row.text, '\\n'), {kept})").alias("kept"))
    filled = r"size(filter(split(row.text, '\n'), l -> trim(BOTH ' \t\r' FROM l) <> ''))"
    cleaned = cleaned.select("row", F.expr(
        rf"if(size(split(row.text, '\n')) - size(kept) >= {COPIED} * {filled}, split(row.text, '\n'), kept)").alias("kept"))
    return cleaned.select(
        *[F.expr(r"array_join(kept, '\n')").alias("text") if c == "text" else F.col(f"row.`{c}`").alias(c)
          for c in docs.columns if c != "dropped_lines"],
        F.expr(r"coalesce(size(split(row.text, '\n')) - size(kept), 0)").alias("dropped_lines"))


def document_site_lines(spark: SparkSession, base: str) -> DataFrame:
    """All documents without the lines that more than a tenth of their source's documents carry."""
    return drop_site_lines(read(spark, base, "documents")).select("doc_id", "source", "text", "dropped_lines")
