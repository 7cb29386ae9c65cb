"""Removal of boilerplate lines that recur across a site's pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.storage import fresh, saved


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def line_key(line: Column) -> Column:
    """64-bit key of a line without its outer blanks; null for a blank line."""
    bare = F.trim(line)
    return F.when(bare != "", F.xxhash64(bare))


def site_boilerplate(docs: DataFrame, site: str, text: str, ratio: float, min_pages: int) -> DataFrame:
    """The boilerplate lines of each site: ``site, pages, lines`` (keys of the lines).

    A line is boilerplate if more than ``ratio`` of the site's pages hold it,
    and at least ``min_pages`` do, or all pages of a smaller site.  Two pages
    can't tell a frame from a copy, so their lines never count.  Equal pages
    count as one, so copies don't turn content into boilerplate.  A site's list
    has at most its mean number of lines on a page, divided by ``ratio``,
    entries.
    """
    keys = F.array_distinct(F.transform(_lines(F.col(text)), line_key))
    whole_page = F.array(F.lit(None).cast("long"))  # a null line on every page counts the pages
    counts = saved(
        docs.where(F.col(text).isNotNull())
        .select(F.col(site).alias("site"), F.xxhash64(text).alias("page"), F.explode(F.array_union(whole_page, keys)).alias("line"))
        .groupBy("site", "line").agg(F.count_distinct("page").alias("pages"))
        .where(F.col("pages") >= min(3, min_pages)),
        "line-counts",
    )
    totals = counts.where(F.col("line").isNull()).select(F.col("site").alias("of"), F.col("pages").alias("total"))
    return (
        counts.where(F.col("line").isNotNull())
        .join(totals, F.col("site").eqNullSafe(F.col("of")))
        .where((F.col("pages") > ratio * F.col("total")) & (F.col("pages") >= F.least(F.lit(min_pages), "total")))
        .groupBy("site").agg(F.max("total").alias("pages"), F.collect_list("line").alias("lines"))
    )


def drop_site_boilerplate(docs: DataFrame, site: str = "source", text: str = "text", ratio: float = 0.05,
                          min_pages: int = 5) -> DataFrame:
    """``docs`` without the lines that more than ``ratio`` of their site's pages hold.

    Every row and column stays; only ``text`` changes.  A null text stays null,
    and a null site is a site of its own.  A page made of boilerplate alone
    becomes empty, unless its site holds the whole text more than once: then
    it is a copied page, not a frame without content, and stays as it is.
    """
    lists = saved(site_boilerplate(docs, site, text, ratio, min_pages), "site-boilerplate")
    of, drop = fresh(docs, "boilerplate_site"), fresh(docs, "boilerplate_lines")
    lists = lists.select(F.col("site").alias(of), F.col("lines").alias(drop))
    listed = docs.join(lists, F.col(site).eqNullSafe(F.col(of)), "left")
    kept = F.filter(_lines(F.col(text)), lambda line: ~F.coalesce(F.array_contains(F.col(drop), line_key(line)), F.lit(False)))
    rest = F.array_join(kept, "\n")

    bare = listed.where(F.col(drop).isNotNull() & (F.trim(F.col(text)) != "") & (F.trim(rest) == ""))
    page, copied = F.xxhash64(site, text), fresh(docs, "copied_page")
    copies = saved(bare.groupBy(page.alias(copied)).count().where("count > 1").select(copied), "copied-pages")
    cleaned = F.when(F.col(drop).isNull() | F.col(copied).isNotNull(), F.col(text)).otherwise(rest)
    return listed.join(copies, page == F.col(copied), "left").select(
        *[cleaned.alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns])
