"""Remove boilerplate lines: those on a large share of the pages of one site."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.llm.tables import free_name, saved


def boilerplate_lines(
    docs: DataFrame, site_col: str = "source", text_col: str = "text", max_page_share: float = 0.1
) -> DataFrame:
    """``site`` and ``lines``: hashes of the lines on more than ``max_page_share`` of the site's pages.

    A page counts once for a line, however often it repeats it, and copies of a page count as one
    page with the line, so a text that a site holds many times is not taken for boilerplate. The
    site's pages, of which the share is taken, are all its pages, copies among them. Blank lines never
    count. One of a line's pages is left out of its share, at every size of site: a line says nothing about
    a site until it comes again. The pages of all lines add up to the lines of all pages, so a site with m lines on an average
    page has at most m / ``max_page_share`` such lines: the arrays stay short at any size.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    hashes = F.transform(F.filter(F.split(text, "\n"), lambda x: F.trim(x) != ""), lambda x: F.xxhash64(x))
    pages = docs.where(F.col(site_col).isNotNull()).select(F.col(site_col).alias("site"), F.array_distinct(hashes).alias("lines")).distinct()
    counted = pages.select("site", F.explode("lines").alias("line")).groupBy("site", "line").agg(F.count("*").alias("pages"))
    totals = docs.groupBy(F.col(site_col).alias("site")).agg(F.count("*").alias("all_pages"))
    common = counted.where("pages > 1").join(totals, "site").where(F.col("pages") - 1 > max_page_share * F.col("all_pages"))
    return common.groupBy("site").agg(F.collect_list("line").alias("lines"))


def drop_boilerplate(
    docs: DataFrame, site_col: str = "source", text_col: str = "text", max_page_share: float = 0.1
) -> DataFrame:
    """``docs`` with the boilerplate lines of their own site taken out of the text.

    Lines are parted by line feeds and compared exactly; all other lines keep their order and
    content. Rows with a NULL site or NULL text stay as they are, and a page of nothing but
    boilerplate becomes an empty text. Repeated rows are all cleaned alike.
    The number of removed lines is not kept; other columns are untouched.
    """
    site, lines = free_name(docs, "site"), free_name(docs, "lines")
    found = saved(boilerplate_lines(docs, site_col, text_col, max_page_share))
    joined = docs.join(found.toDF(site, lines), F.col(site_col) == F.col(site), "left")
    kept = F.filter(F.split(text_col, "\n"), lambda x: ~F.array_contains(F.col(lines), F.xxhash64(x)))
    text = F.when(F.col(lines).isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    return joined.withColumn(text_col, text).select(*[F.col(f"`{c}`") for c in docs.columns])
