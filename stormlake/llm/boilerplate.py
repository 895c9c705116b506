"""Removal of lines that many pages of one site share: menus, footers, notices.

For each host, the pages that hold a line are counted against all its pages.
Lines travel as hashes, and a host's frequent lines are few (their number is
bounded by lines per page over the least ratio), so they come back to the
pages as one small array per host. Column expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from ..session import cut_lineage
from ..sources.tables import read_table

#: Share of a host's pages that a line must be on to count as boilerplate, and their least number.
LEAST_RATIO = 0.1
LEAST_PAGES = 5
#: A page that would lose more of its characters is a copy of other pages rather than a page with boilerplate.
MOST_LOST = 0.75

BLOCK_TAGS = "address|article|aside|blockquote|br|dd|div|dl|dt|footer|form|h[1-6]|header|hr|li|main|nav|ol|option|p|pre|section|table|td|th|title|tr|ul"
ENTITIES = {"&nbsp;": " ", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&middot;": "·", "&copy;": "©", "&amp;": "&"}


def page_text(html: Column) -> Column:
    """The visible text of a page, one line per block element; null for null."""
    text = F.regexp_replace(html, r"(?is)<!--.*?-->|<(script|style|noscript|template)\b.*?</\1\s*>", " ")
    text = F.regexp_replace(text, r"[\r\n\t ]++", " ")
    text = F.regexp_replace(text, rf"(?i)</?(?:{BLOCK_TAGS})\b[^>]*+>", "\n")
    text = F.regexp_replace(text, r"</?[A-Za-z][^>]*+>", "")
    for entity, sign in ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(sign))
    return F.regexp_replace(F.trim(F.regexp_replace(text, r" *\n[\n ]*", "\n")), r"^\n|\n$", "")


def host(url: Column) -> Column:
    """The host of an address in lower case; null if there is none."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit(""))


def drop_boilerplate(pages: DataFrame, site: str, text: str = "text", ratio: float = LEAST_RATIO, across: bool = False) -> DataFrame:
    """Remove boilerplate lines from column ``text``, by the sites in column ``site``; adds n_lines and n_dropped.

    Lines are compared without outer spaces; blank ones stay. Pages of a site
    with the same text count once. A line goes if it is on LEAST_PAGES pages
    and a share of ``ratio`` of all pages of its site, unless its page would
    lose over MOST_LOST of its characters. With ``across``, a line that has
    this share of the pages of all sites together goes from each site that has
    it on LEAST_PAGES pages, so that sites don't differ by chance. No row is dropped. A null site is a site of
    its own; a null text stays null, with no lines.
    """
    pages = pages.drop("n_lines", "n_dropped").withColumn("_site", F.coalesce(F.concat(F.lit("="), F.col(site).cast("string")), F.lit("")))
    code = lambda line: F.xxhash64(F.trim(line))
    solid = lambda line: F.trim(line) != ""
    lines = F.split(F.coalesce(F.col(text), F.lit("")), "\n")
    codes = F.array_distinct(F.transform(F.filter(lines, solid), code))
    distinct = pages.select("_site", F.xxhash64(text).alias("_page"), codes.alias("_codes")).groupBy("_site", "_page").agg(F.first("_codes").alias("_codes"))
    distinct = cut_lineage(distinct)
    totals = distinct.groupBy("_site").agg(F.count("*").alias("_pages"))
    counts = distinct.select("_site", F.explode("_codes").alias("_line")).groupBy("_site", "_line").agg(F.count("*").alias("_on")).where(F.col("_on") >= LEAST_PAGES)
    often = F.col("_on") >= ratio * F.col("_pages")
    if across:
        counts = cut_lineage(counts)
        common = counts.groupBy("_line").agg(F.sum("_on").alias("_all")).where(F.col("_all") >= ratio * distinct.count())
        counts = counts.join(broadcast_if_small(common), "_line", "left")
        often |= F.col("_all").isNotNull()
    frequent = counts.join(totals, "_site").where(often)
    frequent = cut_lineage(frequent.groupBy("_site").agg(F.collect_list("_line").alias("_frequent")))

    found = pages.join(broadcast_if_small(frequent, 100_000), "_site", "left").withColumn("_lines", lines)
    none = F.expr("cast(array() as array<bigint>)")
    found = found.withColumn("_frequent", F.coalesce("_frequent", none))
    is_kept = lambda line: ~F.array_contains(F.col("_frequent"), code(line)) | ~solid(line)
    found = found.withColumn("_kept", F.when(F.size("_frequent") > 0, F.filter("_lines", is_kept)).otherwise(F.col("_lines")))
    found = found.withColumn("_short", F.array_join("_kept", "\n"))
    whole = F.length("_short") < (1 - MOST_LOST) * F.length(text)
    lost = F.when(whole, 0).otherwise(F.size("_lines") - F.size("_kept"))
    found = found.withColumns({"n_lines": F.size(F.filter("_lines", solid)), "n_dropped": lost, text: F.when(whole | F.col(text).isNull(), F.col(text)).otherwise(F.col("_short"))})
    return found.select(*(name for name in pages.columns if name != "_site"), "n_lines", "n_dropped")


def run_drop_page_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every web page without the lines that its site repeats."""
    pages = read_table(spark, folder, "pages").select("page_id", host(F.col("url")).alias("host"), page_text(F.col("html")).alias("text"))
    return drop_boilerplate(cut_lineage(pages), "host")  # counted and cut: parse each page once
