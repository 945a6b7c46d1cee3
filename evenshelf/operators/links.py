"""Extract links and book references from stored fetches of the library's web pages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    length,
    lit,
    posexplode,
    regexp_extract,
    row_number,
    when,
)

from evenshelf.functions import markup, urls
from evenshelf.operators.graph import compute_shortest_depths
from evenshelf.operators.keyed import get_latest_records
from evenshelf.scratch import materialize

_BOOK_ID_PATTERN = "ebook:([0-9]+)"
_MAX_ID_DIGITS = 18


def current_pages(fetches: DataFrame) -> DataFrame:
    """Return the latest successful fetch of each URL, as ``page_url`` and ``html``."""
    successful = fetches.where(col("html").isNotNull())
    return get_latest_records(successful, ["url"], ["fetched_at"]).select(
        col("url").alias("page_url"), "html"
    )


def extract_links(pages: DataFrame) -> DataFrame:
    """Return one row per anchor: page_url, 0-based pos, href, title, content (first child text)."""
    anchor = col("anchor")
    exploded_anchors = posexplode(markup.extract_anchors(col("html"))).alias(
        "pos", "anchor"
    )
    return pages.select("page_url", exploded_anchors).select(
        "page_url",
        "pos",
        markup.extract_attribute(anchor, "href").alias("href"),
        markup.extract_attribute(anchor, "title").alias("title"),
        markup.extract_first_child_text(anchor).alias("content"),
    )


def resolve_relative_links(
    links: DataFrame, base_url: str, condition: Column, output_col: str
) -> DataFrame:
    """Resolve site-relative links matching ``condition``; return page_url, pos, ``output_col``."""
    target_url = urls.absolute_url(col("href"), base_url).alias(output_col)
    return links.where(condition).select("page_url", "pos", target_url)


def extract_category_links(links: DataFrame, base_url: str) -> DataFrame:
    """Return the category links on every page, with an absolute ``category_url``."""
    return resolve_relative_links(
        links, base_url, urls.is_category_href(col("href")), "category_url"
    )


def extract_shelf_links(links: DataFrame, base_url: str) -> DataFrame:
    """Return the shelf links on index pages, with an absolute ``shelf_url``."""
    condition = urls.is_index_page(col("page_url")) & urls.is_shelf_href(col("href"))
    return resolve_relative_links(links, base_url, condition, "shelf_url")


def extract_book_refs(links: DataFrame) -> DataFrame:
    """Return book links as page_url, ``pos`` among the page's books, book_id and display title."""
    id_digits = regexp_extract("title", _BOOK_ID_PATTERN, 1)
    # All of a page's links come from a single row, so each window partition is bounded.
    position = row_number().over(Window.partitionBy("page_url").orderBy("pos")) - 1
    return links.where(length(id_digits).between(1, _MAX_ID_DIGITS)).select(
        "page_url",
        position.alias("pos"),
        id_digits.try_cast("long").alias("book_id"),
        col("content").alias("title"),
    )


def crawl_categories(pages: DataFrame, base_url: str) -> DataFrame:
    """Find every URL reachable from the index pages through category and shelf links.

    Returns url, page_kind (index, category or shelf), ``depth`` (the shortest path length) and
    has_page. Links on shelf pages are not followed, so only the category graph is traversed; the
    far more numerous shelf links are joined once at the end.
    """
    href, url = col("href"), col("url")
    hrefs = materialize(extract_links(pages).select("page_url", "href"))
    edges = hrefs.select(
        col("page_url").alias("source"),
        urls.absolute_url(href, base_url).alias("target"),
        href,
    )
    fetched_nodes = pages.select(
        col("page_url").alias("node"), lit(True).alias("has_page")
    )
    seed_nodes = fetched_nodes.where(urls.is_index_page(col("node"))).select("node")
    visited_nodes = compute_shortest_depths(
        edges.where(urls.is_category_href(href)), seed_nodes
    )
    shelf_nodes = (
        edges.where(urls.is_shelf_href(href))
        .join(visited_nodes.withColumnRenamed("node", "source"), "source")
        .select(col("target").alias("node"), (col("depth") + 1).alias("depth"))
    )
    reachable_nodes = (
        visited_nodes.withColumn("is_followed", lit(True))
        .unionByName(shelf_nodes.withColumn("is_followed", lit(False)))
        .groupBy("node")
        .agg(F.min("depth").alias("depth"), bool_or("is_followed").alias("is_followed"))
    )
    page_kind = when(col("depth") == 0, "index").when(col("is_followed"), "category")
    return (
        reachable_nodes.join(fetched_nodes, "node", "left")
        .withColumnRenamed("node", "url")
        .select(
            url, page_kind.otherwise("shelf").alias("page_kind"), "depth", "has_page"
        )
        .fillna(False, ["has_page"])
    )
