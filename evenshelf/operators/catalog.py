"""Build the catalog: the books listed on each shelf and the mirror file for each book."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
    struct,
    when,
)

from evenshelf.functions import urls
from evenshelf.functions.binding import expand_struct
from evenshelf.functions.numbers import total
from evenshelf.operators.keyed import in_order, get_latest_by_timestamp
from evenshelf.operators.links import (
    extract_book_refs,
    extract_links,
    extract_shelf_links,
)
from evenshelf.operators.skew import prepare_lookup_table

HTTP_OK = 200


def latest_probes(probes: DataFrame) -> DataFrame:
    """Return the most recent probe for each URL."""
    return get_latest_by_timestamp(probes, ["url"], "checked_at")


def list_candidate_files(books: DataFrame, mirror_root: str) -> DataFrame:
    """Return each candidate ``url`` and its ``priority`` for every distinct book."""
    candidates = posexplode(urls.build_candidate_urls(col("book_id"), mirror_root))
    return (
        books.select("book_id")
        .distinct()
        .select("book_id", candidates.alias("priority", "url"))
    )


def plan_probes(books: DataFrame, probes: DataFrame, mirror_root: str) -> DataFrame:
    """Return each book's candidate URLs and priorities, with the latest probe's time and status."""
    return (
        list_candidate_files(books, mirror_root)
        .join(latest_probes(probes), "url", "left")
        .select("book_id", "priority", "url", "checked_at", "http_status")
    )


def select_preferred_files(probes: DataFrame, mirror_root: str) -> DataFrame:
    """Return the preferred existing file for each book on the mirror: book_id, file_url, n_bytes.

    A file exists if its latest probe succeeded. Each probe's URL is first parsed into a book id
    and priority, so the shuffle carries two small numbers instead of the URL.
    """
    book_id = col("book_id")
    candidate_urls = urls.build_candidate_urls(book_id, mirror_root)
    parsed_probes = probes.select(
        "*", expand_struct(urls.parse_candidate_url(col("url"), mirror_root))
    )
    candidate_probes = parsed_probes.where(col("priority") >= 0).drop("url")
    return (
        get_latest_by_timestamp(candidate_probes, ["book_id", "priority"], "checked_at")
        .where(col("http_status") == HTTP_OK)
        .groupBy(book_id)
        .agg(
            F.min("priority").alias("best"),
            min_by("n_bytes", "priority").alias("n_bytes"),
        )
        .select(book_id, get(candidate_urls, col("best")).alias("file_url"), "n_bytes")
    )


def with_files(books: DataFrame, files: DataFrame) -> DataFrame:
    """Add file_url and n_bytes from ``select_preferred_files``; null for books without a file."""
    return books.join(prepare_lookup_table(files), "book_id", "left")


def extract_shelf_members(pages: DataFrame, site: str) -> DataFrame:
    """Extract the books on each shelf that an index page links to.

    Returns shelf_url, pos, book_id, title and ``n_links``, the number of links to the shelf.
    """
    links = extract_links(pages)
    link_counts = (
        extract_shelf_links(links, site)
        .groupBy("shelf_url")
        .agg(count("*").alias("n_links"))
    )
    book_refs = extract_book_refs(links.where(urls.is_shelf_url(col("page_url"), site)))
    return book_refs.withColumnRenamed("page_url", "shelf_url").join(
        link_counts, "shelf_url"
    )


def build_id_lists(members: DataFrame) -> DataFrame:
    """Return one row per shelf with its ``book_ids`` in page order."""
    return members.groupBy("shelf_url").agg(
        in_order("book_id", ["pos"]).alias("book_ids")
    )


def build_manifest(members: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per shelf with titled books: n_links, n_refs, resolved ``entries``, n_bytes.

    Books without a file are omitted, and a shelf with no resolved books is kept with an empty
    array. A shelf's entries come from a single page, which bounds the array size.
    """
    resolved = with_files(members.where(col("title").isNotNull()), files)
    entry = when(col("file_url").isNotNull(), struct("book_id", "title", "file_url"))
    return resolved.groupBy("shelf_url", "n_links").agg(
        count("*").alias("n_refs"),
        in_order(entry, ["pos"]).alias("entries"),
        total("n_bytes").alias("n_bytes"),
    )


def build_manifest_from_id_lists(id_lists: DataFrame, files: DataFrame) -> DataFrame:
    """Resolve each id list line into its book_ids, their file_urls, n_unresolved and n_bytes."""
    line_keys = ["line_id", "shelf_url"]
    members = id_lists.select(
        *line_keys, posexplode_outer("book_ids").alias("pos", "book_id")
    )
    resolved_id = when(col("file_url").isNotNull(), col("book_id"))
    return (
        with_files(members, files)
        .groupBy(*line_keys)
        .agg(
            in_order(resolved_id, ["pos"]).alias("book_ids"),
            in_order("file_url", ["pos"]).alias("file_urls"),
            (count("book_id") - count("file_url")).alias("n_unresolved"),
            total("n_bytes").alias("n_bytes"),
        )
    )


def detect_catalog_drift(saved: DataFrame, current: DataFrame) -> DataFrame:
    """Return the (shelf, book) pairs whose row counts differ between two membership tables."""
    key_cols = ["shelf_url", "book_id"]
    is_saved = col("is_saved")
    n_saved = col("n_saved")
    n_current = col("n_current")
    change_type = (
        when(n_saved == 0, "added")
        .when(n_current == 0, "removed")
        .otherwise("recounted")
    )
    return (
        saved.select(*key_cols, lit(True).alias("is_saved"))
        .unionByName(current.select(*key_cols, lit(False).alias("is_saved")))
        .groupBy(*key_cols)
        .agg(
            count_if(is_saved).alias("n_saved"), count_if(~is_saved).alias("n_current")
        )
        .where(n_saved != n_current)
        .withColumn("change", change_type)
    )
