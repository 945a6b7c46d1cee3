"""Catalogue reports built from stored web pages and mirror probes."""

from pyspark.sql import DataFrame, SparkSession

from evenshelf.operators import catalog, links
from evenshelf.operators.manifest import explode_id_lists
from evenshelf.plans import cataloguing
from evenshelf.queries import inputs
from evenshelf.queries.inputs import MIRROR_ROOT, SITE
from evenshelf.scratch import new_scratch_path
from evenshelf.sources.file_tables import TableMirror
from evenshelf.sources.tables import read_table


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the target, title and first child of every anchor on the current pages."""
    return links.extract_links(_read_current_pages(spark, data_dir))


def category_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all shelf category links as absolute URLs."""
    return links.extract_category_links(extract_links(spark, data_dir), SITE)


def shelf_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shelf links from all index pages, including duplicates."""
    return links.extract_shelf_links(extract_links(spark, data_dir), SITE)


def book_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the books referenced on each page, in page order."""
    return links.extract_book_refs(extract_links(spark, data_dir))


def crawl_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all reachable categories and shelves, including shelves not on any index page."""
    return links.crawl_categories(_read_current_pages(spark, data_dir), SITE)


def candidate_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed book's candidate file URLs with the latest probe result per URL."""
    probes = read_table(spark, data_dir, "mirror_listing")
    return catalog.plan_probes(
        explode_id_lists(inputs.id_lists(spark, data_dir)), probes, MIRROR_ROOT
    )


def resolve_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the preferred available file and its size for each listed book."""
    files = catalog.select_preferred_files(
        read_table(spark, data_dir, "mirror_listing"), MIRROR_ROOT
    )
    listed_ids = (
        explode_id_lists(inputs.id_lists(spark, data_dir)).select("book_id").distinct()
    )
    return files.join(listed_ids, "book_id")


def build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a manifest of every listed shelf's books, titles, files and size; return its lines."""
    return cataloguing.build_catalog(
        inputs.load_crawl(spark, data_dir), new_scratch_path(spark, "catalog")
    )


def catalog_from_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probe the mirror for files, save the manifest, and return every book that has a title."""
    mirror = TableMirror(read_table(spark, data_dir, "book_files"))
    fetches = inputs.fetches(spark, data_dir)
    output_dir = new_scratch_path(spark, "catalog")
    return cataloguing.build_catalog_by_probing(
        fetches, SITE, mirror, MIRROR_ROOT, output_dir
    )


def build_id_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the book ids of every listed shelf, and return the lines."""
    fetches = inputs.fetches(spark, data_dir)
    return cataloguing.build_id_lists(
        fetches, SITE, new_scratch_path(spark, "id-lists")
    )


def manifest_from_id_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return a manifest table with the files and size of each saved id list."""
    id_lists_dir = inputs.export_line_files(spark, data_dir, "id_list_lines")
    probes = read_table(spark, data_dir, "mirror_listing")
    return cataloguing.resolve_id_lists(
        id_lists_dir, probes, MIRROR_ROOT, new_scratch_path(spark, "manifest")
    )


def catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report books added, removed or changed in count per shelf since the id lists were saved."""
    current_members = catalog.extract_shelf_members(
        _read_current_pages(spark, data_dir), SITE
    )
    return catalog.detect_catalog_drift(
        explode_id_lists(inputs.id_lists(spark, data_dir)), current_members
    )


def _read_current_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.current_pages(inputs.fetches(spark, data_dir))
