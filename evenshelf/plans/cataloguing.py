"""Jobs that build, import, repair and load the catalogue of shelves and books."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, lit, octet_length, row_number, size

from evenshelf.functions.lines import format_id_list_line, format_manifest_line
from evenshelf.functions.text import decode_utf8
from evenshelf.operators import catalog, manifest
from evenshelf.operators.links import current_pages
from evenshelf.operators.skew import get_parallelism
from evenshelf.scratch import materialize
from evenshelf.session import run_concurrently
from evenshelf.sources import line_files
from evenshelf.sources.buckets import save_bucketed
from evenshelf.sources.mirrors import GONE_STATUSES, LOADED, MISSING, Mirror, WebMirror
from evenshelf.sources.tables import save, save_tables


@dataclass(frozen=True)
class Crawl:
    """Stored page fetches from ``site`` and probe results for the mirror at ``mirror_root``."""

    fetches: DataFrame
    site: str
    probes: DataFrame
    mirror_root: str

    def manifest(self) -> DataFrame:
        """Build the manifest of all shelves listed on the index pages."""
        members = catalog.extract_shelf_members(current_pages(self.fetches), self.site)
        files = catalog.select_preferred_files(self.probes, self.mirror_root)
        return catalog.build_manifest(members, files).withColumn(
            "n_books", size("entries").cast("long")
        )


def build_catalog(crawl: Crawl, output: str) -> DataFrame:
    """Write a crawl's manifest as text files for the indexing job. Returns one row per shelf."""
    line = format_manifest_line(col("shelf_url"), col("entries"), col("n_bytes")).alias(
        "line_text"
    )
    columns = ["shelf_url", "n_links", "n_refs", "n_books", "n_bytes", line]
    shelves = materialize(crawl.manifest().select(*columns))
    line_files.write_lines(shelves, output, order="shelf_url")
    return shelves


def build_catalog_by_probing(
    fetches: DataFrame, site: str, mirror: Mirror, mirror_root: str, output: str
) -> DataFrame:
    """Build an initial catalogue by probing the mirror for every candidate file.

    Writes ``manifest`` as text files, and the table ``probes``, which later runs can use as a
    mirror listing. Returns every book that has a title, with its ``pos`` on its shelf and, if it
    has a file, its file_url and n_bytes.
    """
    members = catalog.extract_shelf_members(current_pages(fetches), site)
    members = materialize(members.where(col("title").isNotNull()))
    candidates = catalog.list_candidate_files(members, mirror_root).select("url")
    probes = mirror.probe(candidates.repartition(get_parallelism(members), "url"))
    files = catalog.select_preferred_files(
        save(probes, f"{output}/probes"), mirror_root
    )

    line = format_manifest_line(col("shelf_url"), col("entries"), col("n_bytes"))
    shelves = catalog.build_manifest(members, files).withColumn("line_text", line)
    line_files.write_lines(shelves, f"{output}/manifest", order="shelf_url")

    # A shelf's books come from a single page, which bounds the window partition size.
    position = row_number().over(Window.partitionBy("shelf_url").orderBy("pos")) - 1
    return catalog.with_files(members, files).select(
        "shelf_url", position.alias("pos"), "book_id", "title", "file_url", "n_bytes"
    )


def build_id_lists(fetches: DataFrame, site: str, output: str) -> DataFrame:
    """Write the book IDs of every listed shelf as text files. Returns one line per shelf."""
    id_lists = catalog.build_id_lists(
        catalog.extract_shelf_members(current_pages(fetches), site)
    )
    line = format_id_list_line(col("shelf_url"), col("book_ids")).alias("line_text")
    n_ids = size("book_ids").cast("long").alias("n_ids")
    shelves = materialize(id_lists.select("shelf_url", n_ids, line))
    line_files.write_lines(shelves, output, order="shelf_url")
    return shelves


def import_manifest(
    spark: SparkSession, manifest_folder: str, output: str
) -> DataFrame:
    """Convert manifest text files to the table ``manifest``, with bad lines in ``quarantine``."""
    accepted, rejected = line_files.read_manifest(spark, manifest_folder)
    return save_tables(output, manifest=accepted, quarantine=rejected)["manifest"]


def import_id_lists(spark: SparkSession, id_list_folder: str, output: str) -> DataFrame:
    """Convert ID list text files to the table ``id_lists``, with bad lines in ``quarantine``."""
    accepted, rejected = line_files.read_id_lists(spark, id_list_folder)
    return save_tables(output, id_lists=accepted, quarantine=rejected)["id_lists"]


def resolve_id_lists(
    id_list_folder: str, probes: DataFrame, mirror_root: str, output: str
) -> DataFrame:
    """Resolve saved ID lists to files. Writes the tables ``manifest`` and ``quarantine``."""
    accepted, rejected = line_files.read_id_lists(probes.sparkSession, id_list_folder)
    files = catalog.select_preferred_files(probes, mirror_root)
    resolved = catalog.build_manifest_from_id_lists(accepted, files).drop("line_id")
    return save_tables(output, manifest=resolved, quarantine=rejected)["manifest"]


def repair_manifest(
    lines: DataFrame, probes: DataFrame, mirror_root: str, output: str
) -> DataFrame:
    """Point every entry at its book's current file. Returns the action taken for each entry.

    Writes the corrected lines, in order, as text files in ``manifest``, and the malformed ones to
    the table ``quarantine``.
    """
    accepted, rejected = manifest.parse_manifest(lines)
    files = catalog.select_preferred_files(probes, mirror_root)
    repairs = materialize(manifest.plan_repairs(accepted, files))
    corrected = manifest.apply_repairs(accepted, repairs)
    run_concurrently(
        lines.sparkSession,
        lambda: line_files.write_lines(
            corrected, f"{output}/manifest", order="line_id"
        ),
        lambda: save(rejected, f"{output}/quarantine"),
    )
    return repairs.select(
        "line_id", "pos", "book_id", "old_url", "new_url", "n_bytes", "action"
    )


def load_texts(shelves: DataFrame, mirror: Mirror, output: str) -> DataFrame:
    """Load each distinct file in a manifest. Writes the tables ``texts`` and ``failed_loads``.

    Only URLs are shuffled, regardless of mirror type or manifest size.
    """
    raw_text = decode_utf8(col("raw_bytes")).alias("raw_text")
    loaded = mirror.load(_get_manifest_files(shelves))
    texts = save(
        loaded.select("file_url", "n_entries", "outcome", "reason", raw_text),
        f"{output}/texts",
    )
    save(
        texts.where(col("outcome") != LOADED).drop("raw_text"), f"{output}/failed_loads"
    )
    return texts.drop("reason")


def fetch_remote_files(shelves: DataFrame, mirror: WebMirror, output: str) -> DataFrame:
    """Probe and download each distinct file in a manifest, in parallel across executors.

    Writes ``probes``, a mirror listing; ``files``, which can be read with ``TableMirror.open``;
    and ``failed_loads``. Each task downloads one bucket of URLs, so the files are bucketed without
    shuffling their contents. Returns each file's probe result, outcome and downloaded size.
    """
    urls = _get_manifest_files(shelves).withColumnRenamed("file_url", "url")
    probes = save(mirror.probe(urls), f"{output}/probes")

    # Some servers reject probes but still serve the file, so only skip on an explicit "not found".
    file_probes = probes.withColumnRenamed("url", "file_url")
    not_found = col("http_status").isin(*GONE_STATUSES).eqNullSafe(True)
    n_buckets = get_parallelism(urls)
    to_load = file_probes.where(~not_found).repartition(n_buckets, "file_url")
    downloads = mirror.load(to_load).withColumn("n_fetched", octet_length("raw_bytes"))
    files = downloads.withColumnRenamed("file_url", "url")
    saved = save_bucketed(files, f"{output}/files", "url", n_buckets)

    skipped_cols = {"outcome": lit(MISSING), "reason": lit("probe found no file")}
    report = (
        saved.withColumnRenamed("url", "file_url")
        .drop("raw_bytes")
        .unionByName(
            file_probes.where(not_found).withColumns(skipped_cols),
            allowMissingColumns=True,
        )
    )
    save(report.where(col("outcome") != LOADED), f"{output}/failed_loads")
    return report.drop("checked_at")


def _get_manifest_files(shelves: DataFrame) -> DataFrame:
    entries = manifest.explode_manifest_entries(shelves.select("entries"))
    distinct_files = entries.groupBy("file_url").agg(count("*").alias("n_entries"))
    # URLs are tiny compared with their files, so use more partitions than their size suggests.
    return materialize(distinct_files).repartition(
        get_parallelism(distinct_files), "file_url"
    )
