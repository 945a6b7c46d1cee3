"""Command-line interface with one subcommand per batch job."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from evenshelf import queries
from evenshelf.models.load_trials import HOURLY_MODEL, MEAN_MODEL, TEMPERATURE_MODEL
from evenshelf.models.shelf_cost import ShelfCost
from evenshelf.operators.manifest import audit_manifest
from evenshelf.plans import cataloguing, metering, placing, searching
from evenshelf.plans.indexing import Indexer, audit_books
from evenshelf.plans.resuming import ResumableIndex
from evenshelf.plans.updating import compact_index, refresh_index
from evenshelf.session import build_session
from evenshelf.sources.file_tables import TableMirror
from evenshelf.sources.index_store import SavedIndex
from evenshelf.sources.line_files import read_lines_in_order, read_manifest
from evenshelf.sources.mirrors import FolderMirror, Mirror, WebMirror
from evenshelf.sources.pacing import RateLimiter
from evenshelf.sources.rules import TextRules
from evenshelf.sources.shards import ShardMirror
from evenshelf.sources.tables import SCHEMAS, save

Report = Callable[[SparkSession, str], DataFrame]

_CANDIDATE_MODELS = {
    candidate.name: candidate
    for candidate in (MEAN_MODEL, HOURLY_MODEL, TEMPERATURE_MODEL)
}
_SEARCH_FUNCTIONS = {
    "books": searching.best_books_by_shelf,
    "shelves": searching.best_shelves,
    "scores": searching.score_books,
    "inverted": searching.best_of_inverted,
}
_OPTIONS = {
    "output": {"help": "new folder to write"},
    "manifest": {"help": "folder of manifest text files"},
    "id-lists": {"help": "folder of id list text files"},
    "pages": {"help": "Parquet table of fetched pages"},
    "site": {"help": "base URL of the library's site"},
    "probes": {"help": "Parquet table of mirror probes"},
    "mirror-root": {
        "help": "base URL of the mirror, called live unless its files are given"
    },
    "files": {"help": "Parquet table of the mirror's files"},
    "files-folder": {"help": "absolute path or URI of a copy of the mirror"},
    "shards": {"help": "folder of the mirror's files in shards"},
    "buckets": {
        "type": int,
        "help": "store a table with so many buckets by URL, not shards",
    },
    "requests-per-second": {
        "type": float,
        "help": "the whole cluster's limit for a live mirror",
    },
    "rules": {"help": "Parquet table of stop words and markers"},
    "mode": {
        "default": "pack",
        "help": "skew, partition, pack or slice, optionally with _full",
    },
    "partitions": {"type": int, "help": "how many partitions the layout makes"},
    "shelf-cost": {
        "help": "folder of a saved cost model to pack by, in place of the blend"
    },
    "changes": {"help": "Parquet table of changes to the indexed texts"},
    "batches": {
        "type": int,
        "default": 8,
        "help": "how many batches to save the shelves in",
    },
    "stop-after": {"type": int, "help": "do only this many batches now"},
    "index": {"help": "folder of a saved index"},
    "query": {"help": "the text to search for"},
    "find": {"choices": list(_SEARCH_FUNCTIONS), "default": "books"},
    "ranking": {"choices": searching.RANKINGS, "default": searching.BOOKS},
    "items": {"help": "Parquet table of weighted items"},
    "capacity": {
        "type": int,
        "help": "a bin's capacity; by default its queue's first weight",
    },
    "bins": {"type": int, "help": "the most bins for one queue"},
    "queued-order": {
        "action": "store_true",
        "help": "pack as queued, not heaviest first",
    },
    "readings": {"help": "Parquet table of meter deliveries"},
    "models": {
        "nargs": "+",
        "choices": list(_CANDIDATE_MODELS),
        "default": list(_CANDIDATE_MODELS),
    },
    "split": {
        "type": datetime.fromisoformat,
        "help": "start of the test period; UTC by default",
    },
    "trials": {"help": "output folder of earlier trials"},
    "name": {"help": "the report's name"},
    "data": {"help": "folder of input tables"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="evenshelf")
    subparsers = parser.add_subparsers(required=True)
    source_flags = "files files-folder shards requests-per-second"
    indexer_flags = f"mirror-root {source_flags} rules partitions shelf-cost"
    for job, required, optional in [
        (_catalog, "pages site mirror-root output", f"probes {source_flags}"),
        (_id_lists, "pages site output", ""),
        (_resolve, "id-lists probes mirror-root output", ""),
        (_audit, "manifest files", "output"),
        (_repair, "manifest probes mirror-root output", ""),
        (_fetch, "manifest mirror-root output", "requests-per-second"),
        (_store_mirror, "files output", "buckets"),
        (_load, "manifest output", f"mirror-root {source_flags}"),
        (_compare_layouts, "manifest output", indexer_flags),
        (_index, "output", f"manifest mode pages site probes {indexer_flags}"),
        (_export, "manifest output", f"mode {indexer_flags}"),
        (_resume, "manifest output", f"batches stop-after {indexer_flags}"),
        (_search, "index query", "find output"),
        (_refresh, "index changes", ""),
        (_compact, "index output", ""),
        (_invert, "index output", "ranking"),
        (_audit_index, "index", "output"),
        (_pack, "items output", "capacity bins queued-order"),
        (_trials, "readings split output", "models"),
        (_predict, "readings trials", "output"),
        (_report, "name data", "output"),
    ]:
        subparser = subparsers.add_parser(
            job.__name__[1:].replace("_", "-"), help=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name in [*required.split(), *optional.split()]:
            subparser.add_argument(
                f"--{name}", required=name in required.split(), **_OPTIONS[name]
            )

    options = parser.parse_args(argv)
    options.job(build_session(), options)


def get_reports() -> dict[str, Report]:
    """Return all built-in report functions, keyed by name."""
    reports = {}
    for module_info in pkgutil.iter_modules(queries.__path__):
        if module_info.name != "inputs" and not module_info.name.endswith("_sql"):
            module = importlib.import_module(f"{queries.__name__}.{module_info.name}")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and not name.startswith("_"):
                    reports[name] = function
    return reports


def _catalog(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build a manifest from stored pages and mirror probes, or else by probing the mirror."""
    if options.probes:
        cataloguing.build_catalog(_build_crawl(spark, options), options.output)
    else:
        pages = _table(spark, options.pages, "wiki_pages")
        mirror = _build_mirror(spark, options)
        cataloguing.build_catalog_by_probing(
            pages, options.site, mirror, options.mirror_root, options.output
        )


def _id_lists(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the book ids of every shelf in stored pages."""
    pages = _table(spark, options.pages, "wiki_pages")
    cataloguing.build_id_lists(pages, options.site, options.output)


def _resolve(spark: SparkSession, options: argparse.Namespace) -> None:
    """Find the files of the books in saved id lists."""
    probes = _table(spark, options.probes, "mirror_listing")
    cataloguing.resolve_id_lists(
        options.id_lists, probes, options.mirror_root, options.output
    )


def _audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Check a manifest against the files that it names."""
    lines = read_lines_in_order(spark, options.manifest)
    _save_or_show(
        audit_manifest(lines, _table(spark, options.files, "book_files")), options
    )


def _repair(spark: SparkSession, options: argparse.Namespace) -> None:
    """Pair every entry of a manifest with its own book's file."""
    lines = read_lines_in_order(spark, options.manifest)
    probes = _table(spark, options.probes, "mirror_listing")
    cataloguing.repair_manifest(lines, probes, options.mirror_root, options.output)


def _fetch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Download the files of a manifest from a live mirror."""
    manifest = read_manifest(spark, options.manifest).accepted
    cataloguing.fetch_remote_files(manifest, _build_web_mirror(options), options.output)


def _store_mirror(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy a table of files into shards, or into buckets, to load from without a shuffle."""
    files = _table(spark, options.files, "book_files")
    if options.buckets:
        TableMirror.store(files, options.output, options.buckets)
    else:
        ShardMirror.store(files, options.output)


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Save the whole text of every file in a manifest."""
    manifest = read_manifest(spark, options.manifest).accepted
    cataloguing.load_texts(manifest, _build_mirror(spark, options), options.output)


def _compare_layouts(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a manifest under every layout, and save each partition's bytes and time."""
    lines = read_lines_in_order(spark, options.manifest)
    _indexer(spark, options).compare_layouts(lines, options.output)


def _index(spark: SparkSession, options: argparse.Namespace) -> None:
    """Index the books of a manifest, or of stored pages."""
    crawl = _build_crawl(spark, options) if options.pages else None
    _indexer(spark, options).run(options.manifest, options.output, options.mode, crawl)


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Index a manifest and deliver the result as JSON lines."""
    _indexer(spark, options).export(options.manifest, options.output, options.mode)


def _resume(spark: SparkSession, options: argparse.Namespace) -> None:
    """Index a manifest in batches, going on from wherever an earlier start stopped."""
    index = ResumableIndex(_indexer(spark, options), options.output)
    print(
        f"{index.build(options.manifest, options.batches, options.stop_after)} batches left"
    )


def _search(spark: SparkSession, options: argparse.Namespace) -> None:
    """Search a saved index."""
    _save_or_show(
        _SEARCH_FUNCTIONS[options.find](spark, options.index, options.query), options
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Bring a saved index up to date with a feed of changes."""
    refresh_index(
        SavedIndex(spark, options.index), _table(spark, options.changes, "text_changes")
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite a refreshed index without its replaced and deleted rows."""
    compact_index(SavedIndex(spark, options.index), options.output)


def _invert(spark: SparkSession, options: argparse.Namespace) -> None:
    """Save an index by term, for searches that read only a few blocks of it."""
    searching.invert_index(
        SavedIndex(spark, options.index), options.output, options.ranking
    )


def _audit_index(spark: SparkSession, options: argparse.Namespace) -> None:
    """Tell for every book of a saved index whether a search can find it."""
    _save_or_show(audit_books(SavedIndex(spark, options.index).documents()), options)


def _pack(spark: SparkSession, options: argparse.Namespace) -> None:
    """Pack every queue of weighted items into bins."""
    items = _table(spark, options.items, "weighted_items")
    packing_args = options.capacity, options.bins, options.queued_order
    save(
        placing.pack_queues(items, options.output, *packing_args),
        f"{options.output}/bins",
    )


def _trials(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fit and score candidate models for every transformer."""
    readings = _table(spark, options.readings, "meter_readings")
    candidates = [_CANDIDATE_MODELS[name] for name in options.models]
    split_at = options.split.replace(tzinfo=options.split.tzinfo or UTC)
    metering.run_model_trials(readings, candidates, split_at, options.output)


def _predict(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply every transformer's best saved model to readings."""
    readings = _table(spark, options.readings, "meter_readings")
    candidates = _CANDIDATE_MODELS.values()
    _save_or_show(
        metering.apply_saved_models(readings, list(candidates), options.trials), options
    )


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made report on a folder of input tables."""
    reports = get_reports()
    if options.name not in reports:
        raise SystemExit(
            f"unknown report {options.name!r}; there are: {', '.join(sorted(reports))}"
        )
    _save_or_show(reports[options.name](spark, options.data), options)


def _table(spark: SparkSession, path: str, schema_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[schema_name]).parquet(path)


def _rules(spark: SparkSession, options: argparse.Namespace) -> TextRules:
    if not options.rules:
        return TextRules()
    return TextRules.from_table(_table(spark, options.rules, "text_rules"))


def _build_crawl(spark: SparkSession, options: argparse.Namespace) -> cataloguing.Crawl:
    if not (options.site and options.probes and options.mirror_root):
        raise SystemExit("--pages needs --site, --probes and --mirror-root")
    pages = _table(spark, options.pages, "wiki_pages")
    probes = _table(spark, options.probes, "mirror_listing")
    return cataloguing.Crawl(pages, options.site, probes, options.mirror_root)


def _build_mirror(spark: SparkSession, options: argparse.Namespace) -> Mirror:
    if options.shards:
        return ShardMirror(spark, options.shards)
    if options.files:
        return TableMirror.open(spark, options.files)
    if not options.mirror_root:
        raise SystemExit("give --shards, --files or --mirror-root")
    if options.files_folder:
        return FolderMirror(options.mirror_root, options.files_folder)
    return _build_web_mirror(options)


def _build_web_mirror(options: argparse.Namespace) -> WebMirror:
    rate = options.requests_per_second
    return WebMirror(
        options.mirror_root, budget=None if rate is None else RateLimiter(rate)
    )


def _indexer(spark: SparkSession, options: argparse.Namespace) -> Indexer:
    cost_model = (
        ShelfCost.load(spark, options.shelf_cost) if options.shelf_cost else ShelfCost()
    )
    mirror = _build_mirror(spark, options)
    rules = _rules(spark, options)
    return Indexer(spark, mirror, rules, options.partitions, cost_model.layout_weight())


def _save_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        save(df, options.output)
    else:
        df.show(truncate=80)
