"""Extract the main text of web pages using per-host wrapper induction.

1. Parse each page once into a DOM layout and a list of text blocks.
2. Align each distinct layout with its host's most common layout using simple tree matching, which
   assigns a slot ID to each node.
3. Aggregate text statistics per slot. Pages with the same article are deduplicated into one story,
   so that copies and recrawls are not mistaken for template text.
4. Classify constant nodes as template and the region with varying text as content. Menus and ads
   also vary, so elements marked up as such are template unless they contain the article.

Every step groups by layout, story, slot or text and uses partial aggregation, so a host with most
of the pages does not cause skew.
"""

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    inline,
    length,
    lit,
    lower,
    max_by,
    nullif,
    posexplode,
    regexp_extract,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from evenshelf.functions.numbers import total
from evenshelf.llm import dom, wrappers
from evenshelf.llm.columns import (
    map_text_chunks,
    records,
    whole_text,
    with_struct_fields,
)
from evenshelf.operators.skew import prepare_lookup_table
from evenshelf.scratch import materialize, store_table

_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#\s]+)"
_BLOCKS_SCHEMA = "array<struct<node: int, text: string, link_chars: int, first: boolean, repeat: boolean>>"
_LAYOUT_KEYS = ["site", "layout"]


def extract_main_text(
    pages: DataFrame, url: str = "url", html: str = "html"
) -> DataFrame:
    """Replace the ``html`` column with ``text``: the article's blocks in order, one per line.

    A page with no host, or the only page of its host, has nothing to be compared with, so only its
    own markup and text are used. Null or empty HTML yields empty text, and malformed markup is
    parsed on a best-effort basis. Pages are never truncated, whatever their length or depth. Ties
    for a host's most common layout go to the largest hash, regardless of row order.
    Duplicate rows produce duplicate results, and empty input produces no rows. Other columns pass
    through; an existing ``text`` column is overwritten.
    """
    parsed = store_table(_parse_pages(pages, url, html), "pages")
    layouts = materialize(_align_layouts(parsed))
    site_wrappers = prepare_lookup_table(
        _induce_wrappers(layouts, _compute_slot_statistics(parsed, layouts))
    )

    def is_content(block: Column) -> Column:
        return ~array_contains(col("wrapper")[block["node"]], xxhash64(block["text"]))

    text = array_join(F.filter("blocks", is_content)["text"], "\n")
    passthrough_columns = [
        name for name in parsed.schema["row"].dataType.names if name.lower() != "text"
    ]
    return parsed.join(site_wrappers, _LAYOUT_KEYS).select(
        *(col("row")[name].alias(name) for name in passthrough_columns),
        text.alias("text"),
    )


def _parse_pages(pages: DataFrame, url: str, html: str) -> DataFrame:
    blocks_type = to_arrow_type(DataType.fromDDL(_BLOCKS_SCHEMA))

    def parse_chunk(documents: pa.Array) -> pa.Array:
        trees, blocks = zip(*map(dom.read_page, documents.to_pylist()))
        return records(
            story=pa.array(map(wrappers.story_of, trees, blocks), pa.int64()),
            tree=pa.array(map(json.dumps, trees), pa.string()),
            blocks=pa.array(blocks, blocks_type),
        )

    host = nullif(lower(regexp_extract(whole_text(url), _HOST, 1)), lit(""))
    keyed_pages = pages.select(
        struct("*").dropFields(html).alias("row"),
        xxhash64(coalesce(host, whole_text(html))).alias("site"),
        col(html).alias("html"),
    )
    result_schema = f"story long, tree string, blocks {_BLOCKS_SCHEMA}"
    parsed = with_struct_fields(
        keyed_pages, map_text_chunks("html", lambda: parse_chunk, result_schema)
    )
    return parsed.drop("html").withColumn("layout", xxhash64("tree"))


def _align_layouts(parsed: DataFrame) -> DataFrame:
    """Return each site's distinct layouts, with their ``tree`` and per-node ``slots``."""

    @arrow_udf("array<long>")
    def align(trees: pa.Array, seeds: pa.Array) -> pa.Array:
        pairs = zip(trees.to_pylist(), seeds.to_pylist())
        slots = [
            wrappers.assign_slot_ids(_deserialize_nodes(tree), _deserialize_nodes(seed))
            for tree, seed in pairs
        ]
        return pa.array(slots, pa.list_(pa.int64()))

    layouts = materialize(parsed.groupBy(*_LAYOUT_KEYS, "tree").count())
    seeds = layouts.groupBy("site").agg(
        max_by("tree", struct("count", "layout")).alias("seed")
    )
    with_seed = layouts.join(prepare_lookup_table(seeds), "site")
    return with_seed.select(*_LAYOUT_KEYS, "tree", align("tree", "seed").alias("slots"))


def _compute_slot_statistics(parsed: DataFrame, layouts: DataFrame) -> DataFrame:
    """Compute ``wrappers.SlotStats`` fields and the site's story count for each slot with text."""

    def summarize_block(block: Column) -> Column:
        return struct(
            length(block["text"]).alias("n_chars"),
            xxhash64(block["text"]).alias("text"),
            *(block[name].alias(name) for name in ("node", "link_chars", "first")),
        )

    block_summaries = transform(
        F.filter("blocks", lambda block: ~block["repeat"]), summarize_block
    )
    page_summaries = parsed.select(
        *_LAYOUT_KEYS, "story", block_summaries.alias("marks")
    )
    representative_page = F.max(struct("layout", "marks")).alias("telling")
    stories = page_summaries.groupBy("site", "story").agg(representative_page)
    stories = store_table(stories.select("site", "telling.*"), "stories")
    story_counts = prepare_lookup_table(
        stories.groupBy("site").agg(count("*").alias("n_site_stories"))
    )

    aligned = stories.join(prepare_lookup_table(layouts.drop("tree")), _LAYOUT_KEYS)
    occurrences = aligned.select("site", "slots", inline("marks"))
    text_stats = occurrences.groupBy(
        "site", col("slots")[col("node")].alias("slot"), "text"
    ).agg(
        count("*").alias("n"),
        count_if("first").alias("n_first"),
        F.max("n_chars").alias("n_chars"),
        F.max("link_chars").alias("link_chars"),
    )
    is_recurring = col("n") >= greatest(
        lit(2), col("n_site_stories") * wrappers.MIN_RECURRING_SHARE
    )
    by_slot = text_stats.join(story_counts, "site").groupBy(
        "site", "slot", "n_site_stories"
    )
    return by_slot.agg(
        F.sum("n_first").alias("n_stories"),
        total(when(~is_recurring, col("n_chars"))).alias("varying_chars"),
        total(when(~is_recurring, col("link_chars"))).alias("link_chars"),
        collect_list(when(is_recurring, array("text", "n", "n_chars"))).alias(
            "recurring"
        ),
    )


def _induce_wrappers(layouts: DataFrame, statistics: DataFrame) -> DataFrame:
    @arrow_udf("array<array<long>>")
    def induce(trees: pa.Array, seen: pa.Array) -> pa.Array:
        layout_wrappers = map(
            _induce_layout_wrapper, trees.to_pylist(), seen.to_pylist()
        )
        return pa.array(layout_wrappers, pa.list_(pa.list_(pa.int64())))

    nodes = layouts.select(*_LAYOUT_KEYS, posexplode("slots").alias("node", "slot"))
    node_stats = nodes.join(prepare_lookup_table(statistics), ["site", "slot"])
    layout_stats = node_stats.groupBy(*_LAYOUT_KEYS).agg(
        collect_list(
            struct("node", "n_site_stories", *wrappers.SlotStats._fields)
        ).alias("seen")
    )
    layouts_with_stats = layouts.join(layout_stats, _LAYOUT_KEYS, "left")
    return layouts_with_stats.select(
        *_LAYOUT_KEYS, induce("tree", "seen").alias("wrapper")
    )


def _induce_layout_wrapper(
    tree: str, seen: list[dict] | None
) -> list[list[int] | None]:
    layout = _deserialize_nodes(tree)
    slot_stats = [wrappers.SlotStats()] * len(layout)
    n_site_stories = 0
    for fields in seen or ():
        node = fields.pop("node")
        n_site_stories = fields.pop("n_site_stories")
        slot_stats[node] = wrappers.SlotStats(**fields)
    return wrappers.induce_wrapper(layout, slot_stats, n_site_stories)


def _deserialize_nodes(tree: str) -> list[dom.Node]:
    return [dom.Node(*node) for node in json.loads(tree)]
