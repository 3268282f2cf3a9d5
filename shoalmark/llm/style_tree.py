"""Extract the main text of web pages using a site style tree (Yi, Liu and Li, 2003).

The DOMs of a host's pages are merged by grouping regions by their path from the root, so a site's tree is a table with
one row per node and is never loaded into a single task. Entropy measures how much each node's presentation and content
vary across pages, and nodes that barely vary are treated as template. Each distinct layout is then pruned once, and
its pages are filtered to the text blocks in the remaining regions.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    least,
    length,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract,
    regexp_replace,
    sort_array,
    struct,
    transform,
    try_divide,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shoalmark.llm.html_pages import parse_page, stable_hash
from shoalmark.llm.lookups import skew_aware_join
from shoalmark.llm.style_pruning import ScoredNode, flag_article_regions
from shoalmark.llm.texts import sanitize_utf8, slice_by_bytes
from shoalmark.sources.scratch import materialize

MIN_IMPORTANCE = 0.5
# Rare nodes are scored as if they appeared, with different text, on this many additional pages.
SMOOTHING_PAGES = 3

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
_PAGE_SCHEMA = """
    layout bigint,
    nodes array<struct<
        key: bigint, parent: int, style: bigint, tag: string, is_furniture: boolean, has_title: boolean
    >>,
    blocks array<struct<place: int, text: string, link_chars: int>>
"""


def _parse_page(url_col: str, html_col: str) -> Column:
    page_type = StructType.fromDDL(_PAGE_SCHEMA)
    arrow_type = to_arrow_type(page_type)

    def parse(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for hosts, pages in batches:
            for chunk in slice_by_bytes(pages):
                sources = zip(hosts[chunk].to_pylist(), pages[chunk].to_pylist())
                parsed = [
                    parse_page(host or source, source) for host, source in sources
                ]
                yield pa.array(
                    [(stable_hash(nodes), nodes, blocks) for nodes, blocks in parsed],
                    arrow_type,
                )

    return arrow_udf(parse, page_type)(
        regexp_extract(lower(sanitize_utf8(url_col)), _HOST_PATTERN, 1),
        sanitize_utf8(html_col),
    )


def _deduplicate_pages(parsed: DataFrame) -> DataFrame:
    """Deduplicate each site's pages by layout and hashed text. Numbers are normalised, as dates and counters vary."""

    def extract_features(block: Column) -> Column:
        return struct(
            get("nodes.key", block.place).alias("key"),
            xxhash64(regexp_replace(block.text, "[0-9]+", "0")).alias("text_hash"),
            length(block.text).alias("chars"),
            block.link_chars.alias("link_chars"),
        )

    pages = parsed.select(
        "layout", transform("blocks", extract_features).alias("features")
    )
    return pages.groupBy("layout", "features").agg(count("*").alias("copies"))


def _build_style_tree(layouts: DataFrame, pages: DataFrame) -> DataFrame:
    """Return one row per node of each site, with its entropies. Several regions of a page may map to the same node."""
    page_counts = layouts.select(
        "n_pages", explode(array_distinct("nodes.key")).alias("key")
    )
    page_counts = page_counts.groupBy("key").agg(F.sum("n_pages").alias("node_pages"))
    styles = layouts.select("n_pages", inline("nodes")).groupBy("key", "style")
    styles = styles.agg(F.sum("n_pages").alias("n"), count("*").alias("n_layouts"))
    presentation = styles.groupBy("key").agg(
        F.sum("n").alias("n_regions"),
        F.sum("n_layouts").alias("n_layouts"),
        count("*").alias("n_styles"),
        (log(F.sum("n")) - F.sum(col("n") * log("n")) / F.sum("n")).alias(
            "style_entropy"
        ),
    )
    texts = pages.select(inline(array_distinct("features"))).groupBy("key", "text_hash")
    texts = texts.agg(
        count("*").alias("n"),
        F.sum("chars").alias("chars"),
        F.sum("link_chars").alias("link_chars"),
    )
    # A text spread uniformly over n pages has entropy log(n). Each distinct text counts once, weighted by its length.
    mean_length = col("chars") / col("n")
    content = texts.groupBy("key").agg(
        (F.sum(mean_length * log("n")) / F.sum(mean_length)).alias("text_entropy"),
        F.sum("chars").alias("chars"),
        (F.sum("link_chars") / F.sum("chars")).alias("link_share"),
    )
    return page_counts.join(presentation, "key").join(content, "key", "left").fillna(0)


def _select_content_regions(
    layouts: DataFrame, tree: DataFrame, min_importance: float
) -> DataFrame:
    """Return one row per ``layout``, with a boolean array ``kept`` that flags its article regions."""

    @arrow_udf("array<boolean>")
    def prune(trees: pa.Array, dominant_flags: pa.Array) -> pa.Array:
        node_lists = (
            [ScoredNode(**node) for node in scored_tree.as_py()]
            for scored_tree in trees
        )
        masks = [
            flag_article_regions(nodes, min_importance, is_dominant)
            for nodes, is_dominant in zip(node_lists, dominant_flags.to_pylist())
        ]
        return pa.array(masks, pa.list_(pa.bool_()))

    site_pages = col("regions")[0].node_pages

    def score_region(region: Column) -> Column:
        def normalise(entropy: Column, n_samples: Column) -> Column:
            return F.round(coalesce(try_divide(entropy, log(n_samples)), lit(0.0)), 9)

        return struct(
            *(
                region.node[name].alias(name)
                for name in ("parent", "tag", "is_furniture", "has_title")
            ),
            region.n_styles.alias("n_styles"),
            normalise(region.style_entropy, region.n_regions).alias("presentation"),
            (
                1
                - normalise(
                    region.text_entropy,
                    least(site_pages, region.node_pages + SMOOTHING_PAGES),
                )
            ).alias("content"),
            (region.chars / region.n_regions).alias("chars"),
            region.link_share.alias("link_share"),
            (2 * region.node_pages > site_pages).alias("is_on_most_pages"),
        )

    group_cols = ["layout", "n_pages", "n_rows"]
    regions = layouts.select(
        *group_cols, posexplode("nodes").alias("place", "node")
    ).select("*", "node.key")
    regions = skew_aware_join(regions, tree, "key", "n_layouts").groupBy(*group_cols)
    regions = regions.agg(
        sort_array(collect_list(struct("place", "node", *tree.columns))).alias(
            "regions"
        )
    )
    region_mask = prune(
        transform("regions", score_region), 2 * col("n_pages") >= site_pages
    )
    return regions.select("layout", "n_rows", region_mask.alias("kept"))


def extract_main_text(
    pages: DataFrame,
    url_col: str = "url",
    html_col: str = "html",
    min_importance: float = MIN_IMPORTANCE,
) -> DataFrame:
    """Replace ``html_col`` with a ``text`` column containing the article's blocks in page order, one per line.

    Character references are decoded, and whitespace within a block is collapsed. Pages with null or empty markup, or
    with no article, produce empty text. Malformed markup is parsed on a best-effort basis. Duplicate pages count once
    in the tree, but each still gets an output row. A page without a host is treated as its own site. Templates cannot
    be inferred for single-page sites, so extraction there relies only on markup and link density.
    """
    passthrough_cols = pages.drop(html_col, "text").columns
    row = struct(*(pages[f"`{name}`"] for name in passthrough_cols)).alias("row")
    parsed = pages.select(row, _parse_page(url_col, html_col).alias("page")).select(
        "row", "page.*"
    )
    parsed = materialize(parsed, compression="zstd")
    distinct_pages = materialize(_deduplicate_pages(parsed))
    counts = distinct_pages.groupBy("layout").agg(
        count("*").alias("n_pages"), F.sum("copies").alias("n_rows")
    )
    layouts = materialize(
        parsed.select("layout", "nodes").distinct().join(counts, "layout")
    )
    region_masks = materialize(
        _select_content_regions(
            layouts,
            materialize(_build_style_tree(layouts, distinct_pages)),
            min_importance,
        )
    )

    article_blocks = F.filter("blocks", lambda block: get("kept", block.place))
    joined = skew_aware_join(
        parsed.select("row", "layout", "blocks"), region_masks, "layout", "n_rows"
    )
    return joined.select("row.*", array_join(article_blocks.text, "\n").alias("text"))
