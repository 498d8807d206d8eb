"""Extract the main text of web pages with a site style tree (Yi, Liu and Li, 2003).

The DOM trees of a host's pages are merged: elements with the same path from the body map to the
same node. Branches whose presentation or content repeats across a site have a low entropy-based
importance and are pruned from each page as boilerplate.

The merged tree is a table with one row per node, built with ordinary aggregations, so no task has
to hold an entire host in memory. Pages are parsed once, and pruning is computed once per layout.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import fields
from functools import partial
from hashlib import blake2b
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from acrewise.llm.arrays import batch_chunks
from acrewise.llm.page_tree import CONTAINER_TAGS, Page, parse_page
from acrewise.llm.pruning import TEMPLATE_MIN_PAGES, Node, compute_content_mask
from acrewise.llm.tables import build_lookup_table, store

NOISE_THRESHOLD = 0.4

# Drop a plain paragraph inside an article if it appears on at least this fraction of a site's pages.
TEMPLATE_MIN_SHARE = 0.9

_HOST = re.compile(r"\s*(?:[\w+.-]*:?//)?(?:[^/?#@]*@)?([^/?#:\s]*)")
_CHUNK_BYTES = 2**21
_MARKUP = attrgetter(
    "tag",
    "parent",
    "name",
    "is_furniture",
    "has_headline",
    "has_subhead",
    "has_paragraphs",
)
_PARSED_SCHEMA = """
    page_id long, url string, layout long,
    blocks array<struct<element: int, feature: long, text: string>>,
    elements array<struct<
        node: long, tag: string, parent: int, name: string,
        is_furniture: boolean, has_headline: boolean, has_subhead: boolean, has_paragraphs: boolean
    >>,
    features array<struct<node: long, is_style: boolean, feature: long, size: long>>
"""


def extract_main_text(
    pages: DataFrame, threshold: float = NOISE_THRESHOLD
) -> DataFrame:
    """Extract each page's article text as newline-separated blocks in document order.

    Character references are decoded, and whitespace within a block is collapsed to one space.
    Scripts, styles, controls and hidden elements are always excluded. Branches identified by markup
    or a visible label as menus, ads, comments and so on are removed even if they vary across pages.

    Null or empty HTML and pages without an article produce an empty string. There is no limit on
    page length or depth. A page with a null URL, or the only page of its host, is evaluated on its
    own markup and text lengths. Every input row produces an output row, including null ids and
    duplicates, but identical pages of a host are counted once so that a duplicated article is not
    mistaken for a template. Empty input returns no rows.

    Args:
        pages: Rows with `page_id`, `url` and `html`.
        threshold: A branch is pruned if its importance is below this fraction of the article's.

    Returns:
        A DataFrame with `page_id`, `url` and `text`.
    """
    input_df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.col("html").cast("string"),
    )
    schema = StructType.fromDDL(_PARSED_SCHEMA)
    parsed = store(
        input_df.mapInArrow(partial(_parse_pages, to_arrow_schema(schema)), schema)
    )
    features = store(_count_features(parsed))
    style_tree = build_lookup_table(_build_style_tree(features), ["node"])
    template_blocks = build_lookup_table(
        _find_template_blocks(style_tree.attach(features, "inner")), ["node"]
    )

    layouts = parsed.select("layout", "elements").distinct()
    nodes = layouts.select("layout", F.posexplode("elements")).select(
        "layout", "pos", "col.*"
    )
    node_struct = F.struct(*(field.name for field in fields(Node))).alias("described")
    ordered_nodes = F.sort_array(F.collect_list(F.struct("pos", node_struct))).described

    @F.arrow_udf("array<boolean>")
    def compute_masks(layouts: pa.Array) -> pa.Array:
        trees = ([Node(**node) for node in layout.as_py()] for layout in layouts)
        return pa.array(
            [compute_content_mask(nodes, threshold) for nodes in trees],
            pa.list_(pa.bool_()),
        )

    nodes_by_layout = template_blocks.attach(style_tree.attach(nodes, "inner")).groupBy(
        "layout"
    )
    layout_masks = nodes_by_layout.agg(
        compute_masks(ordered_nodes).alias("kept"),
        F.flatten(F.collect_list("fixed")).alias("fixed"),
    )
    content_blocks = F.expr(
        "filter(blocks, b -> kept[b.element] AND NOT array_contains(fixed, b.feature))"
    )
    joined = build_lookup_table(layout_masks, ["layout"]).attach(parsed, "inner")
    return joined.select(
        "page_id", "url", F.array_join(content_blocks.text, "\n").alias("text")
    )


def _count_features(parsed: DataFrame) -> DataFrame:
    """Count the distinct pages containing each node feature (a style or a text block)."""
    return (
        parsed.select("features")
        .distinct()
        .select(F.inline("features"))
        .groupBy("node", "is_style", "feature")
        .agg(F.count("*").alias("n_pages"), F.sum("size").alias("size"))
    )


def _find_template_blocks(features: DataFrame) -> DataFrame:
    """Collect the boilerplate blocks of each node whose text mostly varies across pages.

    Each list holds at most about one page's worth of blocks.
    """
    n_pages = F.col("n_pages")
    is_frequent = (n_pages >= TEMPLATE_MIN_PAGES) & (
        n_pages >= TEMPLATE_MIN_SHARE * F.col("all_pages")
    )
    blocks = features.filter(
        is_frequent & ~F.col("is_style") & (F.col("content") > NOISE_THRESHOLD)
    )
    return blocks.groupBy("node").agg(F.collect_list("feature").alias("fixed"))


def _build_style_tree(features: DataFrame) -> DataFrame:
    """Aggregate features into one row per site node, with the statistics used by `Node`.

    If a feature occurs on n of a node's m pages, its base-m entropy is log n / log m.
    """
    is_style = F.col("is_style")
    n_pages = F.col("n_pages")
    size = F.col("size")
    all_pages = F.sum(F.when(is_style, n_pages))

    def compute_importance(weight: Column) -> Column:
        entropy = F.try_divide(
            F.sum(weight * F.log(n_pages)), F.sum(weight) * F.log(all_pages)
        )
        return F.round(1 - F.coalesce(entropy, F.lit(0.0)), 6)

    return features.groupBy("node").agg(
        all_pages.alias("all_pages"),
        F.count_if(is_style).alias("n_styles"),
        compute_importance(F.when(is_style, n_pages)).alias("presentation"),
        compute_importance(F.when(~is_style, size)).alias("content"),
        (F.sum(F.when(is_style, 0).otherwise(size)) / all_pages).alias("chars"),
        (F.sum(F.when(is_style, size)) / all_pages).alias("link_chars"),
    )


def _parse_pages(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pages in batch_chunks(batches, "html", _CHUNK_BYTES):
        rows = [
            {**row, **_extract_page_features(row["url"], parse_page(row["html"] or ""))}
            for row in pages.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(rows, schema)


def _extract_page_features(url: str | None, page: Page) -> dict:
    """Extract a page's blocks, nodes and features. A style's size is its node's link text length."""
    host = _HOST.match(url or "")[1].lower()
    text_hashes = [_hash(_strip_digits(block.text)) for block in page.blocks]
    children = [[] for _ in page.elements]
    for element in page.elements[1:]:
        children[element.parent].append((element.tag, element.name))

    node_ids = [_hash(host or text_hashes)]
    occurrences = Counter()
    for element in page.elements[1:]:
        path_key = (node_ids[element.parent], element.tag, element.name)
        occurrences[path_key] += element.tag in CONTAINER_TAGS
        # An unnamed container is identified only by its position within its parent's style.
        n_siblings = len(children[element.parent]) if path_key[1:] == ("div", "") else 0
        node_ids.append(_hash((*path_key, occurrences[path_key], n_siblings)))

    styles, link_chars = {}, Counter()
    for node_id, element, child_keys in zip(node_ids, page.elements, children):
        styles.setdefault(node_id, _hash(child_keys))
        link_chars[node_id] += element.link_chars
    blocks = [
        (block.element, text_hash, block.text)
        for block, text_hash in zip(page.blocks, text_hashes)
    ]
    sizes = {
        (node_ids[i], False, text_hash): len(text) for i, text_hash, text in blocks
    }
    sizes |= {
        (node_id, True, style): link_chars[node_id] for node_id, style in styles.items()
    }
    elements = [
        (node_id, *_MARKUP(element))
        for node_id, element in zip(node_ids, page.elements)
    ]
    return {
        "layout": _hash(elements),
        "blocks": blocks,
        "elements": elements,
        "features": [(*feature, size) for feature, size in sizes.items()],
    }


def _strip_digits(text: str) -> bytes:
    """Strip digits from multi-word text, since a template's dates and counts vary across pages."""
    return (
        text.encode().translate(None, b"0123456789") if " " in text else text.encode()
    )


def _hash(value: object) -> int:
    raw = value if isinstance(value, bytes) else repr(value).encode()
    return int.from_bytes(blake2b(raw, digest_size=8).digest(), signed=True)
