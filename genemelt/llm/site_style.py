"""Extract the main text of web pages using a site style tree (Yi, Liu and Li 2003).

The pages of a host are merged into one tree, where elements with the same path of tags and classes
map to the same node. A node whose layout and text vary across pages is important; one that never
changes is boilerplate. The tree is a table with one row per node, built by aggregation, so it
scales to hosts of any size. Its size depends on the number of templates rather than the number of
pages. It is broadcast when small enough and joined otherwise.

Ads, teasers and comments vary as much as articles do, so entropy alone would keep them. A subtree's
importance is therefore down-weighted based on its links and markup; see ``page_roles``.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from genemelt.functions.names import unused_column_name
from genemelt.llm.batches import map_texts
from genemelt.llm.columns import with_lookup_columns
from genemelt.llm.dom import Page
from genemelt.llm.page_roles import weighted_prose
from genemelt.operators.joins import Lookup, join_salted
from genemelt.sources.scratch import checkpoint

# For a node with n layouts, its text and children contribute _ATTENUATION ** n of its importance.
_ATTENUATION = 0.9
_HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(?:www\.)?(\[[^\]/]*\]|[^/?#:]*)"
)
_NODE_TYPE = pa.struct(
    {
        "node": pa.int64(),
        "parent": pa.int32(),
        "chars": pa.int32(),
        "prose": pa.float64(),
        "layout": pa.int64(),
        "blocks": pa.list_(pa.struct({"hash": pa.int64(), "chars": pa.int32()})),
    }
)
_TEXT_BLOCKS_TYPE = pa.list_(pa.struct({"element": pa.int32(), "text": pa.string()}))
_OF_PAGE = ["parent", "chars", "prose"]
_OF_SITE = ["layouts", "presentation", "content"]


def extract_main_text(pages: DataFrame, min_importance: float = 0.25) -> DataFrame:
    """Add a ``text`` column to ``url, html`` rows with the non-boilerplate blocks, one per line.

    Null or empty HTML yields an empty string. Pages without a host are grouped into one site, and
    duplicate pages count once per site. On a single-page site every node is important, so only
    markup and links affect the result. The subtree with a page's highest-scoring text is never
    treated as boilerplate, so an article is kept even if the site repeats it on many pages.
    """
    outlines = _build_page_outlines(pages)
    # A node that appears on only one page is important by definition, so the tree can omit it.
    tree = Lookup.of(
        _build_style_tree(outlines).where(F.col("pages") > 1).drop("pages")
    )
    if tree.is_small:
        return pages.withColumn(
            "text", _prune_by_broadcast(tree.stored.toArrow(), min_importance)
        )
    return _prune_by_join(pages, outlines, tree.stored, min_importance)


def extract_host(url: str | Column) -> Column:
    """Return the URL's lowercase host without a leading ``www.``, or an empty string if absent."""
    return F.regexp_extract(F.lower(F.coalesce(url, F.lit(""))), _HOST_PATTERN, 1)


def _host_and_html() -> Column:
    return F.concat(extract_host("url"), F.lit("/"), F.coalesce("html", F.lit("")))


def _page_key() -> Column:
    return F.unhex(F.md5(_host_and_html()))


def _parse_pages(hosts_and_html: pa.Array) -> Iterator[tuple[Page, list[int]]]:
    """Yield each parsed page with the style tree node ID of each of its elements.

    Siblings with the same style are distinguished by position.
    """
    for text in hosts_and_html.to_pylist():
        host, _, html = text.decode(errors="replace").partition("/")
        page = Page(html)
        node_ids = []
        path_counts = Counter()
        for element in page.elements:
            path = f"{node_ids[element.parent] if node_ids else host}/{element.style}"
            path_counts[path] += 1
            node_ids.append(_hash(f"{path}/{path_counts[path]}".encode()))
        yield page, node_ids


def _build_page_outlines(pages: DataFrame) -> DataFrame:
    """Return the style tree ``nodes`` of each distinct ``page``, with text replaced by hashes."""

    def build_outlines(texts: pa.Array) -> pa.Array:
        return pa.array(
            [list(_iter_outline_nodes(*parsed)) for parsed in _parse_pages(texts)],
            pa.list_(_NODE_TYPE),
        )

    nodes = map_texts(build_outlines, pa.list_(_NODE_TYPE), _host_and_html())
    outlines = pages.select(_page_key().alias("page"), nodes.alias("nodes"))
    return checkpoint(outlines.dropDuplicates(["page"]))


def _iter_outline_nodes(page: Page, node_ids: list[int]) -> Iterator[dict]:
    for node_id, element, prose in zip(
        node_ids, page.elements, weighted_prose(page.elements)
    ):
        chars_by_hash = Counter()
        for text in element.texts:
            chars_by_hash[_block_hash(text)] += len(text)
        yield {
            "node": node_id,
            "parent": element.parent,
            "chars": element.chars,
            "prose": prose,
            "layout": _hash("/".join(element.layout).encode()),
            "blocks": list(chars_by_hash.items()),
        }


def _block_hash(text: str) -> int:
    """Hash a text block, ignoring digits (dates, counters) unless the block is heavily numeric."""
    encoded = text.encode()
    without_digits = encoded.translate(None, b"0123456789")
    return _hash(
        without_digits if 3 * len(without_digits) > 2 * len(encoded) else encoded
    )


def _hash(data: bytes) -> int:
    return xxh3_64_intdigest(data) >> 1


def _build_style_tree(outlines: DataFrame) -> DataFrame:
    """Count ``pages`` and distinct ``layouts`` per ``node``, and compute two importance scores.

    ``presentation`` is the entropy of the node's layouts. ``content`` is one minus the
    length-weighted mean entropy of its text blocks across pages. Both use ``pages`` as the log base
    and range from 0 to 1.
    """
    layout = F.struct(
        F.col("layout").alias("hash"), F.lit(None).cast("int").alias("chars")
    )
    hash_counts = (
        outlines.select(F.inline("nodes"))
        .select("node", F.inline(F.array_append("blocks", layout)))
        .groupBy("node", "hash", F.col("chars").isNull().alias("is_layout"))
        .agg(F.count("*").alias("uses"), F.sum("chars").alias("chars"))
    )
    layout_uses = F.when(F.col("is_layout"), F.col("uses"))
    page_count = F.sum(layout_uses)

    def diversity_score(weights: Column) -> Column:
        repetition = F.try_divide(
            F.sum(weights * F.log("uses")), F.sum(weights) * F.log(page_count)
        )
        return F.round(1 - F.coalesce(repetition, F.lit(0.0)), 6)

    return hash_counts.groupBy("node").agg(
        page_count.alias("pages"),
        F.count(layout_uses).alias("layouts"),
        diversity_score(layout_uses).alias("presentation"),
        diversity_score(F.col("chars")).alias("content"),
    )


def _prune_by_broadcast(tree: pa.Table, min_importance: float) -> Column:
    """Extract the main text by broadcasting the style tree, which avoids shuffling the pages."""
    tree = tree.sort_by("node")
    # Append a sentinel row that holds the defaults for nodes missing from the tree.
    tree_node_ids = np.append(tree["node"].to_numpy(), -1)
    site_metrics = {name: np.append(tree[name].to_numpy(), 1) for name in _OF_SITE}

    def prune_page(page: Page, node_ids: list[int]) -> str:
        row_indices = np.searchsorted(tree_node_ids[:-1], node_ids)
        row_indices[tree_node_ids[row_indices] != node_ids] = -1
        noise_mask = _flag_noisy_elements(
            min_importance,
            parent=[element.parent for element in page.elements],
            chars=[element.chars for element in page.elements],
            prose=weighted_prose(page.elements),
            **{
                name: values[row_indices].tolist()
                for name, values in site_metrics.items()
            },
        )
        return "\n".join(
            text for element, text in page.blocks if not noise_mask[element]
        )

    def prune_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [prune_page(*parsed) for parsed in _parse_pages(texts)], pa.string()
        )

    return map_texts(prune_batch, pa.string(), _host_and_html())


def _prune_by_join(
    pages: DataFrame, outlines: DataFrame, tree: DataFrame, min_importance: float
) -> DataFrame:
    """Extract the main text by joining a tree of any size, shuffling page text at most once."""
    exploded = outlines.select("page", F.posexplode("nodes").alias("number", "own"))
    nodes = exploded.select("page", "number", "own.*").drop("layout", "blocks")
    noise_masks = (
        join_salted(nodes, tree, ["node"], "left")
        .fillna(1, _OF_SITE)
        .groupBy("page")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("number", *_OF_PAGE, *_OF_SITE))
            ).alias("nodes")
        )
        .mapInArrow(
            lambda batches: _compute_noise_masks(batches, min_importance),
            "key binary, value binary",
        )
    )
    # Extract the text blocks first so that a large join does not shuffle the markup.
    blocks_col = unused_column_name(pages.columns, "blocks")
    parsed = pages.withColumn(
        blocks_col, map_texts(_extract_text_blocks, _TEXT_BLOCKS_TYPE, "html")
    )

    def apply_noise_mask(mask: Column) -> dict[str, Column]:
        content_blocks = F.filter(
            blocks_col, lambda b: F.substring(mask, b["element"] + 1, 1) == F.lit(b"\0")
        )
        return {"text": F.array_join(content_blocks["text"], "\n")}

    return with_lookup_columns(parsed, _page_key(), noise_masks, apply_noise_mask).drop(
        blocks_col
    )


def _compute_noise_masks(
    batches: Iterator[pa.RecordBatch], min_importance: float
) -> Iterator[pa.RecordBatch]:
    """Compute a mask per page with one byte per element, nonzero if its text should be dropped."""
    for batch in batches:
        nodes, masks = batch["nodes"].values, []
        metrics = {name: nodes.field(name).to_numpy() for name in _OF_PAGE + _OF_SITE}
        for start, stop in pairwise(batch["nodes"].offsets.to_pylist()):
            page_metrics = {
                name: values[start:stop].tolist() for name, values in metrics.items()
            }
            masks.append(bytes(_flag_noisy_elements(min_importance, **page_metrics)))
        yield pa.record_batch(
            {"key": batch["page"], "value": pa.array(masks, pa.binary())}
        )


def _flag_noisy_elements(
    min_importance: float,
    parent: list[int],
    chars: list[int],
    prose: list[float],
    layouts: list[int],
    presentation: list[float],
    content: list[float],
) -> list[bool]:
    """Flag the elements whose own text and whose subtree both fall below ``min_importance``.

    A subtree's composite importance is a weighted average of the importance of its layout and that
    of its text and children. Each *score* is an importance multiplied by a character count.
    """
    scores = [
        prose_chars * importance for prose_chars, importance in zip(prose, content)
    ]
    candidates = [
        i
        for i, char_count in enumerate(chars)
        if prose[i] > min_importance * char_count
    ]
    best_idx = max(candidates, key=lambda i: (scores[i], prose[i]), default=0)
    # Descendants of the top-scoring element can be boilerplate only if they vary less than it does.
    best_subtree = set()
    for i in range(best_idx, len(parent)):
        if i == best_idx or parent[i] in best_subtree:
            best_subtree.add(i)
            scores[i] = (
                prose[i]
                if content[i] >= content[best_idx]
                else scores[i] / content[best_idx]
            )

    noise_mask = [
        score < min_importance * char_count for score, char_count in zip(scores, chars)
    ]
    subtree_chars = list(chars)
    subtree_prose = list(prose)
    subtree_scores = list(scores)
    for i in reversed(range(len(parent))):
        content_weight = _ATTENUATION ** layouts[i]
        composite = (1 - content_weight) * presentation[i] * subtree_prose[
            i
        ] + content_weight * subtree_scores[i]
        noise_mask[i] &= composite < min_importance * subtree_chars[i]
        if i:
            subtree_chars[parent[i]] += subtree_chars[i]
            subtree_prose[parent[i]] += subtree_prose[i]
            subtree_scores[parent[i]] += composite
    return noise_mask


def _extract_text_blocks(pages: pa.Array) -> pa.Array:
    blocks = [Page(html.decode(errors="replace")).blocks for html in pages.to_pylist()]
    return pa.array(blocks, _TEXT_BLOCKS_TYPE)
