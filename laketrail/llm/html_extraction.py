"""Main-text extraction with site style trees.

The pages of a host are merged into one tree. A node is important if it varies across pages, either in
presentation (the entropy of its styles) or in content (one minus the entropy of its texts over the
pages). Low-importance subtrees are treated as the site template and pruned from every page (Yi, Liu
and Li, "Eliminating noisy information in web pages for data mining", 2003).

Ads and user comments vary across pages just as articles do, and no template can be inferred for a
host with one page. Elements that a page's own markup identifies as boilerplate are therefore removed too.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    lower,
    md5,
    regexp_extract,
    shiftrightunsigned,
    unhex,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from laketrail.llm.documents import make_row_udf, encode_utf8
from laketrail.llm.html_pages import PROSE_TAGS, Element, Page
from laketrail.operators.joins import Lookup, lookup_join
from laketrail.session import write_scratch_table, write_scratch_table_with_metrics

MIN_IMPORTANCE = 0.35

# The fraction of a single-style node's importance that comes from its children.
_ATTENUATION = 0.9
# Smooth the entropy by assuming this many distinct unseen pages, since two pages are too little evidence.
_UNSEEN_PAGES = 2
# A subtree with at least this fraction of a site's varying text is kept, however much boilerplate surrounds it.
_ESSENTIAL_SHARE = 0.2

_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
_PAGE_SUMMARY_SCHEMA = """struct<
    digest: bigint,
    nodes: array<bigint>,
    traits: array<struct<node: bigint, parent: bigint, is_style: boolean, trait: bigint, chars: bigint>>>"""


def extract_main_text(
    pages: DataFrame, min_importance: float = MIN_IMPORTANCE
) -> DataFrame:
    """Return ``(page_id, url, text)`` for each ``(page_id, url, html)`` row, with one content block per line.

    If a page has an article or main element, the text is taken from there. Template removal is skipped
    if it would leave a page empty, as on a host of near-duplicates. Pages are parsed twice and are
    not shuffled, provided the per-page lists of noisy nodes are small enough to broadcast.

    A null ``html`` is treated as empty, and a page with no text yields an empty string. A page without
    a host has no template. Duplicate rows are all returned, regardless of ID, but count as one page in
    the tree. Other columns are ignored, and empty input produces empty output.
    """
    summaries = write_scratch_table(_summarise_pages(pages), "page-summaries")
    noisy = Lookup.store(
        find_noisy_nodes(_merge_page_summaries(summaries), min_importance),
        ["site", "node"],
    )
    noisy_by_page = (
        noisy.join(
            summaries.select("site", "page", explode("nodes").alias("node")),
            "left_semi",
        )
        .groupBy("site", "page")
        .agg(collect_set("node").alias("noisy"))
    )

    def extract_text(
        html: bytes, site: int | None, noisy_nodes: list[int] | None
    ) -> str:
        page = Page(html.decode(), site or 0)
        return "\n".join(
            extract_main_blocks(page, _find_topmost_nodes(page, set(noisy_nodes or ())))
            or extract_main_blocks(page, ())
        )

    text = make_row_udf(extract_text, "string")("html", "site", "noisy")
    return lookup_join(
        _with_site_and_page_keys(pages), noisy_by_page, ["site", "page"]
    ).select("page_id", "url", text.alias("text"))


def build_style_trees(pages: DataFrame) -> DataFrame:
    """Return the nodes of each host's style tree with their ``presentation`` and ``content`` importance.

    ``chars`` counts the characters in a node's subtree across all pages, and ``own_chars`` those directly
    in the node. Nodes found on only one page cannot be part of a template and are dropped; all others
    are kept, regardless of host size.
    """
    return _merge_page_summaries(_summarise_pages(pages))


def _merge_page_summaries(summaries: DataFrame) -> DataFrame:
    feature_counts = (
        summaries.groupBy("site", "digest")
        .agg(F.min("traits").alias("traits"))
        .select("site", inline("traits"))
        .groupBy("site", "node", "parent", "is_style", "trait")
        .agg(count("*").alias("pages"), F.sum("chars").alias("chars"))
    )
    max_entropy = f"ln(sum(pages) FILTER (WHERE is_style) + {_UNSEEN_PAGES})"
    style_log_freq = "sum(pages * ln(pages)) FILTER (WHERE is_style) / sum(pages) FILTER (WHERE is_style)"
    text_log_freq = "sum(chars * ln(pages)) FILTER (WHERE NOT is_style) / sum(chars) FILTER (WHERE NOT is_style)"
    metrics = {
        "pages": "sum(pages) FILTER (WHERE is_style)",
        "styles": "count_if(is_style)",
        "chars": "sum(chars) FILTER (WHERE is_style)",
        "own_chars": "sum(if(is_style, 0, chars))",
        "presentation": f"round((ln(sum(pages) FILTER (WHERE is_style)) - {style_log_freq}) / {max_entropy}, 9)",
        "content": f"round(1 - nvl({text_log_freq}, 0) / {max_entropy}, 9)",
    }
    nodes = feature_counts.groupBy("site", "node", "parent").agg(
        *(expr(sql).alias(name) for name, sql in metrics.items())
    )
    return nodes.filter("pages > 1")


def find_noisy_nodes(trees: DataFrame, min_importance: float) -> DataFrame:
    """Return ``(site, node)`` for the ``build_style_trees`` nodes whose composite importance is too low.

    In each subtree, ``repeated`` counts the characters that do not vary and ``idle`` those with no
    importance. Text in nodes omitted from the tree is page-specific, so it counts towards neither.
    """
    is_branch = col("chars") > col("own_chars")
    weight = when(is_branch, F.pow(lit(_ATTENUATION), "styles")).otherwise(1.0)
    repeated_chars = col("own_chars") * (1 - col("content"))
    noise_chars = (1 - weight) * col("chars") * (
        1 - col("presentation")
    ) + weight * repeated_chars
    subtrees = _aggregate_subtrees(
        trees.withColumns(
            {"weight": weight, "repeated": repeated_chars, "idle": noise_chars}
        )
    )

    varying_chars = col("chars") - col("repeated")
    roots = subtrees.filter("node = site").select(
        "site", varying_chars.alias("site_varying")
    )
    # Round so that the result does not depend on floating-point summation order.
    unimportant = subtrees.filter(
        F.round(1 - col("idle") / col("chars"), 9) < min_importance
    )
    is_essential = F.round(varying_chars / col("site_varying"), 9) >= _ESSENTIAL_SHARE
    return (
        lookup_join(unimportant, roots, ["site"])
        .filter(~(is_essential & is_branch))
        .select("site", "node")
    )


def _aggregate_subtrees(nodes: DataFrame) -> DataFrame:
    """Roll up ``repeated`` and ``idle`` over each subtree, scaling the children's ``idle`` by the parent's ``weight``.

    Uses pointer jumping: each pass adds a node's sums to the ancestor ``above`` and then doubles the
    distance, so it takes O(log depth) passes. ``between`` is the product of the weights along that path.
    """
    nodes = nodes.withColumns({"above": col("parent"), "between": lit(1.0)})
    while True:
        nodes, active_count = write_scratch_table_with_metrics(
            nodes, "style-trees", count("above")
        )
        if not active_count:
            return nodes
        active_nodes = nodes.filter(isnotnull("above"))
        contributions = active_nodes.groupBy("site", col("above").alias("node")).agg(
            F.sum("repeated").alias("more_repeated"),
            F.sum(col("between") * col("idle")).alias("more_idle"),
        )
        next_hops = active_nodes.select(
            "site", "node", "above", col("weight") * col("between")
        )
        updates = {
            "repeated": expr("repeated + nvl(more_repeated, 0)"),
            "idle": expr("idle + weight * nvl(more_idle, 0)"),
            "above": col("next_above"),
            "between": col("between") * col("further"),
        }
        nodes = (
            lookup_join(
                nodes,
                next_hops.toDF("site", "above", "next_above", "further"),
                ["site", "above"],
            )
            .join(contributions, ["site", "node"], "left")
            .withColumns(updates)
            .select(nodes.columns)
        )


def extract_main_blocks(page: Page, noisy: Collection[int]) -> list[str]:
    """Return the block texts outside noisy subtrees and boilerplate, preferring article, then main, then the page."""
    priorities: dict[Element | None, int] = {None: 0}
    for element in page.elements:
        is_article_prose = element.in_article and (
            element.label in PROSE_TAGS or element.tag == "article"
        )
        is_pruned = (
            element.is_furniture or element.node in noisy and not is_article_prose
        )
        if element.parent in priorities and not is_pruned:
            priorities[element] = max(
                priorities[element.parent],
                {"main": 1, "article": 2}.get(element.tag, 0),
            )
    candidates = [
        (priorities[element], text)
        for element, text in page.blocks
        if element in priorities
    ]
    max_priority = max((priority for priority, _ in candidates), default=0)
    return [text for priority, text in candidates if priority == max_priority]


def _with_site_and_page_keys(pages: DataFrame) -> DataFrame:
    host = regexp_extract(lower("url"), _HOST_PATTERN, 1)
    site = when(host != "", shiftrightunsigned(xxhash64(host), 1))
    keyed_pages = pages.select(
        "page_id", "url", encode_utf8("html").alias("html"), site.alias("site")
    )
    return keyed_pages.withColumn("page", unhex(md5("html")))


def _summarise_pages(pages: DataFrame) -> DataFrame:
    summary = make_row_udf(
        lambda html, site: _summarise_page(Page(html.decode(), site)),
        _PAGE_SUMMARY_SCHEMA,
    )("html", "site")
    pages_with_host = _with_site_and_page_keys(pages).filter(isnotnull("site"))
    return pages_with_host.select("site", "page", summary.alias("summary")).select(
        "site", "page", "summary.*"
    )


def _find_topmost_nodes(page: Page, nodes: Collection[int]) -> set[int]:
    """Return the ``nodes`` on the page that have no ancestor in ``nodes``."""
    outside, topmost = {None}, set()
    for element in page.elements:
        if element.parent in outside and element.node in nodes:
            topmost.add(element.node)
        elif element.parent in outside:
            outside.add(element)
    return topmost


def _summarise_page(page: Page) -> tuple[int, list[int], list[tuple]]:
    """Return the page's deduplication hash, its non-boilerplate nodes, and each node's style and text features."""
    styles: dict[int, dict] = defaultdict(dict)
    content_elements: set[Element | None] = {None}
    for element in page.elements:
        styles[element.node] |= element.style
        if element.parent in content_elements and not element.is_furniture:
            content_elements.add(element)
    feature_chars: dict[tuple, int] = defaultdict(int)
    for element in page.elements:
        if element.chars:
            style_hash = _hash(",".join(styles[element.node]).encode())
            feature_chars[
                element.node, element.parent and element.parent.node, True, style_hash
            ] += element.chars
    for element, text in page.blocks:
        # Strip digits so that dates and counters do not make repeated text look unique.
        text_hash = _hash(text.encode().translate(None, b"0123456789"))
        feature_chars[
            element.node, element.parent and element.parent.node, False, text_hash
        ] += len(text)
    digest = _hash("\n".join(extract_main_blocks(page, ())).encode())
    nodes = sorted(
        {element.node for element in content_elements if element and element.chars}
    )
    return (
        digest,
        nodes,
        [(*feature, chars) for feature, chars in feature_chars.items()],
    )


def _hash(data: bytes) -> int:
    return xxh3_64_intdigest(data) >> 1
