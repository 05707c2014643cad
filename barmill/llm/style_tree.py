"""Main content extraction from web pages using site style trees.

Based on Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining" (2003). A
host's pages are merged into one tree, where a node's importance grows with the diversity of its
presentation and content. Each node is keyed by a hash of its host and path, so merging is an
ordinary aggregation and no task has to hold a host's pages or tree.

Entropy cannot detect ads and user comments that differ on every page, or any noise on a
single-page host. Nodes that the markup identifies as boilerplate therefore get zero importance.
Text that is merely outside the marked article is weighted by its amount relative to the article.
"""

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, first, inline, length, posexplode
from xxhash import xxh3_64_intdigest

from barmill.llm.batches import map_rows, sanitize_text
from barmill.llm.page_tree import FURNITURE, NAMED, UNMARKED, PageTree
from barmill.operators.joins import join_lookup
from barmill.sources.tables import read_table
from barmill.workspace import materialize

# Weight of a node's descendants relative to its own diversity, applied once per distinct style.
ATTENUATION = 0.9

# A leaf is noise if its importance is at most this fraction of that of the page's main leaf. The
# threshold is halved for whole branches and for leaves inside an explicitly marked article.
NOISE_THRESHOLD = 0.5

_LAYOUT_SCHEMA = """
    layout long,
    nodes array<struct<node: long, parent: int, style: long, standing: int, has_headline: boolean>>
"""


def extract_main_text(
    pages: DataFrame, noise_threshold: float = NOISE_THRESHOLD
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` of ``html``, and ``n_chars`` for each page.

    Retained blocks are joined with single spaces in document order. Null or empty HTML yields an
    empty string, and malformed HTML is parsed best-effort. Pages without a host form one site.
    Duplicate pages get identical text; importance is relative, so duplicates do not cause an article
    to be dropped. Other columns are ignored. The HTML is scanned twice and never shuffled.
    """
    pages = pages.select("page_id", "url", sanitize_text("html").alias("html"))
    page_structures = map_rows(
        pages.select("url", "html"),
        _parse_page_structure,
        f"{_LAYOUT_SCHEMA}, blocks array<struct<node: long, block: long, chars: long>>",
    )
    content_masks = _select_content_nodes(materialize(page_structures), noise_threshold)
    schema = "layout long, runs array<struct<leaf: int, text: string>>"
    parsed = map_rows(
        pages,
        lambda _, url, html: _extract_text_runs(url, html),
        schema,
        ["page_id", "url"],
    )
    return (
        join_lookup(parsed, content_masks, ["layout"], "pages")
        .withColumn(
            "text", expr("array_join(filter(runs, run -> kept[run.leaf]).text, ' ')")
        )
        .select("page_id", "url", "text", length("text").cast("long").alias("n_chars"))
    )


def _select_content_nodes(
    page_structures: DataFrame, noise_threshold: float
) -> DataFrame:
    """Compute the ``kept`` node mask for each layout (one path through a site's style tree)."""
    layout_nodes = materialize(
        page_structures.groupBy("layout")
        .agg(count("*").alias("pages"), first("nodes").alias("nodes"))
        .select("layout", "pages", posexplode("nodes").alias("number", "use"))
        .select("layout", "pages", "number", "use.*")
    )
    node_stats = materialize(
        _compute_node_importance(layout_nodes, page_structures.select(inline("blocks")))
    )

    def group_by_layout(node_metrics: DataFrame, fields: str) -> DataFrame:
        # Nodes near the root appear in every layout of a host, which makes them hot keys.
        joined = join_lookup(
            layout_nodes, node_metrics, ["node"], "n_layouts", broadcast_bytes=0
        )
        nodes = expr(f"sort_array(collect_list(struct(number, parent, {fields})))")
        return joined.groupBy("layout", "pages").agg(nodes.alias("nodes"))

    # A node's composite importance is linear in its descendants', so it can be computed on each
    # page's subtree and averaged over pages. This avoids a separate pass per tree level.
    layout_scores = map_rows(
        group_by_layout(node_stats, "node, variety, n_styles"),
        lambda layout, pages, nodes: (list(_compute_composite_importance(nodes)),),
        "composites array<struct<node: long, share: double>>",
        keep=["pages"],
    )
    composite_scores = (
        layout_scores.select("pages", inline("composites"))
        .groupBy("node")
        .agg(expr("round(sum(pages * share) / sum(pages), 9) AS importance"))
        .join(node_stats.select("node", "chars", "n_layouts"), "node")
    )
    return map_rows(
        group_by_layout(composite_scores, "standing, has_headline, importance, chars"),
        lambda layout, pages, nodes: (_prune(nodes, noise_threshold),),
        "kept array<boolean>",
        keep=["layout", "pages"],
    )


def _compute_node_importance(layout_nodes: DataFrame, blocks: DataFrame) -> DataFrame:
    """Compute each node's diversity score, ``variety``, from 0 to 1.

    For a container, this is the entropy of its styles. For a leaf, it is one minus the mean entropy
    of its blocks across pages, with one page always treated as the original. Entropies use the
    node's page count as the log base.
    """
    style_stats = (
        layout_nodes.groupBy("node", "style")
        .agg(F.sum("pages").alias("n"), count("*").alias("n_layouts"))
        .groupBy("node")
        .agg(
            expr("sum(n) AS pages"),
            expr("sum(n_layouts) AS n_layouts"),
            expr("count(*) AS n_styles"),
            expr("sum(n * ln(n)) / sum(n) AS style_spread"),
        )
    )
    content_stats = (
        blocks.groupBy("node", "block")
        .agg(count("*").alias("n"), F.sum("chars").alias("chars"))
        .groupBy("node")
        .agg(
            expr("sum(chars) AS chars"),
            expr("sum(chars * ln(n)) / sum(chars) AS spread"),
        )
    )
    diversity_expr = """CASE WHEN pages = 1 THEN 1
        WHEN spread IS NULL THEN 1 - style_spread / ln(pages)
        ELSE 1 - spread / ln(pages) * (pages - 1) / pages END"""
    return style_stats.join(content_stats, "node", "left").selectExpr(
        *("node", "n_layouts", "n_styles"),
        f"{diversity_expr} AS variety",
        "coalesce(chars, 0) / pages AS chars",
    )


def _compute_composite_importance(nodes: list[dict]) -> Iterator[tuple[int, float]]:
    """Yield a weighted average of each node's diversity and its children's mean score, bottom-up."""
    scores_by_parent: list[list[float]] = [[] for _ in nodes]
    for node in reversed(nodes):
        score = node["variety"]
        child_scores = scores_by_parent[node["number"]]
        if child_scores:
            weight = ATTENUATION ** node["n_styles"]
            score = (1 - weight) * score + weight * sum(child_scores) / len(
                child_scores
            )
        if node["parent"] >= 0:
            scores_by_parent[node["parent"]].append(score)
        yield node["node"], score


def _prune(nodes: list[dict], noise_threshold: float) -> list[bool]:
    """Return a layout's keep mask, always retaining the main leaf and any headline's ancestors."""
    leaves = [node for node in nodes if node["chars"] and node["standing"] != FURNITURE]
    if not leaves:
        return [False] * len(nodes)

    def in_article(node: dict) -> bool:
        return node["standing"] > NAMED

    def score_leaf(leaf: dict) -> float:
        return (
            weights[leaf["number"]]
            * leaf["chars"]
            * (in_article(leaf) or leaf["importance"])
        )

    weights = _compute_cue_weights(leaves)
    max_rank = max(leaf["standing"] for leaf in leaves)
    main_leaf = max(leaves, key=score_leaf)
    largest_leaf = max(leaves, key=_weighted_char_count)
    protected = {
        main_leaf["number"],
        *(leaf["parent"] for leaf in leaves if leaf["has_headline"]),
    }
    for node in reversed(nodes):
        if node["number"] in protected or in_article(node):
            protected.add(node["parent"])

    keep_mask: list[bool] = []
    for node in nodes:
        threshold = (
            noise_threshold
            if node["chars"] and not in_article(node)
            else noise_threshold / 2
        )
        importance = 0 if node["standing"] == FURNITURE else node["importance"]
        importance *= weights.get(node["number"], 1)
        reference = (
            largest_leaf if node["chars"] and node["standing"] < max_rank else main_leaf
        )
        is_content = (
            node["number"] in protected
            or importance > threshold * reference["importance"]
        )
        keep_mask.append(
            is_content and (node["parent"] < 0 or keep_mask[node["parent"]])
        )
    return keep_mask


def _weighted_char_count(leaf: dict) -> float:
    return leaf["chars"] * leaf["importance"]


def _compute_cue_weights(leaves: list[dict]) -> dict[int, float]:
    """Return each leaf's importance multiplier, keyed by node index.

    The dominant markup rank (``standing``) is the lowest with more importance-weighted text than
    all higher ranks combined. Leaves at or above it get full weight, as does the article headline.
    Other leaves get their rank's fraction of the weighted text at that rank or higher.
    """
    chars_by_rank: Counter[int] = Counter()
    for leaf in leaves:
        chars_by_rank[leaf["standing"]] += _weighted_char_count(leaf)
    dominant_rank, cumulative_chars, fractions = max(chars_by_rank), 0.0, {}
    for rank, chars in sorted(chars_by_rank.items(), reverse=True):
        dominant_rank = rank if chars > cumulative_chars else dominant_rank
        cumulative_chars += chars
        fractions[rank] = chars and chars / cumulative_chars

    def get_weight(leaf: dict) -> float:
        is_title = leaf["has_headline"] and (
            leaf["standing"] > UNMARKED or dominant_rank == NAMED
        )
        return (
            1
            if is_title or leaf["standing"] >= dominant_rank
            else fractions[leaf["standing"]]
        )

    return {leaf["number"]: get_weight(leaf) for leaf in leaves}


def _parse_page_structure(url: str | None, html: str) -> tuple:
    """Return a page's layout hash, its nodes with their style tree IDs, and its distinct blocks."""
    tree = PageTree(html)
    ranks = tree.standings()
    child_labels: list[list[str]] = [[] for _ in tree.nodes]
    sibling_indices = [0]
    for node in tree.nodes[1:]:
        sibling_indices.append(len(child_labels[node.parent]))
        child_labels[node.parent].append(node.label)
    styles = [_hash("\n".join(labels)) for labels in child_labels]

    node_ids = [_hash(_extract_host(url))]
    for node, sibling_idx in zip(tree.nodes[1:], sibling_indices[1:]):
        node_ids.append(
            _hash(f"{node_ids[node.parent]} {styles[node.parent]} {sibling_idx}")
        )
    nodes = [
        (node_id, node.parent, style, rank, node.has_headline)
        for node_id, node, style, rank in zip(node_ids, tree.nodes, styles, ranks)
    ]
    blocks = [
        (node_ids[leaf], _hash(text), len(text))
        for leaf, text in dict.fromkeys(tree.blocks)
    ]
    return _hash_layout(url, tree, ranks), nodes, blocks


def _extract_text_runs(url: str | None, html: str) -> tuple:
    """Return a page's layout hash and text, merging consecutive blocks from the same leaf."""
    tree = PageTree(html)
    by_leaf = groupby(tree.blocks, itemgetter(0))
    runs = [(leaf, " ".join(text for _, text in blocks)) for leaf, blocks in by_leaf]
    return _hash_layout(url, tree, tree.standings()), runs


def _hash_layout(url: str | None, tree: PageTree, ranks: list[int]) -> int:
    structure = [(node.label, node.parent, node.has_headline) for node in tree.nodes]
    return _hash(repr((_extract_host(url), structure, ranks)))


def _extract_host(url: str | None) -> str:
    return re.match(r"(?:[^/?#]*//)?(?:[^/?#@]*@)?([^/?#:]*)", url or "")[1].lower()


def _hash(text: str) -> int:
    return xxh3_64_intdigest(text.encode()) - 2**63


def html_extraction_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
