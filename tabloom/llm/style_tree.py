"""Main-text extraction with a site style tree (Yi, Liu and Li, 2003).

The pages of a host are merged into one tree. A node's *presentation* importance is the entropy of its child layouts
across pages, and its *content* importance is one minus the entropy of its texts' distribution over pages. Boilerplate
has the same layout and text on every page, so both scores are low and its subtrees are pruned.

Entropy alone cannot detect noise that differs on every page, such as a rotating advert. The tree therefore also records
each node's typical text length, and a subtree next to the article must hold a large enough share of the text; see
``page_layout`` for the per-page rules. Duplicate articles count as one page so they are not mistaken for boilerplate.
"""

from __future__ import annotations

import json
from collections import ChainMap
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    lower,
    nullif,
    regexp_extract,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from tabloom.llm import dom
from tabloom.llm.corpus import unnest_input_columns, nest_input_columns, sanitize_text
from tabloom.llm.page_layout import (
    DOUBT_PAGES,
    MIN_ARTICLE_IMPORTANCE,
    SIZE,
    STYLE,
    StyleNode,
    Page,
    StyleTree,
)
from tabloom.llm.tasks import prepare_workers, iter_slices, make_text_udf
from tabloom.operators.joins import join_lookup
from tabloom.workspace import materialize

MIN_IMPORTANCE = 0.5
# Nodes on at least this fraction of a host's pages are joined to all of them; rarer nodes only to pages that have them.
COMMON_PAGE_SHARE = 0.001
_MERGED_BYTES = 8 << 20


def extract_host(url_col: str = "url") -> Column:
    """Extract the lowercase host from a URL column, or null if the URL has no host."""
    pattern = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
    return nullif(lower(regexp_extract(url_col, pattern, 1)), lit(""))


def site_style_trees(pages: DataFrame, use_hints: bool = True) -> DataFrame:
    """Build one style tree per host: ``(host, node, pages, styles, stock, usual_chars, presentation, content)``.

    A host's tree contains every node that appears on at least two pages. Duplicate articles count once, and
    ``use_hints`` only affects duplicate detection. ``content`` is null for a node with no text of its own. Trees are
    built by aggregating counts, so no task needs to hold all pages of a host.
    """
    prepare_workers(pages.sparkSession)
    occurrences = pages.select(
        extract_host().alias("host"), sanitize_text("html").alias("html")
    ).mapInArrow(
        partial(_emit_node_features, use_hints),
        "host string, article bigint, node bigint, feature bigint, chars bigint",
    )
    feature_counts = materialize(
        occurrences.distinct()
        .groupBy("host", "node", "feature", "chars")
        .agg(count("*").alias("seen"))
    )
    normalizer = f"ln(pages + {DOUBT_PAGES})"
    page_counts = (
        feature_counts.filter(f"chars = {STYLE}")
        .groupBy("host", "node")
        .agg(F.sum("seen").alias("pages"))
    )
    is_boilerplate = (
        f"chars > 0 AND 1 - ln(seen) / {normalizer} <= {MIN_ARTICLE_IMPORTANCE}"
    )

    def weighted_mean(value: str, weight: str, condition: str) -> Column:
        return expr(
            f"sum({weight} * {value}) FILTER (WHERE {condition}) / sum({weight}) FILTER (WHERE {condition})"
        )

    return materialize(
        join_lookup(
            feature_counts, page_counts.filter("pages > 1"), ["host", "node"], "inner"
        )
        .groupBy("host", "node", "pages")
        .agg(
            expr(f"count_if(chars = {STYLE})").alias("styles"),
            expr(f"collect_list(feature) FILTER (WHERE {is_boilerplate})").alias(
                "stock"
            ),
            F.pow(
                2, weighted_mean("(feature - 0.5D)", "seen", f"chars = {SIZE}")
            ).alias("usual_chars"),
            weighted_mean("ln(seen)", "seen", f"chars = {STYLE}").alias("sameness"),
            weighted_mean("ln(seen)", "chars * seen", "chars > 0").alias("spread"),
        )
        .withColumn("presentation", expr(f"(ln(pages) - sameness) / {normalizer}"))
        .withColumn("content", expr(f"1 - spread / {normalizer}"))
        .drop("sameness", "spread")
    )


def extract_main_text(
    pages: DataFrame,
    trees: DataFrame | None = None,
    min_importance: float = MIN_IMPORTANCE,
    use_hints: bool = True,
) -> DataFrame:
    """Add or replace the ``text`` column with each page's article blocks, one per line in document order.

    A subtree is pruned if its importance is below ``min_importance`` times that of the page's main text. By default,
    ``trees`` is built from ``pages``. If ``use_hints`` is false, tags and names marking articles and asides are ignored.
    Null or empty HTML yields an empty string, a page with no host is scored without a site tree, and ties between
    candidate bodies go to the first. All rows are preserved, and empty input yields empty output. Time and memory per
    page are linear in its length.
    """
    trees = site_style_trees(pages, use_hints) if trees is None else trees
    roots = trees.filter("node = 0").select("host", col("pages").alias("host_pages"))
    is_common = col("pages") >= COMMON_PAGE_SHARE * col("host_pages")
    nodes = join_lookup(trees, roots, ["host"]).withColumn(
        "common", coalesce(is_common, lit(False))
    )
    hosts = materialize(
        nodes.groupBy("host").agg(
            collect_list(when(col("common"), struct("node", *StyleNode._fields))).alias(
                "nodes"
            ),
            coalesce(F.max("content"), lit(0.0)).alias("best_content"),
            bool_and("common").alias("complete"),
        )
    )
    keyed_pages = nest_input_columns(
        pages, host=extract_host(), digest=unhex(sha2(sanitize_text("html"), 256))
    )
    rare_nodes = _nodes_by_page(
        keyed_pages,
        hosts.filter("NOT complete").select("host"),
        nodes.filter("NOT common"),
    )
    shared_trees = hosts.select(
        "host", to_json(struct("nodes", "best_content")).alias("tree")
    )
    joined = join_lookup(
        join_lookup(keyed_pages, rare_nodes, ["host", "digest"]), shared_trees, ["host"]
    )
    extract_udf = make_text_udf(
        pages.sparkSession, partial(_extract_batch, min_importance, use_hints), "string"
    )
    return unnest_input_columns(
        joined.withColumn(
            "text", extract_udf(sanitize_text("row.html"), "tree", "rare")
        ),
        "text",
    )


def _nodes_by_page(pages: DataFrame, hosts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``(host, digest, rare)`` with the ``nodes`` on each page of ``hosts``, so page size bounds row size."""
    node_keys_udf = make_text_udf(
        pages.sparkSession, _extract_node_keys, "array<bigint>"
    )
    node_keys = (
        join_lookup(pages, hosts, ["host"], "inner")
        .select(
            "host", "digest", node_keys_udf(sanitize_text("row.html")).alias("keys")
        )
        .select("host", "digest", explode("keys").alias("node"))
    )
    return (
        join_lookup(
            node_keys,
            nodes.select("host", "node", *StyleNode._fields),
            ["host", "node"],
            "inner",
        )
        .groupBy("host", "digest")
        .agg(to_json(collect_set(struct("node", *StyleNode._fields))).alias("rare"))
    )


def _emit_node_features(
    use_hints: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield ``(host, article, node, feature, chars)`` occurrences, deduplicated within each slice of a batch."""
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["html"], _MERGED_BYTES)
    ):
        by_host: dict[str, set] = {}
        for host, markup in zip(chunk["host"].to_pylist(), chunk["html"].to_pylist()):
            if host:
                by_host.setdefault(host, set()).update(
                    Page(markup, use_hints).sightings()
                )
        hosts = pa.array(
            [host for host, occurrences in by_host.items() for _ in occurrences],
            pa.string(),
        )
        rows = [
            occurrence for occurrences in by_host.values() for occurrence in occurrences
        ]
        values = np.array(rows, np.uint64).reshape(-1, 4).view(np.int64)
        yield pa.record_batch(
            [hosts, *values.T], names=["host", "article", "node", "feature", "chars"]
        )


def _extract_node_keys(markups: pa.Array) -> pa.Array:
    keys_per_page = (
        {element.key for element in dom.parse(markup)} for markup in markups.to_pylist()
    )
    return pa.array(
        [np.fromiter(keys, np.uint64).view(np.int64) for keys in keys_per_page],
        pa.list_(pa.int64()),
    )


def _index_nodes_by_key(nodes: list[dict]) -> dict[int, StyleNode]:
    return {node.pop("node") % 2**64: StyleNode(**node) for node in nodes}


@lru_cache(256)
def _parse_tree(tree: str | None) -> StyleTree:
    parsed = json.loads(tree or "{}")
    return StyleTree(
        _index_nodes_by_key(parsed.get("nodes", [])), parsed.get("best_content", 0.0)
    )


def _build_page_tree(shared: str | None, rare: str | None) -> StyleTree:
    tree = _parse_tree(shared)
    return (
        tree._replace(nodes=ChainMap(_index_nodes_by_key(json.loads(rare)), tree.nodes))
        if rare
        else tree
    )


def _extract_batch(
    min_importance: float,
    use_hints: bool,
    markups: pa.Array,
    shared: pa.Array,
    rare: pa.Array,
) -> pa.Array:
    trees = map(_build_page_tree, shared.to_pylist(), rare.to_pylist())
    pages = (Page(markup, use_hints) for markup in markups.to_pylist())
    return pa.array(
        [page.main_text(tree, min_importance) for page, tree in zip(pages, trees)],
        pa.string(),
    )
