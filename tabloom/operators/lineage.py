"""Lineage queries over the graph of artifacts and the executions that read and wrote them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, least, lit, replace, when

from tabloom.operators.joins import (
    BROADCAST_BYTES,
    grid_join,
    join_lookup,
    estimate_size_bytes,
)
from tabloom.sources.tables import union_all
from tabloom.workspace import materialize, materialize_iteration

INPUT_EVENT_TYPES = ("INPUT", "DECLARED_INPUT")
OUTPUT_EVENT_TYPES = ("OUTPUT", "DECLARED_OUTPUT")
# An execution whose fan-in and fan-out both exceed this is kept as a hub node to avoid an input-output cross product.
MAX_DIRECT_FANOUT = 4
HOPS_PER_PASS = 4


def list_artifacts(
    artifacts: DataFrame, type_name: str | None = None, base_dir: str = ""
) -> DataFrame:
    """List artifacts, optionally filtered by type, replacing ``base_dir`` in each URI with ``./``."""
    if type_name is not None:
        artifacts = artifacts.filter(col("type_name") == type_name)
    short_uri = replace("uri", lit(base_dir), lit("./"))
    return artifacts.select(
        col("id").alias("artifact_id"), "type_name", short_uri.alias("short_uri")
    )


def get_artifact_properties(artifacts: DataFrame) -> DataFrame:
    """Explode each artifact's ``declared`` and ``custom`` properties into one row per property."""
    return artifacts.selectExpr(
        "id",
        "stack(2, 'declared', properties, 'custom', custom_properties) AS (origin, entries)",
    ).selectExpr("id AS artifact_id", "origin", "explode(entries) AS (property, value)")


def get_parent_artifacts(events: DataFrame, artifacts: DataFrame) -> DataFrame:
    """Pair each artifact with the inputs of the executions that produced it. Both must exist in ``artifacts``.

    A grid join distributes executions with high fan-in and fan-out across tasks.
    """
    parents_df = artifacts.selectExpr(
        "id AS parent_id", "type_name AS parent_type", "uri AS parent_uri"
    )
    size_bytes = estimate_size_bytes(parents_df)
    artifact_ids_df = artifacts.select(col("id").alias("artifact_id"))
    outputs_df = join_lookup(
        _get_execution_artifacts(events, OUTPUT_EVENT_TYPES, "artifact_id"),
        artifact_ids_df,
        ["artifact_id"],
        "inner",
        lookup_bytes=size_bytes,
    )
    pairs_df = (
        grid_join(
            outputs_df,
            _get_execution_artifacts(events, INPUT_EVENT_TYPES, "parent_id"),
            ["execution_id"],
        )
        .drop("execution_id")
        .distinct()
    )
    enriched_df = join_lookup(
        pairs_df, parents_df, ["parent_id"], "inner", lookup_bytes=size_bytes
    )
    return enriched_df.select("artifact_id", "parent_id", "parent_type", "parent_uri")


def find_ancestors(events: DataFrame, targets: DataFrame) -> DataFrame:
    """Return all artifacts upstream of each target ``id`` as ``target_id``, ``artifact_id`` and minimum ``hops``."""
    event_type = col("event_type")
    reversed_type = when(
        event_type.isin(*INPUT_EVENT_TYPES), OUTPUT_EVENT_TYPES[0]
    ).when(event_type.isin(*OUTPUT_EVENT_TYPES), INPUT_EVENT_TYPES[0])
    return find_descendants(
        events.withColumn("event_type", reversed_type), targets
    ).withColumnRenamed("source_id", "target_id")


def find_descendants(events: DataFrame, sources: DataFrame) -> DataFrame:
    """Return all artifacts downstream of each source ``id`` as ``source_id``, ``artifact_id`` and minimum ``hops``.

    Uses breadth-first search with no depth limit. Each iteration advances ``HOPS_PER_PASS`` hops and materializes
    only newly visited artifacts, so the search terminates on cycles and stores no source-artifact pair twice.
    """
    edges_df = materialize_iteration(_build_edges(events))
    path_keys = ["source_id", "node"]
    hub_edges_df = materialize(edges_df.filter("is_execution"))
    expand_artifacts = _make_hop_function(edges_df.filter("NOT is_execution"))
    expand_hubs = None if hub_edges_df.isEmpty() else _make_hop_function(hub_edges_df)

    def expand_frontier(nodes_df: DataFrame) -> DataFrame:
        next_df = expand_artifacts(nodes_df)
        if expand_hubs:
            next_df = next_df.filter("NOT is_execution").union(
                expand_hubs(next_df.filter("is_execution").select(path_keys))
            )
        return next_df.select(path_keys)

    frontier_df = sources.selectExpr("id AS source_id", "id AS node")
    visited_dfs = [frontier_df.withColumn("hops", lit(0))]
    hops = 0
    while not frontier_df.isEmpty():
        level_dfs = []
        for hops in range(hops + 1, hops + HOPS_PER_PASS + 1):
            frontier_df = expand_frontier(frontier_df)
            level_dfs.append(frontier_df.withColumn("hops", lit(hops)))
        min_hops_df = (
            union_all(level_dfs).groupBy(path_keys).agg(F.min("hops").alias("hops"))
        )
        visited_dfs.append(
            materialize_iteration(
                min_hops_df.join(union_all(visited_dfs), path_keys, "left_anti")
            )
        )
        frontier_df = visited_dfs[-1].filter(col("hops") == hops).select(path_keys)
    return (
        union_all(visited_dfs)
        .filter("hops > 0")
        .selectExpr("source_id", "node AS artifact_id", "hops")
    )


def _make_hop_function(edges_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that advances (``source_id``, ``node``) rows one hop along the edges."""
    can_broadcast = estimate_size_bytes(edges_df) <= BROADCAST_BYTES
    adjacency_df = edges_df.drop("is_execution")

    def traverse_edges(nodes_df: DataFrame) -> DataFrame:
        # Both sides can be skewed: a node may be reachable from many sources and have many outgoing edges.
        joined_df = (
            nodes_df.join(broadcast(adjacency_df), "node")
            if can_broadcast
            else grid_join(nodes_df, adjacency_df, ["node"])
        )
        next_df = joined_df.selectExpr(
            "source_id", "next AS node", "next_is_execution AS is_execution"
        ).distinct()
        return next_df if can_broadcast else materialize_iteration(next_df)

    return traverse_edges


def _get_execution_artifacts(
    events: DataFrame, event_types: tuple[str, ...], name: str
) -> DataFrame:
    filtered_df = events.filter(col("event_type").isin(*event_types))
    return filtered_df.select("execution_id", col("artifact_id").alias(name)).distinct()


def _build_edges(events: DataFrame) -> DataFrame:
    """Build the input-to-output edge list, bounded by ``MAX_DIRECT_FANOUT`` times the number of events.

    Edges for one-to-many or many-to-one executions with high fan-out or fan-in are distributed across tasks.
    """
    event_type = col("event_type")
    degrees_df = events.groupBy("execution_id").agg(
        least(
            count_if(event_type.isin(*INPUT_EVENT_TYPES)),
            count_if(event_type.isin(*OUTPUT_EVENT_TYPES)),
        ).alias("fan")
    )
    hubs_df = materialize(
        degrees_df.filter(col("fan") > MAX_DIRECT_FANOUT).select("execution_id", "fan")
    )
    hub_bytes = estimate_size_bytes(hubs_df)
    inputs_df, outputs_df = (
        materialize(
            join_lookup(links_df, hubs_df, ["execution_id"], lookup_bytes=hub_bytes)
        )
        for links_df in (
            _get_execution_artifacts(events, INPUT_EVENT_TYPES, "node"),
            _get_execution_artifacts(events, OUTPUT_EVENT_TYPES, "next"),
        )
    )

    direct_edges_df = grid_join(
        inputs_df.filter("fan IS NULL"),
        outputs_df.filter("fan IS NULL").drop("fan"),
        ["execution_id"],
    )
    hub_inputs_df = inputs_df.filter("fan IS NOT NULL")
    hub_outputs_df = outputs_df.filter("fan IS NOT NULL")
    return (
        direct_edges_df.selectExpr(
            "node", "false AS is_execution", "next", "false AS next_is_execution"
        )
        .union(hub_inputs_df.selectExpr("node", "false", "execution_id", "true"))
        .union(hub_outputs_df.selectExpr("execution_id", "true", "next", "false"))
    )
