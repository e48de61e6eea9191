import random

import pytest
from pyspark.sql.functions import spark_partition_id

from tabloom.operators import joins, lineage
from tabloom.operators.lineage import (
    find_ancestors,
    find_descendants,
    get_parent_artifacts,
)
from tabloom.session import scoped_settings

EVENTS_SCHEMA = "artifact_id bigint, execution_id bigint, event_type string"


def make_events(executions):
    return [
        (artifact_id, execution_id, event_type)
        for execution_id, (inputs, outputs) in enumerate(executions)
        for event_type, artifact_ids in (
            ("DECLARED_INPUT", inputs),
            ("OUTPUT", outputs),
            ("PENDING_OUTPUT", [999]),
        )
        for artifact_id in artifact_ids
    ]


@pytest.mark.parametrize("broadcast_bytes", [lineage.BROADCAST_BYTES, 0])
def test_descendants_match_bfs_with_cycles_and_high_fan_out(
    frame, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lineage, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(5)
    executions = [([step], [step + 1]) for step in range(100, 111)] + [([111], [100])]
    executions += [
        (rng.sample(range(60), 2), rng.sample(range(60), 1)) for _ in range(40)
    ]
    executions += [
        (rng.sample(range(60), 9), rng.sample(range(60), 9)) for _ in range(2)
    ]
    sources = [0, 1, 2, 3, 100]
    expected = set()
    for source in sources:
        visited, frontier, hops = {source}, {source}, 0
        while frontier:
            hops += 1
            frontier = {
                child
                for inputs, outputs in executions
                if frontier & set(inputs)
                for child in outputs
            } - visited
            visited |= frontier
            expected |= {(source, artifact_id, hops) for artifact_id in frontier}
    descendants_df = find_descendants(
        frame(EVENTS_SCHEMA, make_events(executions) * 2),
        frame("id bigint", zip(sources)),
    )
    assert sorted(map(tuple, descendants_df.collect())) == sorted(expected)


def test_plan_size_estimates_stay_bounded_across_hops_with_hot_keys(frame, monkeypatch):
    def grid_join_with_size_check(frontier_df, edges_df, keys):
        assert (
            int(
                frontier_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
            ).bit_length()
            < 256
        )
        return joins.grid_join(frontier_df, edges_df, keys)

    monkeypatch.setattr(lineage, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lineage, "grid_join", grid_join_with_size_check)
    monkeypatch.setattr(joins, "TILE_ROWS", 1)
    events_df = frame(
        EVENTS_SCHEMA,
        make_events([([step], [step + 1, step + 101]) for step in range(3)]),
    )
    descendants_df = find_descendants(events_df, frame("id bigint", [(0,)]))
    assert sorted(descendants_df.collect()) == [
        (0, offset + hops, hops) for offset in (0, 100) for hops in (1, 2, 3)
    ]


def test_parent_artifacts_include_only_direct_edges_between_existing_artifacts(frame):
    events_df = frame(
        EVENTS_SCHEMA, make_events([([1, 8], [2, 9]), ([2], [3]), ([2, 3], [3])])
    )
    artifacts_df = frame(
        "id bigint, type_name string, uri string",
        [(artifact_id, "Model", None) for artifact_id in (1, 2, 3)],
    )
    assert sorted(
        row[:2] for row in get_parent_artifacts(events_df, artifacts_df).collect()
    ) == [(2, 1), (3, 2), (3, 3)]


def test_parent_child_pairs_are_deduplicated_for_high_fan_out_executions(
    frame, monkeypatch
):
    monkeypatch.setattr(joins, "TILE_ROWS", 8)
    executions = [(range(60), range(50, 120)), (range(5), range(100, 130))]
    artifacts_df = frame(
        "id bigint, type_name string, uri string",
        [(artifact_id, "Model", None) for artifact_id in range(1, 125)],
    )
    expected = {
        (child, parent)
        for inputs, outputs in executions
        for child in outputs
        for parent in inputs
        if parent > 0 and child < 125
    }
    parents_df = get_parent_artifacts(
        frame(EVENTS_SCHEMA, make_events(executions)), artifacts_df
    )
    assert sorted(row[:2] for row in parents_df.collect()) == sorted(expected)


def test_one_to_many_execution_edges_are_spread_across_partitions(
    spark, frame, many_partitions
):
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        edges_df = lineage._build_edges(
            frame(EVENTS_SCHEMA, make_events([([0], range(1, 30_001))]))
        )
        partition_sizes = [
            row["count"]
            for row in edges_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 10_000


def test_find_ancestors_traverses_upstream(frame):
    events_df = frame(
        EVENTS_SCHEMA, make_events([([1], [2]), ([2, 5], [3]), ([3], [4])])
    )
    ancestors_df = find_ancestors(events_df, frame("id bigint", [(3,)]))
    assert sorted(map(tuple, ancestors_df.collect())) == [
        (3, 1, 2),
        (3, 2, 1),
        (3, 5, 1),
    ]
