"""K-nearest neighbours as a spatial join, so that only nearby rows are compared.

1. Drop duplicates of a point beyond the first ``k``, since they can never be among the nearest.
2. Partition the space into cells of similar size and shuffle points by cell.
3. Search each query's own cell to get an upper bound on the distance to its neighbours.
4. Where that radius crosses a cell boundary, also search the overlapping cells and merge the results.

Cell boundaries are estimated from a sample, which affects task skew but never the result of an exact search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tabloom.functions.hashing import DEFAULT_SEED
from tabloom.functions.sql import integer_array, quote
from tabloom.ml import space
from tabloom.ml.features import Features
from tabloom.ml.predictors import get_model_class_path
from tabloom.ml.vocabulary import get_code_column_name
from tabloom.operators.ordering import top_n_per_group
from tabloom.sources import files
from tabloom.sources.tables import replace_table
from tabloom.workspace import materialize

# Serialize the geometry module with task closures so executors do not need this package installed.
cloudpickle.register_pickle_by_value(space)

POINTS_PER_CELL = 50_000
MAX_POINTS_PER_TASK = 2_000_000
SAMPLE_POINTS_PER_CELL = 50
MAX_SAMPLE_POINTS = 1_000_000
# Each task first indexes its cell's points, so it needs enough queries to amortize that cost.
MIN_QUERIES_PER_TASK = 1_000
MAX_QUERIES_PER_TASK = 200_000
# Distinct one-hot vectors differ in two positions. Codes are spaced widely enough to always reach this distance cap.
CATEGORY_DISTANCE = 2.0
CODE_SPACING = 4


@dataclass(frozen=True)
class NeighbourClassifier:
    """Predicts the most frequent label among the ``k`` nearest training rows, breaking ties by smallest label.

    With ``reach=1`` the search is exact: squared distances are compared to nine decimal places, with ties broken
    by lowest id. A smaller ``reach`` searches another cell only if its boundary is within that fraction of
    the radius, which skips most of the work in high dimensions with little loss of recall.
    """

    features: Features
    points: DataFrame
    k: int = 5
    reach: float = 1.0

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        features: Features,
        key: str,
        label: str,
        k: int = 5,
        reach: float = 1.0,
    ) -> NeighbourClassifier:
        points_df = _add_point_column(train, features).selectExpr(
            f"{quote(key)} AS id", f"{quote(label)} AS label", "point"
        )
        # Sorting by hash first avoids nearly all comparisons of full point arrays.
        capped_df = top_n_per_group(
            points_df.withColumn("_hash", xxhash64("point")),
            ["_hash", "point"],
            ["id"],
            k,
        )
        return cls(features, materialize(capped_df.drop("_hash")), k, reach)

    def predict(self, df: DataFrame) -> DataFrame:
        return self.predict_with_neighbours(df).drop("neighbours")

    def predict_with_neighbours(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, ``probability`` (vote share) and ``neighbours``: (id, label, distance), nearest first."""
        numeric_count = len(self.features.scalers.outputs)
        distance_caps = [math.inf] * numeric_count + [CATEGORY_DISTANCE] * len(
            self.features.categories
        )
        neighbours_df = find_nearest_neighbours(
            self.points,
            _add_point_column(df, self.features),
            distance_caps,
            self.k,
            self.reach,
        )
        votes_sql = "size(filter(neighbours, other -> other.label = one.label))"
        # An unseen category is all zeros when one-hot encoded, so it differs from a known one in one position, not two.
        unseen_count_sql = "size(filter(point, code -> isnan(code)))"
        return neighbours_df.selectExpr(
            "*",
            f"array_min(transform(neighbours, one -> struct(-{votes_sql} AS votes, one.label))) AS _winner",
        ).selectExpr(
            *map(quote, df.columns),
            "_winner.label AS prediction",
            "-_winner.votes / size(neighbours) AS probability",
            f"transform(neighbours, one -> struct(one.id, one.label, sqrt(one.squared - {unseen_count_sql}) AS distance))"
            " AS neighbours",
        )

    def save(self, path: str) -> None:
        self.features.save(f"{path}/features")
        replace_table(self.points, f"{path}/points")
        metadata = {
            "kind": get_model_class_path(self),
            "k": self.k,
            "reach": self.reach,
            "schema": self.points.schema.toDDL(),
        }
        files.write_document(self.points.sparkSession, f"{path}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NeighbourClassifier:
        metadata = files.read_json(spark, f"{path}/model.json")
        points_df = spark.read.schema(metadata["schema"]).parquet(f"{path}/points")
        return cls(
            Features.load(spark, f"{path}/features"),
            points_df,
            metadata["k"],
            metadata["reach"],
        )


def _add_point_column(df: DataFrame, features: Features) -> DataFrame:
    """Add ``point``: scaled numeric features followed by category codes, with NaN for unseen categories."""
    code_exprs = (
        f"coalesce({quote(get_code_column_name(name))} * {CODE_SPACING}, double('NaN'))"
        for name in features.categories
    )
    point_sql = f"array({', '.join([*map(quote, features.scalers.outputs), *code_exprs])}) AS point"
    return features.transform(df).selectExpr(*map(quote, df.columns), point_sql)


def find_nearest_neighbours(
    points_df: DataFrame,
    queries_df: DataFrame,
    distance_caps: Sequence[float],
    k: int,
    reach: float = 1.0,
) -> DataFrame:
    """Add ``neighbours`` to each query: the (id, label, squared distance) of its ``k`` nearest points."""
    grid = _SpatialGrid.cover(points_df, np.array(distance_caps), k)
    points_df = grid.place(points_df, "id")
    indexed_df = queries_df.withColumns(
        {"_query": monotonically_increasing_id(), "_limit": lit(math.inf)}
    )
    first_pass_df = _search_blocks(
        points_df,
        materialize(grid.place(indexed_df, "_query")),
        distance_caps,
        k,
        reach,
    )
    if grid.is_single_block:
        return first_pass_df.select(*map(quote, queries_df.columns), "neighbours")

    first_pass_df = materialize(first_pass_df)
    radius_sql = f"coalesce(get(neighbours, {k - 1}).squared, double('inf')) AS _limit"
    routed_df = materialize(
        grid.further_blocks(
            first_pass_df.selectExpr("_query", "point", radius_sql, "_block"), reach
        )
    )
    second_pass_df = (
        _search_blocks(points_df, routed_df, distance_caps, k, reach)
        .select("_query", inline("neighbours"))
        .withColumn("_rounded", F.round("squared", space.DISTANCE_DECIMALS))
    )
    top_k_df = (
        top_n_per_group(second_pass_df, ["_query"], ["_rounded", "id"], k)
        .groupBy("_query")
        .agg(collect_list(struct("id", "label", "squared")).alias("_further"))
    )
    sort_key_sql = f"one -> struct(round(one.squared, {space.DISTANCE_DECIMALS}), one)"
    merged_sql = f"slice(array_sort(transform(concat(neighbours, _further), {sort_key_sql})), 1, {k}).one"
    return first_pass_df.join(top_k_df, "_query", "left").selectExpr(
        *map(quote, queries_df.columns),
        f"nvl2(_further, {merged_sql}, neighbours) AS neighbours",
    )


@dataclass(frozen=True)
class _SpatialGrid:
    """Partitions space into cells, and shards each cell if the capped sample cannot make them small enough."""

    tree: space.KDTree
    shards: int

    @classmethod
    def cover(
        cls, points_df: DataFrame, distance_caps: np.ndarray, k: int
    ) -> _SpatialGrid:
        point_count = max(points_df.count(), 1)
        cell_count = math.ceil(point_count / POINTS_PER_CELL)
        sample = np.empty((0, len(distance_caps)))
        if cell_count > 1:
            sample_size = min(cell_count * SAMPLE_POINTS_PER_CELL, MAX_SAMPLE_POINTS)
            sample_df = points_df.filter(
                pmod(xxhash64(lit(DEFAULT_SEED), "id"), lit(point_count)) < sample_size
            )
            sample = space.matrix(
                sample_df.select("point").limit(2 * sample_size).toArrow()["point"],
                len(distance_caps),
            )
        tree = space.KDTree(sample, distance_caps, SAMPLE_POINTS_PER_CELL, k)
        shard_count = math.ceil(point_count / (tree.leaf_count * MAX_POINTS_PER_TASK))
        return cls(tree, shard_count)

    @property
    def is_single_block(self) -> bool:
        return self.tree.leaf_count * self.shards == 1

    def place(self, df: DataFrame, key: str) -> DataFrame:
        """Add ``_block``, an ID combining the cell that contains ``point`` and the shard that ``key`` hashes to."""
        if self.is_single_block:
            return df.withColumn("_block", lit(0).cast("bigint"))
        tree = self.tree

        @arrow_udf("bigint")
        def find_cell(point: pa.Array) -> pa.Array:
            return pa.array(tree.home(space.matrix(point, len(tree.caps))))

        return df.withColumn(
            "_block",
            find_cell("point") * self.shards + pmod(xxhash64(key), self.shards),
        )

    def further_blocks(self, queries_df: DataFrame, reach: float) -> DataFrame:
        """Replicate each query to every block within its ``_limit``, excluding the block already searched."""
        tree, shard_count = self.tree, self.shards

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                query_points = space.matrix(batch["point"], len(tree.caps))
                indices, cells = tree.within(
                    query_points, batch["_limit"].to_numpy() * reach**2
                )
                for shard in range(shard_count):
                    blocks = cells * shard_count + shard
                    is_new = blocks != batch["_block"].to_numpy()[indices]
                    yield batch.drop_columns("_block").take(
                        indices[is_new]
                    ).append_column("_block", pa.array(blocks[is_new]))

        return queries_df.mapInArrow(route_queries, queries_df.schema.toNullable())


def _search_blocks(
    points_df: DataFrame,
    queries_df: DataFrame,
    distance_caps: Sequence[float],
    k: int,
    reach: float,
) -> DataFrame:
    """Find each query's neighbours within its ``_block``. Blocks with many queries are replicated across tasks."""
    spark = queries_df.sparkSession
    query_counts = dict(queries_df.groupBy("_block").count().collect())
    queries_per_core = (
        sum(query_counts.values()) / spark.sparkContext.defaultParallelism
    )
    queries_per_task = min(
        max(queries_per_core, MIN_QUERIES_PER_TASK), MAX_QUERIES_PER_TASK
    )
    # Block b is assigned the task IDs in the half-open range [task_offsets[b], task_offsets[b + 1]).
    task_counts = (
        math.ceil(query_counts.get(block, 0) / queries_per_task)
        for block in range(max(query_counts, default=0) + 1)
    )
    task_offsets = list(accumulate(task_counts, initial=0))
    start, end = (
        get(integer_array(task_offsets), (col("_block") + offset).cast("int"))
        for offset in (0, 1)
    )

    def group_by_task(df: DataFrame, task_id: Column) -> GroupedData:
        # The search is CPU-bound, so assign partitions explicitly to keep them from being coalesced by data size.
        assigned_df = df.withColumn("_task", task_id).withColumn(
            "_task", col("_task").cast("int")
        )
        return assigned_df.repartitionById(max(task_offsets[-1], 1), "_task").groupBy(
            "_task"
        )

    def search_block(queries: pa.Table, points: pa.Table) -> pa.Table:
        points = points.sort_by("id")
        index = space.PointIndex(
            space.matrix(points["point"], len(distance_caps)),
            np.array(distance_caps),
            k,
        )
        query_points = space.matrix(queries["point"], len(distance_caps))
        query_indices, point_indices, squared_distances = index.nearest(
            query_points, queries["_limit"].to_numpy(), reach
        )
        fields = [
            points[name].combine_chunks().take(point_indices)
            for name in ("id", "label")
        ] + [pa.array(squared_distances)]
        offsets = np.searchsorted(
            query_indices, np.arange(len(query_points) + 1)
        ).astype(np.int32)
        neighbours = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, ["id", "label", "squared"])
        )
        return queries.drop_columns("_task").append_column("neighbours", neighbours)

    dtypes = dict(points_df.dtypes)
    neighbour_type = (
        f"struct<id:{dtypes['id']}, label:{dtypes['label']}, squared:double>"
    )
    grouped_queries = group_by_task(
        queries_df, start + pmod(F.hash("_query"), end - start)
    )
    grouped_points = group_by_task(
        points_df, explode(when(start < end, sequence(start, end - 1)))
    )
    schema = (
        f"{queries_df.schema.toNullable().toDDL()}, neighbours array<{neighbour_type}>"
    )
    return grouped_queries.cogroup(grouped_points).applyInArrow(search_block, schema)
