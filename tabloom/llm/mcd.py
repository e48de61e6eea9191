"""Minimum covariance determinant (MCD) estimates for groups of any size.

A concentration step, or C-step (Rousseeuw and Van Driessen, 1999), refits an estimate on the half of a group closest to
it, and is repeated until the determinant stops decreasing. Each group's rows are randomly partitioned into blocks, and
C-steps first run on each block independently. The mean of the block fits is only the initial estimate: the later
C-steps and the final reweighting aggregate over all rows of the group. No task holds more than one block of a group's
rows at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    expr,
    flatten,
    lit,
    pmod,
    posexplode_outer,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tabloom.llm.stored import store
from tabloom.llm.tasks import prepare_workers
from tabloom.operators.joins import join_lookup, estimate_size_bytes
from tabloom.sources.tables import union_all
from tabloom.workspace import materialize

BLOCK_ROWS = 1024
SUPPORT = 0.5
REWEIGHTING_LEVEL = 0.975
# Group-level C-steps stop when the log-determinant decreases by less than this.
TOLERANCE = 1e-3
# Rows are aggregated into shells (distance bins). This is the relative shell width at the previous step's cutoff.
_MIN_SHELL_WIDTH = 5e-4
_STATE_BYTES_PER_TASK = 4 << 20


class CovarianceEstimate(NamedTuple):
    center: np.ndarray
    scatter: np.ndarray

    @classmethod
    def unpack(cls, values: Sequence[float]) -> CovarianceEstimate:
        """Build an estimate from a flat array of the center followed by the rows of the scatter matrix."""
        matrix = np.reshape(values, (-1, math.isqrt(len(values))))
        return cls(matrix[0], matrix[1:])

    @property
    def packed(self) -> np.ndarray:
        return np.append(self.center, self.scatter)

    @property
    def volume(self) -> float:
        return np.linalg.slogdet(self.scatter).logabsdet

    def towards(self, other: CovarianceEstimate, weight: float) -> CovarianceEstimate:
        """Interpolate towards another estimate. Variances are interpolated geometrically to dampen extreme values."""
        cholesky = np.linalg.cholesky(self.scatter)
        ratios, eigenvectors = np.linalg.eigh(
            np.linalg.solve(cholesky, np.linalg.solve(cholesky, other.scatter).T)
        )
        scaled = cholesky @ eigenvectors * ratios ** (weight / 2)
        return CovarianceEstimate(
            self.center + weight * (other.center - self.center), scaled @ scaled.T
        )

    def squared_distances(self, points: np.ndarray) -> np.ndarray:
        offsets = points - self.center
        return np.einsum("ij,ij->i", offsets @ np.linalg.inv(self.scatter), offsets)


def chi_square_cdf(x: float, degrees: int) -> float:
    """Compute the chi-square CDF using the power series of the incomplete gamma function."""
    shape, half_x = degrees / 2, x / 2
    terms = range(int(x) + 60)
    return sum(
        math.exp((shape + n) * math.log(half_x) - half_x - math.lgamma(shape + n + 1))
        for n in terms
    )


@lru_cache(4096)
def chi_square_limit(share: float, degrees: int) -> float:
    """Compute the chi-square quantile, the inverse of :func:`chi_square_cdf`."""
    low, high = 0.0, 10.0 * degrees + 100
    while high - low > 1e-6:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if chi_square_cdf(middle, degrees) < share else (low, middle)
        )
    return high


def support_size(count: int, support: float) -> int:
    return min(int(support * count) + 1, count)


def fit_block(
    points: np.ndarray, floors: np.ndarray, support: float = SUPPORT
) -> CovarianceEstimate:
    """Compute the raw MCD estimate as the best result of running C-steps from three robust initializations.

    ``floors`` are minimum standard deviations. They keep the scatter matrix nonsingular when there are few points or
    most share a coordinate value, and have no effect in directions where the fitted scatter is larger.
    """
    count = len(points)
    subset_size = support_size(len(points), support)
    median = np.median(points, axis=0)

    def run_c_steps(distances: np.ndarray) -> CovarianceEstimate:
        best = None
        while True:
            nearest = points[np.argsort(distances, kind="stable")[:subset_size]]
            fit = _estimate_from_moments(
                _moment_matrix(nearest - median), median, subset_size / count, floors
            )
            if best and fit.volume > best.volume - 1e-9:
                return best
            best = fit
            distances = fit.squared_distances(points)

    deviations = np.abs(points - median)
    scores = deviations / np.hypot(np.median(deviations, axis=0), floors)
    classical_fit = _estimate_from_moments(
        _moment_matrix(points - median), median, 1.0, floors
    )
    initial_distances = (
        np.square(scores).sum(axis=1),
        scores.max(axis=1),
        classical_fit.squared_distances(points),
    )
    return min(map(run_c_steps, initial_distances), key=lambda fit: fit.volume)


def _moment_matrix(offsets: np.ndarray) -> np.ndarray:
    """Return the count, sums and cross-product sums of the offsets as one matrix, which is additive across batches."""
    augmented = np.column_stack([np.ones(len(offsets)), offsets])
    return augmented.T @ augmented


def _estimate_from_moments(
    moments: np.ndarray, origin: np.ndarray, share: float, floors: np.ndarray
) -> CovarianceEstimate:
    """Build a consistency-corrected estimate from the moments of the innermost ``share`` of a normal sample."""
    correction = share / chi_square_cdf(
        chi_square_limit(round(share, 3), len(origin)), len(origin) + 2
    )
    shift = moments[0, 1:] / moments[0, 0]
    products = moments[1:, 1:] / moments[0, 0]
    return CovarianceEstimate(
        origin + shift,
        _regularize_scatter(correction * (products - np.outer(shift, shift)), floors),
    )


def _regularize_scatter(scatter: np.ndarray, floors: np.ndarray) -> np.ndarray:
    """Raise the scatter to the floors only in the directions where it falls below them."""
    scale = np.outer(floors, floors)
    eigenvalues, eigenvectors = np.linalg.eigh(scatter / scale)
    return (eigenvectors * np.maximum(eigenvalues, 1)) @ eigenvectors.T * scale


def fit_groups(
    points: DataFrame,
    floors: Sequence[float],
    support: float = SUPPORT,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Fit a reweighted MCD estimate for each group of ``(group, draw, point)`` rows.

    Returns ``(group, row_count, fit)``, where ``fit`` is the packed estimate. ``draw`` is a random number that assigns
    a row to a block. Rows are deduplicated on all three input columns.
    """
    prepare_workers(points.sparkSession)
    floors = np.array(floors)
    inlier_cutoff = chi_square_limit(REWEIGHTING_LEVEL, len(floors))
    blocks = _Blocks.deal(points, len(floors), block_rows)

    def run_c_step(state: dict) -> dict:
        fit = CovarianceEstimate.unpack(state["fit"])
        subset_size = support_size(state["row_count"], support)
        moments = np.array([shell["moments"] for shell in state["shells"]]).reshape(
            -1, len(floors) + 1, len(floors) + 1
        )
        counts = moments[:, 0, 0]
        weights = np.clip((subset_size - counts.cumsum()) / counts + 1, 0, 1)
        new_fit = _estimate_from_moments(
            np.tensordot(weights, moments, 1),
            fit.center,
            subset_size / state["row_count"],
            floors,
        )
        # The shell containing the cutoff gets a fractional weight, and the next step splits it into narrower shells.
        boundary = state["shells"][np.flatnonzero(weights)[-1]]
        improved = state["volume"] - new_fit.volume > TOLERANCE
        too_coarse = (
            abs(boundary["shell"]) > 2 and boundary["edge"] > 0 and not state["stalled"]
        )
        progress = {
            "stalled": not improved,
            "settled": not (improved or too_coarse),
            "cut": boundary["edge"] or state["cut"],
        }
        return progress | {
            "fit": new_fit.packed,
            "volume": min(new_fit.volume, state["volume"]),
        }

    def reweight(state: dict) -> np.ndarray:
        inlier_moments = np.sum(
            [shell["moments"] for shell in state["shells"] if shell["shell"] <= 0],
            axis=0,
        )
        center = CovarianceEstimate.unpack(state["fit"]).center
        return _estimate_from_moments(
            inlier_moments.reshape(len(floors) + 1, -1),
            center,
            REWEIGHTING_LEVEL,
            floors,
        ).packed

    states = materialize(blocks.starts(floors, support))
    converged = []
    c_step_udf = make_row_udf(
        run_c_step,
        "fit array<double>, cut double, volume double, stalled boolean, settled boolean",
    )
    while not (active := states.filter("NOT settled")).isEmpty():
        converged.append(states.filter("settled"))
        updated = blocks.with_shells(active).withColumn("next", c_step_udf(struct("*")))
        states = materialize(updated.select("group", "row_count", "next.*"))
    raw_fits = union_all([states, *converged]).withColumn("cut", lit(inlier_cutoff))
    reweighted_fit = make_row_udf(reweight, "array<double>")(struct("fit", "shells"))
    return blocks.with_shells(raw_fits).select(
        "group", "row_count", reweighted_fit.alias("fit")
    )


def make_row_udf(
    function: Callable[[dict], object], return_type: str
) -> Callable[[Column], Column]:
    """Wrap a row function as an Arrow UDF, for matrix algebra on a DataFrame with one row per group."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(rows: pa.Array) -> pa.Array:
        return pa.array([function(row.as_py()) for row in rows], arrow_type)

    return arrow_udf(apply, return_type).asNondeterministic()


class _Blocks(NamedTuple):
    """The ``(group, block)`` rows, plus the size and task count of the per-group state table."""

    rows: DataFrame
    dimensions: int
    state_bytes: int
    tasks: int

    @classmethod
    def deal(cls, points: DataFrame, dimensions: int, block_rows: int) -> _Blocks:
        points = store(
            points.select("group", "draw", "point").distinct(), 16 * dimensions
        ).rows
        group_sizes, num_groups = store(
            points.groupBy("group").agg(F.count("*").alias("row_count"))
        )
        key_bytes = estimate_size_bytes(group_sizes)
        blocks = (
            join_lookup(
                points,
                group_sizes,
                ["group"],
                "inner",
                lookup_bytes=key_bytes,
                key_counts=group_sizes,
            )
            .groupBy("group", pmod("draw", ceil(col("row_count") / block_rows)))
            .agg(flatten(sort_array(collect_list("point"))).alias("block"))
        )
        state_bytes = key_bytes + num_groups * 8 * (dimensions + 1) ** 2
        num_tasks = max(
            math.ceil(state_bytes / _STATE_BYTES_PER_TASK),
            points.sparkSession.sparkContext.defaultParallelism,
        )
        rows = store(blocks.select("group", "block"), 8 * dimensions * block_rows).rows
        return cls(rows, dimensions, state_bytes, num_tasks)

    def starts(self, floors: np.ndarray, support: float) -> DataFrame:
        """Initialize each group's state with the mean of its block fits. Single-block groups have already converged."""

        def fit_blocks(blocks: pa.Array) -> pa.Array:
            fits = (
                fit_block(
                    block.values.to_numpy().reshape(-1, len(floors)), floors, support
                )
                for block in blocks
            )
            return pa.array(
                [estimate.packed for estimate in fits], pa.list_(pa.float64())
            )

        block_size = expr(f"size(block) DIV {self.dimensions} AS rows")
        block_fit = arrow_udf(fit_blocks, "array<double>")("block")
        agg_exprs = (
            "sum(rows * col) / sum(rows) AS mean",
            "sum(rows) AS row_count",
            "count(*) = 1 AS settled",
        )
        return (
            self.rows.select("group", block_size, posexplode_outer(block_fit))
            .groupBy("group", "pos")
            .agg(*map(expr, agg_exprs))
            .coalesce(self.tasks)
            .groupBy("group", "row_count", "settled")
            .agg(expr("sort_array(collect_list(struct(pos, mean))).mean AS fit"))
            .coalesce(self.tasks)
            .withColumn("cut", lit(chi_square_limit(support, self.dimensions)))
            .selectExpr("*", "double('inf') AS volume", "false AS stalled")
        )

    def with_shells(self, states: DataFrame) -> DataFrame:
        """Add ``shells``: the ``moments`` and outer ``edge`` of each group's rows, binned by distance from its ``fit``.

        Shell 0 ends at the squared distance ``cut``. Shells widen away from it, so a group has at most a few dozen.
        """
        fits = states.select("group", "fit", "cut")
        blocks_with_fits = join_lookup(
            self.rows, fits, ["group"], "inner", lookup_bytes=self.state_bytes
        )
        sums = ", ".join(
            f"sum(moments[{cell}])" for cell in range((self.dimensions + 1) ** 2)
        )
        shells = (
            blocks_with_fits.mapInArrow(
                _sum_shells,
                "group string, shell bigint, edge double, moments array<double>",
            )
            .groupBy("group", "shell")
            .agg(F.max("edge").alias("edge"), expr(f"array({sums}) AS moments"))
            .coalesce(self.tasks)
            .groupBy("group")
            .agg(
                sort_array(collect_list(struct("shell", "edge", "moments"))).alias(
                    "shells"
                )
            )
            .coalesce(self.tasks)
        )
        return join_lookup(
            shells, states, ["group"], "inner", lookup_bytes=self.state_bytes
        )


def _sum_shells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        shells = []
        for state, block in zip(
            batch.drop_columns("block").to_pylist(), batch["block"]
        ):
            fit = CovarianceEstimate.unpack(state["fit"])
            points = block.values.to_numpy().reshape(-1, len(fit.center))
            distances = fit.squared_distances(points)
            log_ratios = np.log(np.maximum(distances / state["cut"], 1e-9))
            shell_ids = np.ceil(
                2 * np.arcsinh(log_ratios / (2 * _MIN_SHELL_WIDTH))
            ).astype(int)
            for shell_id in np.unique(shell_ids):
                in_shell = shell_ids == shell_id
                edge = distances[in_shell].max()
                moments = _moment_matrix(points[in_shell] - fit.center).ravel()
                shells.append(
                    {
                        "group": state["group"],
                        "shell": shell_id,
                        "edge": edge,
                        "moments": moments,
                    }
                )
        yield pa.RecordBatch.from_pylist(shells)
