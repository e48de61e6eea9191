"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, expr, greatest, least, posexplode

from tabloom.llm.stored import MaterializedFrame, join_narrow_lookup, store


def connected_components(pairs: DataFrame) -> MaterializedFrame:
    """Return ``(node, root)`` rows for an edge list. The root is a component's smallest node and has no row itself.

    The number of iterations is logarithmic in component size. Neighbours are aggregated with ``min`` rather than
    collected, so there is no limit on node degree.
    """
    src, dst = pairs.columns
    directed_edges = pairs.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    edges = store(directed_edges.filter("node != root").distinct())
    while not _is_star_forest(edges.rows):
        edges = store(_small_star_step(store(_large_star_step(edges))))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with an outgoing edge has degree one."""
    nodes = edges.select(posexplode(array("node", "root")))
    return (
        not nodes.groupBy("col")
        .agg(expr("min(pos) = 0 AND count(*) > 1").alias("open"))
        .filter("open")
        .count()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star_step(edges: MaterializedFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    joined = join_narrow_lookup(
        edges.rows,
        _min_neighbours(edges.rows).toDF("root", "lowest"),
        "root",
        edges.count,
    )
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star_step(edges: MaterializedFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = join_narrow_lookup(
        edges.rows, _min_neighbours(edges.rows), "node", edges.count
    )
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()
