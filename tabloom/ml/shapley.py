"""Exact Shapley values of tree ensembles, weighted by node counts (Lundberg et al., 2020).

Shapley values are additive over leaves, and a leaf's contribution to a player depends only on which split
conditions on its path a row satisfies. Contributions are therefore precomputed per bitmask of split outcomes,
and Spark explains a row by looking up its bitmasks in constant arrays, with no shuffle or per-row Python.

This suits small models. Larger ones are delegated to ``explain`` and ``importance``; see ``leaves`` for the formula.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from tabloom.functions.sql import literal, literals, quote, sum_sql
from tabloom.ml.explain import TreeNodeTable, explain
from tabloom.ml.importance import compute_player_importance
from tabloom.ml.leaves import compute_quadrature
from tabloom.ml.trees import SplitCondition, PathStep, TreeEnsemble
from tabloom.operators.ordering import head
from tabloom.sources.tables import create_local_df

# A lookup array doubles in size with every split, so longer paths are evaluated by formula instead.
MAX_TABULATED_DEPTH = 8
# Up to this size a model is explained faster by column expressions than by the array kernel. The values are the same.
MAX_COMPILED_NODES = 1_000
_IMPORTANCE_SCHEMA = "feature string, display_name string, importance double"


class Player(NamedTuple):
    """A Shapley player: a numeric column, or one value of a categorical column, that the model splits on."""

    column: str
    category: str | None = None

    @classmethod
    def of(cls, condition: SplitCondition) -> Player:
        return cls(condition.feature, condition.category)

    @property
    def name(self) -> str:
        return (
            f"num__{self.column}"
            if self.category is None
            else f"cat__{self.column}__{self.category}"
        )


def expected_value(model: TreeEnsemble) -> float:
    """Return the baseline prediction, when no feature values are known."""
    return model.base_value + sum(
        value * math.prod(step.share for step in path) for value, path in model.leaves()
    )


def compute_tree_shap(
    df: DataFrame, model: TreeEnsemble | TreeNodeTable, columns: Sequence[str]
) -> DataFrame:
    """Add ``expected_value``, ``prediction`` and ``shap_<column>``, the sum over each column's players."""
    if isinstance(model, TreeNodeTable):
        return explain(df, model, columns)
    if _is_large_model(model):
        return explain(df, TreeNodeTable.of_ensemble(df.sparkSession, model), columns)
    shap_exprs = _build_shapley_sql(model, lambda player: player.column)
    return df.selectExpr(
        "*",
        f"{literal(expected_value(model))} AS expected_value",
        f"{model.sql} AS prediction",
        *(
            f"{shap_exprs.get(name, '0D')} AS {quote(f'shap_{name}')}"
            for name in columns
        ),
    )


def compute_feature_importance(
    df: DataFrame,
    model: TreeEnsemble | TreeNodeTable,
    k: int = 15,
    labels: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the top ``k`` players by mean absolute Shapley value, labelled by :func:`get_display_name`."""
    if isinstance(model, TreeEnsemble) and _is_large_model(model):
        model = TreeNodeTable.of_ensemble(df.sparkSession, model)
    if isinstance(model, TreeNodeTable):
        importance_df = _get_top_players_by_kernel(df, model, k, labels or {})
    elif shap_exprs := _build_shapley_sql(model, lambda player: player):
        structs_sql = ", ".join(
            f"struct({literal(player.name)} AS feature, avg(abs({shap_expr})) AS importance,"
            f" {literal(get_display_name(player, labels or {}))} AS display_name)"
            for player, shap_expr in shap_exprs.items()
        )
        importance_df = df.selectExpr(f"array({structs_sql}) AS players").selectExpr(
            "inline(players)"
        )
    else:
        importance_df = create_local_df(df.sparkSession, [], _IMPORTANCE_SCHEMA)
    ranked_df = head(importance_df, k, [desc("importance"), "feature"], position="rank")
    return ranked_df.select("feature", "rank", "display_name", "importance")


def get_display_name(player: Player, labels: Mapping[str, str]) -> str:
    """Return the first label whose key occurs in the player's name, or else its title-cased column and any category."""
    label = next(
        (label for substring, label in labels.items() if substring in player.name), None
    )
    if label is not None:
        return label
    if player.category is None:
        return player.column.replace("_", " ").title()
    return f"{player.column.title()}: {player.category}"


def _is_large_model(model: TreeEnsemble) -> bool:
    return any(islice(model.rows(), MAX_COMPILED_NODES, None))


def _get_top_players_by_kernel(
    df: DataFrame, model: TreeNodeTable, k: int, labels: Mapping[str, str]
) -> DataFrame:
    """Return the ``k`` most important players. Only these are collected to the driver, to add display names."""
    name_sql = "nvl2(category, concat('cat__', column, '__', category), concat('num__', column))"
    top_rows = (
        compute_player_importance(df, model)
        .orderBy(desc("importance"), expr(name_sql))
        .take(k)
    )
    players = (
        (Player(column, category), importance)
        for column, category, importance in top_rows
    )
    rows = [
        (player.name, get_display_name(player, labels), importance)
        for player, importance in players
    ]
    return create_local_df(df.sparkSession, rows, _IMPORTANCE_SCHEMA)


def _build_shapley_sql(model: TreeEnsemble, group: Callable[[Player], object]) -> dict:
    """Build a SQL expression for the summed Shapley values of each group of players."""
    lookup_tables = defaultdict(float)
    terms = defaultdict(list)
    for leaf_value, path in model.leaves():
        if len(path) <= MAX_TABULATED_DEPTH:
            for player, contributions in _build_contribution_tables(path).items():
                lookup_tables[
                    group(player), tuple(step.condition for step in path)
                ] += (leaf_value * contributions)
        else:
            for player, contribution_sql in _build_contribution_exprs(path).items():
                terms[group(player)].append(
                    f"{literal(leaf_value)} * {contribution_sql}"
                )
    for (group_key, conditions), table in lookup_tables.items():
        bitmask_sql = " | ".join(
            f"if({condition.sql}, {1 << bit}, 0)"
            for bit, condition in enumerate(conditions)
        )
        terms[group_key].append(
            f"get(array({literals(table.tolist())}), {bitmask_sql})"
        )
    return {group_key: sum_sql(group_terms) for group_key, group_terms in terms.items()}


def _build_contribution_tables(path: Sequence[PathStep]) -> dict[Player, np.ndarray]:
    """Compute each player's contribution per unit of leaf value, for every bitmask of the path's split outcomes."""
    bitmasks = np.arange(1 << len(path))
    on_path = defaultdict(lambda: np.ones(len(bitmasks)))
    for bit, step in enumerate(path):
        on_path[Player.of(step.condition)] *= (bitmasks >> bit & 1) == step.passed
    covers = _get_cover_fractions(path)
    return {
        player: (on_path[player] - covers[player])
        * sum(
            weight
            * math.prod(
                t * on_path[other] + (1 - t) * covers[other]
                for other in covers
                if other != player
            )
            for t, weight in compute_quadrature(len(covers))
        )
        for player in covers
    }


def _build_contribution_exprs(path: Sequence[PathStep]) -> dict[Player, str]:
    """Build a SQL expression for each player's contribution per unit of leaf value."""
    predicates = defaultdict(list)
    for step in path:
        predicates[Player.of(step.condition)].append(
            f"({step.condition.sql}) IS {'' if step.passed else 'NOT '}TRUE"
        )
    covers = _get_cover_fractions(path)

    def build_if(player: Player, on_path_value: float, off_path_value: float) -> str:
        return f"if({' AND '.join(predicates[player])}, {literal(on_path_value)}, {literal(off_path_value)})"

    def build_integrand(player: Player, t: float, weight: float) -> str:
        offsets = (
            (other, (1 - t) * cover)
            for other, cover in covers.items()
            if other != player
        )
        return " * ".join(
            [
                literal(weight),
                *(build_if(other, t + offset, offset) for other, offset in offsets),
            ]
        )

    return {
        player: f"{build_if(player, 1 - cover, -cover)}"
        f" * {sum_sql([build_integrand(player, t, weight) for t, weight in compute_quadrature(len(covers))])}"
        for player, cover in covers.items()
    }


def _get_cover_fractions(path: Sequence[PathStep]) -> dict[Player, float]:
    covers = defaultdict(lambda: 1.0)
    for step in path:
        covers[Player.of(step.condition)] *= step.share
    return dict(covers)
