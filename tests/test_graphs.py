"""Tests for the graph operators against naive edge-by-edge traversal."""

from __future__ import annotations

import math
import random
from itertools import pairwise

import pytest

from tests.support import assert_rows, make_df
from wattshed.operators import graphs
from wattshed.workspace import release_materialized, materialize


def tangle() -> dict[int, int | None]:
    """Build a node-to-parent mapping with shuffled IDs.

    The graph contains a long chain, a wide star, cycles with tails and a random subgraph.
    """
    rng = random.Random(0)
    parents = {0: None, 70: 70, 71: 70, 72: -1}
    parents |= {node: node - 1 for node in range(1, 70)}
    parents |= dict.fromkeys(range(100, 200), 5)
    parents |= {node: 200 + (node + 1) % 37 for node in range(200, 237)}
    parents |= {node: node - 1 for node in range(237, 250)}
    parents |= {node: rng.randrange(300, 360) for node in range(300, 360)}
    id_map = dict(zip(parents, rng.sample(range(1000), len(parents))))
    return {
        id_map[node]: id_map.get(parent, parent) for node, parent in parents.items()
    }


parametrize_forests = pytest.mark.parametrize(
    "parents",
    [
        tangle(),
        {1: None, 2: 9},
        {1: 2, 2: 3, 3: 4, 4: 1},
        {node: (node + 1) % 9 for node in range(9)},
    ],
    ids=["tangle", "only roots", "cycle of four", "cycle of nine"],
)


def get_ancestors(parents: dict, node: int) -> list[int]:
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path[1:]


@parametrize_forests
def test_find_roots(spark, parents):
    expected = []
    for node in parents:
        path = [node, *get_ancestors(parents, node)]
        expected.append(
            (node, None, None)
            if parents[path[-1]] in parents
            else (node, path[-1], len(path) - 1)
        )
    assert_rows(
        graphs.find_roots(make_df(spark, "id bigint, parent bigint", parents.items())),
        expected,
    )


def assert_descendant_sums(spark, parents, amounts):
    descendant_amounts = {node: [] for node in parents}
    for node in parents:
        for ancestor in get_ancestors(parents, node):
            descendant_amounts[ancestor].append(amounts[node])
    nodes_df = make_df(
        spark,
        "id bigint, parent bigint, amount double",
        [(n, parents[n], amounts[n]) for n in parents],
    )
    assert_rows(
        graphs.sum_below(nodes_df),
        [
            (n, amounts[n], len(descendant_amounts[n]), sum(descendant_amounts[n], 0.0))
            for n in parents
        ],
    )


@parametrize_forests
def test_sum_below(spark, parents):
    assert_descendant_sums(
        spark,
        parents,
        {node: random.Random(node).uniform(-10, 100) for node in parents},
    )


def test_descendant_sum_excludes_own_amount(spark):
    parents = {1: 2, 2: 1, 3: 4, 4: 5, 5: 3, 6: None, 7: 6, 8: 8}
    amounts = {
        1: math.nan,
        2: 1.0,
        3: math.inf,
        4: -math.inf,
        5: 2.0,
        6: 1e20,
        7: 0.5,
        8: math.nan,
    }
    assert_descendant_sums(spark, parents, amounts)


def test_iteration_count_is_logarithmic_in_depth(spark, monkeypatch):
    calls = []
    original = graphs.materialize_measuring
    monkeypatch.setattr(
        graphs,
        "materialize_measuring",
        lambda df, **metrics: calls.append(1) or original(df, **metrics),
    )
    chain_df = spark.range(3000).selectExpr("id", "id - 1 AS parent")
    assert graphs.find_roots(chain_df).filter("root = 0 AND depth = id").count() == 3000
    assert len(calls) <= 13


def test_connected_components(spark):
    rng = random.Random(1)
    ids = rng.sample(range(-500, 500), 400)
    edges = [*pairwise(ids[:150]), *((ids[150], node) for node in ids[151:280])]
    edges += [rng.sample(ids[280:], 2) for _ in range(70)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    edges_df = make_df(
        spark, "high bigint, low bigint", [(max(edge), min(edge)) for edge in edges * 2]
    )
    assert_rows(
        graphs.connected_components(edges_df),
        [(node, min(members)) for node, members in components.items()],
    )


@pytest.mark.parametrize(
    ("walk", "columns", "n_nodes"),
    [
        (graphs.find_roots, ["id", "id - 1 AS parent"], 8),
        (graphs.sum_below, ["id", "id - 1 AS parent", "1D AS amount"], 8),
        (graphs.connected_components, ["id AS high", "id - 1 AS low"], 9),
    ],
    ids=["roots", "sums", "components"],
)
def test_traversal_retains_only_input_and_final_checkpoints(
    spark, set_conf, tmp_path, walk, columns, n_nodes
):
    set_conf("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    set_conf("spark.checkpoint.dir", str(tmp_path))
    chain_df = materialize(spark.range(8).selectExpr(*columns))
    assert (walk(chain_df).count(), chain_df.count()) == (n_nodes, 8)
    assert len(list(tmp_path.glob("*/rows"))) == 2


def test_release_ignores_non_materialized_dataframes(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "rows"))
    source_df = spark.read.parquet(str(tmp_path / "rows"))
    release_materialized(source_df)
    assert source_df.count() == 3
