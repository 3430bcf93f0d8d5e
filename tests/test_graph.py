"""Test the graph operators against plain Python results on worst-case graph topologies."""

import random
from itertools import pairwise, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.literals import literal_array
from ledgerlens.operators import graph
from ledgerlens.sources.outputs import OutputTable
from tests.comparing import collect_rows


def make_df(spark, rows, *columns):
    values_df = spark.range(1).select(
        F.explode(literal_array(rows, "array<bigint>")).alias("values")
    )
    return values_df.select(
        *(F.col("values")[i].alias(name) for i, name in enumerate(columns))
    )


@pytest.fixture
def steps(monkeypatch):
    """Record the intermediate DataFrames a graph operator materializes, to count its steps."""
    materialized_dfs = []
    original_materialize = graph.materialize
    monkeypatch.setattr(
        graph,
        "materialize",
        lambda df: materialized_dfs.append(df) or original_materialize(df),
    )
    return materialized_dfs


def test_connected_components_on_long_chain_star_and_pairs(spark, steps):
    chain = random.Random(1).sample(range(-1_000, 1_000), 2_000)
    star = [(5_000, spoke) for spoke in range(5_001, 6_000)]
    pairs = [(n, n + 1) for n in range(7_000, 7_100, 2)]
    edges = [*pairwise(chain), *star, *star, *pairs, (9_000, 9_000)]

    nodes_by_component = {}
    for node, component_id in graph.connected_components(
        make_df(spark, edges, "src", "dst")
    ).collect():
        nodes_by_component.setdefault(component_id, []).append(node)
    expected = [chain, range(5_000, 6_000), *pairs]
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )
    assert len(steps) < 25


@pytest.fixture
def passes(monkeypatch):
    """Record the number of rows written by each search iteration."""
    row_counts = []
    original_append = OutputTable.append

    def append_and_count(table, df):
        row_counts.append(
            original_append(table, df).read(table.live_folders()[-1:]).count()
        )
        return table

    monkeypatch.setattr(OutputTable, "append", append_and_count)
    return row_counts


def test_earliest_arrivals_converge_quickly_on_long_branching_chain(spark, passes):
    nodes = random.Random(2).sample(range(600), 600)
    # Pairs of edges share a timestamp, and the edge out of the 501st node is too early to traverse.
    chain = [
        (a, b, -1 if i == 500 else i // 2) for i, (a, b) in enumerate(pairwise(nodes))
    ]
    redundant_edges = [
        (nodes[3], nodes[40], 900),
        (nodes[100], nodes[7], 50),
        (nodes[9], nodes[9], 4),
    ]
    leaf_edges = [(a, 1_000 * k + a, 300 + k) for a in nodes for k in range(1, 7)]
    edges_df = make_df(spark, chain + redundant_edges + leaf_edges, "src", "dst", "at")
    result_df = graph.earliest_arrivals(
        make_df(spark, [(nodes[0], 0)], "node", "at"), edges_df
    )
    traversed_edges = chain[:500] + leaf_edges[: 6 * 501]
    assert collect_rows(result_df) == sorted(
        [(nodes[0], 0), *((b, time) for _, b, time in traversed_edges)]
    )
    assert len(passes) < 30 and sum(passes) < 1.01 * len(traversed_edges)


def test_longer_path_can_arrive_earlier_and_reach_more_nodes(spark):
    edges = [(1, 4, 9), (1, 2, 1), (2, 3, 2), (3, 4, 3), (4, 5, 4)]
    edges_df = make_df(spark, edges, "src", "dst", "at")
    result_df = graph.earliest_arrivals(
        make_df(spark, [(1, 0), (1, 5)], "node", "at"), edges_df
    )
    assert collect_rows(result_df) == [(1, 0), (2, 1), (3, 2), (4, 3), (5, 4)]


@pytest.mark.parametrize("seeds", [(0, 0, 3), (99,)])
def test_pagerank_matches_power_iteration(spark, seeds):
    edges = [
        (0, 1, 1),
        (0, 1, 2),
        (0, 2, 1),
        (1, 0, 5),
        (3, 2, 1),
        (4, 5, 1),
        (5, 3, 1),
    ]
    adjacency = np.zeros((6, 6))
    for src, dst, weight in edges:
        adjacency[src, dst] += weight
    out_weights = adjacency.sum(axis=1)
    personalization = np.isin(range(6), seeds) if min(seeds) < 6 else np.ones(6)
    ranks = personalization = personalization / personalization.sum()
    for _ in range(4):
        contributions = (ranks / np.maximum(out_weights, 1)) @ adjacency
        ranks = 0.15 * personalization + 0.85 * (
            contributions + ranks[out_weights == 0].sum() * personalization
        )

    seeds_df = make_df(spark, [(seed,) for seed in seeds], "node")
    edges_df = make_df(spark, edges, "src", "dst", "weight")
    result_df = graph.personalized_pagerank(
        edges_df, seeds_df, iterations=4, damping=0.85
    )
    assert dict(result_df.collect()) == pytest.approx(
        dict(enumerate(ranks)), rel=1e-12, abs=0
    )


def test_directed_triangles_match_brute_force(spark):
    rng = random.Random(4)
    weights = {
        (day, a, b): rng.randrange(-5, 100)
        for day in (1, 2)
        for a, b in permutations(range(14), 2)
        if rng.random() < (0.9 if 7 in (a, b) else 0.2)
    }
    expected = [
        (day, a, b, c, min(weights[edge] for edge in cycle_edges))
        for day in (1, 2)
        for a, b, c in permutations(range(14), 3)
        if a < min(b, c)
        and set(cycle_edges := [(day, a, b), (day, b, c), (day, c, a)])
        <= weights.keys()
    ]
    edges_df = make_df(
        spark,
        [(*edge, w) for edge, w in weights.items()],
        "day",
        "src",
        "dst",
        "weight",
    )
    assert collect_rows(graph.directed_triangles(edges_df, "day")) == sorted(expected)
