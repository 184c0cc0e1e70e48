"""Tests that compare identity groups and contact distances with a reference BFS."""

import random
import re
from collections import defaultdict

import pytest

from riskledger.operators import graphs
from riskledger.plans.customers import (
    customer_identity_groups,
    suspect_contact_distance,
)
from tests.support import sort_rows, collect_rows, settings, fetch_sql_rows

SUSPECTS_SQL = """
SELECT DISTINCT customerid FROM customers JOIN policies USING (customerid)
JOIN claims USING (policyid)
WHERE upper(trim(claimtype, ' ')) = 'THEFT' AND upper(trim(policyfir, ' ')) = 'NO'
"""


def load_adjacency_list(data_dir):
    customers_by_key, adjacency = defaultdict(set), {}
    contacts = fetch_sql_rows(
        "SELECT customerid, uniqueid, emailid, phonenos FROM customers", data_dir
    )
    for customer_id, unique_id, email, phone in contacts:
        adjacency[customer_id] = set()
        digits = re.sub("[^0-9]", "", phone or "")
        match_keys = (
            unique_id,
            (email or "").strip(" ").encode().lower(),
            digits.strip("0") and digits,
        )
        for key_type, match_key in enumerate(match_keys):
            if match_key:
                customers_by_key[key_type, match_key].add(customer_id)
    for linked_customers in customers_by_key.values():
        for customer_id in linked_customers:
            adjacency[customer_id] |= linked_customers
    return adjacency


def multi_source_bfs(adjacency, sources):
    """Map each reachable node to (distance, nearest source), breaking ties by smallest source."""
    visited = frontier = {source: (0, source) for source in sources}
    while frontier:
        candidates = defaultdict(list)
        for node, (distance, source) in frontier.items():
            for neighbour in adjacency[node] - visited.keys():
                candidates[neighbour].append((distance + 1, source))
        frontier = {
            node: min(node_candidates) for node, node_candidates in candidates.items()
        }
        visited = visited | frontier
    return visited


def test_identity_groups(spark, data_dir):
    adjacency = load_adjacency_list(data_dir)
    groups = {
        customer_id: multi_source_bfs(adjacency, [customer_id])
        for customer_id in adjacency
    }
    expected = [
        (customer_id, min(group), len(group)) for customer_id, group in groups.items()
    ]
    assert collect_rows(customer_identity_groups(spark, data_dir)) == sort_rows(
        expected
    )


def test_suspect_distances(spark, data_dir):
    suspects = [
        customer_id for (customer_id,) in fetch_sql_rows(SUSPECTS_SQL, data_dir)
    ]
    nearest_suspects = multi_source_bfs(load_adjacency_list(data_dir), suspects)
    assert max(distance for distance, _ in nearest_suspects.values()) > 1
    expected = [
        (customer_id, *nearest) for customer_id, nearest in nearest_suspects.items()
    ]
    assert collect_rows(suspect_contact_distance(spark, data_dir)) == sort_rows(
        expected
    )


def test_empty_input_returns_no_groups_or_suspects(spark, empty_dir):
    assert customer_identity_groups(spark, empty_dir).isEmpty()
    assert suspect_contact_distance(spark, empty_dir).isEmpty()


@pytest.fixture
def passes(monkeypatch):
    """Record each call to ``materialize_counting`` to count graph algorithm iterations."""
    calls = []
    materialize_counting = graphs.materialize_counting

    def record_call(df, condition, purpose):
        calls.append(purpose)
        return materialize_counting(df, condition, purpose)

    monkeypatch.setattr(graphs, "materialize_counting", record_call)
    return calls


@pytest.fixture(scope="module")
def shapes():
    """Return edges for a 1,500-edge chain ending in a cycle, a separate cycle and a random graph."""
    chain_edges = [(f"c{i:04d}", f"c{i + 1:04d}") for i in range(1500)] + [
        ("c1493", "c1500")
    ]
    cycle_edges = [(f"r{i}", f"r{(i + 1) % 8}") for i in range(8)]
    rng = random.Random(3)
    random_edges = {
        tuple(sorted(f"t{i}" for i in rng.sample(range(40), 2))) for _ in range(55)
    }
    return chain_edges + cycle_edges + sorted(random_edges)


def build_adjacency_list(edges):
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return adjacency


@pytest.mark.parametrize("edges_at_once", [1, 10_000])
def test_connected_components_converge_quickly_on_long_chain(
    spark, shapes, passes, monkeypatch, edges_at_once
):
    monkeypatch.setattr(graphs, "BATCHES_AT_ONCE", 1)
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": edges_at_once}
    ):
        components_df = graphs.connected_components(
            spark.createDataFrame(shapes, ["a", "b"])
        )
    labels = dict(collect_rows(components_df))
    adjacency = build_adjacency_list(shapes)
    members = {
        label: multi_source_bfs(adjacency, [label]) for label in set(labels.values())
    }
    assert sum(map(len, members.values())) == len(labels) == len(adjacency)
    assert all(node in members[label] for node, label in labels.items())
    assert len(passes) <= 16


@pytest.mark.parametrize("edges_per_block", [512, graphs.EDGES_PER_BLOCK])
def test_shortest_paths_converge_quickly_on_long_branching_chain(
    spark, shapes, passes, monkeypatch, edges_per_block
):
    monkeypatch.setattr(graphs, "EDGES_PER_BLOCK", edges_per_block)
    edges = shapes + [(f"c{i:04d}", f"twig{i}") for i in range(1200)]
    sources = ["c0000", "c0200", "t1", "t2", "alone"]
    edges_df = spark.createDataFrame(
        [(*edge, 1) for edge in edges], ["a", "b", "length"]
    )
    result_df = graphs.find_nearest_sources(
        edges_df, spark.createDataFrame(zip(sources), ["node"])
    )
    expected = multi_source_bfs(build_adjacency_list(edges), sources)
    assert collect_rows(result_df) == sort_rows(
        (node, *nearest) for node, nearest in expected.items()
    )
    assert len(passes) <= 24
