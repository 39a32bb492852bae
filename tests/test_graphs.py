import random
from itertools import combinations_with_replacement

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from forgepulse.graphs.components import (
    connected_components,
    label_components_by_min_node,
)
from forgepulse.graphs.forks import fork_networks
from forgepulse.graphs.influence import repo_influence
from forgepulse.queries import networks
from forgepulse.sources.scratch import temporary_stages
from tests.builders import make_event, make_fork_event, make_dataframe
from tests.compare import assert_rows, run_duckdb, collect_tuples


def assert_components_match_reference(spark, edges, **options):
    """Check connected components against a reference using minimum-label propagation."""
    min_labels = {node: node for edge in edges for node in edge}
    while any(min_labels[src] != min_labels[dst] for src, dst in edges):
        for src, dst in edges:
            min_labels[src] = min_labels[dst] = min(min_labels[src], min_labels[dst])
    components_df = connected_components(
        make_dataframe(spark, edges, "a long, b long"), "a", "b", **options
    )
    labelled_df = components_df.select(
        "node", F.min("node").over(Window.partitionBy("root"))
    )
    assert_rows(labelled_df, list(min_labels.items()))


def assert_influence_matches_reference(result_df, edges):
    """Check influence against the random walk's stationary distribution from a dense linear solve."""
    repo_names, repo_index = np.unique([name for name, _ in edges], return_inverse=True)
    logins, login_index = np.unique([login for _, login in edges], return_inverse=True)
    adjacency = np.zeros((len(repo_names), len(logins)))
    adjacency[repo_index, login_index] = 1
    transition_matrix = (adjacency / adjacency.sum(axis=0)) @ (
        adjacency.T / adjacency.sum(axis=1)
    )
    expected_influence = np.linalg.solve(
        np.eye(len(repo_names)) - 0.85 * transition_matrix,
        np.full(len(repo_names), 0.15 / len(repo_names)),
    )

    actual_names, actor_counts, influence = zip(*sorted(collect_tuples(result_df)))
    assert (list(actual_names), list(actor_counts)) == (
        list(repo_names),
        list(adjacency.sum(axis=1)),
    )
    assert influence == pytest.approx(expected_influence, rel=0.01)
    assert sum(influence) == pytest.approx(1, abs=1e-9)


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_components_of_long_chains_hubs_and_random_edges(spark):
    rng = random.Random(4)
    shuffled_nodes = rng.sample(range(1000, 1150), k=150)
    edges = [(n, n + 1) for n in range(100)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(2050, 2000 + n) for n in range(100)]
    edges += [
        (rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(130)
    ]
    assert_components_match_reference(spark, edges, harmless_rows=20)


def test_components_are_labelled_by_min_node(spark):
    edges_df = make_dataframe(
        spark, [(9, 1), (9, 5), (5, 7), (4, 3), (2, None)], "one long, other long"
    )
    with temporary_stages(spark) as materialize:
        result_df = label_components_by_min_node(edges_df, "one", "other", materialize)
        assert_rows(result_df, [(1, 1), (5, 1), (7, 1), (9, 1), (3, 3), (4, 3)])


def test_components_of_all_four_node_graphs_with_and_without_self_loops(spark):
    possible_edges = list(combinations_with_replacement(range(4), 2))
    edges = [
        (4 * edge_mask + src, 4 * edge_mask + dst)
        for edge_mask in range(2 ** len(possible_edges))
        for bit, (src, dst) in enumerate(possible_edges)
        if edge_mask >> bit & 1
    ]
    assert_components_match_reference(spark, edges)


def test_fork_networks_handle_cycles_self_loops_and_null_names(spark):
    edges = [
        ("c", "b"),
        ("b", "d"),
        ("d", "c"),
        ("c", "b"),
        ("s", "s"),
        ("n", None),
        (None, "m"),
    ]
    events = [
        make_fork_event(event_id, *edge) for event_id, edge in enumerate(edges)
    ] + [make_event(9, "WatchEvent", "d")]
    expected = [("b", "b", 3, 5), ("c", "b", 3, 5), ("d", "b", 3, 5), ("s", "s", 1, 1)]
    assert_rows(fork_networks(make_dataframe(spark, events)), expected)


def test_influence_with_split_hubs_ignores_duplicates_and_bots(spark):
    edges = [("hub", f"p{n}") for n in range(40)] + [(f"r{n}", "p0") for n in range(15)]
    edges += [("r1", "q"), ("far", "q"), ("island", "hermit")]
    ignored_edges = [
        ("hub", "ci[bot]"),
        ("bots only", "ci[bot]"),
        (None, "q"),
        ("far", None),
    ]
    events = [
        make_event(0, None, name, login=login)
        for name, login in edges + edges[-2:] * 30 + ignored_edges
    ]
    assert_influence_matches_reference(
        repo_influence(make_dataframe(spark, events), links_per_slice=6), edges
    )


def test_influence_matches_reference_on_sample_data(spark, sample_dir):
    sql = """SELECT DISTINCT repo.name, actor.login FROM repo_events
        WHERE repo.name IS NOT NULL AND NOT ends_with(actor.login, '[bot]')"""
    assert_influence_matches_reference(
        networks.repo_influence(spark, sample_dir),
        collect_tuples(run_duckdb(sql, sample_dir)),
    )


def test_influence_without_edges_is_empty(spark, empty_dir):
    assert networks.repo_influence(spark, empty_dir).isEmpty()
