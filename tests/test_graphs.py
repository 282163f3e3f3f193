"""Test link resolution, connected components and shared patient counts against brute force on synthetic graphs."""

import random
from collections import defaultdict
from itertools import combinations, pairwise

import pytest

from rosterflow.analytics.networks import build_care_networks
from rosterflow.analytics.providers import shared_patients
from rosterflow.operators import graphs
from rosterflow.operators.graphs import connected_components, follow_links
from rosterflow.operators.pairs import candidate_pairs
from tests.expected import row_multiset
from tests.settings import settings_of

pytestmark = pytest.mark.usefixtures("side_by_side")


def find_root_and_depth(links: dict, node):
    visited = set()
    while node in links and node not in visited:
        visited.add(node)
        node = links[node]
    return None if node in links else (node, len(visited))


@pytest.mark.parametrize("length", [3, 4, 15, 16, 300])
def test_follow_links_resolves_chains_and_excludes_cycles(spark, length):
    links = dict(pairwise(range(length + 1)))
    links |= dict(pairwise([*range(1000, 1021), 1005])) | {2000: 2001, 2001: 2000}
    actual = follow_links(
        spark.createDataFrame(list(links.items()), "node int, target int")
    ).collect()
    expected = {
        node: root_and_depth
        for node in links
        if (root_and_depth := find_root_and_depth(links, node))
    }
    assert {row.node: (row.target, row.hops) for row in actual} == expected


def test_component_id_is_minimum_node_id(spark):
    rng = random.Random(5)
    nodes = rng.sample(range(600), 600)
    edges = [*pairwise(nodes[:250]), *((nodes[250], leaf) for leaf in nodes[250:400])]
    edges += [(rng.choice(nodes[400:]), rng.choice(nodes[400:])) for _ in range(110)]
    components = {node: {node} for node in nodes}
    for a, b in edges:
        components |= dict.fromkeys(merged := components[a] | components[b], merged)
    result_df = connected_components(
        spark.createDataFrame([(node,) for node in nodes], "node int"),
        spark.createDataFrame(edges, "a int, b int"),
    )
    assert {row.node: row.component for row in result_df.collect()} == {
        node: min(components[node]) for node in nodes
    }


def test_giant_component_does_not_skew_tasks_without_aqe(spark, monkeypatch):
    num_nodes = 40_000
    partition_sizes = []
    original_look_up = graphs.look_up

    def look_up_spy(df, *args):
        joined_df = original_look_up(df.repartition(8), *args)
        partition_sizes.extend(
            row_multiset(
                joined_df.selectExpr("*", "spark_partition_id() AS task")
                .toArrow()
                .select(["task"])
            ).values()
        )
        return joined_df

    monkeypatch.setattr(graphs, "look_up", look_up_spy)
    # The giant component's nodes reach the root via 100 intermediate nodes, so it only becomes a hot key mid-run.
    parent_expr = f"CASE WHEN id <= 100 THEN 0 WHEN id < {num_nodes // 2} THEN id % 100 + 1 ELSE id - id % 2 END"
    with settings_of(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        nodes_df = spark.range(num_nodes)
        result_df = connected_components(
            nodes_df.toDF("node"), nodes_df.selectExpr("id AS a", f"{parent_expr} AS b")
        )
        assert row_multiset(result_df) == {
            (node, 0 if node < num_nodes // 2 else node - node % 2): 1
            for node in range(num_nodes)
        }
    assert max(partition_sizes) < 1.3 * num_nodes / 8


def test_care_network_sizes_are_correct_for_large_and_small_networks(spark):
    large_network_edges = [(f"G{i:03}", "EVERYWHERE") for i in range(200)]
    small_network_edges = [(f"S{i:03}", f"N{i // 2}") for i in range(200)]
    result_df = build_care_networks(
        spark.createDataFrame(
            large_network_edges + small_network_edges,
            "master_id string, npi_used string",
        )
    )
    assert sorted(map(tuple, result_df.collect())) == [
        *((f"G{i:03}", "G000", 200, 1) for i in range(200)),
        *((f"S{i:03}", f"S{i - i % 2:03}", 2, 1) for i in range(200)),
    ]


def test_bucket_split_into_blocks_emits_each_pair_once(spark):
    members_df = spark.range(1200).selectExpr("1 AS bucket", "id", "1200 AS size")
    pairs_df = candidate_pairs(members_df, ["bucket"], "id", "size")
    assert pairs_df.count() == pairs_df.distinct().count() == 1200 * 1199 // 2


def make_services_df(spark, visits):
    rows = [("2025", provider, patient, 1) for provider, patient in visits]
    return spark.createDataFrame(
        rows,
        "performance_year string, npi_used string, bene_mbi_id string, pcs_count int",
    )


@pytest.mark.parametrize("at_least", [1, 2, 4])
def test_shared_patients_are_counted_exactly(spark, at_least):
    rng = random.Random(at_least)
    visits = [
        (f"N{rng.randrange(30)}", f"P{int(rng.paretovariate(0.5))}") for _ in range(400)
    ]
    patients_by_provider = defaultdict(set)
    for provider, patient in visits:
        patients_by_provider[provider].add(patient)
    shared_counts = {
        (a, b): len(patients_by_provider[a] & patients_by_provider[b])
        for a, b in combinations(sorted(patients_by_provider), 2)
    }
    actual = shared_patients(make_services_df(spark, visits), at_least).collect()
    assert {(row.npi_a, row.npi_b): row.shared_patients for row in actual} == {
        pair: count for pair, count in shared_counts.items() if count >= at_least
    }


def test_patient_shared_by_all_providers_is_counted_without_pair_explosion(spark):
    visits = [(f"N{i}", "EVERYWHERE") for i in range(100_000)] + [
        ("N1", "OTHER"),
        ("N2", "OTHER"),
    ]
    (pair,) = shared_patients(make_services_df(spark, visits), 2).collect()
    assert (pair.npi_a, pair.npi_b, pair.shared_patients) == ("N1", "N2", 2)
