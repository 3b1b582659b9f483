"""Test the graph algorithms against pure Python implementations that use the full edge list."""

import re
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest

from patentloom.network import influence, partnerships
from patentloom.network.components import components
from patentloom.network.degrees import degrees
from patentloom.network.partnerships import build_inventor_edges
from patentloom.operators.running import in_blocks
from patentloom.store.tables import open_store
from tests.support import (
    assert_rows_equal,
    configured,
    make_store,
    get_query_plan,
    rows,
)


def make_network_store(spark, teams, unknown=()):
    links = [
        (f"p{index}", member) for index, team in enumerate(teams) for member in team
    ]
    inventors = [
        (member, member, "US") for member in {m for _, m in links} - set(unknown)
    ]
    return make_store(spark, patent_inventors=links, inventors=inventors)


def build_adjacency(store) -> dict[str, Counter]:
    known_ids = {row.inventor_id for row in store.inventors.collect()}
    teams = defaultdict(set)
    adjacency = defaultdict(Counter)
    for patent_id, inventor_id in store.patent_inventors.collect():
        teams[patent_id].add(inventor_id)
    for team in teams.values():
        for low_id, high_id in combinations(sorted(team), 2):
            if low_id in known_ids:
                adjacency[low_id][high_id] += 1
                adjacency[high_id][low_id] += 1
    return adjacency


def expected_components(adjacency) -> list[tuple]:
    component_by_node = {}
    for root in sorted(adjacency):
        if root not in component_by_node:
            visited, frontier = set(), {root}
            while frontier:
                visited |= frontier
                frontier = {
                    neighbor for node in frontier for neighbor in adjacency[node]
                } - visited
            component_by_node |= dict.fromkeys(visited, (root, len(visited)))
    return [(node, *component) for node, component in component_by_node.items()]


@pytest.fixture(scope="module")
def tangled(spark):
    """Build overlapping small and large teams, omitting a third of the IDs from the inventors table."""
    rng = Random(3)
    inventor_ids = [f"i{number}" for number in range(150)]
    teams = [
        rng.sample(inventor_ids, size)
        for size in [1, 2, 2, 3, 4] * 12 + [9, 15, 15, 40]
    ]
    return make_network_store(
        spark, [*teams, *teams[:9], teams[-1]], unknown=rng.sample(inventor_ids, 50)
    )


def test_edges_match_reference_when_teams_are_split_into_blocks(tangled, no_broadcasts):
    adjacency = build_adjacency(tangled)
    expected = [
        (a, b, "US", weight)
        for a in adjacency
        for b, weight in adjacency[a].items()
        if a < b
    ]
    assert_rows_equal(build_inventor_edges(tangled, block_size=4), expected)


def test_edges_shuffle_links_pairs_and_inventors_once_each(tangled, no_broadcasts):
    shuffle_keys = re.findall(
        r"hashpartitioning\((\w+)", get_query_plan(build_inventor_edges(tangled))
    )
    assert [key for key in shuffle_keys if key != "patent_id"] == ["inv1", "inv1"]


def test_unknown_hot_key_is_filtered_out_as_edge_source(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(partnerships, "hot_keys", lambda *_: ["absent"])
    edges_df = build_inventor_edges(
        make_network_store(spark, [["absent", "b", "c"]], unknown=["absent"])
    )
    assert re.search(r"NOT \(low#\d+\.inventor_id = absent\)", get_query_plan(edges_df))
    assert_rows_equal(edges_df, [("b", "c", "US", 1)])


@pytest.mark.parametrize(
    ("threshold", "hot"),
    [("10m", []), ("-1", []), ("-1", ["a"]), ("-1", ["b", None, "a", "x"])],
)
def test_edges_handle_duplicate_null_and_hot_keys(spark, monkeypatch, threshold, hot):
    teams = {
        "1": ["a", "a", "b", None],
        "2": "abx",
        "3": ["", "a"],
        "4": "xy",
        None: "bc",
    }
    links = [
        (patent_id, member) for patent_id, team in teams.items() for member in team
    ]
    inventors = [
        *[("a", "Ann", "US")] * 2,
        ("b", "Bo", None),
        ("", "", "CN"),
        (None, "Cy", "JP"),
    ]
    store = make_store(
        spark, patent_inventors=links, inventors=[*inventors, ("", "", "DE")]
    )
    monkeypatch.setattr(partnerships, "hot_keys", lambda *_: hot)
    expected = [
        ("", "a", "CN", 1),
        ("", "a", "DE", 1),
        ("a", "b", "US", 2),
        ("a", "x", "US", 1),
    ]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert_rows_equal(
            build_inventor_edges(store),
            [*expected, ("b", "c", None, 1), ("b", "x", None, 1)],
        )


@pytest.mark.parametrize("crowd_size", [1, 5, 200])
def test_degrees_match_reference_for_any_large_team_threshold(
    tangled, no_broadcasts, crowd_size
):
    adjacency = build_adjacency(tangled)
    edge_count = sum(map(len, adjacency.values())) // 2
    expected = [
        (node, len(neighbors), len(adjacency), edge_count)
        for node, neighbors in adjacency.items()
    ]
    assert_rows_equal(degrees(tangled, crowd_size), expected)


@pytest.mark.parametrize("crowd_size", [1, 5, 200])
def test_pagerank_matches_reference_for_any_large_team_threshold(
    tangled, monkeypatch, crowd_size
):
    monkeypatch.setattr(influence, "LIST_SIZE", 4)
    adjacency = build_adjacency(tangled)
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(6):
        scores = {
            node: 0.15 / len(adjacency)
            + 0.85
            * sum(
                scores[src] * weight / adjacency[src].total()
                for src, weight in neighbors.items()
            )
            for node, neighbors in adjacency.items()
        }
    assert_rows_equal(
        influence.pagerank(tangled, 6, crowd_size=crowd_size), scores.items()
    )


def test_large_team_is_not_expanded_into_pairs(spark):
    size = 60_000
    store = make_network_store(
        spark, [[f"i{number:05}" for number in range(size)], ["i00000", "x"]]
    )
    degree_counts_df = degrees(store).groupBy("degree").count()
    assert rows(degree_counts_df) == [(1, 1), (size - 1, size - 1), (size, 1)]
    assert rows(components(store).drop("inventor_id").distinct()) == [
        ("i00000", size + 1)
    ]
    assert_rows_equal(influence.pagerank(store, 2).groupBy().sum("pagerank"), [(1.0,)])


def test_components_match_reference_on_sample_and_edge_case_data(
    spark, sample_dir, odd_dir, tangled
):
    for store in (open_store(spark, sample_dir), open_store(spark, odd_dir), tangled):
        assert_rows_equal(
            components(store), expected_components(build_adjacency(store))
        )


def test_components_converge_on_long_chains(spark, no_broadcasts):
    chains = [
        [f"{prefix}{n:04}", f"{prefix}{n + 1:04}"]
        for prefix in "ab"
        for n in range(1500)
    ]
    store = make_network_store(spark, chains, unknown=["b0700"])
    result_df = components(store)
    assert_rows_equal(result_df, expected_components(build_adjacency(store)))
    assert rows(result_df.select("component_size").distinct()) == [
        (701,),
        (800,),
        (1501,),
    ]


def test_intermediate_rows_scale_linearly_when_teams_overlap_large_team(
    spark, monkeypatch
):
    def count_rows_written(size: int) -> int:
        rng = Random(0)
        inventor_ids = [f"i{number}" for number in range(size)]
        row_counts = []
        store = make_network_store(
            spark,
            [inventor_ids, *[rng.sample(inventor_ids, 21) for _ in range(size // 7)]],
        )
        with monkeypatch.context() as patch:
            patch.setattr(
                "patentloom.network.degrees.in_blocks",
                lambda df, order: row_counts.append(df.count()) or in_blocks(df, order),
            )
            assert rows(degrees(store, crowd_size=20).select("degree").distinct()) == [
                (size - 1,)
            ]
        return sum(row_counts)

    assert count_rows_written(1400) < 2.2 * count_rows_written(700)


@pytest.mark.parametrize("algorithm", [degrees, components, influence.pagerank])
def test_isolated_inventors_are_excluded(spark, algorithm):
    assert algorithm(
        make_network_store(spark, [["a"], ["b"], ["c", "d"]], unknown=["c"])
    ).isEmpty()
