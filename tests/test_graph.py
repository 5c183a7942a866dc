"""Test connected components and hop counts against a pure-Python graph search."""

import random

from tallygrid.operators import graph
from tests.brute_force import hops
from tests.support import assert_rows, create_df, rows


def make_chain_memberships(members: range) -> list[tuple[int, int]]:
    return [(member + offset, member) for member in members[:-1] for offset in (0, 1)]


def test_connected_components_of_chain_clique_and_sparse_random_graph(
    spark, either_join
):
    rng = random.Random(9)
    clique = [(member, 1000) for member in range(1000, 1200)]
    sparse_graph = [
        (rng.randrange(2000, 2100), rng.randrange(2000, 2100)) for _ in range(110)
    ]
    memberships = make_chain_memberships(range(300)) + clique * 2 + sparse_graph
    labels_df = graph.connected_components(
        create_df(spark, "m int, g int", memberships), "m", "g"
    )

    components = {}
    for member, component in rows(labels_df):
        components.setdefault(component, []).append(member)
    assert all(
        sorted(members) == sorted(hops(c, memberships))
        for c, members in components.items()
    )
    unlabelled = {member for member, _ in memberships}.difference(*components.values())
    assert all(len(hops(member, memberships)) == 1 for member in unlabelled)


def test_isolated_members_have_no_component(spark):
    isolated_df = create_df(spark, "m int, g int", [(1, 1), (1, 1), (2, 2)])
    assert graph.connected_components(isolated_df, "m", "g").isEmpty()


def test_hop_counts_use_shortest_path_and_exclude_unreachable_members(
    spark, either_join, monkeypatch
):
    monkeypatch.setattr(graph, "_LEVELS_PER_UNION", 3)
    memberships = [
        *make_chain_memberships(range(9)),
        (1, 100),
        (5, 100),
        (50, 100),
        (70, 200),
        (71, 200),
    ]
    source_df = create_df(spark, "m int", [(0,)])
    result_df = graph.shortest_hop_counts(
        source_df, create_df(spark, "m int, g int", memberships), "m", "g"
    )
    assert_rows(result_df, hops(0, memberships).items())
