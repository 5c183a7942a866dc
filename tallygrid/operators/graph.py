"""Connected components and shortest hop counts for members linked by shared groups.

The input is a membership table, such as stops on routes or blocks at vertices. Pairwise edges
within a group are never materialised, so the cost of a group is linear in its row count, even if
it contains a third of all members.
"""

import itertools

from pyspark.sql import DataFrame

from tallygrid.operators.frames import aggregate, extend, union_all
from tallygrid.operators.joins import (
    HotKeySample,
    lookup_join,
    checkpoint_if_large,
    semi_join,
)
from tallygrid.sources.scratch import checkpoint_df

_POINTER_JUMPS = 2
_LEVELS_PER_UNION = 32


def connected_components(memberships: DataFrame, member: str, group: str) -> DataFrame:
    """Label each non-isolated member with its ``component``, identified by one of its members.

    Nodes are ordered pseudo-randomly by hash. Each iteration contracts every node into its
    lowest-ranked neighbour, shrinking the graph by a constant factor, so even a long chain takes a
    logarithmic number of iterations (Łącki, Mirrokni and Włodarczyk, "Connected components at scale
    via local contractions", 2018). The order is fixed across iterations, so a large cluster, whose
    representative has a low rank, absorbs all its neighbours in one iteration.
    """
    rows = checkpoint_df(memberships.selectExpr(f"{member} AS a", f"{group} AS grp"))
    representative_expr = "min_by(a, xxhash64(a))"
    representatives = aggregate(
        rows, ["grp"], b=representative_expr, shared="min(a) < max(a)"
    ).filter("shared")
    edges = _deduplicate_edges(lookup_join(rows, representatives, ["grp"]))

    contractions = []
    while not edges.isEmpty():
        parents = _choose_parents(edges)
        contractions.append(parents)
        hot_key_sample = HotKeySample(edges, ["a"], ["b"])
        contracted_edges = _replace_with_parent(edges, parents, "a", hot_key_sample)
        contracted_edges = _replace_with_parent(
            contracted_edges, parents, "b", hot_key_sample
        )
        edges = _deduplicate_edges(contracted_edges)

    labels = contractions.pop() if contractions else edges.toDF("node", "parent")
    for parents in reversed(contractions):
        pointers = parents.toDF("start", "via")
        labels = _replace_with_parent(
            pointers, checkpoint_if_large(labels), "via"
        ).toDF("node", "parent")
    return labels.toDF(member, "component")


def _deduplicate_edges(pairs: DataFrame) -> DataFrame:
    edges = pairs.filter("a != b").selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    return checkpoint_df(edges.distinct())


def _choose_parents(edges: DataFrame) -> DataFrame:
    """Assign each node a ``parent`` by following minimum-hash neighbours for a few hops."""
    rank_exprs = ", ".join(
        f"struct(xxhash64({endpoint}) AS rank, {endpoint} AS node)" for endpoint in "ab"
    )
    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS node", f"least({rank_exprs}) AS lowest"
    )
    min_neighbours = checkpoint_df(
        aggregate(endpoints, ["node"], parent="min(lowest).node")
    )
    pointers = min_neighbours.toDF("start", "via")
    hot_key_sample = HotKeySample(pointers, ["via"])
    for _ in range(_POINTER_JUMPS):
        pointers = _replace_with_parent(pointers, min_neighbours, "via", hot_key_sample)
    return checkpoint_if_large(pointers.toDF("node", "parent"))


def _replace_with_parent(
    df: DataFrame,
    parents: DataFrame,
    column: str,
    keys_from: HotKeySample | None = None,
) -> DataFrame:
    joined = lookup_join(
        df, parents.toDF(column, "_parent"), [column], "left", keys_from
    )
    return joined.selectExpr(
        *(
            f"coalesce(_parent, {name}) AS {name}" if name == column else name
            for name in df.columns
        )
    )


def shortest_hop_counts(
    sources: DataFrame, memberships: DataFrame, member: str, group: str
) -> DataFrame:
    """Return the minimum number of groups (``hops``) from any source to each reachable member.

    Runs a breadth-first search with no depth limit. The graph is undirected, so each new level
    only needs to be checked against the previous two. ``memberships`` is scanned twice per level,
    so it should be materialised or checkpointed, but only frontier rows are shuffled.
    """
    hot_key_sample = HotKeySample(memberships, [member], [group])
    frontier = previous_frontier = checkpoint_df(sources.select(member).distinct())
    levels = [extend(frontier, hops="0")]
    for hops in itertools.count(1):
        groups = (
            semi_join(memberships, frontier, [member], hot_key_sample)
            .select(group)
            .distinct()
        )
        neighbours = semi_join(
            memberships, checkpoint_if_large(groups), [group], hot_key_sample
        ).select(member)
        flagged = extend(neighbours, _new="true").union(
            extend(frontier.union(previous_frontier), _new="false")
        )
        unvisited = (
            aggregate(flagged, [member], _new="bool_and(_new)")
            .filter("_new")
            .select(member)
        )
        previous_frontier = frontier
        frontier = checkpoint_df(unvisited)
        if frontier.isEmpty():
            break
        levels.append(extend(frontier, hops=str(hops)))
        if len(levels) == _LEVELS_PER_UNION:
            levels = [checkpoint_df(union_all(levels).hint("rebalance"))]
    return union_all(levels)
