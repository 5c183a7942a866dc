"""Near-duplicate detection: Order MinHash finds candidates and banded alignment verifies them.

1. Texts with identical word sequences collapse into one node, so exact duplicates add no work.
2. Nodes that share a sketch form a group. Oversized groups are split into smaller ones that still
   cover every similar pair (see ``build_prefix_groups``).
3. Each member is aligned with its group's leader. This resolves a group of any size in linear time
   if all its members are near duplicates of each other.
4. Members outside their group's largest class are compared with all members of the other classes,
   so no link is missed.

Candidate pairs are never materialised as rows. Tasks compare bounded blocks of texts and emit only
links that merge two classes. The duplicate classes are the connected components of these links.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tallygrid.llm.batches import build_list_array, iter_text_slices
from tallygrid.llm.block_comparer import BLOCK_KMERS, BlockComparer
from tallygrid.llm.corpus import (
    DOC_KEY,
    DOC_KEY_TYPE,
    VALID_TEXT,
    SaltedGroups,
    doc_id_from_key,
    filter_documents_by_key,
    hint_shuffle_join,
)
from tallygrid.llm.order_minhash import OrderMinHash
from tallygrid.llm.prefix_groups import build_prefix_groups
from tallygrid.operators.frames import aggregate, extend
from tallygrid.operators.graph import connected_components
from tallygrid.sources.scratch import checkpoint_df, checkpoint_with_aggregates

LARGE_BUCKET_THRESHOLD = 16
FIRST_PROBES = 1024


def find_near_duplicates(
    docs: DataFrame,
    minhash: OrderMinHash = OrderMinHash(),
    crowded_bucket: int = LARGE_BUCKET_THRESHOLD,
    block_kmers: int = BLOCK_KMERS,
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (its smallest id), ``class_size`` and ``kept`` per row.

    Matching is transitive: if A matches B and B matches C, all three form one class. Exactly one
    row per class is kept, the one with the smallest id, even if that row is duplicated. Null ids
    sort last. Null, empty and blank texts form one class. Empty input gives empty output.

    Args:
        crowded_bucket: Buckets with more texts than this are regrouped.
        block_kmers: Approximate number of k-mers a task compares at once. Neither limit affects
            recall.
    """
    return _assign_duplicate_classes(
        docs, minhash, crowded_bucket, block_kmers
    ).selectExpr(
        f"{doc_id_from_key('doc')} AS doc_id",
        f"{doc_id_from_key('winner.doc')} AS class_id",
        "class_size",
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, with all columns unchanged."""
    classes = _assign_duplicate_classes(
        docs, minhash, LARGE_BUCKET_THRESHOLD, BLOCK_KMERS
    )
    return filter_documents_by_key(docs, classes.filter("kept").select("doc"))


def _assign_duplicate_classes(
    docs: DataFrame, minhash: OrderMinHash, crowded_bucket: int, block_kmers: int
) -> DataFrame:
    keyed_docs = docs.selectExpr(f"{DOC_KEY} AS doc", f"{VALID_TEXT} AS text")
    by_words = SaltedGroups(
        checkpoint_df(_compute_sketches(keyed_docs, minhash)),
        ["words"],
        spread_by="row",
    )
    nodes = checkpoint_df(
        by_words.totals(
            node="min(row)",
            first="min(struct(doc, row))",
            copies="count(*)",
            size="min(size)",
            sketches="any_value(sketches)",
        )
    )
    buckets = checkpoint_df(_find_shared_buckets(nodes, crowded_bucket))
    texts, (n_kmers, n_large_bucket_kmers) = checkpoint_with_aggregates(
        _get_candidate_texts(keyed_docs, nodes, buckets),
        "coalesce(sum(size), 0)",
        "coalesce(sum(size) FILTER (WHERE crowded), 0)",
    )
    members = buckets.filter("NOT crowded").selectExpr("grp", "node", "0D AS oddity")
    if n_large_bucket_kmers:
        regrouped = build_prefix_groups(
            texts.filter("crowded"), n_large_bucket_kmers, minhash
        )
        members = checkpoint_df(members.union(regrouped))
    labels = _cluster_similar_nodes(
        members, BlockComparer(texts, minhash, n_kmers, block_kmers)
    )

    labelled = _add_class_labels(nodes.drop("sketches"), labels).withColumnRenamed(
        "_salts", "row_salts"
    )
    by_class = SaltedGroups(labelled, ["class"], spread_by="node")
    classes = by_class.join(
        by_class.totals(winner="min(first)", class_size="sum(copies)")
    )
    doc_classes = by_words.join(
        classes.selectExpr("words", "row_salts AS _salts", "winner", "class_size")
    )
    return extend(doc_classes, kept="row = winner.row")


def _compute_sketches(keyed_docs: DataFrame, minhash: OrderMinHash) -> DataFrame:
    """Compute each document's ``row`` id, ``words`` digest, k-mer count and sketches."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            sequences = minhash.kmers(batch["text"])
            sketches = np.concatenate(list(map(minhash.sketch, sequences))).view(
                np.int64
            )
            yield pa.record_batch(
                {
                    "doc": batch["doc"],
                    "words": list(map(xxhash.xxh3_128_digest, sequences)),
                    "size": list(map(len, sequences)),
                    "sketches": build_list_array(
                        sketches, [minhash.sketches] * len(batch)
                    ),
                }
            )

    schema = f"doc {DOC_KEY_TYPE}, words binary, size long, sketches array<long>"
    return extend(
        keyed_docs.mapInArrow(sketch_batches, schema),
        row="monotonically_increasing_id()",
    )


def _find_shared_buckets(nodes: DataFrame, crowded_bucket: int) -> DataFrame:
    """Return the members of each multi-node bucket. Identical member sets share one ``grp``."""
    entries = nodes.selectExpr("explode(sketches) AS sketch", "node")
    by_sketch = SaltedGroups(entries, ["sketch"], spread_by="node")
    shared_sketches = by_sketch.totals(
        n="count(*)", grp="bit_xor(xxhash64(node))"
    ).filter("n > 1")
    members = by_sketch.join(shared_sketches)
    return members.selectExpr(
        "grp", "node", f"n > {crowded_bucket} AS crowded"
    ).distinct()


def _get_candidate_texts(
    keyed_docs: DataFrame, nodes: DataFrame, buckets: DataFrame
) -> DataFrame:
    """Return one ``text`` per node in a shared bucket, flagging nodes in any oversized bucket."""
    candidates = aggregate(buckets, ["node"], crowded="max(crowded)")
    candidates = nodes.selectExpr("node", "first.doc", "size").join(
        hint_shuffle_join(candidates), "node"
    )
    numbered = extend(
        keyed_docs, place="row_number() OVER (PARTITION BY doc ORDER BY doc)"
    )
    return (
        numbered.filter("place = 1")
        .join(hint_shuffle_join(candidates), "doc")
        .drop("doc", "place")
    )


def _cluster_similar_nodes(members: DataFrame, comparer: BlockComparer) -> DataFrame:
    """Assign a ``component`` label to each ``node`` that matches another in one of its groups."""
    by_group = SaltedGroups(members, ["grp"], spread_by="node")
    leaders = by_group.totals(leader="min(struct(oddity, node)).node")
    followers = by_group.join(leaders).filter("node != leader").select("leader", "node")
    followers = checkpoint_df(followers.distinct())
    probes = followers.selectExpr(
        "leader AS arena", "leader AS node", "leader AS class"
    ).distinct()
    targets = followers.selectExpr("leader AS arena", "node", "node AS class")
    labels = _label_components(comparer.links(probes, targets))

    # Merge comparison groups (`arena`) whose leaders share a class to avoid repeated comparisons.
    by_leader = SaltedGroups(
        _add_class_labels(followers, labels), ["leader"], spread_by="node"
    )
    leader_classes = _add_class_labels(
        by_leader.totals().withColumnRenamed("leader", "node"), labels
    )
    targets = by_leader.join(
        leader_classes.selectExpr("node AS leader", "class AS arena", "_salts")
    )
    return _link_remaining_nodes(
        targets.select("arena", "node", "class").distinct(), labels, comparer
    )


def _link_remaining_nodes(
    targets: DataFrame, labels: DataFrame, comparer: BlockComparer
) -> DataFrame:
    """Update labels by comparing nodes outside each ``arena``'s largest class to its other nodes.

    These outliers are probed in exponentially growing batches. If they are all near duplicates
    that had a dissimilar leader, the first batch links them all and the rest need no probing.
    """
    probe_limit = FIRST_PROBES
    while True:
        flagged, (n_pending,) = checkpoint_with_aggregates(
            _choose_probes(targets, probe_limit), "count_if(is_stray AND NOT has_turn)"
        )
        links = comparer.links(
            flagged.filter("has_turn")[targets.columns], flagged[targets.columns]
        )
        if not links.isEmpty():
            labels = _label_components(links.union(labels.select("component", "node")))
        if not n_pending:
            return labels
        targets = _add_class_labels(
            flagged.filter("NOT has_turn").select("arena", "node"), labels
        )
        probe_limit *= 16


def _choose_probes(targets: DataFrame, probe_limit: int) -> DataFrame:
    """Flag outliers (``is_stray``) and sample about ``probe_limit`` per group (``has_turn``)."""
    targets = checkpoint_df(targets)
    class_sizes = aggregate(targets, ["arena", "class"], n="count(*)")
    group_stats = aggregate(
        class_sizes,
        ["arena"],
        largest="max(struct(n, class)).class",
        n_strays="sum(n) - max(n)",
    )
    by_group = SaltedGroups(targets, ["arena"], spread_by="node")
    unresolved = by_group.totals().join(
        hint_shuffle_join(group_stats.filter("n_strays > 0")), "arena"
    )
    return extend(
        by_group.join(unresolved),
        is_stray="class != largest",
        has_turn=f"is_stray AND pmod(xxhash64({probe_limit}, node), n_strays) < {probe_limit}",
    )


def _label_components(links: DataFrame) -> DataFrame:
    star_edges = links.selectExpr("explode(array(a, b)) AS node", "a AS centre")
    return checkpoint_df(connected_components(star_edges, "node", "centre"))


def _add_class_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    joined = rows.join(hint_shuffle_join(labels), "node", "left")
    return joined.selectExpr(
        "* EXCEPT (component)", "coalesce(component, node) AS class"
    )
