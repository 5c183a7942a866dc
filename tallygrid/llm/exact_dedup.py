"""Exact deduplication in three stages, so that no single task processes a whole skewed group.

1. Each task pre-aggregates identical texts within every batch that it reads.
2. These partial aggregates are merged within (digest, salt) groups.
3. The per-salt results, at most one per salt and text, are merged globally.

Digests are only used for partitioning; every stage compares the full text. An initial pass over
the digests alone identifies the texts that occur once. A Bloom filter of the duplicate digests
keeps most of these texts out of the first shuffle, and none reaches a later stage.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallygrid.llm.batches import build_list_array
from tallygrid.llm.corpus import (
    DOC_KEY,
    DOC_KEY_TYPE,
    WHITESPACE,
    doc_id_from_key,
    filter_documents_by_key,
    salt_expr,
    hint_shuffle_join,
)
from tallygrid.operators.frames import aggregate, extend_without_inlining, extend
from tallygrid.operators.joins import flag_possible_matches
from tallygrid.sources.scratch import checkpoint_df

SHA256 = "unhex(sha2(content, 256))"

# Matches any run of whitespace except a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = rf"[{WHITESPACE}](?:[{WHITESPACE}]+|(?<!\x20))"


def find_exact_duplicates(docs: DataFrame, digest: str = SHA256) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the binary ``digest`` per row.

    Texts are duplicates if they are identical after collapsing each run of whitespace to a single
    space; null is treated as empty. Exactly one row per group is kept, the one with the smallest
    id, even if that row is itself duplicated. Null ids sort last. Empty input gives empty output.

    Args:
        digest: A SQL hash expression over ``content``, the normalized bytes. Collisions only
            affect performance and never merge different texts.
    """
    return _mark_duplicates(docs, digest).selectExpr(
        f"{doc_id_from_key('doc')} AS doc_id",
        f"{doc_id_from_key('winner')} AS keep_id",
        "group_size",
        "kept",
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the full, unmodified rows that :func:`find_exact_duplicates` marks as kept."""
    return filter_documents_by_key(
        docs, _mark_duplicates(docs, SHA256).filter("kept").select("doc")
    )


def _mark_duplicates(docs: DataFrame, digest: str) -> DataFrame:
    content = f"binary(regexp_replace(coalesce(text, ''), r'{_IRREGULAR_WHITESPACE_PATTERN}', ' '))"
    keyed = docs.selectExpr(f"{DOC_KEY} AS doc", f"{content} AS content")
    hashed = extend_without_inlining(keyed, digest=digest)
    salts = f"collect_set({salt_expr(docs, 'doc')})"
    digest_counts = checkpoint_df(
        aggregate(hashed, ["digest"], n="count(*)", doc="min(doc)", salts=salts)
    )
    unique_docs = digest_counts.filter("n = 1").selectExpr(
        "doc", "doc AS winner", "n AS group_size", "true AS kept", "digest"
    )
    duplicate_digests = digest_counts.filter("n > 1").selectExpr(
        "digest", "explode(salts) AS salt"
    )
    candidates = (
        flag_possible_matches(hashed, duplicate_digests, ["digest"])
        .filter("_may_match")
        .drop("_may_match")
    )
    salted = checkpoint_df(
        _merge_within_salts(_aggregate_within_batches(candidates), duplicate_digests)
    )
    return unique_docs.unionByName(_merge_across_salts(salted))


def _aggregate_within_batches(df: DataFrame) -> DataFrame:
    """Return one row per distinct text per batch, with its ``members``, salted by the lowest key."""

    def group_by_content(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = batch["content"].dictionary_encode()
            codes = encoded.indices.to_numpy()
            order = np.argsort(codes)
            sizes = np.bincount(codes)
            yield pa.record_batch(
                {
                    "digest": batch["digest"].take(order[np.cumsum(sizes) - 1]),
                    "content": encoded.dictionary,
                    "members": build_list_array(batch["doc"].take(order), sizes),
                }
            )

    schema = f"digest binary, content binary, members array<{DOC_KEY_TYPE}>"
    groups = df.mapInArrow(group_by_content, schema)
    return extend(
        groups, local_winner="array_min(members)", salt=salt_expr(df, "local_winner")
    )


def _merge_within_salts(
    local_groups: DataFrame, duplicate_digests: DataFrame
) -> DataFrame:
    """Merge the batch-level groups of duplicate digests within each salt.

    Only the first group per salt and text, flagged by ``leads``, retains its ``content``.
    """
    window_spec = "PARTITION BY digest, salt, content"
    merged = extend(
        local_groups.join(
            hint_shuffle_join(duplicate_digests), ["digest", "salt"], "left_semi"
        ),
        salt_winner=f"min(local_winner) OVER ({window_spec})",
        salt_size=f"sum(size(members)) OVER ({window_spec})",
        leads=f"row_number() OVER ({window_spec} ORDER BY local_winner) = 1",
    )
    return merged.selectExpr(
        "* EXCEPT (content)", "if(leads, content, NULL) AS content"
    )


def _merge_across_salts(salted: DataFrame) -> DataFrame:
    """Select each text's canonical document across salts and join it back to every member."""
    canonical_docs = salted.filter("leads").selectExpr(
        "salt_winner",
        "min(salt_winner) OVER (PARTITION BY digest, content) AS winner",
        "sum(salt_size) OVER (PARTITION BY digest, content) AS group_size",
    )
    members = salted.join(hint_shuffle_join(canonical_docs), "salt_winner").selectExpr(
        "posexplode(sort_array(members)) AS (place, doc)",
        "winner",
        "group_size",
        "leads",
        "digest",
    )
    return members.selectExpr(
        "doc",
        "winner",
        "group_size",
        "leads AND place = 0 AND doc = winner AS kept",
        "digest",
    )
