"""Train a byte-level quality classifier on labelled documents and use it to filter a corpus."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrid.llm.batches import SLICE_BYTES, slice_by_size
from tallygrid.llm.byte_cnn import ByteNetwork, train_network
from tallygrid.llm.corpus import hint_shuffle_join
from tallygrid.operators.frames import aggregate, extend
from tallygrid.sources.scratch import checkpoint_df


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4000,
    max_bytes: int = 32 << 20,
    max_example_bytes: int = 512 << 10,
) -> ByteNetwork:
    """Train a classifier on the documents that have a ``quality`` of 0 or 1 in ``labels``.

    Null labels and ids with conflicting labels are excluded. With no training examples, the network
    scores every text 0.5. Training is deterministic and independent of partitioning.

    Args:
        max_examples: Maximum number of training documents, sampled by a hash of their ids.
        max_bytes: Maximum total text size. Sampling stops early rather than truncating a text.
        max_example_bytes: Longer texts are excluded from training, but are still scored in full.
    """
    valid_labels = labels.filter("quality IN (0, 1)")
    label_ranges = aggregate(
        valid_labels, ["doc_id"], label="min(quality)", highest="max(quality)"
    )
    consistent_labels = label_ranges.filter("label = highest").selectExpr(
        "doc_id", "label", "xxhash64(doc_id) AS lot"
    )
    matched_labels = consistent_labels.join(
        hint_shuffle_join(docs.select("doc_id")), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy("lot").limit(max_examples)

    texts = docs.selectExpr("doc_id", "binary(coalesce(text, '')) AS text")
    labelled_texts = texts.join(sampled_labels.hint("broadcast"), "doc_id").selectExpr(
        "struct(lot, xxhash64(text), monotonically_increasing_id()) AS place",
        "length(text) AS n_bytes",
        "text",
        "label",
    )
    examples = checkpoint_df(labelled_texts.filter(f"n_bytes <= {max_example_bytes}"))
    # Apply the byte budget using sizes alone, so texts that exceed it are never moved or collected.
    sizes = examples.select("place", "n_bytes").orderBy("place").limit(max_examples)
    cumulative_sizes = extend(sizes, total="sum(n_bytes) OVER (ORDER BY place)")
    within_budget = cumulative_sizes.filter(f"total <= {max_bytes}")
    rows = sorted(
        examples.join(within_budget.hint("broadcast"), "place", "left_semi").collect()
    )
    return train_network([row.text for row in rows], [row.label for row in rows])


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its quality is 1.

    The score depends only on the full text, with null treated as an empty string. Rows are scored
    independently, so null and duplicate ids pass through. Empty input returns an empty DataFrame.
    """
    return docs.select("doc_id", _quality_score_column(network).alias("score"))


def drop_low_quality(
    docs: DataFrame, network: ByteNetwork, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, whose :func:`score_quality` score is at least ``min_score``."""
    return docs.filter(_quality_score_column(network) >= min_score)


def _quality_score_column(network: ByteNetwork) -> Column:
    def quality_score(texts: pa.Array) -> pa.Array:
        slices = slice_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES)
        scores = [
            network.probabilities(texts[row_slice].to_pylist()) for row_slice in slices
        ]
        return pa.array(np.concatenate([[], *scores]))

    return F.arrow_udf(quality_score, "double")(F.expr("binary(coalesce(text, ''))"))
