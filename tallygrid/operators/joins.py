"""Equi-joins that handle key skew and broadcast only inputs measured to be small."""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from tallygrid.functions.sql import case_when, is_in
from tallygrid.operators.frames import aggregate, extend
from tallygrid.sources.scratch import checkpoint_df
from tallygrid.sources.sizes import get_broadcast_threshold, estimate_size_bytes

SAMPLE_FRACTION = 0.01

# Maximum Bloom filter size in 64-bit words, enough for about ten million keys.
BLOOM_FILTER_WORDS = 1 << 20


class HotKeySample:
    """Detects a table's hot keys for one or more joins from a single, lazily computed sample."""

    def __init__(self, rows: DataFrame, *join_keys: Sequence[str]) -> None:
        self._rows = rows
        self._hashes = list(map(_hash_columns, join_keys))

    def salts(self, on: Sequence[str]) -> dict[int, list[int]]:
        """Return the hashes of a join's hot keys, grouped by their number of salt buckets.

        A key is hot if it would fill more than a quarter of a shuffle partition.
        """
        return self._salts_by_join[self._hashes.index(_hash_columns(on))]

    @cached_property
    def _salts_by_join(self) -> list[dict[int, list[int]]]:
        num_buckets = 4 * int(
            self._rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        key_hashes = self._rows.selectExpr(f"array({', '.join(self._hashes)}) AS keys")
        sampled_keys = key_hashes.sample(SAMPLE_FRACTION, seed=0).selectExpr(
            "posexplode(keys) AS (n, key)"
        )
        key_counts = sampled_keys.groupingSets(
            [["n", "key"], ["n"]], "n", "key"
        ).count()
        # Each join has fewer than `num_buckets` hot keys, so this collects them all and the totals.
        top_counts = key_counts.orderBy("count", ascending=False).take(
            num_buckets * len(self._hashes)
        )
        hot_keys = [defaultdict(list) for _ in self._hashes]
        for join_index, key, count in top_counts:
            num_salts = math.ceil(num_buckets * count / top_counts[0]["count"])
            if key is not None and count > 1 and num_salts > 1:
                hot_keys[join_index][num_salts].append(key)
        return hot_keys


def fits_in_broadcast(df: DataFrame, copies: int = 1) -> bool:
    """Check whether ``copies`` times the source data size is within the broadcast threshold.

    The source size is an upper bound only if ``df`` filters, projects or aggregates that data.
    Checkpoint any transformation that multiplies rows before calling this.
    """
    return copies * estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def checkpoint_if_large(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` so that its size is known, unless its inputs are already small."""
    return df if fits_in_broadcast(df) else checkpoint_df(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` fits the threshold; otherwise return it unchanged."""
    return df.hint("broadcast") if fits_in_broadcast(df) else df


def hint_shuffle_if_large(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint unless ``df`` is small enough to broadcast.

    Spark estimates a projection's size as its share of the table's compressed files, which can
    lead it to collect millions of rows on the driver for a broadcast.
    """
    return df if fits_in_broadcast(df) else df.hint("merge")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | HotKeySample | None = None,
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a lookup table of any size.

    A small lookup is broadcast to avoid shuffling ``rows``. A large one is joined with
    :func:`salted_join`, which documents the remaining arguments.
    """
    if fits_in_broadcast(lookup):
        return rows.join(lookup.hint("broadcast"), list(on), how)
    return salted_join(rows, lookup, on, how, keys_from)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | HotKeySample | None = None,
) -> DataFrame:
    """Run a shuffle join that salts hot keys, including null, to spread them across tasks.

    Only lookup rows with hot keys are replicated. Hot keys are detected by sampling, which affects
    partition balance but never the result.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        keys_from: A cheaper DataFrame with the same keys to sample when ``rows`` is itself a join,
            or a sample shared by several joins.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied lookup rows")
    sample = rows if keys_from is None else keys_from
    hot_keys = (
        sample if isinstance(sample, HotKeySample) else HotKeySample(sample, on)
    ).salts(on)
    if not hot_keys:
        return rows.join(lookup, list(on), how)
    num_salts = case_when(
        {n: is_in(_hash_columns(on), hashes) for n, hashes in hot_keys.items()},
        otherwise=1,
    )
    # Salting by input partition ID spreads even identical rows and is stable across task retries.
    salted_rows = extend(rows, _salt=f"spark_partition_id() % {num_salts}")
    salted_lookup = extend(lookup, _salt=f"explode(sequence(0, {num_salts} - 1))")
    return salted_rows.join(salted_lookup, [*on, "_salt"], how).drop("_salt")


def flag_possible_matches(
    rows: DataFrame, keys: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Add ``_may_match``, true for all rows whose key is in ``keys`` and a few false positives.

    Use this to prefilter a large table before the shuffle of a join or merge. The keys are stored
    in a fixed-size blocked Bloom filter, so it works for any number of keys. Null keys match.
    """
    key_hash = _hash_columns(on)
    word_index = f"pmod(shiftright({key_hash}, 18), {BLOOM_FILTER_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    cast_keys = keys.select([keys[name].cast(dict(rows.dtypes)[name]) for name in on])
    bloom_filter = aggregate(
        extend(cast_keys, _word=word_index), ["_word"], _bits=f"bit_or({bitmask})"
    )
    probed = extend(rows, _word=word_index).join(
        bloom_filter.hint("broadcast"), "_word", "left"
    )
    return probed.selectExpr(
        *rows.columns, f"(~_bits & ({bitmask})) <=> 0 AS _may_match"
    )


def semi_join(
    rows: DataFrame,
    keys: DataFrame,
    on: Sequence[str],
    keys_from: HotKeySample | None = None,
) -> DataFrame:
    """Return the rows whose key is in ``keys``, shuffling only likely matches.

    ``keys`` must be stored or checkpointed.
    """
    if not fits_in_broadcast(keys):
        rows = (
            flag_possible_matches(rows, keys, on)
            .filter("_may_match")
            .drop("_may_match")
        )
    return lookup_join(rows, keys, on, "left_semi", keys_from)


def _hash_columns(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(columns)})"
