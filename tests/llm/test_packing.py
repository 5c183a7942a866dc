import random
import tracemalloc
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallygrid.llm.bin_completion import best_fit_decreasing, pack_sizes
from tallygrid.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tests.llm.samples import EDGE_CASE_ROWS, documents, random_text, make_word_encoding


def optimal_bin_count(sizes, capacity):
    @cache
    def min_bins(n_placed, residuals):
        if n_placed == len(sizes):
            return len(residuals)
        size = sizes[n_placed]
        choices = (*residuals, capacity)
        return min(
            min_bins(
                n_placed + 1,
                tuple(sorted((*residuals[:i], residual - size, *residuals[i + 1 :]))),
            )
            for i, residual in enumerate(choices)
            if residual >= size
        )

    return min_bins(0, ())


def assert_valid_packing(bins, sizes, capacity):
    assert sorted(size for sizes_in_bin in bins for size in sizes_in_bin) == sorted(
        sizes
    )
    assert all(0 < sum(sizes_in_bin) <= capacity for sizes_in_bin in bins)


def test_bin_completion_is_optimal_and_improves_on_best_fit():
    rng, n_improved = random.Random(0), 0
    for _ in range(700):
        capacity = rng.randint(9, 40)
        low, high = rng.choice([(1, capacity), (capacity // 5, capacity // 2 + 1)])
        sizes = sorted(
            (rng.randint(low, high) for _ in range(rng.randint(0, 11))), reverse=True
        )
        bins = pack_sizes(sizes, capacity, max_steps=10**6)
        assert_valid_packing(bins, sizes, capacity)
        assert len(bins) == optimal_bin_count(sizes, capacity), (sizes, capacity)
        n_improved += len(bins) < len(best_fit_decreasing(sizes, capacity))
    assert n_improved >= 10


@pytest.mark.parametrize("max_steps, n_bins", [(0, 2334), (50, 2334), (10_000, 2000)])
def test_large_pool_packing_improves_with_enough_steps(max_steps, n_bins):
    sizes = [820] * 2000 + [614] * 4000
    bins = pack_sizes(sizes, 2048, max_steps)
    assert_valid_packing(bins, sizes, 2048)
    assert len(bins) == n_bins


def test_deep_search_has_bounded_memory_per_bin():
    rng = random.Random(0)
    sizes = [rng.randint(300, 1100) for _ in range(1500)]
    tracemalloc.start()
    try:
        bins = pack_sizes(sizes, 2048, max_steps=1500)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert_valid_packing(bins, sizes, 2048)
    assert len(bins) < len(best_fit_decreasing(sizes, 2048))
    assert peak_bytes < 20_000 * len(bins)


def test_evicting_subset_sum_tables_does_not_change_packing(monkeypatch):
    rng = random.Random(0)
    pools = [[rng.randint(20, 52) for _ in range(120)] for _ in range(30)]

    def pack_pools(max_cached_tables):
        monkeypatch.setattr(
            "tallygrid.llm.bin_completion.HELD_TABLES", max_cached_tables
        )
        return [pack_sizes(sizes, 100, max_steps=1000) for sizes in pools]

    assert pack_pools(1) == pack_pools(5) == pack_pools(10**6)


def test_rejects_sizes_above_capacity():
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_sizes([3, 9], 8, 10)


def test_all_pieces_are_packed_at_contiguous_offsets(spark):
    capacity = 256
    tokenizer = Tokenizer.from_file(make_word_encoding(0).path)
    rows = [*EDGE_CASE_ROWS, (20, "a " * 255), (21, "a " * 256)]
    rows += [(n, random_text(n, n % 90)) for n in range(600)]
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), capacity)):
            expected[doc_id, piece, start, ids[start : start + capacity].tobytes()] += 1

    pieces = split_into_pieces(documents(spark, rows), make_word_encoding(0), capacity)
    packed = pack_pieces(
        pieces.selectExpr("*", "'own' AS offset"), capacity, pool_pieces=500
    )
    actual = sorted(packed.collect(), key=lambda row: row.offset)
    assert (
        Counter((row.doc_id, row.piece, row.start, row.ids) for row in actual)
        == expected
    )
    sequences = defaultdict(bytes)
    for row in actual:
        assert 4 * row.offset == len(sequences[row.sequence_id])
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id] += row.ids
    assert len(sequences) <= 1.01 * sum(row.length for row in actual) / capacity
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    } == sequences


def test_payload_columns_bypass_packing_udf_and_are_preserved(spark, monkeypatch):
    pieces = spark.range(200).selectExpr(
        "id AS row",
        "1 + id % 8 AS length",
        "binary(repeat(string(id), 2000)) AS `token.ids`",
    )
    udf_input_types = []
    map_in_arrow = type(pieces).mapInArrow

    def spy_map_in_arrow(df, *args):
        udf_input_types.extend(dtype for _, dtype in df.dtypes)
        return map_in_arrow(df, *args)

    monkeypatch.setattr(type(pieces), "mapInArrow", spy_map_in_arrow)
    packed = pack_pieces(pieces.union(pieces), capacity=8, pool_pieces=150)
    assert set(udf_input_types) == {"bigint"}
    assert packed.columns == [*pieces.columns, "sequence_id", "offset"]
    actual = packed.collect()
    assert sorted(row[:3] for row in actual) == sorted(map(tuple, pieces.collect() * 2))
    assert len({row[3:] for row in actual}) == 400
