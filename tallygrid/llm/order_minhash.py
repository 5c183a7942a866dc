"""Order MinHash sketches of word k-mers, a locality-sensitive hash for edit similarity.

Each text is represented as a sequence of word k-mers (shingles). The similarity of two texts is
``1 - edits / longer length``, where an edit inserts, deletes or replaces one k-mer.

Standard MinHash treats a text as a set. Order MinHash (Marçais, DeBlasio, Pandey and Kingsford,
"Locality-sensitive hashing for the edit distance", 2019) labels each k-mer with its occurrence
number, selects the smallest few under a random permutation, and records them in text order.
Texts that repeat or reorder the same phrases therefore get different sketches.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from tallygrid.llm.batches import list_lengths, lengths_to_offsets, split_words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INITIAL_BAND_WIDTH = 16


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity threshold and sketching parameters for near-duplicate detection.

    With the defaults, a pair exactly at the threshold shares at least one sketch with probability
    99.9% or higher, and more similar pairs almost always do.

    Attributes:
        words: Number of words per k-mer. A shorter text, even an empty one, is a single k-mer.
        threshold: Minimum edit similarity for near duplicates.
        minima: Number of k-mers per sketch.
        sketches: Number of sketches, each using its own permutation.
    """

    words: int = 5
    threshold: float = 0.8
    minima: int = 3
    sketches: int = 32

    def kmers(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the 64-bit hashes of each text's k-mers, in text order."""
        word_lists = split_words(texts)
        encoded = word_lists.flatten().dictionary_encode()
        vocab = encoded.dictionary.cast(pa.binary()).to_pylist()
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
        )
        word_hashes = vocab_hashes.take(encoded.indices.to_numpy())
        kmer_hashes = _rolling_hashes(word_hashes, self.words)
        return [
            (
                kmer_hashes[start : end - self.words + 1]
                if end - start >= self.words
                else _rolling_hashes(word_hashes[start:end], end - start)
            )
            for start, end in pairwise(
                lengths_to_offsets(list_lengths(word_lists)).tolist()
            )
        ]

    def sketch(self, kmers: np.ndarray) -> np.ndarray:
        """Return one hash per permutation, combining its lowest-ranked k-mers in text order."""
        occurrence_hashes = (hash_kmer_occurrences(kmers) >> 32).astype(np.uint32)
        seeds = _mix_hashes(np.arange(1, self.sketches + 1, dtype=np.uint64))
        batch_size = max(1, (1 << 20) // len(kmers))
        positions = np.empty((self.sketches, min(self.minima, len(kmers))), np.int64)
        for start in range(0, self.sketches, batch_size):
            ranks = np.outer(
                (seeds[start : start + batch_size] | 1).astype(np.uint32),
                occurrence_hashes,
            )
            for column in positions[start : start + batch_size].T:
                column[:] = ranks.argmin(axis=1)
                ranks[np.arange(len(ranks)), column] = np.iinfo(np.uint32).max
        hashes = seeds
        for column in np.sort(positions, axis=1).T:
            hashes = _mix_hashes(hashes ^ kmers[column])
        return hashes

    def max_edits(self, length: int) -> int:
        """Return the maximum edit distance allowed when the longer text has ``length`` k-mers."""
        return int((1 - self.threshold) * length + 1e-9)

    def are_similar(self, a: np.ndarray, b: np.ndarray) -> bool:
        """Return whether two k-mer sequences meet the similarity threshold. The check is exact.

        A narrow band around the diagonal is enough for most near duplicates. The band is widened
        until the pair matches or it covers every alignment that could meet the threshold.
        """
        max_distance = self.max_edits(max(len(a), len(b)))
        max_band = (max_distance - abs(len(a) - len(b))) // 2
        if max_band < 0:
            return False
        a, b = _strip_common_affixes(a, b)
        band = min(_INITIAL_BAND_WIDTH, max_band)
        while banded_edit_distance(a.tolist(), b.tolist(), band) > max_distance:
            if band == max_band:
                return False
            band = min(8 * band, max_band)
        return True


def hash_kmer_occurrences(kmers: np.ndarray) -> np.ndarray:
    """Hash each k-mer with its occurrence index so that repeated k-mers get distinct hashes."""
    sorted_kmers = np.sort(kmers)
    if np.any(sorted_kmers[1:] == sorted_kmers[:-1]):
        occurrence_indices = np.empty(len(kmers), np.uint64)
        run_offsets = np.arange(len(kmers)) - sorted_kmers.searchsorted(sorted_kmers)
        occurrence_indices[np.argsort(kmers, kind="stable")] = run_offsets
        kmers = kmers + occurrence_indices
    return _mix_hashes(kmers)


def banded_edit_distance(a: Sequence[int], b: Sequence[int], band: int) -> int:
    """Return the edit distance over alignments at most ``band`` outside the corner diagonals.

    Uses Myers's bit-parallel recurrence on a window of rows that slides down with each column
    (Hyyrö, 2003). The bit vectors ``vp`` and ``vn`` mark the column's positive and negative
    vertical deltas; ``hp`` marks positive horizontal deltas and ``d0`` zero diagonal deltas.
    """
    low = min(0, len(a) - len(b)) - band
    high = max(0, len(a) - len(b)) + band
    high_bit = 1 << (high - low)
    window_mask = 2 * high_bit - 1
    # Initialise rows above the matrix to their distance from it; the recurrence preserves this.
    vn = (2 << -low) - 1
    vp, cost_above = window_mask ^ vn, 1 - low
    for match_mask in _iter_match_masks(a, b, low, high):
        cost_above += 1 + (vp & 1) - (vn & 1)
        vp, vn = vp >> 1 | high_bit, vn >> 1
        d0 = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
        hp = (vn | ~(d0 | vp)) << 1 | 1
        vp = ((d0 & vp) << 1 | ~(d0 | hp)) & window_mask
        vn = d0 & hp & window_mask
    corner_mask = (2 << (len(a) - len(b) - low)) - 1
    return cost_above + (vp & corner_mask).bit_count() - (vn & corner_mask).bit_count()


def _iter_match_masks(
    a: Sequence[int], b: Sequence[int], low: int, high: int
) -> Iterator[int]:
    """For each ``b[j]``, yield a bitmask of its matches in rows ``j + low``..``j + high`` of ``a``.

    Each symbol's mask is relative to its first row in the window, so rare ones use little memory.
    """
    symbol_masks: dict[int, tuple[int, int]] = {}
    for j in range(-high, len(b)):
        if (entering_row := j + high) < len(a):
            first_row, bits = symbol_masks.get(a[entering_row], (entering_row, 0))
            symbol_masks[a[entering_row]] = first_row, bits | 1 << (
                entering_row - first_row
            )
        if j >= 0:
            first_row, bits = symbol_masks.get(b[j], (j, 0))
            yield bits << (first_row - j - low)
        if (leaving_row := j + low) >= 0 and (
            remaining_bits := symbol_masks.pop(a[leaving_row])[1] - 1
        ):
            shift = (remaining_bits & -remaining_bits).bit_length() - 1
            symbol_masks[a[leaving_row]] = leaving_row + shift, remaining_bits >> shift


def _strip_common_affixes(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for _ in range(2):
        n = min(len(a), len(b))
        prefix_length = int(np.append(a[:n] != b[:n], True).argmax())
        a = a[prefix_length:][::-1]
        b = b[prefix_length:][::-1]
    return a, b


def _rolling_hashes(word_hashes: np.ndarray, k: int) -> np.ndarray:
    hashes = np.zeros(max(0, len(word_hashes) - k + 1), np.uint64)
    for offset in range(k):
        hashes *= _HASH_MULTIPLIER
        hashes ^= word_hashes[offset : offset + len(hashes)]
    return hashes


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 31) * _HASH_MULTIPLIER
    values = (values ^ values >> 29) * _HASH_MULTIPLIER
    return values ^ values >> 32
