"""Token shard file format: a block-compressed wavelet matrix.

Bit plane 0 holds the most significant bit of every token id. Each subsequent plane holds the next
bit, after a stable sort of the ids by the previous bit
(Claude, Navarro and Ordóñez, "The wavelet matrix", 2015). Planes are split into independently
compressed blocks. Given the cumulative count of ones before each block, ``rank`` and ``select`` on
a plane read a single block, so a lookup never decompresses the whole file.

A file is a sequence of Zstandard frames followed by a footer. Integers are 64-bit little-endian::

    blocks      blocks of plane 0, then of plane 1, ...
    documents   document ids, then null flags for those ids, then document lengths
    directory   compressed size of each block, then the count of ones in each block
    footer      token count, plane count, bits per block, documents offset, directory offset, magic
"""

import struct
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard

from tallygrid.llm.batches import lengths_to_offsets

BLOCK_BITS = 1 << 18

_MAGIC = b"WAVELET1"
_FOOTER_FORMAT = "<5Q8s"


def write_matrix(
    file: BinaryIO,
    token_ids: np.ndarray,
    doc_ids: pa.Array,
    doc_lengths: np.ndarray,
    block_bits: int = BLOCK_BITS,
) -> None:
    """Write a shard from the documents' concatenated token ids, document ids and lengths."""
    compress = zstandard.ZstdCompressor(level=1, write_checksum=True).compress
    max_token_id = int(token_ids.max(initial=1))
    token_ids = token_ids.astype(np.min_scalar_type(max_token_id))
    block_sizes, popcounts = [], []
    for shift in reversed(range(max_token_id.bit_length())):
        bits = (token_ids & (1 << shift)) != 0
        for start in range(0, len(token_ids), block_bits):
            block = bits[start : start + block_bits]
            block_sizes.append(file.write(compress(np.packbits(block).tobytes())))
            popcounts.append(np.count_nonzero(block))
        token_ids = np.concatenate(
            [token_ids.compress(~bits), token_ids.compress(bits)]
        )

    documents = [doc_ids.fill_null(0), doc_ids.is_null(), doc_lengths]
    documents_offset = sum(block_sizes)
    directory_offset = documents_offset + file.write(
        compress(np.array(documents, "<i8").tobytes())
    )
    file.write(compress(np.array([block_sizes, popcounts], "<i8").tobytes()))
    shape = len(token_ids), max_token_id.bit_length(), block_bits
    file.write(
        struct.pack(_FOOTER_FORMAT, *shape, documents_offset, directory_offset, _MAGIC)
    )


class WaveletMatrix:
    """Random-access reader for a shard. Positions are token offsets from the start of the shard."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer_offset = file.size() - struct.calcsize(_FOOTER_FORMAT)
        footer = file.read_at(struct.calcsize(_FOOTER_FORMAT), max(footer_offset, 0))
        if footer_offset < 0 or not footer.endswith(_MAGIC):
            raise ValueError("not a token shard, or one that was cut short")
        fields = struct.unpack(_FOOTER_FORMAT, footer)
        (
            self.n_tokens,
            self._planes,
            self._block_bits,
            documents_offset,
            directory_offset,
            _,
        ) = fields
        self._file = file
        self._documents_range = documents_offset, directory_offset
        self._blocks = -(-self.n_tokens // self._block_bits)

        directory = np.frombuffer(self._frame(directory_offset, footer_offset), "<i8")
        block_sizes, popcounts = directory.reshape(2, self._planes, self._blocks)
        self._block_at = lengths_to_offsets(block_sizes.ravel())
        self._ones_before = np.array([lengths_to_offsets(plane) for plane in popcounts])
        bits_before = np.minimum(
            np.arange(self._blocks + 1) * self._block_bits, self.n_tokens
        )
        self._zeros_before = bits_before - self._ones_before

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document ids and lengths, in storage order."""
        table = np.frombuffer(self._frame(*self._documents_range), "<i8")
        doc_ids, null_mask, doc_lengths = table.reshape(3, len(table) // 3)
        return pa.array(doc_ids, mask=null_mask.astype(bool)), doc_lengths

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions."""
        positions = np.asarray(positions, np.int64)
        if np.any((positions < 0) | (positions >= self.n_tokens)):
            raise IndexError(f"the shard has {self.n_tokens} tokens")
        token_ids = np.zeros(len(positions), np.int64)
        for plane in range(self._planes):
            ranks, next_ranks = np.split(
                self._ones(plane, np.append(positions, positions + 1)), 2
            )
            bits = next_ranks - ranks
            token_ids = 2 * token_ids + bits
            positions = np.where(
                bits, self._zeros_before[plane, -1] + ranks, positions - ranks
            )
        return token_ids

    def rank(self, token: int, end: int | None = None) -> int:
        """Count a token's occurrences before position ``end``, by default in the whole shard."""
        low, high = self._final_range(token, self.n_tokens if end is None else end)
        return int(high - low)

    def select(self, token: int, occurrences: slice = slice(None)) -> np.ndarray:
        """Return the positions of a token in ascending order, sliced by ``occurrences``."""
        selected = range(*self._final_range(token, self.n_tokens))[occurrences]
        positions = np.arange(selected.start, selected.stop, selected.step)
        for shift, plane in enumerate(reversed(range(self._planes))):
            bit = token >> shift & 1
            positions = self._find(
                plane, bit, positions - bit * self._zeros_before[plane, -1]
            )
        return positions

    def decode(self) -> np.ndarray:
        """Decode all token ids by inverting each plane's sort, from the last plane to the first."""
        token_ids = np.zeros(self.n_tokens, np.min_scalar_type((1 << self._planes) - 1))
        for shift, plane in enumerate(
            reversed(range(self._planes if self.n_tokens else 0))
        ):
            bits = np.concatenate(
                [self._block(plane, block) for block in range(self._blocks)]
            )
            n_zeros = self._zeros_before[plane, -1]
            unsorted = np.empty_like(token_ids)
            unsorted[np.flatnonzero(~bits)] = token_ids[:n_zeros]
            unsorted[np.flatnonzero(bits)] = token_ids[n_zeros:] | (1 << shift)
            token_ids = unsorted
        return token_ids

    def _final_range(self, token: int, end: int) -> np.ndarray:
        """Return the range of a token's occurrences before ``end`` in the final sort order."""
        in_alphabet = 0 <= token < 1 << self._planes
        bounds = np.array([0, min(max(end, 0), self.n_tokens) if in_alphabet else 0])
        for plane, shift in enumerate(reversed(range(self._planes))):
            ranks = self._ones(plane, bounds)
            bounds = (
                self._zeros_before[plane, -1] + ranks
                if token >> shift & 1
                else bounds - ranks
            )
        return bounds

    def _ones(self, plane: int, positions: np.ndarray) -> np.ndarray:
        """Count the ones before each position in a plane (bit vector rank)."""
        blocks, bit_offsets = np.divmod(positions, self._block_bits)
        ranks = self._ones_before[plane, blocks]
        for block, indices in _group_indices_by_value(blocks):
            if bit_offsets[indices].any():
                ranks[indices] += np.flatnonzero(
                    self._block(plane, block)
                ).searchsorted(bit_offsets[indices])
        return ranks

    def _find(self, plane: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of ``bit`` with the given ranks in a plane (bit vector select)."""
        block_ranks = (self._ones_before if bit else self._zeros_before)[plane]
        positions = np.empty_like(ranks)
        for block, indices in _group_indices_by_value(
            block_ranks.searchsorted(ranks, "right") - 1
        ):
            bit_offsets = np.flatnonzero(self._block(plane, block) == bool(bit))
            positions[indices] = (
                block * self._block_bits
                + bit_offsets[ranks[indices] - block_ranks[block]]
            )
        return positions

    def _block(self, plane: int, block: int) -> np.ndarray:
        index = plane * self._blocks + block
        packed = np.frombuffer(
            self._frame(*self._block_at[index : index + 2]), np.uint8
        )
        n_bits = min(self._block_bits, self.n_tokens - block * self._block_bits)
        return np.unpackbits(packed, count=n_bits).view(bool)

    def _frame(self, start: int, end: int) -> bytes:
        return zstandard.decompress(self._file.read_at(end - start, start))


def _group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    for value in np.unique(values).tolist():
        yield value, np.flatnonzero(values == value)
