"""Wavelet matrix: a self-indexing token sequence stored as bit-planes.

Level 0 holds the most significant bit of every token. Each later level holds the next bit, after a
stable partition of the tokens by the previous bit, zeros first. Counting bits (*rank*) maps a
position down through the levels, and finding the n-th bit (*select*) maps it back up.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_WORD_BITS = 64
_BLOCK_WORDS = 8
_BLOCK_BITS = _BLOCK_WORDS * _WORD_BITS

# Levels are reordered in chunks of this many tokens, so each chunk stays in the CPU cache.
_CHUNK_SIZE = 1 << 15


@dataclass(frozen=True)
class WaveletMatrix:
    """A token sequence stored as bit-planes with a rank directory.

    ``planes[level, block]`` holds 512 bits, and ``ranks[level, block]`` is the number of set bits
    before that block.
    """

    length: int
    planes: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, tokens: np.ndarray) -> WaveletMatrix:
        """Build a matrix from non-negative tokens, with one level per bit of the largest token."""
        max_token = int(tokens.max(initial=1))
        tokens = tokens.astype(np.min_scalar_type(max_token))
        n_levels = max_token.bit_length()
        n_blocks = len(tokens) // _BLOCK_BITS + 1
        planes = np.zeros((n_levels, n_blocks, _BLOCK_WORDS), "<u8")
        for level, plane in enumerate(planes.reshape(n_levels, -1).view(np.uint8)):
            zeros, ones = [], []
            for start in range(0, len(tokens) + 1, _CHUNK_SIZE):
                chunk = tokens[start : start + _CHUNK_SIZE]
                bits = (chunk & (1 << (n_levels - 1 - level))) != 0
                packed = np.packbits(bits, bitorder="little")
                plane[start // 8 :][: len(packed)] = packed
                zeros.append(chunk.compress(~bits))
                ones.append(chunk.compress(bits))
            np.concatenate(zeros + ones, out=tokens)
        counts = np.bitwise_count(planes).sum(axis=2)
        return cls(len(tokens), planes, (counts.cumsum(axis=1) - counts).astype("<u4"))

    @classmethod
    def from_bytes(cls, length: int, planes: bytes, ranks: bytes) -> WaveletMatrix:
        """Deserialize a matrix from the raw bytes of its ``planes`` and ``ranks`` arrays."""
        n_blocks = length // _BLOCK_BITS + 1
        return cls(
            length,
            np.frombuffer(planes, "<u8").reshape(-1, n_blocks, _BLOCK_WORDS),
            np.frombuffer(ranks, "<u4").reshape(-1, n_blocks),
        )

    def tokens(self) -> np.ndarray:
        """Decode the full sequence by inverting each level's partition, from the bottom up."""
        tokens, lower_level = np.zeros(
            (2, self.length), np.min_scalar_type(2 ** len(self.planes) - 1)
        )
        for shift, level in enumerate(reversed(range(len(self.planes)))):
            tokens, lower_level = lower_level, tokens
            partitions = np.split(lower_level, [self._zeros(level)])
            partitions[1] |= 1 << shift
            plane = self.planes[level].reshape(-1).view(np.uint8)
            for start in range(0, self.length, _CHUNK_SIZE):
                chunk = tokens[start : start + _CHUNK_SIZE]
                bits = np.unpackbits(
                    plane[start // 8 :], count=len(chunk), bitorder="little"
                )
                for bit, partition in enumerate(partitions):
                    indices = np.flatnonzero(bits == bit)
                    chunk[indices], partitions[bit] = (
                        partition[: len(indices)],
                        partition[len(indices) :],
                    )
        return tokens

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at the given positions."""
        tokens = np.zeros(len(positions), np.int64)
        for level, plane in enumerate(self.planes):
            words = plane.reshape(-1)[positions // _WORD_BITS].view(np.int64)
            bits = words >> (positions % _WORD_BITS) & 1
            tokens = tokens << 1 | bits
            positions = self._down(level, bits, positions)
        return tokens

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """Count the occurrences of a token in ``[start, stop)``."""
        lower, upper = self._bottom_range(
            token, start, self.length if stop is None else stop
        )
        return int(upper - lower)

    def positions(self, token: int) -> np.ndarray:
        """Return the positions of a token in ascending order."""
        positions = np.arange(*self._bottom_range(token, 0, self.length))
        for shift, level in enumerate(reversed(range(len(self.planes)))):
            bit = token >> shift & 1
            positions = self._select(level, bit, positions - bit * self._zeros(level))
        return positions

    def _rank(self, level: int, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position in a level."""
        blocks, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        prefix_bits = np.clip(
            bit_offsets[:, None] - np.arange(0, _BLOCK_BITS, _WORD_BITS), 0, _WORD_BITS
        )
        words = self.planes[level, blocks] << (_WORD_BITS - prefix_bits).astype(
            np.uint64
        )
        return self.ranks[level, blocks] + np.bitwise_count(words).sum(
            axis=1, dtype=np.int64
        )

    def _select(self, level: int, bit: int, target_ranks: np.ndarray) -> np.ndarray:
        """Return the positions in a level where ``bit`` occurs with the given zero-based ranks."""
        ones = self.ranks[level].astype(np.int64)
        block_ranks = ones if bit else np.arange(len(ones)) * _BLOCK_BITS - ones
        positions = (
            np.searchsorted(block_ranks, target_ranks, side="right") - 1
        ) * _BLOCK_BITS
        step = _BLOCK_BITS
        while step := step // 2:
            ones = self._rank(level, positions + step)
            positions += step * (
                (ones if bit else positions + step - ones) <= target_ranks
            )
        return positions

    def _zeros(self, level: int) -> int:
        return self.length - int(self._rank(level, np.array([self.length]))[0])

    def _down(
        self, level: int, bits: np.ndarray | int, positions: np.ndarray
    ) -> np.ndarray:
        ones = self._rank(level, positions)
        return np.where(bits, self._zeros(level) + ones, positions - ones)

    def _bottom_range(self, token: int, start: int, stop: int) -> np.ndarray:
        """Map a token's occurrences in ``[start, stop)`` to their range below the last level."""
        n_levels = len(self.planes)
        if not 0 <= token < 1 << n_levels:
            return np.zeros(2, np.int64)
        bounds = np.array([start, stop])
        for level in range(n_levels):
            bounds = self._down(level, token >> (n_levels - 1 - level) & 1, bounds)
        return bounds
