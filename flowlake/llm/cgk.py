"""Locality-sensitive hashing (LSH) for edit distance, using the CGK embedding and bit sampling.

At each step, a random walk over a sequence emits the current symbol and either advances or stays,
based on a random bit of the step and symbol (Chakraborty, Goldenberg and Koucký, 2016). Two
walks misaligned by an edit tend to realign, so a small edit distance maps to a small Hamming
distance. Each key hashes a few sampled coordinates of the embedding (Zhang and Zhang, 2017).
"""

from __future__ import annotations

import math

import numpy as np

_KEYS_PER_WALK = 8
_SAMPLES_PER_KEY = 4
_TRIALS = 400
_MAX_WALKS = 1024
_MAX_BATCH_CELLS = 2**20


class CgkHasher:
    """Computes LSH keys for windows of ``size`` symbols using ``n_walks`` independent walks."""

    def __init__(self, size: int, n_walks: int) -> None:
        self.size, self.n_walks = size, n_walks
        rng = np.random.default_rng([size, n_walks])
        # A walk takes two steps per symbol on average; further steps would mostly emit padding.
        n_steps = 2 * size
        self._coins = (
            rng.integers(2**32, size=(n_steps, n_walks, 1), dtype=np.uint32) | 1
        )
        # Stratify the samples across the walk, since adjacent steps often emit the same symbol.
        shape = (n_walks, _KEYS_PER_WALK, _SAMPLES_PER_KEY)
        sample_points = np.arange(_SAMPLES_PER_KEY) + rng.random(shape)
        self._sampled = (sample_points * n_steps / _SAMPLES_PER_KEY).astype(np.intp)
        self._weights = rng.integers(2**64, size=shape, dtype=np.uint64) | 1
        self.windows_at_once = max(_MAX_BATCH_CELLS // (n_steps * n_walks), 1)

    @classmethod
    def for_recall(cls, size: int, edits: int, recall: float) -> CgkHasher:
        """Build a hasher with enough walks to reach ``recall`` at ``edits`` random edits.

        Known distortion bounds are far too loose for this, so the collision probability is
        estimated on random windows and must exceed ``recall`` by one standard error.
        """
        originals, edited = _generate_edited_pairs(size, edits)
        threshold = min(recall + math.sqrt(recall * (1 - recall) / _TRIALS), 1)
        n_walks = 1
        while n_walks <= _MAX_WALKS:
            hasher = cls(size, n_walks)
            if (hasher.keys(originals) == hasher.keys(edited)).any(
                axis=1
            ).mean() >= threshold:
                return hasher
            n_walks += max(n_walks // 2, 1)
        raise ValueError(
            f"a recall of {recall} at {edits} edits in {size} words is out of reach"
        )

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Embed each row of 32-bit symbols, returning an array indexed by (step, walk, window).

        A walk that reaches the end of its window pads with the last symbol.
        """
        symbols = windows.ravel()
        starts = np.arange(len(windows)) * self.size
        positions = np.tile(starts, (self.n_walks, 1))
        last_positions = starts + self.size - 1
        embedding = np.empty((len(self._coins), *positions.shape), np.uint32)
        for step, multipliers in enumerate(self._coins):
            embedding[step] = symbols[positions]
            positions += embedding[step] * multipliers >> 31
            np.minimum(positions, last_positions, out=positions)
        return embedding

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of 64-bit LSH keys per window."""
        keys = np.empty((len(windows), self.n_walks * _KEYS_PER_WALK), np.uint64)
        walks = np.arange(self.n_walks)[:, None, None]
        for start in range(0, len(windows), self.windows_at_once):
            batch = slice(start, start + self.windows_at_once)
            samples = self.embed(windows[batch])[self._sampled, walks]
            sums = np.einsum("wksn,wks->wkn", samples, self._weights)
            keys[batch] = sums.reshape(keys.shape[1], -1).T
        return keys


def _generate_edited_pairs(size: int, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate random windows and copies with ``edits`` substitutions, insertions or deletions."""
    rng = np.random.default_rng([size, edits])
    texts = rng.integers(2**32, size=(_TRIALS, size + edits), dtype=np.uint32)
    copies = texts.tolist()
    for copy in copies:
        for position in sorted(
            rng.choice(size, min(edits, size), replace=False), reverse=True
        ):
            n_removed, n_added = ((1, 1), (0, 1), (1, 0))[rng.integers(3)]
            copy[position : position + n_removed] = rng.integers(
                2**32, size=n_added
            ).tolist()
    return texts[:, :size].copy(), np.array([copy[:size] for copy in copies], np.uint32)
