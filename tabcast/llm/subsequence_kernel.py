"""A gap-weighted subsequence kernel on words, and its Nyström features.

Words are similar if they share three-character subsequences, which are down-weighted for every
skipped character. This makes the kernel robust to character insertions and deletions.
See Lodhi et al., "Text classification using string kernels" (2002), and Williams and Seeger,
"Using the Nyström method to speed up kernel machines" (2001).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabcast.llm.batches import sizes_to_offsets

_CODE_POINT_BITS = 21
_WORDS_PER_BATCH = 512
_MIN_EIGENVALUE = 1e-4


@dataclass(frozen=True)
class SubsequenceKernel:
    """Cosine similarity of two words' subsequence weights, raised to the power ``degree``.

    Word boundaries count as characters. Each gap in a subsequence spans at most ``max_gap``
    characters, and each skipped character multiplies the weight by ``decay``.
    """

    decay: float = 0.7
    max_gap: int = 2
    degree: int = 2

    def subsequences(
        self, words: Sequence[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield word indices, subsequence keys and normalized weights per batch of equal-length words."""
        lengths = np.fromiter(map(len, words), int, len(words))
        for length in np.unique(lengths[lengths > 0]).tolist():
            first, second, third = self._places(length + 2)
            weights = self.decay ** (third - first - 2)
            word_indices = np.flatnonzero(lengths == length)
            for rows in np.array_split(
                word_indices, -(-len(word_indices) // _WORDS_PER_BATCH)
            ):
                encoded = "".join([f" {words[row]} " for row in rows.tolist()]).encode(
                    "utf-32-le"
                )
                code_points = (
                    np.frombuffer(encoded, "<u4")
                    .reshape(len(rows), -1)
                    .astype(np.int64)
                )
                keys = (
                    code_points[:, first] << _CODE_POINT_BITS | code_points[:, second]
                )
                keys = keys << _CODE_POINT_BITS | code_points[:, third]
                yield rows, keys, weights / self._norms(code_points)[:, None]

    def _places(self, length: int) -> np.ndarray:
        steps = product(range(1, self.max_gap + 2), repeat=2)
        positions = [
            (i, i + a, i + a + b) for a, b in steps for i in range(length - a - b)
        ]
        return np.array(positions).T

    def _norms(self, code_points: np.ndarray) -> np.ndarray:
        """Compute each word's norm, ``sqrt(k(w, w))``, by dynamic programming over character matches."""
        length = code_points.shape[1]
        gaps = np.arange(length) - np.arange(length)[:, None] - 1
        allowed = (gaps >= 0) & (gaps <= self.max_gap)
        gap_weights = (allowed * self.decay ** np.abs(gaps)).astype(np.float32)
        dp = matches = (code_points[:, :, None] == code_points[:, None, :]).astype(
            np.float32
        )
        for _ in range(2):
            dp = matches * np.tensordot(
                np.tensordot(dp, gap_weights, (1, 0)), gap_weights, (1, 0)
            )
        return np.sqrt(dp.sum(axis=(1, 2)))


class Landmarks:
    """Landmark words for the kernel approximation. ``whitening`` maps kernel values to features."""

    def __init__(self, kernel: SubsequenceKernel, words: Sequence[str]):
        self.kernel, self.words = kernel, list(words)
        batches = [
            (np.repeat(rows, keys.shape[1]), keys.ravel(), weights.ravel())
            for rows, keys, weights in kernel.subsequences(self.words)
        ]
        word_indices, keys, weights = map(np.concatenate, zip(*batches))
        key_order = np.argsort(keys, kind="stable")
        self._owners = word_indices[key_order]
        self._weights = weights[key_order]
        self._keys, self._sizes = np.unique(keys, return_counts=True)
        self._starts = sizes_to_offsets(self._sizes)
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.project(self.words, np.eye(len(self.words)))
        )
        above_threshold = eigenvalues > _MIN_EIGENVALUE
        self.whitening = eigenvectors[:, above_threshold] / np.sqrt(
            eigenvalues[above_threshold]
        )

    def project(self, words: Sequence[str], matrix: np.ndarray) -> np.ndarray:
        """Multiply the word-by-landmark kernel matrix by ``matrix``, which may also be a vector."""
        result = np.zeros((len(words), *matrix.shape[1:]), matrix.dtype)
        landmark_keys = pa.array(self._keys)
        width = len(self.words)
        for rows, keys, weights in self.kernel.subsequences(words):
            key_indices = (
                pc.index_in(keys.ravel(), landmark_keys).fill_null(-1).to_numpy()
            )
            matched = np.flatnonzero(key_indices >= 0)
            sizes = self._sizes[key_indices[matched]]
            postings = np.repeat(
                self._starts[key_indices[matched]] - sizes_to_offsets(sizes)[:-1], sizes
            )
            postings += np.arange(len(postings))
            flat_indices = (
                np.repeat(matched // keys.shape[1] * width, sizes)
                + self._owners[postings]
            )
            products = (
                np.repeat(weights.ravel()[matched], sizes) * self._weights[postings]
            )
            cosines = np.bincount(flat_indices, products, len(rows) * width).reshape(
                len(rows), width
            )
            result[rows] = cosines**self.kernel.degree @ matrix
        return result
