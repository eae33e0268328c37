"""One-bit quantization of unit vectors for unbiased inner product estimation.

A vector's code stores the signs of its coordinates after a random rotation. Its correction factor
is the cosine similarity between the vector and the hypercube vertex that the code represents. The
estimation error has a known distribution regardless of the data. See Gao and Long, "RaBitQ:
quantizing high-dimensional vectors with a theoretical error bound" (2024).

Codes from independent rotations have independent errors, so their product is also unbiased and a
pair can be compared without either original vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

# Low-dimensional vectors are zero-padded before rotation, which tightens the error bound.
_MIN_BITS = 256
_MAX_BAND_BITS = 40
_MAX_BANDS = 4096
_ROWS_PER_BATCH = 256

# Estimates are computed in float32, so the bound allows for this much rounding error.
_ROUNDING_TOLERANCE = 1e-4

QuantizedVectors = tuple[np.ndarray, np.ndarray]
"""Packed codes and correction factors for a batch of vectors."""


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero rows without overflow or underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class Quantizer:
    """Quantizer for a fixed dimension. The same seed gives the same rotation in every task."""

    def __init__(self, dimension: int, seed: int):
        self.bits = max(_MIN_BITS, -(-dimension // 64) * 64)
        self._seed = seed
        gaussian = np.random.default_rng([seed, dimension]).standard_normal(
            (self.bits, dimension)
        )
        q, r = np.linalg.qr(gaussian)
        self._rotation = q * np.sign(np.diag(r))

    def encode(self, unit_vectors: np.ndarray) -> QuantizedVectors:
        """Quantize unit vectors into packed codes and correction factors."""
        rotated = unit_vectors @ self._rotation.T
        return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(
            axis=1
        ) / math.sqrt(self.bits)

    def estimators(self, codes: np.ndarray, factors: np.ndarray) -> np.ndarray:
        """Decode codes into vectors whose inner products estimate those of the originals."""
        vertices = (2.0 * np.unpackbits(codes, axis=1) - 1) / math.sqrt(self.bits)
        return vertices @ self._rotation / factors[:, None]

    def lowest_estimates(
        self, factors: np.ndarray, min_cosine: float, risk: float
    ) -> np.ndarray:
        """Return a lower bound on each code's estimate for similarities of at least ``min_cosine``.

        An estimate falls below the bound with probability at most ``risk``.
        """
        return min_cosine - math.sqrt(1 - min_cosine**2) * self.errors(factors, risk)

    def errors(self, factors: np.ndarray, risk: float) -> np.ndarray:
        """Return each code's underestimation bound per unit norm of the query vector.

        Only the query component orthogonal to the encoded vector contributes. The bound is
        exceeded with probability at most ``risk``.
        """
        tangents = np.sqrt(np.maximum(1 - factors**2, 0)) / factors
        return tangents * math.sqrt(-2 * math.log(risk) / (self.bits - 1))

    def plan_bands(
        self, num_tiles: float, min_cosine: float, risk: float
    ) -> tuple[int, int]:
        """Choose the LSH band count and width that minimize the cost of searching ``num_tiles``.

        A pair with similarity of at least ``min_cosine`` matches on no band with probability at
        most ``risk``. A single zero-width band compares all pairs.
        """
        p_flip = min(max(math.acos(min_cosine) / math.pi, 1e-12), 0.5)
        flips = np.arange(self.bits + 1)
        log_binom = np.concatenate([[0], np.cumsum(np.log(flips[:0:-1] / flips[1:]))])
        pmf = np.exp(
            log_binom + flips * math.log(p_flip) + flips[::-1] * math.log1p(-p_flip)
        )
        plans, num_bands = [], 1
        for width in range(_MAX_BAND_BITS + 1):
            p_mismatch = 1 - (1 - flips / self.bits) ** width
            while num_bands <= _MAX_BANDS and pmf @ p_mismatch**num_bands > risk:
                num_bands += 1 + num_bands // 16
            if num_bands <= _MAX_BANDS:
                plans.append((num_bands * (1 + num_tiles / 2**width), num_bands, width))
        return min(plans)[1:]

    def band_keys(self, codes: np.ndarray, num_bands: int, width: int) -> np.ndarray:
        """Return each code's LSH keys for the first ``num_bands`` bands of ``width`` bits."""
        bits = np.unpackbits(codes, axis=1)
        samples = np.random.default_rng([self._seed, self.bits, width]).random(
            (num_bands, width)
        )
        keys = np.zeros((len(codes), num_bands), np.int64)
        for bit_indices in (samples.T * self.bits).astype(int):
            keys = keys << 1 | bits[:, bit_indices]
        return keys


class PairQuantizer:
    """Quantizers with independent rotations for the ``left`` and ``right`` vectors of a pair."""

    def __init__(self, dimension: int, seed: int):
        self.left = Quantizer(dimension, 2 * seed)
        self.right = Quantizer(dimension, 2 * seed + 1)

    def undecided(
        self,
        left: QuantizedVectors,
        right: QuantizedVectors,
        min_cosine: float,
        risk: float,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield indices of candidate pairs that may reach ``min_cosine``, batched by left vector.

        The false negative probability is at most ``risk``. Half of that budget covers the left
        estimator's inner product with the true right vector, and half covers estimating that
        product from the right code.
        """
        (left_codes, left_factors), (right_codes, right_factors) = left, right
        left_est = self.left.estimators(left_codes, left_factors)
        cutoffs = self.left.lowest_estimates(left_factors, min_cosine, risk / 2)
        orth_norms = np.sqrt(
            np.maximum((left_est**2).sum(axis=1) - np.maximum(cutoffs, 0) ** 2, 0)
        )
        right_est = self.right.estimators(right_codes, right_factors)
        error_bounds = self.right.errors(right_factors, risk / 2)
        # Append a coordinate so the inner product is the estimate plus the right error margin.
        left_est = np.column_stack([left_est, orth_norms]).astype(np.float32)
        right_est = np.column_stack([right_est, error_bounds]).astype(np.float32)
        for start in range(0, len(left_est), _ROWS_PER_BATCH):
            batch = slice(start, start + _ROWS_PER_BATCH)
            rows, cols = np.nonzero(
                left_est[batch] @ right_est.T
                >= cutoffs[batch, None] - _ROUNDING_TOLERANCE
            )
            yield start + rows, cols
