"""Utilities for processing a task's text batches in size-bounded slices.

Words repeat often, so operators split each slice into segments, run expensive computations once
per distinct segment, and map the results back with vectorized array operations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

TOKEN_ID_DTYPE = np.dtype("<u4")
"""Storage type for token IDs in binary columns: little-endian unsigned 32-bit integer."""

_SLICE_BYTES = 2 * 1024 * 1024
_CACHE_MAX_BYTES = 64 * 1024 * 1024
_CACHE_ENTRY_BYTES = 130


def text_udf(
    transform_factory: Callable[[], Callable[[pa.Array], pa.Array]], result_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF over a text column that treats nulls as empty strings.

    Each task calls ``transform_factory`` once and applies the returned function to every slice.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = transform_factory()
        for batch in batches:
            yield from map(transform, iter_text_slices(batch))

    return arrow_udf(process_batches, result_type)


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of about 2 MB without splitting any text. Nulls become empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(lengths) - lengths) // _SLICE_BYTES
    slice_starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    for start, end in pairwise([*slice_starts, len(texts)]):
        yield texts[start:end]
    # Spark keeps idle workers alive, and Arrow's allocator would retain their peak memory.
    pa.default_memory_pool().release_unused()


def as_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array."""
    _, offsets, data = (binary := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, value_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array from a byte buffer and value offsets."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(value_type, len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within its run."""
    run_ids = np.repeat(np.arange(len(sizes)), sizes)
    return run_ids, np.arange(len(run_ids)) - sizes_to_offsets(sizes)[run_ids]


def byte_pairs(data: np.ndarray) -> np.ndarray:
    """Encode each adjacent byte pair as an index into a flattened 256 x 256 lookup table."""
    return data[:-1].astype(np.uint16) << 8 | data[1:]


@dataclass(frozen=True)
class Segments:
    """Dictionary-encoded segments. Text ``i`` is ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def cut(
        cls, data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
    ) -> Segments:
        """Split at text boundaries and after each byte ``i`` where ``split_mask[i]`` is true."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = split_mask
        is_boundary[offsets] = True
        splits = np.flatnonzero(is_boundary)
        encoded = from_bytes(data, splits, pa.string()).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(splits, offsets),
        )

    @classmethod
    def tokens(cls, texts: pa.Array) -> Segments:
        """Split after each run of spaces, newlines and other control characters."""
        data, offsets = as_bytes(texts)
        is_separator = data <= ord(" ")
        return cls.cut(data, offsets, is_separator[:-1] & ~is_separator[1:])

    def folded(self, allowed_chars: str) -> Segments:
        """Lowercase the segments and strip characters outside the given regex character class."""
        lower = pc.utf8_lower(self.distinct)
        encoded = pc.replace_substring_regex(
            lower, f"[^{allowed_chars}]+", ""
        ).dictionary_encode()
        return Segments(
            encoded.dictionary, encoded.indices.to_numpy()[self.codes], self.bounds
        )

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each segment."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def filled(self) -> np.ndarray:
        """Return a boolean mask of the non-empty segments."""
        return (pc.binary_length(self.distinct).to_numpy() > 0)[self.codes]

    def add_up(self, values: np.ndarray) -> np.ndarray:
        """Sum segment values per text, given one integer per distinct segment."""
        return np.diff(sizes_to_offsets(values[self.codes])[self.bounds])

    def concatenate(self, values: list[bytes]) -> pa.Array:
        """Concatenate segment values per text, given one byte string per distinct segment."""
        data, offsets = as_bytes(pa.array(values, pa.large_binary()).take(self.codes))
        return from_bytes(data, offsets[self.bounds], pa.binary())


def distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and sort the pairs from two arrays of integers below 2**31."""
    packed = np.sort(left.astype(np.int64) << 32 | right)
    packed = packed[np.diff(packed, prepend=-1) != 0]
    return packed >> 32, packed & 0xFFFFFFFF


class BoundedCache:
    """Memoize a batch function over distinct strings within a fixed memory budget.

    Frequent strings tend to appear early, so a full cache stops inserting instead of evicting.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable]):
        self._compute = compute
        self._known: dict = {}
        self._room = _CACHE_MAX_BYTES

    def __call__(self, strings: pa.Array) -> list:
        keys = strings.to_numpy(zero_copy_only=False).tolist()
        values = list(map(self._known.get, keys))
        miss_indices = [i for i, value in enumerate(values) if value is None]
        if miss_indices:
            misses = [keys[i] for i in miss_indices]
            computed = list(self._compute(misses))
            for i, value in zip(miss_indices, computed, strict=True):
                values[i] = value
            if self._room > 0:
                self._known.update(zip(misses, computed))
                self._room -= _CACHE_ENTRY_BYTES * len(misses) + 4 * sum(
                    map(len, misses)
                )
        return values
