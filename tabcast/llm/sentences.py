"""Split texts into sentences of normalized words, reversing common word obfuscations."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabcast.llm.batches import Segments, distinct_pairs, expand_runs, sizes_to_offsets

MAX_WORD_LENGTH = 40
MAX_SENTENCE_LENGTH = 24

_SENTENCE_END_PATTERN = r"[.!?。！？]\W*$|\n"
_SPACED_LETTERS_PATTERN = re.compile(r"(?<!\S)[^\W\d_](?: [^\W\d_](?!\w)){3,}")
_SPACED_LETTERS_PREFILTER = r"\S \S \S \S"


@dataclass(frozen=True)
class Sentences:
    """Dictionary-encoded sentences for a batch of texts, each stored as its distinct words.

    Sentence ``i`` is ``words[codes[bounds[i]:bounds[i + 1]]]`` and belongs to text ``owners[i]``.
    Words are lowercased and contain only letters, so ``I.D.I.O.T`` and ``i d i o t`` normalize to
    the same word. Words and sentences over the maximum length are split rather than truncated.
    """

    words: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Sentences:
        """Split texts into sentences. The input must not contain nulls."""
        tokens = Segments.tokens(_normalize_spacing(texts))
        words = tokens.folded(r"\pL\pM")
        text_indices = tokens.owners()
        is_end = pc.match_substring_regex(tokens.distinct, _SENTENCE_END_PATTERN)
        is_start = np.concatenate(
            [[True], is_end.to_numpy(zero_copy_only=False)[tokens.codes]]
        )
        is_start[tokens.bounds] = True
        _, position = expand_runs(np.diff(np.flatnonzero(is_start)))
        is_start = position % MAX_SENTENCE_LENGTH == 0
        non_empty = words.filled()
        sentence_ids, codes = distinct_pairs(
            (np.cumsum(is_start) - 1)[non_empty], words.codes[non_empty]
        )
        sizes = np.bincount(sentence_ids, minlength=is_start.sum())
        return cls(
            words.distinct,
            codes,
            sizes_to_offsets(sizes[sizes > 0]),
            text_indices[is_start][sizes > 0],
        )

    def add_up(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` for each sentence."""
        return np.add.reduceat(values[self.codes], self.bounds[:-1])

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Decode the sentences at ``indices`` into lists of words."""
        codes = pa.ListArray.from_arrays(self.bounds, self.codes).take(indices)
        return pa.ListArray.from_arrays(codes.offsets, self.words.take(codes.values))


def _normalize_spacing(texts: pa.Array) -> pa.Array:
    is_candidate = pc.match_substring_regex(texts, _SPACED_LETTERS_PREFILTER)
    collapsed = [
        _SPACED_LETTERS_PATTERN.sub(lambda match: match[0].replace(" ", ""), text)
        for text in texts.filter(is_candidate).to_pylist()
    ]
    texts = pc.replace_with_mask(texts, is_candidate, pa.array(collapsed, texts.type))
    return pc.replace_substring_regex(texts, rf"\S{{{MAX_WORD_LENGTH}}}", r"\0 ")
