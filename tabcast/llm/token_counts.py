"""Count the tokens a unigram tokenizer would produce, without materializing them.

An automaton finds every piece that ends at each position. The Viterbi recurrence then tracks only
the best score and that path's token count, so no lattice or backtracking is needed.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tabcast.llm.batches import BoundedCache, text_udf
from tabcast.llm.piece_model import PieceModel, build_automaton

# Unigram tokenizers score an unknown character as the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0


def count_tokens(text: Column | str, model_path: str | Path) -> Column:
    """Count the tokens in the highest-scoring segmentation of a text of any length.

    The SentencePiece model's pieces and scores are treated as a unigram vocabulary, following
    standard unigram tokenizer rules. Ties go to the path with the longest final piece. An unknown
    character counts as one token per UTF-8 byte; without byte fallback, consecutive unknown
    characters count as one token. Scores are summed in double precision. BOS and EOS are excluded.

    Returns 0 for null or empty text. The result does not depend on other rows or columns.
    """
    return text_udf(partial(_TokenCounter, PieceModel(model_path)), "bigint")(text)


class _TokenCounter:
    def __init__(self, model: PieceModel):
        self._model = model
        edges = {piece: (len(piece), score, 1) for piece, score in model.scores.items()}
        self._automaton = build_automaton(edges)
        self._characters = {piece for piece in edges if len(piece) == 1}
        self._unknown_score = min(model.scores.values()) - _UNKNOWN_PENALTY
        self._memo = BoundedCache(partial(map, self._count))

    def __call__(self, texts: pa.Array) -> pa.Array:
        segments = self._model.segments(texts)
        return pa.array(
            segments.add_up(np.array(self._memo(segments.distinct), np.int64))
        )

    def _count(self, text: str) -> int:
        edges = self._automaton.iter(text)
        if not self._characters.issuperset(text):
            edges = sorted(
                chain(edges, self._unknown_steps(text)), key=lambda edge: edge[0]
            )
        # Entry i holds the best path ending at character i. The last entry (-1) is the empty path.
        scores = [-math.inf] * len(text) + [0.0]
        counts = [0] * len(scores)
        ends_with_unknown = [False] * len(scores)
        for end, (length, score, num_tokens) in edges:
            prev_end = end - length
            score += scores[prev_end]
            if score > scores[end]:
                scores[end], ends_with_unknown[end] = score, not num_tokens
                counts[end] = counts[prev_end] + (
                    num_tokens or not ends_with_unknown[prev_end]
                )
        return counts[len(text) - 1]

    def _unknown_steps(self, text: str) -> list[tuple[int, tuple[int, float, int]]]:
        """Return a Viterbi edge per unknown character. A count of 0 means one token per consecutive run."""
        has_byte_fallback = bool(self._model.byte_ids)
        return [
            (
                i,
                (
                    1,
                    self._unknown_score,
                    len(character.encode()) if has_byte_fallback else 0,
                ),
            )
            for i, character in enumerate(text)
            if character not in self._characters
        ]
