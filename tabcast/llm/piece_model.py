"""Load a SentencePiece model file into lookup tables for encoding and token counting."""

from __future__ import annotations

from collections.abc import Mapping
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tabcast.llm.batches import Segments, as_bytes, byte_pairs

_SPACE_SYMBOL = "▁"


class PieceModel:
    """A model's normal pieces with their ids and scores, using plain spaces for the space symbol.

    The sentencepiece library loads the file and normalizes text, but is not used for segmentation.
    Models with unused pieces are rejected, and user-defined pieces get no special treatment.
    """

    def __init__(self, path: str | Path):
        self.processor = processor = SentencePieceProcessor(
            model_proto=Path(path).read_bytes()
        )
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.byte_ids: dict[int, int] = {}
        for token_id in range(processor.vocab_size()):
            piece = processor.id_to_piece(token_id).replace(_SPACE_SYMBOL, " ")
            if processor.is_unused(token_id):
                raise ValueError(f"{path} has unused pieces, which are not supported")
            if processor.is_byte(token_id):
                self.byte_ids[int(piece.strip("<>"), 16)] = token_id
            elif not processor.is_control(token_id) and not processor.is_unknown(
                token_id
            ):
                self.ids[piece], self.scores[piece] = token_id, processor.get_score(
                    token_id
                )
        self._separable = self._separable_bytes()

    def segments(self, texts: pa.Array) -> Segments:
        """Normalize texts and split them into independent segments at boundaries no piece spans."""
        normalized = map(self.processor.normalize, texts.to_pylist())
        unescaped = [text.replace(_SPACE_SYMBOL, " ") for text in normalized]
        data, offsets = as_bytes(pa.array(unescaped, pa.large_string()))
        return Segments.cut(data, offsets, self._separable.take(byte_pairs(data)))

    def _separable_bytes(self) -> np.ndarray:
        """Build a mask of splittable byte pairs: those at a known delimiter and not in any piece."""
        separable = np.zeros((256, 256), bool)
        non_letters = [chr(byte) for byte in range(0x80) if not chr(byte).isalpha()]
        delimiters = [
            ord(char) for char in non_letters if self.byte_ids or char in self.ids
        ]
        separable[:, delimiters] = True
        separable[delimiters, :0x80] = separable[delimiters, 0xC0:] = True
        vocab_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in self.ids), np.uint8
        )
        separable[vocab_bytes[:-1], vocab_bytes[1:]] = False
        return separable


def build_automaton(values: Mapping[str, object]) -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton yielding match values by end position, then longest first."""
    automaton = ahocorasick.Automaton()
    for piece, value in values.items():
        automaton.add_word(piece, value)
    automaton.make_automaton()
    return automaton
