"""Encoding and decoding with a SentencePiece BPE model.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the BPE encoding of
its concatenated text, so the encoder needs no merge queue. It takes the longest piece at each
position, checks it against the previous token, falls back to shorter pieces, and backtracks when
none is left. There is only one valid way to reach a position, so failed positions are marked in a
bitfield and never retried, which keeps the running time linear.

Token ids are stored as one binary value of little-endian unsigned 32-bit integers per text, the
format that training jobs memory-map.
"""

from __future__ import annotations

import math
import re
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import isnotnull, when

from tabcast.llm.batches import (
    TOKEN_ID_DTYPE,
    BoundedCache,
    as_bytes,
    from_bytes,
    text_udf,
)
from tabcast.llm.piece_model import PieceModel, build_automaton

_PAIR_CACHE_SIZE = 300_000
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode(
    text: Column | str,
    model_path: str | Path,
    *,
    add_bos: bool = True,
    add_eos: bool = True,
) -> Column:
    """Encode text of any length to token ids, matching the sentencepiece library without sampling.

    Null text is treated as empty and produces only the BOS and EOS ids. The result does not depend
    on other rows or columns.
    """
    encoder_factory = partial(_Encoder, PieceModel(model_path), add_bos, add_eos)
    return text_udf(encoder_factory, "binary")(text)


def decode(ids: Column | str, model_path: str | Path) -> Column:
    """Decode token ids to text, matching the sentencepiece library. Null input returns null.

    BOS and EOS ids are dropped, and each invalid UTF-8 byte is replaced with U+FFFD.
    An id outside the vocabulary raises an error.
    """
    decoded = text_udf(partial(_Decoder, PieceModel(model_path)), "string")(ids)
    return when(isnotnull(ids), decoded)


def round_trip(text: Column | str, model_path: str | Path) -> Column:
    """Encode and decode text in one pass, returning a struct of ``ids`` and ``decoded``."""
    model = PieceModel(model_path)

    def build_codec():
        encoder = _Encoder(model, True, True)
        decoder = _Decoder(model)

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encoder(texts)
            return pa.StructArray.from_arrays([ids, decoder(ids)], ["ids", "decoded"])

        return encode_and_decode

    return text_udf(build_codec, "ids binary, decoded string")(text)


def _pack_ids(*ids: int) -> bytes:
    return b"".join(
        token_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little") for token_id in ids
    )


class _Encoder:
    def __init__(self, model: PieceModel, add_bos: bool, add_eos: bool):
        self._model = model
        self._begin = _pack_ids(model.processor.bos_id()) if add_bos else b""
        self._end = _pack_ids(model.processor.eos_id()) if add_eos else b""
        self._packed_ids = {
            piece: _pack_ids(token_id) for piece, token_id in model.ids.items()
        }
        merged_pieces = [piece for piece in model.ids if len(piece) > 1]
        self._automaton = build_automaton(
            {piece: (len(piece) - 1, piece) for piece in merged_pieces}
        )
        self._shorter = {piece: self._longest_prefix(piece) for piece in merged_pieces}
        self._checked: dict[tuple[str, str], bool] = {}
        self._memo = BoundedCache(partial(map, self._encode_segment))

    def __call__(self, texts: pa.Array) -> pa.Array:
        segments = self._model.segments(texts)
        encoded_texts = segments.concatenate(self._memo(segments.distinct)).to_pylist()
        return pa.array(
            [self._begin + ids + self._end for ids in encoded_texts], pa.binary()
        )

    def _longest_prefix(self, piece: str) -> str:
        prefixes = (piece[:length] for length in range(len(piece) - 1, 1, -1))
        return next(filter(self._model.ids.__contains__, prefixes), piece[0])

    def _encode_segment(self, text: str) -> bytes:
        tokens = self._backtrack(text)
        ids = list(map(self._packed_ids.get, tokens))
        if None in ids:
            ids = [
                packed_id or self._unknown(tokens, index)
                for index, packed_id in enumerate(ids)
            ]
        return b"".join(ids)

    def _unknown(self, tokens: list[str], index: int) -> bytes:
        """Encode an unknown character with byte fallback if available, else one UNK id per run."""
        if self._model.byte_ids:
            return _pack_ids(*map(self._model.byte_ids.get, tokens[index].encode()))
        starts_run = index == 0 or tokens[index - 1] in self._packed_ids
        return _pack_ids(self._model.processor.unk_id()) if starts_run else b""

    def _backtrack(self, text: str) -> list[str]:
        longest_matches = [*text, ""]
        for last_index, (start_distance, piece) in self._automaton.iter(text):
            longest_matches[last_index - start_distance] = piece
        failed = bytearray(len(text) // 8 + 1)
        tokens = [""]
        position = 0
        token = longest_matches[0]
        while token:
            end = position + len(token)
            if not failed[end >> 3] >> (end & 7) & 1 and self._compatible(
                tokens[-1], token
            ):
                tokens.append(token)
                position, token = end, longest_matches[end]
            elif len(token) > 1:
                token = self._shorter[token]
            else:
                failed[position >> 3] |= 1 << (position & 7)
                token = tokens.pop()
                position -= len(token)
        return tokens[1:]

    def _compatible(self, left: str, right: str) -> bool:
        """Check that BPE on ``left + right`` reproduces the pair. ``left`` is empty at the start."""
        is_compatible = self._checked.get((left, right))
        if is_compatible is None:
            is_compatible = self._merge(left + right) == (
                [left, right] if left else [right]
            )
            if len(self._checked) < _PAIR_CACHE_SIZE:
                self._checked[left, right] = is_compatible
        return is_compatible

    def _merge(self, text: str) -> list[str]:
        """Merge the highest-scoring adjacent pair, leftmost on ties, until no merge applies."""
        parts = list(text)
        get_score = self._model.scores.get
        while len(parts) > 1:
            scores = [
                get_score(left + right, -math.inf) for left, right in pairwise(parts)
            ]
            if (best_score := max(scores)) == -math.inf:
                break
            index = scores.index(best_score)
            parts[index] += parts.pop(index + 1)
        return parts


class _Decoder:
    def __init__(self, model: PieceModel):
        processor = model.processor
        surfaces = [b""] * processor.vocab_size()
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        for piece, token_id in model.ids.items():
            surfaces[token_id] = piece.encode()
        for byte, token_id in model.byte_ids.items():
            surfaces[token_id] = bytes([byte])
        self._surfaces = surfaces
        self._table = pa.array(surfaces, pa.large_binary())
        self._spaced = {
            token_id for piece, token_id in model.ids.items() if piece.startswith(" ")
        }
        self._is_control = np.array([not surface for surface in surfaces])
        self._squeezes = processor.normalize("a  b") == processor.normalize("a b")
        self._strips = self._squeezes or len(processor.normalize("a")) > 1

    def __call__(self, encoded: pa.Array) -> pa.Array:
        data, offsets = as_bytes(encoded)
        ids = data.view(TOKEN_ID_DTYPE)
        text_bounds = offsets // TOKEN_ID_DTYPE.itemsize
        # A UTF-8 character cannot span a control id, so decode the runs between them separately.
        run_bounds = np.union1d(text_bounds, np.flatnonzero(self._is_control[ids]))
        surface_bytes, surface_offsets = as_bytes(self._table.take(ids))
        runs = list(
            map(
                _decode_utf8,
                from_bytes(
                    surface_bytes, surface_offsets[run_bounds], pa.binary()
                ).to_pylist(),
            )
        )
        texts = [
            "".join(runs[start:end])[
                self._added_spaces(ids[run_bounds[start] : run_bounds[end]]) :
            ]
            for start, end in pairwise(np.searchsorted(run_bounds, text_bounds))
        ]
        return pa.array(texts, pa.string())

    def _added_spaces(self, ids: np.ndarray) -> int:
        """Count the leading spaces to strip because the model treats them as a dummy prefix."""
        count = 0
        for token_id in map(int, ids if self._strips else ()):
            has_leading_space = token_id in self._spaced
            count += has_leading_space
            if len(self._surfaces[token_id]) > has_leading_space or (
                has_leading_space and not self._squeezes
            ):
                break
        return count


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub("�", data.decode(errors="surrogateescape"))
