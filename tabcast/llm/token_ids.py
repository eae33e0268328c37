"""Encode texts as token ids using a ``tokenizers`` file.

A byte-level tokenizer encodes each word independently. Texts are therefore split at boundaries
where its pre-tokenizer regex is guaranteed to split, and each distinct segment is encoded only once.
"""

from __future__ import annotations

import string
from functools import partial
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from tokenizers import Tokenizer, pre_tokenizers

from tabcast.llm.batches import (
    TOKEN_ID_DTYPE,
    BoundedCache,
    Segments,
    as_bytes,
    byte_pairs,
    from_bytes,
    sizes_to_offsets,
    text_udf,
)

_LETTERS = list(string.ascii_letters.encode())

# Leading bytes of the UTF-8 ranges that contain no whitespace.
_WORD_START_BYTES = [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]

_SEGMENTS_PER_BATCH = 256


def token_ids(text: Column | str, tokenizer_path: str | Path) -> Column:
    """Encode a text as a binary value of packed ``TOKEN_ID_DTYPE`` ids, without adding special tokens.

    Null text is treated as empty. Truncation and padding are disabled regardless of the file's settings.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    return text_udf(partial(_Encoder, tokenizer_json), "binary")(text)


class _Encoder:
    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self._by_segment = self._splits_by_pattern() and not any(
            token.lstrip or token.rstrip or token.single_word or " " in token.content
            for token in added_tokens.values()
        )
        self._memo = BoundedCache(self._encode_segments)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

        self._ends_word, self._starts_word = np.zeros((2, 256, 256), bool)
        self._ends_word[_LETTERS, :0x80] = True
        self._ends_word[:, _LETTERS] = False
        self._starts_word[ord(" "), _WORD_START_BYTES] = True
        for token_id, token in added_tokens.items():
            content_bytes = list(token.content.encode())
            self._token_bytes[token_id] = len(content_bytes)
            self._ends_word[content_bytes[:-1], content_bytes[1:]] = False
            self._starts_word[ord(" "), content_bytes[0]] = False

    def __call__(self, texts: pa.Array) -> pa.Array:
        if not self._by_segment:
            encoded = [
                np.array(self._ids([text]), TOKEN_ID_DTYPE).tobytes()
                for text in texts.to_pylist()
            ]
            return pa.array(encoded, pa.binary())
        data, offsets = as_bytes(texts)
        pairs = byte_pairs(data)
        is_boundary = self._ends_word.take(pairs)
        starts_word = self._starts_word.take(pairs)
        # A trailing space must not be attached to the first word of the next text.
        starts_word[offsets[(offsets > 0) & (offsets < len(data))] - 1] = False
        is_boundary[:-1] |= starts_word[1:]
        segments = Segments.cut(data, offsets, is_boundary)
        return segments.concatenate(self._memo(segments.distinct))

    def _splits_by_pattern(self) -> bool:
        """Return whether the tokenizer uses the standard byte-level regex and encodes bytes losslessly."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        model = self._tokenizer.model
        affixes = ("continuing_subword_prefix", "end_of_word_suffix")
        return (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(getattr(model, affix, None) for affix in affixes)
            and None not in map(model.token_to_id, pre_tokenizer.alphabet())
        )

    def _ids(self, segments: list[str] | tuple[str, ...]) -> list[int]:
        options = {"is_pretokenized": True, "add_special_tokens": False}
        return self._tokenizer.encode_batch_fast([list(segments)], **options)[0].ids

    def _encode_segments(self, segments: list[str]) -> list[bytes]:
        """Encode segments in batches, then split the ids by segment using token byte lengths."""
        flat_ids = chain.from_iterable(
            map(self._ids, batched(segments, _SEGMENTS_PER_BATCH))
        )
        ids = np.fromiter(flat_ids, TOKEN_ID_DTYPE)
        _, byte_offsets = as_bytes(pa.array(segments, pa.large_string()))
        token_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), byte_offsets
        )
        return from_bytes(
            ids, token_offsets * TOKEN_ID_DTYPE.itemsize, pa.binary()
        ).to_pylist()
