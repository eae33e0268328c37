"""Test data and brute-force reference implementations for the corpus operators."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable
from functools import cache

import numpy as np
import pyarrow.parquet as pq
import pytest

from tabcast.llm.tokenizer_files import TOKENIZER_DIR_ENV_VAR
from tests.support import get_sample_data_dir

DOCS_SCHEMA = "doc_id bigint, text string"

NEEDS_TOKENIZERS = pytest.mark.skipif(
    TOKENIZER_DIR_ENV_VAR not in os.environ,
    reason=f"Set {TOKENIZER_DIR_ENV_VAR} to the tokenizers' folder",
)

# Synthetic texts that exercise edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t\r\n",
    "one",
    "Two words",
    "ends in spaces   ",
    "it's  we'll 'tis don't\n\n\n  x'",
    "a\x00b\x1c\x85 \xa0c  d　",
    "ÉCOLE İstanbul ẞ straße K",
    "漢字かな交じり文 😀👩‍👩‍👧 \U0010fffd �",
    "▁low▁line <s> </s> <unk> <0x41>",
    "a\n\n <|endoftext|> b<|endoftext|><|endoftext|>c",
    " " * 70 + "=" * 90 + "1234567890" * 2,
    "x" * 20_000,
    "a very long text, " * 20_000,
]


@cache
def sample_rows(table: str, scale: str = "sf0.001") -> list[dict]:
    """Load the rows of a sample table."""
    return pq.read_table(f"{get_sample_data_dir(scale)}/{table}.parquet").to_pylist()


def load_test_texts() -> list[str | None]:
    """Return the edge-case texts followed by the texts of the smallest sample dataset."""
    return [*EDGE_CASE_TEXTS, *(row["text"] for row in sample_rows("documents"))]


def make_random_texts(count: int = 3000) -> list[str]:
    """Generate short random texts from fragments that tokenizers often handle differently."""
    fragments = [*"aeinrst'.,;)=-_09é漢😀▁\n\r\t\xa0\u2003\U0010fffd", " ", " ", "   "]
    fragments += ["the", "ing", "tion", "'ll", "A", "<|endoftext|>", "<|"]
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=rng.randrange(24))) for _ in range(count)]


def unpack_token_ids(packed: bytes) -> list[int]:
    """Decode token IDs packed as little-endian uint32 values."""
    return np.frombuffer(packed, "<u4").tolist()


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component by merging sets."""
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}
