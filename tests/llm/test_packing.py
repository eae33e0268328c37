"""Tests for tokenization and sequence packing against a reference tokenizer and best-fit packer."""

import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabcast.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
    plan_sequences,
)
from tabcast.llm.queries import BYTE_TOKENIZER, packed_pieces
from tabcast.llm.token_ids import token_ids
from tabcast.llm.tokenizer_files import resolve_tokenizer_path
from tests.llm.support import (
    DOCS_SCHEMA,
    NEEDS_TOKENIZERS,
    EDGE_CASE_TEXTS,
    unpack_token_ids,
    make_random_texts,
    load_test_texts,
    sample_rows,
)
from tests.support import collect_sorted_rows, get_sample_data_dir

pytestmark = NEEDS_TOKENIZERS


def reference_token_ids(texts, tokenizer_name=BYTE_TOKENIZER):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def reference_packed_lengths(lengths, capacity):
    """Return sorted sequence lengths after pairing large pieces and packing the rest by best fit."""
    large_lengths = sorted(n for n in lengths if 3 * n > capacity)
    seq_lengths = []
    while large_lengths:
        seq_lengths.append(large_lengths.pop())
        if paired_length := max(
            (n for n in large_lengths if n + seq_lengths[-1] <= capacity), default=0
        ):
            large_lengths.remove(paired_length)
            seq_lengths[-1] += paired_length
    for length in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        if best_fit_length := max(
            (n for n in seq_lengths if n + length <= capacity), default=0
        ):
            seq_lengths.remove(best_fit_length)
        seq_lengths.append(best_fit_length + length)
    return sorted(seq_lengths)


def validated_sequence_lengths(placements):
    """Assert that pieces and sequence IDs are contiguous from 0; return sorted sequence lengths."""
    seq_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == seq_lengths[sequence_id]
        seq_lengths[sequence_id] += length
    assert sorted(seq_lengths) == list(range(len(seq_lengths)))
    return sorted(seq_lengths.values())


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_reference(table, name):
    texts = load_test_texts() + make_random_texts()
    tokenized_df = table(DOCS_SCHEMA, enumerate(texts)).select(
        "doc_id", token_ids("text", resolve_tokenizer_path(name))
    )
    assert [
        unpack_token_ids(ids) for _, ids in collect_sorted_rows(tokenized_df)
    ] == reference_token_ids(texts, name)


@given(
    st.integers(1, 30).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_packing_plan_matches_reference(case):
    capacity, lengths = case
    placements = [
        (
            run.first_sequence + sequence_index,
            run.offset + slot * run.length,
            run.length,
        )
        for run in plan_sequences(Counter(lengths), capacity)
        for sequence_index in range(run.sequences)
        for slot in range(run.per_sequence)
    ]
    assert sorted(length for *_, length in placements) == sorted(lengths)
    assert validated_sequence_lengths(placements) == reference_packed_lengths(
        lengths, capacity
    )


def test_packing_plan_stays_small_for_a_trillion_pieces():
    assert (
        len(plan_sequences({n: 10**11 // n + n for n in range(1, 2049)}, 2048)) < 20_000
    )


def test_sample_data_splitting_and_packing_match_reference(spark):
    docs, expected = sample_rows("documents"), []
    for doc, ids in zip(docs, reference_token_ids(doc["text"] for doc in docs)):
        ids.append(0)
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -2048))):
            start = max(0, end - 2048)
            token_bytes = b"".join(
                token_id.to_bytes(4, "little") for token_id in ids[start:end]
            )
            expected.append(
                (
                    doc["doc_id"],
                    piece_index,
                    start,
                    end - start,
                    zlib.crc32(token_bytes),
                )
            )
    rows = collect_sorted_rows(packed_pieces(spark, get_sample_data_dir("sf0.001")))
    assert [row[:5] for row in rows] == sorted(expected)
    placements = [
        (sequence_id, offset, length)
        for _, _, _, length, _, sequence_id, offset in rows
    ]
    assert validated_sequence_lengths(placements) == reference_packed_lengths(
        [row[3] for row in rows], 2048
    )


def test_edge_case_documents_round_trip_through_packing(table):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id")]
    docs = table(f"{DOCS_SCHEMA}, piece int", [(*row, 9) for row in rows])
    packed_df = pack_pieces(
        tokenize_into_pieces(
            docs, resolve_tokenizer_path(BYTE_TOKENIZER), 16, end_id=7
        ),
        16,
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    tokens_by_doc = defaultdict(list)
    for doc_id, _, sequence_id, offset, length in collect_sorted_rows(
        packed_df, "doc_id", "piece", "sequence_id", "offset", "length"
    ):
        assert offset in sequences[sequence_id].offsets and offset + length <= 16
        tokens_by_doc[doc_id] += unpack_token_ids(sequences[sequence_id].ids)[
            offset : offset + length
        ]
    assert list(tokens_by_doc.values()) == [
        [*ids, 7] for ids in reference_token_ids(text for _, text in rows)
    ]


def test_handles_duplicates_missing_lengths_and_column_name_collisions(table):
    schema = "doc_id int, piece int, length int, offset string, shard int"
    rows = [(1, 0, 4, "old", 5)] * 3 + [(2, 0, None, None, 5), (3, 0, 0, None, 5)]
    packed_rows = collect_sorted_rows(
        pack_pieces(table(schema, rows), 8), "sequence_id", "offset", "shard"
    )
    assert packed_rows == [
        (0, 0, 5),
        (0, 4, 5),
        (1, 0, 5),
        (None, None, 5),
        (None, None, 5),
    ]
    with pytest.raises(ValueError, match="capacity"):
        pack_pieces(table(schema, rows), 3)


def test_empty_input_returns_no_sequences(table):
    pieces_df = tokenize_into_pieces(
        table(DOCS_SCHEMA, []), resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    assert assemble_sequences(pack_pieces(pieces_df)).collect() == []
