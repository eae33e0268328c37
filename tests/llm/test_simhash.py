"""Tests for SimHash grouping and the Gray-order index against a brute-force reference."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from tabcast.llm.gray_index import find_spanning_edges
from tabcast.llm.queries import simhash_duplicates
from tabcast.llm.simhash import drop_near_duplicates, simhash, simhash_groups
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    sample_rows,
    reference_connected_components,
)
from tests.support import collect_sorted_rows, get_sample_data_dir


def plain_simhash(text, width=3):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingle_starts = range(max(1, len(words) - width + 1)) if words else ()
    hashes = [
        xxhash.xxh64(" ".join(words[i : i + width]).encode(), 42)
        for i in shingle_starts
    ]
    bit_counts = [sum(h.intdigest() >> bit & 1 for h in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def find_pairs_within_hamming_distance(fingerprints, max_distance):
    pairs = combinations(fingerprints.items(), 2)
    return [
        (a, b)
        for (a, x), (b, y) in pairs
        if ((x ^ y) % 2**64).bit_count() <= max_distance
    ]


def test_edge_case_fingerprints_match_reference(table):
    fingerprints_df = table(DOCS_SCHEMA, enumerate(EDGE_CASE_TEXTS)).select(
        "doc_id", simhash("text")
    )
    assert [bits % 2**64 for _, bits in collect_sorted_rows(fingerprints_df)] == list(
        map(plain_simhash, EDGE_CASE_TEXTS)
    )


def test_sample_data_groups_match_brute_force(spark):
    fingerprints = {
        row["doc_id"]: plain_simhash(row["text"]) for row in sample_rows("documents")
    }
    groups = reference_connected_components(
        fingerprints, find_pairs_within_hamming_distance(fingerprints, 2)
    )
    assert len(set(groups.values())) < len(groups)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert (
        collect_sorted_rows(simhash_duplicates(spark, get_sample_data_dir("sf0.001")))
        == expected
    )


@pytest.mark.parametrize(
    ("distance", "block_size"), [(0, 50), (2, 3), (2, 8192), (5, 70)]
)
def test_index_connected_components_match_brute_force(table, distance, block_size):
    rng = random.Random(distance)
    values = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(100))]
    for _ in range(1300):
        bits_to_flip = rng.sample(range(64), rng.randint(1, distance + 2))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in bits_to_flip))
    fingerprints = {value - 2**64 * (value >> 63): value for value in values}
    edges = collect_sorted_rows(
        find_spanning_edges(
            table("bits bigint", zip(fingerprints)), distance, block_size
        )
    )
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, find_pairs_within_hamming_distance(fingerprints, distance)
    )


def test_handles_nulls_duplicates_and_column_name_collisions(table):
    rows = [
        (5, None),
        (3, " \n"),
        (9, "A b c"),
        (9, "A b c"),
        (None, "a B c"),
        (11, "a\tb  c"),
    ]
    docs = table(
        f"{DOCS_SCHEMA}, node int, fingerprint int", [(*row, 1, 2) for row in rows]
    )
    groups = collect_sorted_rows(simhash_groups(docs), "doc_id", "component_id")
    assert groups == [(3, 3), (5, 3), (9, 9), (9, 9), (11, 9), (None, 9)]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(3,), (9,)]


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(table):
    rows = [
        (1, "a b c"),
        (2, "a b c"),
        (2, "d e f"),
        (3, "g h i"),
        (3, "G h i"),
        (3, "j k l"),
    ]
    rows += [(None, "m n o"), (None, "m n o"), (None, "p q r"), (None, "d e f")]
    schema = f"{DOCS_SCHEMA}, id int, row map<string,int>"
    indexed_rows = [(*row, i, {"k": 1}) for i, row in enumerate(rows)]
    deduplicated_df = drop_near_duplicates(table(schema, indexed_rows))
    actual = collect_sorted_rows(deduplicated_df, "id", "doc_id", "text")
    assert [(doc_id, text.lower()) for _, doc_id, text in actual] == [
        (1, "a b c"),
        (2, "d e f"),
        (3, "g h i"),
        (3, "j k l"),
        (None, "m n o"),
        (None, "p q r"),
    ]
    reordered_df = drop_near_duplicates(
        table(schema, indexed_rows[::-1]).repartition(3)
    )
    assert collect_sorted_rows(reordered_df, "id", "doc_id", "text") == actual


def test_empty_input_returns_no_groups(table):
    assert simhash_groups(table(DOCS_SCHEMA, [])).collect() == []
    assert drop_near_duplicates(table(DOCS_SCHEMA, [])).collect() == []
