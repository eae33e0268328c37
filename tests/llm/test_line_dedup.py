"""Tests for line chunk deduplication against a sequential reference implementation."""

import re
from itertools import product

import pytest
from pyspark.sql.functions import array_size

from tabcast.llm import line_dedup
from tabcast.llm.line_dedup import Chunking, remove_repeated_chunks
from tabcast.llm.queries import deduplicated_lines, read_corpus_table
from tests.llm.support import DOCS_SCHEMA, EDGE_CASE_TEXTS, sample_rows
from tests.support import (
    NO_BROADCAST_CONF,
    get_executed_plan,
    collect_sorted_rows,
    get_sample_data_dir,
    settings,
)

SHARED_LINES = [f"shared line {n}" for n in range(40)]


def reference_dedup(rows, chunking=Chunking()):
    first_end_by_chunk, results = {}, []
    for doc_id, text in sorted(rows):
        lines, removed_indices = (
            re.split(r"\n(?=[^\S\n]*\S)", text or "", flags=re.ASCII),
            set(),
        )
        for start, end in enumerate(range(chunking.window, len(lines) + 1)):
            chunk = (*lines[start : end - 1], lines[end - 1].partition("\n")[0])
            first_end = first_end_by_chunk.setdefault(chunk, (doc_id, end))
            removed_indices.update(
                i for i in range(start, end) if (doc_id, i) >= first_end
            )
        retained_lines = [
            line for i, line in enumerate(lines) if i not in removed_indices
        ]
        results.append(
            (doc_id, text and "\n".join(retained_lines), len(removed_indices))
        )
    return results


def make_docs_with_duplicates():
    shifted_texts = [
        "\n".join([*(f"own {n}.{k}" for k in range(n)), *SHARED_LINES])
        for n in range(6)
    ]
    long_text = "\n".join(f"line {n % 9000}" for n in range(30_000))
    spaced_text = "\n\n".join(SHARED_LINES) + "\r\n\n"
    return list(
        enumerate(
            [
                *shifted_texts,
                long_text,
                spaced_text,
                spaced_text,
                "same\n" * 50,
                *EDGE_CASE_TEXTS * 2,
            ]
        )
    )


@pytest.mark.parametrize("chunking", [Chunking(), Chunking(window=3)])
def test_synthetic_duplicates_and_edge_cases_match_reference(table, chunking):
    deduplicated_df = remove_repeated_chunks(
        table(DOCS_SCHEMA, make_docs_with_duplicates()), chunking
    )
    assert collect_sorted_rows(deduplicated_df) == reference_dedup(
        make_docs_with_duplicates(), chunking
    )


def test_sample_data_matches_reference(spark):
    rows = [(row["doc_id"], row["text"]) for row in sample_rows("documents", "sf0.01")]
    assert collect_sorted_rows(
        deduplicated_lines(spark, get_sample_data_dir("sf0.01"))
    ) == reference_dedup(rows)


def test_deduplicates_shifted_passage_and_keeps_unique_lines(table):
    rows = make_docs_with_duplicates()[:6]
    first_row, *remaining_rows = collect_sorted_rows(
        remove_repeated_chunks(table(DOCS_SCHEMA, rows))
    )
    assert first_row == (*rows[0], 0)
    assert all(
        num_removed == 40 and text.count("own") == n
        for n, text, num_removed in remaining_rows
    )


def test_short_duplicate_passages_are_fully_removed_at_any_offset(table):
    rows, expected = [], []
    for size, num_before, num_after in product(range(2, 9), range(5), range(3)):
        doc_id, is_first = len(rows), num_before == num_after == 0
        passage = [f"line {n} of {size}" for n in range(size)]
        unique_lines = [f"own {doc_id}.{n}" for n in range(num_before + num_after)]
        rows.append(
            (
                doc_id,
                "\n".join(
                    [*unique_lines[:num_before], *passage, *unique_lines[num_before:]]
                ),
            )
        )
        expected.append(
            (*rows[-1], 0) if is_first else (doc_id, "\n".join(unique_lines), size)
        )
    assert (
        collect_sorted_rows(remove_repeated_chunks(table(DOCS_SCHEMA, rows)))
        == expected
    )


def test_handles_blank_lines_single_lines_and_overlaps(table):
    cases = [
        ("a\nb\n\nc", "a\nb\n\nc", 0),
        ("d\na\nb\ne", "d\ne", 2),
        ("f\na\ng", "f\na\ng", 0),
        ("x\nx\nx", "x\nx", 1),
        ("y\ny\ny\ny\ny", "y\ny", 3),
    ]
    deduplicated_df = remove_repeated_chunks(
        table(DOCS_SCHEMA, enumerate(text for text, *_ in cases))
    )
    assert collect_sorted_rows(deduplicated_df) == [
        (n, *case[1:]) for n, case in enumerate(cases)
    ]


def test_text_with_many_lines_matches_reference(table):
    rows = [
        (1, "\n".join(f"line {n % 150_000} of a long list" for n in range(200_000)))
    ]
    assert collect_sorted_rows(
        remove_repeated_chunks(table(DOCS_SCHEMA, rows))
    ) == reference_dedup(rows)


def test_hash_collisions_do_not_remove_distinct_chunks(table, monkeypatch):
    monkeypatch.setattr(line_dedup, "_chunk_hash", lambda lines: array_size(lines))
    assert collect_sorted_rows(
        remove_repeated_chunks(table(DOCS_SCHEMA, make_docs_with_duplicates()))
    ) == reference_dedup(make_docs_with_duplicates())


def test_handles_null_ids_duplicates_and_column_name_collisions(table):
    schema = f"{DOCS_SCHEMA}, row int, `a.b` map<string,int>, removed_lines string, numbers int"
    rows = [
        (None, "a\nb"),
        (1, "a\nb"),
        (2, "c\nd"),
        (2, "c\nd"),
        (2, "e\nf"),
        (3, "c\nd"),
    ]
    docs = table(schema, [(*row, 7, {"k": 1}, "old", None) for row in rows])
    deduplicated_df = remove_repeated_chunks(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(
        deduplicated_df, "doc_id", "text", "removed_lines", "row"
    ) == [
        (1, "", 2, 7),
        (2, "c\nd", 0, 7),
        (2, "c\nd", 0, 7),
        (2, "e\nf", 0, 7),
        (3, "", 2, 7),
        (None, "a\nb", 0, 7),
    ]


def test_empty_input_returns_no_rows(table):
    assert remove_repeated_chunks(table(DOCS_SCHEMA, [])).collect() == []


def test_plan_has_no_python_udfs_and_shuffles_documents_once(spark):
    docs = read_corpus_table(spark, get_sample_data_dir("sf0.001"), "documents")
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_executed_plan(remove_repeated_chunks(docs))
    assert not re.search("Python|Pandas|Arrow", plan)
    assert len(re.findall(r"ReusedExchange \[row#\d+\]", plan)) == 1
