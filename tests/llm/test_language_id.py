"""Tests for language ID: code lengths against a bytewise reference, and held-out accuracy."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tabcast.llm.language_id import fit_languages
from tabcast.llm.queries import predicted_languages
from tests.llm.support import DOCS_SCHEMA, EDGE_CASE_TEXTS, sample_rows
from tests.support import collect_sorted_rows, get_sample_data_dir

LABELLED_SCHEMA = "text string, lang string, window int"
TRAINING_TEXTS = {
    "en": ["the cat sat on the mat", "the cat sat on the mat", "that is then", "a"],
    "fr": ["l'été est là", "le chat était sur le tapis"],
}


def reference_code_length(training_texts, text, order):
    def get_context_byte_pairs(sample):
        data = b"\xff" * order + sample.encode()
        return [(data[i - order : i], data[i]) for i in range(order, len(data))]

    counts_by_context = defaultdict(Counter)
    for context, byte in (
        pair for sample in training_texts for pair in get_context_byte_pairs(sample)
    ):
        for start in range(order + 1):
            counts_by_context[context[start:]][byte] += 1
    bits = 0.0
    for context, byte in get_context_byte_pairs(text):
        excluded = set()
        for counts in filter(
            None, (counts_by_context[context[start:]] for start in range(order + 1))
        ):
            total = len(counts) + sum(
                n for symbol, n in counts.items() if symbol not in excluded
            )
            bits += math.log2(total / (counts[byte] or len(counts)))
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def labelled(table):
    rows = [(text, lang, 0) for lang, texts in TRAINING_TEXTS.items() for text in texts]
    return table(
        LABELLED_SCHEMA, [*rows, (None, "de", 0), ("", "de", 0), ("ohne", None, None)]
    )


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference(labelled, order):
    texts = ["the chat", "", "t", "été 漢字", "the cat sat on that mat", "\x00"]
    corpora = TRAINING_TEXTS.values()
    expected = [
        [reference_code_length(corpus, text, order) for corpus in corpora]
        for text in texts
    ]
    actual = fit_languages(labelled, order).code_lengths(pa.array(texts))
    np.testing.assert_allclose(actual, expected, rtol=1e-12)


def test_default_node_limit_preserves_counts_with_many_languages(table):
    random_text = "".join(
        np.random.default_rng(0).choice(list("abcdefghijklmnop"), 4000)
    )
    docs = table(
        LABELLED_SCHEMA,
        [(random_text, "a", 0), *(("x", f"b{n}", 0) for n in range(999))],
    )
    expected = pytest.approx(reference_code_length([random_text], random_text[:200], 3))
    full_model = fit_languages(docs)
    pruned_model = fit_languages(docs, max_nodes=2_000_000)
    assert full_model.code_lengths(pa.array([random_text[:200]]))[0, 0] == expected
    assert pruned_model.code_lengths(pa.array([random_text[:200]]))[0, 0] != expected


@pytest.mark.parametrize("max_nodes", [60, 10_000])
def test_probabilities_sum_to_one_for_full_and_pruned_trees(labelled, max_nodes):
    tree = fit_languages(labelled, max_nodes=max_nodes).trees["en"]
    for context in (b" th", b"zzt", b"zzz"):
        windows = int.from_bytes(context) << 8 | np.arange(256)
        assert np.exp2(-tree.code_lengths(windows, 3)).sum() == pytest.approx(1)


def test_edge_case_texts_are_classified_or_undetermined(table, labelled):
    docs = table(DOCS_SCHEMA, enumerate(EDGE_CASE_TEXTS))
    predictions = collect_sorted_rows(
        docs.select("doc_id", fit_languages(labelled).predict("text"))
    )
    for text, (_, prediction) in zip(EDGE_CASE_TEXTS, predictions, strict=True):
        if any(map(str.isalpha, text or "")):
            assert (
                prediction.lang in TRAINING_TEXTS
                and 0.5 <= prediction.score <= 1
                and prediction.bits > 0
            )
        else:
            assert tuple(prediction) == ("und", 0, None)


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(table):
    tied_df = table(LABELLED_SCHEMA, [("abc", "y", 0), ("abc", "x", 0)])
    empty_df = table(LABELLED_SCHEMA, [])
    assert tied_df.select(fit_languages(tied_df).predict("text")).first()[0][:2] == (
        "x",
        0.5,
    )
    empty_model_prediction = fit_languages(empty_df).predict("text")
    assert tied_df.select(empty_model_prediction).first()[0].lang == "und"
    assert empty_df.select(empty_model_prediction).collect() == []


def test_accuracy_on_held_out_documents(spark):
    labels = {row["doc_id"]: row["lang"] for row in sample_rows("documents", "sf0.01")}
    rows = predicted_languages(spark, get_sample_data_dir("sf0.01")).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )
