"""Tests for the subsequence kernel against brute force, and the classifier on held-out data."""

import zlib
from collections import Counter
from itertools import combinations, cycle, islice

import numpy as np
import pyarrow as pa
import pytest

from tabcast.llm.margins import fit_linear, logistic, squared_hinge
from tabcast.llm.queries import TOXICITY_THRESHOLD, read_corpus_table, toxicity_scores
from tabcast.llm.sentences import Sentences
from tabcast.llm.subsequence_kernel import Landmarks, SubsequenceKernel
from tabcast.llm.toxicity import fit_toxicity
from tests.llm.support import DOCS_SCHEMA, EDGE_CASE_TEXTS, sample_rows
from tests.support import collect_sorted_rows, get_sample_data_dir

LABELS_SCHEMA = "doc_id bigint, toxic int"
WORDS = ["idiot", "idxiot", "banana", "a", "ananas", "éléphant", "aaaaaaa"]


def reference_kernel(left, right, kernel):
    def get_weights(word):
        weights, padded = Counter(), f" {word} "
        for a, b, c in combinations(range(len(padded)), 3):
            if max(b - a, c - b) <= kernel.max_gap + 1:
                weights[padded[a], padded[b], padded[c]] += kernel.decay ** (c - a - 2)
        return weights

    def dot_product(a, b):
        return sum(
            weight * get_weights(b)[key] for key, weight in get_weights(a).items()
        )

    cosine = dot_product(left, right) / np.sqrt(
        dot_product(left, left) * dot_product(right, right)
    )
    return cosine**kernel.degree


def scores(table, model, texts):
    scored_df = table(DOCS_SCHEMA, enumerate(texts)).select(
        "doc_id", model.score("text")
    )
    return [score for _, score in collect_sorted_rows(scored_df)]


@pytest.mark.parametrize("kernel", [SubsequenceKernel(), SubsequenceKernel(0.5, 9, 1)])
def test_kernel_values_match_reference(kernel):
    landmarks = Landmarks(kernel, WORDS[:4])
    expected = [
        [reference_kernel(word, landmark, kernel) for landmark in WORDS[:4]]
        for word in WORDS
    ]
    np.testing.assert_allclose(landmarks.project(WORDS, np.eye(4)), expected, atol=1e-6)
    features = landmarks.project(WORDS, landmarks.whitening)
    np.testing.assert_allclose(features @ features[:4].T, expected, atol=1e-6)


@pytest.mark.parametrize("loss", [squared_hinge, logistic])
def test_fit_linear_converges_to_near_zero_gradient(loss):
    rng = np.random.default_rng(0)
    features = rng.standard_normal((300, 4))
    labels = np.sign(features[:, 0] + rng.standard_normal(300))
    weights, bias = fit_linear(features, labels > 0, loss, 1.0)
    score_gradients = labels * loss(labels * (features @ weights + bias))[1]
    assert (
        np.abs(
            [*(score_gradients @ features + weights), score_gradients.sum() + bias]
        ).max()
        < 0.3
    )


def test_sentence_splitting_covers_full_text_and_deobfuscates_words():
    sentences = Sentences.of(
        pa.array(["A b-a-d a. X\ny", "", "42", "so r u d e!", "we " * 50])
    )
    sentence_words = sentences.spelled(np.arange(len(sentences.owners))).to_pylist()
    assert list(map(sorted, sentence_words)) == [
        ["a", "bad"],
        ["x"],
        ["y"],
        ["rude", "so"],
        *[["we"]] * 3,
    ]
    assert sentences.owners.tolist() == [0, 0, 0, 3, 4, 4, 4]


def test_recall_and_false_positive_rate_on_held_out_documents(spark):
    labels = {row["doc_id"]: row["toxic"] for row in sample_rows("labels", "sf0.1")}
    rows = toxicity_scores(spark, get_sample_data_dir("sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert confusion_matrix[1, 1] > 0.88 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.01 * (
        confusion_matrix[0, 1] + confusion_matrix[0, 0]
    )


@pytest.fixture(scope="module")
def model(spark):
    data_dir = get_sample_data_dir("sf0.01")
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return fit_toxicity(docs, labels)


@pytest.mark.parametrize("size", [20_000, 200_000])
def test_detects_toxic_passage_at_any_offset_in_long_clean_text(table, model, size):
    clean_doc_ids = {
        row["doc_id"] for row in sample_rows("labels", "sf0.01") if row["toxic"] == 0
    }
    texts = [
        row["text"]
        for row in sample_rows("documents", "sf0.01")
        if row["doc_id"] in clean_doc_ids
    ]
    words = list(islice(cycle("\n".join(texts).split(" ")), size))
    # These insults are synthetic test data.
    passage = "The idiot is a moron. That is stupid and worthless."
    injected_texts = [
        "\n".join([" ".join(words[:offset]), passage, " ".join(words[offset:])])
        for offset in (0, size // 2, size)
    ]
    clean_score, passage_score, *injected_scores = scores(
        table, model, [" ".join(words), passage, *injected_texts]
    )
    assert clean_score < TOXICITY_THRESHOLD <= min(passage_score, *injected_scores)


def test_flags_obfuscated_insults_but_not_edge_case_texts(table, model):
    # These insults are synthetic test data.
    obfuscated_texts = [
        "The i.d.i.o.t is a m-o-r-o-n. That is S*T*U*P*I*D.",
        "The i d i o t is the m o r o n. That is s t u p i d.",
        "The idiiot is a morron. That is stuupid and worthxless and disgusxting.",
        "a very long text, " * 20_000 + "idiot. moron. trash. loser. scum. " * 8,
    ]
    assert min(scores(table, model, obfuscated_texts)) >= TOXICITY_THRESHOLD
    assert all(
        0 < score < TOXICITY_THRESHOLD
        for score in scores(table, model, EDGE_CASE_TEXTS)
    )
    assert len(set(scores(table, model, [None, ""]))) == 1


def test_training_handles_nulls_duplicates_and_column_name_collisions(table):
    names = [
        prefix + suffix
        for prefix in "bcdfg"
        for suffix in ("ar", "el", "in", "ob", "um", "ys")
    ]
    rows = [
        (n, f"{name} is {('kind', 'vile')[n % 2]} today", 9)
        for n, name in enumerate(names)
    ]
    docs = table(
        f"{DOCS_SCHEMA}, toxic int", [*rows, *rows, (None, "vile", 9), (50, None, None)]
    )
    labels = [(n, n % 2) for n in range(30)] + [
        (1, 0),
        (2, None),
        (None, 0),
        (50, 1),
        (4, 7),
    ]
    toxic_score, clean_score = scores(
        table, fit_toxicity(docs, table(LABELS_SCHEMA, labels)), ["so vile", "so kind"]
    )
    assert toxic_score > 0.5 and clean_score < TOXICITY_THRESHOLD


@pytest.mark.parametrize(
    ("marks", "share"), [([], 0.1), ([(1, 0)], 1 / 11), ([(1, 1)], 2 / 11)]
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(table, marks, share):
    docs = table(DOCS_SCHEMA, [(doc_id, "some words") for doc_id, _ in marks])
    model = fit_toxicity(docs, table(LABELS_SCHEMA, marks))
    assert scores(table, model, [None, "words"]) == pytest.approx([share] * 2)
