"""Tests for I-Match fingerprints against a set-based reference implementation."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex
import xxhash

from tabcast.llm.imatch import (
    LexiconSubsets,
    fit_lexicon,
    estimate_jaccard,
    with_fingerprints,
)
from tests.llm.support import DOCS_SCHEMA, load_test_texts, sample_rows
from tests.support import NO_BROADCAST_CONF, collect_sorted_rows, settings


def plain_terms(text):
    tokens = regex.split(r"[\x00-\x20]+", (text or "").replace("İ", "i").lower())
    words = {regex.sub(r"[^\pL\pM\pN]", "", token) for token in tokens} - {""}
    return {
        int.from_bytes(xxhash.xxh64_digest(word.encode()), signed=True)
        for word in words
    }


@pytest.fixture(scope="module")
def docs(table):
    return table(DOCS_SCHEMA, enumerate(load_test_texts()))


@pytest.fixture(scope="module")
def lexicon(docs):
    return fit_lexicon(docs, math.log(10), math.log(150))


def test_first_hash_uses_sorted_terms_in_idf_range(docs, lexicon):
    term_sets = list(map(plain_terms, load_test_texts()))
    distinct_texts = {text or "" for text in load_test_texts()}
    doc_freqs = Counter(term for text in distinct_texts for term in plain_terms(text))
    lexicon_terms = {
        term
        for term, count in doc_freqs.items()
        if 10 <= len(distinct_texts) / count <= 150
    }
    assert {term for term, _ in collect_sorted_rows(lexicon)} == lexicon_terms
    fingerprints = collect_sorted_rows(
        with_fingerprints(docs, lexicon), "doc_id", "fingerprint"
    )
    for doc_terms, (_, fingerprint) in zip(term_sets, fingerprints, strict=True):
        hash_input = np.array(
            sorted(doc_terms & lexicon_terms or doc_terms), "<i8"
        ).tobytes()
        assert fingerprint.split("-")[0] == (
            xxhash.xxh64_hexdigest(hash_input) if doc_terms else ""
        )


def test_duplicate_documents_do_not_change_lexicon(spark, table, docs):
    texts = load_test_texts()
    duplicated_df = table(
        DOCS_SCHEMA, enumerate([*texts, *[texts[-1]] * (len(texts) // 2)])
    )
    expected = collect_sorted_rows(fit_lexicon(docs))
    assert collect_sorted_rows(fit_lexicon(duplicated_df)) == expected
    with settings(spark, NO_BROADCAST_CONF):
        assert collect_sorted_rows(fit_lexicon(duplicated_df)) == expected


def test_adding_one_word_keeps_similarity_high_at_any_lexicon_coverage(table):
    common, rare = (
        [f"{prefix}{n}" for n in range(100)] for prefix in ("common", "rare")
    )
    lexicon = table("term bigint", [(term,) for term in plain_terms(" ".join(rare))])
    texts = [" ".join(common + rare[:n]) for n in range(100)]
    pairs_df = table("a string, b string", zip(texts, texts[1:]))
    fingerprints_df = with_fingerprints(pairs_df, lexicon, {"a": "a", "b": "b"})
    assert (
        min(
            jaccard
            for (jaccard,) in fingerprints_df.select(
                estimate_jaccard("a", "b")
            ).collect()
        )
        > 0.85
    )


def test_fingerprints_match_with_and_without_broadcast(spark, docs, lexicon):
    input_df = docs.selectExpr("*", "reverse(text) AS key", "1 AS first")
    columns = {"first": "text", "second": "key"}
    broadcast_rows = collect_sorted_rows(with_fingerprints(input_df, lexicon, columns))
    with settings(spark, NO_BROADCAST_CONF):
        assert (
            collect_sorted_rows(with_fingerprints(input_df, lexicon, columns))
            == broadcast_rows
        )


def test_non_broadcast_join_handles_text_with_many_terms(spark, table, lexicon):
    long_doc_df = table(
        DOCS_SCHEMA, [(1, " ".join(f"term{n}" for n in range(200_000)))]
    )
    broadcast_rows = collect_sorted_rows(
        with_fingerprints(long_doc_df, lexicon), "fingerprint"
    )
    with settings(spark, NO_BROADCAST_CONF):
        assert (
            collect_sorted_rows(with_fingerprints(long_doc_df, lexicon), "fingerprint")
            == broadcast_rows
        )


def test_jaccard_estimate_approximates_exact_similarity(table, docs):
    texts = {row["text"]: None for row in sample_rows("documents")}
    word_lists = [text.split() for text in texts if len(set(text.split())) > 100]
    rows = []
    for words, next_words in zip(word_lists, word_lists[1:]):
        for changed_pct in (0, 2, 25, 100):
            cutoff = len(words) * changed_pct // 100
            rows.append(
                (
                    changed_pct,
                    " ".join(words),
                    " ".join(words[cutoff:][::-1] + next_words[:cutoff]) + " ...",
                )
            )
    pairs_df = table("changed int, a string, b string", rows)
    lexicon = fit_lexicon(docs)
    fingerprints_df = with_fingerprints(pairs_df, lexicon, {"a": "a", "b": "b"})
    scored_df = fingerprints_df.select(
        "changed", estimate_jaccard("a", "b").alias("near")
    )
    estimates = dict(collect_sorted_rows(scored_df.groupBy("changed").avg("near")))
    lexicon_terms = {term for term, _ in collect_sorted_rows(lexicon)}
    exact = defaultdict(list)
    for changed_pct, *pair in rows:
        a, b = (plain_terms(text) & lexicon_terms for text in pair)
        exact[changed_pct].append(len(a & b) / len(a | b))
    assert estimates == pytest.approx(
        {key: np.mean(exact[key]) for key in exact}, abs=0.04
    )
    assert estimates[0] == 1 and estimates[2] > 0.9 > estimates[25] > 0.5
    assert estimates[100] == pytest.approx(np.mean(exact[100]), abs=0.02)


def test_jaccard_estimate_is_independent_of_text_length(table):
    def make_text(doc_id, start, size):
        return " ".join(f"t{doc_id}x{i}" for i in range(start, start + size))

    sizes = (40, 800, 8000)
    rows = [
        (size, make_text(n, 0, size), make_text(n, size // 4, size))
        for size in sizes
        for n in range(30)
    ]
    pairs_df = table("size int, text string, edited string", rows)
    full_lexicon = fit_lexicon(
        pairs_df.selectExpr("text || ' ' || edited AS text"), 0, math.inf
    )
    fingerprints_df = with_fingerprints(
        pairs_df, full_lexicon, {"a": "text", "b": "edited"}
    )
    means_df = (
        fingerprints_df.select("size", estimate_jaccard("a", "b").alias("near"))
        .groupBy("size")
        .avg("near")
    )
    assert dict(collect_sorted_rows(means_df)) == pytest.approx(
        dict.fromkeys(sizes, 3 / 5), abs=0.1
    )


def test_wordless_and_duplicate_rows_have_identical_fingerprints(table):
    docs = table(
        f"{DOCS_SCHEMA}, fingerprint int", [(None, None, 1), (1, "?!", 1), (1, "?!", 1)]
    )
    fingerprints_df = with_fingerprints(docs, fit_lexicon(docs))
    result_df = fingerprints_df.select(
        "fingerprint", estimate_jaccard("fingerprint", "fingerprint")
    )
    assert (
        collect_sorted_rows(result_df)
        == [("-" * (LexiconSubsets().count - 1), 1.0)] * 3
    )


def test_empty_input_returns_no_fingerprints(table):
    docs = table(DOCS_SCHEMA, [])
    assert with_fingerprints(docs, fit_lexicon(docs)).collect() == []
