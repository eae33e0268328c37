"""I-Match document fingerprints.

Very common terms say little about a document, and very rare ones are often noise. I-Match keeps
the terms with mid-range inverse document frequency (IDF) and hashes them as a sorted set. Changing
one term changes that hash, so additional hashes are computed over random subsets of the lexicon,
some of which exclude that term. See Kołcz, Chowdhury and Alspector, "Improved robustness of
signature-based near-replica detection via lexicon randomization" (2004).

Subset sizes here decrease geometrically. Large subsets match near-duplicates, while small ones
still match long documents that were heavily edited. The number of matching subsets estimates the
term overlap of two documents, regardless of their length.

The IDF range can exclude most of a text, for example when a large cluster of near-duplicates makes
its terms common. Such a text also gets secondary hashes over all its terms. Two texts are compared
by their secondary hashes if both have them, and by their primary hashes otherwise, so a text and
its near-duplicate are always compared over the same lexicon.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    contains,
    equal_null,
    explode,
    explode_outer,
    isnotnull,
    lit,
    log,
    rint,
    sha2,
    sort_array,
    split,
    split_part,
    struct,
    unhex,
    when,
    zip_with,
)

from tabcast.llm.batches import (
    Segments,
    distinct_pairs,
    sizes_to_offsets,
    iter_text_slices,
    text_udf,
)
from tabcast.llm.frames import ROW_COL, salted_left_join, unwrap_rows, wrap_rows
from tabcast.operators.broadcasting import fits_broadcast
from tabcast.sources.scratch import materialize

_SEPARATOR = "-"
_SECONDARY_SEPARATOR = "/"
_TERM_CHARACTERS = r"\pL\pM\pN"

# Texts with less than this fraction of their terms in the lexicon get secondary hashes.
_MIN_FRACTION = 1 / 3


@dataclass(frozen=True)
class LexiconSubsets:
    """``count`` random lexicon subsets, where subset ``i`` samples a ``shrink ** i`` fraction.

    They can match documents that differ in up to about ``shrink ** -count`` terms.
    """

    count: int = 64
    shrink: float = 0.84
    seed: int = 0

    def fingerprints(
        self, terms: np.ndarray, in_lexicon: np.ndarray, sizes: np.ndarray
    ) -> pa.Array:
        """Fingerprint documents from their concatenated sorted term hashes and a lexicon mask."""
        lexicon_counts = np.diff(sizes_to_offsets(in_lexicon)[sizes_to_offsets(sizes)])
        primary_mask = in_lexicon | np.repeat(lexicon_counts == 0, sizes)
        signatures = self._signatures(
            terms[primary_mask],
            sizes_to_offsets(np.where(lexicon_counts, lexicon_counts, sizes)),
        )
        low_coverage = lexicon_counts < _MIN_FRACTION * sizes
        secondary = self._signatures(
            terms[np.repeat(low_coverage, sizes)], sizes_to_offsets(sizes[low_coverage])
        )
        for doc_idx, hashes in zip(
            np.flatnonzero(low_coverage), secondary, strict=True
        ):
            signatures[doc_idx] += _SECONDARY_SEPARATOR + hashes
        return pa.array(signatures, pa.string())

    def _signatures(self, terms: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Return each document's joined subset hashes; ``offsets`` delimits its sorted terms."""
        multipliers = np.random.default_rng(self.seed).integers(
            2**64, size=self.count, dtype=np.uint64
        )
        terms, subset_hashes = terms.astype("<u8"), []
        for subset_idx, multiplier in enumerate(multipliers | 1):
            threshold = np.uint64(min(int(self.shrink**subset_idx * 2**64), 2**64 - 1))
            sampled_idx = np.flatnonzero(terms * multiplier <= threshold)
            data = terms[sampled_idx].tobytes()
            byte_ranges = pairwise(
                (terms.itemsize * np.searchsorted(sampled_idx, offsets)).tolist()
            )
            subset_hashes.append(
                [
                    xxhash.xxh64_hexdigest(data[start:end]) if start < end else ""
                    for start, end in byte_ranges
                ]
            )
        return list(map(_SEPARATOR.join, zip(*subset_hashes)))


def fit_lexicon(
    docs: DataFrame,
    min_idf: float = math.log(10),
    max_idf: float = math.log(20_000),
    *,
    text_col: str = "text",
) -> DataFrame:
    """Return the ``term`` hash and ``idf`` of each term whose IDF over ``docs`` is within range.

    A term is a lowercased word with punctuation removed. Its ``idf`` is the natural logarithm of
    the number of distinct texts divided by the number that contain it, so the default range keeps
    terms found in between 1 in 10 and 1 in 20,000 texts. Duplicate texts count once, null texts are
    treated as empty, and empty input produces an empty lexicon.
    """
    texts_df, num_distinct = _weight_duplicate_texts(
        docs.select(text_col).toDF("text").fillna("")
    )
    counts_df = texts_df.mapInArrow(_count_documents, "term bigint, documents double")
    idf = log(lit(num_distinct) / rint(F.sum("documents"))).alias("idf")
    terms_df = counts_df.groupBy("term").agg(idf)
    return materialize(terms_df.filter(col("idf").between(min_idf, max_idf)))


def with_fingerprints(
    docs: DataFrame,
    lexicon: DataFrame,
    columns: Mapping[str, str] | None = None,
    subsets: LexiconSubsets = LexiconSubsets(),
) -> DataFrame:
    """Add fingerprint columns to ``docs``; ``columns`` maps output names to input text columns.

    By default, ``fingerprint`` is computed from ``text``. A fingerprint has one hash per subset,
    joined with hyphens, with an empty field where the text has no term in that subset. A text with
    no lexicon terms is hashed over all its terms instead, so that such texts do not all collide.
    If less than a third of a text's terms are in the lexicon, a slash and secondary hashes over all
    its terms are appended.

    Identical texts, including duplicate rows, get identical fingerprints. A text that is null or
    has no words gets only empty fields. Other columns pass through unless an output column has the
    same name. Empty input produces empty output. If the lexicon is too large to broadcast, a
    shuffle join is used instead, with the same results.
    """
    columns = columns or {"fingerprint": "text"}
    terms_df = lexicon.select("term")
    if not fits_broadcast(terms_df):
        return _fingerprint_via_join(docs, terms_df, columns, subsets)
    lexicon_bc = docs.sparkSession.sparkContext.broadcast(
        np.sort(terms_df.toArrow()["term"].to_numpy())
    )

    def fingerprint_slice(texts: pa.Array) -> pa.Array:
        hashes, doc_idx, term_idx = _distinct_terms(texts)
        in_lexicon = np.searchsorted(
            lexicon_bc.value, hashes, "right"
        ) > lexicon_bc.value.searchsorted(hashes)
        sizes = np.bincount(doc_idx, minlength=len(texts))
        return subsets.fingerprints(hashes[term_idx], in_lexicon[term_idx], sizes)

    # Use a scalar UDF because, unlike iterator UDFs, several can share one Python worker.
    @arrow_udf("string")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.chunked_array(
            map(fingerprint_slice, iter_text_slices(texts)), pa.string()
        ).combine_chunks()

    return docs.withColumns(
        {name: fingerprint(text_col) for name, text_col in columns.items()}
    )


def estimate_jaccard(
    left: Column | str, right: Column | str, subsets: LexiconSubsets = LexiconSubsets()
) -> Column:
    """Estimate the Jaccard similarity of two texts' lexicon terms from their fingerprints.

    A subset matches if it is small enough to exclude the ``d`` differing terms, yet large enough to
    contain one of the ``u`` terms in the union. About ``log(d / u) / log(shrink)`` subsets lie
    between those sizes, so ``k`` matches give ``1 - shrink ** k``. The result is 1 for identical
    fingerprints, even for texts with no words, and null if either fingerprint is null. If both have
    secondary hashes, the estimate covers all terms.
    """
    use_secondary = contains(left, lit(_SECONDARY_SEPARATOR)) & contains(
        right, lit(_SECONDARY_SEPARATOR)
    )
    part_num = when(use_secondary, 2).otherwise(1)
    subset_hashes = [
        split(split_part(x, lit(_SECONDARY_SEPARATOR), part_num), _SEPARATOR)
        for x in (left, right)
    ]
    matches = array_remove(
        zip_with(*subset_hashes, lambda a, b: (a == b) & (a != "")), False
    )
    estimate = 1 - F.pow(subsets.shrink, array_size(matches))
    return when(isnotnull(left) & equal_null(left, right), 1.0).otherwise(estimate)


def _content_hash(text: Column | str) -> Column:
    return unhex(sha2(coalesce(text, lit("")), 256))


def _weight_duplicate_texts(texts_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the texts with a ``weight`` summing to 1 per distinct text, and the distinct count.

    Texts are shuffled only if the content hashes of the duplicates are too large to broadcast.
    """
    counts_df = materialize(
        texts_df.groupBy(_content_hash("text").alias("key")).count()
    )
    duplicates_df = counts_df.filter(col("count") > 1)
    if not fits_broadcast(duplicates_df):
        return texts_df.distinct().withColumn("weight", lit(1.0)), counts_df.count()
    joined_df = texts_df.join(
        broadcast(duplicates_df), _content_hash("text") == col("key"), "left"
    )
    weight = 1 / coalesce("count", lit(1))
    return joined_df.select("text", weight.alias("weight")), counts_df.count()


def _distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a slice's sorted term hashes and its sorted, distinct (document, term) index pairs."""
    tokens = Segments.tokens(texts).folded(_TERM_CHARACTERS)
    vocabulary = tokens.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, vocabulary), np.uint64).view(
        np.int64
    )
    hashes, ranks = np.unique(hashes, return_inverse=True)
    non_empty = tokens.filled()
    return hashes, *distinct_pairs(
        tokens.owners()[non_empty], ranks[tokens.codes[non_empty]]
    )


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        weights = batch["weight"].to_numpy()
        for texts in iter_text_slices(batch["text"]):
            slice_weights, weights = np.split(weights, [len(texts)])
            hashes, doc_idx, term_idx = _distinct_terms(texts)
            counts = np.bincount(term_idx, slice_weights[doc_idx], len(hashes)).astype(
                np.float64
            )
            yield pa.record_batch(
                {"term": hashes[counts > 0], "documents": counts[counts > 0]}
            )


def _fingerprint_via_join(
    docs: DataFrame,
    lexicon: DataFrame,
    columns: Mapping[str, str],
    subsets: LexiconSubsets,
) -> DataFrame:
    """Add fingerprints, using a shuffle join to look up the terms of each distinct text."""

    def extract_term_hashes(texts: pa.Array) -> pa.Array:
        hashes, doc_idx, term_idx = _distinct_terms(texts)
        offsets = sizes_to_offsets(np.bincount(doc_idx, minlength=len(texts)))
        return pa.ListArray.from_arrays(offsets, hashes[term_idx])

    @arrow_udf("string")
    def fingerprint(terms: pa.Array) -> pa.Array:
        hashes, in_lexicon = (
            field.to_numpy(zero_copy_only=False) for field in terms.flatten().flatten()
        )
        return subsets.fingerprints(
            hashes, in_lexicon, terms.value_lengths().to_numpy()
        )

    texts_df = (
        docs.select(explode(array(*columns.values())).alias("text"))
        .fillna("")
        .distinct()
    )
    term_hashes = text_udf(lambda: extract_term_hashes, "array<bigint>")("text").alias(
        "terms"
    )
    hashed_df = texts_df.select(_content_hash("text").alias("key"), term_hashes)
    terms_df = materialize(
        hashed_df.select("key", explode_outer("terms").alias("term"))
    )
    joined_df = salted_left_join(
        terms_df, lexicon.withColumn("listed", col("term")), "term", "key"
    )
    term_struct = when(
        isnotnull("term"), struct("term", isnotnull("listed").alias("listed"))
    )
    grouped_df = joined_df.groupBy("key").agg(
        sort_array(collect_list(term_struct)).alias("terms")
    )
    fingerprints_df = materialize(grouped_df.select("key", fingerprint("terms")))
    wrapped_df, result_cols = wrap_rows(docs), {}
    for i, (name, text_col) in enumerate(columns.items()):
        keyed_df = wrapped_df.withColumn("key", _content_hash(col(ROW_COL)[text_col]))
        lookup_df = fingerprints_df.toDF("key", f"print_{i}")
        wrapped_df = salted_left_join(
            keyed_df, lookup_df, "key", col(ROW_COL).cast("string")
        )
        result_cols[name] = col(f"print_{i}")
    return unwrap_rows(wrapped_df, result_cols)
