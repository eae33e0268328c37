"""Language identification using prediction by partial matching (PPM).

Each language has a tree of the byte contexts seen in its training texts, with counts of the bytes
that followed. A byte is encoded in the longest context in which it was seen, plus an escape cost
for each longer context. Escapes follow method C, and bytes seen in a longer context are excluded
from the shorter ones. The predicted language is the one that encodes the text in the fewest bits.

The statistics are frozen after training. A byte's cost therefore depends only on the few bytes
before it, and is computed once per distinct context window in a slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, explode, floor, log2

from tabcast.llm.batches import as_bytes, iter_text_slices, text_udf
from tabcast.sources.scratch import materialize

UNDETERMINED_LANGUAGE = "und"

_MAX_ORDER = 6


class ContextTree:
    """PPM counts for one language. A node packs a sentinel 1 bit, a context and the next byte."""

    def __init__(self, nodes: np.ndarray, counts: np.ndarray):
        sort_idx = np.argsort(nodes)
        self._nodes = nodes[sort_idx]
        self._counts = counts[sort_idx].astype(np.float64)
        self._contexts, context_idx = np.unique(self._nodes >> 8, return_inverse=True)
        self._escapes = np.bincount(context_idx)
        self._totals = np.bincount(context_idx, self._counts) + self._escapes
        orders = np.searchsorted(
            1 << 8 * np.arange(2, _MAX_ORDER + 2), self._nodes, "right"
        )
        suffix_idx, _ = _search_sorted(
            self._nodes, _encode_node(self._nodes, np.maximum(orders - 1, 0))
        )
        self._excluded = np.bincount(context_idx, self._counts[suffix_idx])

    def code_lengths(self, windows: np.ndarray, order: int) -> np.ndarray:
        """Return the bit cost of each window's last byte, given the ``order`` bytes before it."""
        bits, excluded_counts, num_excluded_symbols = np.zeros((3, len(windows)))
        pending_idx = np.arange(len(windows))
        for length in range(order, -1, -1):
            nodes = _encode_node(windows[pending_idx], length)
            context_idx, context_found = _search_sorted(self._contexts, nodes >> 8)
            node_idx, node_found = _search_sorted(self._nodes, nodes)
            counts = np.where(
                node_found, self._counts[node_idx], self._escapes[context_idx]
            )[context_found]
            row_idx = pending_idx[context_found]
            context_idx = context_idx[context_found]
            bits[row_idx] += np.log2(
                (self._totals[context_idx] - excluded_counts[row_idx]) / counts
            )
            excluded_counts[row_idx], num_excluded_symbols[row_idx] = (
                self._excluded[context_idx],
                self._escapes[context_idx],
            )
            pending_idx = pending_idx[~node_found]
        bits[pending_idx] += np.log2(256 - num_excluded_symbols[pending_idx])
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """A PPM classifier with one context tree per trained language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the full text's ``lang``, ``score`` and code length in ``bits``.

        The score is the language's posterior probability under a uniform prior. Ties go to the
        first language by name. If the text is null or has no letters, or the model has no
        languages, the result is ``und`` with a score of 0 and null bits. Predictions do not depend
        on other rows or columns.
        """
        return text_udf(
            lambda: self._predict, "lang string, score double, bits double"
        )(text)

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits, with one row per text and one column per language."""
        data, offsets = as_bytes(texts)
        encoded = pa.array(
            _context_windows(data, offsets, self.order)
        ).dictionary_encode()
        distinct_windows = encoded.dictionary.to_numpy()
        window_idx = encoded.indices.to_numpy().astype(np.intp)
        non_empty_idx = np.flatnonzero(np.diff(offsets))
        bits = np.zeros((len(texts), len(self.trees)))
        for lang_idx, tree in enumerate(self.trees.values()):
            byte_costs = tree.code_lengths(distinct_windows, self.order).take(
                window_idx
            )
            bits[non_empty_idx, lang_idx] = np.add.reduceat(
                byte_costs, offsets[non_empty_idx]
            )
        return bits

    def _predict(self, texts: pa.Array) -> pa.Array:
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        can_predict = has_letter & bool(self.trees)
        bits = self.code_lengths(texts) if self.trees else np.zeros((len(texts), 1))
        min_bits = bits.min(axis=1)
        score = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        langs = pa.array([UNDETERMINED_LANGUAGE, *self.trees]).take(
            can_predict * (1 + bits.argmin(axis=1))
        )
        fields = [
            langs,
            pa.array(can_predict * score),
            pa.array(min_bits, mask=~can_predict),
        ]
        return pa.StructArray.from_arrays(fields, ["lang", "score", "bits"])


def fit_languages(
    docs: DataFrame,
    order: int = 3,
    max_nodes: int | None = None,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train a model with contexts of up to ``order`` bytes on the full text of each labelled row.

    By default the model holds all counts, and it must fit in each task's memory. Set ``max_nodes``
    to trade exact code lengths for a smaller model. The budget is split equally among languages,
    and a language that exceeds its budget keeps only its most frequent nodes, so its rare bytes
    back off to shorter contexts.

    Rows with a null language or a null or empty text are ignored, and duplicate rows count each
    time. Other columns are not read. Empty input produces a model with no languages.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"The order must lie in 0..{_MAX_ORDER}, not {order}")
    labelled_df = (
        docs.select(col(lang_col).cast("string"), text_col)
        .toDF("lang", "text")
        .dropna()
    )
    windows_df = labelled_df.mapInArrow(
        partial(_count, order), "lang string, window bigint, n bigint"
    )
    totals_df = windows_df.groupBy("lang", "window").agg(F.sum("n").alias("n"))
    sentinel_bits = [1 << 8 * (length + 1) for length in range(order + 1)]
    suffixes = array(
        *[col("window").bitwiseAND(bit - 1).bitwiseOR(bit) for bit in sentinel_bits]
    )
    nodes_df = totals_df.select("lang", explode(suffixes).alias("node"), "n")
    nodes_df = materialize(nodes_df.groupBy("lang", "node").agg(F.sum("n").alias("n")))
    model_nodes = (
        nodes_df
        if max_nodes is None
        else _keep_most_frequent_nodes(nodes_df, max_nodes)
    ).toArrow()
    trees = {}
    for lang in sorted(model_nodes["lang"].unique().to_pylist()):
        lang_nodes = model_nodes.filter(pc.field("lang") == lang)
        trees[lang] = ContextTree(
            lang_nodes["node"].to_numpy(), lang_nodes["n"].to_numpy()
        )
    return LanguageModel(order, trees)


def _keep_most_frequent_nodes(nodes_df: DataFrame, max_nodes: int) -> DataFrame:
    """Keep as many whole buckets of nodes as fit, by descending count and then ascending order.

    A shorter context is at least as frequent as a longer one, so the suffixes of every retained
    node are also retained.
    """
    budget = max_nodes // max(1, nodes_df.select("lang").distinct().count())
    rarity = -floor(4 * log2("n"))
    depth = F.length(F.hex("node"))
    bucketed_df = nodes_df.withColumns({"rarity": rarity, "depth": depth})
    bucket_sizes_df = bucketed_df.groupBy("lang", "rarity", "depth").count()
    running_total = F.sum("count").over(
        Window.partitionBy("lang").orderBy("rarity", "depth")
    )
    top_buckets_df = bucket_sizes_df.withColumn("so_far", running_total).filter(
        col("so_far") <= budget
    )
    return bucketed_df.join(
        broadcast(top_buckets_df), ["lang", "rarity", "depth"]
    ).select(nodes_df.columns)


def _count(order: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            for texts in iter_text_slices(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            ):
                windows, counts = np.unique(
                    _context_windows(*as_bytes(texts), order), return_counts=True
                )
                langs = pa.repeat(lang, len(windows))
                yield pa.record_batch({"lang": langs, "window": windows, "n": counts})


def _context_windows(data: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """Pack each byte with the ``order`` bytes before it, padding with 0xFF (unused in UTF-8)."""
    padded = np.concatenate([np.zeros(7, np.uint8), data])
    window_mask = (1 << 8 * (order + 1)) - 1
    windows = np.ndarray(len(data), ">i8", padded, strides=(1,)).astype(np.int64)
    windows &= window_mask
    for position in range(order):
        boundary_idx = (offsets[:-1] + position)[np.diff(offsets) > position]
        windows[boundary_idx] |= window_mask & -(1 << 8 * (position + 1))
    return windows


def _encode_node(windows: np.ndarray, order: int | np.ndarray) -> np.ndarray:
    sentinel_bit = np.int64(1) << 8 * (order + 1)
    return windows & (sentinel_bit - 1) | sentinel_bit


def _search_sorted(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search a sorted array and return each value's index and whether it was found."""
    indices = np.minimum(np.searchsorted(sorted_array, values), len(sorted_array) - 1)
    return indices, sorted_array[indices] == values
