"""Near-duplicate detection for embeddings, using connected components over cosine similarity.

Exact duplicates are collapsed before the search. Each distinct vector is stored with a binary code
and a correction factor for each side of a pair. The search then makes two passes over pairs of
bounded-size tiles. The first shuffles only the codes: it estimates cosine similarities and finds
the vectors in candidate pairs, meaning pairs that the confidence bound cannot rule out. The second
fetches only those vectors and computes the exact similarity of each candidate pair. Both passes
return one row per vector rather than per pair, so dense clusters stay cheap to shuffle.

Where it saves work, the vectors of a label are first bucketed by LSH bands of their code bits,
which keeps the search subquadratic. Each bucket is split into as many tiles as its size requires.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
    when,
    xxhash64,
)

from tabcast.llm.batches import as_bytes
from tabcast.llm.binary_codes import QuantizedVectors, PairQuantizer, normalize_rows
from tabcast.llm.components import UnionFind, connected_components
from tabcast.llm.frames import salted_left_join
from tabcast.sources.scratch import materialize

_MATCH_SCHEMA = "node bigint, root bigint, partners bigint"
_CODE_SCHEMA = (
    "left_code binary, left_factor double, right_code binary, right_factor double"
)
_CODE_COLUMNS = ("left_code", "left_factor", "right_code", "right_factor")
_TILE_PAIR_KEYS = ("bucket", "left", "right")


def embedding_groups(
    vectors: DataFrame,
    threshold: float = 0.93,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
    miss_probability: float = 1e-6,
    tile_size: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Return the id, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors``.

    Vectors with the same label and dimension are linked if their double-precision cosine similarity
    is at least ``threshold``. There are no false positives, and each true pair is missed with
    probability at most ``miss_probability``, regardless of table size. ``n_links`` counts the other
    rows linked directly, ``component_id`` is the smallest id in the connected component, and
    ``kept`` flags the row with that id. If ``label_col`` is None, labels are ignored.

    A row has no links if its label is null, or its vector is null, empty, all zeros or contains a
    null or non-finite element. Duplicate rows are linked to each other. A row with a null id is
    linked as usual but never supplies the component id. Other columns are not read, and empty input
    produces empty output.
    """
    if not 0 < threshold <= 1 or not 0 < miss_probability < 1:
        raise ValueError(
            "The threshold and the miss probability must lie between 0 and 1"
        )
    search = _SimilaritySearch(threshold, miss_probability / 2, tile_size, seed)
    label = col(label_col) if label_col else lit(0)
    df = vectors.select(col(id_col), col(vector_col), label).toDF(
        "id", "vector", "label"
    )
    df = df.withColumn(
        "content", when(_is_valid_embedding(), _digest("label", "vector"))
    )
    quantized_df = materialize(_quantize_distinct_vectors(df, search))
    matches_df = materialize(_link_similar_vectors(quantized_df, search))
    edges_df = matches_df.select(col("node").alias("a"), col("root").alias("b"))
    degrees_df = matches_df.groupBy("node").agg(F.sum("partners").alias("partners"))
    n_links = col("copies") - 1 + coalesce("partners", lit(0))
    components_df = (
        connected_components(
            quantized_df.select("node", "id", "content", "copies"), edges_df
        )
        .join(degrees_df, "node", "left")
        .select("content", n_links.alias("n_links"), "component_id")
    )
    members_df = materialize(df.select("id", "content"))
    component_id = coalesce("component_id", "id")
    return salted_left_join(members_df, components_df, "content", "id").select(
        col("id").alias(id_col),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def _is_valid_embedding() -> Column:
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    return (
        col("label").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    )


def _digest(*columns: Column | str) -> Column:
    return substring(unhex(sha2(to_json(struct(*columns)), 256)), 1, 16)


def _quantize_distinct_vectors(df: DataFrame, search: _SimilaritySearch) -> DataFrame:
    """Deduplicate vectors per label and add duplicate counts, codes and correction factors."""
    distinct_df = (
        df.filter(col("content").isNotNull())
        .groupBy(
            "content", _digest("label", array_size("vector")).alias("family"), "vector"
        )
        .agg(F.min("id").alias("id"), count("*").alias("copies"))
    )
    encode_udf = arrow_udf(lambda vectors: search.encode(vectors), _CODE_SCHEMA)
    quantized_df = distinct_df.withColumns(
        {"node": monotonically_increasing_id(), "q": encode_udf("vector")}
    )
    return quantized_df.select(
        "*", array_size("vector").alias("dimension"), "q.*"
    ).drop("q")


def _link_similar_vectors(
    quantized_df: DataFrame, search: _SimilaritySearch
) -> DataFrame:
    """Return each tile pair's matched vectors with their neighbour count and component root."""
    tile_pairs_df = _explode_tile_pairs(quantized_df, search)
    candidates_df = tile_pairs_df.groupBy(*_TILE_PAIR_KEYS).applyInArrow(
        lambda pair: search.screen(pair), tile_pairs_df.schema
    )
    vectors_df = candidates_df.join(
        quantized_df.select("node", "copies", "vector"), "node"
    )
    return vectors_df.groupBy(*_TILE_PAIR_KEYS).applyInArrow(
        lambda pair: search.compare(pair), _MATCH_SCHEMA
    )


def _explode_tile_pairs(
    quantized_df: DataFrame, search: _SimilaritySearch
) -> DataFrame:
    """Replicate each vector's codes for every (``left``, ``right``) tile pair it belongs to."""
    codes_df = quantized_df.select("node", "family", "left_code", "dimension")
    bands_df = _with_group_size(codes_df, "family").mapInArrow(
        search.assign_bands,
        "node bigint, family binary, band bigint, width bigint, key bigint",
    )
    bucket = struct("family", "band", "key").alias("bucket")
    bucketed_df = _with_group_size(
        materialize(bands_df.select("node", "band", "width", bucket)), "bucket"
    )
    num_tiles = ceil(col("size") / search.tile_size)
    tiled_df = bucketed_df.filter(col("size") > 1).withColumn(
        "tile", pmod(xxhash64("node"), num_tiles)
    )
    return (
        tiled_df.join(quantized_df.select("node", "dimension", *_CODE_COLUMNS), "node")
        .withColumn("other", explode(sequence(lit(0), num_tiles - 1)))
        .withColumns(
            {"left": least("tile", "other"), "right": greatest("tile", "other")}
        )
        .drop("size", "other")
    )


def _with_group_size(df: DataFrame, key: str) -> DataFrame:
    return salted_left_join(
        df, df.groupBy(key).agg(count("*").alias("size")), key, "node"
    )


@dataclass(frozen=True)
class _SimilaritySearch:
    """Executor-side search steps. Banding and screening each have a miss rate of up to ``risk``."""

    threshold: float
    risk: float
    tile_size: int
    seed: int
    quantizers: dict[int, PairQuantizer] = field(default_factory=dict, compare=False)

    def quantizer(self, dimension: int) -> PairQuantizer:
        if dimension not in self.quantizers:
            self.quantizers[dimension] = PairQuantizer(dimension, self.seed)
        return self.quantizers[dimension]

    def encode(self, vectors: pa.Array) -> pa.Array:
        dimensions = pc.list_value_length(vectors).to_numpy()
        codes = np.empty((2, len(vectors)), object)
        factors = np.empty((2, len(vectors)))
        for dimension in np.unique(dimensions).tolist():
            row_idx = np.flatnonzero(dimensions == dimension)
            unit_vectors = _to_unit_vectors(vectors.take(row_idx))
            pair_quantizer = self.quantizer(dimension)
            for side, quantizer in enumerate(
                (pair_quantizer.left, pair_quantizer.right)
            ):
                packed, factors[side, row_idx] = quantizer.encode(unit_vectors)
                codes[side, row_idx] = np.array(
                    [code.tobytes() for code in packed], object
                )
        left, right = (pa.array(side_codes, pa.binary()) for side_codes in codes)
        return pa.StructArray.from_arrays(
            [left, factors[0], right, factors[1]], _CODE_COLUMNS
        )

    def assign_bands(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size_exponents = np.frexp(batch["size"].to_numpy())[1]
            plan_keys = np.stack(
                [batch["dimension"].to_numpy(), size_exponents], axis=1
            )
            for dimension, size_exponent in np.unique(plan_keys, axis=0).tolist():
                rows = batch.filter(
                    (plan_keys == (dimension, size_exponent)).all(axis=1)
                )
                quantizer = self.quantizer(dimension).left
                codes = _to_code_matrix(rows["left_code"])
                num_tiles = 2**size_exponent / self.tile_size
                num_bands, width = quantizer.plan_bands(
                    num_tiles, self.threshold, self.risk
                )
                for band, keys in enumerate(
                    quantizer.band_keys(codes, num_bands, width).T
                ):
                    columns = {"node": rows["node"], "family": rows["family"]}
                    columns |= {"band": np.full(len(rows), band)}
                    columns |= {"width": np.full(len(rows), width), "key": keys}
                    yield pa.record_batch(columns)

    def screen(self, tile_pair: pa.Table) -> pa.Table:
        """Return the rows of a tile pair that belong to at least one candidate pair."""
        rows = _in_order(tile_pair)
        is_candidate = np.zeros(len(rows), bool)
        for left, right in self._undecided_pairs(rows):
            is_candidate[left] = is_candidate[right] = True
        return pa.table(rows.filter(is_candidate))

    def compare(self, tile_pair: pa.Table) -> pa.Table:
        """Verify candidates and return each matched vector's neighbour count and component root."""
        rows = _in_order(tile_pair)
        duplicate_counts = rows["copies"].to_numpy()
        nodes = rows["node"].to_numpy()
        unit_vectors = _to_unit_vectors(rows["vector"])
        degrees = np.zeros(len(rows), np.int64)
        union_find = UnionFind(len(rows))
        for left, right in self._undecided_pairs(rows):
            is_match = _cosine_similarities(unit_vectors, left, right) >= self.threshold
            left, right = left[is_match], right[is_match]
            np.add.at(degrees, left, duplicate_counts[right])
            np.add.at(degrees, right, duplicate_counts[left])
            union_find.link(left, right)
        matches = pa.table(
            {"node": nodes, "root": nodes[union_find.roots], "partners": degrees}
        )
        return matches.filter(degrees > 0)

    def _undecided_pairs(
        self, rows: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate pairs that the codes cannot rule out, each from only one tile pair."""
        [first_row] = rows.slice(0, 1).to_pylist()
        quantizer = self.quantizer(first_row["dimension"])
        tile_ids = rows["tile"].to_numpy()
        left_rows, right_rows = (
            np.flatnonzero(tile_ids == first_row[side]) for side in ("left", "right")
        )
        if not len(left_rows) or not len(right_rows):
            return
        quantized = _select_quantized(rows, "left", left_rows), _select_quantized(
            rows, "right", right_rows
        )
        codes = _to_code_matrix(rows["left_code"])
        earlier_band_keys = quantizer.left.band_keys(
            codes, first_row["band"], first_row["width"]
        ).T
        for left_idx, right_idx in quantizer.undecided(
            *quantized, self.threshold, self.risk
        ):
            left = left_rows[left_idx]
            right = right_rows[right_idx]
            left, right = left[left < right], right[left < right]
            # Emit a pair only in its first matching band to avoid double counting.
            for keys in earlier_band_keys:
                is_new = keys[left] != keys[right]
                left, right = left[is_new], right[is_new]
            if len(left):
                yield left, right


def _in_order(tile_pair: pa.Table) -> pa.RecordBatch:
    """Sort rows deterministically so that both passes put the same vector of a pair on the left."""
    sorted_table = tile_pair.sort_by([("tile", "ascending"), ("node", "ascending")])
    [rows] = sorted_table.combine_chunks().to_batches()
    return rows


def _cosine_similarities(
    unit_vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute exact pair similarities with one matrix product of the distinct vectors involved."""
    left_unique, left_inverse = np.unique(left, return_inverse=True)
    right_unique, right_inverse = np.unique(right, return_inverse=True)
    return (unit_vectors[left_unique] @ unit_vectors[right_unique].T)[
        left_inverse, right_inverse
    ]


def _to_unit_vectors(vectors: pa.Array) -> np.ndarray:
    return normalize_rows(vectors.flatten().to_numpy().reshape(len(vectors), -1))


def _to_code_matrix(codes: pa.Array) -> np.ndarray:
    return as_bytes(codes)[0].reshape(len(codes), -1)


def _select_quantized(
    rows: pa.RecordBatch, side: str, row_idx: np.ndarray
) -> QuantizedVectors:
    return (
        _to_code_matrix(rows[f"{side}_code"])[row_idx],
        rows[f"{side}_factor"].to_numpy()[row_idx],
    )
