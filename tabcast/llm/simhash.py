"""Near-duplicate detection with SimHash: cluster documents by fingerprint Hamming distance."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct, xxhash64

from tabcast.llm.batches import text_udf
from tabcast.llm.components import connected_components
from tabcast.llm.frames import ROW_COL, salted_left_join, unwrap_rows, wrap_rows
from tabcast.llm.gray_index import BLOCK_SIZE, find_spanning_edges
from tabcast.sources.scratch import materialize

_SEED = 42
_SHINGLES_PER_BATCH = 65535


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text, as a bigint.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set
    in more than half of the XXH64 hashes of the word shingles, including duplicates. A text with
    fewer than ``shingle_words`` words is a single shingle. Null and blank texts hash to zero.
    """
    if shingle_words < 1:
        raise ValueError(f"A shingle needs at least one word, not {shingle_words}")
    return text_udf(lambda: partial(_fingerprint_texts, shingle_words), "bigint")(text)


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component. The search is exact.
    Fingerprints are deduplicated before the search, so duplicate groups can be of any size.

    Null and blank texts are connected through the zero fingerprint. Duplicate rows get the same
    result. Rows with a null id are clustered normally but never supply the ``component_id``. Other
    columns are not read, and empty input produces empty output.
    """
    fingerprints = docs.select(
        col(id_col).alias("id"), simhash(text_col, shingle_words).alias("node")
    )
    fingerprints = materialize(fingerprints)
    components = _cluster_fingerprints(fingerprints, max_distance, block_size).drop(
        "id"
    )
    return salted_left_join(fingerprints, components, "node", "id").select(
        col("id").alias(id_col), col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate ``docs``, keeping exactly one unmodified row per ``simhash_groups`` component.

    The row with the smallest id is kept, with nulls last. Ties are broken by content hashes, so
    exact duplicate rows also collapse to one. Null and blank texts belong to the same component.
    All columns are preserved regardless of their names, and empty input produces empty output.
    ``docs`` is scanned twice and must be deterministic.
    """
    doc_id = col(ROW_COL)[id_col]
    text = col(ROW_COL)[text_col]
    sort_keys = (
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        xxhash64(text).alias("digest"),
    )
    rows = wrap_rows(docs).withColumn("id", struct(*sort_keys))
    fingerprints = rows.select("id", simhash(text, shingle_words).alias("node"))
    components = _cluster_fingerprints(fingerprints, max_distance, BLOCK_SIZE)
    canonical_ids = components.filter(col("id") == col("component_id")).select("id")
    # Partial aggregation drops duplicate rows before the shuffle, and the join reuses its partitioning.
    deduped = rows.groupBy("id").agg(
        min_by(ROW_COL, xxhash64(col(ROW_COL).cast("string"))).alias(ROW_COL)
    )
    return unwrap_rows(deduped.join(canonical_ids.hint("merge"), "id", "left_semi"), {})


def _cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Return each distinct fingerprint (``node``) with its minimum ``id`` and its ``component_id``."""
    nodes = materialize(fingerprints.groupBy("node").agg(F.min("id").alias("id")))
    return connected_components(
        nodes, find_spanning_edges(nodes.select("node"), max_distance, block_size)
    )


def _fingerprint_texts(shingle_words: int, texts: pa.Array) -> pa.Array:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    fingerprints = b"".join(
        _fingerprint_words(text.lower().split(), shingle_words) for text in encoded
    )
    return pa.array(np.frombuffer(fingerprints, np.int64))


def _fingerprint_words(words: list[bytes], shingle_words: int) -> bytes:
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()
