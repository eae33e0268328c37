"""Bin packing of documents into fixed-capacity training sequences to reduce padding.

A sequence fits at most two pieces longer than a third of its capacity. These are paired greedily,
the longest with the longest that still fits. The shorter pieces are then packed using best-fit
decreasing.

Pieces of equal length are interchangeable, so the packing plan for the whole corpus is computed
from a length histogram whose size is bounded by the capacity. Spark then assigns each piece to a
slot in the plan.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    inline_outer,
    least,
    lit,
    octet_length,
    row_number,
    sequence,
    struct,
    transform,
)

from tabcast.llm.batches import TOKEN_ID_DTYPE
from tabcast.llm.frames import ROW_COL, let, salt, unwrap_rows, wrap_rows
from tabcast.llm.token_ids import token_ids
from tabcast.sources.scratch import materialize
from tabcast.sources.tables import create_literal_table

DEFAULT_SEQUENCE_LENGTH = 2048


class SequenceRun(NamedTuple):
    """Consecutive sequences that each hold ``per_sequence`` equal-length pieces from ``offset``."""

    length: int
    first_sequence: int
    sequences: int
    per_sequence: int
    offset: int


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | Path,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    end_id: int = 0,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of up to ``capacity`` tokens.

    Only documents that exceed the capacity are split, and only the first piece may be shorter.
    Each output row has the id, ``piece`` (zero-based index), ``start`` (token offset), ``length``
    and ``ids``, a binary value of little-endian unsigned 32-bit integers.

    Null or empty text produces one piece containing ``end_id``. Duplicate rows and rows with a null
    id are processed normally. Other columns are not read. Empty input produces empty output.
    """
    bytes_per_token = TOKEN_ID_DTYPE.itemsize

    def split_into_pieces(ids):
        num_tokens = (octet_length(ids) / bytes_per_token).cast("bigint")
        first_length = (num_tokens - 1) % capacity + 1

        def build_piece(end, index):
            start = greatest(end - capacity, lit(0))
            piece_ids = ids.substr(
                start * bytes_per_token + 1, (end - start) * bytes_per_token
            )
            fields = {
                "piece": index,
                "start": start,
                "length": end - start,
                "ids": piece_ids,
            }
            return struct(*[column.alias(name) for name, column in fields.items()])

        return transform(sequence(first_length, num_tokens, lit(capacity)), build_piece)

    ids_with_eos = concat(
        token_ids(text_col, tokenizer_path),
        lit(end_id.to_bytes(bytes_per_token, "little")),
    )
    return docs.select(id_col, inline_outer(let(ids_with_eos, split_into_pieces)))


def pack_pieces(
    pieces: DataFrame,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    *,
    keys: Sequence[str] = ("doc_id", "piece"),
    length_col: str = "length",
) -> DataFrame:
    """Assign each row of ``pieces`` a ``sequence_id`` and an ``offset`` within that sequence.

    Sequences are numbered from 0 and filled contiguously from offset 0. ``keys`` determine the
    order of equal-length pieces; duplicate rows each get their own slot. Pieces with a null or zero
    length are left unassigned, and a negative length or one above ``capacity`` raises an error.
    Other columns pass through, except those named like the output columns. Empty input produces
    empty output.
    """
    length = col(length_col).cast("bigint")
    rows = materialize(wrap_rows(pieces, length=length, shard=salt(pieces, *keys)))
    shard_counts = materialize(
        rows.groupBy("length", "shard").agg(F.count("*").alias("pieces"))
    )
    # Clamp out-of-range lengths into two buckets so the histogram size is bounded by the capacity.
    clamped_length = least(greatest("length", lit(-1)), lit(capacity + 1))
    histogram = (
        shard_counts.filter(col("length") != 0)
        .groupBy(clamped_length)
        .agg(F.sum("pieces"))
    )
    runs = _with_ranks(plan_sequences(dict(histogram.collect()), capacity))
    schema = ", ".join(
        f"{name} bigint" for name in (*SequenceRun._fields, "first_rank", "end_rank")
    )
    plan = create_literal_table(pieces.sparkSession, runs, schema).withColumnRenamed(
        "length", "planned"
    )

    # To avoid skew on frequent lengths, rank within each shard and add the preceding shards' count.
    running_total = F.sum("pieces").over(Window.partitionBy("length").orderBy("shard"))
    shard_offsets = shard_counts.select(
        "length", "shard", (running_total - col("pieces")).alias("before")
    )
    shard_window = Window.partitionBy("length", "shard").orderBy(
        *[col(ROW_COL)[key] for key in keys]
    )
    numbered = rows.withColumn("number", row_number().over(shard_window) - 1)
    ranked = numbered.join(shard_offsets, ["length", "shard"], "left")

    rank = col("before") + col("number")
    in_run = (rank >= col("first_rank")) & (rank < col("end_rank"))
    assigned = ranked.join(
        broadcast(plan), (col("length") == col("planned")) & in_run, "left"
    )
    assigned = assigned.withColumn("slot", rank - col("first_rank"))
    sequence_id = col("first_sequence") + expr("slot DIV per_sequence")
    offset = col("offset") + col("slot") % col("per_sequence") * col("length")
    return unwrap_rows(assigned, {"sequence_id": sequence_id, "offset": offset})


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence: ``sequence_id``, ``ids``, ``offsets``.

    The offsets mark piece boundaries for attention masking during training. No padding is added.
    """
    parts = array_sort(collect_list(struct("offset", "ids"))).alias("parts")
    sequences = (
        packed.filter(col("sequence_id").isNotNull()).groupBy("sequence_id").agg(parts)
    )
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id", ids.alias("ids"), col("parts.offset").alias("offsets")
    )


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[SequenceRun]:
    """Build a packing plan from a histogram of piece lengths.

    Each length adds at most four ranges of equivalent sequences, and filling a range halves its
    free space. The number of runs is therefore ``O(capacity * log(capacity))``, regardless of the
    piece counts.
    """
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(
            f"Every length must lie between 0 and the capacity of {capacity}"
        )
    bins = _Bins(capacity)
    bins.match({length: n for length, n in histogram.items() if 3 * length > capacity})
    for length in sorted(
        (length for length in histogram if 3 * length <= capacity), reverse=True
    ):
        bins.best_fit(length, histogram[length])
    return bins.runs


class _Bins:
    """Bin packing state, stored as ranges of consecutive sequences with equal free space."""

    def __init__(self, capacity: int):
        self.runs: list[SequenceRun] = []
        self._capacity = capacity
        self._opened = 0
        self._gaps: list[tuple[int, int, int]] = []

    def match(self, remaining_counts: dict[int, int]) -> None:
        """Open sequences for the large pieces, pairing the longest with the longest that fits."""
        lengths = sorted(remaining_counts)
        while lengths:
            longest = lengths[-1]
            num_candidates = bisect_right(lengths, self._capacity - longest)
            bin_lengths = (
                [longest, lengths[num_candidates - 1]] if num_candidates else [longest]
            )
            count = min(
                remaining_counts[length] // bin_lengths.count(length)
                for length in bin_lengths
            )
            if not count:
                bin_lengths, count = [longest, *lengths[-2:-1]], 1
            first_sequence = self._open(count)
            for offset, length in zip((0, longest), bin_lengths):
                self.runs.append(SequenceRun(length, first_sequence, count, 1, offset))
                remaining_counts[length] -= count
                if not remaining_counts[length]:
                    del lengths[bisect_left(lengths, length)]
            self._leave(self._capacity - sum(bin_lengths), first_sequence, count)

    def best_fit(self, length: int, count: int) -> None:
        """Place each piece in the smallest gap that fits; it stays the best fit until too small."""
        while count:
            index = bisect_left(self._gaps, (length,))
            if index < len(self._gaps):
                gap, first_sequence, available_bins = self._gaps.pop(index)
            else:
                available_bins = -(-count // (self._capacity // length))
                gap = self._capacity
                first_sequence = self._open(available_bins)
            per_sequence = min(gap // length, count)
            used_bins = min(available_bins, count // per_sequence)
            self.runs.append(
                SequenceRun(
                    length,
                    first_sequence,
                    used_bins,
                    per_sequence,
                    self._capacity - gap,
                )
            )
            self._leave(gap - per_sequence * length, first_sequence, used_bins)
            self._leave(gap, first_sequence + used_bins, available_bins - used_bins)
            count -= used_bins * per_sequence

    def _open(self, count: int) -> int:
        self._opened += count
        return self._opened - count

    def _leave(self, gap: int, first_sequence: int, count: int) -> None:
        if gap and count:
            insort(self._gaps, (gap, first_sequence, count))


def _with_ranks(runs: list[SequenceRun]) -> Iterator[tuple[int, ...]]:
    """Yield each run with the half-open range of ranks it covers among pieces of its length."""
    next_rank: dict[int, int] = {}
    for run in runs:
        first_rank = next_rank.get(run.length, 0)
        next_rank[run.length] = first_rank + run.sequences * run.per_sequence
        yield *run, first_rank, next_rank[run.length]
