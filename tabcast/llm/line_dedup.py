"""Removal of the multi-line chunks that a corpus repeats, with built-in functions alone.

Every line starts a chunk, so chunks overlap and depend on nothing but their own lines. A repeated
passage that is at least one chunk long is thus covered by repeated chunks from its first line to
its last, wherever it stands in a document.

A first pass counts chunk hashes and clears those that occur once. Only the other chunks are
shuffled with their text and grouped by it, so nothing is removed on the word of a hash. Both steps
are aggregates that name the occurrence to keep; no step joins on a chunk, however common it is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    flatten,
    get,
    inline_outer,
    lit,
    posexplode_outer,
    sequence,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    xxhash64,
)

from tabcast.llm.frames import ROW_COL, let, unwrap_rows, wrap_rows

# A line feed before a line with content. Blank lines thus stay with the line above them.
_LINE_BREAK = r"\n(?=[^\S\n]*+\S)"


@dataclass(frozen=True)
class Chunking:
    """A chunk is any ``window`` lines in a row, which is the shortest passage that is removed."""

    window: int = 2

    def __post_init__(self):
        if self.window < 2:
            raise ValueError(f"Use a window of 2 or more lines, not {self.window}")

    def chunks(self, lines: Column) -> Column:
        """An array of chunks, each an array of lines. Chunk ``n`` starts at line ``n``."""

        def chunk(start: Column) -> Column:
            *leading, last = (get(lines, start + n) for n in range(self.window))
            # The blank lines that follow a passage must not tell it from its copies.
            return array(*leading, substring_index(last, "\n", 1))

        starts = F.filter(
            _positions(lines), lambda at: at + self.window <= array_size(lines)
        )
        return transform(starts, chunk)


def remove_repeated_chunks(
    docs: DataFrame,
    chunking: Chunking = Chunking(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    count_col: str | None = "removed_lines",
) -> DataFrame:
    """Every row of ``docs`` without the chunks that came earlier, and how many lines it lost.

    Of the chunks that are equal byte for byte, the first is that in the document with the smallest
    id, and there the topmost. The lines of the others are removed, so the first occurrence of a
    line always stays. A copy of a whole document is left with an empty text. Blank lines stay or go
    with the line above them. All other bytes of a text stay as they are.

    Null, empty and one-line texts are returned unchanged. Fully repeated rows count as one document
    and all get its result. Other rows that share an id are ordered by a hash of their content, and
    null ids come first. Other columns are passed on, except one named like ``count_col``. An empty
    table gives an empty one. ``docs`` is read twice and must give the same rows both times.
    """
    rows = wrap_rows(docs)
    text = col(ROW_COL)[text_col]
    identity = {
        "digest": xxhash64(col(ROW_COL).cast("string")),
        "id": col(ROW_COL)[id_col],
    }
    located = [column.alias(name) for name, column in identity.items()]
    place = struct("id", "digest", "number")

    def with_numbers(places: DataFrame) -> DataFrame:
        """The rows, each with the ascending numbers of its chunks among these places."""
        listed = places.groupBy(*identity).agg(
            sort_array(collect_set("number")).alias("found")
        )
        same = (identity["digest"] == col("digest")) & identity["id"].eqNullSafe(
            col("id")
        )
        numbers = coalesce("found", array().cast("array<int>")).alias("numbers")
        return rows.join(listed, same, "left").select(ROW_COL, numbers)

    lines = split(text, _LINE_BREAK)
    chunks = let(lines, chunking.chunks)
    # A row is located before it is exploded, or its whole text would be hashed for every chunk.
    unique = (
        rows.select(*located, transform(chunks, _chunk_hash).alias("hashes"))
        .select(*identity, posexplode_outer("hashes").alias("number", "hash"))
        .filter(col("number").isNotNull())
        .groupBy("hash")
        .agg(
            count("*").alias("seen"),
            *[F.min(c).alias(c) for c in ("id", "digest", "number")],
        )
        .filter(col("seen") == 1)
        .select("id", "digest", "number")
    )
    firsts = (
        with_numbers(unique)
        .select(*located, let(chunks, _candidate_duplicate_chunks).alias("suspects"))
        .select(*identity, inline_outer("suspects"))
        .filter(col("number").isNotNull())
        .groupBy("hash", "chunk")
        .agg(F.min(place).alias("place"))
        .select("place.*")
    )
    rest = let(lines, lambda own: _drop_repeated_lines(own, chunking))
    cleaned = with_numbers(unique.unionByName(firsts)).withColumn("rest", rest)
    results = {text_col: col("rest.text")}
    if count_col:
        results[count_col] = coalesce("rest.removed_lines", lit(0)).cast("bigint")
    return unwrap_rows(cleaned, results)


def _chunk_hash(lines: Column) -> Column:
    return xxhash64(lines)


def _candidate_duplicate_chunks(chunks: Column) -> Column:
    """The chunks that are not among the row's ``numbers``, with their text."""

    def described(number: Column) -> Column:
        lines = get(chunks, number)
        text = array_join(lines, "\n").cast("binary").alias("chunk")
        return struct(number.alias("number"), _chunk_hash(lines).alias("hash"), text)

    return transform(array_except(_positions(chunks), "numbers"), described)


def _drop_repeated_lines(lines: Column, chunking: Chunking) -> Column:
    """The text of the lines that no repeated chunk covers, and how many lines that leaves out."""
    covered = let(
        chunking.chunks(lines),
        lambda chunks: _repeated_line_positions(chunks, chunking.window),
    )
    chosen = transform(
        array_except(_positions(lines), covered), lambda at: get(lines, at)
    )

    def summary(kept: Column) -> Column:
        removed = (array_size(lines) - array_size(kept)).alias("removed_lines")
        return struct(array_join(kept, "\n").alias("text"), removed)

    return let(chosen, summary)


def _repeated_line_positions(chunks: Column, window: int) -> Column:
    """The positions of the lines in the chunks that are not among the row's ``numbers``.

    A chunk that overlaps its own first occurrence loses only the lines beyond that.
    """

    def overlapping(first: Column) -> Column:
        spans = [
            _chunk_line_range(first + shift, first + window)
            for shift in range(1, window)
        ]
        return F.filter(
            array(*spans), lambda at: get(chunks, at.chunk) == get(chunks, first)
        )

    def covered(overlaps: Column) -> Column:
        apart = array_except(_positions(chunks), concat("numbers", overlaps.chunk))
        spans = concat(
            overlaps, transform(apart, lambda number: _chunk_line_range(number, number))
        )
        return flatten(
            transform(spans, lambda at: sequence(at.start, at.chunk + window - 1))
        )

    return let(flatten(transform("numbers", overlapping)), covered)


def _chunk_line_range(chunk: Column, start: Column) -> Column:
    """The lines from ``start`` to the end of the chunk with this number."""
    return struct(chunk.alias("chunk"), start.alias("start"))


def _positions(values: Column) -> Column:
    return transform(values, lambda _, position: position)
