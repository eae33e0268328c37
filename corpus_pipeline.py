"""Preprocess raw documents into packed training sequences.

The pipeline filters toxic documents, removes repeated multi-line chunks, drops near duplicates,
redacts secrets, then tokenizes and packs the result. Each stage consumes the previous stage's
output, and all but the last preserve the document schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from tabcast.llm.line_dedup import remove_repeated_chunks
from tabcast.llm.packing import tokenize_into_pieces, pack_pieces
from tabcast.llm.queries import (
    BYTE_TOKENIZER,
    TOXICITY_THRESHOLD,
    read_corpus_table,
    toxicity_model,
)
from tabcast.llm.secret_scan import SecretLedger
from tabcast.llm.simhash import drop_near_duplicates
from tabcast.llm.tokenizer_files import resolve_tokenizer_path
from tabcast.sources.outputs import JobOutputs, default_out_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labels in ``sf_dir``."""
    return docs.filter(
        toxicity_model(spark, docs, sf_dir).score("text") < TOXICITY_THRESHOLD
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove multi-line chunks that already appeared earlier in the corpus."""
    return _refresh_char_counts(remove_repeated_chunks(docs, count_col=None))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash group. Empty documents form a single group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact the secrets in each document."""
    return _refresh_char_counts(SecretLedger(spark).redacted(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece's token IDs, checksum and position."""
    pieces = tokenize_into_pieces(docs, resolve_tokenizer_path(BYTE_TOKENIZER))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed pieces.

    Each stage's output is written to Parquet under the stage name and read back by the next stage.
    ``out_dir`` defaults to the ``corpus`` directory under the session's output root.
    """
    outputs = JobOutputs(spark, out_dir or default_out_dir(spark, "corpus"))
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = outputs.write_table(name, stage(spark, docs, sf_dir))
    return docs


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute the ``n_chars`` column from ``text``, if present."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
