"""Queries that run each corpus operator on the full tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic) and
``embeddings`` (vec_id, embedding, label) as Parquet. Large outputs such as token ids are reported
as digests, so that two runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    octet_length,
    sha2,
    transform,
)

from tabcast.llm.batches import TOKEN_ID_DTYPE
from tabcast.llm.embedding_dedup import embedding_groups
from tabcast.llm.language_id import fit_languages
from tabcast.llm.line_dedup import remove_repeated_chunks
from tabcast.llm.packing import (
    DEFAULT_SEQUENCE_LENGTH,
    tokenize_into_pieces,
    pack_pieces,
)
from tabcast.llm.piece_codec import round_trip
from tabcast.llm.secret_scan import BASE_RULES, REPORT_RULES, SecretLedger
from tabcast.llm.simhash import simhash_groups
from tabcast.llm.token_counts import count_tokens
from tabcast.llm.tokenizer_files import resolve_tokenizer_path
from tabcast.llm.toxicity import ToxicityModel, fit_toxicity
from tabcast.sources import filesystem

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

TOXICITY_THRESHOLD = 0.3
"""The minimum score at which a document is classified as toxic."""


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a Parquet table in the data directory."""
    return spark.read.parquet(filesystem.join(data_dir, f"{name}.parquet"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label matches at a 0.93 cosine threshold, group and keep flag."""
    return embedding_groups(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its group at Hamming distance 2."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = simhash_groups(docs, shingle_words=3, max_distance=2)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove multi-line chunks that appear earlier in the corpus from each document's text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return remove_repeated_chunks(docs.select("doc_id", "text"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's sequence id and offset."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = tokenize_into_pieces(
        docs,
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
        DEFAULT_SEQUENCE_LENGTH,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"),
        DEFAULT_SEQUENCE_LENGTH,
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, plus base-rule counts and a digest.

    An ``assign`` span runs from the name to the end of the value. If ``ledger_dir`` persists
    between runs, only new texts and rules are scanned.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    scanned = SecretLedger(spark, ledger_dir, REPORT_RULES).with_findings(docs)

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_findings(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(":", finding.kind, finding.start, finding.end),
        )
        return array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scanned.select(
        "doc_id",
        *[
            array_size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )


def piece_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    round_trip_result = round_trip(
        "text", resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    ).alias("trip")
    return docs.select("doc_id", round_trip_result).select(
        "doc_id",
        (octet_length("trip.ids") / TOKEN_ID_DTYPE.itemsize)
        .cast("bigint")
        .alias("n_tokens"),
        sha2("trip.ids", 256).alias("ids_sha256"),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document, treating the SentencePiece vocabulary as a unigram model."""
    docs = read_corpus_table(spark, data_dir, "documents")
    count = count_tokens("text", resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return docs.select("doc_id", count.alias("n_tokens"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 20% marked ``held_out`` from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    prediction = (
        fit_languages(docs.filter(~held_out)).predict("text").alias("prediction")
    )
    return docs.select("doc_id", held_out.alias("held_out"), prediction).select(
        "doc_id",
        "held_out",
        col("prediction.lang").alias("lang_pred"),
        "prediction.score",
    )


def toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Fit a toxicity classifier on ``docs`` using the labels in ``data_dir``, holding out 25%."""
    return fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~_in_fold(2, 4))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the labels of ``held_out`` rows from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    score = toxicity_model(spark, docs, data_dir).score("text")
    scored = docs.select(
        "doc_id", _in_fold(2, 4).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
