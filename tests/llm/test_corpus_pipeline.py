"""End-to-end tests for the corpus pipeline, where each stage reads the previous stage's output."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tabcast.llm.secret_scan import RULES
from tabcast.sources.outputs import JobOutputs
from tests.llm.support import NEEDS_TOKENIZERS, EDGE_CASE_TEXTS, sample_rows
from tests.support import get_sample_data_dir

pytestmark = NEEDS_TOKENIZERS


def write_corpus(data_dir, documents, labels):
    for name, rows in {"documents": documents, "labels": labels}.items():
        schema = pq.read_schema(f"{get_sample_data_dir('sf0.01')}/{name}.parquet")
        for conflicting_column in (
            "score",
            "findings",
            "row",
            "length",
            "component_id",
        ):
            schema = schema.append(pa.field(conflicting_column, pa.int32()))
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_pipeline_applies_all_stages(spark, tmp_path):
    edge_cases = [
        {"doc_id": 5000 + n, "text": text} for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    documents = [
        *sample_rows("documents", "sf0.01"),
        *edge_cases,
        *edge_cases,
        {"text": "no id here"},
    ]
    labels = sample_rows("labels", "sf0.01")
    data_dir = write_corpus(tmp_path, documents, labels)
    segments = corpus_pipeline.run(spark, data_dir, tmp_path / "out").collect()

    stage_outputs = [
        JobOutputs(spark, tmp_path / "out").table(name)
        for name, _ in corpus_pipeline.STAGES
    ]
    input_dtypes = spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
    assert all(df.dtypes == input_dtypes for df in stage_outputs[:-1])
    non_toxic, trimmed, deduped, redacted = (
        dict(df.select("doc_id", "text").collect()) for df in stage_outputs[:-1]
    )
    toxic_ids, clean_ids = (
        {row["doc_id"] for row in labels if row["toxic"] == label} for label in (1, 0)
    )
    assert len(toxic_ids & non_toxic.keys()) < 0.2 * len(toxic_ids)
    assert len(clean_ids & non_toxic.keys()) > 0.98 * len(clean_ids)
    assert trimmed.keys() == non_toxic.keys() and trimmed != non_toxic
    assert deduped.items() < trimmed.items() and len(set(deduped.values())) == len(
        deduped
    )

    def has_secrets(texts):
        return any(rule.spans(text or "") for text in texts.values() for rule in RULES)

    assert (
        redacted.keys() == deduped.keys()
        and has_secrets(deduped)
        and not has_secrets(redacted)
    )
    assert (
        stage_outputs[3].filter("n_chars IS DISTINCT FROM char_length(text)").isEmpty()
    )
    assert {segment.doc_id for segment in segments} == redacted.keys()
    assert all(
        len(segment.ids) == 4 * segment.length <= 4 * (2048 - segment.offset)
        for segment in segments
    )


def test_empty_corpus_returns_no_segments(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).collect() == []
