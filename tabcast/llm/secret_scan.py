"""Incremental secret scanning across all versions of all files.

Texts are keyed by their SHA-256, and rules by a digest of their definition. The ledger records
which rules have been run on each text, and their findings. A scan processes only the (text, rule)
pairs missing from the ledger, so unchanged files, duplicates and unchanged rules are not rescanned.
Findings are then joined back to every row with that text. The ledger stores only positions, never
the secrets themselves.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass, replace
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_size,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_set,
    element_at,
    explode,
    flatten,
    from_json,
    lit,
    sha2,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tabcast.llm.frames import ROW_COL, salted_left_join, unwrap_rows, wrap_rows
from tabcast.operators.broadcasting import fits_broadcast
from tabcast.operators.joins import prune_to_keys
from tabcast.sources import filesystem
from tabcast.sources.scratch import materialize, new_scratch_path

MASK = "[SECRET]"

_FINDING_TYPE = pa.struct(
    [("rule", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)
_ENTRY_ARROW_SCHEMA = pa.schema(
    [
        ("blob", pa.binary()),
        ("rules", pa.list_(pa.string())),
        ("found", pa.list_(_FINDING_TYPE)),
    ]
)
_ENTRY_SPARK_SCHEMA = from_arrow_schema(_ENTRY_ARROW_SCHEMA)


@dataclass(frozen=True)
class Rule:
    """A detection rule: ``group`` of a ``pattern`` match is a secret if at least ``min_length`` long.

    Matches are leftmost and non-overlapping, with ASCII character classes and case folding.
    ``hint`` is an RE2 prefilter that must match every text with a finding; it is only an optimization.
    A finding spans just the secret, or the entire match if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    hint: str = ""
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """A hash of the rule definition, which changes whenever the rule does."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the start and end offsets of each finding, in code points."""
        return [
            match.span(0 if self.whole_match else self.group)
            for match in re.finditer(self.pattern, text, re.ASCII)
            if match.end(self.group) - match.start(self.group) >= self.min_length
        ]


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        hint="(?i)passw|secret|token|api_?key",
        group=2,
        min_length=6,
    ),
    Rule("access", "AKIA[A-Z0-9]+", hint="AKIA", min_length=20),
    Rule("hex", "[0-9a-f]{24,}", hint="[0-9a-f]{24}"),
)

# The base rules plus PEM private keys, JSON web tokens, and passwords in URLs.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,24}PRIVATE KEY-----(?:[^-]|-(?!----))*+-----END [A-Z ]{0,40}-----",
        hint="PRIVATE KEY-----",
    ),
    Rule(
        "web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}", hint=r"\.eyJ"
    ),
    Rule(
        "url_password", r"://[^\s/:@]++:([^\s/@]++)@", hint="://", group=1, min_length=3
    ),
)

# Reports cover the whole assignment, including the name; redaction masks only the value.
REPORT_RULES = tuple(replace(rule, whole_match=rule.kind == "assign") for rule in RULES)


class SecretLedger:
    """An append-only Parquet ledger of completed scans.

    Entries are self-contained and duplicates are harmless, so an interrupted scan can safely be
    rerun. Without a ``path``, the ledger starts empty in the session's shared scratch directory.

    In all methods, each row of ``file_versions`` is one version of one file, identified by any
    columns the caller chooses. Null text is treated as empty, texts are scanned in full, and
    duplicate rows all receive the findings for their text.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        rules: Sequence[Rule] = RULES,
    ):
        self.spark = spark
        self.path = str(path or new_scratch_path(spark, "secret-ledger"))
        self.rules = {rule.version: rule for rule in rules}

    def scan(self, file_versions: DataFrame, text_col: str = "text") -> int:
        """Scan and record the (text, rule) pairs not yet in the ledger, and return their count."""
        text = coalesce(text_col, lit(""))
        blobs = file_versions.select(
            _content_hash(text).alias("blob"), text.alias("text")
        )
        scanned = (
            self._entries()
            .groupBy("blob")
            .agg(flatten(collect_set("rules")).alias("done"))
        )
        missing_rules = array_except(lit(list(self.rules)), coalesce("done", array()))
        pending = blobs.select("blob").distinct().join(scanned, "blob", "left")
        pending = pending.select("blob", array_join(missing_rules, ",").alias("rules"))
        pending = materialize(pending.where(col("rules") != ""))
        rules = split("rules", ",")
        num_pairs = pending.agg(F.sum(array_size(rules))).first()[0]
        if not num_pairs:
            return 0
        if filesystem.exists(self.spark, self.path):
            blobs = prune_to_keys(blobs, pending, ["blob"])
        scan_input = (
            blobs.dropDuplicates(["blob"])
            .join(pending, "blob")
            .withColumn("rules", rules)
        )
        entries = scan_input.mapInArrow(
            partial(_scan_batches, self.rules), _ENTRY_SPARK_SCHEMA
        )
        entries.write.mode("append").parquet(self.path)
        return num_pairs

    def with_findings(
        self, file_versions: DataFrame, text_col: str = "text"
    ) -> DataFrame:
        """Run an incremental scan and return every row with ``findings`` for the current rules.

        ``findings`` is an array of ``kind``, ``start`` and ``end`` (code points, end exclusive),
        ordered by start and then by rule, and empty if no secrets are found. Other columns pass
        through, except an existing ``findings`` column. Empty input produces empty output.
        """
        return unwrap_rows(
            self._joined(file_versions, text_col), {"findings": col("findings")}
        )

    def redacted(
        self, file_versions: DataFrame, text_col: str = "text", mask: str = MASK
    ) -> DataFrame:
        """Run an incremental scan and return every row with its secrets masked.

        Overlapping secrets share one mask. Null texts and all other columns are unchanged.
        """
        masked = _mask_findings(col(ROW_COL)[text_col], col("findings"), mask)
        return unwrap_rows(self._joined(file_versions, text_col), {text_col: masked})

    def _joined(self, file_versions: DataFrame, text_col: str) -> DataFrame:
        self.scan(file_versions, text_col)
        entries = self._entries().select("blob", explode("found").alias("finding"))
        current_findings = entries.where(
            col("finding.rule").isin(list(self.rules))
        ).groupBy("blob")
        # Serialize the findings to JSON so the broadcast check can measure their size.
        findings_by_blob = materialize(
            current_findings.agg(to_json(collect_set("finding")).alias("found"))
        )
        rows = wrap_rows(file_versions, blob=_content_hash(coalesce(text_col, lit(""))))
        if fits_broadcast(findings_by_blob):
            rows = rows.join(broadcast(findings_by_blob), "blob", "left")
        else:
            salt_key = col(ROW_COL).withField(f"`{text_col}`", lit("")).cast("string")
            rows = salted_left_join(rows, findings_by_blob, "blob", salt_key)
        findings = from_json(
            coalesce("found", lit("[]")), _ENTRY_SPARK_SCHEMA["found"].dataType
        )
        return rows.withColumn("findings", self._in_order(findings))

    def _in_order(self, findings: Column) -> Column:
        kinds = lit([rule.kind for rule in self.rules.values()])

        def to_sort_key(finding: Column) -> Column:
            rule_position = array_position(lit(list(self.rules)), finding.rule).cast(
                "int"
            )
            start = finding.start.alias("start")
            end = finding.end.alias("end")
            return struct(start, rule_position.alias("n"), end)

        def resolve_kind(finding: Column) -> Column:
            kind = element_at(kinds, finding.n).alias("kind")
            return struct(kind, finding.start.alias("start"), finding.end.alias("end"))

        return transform(sort_array(transform(findings, to_sort_key)), resolve_kind)

    def _entries(self) -> DataFrame:
        if not filesystem.exists(self.spark, self.path):
            return self.spark.createDataFrame(_ENTRY_ARROW_SCHEMA.empty_table())
        return self.spark.read.schema(_ENTRY_SPARK_SCHEMA).parquet(self.path)


def _mask_findings(text: Column, findings: Column, mask: str) -> Column:
    """Mask findings in one pass per affected text; ``substr`` would rescan it for each finding."""

    def mask_spans(content: str, spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in spans:
            if span["start"] >= cursor:
                parts += content[cursor : span["start"]], mask
            cursor = max(cursor, span["end"])
        return "".join([*parts, content[cursor:]])

    @arrow_udf("string")
    def mask_batch(texts: pa.Array, batch_findings: pa.Array) -> pa.Array:
        rows = (
            (content.as_py(), spans.as_py())
            for content, spans in zip(texts, batch_findings)
        )
        return pa.array(
            [content and mask_spans(content, spans) for content, spans in rows],
            pa.string(),
        )

    return coalesce(mask_batch(when(array_size(findings) > 0, text), findings), text)


def _content_hash(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _scan_batches(
    rules: dict[str, Rule], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, pending_rules = batch["text"], batch["rules"]
        findings = [[] for _ in range(batch.num_rows)]
        for version in pending_rules.flatten().unique().to_pylist():
            rule = rules[version]
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, rule.hint)
            ).to_pylist():
                if version in pending_rules[row].as_py():
                    findings[row] += [
                        (version, *span) for span in rule.spans(texts[row].as_py())
                    ]
        yield pa.record_batch(
            [batch["blob"], pending_rules, findings], schema=_ENTRY_ARROW_SCHEMA
        )
