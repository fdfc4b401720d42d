"""Incremental secret scanning backed by a ledger of scanned blobs.

Each file version is content-addressed by its SHA-256. The ledger records the findings for every
scanned (blob, rule version) pair. A run scans only the pairs missing from the ledger, once each
regardless of how many files share the blob, and joins the findings back to all of those files.
The ledger stores offsets, never the secrets themselves.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketkin.llm.frames import (
    CHUNK_BYTES,
    join_by_document,
    with_row_ids,
    salted_lookup,
    text_hash,
    text_or_empty,
)
from basketkin.llm.kernels.text import rebatch_by_size
from basketkin.sources.files import exists
from basketkin.sources.scratch import materialize, scratch_folder

_SPAN_FIELDS = "start: long, end: long"
_LEDGER_SCHEMA = f"blob binary, rules array<string>, spans array<struct<rule: string, {_SPAN_FIELDS}>>"


@dataclass(frozen=True)
class Rule:
    """A regex rule that detects one `kind` of secret.

    Findings are capture `group` of the leftmost non-overlapping matches of `pattern`. A match is
    dropped if that group is shorter than `min_length`. The pattern must be valid in both Python
    and RE2, and uses ASCII character classes and case folding. With `whole_match`, a finding spans
    the entire match instead of just the group.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """Hash of the rule definition. A changed rule is rerun on every blob."""
        fields = astuple(self) if self.whole_match else astuple(self)[:-1]
        return hashlib.sha256(repr(fields).encode()).hexdigest()[:12]


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
_KEY_LABEL = "[A-Z ]*PRIVATE KEY(?: BLOCK)?"
# No pattern can restart inside a character run it failed to match, which keeps scanning linear.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        rf"-----BEGIN {_KEY_LABEL}-----[^-]*(?:-[^-]+)*-----END {_KEY_LABEL}-----",
    ),
    Rule("web_token", r"(?:^|[^\w-])(eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,})", group=1),
    Rule("url_password", r"://[^\s:/@]+:([^\s:/@]+)@", group=1),
    Rule("bearer", r"\bBearer +([\w.~+/=-]{20,})", group=1),
)
# Reports cover the whole assignment, including its name; redaction masks only the value.
REPORT_RULES = tuple(
    replace(rule, whole_match=rule.kind == "assign") for rule in DEFAULT_RULES
)


def scan_secrets(
    file_versions: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    ledger_path: str | None = None,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Find the secrets in each row's `text`. `keys` identify a row, e.g. by path and commit.

    Returns the keys, `text_hash`, `blob` and `findings`: a list of (kind, start, end) in code
    points, end exclusive, sorted by start and then by position in `rules`. The list is empty for
    texts without secrets. `ledger_path` is a Parquet directory that every run appends to; if it is
    omitted, all blobs are scanned.
    """
    spark = file_versions.sparkSession
    ledger_path = ledger_path or scratch_folder(spark, "ledger")
    rule_versions = F.lit([rule.version for rule in rules]).cast("array<string>")

    def read_ledger() -> DataFrame:
        if exists(spark, ledger_path):
            return spark.read.schema(_LEDGER_SCHEMA).parquet(ledger_path)
        return spark.createDataFrame([], _LEDGER_SCHEMA)

    hashed = file_versions.select(
        F.struct(*keys).alias("key"), text_or_empty()
    ).withColumns({"blob": F.unhex(F.sha2("text", 256)), "holder": F.xxhash64("key")})
    manifest = with_row_ids(
        hashed.select("key", "blob", "holder", text_hash().alias("text_hash"))
    )
    unscanned = materialize(
        _find_unscanned_blobs(manifest, read_ledger(), rule_versions)
    )
    # Including `holder` in the join key selects one copy per blob and avoids skew from duplicates.
    _scan(hashed.join(unscanned, ["blob", "holder"]), rules).write.mode(
        "append"
    ).parquet(ledger_path)

    def to_finding(span: Column) -> Column:
        kind = F.lit([rule.kind for rule in rules]).cast("array<string>")[
            span["rule"] - 1
        ]
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    spans = read_ledger().select("blob", F.inline("spans"))
    spans = spans.withColumn(
        "rule", F.array_position(rule_versions, F.col("rule"))
    ).where("rule > 0")
    sorted_spans = F.sort_array(F.collect_set(F.struct("start", "rule", "end")))
    findings = spans.groupBy("blob").agg(
        F.transform(sorted_spans, to_finding).alias("findings")
    )
    return salted_lookup(manifest, findings, "blob").select(
        "key.*",
        "text_hash",
        "blob",
        F.coalesce("findings", F.array()).alias("findings"),
    )


def redact_secrets(
    docs: DataFrame, scan_results: DataFrame, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret that `scan_secrets` found in the documents with `mask`.

    Overlapping findings share one mask. The `n_chars` column, if present, is updated to the
    redacted length. Rows without findings are unchanged.
    """
    flagged = scan_results.where(F.size("findings") > 0).select(
        "doc_id", "text_hash", "findings"
    )

    def mask_spans(text: str, starts: list[int], ends: list[int]) -> str:
        segments = [text[: starts[0]]]
        masked_end = ends[0]
        for start, end in zip(starts, ends):
            if start > masked_end:
                segments.append(text[masked_end:start])
            masked_end = max(masked_end, end)
        return mask.join([*segments, text[masked_end:]])

    @F.arrow_udf("string")
    def redact(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), starts.to_pylist(), ends.to_pylist())
        return pa.array([row[0] and mask_spans(*row) for row in rows], pa.string())

    # Only texts with findings are sent from the JVM to the Python worker.
    findings = F.col("verdict.findings")
    flagged_text = F.when(findings.isNotNull(), F.col("doc.text"))
    redacted = redact(flagged_text, findings["start"], findings["end"])
    joined = join_by_document(docs, materialize(flagged.distinct()), "left")
    masked = F.col("doc").withField("text", F.col("redacted"))
    if "n_chars" in docs.columns:
        length = F.length("redacted").cast(docs.schema["n_chars"].dataType)
        masked = masked.withField("n_chars", length)
    doc = F.when(F.isnull("redacted"), F.col("doc")).otherwise(masked)
    return (
        joined.withColumn("redacted", redacted).select(doc.alias("doc")).select("doc.*")
    )


def _find_unscanned_blobs(
    manifest: DataFrame, ledger: DataFrame, rule_versions: Column
) -> DataFrame:
    """Return each blob with pending `rules`, plus one `holder` (row key hash) to read it from."""
    blobs = manifest.groupBy("blob").agg(F.min("holder").alias("holder"))
    scanned = ledger.groupBy("blob").agg(
        F.flatten(F.collect_set("rules")).alias("seen")
    )
    missing = F.array_except(rule_versions, F.coalesce("seen", F.array()))
    pending = blobs.join(scanned, "blob", "left").select(
        "blob", "holder", missing.alias("rules")
    )
    return pending.where(F.size("rules") > 0)


def _scan(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan each blob's `text` with the versions in its `rules` column and return ledger entries."""
    by_version = {rule.version: astuple(rule)[1:] for rule in rules}
    schema = to_arrow_schema(StructType.fromDDL(_LEDGER_SCHEMA))

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_size(batches, "text", CHUNK_BYTES):
            spans: list[list[tuple]] = [[] for _ in range(len(chunk))]
            rule_versions = chunk["rules"].flatten()
            rows = pc.list_parent_indices(chunk["rules"])
            for version, (
                pattern,
                group,
                min_length,
                whole_match,
            ) in by_version.items():
                pending = rows.filter(pc.equal(rule_versions, version))
                # Prefilter with RE2 in linear time, then extract spans only from matching texts.
                candidates = pending.filter(
                    pc.match_substring_regex(chunk["text"].take(pending), pattern)
                )
                for row in np.asarray(candidates):
                    for match in re.finditer(
                        pattern, chunk["text"][row].as_py(), re.ASCII
                    ):
                        if len(match[group] or "") >= min_length:
                            spans[row].append(
                                (version, *match.span(0 if whole_match else group))
                            )
            yield pa.record_batch([chunk["blob"], chunk["rules"], spans], schema=schema)

    return blobs.select("blob", "rules", "text").mapInArrow(
        scan_batches, _LEDGER_SCHEMA
    )
