"""Extract the main text of web pages, using per-host suffix arrays to detect boilerplate.

Pages on the same host share a template. Their token streams (tags and words) are concatenated, and
a suffix array finds long runs that repeat across distinct pages. Blocks covered by those runs are
removed, along with anything the markup identifies as navigation, ads or comments. The unique run
containing the body text remains.

Each host's suffix array is built in bounded-size shards. Their intervals, one per distinct run,
are then merged in buckets, so every run is counted across all pages of the host. Very large hosts
route their runs to buckets through intermediate relay stages.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketkin.llm.frames import CHUNK_BYTES, ddl_to_arrow_schema, text_or_empty
from basketkin.llm.kernels import boilerplate, suffixes
from basketkin.llm.kernels.boilerplate import RepeatRules
from basketkin.llm.kernels.parcels import initial_span
from basketkin.llm.kernels.text import rebatch_by_size, rows_to_table
from basketkin.llm.routing import ROUTING_COLUMNS, ROUTING_SCHEMA, FAN_OUT, Exchange
from basketkin.operators.relational import shuffle_partitions, union_all
from basketkin.sources.scratch import (
    ScratchChain,
    materialize,
    materialize_with_metrics,
)

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
_PAGE_COLUMNS = "host string, digest binary, identity long"
_STREAMS_SCHEMA = f"{_PAGE_COLUMNS}, tokens binary, blocks binary"
_RUNS_SCHEMA = f"host string, {ROUTING_SCHEMA}, keys binary, pages binary"
_COVERAGE_SCHEMA = f"""{_PAGE_COLUMNS}, slots array<struct<slot: long, words: long, repeated: long>>,
    quoted array<struct<passage: long, pages: long, slot: long, wording: long>>"""
# Findings on at least this fraction of a host's pages are stored once per host, the rest per page.
# This affects only performance, and caps a host's list at the findings of 100 average pages.
_COMMON_SHARE = 0.01
# Each host gets one bucket, with a 32-bit key space, per this many bytes of HTML.
_BUCKET_BYTES = 1 << 20
_MIN_SHARD_BYTES = 1 << 16


def extract_main_text(
    pages: DataFrame,
    rules: RepeatRules = RepeatRules(),
    shard_bytes: int = 4 << 20,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return each row's `page_id`, `url`, main `text` and `n_chars`, parsing its full `html`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Pages with no article or with null `html` give an empty string. Pages with no
    host, or with no other page on their host, are classified by markup only. Duplicate pages are
    counted once, but each gets an output row. Other columns are ignored.

    Each shard holds the token streams for up to about `shard_bytes` of HTML and emits at most
    `fan_out` rows; both affect only performance. Runs are compared by hash, with no false negatives
    and a false positive rate of about 1 in 28,000 unique runs.
    """
    host = F.nullif(F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)), F.lit(""))
    df = pages.select("page_id", "url", text_or_empty("html"), host.alias("host"))
    df = df.withColumn("digest", F.unhex(F.md5("html")))
    scratch = ScratchChain()
    with scratch.step():
        pages_with_host = df.select("host", "digest", "html").dropna()
        shards, max_buckets = _build_shards(pages_with_host, rules, shard_bytes)
        repeats = _repeats(shards, rules, max_buckets, fan_out)
        coverage = materialize(_compute_coverage(shards, repeats, rules))
        host_findings, page_findings = map(
            scratch.keep, _find_boilerplate(coverage, rules)
        )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_size(batches, "html", CHUNK_BYTES):
            inputs = zip(chunk["html"].to_pylist(), chunk["findings"].to_pylist())
            texts = [
                boilerplate.main_text(html, findings, rules)
                for html, findings in inputs
            ]
            texts = pa.array(texts, chunk["html"].type)
            yield chunk.select(["page_id", "url"]).append_column("text", texts)

    findings = F.flatten(F.array_compact(F.array("common", "rare"))).alias("findings")
    annotated = df.join(host_findings, "host", "left").join(
        page_findings, ["host", "digest"], "left"
    )
    annotated = annotated.select("page_id", "url", "html", findings)
    schema = df.select("page_id", "url", F.col("html").alias("text")).schema
    return annotated.mapInArrow(extract, schema).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def _build_shards(
    df: DataFrame, rules: RepeatRules, shard_bytes: int
) -> tuple[DataFrame, int]:
    """Return tokenized pages partitioned by `host` and `shard`, and the maximum `buckets` per host.

    Token streams of duplicate pages go to the same shard. Each task emits a stream only for the
    first copy it sees; its remaining duplicates have null tokens and may go to any shard.
    """
    schema = ddl_to_arrow_schema(_STREAMS_SCHEMA)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for chunk in rebatch_by_size(batches, "html", CHUNK_BYTES):
            hosts = chunk["host"].to_pylist()
            pages = chunk["html"].to_pylist()
            streams = boilerplate.tokenize_pages(hosts, pages, seen, rules)
            yield pa.record_batch(
                [chunk["host"], chunk["digest"], *streams], schema=schema
            )

    html_bytes = F.sum(F.octet_length("html")).alias("size")
    hosts, metrics = materialize_with_metrics(
        df.groupBy("host").agg(html_bytes), size=F.sum("size"), largest=F.max("size")
    )
    partition_bytes = max(
        (metrics["size"] or 0) // shuffle_partitions(df), _MIN_SHARD_BYTES
    )
    unit_bytes = {"shards": min(shard_bytes, partition_bytes), "buckets": _BUCKET_BYTES}
    hosts = hosts.selectExpr(
        "host", *(f"size DIV {unit_bytes[name]:d} + 1 AS {name}" for name in unit_bytes)
    )
    large_hosts = materialize(hosts.filter(F.greatest(*unit_bytes) > 1))
    streams = (
        df.mapInArrow(tokenize, _STREAMS_SCHEMA)
        .join(large_hosts, "host", "left")
        .fillna(1, [*unit_bytes])
    )
    shard_key = F.when(F.isnull("tokens"), F.spark_partition_id()).otherwise(
        F.col("identity")
    )
    sharded = streams.withColumn("shard", F.pmod(shard_key, "shards"))
    max_buckets = (metrics["largest"] or 0) // _BUCKET_BYTES + 1
    return sharded.repartition(shuffle_partitions(df), "host", "shard"), max_buckets


def _repeats(
    shards: DataFrame, rules: RepeatRules, max_buckets: int, fan_out: int
) -> DataFrame:
    """Return each shard's runs that occur on multiple pages of the host, with their page counts."""
    schema = ddl_to_arrow_schema(_RUNS_SCHEMA)

    def list_runs(pages: pa.Table) -> pa.Table:
        host, shard_id, num_buckets = (
            pages[name][0].as_py() for name in ("host", "shard", "buckets")
        )
        span = initial_span(num_buckets, fan_out)
        packed_runs = suffixes.pack_buckets(
            *boilerplate.load_shard(pages, rules)[1].runs(), span
        )
        return rows_to_table(
            [(host, shard_id, 0, span, *entry) for entry in packed_runs], schema
        )

    def merge_bucket(packed_runs: pa.Table) -> pa.Table:
        merged = suffixes.merge_runs(suffixes.read_packed_runs(packed_runs))
        routes = zip(
            *packed_runs.select(["host", *ROUTING_COLUMNS]).to_pydict().values()
        )
        return rows_to_table(
            [(*route, *runs) for route, runs in zip(routes, merged) if runs], schema
        )

    runs = shards.groupBy("host", "shard").applyInArrow(list_runs, _RUNS_SCHEMA)
    exchange = Exchange(runs, suffixes.relay_runs, max_buckets, fan_out, by=["host"])
    buckets = exchange.delivered.repartition(
        shuffle_partitions(shards), "host", "bucket"
    )
    repeats = buckets.groupBy("host", "bucket").applyInArrow(merge_bucket, _RUNS_SCHEMA)
    return exchange.returned(repeats, suffixes.relay_repeats).withColumnRenamed(
        "sender", "shard"
    )


def _compute_coverage(
    shards: DataFrame, repeats: DataFrame, rules: RepeatRules
) -> DataFrame:
    """Compute the repeated-run coverage of each page's `slots`, and its often `quoted` blocks.

    Both columns are null for duplicate pages.
    """
    schema = ddl_to_arrow_schema(_COVERAGE_SCHEMA)

    def compute_shard_coverage(pages: pa.Table, packed_runs: pa.Table) -> pa.Table:
        unique_rows, shard = boilerplate.load_shard(pages, rules)
        repeated_runs = suffixes.read_runs(packed_runs)
        tokens = pages["tokens"].to_pylist()
        blocks = pages["blocks"].to_pylist()
        coverage = [(None, None)] * len(pages)
        for row, page_counts in zip(unique_rows, shard.sharing(*repeated_runs)):
            coverage[row] = boilerplate.compute_page_coverage(
                tokens[row], blocks[row], page_counts, rules
            )
        key_columns = pages.select(["host", "digest", "identity"]).columns
        return pa.table([*key_columns, *map(list, zip(*coverage))], schema=schema)

    cogrouped = shards.groupBy("host", "shard").cogroup(
        repeats.groupBy("host", "shard")
    )
    return cogrouped.applyInArrow(compute_shard_coverage, _COVERAGE_SCHEMA)


def _find_boilerplate(
    coverage: DataFrame, rules: RepeatRules
) -> tuple[DataFrame, DataFrame]:
    """Find repeated slots and frequent passages: `common` ones per host, `rare` ones per page.

    Joins on host or identity read materialized tables, so Spark can split skewed keys.
    """
    pages = coverage.filter(F.isnotnull("slots"))
    hosts = materialize(
        pages.groupBy("host").agg(F.count("*").alias("size")).filter("size > 1")
    )
    pages, page_cols = pages.join(hosts, "host"), ["host", "size", "identity"]
    slots, quoted = (
        pages.select(*page_cols, F.inline(name)) for name in ("slots", "quoted")
    )
    occurrences = union_all(
        [
            slots,
            _find_frequent_passages(quoted, slots, rules).select(*page_cols, "passage"),
        ]
    )
    occurrences = occurrences.withColumn("part", F.coalesce("slot", "passage"))

    repeat_ratio = F.sum("repeated") / F.sum("words")
    is_template = (F.count("*") >= rules.min_pages) & (repeat_ratio >= rules.slot_share)
    findings = occurrences.groupBy("host", "size", "part").agg(
        F.struct(
            "part", repeat_ratio.alias("repeated"), is_template.alias("template")
        ).alias("finding"),
        (F.count("*") >= _COMMON_SHARE * F.col("size")).alias("is_common"),
    )
    findings = materialize(findings.filter("finding.repeated IS DISTINCT FROM 0"))
    findings_agg = F.collect_list("finding")
    rare = occurrences.join(
        materialize(findings.filter("NOT is_common")), ["host", "part"]
    )
    rare = materialize(rare.groupBy("host", "identity").agg(findings_agg.alias("rare")))
    page_keys = materialize(coverage.select("host", "digest", "identity").distinct())
    return (
        findings.filter("is_common").groupBy("host").agg(findings_agg.alias("common")),
        page_keys.join(rare, ["host", "identity"]).drop("identity"),
    )


def _find_frequent_passages(
    quoted: DataFrame, slots: DataFrame, rules: RepeatRules
) -> DataFrame:
    """Return the `quoted` blocks found on most of a host's pages, or most pages with their slot.

    Only occurrences in the slot itself count towards the slot threshold. Otherwise an article in a
    rare template would lose the passages that other pages quote.
    """
    slot_key = ["host", "slot"]
    wording_key = ["host", "slot", "wording"]
    slot_sizes = slots.groupBy(slot_key).agg(F.count("*").alias("slot_pages"))
    wording_counts = quoted.groupBy(wording_key).agg(
        F.count_distinct("identity").alias("uses")
    )
    slot_sizes = materialize(
        slot_sizes.filter(F.col("slot_pages") >= rules.min_quoting_pages)
    )
    wording_counts = materialize(
        wording_counts.filter(F.col("uses") >= rules.min_quoting_pages)
    )
    is_frequent = F.col("uses") >= rules.page_share * F.col("slot_pages")
    frequent_wordings = materialize(
        wording_counts.join(slot_sizes, slot_key).filter(is_frequent)
    )
    is_host_wide = F.col("pages") >= rules.page_share * F.col("size")
    slot_passages = quoted.filter(~is_host_wide).join(
        frequent_wordings, wording_key, "left_semi"
    )
    return union_all([quoted.filter(is_host_wide), slot_passages])
