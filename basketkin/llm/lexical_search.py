"""Reverse lexical search: index the query items and stream the documents through the index.

An inverted index over the items' terms is broadcast. Each task streams its documents' term counts
through it and keeps a bounded heap per item, so only the heaps are shuffled, never the corpus.
Documents are ranked by BM25 using corpus-wide statistics.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketkin.llm.frames import (
    ddl_to_arrow_schema,
    broadcast,
    map_texts,
    text_or_empty,
)
from basketkin.llm.kernels.retrieval import Bm25, TopKHeaps, InvertedIndex
from basketkin.llm.kernels.text import flatten_lists
from basketkin.operators.relational import running_total, top_k_per_group
from basketkin.sources.scratch import (
    materialize_with_metrics,
    scratch_folder,
    scratch_scope,
)

_ITEM_OVERHEAD_BYTES = 64
_HEAPS_PER_MERGE = 1024
_HITS_SCHEMA = "item long, doc_id long, score long"


def search_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    bm25: Bm25 = Bm25(),
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return the top `k` `docs` (integer `doc_id`, `text`) for each item (`item_id`, `text`).

    Terms are ASCII-lowercased runs of ASCII letters, digits and non-ASCII characters. Returns
    `item_id`, 1-based `rank`, `doc_id` and `score`, for positive scores only. Ties are broken by
    ascending id, nulls last. `docs` is not deduplicated; documents without terms never match and
    are excluded from the statistics. Items are deduplicated, and different texts with the same id
    are ranked separately. The result is empty if either input is empty.

    Each index holds up to `block_bytes` of item text, plus one item. Each additional block takes
    another pass over the documents but does not change the results.
    """
    if k < 1:
        raise ValueError("A search has to ask for at least one document.")
    spark = docs.sparkSession
    item_bytes = F.octet_length("text") + _ITEM_OVERHEAD_BYTES
    queries = items.select("item_id", text_or_empty()).distinct()
    queries = queries.withColumns({"all": F.lit(0), "size": item_bytes})
    # An item's cumulative byte offset serves as its key and determines its block.
    queries, metrics = materialize_with_metrics(
        running_total(queries, ["all"], ["item_id", "text"], "size", "item"),
        last=F.max("item"),
    )
    hits_path = scratch_folder(spark)
    for block_start in range(0, (metrics["last"] or 0) + 1, block_bytes):
        in_block = F.col("item").between(block_start, block_start + block_bytes - 1)
        if len(block := queries.filter(in_block).select("item", "text").toArrow()):
            with scratch_scope():
                _search_block(docs, block, k, bm25).write.mode("append").parquet(
                    hits_path
                )
    ranked = spark.read.schema(f"{_HITS_SCHEMA}, rank int").parquet(hits_path)
    return ranked.join(queries, "item").select("item_id", "rank", "doc_id", "score")


def _search_block(docs: DataFrame, block: pa.Table, k: int, bm25: Bm25) -> DataFrame:
    """Rank documents for one block of items, scanning the texts once to count their terms."""
    index = InvertedIndex(block["text"].combine_chunks())
    doc_frequencies = np.zeros(len(index.terms), np.int64)
    index, item_keys = (
        broadcast(docs, value) for value in (index, block["item"].to_pylist())
    )
    term_counts = map_texts(
        docs.select("doc_id", "text"),
        lambda texts: index.value.count_terms(texts),
        "length long, terms array<int>, counts array<long>",
    )
    term_counts, corpus_stats = materialize_with_metrics(
        term_counts, documents=F.count_if(F.col("length") > 0), terms=F.sum("length")
    )
    docs_per_term = (
        term_counts.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_frequencies[docs_per_term["term"].to_numpy()] = docs_per_term[
        "count"
    ].to_numpy()
    weights = broadcast(docs, bm25.weights(doc_frequencies, corpus_stats["documents"]))
    hit_type = pa.struct(ddl_to_arrow_schema(_HITS_SCHEMA))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps = TopKHeaps(index.value.items, k)
        for batch in batches:
            terms, offsets = flatten_lists(batch["terms"])
            norms = np.repeat(
                bm25.norms(batch["length"].to_numpy(), **corpus_stats), np.diff(offsets)
            )
            terms = terms.to_numpy()
            counts = batch["counts"].flatten().to_numpy()
            term_scores = weights.value[terms] * bm25.saturate(counts, norms)
            for documents, scores in index.value.scores(terms, term_scores, offsets):
                heaps.offer(batch["doc_id"][documents], scores)
        hits = [
            (item_keys.value[item_index], *rest)
            for item_index, *rest in heaps.entries()
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(hits, hit_type))

    return _merge_heaps(
        term_counts.filter(F.size("terms") > 0).mapInArrow(
            search_partition, _HITS_SCHEMA
        ),
        k,
    )


def _merge_heaps(heaps: DataFrame, k: int) -> DataFrame:
    """Merge in two stages so that no task receives all of an item's heaps on a large corpus."""
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    grouped = heaps.withColumn(
        "merge", F.floor(F.spark_partition_id() / _HEAPS_PER_MERGE)
    )
    merged = top_k_per_group(grouped, ["item", "merge"], order, k)
    return top_k_per_group(merged.select(heaps.columns), ["item"], order, k)
