"""Near-duplicate detection using SimHash and exact search by multi-index hashing.

Fingerprints are split into segments. Two fingerprints with a small Hamming distance must nearly
match in at least one segment, so each probes a small Hamming ball around each of its segments, and
only the candidates are compared in full (Norouzi, Punjani and Fleet, 2012). Fingerprints are
deduplicated first, skewed buckets are compared in tiles, and each task returns a spanning forest
instead of every matching pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketkin.graph.components import connected_components
from basketkin.kernels.batches import rebatch_by_key
from basketkin.llm.frames import map_texts, with_row_ids, salted_lookup, text_hash
from basketkin.llm.kernels.simhash import compute_simhashes, link_near_duplicates
from basketkin.operators.relational import shuffle_partitions, union_all
from basketkin.sources.scratch import materialize, materialize_with_metrics

_BITS = 64
# Approximate cost of shuffling and joining one probe, measured in fingerprint comparisons.
_PROBE_COST = 100


@dataclass(frozen=True)
class Segment:
    """A `width`-bit fingerprint slice at bit `start`, searched within Hamming distance `radius`."""

    start: int
    width: int
    radius: int

    def flips(self) -> list[int]:
        """Return the XOR masks that enumerate the Hamming ball around a value."""
        bits = [1 << bit for bit in range(self.width)]
        return [
            sum(subset)
            for n in range(self.radius + 1)
            for subset in combinations(bits, n)
        ]


def plan_segments(num_fingerprints: int, max_distance: int) -> list[Segment]:
    """Choose the cheaper of a two- or three-segment plan for `num_fingerprints`.

    The sum of `radius + 1` over the segments exceeds `max_distance`, so no matching pair is missed.
    """
    plans = (
        _build_segments(min(count, max_distance + 1), max_distance) for count in (2, 3)
    )
    return min(plans, key=lambda plan: estimate_search_cost(plan, num_fingerprints))


def estimate_search_cost(segments: list[Segment], num_fingerprints: int) -> float:
    """Estimate the per-fingerprint cost of probes and random collisions, in comparisons."""
    probes = sum(
        _collision_probability(seg.width, seg.radius) * 2**seg.width for seg in segments
    )
    collisions = sum(
        _collision_probability(seg.width, seg.radius) * num_fingerprints
        for seg in segments
    )
    return _PROBE_COST * probes + collisions


def _build_segments(num_segments: int, max_distance: int) -> list[Segment]:
    radii = [
        len(range(i, max_distance + 1, num_segments)) - 1 for i in range(num_segments)
    ]
    widths = [1] * num_segments
    for _ in range(_BITS - num_segments - (num_segments == 1)):
        widths[
            max(
                range(num_segments),
                key=lambda i: _collision_probability(widths[i], radii[i]),
            )
        ] += 1
    return [Segment(sum(widths[:i]), widths[i], radii[i]) for i in range(num_segments)]


def _collision_probability(width: int, radius: int) -> float:
    """Return the probability that two random segments are within Hamming distance `radius`."""
    return sum(math.comb(width, n) for n in range(radius + 1)) / 2**width


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = 2048,
) -> DataFrame:
    """Group rows transitively linked by fingerprints within Hamming distance `max_distance`.

    Texts are tokenized into ASCII-lowercased words. Shingles are runs of `shingle_words` words;
    a shorter text forms a single shingle, and a text with no words has a fingerprint of zero.

    Returns `doc_id`, `text_hash`, `fingerprint` (a long), `component_id` (the group's lowest id,
    null if it has only null ids), `group_size` and `is_first`, which marks one row with that id.
    """
    hashed = docs.select("doc_id", text_hash().alias("text_hash"), "text")
    fingerprinted_docs = with_row_ids(
        map_texts(
            hashed,
            lambda texts: [compute_simhashes(texts, shingle_words)],
            "fingerprint long",
        )
    )
    sort_key = F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash", "row"
    )
    fingerprints, metrics = materialize_with_metrics(
        fingerprinted_docs.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("n")
        ),
        count=F.count("*"),
    )
    segments = plan_segments(metrics["count"], max_distance)
    edges = link_fingerprints(fingerprints, segments, max_distance, tile_size)
    components = connected_components(edges, edges.columns).toDF(
        "fingerprint", "component"
    )
    members = fingerprints.join(components, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    members = materialize(members.withColumn("row", F.col("first.row")))
    groups = members.groupBy("component").agg(
        F.min("first").alias("leader"), F.sum("n").alias("group_size")
    )
    labels = salted_lookup(members, groups, "component").select(
        "fingerprint", *groups.columns[1:]
    )
    return salted_lookup(fingerprinted_docs, labels, "fingerprint").select(
        "doc_id",
        "text_hash",
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        "group_size",
        (F.col("row") == F.col("leader.row")).alias("is_first"),
    )


def drop_near_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Deduplicate `docs`, keeping one row per group found by `group_near_duplicates`."""
    join_key = F.xxhash64(F.isnull("doc_id"), "doc_id", "text_hash").alias("identity")
    canonical_keys = materialize(
        groups.filter("is_first").select(join_key, "text_hash")
    )
    hashed = docs.select(
        F.struct("*").alias("doc"), "doc_id", text_hash().alias("text_hash")
    )
    # The join's shuffle also co-locates duplicate rows.
    canonical_docs = hashed.select("doc", join_key, "text_hash").join(
        canonical_keys, canonical_keys.columns, "semi"
    )
    return canonical_docs.dropDuplicates(canonical_keys.columns).select("doc.*")


def link_fingerprints(
    fingerprints: DataFrame, segments: list[Segment], max_distance: int, tile_size: int
) -> DataFrame:
    """Return edges between distinct `fingerprint`s, with the connectivity of all matching pairs."""
    probes = union_all(
        _generate_probes(fingerprints, i, segment) for i, segment in enumerate(segments)
    )
    bucket_keys = ["segment", "value"]
    bucket_sizes = probes.groupBy(*bucket_keys).agg(
        F.count("*").alias("n"), F.bool_or("stored").alias("hit")
    )
    candidate_buckets = bucket_sizes.filter("hit AND n > 1").select(
        *bucket_keys, F.ceil(F.col("n") / tile_size).alias("strips")
    )
    # Split each bucket into strips of about `tile_size` probes; each pair of strips forms a tile.
    strip = F.pmod(F.xxhash64("fingerprint"), "strips")
    other_strip = F.col("other")
    tiles = (
        probes.join(candidate_buckets, bucket_keys)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("strips") - 1)))
        .withColumns(
            {"low": F.least(strip, other_strip), "high": F.greatest(strip, other_strip)}
        )
        .repartition(shuffle_partitions(fingerprints), *bucket_keys, "low", "high")
        .groupBy(*bucket_keys, "low", "high")
        .agg(
            F.collect_list(F.when(F.col("stored"), F.col("fingerprint"))).alias(
                "stored"
            ),
            F.collect_list("fingerprint").alias("probing"),
        )
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_key(batches, []):
            edges = link_near_duplicates(
                chunk["stored"], chunk["probing"], max_distance
            )
            yield pa.record_batch(
                [pa.array(endpoints) for endpoints in edges], ["first", "second"]
            )

    return tiles.select("stored", "probing").mapInArrow(
        verify_candidates, "first long, second long"
    )


def _generate_probes(
    fingerprints: DataFrame, segment_index: int, segment: Segment
) -> DataFrame:
    """Generate each fingerprint's probe values. `stored` marks its own segment value.

    Hamming distance is symmetric, so only the higher value of a pair needs to probe.
    """
    segment_value = F.shiftrightunsigned("fingerprint", segment.start).bitwiseAND(
        (1 << segment.width) - 1
    )
    xor_masks = F.from_json(F.lit(str(segment.flips())), "array<long>")
    hamming_ball = fingerprints.select(
        "fingerprint", F.explode(xor_masks).alias("flip")
    )
    probe_value = segment_value.bitwiseXOR(F.col("flip"))
    return hamming_ball.filter(probe_value <= segment_value).select(
        F.lit(segment_index).alias("segment"),
        probe_value.alias("value"),
        "fingerprint",
        (probe_value == segment_value).alias("stored"),
    )
