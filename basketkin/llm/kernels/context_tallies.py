"""Context counts, log-odds requests and responses, serialised for exchange between tasks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from basketkin.llm.kernels.context_counts import (
    ContextOdds,
    sum_by_key,
    bucket_slices,
    pack,
    pack_keys,
    factorize_sorted,
    read_counts,
    read_keys,
    unpack,
)
from basketkin.llm.kernels.context_mixing import PATH_BITS, HuffmanCode
from basketkin.llm.kernels.text import lengths_to_offsets, concat_ranges
from basketkin.llm.kernels.word_paths import Paths, compute_path_log_odds


@dataclass(frozen=True)
class ContextCounts:
    """Occurrence counts of per-byte keys and word paths."""

    keys: np.ndarray
    counts: np.ndarray
    paths: Paths
    path_counts: np.ndarray

    @classmethod
    def read(cls, rows: pa.Table | pa.RecordBatch) -> ContextCounts:
        """Deserialise and concatenate rows produced by `parcels` or `pages`."""
        counts = [
            unpack(packed, np.int64) for packed in rows["path_counts"].to_pylist()
        ]
        paths = Paths.joined(_read_paths(rows))
        return cls(*read_counts(rows), paths, np.concatenate([np.int64([]), *counts]))

    def merged(self) -> ContextCounts:
        """Sum the counts by key and by path, returning the nonzero entries in sorted order."""
        paths, path_ids = self.paths.distinct()
        counts = np.zeros(len(paths), np.int64)
        np.add.at(counts, path_ids, self.path_counts)
        return ContextCounts(
            *sum_by_key(self.keys, self.counts), paths[counts > 0], counts[counts > 0]
        )

    def parcels(self, num_buckets: int, span: int) -> list[tuple]:
        """Return the first bucket and packed data per bucket range. Requires sorted entries."""
        parts = _split_by_bucket_range(self.keys, self.paths, num_buckets, span)
        return [
            (first_bucket, *self._pack(keys, paths))
            for first_bucket, keys, paths in parts
        ]

    def requests(self, num_buckets: int, span: int) -> list[tuple]:
        """Build lookup requests: the same rows as `parcels`, without the counts."""
        return _build_requests(self.keys, self.paths, num_buckets, span)

    def pages(self, page_size: int) -> list[tuple]:
        """Pack sorted entries into pages of at most `page_size` keys and `page_size` paths."""
        starts = range(0, max(len(self.keys), len(self.paths)), page_size)
        return [
            self._pack(page, page) for page in (slice(i, i + page_size) for i in starts)
        ]

    def _pack(self, key_slice: slice, path_slice: slice) -> tuple[bytes, ...]:
        counts = pack(self.counts[key_slice]), pack(self.path_counts[path_slice])
        return pack_keys(self.keys[key_slice]), *self.paths[path_slice].pack(), *counts


def _read_paths(rows: pa.Table | pa.RecordBatch) -> list[Paths]:
    columns = (rows[name].to_pylist() for name in ("roots", "sizes", "paths"))
    return [Paths.unpack(*packed) for packed in zip(*columns)]


def _split_by_bucket_range(
    keys: np.ndarray, paths: Paths, num_buckets: int, span: int
) -> Iterator[tuple]:
    """Yield each non-empty range's first bucket and its slices of the sorted keys and paths."""
    key_slices, path_slices = (
        dict(bucket_slices(x, num_buckets, span)) for x in (keys, paths.roots)
    )
    for bucket in sorted(key_slices | path_slices):
        yield bucket, key_slices.get(bucket, slice(0)), path_slices.get(
            bucket, slice(0)
        )


def _build_requests(
    keys: np.ndarray, paths: Paths, num_buckets: int, span: int
) -> list[tuple]:
    return [
        (first_bucket, pack_keys(keys[key_slice]), *paths[path_slice].pack())
        for first_bucket, key_slice, path_slice in _split_by_bucket_range(
            keys, paths, num_buckets, span
        )
    ]


class _RequestedContexts:
    """The deduplicated `keys` and concatenated `paths` of a batch of requests."""

    def __init__(self, requests: pa.Table) -> None:
        keys = read_keys(requests)
        paths = _read_paths(requests)
        self.keys, self._key_numbers = factorize_sorted(np.concatenate(keys))
        self.paths = Paths.joined(paths)
        self._bounds = [
            lengths_to_offsets([len(part) for part in parts]) for parts in (keys, paths)
        ]

    def answers(
        self,
        code: HuffmanCode,
        log_odds: np.ndarray,
        path_odds: np.ndarray,
        path_ids: np.ndarray,
    ) -> Iterator[tuple[bytes, bytes]]:
        """Yield each request's packed subset of the keys' `log_odds` and of `path_odds`."""
        lengths = code.lengths[self.keys.astype(np.uint16)]
        starts = lengths_to_offsets(lengths)
        for key_range, path_range in zip(*map(pairwise, self._bounds)):
            key_ids = self._key_numbers[slice(*key_range)]
            path_rows = path_odds.take(path_ids[slice(*path_range)], axis=0)
            yield pack(
                log_odds[concat_ranges(starts[key_ids], lengths[key_ids])]
            ), pack(path_rows.ravel())


def merge_requests(requests: pa.Table, num_buckets: int, span: int) -> list[tuple]:
    """Merge requests into one per bucket range, deduplicating their keys and paths."""
    requested = _RequestedContexts(requests)
    return _build_requests(
        requested.keys, requested.paths.distinct()[0], num_buckets, span
    )


def build_responses(
    requests: pa.Table, pages: pa.Table, code: HuffmanCode
) -> Iterator[tuple]:
    """Yield the packed response to each request, computed from its bucket's count pages."""
    requested = _RequestedContexts(requests)
    stored = ContextCounts.read(pages)
    contexts = stored.keys >> 8
    requested_contexts = np.append(requested.keys >> 8, ~np.uint64(0))
    matched = np.flatnonzero(
        requested_contexts[requested_contexts.searchsorted(contexts)] == contexts
    )
    log_odds = ContextOdds(stored.keys[matched], stored.counts[matched], code).look_up(
        requested.keys
    )
    paths, path_ids = Paths.joined([stored.paths, requested.paths]).distinct()
    stored_ids, requested_ids = np.split(path_ids, [len(stored.paths)])
    counts = np.zeros(len(paths), np.int64)
    is_requested = np.zeros(len(paths), bool)
    counts[stored_ids], is_requested[requested_ids] = stored.path_counts, True
    yield from requested.answers(
        code,
        log_odds,
        compute_path_log_odds(paths, counts, is_requested),
        requested_ids,
    )


def share_answers(
    requests: pa.Table, answers: pa.Table, code: HuffmanCode
) -> Iterator[tuple]:
    """Fan out the responses to `merge_requests` as one packed response per original request."""
    requested = _RequestedContexts(requests)
    yield from requested.answers(
        code, *read_responses(answers), requested.paths.distinct()[1]
    )


def read_responses(answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Unpack one sender's responses, in order, into key log odds and a log-odds row per path."""
    answers = answers.sort_by("bucket")
    log_odds, path_odds = (
        np.concatenate(
            [unpack(packed, np.int8) for packed in answers[name].to_pylist()]
        )
        for name in ("log_odds", "path_odds")
    )
    return log_odds, path_odds.reshape(-1, PATH_BITS)
