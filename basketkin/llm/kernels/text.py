"""Texts and lists as flat arrays with offsets: item `i` spans `offsets[i]:offsets[i + 1]`."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ROW_OVERHEAD_BYTES = 256


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the parent item index for each position in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment independently of the others. Empty segments sum to 0."""
    return np.bincount(owners(offsets), values, len(offsets) - 1).astype(np.float64)


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of `texts`, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. Inverse of `texts_to_bytes`."""
    offset_buffer = pa.py_buffer(offsets.astype(np.int64))
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, offset_buffer, pa.py_buffer(data)
    )


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list array into values and offsets, treating null lists as empty."""
    return lists.flatten(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def unflatten_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from values and offsets. Inverse of `flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning the non-empty words and each text's offsets."""
    parts, offsets = flatten_lists(pc.ascii_split_whitespace(texts))
    is_word = pc.binary_length(parts).to_numpy() > 0
    return parts.filter(is_word), lengths_to_offsets(is_word)[offsets]


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Group consecutive items into slices whose total size exceeds `limit` by at most one item."""
    starts = np.unique(lengths_to_offsets(sizes)[:-1] // limit, return_index=True)[
        1
    ].tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the text in `column` exceeds `chunk_bytes` by at most one row."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column]).to_numpy().astype(np.int64)
            + _ROW_OVERHEAD_BYTES
        )
        yield from (batch[rows] for rows in slices_by_size(sizes, chunk_bytes))


def rows_to_table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    """Build a table from a possibly empty list of row tuples."""
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(schema)))


def pack_rows(batch: pa.RecordBatch) -> bytes:
    """Serialize a record batch as a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack_rows(packed: bytes) -> pa.RecordBatch:
    """Deserialize a record batch written by `pack_rows`."""
    return pa.ipc.open_stream(packed).read_next_batch()
