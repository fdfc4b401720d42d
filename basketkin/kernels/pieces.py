"""Partition holders' product sets by tile of the pair matrix and serialize them for the shuffle.

A piece is one holder's products in a tile's two blocks, `left` and `right`. Most pieces are tiny,
so shuffling them as rows would cost several times more than counting them. They are shuffled as
compressed batches instead, with thousands of pieces per row and just over one byte per product.
"""

from __future__ import annotations

import itertools
import math
import pickle
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa


class _Block(NamedTuple):
    """One hash partition of the products, grouped into a list per holder.

    `holders` has the indices of the holders with products in this block. `holds` is the
    equivalent boolean mask over all holders.
    """

    number: int
    holders: np.ndarray
    holds: np.ndarray
    products: pa.ListArray
    weights: pa.ListArray | None

    def as_side(self, side: str, mask: np.ndarray) -> dict[str, pa.Array]:
        columns = {side: self.products, f"{side}_weights": self.weights}
        return {
            name: values.filter(mask)
            for name, values in columns.items()
            if values is not None
        }


def tile_number(low: int, high: int, blocks: int) -> int:
    """Return the tile index of a block pair. Diagonal tiles are half the size, so they are last."""
    return math.comb(blocks if low == high else high, 2) + low


def cut(
    holders: pa.RecordBatch, blocks: int, tiles: range | None = None
) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    """Yield each block pair with the pieces of the holders that have products in both blocks.

    If `tiles` is given, only the block pairs of those tiles are included.
    """
    columns = dict(zip(holders.schema.names, holders.columns))
    sets = columns.pop("products")
    weights = columns.pop("weights", None)
    if pa.types.is_list(sets.type.value_type):
        sets, columns = sets.flatten(), {"owner": sets.value_parent_indices()}

    nonempty_blocks = _split_by_block(sets, weights, blocks)
    for low, high in itertools.combinations_with_replacement(nonempty_blocks, 2):
        if (
            tiles is not None
            and tile_number(low.number, high.number, blocks) not in tiles
        ):
            continue
        if low is high:
            low_mask = high_mask = low.products.value_lengths().to_numpy() > 1
        else:
            low_mask, high_mask = high.holds[low.holders], low.holds[high.holders]
        if low_mask.any():
            attributes = {
                name: values.take(low.holders[low_mask])
                for name, values in columns.items()
            }
            sides = low.as_side("left", low_mask) | high.as_side("right", high_mask)
            yield low.number, high.number, pa.record_batch(attributes | sides)


def _split_by_block(
    sets: pa.ListArray, weights: pa.ListArray | None, blocks: int
) -> Iterator[_Block]:
    items = sets.flatten()
    holder_indices = sets.value_parent_indices().to_numpy()
    encoded = items.dictionary_encode()
    hashes = pd.util.hash_array(encoded.dictionary.to_numpy(zero_copy_only=False))
    block_ids = (hashes % blocks).astype(np.min_scalar_type(blocks))[
        encoded.indices.to_numpy()
    ]
    order = np.argsort(block_ids, kind="stable")
    for block_id, item_indices in enumerate(
        np.split(order, np.cumsum(np.bincount(block_ids)))
    ):
        if len(item_indices) == 0:
            continue
        holders = holder_indices[item_indices]
        starts = np.flatnonzero(np.diff(holders, prepend=-1))
        to_list_array = partial(
            pa.ListArray.from_arrays, np.append(starts, len(item_indices))
        )
        yield _Block(
            block_id,
            holders[starts],
            np.bincount(holders, minlength=len(sets)) > 0,
            to_list_array(items.take(item_indices).dictionary_encode()),
            (
                None
                if weights is None
                else to_list_array(weights.flatten().take(item_indices))
            ),
        )


def pack(pieces: pa.RecordBatch) -> bytes:
    """Serialize a batch, storing lists as lengths and values and products as dictionary indices."""
    return pickle.dumps(
        {name: _compress_column(pieces[name]) for name in pieces.schema.names}
    )


def unpack(payload: pa.BinaryScalar) -> pa.RecordBatch:
    columns = pickle.loads(payload.as_buffer())
    return pa.record_batch(
        {name: _decompress_column(*parts) for name, parts in columns.items()}
    )


def _compress_column(column: pa.Array) -> tuple:
    if pa.types.is_list(column.type):
        return (
            "lists",
            _compress_column(column.value_lengths()),
            _compress_column(column.flatten()),
        )
    if pa.types.is_dictionary(column.type):
        return (
            "places",
            _compress_column(column.indices),
            _compress_column(column.dictionary),
        )
    if not pa.types.is_integer(column.type):
        return "plain", column
    # Compress each byte plane separately, omitting planes that are all zero.
    values = column.to_numpy()
    used_bytes = np.atleast_1d(np.bitwise_or.reduce(values)).view(np.uint8)
    byte_matrix = values.view(np.uint8).reshape(-1, len(used_bytes))
    planes = {
        byte_index: pa.compress(
            byte_matrix[:, byte_index].tobytes(), "zstd", asbytes=True
        )
        for byte_index in np.flatnonzero(used_bytes).tolist()
    }
    return "numbers", values.dtype.str, len(values), planes


def _decompress_column(encoding: str, *parts) -> pa.Array:
    if encoding == "plain":
        return parts[0]
    if encoding == "numbers":
        dtype, size, planes = parts
        byte_matrix = np.zeros((size, np.dtype(dtype).itemsize), np.uint8)
        for byte_index, plane in planes.items():
            byte_matrix[:, byte_index] = np.frombuffer(
                pa.decompress(plane, size, "zstd"), np.uint8
            )
        return pa.array(byte_matrix.view(dtype).ravel())
    indices_or_lengths, values = (_decompress_column(*part) for part in parts)
    if encoding == "places":
        return pa.DictionaryArray.from_arrays(indices_or_lengths, values, safe=False)
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(indices_or_lengths.to_numpy())), values
    )
