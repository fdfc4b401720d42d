"""Group rows by key and union their product sets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def factorize_keys(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return an integer code for each row, and the distinct keys in order of first appearance."""
    codes = None
    for key in keys:
        encoded = batch[key].dictionary_encode(null_encoding="encode")
        if codes is not None:
            combined = codes * len(encoded.dictionary) + encoded.indices.to_numpy()
            encoded = pa.array(combined).dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.int64)
    row_by_code = np.empty(len(encoded.dictionary), np.int64)
    row_by_code[codes] = np.arange(len(batch))
    return codes, batch.select(keys).take(row_by_code)


def factorize_products(items: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return an integer code for each item, and the distinct products in ascending order."""
    encoded = items.dictionary_encode(null_encoding="encode")
    order = pc.array_sort_indices(
        encoded.dictionary, null_placement="at_start"
    ).to_numpy()
    return order.argsort()[encoded.indices.to_numpy()], encoded.dictionary.take(order)


def union_by_key(
    batch: pa.RecordBatch, keys: Sequence[str], weighted: bool
) -> pa.RecordBatch:
    """Return one row per key with its distinct, non-null `products` in ascending order.

    The input `products` column may hold lists or single products. If `weighted`, also sum `weight`
    per key and `weights` per key and product. Both default to 1 if the columns are absent.
    """
    key_codes, distinct_keys = factorize_keys(batch, keys)
    items = batch["products"]
    item_keys = key_codes
    weights = None
    if pa.types.is_list(items.type):
        items, item_keys = items.flatten(), key_codes.repeat(
            items.value_lengths().fill_null(0)
        )
    if "weights" in batch.schema.names:
        weights = batch["weights"].flatten().to_numpy()
    elif items.null_count:
        items, item_keys = items.drop_null(), item_keys[np.asarray(items.is_valid())]
    product_codes, products = factorize_products(items)
    product_bits = len(products).bit_length()
    pair_codes = item_keys << product_bits | product_codes
    if weights is None:
        pair_codes.sort()
    else:
        order = pair_codes.argsort(kind="stable")
        pair_codes = pair_codes[order]
        weights = weights[order]
    starts = np.flatnonzero(np.diff(pair_codes, prepend=-1))
    distinct_pairs = pair_codes[starts]
    sizes = np.bincount(distinct_pairs >> product_bits, minlength=len(distinct_keys))
    offsets = pa.array(np.append(0, sizes.cumsum()), pa.int32())
    sets = pa.ListArray.from_arrays(
        offsets, products.take(distinct_pairs & (1 << product_bits) - 1)
    )
    merged = distinct_keys.append_column("products", sets)
    if not weighted:
        return merged
    key_weights = np.zeros(len(distinct_keys), np.int64)
    np.add.at(
        key_weights, key_codes, 1 if weights is None else batch["weight"].to_numpy()
    )
    if weights is None:
        product_weights = np.diff(starts, append=len(pair_codes))
    else:
        product_weights = np.add.reduceat(weights, starts)
    merged = merged.append_column("weight", pa.array(key_weights))
    return merged.append_column(
        "weights", pa.ListArray.from_arrays(offsets, product_weights)
    )


def union_by_kind(
    batch: pa.RecordBatch, keys_by_kind: Mapping[str, Sequence[str]]
) -> Iterator[pa.RecordBatch]:
    """Apply `union_by_key` with each kind's keys, like SQL grouping sets.

    Each output batch has all key columns (null if unused by that kind), `kind` and `products`.
    """
    for kind, keys in keys_by_kind.items():
        merged = union_by_key(batch, list(dict.fromkeys(keys)), weighted=False)
        null_columns = {
            field.name: pa.nulls(len(merged), field.type) for field in batch.schema
        }
        sets = pa.record_batch(
            null_columns | dict(zip(merged.schema.names, merged.columns))
        )
        yield sets.add_column(sets.num_columns - 1, "kind", pa.repeat(kind, len(sets)))


def union_sorted_batches(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], weighted: bool
) -> Iterator[pa.RecordBatch]:
    """Merge key-sorted `union_by_key` results, buffering only one row between batches."""
    pending = []
    for batch in batches:
        merged = union_by_key(
            pa.concat_batches([*pending, batch]), keys, weighted
        ).cast(batch.schema)
        pending = [merged[-1:]]
        if len(merged) > 1:
            yield merged[:-1]
    yield from pending
