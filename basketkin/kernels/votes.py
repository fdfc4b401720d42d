"""Item-based recommendations, scored from the related-product lists of a customer's purchases."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from basketkin.kernels.sets import factorize_keys, factorize_products


def rebatch_by_customer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by `customer_id` so that no customer spans multiple batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        customer_codes, _ = factorize_keys(combined, ["customer_id"])
        last_customer_start = int(customer_codes.searchsorted(customer_codes[-1]))
        pending = [combined[last_customer_start:]]
        if last_customer_start:
            yield combined[:last_customer_start]
    yield from pending


def recommend_top_k(purchases: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """Return each customer's top `k` unpurchased products, ranked by the sum of `roles`.

    `purchases` has one row per `customer_id` and `product_id`, with related products in `listed`
    and their scores in `roles`. Ties are broken by lowest product id.
    """
    customer_codes, customers = factorize_keys(purchases, ["customer_id"])
    exploded_codes = customer_codes.repeat(
        purchases["listed"].value_lengths().fill_null(0)
    )
    all_items = pa.concat_arrays(
        [purchases["product_id"], purchases["listed"].flatten()]
    )
    product_codes, products = factorize_products(all_items)
    pair_codes = (
        np.append(customer_codes, exploded_codes) * len(products) + product_codes
    )
    weights = np.append(
        np.zeros(len(purchases), np.int64), purchases["roles"].flatten().to_numpy()
    )
    order = pair_codes.argsort(kind="stable")
    starts = np.flatnonzero(np.diff(pair_codes[order], prepend=-1))
    # Purchases precede candidates and the sort is stable, so a purchase is first in its group.
    is_new = order[starts] >= len(purchases)
    scores = np.add.reduceat(weights[order], starts)[is_new]
    source_counts = np.diff(starts, append=len(pair_codes))[is_new]
    pair_customers, product_codes = np.divmod(
        pair_codes[order[starts[is_new]]], len(products)
    )

    score_ranks, distinct_scores = factorize_products(pa.array(-scores))
    rank_order = (pair_customers * len(distinct_scores) + score_ranks).argsort(
        kind="stable"
    )
    sizes = np.bincount(pair_customers)
    ranks = (
        np.arange(1, len(pair_customers) + 1) - (sizes.cumsum() - sizes)[pair_customers]
    )
    top_indices = rank_order[ranks <= k]
    return pa.record_batch(
        {
            "customer_id": customers["customer_id"].take(pair_customers[top_indices]),
            "product_id": products.take(product_codes[top_indices]),
            "rank": ranks[ranks <= k].astype(np.int32),
            "score": scores[top_indices],
            "n_sources": source_counts[top_indices],
        }
    )
