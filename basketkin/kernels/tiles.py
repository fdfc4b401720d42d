"""Co-occurrence counters for one tile of the product-by-product matrix.

A tile sums the outer products of pieces, `left` x `right`. A co-occurrence pairs one left item
with one right item of the same piece and updates the counters of one cell.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_GROWTH = 64
_COOCCURRENCES_PER_CHUNK = 1 << 16
_PIECES_PER_MATRIX = 1024
_CELLS_PER_BATCH = 1 << 16
# Approximate multiplications a matrix product does in the time of one scatter-add.
_MATRIX_SPEEDUP = 200
# Approximate number of pieces that bitmasks can compare in the time of one scatter-add.
_MASK_SPEEDUP = 1000


class PairAggregate(NamedTuple):
    """A per-pair sum over the product sets of one holder kind that contain both products.

    `adds` selects what each set contributes: `one`, its holder's `weight`, or its holder's
    `weights` for the two products, which produces two columns, `<name>_a` and `<name>_b`. For
    holders with multiple sets, `once` counts distinct holders instead of sets.
    """

    name: str
    kind: str
    adds: Literal["one", "weight", "weights", "once"] = "one"

    @property
    def columns(self) -> list[str]:
        return (
            [f"{self.name}_a", f"{self.name}_b"]
            if self.adds == "weights"
            else [self.name]
        )


class _AxisItems(NamedTuple):
    """The flattened items of a batch of pieces along one axis."""

    offsets: np.ndarray
    pieces: np.ndarray
    positions: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def items(self, start: int, count: int) -> slice:
        return slice(
            self.offsets[start], self.offsets[min(start + count, len(self.offsets) - 1)]
        )

    def matrix(
        self, start: int, count: int, width: int, values: np.ndarray | None
    ) -> np.ndarray:
        """Build a dense piece-by-product matrix for `count` pieces from `start`."""
        items = self.items(start, count)
        matrix = np.zeros((count, width))
        entries = 1 if values is None else values[items]
        matrix[self.pieces[items] - start, self.positions[items]] = entries
        return matrix

    def masks(self, start: int, width: int) -> np.ndarray:
        """Build a membership bitmask per product for the 64 pieces from `start`."""
        items = self.items(start, 64)
        masks = np.zeros(width, np.int64)
        np.add.at(masks, self.positions[items], 1 << (self.pieces[items] - start))
        return masks.view(np.uint64)


class _CounterUpdate(NamedTuple):
    """A counter array with optional increments per left or right item (1 by default)."""

    counters: np.ndarray
    left: np.ndarray | None = None
    right: np.ndarray | None = None


class _AxisIndex:
    """Maps products to positions along one tile axis, in order of first appearance."""

    def __init__(self) -> None:
        self.products: pa.Array | None = None

    def __len__(self) -> int:
        return 0 if self.products is None else len(self.products)

    def place(self, product_lists: pa.ListArray) -> _AxisItems:
        items = product_lists.flatten()
        existing = [] if self.products is None else [self.products]
        self.products = pc.unique(pa.concat_arrays([*existing, items.dictionary]))
        positions = (
            pc.index_in(items.dictionary, self.products).to_numpy().astype(np.int64)
        )
        return _AxisItems(
            offsets=product_lists.offsets.to_numpy().astype(np.int64),
            pieces=product_lists.value_parent_indices().to_numpy(),
            positions=positions[items.indices.to_numpy()],
        )


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) > 0]


class Tile(ABC):
    """Base class for tile counters indexed by slot. A cell id is `row * stride + column`."""

    def __init__(
        self, aggregates: Sequence[PairAggregate], diagonal: bool, stride: int
    ) -> None:
        self._tallies, self._stride = aggregates, stride
        self._rows = _AxisIndex()
        self._columns = self._rows if diagonal else _AxisIndex()
        self._counters = {
            name: np.zeros(0, np.int64) for agg in aggregates for name in agg.columns
        }

    @abstractmethod
    def _slots_of(self, cells: np.ndarray) -> np.ndarray: ...

    @abstractmethod
    def _cells_of(self, slot_mask: np.ndarray) -> np.ndarray: ...

    @abstractmethod
    def _add_in_bulk(
        self, left: _AxisItems, right: _AxisItems, updates: list[_CounterUpdate]
    ) -> bool:
        """Apply the updates in bulk if that is cheaper than enumerating co-occurrences.

        This suits large sets such as store assortments. Returns whether the updates were applied.
        """

    def _place(self, pieces: pa.RecordBatch) -> tuple[_AxisItems, _AxisItems]:
        return self._rows.place(pieces["left"]), self._columns.place(pieces["right"])

    def add(self, kind: str, pieces: pa.RecordBatch) -> None:
        left, right = self._place(pieces)
        updates = []
        for agg in (agg for agg in self._tallies if agg.kind == kind):
            counters, *right_counters = (
                self._counters[column] for column in agg.columns
            )
            if agg.adds == "once":
                self._count_owners(
                    left, right, pieces["owner"].to_numpy()[left.pieces], counters
                )
            elif agg.adds == "weights":
                updates.append(
                    _CounterUpdate(
                        counters, left=pieces["left_weights"].flatten().to_numpy()
                    )
                )
                updates.append(
                    _CounterUpdate(
                        *right_counters,
                        right=pieces["right_weights"].flatten().to_numpy(),
                    )
                )
            elif agg.adds == "weight":
                updates.append(
                    _CounterUpdate(
                        counters, left=pieces["weight"].to_numpy()[left.pieces]
                    )
                )
            else:
                updates.append(_CounterUpdate(counters))
        if not self._add_in_bulk(left, right, updates):
            self._scatter(left, right, updates)

    def cells(self, min_count: int) -> Iterator[dict[str, pa.Array]]:
        """Yield batches of cells whose first counter is >= `min_count` (if 0, all non-empty cells)."""
        counters = list(self._counters.values())
        slot_mask = (
            counters[0] >= min_count
            if min_count
            else np.any([c != 0 for c in counters], axis=0)
        )
        selected_cells = self._without_mirror_images(self._cells_of(slot_mask))
        for start in range(0, len(selected_cells), _CELLS_PER_BATCH):
            cells = selected_cells[start : start + _CELLS_PER_BATCH]
            (rows, columns), slots = np.divmod(cells, self._stride), self._slots_of(
                cells
            )
            yield {
                "product_a": self._rows.products.take(rows),
                "product_b": self._columns.products.take(columns),
                **{
                    name: pa.array(values[slots])
                    for name, values in self._counters.items()
                },
            }

    def _without_mirror_images(self, cells: np.ndarray) -> np.ndarray:
        if self._rows is not self._columns:
            return cells
        return cells[np.less(*np.divmod(cells, self._stride))]

    def _scatter(
        self, left: _AxisItems, right: _AxisItems, updates: list[_CounterUpdate]
    ) -> None:
        # Update the counters in row order for CPU cache locality.
        row_order = left.positions.astype(np.min_scalar_type(len(self._rows))).argsort(
            kind="stable"
        )
        for left_items, right_items, cells in self._meetings(
            left, right, row_order, order=row_order
        ):
            slots = self._slots_of(cells)
            for counters, left_values, right_values in updates:
                if left_values is not None:
                    np.add.at(counters, slots, left_values[left_items])
                elif right_values is not None:
                    np.add.at(counters, slots, right_values[right_items])
                else:
                    np.add.at(counters, slots, 1)

    def _count_owners(
        self,
        left: _AxisItems,
        right: _AxisItems,
        owners: np.ndarray,
        counters: np.ndarray,
    ) -> None:
        for left_items, _, cells in self._meetings(left, right, owners):
            owner_slot_keys = _distinct(
                owners[left_items] * len(counters) + self._slots_of(cells)
            )
            np.add.at(counters, owner_slot_keys % len(counters), 1)

    def _meetings(
        self,
        left: _AxisItems,
        right: _AxisItems,
        run_ids: np.ndarray,
        order: np.ndarray | None = None,
    ) -> Iterator[tuple]:
        """Yield the left item, right item and cell of every co-occurrence.

        Left items are visited in `order`, if given. Output is chunked to bound memory, and
        consecutive left items with the same value in `run_ids` stay in the same chunk.
        """
        order = np.arange(len(left.pieces)) if order is None else order
        pair_counts = right.sizes[left.pieces[order]]
        run_starts = np.flatnonzero(np.diff(run_ids, prepend=-1))
        chunk_ids = (np.cumsum(pair_counts) - pair_counts)[
            run_starts
        ] // _COOCCURRENCES_PER_CHUNK
        chunk_starts = run_starts[1:][np.diff(chunk_ids) > 0]
        for items, repeats in zip(
            np.split(order, chunk_starts), np.split(pair_counts, chunk_starts)
        ):
            ends = np.cumsum(repeats)
            shifts = right.offsets[left.pieces[items]] - (ends - repeats)
            left_items = np.repeat(items, repeats)
            right_items = np.arange(ends[-1]) + np.repeat(shifts, repeats)
            cells = (
                left.positions[left_items] * self._stride + right.positions[right_items]
            )
            yield left_items, right_items, cells


class DenseTile(Tile):
    """A tile with one slot per cell. Memory depends on the number of products, not pieces."""

    def __init__(self, aggregates: Sequence[PairAggregate], diagonal: bool) -> None:
        super().__init__(aggregates, diagonal, stride=0)
        self._shape = (0, 0)

    def _slots_of(self, cells: np.ndarray) -> np.ndarray:
        return cells

    def _cells_of(self, slot_mask: np.ndarray) -> np.ndarray:
        return np.flatnonzero(slot_mask)

    def _place(self, pieces: pa.RecordBatch) -> tuple[_AxisItems, _AxisItems]:
        sides = super()._place(pieces)
        shape = tuple(
            -(-len(axis) // _GROWTH) * _GROWTH for axis in (self._rows, self._columns)
        )
        if shape != self._shape:
            for name, counters in self._counters.items():
                resized = np.zeros(shape, np.int64)
                resized[: self._shape[0], : self._shape[1]] = counters.reshape(
                    self._shape
                )
                self._counters[name] = resized.ravel()
            self._shape, self._stride = shape, shape[1]
        return sides

    def _add_in_bulk(
        self, left: _AxisItems, right: _AxisItems, updates: list[_CounterUpdate]
    ) -> bool:
        (height, width), num_pieces = self._shape, len(left.sizes)
        if (
            height * width * (1 + num_pieces / _MATRIX_SPEEDUP)
            > left.sizes @ right.sizes
        ):
            return False
        for start in range(0, num_pieces, _PIECES_PER_MATRIX):
            count = min(_PIECES_PER_MATRIX, num_pieces - start)
            for counters, left_values, right_values in updates:
                left_matrix = left.matrix(start, count, height, left_values)
                right_matrix = right.matrix(start, count, width, right_values)
                counters += (left_matrix.T @ right_matrix).astype(np.int64).ravel()
        return True


class SparseTile(Tile):
    """A tile with slots only for the pairs that co-occur in `candidate_pieces`.

    All other cells map to a final sentinel slot. Memory depends on the number of candidate
    co-occurrences, not products.
    """

    def __init__(
        self,
        aggregates: Sequence[PairAggregate],
        diagonal: bool,
        candidate_pieces: Iterable[pa.RecordBatch],
    ) -> None:
        super().__init__(aggregates, diagonal, stride=1 << 31)
        cell_chunks = [np.zeros(0, np.int64)]
        for left, right in map(self._place, candidate_pieces):
            cell_chunks += [
                cells for _, _, cells in self._meetings(left, right, left.pieces)
            ]
        candidate_cells = self._without_mirror_images(
            _distinct(np.concatenate(cell_chunks))
        )
        self._cells = np.append(candidate_cells, np.iinfo(np.int64).max)
        self._counters = {name: np.zeros_like(self._cells) for name in self._counters}

    def _slots_of(self, cells: np.ndarray) -> np.ndarray:
        # Search in ascending order for CPU cache locality.
        order = np.argsort(cells)
        slots = np.empty_like(cells)
        slots[order] = np.searchsorted(self._cells, cells[order])
        return np.where(self._cells[slots] == cells, slots, len(self._cells) - 1)

    def _cells_of(self, slot_mask: np.ndarray) -> np.ndarray:
        return self._cells[:-1][slot_mask[:-1]]

    def _add_in_bulk(
        self, left: _AxisItems, right: _AxisItems, updates: list[_CounterUpdate]
    ) -> bool:
        num_pieces = len(left.sizes)
        weighted = any(update.left is not None for update in updates)
        if (
            weighted
            or len(self._cells) * (64 + num_pieces) / _MASK_SPEEDUP
            > left.sizes @ right.sizes
        ):
            return False
        rows, columns = np.divmod(self._cells[:-1], self._stride)
        for start in range(0, num_pieces, 64):
            left_masks = left.masks(start, len(self._rows))[rows]
            counts = np.bitwise_count(
                left_masks & right.masks(start, len(self._columns))[columns]
            )
            for update in updates:
                update.counters[:-1] += counts
        return True
