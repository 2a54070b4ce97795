"""Compute one tile of the product of a sparse binary matrix and its transpose."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from cardpulse.llm.words import sizes_to_offsets

# Dense multiplication is cheaper for columns that contribute to more than this fraction of a tile's cells.
_DENSITY_THRESHOLD = 1 / 256
# Approximate upper bound on the number of cells in an intermediate array.
_STEP_CELLS = 2**20


class SparseBlock(NamedTuple):
    """A block of ``height`` matrix rows in coordinate (COO) format, with ones at ``(rows[i], columns[i])``."""

    height: int
    rows: np.ndarray
    columns: np.ndarray


def _to_dense(block: SparseBlock, selected_cols: np.ndarray, width: int) -> np.ndarray:
    col_positions = np.full(width, -1)
    col_positions[selected_cols] = np.arange(len(selected_cols))
    is_selected = col_positions[block.columns] >= 0
    matrix = np.zeros((block.height, len(selected_cols)), np.float32)
    matrix[block.rows[is_selected], col_positions[block.columns[is_selected]]] = 1
    return matrix


def count_overlaps(left: SparseBlock, right: SparseBlock, width: int) -> np.ndarray:
    """Count how many of the ``width`` columns each left row shares with each right row.

    The result is a sum of per-column outer products. The few high-density columns use dense multiplication.
    """
    num_cells = left.height * right.height
    right_sizes = np.bincount(right.columns, minlength=width)
    is_dense = (
        np.bincount(left.columns, minlength=width) * right_sizes
        > num_cells * _DENSITY_THRESHOLD
    )
    overlaps = np.zeros((left.height, right.height), np.int64)

    dense_cols = np.flatnonzero(is_dense)
    chunk_size = max(1, _STEP_CELLS // max(left.height, right.height))
    for start in range(0, len(dense_cols), chunk_size):
        chunk_cols = dense_cols[start : start + chunk_size]
        overlaps += (
            _to_dense(left, chunk_cols, width) @ _to_dense(right, chunk_cols, width).T
        ).astype(np.int64)

    postings = right.rows[np.argsort(right.columns)]
    posting_starts = sizes_to_offsets(right_sizes)
    sparse_entries = np.flatnonzero(~is_dense[left.columns])
    chunk_ids = np.cumsum(right_sizes[left.columns[sparse_entries]]) // _STEP_CELLS
    for chunk in np.split(sparse_entries, np.flatnonzero(np.diff(chunk_ids)) + 1):
        sizes = right_sizes[left.columns[chunk]]
        indices = np.arange(sizes.sum()) + np.repeat(
            posting_starts[left.columns[chunk]] - sizes_to_offsets(sizes)[:-1], sizes
        )
        cell_indices = (
            np.repeat(left.rows[chunk], sizes) * right.height + postings[indices]
        )
        overlaps += np.bincount(cell_indices, minlength=num_cells).reshape(
            overlaps.shape
        )
    return overlaps


def find_component_roots(
    num_rows: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest row index in each tile row's connected component, given edges ``(left[i], right[i])``."""
    roots = np.arange(num_rows)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots
