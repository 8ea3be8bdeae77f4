"""Exact reranking, within a single task, of the stored vectors that share a cell with a query.

Queries and stored rows both have ``vec_id``, ``embedding`` and ``cells``. Each query keeps a running
top-k, whose lowest score is the threshold for later candidates. A task therefore returns at most
``k`` rows per query, regardless of how many cells it scans.
"""

from collections.abc import Iterable, Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MATCH_SCHEMA = "query_id long, vec_id long, score double"
TILE_ROWS = 1024


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, truncating or zero-padding each row to ``dimension``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dimension)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :dimension]


class _CellIndex(NamedTuple):
    """Per-row ids and vectors, plus sorted ``cells`` and the row index of each in ``owners``."""

    ids: np.ndarray
    vectors: np.ndarray
    cells: np.ndarray
    owners: np.ndarray


def _build_cell_index(batch: pa.Table | pa.RecordBatch, dimension: int) -> _CellIndex:
    cells = pc.list_flatten(batch["cells"]).to_numpy()
    row_indices = np.repeat(
        np.arange(len(batch)), pc.list_value_length(batch["cells"]).to_numpy()
    )
    vectors = as_matrix(batch["embedding"], dimension)
    order = np.argsort(cells)
    return _CellIndex(
        batch["vec_id"].to_numpy(), vectors, cells[order], row_indices[order]
    )


def _iter_tiles(
    queries: _CellIndex, stored: _CellIndex, tile_rows: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield query and stored row indices that share a cell, at most ``tile_rows`` per side."""

    def chunk_cell_rows(index: _CellIndex, cell: int) -> list[np.ndarray]:
        rows = index.owners[
            index.cells.searchsorted(cell) : index.cells.searchsorted(cell, "right")
        ]
        return [
            rows[start : start + tile_rows] for start in range(0, len(rows), tile_rows)
        ]

    for cell in np.unique(stored.cells):
        yield from product(
            chunk_cell_rows(queries, cell), chunk_cell_rows(stored, cell)
        )


class _TopKMatches:
    """Accumulator for the running top ``k`` matches of each query."""

    def __init__(self, queries: _CellIndex, k: int):
        self._queries, self._k = queries, k
        self._floors = np.full(len(queries.ids), -np.inf)
        self._kept = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))

    def offer(self, stored: _CellIndex, tile_rows: int) -> None:
        # Rounding in a matrix product varies by position, so it is only used to shortlist, with an
        # error tolerance. Final scores are summed in a fixed order so that equal vectors tie.
        max_abs = np.abs(stored.vectors).max(initial=0)
        tolerances = (
            1e-9 * max_abs * np.abs(self._queries.vectors).sum(axis=1, keepdims=True)
        )
        pending, n_pending = [], 0
        for query_rows, stored_rows in _iter_tiles(self._queries, stored, tile_rows):
            pending.append(
                self._shortlist(query_rows, stored, stored_rows, tolerances[query_rows])
            )
            if (n_pending := n_pending + pending[-1].shape[1]) >= self._k * len(
                self._floors
            ):
                self._admit(stored, *np.hstack(pending))
                pending, n_pending = [], 0
        if n_pending:
            self._admit(stored, *np.hstack(pending))

    def _shortlist(
        self,
        query_rows: np.ndarray,
        stored: _CellIndex,
        stored_rows: np.ndarray,
        tolerances: np.ndarray,
    ) -> np.ndarray:
        approx_scores = (
            self._queries.vectors[query_rows] @ stored.vectors[stored_rows].T
        )
        mask = approx_scores >= self._floors[query_rows, None] - tolerances
        mask &= self._queries.ids[query_rows, None] != stored.ids[stored_rows]
        # Rows that share an id may be deduplicated later, so allow one extra slot per duplicate.
        limit = self._k + len(stored_rows) - len(np.unique(stored.ids[stored_rows]))
        if np.count_nonzero(mask) > limit * len(query_rows):
            cutoffs = np.partition(np.where(mask, approx_scores, -np.inf), -limit)[
                :, [-limit]
            ]
            mask &= approx_scores >= cutoffs - tolerances
        query_idx, candidate_idx = np.nonzero(mask)
        return np.stack([query_rows[query_idx], stored_rows[candidate_idx]])

    def _admit(
        self, stored: _CellIndex, query_rows: np.ndarray, candidate_rows: np.ndarray
    ) -> None:
        exact_scores = np.zeros(len(query_rows))
        for query_axis, stored_axis in zip(self._queries.vectors.T, stored.vectors.T):
            exact_scores += query_axis[query_rows] * stored_axis[candidate_rows]
        new_matches = query_rows, stored.ids[candidate_rows], exact_scores
        query_idx, vec_ids, scores = map(np.concatenate, zip(self._kept, new_matches))
        order = np.lexsort((vec_ids, -scores, query_idx))
        # Deduplicate matches found through more than one index table.
        differs = [
            column[order[1:]] != column[order[:-1]]
            for column in (query_idx, vec_ids, scores)
        ]
        order = order[np.append(True, np.any(differs, axis=0))]
        rank = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        top_k = order[rank < self._k]
        kth = order[rank == self._k - 1]
        self._kept = query_idx[top_k], vec_ids[top_k], scores[top_k]
        self._floors[query_idx[kth]] = scores[kth]

    def result(self) -> pa.RecordBatch:
        query_idx, vec_ids, scores = self._kept
        columns = {
            "query_id": self._queries.ids[query_idx],
            "vec_id": vec_ids,
            "score": scores,
        }
        return pa.record_batch(columns)


def rerank(
    queries: pa.Table,
    batches: Iterable[pa.Table | pa.RecordBatch],
    k: int,
    dimension: int,
    tile_rows: int = TILE_ROWS,
) -> pa.RecordBatch:
    """Return each query's top ``k`` rows in its cells by exact inner product, excluding its own id.

    Ties go to the lower id. The result does not depend on ``tile_rows`` or on row order.
    """
    top_k = _TopKMatches(_build_cell_index(queries, dimension), k)
    for batch in batches:
        top_k.offer(_build_cell_index(batch, dimension), tile_rows)
    return top_k.result()
