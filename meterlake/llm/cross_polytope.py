"""Cross-polytope locality-sensitive hashing (LSH) for maximum inner product search.

A unit vector is pseudo-randomly rotated by three rounds of random sign flips and a fast Hadamard
transform, then hashed to the nearest signed axis. Queries use multi-probe LSH to also check the
next-nearest axes (Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015). Indexed
vectors are augmented with one coordinate that gives them all the same norm, which reduces
maximising the inner product to minimising the angle (Neyshabur and Srebro, "On Symmetric and
Asymmetric LSHs for Inner Product Search", 2015).
"""

import numpy as np

_ROTATIONS = 3


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column of power-of-two length."""
    width, result = len(columns), columns
    for level in range(width.bit_length() - 1):
        upper, lower = result.reshape(1 << level, 2, -1).swapaxes(0, 1)
        result = np.stack([upper + lower, upper - lower], axis=1)
    return result.reshape(columns.shape) / np.sqrt(width)


def _top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of the top ``k`` scores in each row, in descending order."""
    if k == 1:
        indices = scores.argmax(axis=1, keepdims=True)
    else:
        indices = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    return indices, np.take_along_axis(scores, indices, axis=1)


class CrossPolytopeHash:
    """An LSH family of ``tables`` hash functions, each with at least ``buckets`` buckets.

    A cell identifies one bucket in one table. Each table uses one full cross-polytope or, if that
    gives too few buckets, concatenates several, the last of which may use fewer axes.
    """

    def __init__(
        self, dimension: int, max_norm: float, tables: int, buckets: int, seed: int
    ):
        self.dimension = dimension
        self.tables = tables
        self._max_norm = max_norm
        self.width = 1 << dimension.bit_length()
        polytope_bits = self.width.bit_length()
        hash_bits = max(polytope_bits, (buckets - 1).bit_length())
        self.buckets = 1 << hash_bits
        self._axes = [
            1 << (min(polytope_bits, hash_bits - offset) - 1)
            for offset in range(0, hash_bits, polytope_bits)
        ]
        shape = (tables, len(self._axes), _ROTATIONS, self.width, 1)
        self._signs = np.random.default_rng(seed).choice(np.int8([-1, 1]), shape)

    def _nearest_cells(self, vectors: np.ndarray, table: int, k: int) -> np.ndarray:
        columns = np.pad(vectors.T, ((0, self.width - vectors.shape[1]), (0, 0)))
        cells = np.full((len(vectors), 1), table)
        scores = np.zeros((len(vectors), 1))
        for rotation_signs, num_axes in zip(self._signs[table], self._axes):
            rotated = columns
            for signs in rotation_signs:
                rotated = hadamard_transform(rotated * signs)
            vertices, vertex_scores = _top_k(
                np.vstack([rotated[:num_axes], -rotated[:num_axes]]).T, k
            )
            cells = (cells[:, :, None] * 2 * num_axes + vertices[:, None]).reshape(
                len(vectors), -1
            )
            combined_scores = scores[:, :, None] + vertex_scores[:, None]
            top_indices, scores = _top_k(combined_scores.reshape(cells.shape), k)
            cells = np.take_along_axis(cells, top_indices, axis=1)
        return cells

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell that each vector hashes to in each table."""
        scaled = vectors / self._max_norm
        extra_coordinate = np.sqrt(
            np.maximum(0, 1 - np.square(scaled).sum(axis=1, keepdims=True))
        )
        unit_vectors = np.hstack([scaled, extra_coordinate])
        return np.hstack(
            [
                self._nearest_cells(unit_vectors, table, 1)
                for table in range(self.tables)
            ]
        )

    def probes(self, queries: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the top ``num_probes`` cells to probe for each query and table, best first.

        The ranking does not depend on a query's norm, so queries need not be normalized.
        """
        probes_by_table = [
            self._nearest_cells(queries, table, num_probes)
            for table in range(self.tables)
        ]
        return np.stack(probes_by_table, axis=1)
