"""Locality-sensitive hashing of unit vectors using the E8 lattice, the best known quantiser in eight dimensions."""

from dataclasses import dataclass
from itertools import product

import numpy as np

# The 240 shortest vectors of E8: the offsets from a lattice point to its adjacent Voronoi cells.
E8_ROOTS = np.array(
    [offset for offset in product((-1, 0, 1), repeat=8) if offset.count(0) == 6]
    + [offset for offset in product((-0.5, 0.5), repeat=8) if sum(offset) % 2 == 0]
)
_BATCH_SIZE = 128


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point to each point (Conway and Sloane, 1982).

    E8 is the union of D8 and its half-integer coset.
    """
    integer_points = _nearest_d8(points)
    half_integer_points = _nearest_d8(points - 0.5) + 0.5
    is_integer_nearer = np.square(points - integer_points).sum(axis=-1) <= np.square(
        points - half_integer_points
    ).sum(axis=-1)
    return np.where(is_integer_nearer[..., None], integer_points, half_integer_points)


def _nearest_d8(points: np.ndarray) -> np.ndarray:
    """Round every coordinate; if the sum is odd, round the one with the largest error the other way."""
    rounded = np.rint(points)
    errors = points - rounded
    is_max_error = np.arange(8) == np.abs(errors).argmax(axis=-1, keepdims=True)
    is_odd = rounded.sum(axis=-1, keepdims=True) % 2 == 1
    return rounded + np.copysign(is_max_error & is_odd, errors)


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH on the E8 lattice.

    Each of the ``tables`` hash tables randomly projects a unit vector to ``blocks`` blocks of eight coordinates,
    in units of ``width``, and quantises each block to E8. Together these lattice points identify the vector's
    *home* cell. The ``probes`` nearest neighbouring cells are also probed.

    With the defaults, two vectors with cosine similarity 0.93 collide in at least one table with probability
    99.9%, against about 0.02% for unrelated vectors. More blocks or a smaller width improve selectivity but
    require more tables for the same recall.
    """

    tables: int = 20
    blocks: int = 4
    width: float = 3.5
    probes: int = 2
    seed: int = 42

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return 32-bit cell ids for each unit vector and table: the home cell, followed by the probed cells."""
        rng = np.random.default_rng(self.seed)
        input_dim = vectors.shape[1]
        projected_dim = 8 * self.blocks
        padded_dim = max(input_dim, projected_dim)
        bases = np.linalg.qr(
            rng.standard_normal((self.tables, padded_dim, projected_dim))
        ).Q[:, :input_dim]
        projection = np.concatenate(bases, axis=1) * np.sqrt(padded_dim) / self.width
        shift = rng.uniform(0, 2, self.tables * projected_dim)
        hash_coeffs = rng.integers(-(1 << 63), 1 << 63, (self.blocks, 8))
        batches = np.split(vectors, range(_BATCH_SIZE, len(vectors), _BATCH_SIZE))
        projected = (
            (batch @ projection + shift).reshape(-1, self.tables, self.blocks, 8)
            for batch in batches
        )
        return np.concatenate(
            [self._name_cells(points, hash_coeffs) for points in projected]
        )

    def _name_cells(self, points: np.ndarray, hash_coeffs: np.ndarray) -> np.ndarray:
        """Compute the ids of the home and probed cells.

        The hash is linear in the lattice point, so a neighbour's hash is the home cell's plus that of the offset.
        """
        lattice_points = nearest_e8(points)
        cell_hashes = [
            ((2 * lattice_points).astype(np.int64) * hash_coeffs).sum(axis=(2, 3))
        ]
        offset_hashes = (hash_coeffs @ (2 * E8_ROOTS).astype(np.int64).T).ravel()
        probe_scores = ((points - lattice_points).reshape(-1, 8) @ E8_ROOTS.T).reshape(
            len(points), self.tables, -1
        )
        for _ in range(self.probes):
            nearest = probe_scores.argmax(axis=2)
            cell_hashes.append(cell_hashes[0] + offset_hashes[nearest])
            np.put_along_axis(probe_scores, nearest[..., None], -np.inf, axis=2)
        return (np.stack(cell_hashes, axis=2) >> 32).astype(np.int32)


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise rows in double precision without overflow. Rows must be finite and non-zero."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt(np.square(scaled).sum(axis=1, keepdims=True))
