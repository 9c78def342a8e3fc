"""An inverted multi-index over unit vectors.

See Babenko and Lempitsky, "The inverted multi-index", 2012. Each half of a vector has its own
codebook, and a cell is a pair of codewords, so two small codebooks produce a very fine grid.
"""

from collections.abc import Sequence

import numpy as np

_LLOYD_STEPS = 8
_TRIAL_PAIRS = 4096
_BLOCK_ROWS = 2048
# Minimum number of similar vectors in the sample that form a dense cluster.
_DENSE_CLUSTER_ROWS = 8


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero rows, avoiding overflow and underflow at extreme magnitudes."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def fit_codebooks(
    sample: np.ndarray, codebook_size: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Fit up to ``codebook_size`` codewords to each half of the sample vectors using k-means."""
    return [_k_means(half, codebook_size, rng) for half in np.hsplit(sample, 2)]


def calibrate_margin(
    codebooks: Sequence[np.ndarray],
    sample: np.ndarray,
    min_cosine: float,
    recall: float,
    rng: np.random.Generator,
) -> float:
    """Estimate the search margin beyond a vector's nearest cell needed to achieve ``recall``.

    Trial pairs are worst-case matches: sample vectors and synthetic neighbours at exactly
    ``min_cosine``, offset in a direction in which the data vary. A pair is found if either vector
    probes the other's cell.
    """
    vectors, ends, starts = sample[rng.integers(len(sample), size=(3, _TRIAL_PAIRS))]
    directions = ends - starts + 1e-6 * rng.standard_normal(vectors.shape)
    directions = normalize_rows(
        directions - vectors * np.sum(directions * vectors, axis=1, keepdims=True)
    )
    neighbours = min_cosine * vectors + np.sqrt(1 - min_cosine**2) * directions
    forward_margin = reverse_margin = 0
    trials = np.arange(_TRIAL_PAIRS)
    for excess, neighbour_excess in zip(
        _excess_distances(codebooks, vectors), _excess_distances(codebooks, neighbours)
    ):
        forward_margin += excess[trials, neighbour_excess.argmin(axis=1)]
        reverse_margin += neighbour_excess[trials, excess.argmin(axis=1)]
    return (
        float(
            np.quantile(
                np.minimum(forward_margin, reverse_margin), recall, method="higher"
            )
        )
        + 1e-9
    )


def find_nearest_cells(
    codebooks: Sequence[np.ndarray], vectors: np.ndarray, margin: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cells within ``margin`` of each vector's nearest cell, and the count per vector.

    Runs the multi-sequence algorithm, vectorized over all inputs. With both codebooks sorted by
    distance, the first unvisited cell of each grid row is a candidate and the nearest candidate is
    visited next, so each vector's cells are returned nearest first.
    """
    excesses = _excess_distances(codebooks, vectors)
    row_codes, column_codes = (
        np.argsort(half, axis=1, kind="stable") for half in excesses
    )
    rows, columns = (np.sort(half, axis=1) for half in excesses)
    rows = rows[:, : (rows <= margin).sum(axis=1).max()]
    columns = np.pad(columns, ((0, 0), (0, 1)), constant_values=np.inf)
    frontier = rows.copy()
    visited = np.zeros(rows.shape, np.intp)
    active = np.arange(len(vectors))
    vector_indices = []
    cells = []
    while len(active):
        row = frontier[active].argmin(axis=1)
        within_margin = frontier[active, row] <= margin
        active = active[within_margin]
        row = row[within_margin]
        column = visited[active, row]
        vector_indices.append(active)
        cells.append(
            row_codes[active, row] * len(codebooks[1]) + column_codes[active, column]
        )
        visited[active, row] += 1
        frontier[active, row] = rows[active, row] + columns[active, column + 1]
    vector_indices = np.concatenate(vector_indices)
    return np.concatenate(cells)[
        np.argsort(vector_indices, kind="stable")
    ], np.bincount(vector_indices)


def find_dense_centroids(
    codebooks: Sequence[np.ndarray], sample: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Return the unit centroids of the sample's near-duplicate clusters, followed by a zero row."""
    codes = [
        np.concatenate(
            [_distances(block, codebook).argmin(axis=1) for block in _blocks(half)]
        )
        for half, codebook in zip(np.hsplit(sample, 2), codebooks)
    ]
    cells = codes[0] * len(codebooks[1]) + codes[1]
    centres = []
    is_unassigned = np.ones(len(sample), bool)
    for cell in np.flatnonzero(np.bincount(cells) >= _DENSE_CLUSTER_ROWS):
        members = sample[is_unassigned & (cells == cell)]
        neighbour_counts = (
            members[: _DENSE_CLUSTER_ROWS**2] @ members.T >= min_cosine
        ).sum(axis=1)
        if neighbour_counts.max(initial=0) >= _DENSE_CLUSTER_ROWS:
            in_cluster = is_unassigned & (
                sample @ members[neighbour_counts.argmax()] >= min_cosine
            )
            centres.append(
                normalize_rows(sample[in_cluster].sum(axis=0, keepdims=True))
            )
            is_unassigned &= ~in_cluster
    return np.vstack([*centres, np.zeros((1, sample.shape[1]))])


def _blocks(points: np.ndarray) -> list[np.ndarray]:
    return np.array_split(points, len(points) // _BLOCK_ROWS + 1)


def _excess_distances(
    codebooks: Sequence[np.ndarray], vectors: np.ndarray
) -> list[np.ndarray]:
    """Return, for each half, the squared distance to each codeword minus that to the nearest."""
    distances = map(_distances, np.hsplit(vectors, 2), codebooks)
    return [half - half.min(axis=1, keepdims=True) for half in distances]


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which is constant across centres."""
    return np.square(centres).sum(axis=1) - 2 * points @ centres.T


def _k_means(
    points: np.ndarray, max_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    # k-means++ seeding gives a tight cluster a single codeword, regardless of its size.
    seeds = []
    min_distances = np.full(len(points), 4.0)
    while len(seeds) < max_clusters and min_distances.sum() > 1e-12:
        seeds.append(
            points[rng.choice(len(points), p=min_distances / min_distances.sum())]
        )
        min_distances = np.minimum(
            min_distances, np.square(points - seeds[-1]).sum(axis=1)
        )
    centres = np.array(seeds)
    blocks = _blocks(points)
    for _ in range(_LLOYD_STEPS):
        nearest = np.concatenate(
            [_distances(block, centres).argmin(axis=1) for block in blocks]
        )
        sums = np.zeros_like(centres)
        counts = np.bincount(nearest, minlength=len(centres))
        np.add.at(sums, nearest, points)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres
