"""Upper bounds on user-item scores per index cell, computed one batch of users or items at a time."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfwatch.functions.tiles import best_dot_products, best_matches, matrix

# Limits on how many score bounds, and how many users with their matches, are held in memory at once.
BOUNDS_PER_BATCH = 1 << 20
USERS_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class ConeIndex:
    """Index of item vectors in cone-shaped cells around a shared ``centre``, in whitened coordinates along ``axes``.

    Each cell is bounded by a maximum distance from the centre (``reaches``) and a minimum cosine similarity
    (``spreads``) to its unit vector (``directions``). Consecutive cells are grouped into ``regions``, numbered from 0.
    """

    centre: np.ndarray
    axes: np.ndarray
    directions: np.ndarray
    spreads: np.ndarray
    reaches: np.ndarray
    regions: np.ndarray

    def first_regions(self, users: np.ndarray) -> np.ndarray:
        """Return, for each user, the region of the cell whose axis endpoint scores highest."""
        endpoints = self.axes @ self.directions.T * self.reaches
        return np.concatenate(
            [
                self.regions[(batch @ endpoints).argmax(axis=1)]
                for batch in _iter_row_batches(users, len(self.regions))
            ]
        )

    def open_regions(
        self, users: np.ndarray, thresholds: np.ndarray
    ) -> list[np.ndarray]:
        """Return, for each user, the regions containing a cell whose score bound exceeds the user's threshold."""
        region_starts = np.unique(self.regions, return_index=True)[1]
        batches = zip(
            _iter_row_batches(users, len(self.regions)),
            _iter_row_batches(thresholds, len(self.regions)),
        )
        region_masks = (
            np.logical_or.reduceat(self.open_cells(*batch), region_starts, axis=1)
            for batch in batches
        )
        return [np.flatnonzero(row) for mask in region_masks for row in mask]

    def open_cells(
        self,
        users: np.ndarray,
        thresholds: np.ndarray,
        cells: np.ndarray | slice = slice(None),
    ) -> np.ndarray:
        """Return a user-by-cell mask of the ``cells`` whose score upper bound exceeds each user's threshold."""
        projected = users @ self.axes
        cos_angles = self.spreads[cells]
        dots = projected @ self.directions[cells].T
        norms = np.linalg.norm(projected, axis=1, keepdims=True)
        boundary_scores = dots * cos_angles + np.sqrt(
            np.maximum(norms**2 - dots**2, 0) * (1 - cos_angles**2)
        )
        upper_bounds = self.reaches[cells] * np.where(
            dots >= norms * cos_angles, norms, np.maximum(boundary_scores, 0)
        )
        return upper_bounds > (thresholds - users @ self.centre)[:, None]

    def best_in_regions(
        self, probes: pa.Table, targets: pa.Table, k: int, rank: int, slack: float
    ) -> pa.Table:
        """Return each probe's top ``k`` matches in a tile that spans several regions.

        If there is no ``floor`` column, the score threshold is derived from the probe's ``first`` region.
        """
        target_regions = self.regions[targets["cell"].to_numpy()]
        targets_by_region = {
            region: targets.filter(target_regions == region)
            for region in np.unique(target_regions)
        }
        top_matches = [empty_result := best_dot_products(probes[:0], targets, k, rank)]
        for start in range(0, len(probes), USERS_PER_BATCH):
            batch = probes[start : start + USERS_PER_BATCH].combine_chunks()
            candidates = [empty_result]
            first_region = batch["first"].to_numpy()
            if "floor" not in batch.column_names:
                thresholds = np.full(len(batch), -np.inf)
                for region in np.intersect1d(first_region, target_regions):
                    row_indices = np.flatnonzero(first_region == region)
                    candidates.append(
                        best_dot_products(
                            batch.take(row_indices), targets_by_region[region], k, rank
                        )
                    )
                    has_k_matches = (
                        pc.list_value_length(candidates[-1]["matches"]).to_numpy() == k
                    )
                    scores = (
                        candidates[-1]["matches"]
                        .combine_chunks()
                        .filter(has_k_matches)
                        .flatten()
                        .field("score")
                    )
                    thresholds[row_indices[has_k_matches]] = (
                        scores.to_numpy()[k - 1 :: k] + slack
                    )
                batch = batch.append_column("floor", pa.array(thresholds))
            for region, items in targets_by_region.items():
                if (first_region != region).any():
                    candidates.append(
                        self.best_in_open_cells(
                            batch.filter(first_region != region), items, k, rank
                        )
                    )
            top_matches.append(best_matches(candidates, k))
        return pa.concat_tables(top_matches).combine_chunks()

    def best_in_open_cells(
        self, probes: pa.Table, targets: pa.Table, k: int, rank: int
    ) -> pa.Table:
        """Run ``best_dot_products`` per ``cell`` of a tile, skipping probes whose ``floor`` the cell cannot exceed."""
        cells = np.unique(targets["cell"])
        is_candidate = self.open_cells(
            matrix(probes["vector"], rank), probes["floor"].to_numpy(), cells
        )
        results = [best_dot_products(probes[:0], targets, k, rank)]
        for cell, probe_mask in zip(cells, is_candidate.T):
            items = targets.filter(pc.equal(targets["cell"], cell))
            results.append(best_dot_products(probes.filter(probe_mask), items, k, rank))
        matches = pa.concat_tables(results)
        return matches.filter(
            pc.greater(pc.list_value_length(matches["matches"]), 0)
        ).combine_chunks()


def find_nearest_centroids(
    unit_vectors: np.ndarray,
    shells: np.ndarray,
    centroids: np.ndarray,
    centroid_shells: np.ndarray,
) -> np.ndarray:
    """Return, for each unit vector, the index of the nearest centroid in the same shell by cosine similarity."""
    nearest = np.zeros(len(unit_vectors), np.int32)
    for shell in np.unique(shells):
        candidates = np.flatnonzero(centroid_shells == shell)
        for row_indices in _iter_row_batches(
            np.flatnonzero(shells == shell), len(candidates)
        ):
            nearest[row_indices] = candidates[
                (unit_vectors[row_indices] @ centroids[candidates].T).argmax(axis=1)
            ]
    return nearest


def _iter_row_batches(rows: np.ndarray, n_columns: int) -> Iterator[np.ndarray]:
    batch_size = max(1, BOUNDS_PER_BATCH // max(1, n_columns))
    return (
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    )
