"""An R-tree over count vectors, for set similarity search within a single task.

A set's count vector is built by hashing its tokens into buckets and counting the tokens in each.
The overlap of two sets is at most the sum of the element-wise minima of their vectors, so a
bounding box's upper corner gives an upper bound on the overlap with any set inside the box.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from ridemill.llm.arrays import sizes_to_offsets, parent_indices, concat_ranges

FAN_OUT = 16

_MIN_GROUPS = 16


def is_similar(
    overlap: np.ndarray, size_sum: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check exactly whether sets with this overlap and total size meet the Jaccard threshold."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


class _Level(NamedTuple):
    """One tree level: each bounding box's upper corner and its minimum and maximum set size."""

    corners: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray


def _bulk_load_order(
    points: np.ndarray, sizes: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Order ``indices`` for bulk loading by recursively splitting along the widest dimension."""
    if len(indices) <= FAN_OUT:
        return indices
    spread = np.ptp(points[indices], axis=0)
    sort_key = (
        sizes if np.ptp(sizes[indices]) > spread.max() else points[:, spread.argmax()]
    )
    indices = indices[np.argsort(sort_key[indices], kind="stable")]
    split_at = 1 << ((len(indices) - 1).bit_length() - 1)
    return np.concatenate(
        [
            _bulk_load_order(points, sizes, part)
            for part in np.split(indices, [split_at])
        ]
    )


class CountTree:
    """A bulk-loaded R-tree over sets, given as a ragged array of token hashes.

    Sets must be non-empty. ``sizes`` may include tokens that were omitted because they occur in no
    other set. The number of buckets is roughly the average set size, so the count vectors use no
    more memory than the sets themselves.
    """

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray, sizes: np.ndarray):
        self._tokens = tokens
        self._bounds = offsets
        self._sizes = sizes
        n_buckets = max(len(tokens) // len(sizes), _MIN_GROUPS)
        cells = parent_indices(offsets) * n_buckets + (
            tokens % np.uint64(n_buckets)
        ).view(np.int64)
        counts = np.bincount(cells, minlength=len(sizes) * n_buckets)
        self._points = counts.astype(np.min_scalar_type(counts.max())).reshape(
            -1, n_buckets
        )

        self._order = order = _bulk_load_order(
            self._points, sizes, np.arange(len(sizes))
        )
        self._levels = [_Level(self._points[order], sizes[order], sizes[order])]
        while len((child_level := self._levels[-1]).corners) > FAN_OUT:
            starts = np.arange(0, len(child_level.corners), FAN_OUT)
            reductions = zip((np.maximum, np.minimum, np.maximum), child_level)
            self._levels.append(
                _Level(*(op.reduceat(values, starts) for op, values in reductions))
            )

    def candidates(
        self, probe: int, mask: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return the sets in ``mask`` not pruned by the upper bound on similarity to ``probe``."""
        point = self._points[probe]
        size = self._sizes[probe]
        leaves = np.flatnonzero(mask[self._order])
        for height, level in reversed(list(enumerate(self._levels))):
            leaf_to_box = leaves // FAN_OUT**height
            is_candidate = np.zeros(len(level.corners), bool)
            is_candidate[leaf_to_box] = True
            boxes = np.flatnonzero(is_candidate)
            overlap = np.minimum(level.corners[boxes], point).sum(
                axis=1, dtype=np.int64
            )
            overlap = np.minimum(overlap, level.largest[boxes])
            other_size = np.maximum(level.smallest[boxes], overlap)
            is_candidate[boxes] = is_similar(overlap, size + other_size, threshold)
            leaves = leaves[is_candidate[leaf_to_box]]
        return self._order[leaves]

    def similar(
        self, probe: int, mask: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Verify ``candidates`` by comparing tokens; return the matches and their similarities."""
        candidates = self.candidates(probe, mask, threshold)
        if not len(candidates):
            return candidates, np.empty(0)
        probe_tokens = np.sort(
            self._tokens[self._bounds[probe] : self._bounds[probe + 1]]
        )
        lengths = self._bounds[candidates + 1] - self._bounds[candidates]
        other_tokens = self._tokens[concat_ranges(self._bounds[candidates], lengths)]
        is_shared = (
            probe_tokens.take(np.searchsorted(probe_tokens, other_tokens), mode="clip")
            == other_tokens
        )
        overlap = np.add.reduceat(
            is_shared, sizes_to_offsets(lengths)[:-1], dtype=np.int64
        )
        size_sum = self._sizes[probe] + self._sizes[candidates]
        is_match = is_similar(overlap, size_sum, threshold)
        return candidates[is_match], (overlap / (size_sum - overlap))[is_match]
