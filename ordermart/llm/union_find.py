"""Union-find for computing connected components of small graphs within a single task."""

import numpy as np


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union ``left[i]`` and ``right[i]`` in place. ``roots`` maps each node to the smallest node in its component."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots[roots], roots):
            roots[:] = roots[roots]
