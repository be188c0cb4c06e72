"""Naive reference implementation of connected components."""

import numpy as np


def reference_component_ids(adjacency: np.ndarray) -> list[int]:
    """Return the smallest reachable node index for each node of a symmetric adjacency matrix."""
    labels = np.arange(len(adjacency))
    while True:
        new_labels = np.minimum(
            labels, np.where(adjacency, labels, len(labels)).min(axis=1)
        )
        if np.array_equal(new_labels, labels):
            return labels.tolist()
        labels = new_labels
