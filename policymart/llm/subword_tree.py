"""Per-class Huffman trees for hierarchical softmax over subwords.

Predicting a subword within its class is factored into a few binary decisions (Morin and Bengio,
"Hierarchical Probabilistic Neural Network Language Model", 2005). Common subwords have short paths.
"""

import heapq
from typing import NamedTuple

import numpy as np


class TreePaths(NamedTuple):
    """The branches on the paths to a batch of targets, grouped by level from leaf to root.

    ``order`` lists the target positions by descending path length, and level ``i`` has a branch for
    the first ``level_sizes[i]`` of them. The other arrays have one entry per branch.
    """

    order: np.ndarray
    level_sizes: np.ndarray
    positions: np.ndarray
    forks: np.ndarray
    signs: np.ndarray
    log_odds: np.ndarray


class SubwordTree(NamedTuple):
    """One Huffman tree per class. Leaves (subwords) are indexed first, then internal nodes.

    Each node stores its parent, its branch sign (+1 for left, -1 for right), and its prior log odds
    against its sibling. A root has depth 0.
    """

    parents: np.ndarray
    signs: np.ndarray
    log_odds: np.ndarray
    depths: np.ndarray

    @classmethod
    def of(cls, class_ids: np.ndarray, log10_probs: np.ndarray) -> "SubwordTree":
        """Build the trees from each subword's class and log10 probability within that class."""
        probs = (10.0 ** log10_probs.astype(np.float64)).tolist()
        pairs = []
        for class_id in np.unique(class_ids):
            heap = sorted(
                (probs[n], n) for n in np.flatnonzero(class_ids == class_id).tolist()
            )
            while len(heap) > 1:
                (_, left), (_, right) = heapq.heappop(heap), heapq.heappop(heap)
                pairs.append((left, right))
                probs.append(probs[left] + probs[right])
                heapq.heappush(heap, (probs[-1], len(probs) - 1))
        internal_nodes = range(len(class_ids), len(probs))
        depths = [0] * len(probs)
        for parent, (left, right) in zip(reversed(internal_nodes), reversed(pairs)):
            depths[left] = depths[right] = depths[parent] + 1
        children = np.array(pairs, np.intp).reshape(-1, 2)
        log_probs = np.log(probs)
        parents = np.zeros(len(probs), np.int32)
        signs, log_odds = np.zeros((2, len(probs)), np.float32)
        parents[children], signs[children] = np.array(internal_nodes)[:, None], (1, -1)
        log_odds[children] = log_probs[children] - log_probs[children[:, ::-1]]
        return cls(parents, signs, log_odds, np.array(depths, np.int16))

    def paths(self, targets: np.ndarray, mask: np.ndarray) -> TreePaths:
        """Return paths to the targets selected by ``mask``. Positions index the flattened array."""
        depths = (self.depths.take(targets) * mask).reshape(-1)
        order = np.argsort(-depths, kind="stable")
        level_sizes = len(depths) - np.cumsum(np.bincount(depths))
        levels = [targets.reshape(-1).take(order[: level_sizes[0]])]
        for size in level_sizes[1:]:
            levels.append(self.parents.take(levels[-1][:size]))
        nodes = np.concatenate(levels, dtype=np.intp)
        positions = np.concatenate([order[:size] for size in level_sizes])
        branches = (
            values.take(nodes) for values in (self.parents, self.signs, self.log_odds)
        )
        return TreePaths(order, level_sizes, positions, *branches)
