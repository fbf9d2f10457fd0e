"""A binary trie over sorted 64-bit keys, for self-joins within a maximum Hamming distance."""

from collections.abc import Iterator

import numpy as np

_PAIRS_PER_STEP = 1 << 15
_ALL_BITS = np.uint64(2**64 - 1)


class Trie:
    """An array-backed compressed binary trie.

    A leaf is a single key or a run of consecutive keys. Each node stores masks of the bits that
    are 1 and the bits that are 0 in every key of its subtree, which include its path from the
    root. Leaves are numbered from 0 in key order.

    Args:
        keys: The first key of each leaf, distinct and ascending.
        ones, zeros: Masks of the bits that are 1 and 0, respectively, in all keys of each leaf.
    """

    def __init__(self, keys: np.ndarray, ones: np.ndarray, zeros: np.ndarray):
        self._leaves = n_leaves = len(keys)
        self._first = np.arange(2 * n_leaves - 1)
        self._last = np.arange(2 * n_leaves - 1)
        self._children = np.zeros((2, 2 * n_leaves - 1), np.int64)
        # Build level by level, splitting each range of leaves at its highest differing bit.
        # Internal nodes are numbered by the two adjacent leaves that they separate.
        levels = []
        first = np.array([0])
        last = np.array([n_leaves - 1])
        while len(first):
            is_internal = first < last
            low_bits = _fill_lower_bits(
                keys[first[is_internal]] ^ keys[last[is_internal]]
            ) >> np.uint64(1)
            split = np.searchsorted(keys, keys[last[is_internal]] & ~low_bits)
            nodes = first.copy()
            nodes[is_internal] = n_leaves + split - 1
            self._first[nodes], self._last[nodes] = first, last
            if levels:
                self._children[:, levels[-1]] = nodes.reshape(2, -1)
            levels.append(nodes[is_internal])
            first = np.append(first[is_internal], split)
            last = np.append(split - 1, last[is_internal])
        self._ones = np.resize(ones, 2 * n_leaves - 1)
        self._zeros = np.resize(zeros, 2 * n_leaves - 1)
        for nodes in reversed(levels):
            for bits in (self._ones, self._zeros):
                bits[nodes] = np.bitwise_and(*bits[self._children[:, nodes]])

    def close_pairs(
        self, exact_bits: int, max_distance: int, labels: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of leaf pairs that may hold keys within Hamming distance ``max_distance``.

        Pairs of nodes are traversed together, starting from the two children of each node. The
        bits known to differ accumulate with depth. A pair is pruned once their count exceeds
        ``max_distance`` or they include one of the leading ``exact_bits``.

        Args:
            labels: A cluster label per leaf, which the caller may update between batches. Node
                pairs whose leaves all have the same label are skipped, which avoids enumerating
                every pair in a dense cluster.
        """
        exact_mask = ~(_ALL_BITS >> np.uint64(exact_bits))
        span = self._last - self._first
        node_labels = self._sets_of_nodes(labels)
        stack = [self._children[:, self._leaves :]]
        while stack:
            pairs = stack.pop()
            while stack and pairs.shape[1] < _PAIRS_PER_STEP // 2:
                pairs = np.hstack([pairs, stack.pop()])
            if pairs.shape[1] > _PAIRS_PER_STEP:
                stack.append(pairs[:, _PAIRS_PER_STEP:])
            a, b = pairs[:, :_PAIRS_PER_STEP]
            diff_bits = self._ones[a] & self._zeros[b] | self._zeros[a] & self._ones[b]
            is_candidate = (np.bitwise_count(diff_bits) <= max_distance) & (
                diff_bits & exact_mask == 0
            )
            is_candidate &= node_labels[a] != node_labels[b]
            a, b = a[is_candidate], b[is_candidate]
            # Expand the larger node of each pair.
            swap = span[b] > span[a]
            a, b = np.where(swap, b, a), np.where(swap, a, b)
            is_leaf_pair = a < self._leaves
            if is_leaf_pair.any():
                yield a[is_leaf_pair], b[is_leaf_pair]
                node_labels = self._sets_of_nodes(labels)
            if not is_leaf_pair.all():
                children = self._children[:, a[~is_leaf_pair]].ravel()
                stack.append(np.stack([children, np.tile(b[~is_leaf_pair], 2)]))

    def _sets_of_nodes(self, labels: np.ndarray) -> np.ndarray:
        """Return the label shared by each node's leaves, or a unique sentinel if they differ."""
        run_ids = np.cumsum(np.diff(labels, prepend=labels[0]) != 0)
        is_uniform = run_ids[self._first] == run_ids[self._last]
        return np.where(is_uniform, labels[self._first], ~np.arange(len(is_uniform)))


def _fill_lower_bits(bits: np.ndarray) -> np.ndarray:
    """Set every bit below the highest set bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits | bits >> np.uint64(shift)
    return bits
