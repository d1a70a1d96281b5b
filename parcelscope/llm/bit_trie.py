"""Self-join of sorted bit strings by a joint walk over their binary trie."""

from __future__ import annotations

import numpy as np

FRONTIER = 1 << 19


def linked_groups(values: np.ndarray, starts: np.ndarray, first_bit: int, budget: int) -> np.ndarray:
    """The smallest index that each value is linked to, directly or by others.

    ``values`` are 64-bit unsigned numbers, sorted within the buckets that
    begin at ``starts``; the values of a bucket agree before ``first_bit``.
    Two values of a bucket are linked if they differ in ``budget`` bits at
    most.  A trie node is a range of a sorted bucket.  Pairs of nodes descend
    together and carry the number of bits that already differ; a pair is
    dropped once that exceeds the budget, or once both of its nodes lie in
    one known group, so a dense group costs about its size, not its square.
    """
    n = len(values)
    groups = np.arange(n)
    ends = np.append(starts[1:], n)
    many = ends - starts > 1
    root = np.stack([starts[many], ends[many], starts[many], ends[many], np.zeros(many.sum(), np.int64)])
    stack = [(first_bit, root)]
    while stack:
        bit, pairs = stack.pop()
        pairs = _unsettled(pairs, groups)
        single = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a, b = pairs[0, single], pairs[2, single]
        near = np.bitwise_count(values[a] ^ values[b]) <= budget
        groups = _merged(groups, a[near], b[near])
        pairs = pairs[:, ~single]
        if pairs.shape[1] > FRONTIER:
            pairs = pairs[:, np.argsort(-pairs[4], kind="stable")]
            half = pairs.shape[1] // 2
            stack += [(bit, pairs[:, :half]), (bit, pairs[:, half:])]
        elif pairs.shape[1] and bit < 64:
            stack.append((bit + 1, _children(values, pairs, bit, budget)))
        elif pairs.shape[1]:
            groups = _merged(groups, pairs[0], pairs[2])
    return groups


def _children(values: np.ndarray, pairs: np.ndarray, bit: int, budget: int) -> np.ndarray:
    a_from, a_to, b_from, b_to, errors = pairs
    ones = np.concatenate([[0], np.cumsum((values >> np.uint64(63 - bit)) & np.uint64(1), dtype=np.int64)])
    a_mid, b_mid = a_to - (ones[a_to] - ones[a_from]), b_to - (ones[b_to] - ones[b_from])
    other = a_from != b_from
    out = np.concatenate([
        np.stack([a_from, a_mid, b_from, b_mid, errors]),
        np.stack([a_mid, a_to, b_mid, b_to, errors]),
        np.stack([a_from, a_mid, b_mid, b_to, errors + 1]),
        np.stack([a_mid, a_to, b_from, b_mid, errors + 1])[:, other],
    ], axis=1)
    return out[:, (out[0] < out[1]) & (out[2] < out[3]) & (out[4] <= budget)]


def _unsettled(pairs: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Without the pairs whose values all lie in one group."""
    changes = np.concatenate([[0], np.cumsum(groups[1:] != groups[:-1])])
    a_from, a_to, b_from, b_to, _ = pairs
    settled = (changes[a_from] == changes[a_to - 1]) & (changes[b_from] == changes[b_to - 1])
    return pairs[:, ~(settled & (groups[a_from] == groups[b_from]))]


def _merged(groups: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Groups after the links between ``a`` and ``b``; a group is named by its smallest index."""
    a, b = groups[a], groups[b]
    while (apart := a != b).any():
        a, b = a[apart], b[apart]
        low = np.arange(len(groups))
        np.minimum.at(low, np.maximum(a, b), np.minimum(a, b))
        while (low != (further := low[low])).any():
            low = further
        groups, a, b = low[groups], low[a], low[b]
    return groups
