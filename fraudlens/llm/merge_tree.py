"""Apply byte-pair merges using a segment tree over the ranks of adjacent pairs.

Each leaf packs a pair's (rank, position), and each internal node stores the minimum of its
children, so the root identifies the leftmost pair with the lowest rank. A merge updates three
leaves and their paths to the root. Pieces of similar length are merged in vectorised batches, with
one tree per piece.
"""

import numpy as np
import pandas as pd
import pyarrow as pa

from fraudlens.llm import arrays

_REMOVED = -1
_LEAF_BATCH_SIZE = 2**16


class MergeRules:
    """Ranked merge rules: row r of `rules` is the (left id, right id, merged id) with rank r."""

    def __init__(self, rules: np.ndarray):
        self._pairs = pd.Index(self._pair_keys(rules[:, 0], rules[:, 1]))
        self._results = rules[:, 2].copy()

    @staticmethod
    def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left << 32 | right).view(np.uint64) * arrays.GOLDEN_GAMMA

    def apply(self, offsets: np.ndarray, symbols: np.ndarray) -> pa.ListArray:
        """Merge the symbols between successive `offsets` until no rule applies."""
        symbols = symbols.astype(np.int32)
        lengths = np.diff(offsets)
        depths = np.frexp(lengths)[1]
        for depth in np.unique(depths[lengths > 1]).tolist():
            bucket = np.flatnonzero(depths == depth)
            batch_size = max(_LEAF_BATCH_SIZE >> depth, 1)
            for pieces in np.split(bucket, range(batch_size, len(bucket), batch_size)):
                positions = arrays.concat_ranges(offsets[pieces], lengths[pieces])
                slots = arrays.concat_ranges(
                    np.arange(len(pieces)) << depth, lengths[pieces]
                )
                padded = np.full(len(pieces) << depth, _REMOVED)
                padded[slots] = symbols[positions]
                self._merge_in_step(padded, depth)
                symbols[positions] = padded[slots]
        keep_mask = symbols != _REMOVED
        return arrays.list_array(
            arrays.lengths_to_offsets(keep_mask)[offsets], symbols[keep_mask]
        )

    def _leaves(
        self, slots: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the leaf values for the pairs at `slots`. Pairs without a rule rank last."""
        ranks = self._pairs.get_indexer(self._pair_keys(left, right))
        return np.where(ranks < 0, len(self._results), ranks) << 32 | slots

    def _merge_in_step(self, symbols: np.ndarray, depth: int) -> None:
        """Merge a batch in place. Each piece has 2 ** depth slots; at least the last is padding."""
        width = 1 << depth
        no_merge = len(self._results) << 32
        slots = np.arange(len(symbols))
        prev_slot = np.roll(slots, 1)
        next_slot = np.roll(slots, -1)
        prev_slot[::width] = slots[width - 1 :: width]

        # All trees share one array in level order, so node n has children 2n and 2n + 1.
        first_leaf = len(symbols)
        first_root = len(symbols) >> depth
        nodes = np.full(2 * first_leaf, no_merge)
        leaves = nodes[first_leaf:]
        pair_slots = np.flatnonzero(symbols[1:] != _REMOVED)
        leaves[pair_slots] = self._leaves(
            pair_slots, symbols[pair_slots], symbols[pair_slots + 1]
        )
        for size in first_leaf >> np.arange(1, depth + 1):
            children = nodes[2 * size : 4 * size]
            nodes[size : 2 * size] = np.minimum(children[0::2], children[1::2])

        def update(pos: np.ndarray, min_value: np.ndarray | int) -> None:
            node = first_leaf + pos
            nodes[node] = min_value
            for _ in range(depth):
                min_value = np.minimum(min_value, nodes[node ^ 1])
                node >>= 1
                nodes[node] = min_value

        roots = nodes[first_root : 2 * first_root]
        while len(best := roots[roots < no_merge]):
            pos = best & 0xFFFFFFFF
            left, removed = prev_slot[pos], next_slot[pos]
            right = next_slot[removed]
            symbols[pos], symbols[removed] = self._results[best >> 32], _REMOVED
            next_slot[pos], prev_slot[right] = right, pos
            changed = np.concatenate([left, pos])
            new_leaves = self._leaves(
                changed, symbols[changed], symbols[next_slot[changed]]
            )
            update(removed, no_merge)
            update(left, new_leaves[: len(pos)])
            update(pos, new_leaves[len(pos) :])
