"""Per-task step of the Jaccard join: a trie-based similarity join over a bounded tile of sets.

Sets with a common token prefix share a path, so a probe's overlap with that prefix is computed
only once. All probes traverse the trie as a batch, and a probe is pruned from a subtree as soon as
too few tokens remain on either side for its overlap to meet the threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np


@dataclass
class _Node:
    """A node in a path-compressed trie, with the token sequence on its incoming edge."""

    edge: np.ndarray
    # Pruning bounds for the sets in this subtree: maximum suffix length and minimum set size.
    longest_rest: int
    smallest: int
    ending: list[int] = field(default_factory=list)
    children: dict[int, "_Node"] = field(default_factory=dict)


class SetTile:
    """A tile of sets with dense token ids, using the same token order for all sets.

    Set `set_ids[i]` contains token `tokens[i]`; the pairs are sorted by set id, then token. `sizes`
    holds the full set sizes, so tokens unique to one set may be omitted.
    """

    def __init__(self, set_ids: np.ndarray, tokens: np.ndarray, sizes: np.ndarray):
        self._tokens, self._sizes = tokens, sizes
        self._span = int(tokens.max(initial=0)) + 1
        self._places = set_ids * self._span + tokens
        self._bounds = np.searchsorted(set_ids, np.arange(len(sizes) + 1))
        self._bits = build_bit_matrix(set_ids, tokens, len(sizes))

    def similar(
        self, indexed_ids: np.ndarray, probe_ids: np.ndarray, threshold_percent: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield indexed set ids with the probes whose Jaccard similarity meets the threshold."""

        def meets_threshold(
            overlap: np.ndarray, active_ids: np.ndarray, size: int
        ) -> np.ndarray:
            return overlap * (100 + threshold_percent) >= threshold_percent * (
                self._sizes[active_ids] + size
            )

        initial_overlap = np.zeros(len(probe_ids), np.int64)
        stack = [
            (node, probe_ids, initial_overlap)
            for node in self._build_trie(indexed_ids).values()
        ]
        while stack:
            node, active_ids, overlap = stack.pop()
            overlap = overlap + self._count_common(active_ids, node.edge)
            max_remaining = np.minimum(
                self._count_after(active_ids, node.edge[-1]), node.longest_rest
            )
            can_match = meets_threshold(
                overlap + max_remaining, active_ids, node.smallest
            )
            active_ids, overlap = active_ids[can_match], overlap[can_match]
            if len(active_ids):
                for set_id in node.ending:
                    yield set_id, active_ids[
                        meets_threshold(overlap, active_ids, self._sizes[set_id])
                    ]
                stack += [
                    (child, active_ids, overlap) for child in node.children.values()
                ]

    def _build_trie(self, set_ids: np.ndarray) -> dict[int, _Node]:
        roots: dict[int, _Node] = {}
        for set_id in set_ids:
            suffix = self._tokens[self._bounds[set_id] : self._bounds[set_id + 1]]
            size, children = self._sizes[set_id], roots
            while len(suffix):
                first_token = suffix[0]
                node = children.setdefault(first_token, _Node(suffix, 0, size))
                prefix_length = _common_prefix_length(node.edge, suffix)
                if prefix_length < len(node.edge):
                    node = children[first_token] = _split_node(node, prefix_length)
                suffix = suffix[prefix_length:]
                children = node.children
                node.longest_rest = max(node.longest_rest, len(suffix))
                node.smallest = min(node.smallest, size)
                if not len(suffix):
                    node.ending.append(set_id)
        return roots

    def _count_common(
        self, set_ids: np.ndarray, sorted_tokens: np.ndarray
    ) -> np.ndarray:
        """Count how many of `sorted_tokens` each set contains, comparing 64 bits at a time."""
        words, starts = np.unique(sorted_tokens >> 6, return_index=True)
        mask = np.bitwise_or.reduceat(_bit_mask(sorted_tokens), starts)
        return np.bitwise_count(self._bits[set_ids[:, None], words] & mask).sum(
            axis=1, dtype=np.int64
        )

    def _count_after(self, set_ids: np.ndarray, token: int) -> np.ndarray:
        suffix_starts = np.searchsorted(
            self._places, set_ids * self._span + token, side="right"
        )
        return self._bounds[set_ids + 1] - suffix_starts


def build_bit_matrix(
    rows: np.ndarray, columns: np.ndarray, num_rows: int
) -> np.ndarray:
    """Build a bit matrix packed into 64-bit words, with the given cells set."""
    bits = np.zeros((num_rows, int(columns.max(initial=0)) // 64 + 1), np.uint64)
    np.bitwise_or.at(bits, (rows, columns >> 6), _bit_mask(columns))
    return bits


def _bit_mask(positions: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (positions & 63).astype(np.uint64)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return int(mismatches[0]) if len(mismatches) else length


def _split_node(node: _Node, prefix_length: int) -> _Node:
    """Split the node's edge in place after `prefix_length` tokens and return its new parent."""
    prefix, node.edge = node.edge[:prefix_length], node.edge[prefix_length:]
    max_suffix_length = node.longest_rest + len(node.edge)
    return _Node(
        prefix, max_suffix_length, node.smallest, children={node.edge[0]: node}
    )
