"""A trie over a list of words, stored as flat arrays with nodes in depth-first order.

Each word adds one node per character after its common prefix with the previous word. A node's ancestor at a
given depth is therefore the last node of that depth at or before it, so no pointers need to be stored.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matinee.llm.characters import shift_array

CODE_POINT_ENCODING = "utf-32-le"


class WordTrie:
    """A trie stored as per-node ``depths`` and ``codes``, rooted at node 0. Sorted input gives one node per prefix."""

    def __init__(self, words: pa.StringArray):
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "")[
            0
        ].as_py()
        codes = np.frombuffer(joined.encode(CODE_POINT_ENCODING), "<u4")
        ends = np.cumsum(lengths)
        positions = np.arange(len(codes))
        starts = np.repeat(ends - lengths, lengths)
        depths = positions - starts + 1
        prev_lengths = np.repeat(shift_array(lengths), lengths)
        is_mismatch = (depths > prev_lengths) | (
            codes != codes[positions - prev_lengths]
        )
        node_positions = np.flatnonzero(
            np.maximum.accumulate(np.where(is_mismatch, positions, -1)) >= starts
        )

        self.codes = np.insert(codes[node_positions], 0, 0)
        self.depths = np.insert(depths[node_positions], 0, 0)
        self._by_depth = np.sort(
            self.depths * len(self.depths) + np.arange(len(self.depths))
        )
        self._word_ends = self._ancestors(
            np.searchsorted(node_positions, ends), lengths
        )

    def nodes(self) -> zip:
        """Return the depth and character of every node except the root, in depth-first order."""
        return zip(
            self.depths[1:].tolist(),
            self.codes[1:].tobytes().decode(CODE_POINT_ENCODING),
        )

    def trace_back(self, step_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backtrack the path to each word, given the length of the step that leads to each node.

        Returns the concatenated nodes of all paths, excluding the root, and the offsets that delimit each word's path.
        """
        predecessors = self._ancestors(
            np.arange(len(self.depths)), np.maximum(self.depths - step_lengths, 0)
        )
        words = np.arange(len(self._word_ends))
        nodes = self._word_ends
        steps = []
        n_steps = np.zeros(len(words), np.int64)
        while len(words := words[nodes > 0]):
            nodes = nodes[nodes > 0]
            steps.append((words, nodes))
            n_steps[words], nodes = len(steps), predecessors[nodes]
        ends = np.cumsum(n_steps)
        paths = np.empty(n_steps.sum(), np.int64)
        for steps_back, (words, nodes) in enumerate(steps, 1):
            paths[ends[words] - steps_back] = nodes
        return paths, np.insert(ends, 0, 0)

    def _ancestors(self, nodes: np.ndarray, depths: np.ndarray) -> np.ndarray:
        depth_offset = depths * len(self.depths)
        return (
            self._by_depth[
                np.searchsorted(self._by_depth, depth_offset + nodes, "right") - 1
            ]
            - depth_offset
        )
