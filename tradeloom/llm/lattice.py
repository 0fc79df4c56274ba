"""Forward-backward over unigram segmentation lattices, vectorised across words and languages."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from tradeloom.llm.batches import get_utf8_buffers

_DEAD, _ROOT = 0, 1


class Lattice:
    """Forward-backward algorithm over a vocabulary of byte strings that includes every single byte.

    ``probabilities`` has one row per piece and one column per language. Words are sorted by length and processed
    together, one byte position at a time. Each forward sum is stored as a ratio to the previous one to avoid underflow.
    """

    def __init__(self, pieces: Sequence[bytes], probabilities: np.ndarray):
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        )
        node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes, _ROOT)}
        self._trie = np.zeros(
            (len(node_ids) + 1) * 256, np.min_scalar_type(len(node_ids))
        )
        for prefix in prefixes[1:]:
            self._trie[node_ids[prefix[:-1]] * 256 + prefix[-1]] = node_ids[prefix]
        self._piece_nodes = np.array([node_ids[piece] for piece in pieces])
        self._probabilities = np.zeros((len(node_ids) + 1, probabilities.shape[1]))
        self._probabilities[self._piece_nodes] = probabilities

    def log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return the log-likelihood of each word in each language, marginalised over all segmentations."""
        order, byte_columns = _transpose_word_bytes(words)
        log_probs = np.zeros((len(words), self._probabilities.shape[1]))
        for _, ratios in self._forward(byte_columns, self._probabilities):
            log_probs[: len(ratios)] += np.log(ratios)
        return log_probs[np.argsort(order)]

    def expected_counts(
        self, words: pa.Array, counts: np.ndarray, language: int
    ) -> np.ndarray:
        """Return the expected count of each piece in one language, given the word frequencies in ``counts``."""
        order, byte_columns = _transpose_word_bytes(words)
        probabilities = np.ascontiguousarray(self._probabilities[:, language])
        steps = list(self._forward(byte_columns, probabilities))
        # Per byte position, the expected number of occurrences of each word with a piece boundary after that byte.
        boundary_counts = [np.zeros(len(ratios)) for _, ratios in steps]
        visited = [np.zeros(0, np.int64)]
        weights = [np.zeros(0)]
        counts, n_longer = counts[order], 0
        for pos in reversed(range(len(steps))):
            suffix_nodes = steps[pos][0]
            n_active = len(boundary_counts[pos])
            boundary_counts[pos][n_longer:] = counts[n_longer:n_active]
            scale, n_longer = boundary_counts[pos], n_active
            for lag, nodes in enumerate(suffix_nodes):
                scale = scale / steps[pos - lag][1][:n_active]
                visited.append(nodes)
                weights.append(scale * probabilities[nodes])
                if lag < pos:
                    boundary_counts[pos - lag - 1][:n_active] += weights[-1]
        return np.bincount(
            np.concatenate(visited), np.concatenate(weights), len(probabilities)
        )[self._piece_nodes]

    def _forward(self, byte_columns: Iterator[np.ndarray], probabilities: np.ndarray):
        """Yield, per position, the trie nodes of the 1, 2, ... byte suffixes ending there and the forward ratios."""
        suffix_nodes: list[np.ndarray] = []
        prev_ratios: list[np.ndarray] = []
        for column in byte_columns:
            n_active = len(column)
            parent_nodes = [np.full(n_active, _ROOT), *suffix_nodes]
            suffix_nodes = [
                self._trie[nodes[:n_active] * 256 + column].astype(np.int64)
                for nodes in parent_nodes
            ]
            while (suffix_nodes[-1] == _DEAD).all():
                suffix_nodes.pop()
            ratios = probabilities.take(suffix_nodes[-1], axis=0)
            for lag in reversed(range(len(suffix_nodes) - 1)):
                ratios /= prev_ratios[lag][:n_active]
                ratios += probabilities.take(suffix_nodes[lag], axis=0)
            prev_ratios = [ratios, *prev_ratios[: len(suffix_nodes) - 1]]
            yield suffix_nodes, ratios


def _transpose_word_bytes(words: pa.Array) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Return the sort order by descending length and, per position, the byte of every word that is long enough."""
    data, offsets = get_utf8_buffers(words)
    order = np.argsort(-np.diff(offsets), kind="stable")
    starts = offsets[order]
    neg_lengths = -np.diff(offsets)[order]
    max_length = -neg_lengths[0] if len(words) else 0
    return order, (
        data[starts[: np.searchsorted(neg_lengths, -pos)] + pos]
        for pos in range(max_length)
    )
