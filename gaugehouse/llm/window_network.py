"""A small network that predicts a masked word class from its left and right context.

The context embeddings are concatenated and passed through one tanh layer. The output is a hierarchical
softmax (Morin and Bengio, 2005) over a Huffman tree: a class's probability is the product of the branch
probabilities on its path, so it is exactly normalised at a cost of about ten logistic units per word.
"""

import heapq
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from gaugehouse.llm.batches import lengths_to_offsets, concat_ranges

CONTEXT_RADIUS = 2
EMBEDDING_DIM = 16


@dataclass(frozen=True)
class WindowNetwork:
    """The network architecture. Weights are passed as one flat vector so they can be averaged across tasks.

    Tree nodes are numbered with the leaves (classes) first, then the internal nodes. For each non-root
    node, ``above`` holds its parent's index among the internal nodes and ``sides`` holds its branch sign.
    ``priors`` are the count-based log-odds of the internal nodes, which is what untrained weights predict.
    Input IDs cover the classes, the padding ID ``edge``, and ``spare`` extra IDs that are never predicted.
    """

    above: np.ndarray
    sides: np.ndarray
    priors: np.ndarray
    spare: int

    @classmethod
    def for_counts(cls, counts: np.ndarray, spare: int = 0) -> "WindowNetwork":
        """Build the network from class counts, each of which must be at least 1."""
        n_classes = len(counts)
        parents = np.full(2 * n_classes - 1, -1, np.int32)
        signs = np.ones(2 * n_classes - 1, np.int8)
        odds = []
        heap = sorted((count, leaf) for leaf, count in enumerate(counts.tolist()))
        for parent in range(n_classes - 1):
            (left_count, left), (right_count, right) = heapq.heappop(
                heap
            ), heapq.heappop(heap)
            parents[left], parents[right], signs[left] = parent, parent, -1
            odds.append(right_count / left_count)
            heapq.heappush(heap, (left_count + right_count, n_classes + parent))
        return cls(parents, signs, np.log(odds).astype(np.float32), spare)

    @cached_property
    def _paths(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The offsets, internal nodes and branch signs (1 or -1) of the leaf-to-root paths.

        These arrays are large, so each task computes them locally.
        """
        leaves = nodes = np.arange(self.edge, dtype=np.int32)
        levels, lengths = [], np.zeros(self.edge, np.intp)
        while len(nodes):
            has_parent = self.above[nodes] >= 0
            levels.append((leaves[has_parent], nodes[has_parent]))
            leaves = leaves[has_parent]
            nodes = self.edge + self.above[nodes[has_parent]]
            lengths[leaves] = len(levels)
        offsets = lengths_to_offsets(lengths)
        paths = np.empty(lengths.sum(), np.int32)
        for height, (leaves, nodes) in enumerate(levels):
            paths[offsets[leaves] + height] = nodes
        return offsets, self.above[paths], self.sides[paths]

    @property
    def edge(self) -> int:
        """The padding ID for context positions beyond either end of the text."""
        return len(self.priors) + 1

    def initial_weights(self) -> np.ndarray:
        weights = np.zeros(
            (
                self.edge
                + 1
                + self.spare
                + 2 * CONTEXT_RADIUS * EMBEDDING_DIM
                + len(self.priors)
            )
            * EMBEDDING_DIM,
            np.float32,
        )
        for layer in self._layers(weights)[:2]:
            layer[:] = np.random.default_rng(len(layer)).normal(0, 0.15, layer.shape)
        return weights

    def log_probabilities(
        self, weights: np.ndarray, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log of each target's probability, given its row of ``contexts``."""
        *_, rows, _, _, margins = self._forward(weights, contexts, targets)
        return np.bincount(
            rows,
            np.minimum(margins, 0) - np.log(1 + np.exp(-np.abs(margins))),
            len(targets),
        )

    def gradient(
        self, weights: np.ndarray, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the dense gradient of the targets' total log-likelihood."""
        gradient = np.zeros_like(weights).reshape(-1, EMBEDDING_DIM)
        indices, values = self.sparse_gradient(weights, contexts, targets)
        gradient[indices] = values
        return gradient.ravel()

    def sparse_gradient(
        self, weights: np.ndarray, contexts: np.ndarray, targets: np.ndarray
    ) -> tuple:
        """Return the gradient as unique weight row indices and ``EMBEDDING_DIM`` values per row."""
        embeddings, w_hidden, w_output = self._layers(weights)
        inputs, hidden, rows, signs, nodes, margins = self._forward(
            weights, contexts, targets
        )
        grad_logits = (signs * (0.5 - 0.5 * np.tanh(0.5 * margins)))[:, None]
        grad_hidden = _sum_rows_by_group(
            rows, grad_logits * w_output.take(nodes, axis=0), len(targets)
        ) * (1 - hidden**2)
        input_ids, input_groups = np.unique(contexts.ravel(), return_inverse=True)
        node_ids, node_groups = np.unique(nodes, return_inverse=True)
        grad_embeddings = _sum_rows_by_group(
            input_groups,
            (grad_hidden @ w_hidden.T).reshape(-1, EMBEDDING_DIM),
            len(input_ids),
        )
        grad_w_output = _sum_rows_by_group(
            node_groups, grad_logits * hidden.take(rows, axis=0), len(node_ids)
        )
        indices = [
            input_ids,
            len(embeddings) + np.arange(len(w_hidden)),
            len(embeddings) + len(w_hidden) + node_ids,
        ]
        return np.concatenate(indices), np.concatenate(
            [grad_embeddings, inputs.T @ grad_hidden, grad_w_output]
        )

    def _layers(self, weights: np.ndarray) -> list[np.ndarray]:
        n_inputs = self.edge + 1 + self.spare
        return np.split(
            weights.reshape(-1, EMBEDDING_DIM),
            [n_inputs, n_inputs + 2 * CONTEXT_RADIUS * EMBEDDING_DIM],
        )

    def _forward(
        self, weights: np.ndarray, contexts: np.ndarray, targets: np.ndarray
    ) -> tuple:
        embeddings, w_hidden, w_output = self._layers(weights)
        inputs = embeddings.take(contexts, axis=0).reshape(len(targets), len(w_hidden))
        hidden = np.tanh(inputs @ w_hidden)
        offsets, path_nodes, path_signs = self._paths
        lengths = offsets[targets + 1] - offsets[targets]
        rows = np.repeat(np.arange(len(targets)), lengths)
        path_indices = concat_ranges(offsets[targets], lengths)
        nodes = path_nodes[path_indices]
        signs = path_signs[path_indices]
        logits = np.einsum(
            "ij,ij->i", hidden.take(rows, axis=0), w_output.take(nodes, axis=0)
        )
        return inputs, hidden, rows, signs, nodes, signs * (logits + self.priors[nodes])


def _sum_rows_by_group(
    group_ids: np.ndarray, rows: np.ndarray, n_groups: int
) -> np.ndarray:
    totals = np.zeros(n_groups * EMBEDDING_DIM, rows.dtype)
    np.add.at(
        totals,
        (group_ids[:, None] * EMBEDDING_DIM + np.arange(EMBEDDING_DIM)).ravel(),
        rows.ravel(),
    )
    return totals.reshape(n_groups, EMBEDDING_DIM)
