"""Skip-chain conditional random field (CRF) inference and training by loopy belief propagation.

Chain factors connect adjacent tokens, and skip factors connect distant mentions of the same entity.
Arrays have shape (labels, tokens), so updates are vectorized across the batch.
"""

from typing import NamedTuple

import numpy as np

FREE = -1
NO_FEATURE = 0
SWEEPS = 4

_TRAINING_STEPS = 300
_LEARNING_RATE = 1.0
_PENALTY = 0.01


class FactorGraph(NamedTuple):
    """Factor graph over the tokens in a batch of texts.

    ``features`` has one row of feature IDs (or ``NO_FEATURE``) per template. ``chained`` marks
    tokens with a chain edge to the previous token. Skip edge i connects ``hubs[i]`` and
    ``leaves[i]``; a token appears in ``leaves`` at most once. ``clamped`` holds each token's
    observed label, or ``FREE`` if it is unobserved.
    """

    features: np.ndarray
    chained: np.ndarray
    hubs: np.ndarray
    leaves: np.ndarray
    clamped: np.ndarray


class Weights(NamedTuple):
    """Log potentials indexed by (label, feature), (label, next label) and (label, linked label)."""

    unary: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


class Beliefs(NamedTuple):
    """Token marginals, plus each edge's endpoint beliefs excluding that edge's own messages."""

    tokens: np.ndarray
    chain_ends: tuple[np.ndarray, np.ndarray]
    skip_ends: tuple[np.ndarray, np.ndarray]


def propagate_beliefs(
    graph: FactorGraph, weights: Weights, num_sweeps: int = SWEEPS
) -> Beliefs:
    """Run ``num_sweeps`` iterations of sum-product message passing over all edges in parallel.

    The iteration count is fixed so that a text's result is independent of the rest of its batch.
    """
    unary = np.exp(
        sum(weights.unary.take(feature_ids, axis=1) for feature_ids in graph.features)
    )
    observed = np.flatnonzero(graph.clamped != FREE)
    unary[:, observed] = np.eye(len(unary))[:, graph.clamped[observed]]
    chain = np.exp(weights.chain)
    skip = np.exp(weights.skip)
    hubs, edge_to_hub = np.unique(graph.hubs, return_inverse=True)
    chain_breaks = np.flatnonzero(~graph.chained[1:])

    forward = np.ones_like(unary)
    backward = np.ones_like(unary)
    unary_with_skip = unary.copy()
    for _ in range(num_sweeps):
        left_beliefs = (unary_with_skip * forward)[:, :-1]
        right_beliefs = (unary_with_skip * backward)[:, 1:]
        forward[:, 1:] = _normalize_columns(chain.T @ left_beliefs)
        backward[:, :-1] = _normalize_columns(chain @ right_beliefs)
        forward[:, chain_breaks + 1] = backward[:, chain_breaks] = 1

        leaf_beliefs, hub_beliefs = (
            _normalize_columns(
                unary[:, nodes] * forward[:, nodes] * backward[:, nodes].astype(float)
            )
            for nodes in (graph.leaves, graph.hubs)
        )
        log_messages = np.log(_normalize_columns(skip @ leaf_beliefs))
        hub_log_sums = np.array(
            [np.bincount(edge_to_hub, row, len(hubs)) for row in log_messages]
        )
        hub_beliefs = _normalize_columns(
            hub_beliefs * _stable_exp(hub_log_sums[:, edge_to_hub] - log_messages)
        )
        unary_with_skip[:, hubs] = unary[:, hubs] * _stable_exp(hub_log_sums)
        unary_with_skip[:, graph.leaves] = unary[:, graph.leaves] * _normalize_columns(
            skip.T @ hub_beliefs
        )
    marginals = _normalize_columns(unary_with_skip * forward * backward)
    return Beliefs(
        marginals, (left_beliefs, right_beliefs), (hub_beliefs, leaf_beliefs)
    )


def fit(
    graph: FactorGraph, labels: np.ndarray, label_count: int, feature_count: int
) -> Weights:
    """Maximize the L2-regularized log-likelihood of ``labels`` with AdaGrad from zero weights.

    The skip-edge agreement weight is shared across labels, so repetition alone favours no label.
    """
    shapes = [
        (label_count, feature_count),
        (label_count, label_count),
        (label_count, label_count),
    ]
    weights = Weights(*(np.zeros(shape, np.float32) for shape in shapes))
    accumulators = [np.full(shape, 1e-8) for shape in shapes]
    one_hot = np.eye(label_count)[:, labels]
    chain_edges = np.flatnonzero(graph.chained[1:])
    for _ in range(_TRAINING_STEPS):
        beliefs = propagate_beliefs(graph, weights)
        unary_grad = np.zeros(shapes[0])
        for feature_ids in graph.features:
            np.add.at(unary_grad.T, feature_ids, (one_hot - beliefs.tokens).T)
        unary_grad[:, NO_FEATURE] = 0
        chain_grad = one_hot[:, chain_edges] @ one_hot[:, chain_edges + 1].T
        chain_grad -= _expected_pair_counts(
            *(end[:, chain_edges] for end in beliefs.chain_ends), weights.chain
        )
        skip_grad = one_hot[:, graph.hubs] @ one_hot[:, graph.leaves].T
        skip_grad -= _expected_pair_counts(*beliefs.skip_ends, weights.skip)
        agreement_grad = np.trace(skip_grad) * np.eye(label_count)
        for param, accumulator, grad in zip(
            weights, accumulators, (unary_grad, chain_grad, agreement_grad)
        ):
            grad -= _PENALTY * param
            accumulator += grad**2
            param += _LEARNING_RATE * grad / np.sqrt(accumulator)
    return weights


def _expected_pair_counts(
    left_beliefs: np.ndarray, right_beliefs: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the expected count of each label pair, summed over edges."""
    potentials = np.exp(weights.astype(float))
    normalizers = (left_beliefs * (potentials @ right_beliefs)).sum(axis=0)
    return potentials * ((left_beliefs / normalizers) @ right_beliefs.T)


def _normalize_columns(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=0)


def _stable_exp(log_values: np.ndarray) -> np.ndarray:
    """Exponentiate after subtracting each column's maximum, clipping to prevent underflow."""
    return np.exp(np.maximum(log_values - log_values.max(axis=0), -30))
