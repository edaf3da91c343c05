"""Forward and backward passes of the attention ranker (Zhou et al. 2018) on one batch.

Each forward function returns its output and a backward function that maps the output gradient to
the input gradients. A layer is a weight matrix whose last row is the bias. Histories are ragged,
so there is no padding to mask.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

from nextshelf.functions import arrow
from nextshelf.functions.draws import RowRandomGenerator

Draws = RowRandomGenerator | np.random.Generator

# Number of MLP input vectors per attention kind: h, h - c, c, h * c and, for raw attention, h + c.
ATTENTION_INPUTS = {"raw": 5, "softmax": 4}


def _linear(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    # Compute row by row so equal inputs give identical outputs; matmul sums its last rows in a different order.
    return np.vecdot(inputs[:, None, :], np.ascontiguousarray(weights.T))


def _affine(inputs: np.ndarray, layer: np.ndarray) -> np.ndarray:
    return _linear(inputs, layer[:-1]) + layer[-1]


def mlp_forward(
    layers: Sequence[np.ndarray],
    inputs: np.ndarray,
    dropout: float = 0.0,
    rng: Draws | None = None,
) -> tuple[np.ndarray, Callable]:
    """Compute one output per row, applying ReLU and dropout after every layer but the last."""
    activations, masks = [inputs], []
    for layer in layers[:-1]:
        preact = _affine(activations[-1], layer)
        masks.append(
            (preact > 0) * (rng.random(preact.shape) >= dropout) / (1 - dropout)
            if dropout
            else preact > 0
        )
        activations.append(preact * masks[-1])

    def backward(grad: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        grad, grad_layers = grad[:, None], []
        for layer, activation, mask in zip(
            layers[::-1], activations[::-1], [1.0, *masks[::-1]]
        ):
            grad = grad * mask
            grad_layers.insert(0, np.vstack([activation.T @ grad, grad.sum(axis=0)]))
            grad = grad @ layer[:-1].T
        return grad, grad_layers

    return _affine(activations[-1], layers[-1])[:, 0], backward


def log_softmax(
    scores: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    group_max = np.full(num_groups, -np.inf)
    np.maximum.at(group_max, group_ids, scores)
    shifted = scores - group_max[group_ids]
    return shifted - np.log(
        np.bincount(group_ids, np.exp(shifted), num_groups)[group_ids]
    )


def attend(
    layers: Sequence[np.ndarray],
    kind: str,
    history: np.ndarray,
    group_ids: np.ndarray,
    candidates: np.ndarray,
) -> tuple[np.ndarray, Callable]:
    """Compute the attention-weighted sum of each candidate's history vectors, or zeros for an empty history.

    'raw' weights are the unnormalised MLP outputs, so a longer history can produce a larger
    result. 'softmax' weights sum to 1.
    """
    candidate = candidates[group_ids]
    features = [history, history - candidate, candidate, history * candidate]
    scores, scores_backward = mlp_forward(
        layers,
        np.hstack([*features, history + candidate] if kind == "raw" else features),
    )
    weights = (
        scores
        if kind == "raw"
        else np.exp(log_softmax(scores, group_ids, len(candidates)))
    )

    def backward(grad: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        grad = grad[group_ids]
        grad_weights = np.einsum("ij,ij->i", grad, history)
        if kind == "softmax":
            grad_weights = weights * (
                grad_weights
                - np.bincount(group_ids, weights * grad_weights, len(candidates))[
                    group_ids
                ]
            )
        grad_features, grad_layers = scores_backward(grad_weights)
        grad_h, grad_diff, grad_c, grad_product, *grad_sum = np.hsplit(
            grad_features, ATTENTION_INPUTS[kind]
        )
        grad_history = (
            weights[:, None] * grad
            + grad_h
            + grad_diff
            + grad_product * candidate
            + sum(grad_sum)
        )
        grad_candidate = grad_c - grad_diff + grad_product * history + sum(grad_sum)
        return (
            grad_history,
            arrow.sum_rows_by_group(group_ids, grad_candidate, len(candidates)),
            grad_layers,
        )

    return (
        arrow.sum_rows_by_group(group_ids, weights[:, None] * history, len(candidates)),
        backward,
    )


def make_attention_fn(
    layers: Sequence[np.ndarray], kind: str, history: np.ndarray
) -> Callable:
    """Build an inference-only ``attend`` for history vectors shared by many candidates.

    The first layer is linear in the history, the candidate and their product, so the history term is
    precomputed. The returned function takes indices into ``history`` and the candidate index of each (``group_ids``).
    """
    w_history, w_diff, w_candidate, w_product, *w_sum = np.vsplit(
        layers[0][:-1], ATTENTION_INPUTS[kind]
    )
    history_term = _linear(history, w_history + w_diff + sum(w_sum)) + layers[0][-1]

    def attention_pool(
        history_idx: np.ndarray, group_ids: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        attended = history[history_idx]
        candidate_term = _linear(candidates, w_candidate - w_diff + sum(w_sum))
        preact = (
            history_term[history_idx]
            + candidate_term[group_ids]
            + _linear(attended * candidates[group_ids], w_product)
        )
        scores = (
            mlp_forward(layers[1:], np.maximum(preact, 0))[0]
            if len(layers) > 1
            else preact[:, 0]
        )
        weights = (
            scores
            if kind == "raw"
            else np.exp(log_softmax(scores, group_ids, len(candidates)))
        )
        return arrow.sum_rows_by_group(
            group_ids, weights[:, None] * attended, len(candidates)
        )

    return attention_pool


def mean_pool(vectors: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, Callable]:
    """Average each consecutive group of vectors, returning zeros for an empty group."""
    group_ids = arrow.parent_indices(lengths)
    divisors = np.maximum(lengths, 1)[:, None]
    return (
        arrow.sum_rows_by_group(group_ids, vectors, len(lengths)) / divisors,
        lambda grad: (grad / divisors)[group_ids],
    )


def pointwise_loss(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the mean sigmoid cross-entropy and its gradient."""
    clicked = labels > 0
    losses = np.logaddexp(0.0, np.where(clicked, -logits, logits))
    return losses.mean(), (0.5 + 0.5 * np.tanh(logits / 2) - clicked) / len(logits)


def listwise_loss(
    logits: np.ndarray, labels: np.ndarray, list_ids: np.ndarray, num_lists: int
) -> tuple[float, np.ndarray]:
    """Return the mean per-list cross-entropy of softmaxed labels and logits (Cao et al. 2007), and its gradient."""
    loss, grad = cross_entropy(
        log_softmax(logits, list_ids, num_lists),
        log_softmax(labels, list_ids, num_lists),
    )
    return loss / num_lists, grad / num_lists


def cross_entropy(
    log_predicted: np.ndarray, log_targets: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return these entries' loss contribution and the gradient of the full list losses with respect to their logits."""
    targets = np.exp(log_targets)
    return -(targets * log_predicted).sum(), np.exp(log_predicted) - targets
