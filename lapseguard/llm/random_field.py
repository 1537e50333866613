"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) with binary tags.

A tag sequence y scores `sum(emissions[t] * y[t]) + coupling * sum(y[t - 1] * y[t])`. This is fully
general for two tags, since the other three transition weights can be absorbed into the emission
scores. A token's emission score (`evidence`) is a bias plus the weights of its hashed features.

Sequences are concatenated into one array. The forward and backward recursions are products of
2 x 2 matrices, which are associative, so they are evaluated as a parallel scan. This is exact,
takes linear work, and needs only a logarithmic number of numpy calls for any sequence length.
"""

from dataclasses import dataclass

import numpy as np

from lapseguard.llm.arrays import iter_batch_slices

_TOKENS_PER_STEP = 4096
# Clip emission scores here: probabilities saturate in double precision, and exp() is still finite.
_MAX_EVIDENCE = 60.0


@dataclass(frozen=True)
class RandomField:
    """Parameters of the conditional random field."""

    weights: np.ndarray
    bias: float
    coupling: float

    def evidence(self, features: np.ndarray) -> np.ndarray:
        """Return each token's unary log-odds of tag 1, from features of shape (template, token)."""
        return self.weights.take(features).sum(axis=0, dtype=np.float64) + self.bias


def compute_marginals(
    emissions: np.ndarray, coupling: float, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute P(y[t] = 1) and P(y[t - 1] = y[t] = 1) for each token t using forward-backward."""
    odds = np.exp(np.clip(emissions, -_MAX_EVIDENCE, _MAX_EVIDENCE))
    # Transition factor between each token and its predecessor; 1 (neutral) at sequence boundaries.
    transitions = np.full(len(odds) + 1, np.exp(coupling))
    transitions[bounds] = 1
    forward = _solve_recurrence(odds * transitions[:-1], odds, np.ones_like(odds))
    backward = _solve_recurrence(
        (odds * transitions[1:])[::-1], odds[::-1], np.ones_like(odds)
    )[::-1]
    forward_backward = forward * backward
    marginals = forward_backward / (forward_backward + odds)
    prev_odds = np.append(0, forward) * transitions
    prev_odds[bounds] = 0
    return marginals, marginals * (prev_odds / (1 + prev_odds))[:-1]


def fit_random_field(
    features: np.ndarray,
    tags: np.ndarray,
    bounds: np.ndarray,
    n_weights: int,
    steps: int,
    learning_rate: float = 0.5,
    seed: int = 0,
) -> RandomField:
    """Maximise the conditional likelihood of the tags with Adagrad on mini-batches of sequences."""
    weights = np.zeros(n_weights, np.float32)
    grad_sq_sums = np.ones(n_weights, np.float32)
    shared_params = np.array([np.log((tags.sum() + 1e-3) / (len(tags) + 1)), 0.0])
    shared_grad_sq_sums = np.ones(2)
    batches = []
    for rows in iter_batch_slices(bounds, _TOKENS_PER_STEP):
        offsets = bounds[rows.start : rows.stop + 1]
        feature_ids, local_ids = np.unique(
            features[:, offsets[0] : offsets[-1]], return_inverse=True
        )
        batches.append(
            (
                feature_ids,
                local_ids.astype(np.int32),
                tags[offsets[0] : offsets[-1]],
                offsets - offsets[0],
            )
        )
    batch_order = np.resize(
        np.random.default_rng(seed).permutation(len(batches)), steps
    )
    for feature_ids, local_ids, batch_tags, offsets in (
        batches[i] for i in batch_order if batches
    ):
        emissions = RandomField(weights[feature_ids], *shared_params).evidence(
            local_ids
        )
        marginals, pair_marginals = compute_marginals(
            emissions, shared_params[1], offsets
        )
        prev_tags = np.append(False, batch_tags)
        prev_tags[offsets] = False
        errors = batch_tags - marginals
        gradient = np.bincount(
            local_ids.ravel(), np.tile(errors, len(local_ids)), len(feature_ids)
        )
        grad_sq_sums[feature_ids] += gradient**2
        weights[feature_ids] += (
            learning_rate * gradient / np.sqrt(grad_sq_sums[feature_ids])
        )
        shared_gradient = np.array(
            [errors.sum(), np.sum((batch_tags & prev_tags[:-1]) - pair_marginals)]
        )
        shared_grad_sq_sums += shared_gradient**2
        shared_params += learning_rate * shared_gradient / np.sqrt(shared_grad_sq_sums)
    return RandomField(weights, *shared_params.tolist())


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve x[t] = (a[t] * x[t - 1] + b[t]) / (c[t] * x[t - 1] + 1) for all t, starting from x = 0.

    Two adjacent steps compose into one step of the same form, which halves the problem size.
    """
    if len(a) <= 1:
        return b
    (a0, b0, c0), (a1, b1, c1) = (
        [v[idx] for v in (a, b, c)] for idx in (np.s_[:-1:2], np.s_[1::2])
    )
    scale = 1 / (c1 * b0 + 1)
    odd_values = _solve_recurrence(
        (a1 * a0 + b1 * c0) * scale, (a1 * b0 + b1) * scale, (c1 * a0 + c0) * scale
    )
    prev_values = odd_values[: (len(a) - 1) // 2]
    values = np.empty(len(a))
    values[0], values[1::2] = b[0], odd_values
    values[2::2] = (a[2::2] * prev_values + b[2::2]) / (c[2::2] * prev_values + 1)
    return values
