"""Gradients and exact decoding of long texts for a linear-chain conditional random field (CRF).

``transitions[a, b]`` is the score of tag b following tag a. Tag 0 (``OUTSIDE``) means no span.
"""

from __future__ import annotations

import numpy as np

OUTSIDE = 0


def gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the tags' negative log-likelihood and its gradients w.r.t. scores and transitions.

    ``scores`` is indexed by step, tag and sequence, and ``tags`` by step and sequence.
    """
    n_steps, n_tags, _ = scores.shape
    shifted = (scores - scores.max(axis=1, keepdims=True)).astype(np.float64)
    exp_scores = np.exp(shifted)
    exp_transitions = np.exp(transitions.astype(np.float64))
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    norms = np.empty((n_steps, 1, tags.shape[1]))
    for step in range(n_steps):
        if step:
            forward[step] *= exp_transitions.T @ forward[step - 1]
        norms[step] = forward[step].sum(axis=0)
        forward[step] /= norms[step]
    weighted_backward = exp_scores / norms
    for step in range(n_steps - 1, 0, -1):
        weighted_backward[step] *= backward[step]
        backward[step - 1] = exp_transitions @ weighted_backward[step]

    one_hot = tags[:, None] == np.arange(n_tags)[:, None]
    observed = np.bincount((tags[:-1] * n_tags + tags[1:]).ravel(), minlength=n_tags**2)
    observed = observed.reshape(n_tags, n_tags)
    expected = exp_transitions * np.tensordot(
        forward[:-1], weighted_backward[1:], axes=([0, 2], [0, 2])
    )
    loss = np.log(norms).sum() - shifted[one_hot].sum() - (observed * transitions).sum()
    return (
        loss,
        (forward * backward - one_hot).astype(scores.dtype),
        expected - observed,
    )


def find_candidate_positions(
    margins: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return a mask of positions the best path may put in a span. All others are ``OUTSIDE``.

    ``margins`` holds each position's best span-tag score minus its ``OUTSIDE`` score. A run of span
    tags is on the best path only if it improves on tagging the same positions ``OUTSIDE``. Prefix
    sums give an upper bound on the gain of any run through a position.
    """
    outside_score = transitions[OUTSIDE, OUTSIDE]
    inside_gain = transitions[1:, 1:].max() - outside_score
    boundary_gain = (
        transitions[OUTSIDE, 1:].max()
        + transitions[1:, OUTSIDE].max()
        - 2 * outside_score
        - inside_gain
    )
    prefix_sums = np.concatenate(
        ([0], np.cumsum(margins + inside_gain, dtype=np.float64))
    )
    best_gain = np.maximum.accumulate(prefix_sums[:0:-1])[::-1] - np.minimum.accumulate(
        prefix_sums[:-1]
    )
    return best_gain + boundary_gain >= 0


def viterbi(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Decode the best tags for a batch of segments, each bounded by two ``OUTSIDE`` positions.

    ``scores`` has one row per position, with segments concatenated. They are decoded in lockstep.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[longest_first]
    n_active = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    best_scores = scores.astype(np.float64)
    backpointers = np.zeros(scores.shape, np.uint8)
    best_scores[starts] += transitions[OUTSIDE]
    for step in range(1, len(n_active)):
        positions = starts[: n_active[step]] + step
        path_scores = best_scores[positions - 1][:, None, :] + transitions.T
        backpointers[positions] = path_scores.argmax(axis=2)
        best_scores[positions] += path_scores.max(axis=2)

    tags = (best_scores + transitions[:, OUTSIDE]).argmax(axis=1)
    for step in range(len(n_active) - 1, 0, -1):
        positions = starts[: n_active[step]] + step
        tags[positions - 1] = backpointers[positions, tags[positions]]
    return tags
