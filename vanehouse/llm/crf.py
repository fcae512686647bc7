"""Gradients and exact Viterbi decoding for a linear-chain conditional random field (CRF).

``transitions[a, b]`` is the score of moving from tag ``a`` to tag ``b``. Tag 0 is the outside tag,
for positions that are not part of any span.
"""

import numpy as np

from vanehouse.llm.arrays import Packed

_PRUNING_SCORE = -1000.0


def gradients(
    scores: np.ndarray, transitions: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute gradients of the negative log-likelihood with respect to scores and transitions.

    ``scores`` and the one-hot ``labels`` have shape (position, tag, sequence).
    """
    potentials = np.exp(scores - scores.max(axis=1, keepdims=True), dtype=np.float64)
    exp_transitions = np.exp(transitions, dtype=np.float64)
    forward = potentials.copy()
    backward = potentials.copy()
    for step in range(1, len(scores)):
        forward[step] *= exp_transitions.T @ (
            forward[step - 1] / forward[step - 1].sum(axis=0)
        )
        backward[-step - 1] *= exp_transitions @ (
            backward[-step] / backward[-step].sum(axis=0)
        )

    marginals = forward.copy()
    marginals[:-1] *= exp_transitions @ backward[1:]
    totals = marginals.sum(axis=1, keepdims=True)
    sum_axes = ((0, 2), (0, 2))
    expected = exp_transitions * np.tensordot(
        forward[:-1] / totals[:-1], backward[1:], sum_axes
    )
    return marginals / totals - labels, expected - np.tensordot(
        labels[:-1], labels[1:], sum_axes
    )


def decode_best_paths(
    scores: np.ndarray, transitions: np.ndarray, texts: Packed
) -> np.ndarray:
    """Return the highest-scoring tags for each text, using tag 0 as the start and end state.

    ``scores`` has shape (tag, position). Non-zero tags can only occur in segments where they could
    outscore tag 0 under the best-case transitions. Pruning the rest leaves short candidate
    segments, which are all decoded in one vectorised Viterbi pass.
    """
    bonuses = transitions[:, 1:].max(axis=0) - transitions[0, 0]
    gains = (scores[1:] + bonuses[:, None]).max(
        axis=0, initial=_PRUNING_SCORE
    ) - scores[0]
    totals = np.append(0.0, np.cumsum(gains, dtype=np.float64))
    max_gains = np.maximum.accumulate(totals[:0:-1])[::-1] - np.minimum.accumulate(
        totals[:-1]
    )
    starts, ends = texts.runs(
        max_gains + transitions[:, 0].max() - transitions[0, 0] >= 0
    )
    longest_first = np.argsort(starts - ends)
    starts, lengths = starts[longest_first], (ends - starts)[longest_first]
    n_active = (-lengths).searchsorted(-np.arange(lengths.max(initial=0)))

    best = transitions[0, :, None] + scores[:, starts]
    backpointers = {}
    for step in range(1, len(n_active)):
        candidates = best[:, None, : n_active[step]] + transitions[:, :, None]
        backpointers[step] = candidates.argmax(axis=0)
        best[:, : n_active[step]] = (
            candidates.max(axis=0) + scores[:, starts[: n_active[step]] + step]
        )

    tags = np.zeros(scores.shape[1], np.int64)
    current = (best + transitions[:, :1]).argmax(axis=0)
    for step, count in reversed(list(enumerate(n_active))):
        tags[starts[:count] + step] = current[:count]
        if step:
            current[:count] = backpointers[step][current[:count], np.arange(count)]
    return tags
