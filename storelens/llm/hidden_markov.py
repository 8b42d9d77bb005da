"""A hidden Markov model over word classes: expected counts, re-estimation and exact sequence likelihood.

All functions take sequences as one array of classes with the offsets of the sequences, and step through many of them
at a time, the longest first.

Training cuts long sequences into segments and loses nothing by it. What a segment does to the chances of the states is a
small matrix; products of these give the exact forward and backward chances at every cut, and from there all segments go
on side by side.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SEGMENT = 1024
SEQUENCES_TOGETHER = 2048
TOKENS_TOGETHER = 1 << 19


@dataclass
class HiddenMarkov:
    """Start chances by state, transitions (from, to), and emissions (class, state)."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def initial(cls, frequencies: np.ndarray, states: int, seed: int = 0) -> HiddenMarkov:
        """States that tend to last; each prefers other classes at random."""
        tilt = np.random.Generator(np.random.PCG64(seed)).normal(size=(len(frequencies), states))
        stay = np.full((states, states), 0.05 / max(1, states - 1))
        np.fill_diagonal(stay, 0.95 if states > 1 else 1.0)
        return cls(np.full(states, 1 / states), stay, _shares((frequencies + 0.1)[:, None] * np.exp(tilt), axis=0))

    @classmethod
    def estimated(cls, counts: np.ndarray, frequencies: np.ndarray, smoothing: float = 1000.0) -> HiddenMarkov:
        """The model of expected counts laid out as by `expected_counts`.

        Every state also gets `smoothing` observations spread like the overall frequencies, so no class is impossible.
        """
        states = counts.shape[1]
        classes = len(frequencies)
        prior = (frequencies + 0.1) / (frequencies + 0.1).sum() * smoothing
        return cls(_shares(counts[classes + states] + 0.1, axis=0), _shares(counts[classes:classes + states] + 0.1, axis=1),
                   _shares(counts[:classes] + prior[:, None], axis=0))


def _shares(values: np.ndarray, axis: int) -> np.ndarray:
    return values / values.sum(axis=axis, keepdims=True)


def _side_by_side(lengths: np.ndarray, weights: np.ndarray, most: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Groups of sequences of about the weight `most`: their numbers, longest first, and how many go on at each step."""
    order = np.argsort(-lengths, kind="stable")[:np.count_nonzero(lengths)]
    cuts = np.flatnonzero(np.diff(np.cumsum(weights[order]) // most)) + 1
    return [(group, len(group) - np.searchsorted(lengths[group][::-1], np.arange(lengths[group[0]]), "right"))
            for group in np.split(order, cuts) if len(group)]


def log_likelihoods(model: HiddenMarkov, classes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """log10 of each sequence's probability, by the scaled forward recursion. Memory doesn't grow with the length."""
    out = np.zeros(len(offsets) - 1)
    for group, active in _side_by_side(np.diff(offsets), np.ones(len(out), int), SEQUENCES_TOGETHER):
        at, forward = offsets[group], None
        for step, n in enumerate(active):
            forward = np.tile(model.start, (n, 1)) if forward is None else forward[:n] @ model.transitions
            forward *= model.emissions[classes[at[:n] + step]]
            scale = forward.sum(axis=1)
            forward /= scale[:, None]
            out[group[:n]] += np.log10(scale)
    return out


def _transfers(model: HiddenMarkov, classes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each segment, the chances of its tokens and last state by its first state, up to a factor."""
    states = len(model.start)
    out = np.empty((len(starts), states, states))
    for group, active in _side_by_side(lengths, lengths * states, TOKENS_TOGETHER):
        now = np.tile(np.eye(states), (len(group), 1, 1))
        for step, n in enumerate(active):
            moved = now[:n] @ model.transitions if step else now[:n]
            moved = moved * model.emissions[classes[starts[group[:n]] + step]][:, None, :]
            now[:n] = moved / moved.max(axis=(1, 2), keepdims=True)
        out[group] = now
    return out


def _at_cuts(model: HiddenMarkov, classes: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
             first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward chances at the token before each segment, and backward ones at its last token.

    Sequence i has the segments from `first[i]` to `first[i + 1]`. Before a sequence's first segment there is no token, and
    the row has no meaning; at its last token all backward chances are 1.
    """
    states = len(model.start)
    before, after = np.ones((2, len(starts), states))
    pieces = np.diff(first)
    cut = np.flatnonzero(np.repeat(pieces, pieces) > 1)
    transfers = np.empty((len(starts), states, states))
    transfers[cut] = _transfers(model, classes, starts[cut], lengths[cut])
    for i in np.flatnonzero(pieces > 1):
        forward = model.start
        for segment in range(first[i] + 1, first[i + 1]):
            forward = forward @ transfers[segment - 1]
            before[segment] = forward / forward.sum()
            forward = before[segment] @ model.transitions
        for segment in range(first[i + 1] - 2, first[i] - 1, -1):
            backward = model.transitions @ (transfers[segment + 1] @ after[segment + 1])
            after[segment] = backward / backward.sum()
    return before, after


def expected_counts(model: HiddenMarkov, classes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Baum-Welch counts by state: a row per class, then a row per state left, then one for starts."""
    n_classes, states = model.emissions.shape
    counts = np.zeros((n_classes + states + 1, states))
    pieces = -(-np.diff(offsets) // SEGMENT)
    first = np.concatenate([[0], np.cumsum(pieces)])
    of = np.repeat(np.arange(len(pieces)), pieces)
    place = (np.arange(len(of)) - first[of]) * SEGMENT
    starts, lengths = offsets[of] + place, np.minimum(offsets[of + 1] - offsets[of] - place, SEGMENT)
    before, after_last = _at_cuts(model, classes, starts, lengths, first)
    ones = np.ones(states)
    for group, active in _side_by_side(lengths, lengths, TOKENS_TOGETHER):
        at, opens = starts[group], place[group] == 0
        ends = np.cumsum(active)
        tokens = np.concatenate([classes[at[:n] + step] for step, n in enumerate(active)])
        emitted = model.emissions[tokens]
        # Forward chances of all steps one after the other; the way back turns them into the chances of the states.
        chances, scales = np.empty_like(emitted), np.empty((len(tokens), 1))
        before_step = np.where(opens[:, None], model.start, before[group] @ model.transitions)
        for end, n in zip(ends, active):
            here = slice(end - n, end)
            now = np.multiply(before_step[:n], emitted[here], out=chances[here])
            scales[here, 0] = now @ ones
            now /= scales[here]
            before_step = now @ model.transitions
        last = chances[ends[lengths[group] - 1] - active[lengths[group] - 1] + np.arange(len(group))]
        after = after_last[group] / (last * after_last[group]).sum(axis=1, keepdims=True)
        emitted /= scales
        moves, backwards = np.zeros((states, states)), model.transitions.T.copy()
        for step in range(len(active) - 1, -1, -1):
            n, here = active[step], slice(ends[step] - active[step], ends[step])
            later = np.multiply(emitted[here], after[:n], out=emitted[here])
            chances[here] *= after[:n]
            if step:
                moves += chances[here.start - active[step - 1]:here.start][:n].T @ later
                after[:n] = later @ backwards
            else:
                moves += before[group[~opens]].T @ later[~opens]
        counts[n_classes:n_classes + states] += moves * model.transitions
        counts[n_classes + states] += chances[:len(group)][opens].sum(axis=0)
        for state in range(states):
            counts[:n_classes, state] += np.bincount(tokens, chances[:, state], n_classes)
    return counts
