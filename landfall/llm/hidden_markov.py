"""A hidden Markov model over sequences of small integers: expected counts and exact likelihoods.

A ``Model`` has a start vector, transitions between states, and for each symbol
a row with its probability in every state.  The recursions advance many
sequences at once and scale every step to add up to 1, so that long sequences
don't underflow.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

STRETCH = 4096
PRIOR = 100.0


class Model(NamedTuple):
    start: np.ndarray  # (states)
    moves: np.ndarray  # (states, states), from the row's state to the column's
    symbols: np.ndarray  # (symbols, states)


def estimated(start: np.ndarray, moves: np.ndarray, symbols: np.ndarray, prior: np.ndarray) -> Model:
    """The likeliest model for these counts, smoothed so that nothing is impossible.

    To each state's symbols are added ``PRIOR`` more in the proportions of ``prior``.
    """
    symbols = symbols + PRIOR * prior[:, None]
    start, moves = start + 1, moves + 1
    return Model(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), symbols / symbols.sum(axis=0))


def pieces(sizes: np.ndarray, longest: int) -> np.ndarray:
    """Sizes of the pieces when each sequence is cut after every ``longest`` symbols."""
    count = -(-sizes // longest)
    out = np.full(count.sum(), longest)
    out[np.cumsum(count) - 1] = sizes - (count - 1) * longest
    return out


def _forward(model: Model, codes: np.ndarray, first: np.ndarray, sizes: np.ndarray, chance: np.ndarray) -> Iterator:
    """After each step, the states' probabilities and the scale, for sequences ordered from long to short.

    ``chance`` has the probabilities of each sequence's first state.
    """
    active = len(sizes) - np.searchsorted(sizes[::-1], np.arange(sizes[0]), side="right")
    for t, n in enumerate(active):
        state = chance[:n] * model.symbols[codes[first[:n] + t]]
        scale = state.sum(axis=1)
        state /= scale[:, None]
        yield state, scale
        chance = state @ model.moves


def expected_counts(model: Model, codes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often each state begins a sequence, follows another and emits each symbol, as the model expects.

    ``codes`` holds the sequences one after another, none of them empty.
    """
    model = Model(*(part.astype(np.float32) for part in model))
    order, states = np.argsort(-sizes, kind="stable"), len(model.start)
    first, sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
    steps = list(_forward(model, codes, first, sizes, np.tile(model.start, (len(sizes), 1))))
    moves, share, symbol, later = np.zeros((states, states)), [], [], np.zeros((0, states), np.float32)
    for t in reversed(range(len(steps))):
        state, scale = steps[t]
        rest = np.ones_like(state)
        rest[:len(later)] = later @ model.moves.T
        moves += state[:len(later)].T @ later
        symbol.append(codes[first[:len(state)] + t])
        share.append(state * rest)
        later = model.symbols[symbol[-1]] * rest / scale[:, None]
    start, share, symbol = share[-1].sum(axis=0, dtype=np.float64), np.concatenate(share), np.concatenate(symbol)
    emitted = [np.bincount(symbol, share[:, k], len(model.symbols)) for k in range(states)]
    return start, moves * model.moves, np.stack(emitted, axis=1)


def log_likelihoods(model: Model, codes: np.ndarray, sizes: np.ndarray, stretch: int = STRETCH) -> np.ndarray:
    """The natural logarithm of each whole sequence's probability.

    Sequences longer than ``stretch`` are advanced in pieces at the same time:
    a later piece is computed from every state that the one before it may end
    in, and the pieces are then joined in order, which gives the same value.
    """
    states = len(model.start)
    size = pieces(sizes, stretch)
    begins = np.cumsum(-(-sizes // stretch)) - -(-sizes // stretch)
    opening = np.zeros(len(size), bool)
    opening[begins] = True
    rows = np.where(opening, 1, states)  # one from the start vector, or one from each state
    at = np.cumsum(rows) - rows
    chance = np.empty((rows.sum(), states))
    chance[at[opening]] = model.start
    for k in range(states):
        chance[at[~opening] + k] = model.moves[k]
    first, length = np.repeat(np.cumsum(size) - size, rows), np.repeat(size, rows)
    order = np.argsort(-length, kind="stable")
    log, last = np.zeros(len(length)), np.empty((len(length), states))
    for state, scale in _forward(model, codes, first[order], length[order], chance[order]) if len(order) else ():
        log[order[:len(scale)]] += np.log(scale)
        last[order[:len(scale)]] = state
    total, state = log[at[begins]], last[at[begins]]
    for doc in np.flatnonzero(sizes > stretch):
        for piece in range(begins[doc] + 1, begins[doc + 1] if doc + 1 < len(begins) else len(size)):
            span = slice(at[piece], at[piece] + states)
            with np.errstate(divide="ignore"):
                each = np.log(state[doc]) + log[span]
            part = np.exp(each - each.max())
            total[doc] += each.max() + np.log(part.sum())
            state[doc] = part @ last[span] / part.sum()
    return total
