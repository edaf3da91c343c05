"""Probabilistic automata inferred from example strings by state merging (ALERGIA; Carrasco and Oncina 1994).

Examples are inserted into a prefix tree whose edges are character classes (digit, lowercase,
uppercase, or any other single character) and whose states count their outgoing characters.
States are merged if their counts, and those of all their descendants, could come from the same
distribution. A fixed prefix therefore remains a chain of states, while a random body collapses into a loop.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from nextshelf.functions.arrow import parent_indices, concat_ranges

# Tokens are ASCII, with the NUL byte reserved as the end-of-token marker.
END_SYMBOL = 0
ALPHABET_SIZE = 128

_SEGMENT_LENGTH = 128
_CHAR_CLASS_TABLE = bytes.maketrans(
    (string.digits + string.ascii_lowercase + string.ascii_uppercase).encode(),
    b"0" * 10 + b"a" * 26 + b"A" * 26,
)


class _State:
    __slots__ = ("visits", "symbols", "kinds", "successors")

    def __init__(self):
        self.visits = 0
        self.symbols = Counter()
        self.kinds = Counter()
        self.successors: dict[int, _State] = {}


@dataclass(frozen=True)
class Automaton:
    """Surprisal (in bits) and transition tables, indexed by state and symbol. State 0 is the initial state."""

    bits: np.ndarray
    successors: np.ndarray

    @classmethod
    def infer(cls, examples: Sequence[bytes], significance: float = 0.01) -> Automaton:
        """Infer an automaton by merging states that Hoeffding's test cannot distinguish at ``significance``."""
        bound_scale = math.sqrt(math.log(2 / significance) / 2)
        states = [_build_prefix_tree(examples)]
        while frontier := [
            (state, char_class)
            for state in states
            for char_class, child in state.successors.items()
            if child not in states
        ]:
            parent, char_class = max(
                frontier, key=lambda edge: edge[0].successors[edge[1]].visits
            )
            state = parent.successors[char_class]
            # Try the parent first: a rarely visited state passes any test and most likely behaves like its parent.
            match = next(
                (
                    other
                    for other in (parent, *reversed(states))
                    if _are_compatible(other, state, bound_scale)
                ),
                None,
            )
            if match is None:
                states.append(state)
            else:
                parent.successors[char_class] = match
                _merge_states(match, state)
        return cls._tabulate(states)

    @classmethod
    def _tabulate(cls, states: list[_State]) -> Automaton:
        """Build the lookup tables, smoothing each state's counts with the global symbol frequencies.

        Unseen transitions lead to an appended fallback state that uses only the global frequencies.
        """
        counts = np.zeros((len(states) + 1, ALPHABET_SIZE))
        successors = np.full(counts.shape, len(states))
        char_classes = np.frombuffer(_CHAR_CLASS_TABLE, np.uint8, ALPHABET_SIZE)
        for index, state in enumerate(states):
            counts[index, list(state.symbols)] = list(state.symbols.values())
            for char_class, successor in state.successors.items():
                successors[index, char_classes == char_class] = states.index(successor)
        smoothed = counts + (counts.sum(axis=0) + 1 / ALPHABET_SIZE) / (
            counts.sum() + 1
        )
        return cls(-np.log2(smoothed / smoothed.sum(axis=1, keepdims=True)), successors)

    @property
    def n_states(self) -> int:
        return len(self.bits) - 1

    def surprisal(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the negative log-likelihood, in bits, of each non-empty token in ``data``.

        Tokens are split into segments that are processed in lockstep. The end state of each non-final
        segment is precomputed for every start state, so segments can be chained without rescanning them.
        """
        counts = -(-lengths // _SEGMENT_LENGTH)
        token_idx = parent_indices(counts)
        offsets = concat_ranges(np.zeros_like(counts), counts) * _SEGMENT_LENGTH
        positions = starts[token_idx] + offsets
        remaining = lengths[token_idx] - offsets
        start_states = np.zeros(len(token_idx), np.int64)
        non_final = np.flatnonzero(remaining > _SEGMENT_LENGTH)
        states = np.arange(len(self.bits))
        trial_starts = np.repeat(positions[non_final], len(states))
        end_states, _ = self._walk(
            data,
            trial_starts,
            np.full(len(trial_starts), _SEGMENT_LENGTH),
            np.tile(states, len(non_final)),
        )
        for segment, transitions in zip(non_final, end_states.reshape(-1, len(states))):
            start_states[segment + 1] = transitions[start_states[segment]]
        end_states, bits = self._walk(
            data, positions, np.minimum(remaining, _SEGMENT_LENGTH), start_states
        )
        return (
            np.bincount(token_idx, bits, len(starts))
            + self.bits[end_states[remaining <= _SEGMENT_LENGTH], END_SYMBOL]
        )

    def _walk(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        states: np.ndarray,
    ) -> tuple:
        """Run the automaton over each segment and return the end states and surprisals in bits."""
        states = states.copy()
        bits = np.zeros(len(starts))
        active = np.arange(len(starts))
        for step in range(lengths.max(initial=0)):
            active = active[lengths[active] > step]
            transitions = states[active], data[starts[active] + step]
            bits[active] += self.bits[transitions]
            states[active] = self.successors[transitions]
        return states, bits


def _build_prefix_tree(examples: Sequence[bytes]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for symbol in (*example, END_SYMBOL):
            char_class = _CHAR_CLASS_TABLE[symbol]
            state.visits += 1
            state.symbols[symbol] += 1
            state.kinds[char_class] += 1
            if symbol != END_SYMBOL:
                state = state.successors.get(char_class) or state.successors.setdefault(
                    char_class, _State()
                )
    return root


def _are_compatible(state: _State, subtree: _State, bound_scale: float) -> bool:
    pending = [(state, subtree)]
    while pending:
        left, right = pending.pop()
        bound = bound_scale * (left.visits**-0.5 + right.visits**-0.5)
        if bound < 1:
            for left_counts, right_counts in (
                (left.kinds, right.kinds),
                (left.symbols, right.symbols),
            ):
                if any(
                    abs(
                        left_counts[key] / left.visits
                        - right_counts[key] / right.visits
                    )
                    > bound
                    for key in left_counts | right_counts
                ):
                    return False
        pending += [
            (left.successors[char_class], child)
            for char_class, child in right.successors.items()
            if char_class in left.successors
        ]
    return True


def _merge_states(state: _State, subtree: _State) -> None:
    pending = [(state, subtree)]
    while pending:
        target, source = pending.pop()
        target.visits += source.visits
        target.symbols.update(source.symbols)
        target.kinds.update(source.kinds)
        for char_class, successor in source.successors.items():
            if (
                existing := target.successors.setdefault(char_class, successor)
            ) is not successor:
                pending.append((existing, successor))
