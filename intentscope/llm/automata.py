"""Minimal finite-state acceptors for word lists, composed with a single-edit transducer."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate
from os.path import commonprefix

# End-of-word marker. It sorts first and leads to the only final state.
END = ""
_FINAL_STATE = 0

# Transducer states. There is also one state per letter, entered just after inserting that letter.
TO_REPLACE, TO_INSERT, TO_INSERT_OR_APPEND, EDITED = range(4)
_PRE_EDIT_STATES = {TO_REPLACE, TO_INSERT, TO_INSERT_OR_APPEND}
_State = int | str


class Acceptor:
    """Minimal acyclic automaton for multiple word lists, with one initial state per list.

    States that accept the same suffixes are merged, within and across lists (Daciuk, Mihov, Watson
    and Watson, 2000). ``arcs[state][letter]`` holds the next state and the number of the state's
    suffixes that sort before that letter. Summing these counts along a word gives its list index.
    """

    def __init__(self) -> None:
        self.arcs: list[dict[str, tuple[int, int]]] = [{}]
        self.sizes = [1]
        self._states: dict[tuple, int] = {}

    def add(self, words: Sequence[str]) -> int:
        """Add a list of distinct, sorted words and return its initial state.

        Only states on the previous word's path are still mutable. Each is finalized and merged with
        any equivalent state as soon as it falls outside the prefix shared with the next word.
        """
        path, previous_word = [[]], ""

        def finalize_suffix(depth: int) -> None:
            for letter in reversed(previous_word[depth:]):
                state = self._state_with(tuple(path.pop()))
                path[-1].append((letter, state))

        for word in words:
            prefix_length = len(commonprefix((previous_word, word)))
            finalize_suffix(prefix_length)
            path += [[] for _ in word[prefix_length:]]
            path[-1].append((END, _FINAL_STATE))
            previous_word = word
        finalize_suffix(0)
        return self._state_with(tuple(path[0]))

    def _state_with(self, arcs: tuple[tuple[str, int], ...]) -> int:
        state = self._states.setdefault(arcs, len(self.arcs))
        if state == len(self.arcs):
            *offsets, size = accumulate(
                (self.sizes[target] for _, target in arcs), initial=0
            )
            self.arcs.append(
                {letter: (target, n) for (letter, target), n in zip(arcs, offsets)}
            )
            self.sizes.append(size)
        return state


def single_edit_transitions(
    state: _State, inputs: Mapping[str, object], outputs: Mapping[str, object]
) -> Iterator[tuple[str | None, str, _State]]:
    """Yield ``(input or None, output, next state)`` transitions over the given letters.

    The transducer copies letters before and after exactly one edit. Each word pair has a unique
    path: a letter is replaced only by a greater one, and inserted only before a different one. A
    deletion is handled as an insertion with the words swapped.
    """
    state_after_copy = state if state in _PRE_EDIT_STATES else EDITED
    for letter in inputs.keys() & outputs.keys():
        if letter != state:
            yield letter, letter, state_after_copy
    if state == TO_REPLACE:
        yield from (
            (old, new, EDITED) for old in inputs for new in outputs if END < old < new
        )
    elif state == TO_INSERT_OR_APPEND or (state == TO_INSERT and END not in inputs):
        yield from ((None, new, new) for new in outputs if new != END)


def accepted_pairs(
    acceptor: Acceptor, left_state: int, edit_state: int, right_state: int
) -> Iterator[tuple[int, int]]:
    """Yield the list indices of word pairs one edit apart, starting from the given states.

    The composition of acceptor, `single_edit_transitions` and acceptor is traversed lazily and
    never built. If both sides reach the same state after the edit, all their suffixes match; this
    shortcut relies on a minimal acceptor. All words in the left list must have the same length.
    """
    arcs = acceptor.arcs
    stack = [(left_state, edit_state, right_state, 0, 0)]
    while stack:
        left_state, edit_state, right_state, left_index, right_index = stack.pop()
        if edit_state == EDITED and left_state == right_state:
            yield from (
                (left_index + i, right_index + i)
                for i in range(acceptor.sizes[left_state])
            )
            continue
        for input_letter, output_letter, next_edit in single_edit_transitions(
            edit_state, arcs[left_state], arcs[right_state]
        ):
            next_left, left_offset = (
                (left_state, 0)
                if input_letter is None
                else arcs[left_state][input_letter]
            )
            next_right, right_offset = arcs[right_state][output_letter]
            next_indices = left_index + left_offset, right_index + right_offset
            stack.append((next_left, next_edit, next_right, *next_indices))
