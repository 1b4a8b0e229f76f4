r"""Pre-tokenization for byte-level BPE, using vectorized array operations instead of a regular expression.

The pre-tokens are the matches of this pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

A lookup table maps each code point to a character class, and shifted copies of the arrays implement the lookahead.
The rest is a finite automaton with eight states, in which each character defines a state transition function.
Function composition is associative, so a prefix scan computes the state after every character of a batch in a
logarithmic number of steps.
"""

from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapewise.llm.batches import Characters, all_code_points

# Character classes. There are dedicated classes for the last whitespace before a non-whitespace character, and for
# an apostrophe that starts a one- or two-letter contraction suffix.
_CHAR_CLASSES = (
    _LETTER,
    _NUMBER,
    _OTHER,
    _WHITE,
    _LAST_SPACE,
    _LAST_WHITE,
    _SHORT_APOSTROPHE,
    _LONG_APOSTROPHE,
) = range(8)
# Automaton states. The first four represent a run of the character class with the same value.
_STATES = (
    _LETTERS,
    _NUMBERS,
    _OTHERS,
    _WHITES,
    _AFTER_SPACE,
    _CLOSED,
    _ONE_TO_GO,
    _TWO_TO_GO,
) = range(8)

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Arrow treats the information separators as whitespace, but Unicode's White_Space property does not.
_INFORMATION_SEPARATORS = slice(0x1C, 0x20)


def _transition(state: int, symbol: int) -> tuple[int, bool]:
    """Return the next state for a character of class ``symbol``, and whether that character starts a pre-token."""
    if state in (_ONE_TO_GO, _TWO_TO_GO):
        return (_CLOSED if state == _ONE_TO_GO else _ONE_TO_GO), False
    if symbol in (_SHORT_APOSTROPHE, _LONG_APOSTROPHE):
        if state in (_OTHERS, _AFTER_SPACE):
            return _OTHERS, False
        return (_ONE_TO_GO if symbol == _SHORT_APOSTROPHE else _TWO_TO_GO), True
    if symbol in (_LAST_SPACE, _LAST_WHITE):
        return (_AFTER_SPACE if symbol == _LAST_SPACE else _CLOSED), True
    return symbol, state not in (symbol, _AFTER_SPACE)


class PreTokenizer:
    """Pre-tokenizer backed by about 1 MB of automaton lookup tables. Build it once and ship it to the tasks."""

    def __init__(self) -> None:
        self._class_of = _build_char_class_table()
        self._starts_piece = np.array(
            [
                [_transition(state, symbol)[1] for symbol in _CHAR_CLASSES]
                for state in _STATES
            ]
        )

        inner_transitions = [
            tuple(_transition(state, symbol)[0] for state in _STATES)
            for symbol in _CHAR_CLASSES
        ]
        # The first character of each text resets the state, so a single scan can process the whole batch.
        initial_transitions = [
            (transition[_CLOSED],) * len(_STATES) for transition in inner_transitions
        ]
        transitions = _composition_closure({*inner_transitions, *initial_transitions})
        transition_ids = {transition: i for i, transition in enumerate(transitions)}
        self._inner = np.array(
            [transition_ids[transition] for transition in inner_transitions], np.uint16
        )
        self._first = np.array(
            [transition_ids[transition] for transition in initial_transitions],
            np.uint16,
        )
        self._then = np.array(
            [
                [transition_ids[_compose(f, g)] for g in transitions]
                for f in transitions
            ],
            np.uint16,
        )
        self._final_state = np.array(
            [transition[_CLOSED] for transition in transitions], np.uint8
        )

    def split(self, texts: pa.Array) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Return the pre-tokens of all texts as byte slices, and each text's offset into the pre-token array."""
        characters = Characters.of(texts)
        symbols = self._classify(characters)
        text_starts = characters.text_offsets[characters.text_offsets < len(symbols)]
        transitions = self._inner[symbols]
        transitions[text_starts] = self._first[symbols[text_starts]]
        prev_states = np.roll(self._final_state[self._scan(transitions)], 1)
        return characters.cut(self._starts_piece[prev_states, symbols])

    def _classify(self, characters: Characters) -> np.ndarray:
        code_points = characters.points
        symbols = self._class_of[code_points]
        is_whitespace = symbols == _WHITE
        last_whitespace = np.flatnonzero(
            is_whitespace & ~characters.following(is_whitespace, True)
        )
        symbols[last_whitespace] = np.where(
            code_points[last_whitespace] == ord(" "), _LAST_SPACE, _LAST_WHITE
        )

        apostrophes = np.flatnonzero(code_points == ord("'"))
        text_ends = characters.text_offsets[
            np.searchsorted(characters.text_offsets, apostrophes, "right")
        ]
        for suffix in _CONTRACTIONS:
            matches = apostrophes[apostrophes + len(suffix) < text_ends]
            for offset, letter in enumerate(suffix, 1):
                matches = matches[code_points[matches + offset] == ord(letter)]
            symbols[matches] = (
                _SHORT_APOSTROPHE if len(suffix) == 1 else _LONG_APOSTROPHE
            )
        return symbols

    def _scan(self, transitions: np.ndarray) -> np.ndarray:
        """Compose every prefix in O(n) work: compose adjacent pairs, scan them recursively, then fill in the rest."""
        if len(transitions) < 2:
            return transitions
        prefixes = transitions.copy()
        prefixes[1::2] = self._scan(self._then[transitions[:-1:2], transitions[1::2]])
        prefixes[2::2] = self._then[prefixes[1:-1:2], transitions[2::2]]
        return prefixes


def _build_char_class_table() -> np.ndarray:
    characters = all_code_points()
    classes = np.full(len(characters), _OTHER, np.uint8)
    for symbol, predicate in (
        (_LETTER, pc.utf8_is_alpha),
        (_NUMBER, pc.utf8_is_numeric),
        (_WHITE, pc.utf8_is_space),
    ):
        classes[predicate(characters).to_numpy(zero_copy_only=False)] = symbol
    classes[_INFORMATION_SEPARATORS] = _OTHER
    return classes


def _compose(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _composition_closure(transitions: set[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Return the closure of ``transitions`` under composition. It is small enough for a pairwise lookup table."""
    while (
        new_transitions := {_compose(f, g) for f, g in product(transitions, repeat=2)}
        - transitions
    ):
        transitions = transitions | new_transitions
    return sorted(transitions)
