"""Pre-tokenization transducer that splits text into the pieces that byte-level BPE operates on.

A piece is a contraction ('s 't 'm 'd 're 've 'll), a run of letters, of digits or of other symbols
with an optional leading space, or a run of whitespace. The last character of a whitespace run is
split off if text follows it.
"""

import sys
from collections.abc import Sequence
from itertools import batched

import numpy as np
from tokenizers.pre_tokenizers import PreTokenizer

from calltide.llm.tokens.scan import Scan

# The first six are both character classes and states, named after the last character read.
EDGE, LETTER, DIGIT, SIGN, SPACE, OTHER_BLANK = range(6)
APOSTROPHE, LETTER_STMD, LETTER_RV, LETTER_E, LETTER_L = range(6, 11)
AFTER_APOSTROPHE, EXPECTING_E, EXPECTING_L = range(6, 9)
_CLASSES, _STATES = 11, 9

# Characters that need a dedicated class.
_SPECIAL_CHAR_CLASSES = {
    " ": SPACE,
    "'": APOSTROPHE,
    "stmd": LETTER_STMD,
    "rv": LETTER_RV,
    "e": LETTER_E,
    "l": LETTER_L,
}

# Transition output flags: a piece starts at the current character or at the previous one.
_STARTS_HERE, _STARTED_BEFORE = 1, 2

_SURROGATES = range(0xD800, 0xE000)
_PROBE_LENGTH = 2**14


def _transition(state: int, symbol: int) -> tuple[int, int]:
    run_class = (
        SIGN if symbol == APOSTROPHE else LETTER if symbol > APOSTROPHE else symbol
    )
    if state == AFTER_APOSTROPHE:
        contraction = {LETTER_STMD: EDGE, LETTER_RV: EXPECTING_E, LETTER_L: EXPECTING_L}
        return (
            (contraction[symbol], 0)
            if symbol in contraction
            else _transition(SIGN, symbol)
        )
    if state in (EXPECTING_E, EXPECTING_L):
        if symbol == (LETTER_E if state == EXPECTING_E else LETTER_L):
            return EDGE, 0
        target, flags = _transition(LETTER, symbol)
        return target, flags | _STARTED_BEFORE
    if state in (SPACE, OTHER_BLANK):
        if run_class in (SPACE, OTHER_BLANK, EDGE):
            return run_class, 0
        target, flags = (run_class, 0) if state == SPACE else _transition(EDGE, symbol)
        return target, flags | _STARTED_BEFORE
    if run_class == state:
        return state, 0
    return AFTER_APOSTROPHE if symbol == APOSTROPHE else run_class, _STARTS_HERE


def _character_classes(rules: PreTokenizer) -> np.ndarray:
    """Classify every code point according to the tokenizer's own Unicode version."""
    examples = {LETTER: "a", DIGIT: "1", SIGN: "!", OTHER_BLANK: "\n"}

    def classify(char: str) -> int:
        pieces = {
            kind: rules.pre_tokenize_str(prefix + char)
            for kind, prefix in examples.items()
        }
        return min(pieces, key=lambda kind: len(pieces[kind]))

    classes = np.full(sys.maxunicode + 1, SIGN, np.uint8)
    code_points = (
        cp for cp in range(len(classes)) if cp not in _SURROGATES and cp != 0x20
    )
    for batch in batched(code_points, _PROBE_LENGTH):
        for _, (start, end) in rules.pre_tokenize_str("".join(map(chr, batch))):
            classes[batch[start] : batch[end - 1] + 1] = classify(chr(batch[start]))
    for chars, char_class in _SPECIAL_CHAR_CLASSES.items():
        classes[list(map(ord, chars))] = char_class
    return classes


class Splitter:
    """Pre-tokenization rules as a transition table of nine states by eleven character classes."""

    def __init__(self, rules: PreTokenizer):
        self._classes = _character_classes(rules)
        transitions = [
            _transition(state, symbol)
            for state in range(_STATES)
            for symbol in range(_CLASSES)
        ]
        self._moves = np.array(
            [flags << 4 | target for target, flags in transitions], np.uint8
        )

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        transitions = self._moves.take(states * _CLASSES + symbols)
        return transitions & 0xF, transitions >> 4

    def piece_starts(self, texts: Sequence[str]) -> np.ndarray:
        """Return a boolean mask of the characters that start a piece in the concatenated texts."""
        code_points = np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le"), "<u4")
        boundaries = np.cumsum([len(text) + 1 for text in texts]) - 1
        symbols = self._classes.take(code_points)
        symbols[boundaries] = EDGE
        flags = Scan(self, symbols).output()
        is_piece_start = flags & _STARTS_HERE != 0
        is_piece_start[:-1] |= flags[1:] & _STARTED_BEFORE != 0
        return is_piece_start[symbols != EDGE]
