"""Compile a BPE vocabulary into a deterministic transducer from characters to token counts.

A sequence of pieces is a valid BPE encoding if and only if every adjacent pair is the encoding of its own text
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The last piece of a text is thus determined
by the last pieces of the few prefixes after which it could start, so a state only needs to track those.
"""

from functools import lru_cache
from typing import NamedTuple

import numpy as np

from tradeloom.llm.piece_model import SPACE_MARKER, PieceModel

START_STATE = 0

_SLOT_BITS = 22
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# The first code points that take two, three and four bytes in UTF-8.
_UTF8_WIDTH_THRESHOLDS = (0x80, 0x800, 0x10000)


class _PartialMatch(NamedTuple):
    """A candidate piece prefix (``begun``), the piece ``before`` it, and the tokens counted ``since`` its start."""

    begun: str
    before: str | None
    since: int


_State = tuple[_PartialMatch, ...]
_INITIAL_STATE: _State = (_PartialMatch("", None, 0),)
# Without byte fallback, consecutive unknown characters count as one token.
_AFTER_UNKNOWN_STATE: _State = (_PartialMatch("", "", 0),)


class CountingTransducer:
    """Transducer that emits a token count delta for each character. A merge can make the delta negative.

    The full automaton has many millions of transitions, but a corpus uses few of them, so they are compiled
    lazily. A direct-mapped transition cache allows vectorized steps over arrays of states.
    """

    def __init__(self, model: PieceModel):
        self._scores = model.text_scores()
        self._byte_fallback = model.byte_fallback
        self._unfinished = {
            piece[:end] for piece in self._scores for end in range(1, len(piece))
        }
        # The first four symbols represent unknown characters, one per UTF-8 byte length.
        self._alphabet = [None] * 4 + [
            piece for piece in self._scores if len(piece) == 1
        ]
        self._symbols = np.searchsorted(
            _UTF8_WIDTH_THRESHOLDS, np.arange(0x110000), side="right"
        ).astype(np.int32)
        self._symbols[[ord(char) for char in self._alphabet[4:]]] = np.arange(
            4, len(self._alphabet)
        )
        self._symbols[ord(" ")] = self._symbols[ord(SPACE_MARKER)]

        self._states = [_INITIAL_STATE]
        self._numbers = {_INITIAL_STATE: START_STATE}
        self._openings: dict[_PartialMatch, _PartialMatch] = {}
        self._transitions: dict[int, int] = {}
        self._slot_keys = np.full(2**_SLOT_BITS, -1, np.int64)
        self._slot_values = np.zeros(2**_SLOT_BITS, np.int64)
        self._stay_apart = lru_cache(2**17)(self._encode_to_themselves)

    def __len__(self) -> int:
        """Return the number of transitions compiled so far."""
        return len(self._transitions)

    def symbols(self, text: str) -> np.ndarray:
        """Map each character to its input symbol."""
        return self._symbols[np.frombuffer(text.encode("utf-32-le"), np.uint32)]

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state and token count delta for each (state, symbol) pair."""
        keys = states * len(self._alphabet) + symbols
        slots = (
            (keys.view(np.uint64) * _HASH_MULTIPLIER) >> np.uint64(64 - _SLOT_BITS)
        ).view(np.int64)
        values = self._slot_values[slots]
        misses = np.flatnonzero(self._slot_keys[slots] != keys)
        if len(misses):
            values[misses] = [
                self._transitions.get(key) or self._compile(key)
                for key in keys[misses].tolist()
            ]
            to_cache = misses[np.unique(slots[misses], return_index=True)[1]]
            self._slot_keys[slots[to_cache]], self._slot_values[slots[to_cache]] = (
                keys[to_cache],
                values[to_cache],
            )
        return values >> 16, (values & 0xFFFF) - 0x8000

    def _compile(self, key: int) -> int:
        state_id, symbol = divmod(key, len(self._alphabet))
        state, delta = self._follow(self._states[state_id], symbol)
        if state not in self._numbers:
            state = tuple(self._openings.setdefault(match, match) for match in state)
            self._numbers[state] = len(self._states)
            self._states.append(state)
        self._transitions[key] = value = self._numbers[state] << 16 | delta + 0x8000
        return value

    def _follow(self, state: _State, symbol: int) -> tuple[_State, int]:
        character = self._alphabet[symbol]
        if character is None:
            return (
                (_INITIAL_STATE, symbol + 1)
                if self._byte_fallback
                else (_AFTER_UNKNOWN_STATE, int(state != _AFTER_UNKNOWN_STATE))
            )
        extended = [(prefix + character, prev, count) for prefix, prev, count in state]
        longest, *shorter = (match for match in extended if match[0] in self._scores)
        # Exactly one complete piece is compatible with its predecessor, so the longest needs no check.
        last_piece, _, replaced_count = next(
            (match for match in shorter if self._stay_apart(match[1], match[0])),
            longest,
        )
        delta = 1 - replaced_count
        partial_matches = [
            _PartialMatch(text, prev, n + delta)
            for text, prev, n in extended
            if text in self._unfinished
        ]
        first, *others = *partial_matches, _PartialMatch("", last_piece, 0)
        return (_PartialMatch(first.begun, None, first.since), *others), delta

    def _encode_to_themselves(self, left: str, right: str) -> bool:
        """Check whether ``left + right`` encodes to the same two pieces, merging by highest score, then leftmost."""
        parts = list(left + right)
        while True:
            best_index, best_score = -1, float("-inf")
            for i in range(len(parts) - 1):
                score = self._scores.get(parts[i] + parts[i + 1], best_score)
                if score > best_score:
                    best_index, best_score = i, score
            if best_index < 0:
                return parts == [left, right]
            parts[best_index : best_index + 2] = [
                parts[best_index] + parts[best_index + 1]
            ]
