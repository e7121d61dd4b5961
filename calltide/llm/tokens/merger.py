"""BPE merges as a deterministic transducer whose transitions emit token count deltas.

A token sequence is the BPE encoding of its bytes if and only if no merge would cross the boundary
between adjacent tokens (Berglund, Martens and van der Merwe, "Constructing a BPE tokenization DFA",
CIAA 2024). An automaton can therefore guess token boundaries, and exactly one guess is valid. Each
state is the set of active guesses. Each transition emits the change in token count caused by its
byte: usually 0 or 1, and negative when the byte allows earlier tokens to merge.

The full transition table has millions of states, but a corpus visits few of them, so transitions
are built lazily and stored in a fixed-size cache.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Mapping, Sequence
from operator import itemgetter

import numpy as np

# Flag added to the first byte of a piece. Merges never cross piece boundaries.
PIECE_START = 256

# Each cache entry is a packed integer: state (24 bits), byte (8), target (24), count delta (8).
_CACHE_BITS = 22
_MOST_STATES = 200_000
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_NO_TOKEN = -1

# A guess that the last `depth` bytes are a token prefix: (base, candidates, depth, count_offset).
# Tokens are indexed in byte order, and bit i of `candidates` represents token `base + i`.
# `count_offset` is the token count before those bytes minus the token count including them.
Guess = tuple[int, int, int, int]
State = tuple[int, tuple[Guess, ...]]


class BpeMerger:
    """BPE transducer built from a vocabulary covering all 256 bytes and merges in rank order."""

    def __init__(self, ids: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]):
        tokens = {bytes([byte]) for byte in range(256)}
        for left, right in merges:
            if left not in tokens or right not in tokens or left + right in tokens:
                raise ValueError(
                    f"the merge of {left!r} and {right!r} is repeated or out of order"
                )
            tokens.add(left + right)
        self._tokens = sorted(tokens)
        self._ids = [ids[token] for token in self._tokens]
        index = {token: position for position, token in enumerate(self._tokens)}
        self._first_with = [*(index[bytes([byte])] for byte in range(256)), len(index)]
        self._never = len(merges)
        self._right_part = {
            index[left + right]: (index[right], rank)
            for rank, (left, right) in enumerate(merges)
        }

        # A merge can cross into any token that still starts with its right operand when the merge
        # is applied. These are the tokens derived from that operand by this merge and later ones.
        descendant_masks = [1] * len(index)
        crossings = defaultdict(list)
        for rank, (left, right) in reversed(list(enumerate(merges))):
            merged = index[left + right]
            descendant_masks[index[left]] |= (
                descendant_masks[merged] << merged - index[left]
            )
            shift = index[right] - self._first_with[right[0]]
            crossings[index[left], right[0]].append(
                (rank, descendant_masks[index[right]] << shift)
            )
        self._crossings = dict(crossings)
        self._states: list[State] = []

    def prepare(self) -> None:
        """Initialize the cache, or reset it if there are too many states. Call before each scan."""
        if 0 < len(self._states) <= _MOST_STATES:
            return
        self._states = [(_NO_TOKEN, ())]
        self._numbers = {self._states[0]: 0}
        self._last_ids = [0]
        self._cache = np.full(2**_CACHE_BITS, 2**64 - 1, np.uint64)

    def last_ids(self, states: np.ndarray) -> np.ndarray:
        """Return the id of the encoding's last token for each state."""
        return np.array(self._last_ids, np.uint32)[states]

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        states = states.astype(np.uint32) * (symbols < PIECE_START)
        data = symbols & 0xFF
        keys = states << 8 | data
        slots = (states * _HASH_MULTIPLIER >> 32 - _CACHE_BITS) ^ data
        entries = self._cache.take(slots)
        misses = np.flatnonzero(entries >> 32 != keys)
        if misses.size:
            new_entries = dict.fromkeys(missing_keys := keys[misses].tolist())
            for key in new_entries:
                target, count_delta = self._transition(*divmod(key, 256))
                new_entries[key] = key << 32 | target << 8 | count_delta & 0xFF
            entries[misses] = self._cache[slots[misses]] = list(
                map(new_entries.get, missing_keys)
            )
        return entries.astype(np.uint32) >> 8, entries.astype(np.int8)

    def _followers(self, token: int, byte: int) -> int:
        """Return a bitmask of the tokens that start with ``byte`` and can follow ``token``."""
        allowed_mask = (1 << self._first_with[byte + 1] - self._first_with[byte]) - 1
        merge_rank = self._never
        while token != _NO_TOKEN:
            for rank, crossing_mask in self._crossings.get((token, byte), ()):
                if rank < merge_rank:
                    allowed_mask &= ~crossing_mask
            token, merge_rank = self._right_part.get(token, (_NO_TOKEN, 0))
        return allowed_mask

    def _transition(self, state: int, byte: int) -> tuple[int, int]:
        last_token, guesses = self._states[state]
        next_guesses = [
            (self._first_with[byte], self._followers(last_token, byte), 1, 0)
        ]
        for base, candidates, depth, count_offset in guesses:
            next_byte = itemgetter(depth)
            end = base + candidates.bit_length()
            low = bisect_left(self._tokens, byte, base, end, key=next_byte)
            high = bisect_right(self._tokens, byte, low, end, key=next_byte)
            match_mask = (candidates >> low - base) % (1 << high - low)
            next_guesses.append((low, match_mask, depth + 1, count_offset))

        active = []
        for base, candidates, depth, count_offset in next_guesses:
            if candidates & 1 and len(self._tokens[base]) == depth:
                last_token, count_delta, candidates = (
                    base,
                    count_offset + 1,
                    candidates - 1,
                )
            if candidates:
                shift = (candidates & -candidates).bit_length() - 1
                active.append((base + shift, candidates >> shift, depth, count_offset))

        target = last_token, tuple(
            (*guess, offset - count_delta) for *guess, offset in active
        )
        if target not in self._numbers:
            self._numbers[target] = len(self._states)
            self._states.append(target)
            self._last_ids.append(self._ids[last_token])
        return self._numbers[target], count_delta
