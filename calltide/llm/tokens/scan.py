"""Run a deterministic transducer over all chunks of a long input in parallel.

Each chunk is reduced to a state map from entry state to exit state and output sum. Maps compose
associatively, so a parallel prefix scan yields each chunk's actual entry state and the cumulative
output before it. See Mytkowicz, Musuvathi and Schulte, "Data-parallel finite-state machines"
(ASPLOS 2014).
"""

from typing import NamedTuple, Protocol

import numpy as np

START = 0
CHUNK_LENGTH = 256

_LOOKBACK = 24
_NO_STATE = -1


class Transducer(Protocol):
    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state and small integer output for each state-symbol pair."""


class StateMaps(NamedTuple):
    """State maps with one row per chunk and one column per candidate entry state.

    ``exits`` stores each exit state as a column index into the next chunk's row.
    """

    entries: np.ndarray
    exits: np.ndarray
    emitted: np.ndarray


def _run_transducer(transducer: Transducer, chunks: np.ndarray, states: np.ndarray):
    """Process the columns of ``chunks`` in lockstep and return the final states and all output."""
    emitted = np.empty(chunks.shape, np.int8)
    for position, symbols in enumerate(chunks):
        states, emitted[position] = transducer.step(states, symbols)
    return states, emitted


def state_maps(transducer: Transducer, chunks: np.ndarray) -> StateMaps:
    """Build each chunk's state map for only the entry states it needs.

    The first entry state is predicted from the end of the previous chunk and is nearly always
    correct. Any other exit states of the previous chunk are added until all are covered.
    """
    n_chunks = chunks.shape[1]
    guesses, _ = _run_transducer(
        transducer, chunks[-_LOOKBACK:, :-1], np.full(n_chunks - 1, START)
    )
    entries = [np.append(START, guesses)]
    exits = []
    emitted = []
    while (pending := np.flatnonzero(entries[-1] != _NO_STATE)).size:
        pending_chunks = chunks.take(pending, axis=1) if exits else chunks
        exit_states, output = _run_transducer(
            transducer, pending_chunks, entries[-1][pending]
        )
        emitted.append(np.zeros(n_chunks, np.int64))
        emitted[-1][pending] = output.sum(axis=0)

        next_entries = np.full(n_chunks + 1, _NO_STATE)
        next_entries[pending + 1] = exit_states
        entries.append(next_entries[:n_chunks])
        column = (np.array(entries) == entries[-1]).argmax(axis=0)
        entries[-1][column < len(entries) - 1] = _NO_STATE
        exits.append(np.zeros(n_chunks, np.intp))
        exits[-1][pending] = np.append(column, 0)[pending + 1]
    return StateMaps(
        *(np.column_stack(part) for part in (entries[:-1], exits, emitted))
    )


def compose_prefixes(maps: StateMaps) -> tuple[np.ndarray, np.ndarray]:
    """Compose the maps from the first chunk through each chunk, returning exits and output sums.

    Uses a Hillis-Steele scan: each step doubles the number of chunks that each row covers.
    """
    exits = maps.exits.copy()
    emitted = maps.emitted.copy()
    stride = 1
    while stride < len(exits):
        indices = exits[:-stride]
        emitted[stride:] = emitted[:-stride] + np.take_along_axis(
            emitted[stride:], indices, axis=1
        )
        exits[stride:] = np.take_along_axis(exits[stride:], indices, axis=1)
        stride *= 2
    return exits, emitted


class Scan:
    """The result of running ``transducer`` over ``symbols`` from its start state."""

    def __init__(
        self,
        transducer: Transducer,
        symbols: np.ndarray,
        chunk_length: int = CHUNK_LENGTH,
    ):
        self._machine = transducer
        self._length = len(symbols)
        self._chunk_length = chunk_length
        padded = np.pad(symbols, (0, chunk_length - len(symbols) % chunk_length))
        self._chunks = np.ascontiguousarray(padded.reshape(-1, chunk_length).T)

        maps = state_maps(transducer, self._chunks)
        exits, emitted = compose_prefixes(maps)
        self._entries = maps.entries[np.arange(len(exits)), np.append(0, exits[:-1, 0])]
        self._emitted_before = np.append(0, emitted[:-1, 0])

    def totals_before(self, positions: np.ndarray) -> np.ndarray:
        """Return the output sum before each position, rescanning only the chunk containing it."""
        chunk, offset = np.divmod(positions, self._chunk_length)
        _, output = _run_transducer(
            self._machine, self._chunks.take(chunk, axis=1), self._entries[chunk]
        )
        prefix_mask = np.arange(self._chunk_length)[:, None] < offset
        return self._emitted_before[chunk] + output.sum(axis=0, where=prefix_mask)

    def output(self) -> np.ndarray:
        """Return the output emitted for each symbol."""
        _, output = _run_transducer(self._machine, self._chunks, self._entries)
        return output.T.ravel()[: self._length]

    def states(self) -> np.ndarray:
        """Return the state after each symbol."""
        visited = np.empty(self._chunks.shape, np.int32)
        states = self._entries
        for position, symbols in enumerate(self._chunks):
            visited[position] = states = self._machine.step(states, symbols)[0]
        return visited.T.ravel()[: self._length]
