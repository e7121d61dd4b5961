"""Column-wise construction of the Burrows-Wheeler transform (BWT) and LCP array of a collection.

Follows Bauer, Cox, Rosone and Sciortino, "Lightweight LCP construction for next-generation
sequencing datasets" (WABI 2012). Strings are read right to left. Each step inserts the next suffix
of every string at its sorted position and rewrites both arrays sequentially.

The cost of a step is proportional to the number of suffixes inserted so far, so eight-byte symbols
are used to reduce the work by a factor of 64. Symbols are aligned to segment anchors and longest
common prefixes (LCP) are measured in bytes, so repeats are still found at byte granularity.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from io import BytesIO
from typing import Self

import numpy as np

SYMBOL_BYTES = 8

_NO_SYMBOL = 0
_BYTE_STEPS = np.uint64(256) ** np.arange(SYMBOL_BYTES, dtype=np.uint64)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of ``values[start:end]`` for each range. Ranges must be non-empty."""
    order = np.argsort(starts)
    bounds = np.column_stack([starts, ends])[order].ravel()
    minima = np.empty(len(starts), values.dtype)
    minima[order] = np.minimum.reduceat(np.pad(values, (0, 1)), bounds)[::2]
    return minima


@dataclass
class SegmentCollection:
    """Incremental BWT and LCP state for a collection of segments, ordered longest first.

    Each row is an inserted suffix, in sorted order with the empty suffixes first. ``bwt`` holds
    each suffix's preceding symbol as an index into ``alphabet``, and ``lcp`` holds the length in
    bytes of its common prefix with the previous row. ``newest`` holds the row of each unfinished
    segment's longest suffix, and ``columns`` holds the symbols not yet inserted.
    """

    digests: np.ndarray
    copies: np.ndarray
    lengths: np.ndarray
    end_padding: np.ndarray
    alphabet: np.ndarray
    columns: np.ndarray
    bwt: np.ndarray
    lcp: np.ndarray
    newest: np.ndarray

    @classmethod
    def of(cls, segments: Sequence[dict]) -> Self:
        """Initialize from segments with ``digest``, ``copies``, ``data`` and ``anchor_at`` keys."""

        def get_end_padding(segment: dict) -> int:
            return (segment["anchor_at"] - len(segment["data"])) % SYMBOL_BYTES

        def count_symbols(segment: dict) -> int:
            return -(-(len(segment["data"]) + get_end_padding(segment)) // SYMBOL_BYTES)

        segments = sorted(segments, key=count_symbols, reverse=True)
        width = count_symbols(segments[0]) + 1
        aligned = b"".join(
            (segment["data"] + bytes(get_end_padding(segment))).rjust(
                width * SYMBOL_BYTES, b"\0"
            )
            for segment in segments
        )
        reversed_symbols = (
            np.frombuffer(aligned, ">u8").astype(np.uint64).reshape(-1, width).T[::-1]
        )
        has_symbol = np.arange(width)[:, None] < list(map(count_symbols, segments))
        alphabet, codes = np.unique(reversed_symbols[has_symbol], return_inverse=True)
        columns = np.full(reversed_symbols.shape, _NO_SYMBOL, np.int32)
        columns[has_symbol] = codes + 1
        return cls(
            digests=np.array([segment["digest"] for segment in segments], "V16"),
            copies=np.array([segment["copies"] for segment in segments]),
            lengths=np.array([len(segment["data"]) for segment in segments]),
            end_padding=np.array(list(map(get_end_padding, segments))),
            alphabet=np.pad(alphabet, (1, 0)),
            columns=columns[1:],
            bwt=columns[0],
            lcp=np.zeros(len(segments), np.uint16),
            newest=np.arange(len(segments)),
        )

    def to_bytes(self) -> bytes:
        with BytesIO() as buffer:
            np.savez(buffer, **vars(self))
            return buffer.getvalue()

    @classmethod
    def from_bytes(cls, serialized: bytes) -> Self:
        return cls(**np.load(BytesIO(serialized)))

    def _extensions(self) -> np.ndarray:
        """Return the sorted left extensions of the suffixes, encoded as symbol * 2**32 + row."""
        rows = np.flatnonzero(self.bwt != _NO_SYMBOL)
        return np.sort(self.bwt[rows].astype(np.int64) << 32 | rows)

    def _shared_bytes(self, previous: np.ndarray, current: np.ndarray) -> np.ndarray:
        """Return the LCP in bytes of adjacent extensions, comparing symbols and then suffixes."""
        difference = self.alphabet[previous >> 32] ^ self.alphabet[current >> 32]
        lcp = SYMBOL_BYTES - np.searchsorted(_BYTE_STEPS, difference, side="right")
        is_tie = difference == 0
        lcp[is_tie] += _range_minima(
            self.lcp, previous[is_tie] % 2**32 + 1, current[is_tie] % 2**32 + 1
        )
        return lcp

    def insert_columns(self, count: int) -> None:
        """Insert up to ``count`` more symbols from each segment."""
        for column in self.columns[:count]:
            extensions = self._extensions()
            new_extensions = self.bwt[self.newest].astype(np.int64) << 32 | self.newest
            num_segments = len(self.lengths)
            rows = num_segments + np.searchsorted(extensions, new_extensions)
            is_old = np.ones(len(self.bwt) + len(rows), bool)
            is_old[rows] = False

            bwt = np.empty(len(is_old), np.int32)
            lcp = np.zeros(len(is_old), np.uint16)
            bwt[is_old], bwt[rows], lcp[is_old] = (
                self.bwt,
                column[: len(rows)],
                self.lcp,
            )
            pair_starts = np.flatnonzero(
                ~(is_old[num_segments:-1] & is_old[num_segments + 1 :])
            )
            pair_lcp = self._shared_bytes(
                extensions[pair_starts], extensions[pair_starts + 1]
            )
            lcp[num_segments + pair_starts + 1] = pair_lcp
            self.bwt, self.lcp, self.newest = bwt, lcp, rows[bwt[rows] != _NO_SYMBOL]
        self.columns = self.columns[count:]

    def suffix_array(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the segment index and starting byte offset of each row of the completed BWT."""
        source_rows = self._extensions() % 2**32
        lf_mapping, segment_ids, offsets = np.empty((3, len(self.bwt)), np.int64)
        lf_mapping[source_rows] = np.arange(len(self.lengths), len(self.bwt))
        rows = np.arange(len(self.lengths))
        starts = self.lengths + self.end_padding
        while rows.size:
            segment_ids[rows], offsets[rows] = np.arange(len(rows)), starts[: len(rows)]
            rows = lf_mapping[rows[self.bwt[rows] != _NO_SYMBOL]]
            starts = starts - SYMBOL_BYTES
        return segment_ids, offsets

    def repeated_runs(self, window: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Digest, first byte and end of each run of windows that occur more than once.

        A window is a few last bytes of a symbol and then a prefix of the suffix after it. Two are
        equal if those bytes are, and no common prefix between their rows is shorter than the rest.
        """
        segment_ids, suffix_start = self.suffix_array()
        last_start = (self.lengths - window)[segment_ids]
        is_repeated = np.zeros(
            (len(self.lengths), self.lengths.max() - window + 1), bool
        )
        for num_leading in range(SYMBOL_BYTES):
            start = suffix_start - num_leading
            rows = np.flatnonzero((start >= 0) & (start <= last_start))
            interval_ids = np.cumsum(self.lcp < window - num_leading)[rows]
            leading = self.alphabet[self.bwt[rows]] % _BYTE_STEPS[num_leading]
            window_keys = (
                interval_ids * len(rows) + np.unique_inverse(leading).inverse_indices
            )
            group_ids = np.unique_inverse(window_keys).inverse_indices
            occurrences = np.bincount(group_ids, self.copies[segment_ids[rows]])
            is_repeated[segment_ids[rows], start[rows]] = occurrences[group_ids] > 1
        run_segments, bounds = np.nonzero(
            np.diff(is_repeated, axis=1, prepend=False, append=False)
        )
        return (
            self.digests[run_segments[::2]].tolist(),
            bounds[::2],
            bounds[1::2] + window - 1,
        )
