"""Minimizer-based text segmentation that assigns identical windows to the same anchor.

A window's anchor is its minimizer (Roberts et al., Bioinformatics, 2004): a substring chosen using
only the window's content. Adjacent windows usually share an anchor, and a segment is the byte range
covered by such a run of windows. Every window therefore belongs to exactly one segment and can
only repeat if its anchor does.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest, xxh3_128_digest

# Anchors are selected by hashing their first eight bytes, so they must be at least that long.
MIN_ANCHOR_BYTES = 8

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(2**16 - 1)
_WINDOW_BATCH_SIZE = 2**15
_ROW_BATCH_SIZE = 2**16

_SEGMENT_SCHEMA = pa.schema(
    {
        "key": pa.binary(),
        "copies": pa.int64(),
        "start": pa.int32(),
        "length": pa.int32(),
        "anchor_at": pa.int32(),
        "anchor": pa.int64(),
        "digest": pa.binary(),
    }
)


def _iter_anchor_runs(
    data: bytes, window: int, anchor_bytes: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the start, end and anchor offsets of each run of windows that share an anchor."""
    num_candidates = window - anchor_bytes + 1
    for offset in range(0, len(data) - window + 1, _WINDOW_BATCH_SIZE):
        num_windows = min(len(data) - window + 1 - offset, _WINDOW_BATCH_SIZE)
        prefixes = np.ndarray(
            num_windows + num_candidates - 1, "<u8", data, offset, strides=(1,)
        )
        minima = prefixes * _HASH_MULTIPLIER & ~_POSITION_MASK | np.arange(
            len(prefixes), dtype=np.uint64
        )
        num_compared = 1
        while step := min(num_compared, num_candidates - num_compared):
            minima = np.minimum(minima[:-step], minima[step:])
            num_compared += step
        boundaries = (np.flatnonzero(minima[1:] != minima[:-1]) + 1).tolist()
        starts = [0, *boundaries]
        ends = [*boundaries, num_windows]
        for start, end, anchor_start in zip(
            starts, ends, (minima[starts] & _POSITION_MASK).tolist()
        ):
            yield offset + start, offset + end + window - 1, offset + anchor_start


def describe_segments(texts: DataFrame, window: int, anchor_bytes: int) -> DataFrame:
    """Return segment metadata, without the bytes, for texts with ``key``, ``copies`` and ``data``.

    ``anchor`` is a hash of the anchor, ``anchor_at`` is its byte offset within the segment, and
    ``digest`` is a 128-bit hash of the whole segment.
    """

    def iter_segments(batch: pa.RecordBatch) -> Iterator[tuple]:
        for row in zip(batch["key"], batch["copies"], batch["data"]):
            key, copies, data = (value.as_py() for value in row)
            for start, end, anchor_start in _iter_anchor_runs(
                data, window, anchor_bytes
            ):
                anchor = (
                    xxh3_64_intdigest(data[anchor_start : anchor_start + anchor_bytes])
                    >> 1
                )
                digest = xxh3_128_digest(data[start:end])
                yield key, copies, start, end - start, anchor_start - start, anchor, digest

    def segment_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in batched(iter_segments(batch), _ROW_BATCH_SIZE):
                yield pa.RecordBatch.from_struct_array(
                    pa.array(rows, pa.struct(_SEGMENT_SCHEMA))
                )

    return texts.mapInArrow(segment_partition, from_arrow_schema(_SEGMENT_SCHEMA))
