"""Multi-pass BWT construction for many collections using sequential I/O.

Each pass streams collections from the table written by the previous pass, inserts more columns
into each, and writes them out. A task therefore holds one collection in memory at a time, and
losing an executor only requires recomputing part of one pass.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from calltide.llm.repeats.collection import SYMBOL_BYTES, SegmentCollection
from calltide.llm.tasks import batch_by_length

Batches = Iterator[pa.RecordBatch]


def _build_collections(batches: Batches, size: int) -> Iterator[SegmentCollection]:
    """Yield collections of about ``size`` segments, keeping each anchor's segments together."""
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    anchor_groups = (list(group) for _, group in groupby(rows, itemgetter("anchor")))
    for groups in batch_by_length(anchor_groups, size):
        yield SegmentCollection.of(list(chain.from_iterable(groups)))


def _deserialize_collections(batches: Batches) -> Iterator[SegmentCollection]:
    for serialized in chain.from_iterable(batch["collection"] for batch in batches):
        yield SegmentCollection.from_bytes(serialized.as_py())


def _run_insert_pass(
    batches: Batches,
    read: Callable[[Batches], Iterator[SegmentCollection]],
    columns: int,
) -> Batches:
    for collection in read(batches):
        collection.insert_columns(columns)
        yield pa.record_batch({"collection": [collection.to_bytes()]})


def _run_final_pass(batches: Batches, window: int) -> Batches:
    for collection in _deserialize_collections(batches):
        collection.insert_columns(len(collection.columns))
        digests, starts, ends = collection.repeated_runs(window)
        yield pa.record_batch(
            {"key": pa.array(digests, pa.binary()), "start": starts, "end": ends}
        )


def find_repeated_ranges(
    segments: DataFrame,
    window: int,
    collection_size: int,
    columns_per_pass: int,
    store: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the byte ranges covered by repeated windows, with the segment digest as ``key``."""
    df = segments.repartition("anchor").sortWithinPartitions("anchor")
    read = partial(_build_collections, size=collection_size)
    max_columns = 2 * window // SYMBOL_BYTES
    for _ in range(max((max_columns - 1) // columns_per_pass, 1)):
        run_pass = partial(_run_insert_pass, read=read, columns=columns_per_pass)
        df = store(df.mapInArrow(run_pass, "collection binary"))
        read = _deserialize_collections
    return df.mapInArrow(
        partial(_run_final_pass, window=window), "key binary, start long, end long"
    )
