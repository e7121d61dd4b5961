"""Pack documents into training sequences using first-fit decreasing within random groups."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calltide.llm.columns import quotient
from calltide.llm.rows import number_rows, row_hash, unwrap_rows, wrap_rows
from calltide.llm.tokens.counts import token_ids
from calltide.sources.scratch import materialize

SEQUENCE_LENGTH = 2048
GROUP_SIZE = 4096

_ID_BYTES = 4


class TournamentTree:
    """Tracks each bin's remaining capacity. Internal nodes store the maximum of their subtree."""

    def __init__(self, n_bins: int, capacity: int):
        self._capacity = capacity
        self._leaves = 1 << max(n_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._leaves)

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it and return (bin, offset), in O(log n)."""
        remaining, node = self._room, 1
        if not 0 <= length <= remaining[node]:
            raise ValueError(
                f"an item of length {length} fits no bin of {self._capacity}"
            )
        while node < self._leaves:
            node = 2 * node if remaining[2 * node] >= length else 2 * node + 1
        placement = node - self._leaves, self._capacity - remaining[node]
        remaining[node] -= length
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement


def first_fit_decreasing(lengths: Sequence[int], capacity: int) -> np.ndarray:
    """Return one (bin, offset) row per item. Items of equal length are placed in input order."""
    bins = TournamentTree(len(lengths), capacity)
    placements = np.empty((len(lengths), 2), np.int64)
    for index in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        placements[index] = bins.place(lengths[index])
    return placements


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    *,
    length: int = SEQUENCE_LENGTH,
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split documents longer than ``length`` tokens.

    Each piece has its document's columns except the text, plus ``doc_tokens``, its ``start`` token
    offset, its ``length`` and its ``ids`` as little-endian unsigned 32-bit integers. A null or empty
    text produces one piece containing only ``end_id``. Duplicate rows produce separate pieces.
    """
    end_token = F.lit(end_id.to_bytes(_ID_BYTES, "little"))
    ids = F.concat(token_ids(docs.sparkSession, tokenizer_path, text_column), end_token)
    encoded = wrap_rows(docs, ids=ids).withColumn(
        "doc_tokens", quotient(F.length("ids"), _ID_BYTES)
    )
    starts = F.sequence(F.lit(0), F.length("ids") - 1, F.lit(length * _ID_BYTES))
    slices = F.transform(
        starts, lambda start: F.substring("ids", start + 1, length * _ID_BYTES)
    )
    pieces = encoded.select(
        "row", "doc_tokens", F.posexplode(slices).alias("piece", "ids")
    )
    return unwrap_rows(
        pieces,
        "doc_tokens",
        start=F.col("piece").cast("long") * length,
        length=quotient(F.length("ids"), _ID_BYTES),
        ids=F.col("ids"),
    ).drop(text_column)


def pack_pieces(
    pieces: DataFrame,
    *,
    capacity: int = SEQUENCE_LENGTH,
    group_size: int = GROUP_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Pack pieces contiguously into sequences by ``length``, adding ``sequence_id`` and ``offset``.

    Pieces are ordered by a seeded hash and assigned round-robin to groups of at most
    ``group_size``, which spreads duplicates across groups. Groups are packed independently; larger
    groups need less padding. Packing uses only the lengths, and the other columns are shuffled
    once, in the final join. Sequence ids are unique and deterministic, but not consecutive.

    A null length counts as 0, and a length above ``capacity`` raises an error. Empty input returns
    no rows.
    """
    length = F.coalesce("length", F.lit(0))
    sort_key = row_hash(pieces, seed)
    piece_id = F.monotonically_increasing_id()
    materialized = materialize(
        wrap_rows(pieces, piece=piece_id, length=length, draw=sort_key)
    )
    numbered, n_pieces = number_rows(materialized.drop("row"), ["draw"])
    n_groups = max(-(-n_pieces // group_size), 1)

    def pack_group(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        group = group.sort_by("number")
        bins, offsets = first_fit_decreasing(group["length"].to_pylist(), capacity).T
        sequence_ids = key[0].as_py() * group_size + bins
        return pa.table(
            {"piece": group["piece"], "sequence_id": sequence_ids, "offset": offsets}
        )

    grouped = (
        numbered.withColumn("group", F.col("number") % n_groups)
        .drop("draw")
        .groupBy("group")
    )
    placements = grouped.applyInArrow(
        pack_group, "piece long, sequence_id long, offset long"
    )
    return unwrap_rows(materialized.join(placements, "piece"), "sequence_id", "offset")


def assemble_sequences(
    packed: DataFrame, pad_id: int, *, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate packed pieces into one row per training sequence.

    ``ids`` is padded to ``capacity`` with ``pad_id``, ``n_tokens`` excludes the padding, and
    ``piece_offsets`` lists each piece's start offset for building an attention mask.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), pieces.alias("pieces")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padding = F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("piece_offsets"),
        F.rpad(ids, capacity * _ID_BYTES, padding).alias("ids"),
    )
