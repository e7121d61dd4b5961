import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from calltide.llm import queries
from calltide.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    first_fit_decreasing,
    pack_pieces,
)
from tests.llm.corpus import in_order


def sequence_lengths(pieces):
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece.offset, piece.length or 0)):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length or 0
    return list(lengths.values())


@given(st.lists(st.integers(0, 20), max_size=60))
def test_first_fit_decreasing_matches_linear_search(lengths):
    bin_loads, expected = [0] * len(lengths), {}
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        bin_index = next(
            i for i, load in enumerate(bin_loads) if load + lengths[item] <= 20
        )
        expected[item] = [bin_index, bin_loads[bin_index]]
        bin_loads[bin_index] += lengths[item]
    assert dict(enumerate(first_fit_decreasing(lengths, 20).tolist())) == expected


def test_rejects_item_exceeding_bin_capacity():
    with pytest.raises(ValueError, match="fits no bin"):
        first_fit_decreasing([21], 20)


def test_every_token_is_packed_exactly_once(
    spark, corpus_dir, corpus, library_tokenizer
):
    expected = []
    for row in corpus:
        ids = [
            *library_tokenizer.encode(row.text or "", add_special_tokens=False).ids,
            1,
        ]
        for start in range(0, len(ids), 2048):
            piece = np.array(ids[start : start + 2048], "<u4")
            expected.append(
                (row.doc_id, start, len(piece), zlib.crc32(piece), len(ids))
            )
    pieces = queries.packed_sequences(spark, corpus_dir).collect()
    assert in_order(piece[:5] for piece in pieces) == in_order(expected)
    lengths = sequence_lengths(pieces)
    assert max(lengths) <= 2048
    assert sum(lengths) > 0.97 * 2048 * len(lengths)


def test_duplicate_pieces_are_distributed_across_bounded_groups(spark):
    length = F.when(F.col("id") < 600, 3).when(F.col("id") > 600, F.col("id") % 11)
    pieces = spark.range(1000).select(length.alias("length"))
    packed = pack_pieces(pieces, capacity=10, group_size=100).collect()
    assert Counter(piece.sequence_id // 100 for piece in packed) == dict.fromkeys(
        range(10), 100
    )
    assert max(sequence_lengths(packed)) == 10
    repacked = pack_pieces(pieces.repartition(3), capacity=10, group_size=100).collect()
    assert in_order(repacked) == in_order(packed)


def test_sequences_decode_to_source_documents(spark, library_tokenizer):
    docs = spark.createDataFrame([("a b c d e f",), ("x y",), (None,)], "text string")
    pieces = tokenize_and_split(docs, queries.tokenizer_path(), end_id=0, length=6)
    sequences = assemble_sequences(
        pack_pieces(pieces, capacity=6), pad_id=30, capacity=6
    )
    decoded = [
        (
            library_tokenizer.decode(np.frombuffer(row.ids, "<u4")),
            row.n_tokens,
            row.piece_offsets,
        )
        for row in sequences.orderBy("sequence_id").collect()
    ]
    assert decoded == [("a b c d e f", 6, [0]), ("x y!!!?", 5, [0, 3, 4])]
