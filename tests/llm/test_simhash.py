import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from calltide.llm import queries, simhash
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_document,
    in_order,
    prose,
    split_words,
)
from tests.llm.graphs import min_reachable_ids


def reference_simhash(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def within_hamming_distance(fingerprints, distance):
    unsigned = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return np.bitwise_count(unsigned[:, None] ^ unsigned) <= distance


@given(st.text("aAÄä \n\x0b\x1c\xa0"), st.integers(1, 9))
def test_fingerprints_are_independent_of_block_boundaries(text, block_bytes):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(simhash, "_BLOCK_BYTES", block_bytes)
        assert simhash.compute_fingerprint(
            text.encode(), 3
        ) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_connected_components_match_all_pairs_comparison(spark, distance):
    rng, values = random.Random(distance), {0, 7, -1, -(2**63)}
    for _ in range(120):
        value = rng.getrandbits(64)
        for _ in range(4):
            values.add(value - 2**63)
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), distance + rng.randint(0, 1))
            )
    values = sorted(values)
    df = spark.createDataFrame([(value,) for value in values], "fingerprint long")
    adjacency = np.eye(len(values), dtype=bool)
    for a, b in simhash.link_fingerprints(df, distance).collect():
        adjacency[values.index(a), values.index(b)] = True
    assert not (adjacency & ~within_hamming_distance(values, distance)).any()
    assert min_reachable_ids(values, adjacency) == min_reachable_ids(
        values, within_hamming_distance(values, distance)
    )


def test_duplicate_groups_match_reference(spark, corpus_dir, corpus):
    ids = [row.doc_id for row in corpus]
    fingerprints = [reference_simhash(r.text) for r in corpus]
    groups = min_reachable_ids(ids, within_hamming_distance(fingerprints, 3))
    expected = zip(ids, (f"{value:016x}" for value in fingerprints), groups)
    assert in_order(
        queries.simhash_duplicates(spark, corpus_dir).collect()
    ) == in_order(expected)


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    long_text = prose("near", 3000)
    expected = [
        make_document(1, long_text),
        make_document(4, prose("repeated row")),
        make_document(5, prose("one id")),
        make_document(5, prose("two texts")),
        make_document(None, prose("no id")),
        make_document(6, None),
    ]
    duplicates = [
        make_document(2, long_text + " More."),
        make_document(None, long_text),
        make_document(7, " "),
    ]
    docs = spark.createDataFrame(expected * 2 + duplicates, DOCUMENT_SCHEMA)
    assert in_order(simhash.drop_near_duplicates(docs).collect()) == in_order(expected)
