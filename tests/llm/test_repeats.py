import random
from collections import Counter
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from calltide.llm import queries
from calltide.llm.repeats.collection import SegmentCollection
from calltide.llm.repeats.removal import remove_repeats
from calltide.llm.repeats.search import RepeatSearch
from tests.llm.corpus import in_order, prose

SYMBOLS = [b"aaaaaaaa", b"aaaaaaab", b"aaabaaaa", b"baaaaaaa", bytes(8), b"\xff" * 8]


def reference_remove_repeats(texts, window):
    """Yield the removed spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    ngrams_by_text = [
        [data[i : i + window] for i in range(len(data) - window + 1)]
        for data in encoded
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_text for ngram in ngrams)
    for data, ngrams in zip(encoded, ngrams_by_text):
        removed = np.zeros(len(data), bool)
        for start in (
            start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
        ):
            removed[start : start + window] = True
        edges = np.flatnonzero(np.diff(removed, prepend=False, append=False)).tolist()
        yield list(zip(edges[::2], edges[1::2])), np.frombuffer(data, np.uint8)[
            ~removed
        ].tobytes()


def assert_matches_reference(spark, texts, search):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = remove_repeats(docs, search).orderBy("doc_id").collect()
    actual = [(list(map(tuple, row.spans)), row.kept_bytes) for row in rows]
    assert actual == list(reference_remove_repeats(texts, search.window))


@given(
    st.lists(st.lists(st.sampled_from(SYMBOLS), min_size=1).map(b"".join), min_size=1)
)
def test_inserting_columns_sorts_all_suffixes(strings):
    strings = sorted(strings, key=len, reverse=True)
    collection = SegmentCollection.of(
        [
            {"digest": bytes(16), "copies": 1, "data": data, "anchor_at": 0}
            for data in strings
        ]
    )
    while len(collection.columns):
        collection.insert_columns(3)
        collection = SegmentCollection.from_bytes(collection.to_bytes())

    suffixes = sorted(
        (data[start:], string_id, start)
        for string_id, data in enumerate(strings)
        for start in range(0, len(data) + 1, 8)
    )
    preceding_symbols = [
        strings[string_id][:start][-8:] for _, string_id, start in suffixes
    ]
    lcp_lengths = [
        len(commonprefix([a[0], b[0]])) for a, b in zip(suffixes, suffixes[1:])
    ]
    assert list(zip(*collection.suffix_array())) == [
        (string_id, start) for _, string_id, start in suffixes
    ]
    assert collection.alphabet[collection.bwt].tolist() == list(
        map(int.from_bytes, preceding_symbols)
    )
    assert collection.lcp.tolist() == [0, *lcp_lengths]


def test_repeat_removal_matches_reference(spark, corpus_dir, corpus):
    expected = []
    for row, (spans, kept_bytes) in zip(
        corpus, reference_remove_repeats([row.text for row in corpus], 200)
    ):
        size = len((row.text or "").encode())
        expected.append(
            (
                row.doc_id,
                size,
                size - len(kept_bytes),
                len(spans),
                sha256(kept_bytes).hexdigest(),
            )
        )
    assert in_order(queries.repeated_passages(spark, corpus_dir).collect()) == in_order(
        expected
    )


@pytest.mark.parametrize("window", [8, 13])
def test_removes_random_repeats_at_every_alignment(spark, window):
    rng = random.Random(window)
    texts = [
        "".join(rng.choices("a\0é", k=rng.randrange(70))) for _ in range(window**2)
    ]
    assert_matches_reference(
        spark, texts, RepeatSearch(window, collection_size=9, columns_per_pass=1)
    )


def test_removes_frequent_passage_with_small_collection_size(spark):
    passage = prose("passage", 70)
    line = prose("line", 20)
    texts = [
        prose(n, 40) + (passage if n % 3 else line) + prose(f"end {n}", 40)
        for n in range(60)
    ]
    assert_matches_reference(spark, texts, RepeatSearch(collection_size=4))


def test_repeat_requires_full_window_within_one_document(spark):
    digits = "".join(random.Random(0).choices("0123456789", k=900))
    short = digits[:199]
    exact = digits[300:500]
    split = digits[600:]
    texts = [
        f"a{short}b",
        f"c{short}d",
        f"e{exact}f",
        exact,
        split,
        split[:150],
        split[150:],
    ]
    texts += ["x" * 200, "y" * 201]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    removed_counts = [
        row.n_removed for row in remove_repeats(docs).orderBy("doc_id").collect()
    ]
    assert removed_counts == [0, 0, 200, 200, 0, 0, 0, 0, 201]


def test_kept_text_excludes_partial_utf8_characters(spark):
    texts = ["aé12345678😀b", "cũ12345678😁d", None, "é"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = remove_repeats(docs, RepeatSearch(window=8)).orderBy("doc_id").collect()
    assert rows[0].kept_bytes == b"a\xc3\x80b"
    assert [row.kept_text for row in rows] == ["ab", "cd", None, "é"]
