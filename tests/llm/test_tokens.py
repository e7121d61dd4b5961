import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from calltide.llm import queries
from calltide.llm.tokens import counts, merger
from calltide.llm.tokens.compiler import compile_tokenizer
from calltide.llm.tokens.scan import Scan
from tests.llm.corpus import in_order

FRAGMENTS = [
    *"'stmdrvel  \n\t\xa0\x85\x1c\0a1٣!-=é中😀",
    "re",
    "ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def compiled():
    return compile_tokenizer(queries.tokenizer_path())


def assert_matches_library_tokenizer(compiled, library_tokenizer, texts):
    expected = [
        encoding.ids
        for encoding in library_tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert compiled.count(texts) == list(map(len, expected))
    assert [
        np.frombuffer(ids, "<u4").tolist() for ids in compiled.encode(texts)
    ] == expected


class SumModuloFive:
    """Transducer that tracks a running sum modulo 5 and emits the carry.

    The state depends on all previous input, so a chunk's entry state cannot be guessed.
    """

    def step(self, states, symbols):
        return (states + symbols) % 5, (states + symbols) // 5


@given(st.lists(st.integers(0, 9), max_size=200), st.integers(1, 40))
def test_chunked_scan_matches_sequential_scan(symbols, chunk_length):
    prefix_sums = np.cumsum([0, *symbols])
    scan = Scan(SumModuloFive(), np.array(symbols, np.int64), chunk_length)
    assert scan.states().tolist() == (prefix_sums[1:] % 5).tolist()
    assert scan.output().tolist() == np.diff(prefix_sums // 5).tolist()
    assert (
        scan.totals_before(np.arange(len(prefix_sums))).tolist()
        == (prefix_sums // 5).tolist()
    )


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_encoding_matches_library_for_arbitrary_text(
    compiled, library_tokenizer, texts
):
    assert_matches_library_tokenizer(compiled, library_tokenizer, texts)


def test_encoding_matches_library_across_chunk_boundaries(compiled, library_tokenizer):
    letters = "".join(np.random.default_rng(0).choice(list("abcdefgh"), 9000))
    texts = ["a" * 5000, "-" * 3001, " " * 999 + "x", "ÃÂ" * 700, "0" * 777, letters]
    assert_matches_library_tokenizer(compiled, library_tokenizer, texts)


def test_encoding_matches_library_for_entire_vocabulary(compiled, library_tokenizer):
    token_sequences = [[token] for token in range(library_tokenizer.get_vocab_size())]
    assert_matches_library_tokenizer(
        compiled, library_tokenizer, library_tokenizer.decode_batch(token_sequences)
    )


def test_encoding_matches_library_when_state_cache_is_full(
    compiled, library_tokenizer, monkeypatch
):
    monkeypatch.setattr(merger, "_MOST_STATES", 3)
    assert_matches_library_tokenizer(
        compiled, library_tokenizer, ["They've forgotten all transitions twice."]
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        compile_tokenizer(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_token_counts_match_library(
    spark, corpus_dir, corpus, library_tokenizer, monkeypatch
):
    monkeypatch.setattr(counts, "_SCAN_LENGTH", 50_000)
    expected = []
    for row in corpus:
        n_tokens = len(
            library_tokenizer.encode(row.text or "", add_special_tokens=False)
        )
        expected.append(
            (row.doc_id, len((row.text or "").encode()), n_tokens, n_tokens > 1024)
        )
    assert in_order(queries.token_counts(spark, corpus_dir).collect()) == in_order(
        expected
    )
