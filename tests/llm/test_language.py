import zlib

import numpy as np
import pytest

from calltide.llm import language, queries
from calltide.llm.language import Encoder, fit_languages
from tests.llm.corpus import prose

SYLLABLES = {
    "aa": "ka lo mi ren",
    "bb": "ak ol im ner",
    "cc": "да нет про ми",
    "dd": "山 川 人 の",
}


@pytest.mark.parametrize("slice_length", [1, 5, 2**19])
def test_profile_equals_sum_of_trigram_hypervectors(monkeypatch, slice_length):
    monkeypatch.setattr(language, "_SLICE_LENGTH", slice_length)
    monkeypatch.setattr(language, "_GRAMS_AT_ONCE", 3)
    encoder = Encoder(dimensions=100)

    def reference_profile(letters):
        vectors = 1 - 2 * encoder.letter_bits(list(map(ord, letters))).astype(int)
        return (
            np.roll(vectors[:-2], 2, 1) * np.roll(vectors[1:-1], 1, 1) * vectors[2:]
        ).sum(0)

    texts = ["Banana, ÉTÉ 42 ban!", "", "17", "x"]
    expected = np.array(
        [reference_profile(text) for text in (" banana été ban ", " ", " ", " x ")]
    )
    assert (encoder.profiles(texts) == expected).all()
    assert (encoder.total(texts) == expected.sum(axis=0)).all()


def test_distinguishes_languages_by_script_or_letter_order(spark):
    def make_docs(seeds, num_words):
        rows = [
            (prose(seed, num_words, SYLLABLES[lang]), lang)
            for lang in SYLLABLES
            for seed in seeds
        ]
        return spark.createDataFrame(rows, "text string, lang string")

    rows = (
        fit_languages(make_docs(range(5), 100))
        .predict(make_docs(range(5, 25), 6))
        .collect()
    )
    assert all(row.lang_pred == row.lang and 0 < row.score <= 1 for row in rows)


def test_only_texts_without_letters_are_undetermined(odd_docs):
    for row in fit_languages(odd_docs).predict(odd_docs).collect():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred == ("xx" if has_letter else "und")
        assert 0 <= row.score <= has_letter


def test_predicts_undetermined_without_training_data(odd_docs):
    predictions = fit_languages(odd_docs.filter("text is null")).predict(odd_docs)
    assert predictions.select("lang_pred", "score").distinct().collect() == [
        ("und", 0.0)
    ]


def test_raises_when_max_languages_is_exceeded(odd_docs):
    with pytest.raises(ValueError, match="more than 2"):
        fit_languages(odd_docs, language_column="source", max_languages=2)


def test_holdout_split_and_accuracy_on_sample_data(spark, larger_sample_dir):
    docs = queries.read_corpus_table(spark, larger_sample_dir)
    rows = (
        queries.document_languages(spark, larger_sample_dir)
        .join(docs, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98
