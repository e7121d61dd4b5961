from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from calltide.llm import queries
from calltide.llm.quality import BAD, fit_label_model, judge_quality
from tests.llm.corpus import in_order, prose, split_words


def reference_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        duplicate_lines,
        len(repeated),
        failed,
    )


def test_quality_counts_match_reference(spark, corpus_dir, corpus):
    rows = queries.quality_verdicts(spark, corpus_dir).collect()
    expected = [(row.doc_id, *reference_quality_counts(row.text)) for row in corpus]
    assert in_order(row[:7] for row in rows) == in_order(expected)
    assert all(row.kept == (not row.base_failed and row.quality >= 0.5) for row in rows)


def test_predictions_match_held_out_labels(spark, larger_sample_dir):
    labels = queries.read_corpus_table(spark, larger_sample_dir, "labels")
    predictions = queries.quality_verdicts(spark, larger_sample_dir).drop("quality")
    rows = predictions.filter("not base_failed").join(labels, "doc_id").collect()
    assert np.mean([row.kept for row in rows if row.quality == 1]) > 0.99
    assert np.mean([row.kept for row in rows if row.quality == 0]) < 0.1


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracy_on_good = [0.95, 0.9, 0.6, 0.8, 0.99]
    accuracy_on_bad = [0.9, 0.7, 0.55, 0.95, 0.5]
    is_good = rng.random((20_000, 1)) < 0.7
    is_correct = rng.random((20_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((20_000, 5)) < 0.8)
    model = fit_label_model(spark.createDataFrame(votes.tolist(), list("abcde")))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.03)


def test_clean_corpus_is_retained_despite_one_negative_vote(spark):
    texts = [prose("unpunctuated").replace(".", ""), *map(prose, range(50))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = judge_quality(docs).orderBy("doc_id").collect()
    assert rows[0].votes.lines_end_sentences == BAD
    assert all(row.kept for row in rows)


def test_rejects_too_many_rules(odd_docs):
    with pytest.raises(ValueError, match="at most"):
        judge_quality(
            odd_docs.limit(1), rules={f"rule_{n}": F.lit(1) for n in range(13)}
        )
