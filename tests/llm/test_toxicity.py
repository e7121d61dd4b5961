import numpy as np
import pytest

from calltide.llm import queries
from calltide.llm.toxicity import fit_toxicity
from tests.llm.corpus import prose

# Synthetic placeholders for real insults.
INSULTS = ["grobnik", "fleemer", "zurtle"]
LABELLED_SCHEMA = "text string, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    clean = [(f"{prose(n)} You are a friend. {prose(-n - 0.5)}", 0) for n in range(150)]
    toxic = [
        (f"{prose(n)} You are a {INSULTS[n % 3]}! {prose(n + 0.5)}", 1)
        for n in range(45)
    ]
    edge_cases = [
        (None, 0),
        (None, 1),
        ("", 1),
        (prose("unlabelled"), None),
        (prose("mislabelled"), 1),
    ]
    examples = spark.createDataFrame(
        clean + toxic + edge_cases + toxic[:1] * 100, LABELLED_SCHEMA
    )
    return fit_toxicity(examples, max_examples=180)


def test_identifies_toxic_sentence_from_document_level_labels(spark, model):
    texts = [
        "Kalo mi. You are a friend.\nWhat a GROBNIK, ren! Va tus.",
        "You are a friend.",
    ]
    toxic, clean = model.score(
        spark.createDataFrame(zip(texts), "text string")
    ).collect()
    assert [(sentence.position, sentence.text) for sentence in toxic.offending] == [
        (2, "What a GROBNIK, ren!")
    ]
    assert toxic.score > 0.9
    assert clean.score < 0.01
    assert clean.offending == []


def test_document_score_is_noisy_or_of_sentence_scores(odd_docs, model):
    for row in model.score(odd_docs, sentence_threshold=0).collect():
        assert row.score == pytest.approx(
            1 - np.prod([1 - sentence.score for sentence in row.offending])
        )
        assert (row.score == 0) == (not (row.text or "").strip())


def test_classifies_long_documents_correctly(spark, model):
    texts = [prose("long", 30_000), prose("long", 30_000) + " Zurtle."]
    clean, toxic = model.score(
        spark.createDataFrame(zip(texts), "text string")
    ).collect()
    assert clean.score < 0.5 < 0.9 < toxic.score


def test_learns_rare_insults_despite_near_duplicate_examples(spark):
    original = " ".join(f"Rare{n}." for n in range(300)) + f" {INSULTS[0]}!"
    examples = [(f"{original} Copy{n}.", 1) for n in range(40)]
    examples += [(f"{prose(n)} {INSULTS[n % 3]}!", 1) for n in range(36)]
    examples += [(prose(n), 0) for n in range(400)]
    fitted = fit_toxicity(
        spark.createDataFrame(examples, LABELLED_SCHEMA), max_cues=100
    )
    texts = spark.createDataFrame(zip([*INSULTS, "Rare0. Rare1."]), "text string")
    assert [row.score > 0.7 for row in fitted.score(texts).collect()] == [
        True,
        True,
        True,
        False,
    ]


def test_stem_generalizes_to_unseen_word_forms(spark):
    examples = [(f"{prose(n)} You {INSULTS[0]}{n}!", 1) for n in range(30)]
    examples += [(f"{prose(n)} You friend{n}!", 0) for n in range(200)]
    fitted = fit_toxicity(spark.createDataFrame(examples, LABELLED_SCHEMA))
    texts = spark.createDataFrame(zip(["You grobniks!", "You friends!"]), "text string")
    assert [row.score > 0.7 for row in fitted.score(texts).collect()] == [True, False]


def test_single_form_insult_does_not_match_by_prefix(spark, model):
    texts = spark.createDataFrame(zip(["Grob fleet grobnia zurtles."]), "text string")
    assert model.score(texts).first().score < 0.01


def test_single_class_training_data_yields_low_scores(spark, odd_docs):
    fitted = fit_toxicity(spark.createDataFrame([("Grobnik.", 1)], LABELLED_SCHEMA))
    assert (
        fitted.score(odd_docs).filter("score between 0 and 0.1").count()
        == odd_docs.count()
    )


def test_recall_and_false_positive_rate_on_held_out_documents(spark, larger_sample_dir):
    labels = queries.read_corpus_table(spark, larger_sample_dir, "labels")
    scores = queries.toxicity_scores(spark, larger_sample_dir)
    rows = scores.filter("held_out").join(labels, "doc_id").collect()
    assert np.mean([row.predicted for row in rows if row.toxic]) > 0.7
    assert np.mean([row.predicted for row in rows if not row.toxic]) < 0.03
