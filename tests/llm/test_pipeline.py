from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from calltide.sources.scratch import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    INTERNAL_COLUMN_NAMES,
    make_document,
    prose,
    split_words,
)

STAGES = dict(corpus_pipeline.STAGES)
RESULT_NAMES = [
    "kept",
    "quality",
    "spans",
    "size",
    "shard",
    "slot",
    "length",
    "fingerprint",
]


def test_each_stage_produces_expected_output(spark, tmp_path, library_tokenizer):
    passage = prose("passage", 60)
    long_text = prose("near", 3000)
    clean = {n: prose(n) for n in range(40)} | {40: long_text}
    with_passage = {n: f"{prose(n)}\n{passage}\n{prose(n + 0.5)}" for n in (50, 51)}
    duplicates = {60: clean[0], 61: long_text + " More."}
    low_quality = {
        n: prose(n).replace(" ", "### ").replace(".", "$$$") for n in (70, 71, 72)
    } | {73: None}
    texts = clean | with_passage | duplicates | low_quality
    rows = [make_document(n, text, source="ab"[n % 2]) for n, text in texts.items()]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    results = []
    for stage in STAGES.values():
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        docs = materialize(stage(spark, docs, str(tmp_path)))
        results.append(docs.collect())
    filtered, deduplicated, without_repeats, mixed, packed = results

    assert sorted(row.doc_id for row in filtered) == sorted(
        clean | with_passage | duplicates
    )
    assert sorted(row.doc_id for row in deduplicated) == sorted(clean | with_passage)
    for row in without_repeats:
        assert row.n_chars == len(row.text) and passage[:100] not in row.text
        assert row.text == clean.get(row.doc_id) or row.text.startswith(
            prose(row.doc_id)[:-20]
        )
    word_counts = [
        sum(len(split_words(row.text)) for row in stage)
        for stage in (without_repeats, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], abs=1)
    encodings = library_tokenizer.encode_batch(
        [row.text for row in mixed], add_special_tokens=False
    )
    packed_ids = np.frombuffer(b"".join(piece.ids for piece in packed), "<u4").tolist()
    assert Counter(packed_ids) == Counter(
        token for encoding in encodings for token in [*encoding.ids, 1]
    )


@pytest.mark.parametrize("name", STAGES)
def test_each_stage_handles_edge_cases_and_column_collisions(
    spark, odd_docs, odd_corpus_dir, name
):
    extra_columns = dict.fromkeys(INTERNAL_COLUMN_NAMES + RESULT_NAMES, F.lit("mine"))
    docs = odd_docs.withColumns(extra_columns)
    result = materialize(STAGES[name](spark, docs, odd_corpus_dir))
    assert result.count() > 30
    if name != "packing":
        assert result.dtypes == docs.dtypes
        assert result.select(*extra_columns).distinct().collect() == [
            ("mine",) * len(extra_columns)
        ]


def test_empty_corpus_produces_no_sequences(spark, odd_docs, tmp_path):
    odd_docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_packing_efficiency_on_sample_corpus(spark, sample_dir):
    lengths = (
        corpus_pipeline.run(spark, sample_dir).groupBy("sequence_id").sum("length")
    )
    max_length, mean_length = (
        lengths.toDF("id", "n").agg(F.max("n"), F.avg("n")).first()
    )
    assert 0.97 * 2048 < mean_length <= max_length <= 2048
