"""Contract tests for all operators, covering extra columns, name collisions and empty input."""

import pytest
from pyspark.sql import functions as F

from calltide.llm import queries
from calltide.llm.embeddings import group_similar_vectors
from calltide.llm.language import fit_languages
from calltide.llm.packing import tokenize_and_split, pack_pieces
from calltide.llm.quality import judge_quality
from calltide.llm.repeats.removal import remove_repeats
from calltide.llm.sharding import assign_shards
from calltide.llm.simhash import drop_near_duplicates, group_near_duplicates
from calltide.llm.text_measures import compute_text_metrics
from calltide.llm.tokens.counts import count_tokens
from calltide.llm.toxicity import fit_toxicity
from tests.llm.corpus import INTERNAL_COLUMN_NAMES

OPERATORS = {
    "n_tokens": lambda docs: count_tokens(docs, queries.tokenizer_path()),
    "n_links": lambda docs: group_similar_vectors(docs, id_column="doc_id"),
    "offending": lambda docs: fit_toxicity(docs).score(docs),
    "offset": lambda docs: pack_pieces(
        tokenize_and_split(docs, queries.tokenizer_path(), 1)
    ),
    "spans": remove_repeats,
    "lang_pred": lambda docs: fit_languages(docs).predict(docs),
    "shard": lambda docs: assign_shards(docs, 3),
    "kept": judge_quality,
    "epoch": lambda docs: queries.standard_mix(docs).mixed.drop("words"),
}


@pytest.fixture(scope="module")
def docs(odd_docs):
    input_columns = {
        "toxic": F.col("doc_id") % 2,
        "embedding": F.array(F.lit(1.0), F.col("n_chars")),
    }
    return odd_docs.where("doc_id is distinct from 8").withColumns(input_columns)


@pytest.mark.parametrize("result", OPERATORS)
def test_preserves_passthrough_columns_regardless_of_name(docs, result):
    sentinel = F.create_map(F.lit("mine"), F.lit(1))
    extra_columns = [*INTERNAL_COLUMN_NAMES, "odd name.`"]
    df = OPERATORS[result](
        docs.withColumns(dict.fromkeys([*extra_columns, result.upper()], sentinel))
    )
    assert [name.lower() for name in df.columns].count(result) == 1
    values = df.first().asDict()
    assert values[result] != {"mine": 1}
    passthrough_columns = [
        name for name in extra_columns if (name, result) != ("words", "epoch")
    ]
    assert all(values[name] == {"mine": 1} for name in passthrough_columns)


@pytest.mark.parametrize("result", OPERATORS)
def test_empty_input_returns_empty_output(docs, result):
    assert OPERATORS[result](docs.where("doc_id = 0")).select(result).collect() == []


@pytest.mark.parametrize("operator", [group_near_duplicates, drop_near_duplicates])
def test_near_dedup_handles_column_name_collisions_and_empty_input(docs, operator):
    colliding_docs = docs.withColumns(
        dict.fromkeys([*INTERNAL_COLUMN_NAMES, "fingerprint"], F.lit("mine"))
    )
    assert operator(colliding_docs).count() == operator(docs).count()
    assert operator(docs.where("doc_id = 0")).collect() == []


def test_sharding_and_quality_run_no_python_on_executors(docs):
    for df in (
        assign_shards(docs, 3),
        judge_quality(docs),
        compute_text_metrics(docs, "text"),
    ):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not any(
            keyword in plan for keyword in ("Python", "Pandas", "Arrow", "ExistingRDD")
        )
