from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle
from math import comb

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from calltide.llm import queries
from calltide.llm.mixing import mix_sources
from calltide.llm.quotas import capped_shares, multivariate_hypergeometric, shard_draws
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_document,
    in_order,
    prose,
    split_words,
)


def reference_mixture_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, total, capped = (
        dict(zip(names, cycle([3, 1, 2]))),
        1.5 * sum(sizes.values()),
        {},
    )
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        scale = (total - sum(capped.values())) / sum(uncapped.values())
        over_cap = {
            name: 2 * sizes[name]
            for name in uncapped
            if scale * uncapped[name] > 2 * sizes[name]
        }
        if not over_cap:
            return capped | {name: scale * weight for name, weight in uncapped.items()}
        capped |= over_cap


def test_capped_shares_redistributes_excess():
    caps = list(map(Fraction, [10, 100, 45, 100]))
    assert capped_shares(Fraction(90), [3, 1, 2, 0], caps) == [10, 35, 45, 0]
    assert capped_shares(Fraction(900), [3, 1, 2, 0], caps) == [10, 100, 45, 0]


def test_draws_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    population = np.array([3, 0, 2, 4])
    observed = Counter(
        tuple(multivariate_hypergeometric(rng, population, 4)) for _ in range(5000)
    )
    for sample, count in observed.items():
        probability = np.prod(list(map(comb, population, sample))) / comb(9, 4)
        assert count / 5000 == pytest.approx(probability, abs=0.02)


@given(
    st.lists(st.integers(0, 20) | st.integers(0, 10**12), max_size=5), st.integers(1, 9)
)
def test_each_draw_is_assigned_to_exactly_one_shard(quotas, num_shards):
    assigned = np.zeros(len(quotas), np.int64)
    totals = []
    for shard in range(num_shards):
        start_offsets, counts = shard_draws(quotas, shard, num_shards, seed=-3)
        assert (start_offsets == assigned).all() and (counts >= 0).all()
        assigned += counts
        totals.append(counts.sum())
    assert assigned.tolist() == quotas
    assert max(totals) - min(totals) <= 1


def test_each_source_meets_its_target_word_count(spark, corpus_dir, corpus):
    sizes = Counter()
    for row in corpus:
        sizes[row.source] += len(split_words(row.text))
    targets = {
        sizes[name]: target for name, target in reference_mixture_targets(sizes).items()
    }
    assert len(targets) == len(sizes)

    rows = queries.source_mix(spark, corpus_dir).collect()
    expected = [
        (row.doc_id, len(split_words(row.text)), sizes[row.source]) for row in corpus
    ]
    assert in_order(row[:3] for row in rows) == in_order(expected)
    sampled_words = Counter()
    for row in rows:
        assert row.target == pytest.approx(targets[row.source_size])
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source_size] += row.taken
    assert sampled_words == pytest.approx(targets, abs=0.501)


def test_shards_are_shuffled_representative_and_deterministic(spark):
    sources = ["hot", "hot", "hot", None, "unwanted"]
    rows = [make_document(n, prose(n, 10), source=sources[n % 5]) for n in range(2000)]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)

    def collect_mix(docs, seed=0):
        settings = {
            "volume": 0.6007,
            "block_rows": 2,
            "shard_words": 3100,
            "seed": seed,
        }
        return mix_sources(docs, {"hot": 1, None: 1}, **settings).mixed.collect()

    mixed = collect_mix(docs)
    shards = defaultdict(list)
    for row in sorted(mixed, key=lambda row: row.slot):
        assert len(split_words(row.text)) == row.words and rows[row.doc_id][
            1
        ].startswith(row.text)
        shards[row.shard].append(row)
    assert Counter(row.words for row in mixed) == {10: 1200, 7: 2}
    assert len({(row.doc_id, row.epoch) for row in mixed}) == len(mixed)
    assert sorted(shards) == [0, 1, 2, 3]
    for shard_rows in shards.values():
        assert [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        is_hot_source = [row.source == "hot" for row in shard_rows[:150]]
        assert np.mean(is_hot_source) == pytest.approx(0.5, abs=0.2)
    assert in_order(collect_mix(docs.repartition(3))) == in_order(mixed)
    assert {row.doc_id for row in collect_mix(docs, seed=1)} != {
        row.doc_id for row in mixed
    }
