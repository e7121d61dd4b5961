import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from calltide.llm import queries
from calltide.llm.permutation import permute, unpermute
from calltide.llm.rows import number_rows
from calltide.llm.sharding import assign_shards, row_number_at, write_shards
from tests.llm.corpus import in_order


def test_permutation_round_trips_for_every_size(spark):
    size, key = F.col("size"), F.lit(7)
    indexes = spark.range(1, 150).toDF("size")
    indexes = indexes.withColumn("index", F.explode(F.sequence(F.lit(0), size - 1)))
    permuted = indexes.withColumn("position", permute(F.col("index"), size, key))
    positions_by_size = defaultdict(list)
    for row in permuted.withColumn(
        "back", unpermute(F.col("position"), size, key)
    ).collect():
        assert row.back == row["index"]
        positions_by_size[row.size].append(row.position)
    assert all(
        sorted(positions) == list(range(n))
        for n, positions in positions_by_size.items()
    )


def test_permutations_are_uncorrelated_with_input_order_and_each_other(spark):
    permutations = [permute(F.col("id"), F.lit(5000), F.lit(key)) for key in (0, 1)]
    columns = np.array(spark.range(5000).select("id", *permutations).collect()).T
    assert np.abs(np.triu(np.corrcoef(columns), 1)).max() < 0.05


def test_permutation_scales_to_trillion_rows_without_lookup_table(spark):
    size, key = F.lit(10**12 + 7), F.lit(0)
    permuted = spark.range(10**12 - 100, 10**12).withColumn(
        "to", permute(F.col("id"), size, key)
    )
    assert (
        permuted.filter((unpermute(F.col("to"), size, key) == F.col("id"))).count()
        == 100
    )


def test_shards_are_balanced_with_contiguous_slots(spark, corpus_dir, corpus):
    rows = queries.shuffled_shards(spark, corpus_dir).collect()
    texts = [(row.doc_id, (row.text or "").encode()) for row in corpus]
    expected = [
        (doc_id, len(data) + 8, zlib.crc32(data), "rows") for doc_id, data in texts
    ]
    assert in_order(row[:4] for row in rows) == in_order(expected)
    assignments = sorted((row.slot, row.shard) for row in rows)
    assert assignments == [divmod(position, 24) for position in range(len(rows))]


def test_shard_assignment_depends_only_on_rows_and_seed(odd_docs):
    baseline = in_order(assign_shards(odd_docs, 5).collect())
    assert in_order(assign_shards(odd_docs.repartition(7), 5).collect()) == baseline
    assert in_order(assign_shards(odd_docs, 5, seed=1).collect()) != baseline


def test_slots_map_to_row_numbers_and_files_are_sorted_by_slot(spark, tmp_path):
    sharded = assign_shards(spark.range(200).toDF("doc_id"), 3, seed=4)
    row_number = row_number_at(F.col("shard"), F.col("slot"), 3, 200, seed=4)
    assert sharded.filter(row_number == F.col("doc_id")).count() == 200
    write_shards(sharded, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=2").glob("*.parquet"))
    assert [
        n for file in files for n in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(66))


def test_identical_rows_are_numbered_across_multiple_tasks(spark, uncoalesced):
    numbered, total = number_rows(
        spark.range(0, 800, 1, 8).select(F.lit(1).alias("id")), ["id"]
    )
    assert sorted(row.number for row in numbered.collect()) == list(range(total))
    assert len(numbered.inputFiles()) >= 4


def test_rejects_zero_shards(odd_docs):
    with pytest.raises(ValueError, match="at least one"):
        assign_shards(odd_docs, 0)
