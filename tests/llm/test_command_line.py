from calltide.llm.__main__ import QUERIES, main


def test_cli_writes_or_prints_all_query_rows(spark, sample_dir, tmp_path, capsys):
    assert len(QUERIES) == 10
    main(["shuffled_shards", sample_dir, "--output", str(tmp_path / "shards")])
    main(["shuffled_shards", sample_dir])
    printed_count = capsys.readouterr().out.count("|rows|")
    doc_count = spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    assert (
        printed_count
        == spark.read.parquet(str(tmp_path / "shards")).count()
        == doc_count
    )
