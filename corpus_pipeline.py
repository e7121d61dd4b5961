"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output and the input table directory.
All stages but the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calltide.llm.packing import pack_pieces
from calltide.llm.quality import judge_quality
from calltide.llm.queries import read_corpus_table, standard_mix, standard_pieces
from calltide.llm.repeats.removal import remove_repeats
from calltide.llm.simhash import drop_near_duplicates
from calltide.sources.scratch import materialize, temporary_tables

_OPERATOR_INPUT_COLUMNS = ("doc_id", "text", "source")


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Pack passthrough columns into a struct so that operator outputs cannot overwrite them."""
    passthrough = F.struct("*").dropFields("text")
    return docs.select(*_OPERATOR_INPUT_COLUMNS, passthrough.alias("others"))


def _restore_columns(
    df: DataFrame, docs: DataFrame, *, recount: bool = False
) -> DataFrame:
    """Restore the columns of ``docs``. ``recount`` recomputes ``n_chars`` for modified text."""
    columns = {name: F.col("others")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if recount:
        columns["n_chars"] = F.length("text").cast("long")
    return df.select(*(columns[name].alias(name) for name in docs.columns))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including all with null or empty text."""
    return _restore_columns(
        judge_quality(_pack_passthrough_columns(docs)).filter("kept"), docs
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the lowest id (nulls last) per SimHash group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate 200-byte substrings and drop documents that become empty as a result.

    Null and empty texts pass through unchanged.
    """
    deduplicated = remove_repeats(_pack_passthrough_columns(docs))
    retained = deduplicated.filter(
        (F.size("spans") == 0) | (F.col("n_removed") < F.col("n_bytes"))
    )
    return _restore_columns(
        retained.withColumn("text", F.col("kept_text")), docs, recount=True
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents into shards by source weight, returning one row per occurrence.

    Upsampled documents keep their original id. Documents with no words are excluded.
    """
    return _restore_columns(
        standard_mix(_pack_passthrough_columns(docs)).mixed, docs, recount=True
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's chunks with token ids, sequence and offset. Null text counts as empty."""
    return pack_pieces(standard_pieces(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    with temporary_tables(spark) as write_temp_table:
        for _, stage in upstream_stages:
            docs = write_temp_table(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
