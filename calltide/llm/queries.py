"""Queries that run each corpus operator with production settings on tables in a data directory."""

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from calltide.llm.columns import utf8_bytes
from calltide.llm.embeddings import group_similar_vectors
from calltide.llm.language import fit_languages
from calltide.llm.mixing import Mixture, list_sources, mix_sources
from calltide.llm.packing import tokenize_and_split, pack_pieces
from calltide.llm.quality import judge_quality
from calltide.llm.repeats.removal import remove_repeats
from calltide.llm.sharding import assign_shards
from calltide.llm.simhash import group_near_duplicates
from calltide.llm.tokens.counts import count_tokens
from calltide.llm.toxicity import fit_toxicity
from calltide.operators.joins import broadcast_if_small

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
END_OF_DOCUMENT_ID = 1
TOXICITY_THRESHOLD = 0.7
SHARDS = 24

# Source weights (assigned round-robin), mixture size relative to the corpus, and the epoch cap.
MIX_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MIX_EPOCHS = 2


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(folder: str | None = None) -> str:
    """Return the production tokenizer's path in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def standard_mix(docs: DataFrame) -> Mixture:
    """Build the production mixture, cycling weights 3, 1, 2 over the sources sorted by name."""
    weights = dict(zip(list_sources(docs), cycle(MIX_WEIGHTS)))
    return mix_sources(docs, weights, volume=MIX_VOLUME, max_epochs=MIX_EPOCHS)


def standard_pieces(docs: DataFrame) -> DataFrame:
    """Split documents into pieces with the production tokenizer and add a token id checksum."""
    pieces = tokenize_and_split(
        docs.select("doc_id", "text"), tokenizer_path(), END_OF_DOCUMENT_ID
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the token limit."""
    return count_tokens(read_corpus_table(spark, data_dir), tokenizer_path()).select(
        "doc_id",
        F.length(utf8_bytes("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count, component and ``kept`` flag at cosine similarity 0.95."""
    grouped = group_similar_vectors(read_corpus_table(spark, data_dir, "embeddings"))
    return grouped.select("vec_id", "n_links", "component_id", "kept")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the documents from training."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    held_out = _is_held_out(3, 1)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    labels = broadcast_if_small(labels.select("doc_id", "toxic").distinct())
    model = fit_toxicity(docs.filter(~held_out).join(labels, "doc_id"))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("offending").alias("n_offending"),
        F.get("offending", 0).text.alias("first_offending"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's sequence and offset after packing into 2,048-token sequences."""
    packed = pack_pieces(
        standard_pieces(read_corpus_table(spark, data_dir)).drop("ids")
    )
    return packed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and near-duplicate group (Hamming distance <= 3)."""
    grouped = group_near_duplicates(read_corpus_table(spark, data_dir))
    return grouped.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings; return per-document counts and a hash of what remains."""
    return remove_repeats(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _is_held_out(4, 2)
    predictions = fit_languages(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in 24 shuffled shards whose row counts differ by at most one."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return assign_shards(docs, SHARDS).select(
        "doc_id",
        (F.length(utf8_bytes("text")).cast("long") + 8).alias("size"),
        F.crc32(utf8_bytes("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text metrics, filter flags and quality score."""
    scored = judge_quality(read_corpus_table(spark, data_dir).select("doc_id", "text"))
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored.select("doc_id", *metric_columns, "base_failed", "kept", "quality")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    mixture = standard_mix(
        read_corpus_table(spark, data_dir).select("doc_id", "text", "source")
    )
    sampled_words = mixture.mixed.groupBy("row_number").agg(
        F.sum("words").alias("taken")
    )
    doc_stats = mixture.documents.join(sampled_words, "row_number", "left").fillna(
        {"taken": 0}
    )
    return doc_stats.select("doc_id", "size", "source_size", "target", "taken")
