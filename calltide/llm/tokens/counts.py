"""Compute token counts and token ids for full texts using a tokenizer compiled to transducers.

Neither requires a shuffle. The compiled tokenizer is broadcast; its size depends on the vocabulary.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from calltide.llm.columns import unicode_text
from calltide.llm.tasks import batch_by_length, broadcast_object
from calltide.llm.tokens.compiler import compile_tokenizer

# Texts are scanned in batches of up to this many characters to limit per-task memory use.
_SCAN_LENGTH = 2**21


def _iter_scan_batches(batches: Iterator[pa.Array]) -> Iterator[list[str]]:
    for texts in batches:
        yield from batch_by_length((text.as_py() for text in texts), _SCAN_LENGTH)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, *, text_column: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the token count of each full text without inserting special tokens.

    Null or empty texts count as 0, and a special token's literal string counts as one. Texts of any
    length are split into chunks whose state maps are composed, so counts are exact even when a word
    spans many chunks. Rows are processed independently, and empty input produces empty output.
    """
    tokenizer = broadcast_object(docs.sparkSession, compile_tokenizer(tokenizer_path))

    @F.arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _iter_scan_batches(batches):
            yield pa.array(tokenizer.value.count(texts), pa.int64())

    return docs.withColumn("n_tokens", token_count(unicode_text(text_column)))


def token_ids(
    spark: SparkSession, tokenizer_path: str, text_column: str = "text"
) -> Column:
    """Return a binary column of token ids packed as little-endian uint32, empty for null texts."""
    tokenizer = broadcast_object(spark, compile_tokenizer(tokenizer_path))

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _iter_scan_batches(batches):
            yield pa.array(tokenizer.value.encode(texts), pa.binary())

    return encode(unicode_text(text_column))
