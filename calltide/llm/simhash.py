"""SimHash near-duplicate detection using meet-in-the-middle hashing of Hamming balls."""

import re
from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from calltide.llm.columns import utf8_bytes
from calltide.llm.groups import propagate_component_min
from calltide.llm.rows import row_hash, unwrap_rows, wrap_rows
from calltide.operators.joins import null_safe_join
from calltide.sources.scratch import materialize, temporary_tables

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_BITS = 64
_HASH_SEED = 42
_WHITESPACE_OR_END = re.compile(rb"\s|\Z")
_BLOCK_BYTES = 2**20
_VARIANTS_PER_TASK = 2**22


def _shingle_blocks(text: bytes, width: int) -> Iterator[Iterator[bytes]]:
    """Yield word shingles in blocks, processing about one megabyte of text at a time."""
    words, start = [], 0
    while start < len(text):
        end = _WHITESPACE_OR_END.search(text, start + _BLOCK_BYTES).end()
        words = (
            words[max(len(words) - width + 1, 0) :] + text[start:end].lower().split()
        )
        yield map(b" ".join, zip(*(words[shift:] for shift in range(width))))
        start = end


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in more than half of the shingle hashes."""
    width = min(len(text.split(maxsplit=shingle_words)), shingle_words)
    bit_counts = np.zeros(_BITS, np.int64)
    num_shingles = 0
    for block in _shingle_blocks(text, width):
        hashes = np.fromiter(map(xxh64_intdigest, block, repeat(_HASH_SEED)), np.uint64)
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64).item()


def _fingerprint(text_column: str, shingle_words: int) -> Column:
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return simhash(utf8_bytes(text_column))


def _expand_variants(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Expand each fingerprint into its variants within a Hamming radius of half ``distance``.

    For an odd distance, one fingerprint in a pair must flip an extra bit. This can always be the
    one with most of the differing bits set, so variants at the outer radius only clear bits.
    """
    masks = [
        sum(1 << bit for bit in bits)
        for num_flips in range((distance + 1) // 2 + 1)
        for bits in combinations(range(_BITS), num_flips)
    ]
    masks_csv = ",".join(map(str, np.array(masks, np.uint64).view(np.int64)))
    exploded_df = fingerprints.select(
        "fingerprint",
        F.explode(F.split(F.lit(masks_csv), ",").cast("array<long>")).alias("mask"),
    )
    mask = F.col("mask")
    fingerprint = F.col("fingerprint")
    is_needed = (F.bit_count(mask) <= distance // 2) | (
        fingerprint.bitwiseAND(mask) == mask
    )
    return exploded_df.filter(is_needed).select(
        fingerprint.bitwiseXOR(mask).alias("variant"), fingerprint
    )


def link_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return verified edges (``a``, ``b``) connecting distinct fingerprints within ``max_distance``.

    Any two such fingerprints share a variant in the inner Hamming ball of at least one of them.
    The smallest fingerprint with that variant in its inner ball is within ``max_distance`` of all
    fingerprints that share the variant, so it serves as their hub. Each variant therefore yields
    one edge per fingerprint rather than one per pair.
    """
    spark = fingerprints.sparkSession
    radius = (max_distance + 1) // 2
    variants_per_fingerprint = comb(_BITS // 2 if max_distance % 2 else _BITS, radius)
    num_partitions = (
        fingerprints.count() * variants_per_fingerprint // _VARIANTS_PER_TASK
    )
    num_partitions = max(num_partitions, spark.sparkContext.defaultParallelism)

    partitioned_df = fingerprints.select("fingerprint").repartition(
        num_partitions, "fingerprint"
    )
    inner_variants = _expand_variants(
        partitioned_df, max_distance // 2 * 2
    ).repartition(num_partitions, "variant")
    hubs = inner_variants.groupBy("variant").agg(F.min("fingerprint").alias("a"))
    variants = (
        _expand_variants(partitioned_df, max_distance)
        .toDF("variant", "b")
        .repartition(num_partitions, "variant")
    )
    candidates = variants.join(hubs.hint("shuffle_hash"), "variant").filter(
        F.col("a") != F.col("b")
    )
    pairs = (
        candidates.select(F.least("a", "b"), F.greatest("a", "b"))
        .toDF("a", "b")
        .distinct()
    )
    return pairs.filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)


def _min_member_by_fingerprint(members: DataFrame, max_distance: int) -> DataFrame:
    """Map each ``fingerprint`` to the minimum ``member`` of its connected component, as ``first``."""
    distinct_df = materialize(
        members.groupBy("fingerprint").agg(F.min("member").alias("first"))
    )
    return propagate_component_min(
        distinct_df, "fingerprint", link_fingerprints(distinct_df, max_distance)
    )


def group_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ID, ``fingerprint`` and ``component_id`` (the minimum ID in its group).

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer
    than ``shingle_words`` words forms a single shingle. Null or blank text has fingerprint 0, which
    is matched like any other. Fingerprints are deduplicated first, so exact duplicates add no
    search cost.

    Null IDs are ignored when choosing ``component_id``, so it is null only if all IDs in the group
    are null. Duplicate rows are preserved. Empty input produces empty output.
    """
    fingerprint = _fingerprint(text_column, shingle_words).alias("fingerprint")
    members = materialize(docs.select(F.col(id_column).alias("member"), fingerprint))
    grouped_df = null_safe_join(
        members, _min_member_by_fingerprint(members, max_distance), ["fingerprint"]
    )
    return grouped_df.select("member", "fingerprint", "first").toDF(
        id_column, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one full row from each group found by ``group_near_duplicates``.

    Keeps the row with the smallest ID (nulls last), breaking ties by row hash. Identical rows are
    deduplicated. Texts are shuffled only once, after the representatives have been selected.
    """
    doc_id = F.col(id_column)
    member = F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        row_hash(docs).alias("tie"),
    )
    fingerprint = _fingerprint(text_column, shingle_words).alias("fingerprint")
    with temporary_tables(docs.sparkSession) as store:
        members = store(docs.select(member.alias("member"), fingerprint))
        min_members = _min_member_by_fingerprint(members, max_distance)
        representatives = materialize(
            min_members.select(F.col("first").alias("member")).distinct()
        )
    distinct_rows = wrap_rows(docs, member=member).dropDuplicates(["member"])
    return unwrap_rows(distinct_rows.join(representatives, "member", "left_semi"))
