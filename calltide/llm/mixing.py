"""Mix sources by target weight into shards that each approximate a uniform sample of the mixture.

Each source is split into blocks of consecutive documents. Blocks are drawn in the order of a keyed
permutation that changes every epoch, and a source's quota is the number of draws needed to reach
its target. A hypergeometric tree allocates the quotas to shards, which are shuffled independently.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from calltide.llm.columns import (
    WORD_PATTERN,
    count_matches,
    find_matches,
    quotient,
    text_or_empty,
)
from calltide.llm.permutation import permute
from calltide.llm.quotas import capped_shares, shard_draws
from calltide.llm.rows import number_rows, row_hash, unwrap_rows, wrap_rows
from calltide.operators.joins import broadcast_if_small, null_safe_join
from calltide.operators.ordered import with_preceding

BLOCK_ROWS = 16
SHARD_WORDS = 2**22

# Limit the source count because one row per source is collected to the driver and broadcast.
MAX_SOURCES = 100_000

_PLAN_SCHEMA = "source string, first long, blocks long, source_size long, target double, wanted long"
_CUTOFF_SCHEMA = "first long, last_draw long, last_number long, last_words long"
_SHARD_RANGE_SCHEMA = "first long, shard long, from_draw long, draws long"


@dataclass(frozen=True)
class Mixture:
    """Result of mixing. Both DataFrames have the input columns and the join key ``row_number``.

    ``documents`` has every input row with its ``size``, ``source_size`` and its source's
    ``target``. ``mixed`` has one row per sampled document and epoch, with ``epoch``, ``words``,
    ``shard`` and ``slot``.
    """

    documents: DataFrame
    mixed: DataFrame


def _collect_sources(sources: DataFrame) -> list[Row]:
    rows = sources.take(MAX_SOURCES + 1)
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"more than {MAX_SOURCES} sources cannot be mixed; group them first"
        )
    return rows


def _create_broadcast_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    return F.broadcast(spark.createDataFrame(rows, schema))


def list_sources(docs: DataFrame, source_column: str = "source") -> list[str | None]:
    """Return the distinct source names sorted by code point, with null last."""
    rows = _collect_sources(docs.select(F.col(source_column).cast("string")).distinct())
    return sorted((row[0] for row in rows), key=lambda name: (name is None, name))


def _plan_sources(
    numbered: DataFrame,
    weights: Mapping[str | None, float],
    volume: float,
    max_epochs: float,
    block_rows: int,
) -> list[tuple]:
    """Return one ``_PLAN_SCHEMA`` row per source, keyed by its ``first`` row number."""
    totals = numbered.groupBy("source").agg(
        F.min("number"), F.count("*"), F.sum("size")
    )
    source_stats = _collect_sources(totals)
    sizes = [size for *_, size in source_stats]
    targets = capped_shares(
        Fraction(volume) * sum(sizes),
        [weights.get(row.source, 0) for row in source_stats],
        [Fraction(max_epochs) * size for size in sizes],
    )
    return [
        (
            source,
            first_row,
            -(-n_rows // block_rows),
            size,
            float(target),
            round(target),
        )
        for (source, first_row, n_rows, size), target in zip(source_stats, targets)
    ]


def _with_draws(planned: DataFrame, block_rows: int, seed: int) -> DataFrame:
    """Repeat each document per full or partial source epoch and add its block's ``draw`` index."""
    last_epoch = quotient(F.col("wanted") - 1, F.col("source_size"))
    candidates = planned.filter((F.col("wanted") > 0) & (F.col("size") > 0))
    candidates = candidates.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), last_epoch))
    )
    block = quotient(F.col("number") - F.col("first"), block_rows)
    position = permute(
        block, F.col("blocks"), F.xxhash64(F.lit(seed), "source", "epoch")
    )
    return candidates.withColumn("draw", F.col("epoch") * F.col("blocks") + position)


def _find_cutoffs(candidates: DataFrame) -> list[Row]:
    """Return a ``_CUTOFF_SCHEMA`` row for the document at which each source reaches its target."""
    remaining = F.col("wanted") - F.col("epoch") * F.col("source_size")
    last_epoch = candidates.filter(remaining <= F.col("source_size"))
    cumulative = with_preceding(
        last_epoch.select(
            "first", "blocks", "draw", "number", "size", remaining.alias("missing")
        ),
        ["first"],
        ["draw", "number"],
        quotient(F.col("draw"), F.ceil(F.sqrt("blocks"))),
        before=(F.sum, F.col("size")),
    )
    words = F.col("missing") - F.coalesce("before", F.lit(0))
    cutoffs = cumulative.filter(words.between(1, F.col("size"))).select(
        "first", "draw", "number", words
    )
    return sorted(
        cutoffs.toDF("first", "last_draw", "last_number", "last_words").collect()
    )


def _assign_draws_to_shards(
    sampled: DataFrame, cutoffs: Sequence[Row], n_shards: int, seed: int
) -> DataFrame:
    """Add each draw's ``shard`` using a range join, with one draw range per source and shard."""
    sources = [row.first for row in cutoffs]
    quotas = [row.last_draw + 1 for row in cutoffs]

    def compute_shard_ranges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                columns = (
                    sources,
                    [shard] * len(sources),
                    *shard_draws(quotas, shard, n_shards, seed),
                )
                arrays = [pa.array(column, pa.int64()) for column in columns]
                yield pa.record_batch(arrays, ["first", "shard", "from_draw", "draws"])

    def to_bucket(draw: Column) -> Column:
        """Bin a quota's draws into ``n_shards`` equal buckets, so each overlaps few ranges."""
        return quotient(draw * n_shards, F.col("last_draw") + 1)

    spark = sampled.sparkSession
    ranges = (
        spark.range(n_shards)
        .mapInArrow(compute_shard_ranges, _SHARD_RANGE_SCHEMA)
        .filter(F.col("draws") > 0)
    )
    to_draw = F.col("from_draw") + F.col("draws") - 1
    buckets = F.sequence(to_bucket(F.col("from_draw")), to_bucket(to_draw))
    bucketed_ranges = ranges.join(
        _create_broadcast_table(spark, cutoffs, _CUTOFF_SCHEMA), "first"
    ).select(*ranges.columns, F.explode(buckets).alias("stretch"))
    bucketed_draws = sampled.withColumn("stretch", to_bucket(F.col("draw")))
    bucketed_draws = bucketed_draws.join(
        broadcast_if_small(bucketed_ranges), ["first", "stretch"]
    )
    return bucketed_draws.filter(F.col("draw").between(F.col("from_draw"), to_draw))


def _truncate_at_cutoffs(
    candidates: DataFrame, cutoffs: Sequence[Row], text_column: str
) -> DataFrame:
    """Keep rows up to each source's cutoff, truncating the last to the remaining ``words``."""
    position = F.array("draw", "number")
    cutoff = F.array("last_draw", "last_number")
    sampled = candidates.join(
        _create_broadcast_table(candidates.sparkSession, cutoffs, _CUTOFF_SCHEMA),
        "first",
    ).filter(position <= cutoff)
    words = F.when(position == cutoff, F.col("last_words")).otherwise(F.col("size"))
    text = F.col("row")[text_column]
    prefix = F.array_join(
        F.slice(find_matches(text, r"\G\s*+\S+"), 1, words.cast("int")), ""
    )
    truncated = F.when(words < F.col("size"), prefix).otherwise(text)
    return sampled.withColumns(
        {"words": words, "row": F.col("row").withField(text_column, truncated)}
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    *,
    volume: float = 1.0,
    max_epochs: float = 2.0,
    block_rows: int = BLOCK_ROWS,
    shard_words: int = SHARD_WORDS,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> Mixture:
    """Sample ``volume`` times the corpus word count, allocated across sources by ``weights``.

    Each source is capped at ``max_epochs`` times its word count, and any shortfall is redistributed
    to the others by weight. Targets are met to the nearest word by truncating at most one document
    per source. Shards hold about ``shard_words`` words each. The result is deterministic for the
    same rows and ``seed``.

    Null is treated as a regular source, and sources without a weight are not sampled. Null or blank
    texts have size 0 and are never sampled. Ids are only used for ordering, so they may be null or
    non-unique. Duplicate rows are treated as separate documents. Empty input returns no rows.
    """
    source = F.col(source_column).cast("string")
    wrapped = wrap_rows(docs, source=source, id=F.col(id_column), tie=row_hash(docs))
    word_count = count_matches(text_or_empty(f"row.{text_column}"), WORD_PATTERN)
    numbered, _ = number_rows(wrapped, ["source", "id", "tie"], size=word_count)
    plan = _plan_sources(numbered, weights, volume, max_epochs, block_rows)
    planned = null_safe_join(
        numbered,
        _create_broadcast_table(docs.sparkSession, plan, _PLAN_SCHEMA),
        ["source"],
    )

    candidates = _with_draws(planned, block_rows, seed)
    cutoffs = _find_cutoffs(candidates)
    n_shards = max(-(-sum(target_words for *_, target_words in plan) // shard_words), 1)
    sharded = _assign_draws_to_shards(
        _truncate_at_cutoffs(candidates, cutoffs, text_column), cutoffs, n_shards, seed
    )
    sort_keys = F.xxhash64(F.lit(seed), "number", "epoch"), "number", "epoch"
    slot = F.row_number().over(Window.partitionBy("shard").orderBy(*sort_keys)) - 1
    row_number = F.col("number")
    return Mixture(
        unwrap_rows(planned, "size", "source_size", "target", row_number=row_number),
        unwrap_rows(
            sharded,
            "epoch",
            "words",
            "shard",
            slot=slot.cast("long"),
            row_number=row_number,
        ),
    )
