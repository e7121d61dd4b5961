"""Group spelling variants of manually entered crime types."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calltide.functions.text import trim_and_lower, normalize_text
from calltide.operators.components import with_components
from calltide.operators.joins import with_group_aggregates
from calltide.operators.ordered import most_frequent
from calltide.schemas import CRIME_TYPE
from calltide.sources.scratch import materialize


def _count_spellings(calls: DataFrame) -> DataFrame:
    calls_with_type = calls.filter(F.col(CRIME_TYPE).isNotNull())
    return calls_with_type.groupBy(CRIME_TYPE).agg(F.count("*").alias("call_count"))


def preferred_spellings(calls: DataFrame) -> DataFrame:
    """Map each spelling to the most frequent one that differs only in case, spacing or Unicode form."""
    spellings = _count_spellings(calls).withColumn(
        "normal_form", normalize_text(F.col(CRIME_TYPE))
    )
    return with_group_aggregates(
        spellings,
        ["normal_form"],
        most_frequent(CRIME_TYPE, "call_count").alias("preferred_spelling"),
        F.sum("call_count").alias("group_call_count"),
    )


def _digest(text: Column) -> Column:
    """Hash text to a fixed-size key to avoid shuffling a long string once per character."""
    return F.unhex(F.sha2(text, 224))


def _one_edit_links(spellings: DataFrame, min_length: int) -> DataFrame:
    """Build enough edges to connect all spellings at edit distance one.

    Each spelling is expanded into its single-character deletions. If a deletion equals another
    spelling, the two differ by an insertion. Spellings with the same deletion result at the same
    position differ by a substitution, and are linked to one representative rather than pairwise.
    """
    eligible = spellings.filter(F.length("spelling") >= min_length)
    deletions = eligible.select(
        "node",
        "spelling",
        F.explode(F.sequence(F.lit(1), F.length("spelling"))).alias("position"),
    ).select(
        F.col("node").alias("a"),
        "position",
        _digest(F.overlay("spelling", F.lit(""), "position", 1)).alias("rest"),
    )
    insertions = deletions.join(eligible, F.col("rest") == F.col("node"), "semi")
    # Window partition size is bounded by the alphabet: at most one spelling per character.
    representative = F.min("a").over(Window.partitionBy("rest", "position"))
    return insertions.select("a", F.col("rest").alias("b")).union(
        deletions.select("a", representative)
    )


def misspelling_groups(calls: DataFrame, min_length: int = 6) -> DataFrame:
    """Map each trimmed, lowercased spelling to the most frequent one reachable by chained single edits.

    Spellings shorter than ``min_length`` are not grouped, as one edit too often changes their meaning.
    """
    spellings = materialize(
        _count_spellings(calls)
        .groupBy(trim_and_lower(F.col(CRIME_TYPE)).alias("spelling"))
        .agg(F.sum("call_count").alias("call_count"))
        .filter(F.col("spelling") != "")
        .withColumn("node", _digest(F.col("spelling")))
    )
    grouped = with_components(spellings, "node", _one_edit_links(spellings, min_length))
    return with_group_aggregates(
        grouped,
        ["component"],
        most_frequent("spelling", "call_count").alias("group_spelling"),
        F.count("*").alias("group_size"),
        F.sum("call_count").alias("group_call_count"),
    ).drop("node", "component")
