"""Group related calls into incidents."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calltide.functions.text import has_call_number, is_filled
from calltide.operators.components import connected_components
from calltide.operators.joins import with_group_aggregates
from calltide.operators.neighbours import filter_rows_with_neighbours
from calltide.operators.sessions import (
    aggregate_session_parts,
    event_span,
    with_time_slot,
)
from calltide.schemas import CALL_TIME
from calltide.sources.scratch import materialize

_SITE_KEYS = ["city", "site_kind", "site"]


def _explode_sites(calls: DataFrame) -> DataFrame:
    """Explode each timestamped call into one row per non-blank site (address and landmark)."""
    sites = F.posexplode(F.array("address", "common_location")).alias(
        "site_kind", "site"
    )
    return (
        calls.filter(F.col(CALL_TIME).isNotNull())
        .select("crime_id", "city", *event_span(CALL_TIME), sites)
        .filter(is_filled("site"))
    )


def _build_session_edges(calls: DataFrame, gap: timedelta) -> DataFrame:
    """Build edges from each call number to the smallest one in each of its site sessions.

    This yields the same components as linking all nearby pairs, with at most two edges per row.
    """
    site_events = materialize(
        filter_rows_with_neighbours(
            with_time_slot(_explode_sites(calls), gap), _SITE_KEYS
        )
    )
    members = aggregate_session_parts(site_events, _SITE_KEYS, gap, "crime_id")
    edges = with_group_aggregates(
        members, [*_SITE_KEYS, "session"], F.min("crime_id").alias("b")
    )
    return edges.select(F.col("crime_id").alias("a"), "b").distinct()


def assign_incidents(
    calls: DataFrame, gap: timedelta = timedelta(minutes=15)
) -> DataFrame:
    """Assign each call number to an incident, identified by the incident's smallest call number.

    Calls are linked if they are at most ``gap`` apart and share a city and an address or landmark.
    An incident is a connected component of the resulting graph.
    """
    numbered_calls = calls.filter(has_call_number())
    members = with_group_aggregates(
        connected_components(
            _build_session_edges(numbered_calls, gap)
        ).withColumnRenamed("node", "crime_id"),
        ["component"],
        F.min("crime_id").alias("incident_id"),
        F.count("*").alias("incident_size"),
    )
    return (
        numbered_calls.select("crime_id")
        .distinct()
        .join(members, "crime_id", "left")
        .select(
            "crime_id",
            F.coalesce("incident_id", "crime_id").alias("incident_id"),
            F.coalesce("incident_size", F.lit(1)).alias("incident_size"),
        )
    )
