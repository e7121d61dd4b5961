"""Estimate how much, and for how long, a call raises the probability of further calls nearby.

Calls are modelled as a self-exciting point process, following Mohler et al., "Self-exciting point
process modeling of crime" (JASA 2011). Each address has a per-minute background rate that depends
on its call history and the time of day. Earlier calls trigger additional calls at the same address
and at its neighbours, with one weight per lag band.

Addresses are neighbours if they share a city and their most frequent landmark or, without one, a
street. Calls are counted per minute and lagged counts come from running sums, avoiding a pairwise
self-join.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from calltide.analytics.places import filter_located_calls
from calltide.functions.text import address_key, trim_and_lower, is_filled
from calltide.functions.times import MINUTE, floor_div, slot_number, slot_start
from calltide.models.likelihood import fit_weights
from calltide.operators.joins import null_safe_join, with_group_aggregates
from calltide.operators.ordered import most_frequent
from calltide.schemas import CALL_TIME, LOCATION_KEY
from calltide.sources.scratch import materialize

_MINUTES_PER_DAY = 1440

# Lag bands in minutes. A call's effect is constant within each band and zero after the last.
LAG_BANDS = tuple(
    pairwise([0, 5, 15, 60, 360, *(days * _MINUTES_PER_DAY for days in (1, 2, 4, 7))])
)

LagBands = Sequence[tuple[int, int]]


@dataclass(frozen=True)
class CallTimeline:
    """Call counts per address and minute, plus each address's area and neighbour count."""

    minutes: DataFrame
    addresses: DataFrame


def build_call_timeline(calls: DataFrame) -> CallTimeline:
    """Count distinct calls per normalised address and minute, so duplicates aren't repeat calls."""
    landmark = F.when(
        is_filled("common_location"),
        F.xxhash64(trim_and_lower(F.col("common_location"))),
    )
    located_calls = filter_located_calls(calls).select(
        trim_and_lower(F.col("city")).alias("city"),
        address_key(F.col("address")).alias("address"),
        slot_number(CALL_TIME, MINUTE).alias("minute"),
        F.xxhash64("crime_id").alias("number"),
        landmark.alias("landmark"),
    )
    minute_counts = materialize(
        located_calls.groupBy(*LOCATION_KEY, "minute").agg(
            F.count_distinct("number").alias("calls"),
            F.min("landmark").alias("landmark"),
        )
    )
    return CallTimeline(
        minute_counts.drop("landmark"), materialize(_build_address_table(minute_counts))
    )


def _build_address_table(minute_counts: DataFrame) -> DataFrame:
    street = F.xxhash64(F.regexp_replace("address", r"^\d+ +|, *\d+ block$|/.*", ""))
    mention_count = F.when(F.col("landmark").isNotNull(), F.sum("calls")).otherwise(0)
    area = F.xxhash64("city", F.coalesce(most_frequent("landmark", "mentions"), street))
    addresses = (
        minute_counts.groupBy(*LOCATION_KEY, "landmark")
        .agg(F.sum("calls").alias("calls"), mention_count.alias("mentions"))
        .groupBy(*LOCATION_KEY)
        .agg(F.sum("calls").alias("call_count"), area.alias("area"))
    )
    neighbour_count = (F.count("call_count") - 1).alias("neighbours")
    return with_group_aggregates(addresses, ["area"], neighbour_count)


def _count_prior_calls_by_band(keys: list[str], bands: LagBands) -> Column:
    """Count each key's prior calls per lag band. Requires ``minute`` and ``calls`` columns."""
    window = Window.partitionBy(*keys).orderBy("minute")

    def count_older_than(age: int) -> Column:
        frame = window.rangeBetween(Window.unboundedPreceding, -age - 1)
        return F.coalesce(F.sum("calls").over(frame), F.lit(0))

    return F.array(
        *(count_older_than(start) - count_older_than(end) for start, end in bands)
    )


def _elapsed_band_fraction(age: Column, band: tuple[int, int]) -> Column:
    """Return the fraction of a lag band that has elapsed ``age`` minutes after a call."""
    start, end = band
    return (F.least(F.greatest(age, F.lit(start)), F.lit(end)) - start) / (end - start)


def _hour_of_day() -> Column:
    return F.pmod(floor_div(F.col("minute"), 60), F.lit(24)).cast("int")


def _per_neighbour(calls: Column) -> Column:
    return calls / F.greatest("neighbours", F.lit(1))


@dataclass(frozen=True)
class RepeatRisk:
    """A self-exciting point process fitted to the ``span`` minutes ending at ``last_minute``.

    An address's background rate, in calls per minute, is ``base_rate`` plus ``record_weight`` times
    its historical mean rate, all scaled by the hourly factor. ``same_address`` and ``nearby`` hold,
    per lag band, the expected calls triggered by one call at its address and at its neighbours.
    """

    last_minute: int = 0
    span: int = _MINUTES_PER_DAY
    hour_factors: list[float] = field(default_factory=lambda: [1.0] * 24)
    base_rate: float = 0.0
    record_weight: float = 0.0
    bands: LagBands = LAG_BANDS
    same_address: tuple[float, ...] = (0.0,) * len(LAG_BANDS)
    nearby: tuple[float, ...] = (0.0,) * len(LAG_BANDS)

    @classmethod
    def fit(cls, timeline: CallTimeline, bands: LagBands = LAG_BANDS) -> "RepeatRisk":
        empty_model = cls(
            bands=bands, same_address=(0.0,) * len(bands), nearby=(0.0,) * len(bands)
        )
        by_hour = timeline.minutes.groupBy(_hour_of_day())
        hourly_stats = by_hour.agg(
            F.sum("calls"), F.min("minute"), F.max("minute")
        ).collect()
        if not hourly_stats:
            return empty_model
        hours, call_counts, first_minutes, last_minutes = zip(*hourly_stats)
        calls_by_hour = dict(zip(hours, call_counts))
        total = sum(call_counts)
        span = max(max(last_minutes) - min(first_minutes) + 1, _MINUTES_PER_DAY)
        baseline_model = replace(
            empty_model,
            last_minute=max(last_minutes),
            span=span,
            hour_factors=[
                24 * (calls_by_hour.get(hour, 0) + 1) / (total + 24)
                for hour in range(24)
            ],
            base_rate=total / (timeline.addresses.count() * span),
        )
        return baseline_model._with_fitted_weights(timeline)

    def _with_fitted_weights(self, timeline: CallTimeline) -> "RepeatRisk":
        """Fit the base rate, history weight, and same-address and nearby effects of each band."""
        calls = F.col("calls")
        hour_factor = F.get(F.lit(self.hour_factors), _hour_of_day())
        # Exclude the current minute's calls from the address's history to avoid target leakage.
        rates = [
            hour_factor * self.base_rate,
            hour_factor * (F.col("call_count") - calls) / self.span,
        ]
        exposures = [calls, calls]
        for index, (start, end) in enumerate(self.bands):
            at_address = F.col("own")[index]
            in_area = F.col("in_area")[index]
            rates += [
                at_address / (end - start),
                _per_neighbour(in_area - at_address) / (end - start),
            ]
            exposure = calls * _elapsed_band_fraction(
                self.last_minute - F.col("minute"), (start, end)
            )
            exposures += [exposure, exposure * F.sign("neighbours")]

        minute_counts = null_safe_join(
            timeline.minutes, timeline.addresses, LOCATION_KEY
        )
        area_counts = minute_counts.groupBy("area", "minute").agg(
            F.sum(calls).alias("calls")
        )
        lagged_counts = null_safe_join(
            minute_counts.withColumn(
                "own", _count_prior_calls_by_band(LOCATION_KEY, self.bands)
            ),
            area_counts.select(
                "area",
                "minute",
                _count_prior_calls_by_band(["area"], self.bands).alias("in_area"),
            ),
            ["area", "minute"],
        )
        rate_cols = (rate.alias(f"rate_{index}") for index, rate in enumerate(rates))
        features = materialize(
            lagged_counts.select("minute", "neighbours", "calls", *rate_cols)
        )
        base_weight, record_weight, *effects = fit_weights(
            features.drop("minute", "neighbours"),
            exposure=features.agg(*map(F.sum, exposures)).first(),
            start=[0.1, 0.5] + [0.01] * 2 * len(self.bands),
        )
        return replace(
            self,
            base_rate=base_weight * self.base_rate,
            record_weight=record_weight,
            same_address=tuple(effects[::2]),
            nearby=tuple(effects[1::2]),
        )

    @property
    def half_life_minutes(self) -> float | None:
        """The lag by which half of the calls triggered by a call are expected to have occurred."""
        effects = [
            same + nearby for same, nearby in zip(self.same_address, self.nearby)
        ]
        remaining = sum(effects) / 2
        for (start, end), effect in zip(self.bands, effects):
            if 0 < remaining <= effect:
                return start + (end - start) * remaining / effect
            remaining -= effect
        return None

    def effects(self, spark: SparkSession) -> DataFrame:
        """Return the fitted effects as a DataFrame with one row per lag band."""
        columns = [*zip(*self.bands), self.same_address, self.nearby]
        names = ["from_minute", "to_minute", "same_address", "nearby"]
        return spark.createDataFrame(pa.table(columns, names))

    def score(self, timeline: CallTimeline, minutes_ahead: int = 60) -> DataFrame:
        """Forecast each address's expected calls and the probability of at least one.

        The forecast covers ``minutes_ahead`` minutes after the last call. It excludes calls that
        the forecast calls would trigger in turn.
        """
        age = self.last_minute - F.col("minute")
        end_age = age + minutes_ahead
        band_shares = [
            _elapsed_band_fraction(end_age, band) - _elapsed_band_fraction(age, band)
            for band in self.bands
        ]

        def sum_triggered(weights: tuple[float, ...]) -> Column:
            return F.sum(
                F.col("calls")
                * sum(w * share for w, share in zip(weights, band_shares))
            )

        triggered_counts = (
            timeline.minutes.filter(
                F.col("minute") > self.last_minute - self.bands[-1][1]
            )
            .groupBy(*LOCATION_KEY)
            .agg(
                sum_triggered(self.same_address).alias("here"),
                sum_triggered(self.nearby).alias("sent"),
            )
        )
        addresses = null_safe_join(
            timeline.addresses, triggered_counts, LOCATION_KEY, "left"
        ).fillna(0.0, ["here", "sent"])
        horizon = range(self.last_minute + 1, self.last_minute + minutes_ahead + 1)
        weighted_minutes = sum(
            self.hour_factors[minute // 60 % 24] for minute in horizon
        )
        background_rate = (
            self.base_rate + self.record_weight * F.col("call_count") / self.span
        )
        background = weighted_minutes * background_rate
        neighbour_effect = _per_neighbour(
            F.greatest(F.col("area_sent") - F.col("sent"), F.lit(0))
        )
        triggered = F.col("here") + neighbour_effect
        return with_group_aggregates(
            addresses, ["area"], F.sum("sent").alias("area_sent")
        ).select(
            *LOCATION_KEY,
            "call_count",
            slot_start(F.lit(self.last_minute + 1), MINUTE).alias("as_of"),
            background.alias("background_calls"),
            triggered.alias("triggered_calls"),
            (-F.expm1(-background - triggered)).alias("risk"),
            F.lit(sum(self.same_address)).alias("same_address_strength"),
            F.lit(sum(self.nearby)).alias("nearby_strength"),
            F.lit(self.half_life_minutes).cast("double").alias("half_life_minutes"),
        )
