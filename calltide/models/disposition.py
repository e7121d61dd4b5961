"""Predict a call's disposition from its crime type and time of day.

The model uses hierarchically smoothed frequencies. Each crime type's distribution is shrunk towards
the overall distribution, and each of its day parts towards the type's own. Small samples therefore
have little effect, and training needs only one aggregation over the calls.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from calltide.functions.text import trim_and_lower, collapse_whitespace
from calltide.operators.joins import Lookup, null_safe_join
from calltide.operators.ordered import most_frequent
from calltide.schemas import CALL_TIME, CRIME_TYPE
from calltide.sources.scratch import materialize, save

_DAY_PARTS = 4
_SAVED_PARTS = ("rules", "fallback", "baseline")

# Prior weights: the pseudo-count of calls given to the parent level when smoothing a child level.
_OVERALL_WEIGHT = 5
_TYPE_WEIGHT = 100


def _with_features(calls: DataFrame) -> DataFrame:
    return calls.withColumn(
        "day_part", F.floor(F.hour(CALL_TIME) * _DAY_PARTS / 24).cast("int")
    )


def _with_type_key(df: DataFrame) -> DataFrame:
    """Add ``type_key``, the crime type normalized so case and whitespace variants group together."""
    return df.withColumn(
        "type_key", trim_and_lower(collapse_whitespace(F.col(CRIME_TYPE)))
    )


def _smoothed_share(
    count: Column, total: Column, prior_share: Column, prior_weight: int
) -> Column:
    return (count + prior_weight * prior_share) / (total + prior_weight)


def _build_rules(counts: DataFrame, priors: DataFrame) -> DataFrame:
    day_part_sums = [
        F.sum(F.when(F.col("day_part") == part, F.col("calls")).otherwise(0))
        for part in range(_DAY_PARTS)
    ]
    type_counts = (
        _with_type_key(counts)
        .groupBy("type_key", "disposition")
        .agg(
            F.sum("calls").alias("type_calls"), F.array(*day_part_sums).alias("by_part")
        )
    )
    part_counts = null_safe_join(type_counts, priors, ["disposition"]).select(
        "*", F.posexplode("by_part").alias("day_part", "calls")
    )
    # These window partitions are small: one row per known code and day part.
    type_total = F.sum("calls").over(Window.partitionBy("type_key"))
    part_total = F.sum("calls").over(Window.partitionBy("type_key", "day_part"))
    type_share = _smoothed_share(
        F.col("type_calls"), type_total, F.col("share"), _OVERALL_WEIGHT
    )
    part_share = _smoothed_share(F.col("calls"), part_total, type_share, _TYPE_WEIGHT)
    return _select_most_likely(
        part_counts.withColumn("share", part_share), "type_key", "day_part"
    )


def _select_most_likely(shares: DataFrame, *keys: str) -> DataFrame:
    code = most_frequent("disposition", "share")
    prediction = F.struct(code.alias("code"), F.max("share").alias("confidence"))
    return shares.groupBy(*keys).agg(prediction.alias("choice"))


@dataclass(frozen=True)
class DispositionModel:
    """The most likely disposition per crime type and day part, with a fallback for unseen types.

    ``baseline`` is used for comparison and holds the most frequent code for each raw crime type.
    """

    rules: DataFrame
    fallback: DataFrame
    baseline: DataFrame

    @classmethod
    def fit(cls, calls: DataFrame, codes: Lookup) -> "DispositionModel":
        """Fit the model on timestamped ``calls`` whose disposition is listed in ``codes``."""
        grouped = _with_features(calls).groupBy(CRIME_TYPE, "day_part", "disposition")
        labelled = codes.label(grouped.agg(F.count("*").alias("calls")))
        counts = materialize(
            labelled.filter(F.col("description").isNotNull()).drop("description")
        )
        code_counts = counts.groupBy("disposition").agg(F.sum("calls").alias("calls"))
        total_calls = counts.agg(F.sum("calls")).scalar()
        priors = code_counts.select(
            "disposition", (F.col("calls") / total_calls).alias("share")
        )
        baseline = (
            counts.filter(F.col(CRIME_TYPE).isNotNull())
            .groupBy(CRIME_TYPE, "disposition")
            .agg(F.sum("calls").alias("calls"))
            .groupBy(CRIME_TYPE)
            .agg(most_frequent("disposition", "calls").alias("baseline_disposition"))
        )
        return cls(_build_rules(counts, priors), _select_most_likely(priors), baseline)

    def save(self, path: str) -> None:
        for part in _SAVED_PARTS:
            save(getattr(self, part), f"{path}/{part}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DispositionModel":
        return cls(*(spark.read.parquet(f"{path}/{part}") for part in _SAVED_PARTS))

    def predict(self, calls: DataFrame) -> DataFrame:
        """Add ``predicted_disposition`` and its estimated probability, ``confidence``."""
        features = _with_type_key(_with_features(calls))
        joined = null_safe_join(features, self.rules, ["type_key", "day_part"], "left")
        prediction = F.coalesce("choice", self.fallback.scalar())
        return joined.select(
            *calls.columns,
            prediction["code"].alias("predicted_disposition"),
            prediction["confidence"].alias("confidence"),
        )

    def evaluate(self, predictions: DataFrame, codes: Lookup) -> DataFrame:
        """Return one row with model and baseline accuracy on calls with a known disposition code."""
        counts = predictions.groupBy(
            CRIME_TYPE, "disposition", "predicted_disposition"
        ).count()
        valid_counts = codes.label(counts).filter(F.col("description").isNotNull())
        baseline_code = F.coalesce(
            "baseline_disposition", self.fallback.scalar()["code"]
        )
        joined = null_safe_join(
            valid_counts, self.baseline, [CRIME_TYPE], "left"
        ).withColumn("guess", baseline_code)
        prediction_columns = {
            "accuracy": "predicted_disposition",
            "baseline_accuracy": "guess",
        }
        correct_counts = {
            name: F.sum(
                (F.col(column) == F.col("disposition")).cast("long") * F.col("count")
            )
            for name, column in prediction_columns.items()
        }
        return joined.agg(
            F.sum("count").alias("test_calls"),
            *(
                (correct / F.sum("count")).alias(name)
                for name, correct in correct_counts.items()
            ),
        )
