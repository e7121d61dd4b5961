"""Streaming predictions of call dispositions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, StringType

from calltide.models.disposition import DispositionModel
from calltide.operators.payloads import parse_calls
from calltide.schemas import (
    CALL_SCHEMA,
    CALL_TIME,
    CRIME_TYPE,
    ENVELOPE_SCHEMA,
    MESSAGE_ID,
    select_fields,
    build_schema,
)
from calltide.streaming.runner import StreamSettings, start_parquet_sink

_SCORED_CALL_SCHEMA = select_fields(
    CALL_SCHEMA, "crime_id", CALL_TIME, CRIME_TYPE, "disposition"
)
_PREDICTION_SCHEMA = build_schema(
    *select_fields(ENVELOPE_SCHEMA, *MESSAGE_ID),
    *_SCORED_CALL_SCHEMA,
    predicted_disposition=StringType(),
    confidence=DoubleType(),
)


@dataclass(frozen=True)
class LivePredictions:
    """Appends each incoming call that has a call time, along with its predicted disposition.

    The message's actual disposition is stored alongside the prediction for model monitoring.
    """

    spark: SparkSession
    path: str
    model: DispositionModel

    def start(self, messages: DataFrame, settings: StreamSettings) -> StreamingQuery:
        calls = parse_calls(
            messages, _SCORED_CALL_SCHEMA.names, keep=MESSAGE_ID
        ).dropna(subset=CALL_TIME)
        return start_parquet_sink(
            self.model.predict(calls), "live_predictions", self.path, settings
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(_PREDICTION_SCHEMA).parquet(self.path)
