"""Models trained on historical calls. Each is saved along with a report of its quality."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calltide.models.disposition import DispositionModel
from calltide.models.forecast import backtest_latest_week, forecast_errors
from calltide.models.holdout import split_latest_week
from calltide.models.place_clusters import cluster_places
from calltide.models.repeat_risk import (
    LAG_BANDS,
    LagBands,
    RepeatRisk,
    build_call_timeline,
)
from calltide.plans.workspace import radio_codes, workspace
from calltide.schemas import CALL_TIME, CRIME_TYPE
from calltide.sources.reports import write_report
from calltide.sources.scratch import save, create_scratch_folder
from calltide.sources.tables import read_calls
from calltide.streaming.predictions import LivePredictions


def predict_disposition(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Train a disposition model on earlier calls and score the latest week as a holdout set."""
    codes = radio_codes(spark, data_dir)
    output_dir = keep or create_scratch_folder(spark)
    calls = read_calls(spark, data_dir).select(
        "crime_id", CALL_TIME, CRIME_TYPE, "disposition"
    )
    train_df, holdout_df = split_latest_week(calls)
    DispositionModel.fit(train_df, codes).save(f"{output_dir}/model")
    model = DispositionModel.load(spark, f"{output_dir}/model")
    predictions = save(model.predict(holdout_df), f"{output_dir}/predictions")
    write_report(
        model.evaluate(predictions, codes), f"{output_dir}/accuracy", logging.INFO
    )
    return predictions


def stream_predicted_dispositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on calls that predate the topic, then predict each streamed call's disposition."""
    with workspace(spark, data_dir) as ws:
        topic_start = ws.rows().agg(F.min("msg_timestamp")).scalar()
        history = read_calls(spark, data_dir).filter(F.col(CALL_TIME) < topic_start)
        DispositionModel.fit(history, radio_codes(spark, data_dir)).save(
            f"{ws.work}/model"
        )
        model = DispositionModel.load(spark, f"{ws.work}/model")
        return ws.drain(LivePredictions(spark, ws.output, model), ws.stream())


def forecast_hourly_calls(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Forecast hourly call volume per agency for the latest week, using only earlier calls."""
    output_dir = keep or create_scratch_folder(spark)
    backtest = save(
        backtest_latest_week(read_calls(spark, data_dir)), f"{output_dir}/forecast"
    )
    write_report(forecast_errors(backtest), f"{output_dir}/errors", logging.INFO)
    return backtest


def cluster_places_by_call_hours(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Group high-volume addresses into five clusters by call time, for patrol planning."""
    output_dir = keep or create_scratch_folder(spark)
    return cluster_places(read_calls(spark, data_dir), f"{output_dir}/centres")


def fit_repeat_call_risk(
    spark: SparkSession,
    data_dir: str,
    keep: str | None = None,
    bands: LagBands = LAG_BANDS,
) -> DataFrame:
    """Fit the repeat-call model and score each address's probability of a call in the next hour."""
    output_dir = keep or create_scratch_folder(spark)
    timeline = build_call_timeline(read_calls(spark, data_dir))
    model = RepeatRisk.fit(timeline, bands)
    write_report(model.effects(spark), f"{output_dir}/effect_by_band", logging.INFO)
    return model.score(timeline)
