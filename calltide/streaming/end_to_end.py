"""End-to-end pipeline from record files to labelled counts."""

from dataclasses import replace

from pyspark.sql import DataFrame

from calltide.analytics.counts import OUTCOME_KEYS
from calltide.operators.joins import Lookup
from calltide.operators.windows import WINDOW_COLUMNS
from calltide.sources.folders import FileFolder
from calltide.sources.topics import Topic
from calltide.streaming.publishing import FilePublisher
from calltide.streaming.runner import StreamSettings, await_streams
from calltide.streaming.stored_counts import UpsertedCounts


def count_record_files(
    files: FileFolder,
    topic: Topic,
    codes: Lookup,
    output_path: str,
    settings: StreamSettings,
) -> DataFrame:
    """Publish new files, consume the topic, and return its labelled counts.

    Both stages are checkpointed, so this can be run on a schedule. A run rewrites only the daily
    partitions whose counts change.
    """
    run_once_settings = replace(settings, trigger_interval=None)
    await_streams(
        FilePublisher(files, topic, f"{output_path}/unreadable").start(
            run_once_settings
        )
    )
    counts = UpsertedCounts(files.spark, f"{output_path}/counts", codes=codes)
    await_streams(counts.start(topic.read_stream(max_messages=None), run_once_settings))
    return counts.read().select(
        *OUTCOME_KEYS, *WINDOW_COLUMNS, "call_count", "description"
    )
