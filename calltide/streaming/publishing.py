"""Publish calls to a topic from record files, a table or another stream."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from calltide.functions.json_text import text_schema
from calltide.operators.payloads import encode_rows, to_keyless_messages
from calltide.sources.commits import MicroBatch
from calltide.sources.folders import FileFolder
from calltide.sources.json_files import get_file_elements, explode_json_files
from calltide.sources.reports import log_sample
from calltide.sources.scratch import cached
from calltide.sources.stored import StoredTable
from calltide.sources.topics import Topic
from calltide.streaming.runner import StreamSettings, for_each_batch


def publish_rows(
    df: DataFrame,
    topic: Topic,
    settings: StreamSettings | None = None,
    job_name: str = "publish_rows",
) -> StreamingQuery | None:
    """Publish each row as a keyless JSON message.

    A batch DataFrame is published immediately. A streaming DataFrame requires ``settings``, and
    its running query is returned.
    """
    messages = encode_rows(df)
    if not df.isStreaming:
        topic.publish(messages)
        return None
    if settings is None:
        raise ValueError(
            "publishing a stream needs settings that say where to save its progress"
        )
    return for_each_batch(messages, job_name, topic.publish, settings)


class FilePublisher:
    """Publishes every JSON element of each file that arrives in ``folder`` as a separate message.

    Elements are not validated or deduplicated. The checkpoint tracks processed files, so a restart
    does not republish them. The names of unreadable files are written to ``report_path``.

    Order is preserved within a file, but the files in a batch are published in parallel. Set
    ``max_files`` to 1 if a consumer closes windows while reading smaller batches.
    """

    job = "publish_files"

    def __init__(
        self,
        folder: FileFolder,
        topic: Topic,
        report_path: str,
        max_files: int | None = None,
    ):
        self._folder, self._max_files = folder, max_files
        self._topic = topic
        self._report_path = report_path
        self.unreadable = StoredTable(
            folder.spark, report_path, text_schema(["file_name"])
        )

    def start(self, settings: StreamSettings) -> StreamingQuery:
        exploded_files = explode_json_files(self._folder.read_stream(self._max_files))
        publish_batch = partial(
            self._publish, checkpoint=settings.checkpoint_of(self.job)
        )
        return for_each_batch(exploded_files, self.job, publish_batch, settings)

    def _publish(
        self, exploded_files: DataFrame, batch: MicroBatch, checkpoint: str
    ) -> None:
        with cached(exploded_files):
            self._topic.publish(
                to_keyless_messages(
                    get_file_elements(exploded_files), F.col("element")
                ),
                batch,
            )
            readable_files = exploded_files.filter(
                F.col("readable") & (F.zeroifnull("position") == 0)
            )
            batch_files = self._folder.names_in_batch(checkpoint, batch.number)
            with cached(
                batch_files.exceptAll(readable_files.select("file_name"))
            ) as unreadable_files:
                self.unreadable.append(unreadable_files, batch)
                log_sample(unreadable_files, self._report_path)
