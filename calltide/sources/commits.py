"""Atomic, exactly-once ``foreachBatch`` output on plain Parquet.

Each change is written to a hidden staging folder, which is then renamed to ``commit=N``. Readers
therefore never see a partial write, and an interrupted write leaves committed data unchanged. Each
commit records its source micro-batch, so a batch that Spark replays after a restart is skipped.
Like Spark's own checkpoints, this requires a file system with atomic renames.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from calltide.sources.paths import SharedPath

_COMMIT_PREFIX = "commit="
_COMMIT_FILE = "_commit.json"


class MicroBatch(NamedTuple):
    """A micro-batch, identified by its stream's persistent ID and its batch ID."""

    stream: str
    number: int


@dataclass
class Commit:
    """A commit log entry. ``notes`` holds small JSON metadata carried over to the next commit."""

    number: int = -1
    last_batches: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    @property
    def folder(self) -> str:
        return f"{_COMMIT_PREFIX}{self.number}"


class CommitLog:
    """A single-writer log of numbered commits, stored in a folder.

    A stream with a new checkpoint would redeliver all its data, so it is rejected unless
    ``is_topic`` is set. A topic accepts any producer, and its commits are never deleted.
    """

    def __init__(self, spark: SparkSession, path: str, is_topic: bool = False):
        self.root = SharedPath(spark, path)
        self._is_topic = is_topic
        self._latest = Commit()

    def latest(self) -> Commit:
        """Return the latest commit, or an empty commit numbered -1 if there is none."""
        next_commit_path = self.root / Commit(self._latest.number + 1).folder
        if self._is_topic and not next_commit_path.exists():
            return self._latest
        latest_number = max(self._numbers(), default=-1)
        if latest_number > self._latest.number:
            commit_file = self.root / Commit(latest_number).folder / _COMMIT_FILE
            self._latest = Commit(**json.loads(commit_file.read_text()))
        return self._latest

    def folders_before(self, commit: Commit) -> list[str]:
        return [
            Commit(number).folder
            for number in self._numbers()
            if number < commit.number
        ]

    def _numbers(self) -> list[int]:
        names = (name for name in self.root.names() if name.startswith(_COMMIT_PREFIX))
        return sorted(int(name.removeprefix(_COMMIT_PREFIX)) for name in names)

    def holds(self, batch: MicroBatch | None) -> bool:
        """Return whether ``batch`` has already been committed."""
        if batch is None:
            return False
        last_batch_ids = self.latest().last_batches
        if last_batch_ids and batch.stream not in last_batch_ids and not self._is_topic:
            raise ValueError(
                f"{self.root} was filled by a stream with another checkpoint"
            )
        return batch.number <= last_batch_ids.get(batch.stream, -1)

    @contextmanager
    def adding(self, batch: MicroBatch | None) -> Iterator[tuple[Commit, SharedPath]]:
        """Yield the next commit and its staging path, and publish it if the block succeeds."""
        commit = deepcopy(self.latest())
        commit.number += 1
        if batch is not None:
            commit.last_batches[batch.stream] = batch.number
        staging_path = self.root / f"_staged-{uuid.uuid4().hex}"
        yield commit, staging_path
        (staging_path / _COMMIT_FILE).write_text(json.dumps(asdict(commit)))
        staging_path.move_to(self.root / commit.folder)
        self._latest = commit
