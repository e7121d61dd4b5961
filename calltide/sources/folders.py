"""Read and write folders of files as one ``file_name`` and ``file_text`` row per file."""

import json
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from calltide.functions.text import decode_utf8
from calltide.functions.times import floor_div
from calltide.session import get_batch_bytes
from calltide.sources.paths import SharedPath

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_ELEMENTS_PER_FILE = 10_000
_WHOLE_FILE_OPTIONS = {"format": "binaryFile", "recursiveFileLookup": True}
_HIDDEN_PATH_PATTERN = re.compile("/[_.]")

# Escaped names get a letter prefix and are split across subfolders if too long for a file name.
_NAME_BEGINS = "/f"
_NAME_RUNS_ON = "-/c"
_NAME_LENGTH = 200


@dataclass(frozen=True)
class FileFolder:
    """A landing folder into which fully written files are moved.

    Each file is read by a single task, so parallelism depends on the number of files.
    ``escaped_names`` indicates that file names are percent-encoded, as written by ``unpack_files``.
    """

    spark: SparkSession
    path: str
    escaped_names: bool = False

    def read(self) -> DataFrame:
        """Read all files currently in the folder. The path may also point to a single file."""
        files_df = self._texts(self.spark.read.load(self.path, **_WHOLE_FILE_OPTIONS))
        return files_df.unionByName(self._files_without_bytes())

    def read_stream(self, max_files: int | None = None) -> DataFrame:
        """Stream each non-empty file once, oldest first, regardless of its age."""
        byte_limit = {"maxBytesPerTrigger": get_batch_bytes(self.spark)}
        rate_limit = {"maxFilesPerTrigger": max_files} if max_files else byte_limit
        reader = self.spark.readStream.schema(_BINARY_FILE_SCHEMA).options(
            maxFileAge="36500d", **rate_limit
        )
        return self._texts(reader.load(self.path, **_WHOLE_FILE_OPTIONS))

    def names_in_batch(self, checkpoint: str, batch_id: int) -> DataFrame:
        """Return the ``file_name`` of every file in a ``read_stream`` batch, including empty files.

        Names come from the file source log in ``checkpoint``, which avoids listing the folder again.
        """
        checkpoint_dir = SharedPath(self.spark, checkpoint)
        offsets = list(
            range(
                _read_log_offset(checkpoint_dir, batch_id - 1) + 1,
                _read_log_offset(checkpoint_dir, batch_id) + 1,
            )
        )
        log_df = self.spark.read.text(
            [f"{checkpoint_dir}/sources/0/{offset}{{,.compact}}" for offset in offsets]
        )
        files_df = log_df.select(
            F.from_json("value", "path string, batchId long").alias("file")
        )
        paths_df = (
            files_df.filter(F.col("file.batchId").isin(offsets))
            .select("file.path")
            .distinct()
        )
        return paths_df.select(
            self._name(F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B"))))
        )

    def _files_without_bytes(self) -> DataFrame:
        """Return the empty files, which Spark's scans skip. Executors list them by subfolder."""
        uri = _to_arrow_uri(SharedPath(self.spark, self.path))

        def make_lister(recursive: bool):
            def list_zero_size_paths(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                fs, root = FileSystem.from_uri(uri)
                for path in (
                    path.as_py() or root for batch in batches for path in batch["path"]
                ):
                    path_info, selector = fs.get_file_info(path), FileSelector(
                        path, False, recursive
                    )
                    matching_paths = [
                        info.path
                        for info in (
                            [path_info]
                            if path_info.is_file
                            else fs.get_file_info(selector)
                        )
                        if not info.size and (info.is_file or not recursive)
                        if not _HIDDEN_PATH_PATTERN.search(info.path.removeprefix(root))
                    ]
                    yield pa.record_batch(
                        {"path": pa.array(matching_paths, pa.string())}
                    )

            return list_zero_size_paths

        root_df = self.spark.range(1, numPartitions=1).select(F.lit("").alias("path"))
        top_level_df = root_df.mapInArrow(make_lister(recursive=False), "path string")
        repartitioned_df = top_level_df.repartition(
            self.spark.sparkContext.defaultParallelism
        )
        files_df = repartitioned_df.mapInArrow(
            make_lister(recursive=True), "path string"
        )
        return self._texts(files_df.withColumn("content", F.lit(b"")))

    def _name(self, path: Column) -> Column:
        name = (
            _unescape_file_name(path)
            if self.escaped_names
            else F.substring_index(path, "/", -1)
        )
        return name.alias("file_name")

    def _texts(self, files_df: DataFrame) -> DataFrame:
        text = decode_utf8(F.col("content")).alias("file_text")
        return files_df.select(self._name(F.col("path")), text)


def _read_log_offset(checkpoint: SharedPath, batch_id: int) -> int:
    """Return the last file source log offset consumed by the end of the given batch."""
    if batch_id < 0:
        return -1
    *_, offset_json = (checkpoint / f"offsets/{batch_id}").read_text().splitlines()
    return json.loads(offset_json)["logOffset"]


def _unescape_file_name(path: Column) -> Column:
    escaped = F.substring_index(path, _NAME_BEGINS, -1)
    return F.url_decode(F.replace(escaped, F.lit(_NAME_RUNS_ON)))


def _to_arrow_uri(path: SharedPath) -> str:
    return quote(str(path), safe=":/@").replace("s3a://", "s3://", 1)


def unpack_files(files_df: DataFrame, path: str) -> FileFolder:
    """Write each row of an archive table as a file in the new folder ``path``, on the executors.

    Names are escaped and prefixed with a letter to prevent path traversal and hidden files. Each
    file is renamed into place once complete, so a retried or lost task cannot leave it truncated.
    """
    spark = files_df.sparkSession
    folder = SharedPath(spark, path)
    if folder.exists():
        raise FileExistsError(str(folder))
    folder.make_folder()
    uri = _to_arrow_uri(folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        temp_path = f"{root}/_{uuid.uuid4().hex}"
        for batch in batches:
            for name, text in zip(batch["file_name"], batch["file_text"]):
                escaped = quote(name.as_py(), safe="").replace(".", "%2E")
                segments = ["".join(chars) for chars in batched(escaped, _NAME_LENGTH)]
                target_path = root + _NAME_BEGINS + _NAME_RUNS_ON.join(segments)
                if len(segments) > 1:
                    fs.create_dir(target_path.rpartition("/")[0])
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(text.as_buffer())
                fs.move(temp_path, target_path)
            yield batch.select(["file_name"])

    written_df = files_df.select("file_name", "file_text").mapInArrow(
        write_files, "file_name string"
    )
    written_df.write.save(format="noop", mode="append")
    return FileFolder(spark, str(folder), escaped_names=True)


def write_json_arrays(df: DataFrame, path: str) -> FileFolder:
    """Write rows to a new folder as pretty-printed JSON arrays of bounded length."""
    elements_df = df.select(
        F.struct("*").alias("element"),
        floor_div(F.monotonically_increasing_id(), _ELEMENTS_PER_FILE).alias("file_no"),
    )
    placeholder_df = df.sparkSession.range(1, numPartitions=1).toDF("file_no")
    json_array = F.to_json(
        F.collect_list("element"), {"pretty": "true", "ignoreNullFields": "false"}
    )
    grouped_by_file = elements_df.unionByName(
        placeholder_df, allowMissingColumns=True
    ).groupBy("file_no")
    grouped_by_file.agg(json_array.alias("value")).select("value").write.option(
        "maxRecordsPerFile", 1
    ).text(path)
    return FileFolder(df.sparkSession, path)
