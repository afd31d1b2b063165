"""File utilities for any Hadoop-compatible file system that Spark can access."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, closing, contextmanager, nullcontext
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

from liftledger.session import is_local, session_setting

_GLOB_METACHARACTERS = re.compile(r"[*?\[\]{}\\]")
_DRIVER_LISTING_CONF = "spark.sql.sources.parallelPartitionDiscovery.threshold", "10000"
# Path lists are passed to and from the JVM as one delimited string to avoid a Py4J call per item.
_SEPARATOR = "\0"


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including scheme and host."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_bytes(spark: SparkSession, path: str, limit: int | None = None) -> bytes:
    """Read a small file into memory. Raise if it exceeds ``limit`` bytes."""
    fs, hadoop_path = _resolve(spark, path)
    if limit is not None and fs.getFileStatus(hadoop_path).getLen() > limit:
        raise ValueError(f"{path} has more than {limit} bytes")
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def folder_size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _resolve(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names of a folder's direct children; empty if the folder does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    return [path.rpartition("/")[2] for path in _to_string_list(spark, paths)]


def listing_settings(spark: SparkSession) -> AbstractContextManager:
    """Use driver-side file listing in local mode, where distributed listing only adds overhead."""
    return (
        session_setting(spark, *_DRIVER_LISTING_CONF)
        if is_local(spark)
        else nullcontext()
    )


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read text lines from files, or recursively from folders, without expanding globs."""
    escaped_paths = _GLOB_METACHARACTERS.sub(r"\\\g<0>", _SEPARATOR.join(paths))
    java_paths = spark._jvm.org.apache.hadoop.util.StringUtils.getStringCollection(
        escaped_paths, _SEPARATOR
    )
    with listing_settings(spark):
        return spark.read.text(java_paths, recursiveFileLookup=True)


def list_data_files(spark: SparkSession, folder: str) -> list[str]:
    """List the relative paths of all files under a folder, except those Spark treats as hidden."""
    if not exists(spark, folder):
        return []
    prefix_length = len(absolute_path(spark, folder).rstrip("/")) + 1
    file_uris = _to_string_list(spark, read_lines(spark, [folder])._jdf.inputFiles())
    return sorted(unquote(urlsplit(uri).path)[prefix_length:] for uri in file_uris)


def _to_string_list(spark: SparkSession, java_array) -> list[str]:
    joined = spark._jvm.scala.Predef.genericWrapArray(java_array).mkString(_SEPARATOR)
    return joined.split(_SEPARATOR) if joined else []


def publish(spark: SparkSession, staged_path: str, path: str) -> None:
    """Rename a staged file or folder to its final path, which must not already exist."""
    fs, target = _resolve(spark, path)
    if not fs.exists(target.getParent()):
        fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(_resolve(spark, staged_path)[1], target):
        raise FileExistsError(f"cannot publish {path}; is another run writing here?")


def publish_result(
    spark: SparkSession, staged_path: str, path: str, expected_prefix: str
) -> None:
    """Like ``publish``, but allow overwriting the result file from a previous run.

    An existing file is only treated as a previous result if its content starts with
    ``expected_prefix``. It is left untouched if it is identical to the staged file.
    """
    if not exists(spark, path):
        publish(spark, staged_path, path)
        return
    (fs, target), (_, source) = _resolve(spark, path), _resolve(spark, staged_path)
    with closing(fs.open(target)) as old_stream:
        if (
            bytes(old_stream.readNBytes(len(expected_prefix.encode())))
            != expected_prefix.encode()
        ):
            raise FileExistsError(f"{path} is not an earlier result to replace")
    with closing(fs.open(target)) as old_stream, closing(fs.open(source)) as new_stream:
        if spark._jvm.org.apache.commons.io.IOUtils.contentEquals(
            old_stream, new_stream
        ):
            return
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    context.rename(fs.makeQualified(source), fs.makeQualified(target), options)


class ScratchFolder:
    """A new folder with a random name. Only folders created by this class are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        self._system, self._made = _resolve(spark, self.path)
        self._system.mkdirs(self._made)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._made, True)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a hidden staging folder and delete it when the context exits."""
    folder = ScratchFolder(spark, parent, "_staging-")
    try:
        yield folder.path
    finally:
        folder.remove()


class CommitLog:
    """A versioned JSON log of a table's contents. The latest entry defines the current state.

    A job writes its data first and then commits its entry atomically. Readers follow the log, so
    they never see partial output from an interrupted run.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self._seen: int | None = None

    def read(self, offset: int = 0) -> dict:
        """Return the latest entry, or the one ``offset`` versions earlier; empty if there is none."""
        version = self._newest() - offset
        return (
            json.loads(read_bytes(self.spark, self._path(version)))
            if version >= 1
            else {}
        )

    def commit(self, entry: dict) -> None:
        """Append an entry as the next version."""
        temp_path = f"{self.folder}/_{uuid.uuid4().hex}.draft"
        fs, hadoop_path = _resolve(self.spark, temp_path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(json.dumps(entry, sort_keys=True).encode())
        publish(self.spark, temp_path, self._path(self._newest() + 1))

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version}.json"

    def _newest(self) -> int:
        latest_version = self._seen
        if latest_version is None:
            stems = [
                name.removesuffix(".json")
                for name in list_child_names(self.spark, self.folder)
            ]
            latest_version = max(
                (int(stem) for stem in stems if stem.isdigit()), default=0
            )
        while exists(self.spark, self._path(latest_version + 1)):
            latest_version += 1
        self._seen = latest_version
        return latest_version
