"""A Spark data source for folders of small text files, by their exact names.

Spark's own file sources skip names that start with ``_`` or ``.`` and cannot read names
with a ``:``. Backup folders carry cluster names, which hold both. This source writes one
file per row and lists every file below a folder, whatever it is called:

* writing takes ``path`` (relative to the folder) and ``text``. A file is written under a temporary
  name and moved into place, and one that already holds the text is left alone, so
  a retried task or a second run changes nothing;
* reading gives ``path``, ``size_bytes`` and, as the option ``content`` asks, ``text`` or the
  SHA-256 ``digest`` of each file. The folder's first level is dealt out over the tasks.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, InputPartition, WriterCommitMessage
from pyspark.sql.types import StructType

from libvault.session import ship_package

TEMPORARY = ".being-written-"
_CHUNK = 8 << 20
_ENTRIES_PER_TASK = 256


def open_folder(location: str) -> tuple[pafs.FileSystem, str]:
    """The file system and plain path of a folder, given as a path or URI."""
    if location.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + location[5:].strip("/")
    system, path = pafs.FileSystem.from_uri(location)
    return system, path.rstrip("/")


def leaves_folder(path: str) -> bool:
    """Whether a relative path has a part that is empty or leads elsewhere."""
    return any(part in ("", ".", "..") for part in path.split("/"))


class _Reader(DataSourceReader):
    def __init__(self, location: str, content: str):
        self.location, self.content = location, content

    def partitions(self) -> list[InputPartition]:
        system, root = open_folder(self.location)
        names = sorted(info.base_name for info in system.get_file_info(pafs.FileSelector(root, allow_not_found=True)))
        return [InputPartition(names[i:i + _ENTRIES_PER_TASK]) for i in range(0, len(names), _ENTRIES_PER_TASK)
                ] or [InputPartition([])]

    def _content(self, system: pafs.FileSystem, path: str) -> str | None:
        if self.content == "none":
            return None
        with system.open_input_stream(path) as stream:
            if self.content == "text":
                return stream.read().decode("utf-8", "replace")
            state = hashlib.sha256()
            while chunk := stream.read(_CHUNK):
                state.update(chunk)
            return state.hexdigest()

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        system, root = open_folder(self.location)
        for name in partition.value:
            top = system.get_file_info(f"{root}/{name}")
            below = [top] if top.type == pafs.FileType.File else system.get_file_info(
                pafs.FileSelector(top.path, recursive=True))
            for info in below:
                if info.type == pafs.FileType.File and not info.base_name.startswith(TEMPORARY):
                    yield info.path[len(root) + 1:], info.size, self._content(system, info.path)


class _Writer(DataSourceWriter):
    def __init__(self, location: str):
        self.location = location

    def write(self, iterator: Iterator) -> WriterCommitMessage:
        system, root = open_folder(self.location)
        for row in iterator:
            if leaves_folder(row.path):
                raise ValueError(f"{row.path} leaves {self.location}")
            target, data = f"{root}/{row.path}", row.text.encode("utf-8")
            known = system.get_file_info(target)
            if known.type == pafs.FileType.File and known.size == len(data):
                with system.open_input_stream(target) as stream:
                    if stream.read() == data:
                        continue
            folder = target.rpartition("/")[0]
            system.create_dir(folder, recursive=True)
            temporary = f"{folder}/{TEMPORARY}{uuid.uuid4().hex}"
            with system.open_output_stream(temporary) as stream:
                stream.write(data)
            system.move(temporary, target)
        return WriterCommitMessage()


class ExactFiles(DataSource):
    """Format ``exact_files``; options ``path`` and, for reading, ``content`` (text, digest or none)."""

    @classmethod
    def name(cls) -> str:
        return "exact_files"

    def schema(self) -> str:
        column = "digest" if self.options.get("content") == "digest" else "text"
        return f"path string, size_bytes bigint, {column} string"

    def reader(self, schema: StructType) -> DataSourceReader:
        return _Reader(self.options["path"], self.options.get("content", "text"))

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceWriter:
        return _Writer(self.options["path"])


def write_files(rows: DataFrame, location: str) -> None:
    """Write each row's ``text`` to its ``path`` below ``location``; paths must be distinct."""
    ship_package(rows.sparkSession)
    rows.sparkSession.dataSource.register(ExactFiles)
    rows.select("path", "text").write.format("exact_files").mode("append").save(location)


def read_files(spark: SparkSession, location: str, content: str = "text") -> DataFrame:
    """List all files below ``location`` with their text or digest; a missing folder has none."""
    ship_package(spark)
    spark.dataSource.register(ExactFiles)
    return spark.read.format("exact_files").option("content", content).load(location)
