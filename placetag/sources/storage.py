"""Listing, renaming and small-file I/O on any file system that Spark can access."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from functools import cached_property
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

_PARALLEL_CALLS = 8


def parallel_map(func: Callable, *iterables: Iterable) -> list:
    """Map ``func`` over the iterables in a thread pool. Intended for I/O-bound file system calls."""
    with ThreadPoolExecutor(_PARALLEL_CALLS) as pool:
        return list(pool.map(func, *iterables))


class FileStatus(NamedTuple):
    """Metadata for a file or folder."""

    path: str
    name: str
    size: int


class Storage:
    """Wrapper around the Hadoop FileSystem API that uses the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._gateway = spark.sparkContext._gateway
        self._settings = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        jpath = self._path(path)
        return jpath.getFileSystem(self._settings), jpath

    @cached_property
    def _codecs(self):
        return self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            self._settings
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        fs, jpath = self._locate(path)
        return fs.makeQualified(jpath).toString()

    def scanned_files(self, df: DataFrame) -> dict[str, str]:
        """Map each input file path of ``df`` to its URI-encoded form, as reported by ``_metadata.file_path``."""
        uri = self._jvm.java.net.URI
        paths = sorted(self._path(uri(file)).toString() for file in df.inputFiles())
        return {path: self._path(path).toUri().toString() for path in paths}

    def exists(self, path: str) -> bool:
        fs, jpath = self._locate(path)
        return fs.exists(jpath)

    def make_folder(self, path: str) -> None:
        fs, jpath = self._locate(path)
        fs.mkdirs(jpath)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        fs, jpath = self._locate(path)
        return fs.getContentSummary(jpath).getLength()

    def entries(self, path: str) -> list[FileStatus]:
        """List a folder sorted by name, excluding hidden entries as Spark does. For a file, return just that file."""
        fs, jpath = self._locate(path)
        if not fs.exists(jpath):
            return []
        listing = [
            (status.getPath().toString(), status.getLen())
            for status in fs.listStatus(jpath)
        ]
        statuses = [
            FileStatus(entry, entry.rpartition("/")[2], size) for entry, size in listing
        ]
        return sorted(
            entry for entry in statuses if not entry.name.startswith(("_", "."))
        )

    def partitions(self, folder: str) -> dict[str, str]:
        """Map each partition value to its path in a folder that Spark wrote with ``partitionBy``."""
        return {
            unquote(entry.name.partition("=")[2]): entry.path
            for entry in self.entries(folder)
        }

    def read_text(self, path: str) -> str:
        fs, jpath = self._locate(path)
        with closing(fs.open(jpath)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def first_line(self, path: str) -> str:
        """Read the first line of an optionally compressed UTF-8 file, keeping the line ending and stripping any BOM."""
        fs, jpath = self._locate(path)
        codec, buffer = self._codecs.getCodec(jpath), b""
        with closing(
            codec.createInputStream(fs.open(jpath)) if codec else fs.open(jpath)
        ) as stream:
            while not re.search(rb"(?s)\n|\r.", buffer) and (
                chunk := stream.readNBytes(max(len(buffer), 1024))
            ):
                buffer += chunk
        return re.match(rb"[^\r\n]*\r?\n?", buffer)[0].decode("utf-8-sig", "replace")

    def first_lines(self, paths: Iterable[str]) -> list[str]:
        return parallel_map(self.first_line, paths)

    def write_text(self, path: str, text: str) -> None:
        """Write a small file atomically, so readers never see partial content."""
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        fs, jpath = self._locate(temp_path)
        with closing(fs.create(jpath)) as stream:
            stream.write(text.encode())
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, overwriting an existing file but never a folder."""
        fs, target_jpath = self._locate(target)
        if fs.isDirectory(target_jpath):
            raise IsADirectoryError(target)
        if not fs.exists(target_jpath.getParent()):
            fs.mkdirs(target_jpath.getParent())
        if not fs.rename(self._path(source), target_jpath):
            rename_enum = getattr(self._hadoop, "Options$Rename")
            options = self._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            file_context = self._hadoop.FileContext.getFileContext(
                fs.getUri(), self._settings
            )
            file_context.rename(self._path(source), target_jpath, options)

    def withdraw(self, path: str) -> None:
        """Archive a superseded result by moving it to the hidden sibling folder ``_withdrawn``."""
        parent, _, name = path.rpartition("/")
        self.move(path, f"{parent}/_withdrawn/{uuid.uuid4().hex}/{name}")

    def copy_together(self, sources: Sequence[str], target: str) -> None:
        """Concatenate small files into a new file by copying their bytes."""
        fs, jpath = self._locate(target)
        with closing(fs.create(jpath)) as output_stream:
            for source in sources:
                with closing(fs.open(self._path(source))) as input_stream:
                    input_stream.transferTo(output_stream)

    def can_concatenate(self, path: str) -> bool:
        """Return whether the file system can concatenate files without copying their bytes, as HDFS can."""
        fs, jpath = self._locate(path)
        return fs.hasPathCapability(jpath, "fs.capability.paths.concat")

    def concatenate(self, sources: Sequence[str], target: str) -> None:
        """Concatenate staged files into a new file, consuming all but the first, which may be a shared header."""
        fs, jpath = self._locate(target)
        part_jpaths = self._gateway.new_array(self._path, len(sources))
        # HDFS concat requires all files to be in the same folder.
        self.copy_together(sources[:1], f"{target}-0")
        for index, source in enumerate(sources):
            if index:
                self.move(source, f"{target}-{index}")
            part_jpaths[index] = self._path(f"{target}-{index}")
        fs.create(jpath).close()
        fs.concat(jpath, part_jpaths)

    @contextmanager
    def staging(self, parent: str) -> Iterator[str]:
        """Yield a new hidden folder in ``parent`` for staging results before they are moved. It is deleted on exit."""
        folder = f"{parent}/_staging-{uuid.uuid4().hex}"
        try:
            yield folder
        finally:
            fs, jpath = self._locate(folder)
            fs.delete(jpath, True)
