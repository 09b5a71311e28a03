"""Task-side file I/O on shared storage, for formats that Spark has no writer for."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from tallyworks.sources.folders import Folder, OwnedFolder, publishing


def publish_new_folder(
    spark: SparkSession, path: str | os.PathLike
) -> AbstractContextManager[OwnedFolder]:
    """Return a ``publishing`` context for ``path``, failing fast if the path already exists."""
    target = Folder(spark, path)
    if target.exists():
        raise FileExistsError(target.path)
    parent, separator, name = target.path.rpartition("/")
    return publishing(Folder(spark, f"{parent}{separator}."), name)


@contextmanager
def creating(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream that is committed as ``name`` only if the block succeeds.

    A failed task leaves at most a hidden temporary file. Its retry commits to the same name and
    must write identical content.
    """
    filesystem, folder = fs.FileSystem.from_uri(folder_uri)
    temp_path = f"{folder}/_unfinished-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    try:
        filesystem.move(temp_path, f"{folder}/{name}")
    except OSError:
        # HDFS does not overwrite on rename. A file committed by an earlier attempt is equivalent.
        if not filesystem.get_file_info(f"{folder}/{name}").is_file:
            raise
        filesystem.delete_file(temp_path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random access. Local files are memory-mapped for zero-copy reads."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    opener = (
        pa.memory_map
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file
    )
    return opener(path)
