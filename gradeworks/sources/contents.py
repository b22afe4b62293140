"""A file's content, which a row either holds as ``file_bytes`` or points to as ``stored_at``.

A value in a row must be under 2 GB and fit into memory. A file that is pointed to is streamed, whatever its size.
"""

import io
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import lru_cache
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from gradeworks.errors import UnreadableInputError
from gradeworks.storage import arrow_location

STORED_AT = "stored_at"
# The location that was listed, the file's Arrow path and, for a member of that ZIP, its place in it.
STORED_AT_TYPE = "struct<root: string, path: string, member_no: bigint>"
# A file up to this size is fetched once, rather than once for each pass over it.
_SMALL_FILE_BYTES = 1024 * 1024

Content = bytes | Mapping


def content_column(files: DataFrame) -> str:
    """The name of the column that holds the content or, failing that, points to it."""
    return (
        STORED_AT
        if STORED_AT in files.columns and "file_bytes" not in files.columns
        else "file_bytes"
    )


def drop_bytes_if_streamable(files: DataFrame) -> DataFrame:
    """The files without their ``file_bytes``, if they can be streamed from where they lie."""
    return files.drop("file_bytes") if STORED_AT in files.columns else files


@contextmanager
def opened(content: Content) -> Iterator[BinaryIO]:
    """Within a task: a value of either column as a seekable file."""
    if isinstance(content, bytes):
        yield io.BytesIO(content)
        return
    with _file_system(content["root"]).open_input_file(content["path"]) as stored:
        file = (
            io.BytesIO(stored.read())
            if stored.size() <= _SMALL_FILE_BYTES
            else _StoredFile(stored)
        )
        if content["member_no"] is None:
            yield file
            return
        with zipfile.ZipFile(file) as archive, archive.open(
            archive.infolist()[content["member_no"]]
        ) as member:
            yield member


@lru_cache
def _file_system(root: str) -> fs.FileSystem:
    return arrow_location(root)[0]


class _StoredFile:
    """An open file. If the storage fails, so does the task, rather than taking an archive for corrupt."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self.seek = file.seek
        self.seekable = file.seekable
        self.tell = file.tell

    def read(self, size: int | None = None) -> bytes:
        try:
            return self._file.read(size)
        except OSError as error:
            raise UnreadableInputError(
                f"The storage failed while a file was read: {error}"
            ) from error
