"""Read ZIP archives on the executors, from a binary column or a storage reference."""

import lzma
import struct
import zipfile
import zlib
from functools import partial

from pyspark.sql import DataFrame

from gradeworks.sources.contents import (
    STORED_AT,
    STORED_AT_TYPE,
    Content,
    content_column,
    opened,
)
from gradeworks.sources.unpacking import unpack_column

_MEMBER_FIELDS = (
    "corrupt boolean, member_no bigint, member_name string, size_bytes bigint"
)
_CHUNK_BYTES = 1024 * 1024
# Exceptions the standard library raises for corrupt, encrypted or unsupported archives.
_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def read_csv_members(
    archives_df: DataFrame, key_col: str, with_bytes: bool = True
) -> DataFrame:
    """Return one status row for each archive in ``file_bytes``, followed by one row per CSV member.

    The status row has a null ``member_no`` and flags the archive as ``corrupt`` if it is null, truncated,
    or has an entry that fails its checksum. Corrupt archives produce no member rows. Members in subdirectories
    are included, nested archives are not extracted, and the last member is kept when names are duplicated.

    If the input has only ``stored_at``, members are also returned as ``stored_at`` references.
    """
    if content_column(archives_df) == STORED_AT:
        fields = f"{_MEMBER_FIELDS}, {STORED_AT} {STORED_AT_TYPE}"
        return unpack_column(
            archives_df.select(key_col, STORED_AT),
            STORED_AT,
            _read_archive_locations,
            fields,
        )
    unpack_fn = partial(_read_archive_rows, with_bytes=with_bytes)
    fields = f"{_MEMBER_FIELDS}, file_bytes binary"
    return unpack_column(
        archives_df.select(key_col, "file_bytes"),
        "file_bytes",
        unpack_fn,
        fields,
        "file_bytes",
    )


def _read_archive_locations(stored_at: dict) -> list[tuple]:
    status_row, *members = _read_archive_rows(stored_at, with_bytes=False)
    return [
        status_row,
        *((*member[:-1], stored_at | {"member_no": member[1]}) for member in members),
    ]


def _read_archive_rows(content: Content | None, with_bytes: bool) -> list[tuple]:
    """Decompress each entry once, streaming discarded content to verify its checksum in constant memory."""
    members = {}
    with opened(content or b"") as file:
        try:
            archive = zipfile.ZipFile(file)
            for member_no, entry in enumerate(archive.infolist()):
                with archive.open(entry) as stream:
                    if entry.filename.lower().endswith(".csv"):
                        member_bytes = stream.read() if with_bytes else None
                        members[entry.filename] = (
                            False,
                            member_no,
                            entry.filename,
                            entry.file_size,
                            member_bytes,
                        )
                    while stream.read(_CHUNK_BYTES):
                        pass
        except _ARCHIVE_ERRORS:
            return [(True, None, None, None, None)]
    return [(False, None, None, None, None), *members.values()]
