"""Tests that plain files and ZIP members are streamed from storage, so no task loads a whole file into memory."""

import tracemalloc
from zipfile import ZIP_DEFLATED, ZIP_STORED, ZipFile

import pytest

from gradeworks.errors import UnreadableInputError
from gradeworks.plans.gold import build_gold, select_delivery_files
from gradeworks.sources import delimited
from gradeworks.sources.landing import STANDARD_PATHS, Landing
from tests.support.frames import assert_rows
from tests.support.metrics import recorded_tasks

N_RECORDS = 40_000
# Synthetic data: several blocks of multiline records, with a single Latin-1 character as the last byte.
CONTENT = (
    b"g1;reason\n"
    + b"".join(b'%d;"%s\nb"\n' % (n, b"a" * 90) for n in range(1, N_RECORDS))
    + b"%d;\xe9" % N_RECORDS
)


def write_archive(path, content, compression=ZIP_DEFLATED):
    with ZipFile(path, "w", compression) as archive:
        for name in STANDARD_PATHS.values():
            archive.writestr(name, content)


@pytest.mark.parametrize("member_no", [None, 1])
def test_stored_file_check_has_low_peak_memory(tmp_path, member_no):
    path = tmp_path / "upload"
    content = b"g1;reason\n" + b'12;"home and more"\n' * 3_000_000
    if member_no is None:
        path.write_bytes(content)
    else:
        write_archive(path, content)
    location = {"root": str(tmp_path), "path": str(path), "member_no": member_no}
    expected = [
        (*row[:-1], hash(row[-1]))
        for row in delimited._iter_block_rows(content, ";", delimited.BLOCK_BYTES)
    ]
    tracemalloc.start()
    actual = [
        (*row[:-1], hash(row[-1]))
        for row in delimited._iter_block_rows(location, ";", delimited.BLOCK_BYTES)
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert actual == expected and peak_bytes < len(content) / 2


@pytest.mark.parametrize("method", [None, ZIP_STORED, ZIP_DEFLATED])
def test_raw_delivery_blocks_are_shuffled_without_buffering(spark, tmp_path, method):
    if method is None:
        for name in STANDARD_PATHS.values():
            (tmp_path / name).write_bytes(CONTENT)
    else:
        write_archive(tmp_path / "raw.zip", CONTENT, method)
    records_df = select_delivery_files(
        Landing.open(spark, str(tmp_path))
    ).chosen.records([], ["g1", "reason"])
    with recorded_tasks(spark) as tasks:
        expected = [(True, "a" * 90 + "\nb")] * (N_RECORDS - 1) + [(True, "é")]
        assert_rows(records_df.selectExpr("g1 = record_no", "reason"), 2 * expected)
    assert {task.memory for task in tasks if task.shuffled} == {0}


def test_detects_single_byte_corruption_in_large_archive(spark, tmp_path):
    path = tmp_path / "raw.zip"
    write_archive(path, CONTENT, ZIP_STORED)
    # Simulate corruption by changing one byte.
    path.write_bytes(path.read_bytes().replace(b"39999;", b"39990;", 1))
    with pytest.raises(UnreadableInputError, match="corrupt_archive"):
        build_gold(Landing.open(spark, str(path)), str(tmp_path / "output"))
