"""Tests for readers and writers. All input files, including malformed ones, are synthetic."""

from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest

from gradeworks.errors import (
    MissingInputError,
    OutputConflictError,
    UnreadableInputError,
)
from gradeworks.plans.open_schema import scan_csv
from gradeworks.queries import tables
from gradeworks.sources import parquet
from gradeworks.sources.csv_tables import read_csv, write_csv
from gradeworks.sources.delimited import (
    CheckedFiles,
    count_values,
    inspect_files,
    read_records,
)
from gradeworks.sources.folders import read_folder
from gradeworks.sources.run_log import RunLog
from gradeworks.sources.snapshots import SnapshotStore, latest_run_ts, snapshot_path
from tests.support.frames import arrow_table, assert_rows, make_df, collect_tuples
from tests.support.plain_landing import ParsedFile


def put(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    if isinstance(content, bytes):
        path.write_bytes(content)
    else:
        pq.write_table(arrow_table(content, "row_id bigint"), path)


def test_parsing_random_bytes_matches_reference_parser(spark):
    rng = Random(0)
    tokens = [
        *map(
            str.encode,
            [
                "a",
                "b",
                ";",
                ";",
                '"',
                '""',
                "\n",
                "\r",
                "\r\n",
                " ",
                "\\",
                "é",
                "\N{BOM}",
            ],
        ),
        b"\x85",
    ]
    files = [
        ParsedFile("", b"".join(rng.choices(tokens, k=rng.randrange(14))), file_id)
        for file_id in range(4000)
    ]
    valid_files = [file for file in files if file.status == "ok"]
    files_df = make_df(
        spark,
        [(file.file_id, file.content) for file in files],
        "file_id int, file_bytes binary",
    )

    metadata_df = inspect_files(files_df)
    assert_rows(
        metadata_df.select("file_id", "encoding", "status"),
        [(f.file_id, f.encoding, f.status) for f in files],
    )
    expected_metadata = [
        (file.file_id, file.names, len(file.lines)) for file in valid_files
    ]
    assert_rows(
        metadata_df.dropna().select("file_id", "header", "n_records"), expected_metadata
    )
    expected_records = [
        (file.file_id, file.encoding, record_no, *values)
        for file in valid_files
        for record_no, values in enumerate(
            zip(file.values("a"), file.values("b")), start=1
        )
    ]
    assert_rows(read_records(files_df, ["a", "b"]), expected_records)
    chunked_files = CheckedFiles.of(files_df, block_bytes=3)
    assert_rows(chunked_files.facts, collect_tuples(metadata_df))
    assert_rows(
        chunked_files.records(["file_id", "encoding"], ["a", "b"]), expected_records
    )
    expected_counts = Counter(
        (file.file_id, index + 1, value)
        for file in valid_files
        for index in range(len(file.header))
        for value in file.column(index)
    )
    counts_df = (
        count_values(files_df)
        .dropna(subset="n")
        .groupBy("file_id", "column_no", "value")
        .sum("n")
    )
    assert_rows(counts_df, [(*key, n) for key, n in expected_counts.items()])


def test_read_records_preserves_order_in_long_file_with_large_field(spark):
    long_text = 'so "long";\n' * 50_000
    quoted = '"' + long_text.replace('"', '""') + '"'
    content = "\n".join(
        ["no;text", *(f"{i};{quoted if i == 1500 else 'x'}" for i in range(1, 3500))]
    )
    files_df = make_df(spark, [(content.encode(),)], "file_bytes binary")
    expected = [(i, long_text if i == 1500 else "x", str(i)) for i in range(1, 3500)]
    records_df = read_records(files_df, ["text", "no"], with_headers=True).drop(
        "encoding"
    )
    assert_rows(records_df, [(0, "text", "no"), *expected])


def test_scan_csv_parses_each_file_separately_and_infers_types(spark, tmp_path):
    put(tmp_path / "a b" / "é+%20.csv", "Name;G1;G2\nJosé;12;NA\n".encode())
    put(tmp_path / "old.CSV", "g2;name\r\n9.5;José\r\n".encode("latin-1"))
    put(tmp_path / "readme.txt", b'"')
    records_df = scan_csv(spark, str(tmp_path))
    assert records_df.dtypes == [("name", "string"), ("g1", "bigint"), ("g2", "double")]
    assert_rows(records_df, [("José", 12, None), ("José", None, 9.5)])


def test_read_folder_includes_empty_hidden_and_special_character_files(spark, tmp_path):
    contents = {
        "empty.csv": b"",
        "_mat.csv": b"a",
        ".hidden/_x/b": b"bb",
        "a b/é+%20[1].csv": b"ccc",
    }
    for name, content in contents.items():
        put(tmp_path / name, content)
    files_df = read_folder(spark, str(tmp_path)).drop("modified_at")
    assert_rows(
        files_df, [(name, len(content), content) for name, content in contents.items()]
    )


def test_scan_csv_supports_custom_delimiter_and_arbitrary_column_names(spark, tmp_path):
    put(tmp_path / "export.txt", b'a.b,`record_no,\n"1,5",x;y\n')
    records_df = scan_csv(spark, str(tmp_path / "export.txt"), ",")
    assert records_df.columns == ["a.b", "`record_no", ""]
    assert_rows(records_df, [("1,5", "x;y", None)])


def test_scan_csv_raises_on_malformed_file(spark, tmp_path):
    put(tmp_path / "broken.csv", b"a\n1;2\n")
    with pytest.raises(UnreadableInputError, match="broken.csv.*extra_fields"):
        scan_csv(spark, str(tmp_path))


def test_write_csv_round_trips_and_overwrites_existing_output(spark, tmp_path):
    rng, tokens = Random(0), [
        '"',
        ",",
        ";",
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "\0",
        "é",
        "\N{BOM}",
        "NaN",
        "a",
    ]

    def random_text():
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices(tokens, k=rng.randrange(5)))
        )

    schema = "a string, b double, c string"
    rows = [
        (
            random_text(),
            rng.choice([None, rng.random(), 1e-300, float("nan")]),
            random_text(),
        )
        for _ in range(3000)
    ]
    write_csv(make_df(spark, [("old", 1.0, "old")], schema), str(tmp_path))
    assert_rows(write_csv(make_df(spark, rows, schema), str(tmp_path)), rows)
    assert_rows(read_csv(spark, str(tmp_path), schema), rows)


@pytest.mark.parametrize("write", [write_csv, parquet.write_parquet])
@pytest.mark.parametrize("target", ["", "letter.txt"])
def test_write_refuses_to_overwrite_non_table_path(spark, tmp_path, write, target):
    put(tmp_path / "letter.txt", b"keep this")
    with pytest.raises(OutputConflictError):
        write(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "letter.txt").read_bytes() == b"keep this"


def test_overlapping_patterns_read_each_parquet_file_once(spark, tmp_path):
    put(tmp_path / "top.parquet", [(1,)])
    put(tmp_path / "a [1]" / "b c" / "deep.parquet", [(2,), (3,)])
    put(tmp_path / "a [1]" / "notes.txt", b"not a table")
    df = parquet.with_filename(
        parquet.read_parquet_patterns(
            spark, f"{tmp_path}/*.parquet", f"{tmp_path}/**/*"
        )
    )
    filenames_df = df.selectExpr("row_id", "substring_index(filename, '/', -1)")
    assert_rows(
        filenames_df, [(1, "top.parquet"), (2, "deep.parquet"), (3, "deep.parquet")]
    )
    assert parquet.read_parquet_patterns(spark, f"{tmp_path}/*.parquet").count() == 1
    assert parquet.read_parquet(spark, str(tmp_path)).count() == 3


def test_glob_patterns_support_alternatives_across_directories(spark, tmp_path):
    for row_id, name in enumerate(
        ["a+/1.parquet", "a+/2.parquet", "a+/x/1.parquet", "b/1.parquet", "c/1.parquet"]
    ):
        put(tmp_path / name, [(row_id,)])
    patterns = (
        f"{tmp_path}/a+/[!2].parquet",
        f"{tmp_path}/b/{{1,7}}.parquet",
        f"{tmp_path}/absent/*",
    )
    assert_rows(parquet.read_parquet_patterns(spark, *patterns), [(0,), (3,)])


def test_read_parquet_accepts_files_without_extension(spark, tmp_path):
    put(tmp_path / "000000_0", [(1,)])
    assert_rows(parquet.read_parquet(spark, str(tmp_path)), [(1,)])


def test_lineage_reports_source_file_for_each_row(spark, odd_dir):
    files = (
        tables.parquet_lineage(spark, odd_dir).select("filename").distinct().collect()
    )
    assert [row.filename.rpartition("/")[2] for row in files] == ["gradebook.parquet"]


@pytest.mark.parametrize(
    "read", [parquet.read_parquet, parquet.read_parquet_patterns, read_csv]
)
@pytest.mark.parametrize("name", ["", "absent"])
def test_read_raises_on_empty_or_missing_directory(spark, tmp_path, read, name):
    with pytest.raises(MissingInputError):
        read(spark, str(tmp_path / name))


def test_republishing_overwrites_only_matching_run(spark, tmp_path):
    schema = "run_ts string, value int"
    initial_df = make_df(
        spark,
        [("20250101_0900", 1), ("20250102_0900", 2), ("20250102_0900", 2)],
        schema,
    )
    store = SnapshotStore(spark, str(tmp_path / "store"), initial_df.schema)
    assert store.read().isEmpty() and store.read_latest().isEmpty()
    store.publish(initial_df)
    store.publish(make_df(spark, [("20250102_0900", 3)], schema))
    assert_rows(store.read(), [("20250101_0900", 1), ("20250102_0900", 3)])
    assert_rows(store.read_latest(), [("20250102_0900", 3)])


def test_run_with_empty_timestamp_is_stored_but_not_latest(spark, tmp_path):
    df = make_df(spark, [("", 1), ("20250101_0900", 2)], "run_ts string, value int")
    store = SnapshotStore(spark, str(tmp_path), df.schema)
    store.publish(df)
    assert_rows(store.read(), [("", 1), ("20250101_0900", 2)])
    assert_rows(store.read_latest(), [("20250101_0900", 2)])


def test_latest_run_ts_ignores_uncommitted_snapshot(spark, tmp_path):
    put(tmp_path / "run_ts=1" / "part.parquet", [(1,)])
    put(tmp_path / "run_ts=2" / "_temporary" / "part.parquet", [(2,)])
    assert latest_run_ts(spark, str(tmp_path)) == "1"


def test_snapshot_path_rejects_path_traversal():
    with pytest.raises(ValueError):
        snapshot_path("reports", "x/../../gold")


def test_run_log_preserves_existing_rows_and_deduplicates_by_run_id(spark, tmp_path):
    log = RunLog(spark, str(tmp_path))
    log.extend(make_df(spark, [("1", "PASS")], "run_ts string, status string"))
    for run_id in (None, None, "again", "again"):
        log.append({"run_ts": run_id or "2", "uniqueness_enabled": True}, run_id)
    expected = [("1", None), ("2", True), ("2", True), ("again", True)]
    assert_rows(log.read().select("run_ts", "uniqueness_enabled"), expected)
