"""Tests comparing ingestion queries with a row-by-row reference on sample tables and synthetic malformed uploads."""

import math
from collections import Counter

import pytest

from gradeworks import pupils
from gradeworks.plans import gold, loading, uploads
from gradeworks.plans.cleaning import build_clean_table
from gradeworks.queries import ingestion, streams
from gradeworks.sources.csv_tables import read_csv
from gradeworks.sources.delimited import CheckedFiles
from gradeworks.sources.landing import FILES_SCHEMA, Landing
from tests.support.frames import assert_rows, make_df, collect_tuples
from tests.support.odd_tables import UNIFIED_SCHEMA
from tests.support.plain_landing import (
    KEYWORDS,
    ReferenceLanding,
    as_bigint,
    as_double,
    label,
    cast_record,
)


@pytest.fixture(scope="module", params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def plain(data_dir):
    return ReferenceLanding(data_dir)


def test_load_unified(spark, data_dir, plain, tmp_path):
    result = loading.load_unified(Landing.open(spark, data_dir), str(tmp_path))
    assert_rows(result.unified, plain.unified())
    last_attempts = [
        (delivery, *list(plain.attempts(delivery))[-1][:2])
        for delivery in plain.deliveries
    ]
    assert_rows(
        result.failures, [attempt for attempt in last_attempts if attempt[2] != "ok"]
    )


def test_source_fallback_log(spark, data_dir, plain):
    expected = []
    for delivery in plain.deliveries:
        for attempt_no, (source, outcome, files) in enumerate(
            plain.attempts(delivery), start=1
        ):
            record_count = (
                sum(len(file.lines) for file in files) if outcome == "ok" else None
            )
            expected.append(
                (
                    delivery,
                    attempt_no,
                    source,
                    outcome,
                    record_count,
                    outcome == "ok" or attempt_no == 3,
                )
            )
    assert_rows(ingestion.source_fallback_log(spark, data_dir), expected)
    assert_rows(
        ingestion.source_fallback(spark, data_dir),
        [row[:-1] for row in expected if row[-1]],
    )


def test_build_gold(spark, data_dir, plain, tmp_path):
    result = gold.build_gold(Landing.open(spark, data_dir), str(tmp_path))
    assert_rows(result.gold, plain.gold())
    decisions = {delivery: plain.accepted(delivery) for delivery in plain.deliveries}
    rejected = [
        (delivery, reason)
        for delivery in plain.deliveries
        if (reason := plain.reject_reason(delivery))
    ]
    assert_rows(result.rejected, rejected)
    assert_rows(ingestion.delivery_rejections(spark, data_dir), rejected)
    raw_copy = [
        (str(delivery), file.path, str(record_no), *record, subject)
        for delivery, (from_legacy, files) in decisions.items()
        for file, subject in (files if from_legacy else [])
        for record_no, record in enumerate(file.records, start=1)
    ]
    assert_rows(read_csv(spark, str(tmp_path / "raw_copy")), raw_copy)


def test_dq_delivery_verdicts(spark, odd_dir):
    bounds = {
        "absences": (0, math.inf),
        "age": (10, 30),
        **dict.fromkeys(pupils.GRADES, (0, 20)),
    }
    row_counts, failures = Counter(), Counter()
    for delivery, _, _, *values in ReferenceLanding(odd_dir).gold():
        row = dict(zip(pupils.COLUMNS, values))
        in_range = all(
            row[name] is not None and low <= row[name] <= high
            for name, (low, high) in bounds.items()
        )
        row_counts[delivery] += 1
        failures[delivery] += row["school"] is None or not in_range
    expected = [
        (
            delivery,
            n,
            failures[delivery],
            failures[delivery] / n,
            "PASS" if failures[delivery] / n <= 0.02 else "FAIL",
        )
        for delivery, n in row_counts.items()
    ]
    assert_rows(ingestion.dq_delivery_verdicts(spark, odd_dir), expected)


def test_load_and_clean(spark, data_dir, plain):
    first_seen = {}
    for delivery, _, subject, record_no, *record in plain.unified():
        first_seen.setdefault((*record, subject), (delivery, record_no))
    rows = [
        dict(zip((*pupils.COLUMNS, "subject"), values), row_id=index)
        for index, values in enumerate(first_seen)
    ]
    rows = [row | {name: as_bigint(row[name]) for name in pupils.CODES} for row in rows]
    distinct_df = make_df(spark, rows, UNIFIED_SCHEMA).selectExpr(
        "*", "row_id AS keeps_rows_distinct"
    )
    positions = list(first_seen.values())
    expected = [
        (*positions[index], *rest)
        for index, *rest in collect_tuples(
            build_clean_table(distinct_df).drop("keeps_rows_distinct")
        )
    ]
    assert_rows(ingestion.load_and_clean(spark, data_dir), expected)


def test_source_labelling(spark, data_dir, plain):
    expected = [
        (file.file_id, delivery, file.path, subject, method)
        for delivery in plain.deliveries
        for file, subject, method in label(plain.folder(delivery, "local").values())
    ]
    assert_rows(ingestion.source_labelling(spark, data_dir), expected)


def test_archive_member_pick(spark, data_dir, plain):
    expected = []
    for delivery, members in plain.archives.items():
        for subject, keyword in KEYWORDS.items():
            if file := plain.member(delivery, keyword):
                selection = (
                    "picked",
                    file.path,
                    1 if "student" in file.path.lower() else 2,
                    file.size,
                )
            else:
                selection = (
                    "corrupt" if members is None else "no_match",
                    None,
                    None,
                    None,
                )
            expected.append((delivery, subject, *selection))
    assert_rows(ingestion.archive_member_pick(spark, data_dir), expected)


def test_zip_csv_scan(spark, data_dir, plain, tmp_path):
    members = [
        (delivery, file)
        for delivery, files in plain.archives.items()
        for file in (files or {}).values()
    ]
    scan = uploads.scan_archives(Landing.open(spark, data_dir).archives, str(tmp_path))
    records = [
        (delivery, file.path, record_no, *record)
        for delivery, file in members
        for record_no, record in enumerate(file.records, start=1)
    ]
    assert_rows(scan.records, records)
    errors = [
        (delivery, file.path, file.status)
        for delivery, file in members
        if file.status != "ok"
    ]
    errors += [
        (delivery, None, "corrupt_archive")
        for delivery, files in plain.archives.items()
        if files is None
    ]
    assert_rows(scan.errors, errors)


def test_file_manifest(spark, data_dir, plain):
    folders = plain.current | {
        (delivery, None): files or {} for delivery, files in plain.archives.items()
    }
    expected = [
        (delivery, origin is None, origin, file.path, file.base_name, file.size)
        for (delivery, origin), files in folders.items()
        for file in files.values()
    ]
    assert_rows(ingestion.file_manifest(spark, data_dir), expected)


def test_csv_encoding_fallback(spark, data_dir, plain):
    expected = [
        (file.file_id, file.encoding, record_no, *record)
        for file in plain.readable
        for record_no, record in enumerate(file.records, start=1)
    ]
    assert_rows(ingestion.csv_encoding_fallback(spark, data_dir), expected)


def test_csv_file_check(spark, data_dir, plain):
    def get_file_stats(file):
        short_rows = sum(len(line) < len(file.header) for line in file.lines)
        return (
            len(file.header),
            len(file.lines),
            short_rows,
            sum(not char.isascii() for char in file.text),
        )

    expected = [
        (
            file.file_id,
            file.encoding,
            file.status,
            *(get_file_stats(file) if file.status == "ok" else [None] * 4),
        )
        for file in plain.uploads
    ]
    assert_rows(ingestion.csv_file_check(spark, data_dir), expected)


def test_csv_type_inference(spark, data_dir, plain):
    expected = []
    for file in plain.readable:
        for index, name in enumerate(file.header):
            values = [value for value in file.column(index) if value is not None]
            type_matches = {
                "empty": not values,
                "integer": all(
                    as_bigint(value) is not None and not set(value) & set(".eE")
                    for value in values
                ),
                "double": all(as_double(value) is not None for value in values),
            }
            data_type = next(
                (candidate for candidate, matches in type_matches.items() if matches),
                "string",
            )
            expected.append(
                (
                    file.file_id,
                    index + 1,
                    name,
                    data_type,
                    len(values),
                    len(file.lines) - len(values),
                )
            )
    assert_rows(ingestion.csv_type_inference(spark, data_dir), expected)


def test_header_drift(spark, data_dir, plain):
    files_by_header = {}
    for file in plain.readable:
        files_by_header.setdefault(tuple(file.names), []).append(file)
    expected = [
        (
            files[0].file_id,
            ";".join(names),
            len(files),
            sum(len(file.lines) for file in files),
            ",".join(name for name in pupils.COLUMNS if name not in names),
            ",".join(name for name in names if name not in pupils.COLUMNS),
            names == pupils.COLUMNS,
        )
        for names, files in files_by_header.items()
    ]
    assert_rows(ingestion.header_drift(spark, data_dir), expected)


def test_open_schema_ingest(spark, data_dir, plain):
    current_file_ids = {
        file.file_id for files in plain.current.values() for file in files.values()
    }
    files = [file for file in plain.readable if file.file_id in current_file_ids]
    expected = []
    for position, name in enumerate(
        dict.fromkeys(name for file in files for name in file.names), start=1
    ):
        cells = [value for file in files for value in file.values(name)]
        data_type, values = "string", [value for value in cells if value is not None]
        if values and all(
            as_bigint(value) is not None and not set(value) & set(".eE")
            for value in values
        ):
            data_type, values = "bigint", list(map(as_bigint, values))
        elif values and all(as_double(value) is not None for value in values):
            data_type, values = "double", list(map(as_double, values))
        min_max = (
            (None, None)
            if data_type == "string"
            else (float(min(values)), float(max(values)))
        )
        counts = (
            sum(name in file.names for file in files),
            len(values),
            len(cells) - len(values),
            len(set(values)),
        )
        expected.append((name, position, data_type, *counts, *min_max))
    assert_rows(ingestion.open_schema_ingest(spark, data_dir), expected)


def test_superseded_uploads_and_unused_fallback_sources_are_not_opened(
    spark, tmp_path, monkeypatch
):
    rows = [
        (1, 1, "legacy", "student-mat.csv", None, b"superseded"),
        (2, 1, "legacy", "student-mat.csv", None, b"g1\n1"),
        (3, 1, "legacy", "student-por.csv", None, b"g1\n2"),
        (4, 1, "mirror", "student-mat.csv", None, b"untried"),
    ]
    landing = Landing(
        make_df(spark, rows, FILES_SCHEMA),
        make_df(spark, [], "delivery_id bigint, file_bytes binary"),
    )
    original_check, opened = CheckedFiles.of, []

    def spy_on_check(files_df):
        opened.extend(collect_tuples(files_df.select("file_bytes")))
        return original_check(files_df)

    monkeypatch.setattr(CheckedFiles, "of", spy_on_check)
    loading.load_unified(landing, str(tmp_path))
    gold.build_gold(landing, str(tmp_path))
    assert Counter(opened) == {(b"g1\n1",): 2, (b"g1\n2",): 2}


def test_dq_missing_column(spark, data_dir, plain):
    rules = {grade: (f"range_{grade}_0_20", 0, 20) for grade in ("G1", "G2", "G3")}
    rules |= {
        "absences": ("absences_ge_0", 0, math.inf),
        "age": ("age_between_10_30", 10, 30),
    }
    expected = [
        (
            file.file_id,
            rule_name if column.lower() in file.names else f"missing_col_{column}",
            len(file.lines),
            sum(
                value is None or not low <= value <= high
                for value in map(as_double, file.values(column.lower()))
            ),
        )
        for file in plain.readable
        for column, (rule_name, low, high) in rules.items()
    ]
    assert_rows(ingestion.dq_missing_column(spark, data_dir), expected)


def test_mirror_consistency(spark, data_dir, plain):
    expected = []
    for delivery in plain.deliveries:
        legacy = plain.folder(delivery, "legacy")
        mirror = plain.folder(delivery, "mirror")
        for path in legacy.keys() & mirror.keys():
            legacy_rows, mirror_rows = Counter(legacy[path].records), Counter(
                mirror[path].records
            )
            counts = [
                rows.total()
                for rows in (
                    legacy_rows & mirror_rows,
                    legacy_rows - mirror_rows,
                    mirror_rows - legacy_rows,
                )
            ]
            if legacy[path].status == mirror[path].status == "ok":
                expected.append(
                    (
                        delivery,
                        path,
                        "same" if legacy_rows == mirror_rows else "different",
                        *counts,
                    )
                )
            else:
                expected.append((delivery, path, "unreadable", None, None, None))
    assert_rows(ingestion.mirror_consistency(spark, data_dir), expected)


def test_stream_file_ingest(spark, data_dir, plain):
    readable = {file.file_id: file for file in plain.readable}
    legacy_df = (
        Landing.open(spark, data_dir)
        .files.filter("origin = 'legacy'")
        .select("file_id", "delivery_id")
    )
    sorted_files = [
        (delivery, readable[file_id])
        for file_id, delivery in sorted(collect_tuples(legacy_df))
        if file_id in readable
    ]
    latest_files = {(delivery, file.path): file for delivery, file in sorted_files}
    expected = [
        (delivery, file.file_id, record_no, *cast_record(record), subject)
        for delivery in plain.deliveries
        for subject, keyword in KEYWORDS.items()
        if (file := latest_files.get((delivery, f"student-{keyword}.csv")))
        for record_no, record in enumerate(file.records, start=1)
    ]
    assert_rows(streams.stream_file_ingest(spark, data_dir), expected)


def test_gold_matches_reference_when_file_selection_exceeds_broadcast_limit(
    spark, odd_dir, tiny_limits
):
    assert_rows(ingestion.build_gold(spark, odd_dir), ReferenceLanding(odd_dir).gold())


@pytest.mark.parametrize(
    "query", [ingestion.load_and_clean, ingestion.build_gold, ingestion.raw_copy_sink]
)
def test_empty_landing_zone_returns_no_rows(query, spark, empty_dir):
    assert query(spark, empty_dir).count() == 0
