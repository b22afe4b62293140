"""Cleaning standard CSV files preserves record order without shuffling parsed rows."""

import csv
from random import Random

import pytest

from gradeworks import pupils
from gradeworks.plans.cleaning import clean_csv_files
from gradeworks.sources.delimited import BLOCK_BYTES
from tests.support.frames import assert_rows, settings
from tests.support.metrics import recorded_tasks
from tests.support.odd_tables import make_valid_pupil

COLUMNS = (*pupils.COLUMNS, "subject")


def write_records(path, records, columns=COLUMNS):
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(
            [columns, *([record.get(name) for name in columns] for record in records)]
        )


def read_output_schools(output_dir):
    schools = []
    for path in sorted(output_dir.glob("clean/*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            schools += [record["school"] for record in csv.DictReader(file)]
    return schools


def test_large_file_preserves_order_and_shuffles_only_raw_text(spark, tmp_path):
    rng, path = Random(0), tmp_path / "in" / "all.csv"
    unique_records = [
        make_valid_pupil(rng) | {"school": f"S{i}", "subject": "Math"}
        for i in range(30_000)
    ]
    records = rng.sample(unique_records + unique_records[::20], 31_500)
    write_records(path, records)
    assert path.stat().st_size > 3 * BLOCK_BYTES
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ), recorded_tasks(spark) as tasks:
        counts = clean_csv_files(spark, str(path), str(tmp_path)).counts
    assert (counts["input_rows"], counts["duplicate_rows"]) == (31_500, 1_500)
    assert read_output_schools(tmp_path) == list(
        dict.fromkeys(record["school"] for record in records)
    )
    assert 0 < sum(task.shuffled_bytes for task in tasks) < 1.5 * path.stat().st_size


@pytest.mark.parametrize("limits", ["spark", "tiny_limits"])
def test_deduplicates_edge_case_records_across_files(spark, tmp_path, request, limits):
    request.getfixturevalue(limits)
    pupil = make_valid_pupil(Random(0)) | {
        "school": "A",
        "subject": "Math",
        "medu": 2,
        "g3": 12,
    }
    # The data quality issues in these records are synthetic.
    first_overrides = [
        {},
        {"school": " A"},
        {"school": 'B,"\n2'},
        {"g3": "12.0"},
        {"g3": "12.5"},
        {"mjob": None, "fjob": "x"},
    ]
    second_overrides = [
        {"medu": "2.0"},
        {"mjob": "NA", "fjob": "x"},
        {"mjob": "x", "fjob": None},
        {"school": "C"},
    ]
    write_records(tmp_path / "in" / "a.csv", [])
    write_records(
        tmp_path / "in" / "b.csv",
        [*(pupil | overrides for overrides in first_overrides), {}],
    )
    write_records(tmp_path / "in" / "c.csv", [pupil] * 20 + [{}])
    write_records(tmp_path / "in" / "d.csv", [])
    write_records(
        tmp_path / "in" / "e.csv",
        [pupil | overrides for overrides in second_overrides],
        COLUMNS[::-1],
    )
    result = clean_csv_files(spark, str(tmp_path / "in"), str(tmp_path))

    expected_schools = {1: "A", 2: "A", 3: 'B,"\n2', 4: "A", 6: "A", 31: "A", 32: "C"}
    assert_rows(result.clean.select("record_no", "school"), expected_schools.items())
    assert read_output_schools(tmp_path) == list(expected_schools.values())
    assert result.set_aside.columns == ["record_no", *COLUMNS]
    assert_rows(result.set_aside.select("record_no", "g3"), [(5, "12.5")])
    nonzero_counts = {
        name.removesuffix("_rows"): count
        for name, count in result.counts.items()
        if count
    }
    assert nonzero_counts == {
        "input": 32,
        "duplicate": 23,
        "non_integer": 1,
        "null_age": 1,
        "final": 7,
    }


def test_header_only_file_produces_empty_table(spark, tmp_path):
    write_records(tmp_path / "in" / "a.csv", [])
    result = clean_csv_files(spark, str(tmp_path / "in"), str(tmp_path))
    assert result.clean.isEmpty() and set(result.counts.values()) == {0}
    assert [
        len(path.read_text().split(",")) for path in tmp_path.glob("clean/*.csv")
    ] == [39]
