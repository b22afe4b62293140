"""End-to-end CLI tests, from raw delivery folders to a validated report."""

import json
from random import Random

import pytest

from gradeworks import cli, pupils
from gradeworks.sources.parquet import read_parquet, table_path, write_parquet
from tests.support.frames import assert_rows
from tests.support.odd_tables import make_valid_pupil, make_zip_bytes


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        status = cli.main([str(arg) for arg in args])
        return status, json.loads(capsys.readouterr().out or "null")

    return run_cli


def make_subject_file(rng, separator=";"):
    """Return CSV bytes with 15 valid records and a duplicate of the first."""
    records = [
        [str(make_valid_pupil(rng)[name]) for name in pupils.COLUMNS] for _ in range(15)
    ]
    return "\n".join(
        map(separator.join, [pupils.COLUMNS, *records, records[0]])
    ).encode()


def write_files(folder, contents):
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return folder


@pytest.fixture
def landing(tmp_path):
    rng = Random(0)
    legacy_dir = tmp_path / "landing" / "1" / "legacy"
    legacy_dir.mkdir(parents=True)
    for name in ("student-mat.csv", "student-por.csv"):
        (legacy_dir / name).write_bytes(make_subject_file(rng))
    archive = make_zip_bytes(
        [("x/mat.csv", make_subject_file(rng)), ("por.csv", make_subject_file(rng))]
    )
    (tmp_path / "landing" / "2.zip").write_bytes(archive)
    return tmp_path / "landing"


def test_refresh_then_validate(run, landing, tmp_path):
    assert run("validate-report", "--reports", tmp_path / "reports") == (
        cli.EXIT_REFUSED,
        None,
    )
    refresh_args = (
        "refresh",
        "--landing",
        landing,
        "--output",
        tmp_path,
        "--run-ts",
        "20250701_080000",
    )
    status, outcome = run(*refresh_args)
    assert (
        status,
        outcome["deliveries"],
        outcome["gold_rows"],
        outcome["dq_status"],
    ) == (0, 2, 64, "PASS")
    assert run("validate-report", "--reports", tmp_path / "reports")[0] == 0
    assert run(*refresh_args, "--uniqueness") == (cli.EXIT_REFUSED, None)


def test_load_then_clean(run, landing, tmp_path):
    clean_args = ("clean", "--unified", tmp_path / "unified", "--output", tmp_path)
    assert run(*clean_args) == (cli.EXIT_ERROR, None)
    assert run("load", "--landing", landing, "--output", tmp_path)[0] == 0
    status, counts = run(*clean_args)
    assert (
        status,
        counts["input_rows"],
        counts["duplicate_rows"],
        counts["final_rows"],
    ) == (0, 64, 4, 60)


def test_empty_archive_rejects_delivery_and_manifest_lists_unassigned_files(
    run, spark, landing, tmp_path
):
    write_files(
        landing, {"1.zip": b"", "2/local/_empty.csv": b"", "notes/mat.csv": b"x"}
    )
    assert run("build-gold", "--landing", landing, "--output", tmp_path)[0] == 0
    deliveries_df, manifest_df = (
        read_parquet(spark, str(tmp_path / name)) for name in ("deliveries", "manifest")
    )
    assert_rows(deliveries_df.drop("files"), [(1, "corrupt_archive"), (2, None)])
    assert_rows(
        manifest_df.filter("size_bytes < 2"),
        [(2, "local", "_empty.csv", 0), (None, None, "notes/mat.csv", 1)],
    )


def test_accepts_single_delivery_as_flat_folder_or_zip(run, spark, tmp_path):
    files = {
        name: make_subject_file(Random(name))
        for name in ("student-mat.csv", "student-por.csv")
    }
    write_files(tmp_path, {"in.zip": make_zip_bytes(files.items())})
    for source in (write_files(tmp_path / "raw", files), tmp_path / "in.zip"):
        assert (
            run("load-and-clean", "--landing", source, "--output", tmp_path / "out")[1][
                "final_rows"
            ]
            == 30
        )
        assert (
            run("build-gold", "--landing", source, "--output", tmp_path / "out")[0] == 0
        )
        subject_counts_df = (
            read_parquet(spark, str(tmp_path / "out" / "gold"))
            .groupBy("subject")
            .count()
        )
        assert_rows(subject_counts_df, [("Math", 16), ("Portuguese", 16)])


@pytest.mark.parametrize(
    "contents",
    [
        {"readme.txt": b"x"},
        {"mat.csv": b"g1"},
        {"mat.csv": b"g1", "por.csv": b""},
        {"a.zip": b""},
        {"7.zip": b""},
    ],
    ids=["no CSV", "too few", "unreadable", "corrupt", "all rejected"],
)
def test_gold_is_unchanged_when_no_delivery_is_usable(run, spark, tmp_path, contents):
    existing_gold_df = write_parquet(spark.range(20), str(tmp_path / "gold"))
    raw_dir = write_files(tmp_path / "raw", contents)
    assert (
        run("build-gold", "--landing", raw_dir, "--output", tmp_path)[0]
        == cli.EXIT_ERROR
    )
    assert existing_gold_df.count() == 20


def test_comma_separated_files_are_cleaned_in_order_and_can_be_ingested(run, tmp_path):
    first = make_subject_file(Random(0), ",")
    second = make_subject_file(Random(1), ",")
    folder = write_files(
        tmp_path / "in",
        {"a.csv": first, "b/a.csv": second.replace(b"\n", b"\r\n"), "c.csv": first},
    )
    status, counts = run("clean", "--unified", folder, "--output", tmp_path)
    assert (status, counts["input_rows"], counts["duplicate_rows"]) == (0, 48, 18)

    def parse_records(files):
        return [line.split(b",") for file in files for line in file.splitlines()[1:]]

    output_records = parse_records(
        path.read_bytes() for path in sorted(tmp_path.glob("clean/*.csv"))
    )
    assert [record[:33] for record in output_records] == parse_records([first])[
        :-1
    ] + parse_records([second])[:-1]
    assert {len(record) for record in output_records} == {39}
    status, types = run(
        "ingest", "--files", folder, "--separator", ",", "--output", tmp_path
    )
    assert (status, tuple(types), types["school"], types["g3"]) == (
        0,
        pupils.COLUMNS,
        "string",
        "bigint",
    )
    write_files(folder, {"d.csv": b"age,g1,g2,absences\n"})
    assert run("clean", "--unified", folder, "--output", tmp_path) == (
        cli.EXIT_ERROR,
        None,
    )


def test_check_quality_exits_zero_when_checks_fail(run, odd_dir, tmp_path):
    status, log_entry = run(
        "check-quality",
        "--gold",
        table_path(odd_dir, "gradebook"),
        "--output",
        tmp_path,
    )
    assert (status, log_entry["status"], len(log_entry["rule_failures"])) == (
        0,
        "FAIL",
        7,
    )


@pytest.mark.parametrize(
    "command, tables, result",
    [
        ("gate-schools", {"--gold": "gradebook"}, "quarantine"),
        ("match", {"--math": "math_rows", "--portuguese": "portuguese_rows"}, "pairs"),
        ("upsert", {"--gold": "gradebook", "--updates": "grade_updates"}, "gold"),
        (
            "refresh-averages",
            {"--gold": "gradebook", "--updates": "grade_updates"},
            "averages",
        ),
        ("backfill-kpis", {"--gold": "gradebook", "--updates": "grade_updates"}, ""),
        (
            "stream --job top-pupils",
            {"--initial-gold": "gradebook", "--source": "grade_updates"},
            "ranking",
        ),
    ],
)
def test_job_writes_output_table(
    run, spark, odd_dir, tmp_path, command, tables, result
):
    input_args = [
        arg
        for option, name in tables.items()
        for arg in (option, table_path(odd_dir, name))
    ]
    assert run(*command.split(), *input_args, "--output", tmp_path)[0] == 0
    assert not read_parquet(spark, str(tmp_path / result)).isEmpty()


def test_every_listed_query_has_description(run):
    status, descriptions = run("list-queries")
    assert status == 0 and "daily_report" in descriptions and all(descriptions.values())


def test_query_and_sql_commands(run, spark, odd_dir, tmp_path):
    assert (
        run(
            "query", "--name", "dq_rule_counts", "--data", odd_dir, "--output", tmp_path
        )[0]
        == 0
    )
    statement = "SELECT count(*) AS n FROM gold"
    assert (
        run(
            "sql",
            "--gold",
            tmp_path / "dq_rule_counts",
            "--statement",
            statement,
            "--output",
            tmp_path,
        )[0]
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).first().n == 7
    assert (
        run(
            "query",
            "--name",
            "load_table",
            "--data",
            odd_dir,
            "--output",
            tmp_path / "x",
        )[0]
        == cli.EXIT_ERROR
    )
