"""Generate small tables of edge-case rows. All pupils, files and data corruption are synthetic."""

import io
import math
import warnings
import zipfile
from datetime import datetime, timedelta
from random import Random

import pyarrow.parquet as pq

from gradeworks import pupils
from gradeworks.plans import report
from gradeworks.plans.corrections import UPDATABLE_COLUMNS, UPDATES_SCHEMA
from gradeworks.sources import run_log
from gradeworks.sources.landing import FILES_SCHEMA
from tests.support.frames import arrow_table

EDGE_CASE_STRINGS = (
    None,
    "",
    " ",
    "nan",
    " home\t",
    "\xa0yes\u3000",
    'a "b", c;',
    "x\r\ny\n",
    "a|b",
    "mãe",
    "\\",
)
EDGE_CASE_NUMBERS = (None, math.nan, math.inf, -math.inf, -0.0, -1.0, 9.75, 20.5, 99.0)
EDGE_CASE_NUMERIC_STRINGS = (
    None,
    "",
    " 12 ",
    "+12",
    "012",
    "12.0",
    "120E-1",
    "12.5",
    ".5",
    "12d",
    "inf",
    "-1",
    "25",
    "1e19",
)
EDGE_CASE_CSV_FIELDS = (
    "NA",
    '"None"',
    "",
    '"a;b"',
    '"x\r\n\ny"',
    '"say ""hi"""',
    '"a"b"c',
    'in"side',
    "\\",
    " mãe ",
    "12.5",
    "1e1",
)
FILE_NAMES = (
    "student-mat.csv",
    "student-por.csv",
    "STUDENT-MAT.CSV",
    "old/student-mat.csv",
    "a/student-por.csv",
    "mat.csv",
    "por.csv",
    "report.csv",
    "mat_por.csv",
    "format/class_a.csv",
    "class_b.csv",
    "português.csv",
    "readme.txt",
)


def _pupil_schema(measure_type):
    column_types = {
        name: measure_type if name in pupils.MEASURES else pupils.gold_type(name)
        for name in pupils.COLUMNS
    }
    return "row_id bigint, " + ", ".join(
        f"{name} {dtype}" for name, dtype in column_types.items()
    )


SUBJECT_SCHEMA = _pupil_schema("bigint")
UNIFIED_SCHEMA = _pupil_schema("string") + ", subject string"
ARCHIVES_SCHEMA = "delivery_id bigint, modified_at timestamp_ntz, file_bytes binary"


def make_valid_pupil(rng):
    row = {name: rng.choice(values) for name, values in pupils.CATEGORIES.items()}
    row |= {name: rng.randint(*bounds) for name, bounds in pupils.RANGES.items()}
    mean_grade = rng.gauss(11, 3)
    row |= {
        grade: min(20, max(0, round(rng.gauss(mean_grade, 1))))
        for grade in pupils.GRADES
    }
    return {
        "school": rng.choice(["VQ", "VQ", "AB", "CD", f"S{rng.randrange(30)}"]),
        **row,
    }


def _make_edge_case_pupils(rng, count, cast_measure, edge_case_measures):
    """Generate rows with random edge-case values. Some are all null, and about 20% duplicate the first row."""
    rows = []
    for _ in range(count):
        row = make_valid_pupil(rng)
        row |= {name: cast_measure(row[name]) for name in pupils.MEASURES}
        for name in row:
            edge_cases = (
                edge_case_measures
                if name in pupils.MEASURES
                else (None, -1, 9) if name in pupils.CODES else EDGE_CASE_STRINGS
            )
            if rows and rng.random() < 0.05:
                row[name] = rng.choice(edge_cases)
        alternatives = (
            [rows[0], rng.choice(rows), dict.fromkeys(row)] if rows else [row] * 3
        )
        rows += rng.choices([row, *alternatives], [70, 20, 8, 2])
    ids = rng.sample(range(-count, 10 * count), count)
    return [{**row, "row_id": row_id} for row, row_id in zip(rows, ids)]


def gradebook():
    return _make_edge_case_pupils(Random(1), 900, float, EDGE_CASE_NUMBERS)


def unified_rows():
    return _make_edge_case_pupils(Random(2), 700, str, EDGE_CASE_NUMERIC_STRINGS)


def make_subject_rows(seed):
    """Sample rows from a shared pupil pool so that join keys repeat within and across subjects."""
    rng = Random(seed)
    pool = _make_edge_case_pupils(Random(3), 120, int, (None, -1, 99))
    rows = []
    for row_id in rng.sample(range(-50, 400), 220):
        new_values = make_valid_pupil(rng)
        changed_columns = rng.sample(pupils.COLUMNS, rng.choice([0, 0, 2, 4])) + ["g3"]
        rows.append(
            {
                **rng.choice(pool),
                **{name: new_values[name] for name in changed_columns},
                "row_id": row_id,
            }
        )
    return rows


def grade_updates():
    rng, gold_rows = Random(4), gradebook()
    rows = []
    for update_id in rng.sample(range(2000), 500):
        hot_id = gold_rows[0]["row_id"]
        existing_id = rng.choice(gold_rows)["row_id"]
        new_id = 10**6 + update_id % 9
        [row_id] = rng.choices([hot_id, existing_id, new_id, None], [6, 12, 2, 1])
        changed_at = datetime(2025, 3, 28) + timedelta(hours=rng.randrange(0, 400, 5))
        values = rng.choice(gold_rows)
        row = {
            "update_id": update_id,
            "row_id": row_id,
            "changed_at": None if rng.random() < 0.04 else changed_at,
            "withdrawn": rng.choice([True, False, False, False, None]),
            **{name: values[name] for name in UPDATABLE_COLUMNS},
        }
        rows += [row] * rng.choice([1, 1, 1, 2, 3])
    return rng.sample(rows, len(rows))


def make_valid_report():
    rows = [{"section": report.OVERALL_CORRELATION, "corr_g1_g3_overall": 0.8}]
    for subject in pupils.SUBJECTS:
        sections = {
            report.AVERAGES: {"school": "VQ", "avg_g3": 11.5, "n": 30},
            report.SUBJECT_CORRELATIONS: {"corr_g1_g3": 0.75},
            report.PERCENTILES: {
                "p10": 6.0,
                "p25": 9.0,
                "p50": 11.0,
                "p75": 11.0,
                "p90": 16.0,
            },
            report.TOP_PUPILS: {"school": "VQ", "g3": 20.0, "rk": 1},
        }
        rows += [
            {"section": name, "subject": subject, **values}
            for name, values in sections.items()
        ]
    return rows


def report_history():
    rng, rows = Random(5), []
    for run_suffix in rng.sample(range(10, 99), 50):
        for row in make_valid_report():
            for name, value in row.items():
                edge_cases = {
                    float: EDGE_CASE_NUMBERS,
                    int: (None, 0, 11),
                    str: (None, "", "math"),
                }[type(value)]
                row[name] = rng.choice(edge_cases) if rng.random() < 0.04 else value
            copies = rng.choices([0, 1, 2], [1, 25, 2])[0]
            rows += [{**row, "run_ts": f"20250101_0000{run_suffix}"}] * copies
        drift_row = {
            "section": report.AVERAGES,
            "avg_g3": rng.choice([9.5, 10.25]),
            "run_ts": f"20250101_0000{run_suffix}",
        }
        rows += [
            {**drift_row, "n": rng.choice([None, *range(1, 20)])}
            for _ in range(rng.randrange(3))
        ]
    return rows


def dq_runs():
    rng = Random(6)
    return [
        (
            f"20250101_000{rng.randrange(110):03}",
            rng.choice(["PASS", "FAIL", "FAIL", "fail"]),
            100,
            3,
        )
        + (
            rng.random(),
            0.02,
            rng.choice([None, "failures"]),
            rng.choice([None, True, False]),
        )
        for _ in range(90)
    ]


def lineitem():
    rng = Random(7)

    def sample_number(low, high):
        return (
            rng.choice(EDGE_CASE_NUMBERS)
            if rng.random() < 0.01
            else round(rng.uniform(low, high), 2)
        )

    flags = rng.choices(["A", "N", "", None], [80, 10, 1, 9], k=9000)
    rows = [
        (
            flag,
            sample_number(1, 50),
            sample_number(900, 90000),
            sample_number(0, 0.1),
            sample_number(0, 0.08),
        )
        for flag in flags
    ]
    return [*rows, ("no prices", 1.0, None, 0.0, 0.0)]


def make_csv_bytes(rng):
    """Generate a subject CSV in a random dialect, sometimes with a malformed record or Latin-1 encoding."""
    nonstandard_header = rng.sample(pupils.COLUMNS, 30) + ["Notes", "G3", " g1"]
    [header] = rng.choices([list(pupils.COLUMNS), nonstandard_header], [3, 1])
    lines = [";".join(rng.choice([name, name.upper(), f'"{name}"']) for name in header)]
    for _ in range(rng.choice([0, 2, 3, 5])):
        pupil = make_valid_pupil(rng)
        fields = [
            (
                rng.choice(EDGE_CASE_CSV_FIELDS)
                if rng.random() < 0.04
                else str(pupil.get(name, "x"))
            )
            for name in header
        ]
        lines += [";".join(fields[: rng.choice([99, 99, 99, 20])])] * rng.choice(
            [1, 1, 2]
        )
    lines += rng.choices(
        [[], [""], ["", '""', " ", ""], ['"never closed;x'], [";" * 40]],
        [8, 8, 2, 1, 1],
    )[0]
    text = rng.choice(["\n", "\r\n", "\r"]).join(lines)
    content = text.encode(rng.choices(["utf-8", "utf-8-sig", "latin-1"], [5, 2, 2])[0])
    return rng.choices(
        [content, b"\n" + content, b"", b"\r\n\n", None], [40, 2, 1, 1, 1]
    )[0]


def make_zip_bytes(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED
    ) as archive, warnings.catch_warnings(action="ignore"):
        for name, content in members:
            archive.writestr(name, content or b"")
    return buffer.getvalue()


def landing_files():
    rng, uploads = Random(8), []
    for delivery_id in range(80):
        for path in FILE_NAMES[:2]:
            legacy_contents = [
                make_csv_bytes(rng) for _ in range(rng.choice([0, 1, 1, 1, 2]))
            ]
            modified_contents = [
                content.replace(b"VQ", b"QV", 1) + b"\n"
                for content in legacy_contents
                if content
            ]
            uploads += [
                (delivery_id, "legacy", path, content) for content in legacy_contents
            ]
            if rng.random() < 0.8:
                uploads.append(
                    (
                        delivery_id,
                        "mirror",
                        path,
                        rng.choice(
                            [*legacy_contents, *modified_contents, make_csv_bytes(rng)]
                        ),
                    )
                )
        paths = rng.choices(FILE_NAMES, k=rng.choice([0, 0, 1, 2, 4]))
        uploads += [(delivery_id, "local", path, make_csv_bytes(rng)) for path in paths]
    uploads += [
        (delivery_id, "local", "template.csv", b"school;G3\nVQ;12")
        for delivery_id in range(180, 200)
    ]
    uploads.append((200, "elsewhere", "readme.txt", b"nothing"))
    return [
        (file_id, *upload[:3], None, upload[3])
        for file_id, upload in enumerate(uploads, start=-5)
    ]


def landing_archives():
    rng, rows = Random(9), []
    for delivery_id in rng.sample(range(100), 70):
        names = rng.choices([*FILE_NAMES, "folder.csv/"], k=rng.choice([0, 1, 2, 3, 5]))
        content = make_zip_bytes([(name, make_csv_bytes(rng)) for name in names])
        corrupted = (
            content[:70] + bytes(byte ^ 1 for byte in content[70:71]) + content[71:]
        )
        rows.append(
            (
                delivery_id,
                None,
                rng.choices([content, content[:-9], corrupted, None], [20, 1, 2, 1])[0],
            )
        )
    return rows


def write_all_tables(data_dir, empty=False):
    tables = {
        "gradebook": (gradebook(), pupils.GRADEBOOK_SCHEMA),
        "unified_rows": (unified_rows(), UNIFIED_SCHEMA),
        "math_rows": (make_subject_rows(10), SUBJECT_SCHEMA),
        "portuguese_rows": (make_subject_rows(11), SUBJECT_SCHEMA),
        "grade_updates": (grade_updates(), UPDATES_SCHEMA),
        "report_history": (report_history(), f"run_ts string, {report.SCHEMA}"),
        "dq_runs": (dq_runs(), run_log.SCHEMA),
        "landing_files": (landing_files(), FILES_SCHEMA),
        "landing_archives": (landing_archives(), ARCHIVES_SCHEMA),
        "lineitem": (
            lineitem(),
            "l_returnflag string, l_quantity double, l_extendedprice double, l_discount double, l_tax double",
        ),
    }
    for name, (rows, schema) in tables.items():
        pq.write_table(
            arrow_table([] if empty else rows, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
