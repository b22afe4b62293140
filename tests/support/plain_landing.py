"""Row-by-row Python reference implementation of the landing jobs, used to verify Spark results."""

import io
import math
import re
import zipfile
import zlib
from dataclasses import dataclass, field
from fractions import Fraction

from gradeworks import pupils
from tests.support.frames import read_table_rows

NULL_TOKENS = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None"}
KEYWORDS = {"Math": "mat", "Portuguese": "por"}
# Capture groups: optional quoted text, unquoted text, and the field terminator.
_FIELD = re.compile(r'(?:"((?:[^"]|"")*+)"|(?!"))([^;\r\n]*)([;\r\n])')


def as_double(text):
    is_number = text and re.fullmatch(
        r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text, re.ASCII
    )
    return float(text) if is_number and math.isfinite(float(text)) else None


def as_bigint(text):
    if as_double(text) is None:
        return None
    if as_double(text) == 0:
        return None if Fraction(text.lower().partition("e")[0]) else 0
    exact = Fraction(text)
    return int(exact) if exact.denominator == 1 and -(2**63) <= exact < 2**63 else None


def cast_record(record):
    parsers = {"double": as_double, "bigint": as_bigint, "string": lambda text: text}
    return [
        parsers[pupils.gold_type(name)](value)
        for name, value in zip(pupils.COLUMNS, record)
    ]


def parse_csv_text(text):
    """Parse non-empty CSV lines into lists of fields. Return None on an unterminated quote."""
    rows = []
    fields = []
    position = 0
    text = text + "\n"
    while position < len(text):
        if not (match := _FIELD.match(text, position)):
            return None
        quoted, unquoted, terminator = match.groups()
        if fields or quoted is not None or unquoted or terminator == ";":
            fields.append((quoted or "").replace('""', '"') + unquoted)
        if fields and terminator != ";":
            rows.append(fields)
            fields = []
        position = match.end()
    return rows


@dataclass
class ParsedFile:
    path: str
    content: bytes | None
    file_id: int | None = None
    encoding: str | None = None
    text: str = ""
    status: str = "missing"
    header: list = field(default_factory=list)
    lines: list = field(default_factory=list)

    def __post_init__(self):
        if self.content is None:
            return
        try:
            self.text, self.encoding = self.content.decode("utf-8-sig"), "utf-8"
        except UnicodeDecodeError:
            self.text, self.encoding = self.content.decode("latin-1"), "latin-1"
        lines = parse_csv_text(self.text)
        if lines is None:
            self.status = "open_quote"
        elif not lines:
            self.status = "empty"
        elif max(map(len, lines)) > len(lines[0]):
            self.status = "extra_fields"
        else:
            self.status, self.header, self.lines = "ok", lines[0], lines[1:]

    @property
    def size(self):
        return None if self.content is None else len(self.content)

    @property
    def base_name(self):
        return self.path.rpartition("/")[2]

    @property
    def names(self):
        return [name.lower() for name in self.header]

    def column(self, index):
        return [
            (
                line[index]
                if index < len(line) and line[index] not in NULL_TOKENS
                else None
            )
            for line in self.lines
        ]

    def values(self, name):
        return self.column(self.names.index(name) if name in self.names else math.inf)

    @property
    def records(self):
        return list(zip(*map(self.values, pupils.COLUMNS)))


def _read_csv_members(content):
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        entries = [
            (entry.filename, archive.read(entry)) for entry in archive.infolist()
        ]
    except (zipfile.BadZipFile, zlib.error):
        return None
    members = {}
    for name, data in entries:
        members.pop(name, None)
        members[name] = ParsedFile(name, data)
    return {
        name: file for name, file in members.items() if name.lower().endswith(".csv")
    }


def label(candidates):
    """Select and label subject files from one delivery's candidates, returning (file, subject, method) tuples."""
    files = sorted(candidates, key=lambda file: file.path)
    keyword_matches = [
        next((file for file in files if keyword in file.base_name.lower()), None)
        for keyword in KEYWORDS.values()
    ]
    if all(keyword_matches):
        if keyword_matches[0] is keyword_matches[1]:
            return [(keyword_matches[0], "Portuguese", "ambiguous")]
        return [
            (file, subject, "keyword")
            for file, subject in zip(keyword_matches, KEYWORDS)
        ]
    if len(files) < 2:
        return [(file, None, "too_few") for file in files]
    files_by_size = sorted(
        files, key=lambda file: 1 if file.size is None else -file.size
    )
    assignments = []
    for file, default_subject in zip(files_by_size, KEYWORDS):
        subjects = [
            subject
            for subject, keyword in KEYWORDS.items()
            if keyword in file.base_name.lower()
        ]
        assignments.append(
            (file, subjects[0] if subjects else default_subject, "largest")
        )
    return assignments


class ReferenceLanding:
    def __init__(self, data_dir):
        self.uploads, self.current = [], {}
        archives = read_table_rows(data_dir, "landing_archives")
        self.archives = {
            row["delivery_id"]: _read_csv_members(row["file_bytes"]) for row in archives
        }
        self.deliveries = set(self.archives)
        for row in sorted(
            read_table_rows(data_dir, "landing_files"), key=lambda row: row["file_id"]
        ):
            self.deliveries.add(row["delivery_id"])
            if row["file_path"].lower().endswith(".csv"):
                self.uploads.append(
                    ParsedFile(row["file_path"], row["file_bytes"], row["file_id"])
                )
                self.folder(row["delivery_id"], row["origin"])[row["file_path"]] = (
                    self.uploads[-1]
                )
        self.readable = [file for file in self.uploads if file.status == "ok"]

    def folder(self, delivery_id, origin):
        return self.current.setdefault((delivery_id, origin), {})

    def member(self, delivery_id, keyword):
        members = [
            file
            for file in (self.archives.get(delivery_id) or {}).values()
            if keyword in file.path.lower()
        ]
        return min(
            members,
            key=lambda file: ("student" not in file.path.lower(), len(file.path)),
            default=None,
        )

    def offer(self, delivery_id, source):
        if source == "archive":
            files = [self.member(delivery_id, keyword) for keyword in KEYWORDS.values()]
        else:
            files = [
                self.folder(delivery_id, source).get(f"student-{keyword}.csv")
                for keyword in KEYWORDS.values()
            ]
        return [file or ParsedFile("", None) for file in files]

    def attempts(self, delivery_id):
        for source in ("legacy", "archive", "mirror"):
            files = self.offer(delivery_id, source)
            failure_flags = {
                "corrupt": source == "archive"
                and self.archives.get(delivery_id, {}) is None,
                "missing": any(file.content is None for file in files),
                "bad_encoding": any(file.encoding != "utf-8" for file in files),
                "unreadable": any(file.status != "ok" for file in files),
            }
            outcome = next(
                (reason for reason, failed in failure_flags.items() if failed), "ok"
            )
            yield source, outcome, files
            if outcome == "ok":
                return

    def unified(self):
        for delivery_id in sorted(self.deliveries):
            *_, (source, outcome, files) = self.attempts(delivery_id)
            for subject, file in zip(KEYWORDS, files if outcome == "ok" else []):
                for record_no, record in enumerate(file.records, start=1):
                    yield delivery_id, source, subject, record_no, *record

    def chosen(self, delivery_id):
        """Return whether the delivery's gold load falls back to legacy, and the (file, subject) pairs to read."""
        candidates = (
            self.folder(delivery_id, "local") | self.archives[delivery_id]
            if delivery_id in self.archives
            else {}
        )
        labelled_files = [
            (file, subject) for file, subject, _ in label(candidates.values())
        ]
        return not candidates, labelled_files or list(
            zip(self.offer(delivery_id, "legacy"), KEYWORDS)
        )

    def reject_reason(self, delivery_id):
        if self.archives.get(delivery_id, {}) is None:
            return "corrupt_archive"
        _, selected_files = self.chosen(delivery_id)
        failure_flags = {
            "too_few_candidates": any(subject is None for _, subject in selected_files),
            "missing_file": any(file.content is None for file, _ in selected_files),
            "unreadable_file": any(file.status != "ok" for file, _ in selected_files),
        }
        return next(
            (reason for reason, failed in failure_flags.items() if failed), None
        )

    def accepted(self, delivery_id):
        return (
            (False, []) if self.reject_reason(delivery_id) else self.chosen(delivery_id)
        )

    def gold(self):
        for delivery_id in self.deliveries:
            for file, subject in self.accepted(delivery_id)[1]:
                for record_no, record in enumerate(file.records, start=1):
                    yield delivery_id, file.path, record_no, *cast_record(
                        record
                    ), subject
