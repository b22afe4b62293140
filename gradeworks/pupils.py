"""Data dictionary for pupil records: columns, types and valid values.

Each record represents one pupil in one subject. Records have no primary key.
"""

MATH = "Math"
PORTUGUESE = "Portuguese"
SUBJECTS = (MATH, PORTUGUESE)

PASS_MARK = 10
GRADE_RANGE = (0, 20)
WHOLE_GRADES = range(21)
AGE_RANGE = (15, 22)

_JOBS = ("teacher", "health", "services", "at_home", "other")
_YES_NO = ("yes", "no")

# The columns of a subject file, in their standard order.
COLUMNS = (
    "school",
    "sex",
    "age",
    "address",
    "famsize",
    "pstatus",
    "medu",
    "fedu",
    "mjob",
    "fjob",
    "reason",
    "guardian",
    "traveltime",
    "studytime",
    "failures",
    "schoolsup",
    "famsup",
    "paid",
    "activities",
    "nursery",
    "higher",
    "internet",
    "romantic",
    "famrel",
    "freetime",
    "goout",
    "dalc",
    "walc",
    "health",
    "absences",
    "g1",
    "g2",
    "g3",
)

# Allowed values for the categorical columns. School codes are not restricted to a fixed set.
CATEGORIES = {
    "sex": ("F", "M"),
    "address": ("U", "R"),
    "famsize": ("LE3", "GT3"),
    "pstatus": ("T", "A"),
    "mjob": _JOBS,
    "fjob": _JOBS,
    "reason": ("home", "reputation", "course", "other"),
    "guardian": ("mother", "father", "other"),
    "schoolsup": _YES_NO,
    "famsup": _YES_NO,
    "paid": _YES_NO,
    "activities": _YES_NO,
    "nursery": _YES_NO,
    "higher": _YES_NO,
    "internet": _YES_NO,
    "romantic": _YES_NO,
    "subject": SUBJECTS,
}

# Inclusive bounds for the numeric columns. Valid values are always integers.
RANGES = {
    "age": AGE_RANGE,
    "medu": (0, 4),
    "fedu": (0, 4),
    "traveltime": (1, 4),
    "studytime": (1, 4),
    "failures": (0, 4),
    "famrel": (1, 5),
    "freetime": (1, 5),
    "goout": (1, 5),
    "dalc": (1, 5),
    "walc": (1, 5),
    "health": (1, 5),
    "absences": (0, 93),
    "g1": GRADE_RANGE,
    "g2": GRADE_RANGE,
    "g3": GRADE_RANGE,
}

TEXT_COLUMNS = ("school", *CATEGORIES)
NUMERIC_COLUMNS = tuple(RANGES)
GRADES = ("g1", "g2", "g3")
# Measures may be fractional in the gold table; the other numeric columns are ordinal codes.
MEASURES = ("age", "absences", *GRADES)
CODES = tuple(name for name in NUMERIC_COLUMNS if name not in MEASURES)

# Composite key used in place of a pupil ID by the uniqueness rule.
STUDENT_KEY = ("school", "sex", "age", "subject", "g1", "g2", "g3", "absences")

# Subject-independent attributes, used as the join key to match pupils across subjects.
MATCH_KEY = (
    "school",
    "sex",
    "age",
    "address",
    "famsize",
    "pstatus",
    "medu",
    "fedu",
    "mjob",
    "fjob",
    "reason",
    "nursery",
    "internet",
)


def gold_type(column: str) -> str:
    """Return the Spark SQL type of a pupil column in the gold table."""
    if column in MEASURES:
        return "double"
    return "bigint" if column in CODES else "string"


TEXT_FIELDS = ", ".join(f"{name} string" for name in COLUMNS)
GOLD_FIELDS = ", ".join(f"{name} {gold_type(name)}" for name in (*COLUMNS, "subject"))
GRADEBOOK_SCHEMA = f"row_id bigint, {GOLD_FIELDS}"
