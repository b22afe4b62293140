"""Exceptions for job failures that an operator can act on."""


class GradeworksError(Exception):
    """Base class for this library's exceptions."""


class MissingInputError(GradeworksError):
    """A required input path contains no data files."""


class UnreadableInputError(GradeworksError):
    """Required input files are malformed or cannot be uniquely identified."""


class MissingColumnError(GradeworksError):
    """A table is missing a required column."""


class OutputConflictError(GradeworksError):
    """An output path to be overwritten contains something other than a previous result."""


class EmptyTableError(GradeworksError):
    """A table has no rows, so it cannot be meaningfully validated."""


class QualityGateError(GradeworksError):
    """Too many rows violate the data quality rules."""


class InvalidReportError(GradeworksError):
    """The latest saved report fails at least one validation check."""
