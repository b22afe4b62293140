"""Split delimited text into lines and fields using vectorized operations inside a task.

* Lines end in LF, CRLF or CR, and empty lines are skipped.
* A field that starts with a quote may contain separators, line breaks and doubled quotes. Any other
  quote, and any text after the closing quote, is literal content.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_QUOTE, _LINE_FEED, _RETURN = b'"\n\r'


@dataclass(frozen=True)
class Fields:
    """The fields of all complete lines in a byte buffer that starts at a line boundary.

    ``ends`` holds the offset of the separator or line break after each field. Line ``i`` spans fields
    ``lines[i]`` to ``lines[i + 1]`` (exclusive). The complete lines occupy the first ``consumed`` bytes.
    """

    data: np.ndarray
    is_content: np.ndarray
    ends: np.ndarray
    lines: np.ndarray
    consumed: int

    @classmethod
    def of(cls, text: bytes, separator: str) -> "Fields":
        data = np.frombuffer(text, np.uint8)
        is_newline = (data == _LINE_FEED) | (data == _RETURN)
        is_delimiter = is_newline | (data == ord(separator))
        in_quotes, is_syntax = _scan_regular_quotes(
            data, is_delimiter
        ) or _scan_general_quotes(data, is_delimiter)
        is_delimiter &= ~in_quotes
        is_newline &= ~in_quotes
        newlines = np.flatnonzero(is_newline)
        consumed = int(newlines.max(initial=-1)) + 1
        is_empty_line = is_newline & _shift_flags(is_newline)
        ends = np.flatnonzero((is_delimiter & ~is_empty_line)[:consumed])
        lines = np.append(
            0, np.searchsorted(ends, newlines[~is_empty_line[newlines]]) + 1
        )
        return cls(data, ~(is_delimiter | is_syntax), ends, lines, consumed)

    @property
    def line_ends(self) -> np.ndarray:
        """The byte offset just past each line's terminator."""
        return self.ends[self.lines[1:] - 1] + 1

    def cells(self) -> pa.StringArray:
        """Return the unquoted text of every field. The bytes must be valid UTF-8."""
        content_counts = self.is_content.astype(np.int32)
        offsets = np.append(
            np.int32(0), np.cumsum(content_counts, out=content_counts)[self.ends]
        )
        content = self.data.compress(self.is_content)
        return pa.StringArray.from_buffers(
            len(self.ends), pa.py_buffer(offsets), pa.py_buffer(content)
        )


def _shift_flags(flags: np.ndarray) -> np.ndarray:
    """Shift the flags right by one position, filling the first with True."""
    return np.append(True, flags[:-1])


def _scan_regular_quotes(
    data: np.ndarray, is_delimiter: np.ndarray
) -> tuple[np.ndarray, np.ndarray] | None:
    """Fast path for :func:`_scan_general_quotes` when opening and closing quotes alternate. Return None otherwise."""
    is_quote = data == _QUOTE
    in_quotes = np.logical_xor.accumulate(is_quote)
    is_reopening = is_quote & in_quotes & ~_shift_flags(is_delimiter)
    return (
        None
        if (is_reopening & ~_shift_flags(is_quote)).any()
        else (in_quotes, is_quote & ~is_reopening)
    )


def _scan_general_quotes(
    data: np.ndarray, is_delimiter: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for the bytes inside quotes and for the quotes that are syntax rather than content.

    An even-length run of quotes leaves the state unchanged. An odd-length run after a delimiter opens a quoted
    field, or closes the one containing that delimiter. After any other byte it always ends in the unquoted
    state, whether it closes a field or is literal content.
    """
    starts, ends = (
        np.flatnonzero(np.diff(data == _QUOTE, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    lengths = ends - starts
    is_odd = lengths % 2 == 1
    after_delimiter = _shift_flags(is_delimiter)[starts]
    n_toggles = np.cumsum(is_odd & after_delimiter)
    is_open = np.append(
        False,
        (n_toggles - np.maximum.accumulate(n_toggles * (is_odd & ~after_delimiter))) % 2
        == 1,
    )
    n_syntax = np.where(
        is_open[:-1], lengths - lengths // 2, (lengths // 2 + 1) * after_delimiter
    )
    is_syntax = np.zeros(len(data), bool)
    is_syntax[
        np.repeat(starts + n_syntax - np.cumsum(n_syntax), n_syntax)
        + np.arange(n_syntax.sum())
    ] = True
    return np.repeat(is_open, np.diff(starts, prepend=0, append=len(data))), is_syntax
