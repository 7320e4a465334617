"""Reading delimited numeric text cells as doubles.

The grammar is deliberately strict so that a line either parses the same way
everywhere or is rejected:

* a decimal number: optional sign, ASCII digits with at most one point (``7.``
  and ``.5`` are numbers, ``.`` is not), optional exponent;
* ``NaN`` or ``Infinity`` with an optional sign, exactly so cased.

Cells are trimmed of characters with code 32 or below before matching.
Quoted numbers, hexadecimal, Unicode digits and minus signs, ``n/a``, ``null``
and ``-`` are not numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .vectors import col

# A line is checked against the grammar with one regular expression, and the
# cells of a valid line are converted with plain string functions, so that no
# regular expression runs per cell.

# One number of the grammar: a decimal, or NaN / Infinity with an optional sign.
NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?(?:NaN|Infinity)"
# All characters with code 32 or below, trimmed from both ends of a cell.
CONTROL_CHARS = "".join(chr(c) for c in range(33))


def _escape(sep: str) -> str:
    return "\\t" if sep == "\t" else "\\" + sep if sep in ".[]{}()*+?^$|\\" else sep


def strip_trailing(line, sep: str) -> Column:
    """The line without separators at its end (trailing empty cells)."""
    return F.regexp_replace(col(line), f"{_escape(sep)}+\\z", "")


def line_cells(line, sep: str) -> Column:
    """Cells of the line after trailing empty cells are dropped (untrimmed);
    empty when nothing is left."""
    stripped = strip_trailing(line, sep)
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, _escape(sep), -1))


def line_is_numeric(line, sep: str) -> Column:
    """True when every cell (after dropping trailing empty ones and trimming)
    is a number and at least one cell is left."""
    ws = "[\\x00-\\x20]" if sep != "\t" else "[\\x00-\\x08\\x0a-\\x20]"
    cell = f"{ws}*(?:{NUMBER}){ws}*"
    # Possessive: cells already matched are never tried again, so long lines need no stack.
    return strip_trailing(line, sep).rlike(f"^{cell}(?:{_escape(sep)}{cell})*+\\z")


def _cell_double(c: Column) -> Column:
    t = F.btrim(c, F.lit(CONTROL_CHARS))
    return (
        F.when(t.isin("NaN", "+NaN", "-NaN"), F.lit(float("nan")))
        .when(t.isin("Infinity", "+Infinity"), F.lit(float("inf")))
        .when(t == "-Infinity", F.lit(float("-inf")))
        .otherwise(t.try_cast("double"))
    )


def parse_line(line, sep: str) -> Column:
    """``array<double>`` of the line's cells when they all follow the grammar,
    else null (a blank line is null too)."""
    return F.when(line_is_numeric(line, sep), F.transform(line_cells(line, sep), _cell_double))
