"""String helpers for handling whitespace, splitting CSV lines and formatting failed checks."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_CSV_CELL = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace from ``text``."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_not_blank(text: Column) -> Column:
    """Return whether ``text`` has anything but Unicode whitespace. Usually short-circuits on the first byte."""
    return text.between("!", "~") | (F.ltrim(text, F.lit(WHITE_SPACE)) != "")


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the regular expression matches all of ``text``."""
    return text.rlike(rf"^(?:{pattern})\z")


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into cells, or return null if its quoting is malformed.

    ``from_csv`` would repair malformed quotes and hide the cell count, and validation needs both.
    """

    def unquote(cell: Column) -> Column:
        inner = F.substring(cell, 2, F.length(cell) - 2)
        return F.when(
            cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(cell)

    quoted_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_CELL}),")
    )
    is_well_formed = is_full_match(line, f"{_CSV_CELL}(?:,{_CSV_CELL})*+")
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        is_well_formed, F.transform(quoted_cells, unquote)
    )


def format_failed_checks(checks: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the checks that are false or null, in the given order."""
    return F.concat_ws(
        ",", *[F.when(passed, None).otherwise(name) for name, passed in checks.items()]
    )
