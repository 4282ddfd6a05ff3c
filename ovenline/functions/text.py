"""Text clean-up: list delimiters, display names and typed measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Distance as typed by couriers, inside optional surrounding spaces and single quotes:
# a decimal number, optionally followed by "km" (any case, one optional space).
DISTANCE_PATTERN = r"(?i)^[ ']*([0-9]+(?:\.[0-9]+)?) ?(?:km)?[ ']*\z"
# Duration as typed by couriers, inside optional surrounding spaces and single quotes:
# a decimal number, optionally followed by min, mins, minute or minutes.
DURATION_PATTERN = r"(?i)^[ ']*([0-9]+(?:\.[0-9]+)?) ?(?:min|mins|minute|minutes)?[ ']*\z"
# Leading or trailing run of spaces and single quotes around a display name or a typed measure.
EDGE_QUOTES_AND_SPACES = r"^[ ']+|[ ']+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pipe_lists(c: Column | str) -> Column:
    """Replace every comma by a pipe, so a list survives unquoted comma text."""
    return F.replace(_col(c), F.lit(","), F.lit("|"))


def strip_quotes_and_spaces(c: Column | str) -> Column:
    """Remove leading and trailing spaces and single quotes; inner text is kept."""
    return F.regexp_replace(_col(c), EDGE_QUOTES_AND_SPACES, "")


def parse_measure(c: Column | str, pattern: str) -> Column:
    """The number in a typed measure, or null when the text is not a number with the unit.

    One anchored expression both strips the surrounding spaces and quotes and
    checks the rest; no match extracts empty text, which becomes null.
    """
    number = F.regexp_extract(_col(c), pattern, 1)
    return F.when(number != F.lit(""), number.cast("double"))


def distance_km(c: Column | str = "distance") -> Column:
    """Kilometres from the typed distance text, or null."""
    return parse_measure(c, DISTANCE_PATTERN)


def duration_min(c: Column | str = "duration") -> Column:
    """Minutes from the typed duration text, or null."""
    return parse_measure(c, DURATION_PATTERN)


# A whole-number piece of a comma list, allowing spaces (and, for changes, single quotes) around it.
LIST_NUMBER = r"(?:^|,) *([0-9]+) *(?=,|\z)"
LIST_NUMBER_QUOTED = r"(?:^|,)[ ']*([0-9]+)[ ']*(?=,|\z)"


def topping_ids(c: Column | str, strip_quotes: bool = False) -> Column:
    """Array of the whole numbers in a comma list; other pieces (notes, tokens) are dropped.

    A piece counts when, trimmed of spaces (and of single quotes too with
    ``strip_quotes``; changes are written like ``'4'``), it is all digits.  One
    regular expression extracts every such piece, with no per-element lambda.
    Null gives an empty array.
    """
    pattern = LIST_NUMBER_QUOTED if strip_quotes else LIST_NUMBER
    ids = F.regexp_extract_all(F.coalesce(_col(c), F.lit("")), F.lit(pattern), 1).try_cast("array<bigint>")
    return F.array_compact(ids)
