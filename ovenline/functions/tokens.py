"""Absent-value tokens of the order and delivery exports.

Each field has its own set of texts that mean "nothing here".  Matching is
exact and case-sensitive, and single quotes are part of the text: the apps
write ``'null'`` with its quotes.  SQL null and empty text are always absent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts (besides SQL null) that mean a delivery has no duration, i.e. it was not delivered.
DURATION_ABSENT = ("", "NULL")
# Texts (besides SQL null) that mean a line has no topping exclusion.
EXCLUSIONS_ABSENT = ("", "'null'")
# Texts (besides SQL null) that mean a line has no extra topping.
EXTRAS_ABSENT = ("", "'null'", "'NaN'")

# Tokens the data-quality profile reports by name; any other text is a real value.
PROFILED_TOKENS = ("", "NULL", "null", "'null'", "'NaN'")
REAL_VALUE = "<value>"

ABSENT_BY_COLUMN = {
    "duration": DURATION_ABSENT,
    "exclusions": EXCLUSIONS_ABSENT,
    "extras": EXTRAS_ABSENT,
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_absent(c: Column | str, tokens: tuple[str, ...]) -> Column:
    """True when the value is SQL null or exactly one of ``tokens``; never null."""
    c = _col(c)
    return c.isNull() | c.isin(*tokens)


def is_delivered(duration: Column | str = "duration") -> Column:
    """A delivery record counts as delivered when its duration is present."""
    return ~is_absent(duration, DURATION_ABSENT)


def no_exclusions(exclusions: Column | str = "exclusions") -> Column:
    """True when a line removes no topping."""
    return is_absent(exclusions, EXCLUSIONS_ABSENT)


def no_extras(extras: Column | str = "extras") -> Column:
    """True when a line adds no topping."""
    return is_absent(extras, EXTRAS_ABSENT)


def any_change_label(exclusions: Column | str = "exclusions", extras: Column | str = "extras") -> Column:
    """``change`` when a line has an exclusion or an extra, else ``nochange``."""
    return F.when(no_exclusions(exclusions) & no_extras(extras), F.lit("nochange")).otherwise(
        F.lit("change")
    )


def has_both_changes(exclusions: Column | str = "exclusions", extras: Column | str = "extras") -> Column:
    """True when a line has an exclusion and an extra."""
    return ~no_exclusions(exclusions) & ~no_extras(extras)


def both_changes_label(exclusions: Column | str = "exclusions", extras: Column | str = "extras") -> Column:
    """``change`` only when a line has both an exclusion and an extra, else ``nochange``."""
    return F.when(has_both_changes(exclusions, extras), F.lit("change")).otherwise(F.lit("nochange"))


def token_of(c: Column | str) -> Column:
    """The profiled token of a value: null, one of the named tokens, or ``<value>``."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(None).cast("string")).when(
        c.isin(*PROFILED_TOKENS), c
    ).otherwise(F.lit(REAL_VALUE))
