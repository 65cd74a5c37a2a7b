"""Column expressions that turn text leaves of a service body into typed values.

Every leaf arrives as text: a JSON number is rendered to its digits and a JSON
string is taken as is, so quoted and unquoted numbers parse alike.  All
expressions are built-in Spark functions and never throw; the validator uses
the matching ``*_is_bad`` predicates to reject a value instead of guessing.
These take the text and the value read from it, so that a text is read once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a local time accepted by the ingest: 'yyyy-M-d H:m', one or two
# digits per field after the year and no seconds.
LOCAL_TIME_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}\z"


# Casting alone would also take Java's type suffixes, as in '1.5d'.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def to_number(text: Column) -> Column:
    """A number or numeric text as double; zero stays zero, anything else is NULL."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def is_finite(number: Column) -> Column:
    """True for a number that is neither NULL nor infinite, as '1e999' is."""
    return F.coalesce(F.abs(number) < F.lit(float("inf")), F.lit(False))


def number_is_bad(text: Column, number: Column) -> Column:
    """A present value whose ``number`` is not finite."""
    return text.isNotNull() & ~is_finite(number)


def coordinate_is_bad(text: Column, number: Column) -> Column:
    """Like ``number_is_bad`` but an empty text is allowed (it means unknown)."""
    return (text != F.lit("")) & number_is_bad(text, number)


def to_index(number: Column) -> Column:
    """An air-quality index as int, truncating any fraction toward zero; NULL beyond the int range."""
    return number.try_cast("int")


def to_rounded_int(number: Column) -> Column:
    """Humidity or UV as int, rounding halves away from zero; NULL beyond the int range."""
    return F.round(number).try_cast("int")


def parse_local_time(text: Column) -> Column:
    """The place's wall clock 'yyyy-M-d H:m' as TIMESTAMP_NTZ; empty, missing or invalid is NULL."""
    return F.when(text.rlike(LOCAL_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def local_time_is_bad(text: Column, time: Column) -> Column:
    """A present, non-empty local time that is not a real date and ``time`` of the accepted shape."""
    return text.isNotNull() & (text != F.lit("")) & time.isNull()


def join_descriptions(items: Column) -> Column:
    """Condition phrases joined in order with ', '; an empty list gives NULL, [''] gives ''."""
    return F.when(F.size(items) > 0, F.array_join(items, ", "))


def descriptions_are_bad(raw_value: Column, items: Column) -> Column:
    """A description value that is present but not a list, or a list with a null element.

    ``raw_value`` is the value as a variant (NULL when missing), ``items`` the
    same value read as ``array<string>`` (NULL when it is not a list).
    """
    present = raw_value.isNotNull() & ~F.is_variant_null(raw_value)
    return present & (items.isNull() | F.exists(items, lambda x: x.isNull()))


def text_too_long(text: Column, limit: int) -> Column:
    return F.coalesce(F.length(text) > F.lit(limit), F.lit(False))


def ingest_date(ts: Column) -> Column:
    """The calendar date of a stored-at timestamp."""
    return ts.cast("date")


def utc_date(instant: Column) -> Column:
    """The UTC calendar date of a TIMESTAMP (instant), whatever the session zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(micros_per_day)).cast("int"))
