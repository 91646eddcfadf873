"""Scalar rules of the shop as Spark column expressions.

They stay inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Shape of a personal ID: six digits, a hyphen, four digits. \A and \z anchor the whole
# string, so a trailing newline does not pass.
PERSONAL_ID_PATTERN = r"\A[0-9]{6}-[0-9]{4}\z"
# A Danish phone number in its plain form.
PLAIN_PHONE_PATTERN = r"\A\+45[0-9]{8}\z"
EIGHT_DIGITS_PATTERN = r"\A[0-9]{8}\z"
# Leading or trailing white space, Unicode aware.
EDGE_SPACE_PATTERN = r"(?U)^\s+|\s+$"

COST_TYPE = T.DecimalType(10, 2)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_personal_id(c: Column | str) -> Column:
    """True when the ID has the required shape; NULL stays NULL."""
    return _col(c).rlike(PERSONAL_ID_PATTERN)


def trim_space(c: Column | str) -> Column:
    return F.regexp_replace(_col(c), EDGE_SPACE_PATTERN, "")


def canonical_text(c: Column | str) -> Column:
    """Trim white space, upper-case the first character and lower-case the rest."""
    t = trim_space(c)
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))


def plain_phone_digits(c: Column | str) -> Column:
    """The eight digits of a Danish number once spaces and a leading +45 are removed, else NULL."""
    s = F.regexp_replace(_col(c), " ", "")
    return (
        F.when(s.rlike(PLAIN_PHONE_PATTERN), F.substring(s, 4, 8))
        .when(s.rlike(EIGHT_DIGITS_PATTERN), s)
    )


def phone_normal_form(c: Column | str) -> Column:
    """Spaces removed, and +45 put in front of a bare eight-digit number; NULL stays NULL."""
    s = F.regexp_replace(_col(c), " ", "")
    return F.when(s.rlike(EIGHT_DIGITS_PATTERN), F.concat(F.lit("+45"), s)).otherwise(s)


def email_domain(c: Column | str) -> Column:
    """Text after the last '@' of the trimmed, lower-cased email; NULL without an '@'."""
    e = F.lower(trim_space(c))
    return F.when(e.contains("@"), F.substring_index(e, "@", -1))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Signed whole days from start to end."""
    return F.datediff(_col(end), _col(start))


def line_amount(price: Column | str, quantity: Column | str) -> Column:
    """Price times quantity in 64-bit integers, so large lines cannot overflow."""
    return _col(price).cast("long") * _col(quantity).cast("long")


def to_cost(c: Column | str, precision: int = 10) -> Column:
    return _col(c).cast(T.DecimalType(precision, 2))


def key_text(*cols: Column | str, types: dict[str, T.DataType] | None = None) -> Column:
    """Key values joined by '|', dates written as YYYY-MM-DD."""
    parts = []
    for c in cols:
        col = _col(c)
        if types and isinstance(c, str) and isinstance(types.get(c), T.DateType):
            col = F.date_format(col, "yyyy-MM-dd")
        parts.append(col.cast("string"))
    return F.concat_ws("|", *parts)


def wall_clock_instant(c: Column | str) -> Column:
    """A timestamp without time zone read as UTC: an instant that no session zone shifts."""
    c = _col(c)
    seconds = F.extract(F.lit("SECOND"), c)
    return F.make_timestamp(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), seconds, F.lit("UTC"))


def wall_clock_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a timestamp without time zone."""
    return F.unix_micros(wall_clock_instant(c))
