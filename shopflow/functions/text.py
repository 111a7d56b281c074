"""Cleaning, casting and arithmetic expressions used by every staging model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

# Characters with the Unicode White_Space property: TAB..CR, SPACE, NEL, NBSP,
# OGHAM SPACE MARK, EN QUAD..HAIR SPACE, LINE SEPARATOR, PARAGRAPH SEPARATOR,
# NARROW NBSP, MEDIUM MATHEMATICAL SPACE, IDEOGRAPHIC SPACE.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Money and coordinates are stored with 9 decimal places.
MONEY = DecimalType(18, 9)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Remove leading and trailing Unicode white space (tabs and newlines too)."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def clean_text(c) -> Column:
    """Trim Unicode white space and turn an empty result into NULL; case is kept."""
    t = trim_ws(c)
    return F.when(t != F.lit(""), t)


def clean_label(c) -> Column:
    """clean_text, then lower-case (Unicode rules)."""
    return F.lower(clean_text(c))


def normalise_status(c) -> Column:
    """Trim and lower-case, but keep an empty result as '' (not NULL)."""
    return F.lower(trim_ws(c))


def strict_cast(c, data_type: DataType | str) -> Column:
    """Cast that fails the query on unreadable input under ANSI mode."""
    return _col(c).cast(data_type)


def safe_cast(c, data_type: DataType | str) -> Column:
    """Cast that turns unreadable input into NULL."""
    return _col(c).try_cast(data_type)


def safe_divide(a, b) -> Column:
    """a / b, NULL when b is zero or NULL."""
    return F.try_divide(_col(a), _col(b))


def ratio9(a, b) -> Column:
    """a / b rounded to 9 places as a double; NULL for a zero or NULL divisor."""
    return F.round(safe_divide(a, b), 9).cast("double")


def review_flag(score, threshold: float = 0.70) -> Column:
    """True when the confidence is strictly below the threshold; False when NULL."""
    return F.coalesce(_col(score) < F.lit(threshold), F.lit(False))


def utc_date(ts) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    day_micros = F.lit(86_400_000_000)
    days = ((micros - F.pmod(micros, day_micros)) / day_micros).cast("int")
    return F.date_from_unix_date(days)


def utc_month(ts) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def flag_count(c) -> Column:
    """Number of rows where a boolean column is true, as bigint."""
    return F.count_if(_col(c)).cast("long")
