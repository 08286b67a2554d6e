"""Lenient-but-exact parsing of text columns into typed values.

The raw sales lines keep every value as text.  These expressions decide
which texts are valid and turn them into typed values without any Python
code, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z, because $ would also match before a final line break.
# A plain decimal: optional sign, digits, optional point followed by digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# A plain integer: optional sign and digits.
PLAIN_INTEGER = r"^[+-]?[0-9]+\z"

# Accepted date layouts, in the order they are tried.
DATE_TIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"
DATE_T_TIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})\z"
DATE_ONLY = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
US_DATE = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z"

MICROS_PER_DAY = 86_400_000_000


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_decimal(c: Column | str) -> Column:
    """Double value of a trimmed plain-decimal text, else NULL.

    ``$5``, ``1,234.00``, ``12,5``, ``5d``, ``NaN`` and ``Infinity`` are all
    invalid, unlike a bare cast.
    """
    t = F.trim(_as_col(c))
    return F.when(t.rlike(PLAIN_DECIMAL), t.cast("double"))


def plain_integer(c: Column | str) -> Column:
    """Double value of a trimmed plain-integer text, else NULL."""
    t = F.trim(_as_col(c))
    return F.when(t.rlike(PLAIN_INTEGER), t.cast("double"))


def _ts(y: Column, mo: Column, d: Column, h: Column, mi: Column, s: Column) -> Column:
    ok = (y.cast("int") >= 1) & (s.cast("int") < 60)
    return F.when(
        ok,
        F.try_make_timestamp_ntz(
            y.cast("int"), mo.cast("int"), d.cast("int"), h.cast("int"), mi.cast("int"), s.cast("int")
        ),
    )


def parse_sale_date(c: Column | str) -> Column:
    """Zone-less timestamp of a trimmed date text in one of the accepted layouts.

    Layouts: ``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-ddTHH:mm:ss``, ``yyyy-MM-dd``
    and ``MM/dd/yyyy`` (the last two at midnight).  Impossible dates and
    times give NULL.
    """
    t = F.trim(_as_col(c))

    def g(p: str, i: int) -> Column:
        return F.regexp_extract(t, p, i)

    zero = F.lit(0)
    return (
        F.when(t.rlike(DATE_TIME), _ts(g(DATE_TIME, 1), g(DATE_TIME, 2), g(DATE_TIME, 3),
                                       g(DATE_TIME, 4), g(DATE_TIME, 5), g(DATE_TIME, 6)))
        .when(t.rlike(DATE_T_TIME), _ts(g(DATE_T_TIME, 1), g(DATE_T_TIME, 2), g(DATE_T_TIME, 3),
                                        g(DATE_T_TIME, 4), g(DATE_T_TIME, 5), g(DATE_T_TIME, 6)))
        .when(t.rlike(DATE_ONLY), _ts(g(DATE_ONLY, 1), g(DATE_ONLY, 2), g(DATE_ONLY, 3), zero, zero, zero))
        .when(t.rlike(US_DATE), _ts(g(US_DATE, 3), g(US_DATE, 1), g(US_DATE, 2), zero, zero, zero))
    )


def is_present_text(c: Column | str) -> Column:
    """True when a text is neither NULL nor made only of blanks."""
    col = _as_col(c)
    return col.isNotNull() & (F.length(F.trim(col)) > 0)


def whole_days_between(later: Column | str, earlier: Column | str) -> Column:
    """Floor of the elapsed time in days of 24 hours (negative when reversed)."""
    micros = F.timestamp_diff("MICROSECOND", _as_col(earlier), _as_col(later))
    return F.floor(micros / F.lit(float(MICROS_PER_DAY))).cast("bigint")


def as_of_literal(as_of: str) -> Column:
    """A zone-less timestamp literal for the reporting date."""
    return F.to_timestamp_ntz(F.lit(as_of))
