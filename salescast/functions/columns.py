"""Typing and calendar expressions.

Every function here returns a ``Column`` built from Spark's built-in
functions, so it runs inside whole-stage code generation and never calls
Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_iso_date(text: Column | str) -> Column:
    """True when ``text`` is a real calendar date written as YYYY-MM-DD.

    Empty text, ``0000-00-00`` and impossible days such as ``2021-02-30``
    are not dates. Null stays null (callers treat it as "not a date").
    """
    return parse_iso_date(text).isNotNull()


def parse_iso_date(text: Column | str, strict: bool = False) -> Column:
    """Parse YYYY-MM-DD text into a ``DateType`` column.

    The cast rejects impossible days and months, but also reads shorter texts and
    blanks or a "T" behind the day. The places of the dashes and a digit at the end rule
    these out, at less cost than a pattern. Anything else becomes null. With
    ``strict=True`` an unparsable non-null text raises an error at run time
    instead, as a typed column in a database would.
    """
    t = _col(text)
    dashes = (F.substring(t, 5, 1) == "-") & (F.substring(t, 8, 1) == "-")
    parsed = F.when((F.length(t) == 10) & dashes & F.substring(t, 10, 1).between("0", "9"), t.try_cast("date"))
    if strict:
        return F.when(t.isNull() | parsed.isNotNull(), parsed).otherwise(
            F.raise_error(F.concat(F.lit("not a YYYY-MM-DD date: "), t)).cast("date")
        )
    return parsed


def round_units(count: Column | str, as_type: str = "int") -> Column:
    """Round a unit count half away from zero to a whole ``int`` (or ``as_type``).

    2.5 gives 3, -0.5 gives -1 and -0.4 gives 0. Null stays null, and so
    does a value that is not a number or does not fit the type. The whole part
    and what it leaves are exact, and much cheaper than Spark's decimal rounding.
    """
    c = _col(count)
    whole = c.try_cast("bigint")
    rest = c - whole
    return (whole + F.when(rest >= 0.5, 1).when(rest <= -0.5, -1).otherwise(0)).try_cast(as_type)


def valid_units(count: Column | str) -> Column:
    """Raw-count predicate equal to ``round_units(count) >= 0``.

    Written as a plain comparison so that the Parquet reader can use it to
    skip row groups.
    """
    return _col(count) > F.lit(-0.5)


def round_money(amount: Column | str) -> Column:
    """Round an amount half away from zero to two decimals, as DECIMAL(10,2).

    Spark rounds a double through its shortest decimal text, so 15.095
    gives 15.10 and 12.345 gives 12.35.
    """
    return F.round(_col(amount), 2).try_cast("decimal(10,2)")


def month_start(year: Column | str, month: Column | str) -> Column:
    """First day of the given calendar year and month."""
    return F.make_date(_col(year), _col(month), F.lit(1))


def month_start_of(day: Column | str) -> Column:
    """First day of the month holding ``day``."""
    return F.trunc(_col(day), "month")


def months_between_starts(later: Column | str, earlier: Column | str) -> Column:
    """Whole months from ``earlier`` to ``later`` (both first days of months)."""
    a, b = _col(later), _col(earlier)
    return ((F.year(a) - F.year(b)) * 12 + F.month(a) - F.month(b)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / micros_per_day).cast("int"))
