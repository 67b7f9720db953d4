"""Column helpers: text cleaning, lenient date parsing, ISO rendering, rounding.

Every helper returns a built-in Spark ``Column`` expression, so it runs inside
whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ludex.schema import WHITESPACE

# A release date is four digits, '-', one or two digits, '-', one or two digits.
DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"

ISO_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSS"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing whitespace, keeping case and inner spaces.

    Whitespace is the full set of 29 code points in ``WHITESPACE``; Spark's
    ``trim`` removes only the ASCII space.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE))


def normalize_category(c: Column | str) -> Column:
    """Strip, then lower-case: 'Pc (Windows) ' and 'PC (WINDOWS)' collapse."""
    return F.lower(strip_text(c))


def parse_date_lenient(c: Column | str) -> Column:
    """Parse 'yyyy-M-d' text into a date; any other shape or an impossible
    calendar date (Feb 30, month 0, year 0) gives null instead of an error."""
    text = _col(c)
    parsed = F.try_to_date(text, "yyyy-M-d")
    ok = text.rlike(DATE_SHAPE) & (F.substring(text, 1, 4) != F.lit("0000"))
    return F.when(ok, parsed)


def trunc_millis_ntz(c: Column | str) -> Column:
    """Cut a timestamp without time zone to whole milliseconds (no rounding),
    independently of the session time zone."""
    return F.substring(_col(c).cast("timestamp_ntz").cast("string"), 1, 23).cast("timestamp_ntz")


def format_iso(c: Column | str) -> Column:
    """Render a date or timestamp without time zone as ISO-8601 text with milliseconds.

    The text form of such a time does not depend on the session time zone, so a
    time that a zone skips in spring keeps its hour.
    """
    text = _col(c).cast("timestamp_ntz").cast("string")
    millis = F.rpad(F.substring(text, 21, 3), 3, "0")
    return F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8), F.lit("."), millis)


def parse_timestamp_lenient(c: Column | str) -> Column:
    """ISO text back to a timestamp without time zone; bad text gives null."""
    return _col(c).try_cast("timestamp_ntz")


def percent_round(part: Column | str, total: Column | str, scale: int = 1) -> Column:
    """part x 100 / total rounded half away from zero to ``scale`` decimals.

    Counts are non-negative, so the rounding is done exactly in integers and
    converted to double last: 23 of 80 gives 28.8 and 1 of 16 gives 6.3, where
    dividing in doubles first would give 28.7.
    """
    unit = 10 ** scale
    num = _col(part).cast("long") * F.lit(200 * unit) + _col(total).cast("long")
    den = _col(total).cast("long") * F.lit(2)
    # num - num % den is a multiple of den, so this division is exact
    units = ((num - num % den) / den).cast("long")
    return units.cast("double") / F.lit(float(unit))
