"""Column expressions for reading the dirty text of survey uploads.

Every helper returns a ``Column`` built from Spark's own functions, so it runs
inside whole-stage codegen and can be pushed into scans and filters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as surrounding white space in a cell.
WHITESPACE = " \t\r\n"

# A cell is a number when, after trimming and turning commas into points, it is
# an optional sign, digits, an optional fraction and an optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# A catalog factor is a plain decimal written with a point.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

YEAR_PATTERN = r"^[0-9]{4}\z"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: str | Column) -> Column:
    """Trim spaces, tabs and line breaks from both ends."""
    return F.btrim(as_col(c), F.lit(WHITESPACE))


def trim_spaces(c: str | Column) -> Column:
    """Trim ASCII spaces only, keeping tabs and inner spaces."""
    return F.btrim(as_col(c), F.lit(" "))


def is_blank(c: str | Column) -> Column:
    """True for null or a cell that is empty after trimming white space."""
    return F.coalesce(trim_ws(c) == F.lit(""), F.lit(True))


def non_blank(c: str | Column) -> Column:
    return ~is_blank(c)


def num(c: str | Column) -> Column:
    """Parse a lab or coordinate cell into a double.

    Trims white space and turns every comma into a point, so ``6,5`` is 6.5
    and ``1,234`` is 1.234. Anything that is not a plain signed decimal with an
    optional exponent (``<0.1``, ``1.2.3``, ``45.3°``, ``NaN``, hex) is null.
    Most cells are numbers as they stand, and only the others are cleaned.
    """
    raw = as_col(c)
    cleaned = F.replace(trim_ws(c), F.lit(","), F.lit("."))
    return F.when(raw.rlike(NUMBER_PATTERN), raw.try_cast("double")).when(
        cleaned.rlike(NUMBER_PATTERN), cleaned.try_cast("double")
    )


def plain_decimal(c: str | Column) -> Column:
    """Parse a catalog factor; a decimal comma or an empty cell gives null."""
    t = trim_ws(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def raw_when_unparsed(c: str | Column) -> Column:
    """The raw text of a coordinate that does not parse, else null.

    Paired with ``num(c)`` it forms a grouping key in which ``10.5`` and
    ``10.50`` are one position, unparseable text is compared as written and
    null equals null.
    """
    return F.when(num(c).isNull(), as_col(c))


def parse_date(c: str | Column) -> Column:
    """Parse a sampling date.

    After trimming spaces, exactly four digits give 1 January of that year and
    exactly ``YYYY-MM-DD`` naming a real day gives that day; anything else
    (``11/05/2013``, ``2021-3-4``, ``2021-02-30``, blank) is null.
    """
    t = trim_spaces(c)
    return (
        F.when(t.rlike(YEAR_PATTERN), F.make_date(t.cast("int"), F.lit(1), F.lit(1)))
        .when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))
    )


def invalid_date(c: str | Column) -> Column:
    """True when the trimmed date text is non-blank but not a valid date."""
    t = trim_spaces(c)
    return F.coalesce((t != F.lit("")) & parse_date(c).isNull(), F.lit(False))


def ends_in_digit(c: str | Column) -> Column:
    """True when the raw code ends in an ASCII digit; null gives false."""
    return F.coalesce(as_col(c).rlike(r"[0-9]\z"), F.lit(False))


def valid_coordinates(lon: str | Column, lat: str | Column) -> Column:
    """Both coordinates parse and lie within the degree ranges, limits included."""
    x, y = num(lon), num(lat)
    return F.coalesce(
        (F.abs(x) <= F.lit(180.0)) & (F.abs(y) <= F.lit(90.0)), F.lit(False)
    )


def round3(c: str | Column) -> Column:
    """Round to three decimals, halves away from zero, as ``round(x*1000)/1000``."""
    return F.round(as_col(c) * F.lit(1000.0), 0) / F.lit(1000.0)


def blank_to(c: str | Column, default: str) -> Column:
    """Trim spaces; a null or empty result becomes ``default``."""
    t = trim_spaces(c)
    return F.when(F.coalesce(t == F.lit(""), F.lit(True)), F.lit(default)).otherwise(t)


def null_if_blank(c: str | Column) -> Column:
    t = trim_spaces(c)
    return F.when(t != F.lit(""), t)
