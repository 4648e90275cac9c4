"""Parsing of raw text cells and fixed-point formatting of numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with optional fraction (or a
# bare fraction), optional exponent.  '12,80', 'NaN' and 'inf' do not match.
DECIMAL_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A whole-number id, possibly written by a spreadsheet as '1010000000.0'.
ID_TEXT_PATTERN = r"^([0-9]+)(\.0+)?$"

_POS_INF = float("inf")


# ASCII white space removed around raw cells: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def trim_space(col: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.trim(col, F.lit(WHITE_SPACE))


def parse_decimal_text(col: Column) -> Column:
    """Read text as a finite decimal number; anything else becomes null.

    Zero and negative numbers are kept.  Exponents that overflow to infinity
    are refused like 'inf' itself.
    """
    text = trim_space(col)
    # Only digits, sign, point and exponent letters may appear; the cast then
    # enforces the grammar of DECIMAL_NUMBER_PATTERN.  One character class is
    # far cheaper on every quote line than removing the characters one by one.
    plain = text.rlike(r"^[0-9+.eE-]+\z")
    value = F.when(plain, text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(_POS_INF), value)


def parse_id_text(col: Column) -> Column:
    """Read an id written as text ('1101000000', ' 1101000000.0 ') as a long; blank is null."""
    text = trim_space(col)
    digits = F.regexp_extract(text, ID_TEXT_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("long"))


def parse_quote_day(col: Column) -> Column:
    """Read a quote date written as YYYY-MM-DD or YYYY/MM/DD; unreadable is null."""
    text = trim_space(col)
    return F.coalesce(
        F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd")),
        F.when(text.rlike(r"^\d{4}/\d{2}/\d{2}$"), F.try_to_date(text, "yyyy/MM/dd")),
    )


def signed_fixed(col: Column, places: int) -> Column:
    """Fixed-point text with an explicit sign: 25 -> '+25.00' (half to even)."""
    frac = "0" * places
    pattern = f"+0.{frac};-0.{frac}" if places else "+0;-0"
    return F.call_function("format_number", col, F.lit(pattern))


def unsigned_fixed(col: Column, places: int) -> Column:
    """Fixed-point text without grouping: 1234.5 -> '1234.50' (half to even)."""
    pattern = f"0.{'0' * places}" if places else "0"
    return F.call_function("format_number", col, F.lit(pattern))
