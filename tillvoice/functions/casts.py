"""Safe casts from strings to numbers and dates. Invalid input yields null, regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillvoice.schemas import MONEY

_NUMBER_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_YEAR_PATTERN = r"(?!0000)\d{4}"
_ISO_DATE_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_LENIENT_DATE_PATTERN = (
    rf"\A\s*+({_YEAR_PATTERN}(?:-\d\d?-\d\d?(?=[ T]|\s*+\z)|(?:-\d\d?)?(?=\s*+\z)))"
)


def is_number(text: Column) -> Column:
    """Check for a decimal number with an optional sign, decimal point, exponent and surrounding ASCII whitespace."""
    return text.rlike(_NUMBER_PATTERN)


def is_positive(numeric_text: Column) -> Column:
    """Check whether a numeric string is positive, inspecting its digits to avoid underflow and overflow."""
    return numeric_text.rlike(r"\A\s*+\+?[0.]*+[1-9]")


def to_decimal(text: Column, precision: int, scale: int) -> Column:
    """Cast a string to a decimal, rounding half away from zero. Return null if it is non-numeric or overflows."""
    # Range-check values with an exponent first: rescaling 1e-999999999 would exhaust the task's resources.
    magnitude = F.abs(text.try_cast("double"))
    range_checked = F.when(magnitude < 10.0 ** -(scale + 1), "0").when(
        magnitude < 10.0**precision, text
    )
    numeric_text = F.when(text.rlike(r"\A-?\d++\.?\d*+\z"), text).when(
        is_number(text), range_checked
    )
    return numeric_text.try_cast(f"decimal({precision},{scale})")


def abs_integer_part(numeric_text: Column) -> Column:
    """Extract the absolute integer part from a numeric string's digits, without rounding; null if 10**18 or more."""
    digits, integer_length = _significant_digits(numeric_text)
    integer_part = F.when((integer_length <= 0) | (digits == ""), "0").when(
        integer_length <= 18, F.rpad(digits, integer_length.cast("int"), "0")
    )
    return integer_part.try_cast("long")


def has_fraction(numeric_text: Column) -> Column:
    """Check whether a nonzero numeric string has a fractional part."""
    digits, integer_length = _significant_digits(numeric_text)
    return F.length(F.rtrim(digits, F.lit("0"))) > integer_length


def to_money(text: Column) -> Column:
    """Cast a string to an amount with two decimal places and an absolute value below 100,000,000."""
    return to_decimal(text, MONEY.precision, MONEY.scale)


def to_strict_date(text: Column) -> Column:
    """Parse a valid date in exactly the ``yyyy-MM-dd`` format."""
    return F.when(text.rlike(rf"\A{_ISO_DATE_PATTERN}\z"), text).try_cast("date")


def to_lenient_date(text: Column) -> Column:
    """Parse a year with an optional month and day, ignoring anything after a space or ``T`` that follows the day."""
    return F.nullif(
        F.regexp_extract(text, _LENIENT_DATE_PATTERN, 1), F.lit("")
    ).try_cast("date")


def type_inference_checks(text: Column) -> dict[str, Column]:
    """Map each inferable CSV column type, narrowest first, to a check that the text is a valid value of that type."""
    integer_text = F.when(text.rlike(r"\A[+-]?\d++\z"), text)
    date_text = F.nullif(
        F.regexp_extract(text, rf"\A({_ISO_DATE_PATTERN})(?: {_TIME_PATTERN})?\z", 1),
        F.lit(""),
    )
    return {
        "int": integer_text.try_cast("int").isNotNull(),
        "bigint": integer_text.try_cast("bigint").isNotNull(),
        "double": is_number(text),
        "date": to_strict_date(text).isNotNull(),
        "timestamp": date_text.try_cast("date").isNotNull(),
    }


def _significant_digits(numeric_text: Column) -> tuple[Column, Column]:
    """Return the digits without leading zeros, and the length of the integer part after applying the exponent."""
    mantissa = F.regexp_extract(numeric_text, r"[\d.]++", 0)
    digits = F.ltrim(F.replace(mantissa, F.lit(".")), F.lit("0"))
    exponent = F.zeroifnull(
        F.regexp_extract(numeric_text, r"[eE]([+-]?\d++)", 1).try_cast("double")
    )
    return (
        digits,
        F.length(digits)
        - F.length(F.regexp_extract(mantissa, r"\.(\d*+)", 1))
        + exponent,
    )
