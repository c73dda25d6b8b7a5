"""Validate raw sales lines and cast their string columns to the target types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvoice.functions import casts
from tillvoice.functions.text import too_long
from tillvoice.operators.shaping import with_pushdown_barrier
from tillvoice.schemas import SALE_COLUMNS

STORED = "stored"
FILTERED = "filtered"
REFUSED = "refused"
MAX_QUANTITY = 2**31 - 1

_TEXT_COLUMNS = ("username", "country", "product")
_AMOUNT_COLUMNS = ("unit_price", "total_amount")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Convert empty strings to null and add each line's ``outcome``.

    Lines without a positive quantity are ``filtered``. Lines that exceed the sales table's column limits are
    ``refused``. All others are ``stored``, even if their date or amounts cannot be parsed.
    """
    normalized = lines.withColumns(
        {name: F.nullif(F.col(name), F.lit("")) for name in SALE_COLUMNS}
    )
    error = F.col("quantity_fault")
    outcome = (
        F.when(error != "out_of_range", FILTERED)
        .when(error.isNotNull() | too_long(*_TEXT_COLUMNS), REFUSED)
        .otherwise(STORED)
    )
    return with_pushdown_barrier(
        normalized, {"quantity_fault": _quantity_error(F.col("quantity"))}
    ).withColumn("outcome", outcome)


def cast_valid_lines(validated: DataFrame) -> DataFrame:
    """Keep the ``stored`` rows from ``validate_lines`` and cast their columns. Fractional quantities are truncated."""
    typed_columns = {
        "sale_date": casts.to_strict_date(F.col("sale_date")),
        "quantity": F.coalesce(
            _parse_small_quantity(F.col("quantity")),
            casts.abs_integer_part(F.col("quantity")).try_cast("int"),
        ),
        **{name: casts.to_money(F.col(name)) for name in _AMOUNT_COLUMNS},
    }
    return (
        validated.filter(F.col("outcome") == STORED)
        .withColumns(typed_columns)
        .drop("outcome", "quantity_fault")
    )


def clean_sales(lines: DataFrame) -> DataFrame:
    """Validate and cast raw lines into sales rows, passing through any extra columns."""
    return cast_valid_lines(validate_lines(lines))


def line_errors() -> Column:
    """Build an array of (``column_name``, ``raw_value``, ``fault``) for a ``validate_lines`` row's invalid cells."""
    sale_date = F.col("sale_date")
    errors = {
        "sale_date": F.when(
            sale_date.isNotNull() & casts.to_strict_date(sale_date).isNull(),
            "unreadable",
        ),
        "quantity": F.col("quantity_fault"),
        **{name: _amount_error(F.col(name)) for name in _AMOUNT_COLUMNS},
        **{name: F.when(too_long(name), "too_long") for name in _TEXT_COLUMNS},
    }
    cells = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).alias("raw_value"),
            error.alias("fault"),
        )
        for name, error in errors.items()
    ]
    return F.filter(F.array(*cells), lambda cell: cell["fault"].isNotNull())


def get_dropped_lines(validated: DataFrame) -> DataFrame:
    """Return the raw ``filtered`` and ``refused`` rows from ``validate_lines``, with their errors in ``reason``."""
    error_messages = F.transform(
        line_errors(),
        lambda cell: F.concat_ws(": ", cell["column_name"], cell["fault"]),
    )
    return validated.filter(F.col("outcome") != STORED).withColumn(
        "reason", F.array_join(error_messages, "; ")
    )


def find_invalid_cells(lines: DataFrame) -> DataFrame:
    """Return one row per invalid cell that causes its line to be dropped or its value to be loaded as null."""
    return validate_lines(lines).select(
        "line_id",
        F.inline(line_errors()),
        (F.col("outcome") == STORED).alias("line_stored"),
    )


def _parse_small_quantity(quantity: Column) -> Column:
    """Parse a small positive integer. This fast path avoids decimal arithmetic in the common case."""
    return F.when(quantity.rlike(r"\A[1-9]\d{0,8}\z"), quantity).try_cast("int")


def _quantity_error(quantity: Column) -> Column:
    return (
        F.when(_parse_small_quantity(quantity).isNotNull(), None)
        .when(quantity.isNull(), "missing")
        .when(~casts.is_number(quantity), "unreadable")
        .when(~casts.is_positive(quantity), "not_positive")
        .when(
            casts.abs_integer_part(quantity) + casts.has_fraction(quantity).cast("int")
            <= MAX_QUANTITY,
            None,
        )
        .otherwise("out_of_range")
    )


def _amount_error(amount: Column) -> Column:
    cast_failed = amount.isNotNull() & casts.to_money(amount).isNull()
    return F.when(
        cast_failed,
        F.when(casts.is_number(amount), "out_of_range").otherwise("unreadable"),
    )
