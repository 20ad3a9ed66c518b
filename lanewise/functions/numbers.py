"""Arithmetic helpers with consistent handling of missing values and empty groups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column. Spark would otherwise sort NaN above all numbers."""
    double_cols = [name for name, data_type in df.dtypes if data_type == "double"]
    return df.withColumns(
        {name: F.expr(f"nanvl(`{name}`, NULL)") for name in double_cols}
    )


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity, without casting to double."""
    value = as_column(value)
    divisor_col = F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, divisor_col), divisor_col)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or null when ``denominator`` is zero."""
    return F.try_divide(numerator, denominator)


def total(value: ColumnOrName) -> Column:
    """Sum a column, returning zero instead of null when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def round_half_even(value: ColumnOrName, digits: int) -> Column:
    """Round a double for display: scale by ``10**digits``, round half to even, and scale back."""
    scale = 10.0**digits
    return F.rint(as_column(value) * scale) / scale
