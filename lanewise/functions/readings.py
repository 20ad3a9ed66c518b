"""Predicates on a reading's location, label and text fields."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.schema import HEAVY_TRAFFIC, LABEL, TEXT_LIMITS


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none.

    Builds a balanced tree to avoid a stack overflow when thousands of predicates are pushed down.
    """
    predicates = list(conditions) or [F.lit(False)]
    middle = len(predicates) // 2
    return (
        any_of(predicates[:middle]) | any_of(predicates[middle:])
        if middle
        else predicates[0]
    )


def has(*columns: str) -> Column:
    """Check that all the given columns are non-null."""
    return all_of(F.col(name).isNotNull() for name in columns)


def has_valid_coordinates() -> Column:
    """Check that latitude and longitude are in range; null if a missing value makes the result unknown."""
    return F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)


def grid_cell(cells_per_degree: Column | int) -> dict[str, Column]:
    """Return the ``cell_lat`` and ``cell_lon`` grid indices for a row with valid coordinates."""
    return {
        "cell_lat": F.floor(F.col("latitude") * cells_per_degree).cast("int"),
        "cell_lon": F.floor(F.col("longitude") * cells_per_degree).cast("int"),
    }


def is_heavy_traffic() -> Column:
    """Check whether the observed label is heavy traffic; null if the label is null."""
    return F.col(LABEL) == HEAVY_TRAFFIC


def exceeds_text_limits() -> Column:
    """Check whether any text column exceeds its length limit in the serving table. Never null."""
    too_long = any_of(F.length(name) > limit for name, limit in TEXT_LIMITS.items())
    return F.coalesce(too_long, F.lit(False))
