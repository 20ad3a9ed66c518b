"""Data quality rules that flag readings that would break training, the serving table or the map."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.readings import (
    any_of,
    exceeds_text_limits,
    has,
    has_valid_coordinates,
)
from lanewise.schema import LABEL, LOCATION_COLUMNS, WEATHER

_NON_NEGATIVE_COLUMNS = (
    "vehicle_count",
    "traffic_speed_kmh",
    "ride_sharing_demand",
    "parking_availability",
)


def get_validation_rules() -> dict[str, Column]:
    """Map each rule name to a predicate that is true when a reading violates the rule."""
    return {
        "no_time": ~has("ts"),
        "no_label": ~has(LABEL),
        "no_weather": ~has(WEATHER),
        "no_location": ~has(*LOCATION_COLUMNS),
        "off_globe": ~has_valid_coordinates(),
        "occupancy_range": ~F.col("road_occupancy_percent").between(0, 100),
        "negative_amount": any_of(F.col(name) < 0 for name in _NON_NEGATIVE_COLUMNS),
        "text_too_long": exceeds_text_limits(),
    }


def with_rule_violations(
    readings: DataFrame, rules: dict[str, Column] | None = None
) -> DataFrame:
    """Add the comma-separated names of violated rules (``broken_rules``) and their count (``n_broken``).

    A predicate that evaluates to null is not a violation.
    """
    rules = rules or get_validation_rules()
    return readings.withColumns(
        {
            "broken_rules": F.concat_ws(
                ",", *(F.when(predicate, name) for name, predicate in rules.items())
            ),
            "n_broken": sum(
                F.when(predicate, 1).otherwise(0) for predicate in rules.values()
            ),
        }
    )
